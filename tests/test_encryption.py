"""Tests for encryption, decryption and key handling. All keys are synthetic."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from petalvault import Key
from petalvault.functions.cipher import decode_token
from petalvault.functions.keys import InvalidKeyError
from petalvault.operators.encryption import decrypt, decrypt_typed, encrypt
from petalvault.session import configured
from tests.support import aes_gcm
from tests.support.frames import (
    assert_same_rows,
    create_df,
    explain_plan,
    collect_tuples,
)


def test_decrypts_published_test_vectors(spark):
    # The first is test case 13 of the GCM specification: zero key, zero nonce, empty plaintext.
    vectors = {
        "AAAAAAAAAAAAAAAAUw+K+8dFNrmpY7TxxMtziw==": "",
        "AAAAAAAAAAAAAAABHO8VLumxptMmbqc5hcj4RVNnRg==": "5.1",
    }
    encrypted_df = create_df(
        spark, [(token, token) for token in vectors], "token string, text string"
    )
    assert (
        dict(
            collect_tuples(decrypt(encrypted_df, Key(bytes(32)), ["text"], strict=True))
        )
        == vectors
    )
    assert {token: aes_gcm.unseal(token, bytes(32)) for token in vectors} == vectors


@given(st.lists(st.none() | st.text(max_size=120), min_size=20, max_size=20))
def test_reference_implementation_decrypts_tokens(spark, plaintexts):
    df = create_df(
        spark, [(text, text) for text in plaintexts], "text string, token string"
    )
    for text, token in collect_tuples(encrypt(df, Key(aes_gcm.CURRENT_KEY), ["token"])):
        assert len(token) == (
            0 if text is None else 4 * math.ceil((len(text.encode()) + 28) / 3)
        )
        assert aes_gcm.unseal(token, aes_gcm.CURRENT_KEY) == text


def test_decode_token_accepts_only_well_formed_tokens(spark):
    suffixes = ["", "=", "==", "===", "=\n=", "= ", "=A", "-", "\x0b", "\r\n"]
    tails = ["B" * length + suffix for length in range(33, 45) for suffix in suffixes]
    cells = [prefix + tail for prefix in ("A", " A ") for tail in tails]
    df = create_df(spark, [(cell,) for cell in cells], "cell string")
    decoded_df = df.withColumn("token", decode_token(F.col("cell")))
    assert_same_rows(decoded_df, [(cell, aes_gcm.decoded(cell)) for cell in cells])


def test_equal_plaintexts_produce_distinct_tokens(spark, key):
    df = spark.range(100).selectExpr("'same' AS a", "'same' AS b", "id AS c", "id AS d")
    encrypted_df = encrypt(df, key)
    two_runs = collect_tuples(encrypted_df) + collect_tuples(encrypted_df.select("*"))
    assert len({token[:16] for row in two_runs for token in row}) == 800


def test_atomic_types_round_trip_across_time_zones(spark, key):
    schema = (
        "`a.b` double, f float, d decimal(38,9), t timestamp, n timestamp_ntz, day date, "
        "flag boolean, raw binary, big bigint"
    )
    dst_overlap = datetime(2024, 11, 3, 4, 45, 0, 7, UTC)
    dst_gap = datetime(2024, 3, 10, 2, 30)
    temporal_values = (dst_overlap, dst_gap, date(1, 1, 1))
    populated_row = (
        0.1 + 0.2,
        0.1,
        Decimal("1E-9"),
        *temporal_values,
        True,
        b"\xff",
        2**63 - 1,
    )
    df = create_df(spark, [populated_row, (math.nan, math.inf, *[None] * 7)], schema)
    stored_df = create_df(
        spark, collect_tuples(encrypt(df, key)), encrypt(df, key).schema.toDDL()
    )
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_same_rows(decrypt_typed(stored_df, key, df.schema), df)


def test_encrypt_rejects_nested_columns(spark, key):
    with pytest.raises(TypeError, match="only flat columns"):
        encrypt(spark.range(1).select(F.array("id").alias("ids")), key)


def test_strict_decryption_fails_on_undecryptable_token(spark, key):
    encrypted_df = create_df(
        spark, [(aes_gcm.seal("1"), aes_gcm.seal("2", b"?" * 32))], "a string, b string"
    )
    assert collect_tuples(decrypt(encrypted_df, key)) == [("1", None, "b")]
    assert collect_tuples(
        decrypt(encrypted_df, [key, Key(b"?" * 32)], strict=True)
    ) == [("1", "2")]
    with pytest.raises(PySparkException, match="damaged or has another key, in: b"):
        decrypt(encrypted_df, key, strict=True).count()


@pytest.mark.parametrize("digits", [None, "", "ab" * 16, "ab" * 33, "zz" * 32])
def test_missing_or_malformed_key_is_rejected_without_leaking(digits):
    with pytest.raises(InvalidKeyError) as exc_info:
        Key.from_hex(digits)
    assert not digits or digits not in str(exc_info.value)


def test_operators_reject_non_key_arguments(spark):
    for invalid_key in (None, bytes(32), []):
        for operator in (encrypt, decrypt):
            with pytest.raises(InvalidKeyError):
                operator(spark.range(1), invalid_key)


def test_key_does_not_leak_into_plans_or_errors(spark):
    key = Key(b"made-up-key-made-up-key-made-up!")
    decrypted_df = decrypt(encrypt(spark.range(3), key), key)
    decrypted_df.collect()
    with pytest.raises(PySparkException) as exc_info:
        decrypted_df.select("no_such_column")
    outputs = [repr(key), str(exc_info.value), *decrypted_df.columns]
    outputs += [
        explain_plan(decrypted_df, mode)
        for mode in ("extended", "formatted", "codegen", "cost")
    ]
    for text in outputs:
        assert key.material.hex()[:16] not in text.lower()
        assert "made-up-key" not in text
