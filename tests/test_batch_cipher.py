"""Tests for batch encryption and decryption. All keys and corrupt tokens are synthetic."""

import base64

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petalvault import Key
from petalvault.functions import batch_cipher
from petalvault.operators import sizing
from petalvault.operators.encryption import decrypt, encrypt
from petalvault.session import configured
from tests.support import aes_gcm
from tests.support.frames import (
    assert_same_rows,
    create_df,
    explain_plan,
    collect_tuples,
)

BATCH_CIPHER_CONFIG = {sizing.BATCH_CIPHER_BYTES: -1}
OTHER_KEY = b"?" * 32
SHORT_TEXTS = [
    ("0123456789abcdefg" * 4)[:size]
    for size in range(batch_cipher.MAX_PLAINTEXT_BYTES + 1)
]
TEXTS = [*SHORT_TEXTS, "blå 霧", "x" * 65, "y" * 500, None]


def test_batch_cipher_matches_reference_for_all_short_lengths(spark, key):
    reference_pairs = [(text, aes_gcm.seal(text)) for text in SHORT_TEXTS * 2]
    df = create_df(spark, reference_pairs, "text string, token string")
    encrypted_col = batch_cipher.make_encryptor(key)(F.col("text"))
    decrypted_col = batch_cipher.opener([key])(F.col("token"))
    for text, token, decrypted in collect_tuples(
        df.select("text", encrypted_col, decrypted_col)
    ):
        assert aes_gcm.unseal(token, aes_gcm.CURRENT_KEY) == decrypted == text


def test_spark_decrypts_batch_encrypted_large_input(spark, key):
    df = create_df(spark, [(text, text) for text in TEXTS * 3], "a string, b string")
    with configured(spark, BATCH_CIPHER_CONFIG):
        encrypted_df = encrypt(df, key)
    plan = explain_plan(encrypted_df, "extended")
    assert "seal_batch" in plan and key.material.hex()[:16] not in plan.lower()
    two_runs = collect_tuples(encrypted_df) + collect_tuples(encrypted_df.select("*"))
    nonces = [token[:16] for row in two_runs for token in row if token]
    assert len(set(nonces)) == len(nonces) == 12 * (len(TEXTS) - 1)
    stored_df = create_df(spark, two_runs, "a string, b string")
    assert_same_rows(decrypt(stored_df, key, strict=True), df.union(df))


def test_batch_decryption_matches_spark_on_valid_and_invalid_tokens(spark, key):
    token = aes_gcm.seal("Iris-setosa, a bit longer")
    raw = base64.b64decode(token)
    bit_flipped = [
        raw[:i] + bytes([raw[i] ^ 1]) + raw[i + 1 :] for i in range(len(raw))
    ]
    cells = [base64.b64encode(tampered).decode() for tampered in bit_flipped]
    cells += [token[:size] for size in range(len(token))]
    cells += [
        f"{token[:8]}{noise}{token[8:]}"
        for noise in ("\r\n", "\r\n\r\n", "====", "-_-_", "åå")
    ]
    cells += [
        aes_gcm.seal(text, key_material)
        for text in TEXTS[:-1]
        for key_material in (key.material, OTHER_KEY)
    ]
    df = create_df(
        spark, list(enumerate([*cells, "=" * 44, None])), "id int, cell string"
    )
    for keys in (key, [key, Key(OTHER_KEY)]):
        with configured(spark, BATCH_CIPHER_CONFIG):
            batch_decrypted_df = decrypt(df, keys, ["cell"])
        assert "open_batch" in explain_plan(batch_decrypted_df)
        assert_same_rows(batch_decrypted_df, decrypt(df, keys, ["cell"]))


def test_batch_cipher_falls_back_to_spark_without_openssl(monkeypatch, key):
    monkeypatch.setattr(batch_cipher, "_openssl", lambda: None)
    encrypt_batch = batch_cipher._VectorizedGcm(key.material).seal
    assert batch_cipher._convert_grouped_by_size(
        pa.array(["5.1"]), pa.array([3]), encrypt_batch
    ).to_pylist() == [None]
