"""Encrypt and decrypt DataFrames, one token per cell. None of these operations shuffles."""

import os
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalvault.functions import batch_cipher
from petalvault.functions.cipher import is_null_cell, seal, decode_token, decrypt_token
from petalvault.functions.columns import named, prevent_inlining
from petalvault.functions.keys import KEY_BYTES, KEY_ID, Key, KeyRing, Keys, to_key_list
from petalvault.operators import sizing
from petalvault.operators.cells import stringify, parse_measures, cast_to_schema
from petalvault.sources.scratch import create_scratch_folder, scratch_scope


def encrypt(
    rows: DataFrame, key: Key | KeyRing, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace each cell of ``columns`` (default: all) with a token, and each null with ``''``.

    Tokens are non-deterministic, so filter before encrypting and never use them as join keys. With
    a key ring, here and in :func:`decrypt`, each row's ``key_id`` selects its key and stays plaintext.
    """
    columns = _get_data_columns(columns or rows.columns, key)
    keyed_df, (key_name,) = _with_keys(stringify(rows, columns), key)
    tokens = {name: _sealed(name, key_name) for name in columns}
    if _should_use_batch_cipher(rows, key):
        batch_encrypt = batch_cipher.make_encryptor(*to_key_list(key))
        tokens = {
            name: F.coalesce(batch_encrypt(named(name)), fallback)
            for name, fallback in tokens.items()
        }
    return keyed_df.withColumns(tokens).drop(key_name)


def decrypt(
    rows: DataFrame,
    keys: Keys,
    columns: Sequence[str] | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Replace each token in ``columns`` (default: all) with plaintext, and each empty cell with null.

    By default, a cell that none of ``keys`` can decrypt becomes null and its column is listed in a
    new ``bad_columns`` column. With ``strict``, it fails the job instead and no column is added.
    """
    columns = _get_data_columns(columns or rows.columns, keys)
    keyed_df, key_names = _with_keys(rows, keys)
    plaintexts = _texts(rows, keys, key_names, columns)
    temp_columns = {
        _text_column_name(index): plaintexts[name] for index, name in enumerate(columns)
    }
    decrypted_df = (
        keyed_df.withColumns(temp_columns)
        .withColumns(_build_validation_columns(columns))
        .drop(*key_names, *temp_columns)
    )
    if not strict:
        return decrypted_df
    error_message = "concat('a cell is damaged or has another key, in: ', bad_columns)"
    return decrypted_df.filter(
        f"assert_true(bad_columns = '', {error_message}) IS NULL"
    ).drop("bad_columns")


def is_intact() -> Column:
    """Check whether :func:`decrypt` succeeded for every cell in the row."""
    return F.expr("bad_columns = ''")


def decrypt_typed(rows: DataFrame, keys: Keys, schema: StructType) -> DataFrame:
    """Decrypt the columns of ``schema`` and restore their types, failing on any decryption error."""
    return cast_to_schema(decrypt(rows, keys, schema.names, strict=True), schema)


def decrypt_numbers(rows: DataFrame, keys: Keys, columns: Sequence[str]) -> DataFrame:
    """Decrypt ``columns`` as doubles. Undecryptable and non-numeric cells become null."""
    keyed_df, key_names = _with_keys(rows, keys)
    decrypted_df = keyed_df.withColumns(_texts(rows, keys, key_names, columns))
    return parse_measures(decrypted_df.drop(*key_names), columns)


def materialize_encrypted(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a result of any size from decrypted values, and release the data it cached.

    The result is written to scratch space under an ephemeral key held only by the returned DataFrame.
    """
    key = Key(os.urandom(KEY_BYTES))
    path = create_scratch_folder(spark, "sealed")
    with scratch_scope():
        result_df = compute()
        encrypted_df = encrypt(result_df, key)
        encrypted_df.write.mode("append").parquet(path)
    return decrypt_typed(
        spark.read.schema(encrypted_df.schema).parquet(path), key, result_df.schema
    )


def _get_data_columns(columns: Sequence[str], keys: Keys) -> tuple[str, ...]:
    return tuple(
        name for name in columns if name != KEY_ID or not isinstance(keys, KeyRing)
    )


def _with_keys(rows: DataFrame, keys: Keys) -> tuple[DataFrame, tuple[str, ...]]:
    key_list = [keys] if isinstance(keys, KeyRing) else to_key_list(keys)
    key_columns = {
        f"_key_{i}": key.column(rows.sparkSession) for i, key in enumerate(key_list)
    }
    return rows.withColumns(key_columns), tuple(key_columns)


def _should_use_batch_cipher(rows: DataFrame, keys: Keys) -> bool:
    """Check that all rows share keys and the input is known to justify Python worker startup costs."""
    if isinstance(keys, KeyRing) or rows.isStreaming:
        return False
    return (sizing.estimate_input_bytes(rows) or 0) > sizing.limit(
        rows, sizing.BATCH_CIPHER_BYTES
    )


def _texts(
    rows: DataFrame, keys: Keys, key_names: tuple[str, ...], columns: Sequence[str]
) -> dict[str, Column]:
    plaintexts = {name: _opened(name, key_names) for name in columns}
    if not _should_use_batch_cipher(rows, keys):
        return plaintexts
    batch_decrypt = batch_cipher.opener(to_key_list(keys))
    return {
        name: F.coalesce(batch_decrypt(named(name)), fallback)
        for name, fallback in plaintexts.items()
    }


def _text_column_name(index: int) -> str:
    return f"_text_{index}"


@cache
def _sealed(name: str, key_name: str) -> Column:
    return seal(named(name), named(key_name))


@cache
def _opened(name: str, key_names: tuple[str, ...]) -> Column:
    return prevent_inlining(
        decrypt_token(
            decode_token(named(name)), [named(key_name) for key_name in key_names]
        )
    )


@cache
def _build_validation_columns(columns: tuple[str, ...]) -> dict[str, Column]:
    plaintexts = {
        name: named(_text_column_name(index)) for index, name in enumerate(columns)
    }
    bad_columns = [
        F.when(plaintext.isNull() & ~is_null_cell(named(name)), name)
        for name, plaintext in plaintexts.items()
    ]
    return plaintexts | {
        "bad_columns": prevent_inlining(F.concat_ws(",", *bad_columns))
    }
