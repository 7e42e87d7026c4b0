"""Audits of the stored ciphertext tokens. None of them returns plaintext."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.cipher import (
    is_null_cell,
    extract_nonce,
    decode_token,
    decrypt_token,
)
from petalvault.functions.columns import named, prevent_inlining
from petalvault.functions.keys import TOKEN_BUDGET, Key, Keys
from petalvault.functions.text import ascii_lower
from petalvault.operators.encryption import decrypt
from petalvault.operators.records import filter_data_lines


def classify_cells(
    tokens: DataFrame,
    columns: Sequence[str],
    keys: Mapping[str, Key],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return one row per cell, with the ``id_columns``, ``column_name`` and ``status``.

    The status is ``void``, ``malformed``, the name of the key that decrypts it, or ``unverified``.
    """
    status = _cell_status(tokens.sparkSession, keys).alias("status")
    return _unpivot_cells(tokens, columns, id_columns).select(
        *id_columns, "column_name", status
    )


def count_cell_statuses(
    tokens: DataFrame, columns: Sequence[str], keys: Mapping[str, Key], load_column: str
) -> DataFrame:
    """Count cells by load, column and status."""
    return (
        classify_cells(tokens, columns, keys, [load_column])
        .groupBy(load_column, "column_name", "status")
        .agg(F.count("*").alias("n_cells"))
    )


def summarize_key_usage(
    tokens: DataFrame,
    csv_lines: DataFrame,
    columns: Sequence[str],
    keys: Mapping[str, Key],
    load_column: str,
) -> DataFrame:
    """Return the token count, load count and budget usage of each key used in the table or CSV.

    Duplicate tokens count once, and tokens in malformed CSV lines are included. A key missing from
    the result is not needed by either store. Rotate a key when its ``limit_share`` approaches 1;
    overwritten tokens cannot be counted, so actual usage may be higher.
    """
    table_cells = tokens.select(
        load_column, F.explode(F.array(*map(named, columns))).alias("stored")
    )
    csv_cells = filter_data_lines(csv_lines).select(
        load_column, F.explode(F.split("line_text", ","))
    )
    return (
        _unpivot_cells(table_cells.union(csv_cells), ["stored"], [load_column])
        .withColumn("key_name", _cell_status(tokens.sparkSession, keys))
        .filter(F.col("key_name").isin(*keys))
        .groupBy("key_name")
        .agg(
            F.count_distinct("token").alias("n_tokens"),
            F.count_distinct(load_column).alias("n_loads"),
        )
        .withColumn("limit_share", F.col("n_tokens") / TOKEN_BUDGET)
    )


def find_reused_nonces(
    tokens: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return nonces that appear in more than one cell. No key is required.

    ``n_tokens`` of 1 means exact copies of one token. More means that different plaintexts were
    encrypted with the same nonce, which breaks AES-GCM if they also share the key.
    """
    return (
        _unpivot_cells(tokens, columns, [id_column])
        .filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.min(id_column).alias("first_id"))
        .groupBy(extract_nonce(F.col("token")).alias("nonce"))
        .agg(
            F.sum("n").alias("n_cells"),
            F.count("*").alias("n_tokens"),
            F.min("first_id").alias("first_row_id"),
        )
        .filter(F.col("n_cells") > 1)
        .withColumn("nonce", ascii_lower(F.hex("nonce")))
        .withColumnRenamed("nonce", "nonce_hex")
    )


def measure_length_leakage(tokens: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Measure how much token length reveals about the plaintext, as AES-GCM does not hide lengths.

    Per ``text_bytes``, returns the number of decryptable cells, the number of distinct plaintexts,
    and ``guess_share``: the fraction of those cells that an attacker without a key gets right by
    guessing the most frequent plaintext of that length.
    """
    return (
        decrypt(tokens.select(named(column).alias("text")), keys)
        .filter("text IS NOT NULL")
        .groupBy("text")
        .count()
        .groupBy(F.octet_length("text").alias("text_bytes"))
        .agg(
            F.sum("count").alias("n_cells"),
            F.count("*").alias("n_texts"),
            (F.max("count") / F.sum("count")).alias("guess_share"),
        )
    )


def _cell_status(spark: SparkSession, keys: Mapping[str, Key]) -> Column:
    token = F.col("token")
    status = F.when(is_null_cell(F.col("cell")), "void").when(
        token.isNull(), "malformed"
    )
    for name, key in keys.items():
        status = status.when(
            decrypt_token(token, [key.column(spark)]).isNotNull(), name
        )
    return prevent_inlining(status.otherwise("unverified"))


def _unpivot_cells(
    tokens: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    cells = tokens.unpivot(
        list(id_columns), [named(name) for name in columns], "column_name", "cell"
    )
    return cells.withColumn("token", prevent_inlining(decode_token(F.col("cell"))))
