"""Queries that write, read, repair and audit the encrypted stores."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.audits import reconcile
from petalvault.audits import tokens as token_audit
from petalvault.functions.cipher import count_required_tokens
from petalvault.functions.keys import KeyRing
from petalvault.functions.names import to_output_name
from petalvault.layout import DEFAULT_LABEL, FLOWERS
from petalvault.operators.encryption import (
    decrypt,
    decrypt_numbers,
    decrypt_typed,
    encrypt,
)
from petalvault.operators.records import filter_by_label
from petalvault.operators.sizing import spread
from petalvault.plans.label_outputs import LabelOutputs
from petalvault.plans.restore import restore_table
from petalvault.plans.rollover import KeyRolloverTable
from petalvault.plans.rotation import rotate
from petalvault.queries.workspace import (
    CURRENT_KEY,
    KNOWN_KEYS,
    LATER_KEYS,
    NAMED_KEYS,
    NEXT_KEY,
    create_scratch_table,
)
from petalvault.sources.ledger import TokenLedger
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table, read_tables
from petalvault.sources.token_csv import NamedOutputs
from petalvault.sources.warehouse import preview


def encrypt_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt each cell of the measurements and add the length of the species token."""
    df = read_table(spark, data_dir, "measurements").select("row_id", *FLOWERS.columns)
    encrypted_df = encrypt(spread(df), CURRENT_KEY, FLOWERS.columns)
    return encrypted_df.withColumn("species_token_chars", F.length("species"))


def decrypt_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the table to strings, listing tampered or wrong-key cells in ``bad_columns``."""
    encrypted_df = read_table(spark, data_dir, "encrypted_rows").select(
        "row_id", *FLOWERS.columns
    )
    return decrypt(spread(encrypted_df), CURRENT_KEY, FLOWERS.columns)


def decrypt_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the stored measures to numbers using any of the known keys."""
    encrypted_df = read_table(spark, data_dir, "encrypted_rows").drop(FLOWERS.label)
    return decrypt_numbers(spread(encrypted_df), KNOWN_KEYS, FLOWERS.measures)


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the lowest IDs, still encrypted. No key is needed."""
    return preview(read_table(spark, data_dir, "encrypted_rows").drop("load_id"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encrypted rows to a catalog table and read it back by name."""
    table = create_scratch_table(spark)
    table.replace(read_table(spark, data_dir, "encrypted_rows"))
    return table.read(spark)


def load_encrypted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one encrypted CSV output per source file, and read them all back."""
    df = read_table(spark, data_dir, "measurements")
    outputs = NamedOutputs(create_scratch_folder(spark, "csv"), FLOWERS.columns)
    outputs.write(
        df.withColumn("output_name", to_output_name(F.col("source_name"))), CURRENT_KEY
    )
    return decrypt_typed(spread(outputs.read(spark)), CURRENT_KEY, FLOWERS.schema)


def load_encrypted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the encrypted table with the rows of the target species, and read it back."""
    df = read_table(spark, data_dir, "measurements").select("row_id", *FLOWERS.columns)
    table = create_scratch_table(spark)
    table.replace(
        encrypt(spread(filter_by_label(df, FLOWERS.label, DEFAULT_LABEL)), CURRENT_KEY)
    )
    return decrypt_typed(table.read(spark), CURRENT_KEY, df.schema)


def load_all_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one encrypted output per common species and one for the rest, and read them back."""
    outputs = LabelOutputs(
        create_scratch_folder(spark, "species"), FLOWERS, CURRENT_KEY
    )
    outputs.write(
        read_table(spark, data_dir, "measurements").select("row_id", *FLOWERS.columns)
    )
    return outputs.read_all(spark).select("row_id", "output_label", *FLOWERS.columns)


def restore_table_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the table from the encrypted CSV, and return each line's status and plaintext."""
    result = restore_table(
        read_table(spark, data_dir, "encrypted_csv_lines"),
        FLOWERS.columns,
        KNOWN_KEYS,
        create_scratch_table(spark),
        create_scratch_folder(spark, "quarantine"),
    )
    decrypted_df = decrypt(
        spread(result.accepted), KNOWN_KEYS, FLOWERS.columns, strict=True
    )
    restored_df = decrypted_df.selectExpr(
        "load_id", "line_no", "'restored' AS status", *FLOWERS.columns
    )
    return restored_df.unionByName(
        result.quarantined.drop("line_text"), allowMissingColumns=True
    )


def rotate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt the table with the next key, and return each row's status and plaintext."""
    encrypted_df = read_table(spark, data_dir, "encrypted_rows")
    result = rotate(
        encrypted_df,
        FLOWERS.columns,
        KNOWN_KEYS,
        NEXT_KEY,
        create_scratch_folder(spark, "rotation"),
    )
    decrypted_df = decrypt(result.accepted, NEXT_KEY, FLOWERS.columns, strict=True)
    rotated_df = decrypted_df.select(
        "row_id", "load_id", F.lit("rotated").alias("status"), *FLOWERS.columns
    )
    quarantined_df = result.quarantined.select(
        "row_id", "load_id", F.lit("quarantined").alias("status")
    )
    return rotated_df.unionByName(quarantined_df, allowMissingColumns=True)


def key_budget_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the target species, then the remaining rows, rolling over across four keys.

    Each key's budget covers just over a quarter of the tokens. Returns the decrypted rows with
    their run number, key number and species token.
    """
    df = read_table(spark, data_dir, "measurements").select("row_id", *FLOWERS.columns)
    keys = (CURRENT_KEY, NEXT_KEY, *LATER_KEYS)
    tokens_per_row = count_required_tokens(FLOWERS.columns)
    (total_tokens,) = df.agg(F.zeroifnull(F.sum(tokens_per_row))).first()
    # Pad the budget: a row uses a single key, so up to len(columns) - 1 tokens can go unused.
    key_ring = KeyRing(
        keys, budget=math.ceil(total_tokens / len(keys)) + len(FLOWERS.columns) - 1
    )
    table = create_scratch_table(spark)
    ledger = TokenLedger(create_scratch_folder(spark, "ledger"))
    is_target_label = F.col(FLOWERS.label).eqNullSafe(DEFAULT_LABEL)
    for run_no, predicate in enumerate((is_target_label, ~is_target_label), 1):
        batch_df = df.filter(predicate).withColumn("run_no", F.lit(run_no))
        KeyRolloverTable(table, key_ring, ledger, FLOWERS.columns).append(
            batch_df, "row_id"
        )

    encrypted_df = table.read(spark).withColumn("species_token", F.col(FLOWERS.label))
    key_no = F.when(tokens_per_row > 0, key_ring.number()).alias("key_no")
    decrypted_df = decrypt_typed(encrypted_df, key_ring, FLOWERS.schema)
    return decrypted_df.select(
        "row_id", "run_no", key_no, "species_token", *FLOWERS.columns
    )


def token_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells that are missing, malformed, unverified or valid per key, by load and column."""
    encrypted_df = spread(read_table(spark, data_dir, "encrypted_rows"))
    return token_audit.count_cell_statuses(
        encrypted_df, FLOWERS.columns, NAMED_KEYS, "load_id"
    )


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys the table and CSV still use, and how close each is to its token limit."""
    stores = map(
        spread, read_tables(spark, data_dir, "encrypted_rows", "encrypted_csv_lines")
    )
    return token_audit.summarize_key_usage(
        *stores, FLOWERS.columns, NAMED_KEYS, "load_id"
    )


def nonce_reuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated nonces, distinguishing duplicate tokens from actual nonce reuse."""
    encrypted_df = read_table(spark, data_dir, "encrypted_rows")
    return token_audit.find_reused_nonces(encrypted_df, FLOWERS.columns, "row_id")


def label_length_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the species can be inferred from its token length alone."""
    encrypted_df = spread(read_table(spark, data_dir, "encrypted_rows"))
    return token_audit.measure_length_leakage(encrypted_df, FLOWERS.label, KNOWN_KEYS)


def reconcile_csv_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the encrypted CSV and table contain the same rows for each load."""
    csv_lines, encrypted_df = read_tables(
        spark, data_dir, "encrypted_csv_lines", "encrypted_rows"
    )
    return reconcile.reconcile_csv_with_table(
        csv_lines, encrypted_df, FLOWERS.columns, KNOWN_KEYS
    )


def reconcile_table_and_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that were never published, or published more often than they are stored."""
    encrypted_df, deliveries = read_tables(
        spark, data_dir, "encrypted_rows", "topic_messages"
    )
    return reconcile.reconcile_table_with_topic(
        encrypted_df, deliveries, FLOWERS.columns, CURRENT_KEY
    )
