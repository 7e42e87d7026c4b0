"""Encryption keys and scratch locations used by the snapshot queries."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from petalvault.functions.keys import Key
from petalvault.layout import FLOWERS
from petalvault.operators.encryption import decrypt_numbers
from petalvault.operators.sizing import spread
from petalvault.settings import DEFAULT_DATABASE, DEFAULT_TABLE, Settings
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table
from petalvault.sources.warehouse import Table

# Keys for the sample snapshots. They are publicly known: never use them for real data.
CURRENT_KEY = Key(bytes(range(32)))
RETIRED_KEY = Key(bytes(range(32, 64)))
ZERO_KEY = Key(bytes(32))
NEXT_KEY = Key(bytes(range(64, 96)))
LATER_KEYS = (Key(bytes(range(96, 128))), Key(bytes(range(128, 160))))

NAMED_KEYS = {"current": CURRENT_KEY, "retired": RETIRED_KEY, "zero": ZERO_KEY}
KNOWN_KEYS = tuple(NAMED_KEYS.values())


def create_scratch_table(spark: SparkSession, name: str = DEFAULT_TABLE) -> Table:
    """Return a table in a uniquely named database, so a query cannot overwrite a real table."""
    return Table(
        f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}",
        name,
        create_scratch_folder(spark, "warehouse"),
    )


def create_scratch_settings(spark: SparkSession) -> Settings:
    """Return settings for a deployment in a scratch folder, with no files-per-trigger limit."""
    root = create_scratch_folder(spark, "deployment")
    return Settings.under(
        root, CURRENT_KEY, table=create_scratch_table(spark), files_per_trigger=None
    )


def get_files_per_trigger(files: DataFrame, batches: int = 3) -> int:
    """Return the files per trigger needed to replay ``files`` within ``batches`` micro-batches."""
    return max(math.ceil(files.count() / batches), 1)


def read_decrypted_measures(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = FLOWERS.measures
) -> DataFrame:
    """Return ``row_id`` and the stored ``measures`` values that decrypt with the current key."""
    encrypted_df = read_table(spark, data_dir, "encrypted_rows").select(
        "row_id", *measures
    )
    return decrypt_numbers(spread(encrypted_df), CURRENT_KEY, measures)
