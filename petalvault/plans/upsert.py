"""Upsert new and rewritten files into an encrypted table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.keys import KEY_ID, Key, KeyRing
from petalvault.layout import DEFAULT_LABEL, FLOWERS, Layout
from petalvault.operators import records
from petalvault.operators.encryption import encrypt
from petalvault.operators.groups import join_lookup
from petalvault.operators.key_shares import Book, charged, with_key_ids
from petalvault.operators.records import ARRIVAL_ORDER, FILE_SCHEMA
from petalvault.operators.sizing import estimate_task_count
from petalvault.sources.incremental import KeyedTable, hash_shard
from petalvault.sources.scratch import materialize, scratch_scope

_MAX_SHARDS = 65_536


@dataclass(frozen=True)
class CurrentFilesTable:
    """A table of the rows matching ``label`` in the latest version of each file.

    A metadata table tracks the stored version of each file name, so an emptied file stays tracked
    and a late-arriving older version cannot restore its rows.

    File names are hashed into ``shards`` partitions; the default count depends on the size of the
    first load. New rows pass through ``book`` to reserve tokens before encryption, which is
    required with a key ring. If it rejects a merge, nothing changes.
    """

    path: str
    key: Key | KeyRing
    layout: Layout = FLOWERS
    label: str = DEFAULT_LABEL
    shards: int | None = None
    book: Book | None = None

    def merge(self, files_df: DataFrame, lines_df: DataFrame) -> None:
        """Insert new files, replace rewritten ones and delete the rows of emptied ones.

        Only newer versions are read and encrypted. All other rows keep their tokens, and the
        merge is idempotent. The versions are recorded last, so a failed merge is safe to retry.
        """
        spark = files_df.sparkSession
        n_shards = self.shards or min(estimate_task_count(lines_df), _MAX_SHARDS)
        versions_table = self._table(spark, "versions", FILE_SCHEMA, n_shards)
        newer_df = materialize(self.newer(files_df.select("file_name", *ARRIVAL_ORDER)))
        candidates_df = records.prefilter_by_label(
            records.filter_data_lines(lines_df), self.label
        )
        # Download ids restart with each extract, so landing folder lines must also join on name.
        join_keys = [
            name for name in ("file_id", "file_name") if name in lines_df.columns
        ]
        matched_df = records.parse_records(
            join_lookup(candidates_df, newer_df, join_keys), self.layout, self.label
        )
        with scratch_scope():
            self._rows(spark, n_shards).replace(
                newer_df, charged(matched_df, self.book), self._sealed
            )
        versions_table.upsert(newer_df)

    def newer(self, files_df: DataFrame) -> DataFrame:
        """Return the latest version of each file, unless it or a later one is already stored."""
        versions_table = self._table(files_df.sparkSession, "versions", FILE_SCHEMA, 1)
        version = F.struct(*ARRIVAL_ORDER)
        stored_df = versions_table.read_shards_of(files_df).select(
            "file_name", version.alias("held")
        )
        joined_df = records.get_latest_versions(files_df).join(
            stored_df, "file_name", "left"
        )
        return joined_df.filter(
            F.col("held").isNull() | (version > F.col("held"))
        ).drop("held")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the encrypted rows with their file and line, plus ``key_id`` if using a key ring."""
        stored_df = self._rows(spark).read(spark)
        return stored_df if isinstance(self.key, KeyRing) else stored_df.drop(KEY_ID)

    def _sealed(self, df: DataFrame) -> DataFrame:
        return with_key_ids(encrypt(df, self.key, self.layout.columns))

    def _rows(self, spark: SparkSession, n_shards: int = 1) -> KeyedTable:
        schema = (
            f"{FILE_SCHEMA}, line_no bigint, {self.layout.text_schema}, {KEY_ID} string"
        )
        return self._table(spark, "rows", schema, n_shards)

    def _table(
        self, spark: SparkSession, name: str, schema: str, n_shards: int
    ) -> KeyedTable:
        path = f"{self.path}/{name}"
        key_columns = ["file_name"]
        return KeyedTable(
            path, schema, key_columns, hash_shard(spark, path, key_columns, n_shards)
        )
