"""An encrypted history table that retains every load instead of only the latest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.functions.keys import KEY_ID, Key, KeyRing
from petalvault.layout import DEFAULT_LABEL, FLOWERS, Layout
from petalvault.operators import records
from petalvault.operators.encryption import encrypt
from petalvault.operators.groups import join_lookup
from petalvault.operators.key_shares import Book, charged, with_key_ids
from petalvault.operators.sizing import spread
from petalvault.sources import folders
from petalvault.sources.incremental import BatchLog
from petalvault.sources.scratch import materialize
from petalvault.streaming import runner


@dataclass(frozen=True)
class History:
    """Appends filtered records from a stream of lines to a table, one partition per micro-batch.

    Each file version listed in the Parquet table at ``files_path`` is a separate load. That table
    is re-read for every batch, and lines whose file is not listed yet are buffered, encrypted, for
    a later batch. Writes are idempotent: earlier partitions are never modified, and a replayed
    batch overwrites its own partition, so no line is stored twice.

    New rows are charged to the key budget through ``book`` before encryption; this is required for
    a key ring. A rejected batch stores nothing, and a replayed batch is charged again because it
    generates new tokens.
    """

    files_path: str
    folder: str
    key: Key | KeyRing
    layout: Layout = FLOWERS
    label: str = DEFAULT_LABEL
    book: Book | None = None

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over ``lines_df``, resuming from the checkpoint."""
        return runner.start(lines_df, self.add_batch, self.progress_dir, interval)

    def add_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Store the new and pending filtered rows whose file is listed, and buffer the rest."""
        spark = lines_df.sparkSession
        candidates_df = spread(
            records.prefilter_by_label(records.filter_data_lines(lines_df), self.label)
        )
        filtered_df = records.parse_records(candidates_df, self.layout, self.label)
        encrypted_df = with_key_ids(
            encrypt(charged(filtered_df, self.book), self.key, self.layout.columns)
        )
        pending_df = folders.read_parquet(
            spark, self._waiting_after(batch_id - 1), encrypted_df.schema
        )

        files_df = spark.read.schema(records.FILE_SCHEMA).parquet(self.files_path)
        lookup_df = files_df.select(
            "file_id", "modified_at", F.lit(True).alias("listed")
        )
        joined_df = join_lookup(
            materialize(encrypted_df.union(pending_df)), lookup_df, ["file_id"], "left"
        )
        self._table.write(joined_df.filter("listed"), batch_id)
        unmatched_df = joined_df.filter("listed IS NULL").drop("modified_at", "listed")
        folders.write_parquet(unmatched_df, self._waiting_after(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return encrypted rows with file ID, line number, mtime and, for key rings, ``key_id``."""
        stored_df = self._table.read(spark)
        return stored_df if isinstance(self.key, KeyRing) else stored_df.drop(KEY_ID)

    @property
    def progress_dir(self) -> str:
        """The checkpoint location of the streaming query."""
        return f"{self.folder}/progress"

    @property
    def _table(self) -> BatchLog:
        metadata_schema = (
            f"file_id bigint, line_no bigint, modified_at timestamp, {KEY_ID} string"
        )
        return BatchLog(
            f"{self.folder}/table", f"{metadata_schema}, {self.layout.text_schema}"
        )

    def _waiting_after(self, batch_id: int) -> str:
        """Return the pending-rows path. Two paths alternate so a replay reads the same input."""
        return f"{self.folder}/waiting-{batch_id % 2}"
