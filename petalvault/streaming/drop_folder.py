"""Streaming ingestion from a drop folder where external programs put complete plaintext CSVs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.functions.columns import quote_identifier
from petalvault.functions.keys import require_key
from petalvault.operators.encryption import encrypt
from petalvault.plans.load import booked, load_files
from petalvault.settings import Settings
from petalvault.sources import folders
from petalvault.sources.csv_files import stream_csv_by_file
from petalvault.sources.incremental import BatchLog
from petalvault.sources.scratch import cached
from petalvault.streaming import runner


@dataclass(frozen=True)
class DropFolderWatcher:
    """Loads and publishes CSV files as they arrive in ``path``, which is treated as read-only.

    Each file path is read once: overwrites are ignored until :meth:`reset` is called. Rows that
    pass the filter are stored encrypted and published from that store. In each micro-batch, the
    latest file with matching rows overwrites the output CSV, table and charts; a batch with no
    matching rows leaves them unchanged. File names starting with a dot or an underscore are
    skipped, so they can be used for in-progress writes.
    """

    path: str
    settings: Settings

    def __post_init__(self) -> None:
        require_key(self.settings.key)

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start a query that runs until stopped. The folder may initially be empty or missing."""
        return self._start(spark, self.settings.trigger_interval)

    def catch_up(self, spark: SparkSession) -> None:
        """Process the files that have arrived since the last checkpoint, then stop."""
        self._start(spark, None).awaitTermination()

    def reset(self, spark: SparkSession) -> None:
        """Reprocess all files on the next start. The drop folder and topic are left unchanged."""
        folders.claim_sequence_number(spark, self._resets)

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """Return the encrypted rows stored since the last reset, with their file name and mtime."""
        return self._store(self._generation(spark)).read(spark)

    @property
    def _resets(self) -> str:
        return f"{self.settings.progress_dir}/dropped/resets"

    def _generation(self, spark: SparkSession) -> str:
        return f"dropped/generation-{folders.get_sequence_count(spark, self._resets)}"

    def _store(self, generation: str) -> BatchLog:
        columns_ddl = ", ".join(
            f"{quote_identifier(name)} string" for name in self.settings.stored_columns
        )
        schema = f"file_name string, modified_at timestamp, {columns_ddl}"
        return BatchLog(f"{self.settings.output_dir}/{generation}", schema)

    def _start(self, spark: SparkSession, interval: str | None) -> StreamingQuery:
        settings = self.settings
        generation = self._generation(spark)
        filtered_df = stream_csv_by_file(
            spark,
            self.path,
            settings.layout,
            settings.files_per_trigger,
            settings.label,
        )
        handler = partial(self._handle, self._store(generation))
        with folders.limit_listing_parallelism(spark):
            return runner.start(
                filtered_df, handler, f"{settings.progress_dir}/{generation}", interval
            )

    def _handle(self, store: BatchLog, batch_df: DataFrame, batch_id: int) -> None:
        settings = self.settings
        with cached(batch_df):
            keyed_df = booked(batch_df, settings)
            encrypted_df = encrypt(
                keyed_df, settings.keys_for(keyed_df), settings.layout.columns
            )
            stored_df = store.write(encrypted_df, batch_id)
        (latest_file,) = stored_df.agg(
            F.max(F.struct("modified_at", "file_name"))["file_name"]
        ).first()
        if latest_file is not None:
            send_id = f"{runner.get_stream_id(batch_df.sparkSession)}-{batch_id}"
            load_files(
                stored_df.drop("modified_at"),
                "file_name",
                latest_file,
                settings,
                send_id,
            )
