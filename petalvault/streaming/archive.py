"""An encrypted archive of the plaintext topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.functions.keys import KEY_ID, Key, KeyRing
from petalvault.layout import FLOWERS, Layout
from petalvault.operators import messages, redelivery, sizing
from petalvault.operators.encryption import encrypt
from petalvault.operators.key_shares import Book, charged
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.sources import folders
from petalvault.sources.scratch import scratch_scope
from petalvault.sources.topic import MessageSource
from petalvault.streaming import runner

# A segment is 2**22 consecutive offsets of one partition.
_SEGMENT_BITS = 22


@dataclass(frozen=True)
class MessageArchive:
    """Stores each message once, with encrypted values and plaintext partition, offset and time.

    Each batch is an insert-only merge on partition and offset. Deduplicating against the table
    drops duplicates however late they arrive and needs no streaming state. The table is
    partitioned by offset range, and a merge reads only the affected partitions. Before encryption,
    new rows pass through ``book``, which may count their tokens against a key usage budget and
    must assign each row a ``key_id`` if ``key`` is a key ring.
    """

    folder: str
    key: Key | KeyRing
    layout: Layout = FLOWERS
    book: Book | None = None

    def start(
        self, spark: SparkSession, source: MessageSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start archiving ``source``, resuming from the checkpoint."""
        return runner.start(
            source.stream(spark),
            lambda batch_df, _: self.merge(batch_df),
            f"{self.folder}/progress",
            interval,
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Insert messages that are not yet archived. Invalid messages keep only their metadata."""
        segment = F.concat_ws(
            "_", "partition_no", F.shiftright("offset_no", _SEGMENT_BITS)
        )
        incoming_df = batch_df.withColumn("segment", segment)
        reader = batch_df.sparkSession.read.format("parquet")
        segments_df = incoming_df.select("segment")
        existing_df = folders.load_partitions(
            reader, self._schema, self._table, segments_df
        )
        new_df = redelivery.each_once(incoming_df).join(
            existing_df, list(POSITION_COLUMNS), "left_anti"
        )
        partitioned_df = new_df.repartitionByRange(
            sizing.estimate_task_count(batch_df), *POSITION_COLUMNS
        )
        decoded_df = messages.decode(partitioned_df, self.layout.columns).drop(
            "payload"
        )
        with scratch_scope():
            encrypted_df = encrypt(
                charged(decoded_df, self.book), self.key, self.layout.columns
            )
            encrypted_df.write.mode("append").partitionBy("segment").parquet(
                self._table
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the valid messages without decrypting them."""
        return self._all(spark).filter(messages.is_valid()).drop("status", "segment")

    def invalid(self, spark: SparkSession) -> DataFrame:
        """Return the partition, offset and ``status`` of messages that failed to decode."""
        return (
            self._all(spark)
            .filter(~messages.is_valid())
            .select(*POSITION_COLUMNS, "status")
        )

    @property
    def _table(self) -> str:
        return f"{self.folder}/table"

    @property
    def _schema(self) -> str:
        metadata_ddl = (
            "partition_no int, offset_no bigint, sent_at timestamp, status string"
        )
        key_id_ddl = f", {KEY_ID} string" if isinstance(self.key, KeyRing) else ""
        return f"{metadata_ddl}, {self.layout.text_schema}{key_id_ddl}"

    def _all(self, spark: SparkSession) -> DataFrame:
        return folders.read_parquet(
            spark, self._table, f"{self._schema}, segment string"
        )
