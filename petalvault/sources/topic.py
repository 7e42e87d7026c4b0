"""Topics of keyless messages, backed by Kafka or, without a broker, by a shared directory."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from types import MappingProxyType
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.operators import messages, positions, redelivery
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.operators.positions import StartOffsets
from petalvault.operators.tally import RowMetrics
from petalvault.sources import broker, folders
from petalvault.sources.commits import CommitLog
from petalvault.sources.scratch import cached

EARLIEST: StartOffsets = MappingProxyType({})

# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_OFFSETS_PER_SEND = 1 << 33
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_OFFSETS_PER_CORE = 1_000_000
# Sentinel for the earliest offset in the connector's ``startingOffsets`` option.
_KAFKA_EARLIEST = -2


class MessageSource(ABC):
    """A source of message deliveries with the schema ``messages.DELIVERY_SCHEMA``."""

    # Whether a stream delivers a partition's lower offsets no later than its higher ones.
    in_offset_order: ClassVar[bool] = True
    commits_dir: str | None

    @property
    def commits(self) -> CommitLog:
        """The log of consumer group offset commits for this source."""
        if self.commits_dir is None:
            raise ValueError("consumer groups need a source with a commits_dir")
        return CommitLog(self.commits_dir)

    @abstractmethod
    def read(
        self, spark: SparkSession, start_offsets: StartOffsets = EARLIEST
    ) -> DataFrame:
        """Read all available messages from ``start_offsets``, without fetching earlier ones."""

    @abstractmethod
    def stream(
        self,
        spark: SparkSession,
        start_offsets: StartOffsets = EARLIEST,
        limit: int | None = None,
    ) -> DataFrame:
        """Stream messages from ``start_offsets`` in bounded batches, without committing offsets.

        ``limit`` caps the number of messages per batch, where Spark supports that for the source.
        """

    @abstractmethod
    def usable(self, spark: SparkSession, committed: StartOffsets) -> StartOffsets:
        """Return the ``committed`` offsets that are valid start offsets for their partitions."""

    @abstractmethod
    def positions_at(self, spark: SparkSession, timestamp: datetime) -> DataFrame:
        """Return the ``next_offset`` per ``partition_no`` for reading from ``timestamp`` onward."""

    def each_once(self, deliveries_df: DataFrame) -> DataFrame:
        """Deduplicate redelivered messages.

        Spark tracks its own offsets in a topic and reads each one once, so by default this is a
        no-op that needs no streaming state.
        """
        return deliveries_df


class Topic(MessageSource):
    """A writable message source."""

    @abstractmethod
    def send(self, payloads_df: DataFrame, send_id: str | None = None) -> int:
        """Append one message per ``payload`` and return the number sent. Raise on failure.

        Retries should reuse the same ``send_id``. Topics that support idempotent sends skip the
        duplicate; all others provide at-least-once delivery.
        """


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic with at-least-once delivery. Requires the ``spark-sql-kafka-0-10`` connector.

    ``options``, such as security settings, are passed through to the connector. Spark does not
    commit offsets to the broker, so consumer group offsets are stored in ``commits_dir``.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    commits_dir: str | None = None

    def send(self, payloads_df: DataFrame, send_id: str | None = None) -> int:
        options = self._options({"topic": self.name, "kafka.acks": "all"})
        # Sends cannot be rolled back, so compute every message before sending the first.
        with cached(payloads_df.select(F.col("payload").alias("value"))) as values_df:
            count = values_df.count()
            values_df.write.save(format="kafka", mode="append", **options)
        return count

    def read(
        self, spark: SparkSession, start_offsets: StartOffsets = EARLIEST
    ) -> DataFrame:
        options = self._read_options(spark, start_offsets)
        return self._deliveries(spark.read.load(format="kafka", **options))

    def stream(
        self,
        spark: SparkSession,
        start_offsets: StartOffsets = EARLIEST,
        limit: int | None = None,
    ) -> DataFrame:
        options = self._read_options(spark, start_offsets)
        default_limit = _OFFSETS_PER_CORE * spark.sparkContext.defaultParallelism
        options["maxOffsetsPerTrigger"] = str(
            limit or options.get("maxOffsetsPerTrigger", default_limit)
        )
        return self._deliveries(spark.readStream.load(format="kafka", **options))

    def usable(self, spark: SparkSession, committed: StartOffsets) -> StartOffsets:
        with broker.offsets_of(spark, self.name, self._options({})) as offsets:
            earliest = offsets.earliest()
            latest = offsets.ends()
        partitions = committed.keys() & latest.keys()
        return {
            p: committed[p]
            for p in partitions
            if earliest[p] <= committed[p] <= latest[p]
        }

    def positions_at(self, spark: SparkSession, timestamp: datetime) -> DataFrame:
        with broker.offsets_of(spark, self.name, self._options({})) as offsets:
            return positions.offsets_to_dataframe(spark, offsets.at(timestamp))

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }

    def _read_options(
        self, spark: SparkSession, start_offsets: StartOffsets
    ) -> dict[str, str]:
        # minPartitions splits a hot partition's offset range across multiple tasks.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        options = self._options(
            {
                "subscribe": self.name,
                "startingOffsets": "earliest",
                "minPartitions": min_partitions,
            }
        )
        if start_offsets:
            # The connector requires explicit start offsets to cover every partition.
            with broker.offsets_of(spark, self.name, options) as offsets:
                all_offsets = {
                    p: start_offsets.get(p, _KAFKA_EARLIEST) for p in offsets.ends()
                }
            options["startingOffsets"] = json.dumps({self.name: all_offsets})
        return options

    @staticmethod
    def _deliveries(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").alias("sent_at"),
            F.col("value").alias("payload"),
        )


class ParquetMessageSource(MessageSource):
    """A message source backed by Parquet files. Offset lookups do not read payloads."""

    @property
    @abstractmethod
    def _messages(self) -> str:
        """The path of a Parquet file, or of a directory to scan recursively."""

    def read(
        self, spark: SparkSession, start_offsets: StartOffsets = EARLIEST
    ) -> DataFrame:
        return positions.filter_unread(
            self._load(spark, [self._present(spark)]), start_offsets
        )

    def stream(
        self,
        spark: SparkSession,
        start_offsets: StartOffsets = EARLIEST,
        limit: int | None = None,
    ) -> DataFrame:
        if limit is not None:
            raise ValueError("a stream admits whole files; limit its arrivals instead")
        return positions.filter_unread(
            self._stream(spark, all_at_once=False), start_offsets
        )

    def arrivals(
        self, spark: SparkSession, start_offsets: StartOffsets = EARLIEST
    ) -> DataFrame:
        """Stream the partition, offset and ``file`` of all pending deliveries."""
        pending_df = self._stream(spark, all_at_once=True)
        return positions.filter_unread(
            pending_df.selectExpr(*POSITION_COLUMNS, "_metadata.file_path file"),
            start_offsets,
        )

    def fetch(
        self, offsets_df: DataFrame, start_offsets: StartOffsets = EARLIEST
    ) -> DataFrame:
        """Fetch deliveries for :meth:`arrivals` rows, reading only their files and offset range."""
        agg_exprs = F.collect_set("file"), F.min("offset_no"), F.max("offset_no")
        files, min_offset, max_offset = offsets_df.agg(*agg_exprs).first()
        df = self._load(
            offsets_df.sparkSession, [folders.uri_to_path(file) for file in files]
        )
        in_range_df = positions.filter_unread(
            df.filter(F.col("offset_no").between(min_offset, max_offset)), start_offsets
        )
        return in_range_df.join(offsets_df, list(POSITION_COLUMNS), "left_semi")

    def usable(self, spark: SparkSession, committed: StartOffsets) -> StartOffsets:
        if not committed:
            return committed
        # An offset is out of range unless the partition reaches at least the preceding offset.
        prev_offsets = {
            p: max(offset, 1 - 2**63) - 1 for p, offset in committed.items()
        }
        partitions = (
            self.read(spark, prev_offsets).select("partition_no").distinct().collect()
        )
        return {p: committed[p] for (p,) in partitions if p in committed}

    def positions_at(self, spark: SparkSession, timestamp: datetime) -> DataFrame:
        return positions.get_offsets_for_time(self.read(spark), timestamp)

    def _present(self, spark: SparkSession) -> str:
        return self._messages

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        reader = spark.read.format("parquet").option("recursiveFileLookup", True)
        return folders.load(spark, reader.schema(messages.DELIVERY_SCHEMA), paths)

    def _stream(self, spark: SparkSession, all_at_once: bool) -> DataFrame:
        path = self._present(spark)
        schema = messages.DELIVERY_SCHEMA
        return folders.stream_parquet(
            spark, path, schema, nested=True, all_at_once=all_at_once
        )


@dataclass(frozen=True)
class FolderTopic(ParquetMessageSource, Topic):
    """A Parquet-backed topic with one directory per send. Sends are idempotent by ``send_id``.

    Each write task maps to a topic partition, and each send gets its own offset range. Concurrent
    sends can become visible out of offset order, so run them sequentially if a consumer group
    commits offsets.
    """

    path: str

    @property
    def commits_dir(self) -> str:
        return f"{self.path}/commits"

    def send(self, payloads_df: DataFrame, send_id: str | None = None) -> int:
        spark = payloads_df.sparkSession
        send_dir = f"{self._messages}/{send_id or uuid.uuid4().hex}"
        if folders.exists(spark, f"{send_dir}/_SUCCESS"):
            return 0
        first_offset = (
            folders.claim_sequence_number(spark, f"{self.path}/sends")
            * _OFFSETS_PER_SEND
        )
        row_in_task = F.monotonically_increasing_id().bitwiseAND(_OFFSETS_PER_SEND - 1)
        deliveries_df = payloads_df.select(
            F.spark_partition_id().alias("partition_no"),
            (row_in_task + first_offset).alias("offset_no"),
            F.current_timestamp().alias("sent_at"),
            "payload",
        )
        metrics = RowMetrics()
        metrics.watch(deliveries_df).write.mode("overwrite").option(
            _MARK_SUCCESS_KEY, True
        ).parquet(send_dir)
        return metrics["rows"]

    @property
    def _messages(self) -> str:
        return f"{self.path}/messages"

    def _present(self, spark: SparkSession) -> str:
        return folders.ensure_dir(spark, self._messages)


@dataclass(frozen=True)
class DeliveryLog(ParquetMessageSource):
    """A Parquet log of deliveries to a consumer, possibly out of order and with duplicates."""

    in_offset_order: ClassVar[bool] = False

    path: str
    commits_dir: str | None = None

    def each_once(self, deliveries_df: DataFrame) -> DataFrame:
        return redelivery.each_once(deliveries_df)

    @property
    def _messages(self) -> str:
        return self.path
