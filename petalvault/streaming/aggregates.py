"""Streaming aggregations that maintain a materialized table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.operators.histogram import (
    DEFAULT_BINS,
    HISTOGRAM_SCHEMA,
    single_histogram,
)
from petalvault.operators.values import unpivot_finite_measures
from petalvault.sources import folders
from petalvault.sources.incremental import KeyedTable, hash_shard
from petalvault.sources.scratch import materialize
from petalvault.streaming import runner


@dataclass(frozen=True, eq=False)
class LiveTable:
    """Upserts the changed groups of a streaming aggregation into a table after each batch.

    Spark checkpoints the aggregation state and emits full totals rather than deltas, so restarts
    and batch replays never double-count rows. The table is partitioned by ``shard``, a function of
    ``key``, or else hash-partitioned into ``shards`` shards (one per core by default). Each batch
    rewrites the affected shards, so use a high shard count for large tables.
    """

    totals: DataFrame
    key: Sequence[str]
    folder: str
    shard: Column | None = None
    shards: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        table = self._table
        return runner.start(
            self.totals,
            lambda updates_df, _: table.upsert(updates_df),
            f"{self.folder}/progress",
            interval,
            "update",
        )

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self._table.read(self.totals.sparkSession)

    def caught_up(self) -> DataFrame:
        """Process all available data and return the table."""
        self.start().awaitTermination()
        return self.read()

    @property
    def _table(self) -> KeyedTable:
        spark = self.totals.sparkSession
        path = f"{self.folder}/table"
        shard = self.shard
        if shard is None:
            num_shards = self.shards or spark.sparkContext.defaultParallelism
            shard = hash_shard(spark, path, self.key, num_shards)
        return KeyedTable(path, self.totals.schema.toDDL(), self.key, shard)


@dataclass(frozen=True)
class LiveHistogram:
    """Overwrites the histogram of a stream's ``column`` after each batch.

    A new minimum or maximum shifts the bin edges, so bin counts cannot be updated incrementally.
    The state holds a count per distinct value instead, from which exact bins are recomputed
    without rescanning earlier rows.
    """

    rows: DataFrame
    column: str
    folder: str
    bins: int = DEFAULT_BINS

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        checkpoint_dir = f"{self.folder}/progress"
        return runner.start(
            self._counts, self._overwrite, checkpoint_dir, interval, "complete"
        )

    def read(self) -> DataFrame:
        """Read the current histogram. All bins are empty until the first batch."""
        spark = self.rows.sparkSession
        if folders.exists(spark, self._path):
            return spark.read.schema(HISTOGRAM_SCHEMA).parquet(self._path)
        empty_counts_df = spark.createDataFrame([], self._counts.schema)
        return single_histogram(empty_counts_df, self.column, self.bins)

    def caught_up(self) -> DataFrame:
        """Process all available data and return the histogram."""
        self.start().awaitTermination()
        return self.read()

    @property
    def _path(self) -> str:
        return f"{self.folder}/histogram"

    @property
    def _counts(self) -> DataFrame:
        values_df = unpivot_finite_measures(self.rows, [self.column])
        return values_df.groupBy("measure", "value").agg(F.count("*").alias("n"))

    def _overwrite(self, counts_df: DataFrame, batch_id: int) -> None:
        histogram_df = single_histogram(materialize(counts_df), self.column, self.bins)
        folders.write_parquet(histogram_df, self._path)


def running_stats(
    df: DataFrame, measures: Sequence[str], group_col: str, folder: str
) -> LiveTable:
    """Track count, min, max and mean of finite values per non-null ``group_col`` and measure."""
    totals_df = (
        unpivot_finite_measures(df.dropna(subset=[group_col]), measures, [group_col])
        .groupBy(group_col, "measure")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_cm"),
            F.max("value").alias("max_cm"),
            F.avg("value").alias("mean_cm"),
        )
    )
    return LiveTable(totals_df, [group_col, "measure"], folder)
