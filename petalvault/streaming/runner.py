"""Shared helpers for starting streaming queries consistently across jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from petalvault.session import configured
from petalvault.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], object]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch and checkpoints after it returns.

    With a trigger ``interval`` such as ``"10 seconds"``, the query runs until stopped. Without one,
    it processes all available data and terminates. A failed batch is replayed with the same batch
    ID, so ``handler`` must be idempotent.
    """
    spark = stream_df.sparkSession
    # Spark disables AQE for stateful streams, but the handler's batch jobs can still use it.
    aqe_config = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), configured(batch_df.sparkSession, aqe_config):
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with configured(spark, _get_state_store_defaults(spark)):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def get_stream_id(spark: SparkSession) -> str:
    """Return the query ID, which is tied to its checkpoint. Only valid inside a batch handler."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str | int]:
    """Return defaults for unset options: off-heap RocksDB state and one partition per core."""
    defaults = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
