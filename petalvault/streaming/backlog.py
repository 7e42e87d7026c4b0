"""Stream a topic from given offsets with a bounded number of messages per batch.

The Kafka connector limits batch size by offsets. Spark's file source can only read whole files,
which may hold any number of messages. For file-backed sources, the stream therefore reads only the
offsets of new messages and splits them into batches. Each batch then fetches its payloads, scanning
only the relevant files and offset range.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.operators.groups import Running, with_running
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.operators.positions import StartOffsets
from petalvault.operators.tally import RowMetrics
from petalvault.sources.scratch import materialize, create_scratch_folder, scratch_scope
from petalvault.sources.topic import ParquetMessageSource, MessageSource
from petalvault.streaming import runner


def start_message_stream(
    spark: SparkSession,
    source: MessageSource,
    handler: runner.BatchHandler,
    checkpoint_dir: str,
    *,
    starts: StartOffsets,
    limit: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each message from ``starts`` onward to ``handler`` once, at most ``limit`` per batch.

    Without a limit, batches are sized to roughly one task per core. With a limit, pending messages
    are delivered in ascending offset order. ``checkpoint_dir`` must be new.
    """
    if limit is not None and limit < 1:
        raise ValueError("a batch needs room for at least one message")
    if limit is None or not isinstance(source, ParquetMessageSource):
        deliveries_df = source.stream(spark, starts, limit)
        return runner.start(
            source.each_once(deliveries_df), handler, checkpoint_dir, interval
        )

    batch_ids = count()

    def process_backlog(pending_df: DataFrame, _: int) -> None:
        for batch_offsets_df in _split_into_batches(pending_df, limit):
            with scratch_scope():
                handler(
                    source.each_once(source.fetch(batch_offsets_df, starts)),
                    next(batch_ids),
                )

    offsets_df = source.each_once(source.arrivals(spark, starts))
    return runner.start(offsets_df, process_backlog, checkpoint_dir, interval)


def _split_into_batches(offsets_df: DataFrame, limit: int) -> Iterator[DataFrame]:
    """Yield separately stored batches of at most ``limit`` rows, in ascending offset order."""
    spark = offsets_df.sparkSession
    metrics = RowMetrics()
    pending_df = materialize(metrics.watch(offsets_df))
    if metrics["rows"] <= limit:
        yield from [pending_df] if metrics["rows"] else []
        return
    numbered_df = with_running(
        pending_df, [], POSITION_COLUMNS[::-1], before=Running("sum", F.lit(1))
    )
    batched_df = numbered_df.selectExpr(
        *pending_df.columns, f"zeroifnull(before) DIV {int(limit)} AS batch"
    )
    scratch_dir = create_scratch_folder(spark, "backlog")
    batched_df.write.mode("append").partitionBy("batch").parquet(scratch_dir)
    for batch_id in range(-(-metrics["rows"] // limit)):
        yield spark.read.schema(pending_df.schema).parquet(
            f"{scratch_dir}/batch={batch_id}"
        )
