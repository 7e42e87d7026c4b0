"""Consume a topic, write one line per record and optionally commit offsets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.layout import FLOWERS, Layout
from petalvault.operators import messages, positions
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.operators.positions import StartOffsets
from petalvault.sources import folders
from petalvault.sources.incremental import BatchLog
from petalvault.sources.topic import EARLIEST, MessageSource
from petalvault.streaming.backlog import start_message_stream


@dataclass(frozen=True)
class Replay:
    """A handle to a consumer run and its output so far."""

    query: StreamingQuery
    lines_dir: str
    decoded: BatchLog
    at_end: Callable[[], None]

    def finish(self) -> "Replay":
        """Wait for the query to terminate, then commit any deferred offsets."""
        self.query.awaitTermination()
        self.at_end()
        return self

    def handled(self, spark: SparkSession) -> DataFrame:
        """Return every message with its ``sent_at``, ``status``, text values and ``batch_id``."""
        return self.decoded.read_numbered(spark)

    def records(self, spark: SparkSession) -> DataFrame:
        """Return the partition, offset and text values of valid messages."""
        return (
            self.decoded.read(spark)
            .filter(messages.is_valid())
            .drop("sent_at", "status")
        )

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Return the partition, offset and ``status`` of messages that failed to decode."""
        return (
            self.decoded.read(spark)
            .filter(~messages.is_valid())
            .select(*POSITION_COLUMNS, "status")
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return ``first_offset``, ``n_valid`` and ``n_invalid`` for each consumed partition."""
        by_partition = self.decoded.read(spark).groupBy("partition_no")
        return by_partition.agg(
            F.min("offset_no").alias("first_offset"),
            F.count_if(messages.is_valid()).alias("n_valid"),
            F.count_if(~messages.is_valid()).alias("n_invalid"),
        )


def consume(
    spark: SparkSession,
    source: MessageSource,
    output_dir: str,
    layout: Layout = FLOWERS,
    *,
    group: str | None = None,
    commit: bool = False,
    strict: bool = False,
    batch_limit: int | None = None,
    interval: str | None = None,
    echo: Callable[[str], object] | None = None,
) -> Replay:
    """Start a consumer run in a new directory under ``output_dir``.

    Each partition starts at the committed offset of ``group``, falling back to the earliest offset.
    Batches hold at most ``batch_limit`` messages. With ``commit``, offsets are committed after each
    batch, or in :meth:`Replay.finish` if the source delivers out of order. Commits never advance
    past a message that has not been written or quarantined. After a failure, the group reprocesses
    uncommitted messages.

    Invalid messages are quarantined, or fail the run if ``strict`` is set. ``echo`` is called with
    each output line, one partition at a time, which suits console output but not large topics.
    """
    if commit and group is None:
        raise ValueError("only a group can save its positions")
    start_offsets = (
        EARLIEST if group is None else get_start_offsets(spark, source, group)
    )
    run_dir = (
        f"{output_dir}/run-{folders.claim_sequence_number(spark, f'{output_dir}/runs')}"
    )
    lines_dir = f"{run_dir}/lines"
    metadata_ddl = (
        "partition_no int, offset_no bigint, sent_at timestamp, status string"
    )
    decoded_log = BatchLog(
        f"{run_dir}/decoded", f"{metadata_ddl}, {layout.text_schema}"
    )

    def process_batch(df: DataFrame, batch_id: int) -> None:
        decoded_df = decoded_log.write(
            messages.decode(df, layout.columns, strict=strict), batch_id
        )
        lines_df = _lines(decoded_df, layout.columns)
        lines_df.write.mode("overwrite").text(f"{lines_dir}/batch_id={batch_id}")
        if echo:
            for (line,) in lines_df.toLocalIterator():
                echo(line)
        if commit and source.in_offset_order:
            source.commits.save(group, positions.get_offsets_to_commit(decoded_df))

    def commit_deferred_offsets() -> None:
        if commit and not source.in_offset_order:
            expected_df = source.read(spark, start_offsets).select(*POSITION_COLUMNS)
            source.commits.save(
                group,
                positions.get_offsets_to_commit(decoded_log.read(spark), expected_df),
            )

    checkpoint_dir = f"{run_dir}/progress"
    query = start_message_stream(
        spark,
        source,
        process_batch,
        checkpoint_dir,
        starts=start_offsets,
        limit=batch_limit,
        interval=interval,
    )
    return Replay(query, lines_dir, decoded_log, commit_deferred_offsets)


def get_start_offsets(
    spark: SparkSession, source: MessageSource, group: str
) -> StartOffsets:
    """Return the offsets ``group`` would resume from, collecting one per partition."""
    commits_df = source.commits.read(spark).filter(F.col("group_name") == group)
    offsets_df = positions.get_committed_offsets(commits_df).select(
        "partition_no", "next_offset"
    )
    return source.usable(spark, dict(offsets_df.collect()))


def get_backlog_size(spark: SparkSession, source: MessageSource, group: str) -> int:
    """Return the number of messages ``group`` has yet to read (its consumer lag)."""
    pending_df = source.read(spark, get_start_offsets(spark, source, group))
    return source.each_once(pending_df.select(*POSITION_COLUMNS)).count()


def seek_to_timestamp(
    spark: SparkSession, source: MessageSource, group: str, timestamp: datetime
) -> None:
    """Seek ``group`` backward or forward to ``timestamp``. Other groups are unaffected.

    Each partition is reset to its first message sent at or after ``timestamp``, or to its end.
    The group then reads every later offset, including those with an earlier or null timestamp.
    """
    if timestamp.tzinfo is None:
        raise ValueError("the time needs a zone")
    source.commits.save(group, source.positions_at(spark, timestamp))


def _lines(decoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    valid_df = decoded_df.filter(messages.is_valid()).sortWithinPartitions(
        *POSITION_COLUMNS
    )
    return valid_df.select(messages.display_line(columns).alias("line_text"))
