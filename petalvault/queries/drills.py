"""Recovery drills: stop or crash a stream on purpose, restart it, and return its output."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.layout import FLOWERS
from petalvault.operators import messages, positions, sizing
from petalvault.operators.encryption import decrypt, decrypt_typed
from petalvault.operators.groups import Running, join_lookup, with_running
from petalvault.operators.records import ARRIVAL_ORDER, LINE_SCHEMA
from petalvault.queries.workspace import (
    CURRENT_KEY,
    create_scratch_settings,
    get_files_per_trigger,
)
from petalvault.sources import folders
from petalvault.sources.landing import RecordedLanding
from petalvault.sources.scratch import materialize, create_scratch_folder
from petalvault.sources.snapshot import read_table, read_tables, table_path
from petalvault.sources.topic import DeliveryLog, FolderTopic
from petalvault.streaming.archive import MessageArchive
from petalvault.streaming.consumer import consume
from petalvault.streaming.history import History
from petalvault.streaming.watcher import Watcher

log = logging.getLogger(__name__)


class PlannedCrashError(RuntimeError):
    """A failure injected by a recovery drill."""


class UnreachableTopic(FolderTopic):
    """A topic that fails every send."""

    def send(self, payloads: DataFrame, send_id: str | None = None) -> int:
        raise PlannedCrashError("the topic is unreachable")


class CrashingHistory(History):
    """A history writer that fails after writing a batch, before the checkpoint is committed."""

    def add_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        super().add_batch(lines_df, batch_id)
        raise PlannedCrashError(f"stopped after writing batch {batch_id}")


@contextmanager
def surviving_planned_crash() -> Iterator[None]:
    """Suppress a stream failure caused by :class:`PlannedCrashError` and re-raise any other.

    A stream with no input never reaches the injected failure, so the drill then proves nothing.
    """
    try:
        yield
    except StreamingQueryException as exc:
        if PlannedCrashError.__name__ not in str(exc):
            raise
        log.info("the stream crashed as planned")
    else:
        log.warning("the stream never reached the planned crash")


def stream_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the watcher halfway, build a file backlog, crash it before publishing, and restart it.

    Returns the messages on the topic, each with the ``run_no`` that published it.
    """
    files_df, lines_df = read_tables(spark, data_dir, "landing_files", "landing_lines")
    earlier_df, later_df = _split_by_arrival_order(files_df)
    settings = create_scratch_settings(spark)
    arrivals_dir = create_scratch_folder(spark, "arrivals")
    landing = RecordedLanding(
        lines_df,
        arrivals_dir,
        files_per_trigger=get_files_per_trigger(files_df, batches=4),
    )

    landing.deliver(earlier_df)
    Watcher(landing, settings).catch_up(spark)
    (last_offset,) = settings.topic.read(spark).agg(F.max("offset_no")).first()

    landing.deliver(later_df)
    failing_settings = replace(settings, topic=UnreachableTopic(settings.topic.path))
    with surviving_planned_crash():
        Watcher(landing, failing_settings).catch_up(spark)
    Watcher(landing, settings).catch_up(spark)

    run_no = F.when(F.col("offset_no") <= last_offset, 1).otherwise(2)
    published_df = messages.decode_records(settings.topic.read(spark), FLOWERS)
    return published_df.select(run_no.alias("run_no"), *FLOWERS.columns)


def stream_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed lines into the history table, replaying a batch after a crash."""
    files_path = table_path(data_dir, "landing_files")
    lines_df = read_table(spark, data_dir, "landing_lines")
    feed_dir = create_scratch_folder(spark, "feed")
    history_dir = create_scratch_folder(spark, "history")
    stream_df = folders.stream_parquet(spark, feed_dir, LINE_SCHEMA)
    before_crash_df, after_crash_df = lines_df.randomSplit([0.2, 0.8], seed=0)

    before_crash_df.write.mode("append").parquet(feed_dir)
    with surviving_planned_crash():
        CrashingHistory(files_path, history_dir, CURRENT_KEY).start(
            stream_df
        ).awaitTermination()
    after_crash_df.write.mode("append").parquet(feed_dir)
    history = History(files_path, history_dir, CURRENT_KEY)
    history.start(stream_df).awaitTermination()
    return decrypt_typed(
        sizing.spread(history.read(spark)), CURRENT_KEY, FLOWERS.schema
    )


def archive_topic_encrypted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic with a restart partway through, then read and decrypt the archive.

    Deliveries are split randomly between the two runs, so some duplicates arrive after the restart.
    """
    feed = DeliveryLog(create_scratch_folder(spark, "feed"))
    archive = MessageArchive(create_scratch_folder(spark, "archive"), CURRENT_KEY)
    for deliveries_df in read_table(spark, data_dir, "topic_messages").randomSplit(
        [0.5, 0.5], seed=0
    ):
        deliveries_df.write.mode("append").parquet(feed.path)
        archive.start(spark, feed).awaitTermination()
    return decrypt(
        sizing.spread(archive.read(spark)), CURRENT_KEY, FLOWERS.columns, strict=True
    )


def consume_and_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one consumer group on half the topic, resume it on the rest, then run a second group.

    Returns a summary of what each run consumed per partition, with the offset it committed.
    """
    earlier_df, later_df = _split_by_offset(
        read_table(spark, data_dir, "topic_messages")
    )
    topic = DeliveryLog(
        create_scratch_folder(spark, "feed"), create_scratch_folder(spark, "commits")
    )
    earlier_df.write.mode("append").parquet(topic.path)
    run_reports = [_run_consumer_and_commit(spark, topic, 1, "herbarium")]
    later_df.write.mode("append").parquet(topic.path)
    run_reports.append(_run_consumer_and_commit(spark, topic, 2, "herbarium"))
    run_reports.append(_run_consumer_and_commit(spark, topic, 3, "dashboard"))
    return reduce(DataFrame.unionByName, run_reports)


def _run_consumer_and_commit(
    spark: SparkSession, topic: DeliveryLog, run_no: int, group: str
) -> DataFrame:
    replay = consume(
        spark, topic, create_scratch_folder(spark, "consumer"), group=group, commit=True
    )
    summary_df = replay.finish().summary(spark)
    committed_df = positions.get_committed_offsets(topic.commits.read(spark)).filter(
        F.col("group_name") == group
    )
    report_df = summary_df.join(committed_df, "partition_no").withColumn(
        "run_no", F.lit(run_no)
    )
    return materialize(
        report_df.select("run_no", "group_name", *summary_df.columns, "next_offset")
    )


def _split_by_offset(deliveries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    group_keys = ["partition_no"]
    offsets_df = materialize(
        deliveries_df.select(*messages.POSITION_COLUMNS).distinct()
    )
    ranked_df = with_running(
        offsets_df, group_keys, ["offset_no"], before=Running("sum", F.lit(1))
    )
    with_counts_df = join_lookup(
        ranked_df,
        offsets_df.groupBy(*group_keys).agg(F.count("*").alias("n")),
        group_keys,
    )
    midpoints_df = with_counts_df.filter("zeroifnull(before) = n div 2").selectExpr(
        *group_keys, "offset_no AS middle"
    )
    joined_df = join_lookup(deliveries_df, materialize(midpoints_df), group_keys)
    is_earlier = F.col("offset_no") < F.col("middle")
    return joined_df.filter(is_earlier).drop("middle"), joined_df.filter(
        ~is_earlier
    ).drop("middle")


def _split_by_arrival_order(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    ranked_df = with_running(
        files_df, [], ARRIVAL_ORDER, before=Running("sum", F.lit(1))
    )
    is_earlier = F.zeroifnull("before") < files_df.count() // 2
    return ranked_df.filter(is_earlier).drop("before"), ranked_df.filter(
        ~is_earlier
    ).drop("before")
