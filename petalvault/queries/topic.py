"""Queries that publish to a topic, and consume, audit and monitor the recorded topic."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.audits import topic as audit
from petalvault.audits.republished import find_republished_bursts
from petalvault.layout import FLOWERS
from petalvault.operators import messages
from petalvault.operators.boxplot import compute_measure_fences
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.plans import publish
from petalvault.queries.workspace import CURRENT_KEY, read_decrypted_measures
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table, read_tables, table_path
from petalvault.sources.topic import DeliveryLog, FolderTopic, KafkaTopic, Topic
from petalvault.streaming import monitors
from petalvault.streaming.consumer import get_backlog_size, consume, seek_to_timestamp

CONSUMER_GROUP = "herbarium"
REPLAYING_GROUP = "archive"
REPLAY_TIME = datetime(2025, 3, 16, tzinfo=UTC)
REPLAY_BATCHES = 4
TRIAL_TOPIC = "petalvault-trial"


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every decryptable row of the table, and return the payloads and decoded values."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    _publish(spark, data_dir, topic)
    decoded_df = messages.decode(topic.read(spark), FLOWERS.columns, strict=True)
    return decoded_df.select(F.col("payload").cast("string"), *FLOWERS.columns)


def live_broker_delivery(spark: SparkSession, data_dir: str, servers: str) -> DataFrame:
    """Publish the table to Kafka and return the records read by an independent, running consumer.

    Uses the ``petalvault-trial`` topic. This requires a live broker at ``servers``, so it is
    excluded from the snapshot-only queries.
    """
    topic = KafkaTopic(servers, TRIAL_TOPIC)
    consumer = consume(
        spark,
        topic,
        create_scratch_folder(spark, "consumer"),
        interval="500 milliseconds",
    )
    try:
        _publish(spark, data_dir, topic)
        consumer.query.processAllAvailable()
    finally:
        consumer.query.stop()
    return consumer.records(spark)


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated messages from the earliest offset, with their raw payloads."""
    source = _open_delivery_log(data_dir)
    return source.each_once(source.read(spark))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed row, with a ``status`` that flags decoding failures."""
    decoded_df = messages.decode_records(topic_replay(spark, data_dir), FLOWERS)
    return decoded_df.select(*POSITION_COLUMNS, "status", *FLOWERS.columns)


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the earliest offset, and return a display line for each valid message."""
    consumer = consume(
        spark, _open_delivery_log(data_dir), create_scratch_folder(spark, "consumer")
    ).finish()
    line = messages.display_line(FLOWERS.columns)
    return consumer.records(spark).select(*POSITION_COLUMNS, line.alias("line_text"))


def consume_topic_as_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from a consumer group's committed offsets, and return the newly consumed records."""
    folder = create_scratch_folder(spark, "consumer")
    return (
        consume(spark, _open_delivery_log(data_dir), folder, group=CONSUMER_GROUP)
        .finish()
        .records(spark)
    )


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seek a consumer group to a timestamp and consume its backlog in four bounded batches.

    Returns every message in the backlog with a validity flag and its batch number.
    """
    source = DeliveryLog(
        table_path(data_dir, "topic_messages"), create_scratch_folder(spark, "commits")
    )
    seek_to_timestamp(spark, source, REPLAYING_GROUP, REPLAY_TIME)
    batch_limit = max(
        math.ceil(get_backlog_size(spark, source, REPLAYING_GROUP) / REPLAY_BATCHES), 1
    )
    folder = create_scratch_folder(spark, "consumer")
    consumer = consume(
        spark, source, folder, group=REPLAYING_GROUP, batch_limit=batch_limit
    ).finish()
    return consumer.handled(spark).select(
        *POSITION_COLUMNS,
        "sent_at",
        messages.is_valid().alias("is_valid"),
        *FLOWERS.columns,
        F.col("batch_id").alias("batch_no"),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload keys and value types that producers send, and when each first appeared."""
    return audit.detect_schema_drift(
        read_table(spark, data_dir, "topic_messages"), FLOWERS.columns
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset gaps, redeliveries and late messages per partition."""
    return audit.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition, from the offset it would resume at."""
    return audit.compute_consumer_lag(
        *read_tables(spark, data_dir, "topic_messages", "offset_commits")
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how far consumer groups rewound their offsets, to explain duplicate reads."""
    return audit.find_offset_rewinds(read_table(spark, data_dir, "offset_commits"))


def topic_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message counts, bytes, invalid message counts and mean petal width."""
    folder = create_scratch_folder(spark, "hourly")
    hourly_stats = monitors.hourly_stats(
        spark, _open_delivery_log(data_dir), FLOWERS, "petal_width", folder
    )
    return hourly_stats.caught_up()


def topic_publish_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify publishing runs by sessionizing each partition's messages into bursts."""
    slots = monitors.activity_slots(
        spark, _open_delivery_log(data_dir), create_scratch_folder(spark, "slots")
    )
    return monitors.merge_slots_into_bursts(slots.caught_up())


def republished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts that duplicate an earlier burst's records, each with its earliest match."""
    return find_republished_bursts(
        read_table(spark, data_dir, "topic_messages"), FLOWERS.columns
    )


def stream_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate daily quartiles of each measure without storing every value."""
    folder = create_scratch_folder(spark, "quartiles")
    return monitors.daily_quartiles(
        spark, _open_delivery_log(data_dir), FLOWERS, folder
    ).caught_up()


def topic_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each measure in a message that falls outside the stored table's IQR fences."""
    fences = compute_measure_fences(
        read_decrypted_measures(spark, data_dir), FLOWERS.measures
    )
    folder = create_scratch_folder(spark, "alerts")
    alerts = monitors.OutlierAlerts(
        _open_delivery_log(data_dir), fences, FLOWERS, folder
    )
    alerts.start(spark).awaitTermination()
    return alerts.read(spark)


def _open_delivery_log(data_dir: str) -> DeliveryLog:
    commits_path = table_path(data_dir, "offset_commits")
    return DeliveryLog(table_path(data_dir, "topic_messages"), commits_path)


def _publish(spark: SparkSession, data_dir: str, topic: Topic) -> None:
    encrypted_df = read_table(spark, data_dir, "encrypted_rows")
    withheld_dir = create_scratch_folder(spark, "withheld")
    publish.publish_table(
        encrypted_df, CURRENT_KEY, topic, FLOWERS.columns, withheld_dir=withheld_dir
    )
