"""Audits of a topic replay: offsets, payload schemas and consumer groups.

Topic partitions may be heavily skewed, so nothing here sorts a whole partition. Offsets are
bucketed into blocks, and only the per-block aggregates are sorted across a partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.json_objects import extract_json_types
from petalvault.operators import messages, positions, redelivery, sizing
from petalvault.operators.groups import (
    Running,
    join_lookup,
    preceding_rows_window,
    with_running,
)

# The number of bit positions in a Spark bitmap.
OFFSETS_PER_BLOCK = 32_768


def detect_schema_drift(
    deliveries: DataFrame, expected_keys: Sequence[str]
) -> DataFrame:
    """Count valid messages by top-level key and JSON type, with the first and last send times."""
    valid = messages.decode(redelivery.each_once(deliveries), expected_keys).filter(
        messages.is_valid()
    )
    return (
        valid.select(
            "sent_at",
            F.inline(
                extract_json_types(F.col("payload").cast("string"), expected_keys)
            ),
        )
        .groupBy("key_name", "json_type")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("expected", F.col("key_name").isin(*expected_keys))
    )


def audit_offsets(
    deliveries: DataFrame, late_seconds: int = 600, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Report each partition's offset range, redeliveries, offset gaps and late messages.

    A message is late if it was sent more than ``late_seconds`` before one at a lower offset.
    """
    offset, sent = F.col("offset_no"), F.col("sent")
    bucketed = deliveries.select(
        "partition_no",
        _block_start_offset("offset_no", block_size).alias("block"),
        offset,
        F.unix_micros("sent_at").alias("sent"),
    )
    block_maxima = bucketed.groupBy("partition_no", "block").agg(
        F.max(offset).alias("offset_no"), F.max(sent).alias("sent")
    )
    preceding_maxima = with_running(
        sizing.materialize_if_expensive(block_maxima),
        ["partition_no"],
        ["block"],
        offset_before=Running("max", offset),
        sent_before=Running("max", sent),
    ).drop("offset_no", "sent")

    preceding_window = preceding_rows_window(["partition_no", "block"], [offset])
    previous_offset = F.greatest("offset_before", F.max(offset).over(preceding_window))
    running_max_sent = F.greatest("sent_before", F.max(sent).over(preceding_window))
    n_messages = F.count("*")
    return (
        bucketed.groupBy("partition_no", "block", "offset_no", "sent")
        .count()
        .join(preceding_maxima.hint("shuffle_hash"), ["partition_no", "block"])
        .withColumns(
            {
                "after_gap": offset - 1 > previous_offset,
                "late": running_max_sent - sent > late_seconds * 1_000_000,
            }
        )
        .groupBy("partition_no")
        .agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            n_messages.alias("n_messages"),
            (F.sum("count") - n_messages).alias("n_redelivered"),
            (F.max(offset) - F.min(offset) - n_messages + 1).alias("n_missing"),
            F.count_if("after_gap").alias("n_gaps"),
            F.count_if("late").alias("n_late"),
        )
    )


def compute_consumer_lag(
    deliveries: DataFrame, commits: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the start offset and unread backlog for each consumer group and partition."""
    ranges = sizing.materialize_if_expensive(positions.get_offset_ranges(deliveries))
    committed = sizing.materialize_if_expensive(
        positions.get_committed_offsets(commits)
    )
    start_offsets = sizing.materialize_if_expensive(
        _assign_partitions_to_groups(
            committed.select("group_name").distinct(),
            ranges,
            sizing.estimate_task_count(deliveries),
        )
        .join(committed, ["group_name", "partition_no"], "left")
        .withColumns(positions.start_offset_columns())
        .select("group_name", "partition_no", "start_offset", "was_reset")
    )
    # In descending offset order, the ranges preceding a start marker are exactly the unread ones.
    markers = start_offsets.withColumn("offset_no", F.col("start_offset"))
    combined = _count_by_offset_range(
        deliveries, start_offsets, block_size
    ).unionByName(markers, allowMissingColumns=True)
    return (
        with_running(
            sizing.materialize_if_expensive(combined),
            ["partition_no"],
            [F.desc("offset_no"), F.asc_nulls_first("group_name")],
            n_unread=Running("sum", "n"),
            oldest_unread=Running("min", "oldest"),
        )
        .filter(F.col("group_name").isNotNull())
        .select(
            *start_offsets.columns,
            F.zeroifnull("n_unread").alias("n_unread"),
            "oldest_unread",
        )
    )


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return commits that rewound a consumer group's offset, causing it to reprocess messages."""
    order_by = ["committed_at", "next_offset"]
    previous_commit = Running("max", F.struct(*order_by))
    return (
        with_running(
            commits.distinct(),
            ["group_name", "partition_no"],
            order_by,
            previous=previous_commit,
        )
        .select(
            *commits.columns, F.col("previous.next_offset").alias("previous_offset")
        )
        .filter("next_offset < previous_offset")
    )


def _block_start_offset(offset_column: str, block_size: int) -> Column:
    return F.col(offset_column) - F.pmod(F.col(offset_column), F.lit(block_size))


def _assign_partitions_to_groups(
    groups: DataFrame, partitions: DataFrame, n_buckets: int
) -> DataFrame:
    """Cross join groups with partitions, using hash buckets to avoid broadcasting either side."""
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))
    partition_bucket = F.pmod(F.hash("partition_no"), F.lit(n_buckets))
    bucketed = partitions.withColumn("tile", partition_bucket)
    return groups.withColumn("tile", all_buckets).join(bucketed, "tile").drop("tile")


def _count_by_offset_range(
    deliveries: DataFrame, start_offsets: DataFrame, block_size: int
) -> DataFrame:
    """Count messages per offset range, choosing ranges so that no start offset splits one.

    A range is a whole block, or a single message if its block contains a start offset. Bitmaps
    count distinct offsets without shuffling the messages.
    """
    start_block = _block_start_offset("start_offset", block_size).alias("block")
    split_blocks = start_offsets.select(
        "partition_no", start_block, F.lit(True).alias("split")
    ).distinct()
    bucketed = deliveries.select(
        "partition_no",
        "offset_no",
        "sent_at",
        _block_start_offset("offset_no", block_size).alias("block"),
    )
    flagged = join_lookup(bucketed, split_blocks, ["partition_no", "block"], "left")
    oldest = F.min("sent_at").alias("oldest")
    offset_bitmap = F.bitmap_construct_agg(F.col("offset_no") - F.col("block"))
    whole_blocks = (
        flagged.filter(F.col("split").isNull())
        .groupBy("partition_no", "block")
        .agg(F.bitmap_count(offset_bitmap).alias("n"), oldest)
        .withColumnRenamed("block", "offset_no")
    )
    single_messages = (
        flagged.filter(F.col("split").isNotNull())
        .groupBy("partition_no", "offset_no")
        .agg(F.lit(1).alias("n"), oldest)
    )
    return whole_blocks.unionByName(single_messages)
