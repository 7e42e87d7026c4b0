"""Consumer group offset tracking for a topic."""

from collections.abc import Mapping
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.operators.groups import join_lookup, get_latest_per_group
from petalvault.operators.messages import POSITION_COLUMNS

COMMIT_SCHEMA = (
    "group_name string, partition_no int, next_offset bigint, committed_at timestamp"
)

# The first offset to read in each partition. Omitted partitions start at their earliest offset.
StartOffsets = Mapping[int, int]

_MAX_PUSHDOWN_RANGES = 64


def get_committed_offsets(commits_df: DataFrame) -> DataFrame:
    """Return the last committed ``next_offset`` per group and partition, or the highest on a tie."""
    latest_df = get_latest_per_group(
        commits_df, ["group_name", "partition_no"], ["committed_at", "next_offset"]
    )
    return latest_df.select("group_name", "partition_no", "next_offset")


def get_offset_ranges(deliveries_df: DataFrame) -> DataFrame:
    """Return the ``first_offset`` and ``last_offset`` of each partition."""
    return deliveries_df.groupBy("partition_no").agg(
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )


def start_offset_columns() -> dict[str, Column]:
    """Build ``start_offset`` and ``was_reset`` from a committed offset and its partition's range.

    A missing or out-of-range offset is reset to the earliest offset.
    """
    committed_offset = F.col("next_offset")
    is_valid = committed_offset.isNotNull() & committed_offset.between(
        F.col("first_offset"), _end_offset()
    )
    return {
        "start_offset": F.when(is_valid, committed_offset).otherwise(
            F.col("first_offset")
        ),
        "was_reset": ~is_valid,
    }


def get_offsets_for_time(deliveries_df: DataFrame, timestamp: datetime) -> DataFrame:
    """Return each partition's lowest offset sent at or after ``timestamp`` as ``next_offset``.

    Partitions with no such message fall back to their end offset.
    """
    first_matching_offset = F.min(
        F.when(F.col("sent_at") >= timestamp, F.col("offset_no"))
    )
    ranges_df = deliveries_df.groupBy("partition_no").agg(
        first_matching_offset.alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
    )
    next_offset = F.coalesce("first_offset", _end_offset())
    return ranges_df.select("partition_no", next_offset.alias("next_offset"))


def offsets_to_dataframe(spark: SparkSession, start_offsets: StartOffsets) -> DataFrame:
    """Convert start offsets to a DataFrame of ``partition_no`` and ``next_offset``."""
    columns = [
        pa.array(start_offsets.keys(), pa.int32()),
        pa.array(start_offsets.values(), pa.int64()),
    ]
    return spark.createDataFrame(pa.table(columns, ["partition_no", "next_offset"]))


def filter_unread(deliveries_df: DataFrame, start_offsets: StartOffsets) -> DataFrame:
    """Return the deliveries at or after their partition's start offset.

    The predicate is pushed down to Parquet scans to skip row groups and pages below the start
    offsets. With many partitions, adjacent ones share a pushed-down lower bound and a join
    applies the exact offsets.
    """
    if not start_offsets:
        return deliveries_df
    pruned_df = deliveries_df.filter(_build_pushdown_predicate(start_offsets))
    if len(start_offsets) <= _MAX_PUSHDOWN_RANGES:
        return pruned_df
    joined_df = join_lookup(
        pruned_df,
        offsets_to_dataframe(pruned_df.sparkSession, start_offsets),
        ["partition_no"],
        "left",
        few=True,
    )
    return joined_df.filter("next_offset IS NULL OR offset_no >= next_offset").drop(
        "next_offset"
    )


def get_offsets_to_commit(
    processed_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Return the ``next_offset`` to commit for each partition with processed messages.

    The offset never advances past the first unprocessed message in ``expected_df``.
    """
    end_offsets_df = get_offset_ranges(processed_df).select(
        "partition_no", _end_offset().alias("next_offset")
    )
    if expected_df is None:
        return end_offsets_df
    pending_df = get_offset_ranges(
        expected_df.join(
            processed_df.select(*POSITION_COLUMNS), list(POSITION_COLUMNS), "left_anti"
        )
    )
    commit_offset = F.least("next_offset", "first_offset").alias("next_offset")
    return end_offsets_df.join(pending_df, "partition_no", "left").select(
        "partition_no", commit_offset
    )


def _build_pushdown_predicate(start_offsets: StartOffsets) -> str:
    """Build a SQL predicate from ranges that together cover all partitions.

    If every partition in a range has a start offset, the lowest one is the range's lower bound.
    """
    predicates, tail_predicate = [], "true"
    for batch in batched(
        sorted(start_offsets), -(-len(start_offsets) // _MAX_PUSHDOWN_RANGES)
    ):
        first, last = batch[0], batch[-1]
        if len(batch) == last - first + 1:
            min_offset = min(start_offsets[partition] for partition in batch)
            if tail_predicate != f"partition_no > {first - 1}":
                predicates.append(f"{tail_predicate} AND partition_no < {first}")
            predicates.append(
                f"partition_no BETWEEN {first} AND {last} AND offset_no >= {min_offset}L"
            )
            tail_predicate = f"partition_no > {last}"
    return " OR ".join([*predicates, tail_predicate])


def _end_offset() -> Column:
    return F.coalesce(F.try_add("last_offset", F.lit(1)), "last_offset")
