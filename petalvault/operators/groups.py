"""Skew-tolerant lookup joins, group aggregates and running aggregates.

A plain join or window sends all rows for a key to one task. These operators do so only when the
input is known to be small, and otherwise split large groups across many tasks.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from petalvault.operators import sizing
from petalvault.sources.scratch import materialize, cache_in_scope

# Any key outside the 10,000 most frequent holds under 1/10,000 of the rows and needs no salting.
_MAX_SALTED_KEYS = 10_000

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


class Running(NamedTuple):
    """An aggregate over the rows preceding the current row."""

    kind: Literal["sum", "min", "max"]
    value: Column | str


def is_grouped_by_measure(by: Sequence[str]) -> bool:
    """Check whether ``measure`` is the only grouping key, so there is at most one group per column."""
    return list(by) == ["measure"]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    few: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has few rows per key. The join is null-safe.

    The lookup table is broadcast if ``few`` declares it small, or if its measured size is within
    the broadcast threshold. Otherwise the skewed keys are salted.
    """
    if few:
        return _null_safe_join(rows, F.broadcast(lookup_df), on, how)
    if sizing.is_small(rows):
        return _null_safe_join(
            rows,
            F.broadcast(lookup_df) if sizing.is_small(lookup_df) else lookup_df,
            on,
            how,
        )
    lookup_df, lookup_bytes = sizing.cache_and_measure(lookup_df)
    if lookup_bytes <= sizing.limit(rows, sizing.BROADCAST_BYTES):
        return _null_safe_join(rows, F.broadcast(lookup_df), on, how)
    if rows.isStreaming:
        raise ValueError(
            "a stream's heavy keys are unknown; attach large facts batch by batch"
        )
    return _salted_join(rows, lookup_df, on, how)


def without(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` against the distinct keys in ``keys_df``."""
    flagged_keys_df = keys_df.select(*on, F.lit(True).alias("_listed"))
    return (
        join_lookup(rows, flagged_keys_df, on, "left")
        .filter(F.col("_listed").isNull())
        .drop("_listed")
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row. Each of ``totals`` must be a single aggregate call."""
    if sizing.is_small(rows):
        window = Window.partitionBy(*by)
        return rows.withColumns(
            {name: aggregate.over(window) for name, aggregate in totals.items()}
        )
    group_aggs_df = rows.groupBy(*by).agg(
        *[aggregate.alias(name) for name, aggregate in totals.items()]
    )
    return join_lookup(rows, group_aggs_df, by, few=is_grouped_by_measure(by))


def with_running(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Sequence[Column | str] = (),
    **totals: Running,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group; null for the first row.

    Large or ungrouped input is range-partitioned into slices of similar size. Each slice is
    aggregated independently and merged with the carryover from earlier slices. Range boundaries
    come from a collected sample, so if the ``order`` values are long, use ``slice_by`` to supply a
    coarser sort key that is consistent with ``order``.
    """
    if by and sizing.is_small(rows):
        window = preceding_rows_window(by, order)
        return rows.withColumns(
            {
                name: _AGGREGATES[kind](value).over(window)
                for name, (kind, value) in totals.items()
            }
        )

    # Range boundaries come from a sample, so materialize the slices to keep them stable across reads.
    partitioned_df = rows.repartitionByRange(
        sizing.estimate_task_count(rows), *by, *(slice_by or order)
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*by, "_slice"]
    window = preceding_rows_window(slice_keys, order)
    running_columns = {
        name: _MERGE_FUNCTIONS[kind](
            F.col(f"_carried_{name}"), _AGGREGATES[kind](value).over(window)
        )
        for name, (kind, value) in totals.items()
    }
    return (
        _null_safe_join(
            sliced_df,
            F.broadcast(_compute_slice_carryover(sliced_df, by, totals)),
            slice_keys,
            "left",
        )
        .withColumns(running_columns)
        .drop("_slice", *[f"_carried_{name}" for name in totals])
    )


def earliest(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row of each group by ``order``, using map-side partial aggregation."""
    return _select_one_per_group(rows, by, order, F.min_by)


def get_latest_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order``, using map-side partial aggregation."""
    return _select_one_per_group(rows, by, order, F.max_by)


def _select_one_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in by]
    selected_row = agg_func(F.struct(*value_columns), F.struct(*order))
    return rows.groupBy(*by).agg(selected_row.alias("_row")).select(*by, "_row.*")


def preceding_rows_window(
    by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over the rows before the current one. Use only for groups of bounded size."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_carryover(
    sliced_df: DataFrame, by: Sequence[str], totals: dict[str, Running]
) -> DataFrame:
    """Return at most one carryover row per slice: only its first group can start in an earlier slice."""
    slice_aggs_df = sliced_df.groupBy(*by, "_slice").agg(
        *[
            _AGGREGATES[kind](value).alias(name)
            for name, (kind, value) in totals.items()
        ]
    )
    window = preceding_rows_window(by, ["_slice"])
    carryover_columns = [
        _AGGREGATES[aggregate.kind](name).over(window).alias(f"_carried_{name}")
        for name, aggregate in totals.items()
    ]
    return (
        slice_aggs_df.select(
            *by,
            "_slice",
            *carryover_columns,
            F.count("*").over(window).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
        .drop("_earlier")
    )


def _null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_fact_{name}" for name in on}
    join_condition = reduce(
        and_, [F.col(name).eqNullSafe(F.col(aliases[name])) for name in on]
    )
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*on)
    tasks_needed = F.ceil(F.count("*") / sizing.limit(rows, sizing.ROWS_PER_TASK))
    skewed_keys_df = cache_in_scope(
        rows.groupBy(key_hash.alias("_key_hash"))
        .agg(tasks_needed.alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salt_counts_df = df.withColumn("_key_hash", key_hash).join(
            F.broadcast(skewed_keys_df), "_key_hash", "left"
        )
        return salt_counts_df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    n_salts = F.coalesce("_salts", F.lit(1))
    # Include the input partition ID in the hash so that duplicate rows are also spread across salts.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), F.struct("*")), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    joined_df = _null_safe_join(
        add_salt(rows, row_salt),
        add_salt(lookup_df, exploded_salts),
        [*on, "_salt"],
        how,
    )
    return joined_df.drop("_salt")
