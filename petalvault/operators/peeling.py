"""Iterative IQR outlier removal, repeated until no outliers remain.

The values left after each round are a contiguous range of the sorted values, so each group is
sorted once and a round only updates the range bounds. Low-cardinality groups run all their rounds
in a single task. Larger groups stay distributed and are processed together, one round at a time.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.operators import sizing
from petalvault.operators.boxplot import FENCE_FACTOR, quartiles
from petalvault.operators.groups import join_lookup, with_group_aggregates
from petalvault.operators.values import with_cumulative_counts
from petalvault.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUND_COLUMNS = {
    "round_no": "int",
    "n": "bigint",
    "q1": "double",
    "q3": "double",
    "min_cm": "double",
    "max_cm": "double",
    "n_removed": "bigint",
}
_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def peel_outliers(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Iteratively remove outliers from value counts and return one row per group and round.

    Each row has ``round_no``, ``n_removed``, and the ``n``, ``q1``, ``q3``, ``min_cm`` and
    ``max_cm`` at the start of the round. A group's last round is the first one that removes
    nothing. There is no iteration limit.
    """
    if sizing.is_small(counts):
        return _peel_within_tasks(counts, group_cols)
    sized_df = with_group_aggregates(counts, group_cols, n_distinct=F.count("*"))
    fits_in_task = F.col("n_distinct") <= sizing.limit(counts, sizing.ROWS_PER_TASK)
    small_group_rounds = _peel_within_tasks(sized_df.filter(fits_in_task), group_cols)
    large_group_rounds = _peel_across_tasks(
        materialize(sized_df.filter(~fits_in_task).drop("n_distinct")), group_cols
    )
    return reduce(DataFrame.unionByName, large_group_rounds, small_group_rounds)


def _peel_within_tasks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _ROUND_COLUMNS.items())
    rounds_udf = F.arrow_udf(_peel_groups, f"array<struct<{fields}>>")
    sorted_counts = F.sort_array(F.collect_list(F.struct("value", "n")))
    return (
        counts.groupBy(*group_cols)
        .agg(sorted_counts.alias("counts"))
        .select(
            *group_cols, F.inline(rounds_udf(F.col("counts.value"), F.col("counts.n")))
        )
    )


def _peel_groups(values: pa.Array, counts: pa.Array) -> pa.Array:
    row_type = pa.struct(
        {name: _ARROW_TYPES[dtype] for name, dtype in _ROUND_COLUMNS.items()}
    )
    groups = zip(values, counts, strict=True)
    rounds = [
        list(_iter_peeling_rounds(v.values.to_numpy(), n.values.to_numpy()))
        for v, n in groups
    ]
    return pa.array(rounds, pa.list_(row_type))


def _iter_peeling_rounds(values: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    cum_counts = np.concatenate([[0], np.cumsum(counts)])

    def interpolate_quantile(rank: float, offset: int) -> float:
        ranks = [offset + math.floor(rank), offset + math.ceil(rank)]
        lower, upper = values[np.searchsorted(cum_counts, ranks, side="right") - 1]
        return lower + (upper - lower) * (rank - math.floor(rank))

    start, stop = 0, len(values)
    for round_no in count(1):
        n = cum_counts[stop] - cum_counts[start]
        q1, q3 = (
            interpolate_quantile(q * (n - 1), cum_counts[start]) for q in (0.25, 0.75)
        )
        fence_margin = FENCE_FACTOR * (q3 - q1)
        inlier_start = max(
            start, np.searchsorted(values, q1 - fence_margin, side="left")
        )
        inlier_stop = min(
            stop, np.searchsorted(values, q3 + fence_margin, side="right")
        )
        n_inliers = cum_counts[inlier_stop] - cum_counts[inlier_start]
        yield round_no, n, q1, q3, values[start], values[stop - 1], n - n_inliers
        if not 0 < n_inliers < n:
            return
        start, stop = inlier_start, inlier_stop


def _peel_across_tasks(
    counts: DataFrame, group_cols: Sequence[str]
) -> Iterator[DataFrame]:
    if counts.isEmpty():
        return
    value = F.col("value")
    below = F.col("below")
    n = F.col("n")
    cum_counts_df = materialize(
        with_cumulative_counts(counts, group_cols).drop("total")
    )
    active_ranges_df = counts.groupBy(*group_cols).agg(
        F.lit(0).alias("skipped"), F.sum(n).alias("total")
    )
    for round_no in count(1):
        remaining_df = (
            join_lookup(cum_counts_df, active_ranges_df, group_cols)
            .withColumn("below", below - F.col("skipped"))
            .filter(below.between(0, F.col("total") - 1))
        )
        is_low_outlier = value < F.col("fence_lo")
        is_high_outlier = value > F.col("fence_hi")
        round_stats_df = materialize(
            join_lookup(
                remaining_df,
                quartiles(remaining_df, group_cols).drop("total"),
                group_cols,
            )
            .groupBy(*group_cols, "skipped", "q1", "q3")
            .agg(
                F.lit(round_no).alias("round_no"),
                F.sum(n).alias("n"),
                F.min(value).alias("min_cm"),
                F.max(value).alias("max_cm"),
                F.sum(F.when(is_low_outlier, n).otherwise(0)).alias("n_low"),
                F.sum(F.when(is_low_outlier | is_high_outlier, n).otherwise(0)).alias(
                    "n_removed"
                ),
            )
        )
        yield round_stats_df.select(*group_cols, *_ROUND_COLUMNS)
        active_ranges_df = round_stats_df.filter(
            F.col("n_removed").between(1, n - 1)
        ).select(
            *group_cols,
            (F.col("skipped") + F.col("n_low")).alias("skipped"),
            (n - F.col("n_removed")).alias("total"),
        )
        if active_ranges_df.isEmpty():
            return
