"""Compute exact box plot statistics from value counts.

Quartiles interpolate linearly between neighbouring ranks (type 7 in Hyndman and Fan, 1996), and
the fences lie 1.5 interquartile ranges outside the box (Tukey, 1977). Spark's ``percentile`` would
hold all distinct values of a group in one task's memory; ranking the value counts does not.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import finite_or_null
from petalvault.operators import sizing
from petalvault.operators.groups import (
    join_lookup,
    preceding_rows_window,
    is_grouped_by_measure,
    with_group_aggregates,
)
from petalvault.operators.values import with_cumulative_counts, value_counts
from petalvault.sources.scratch import (
    compute_and_release,
    cache_in_scope,
    scratch_scope,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_PARTS = ("whisker_lo", *QUARTILES, "whisker_hi")
FENCE_FACTOR = 1.5

# The zero-based rank of each quartile, and the integer ranks on either side of it.
_QUARTILE_RANKS = {
    name: f"({quantile}D * (total - 1))" for name, quantile in QUARTILES.items()
}
_NEIGHBOUR_RANKS = {
    f"{name}_{rounding}": f"{rounding}({rank})"
    for name, rank in _QUARTILE_RANKS.items()
    for rounding in ("floor", "ceil")
}
_INSIDE_FENCES = "value BETWEEN fence_lo AND fence_hi"
_BOX_PART_EXPRS = {
    "whisker_lo": f"least(max(q1), min(if({_INSIDE_FENCES}, value, NULL)))",
    **{name: f"max({name})" for name in QUARTILES},
    "whisker_hi": f"greatest(max(q3), max(if({_INSIDE_FENCES}, value, NULL)))",
}
# The range of doubles spans about 1M coarse buckets, each with about 4M fine buckets of about 4M
# doubles each. This bounds the window partition size at every level, regardless of the input.
_BUCKETS_PER_OCTAVE = (2**8, 2**30)


class Fences(NamedTuple):
    """Outlier thresholds. Values strictly below ``low`` or above ``high`` are outliers."""

    low: float
    high: float


def compute_box_stats(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, the quartiles, ``whisker_lo``, ``whisker_hi`` and ``n_outliers`` per group.

    A whisker ends at the furthest value on or inside its fence, but never inside the box.
    """
    agg_exprs = [
        "sum(n) AS n",
        *[
            f"{_BOX_PART_EXPRS[name]} AS {name}"
            for name in (*QUARTILES, "whisker_lo", "whisker_hi")
        ],
        f"sum(if({_INSIDE_FENCES}, 0, n)) AS n_outliers",
    ]
    return _with_fences(counts_df, by).groupBy(*by).agg(*map(F.expr, agg_exprs))


def compute_measure_box_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run :func:`compute_box_stats` for each measure, leaving no input values cached."""
    return compute_and_release(
        lambda: compute_box_stats(value_counts(df, measures), ["measure"])
    )


def compute_box_parts(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the whiskers, quartiles and outliers as rows of ``part``, ``value`` and ``n``."""
    map_entries = ", ".join(f"'{name}', {_BOX_PART_EXPRS[name]}" for name in BOX_PARTS)
    # Inliers form one group, which yields the whiskers and quartiles; each outlier value is its own group.
    return (
        _with_fences(counts_df, by)
        .withColumn("outlier", F.expr(f"if({_INSIDE_FENCES}, NULL, value)"))
        .groupBy(*by, "outlier")
        .agg(
            F.expr(
                f"if(outlier IS NULL, map({map_entries}), map('outlier', outlier)) AS parts"
            ),
            F.expr("if(outlier IS NULL, max(total), sum(n)) AS n"),
        )
        .select(*by, F.explode("parts").alias("part", "value"), "n")
    )


def quartiles(ranked_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ranked value counts to one row per group, with ``total``, quartiles and fences."""
    neighbour_aggs = [
        aggregate.alias(name) for name, aggregate in _neighbours().items()
    ]
    neighbours_df = ranked_counts_df.groupBy(*by, "total").agg(*neighbour_aggs)
    return _with_quartiles_and_fences(neighbours_df).drop(*_NEIGHBOUR_RANKS)


def compute_measure_fences(df: DataFrame, measures: Sequence[str]) -> dict[str, Fences]:
    """Return the fences of each measure that has finite values. Collects one row per measure."""
    by = ["measure"]
    with scratch_scope():
        quartile_rows = quartiles(
            _find_quartile_candidates(value_counts(df, measures), by), by
        ).collect()
    return {
        row["measure"]: Fences(row["fence_lo"], row["fence_hi"])
        for row in quartile_rows
    }


def find_outliers(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`find_outlier_cells` with fences computed from ``df``.

    The input is scanned twice, for the fences and then for the cells, to avoid caching its rows.
    """
    return find_outlier_cells(df, measures, compute_measure_fences(df, measures), keep)


def is_outlier(fences: Mapping[str, Fences]) -> Column:
    """Check whether any measure in the row is finite and outside its fences."""
    sides = [
        _outlier_side(name, measure_fences) for name, measure_fences in fences.items()
    ]
    return F.coalesce(*sides, F.lit(None)).isNotNull()


def find_outlier_cells(
    df: DataFrame,
    measures: Sequence[str],
    fences: Mapping[str, Fences],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per outlier cell: the ``keep`` columns, ``measure``, ``value`` and ``side``."""
    cells = [
        F.struct(
            F.lit(name).alias("measure"),
            named(name).alias("value"),
            _outlier_side(name, fences.get(name)).alias("side"),
        )
        for name in measures
    ]
    return df.select(*keep, F.inline(F.array(*cells))).filter("side IS NOT NULL")


def _outlier_side(measure: str, fences: Fences | None) -> Column:
    if fences is None:
        return F.lit(None).cast("string")
    value = finite_or_null(named(measure))
    return F.when(value < fences.low, "low").when(value > fences.high, "high")


def _with_fences(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    if sizing.is_small(counts_df):
        return _with_quartiles_and_fences(
            with_group_aggregates(
                with_cumulative_counts(counts_df, by), by, **_neighbours()
            )
        )
    return join_lookup(
        counts_df,
        quartiles(_find_quartile_candidates(counts_df, by), by),
        by,
        few=is_grouped_by_measure(by),
    )


def _find_quartile_candidates(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ranked value counts that cover the quartile ranks, avoiding a full sort.

    A histogram over narrow buckets locates the target ranks, and only those buckets' values are kept.
    If any of them has too many values for one task, they are all split into finer buckets.
    """
    if sizing.is_small(counts_df):
        return with_cumulative_counts(counts_df, by)
    ranks = _NEIGHBOUR_RANKS.values()
    contains_target_rank = " OR ".join(
        f"{rank} - below BETWEEN 0 AND n - 1" for rank in ranks
    )
    candidates_df = counts_df.selectExpr("*", "0L AS below", "BIGINT(NULL) AS total")
    for n_buckets in _BUCKETS_PER_OCTAVE:
        magnitude = f"floor({n_buckets}L * log2(abs(value))) + {1100 * n_buckets}L"
        bucketed_df = candidates_df.selectExpr(
            "*", f"zeroifnull(BIGINT(signum(value)) * ({magnitude})) AS band"
        )
        histogram_df = bucketed_df.groupBy(*by, "below", "total", "band").agg(
            F.sum("n").alias("n"), F.count("*").alias("n_values")
        )
        target_buckets_df = cache_in_scope(
            _rank_within_buckets(histogram_df, by, "band").filter(contains_target_rank)
        )
        offsets_df = target_buckets_df.drop("n", "n_values")
        values_df = bucketed_df.drop("below", "total")
        candidates_df = join_lookup(
            values_df, offsets_df, [*by, "band"], few=is_grouped_by_measure(by)
        ).drop("band")
        if target_buckets_df.filter(
            F.col("n_values") > sizing.limit(counts_df, sizing.ROWS_PER_TASK)
        ).isEmpty():
            break
    return _rank_within_buckets(candidates_df, by, "value")


def _rank_within_buckets(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Refine ``below`` from the bucket's shared offset to a cumulative count for each row."""
    bucket_keys = [*by, "below"]
    return df.withColumns(
        {
            "below": F.col("below")
            + F.zeroifnull(
                F.sum("n").over(preceding_rows_window(bucket_keys, [order]))
            ),
            "total": F.coalesce(
                "total", F.sum("n").over(Window.partitionBy(*bucket_keys))
            ),
        }
    )


def _neighbours() -> dict[str, Column]:
    """Build aggregates for the values at the floor and ceiling of each quartile's rank."""
    return {
        name: F.expr(f"max(if(below <= {rank}, value, NULL))")
        for name, rank in _NEIGHBOUR_RANKS.items()
    }


def _with_quartiles_and_fences(df: DataFrame) -> DataFrame:
    quartile_exprs = [
        f"{name}_floor + ({name}_ceil - {name}_floor) * ({rank} - floor({rank})) AS {name}"
        for name, rank in _QUARTILE_RANKS.items()
    ]
    fence_offset = f"{FENCE_FACTOR}D * (q3 - q1)"
    quartiles_df = df.selectExpr("*", *quartile_exprs)
    return quartiles_df.selectExpr(
        "*", f"q1 - {fence_offset} AS fence_lo", f"q3 + {fence_offset} AS fence_hi"
    )
