"""Profiling statistics for the measures, over the whole table and per source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import finite_or_null, is_finite
from petalvault.operators import sizing
from petalvault.operators.boxplot import QUARTILES, is_outlier, compute_measure_fences
from petalvault.operators.groups import join_lookup
from petalvault.operators.values import (
    unpivot_finite_measures,
    unpivot_measures,
    with_cumulative_counts,
    value_counts,
)

# This accuracy limits the quantile sketch's relative rank error to 0.1%.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers have a standard error of 0.8%, so 5% is six standard errors.
_HLL_PRECISION = 14


def profile_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count each measure's null, NaN and infinite values and summarize its finite values."""
    value = F.col("value")
    stats_df = (
        unpivot_measures(df, measures)
        .withColumn("finite", finite_or_null(value))
        .groupBy("measure")
        .agg(
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(F.isnan(value)).alias("n_nan"),
            F.count_if(~F.isnan(value) & ~is_finite(value)).alias("n_infinite"),
            F.count("finite").alias("n_finite"),
            F.count_distinct("finite").alias("n_distinct"),
            F.min("finite").alias("min_cm"),
            F.max("finite").alias("max_cm"),
            F.avg("finite").alias("mean_cm"),
            F.stddev_samp("finite").alias("stddev_cm"),
        )
    )
    measure_names_df = df.sparkSession.tvf.explode(F.lit(list(measures))).toDF(
        "measure"
    )
    count_cols = [name for name in stats_df.columns if name.startswith("n_")]
    return measure_names_df.join(F.broadcast(stats_df), "measure", "left").fillna(
        0, count_cols
    )


def compute_outlier_rates(
    df: DataFrame, measures: Sequence[str], source_col: str
) -> DataFrame:
    """Compute the fraction of rows per source with a measure outside the global IQR fences."""
    fences = compute_measure_fences(df, measures)
    return (
        df.groupBy(source_col)
        .agg(
            F.count("*").alias("n_kept"),
            F.count_if(is_outlier(fences)).alias("n_outlying"),
        )
        .withColumn("outlier_share", F.col("n_outlying") / F.col("n_kept"))
    )


def compute_drift(df: DataFrame, measures: Sequence[str], source_col: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` to the whole table per source and measure.

    A source's empirical CDF is constant between its own values and the pooled CDF is monotonic, so
    the largest difference is at or just below a source value. Only those points are evaluated.
    """
    source_counts_df = value_counts(df, measures, [source_col])
    pooled_counts_df = sizing.materialize_if_expensive(
        source_counts_df.groupBy("measure", "value").agg(F.sum("n").alias("n"))
    )
    cdf_left_limit = F.col("below") / F.col("total")
    cdf = (F.col("below") + F.col("n")) / F.col("total")
    pooled_cdf_df = with_cumulative_counts(pooled_counts_df, ["measure"]).select(
        "measure",
        "value",
        cdf_left_limit.alias("whole_below"),
        cdf.alias("whole_up_to"),
    )
    cdf_diff = F.greatest(
        F.abs(cdf_left_limit - F.col("whole_below")), F.abs(cdf - F.col("whole_up_to"))
    )
    return (
        join_lookup(
            with_cumulative_counts(source_counts_df, [source_col, "measure"]),
            pooled_cdf_df,
            ["measure", "value"],
        )
        .groupBy(source_col, "measure")
        .agg(F.sum("n").alias("n"), F.max(cdf_diff).alias("distance"))
    )


def approx_quartiles(value: Column) -> list[Column]:
    """Build ``q1``, ``median`` and ``q3`` aggregates from one mergeable sketch of bounded size."""
    sketch = F.percentile_approx(value, list(QUARTILES.values()), _QUANTILE_ACCURACY)
    return [sketch[index].alias(name) for index, name in enumerate(QUARTILES)]


def approx_box_stats(
    df: DataFrame, measures: Sequence[str], source_col: str
) -> DataFrame:
    """Estimate each measure's quartiles per source and overall (with a null ``source_col``)."""
    value = F.col("value")
    return (
        unpivot_finite_measures(df, measures, [source_col])
        .groupingSets([[source_col, "measure"], ["measure"]], source_col, "measure")
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("min_cm"),
            *approx_quartiles(value),
            F.max(value).alias("max_cm"),
        )
    )


def approx_distinct_records(
    df: DataFrame, columns: Sequence[str], source_col: str
) -> DataFrame:
    """Estimate ``distinct_records`` per source and overall (with a null ``source_col``)."""
    # xxhash64 skips nulls, so add a null flag per column to distinguish (1, null) from (null, 1).
    cols = [named(name) for name in columns]
    record_hash = F.xxhash64(*cols, *[col.isNull() for col in cols])
    per_source_df = sizing.materialize_if_expensive(
        df.groupBy(source_col).agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(record_hash, _HLL_PRECISION).alias("sketch"),
        )
    )
    overall_df = per_source_df.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("n_rows"))
    return per_source_df.unionByName(overall_df, allowMissingColumns=True).select(
        source_col, "n_rows", estimate.alias("distinct_records")
    )
