"""Scatter plot data for large inputs: point counts, density grids, samples and trend lines."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import is_finite
from petalvault.operators.groups import join_lookup
from petalvault.operators.histogram import Axis

_NOISE_FLOOR = 1e-9


def filter_finite_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return the rows that have a finite value on both axes."""
    return df.filter(is_finite(named(x)) & is_finite(named(y)))


def count_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return each distinct finite point with its row count ``n``, without sampling or rounding."""
    return (
        filter_finite_points(df, x, y)
        .groupBy(named(x), named(y))
        .agg(F.count("*").alias("n"))
    )


def compute_density_grid(
    df: DataFrame, x: str, y: str, condition: Column, bins: int = 50
) -> DataFrame:
    """Return the non-empty cells of a ``bins`` by ``bins`` grid over the range of the points.

    Each cell has its bin indices, their lower edges, the row count ``n``, and ``n_kept``, the
    number of rows matching ``condition``.
    """
    points_df = filter_finite_points(df, x, y).select(
        named(x).alias("x"), named(y).alias("y"), condition.alias("marked")
    )
    extent_df = points_df.agg(F.array(F.min("x"), F.max("x"), F.min("y"), F.max("y")))
    x_axis = Axis("_across", bins)
    y_axis = Axis("_up", bins)
    binned_df = points_df.withColumn("extent", extent_df.scalar())
    binned_df = x_axis.with_bin(
        x_axis.add_to(binned_df, "extent[0]", "extent[1]"), "x", "x_bin"
    )
    binned_df = y_axis.with_bin(
        y_axis.add_to(binned_df, "extent[2]", "extent[3]"), "y", "y_bin"
    )
    return binned_df.groupBy("x_bin", "y_bin").agg(
        F.min(F.expr(x_axis.lower_edge("x_bin"))).alias("x_lo"),
        F.min(F.expr(y_axis.lower_edge("y_bin"))).alias("y_lo"),
        F.count("*").alias("n"),
        F.count_if("marked").alias("n_kept"),
    )


def fit_trend_lines(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str],
    min_points: int = 30,
) -> DataFrame:
    """Compute the least-squares line and Pearson correlation per group and pair of measures.

    Pairs with fewer than ``min_points`` points or zero variance on either axis are omitted.
    """
    pairs = [
        F.struct(
            F.lit(x_measure).alias("x_measure"),
            F.lit(y_measure).alias("y_measure"),
            named(x_measure).alias("x"),
            named(y_measure).alias("y"),
        )
        for x_measure, y_measure in combinations(measures, 2)
    ]
    moments_df = (
        filter_finite_points(
            df.select(*group_cols, F.inline(F.array(*pairs))), "x", "y"
        )
        .groupBy(*group_cols, "x_measure", "y_measure")
        .agg(
            F.count("*").alias("n"),
            ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
            F.covar_pop("x", "y").alias("covariance"),
        )
        .filter((F.col("n") >= min_points) & F.col("varies"))
    )
    slope = F.try_divide("covariance", "var_x")
    correlation = F.try_divide("covariance", F.sqrt("var_x") * F.sqrt("var_y"))
    return moments_df.select(
        *group_cols,
        "x_measure",
        "y_measure",
        "n",
        _snap_to_zero(slope).alias("slope"),
        _snap_to_zero(F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        _snap_to_zero(correlation / F.greatest(F.abs(correlation), F.lit(1.0))).alias(
            "correlation"
        ),
    )


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per group, independent of row order.

    Adds ``n_points``, the group's row count, and ``pick_no``, a row number ordered by the unique
    ``id_col``. The rows with the lowest hashes are selected (bottom-k sampling). Counting hashes by
    order of magnitude first gives a safe cutoff, so only about ``2 * sample_size`` rows per group
    need sorting.
    """
    hashed_df = df.withColumn(
        "_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 1)
    )
    hashed_df = hashed_df.withColumn(
        "_magnitude", F.floor(F.log2(F.col("_draw") + 1.0))
    )
    window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("count").over(window.orderBy("_magnitude")) - F.col("count")
    cutoffs_df = (
        hashed_df.groupBy(*group_cols, "_magnitude")
        .count()
        .withColumn("needed", preceding_count < sample_size)
        .groupBy(*group_cols)
        .agg(
            F.max(F.when(F.col("needed"), F.col("_magnitude"))).alias("_cutoff"),
            F.sum("count").alias("n_points"),
        )
    )
    return (
        join_lookup(hashed_df, cutoffs_df, group_cols)
        .filter(F.col("_magnitude") <= F.col("_cutoff"))
        .withColumn("pick_no", F.row_number().over(window.orderBy("_draw", id_col)))
        .filter(F.col("pick_no") <= sample_size)
        .withColumn("pick_no", F.row_number().over(window.orderBy(id_col)))
        .drop("_draw", "_magnitude", "_cutoff")
    )


def _snap_to_zero(estimate: Column) -> Column:
    return F.when(F.abs(estimate) < _NOISE_FLOOR, 0.0).otherwise(estimate)
