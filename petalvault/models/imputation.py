"""Impute a missing measure from the other measures and the label.

The model is a linear regression with shared slopes and one intercept per label, fitted to the
inliers. It falls back to the label mean for rows with an outlier feature, and for all rows
if the slopes are not statistically significant.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import finite_or_null
from petalvault.layout import Layout
from petalvault.models import features
from petalvault.operators.groups import join_lookup
from petalvault.sources.scratch import materialize

log = logging.getLogger(__name__)

_MIN_F_STATISTIC = 10


@dataclass(frozen=True)
class ImputationResult:
    """The ``predicted_cm`` for each row with finite features, and the RMSE on the test set."""

    rows: DataFrame
    test_error: float | None


def impute(
    df: DataFrame, layout: Layout, target: str, id_column: str
) -> ImputationResult:
    """Predict ``target`` for every row whose other measures are finite.

    ``row_role`` is ``missing`` where the target is not finite, and otherwise ``train`` or ``test``.
    Label cardinality is unbounded, so intercepts stay in a DataFrame; only pooled sums are collected.
    """
    feature_columns = [name for name in layout.measures if name != target]
    actual = named(target)
    role = F.when(actual.isNull(), "missing").otherwise(
        features.assign_train_test_split(id_column)
    )
    valid_df = features.filter_finite_rows(df, feature_columns).withColumn(
        target, finite_or_null(actual)
    )
    predictions_df = _predict(
        valid_df.withColumn("row_role", role), feature_columns, target, layout.label
    )
    rmse = F.sqrt(F.avg(F.pow(F.col("predicted_cm") - actual, 2)))
    (test_error,) = predictions_df.filter("row_role = 'test'").agg(rmse).first()
    log.info("test error: %s cm", test_error)
    return ImputationResult(
        predictions_df.select(id_column, "row_role", actual, "predicted_cm"), test_error
    )


def _predict(
    df: DataFrame, feature_columns: Sequence[str], target: str, label: str
) -> DataFrame:
    columns = [*feature_columns, target]
    train_df = df.filter("row_role = 'train'")
    global_stats_df = train_df.agg(
        F.avg(named(target)), features.approx_quartile_pairs(columns)
    )
    global_mean, quartiles = global_stats_df.first()
    if global_mean is None:
        return df.withColumn("predicted_cm", F.lit(None).cast("double"))

    label_stats_df = materialize(
        train_df.withColumn("typical", features.is_inlier(columns, quartiles))
        .groupBy(label)
        .agg(
            F.avg(named(target)).alias("label_mean"),
            *features.moment_aggregates(columns, among="typical")
        )
    )
    estimates = [
        F.when(named(label).isNotNull(), F.col("label_mean")),
        F.lit(global_mean),
    ]
    pooled_moments = _pool_moments(label_stats_df, len(columns))
    slopes = _fit_significant_slopes(pooled_moments, len(feature_columns))
    if slopes is not None:
        means = F.when(F.col("n") > 0, F.col("means")).otherwise(
            F.lit(pooled_moments.means)
        )
        prediction = means[len(feature_columns)]
        for index, (name, slope) in enumerate(
            zip(feature_columns, slopes, strict=True)
        ):
            prediction += (named(name) - means[index]) * float(slope)
        estimates.insert(
            0, F.when(features.is_inlier(feature_columns, quartiles[:-1]), prediction)
        )
    joined_df = join_lookup(df, label_stats_df.drop("covariances"), [label], "left")
    return joined_df.withColumn(
        "predicted_cm", _coalesce_finite(estimates, otherwise=quartiles[-1][0])
    )


def _pool_moments(label_stats_df: DataFrame, n_columns: int) -> Row:
    """Return the inliers' overall means, within-label scatter and degrees of freedom."""
    n = F.col("n")
    means = [F.sum(n * F.col("means")[i]) / F.sum(n) for i in range(n_columns)]
    scatter = [
        F.sum(n * F.col("covariances")[i])
        for i in range(n_columns * (n_columns + 1) // 2)
    ]
    return (
        label_stats_df.filter(n > 0)
        .agg(
            F.zeroifnull(F.sum(n - 1)).alias("freedom"),
            F.array(*means).alias("means"),
            F.array(*scatter).alias("scatter"),
        )
        .first()
    )


def _fit_significant_slopes(pooled_moments: Row, n_features: int) -> np.ndarray | None:
    if (
        pooled_moments.freedom <= 2 * n_features
        or not np.isfinite(pooled_moments.scatter).all()
    ):
        return None
    scatter = features.to_symmetric_matrix(pooled_moments.scatter, n_features + 1)
    slopes = np.linalg.lstsq(scatter[:-1, :-1], scatter[:-1, -1], rcond=1e-10)[0]
    explained_ss = slopes @ scatter[:-1, -1]
    residual_variance = (scatter[-1, -1] - explained_ss) / (
        pooled_moments.freedom - n_features
    )
    return (
        slopes
        if explained_ss / n_features > _MIN_F_STATISTIC * residual_variance
        else None
    )


def _coalesce_finite(estimates: Sequence[Column], otherwise: float) -> Column:
    return F.coalesce(*map(finite_or_null, estimates), F.lit(otherwise))
