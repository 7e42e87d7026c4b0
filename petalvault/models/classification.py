"""Predict a label from the measures using quadratic discriminant analysis (QDA).

Each class is a Gaussian fitted to its inliers, so a few readings in the wrong unit do not inflate
its covariance. QDA is used only if it significantly outperforms a nearest-centroid baseline.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.layout import Layout
from petalvault.models import features
from petalvault.operators.labels import get_frequent_labels

log = logging.getLogger(__name__)

# Maps each class to a SQL cost expression. The class with the lowest cost is predicted.
Model = dict[str, str]

# Added to every variance to keep the covariance invertible for classes with few or identical rows.
_VARIANCE_FLOOR = 1e-3
_MCNEMAR_Z_THRESHOLD = 4


@dataclass(frozen=True)
class ClassificationResult:
    """The ``predicted`` label for each valid row, and the accuracy on the held-out test set."""

    rows: DataFrame
    test_accuracy: float | None


def classify(df: DataFrame, layout: Layout, id_column: str) -> ClassificationResult:
    """Fit and apply a classifier for labels covering at least 1% of the rows with finite measures.

    ``row_role`` is ``train`` or ``test`` for rows in those classes and ``unlabelled`` for the rest.
    There are at most 100 classes, and only their moments are collected to the driver.
    """
    label = named(layout.label)
    valid_df = features.filter_finite_rows(df, layout.measures)
    has_frequent_label = label.isin(get_frequent_labels(valid_df, layout.label))
    role = F.when(
        has_frequent_label, features.assign_train_test_split(id_column)
    ).otherwise("unlabelled")
    valid_df = valid_df.withColumn("row_role", role)

    train_df = valid_df.filter("row_role = 'train'")
    means = F.array(*[F.avg(named(name)) for name in layout.measures]).alias("means")
    quartiles = features.approx_quartile_pairs(layout.measures).alias("quartiles")
    class_stats = sorted(
        train_df.groupBy(label.alias("label")).agg(means, quartiles).collect()
    )
    centroid_model = {
        c.label: features.squared_distance_sql(layout.measures, c.means)
        for c in class_stats
    }
    qda_model = _fit_gaussian_model(train_df, layout, class_stats) or centroid_model
    model, accuracy = _select_model(
        valid_df.filter(has_frequent_label), label, centroid_model, qda_model
    )
    log.info("test accuracy: %s", accuracy)
    predictions_df = _predict(valid_df, model, "predicted")
    return ClassificationResult(
        predictions_df.select(id_column, "row_role", label, "predicted"), accuracy
    )


def _predict(df: DataFrame, model: Model, output_column: str) -> DataFrame:
    if not model:
        return df.withColumn(output_column, F.lit(None).cast("string"))
    argmin_df = features.with_argmin(df, list(model.values()), output_column)
    return argmin_df.withColumn(output_column, F.lit(list(model))[named(output_column)])


def _fit_gaussian_model(
    train_df: DataFrame, layout: Layout, class_stats: Sequence[Row]
) -> Model:
    """Fit a Gaussian per class, with cost ``-2 * log(prior * density)`` up to a constant."""
    label = named(layout.label)
    measures = layout.measures
    inlier_conditions = [
        F.when(label == stats.label, features.is_inlier(measures, stats.quartiles))
        for stats in class_stats
    ]
    inliers_by_label = train_df.filter(
        F.coalesce(*inlier_conditions, F.lit(False))
    ).groupBy(label.alias("label"))
    model = {}
    for moments in sorted(
        inliers_by_label.agg(*features.moment_aggregates(measures)).collect()
    ):
        covariance = features.to_symmetric_matrix(moments.covariances, len(measures))
        if np.isfinite(covariance).all():
            variances, eigenvectors = np.linalg.eigh(covariance)
            variances = np.maximum(variances, 0) + _VARIANCE_FLOOR
            whitening_matrix = np.linalg.qr(
                (eigenvectors / np.sqrt(variances)).T, mode="r"
            )
            distance_sql = features.squared_distance_sql(
                measures, moments.means, whitening_matrix
            )
            constant = np.log(variances).sum() - 2 * math.log(moments.n)
            model[moments.label] = f"{distance_sql} + {features.sql_double(constant)}"
    return model


def _select_model(
    labelled_df: DataFrame, label: Column, baseline: Model, candidate: Model
) -> tuple[Model, float | None]:
    """Select a model with McNemar's test on the training set and evaluate it on the test set."""
    predictions_df = _predict(
        _predict(labelled_df, baseline, "simple"), candidate, "rich"
    )
    correct_flags = [(named(name) == label).alias(name) for name in ("simple", "rich")]
    counts = (
        predictions_df.groupBy("row_role", *correct_flags)
        .agg(F.count("*").alias("n"))
        .collect()
    )
    train_counts = [row for row in counts if row.row_role == "train"]
    test_counts = [row for row in counts if row.row_role == "test"]
    n_improved = sum(row.n for row in train_counts if row.rich and not row.simple)
    n_regressed = sum(row.n for row in train_counts if row.simple and not row.rich)
    use_candidate = n_improved - n_regressed > _MCNEMAR_Z_THRESHOLD * math.sqrt(
        n_improved + n_regressed
    )
    n_correct = sum(
        row.n for row in test_counts if (row.rich if use_candidate else row.simple)
    )
    accuracy = n_correct / sum(row.n for row in test_counts) if test_counts else None
    return (candidate if use_candidate else baseline), accuracy
