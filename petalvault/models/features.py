"""Shared model helpers: row filtering, the train/test split, and outlier-robust moments."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named, quote_identifier
from petalvault.functions.text import is_finite

# Tukey's outer fences lie three interquartile ranges beyond the quartiles.
_OUTER_FENCE_FACTOR = 3.0
_NUM_FOLDS = 5


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all of ``columns`` are finite."""
    finite_df = df.filter(reduce(and_, [is_finite(named(name)) for name in columns]))
    # The coalesce changes no values. It marks the columns non-nullable, which halves a model's generated code.
    return finite_df.withColumns(
        {name: F.coalesce(named(name), F.lit(0.0)) for name in columns}
    )


def assign_train_test_split(id_column: str) -> Column:
    """Return ``test`` for IDs divisible by five and ``train`` otherwise."""
    return F.when(named(id_column) % _NUM_FOLDS == 0, "test").otherwise("train")


def approx_quartile_pairs(columns: Sequence[str]) -> Column:
    """Build an aggregate of the approximate first and third quartiles of each column."""
    return F.array(
        *[F.percentile_approx(named(name), [0.25, 0.75], 1000) for name in columns]
    )


def is_inlier(columns: Sequence[str], quartiles: Sequence[Sequence[float]]) -> Column:
    """Check that every column is within the outer fences of its :func:`approx_quartile_pairs`."""
    conditions = [
        f"{quote_identifier(name)} BETWEEN {sql_double(q1 - _OUTER_FENCE_FACTOR * (q3 - q1))}"
        f" AND {sql_double(q3 + _OUTER_FENCE_FACTOR * (q3 - q1))}"
        for name, (q1, q3) in zip(columns, quartiles, strict=True)
    ]
    return F.expr(" AND ".join(conditions))


def moment_aggregates(columns: Sequence[str], among: str = "true") -> list[Column]:
    """Aggregate ``n``, ``means`` and ``covariances`` (upper triangle) over rows matching ``among``."""
    quoted_names = [quote_identifier(name) for name in columns]
    filter_clause = f"FILTER (WHERE {among})"
    means = [f"avg({name}) {filter_clause}" for name in quoted_names]
    pairs = combinations_with_replacement(quoted_names, 2)
    covariances = [
        f"covar_pop({first}, {second}) {filter_clause}" for first, second in pairs
    ]
    return [
        F.expr(f"count(*) {filter_clause}").alias("n"),
        F.expr(f"array({', '.join(means)})").alias("means"),
        F.expr(f"array({', '.join(covariances)})").alias("covariances"),
    ]


def to_symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Expand the ``covariances`` from :func:`moment_aggregates` into a full symmetric matrix."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def sql_double(value: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"DOUBLE('{float(value)!r}')"


def squared_distance_sql(
    columns: Sequence[str], centre: Sequence[float], whitening: np.ndarray | None = None
) -> str:
    """Build SQL for the squared Euclidean distance to ``centre``, after optional whitening.

    A model has hundreds of terms, which are much faster to build as SQL than with Column API calls.
    """
    offsets = [
        f"({quote_identifier(name)} - {sql_double(centre[i])})"
        for i, name in enumerate(columns)
    ]
    if whitening is not None:
        offsets = [
            " + ".join(
                f"{sql_double(row[i])} * {offsets[i]}" for i in np.flatnonzero(row)
            )
            for row in whitening
        ]
    return " + ".join(f"pow({offset}, 2)" for offset in offsets)


def with_argmin(
    df: DataFrame, cost_exprs: Sequence[str], output_column: str
) -> DataFrame:
    """Add the zero-based index of the smallest of the SQL ``cost_exprs``. Ties go to the first."""
    costs_df = df.withColumn("_costs", F.expr(f"array({', '.join(cost_exprs)})"))
    index = F.expr("INT(array_position(_costs, array_min(_costs))) - 1")
    return costs_df.withColumn(output_column, index).drop("_costs")
