"""Value counts per measure, the shared input for the exact statistics.

Readings have low cardinality, so map-side aggregation usually shrinks a table by orders of
magnitude before the shuffle. The result is partitioned by value rather than by group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import is_finite
from petalvault.operators import sizing
from petalvault.operators.groups import Running, with_running, with_group_aggregates


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``measure`` (the column name) and ``value``."""
    stack_args = [
        arg for name in measures for arg in (F.lit(name), named(name).cast("double"))
    ]
    # Use ``stack``, as ``unpivot`` with ID columns causes a cache miss on one side of a self-join.
    return df.select(
        *id_cols, F.stack(F.lit(len(measures)), *stack_args).alias("measure", "value")
    )


def unpivot_finite_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_measures` and drop null, NaN and infinite values."""
    return unpivot_measures(df, measures, id_cols).filter(is_finite(F.col("value")))


def value_counts(
    df: DataFrame, measures: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each finite ``value`` as ``n`` per group and ``measure``, caching if expensive."""
    counts_df = (
        unpivot_finite_measures(df, measures, group_cols)
        .groupBy(*group_cols, "measure", "value")
        .agg(F.count("*").alias("n"))
    )
    return sizing.cache_if_expensive(counts_df)


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``total``, the group's value count, and ``below``, its count of smaller values."""
    totals_df = with_group_aggregates(counts_df, group_cols, total=F.sum("n"))
    return with_running(
        totals_df, group_cols, ["value"], below=Running("sum", "n")
    ).fillna(0, ["below"])
