"""Find the labels that occur frequently in a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named


def get_frequent_labels(df: DataFrame, column: str, min_percent: int = 1) -> list[str]:
    """Return the sorted non-null labels that occur in at least ``min_percent`` percent of rows.

    At most ``100 / min_percent`` labels are collected, regardless of the table size.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    total_count = df.agg(F.count("*")).scalar()
    frequent_df = (
        df.groupBy(named(column).alias("label"))
        .count()
        .filter(
            F.col("label").isNotNull()
            & (F.col("count") * 100 >= total_count * min_percent)
        )
    )
    return sorted(row["label"] for row in frequent_df.collect())
