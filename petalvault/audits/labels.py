"""Audits of the exact-match label filter: the rows it keeps and the near matches it drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.text import ascii_lower


def count_label_filter_outcomes(
    df: DataFrame, column: str, label: str, source_column: str
) -> DataFrame:
    """Count total, matching, unlabelled and non-matching rows per ``source_column`` value."""
    actual_label = named(column)
    return df.groupBy(source_column).agg(
        F.count("*").alias("n_rows"),
        F.count_if(actual_label == label).alias("n_kept"),
        F.count_if(actual_label.isNull()).alias("n_unlabelled"),
        F.count_if(actual_label != label).alias("n_other"),
    )


def find_similar_labels(
    df: DataFrame, column: str, label: str, source_column: str, max_distance: int = 2
) -> DataFrame:
    """Return variant spellings within ``max_distance`` edits of ``label``.

    The distance ignores ASCII case and leading and trailing spaces. Rows are aggregated first, so
    it is computed only once per distinct spelling.
    """
    trimmed = F.trim(named(column))
    similar_length = F.abs(F.length(trimmed) - len(label)) <= max_distance
    distance = F.levenshtein(
        ascii_lower(F.trim(F.first(column))), ascii_lower(F.lit(label))
    )
    return (
        df.filter((named(column) != label) & similar_length)
        .groupBy(column, source_column)
        .count()
        .groupBy(column)
        .agg(
            distance.alias("distance"),
            F.sum("count").alias("n_rows"),
            F.count(source_column).alias("n_sources"),
        )
        .filter(F.col("distance") <= max_distance)
    )
