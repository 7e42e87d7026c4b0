"""Quarantine malformed landed lines that the loaders would silently pad, truncate or null out."""

import logging
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.layout import Layout
from petalvault.operators.cells import parse_measures
from petalvault.operators.records import filter_data_lines, with_fields
from petalvault.operators.sizing import spread
from petalvault.sources.split import SplitResult, write_split

log = logging.getLogger(__name__)


def quarantine_lines(
    lines_df: DataFrame, layout: Layout, output_dir: str
) -> SplitResult:
    """Write valid data lines as typed rows and quarantine the rest unchanged with a ``reason``.

    The reasons are ``short``, ``long``, ``bad_number`` and ``no_<label column>``.
    """
    n_columns = len(layout.columns)
    n_non_null = reduce(
        add, [named(name).isNotNull().cast("int") for name in layout.measures]
    )
    reason = (
        F.when(F.col("n_fields") < n_columns, "short")
        .when(F.col("n_fields") > n_columns, "long")
        .when(n_non_null < F.col("n_texts"), "bad_number")
        .when(named(layout.label).isNull(), f"no_{layout.label}")
    )
    raw_df = with_fields(
        spread(filter_data_lines(lines_df)), layout.columns
    ).withColumn("n_texts", n_non_null)
    validated_df = parse_measures(raw_df, layout.measures).withColumn("reason", reason)
    split = write_split(
        validated_df,
        F.col("reason").isNull(),
        output_dir,
        accepted_columns=["file_id", "line_no", *layout.columns],
        quarantined_columns=["file_id", "line_no", "reason", "line_text"],
    )
    log.info("%d lines clean, %d quarantined", split.n_accepted, split.n_quarantined)
    return split
