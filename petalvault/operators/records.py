"""Parse the lines of landed CSV files into typed records.

Each write to the landing folder counts as one file, and files with the same name are versions of
each other. Line 1 of a file is its header.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named, prevent_inlining
from petalvault.functions.fields import get_field, field_text, is_blank, split_fields
from petalvault.layout import Layout
from petalvault.operators.cells import parse_measures
from petalvault.operators.groups import earliest, get_latest_per_group

FILE_SCHEMA = "file_id bigint, file_name string, modified_at timestamp"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
ARRIVAL_ORDER = ("modified_at", "file_id")


def filter_by_label(df: DataFrame, label_col: str, label: str) -> DataFrame:
    """Return the rows where ``label_col`` equals ``label`` (case- and whitespace-sensitive)."""
    return df.filter(named(label_col) == label)


def rename_by_position(df: DataFrame, layout: Layout) -> DataFrame:
    """Apply the layout's column names by position if the header lacks the label column."""
    if layout.label in df.columns:
        return df
    if len(df.columns) != len(layout.columns):
        raise ValueError(
            f"expected {len(layout.columns)} columns, found {len(df.columns)}"
        )
    return df.toDF(*layout.columns)


def get_earliest_versions(files_df: DataFrame) -> DataFrame:
    """Return the earliest version of each file name, which is the one the watcher reads."""
    return earliest(files_df, ["file_name"], ARRIVAL_ORDER)


def get_latest_versions(files_df: DataFrame) -> DataFrame:
    """Return the latest version of each file name, which is the one a batch job reads."""
    return get_latest_per_group(files_df, ["file_name"], ARRIVAL_ORDER)


def filter_data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and blank lines."""
    return lines_df.filter((F.col("line_no") > 1) & ~is_blank(F.col("line_text")))


def headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header, unless blank, as ``header_text`` and an array of ``names``."""
    line_text = F.col("line_text")
    return lines_df.filter((F.col("line_no") == 1) & ~is_blank(line_text)).select(
        "file_id",
        line_text.alias("header_text"),
        prevent_inlining(F.transform(split_fields(line_text), field_text)).alias(
            "names"
        ),
    )


def get_header_positions(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the zero-based ``positions`` of the layout's columns for each ``file_id``.

    If the header contains the label column, columns are resolved by name and missing ones get -1.
    Otherwise they are resolved by position if the column count matches. Other files are dropped.
    """
    names = F.col("names")
    by_name = F.array(
        *[F.array_position(names, name).cast("int") - 1 for name in layout.columns]
    )
    by_position = F.lit(list(range(len(layout.columns))))
    positions = F.when(F.array_contains(names, layout.label), by_name).when(
        F.size(names) == len(layout.columns), by_position
    )
    return headers(lines_df).select("file_id", positions.alias("positions")).dropna()


def may_contain_label(label: str) -> Column:
    """Build a substring check that is false for lines that cannot have ``label`` as a field."""
    # CSV escapes quotes by doubling them, so search only for the text before the first quote.
    return F.col("line_text").contains(label.partition('"')[0])


def prefilter_by_label(lines_df: DataFrame, label: str) -> DataFrame:
    """Drop lines that cannot have ``label`` as a field, without splitting them."""
    return lines_df.filter(may_contain_label(label))


def with_fields(
    lines_df: DataFrame, columns: Sequence[str], *, by_header: bool = False
) -> DataFrame:
    """Add each line's fields as string ``columns`` and its field count as ``n_fields``.

    Fields map to columns in order or, with ``by_header``, using each line's ``positions`` from
    :func:`get_header_positions`. Missing fields are null and extra ones are dropped.
    """
    raw_fields, field_cols = _field_columns(tuple(columns), by_header)
    return (
        lines_df.withColumn("_pieces", raw_fields)
        .withColumns(field_cols)
        .drop("_pieces")
    )


def parse_records(
    lines_df: DataFrame,
    layout: Layout,
    label: str | None = None,
    *,
    by_header: bool = False,
) -> DataFrame:
    """Replace ``line_text`` with the layout's typed columns, filtering by ``label`` if given."""
    if label is None:
        fields_df = with_fields(lines_df, layout.columns, by_header=by_header)
    else:
        candidates_df = with_fields(
            prefilter_by_label(lines_df, label), layout.columns, by_header=by_header
        )
        fields_df = filter_by_label(candidates_df, layout.label, label)
    return parse_measures(fields_df, layout.measures).drop(
        "line_text", "n_fields", "positions"
    )


@cache
def _field_columns(
    columns: tuple[str, ...], by_header: bool
) -> tuple[Column, dict[str, Column]]:
    raw_fields = F.col("_pieces")
    field_cols = {
        name: prevent_inlining(
            get_field(raw_fields, F.col("positions")[index] if by_header else index)
        )
        for index, name in enumerate(columns)
    }
    return prevent_inlining(split_fields(F.col("line_text"))), field_cols | {
        "n_fields": F.size(raw_fields)
    }
