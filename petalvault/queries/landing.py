"""Queries that read and audit the landing folder snapshot."""

from pyspark.sql import DataFrame, SparkSession

from petalvault.audits import landing as audit
from petalvault.layout import DEFAULT_LABEL, FLOWERS
from petalvault.operators import records
from petalvault.operators.groups import join_lookup
from petalvault.operators.inference import column_types
from petalvault.plans.quarantine import quarantine_lines
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table, read_tables, stream_table
from petalvault.streaming.aggregates import LiveHistogram


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema, showing where one malformed value makes a measure a string."""
    return column_types(read_table(spark, data_dir, "landing_lines"))


def rename_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse data lines, mapping columns by name, or by position if the header is unrecognized."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    positions_df = records.get_header_positions(lines_df, FLOWERS)
    joined_df = join_lookup(
        records.filter_data_lines(lines_df), positions_df, ["file_id"]
    )
    return records.parse_records(joined_df, FLOWERS, by_header=True)


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's header to find files that lose a row or have mismapped columns."""
    return audit.classify_headers(*_read_landing_tables(spark, data_dir), FLOWERS)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid lines as typed rows, quarantine the rest, and return the quarantined lines."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return quarantine_lines(
        lines_df, FLOWERS, create_scratch_folder(spark, "lines")
    ).quarantined


def file_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive versions of each file. The watcher never picks up these changes."""
    return audit.diff_file_versions(*_read_landing_tables(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files, under any name, that duplicate an earlier file's data and would load it twice."""
    return audit.find_duplicate_files(*_read_landing_tables(spark, data_dir))


def batch_stream_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names for which the batch job and the watcher would load different rows."""
    return audit.find_batch_stream_divergence(
        *_read_landing_tables(spark, data_dir), FLOWERS, DEFAULT_LABEL
    )


def stream_running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed lines into a running petal width histogram and return it."""
    lines_df = records.filter_data_lines(stream_table(spark, data_dir, "landing_lines"))
    matched_df = records.parse_records(lines_df, FLOWERS, DEFAULT_LABEL)
    return LiveHistogram(
        matched_df, "petal_width", create_scratch_folder(spark, "histogram")
    ).caught_up()


def _read_landing_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    return read_tables(spark, data_dir, "landing_files", "landing_lines")
