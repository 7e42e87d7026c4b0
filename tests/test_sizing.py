"""Tests for small-input detection. All rows are synthetic."""

from pyspark.sql import functions as F

from petalvault.operators import sizing
from petalvault.operators.groups import with_group_aggregates
from petalvault.session import configured
from tests.support.frames import explain_plan


def write_repeated_rows(spark, output_dir, n_rows, n_files):
    spark.range(n_rows, numPartitions=n_files).select(
        F.lit("x").alias("a")
    ).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))


def test_highly_compressed_table_with_many_rows_is_not_small(spark, tmp_path):
    df = write_repeated_rows(spark, tmp_path / "a b%20c", 2_000_000, 2)
    assert sizing.estimate_input_bytes(df) < 100_000
    assert not sizing.is_small(df)
    assert not sizing.is_small(spark.range(3).selectExpr("string(id)").union(df))
    assert "Window" not in explain_plan(
        with_group_aggregates(df, ["a"], n=F.count("*"))
    )


def test_row_counts_are_summed_across_files(spark, tmp_path):
    df = write_repeated_rows(spark, tmp_path / "rows", 400, 40)
    for max_rows, expected in ((399, False), (400, True)):
        with configured(spark, {sizing.ROWS_PER_TASK: max_rows}):
            assert sizing.is_small(df) is expected


def test_falls_back_to_byte_size_without_parquet_footers(spark, tmp_path):
    assert sizing.is_small(spark.read.schema("a string").parquet(str(tmp_path)))
    (tmp_path / "empty").touch()
    assert sizing.is_small(spark.read.schema("a string").parquet(str(tmp_path)))
    assert sizing.is_small(spark.read.text(str(tmp_path)))


def test_measured_size_overrides_stored_size_only_within_context(spark, tmp_path):
    df = write_repeated_rows(spark, tmp_path / "rows", 10, 1)
    with configured(spark, {sizing.SMALL_INPUT_BYTES: 80}):
        for size_bytes, expected in ((81, False), (80, True)):
            with sizing.counted_at(size_bytes):
                assert sizing.is_small(df) is expected
        assert not sizing.is_small(df)
