"""Chart data from the encrypted table, using only values that the current key can decrypt."""

from pyspark.sql import DataFrame, SparkSession

from petalvault.layout import FLOWERS
from petalvault.operators import boxplot
from petalvault.operators.histogram import column_histogram
from petalvault.operators.scatter import count_points
from petalvault.plans import charts
from petalvault.queries.workspace import CURRENT_KEY, read_decrypted_measures
from petalvault.settings import Charts
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table


def refresh_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job and return its output as ``chart``, ``x`` and ``y``."""
    output_dir = create_scratch_folder(spark, "charts")
    encrypted_df = read_table(spark, data_dir, "encrypted_rows")
    charts.refresh_charts(
        encrypted_df, CURRENT_KEY, output_dir, FLOWERS.measures, Charts()
    )
    return charts.read_chart_series(spark, output_dir)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each distinct (sepal length, petal length) point."""
    axes = ("sepal_length", "petal_length")
    return count_points(read_decrypted_measures(spark, data_dir, axes), *axes)


def petal_width_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of petal width."""
    return column_histogram(
        read_decrypted_measures(spark, data_dir, ["petal_width"]), "petal_width"
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and whiskers for each measure."""
    return boxplot.compute_measure_box_stats(
        read_decrypted_measures(spark, data_dir), FLOWERS.measures
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers with their source row ids."""
    outliers_df = boxplot.find_outliers(
        read_decrypted_measures(spark, data_dir), FLOWERS.measures, ["row_id"]
    )
    return outliers_df.withColumnRenamed("value", "value_cm")
