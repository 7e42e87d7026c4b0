"""Chart job that computes the data for a scatter plot, a histogram and one box plot per measure.

It writes three Parquet datasets, ready for any plotting tool:

``scatter_plot``
    ``x`` and ``y`` of every row where both are finite.
``histogram``
    ``bin``, its edges ``lo`` and ``hi``, and the count ``n``.
``boxplot``
    ``measure``, ``part``, ``value`` and ``n``. For parts in ``BOX_PARTS``, ``n`` is the measure's
    value count. For the ``outlier`` part, ``n`` is the number of times that value occurs.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.keys import Keys
from petalvault.operators.boxplot import BOX_PARTS, compute_box_parts
from petalvault.operators.encryption import decrypt_numbers
from petalvault.operators.histogram import HISTOGRAM_SCHEMA, single_histogram
from petalvault.operators.scatter import filter_finite_points
from petalvault.operators.sizing import counted_at, coalesce_if_small, spread
from petalvault.operators.tally import RowMetrics
from petalvault.operators.values import value_counts
from petalvault.session import run_concurrently
from petalvault.settings import Charts
from petalvault.sources.folders import write_parquet
from petalvault.sources.scratch import cached, scratch_scope

log = logging.getLogger(__name__)

_DOUBLE_BYTES = 8

SCHEMAS = {
    "scatter_plot": "x double, y double",
    "histogram": HISTOGRAM_SCHEMA,
    "boxplot": "measure string, part string, value double, n bigint",
}


@dataclass(frozen=True)
class ChartReport:
    """Input row count and per-measure counts of missing, corrupt or non-numeric values."""

    rows: int
    cells_left_out: dict[str, int]


def refresh_charts(
    encrypted_df: DataFrame,
    keys: Keys,
    charts_dir: str,
    measures: Sequence[str],
    settings: Charts,
) -> ChartReport:
    """Decrypt the measures once and overwrite the three datasets in ``charts_dir``."""
    decrypted_df = decrypt_numbers(spread(encrypted_df), keys, measures)
    with cached(decrypted_df.select(*map(named, measures))) as measures_df:
        return write_charts(measures_df, charts_dir, measures, settings)


def write_charts(
    measures_df: DataFrame, charts_dir: str, measures: Sequence[str], settings: Charts
) -> ChartReport:
    """Overwrite the three datasets from plaintext ``measures_df``, which is read more than once."""
    metrics = RowMetrics(**{f"no_{name}": named(name).isNull() for name in measures})
    x = named(settings.scatter_x).alias("x")
    y = named(settings.scatter_y).alias("y")

    def write_dataset(name: str, df: DataFrame) -> None:
        write_parquet(df, f"{charts_dir}/{name}")

    write_dataset(
        "scatter_plot",
        filter_finite_points(metrics.watch(measures_df).select(x, y), "x", "y"),
    )
    with scratch_scope(), counted_at(metrics["rows"] * len(measures) * _DOUBLE_BYTES):
        counts_df = value_counts(coalesce_if_small(measures_df), measures)
        run_concurrently(
            measures_df.sparkSession,
            lambda: write_dataset(
                "histogram",
                single_histogram(counts_df, settings.histogram_of, settings.bins),
            ),
            lambda: write_dataset("boxplot", compute_box_parts(counts_df, ["measure"])),
        )
    report = ChartReport(
        metrics["rows"], {name: metrics[f"no_{name}"] for name in measures}
    )
    log.info(
        "charts drawn from %d rows; cells left out: %s",
        report.rows,
        report.cells_left_out,
    )
    return report


def read_chart(spark: SparkSession, charts_dir: str, name: str) -> DataFrame:
    """Read a chart dataset by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{charts_dir}/{name}")


def read_chart_series(spark: SparkSession, charts_dir: str) -> DataFrame:
    """Read all charts as ``chart``, ``x`` and ``y``, with box plot statistics at x = 0 to 4."""
    scatter_df = read_chart(spark, charts_dir, "scatter_plot").select(
        F.lit("scatter"), "x", "y"
    )
    histogram_df = read_chart(spark, charts_dir, "histogram").select(
        F.lit("histogram"), "lo", "n"
    )
    part_index = F.array_position(F.lit(list(BOX_PARTS)), F.col("part")) - 1
    boxplot_df = read_chart(spark, charts_dir, "boxplot").filter(part_index >= 0)
    box_series_df = boxplot_df.select(
        F.concat(F.lit("box_"), "measure"), part_index, "value"
    )
    return scatter_df.union(histogram_df).union(box_series_df).toDF("chart", "x", "y")
