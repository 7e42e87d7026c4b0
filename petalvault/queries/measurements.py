"""Queries that filter, profile and model the typed measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.audits import labels
from petalvault.layout import DEFAULT_LABEL, FLOWERS
from petalvault.models.classification import classify
from petalvault.models.clustering import cluster
from petalvault.models.imputation import impute
from petalvault.operators import messages, profile, scatter
from petalvault.operators.boxplot import compute_box_stats
from petalvault.operators.cells import stringify
from petalvault.operators.histogram import histograms
from petalvault.operators.peeling import peel_outliers
from petalvault.operators.records import filter_by_label
from petalvault.operators.values import value_counts
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table, stream_table
from petalvault.streaming.aggregates import running_stats

SAMPLE_SIZE = 1000

_SOURCE_COLUMN = "source_name"
_AXES = ("sepal_length", "petal_length")


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the measurements to the target species."""
    return filter_by_label(_rows(spark, data_dir), FLOWERS.label, DEFAULT_LABEL)


def stringify_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cell to the string used for encryption and publishing."""
    return stringify(_rows(spark, data_dir).drop(_SOURCE_COLUMN), FLOWERS.columns)


def json_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row to its JSON message payload."""
    payloads = messages.encode(_rows(spark, data_dir).select(*FLOWERS.columns))
    return payloads.select(F.col("payload").cast("string"))


def count_kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and dropped by the species filter for each source file."""
    return labels.count_label_filter_outcomes(
        _rows(spark, data_dir), FLOWERS.label, DEFAULT_LABEL, _SOURCE_COLUMN
    )


def label_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspellings of the target species and count the rows filtered out for each."""
    return labels.find_similar_labels(
        _rows(spark, data_dir), FLOWERS.label, DEFAULT_LABEL, _SOURCE_COLUMN
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values per measure, and summarize the finite ones."""
    return profile.profile_measures(_rows(spark, data_dir), FLOWERS.measures)


def histograms_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram per species and measure."""
    return histograms(
        _value_counts_by_species(spark, data_dir), [FLOWERS.label, "measure"]
    )


def box_stats_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics per species and measure."""
    return compute_box_stats(
        _value_counts_by_species(spark, data_dir), [FLOWERS.label, "measure"]
    )


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin sepal length against petal length, with total and target species counts per bin."""
    is_target_label = F.col(FLOWERS.label) == DEFAULT_LABEL
    return scatter.compute_density_grid(_rows(spark, data_dir), *_AXES, is_target_label)


def scatter_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend line and correlation per species and pair of measures."""
    return scatter.fit_trend_lines(
        _read_labelled_rows(spark, data_dir), FLOWERS.measures, [FLOWERS.label]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic, uniform sample of each species' points for a scatter plot."""
    points = scatter.filter_finite_points(_read_labelled_rows(spark, data_dir), *_AXES)
    sampled_df = scatter.sample_per_group(
        points, [FLOWERS.label], "row_id", SAMPLE_SIZE
    )
    return sampled_df.select(FLOWERS.label, "pick_no", "n_points", "row_id", *_AXES)


def source_outlier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier rate per source to help detect wrong units and faulty instruments."""
    return profile.compute_outlier_rates(
        filter_label(spark, data_dir), FLOWERS.measures, _SOURCE_COLUMN
    )


def source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's drift from the overall distribution of each measure."""
    return profile.compute_drift(
        filter_label(spark, data_dir), FLOWERS.measures, _SOURCE_COLUMN
    )


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per source and overall in a single pass."""
    return profile.approx_box_stats(
        filter_label(spark, data_dir), FLOWERS.measures, _SOURCE_COLUMN
    )


def distinct_records_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct record count per source and overall."""
    return profile.approx_distinct_records(
        _rows(spark, data_dir), FLOWERS.columns, _SOURCE_COLUMN
    )


def outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove outliers to get an outlier-free range per source and measure."""
    counts = value_counts(
        filter_label(spark, data_dir), FLOWERS.measures, [_SOURCE_COLUMN]
    )
    return peel_outliers(counts, [_SOURCE_COLUMN, "measure"])


def stream_species_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream running counts, ranges and means per species and measure, and return the result."""
    stream_df = stream_table(spark, data_dir, "measurements")
    folder = create_scratch_folder(spark, "stats")
    return running_stats(stream_df, FLOWERS.measures, FLOWERS.label, folder).caught_up()


def cluster_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster specimens using only their measures as features."""
    return cluster(
        _rows(spark, data_dir), FLOWERS.measures, "row_id", band_by="petal_length"
    )


def classify_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a species for every row, including those with missing, rare or misspelt labels."""
    return classify(_rows(spark, data_dir), FLOWERS, "row_id").rows


def impute_petal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute petal width so that rows missing it can be included in the histogram."""
    return impute(_rows(spark, data_dir), FLOWERS, "petal_width", "row_id").rows


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).filter(F.col(FLOWERS.label).isNotNull())


def _value_counts_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(
        _read_labelled_rows(spark, data_dir), FLOWERS.measures, [FLOWERS.label]
    )
