"""Batch job that ingests the landing folder and publishes to the topic."""

from pyspark.sql import SparkSession

from petalvault.functions.keys import require_key
from petalvault.plans.load import LoadReport, load
from petalvault.settings import Settings
from petalvault.sources.landing import LandingFolder
from petalvault.sources.scratch import materialize


def load_landed_files(
    spark: SparkSession, landing: LandingFolder, settings: Settings
) -> LoadReport:
    """Filter, store, chart and publish all landed files as one load.

    The job fails on the first error. If no row has the configured label, the stores are left empty.
    """
    require_key(settings.key)
    files_df = materialize(landing.files(spark))
    return load(landing.records_by_place(files_df, settings.label), settings)
