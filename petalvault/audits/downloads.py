"""Audits for source list problems that only show up across multiple downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.operators.downloads import REQUEST_ORDER, check_urls, with_outcomes


def find_name_collisions(downloads: DataFrame) -> DataFrame:
    """Return file names shared by multiple HTTPS URLs, with the URL that would be written last."""
    return (
        check_urls(downloads)
        .filter("accepted")
        .groupBy("file_name", "url")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct(*REQUEST_ORDER)).alias("last_request"),
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_urls"),
            F.sum("n").alias("n_downloads"),
            F.max_by("url", "last_request").alias("last_url"),
        )
        .filter(F.col("n_urls") > 1)
    )


def find_stale_files(downloads: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return file names whose latest download request failed and should be retried.

    ``landed_at`` is the request time of the stale copy that the loaders still read, if any.
    """
    succeeded = F.col("outcome") == "ok"
    latest = F.max_by(
        F.struct("url", "outcome", "requested_at"), F.struct(*REQUEST_ORDER)
    )
    return (
        with_outcomes(downloads, chunks)
        .filter("accepted")
        .groupBy("file_name")
        .agg(
            latest.alias("last"),
            F.max(F.when(succeeded, F.col("requested_at"))).alias("landed_at"),
        )
        .select("file_name", "last.*", "landed_at")
        .filter(~succeeded)
    )
