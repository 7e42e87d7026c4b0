"""Resumable extract: tasks download byte ranges of a large file in parallel.

The only state shared between runs is this directory in the landing folder::

    _extract/transfers/
        answers/run_no=<n>/    the blocks that a run received, keyed by source version
        reports/run_no=<n>/    one row per URL: its outcome, and the bytes stored and fetched

A version is identified by URL, ETag, size and block size. A source without an ETag gets a new
version on every run, because its content cannot be confirmed as unchanged. Blocks from different
versions are never combined, and only complete bodies are landed. After that, the blocks are no
longer needed: later runs use the landing receipt to detect that the source is unchanged.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.functions.names import extract_file_name, is_https
from petalvault.operators.groups import join_lookup, get_latest_per_group
from petalvault.operators.tally import RowMetrics
from petalvault.sources import folders
from petalvault.sources.landing import LandingFolder
from petalvault.sources.remote import (
    ANSWER_SCHEMA,
    DEFAULT_RANGE_BYTES,
    Remote,
    numbered_blocks,
)
from petalvault.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_PART_BYTES = 4 << 20


@dataclass(frozen=True)
class TransferReport:
    """Summary of one run. ``sources`` has a row per URL, with its ``outcome`` and any ``error``.

    The outcome is ``complete``, ``unfinished``, or ``refused`` if the URL is not HTTPS.
    """

    run_no: int
    complete: int
    unfinished: int
    bytes_fetched: int
    sources: DataFrame


@dataclass(frozen=True)
class ResumableExtract:
    """Fetches sources in ranges of ``range_bytes`` and lands each once it is fully downloaded."""

    landing: LandingFolder
    range_bytes: int = DEFAULT_RANGE_BYTES

    def __post_init__(self) -> None:
        if self.range_bytes < 1:
            raise ValueError("a range needs at least one byte")

    def run(self, remote: Remote) -> TransferReport:
        """Fetch the missing blocks and land the downloads that are new and complete.

        A source that fails or changes mid-transfer stays unfinished without blocking the others,
        and its previous copy is kept. If complete sources share a file name, the URL that sorts
        last is landed.
        """
        spark = remote.sources.sparkSession
        run_no = folders.claim_sequence_number(spark, self._own("runs")) + 1
        with scratch_scope():
            sources_df = materialize(self._described(remote, run_no))
            self._store(
                remote.fetch(self._requests(sources_df), self.range_bytes), run_no
            )
            report = self._report(sources_df, run_no)
            self._land(report.sources)
        counts = report.complete, report.unfinished, report.bytes_fetched
        log.info(
            "run %d: %d sources complete, %d unfinished, %d bytes fetched",
            run_no,
            *counts,
        )
        return report

    def blocks(self, sources_df: DataFrame) -> DataFrame:
        """Return the deduplicated stored blocks for the sources in a report.

        The columns are ``file_name``, ``download_id``, ``block_no``, ``content`` and the ``run_no``
        that first fetched the block.
        """
        # Concurrent runs or a re-executed task may have stored duplicate blocks.
        by_block = self._stored_blocks(sources_df).groupBy(
            "file_name", "download_id", "block_no"
        )
        return by_block.agg(
            F.min("run_no").alias("run_no"), F.first("content").alias("content")
        )

    def _own(self, name: str) -> str:
        return f"{self.landing.path}/_extract/transfers/{name}"

    def _answers(self, spark: SparkSession) -> DataFrame:
        schema = f"{ANSWER_SCHEMA}, n_bytes int, run_no int"
        return folders.read_parquet(spark, self._own("answers"), schema)

    def _stored_blocks(self, sources_df: DataFrame) -> DataFrame:
        blocks_df = self._answers(sources_df.sparkSession).filter(
            F.col("block_no").isNotNull()
        )
        return join_lookup(
            blocks_df,
            sources_df.select("version", "file_name", "download_id"),
            ["version"],
        )

    def _described(self, remote: Remote, run_no: int) -> DataFrame:
        urls_df = remote.sources.select("url").distinct()
        is_accepted = is_https(F.col("url"))
        untagged_run_no = F.when(F.col("tag").isNull(), run_no).alias("run_no")
        version_key = F.struct(
            "url",
            "tag",
            "size",
            F.lit(self.range_bytes).alias("block"),
            untagged_run_no,
        )
        metadata_df = remote.describe(urls_df.filter(is_accepted)).withColumns(
            {
                "file_name": extract_file_name(F.col("url")),
                "version": F.sha2(F.to_json(version_key), 256),
            }
        )
        landed_df = self.landing.files(urls_df.sparkSession).selectExpr(
            "file_name", "file_id AS download_id", "true AS unchanged"
        )
        joined_df = metadata_df.join(landed_df, ["file_name", "download_id"], "left")
        flagged_df = joined_df.withColumn(
            "unchanged", F.isnotnull("unchanged") & F.isnotnull("tag")
        )
        return flagged_df.unionByName(
            urls_df.filter(~is_accepted), allowMissingColumns=True
        )

    def _requests(self, sources_df: DataFrame) -> DataFrame:
        """Build one request per missing block, or a single request for a source without an ETag."""
        pending_df = sources_df.filter("NOT unchanged AND error IS NULL")
        blocks_df = numbered_blocks(
            pending_df.filter("tag IS NOT NULL"), self.range_bytes
        )
        stored_df = self._answers(sources_df.sparkSession).select("version", "block_no")
        missing_df = blocks_df.join(stored_df, stored_df.columns, "left_anti")
        return missing_df.unionByName(
            pending_df.filter("tag IS NULL"), allowMissingColumns=True
        )

    def _store(self, responses_df: DataFrame, run_no: int) -> None:
        # Each task commits its own file, so its blocks are kept even if the job fails.
        sized_df = responses_df.withColumn("n_bytes", F.octet_length("content"))
        writer = sized_df.write.options(
            **folders.TASK_COMMIT_OPTIONS, **folders.LARGE_CELL_OPTIONS
        )
        writer.parquet(f"{self._own('answers')}/run_no={run_no}")

    def _report(self, sources_df: DataFrame, run_no: int) -> TransferReport:
        def when_current_run(column: str) -> Column:
            return F.when(F.col("run_no") == run_no, F.col(column))

        by_block = self._answers(sources_df.sparkSession).groupBy("version", "block_no")
        blocks_df = by_block.agg(
            F.max("n_bytes").alias("stored"),
            F.sum(when_current_run("n_bytes")).alias("fetched"),
            F.max("body_size").alias("body_size"),
            F.min(when_current_run("error")).alias("failure"),
        )
        progress_df = blocks_df.groupBy("version").agg(
            *[F.sum(name).alias(f"bytes_{name}") for name in ("stored", "fetched")],
            *[F.min(name).alias(name) for name in ("body_size", "failure")],
        )
        size = F.coalesce("size", "body_size")
        outcome = (
            F.when(F.col("version").isNull(), "refused")
            .when(F.col("unchanged") | (F.col("bytes_stored") == size), "complete")
            .otherwise("unfinished")
        )
        report_df = (
            sources_df.join(progress_df, "version", "left")
            .fillna(0, ["bytes_stored", "bytes_fetched"])
            .withColumns(
                {"size": size, "outcome": outcome, "error": F.nvl("error", "failure")}
            )
            .drop("body_size", "failure")
        )
        metric_exprs = {
            name: F.col("outcome") == name for name in ("complete", "unfinished")
        }
        metric_exprs["bytes_fetched"] = F.col("bytes_fetched")
        metrics = RowMetrics(**metric_exprs)
        saved_df = folders.write_parquet(
            metrics.watch(report_df), f"{self._own('reports')}/run_no={run_no}"
        )
        return TransferReport(
            run_no, sources=saved_df, **{name: metrics[name] for name in metric_exprs}
        )

    def _land(self, sources_df: DataFrame) -> None:
        complete_df = get_latest_per_group(
            sources_df.filter(F.col("outcome") == "complete"), ["file_name"], ["url"]
        )
        pending_df = materialize(complete_df.filter(~F.col("unchanged")))
        if pending_df.isEmpty():
            return
        chunk_exprs = ["download_id", "block_no AS chunk_no", "content AS chunk_bytes"]
        self.landing.land(
            pending_df.select("download_id", "file_name"),
            self._stored_blocks(pending_df).selectExpr(*chunk_exprs),
            chunks_per_part=max(_PART_BYTES // self.range_bytes, 1),
        )
