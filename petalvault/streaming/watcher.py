"""Landing folder watcher that filters, encrypts, loads, charts and publishes incoming files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.functions.cipher import count_required_tokens
from petalvault.functions.keys import require_key
from petalvault.operators.encryption import encrypt
from petalvault.operators.groups import Running, with_running, with_group_aggregates
from petalvault.operators.records import ARRIVAL_ORDER, FILE_SCHEMA
from petalvault.operators.sizing import coalesce_if_small
from petalvault.plans.load import booked, load_files, load_tokens
from petalvault.settings import Settings
from petalvault.sources.incremental import BatchLog
from petalvault.sources.landing import Landing
from petalvault.sources.scratch import materialize, cache_in_scope
from petalvault.streaming import runner

_LOG_SCHEMA = f"{FILE_SCHEMA}, outcome string, n_rows bigint, n_kept bigint, published_so_far bigint"
_OUTCOME_EXPR = (
    "CASE WHEN NOT is_read THEN 'ignored' WHEN n_kept > 0 THEN 'loaded' "
    "WHEN n_rows > 0 THEN 'no_match' ELSE 'empty' END"
)
_LOAD_TOTAL_EXPRS = (
    "count_if(outcome = 'loaded') AS n_files",
    "sum(cost) AS cost",
    f"max_by(place, if(outcome = 'loaded', struct({', '.join(ARRIVAL_ORDER)}), NULL)) AS newest",
)


@dataclass(frozen=True)
class Watcher:
    """Watches a landing folder and logs the outcome of each file.

    Only the first version of each file name is read, unless ``reread_downloads`` is enabled. A file
    with rows that pass the filter overwrites the output CSV, table and charts, and those rows are
    published to the topic; other files leave the outputs unchanged. With ``dry_run``, only the log
    is written.

    The files in a micro-batch are read once. Their matching rows are encrypted and stored in one
    job, then published from storage. The CSV and table get only the latest file's rows, which gives
    the same result as processing the files sequentially. Previously seen file names are tracked in
    streaming state, so the cost of a batch does not grow with history. A batch that exceeds the key
    budgets stops the watcher.
    """

    landing: Landing
    settings: Settings
    dry_run: bool = False

    def __post_init__(self) -> None:
        if not self.dry_run:
            require_key(self.settings.key)

    def start(self, spark: SparkSession) -> StreamingQuery:
        """Start a query that runs until stopped. The folder may initially be empty or missing."""
        return self._start(spark, self.settings.trigger_interval)

    def catch_up(self, spark: SparkSession) -> None:
        """Process the files that have arrived since the last checkpoint, then stop."""
        self._start(spark, None).awaitTermination()

    def file_log(self, spark: SparkSession) -> DataFrame:
        """Return one row per processed file, with row counts and cumulative ``published_so_far``.

        ``outcome`` is ``ignored`` (a later version), ``empty``, ``no_match`` or ``loaded``.
        """
        return self._log.read(spark)

    @property
    def _log(self) -> BatchLog:
        return BatchLog(f"{self.settings.progress_dir}/file_log", _LOG_SCHEMA)

    def _start(self, spark: SparkSession, interval: str | None) -> StreamingQuery:
        checkpoint_dir = f"{self.settings.progress_dir}/checkpoint"
        arrivals_df = self.landing.arrivals(spark).withColumn("is_file", F.lit(True))
        new_names_df = (
            arrivals_df.select("file_name")
            .distinct()
            .withColumn("is_file", F.lit(False))
        )
        combined_df = arrivals_df.unionByName(new_names_df, allowMissingColumns=True)
        return runner.start(combined_df, self._handle, checkpoint_dir, interval)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        files_df = self._with_choice(coalesce_if_small(materialize(batch_df)))
        records_df = cache_in_scope(
            self.landing.marked_records(files_df.filter("is_read"), self.settings.label)
        )
        metrics = Observation()
        outcomes_df = self._assessed(files_df, records_df).observe(
            metrics, *map(F.expr, _LOAD_TOTAL_EXPRS)
        )
        log_df = coalesce_if_small(materialize(outcomes_df))
        if not self.dry_run and metrics.get["n_files"]:
            self._load(records_df.filter("is_kept"), batch_id, **metrics.get)
        previous_total = self._published_before(batch_df.sparkSession, batch_id)
        running_total = previous_total + F.expr("zeroifnull(kept_before) + n_kept")
        batch_log_df = log_df.withColumn("batch", F.lit(batch_id))
        kept_before = Running("sum", "n_kept")
        cumulative_df = with_running(
            batch_log_df, ["batch"], ARRIVAL_ORDER, kept_before=kept_before
        )
        self._log.write(
            cumulative_df.withColumn("published_so_far", running_total), batch_id
        )

    def _published_before(self, spark: SparkSession, batch_id: int) -> int:
        """Return the cumulative published row count as of the last non-empty batch."""
        for previous_batch_id in reversed(range(batch_id)):
            log_df = coalesce_if_small(self._log.read_batch(spark, previous_batch_id))
            (total,) = log_df.agg(F.max("published_so_far")).first()
            if total is not None:
                return total
        return 0

    def _with_choice(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's files with an ``is_read`` flag marking the versions to read."""
        reread = self.settings.reread_downloads
        version = f"struct({', '.join(ARRIVAL_ORDER)})"
        versions_df = with_group_aggregates(
            batch_df.distinct(),
            ["file_name"],
            chosen=F.expr(
                f"{'max' if reread else 'min'}(if(is_file, {version}, NULL))"
            ),
            is_due=F.expr(f"bool_or({reread} OR NOT is_file)"),
        )
        is_read = F.expr(f"is_due AND {version} = chosen")
        return (
            versions_df.filter("is_file")
            .withColumn("is_read", is_read)
            .drop("chosen", "is_due")
        )

    def _assessed(self, files_df: DataFrame, records_df: DataFrame) -> DataFrame:
        """Add row counts, token cost and an outcome to each file."""
        token_cost = F.when(
            F.col("is_kept"), count_required_tokens(self.settings.layout.columns)
        )
        by_file = coalesce_if_small(records_df).groupBy("place")
        counts_df = by_file.agg(
            F.expr("count(*) n_rows"),
            F.expr("count_if(is_kept) n_kept"),
            F.sum(token_cost).alias("cost"),
        )
        # A sort-merge join of two single-partition inputs avoids the extra job a broadcast needs.
        read_counts_df = counts_df.selectExpr("*", "true AS is_read").hint("merge")
        joined_df = files_df.join(read_counts_df, ["place", "is_read"], "left")
        return joined_df.fillna(0, ["n_rows", "n_kept"]).withColumn(
            "outcome", F.expr(_OUTCOME_EXPR)
        )

    def _load(
        self, kept: DataFrame, batch_id: int, n_files: int, cost: int, newest: object
    ) -> None:
        spark, settings = kept.sparkSession, self.settings
        keyed_df = booked(kept.drop("is_kept"), settings, cost)
        encrypted_df = encrypt(
            keyed_df, settings.keys_for(keyed_df), settings.layout.columns
        )
        send_id = f"{runner.get_stream_id(spark)}-{batch_id}"
        if n_files == 1:
            load_tokens(encrypted_df.drop("place"), settings, send_id=send_id)
        else:
            load_files(materialize(encrypted_df), "place", newest, settings, send_id)
