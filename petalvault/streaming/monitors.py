"""Topic monitors: hourly traffic, publishing bursts, daily quartiles and outlier alerts.

Producer clocks can lag by days, and a watermark would drop their messages as late data. The
monitors therefore use no watermark: each message counts toward its event-time window however late
it arrives, and the aggregations keep one state row per window. Output tables are partitioned by
time, so a batch rewrites only recent rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from petalvault.functions.columns import named
from petalvault.layout import Layout
from petalvault.operators import messages
from petalvault.operators.boxplot import Fences, is_outlier, find_outlier_cells
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.operators.profile import approx_quartiles
from petalvault.operators.values import unpivot_finite_measures
from petalvault.sources.incremental import BatchLog
from petalvault.sources.topic import MessageSource
from petalvault.streaming import runner
from petalvault.streaming.aggregates import LiveTable

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_ALERT_SCHEMA = (
    "partition_no int, offset_no bigint, measure string, value_cm double, side string"
)


def hourly_stats(
    spark: SparkSession,
    source: MessageSource,
    layout: Layout,
    measure: str,
    output_dir: str,
) -> LiveTable:
    """Aggregate message count, invalid count, payload bytes and mean ``measure`` per UTC hour."""
    payload_bytes = F.zeroifnull(F.octet_length("payload")).alias("payload_bytes")
    stats_df = (
        _read_timestamped_records(
            spark, source, layout, ["status", payload_bytes, named(measure)]
        )
        .groupBy(
            F.timestamp_micros(_floor_to_period("sent_at", _MICROS_PER_HOUR)).alias(
                "hour_start"
            )
        )
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~messages.is_valid()).alias("n_invalid"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.avg(named(measure)).alias(f"mean_{measure}"),
        )
    )
    return LiveTable(
        stats_df, ["hour_start"], output_dir, _week_index(F.unix_micros("hour_start"))
    )


def daily_quartiles(
    spark: SparkSession, source: MessageSource, layout: Layout, output_dir: str
) -> LiveTable:
    """Compute exact counts and approximate quartiles per UTC day and measure, in bounded space."""
    day = F.date_from_unix_date(
        (_floor_to_period("sent_at", _MICROS_PER_DAY) / _MICROS_PER_DAY).cast("int")
    )
    measures_df = _read_timestamped_records(
        spark, source, layout, [named(name) for name in layout.measures]
    )
    quartiles_df = (
        unpivot_finite_measures(
            measures_df.withColumn("sent_on", day), layout.measures, ["sent_on"]
        )
        .groupBy("sent_on", "measure")
        .agg(F.count("*").alias("n"), *approx_quartiles(F.col("value")))
    )
    return LiveTable(
        quartiles_df, ["sent_on", "measure"], output_dir, F.trunc("sent_on", "month")
    )


def activity_slots(
    spark: SparkSession, source: MessageSource, output_dir: str, gap_seconds: int = 10
) -> LiveTable:
    """Aggregate each topic partition's messages into tumbling windows (slots) of ``gap_seconds``.

    A gap that ends a burst cannot fit inside a slot, so :func:`merge_slots_into_bursts` needs only
    these aggregates. Unlike a session window, slots spread a hot partition across all tasks.
    """
    slot = _floor_to_period("sent_at", gap_seconds * _MICROS_PER_SECOND)
    slots_df = (
        source.each_once(
            source.stream(spark).drop("payload").dropna(subset=["sent_at"])
        )
        .groupBy("partition_no", slot.alias("slot"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("n_messages"),
        )
    )
    return LiveTable(
        slots_df, ["partition_no", "slot"], output_dir, _week_index(F.col("slot"))
    )


def merge_slots_into_bursts(slots_df: DataFrame, gap_seconds: int = 10) -> DataFrame:
    """Sessionize :func:`activity_slots` output into bursts with no gap above ``gap_seconds``.

    Slots are merged within each day first. Only bursts near midnight are then merged across days.
    """
    gap_micros = gap_seconds * _MICROS_PER_SECOND
    with_day_df = slots_df.withColumn(
        "day", _floor_to_period("first_sent", _MICROS_PER_DAY)
    )
    daily_df = _merge_spans(with_day_df, ["partition_no", "day"], gap_micros)
    near_midnight = (F.unix_micros("first_sent") - F.col("day") <= 2 * gap_micros) | (
        F.unix_micros("last_sent") - F.col("day") >= _MICROS_PER_DAY - gap_micros
    )
    cross_day_df = _merge_spans(
        daily_df.filter(near_midnight), ["partition_no"], gap_micros
    )
    return daily_df.filter(~near_midnight).drop("day").unionByName(cross_day_df)


@dataclass(frozen=True)
class OutlierAlerts:
    """Appends an alert for each measure in a message that falls outside its ``fences``."""

    source: MessageSource
    fences: Mapping[str, Fences]
    layout: Layout
    folder: str

    def start(self, spark: SparkSession, interval: str | None = None) -> StreamingQuery:
        """Consume the topic from the last checkpoint. Restarts do not duplicate alerts."""
        measures = self.layout.measures
        decoded_df = messages.decode_records(self.source.stream(spark), self.layout)
        # Deduplicate after filtering so that only messages with outliers are shuffled.
        outliers_df = decoded_df.filter(is_outlier(self.fences)).select(
            *POSITION_COLUMNS, *measures
        )
        cells_df = find_outlier_cells(
            self.source.each_once(outliers_df), measures, self.fences, POSITION_COLUMNS
        )
        alerts_df = cells_df.withColumnRenamed("value", "value_cm")
        return runner.start(
            alerts_df, self._alerts.write, f"{self.folder}/progress", interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all alerts written so far."""
        return self._alerts.read(spark)

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(f"{self.folder}/alerts", _ALERT_SCHEMA)


def _read_timestamped_records(
    spark: SparkSession,
    source: MessageSource,
    layout: Layout,
    columns: Sequence[Column | str],
) -> DataFrame:
    """Stream deduplicated messages that have a timestamp, decoded first to not shuffle payloads."""
    decoded_df = messages.decode_records(
        source.stream(spark).dropna(subset=["sent_at"]), layout
    )
    return source.each_once(decoded_df.select(*POSITION_COLUMNS, "sent_at", *columns))


def _floor_to_period(timestamp_col: str, period_micros: int) -> Column:
    """Return the start of the period in epoch microseconds, regardless of session time zone."""
    micros = F.unix_micros(timestamp_col)
    return micros - F.pmod(micros, F.lit(period_micros))


def _week_index(micros: Column) -> Column:
    return F.floor(micros / (7 * _MICROS_PER_DAY))


def _merge_spans(
    spans_df: DataFrame, group_cols: Sequence[str], max_gap_micros: int
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("first_sent")
    gap_micros = F.unix_micros("first_sent") - F.unix_micros(
        F.lag("last_sent").over(window)
    )
    return (
        spans_df.withColumn("after_pause", gap_micros > max_gap_micros)
        .withColumn("burst", F.count_if("after_pause").over(window))
        .groupBy(*group_cols, "burst")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("n_messages").alias("n_messages"),
        )
        .drop("burst")
    )
