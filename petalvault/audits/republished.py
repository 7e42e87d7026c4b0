"""Detect duplicate publishing runs (bursts) on a topic whose messages have no keys.

This is a multiset similarity join with prefix filtering (Xiao et al., 2008): two bursts that share
90% of their messages have a common record among the rarest 10% of each. Only the earliest match is
needed, so each burst probes an inverted index of those records, oldest burst first, in batches of
increasing size, and stops at its match. A table that was published a thousand times therefore
takes a few thousand comparisons instead of half a million.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.operators import messages, redelivery
from petalvault.operators.groups import Running, join_lookup, earliest, with_running
from petalvault.operators.messages import POSITION_COLUMNS
from petalvault.sources.scratch import materialize

_FIRST_HOLDERS, _GROWTH = 4, 8


def find_republished_bursts(
    deliveries: DataFrame,
    columns: Sequence[str],
    gap_seconds: int = 10,
    min_percent: int = 90,
) -> DataFrame:
    """Return each burst that duplicates an earlier one, with its earliest match.

    Valid, timestamped messages are sessionized into bursts across all partitions; a gap of more
    than ``gap_seconds`` starts a new burst. Records are compared on the exact text of ``columns``
    with null-safe equality. The overlap of two bursts is the size of their multiset intersection.
    They match if both have at least two messages and the overlap is at least ``min_percent`` of
    the larger burst.

    Returns ``first_sent``, ``last_sent`` and ``n_messages``, then ``earlier_first_sent``,
    ``earlier_n_messages`` and ``n_shared``.
    """
    if not 0 < min_percent <= 100 or gap_seconds < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and pause_seconds at least 1"
        )
    gap_micros = gap_seconds * 1_000_000
    slot_counts = materialize(_count_records_by_slot(deliveries, columns, gap_micros))
    slots = materialize(_assign_slots_to_bursts(slot_counts, gap_micros))
    sizes = slots.groupBy("burst").agg(
        F.max("last").alias("last"), F.sum("n").alias("size")
    )
    bursts = materialize(sizes.filter(F.col("size") >= 2))

    with_burst = join_lookup(slot_counts, slots.select("slot", "burst"), ["slot"])
    record_counts = materialize(
        with_burst.groupBy("burst", "record").agg(F.sum("n").alias("n"))
    )
    prefixes = materialize(_build_prefix_filter(record_counts, bursts, min_percent))
    return bursts.join(
        _find_earliest_matches(prefixes, record_counts, min_percent), "burst"
    ).select(
        F.timestamp_micros("burst").alias("first_sent"),
        F.timestamp_micros("last").alias("last_sent"),
        F.col("size").alias("n_messages"),
        F.timestamp_micros("earlier").alias("earlier_first_sent"),
        F.col("earlier_size").alias("earlier_n_messages"),
        "n_shared",
    )


def _count_records_by_slot(
    deliveries: DataFrame, columns: Sequence[str], gap_micros: int
) -> DataFrame:
    """Count records per time slot. Slots are ``gap_micros`` wide, so none spans two bursts."""
    decoded = messages.decode(deliveries.dropna(subset=["sent_at"]), columns)
    records = decoded.filter(messages.is_valid()).select(
        *POSITION_COLUMNS,
        F.unix_micros("sent_at").alias("sent"),
        F.to_json(F.array(*map(named, columns))).alias("record"),
    )
    slot = F.col("sent") - F.pmod("sent", F.lit(gap_micros))
    return (
        redelivery.each_once(records)
        .groupBy(slot.alias("slot"), "record")
        .agg(
            F.min("sent").alias("first"),
            F.max("sent").alias("last"),
            F.count("*").alias("n"),
        )
    )


def _assign_slots_to_bursts(slot_counts: DataFrame, gap_micros: int) -> DataFrame:
    """Return each slot's totals and its ``burst``, identified by the burst's start time."""
    slots = slot_counts.groupBy("slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    )
    previous_ends = slots.select(
        (F.col("slot") + gap_micros).alias("slot"), F.col("last").alias("previous")
    )
    starts_burst = F.coalesce(
        F.col("first") - F.col("previous") > gap_micros, F.lit(True)
    )
    marked = slots.join(previous_ends, "slot", "left").withColumn(
        "own", F.when(starts_burst, F.col("first"))
    )
    forward_filled = with_running(marked, [], ["slot"], ongoing=Running("max", "own"))
    return forward_filled.select(
        "slot", "last", "n", F.coalesce("own", "ongoing").alias("burst")
    )


def _build_prefix_filter(
    record_counts: DataFrame, bursts: DataFrame, min_percent: int
) -> DataFrame:
    """Return each burst's prefix: the records that could be the rarest it shares with a match.

    ``rest`` counts the burst's messages from that record on, ordered rarest first. It is an upper
    bound on the overlap.
    """
    frequencies = materialize(
        record_counts.groupBy("record").agg(F.count("*").alias("holders"))
    )
    enriched = join_lookup(
        join_lookup(record_counts, frequencies, ["record"]),
        bursts.drop("last"),
        ["burst"],
    )
    ranked = with_running(
        enriched, ["burst"], ["holders", "record"], rarer=Running("sum", "n")
    )
    return (
        ranked.withColumn("rest", F.col("size") - F.zeroifnull("rarer"))
        .filter(
            (F.col("holders") > 1)
            & (100 * F.col("rest") >= min_percent * F.col("size"))
        )
        .select("burst", "size", "record", "rest")
    )


def _find_earliest_matches(
    prefixes: DataFrame, record_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return the earliest match per ``burst``: ``earlier``, ``earlier_size`` and ``n_shared``."""
    join_keys = ["record", "size_class"]
    size = F.col("size")
    bucketed = prefixes.withColumn("size_class", _size_bucket(size))
    ranked = with_running(
        bucketed, join_keys, ["burst"], place=Running("sum", F.lit(1))
    )
    renames = {"burst": "earlier", "size": "earlier_size", "rest": "earlier_rest"}
    index = materialize(ranked.fillna(0, ["place"]).withColumnsRenamed(renames))

    min_size = F.floor(size * min_percent / 100)
    max_size = F.ceil(size * 100 / min_percent)
    size_buckets = F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size)))
    probes = prefixes.withColumn("size_class", size_buckets).withColumn(
        "before", F.col("burst")
    )
    is_earlier = F.col("earlier") < F.col("before")
    could_match = _meets_overlap_threshold(F.least("rest", "earlier_rest"), min_percent)

    matches, start, end = None, 0, _FIRST_HOLDERS
    while matches is None or not probes.isEmpty():
        candidates = join_lookup(
            probes, index.filter(F.col("place").between(start, end - 1)), join_keys
        )
        candidates = candidates.filter(is_earlier & could_match)
        pairs = materialize(
            candidates.select("burst", "size", "earlier", "earlier_size").distinct()
        )
        verified = materialize(
            _verify_candidate_pairs(pairs, record_counts, min_percent)
        )
        matches = verified if matches is None else matches.unionByName(verified)

        # Keep a probe only while its next index entry is older than the burst's best match so far.
        bounded = join_lookup(
            probes, verified.select("burst", "earlier"), ["burst"], "left"
        )
        bounded = bounded.withColumn("before", F.least("before", "earlier")).drop(
            "earlier"
        )
        next_entries = index.filter(F.col("place") == end).select(*join_keys, "earlier")
        probes = materialize(
            join_lookup(bounded, next_entries, join_keys)
            .filter(is_earlier)
            .drop("earlier")
        )
        start, end = end, end * _GROWTH
    return earliest(matches, ["burst"], ["earlier"])


def _verify_candidate_pairs(
    pairs: DataFrame, record_counts: DataFrame, min_percent: int
) -> DataFrame:
    """Compute each pair's overlap, and keep each burst's earliest pair that meets the threshold."""
    earlier_counts = record_counts.withColumnsRenamed(
        {"burst": "earlier", "n": "earlier_n"}
    )
    matches = (
        join_lookup(
            join_lookup(record_counts, pairs, ["burst"]),
            earlier_counts,
            ["earlier", "record"],
        )
        .groupBy(*pairs.columns)
        .agg(F.sum(F.least("n", "earlier_n")).alias("n_shared"))
        .filter(_meets_overlap_threshold(F.col("n_shared"), min_percent))
    )
    return earliest(matches.drop("size"), ["burst"], ["earlier"])


def _meets_overlap_threshold(overlap: Column, min_percent: int) -> Column:
    return 100 * overlap >= min_percent * F.greatest("size", "earlier_size")


def _size_bucket(size: Column) -> Column:
    return F.length(F.bin(size))
