"""Audits of the landing folder: file headers, file versions and duplicate files."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.text import is_number
from petalvault.layout import Layout
from petalvault.operators import records, sizing
from petalvault.operators.groups import (
    Running,
    join_lookup,
    with_running,
    with_group_aggregates,
    without,
)
from petalvault.operators.multisets import count_by_side
from petalvault.operators.records import ARRIVAL_ORDER, filter_data_lines
from petalvault.sources.scratch import materialize


def classify_headers(files: DataFrame, lines: DataFrame, layout: Layout) -> DataFrame:
    """Classify each file's first line, and count the data lines that repeat it.

    Columns are resolved by name for ``standard`` and ``by_name`` headers, and by position for
    ``foreign`` ones. ``data`` means that the file has no header, so its first row is dropped. Files
    whose header is ``unusable`` or ``none`` are rejected by the batch job.
    """
    names = F.col("names")
    header_kind = (
        F.when(names == F.lit(list(layout.columns)), "standard")
        .when(F.array_contains(names, layout.label), "by_name")
        .when(is_number(names[0]), "data")
        .when(F.size(names) == len(layout.columns), "foreign")
        .otherwise("unusable")
    )
    headers = sizing.materialize_if_expensive(
        records.headers(lines).select(
            "file_id",
            "header_text",
            header_kind.alias("header_kind"),
            F.size(names).alias("n_fields"),
        )
    )
    repeat_counts = (
        join_lookup(
            filter_data_lines(lines),
            headers.select("file_id", "header_text"),
            ["file_id"],
        )
        .groupBy("file_id")
        .agg(F.count_if(F.col("line_text") == F.col("header_text")).alias("n_repeats"))
    )
    return (
        files.select("file_id")
        .join(headers.drop("header_text"), "file_id", "left")
        .join(repeat_counts, "file_id", "left")
        .fillna({"header_kind": "none", "n_fields": 0, "n_repeats": 0})
    )


def diff_file_versions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count unchanged, added and removed data lines between consecutive versions of each file."""
    previous_version = Running("max", F.struct(*ARRIVAL_ORDER))
    rewrites = sizing.materialize_if_expensive(
        with_running(files, ["file_name"], ARRIVAL_ORDER, previous=previous_version)
        .filter(F.col("previous").isNotNull())
        .select(
            "file_id", "file_name", F.col("previous.file_id").alias("previous_file_id")
        )
    )
    # A version appears in up to two diffs. Explode the pairs so its lines are scanned only once.
    diff_sides = rewrites.select(
        F.col("file_id").alias("rewrite_id"),
        F.posexplode(F.array("previous_file_id", "file_id")).alias("is_new", "file_id"),
    )
    n_new = F.col("n_new")
    n_old = F.col("n") - F.col("n_new")
    n_same = F.least(n_new, n_old)
    changes = (
        join_lookup(filter_data_lines(lines), diff_sides, ["file_id"])
        .groupBy("rewrite_id", "line_text")
        .agg(F.count("*").alias("n"), F.sum("is_new").alias("n_new"))
        .groupBy(F.col("rewrite_id").alias("file_id"))
        .agg(
            F.sum(n_same).alias("n_same"),
            F.sum(n_new - n_same).alias("n_added"),
            F.sum(n_old - n_same).alias("n_removed"),
        )
    )
    return rewrites.join(changes, "file_id", "left").fillna(
        0, ["n_same", "n_added", "n_removed"]
    )


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files with the same data lines as an earlier file, ignoring line order.

    Files with the same line count and checksum (sum of line hashes) are candidates, and only their
    lines are shuffled. Each is compared line by line with the earliest file in its group.
    Mismatches are checksum collisions, and are compared with each other in the next iteration.
    """
    checksum = F.sum(F.xxhash64("line_text").cast("decimal(28,0)")).alias("hashes")
    file_stats = (
        filter_data_lines(lines)
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"), checksum)
    )
    pending = sizing.materialize_if_expensive(file_stats.join(files, "file_id"))
    duplicates = []
    earliest_file = F.min(F.struct(*ARRIVAL_ORDER, "file_name"))
    while not duplicates or not pending.isEmpty():
        with_earliest = with_group_aggregates(
            pending, ["n_lines", "hashes"], first=earliest_file
        )
        candidates = materialize(
            with_earliest.filter(F.col("file_id") != F.col("first.file_id"))
        )
        mismatched = materialize(
            _find_mismatched_candidates(candidates, filter_data_lines(lines))
        )
        duplicates.append(candidates.join(mismatched, "file_id", "left_anti"))
        pending = candidates.join(mismatched, "file_id", "left_semi").drop("first")
    return reduce(DataFrame.union, duplicates).select(
        "file_id",
        F.col("first.file_id").alias("first_file_id"),
        (F.col("file_name") == F.col("first.file_name")).alias("same_name"),
        "n_lines",
    )


def _find_mismatched_candidates(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ids of candidates with a line whose count differs in their ``first`` file."""
    pairs = candidates.select("file_id", F.col("first.file_id").alias("first_id"))
    file_ids = pairs.select(
        F.explode(F.array("file_id", "first_id")).alias("file_id")
    ).distinct()
    counts = (
        join_lookup(lines, file_ids, ["file_id"])
        .groupBy("file_id", "line_text")
        .count()
    )
    counts = sizing.materialize_if_expensive(counts)
    originals = counts.withColumnRenamed("file_id", "first_id")
    unmatched = without(
        join_lookup(counts, pairs, ["file_id"]), originals, originals.columns
    )
    return unmatched.select("file_id").distinct()


def find_batch_stream_divergence(
    files: DataFrame, lines: DataFrame, layout: Layout, label: str
) -> DataFrame:
    """Return file names for which the batch and streaming jobs load different rows.

    The batch job parses a file's latest version by header; the streaming job parses the earliest
    by position. ``n_common`` counts the rows that both would load after filtering by label.
    """
    candidates = records.prefilter_by_label(filter_data_lines(lines), label)
    earliest = records.get_earliest_versions(files).select("file_id", "file_name")
    latest = records.get_latest_versions(files).select("file_id", "file_name")
    readable = latest.join(records.get_header_positions(lines, layout), "file_id")
    counts = count_by_side(
        ["file_name", *layout.measures],
        n_batch=records.parse_records(
            join_lookup(candidates, readable, ["file_id"]),
            layout,
            label,
            by_header=True,
        ),
        n_stream=records.parse_records(
            join_lookup(candidates, earliest, ["file_id"]), layout, label
        ),
    )
    return (
        counts.groupBy("file_name")
        .agg(
            F.sum("n_batch").alias("n_batch"),
            F.sum("n_stream").alias("n_stream"),
            F.sum(F.least("n_batch", "n_stream")).alias("n_common"),
        )
        .filter(F.col("n_common") < F.greatest("n_batch", "n_stream"))
    )
