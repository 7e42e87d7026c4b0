"""Find repeated windows by partitioning a corpus into blocks that a single task can index.

A corpus-wide index does not fit on one machine, and querying every block's index with every
document takes quadratic time. Instead, passages are routed to the only block that can match them:

1. The *anchor* of a window is its minimizer: the minimum hash of the shorter n-grams inside it.
   Equal windows have equal anchors, so a window with a unique anchor cannot be a duplicate.
2. Each recurring anchor is assigned a *bucket* (the ``home`` column): the minimum id of the
   document sections that contain it. Adjacent windows in the same bucket are merged into one
   passage, so duplicated text is shuffled roughly once.
3. Passages from several buckets form a block, which is indexed to mark the duplicate windows.
4. A skewed bucket, too large for a block or for its share of a task, is split by salting, and each
   part is searched independently. The first occurrences in each part go to the next iteration,
   with the full window hash as the anchor, until no bucket needs splitting.

Hashes are only used for routing. The index compares the actual text, so results are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import (
    select_keyed_texts,
    materialize,
    materialize_with_cleanup,
)
from petalvault.llm.suffixes import Block, window_start_mask
from petalvault.llm.units import ByteSequences, WordSequences

_SECTION_UNITS = 1024
# 48 bits keep the anchor collision rate at about 1% for 100 TB of text.
_ANCHOR_MASK = (1 << 48) - 1

_POSITION_SCHEMA = "doc_id long, version long, start long"
_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Search:
    """Configuration for finding duplicate sequences of ``window`` units.

    ``mark`` takes a block and the window length, and returns a mask of the start positions of
    duplicate windows. ``within_document`` controls whether repeats within one document count. A
    bucket with at most ``few_passages`` passages is split only if it exceeds the block size.
    """

    units: type[ByteSequences] | type[WordSequences]
    window: int
    mark: Callable[[Block, int], np.ndarray]
    within_document: bool
    block_units: int
    whole_anchors: bool = False
    few_passages: int = 256

    def __post_init__(self) -> None:
        if self.window < 1 or self.block_units < 1:
            raise ValueError("windows and blocks must hold at least one unit")

    @property
    def slack(self) -> int:
        """The window length minus the anchor n-gram length."""
        return 0 if self.whole_anchors else self.window * 3 // 5

    def refined(self) -> "Search":
        """Return the next iteration's configuration. Larger blocks guarantee termination."""
        block_units = 2 * self.block_units
        max_passages = 2 * self.few_passages
        return replace(
            self, whole_anchors=True, block_units=block_units, few_passages=max_passages
        )


def remove_repeats(documents: DataFrame, search: Search) -> DataFrame:
    """Return ``doc_id, n_units, n_removed``, removed ``spans`` and ``kept`` bytes for each row."""
    texts_df = select_keyed_texts(documents)
    spans_df = materialize_with_cleanup(
        documents.sparkSession, lambda: _find_repeated_spans(texts_df, search)
    )
    joined_df = texts_df.join(spans_df, "key", "left").select(
        "key.doc_id", "text", "spans"
    )
    schema = f"doc_id long, n_units long, n_removed long, {_SPANS_SCHEMA}, kept binary"
    return joined_df.mapInArrow(partial(_remove_spans, search), schema)


def _find_repeated_spans(texts_df: DataFrame, search: Search) -> DataFrame:
    passages_df = texts_df.select("key.*", F.lit(0).cast("long").alias("start"), "text")
    passages_df = passages_df.filter(F.col("doc_id").isNotNull())
    span_dfs = []
    while True:
        routed = materialize(_route_passages(passages_df, search))
        skewed_df = materialize(_find_skewed_groups(routed, search))
        result_df = materialize(
            _searched(routed.join(skewed_df, "home", "left"), search)
        )
        span_dfs.append(result_df.filter(F.col("text").isNull()))
        if skewed_df.isEmpty():
            break
        passages_df = result_df.filter(F.col("text").isNotNull()).drop("end")
        search = search.refined()
    by_document = reduce(DataFrame.union, span_dfs).groupBy(
        F.struct("doc_id", "version").alias("key")
    )
    return by_document.agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _route_passages(passages_df: DataFrame, search: Search) -> DataFrame:
    """Return the passage segments that may be duplicates, each with its ``home`` bucket."""
    anchors_df = passages_df.drop("version").mapInArrow(
        partial(_extract_anchors, search),
        "anchor long, doc_id long, start long, section long",
    )
    is_recurring = (
        F.count("*") > 1
        if search.within_document
        else F.min("doc_id") < F.max("doc_id")
    )
    section_id = F.col("doc_id").bitwiseXOR(F.shiftleft("section", 40))
    buckets_df = anchors_df.groupBy("anchor").agg(
        F.min(section_id).alias("home"), is_recurring.alias("recurs")
    )
    routes_df = (
        anchors_df.join(
            materialize(buckets_df.filter("recurs").drop("recurs")), "anchor"
        )
        .groupBy("doc_id", "start")
        .agg(F.collect_list(F.struct("anchor", "home")).alias("homes"))
    )
    joined_df = passages_df.join(materialize(routes_df), ["doc_id", "start"])
    schema = f"{_POSITION_SCHEMA}, text binary, home long, weight long"
    return joined_df.mapInArrow(partial(_split_passages, search), schema).distinct()


def _find_skewed_groups(routed: DataFrame, search: Search) -> DataFrame:
    """Return the buckets that need splitting, with the number of ``parts`` for each.

    Thousands of short passages that share one common line can fit in a single block. To avoid a
    straggler task, each part is also capped at half the average number of passages per task.
    """
    num_partitions = int(routed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_passages = max(routed.count() // (2 * num_partitions), search.few_passages)
    load_factor = F.greatest(
        F.sum("weight") / search.block_units, F.count("*") / max_passages
    )
    return (
        routed.groupBy("home")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter(F.col("parts") > 1)
    )


def _searched(routed: DataFrame, search: Search) -> DataFrame:
    """Return duplicate spans (null ``text``) and the unresolved passages from split buckets."""
    salt = F.pmod(F.xxhash64("doc_id", "version", "start"), "parts")
    salted_df = routed.withColumns(
        {"group": F.xxhash64("home", salt), "split": F.col("parts").isNotNull()}
    ).drop("home", "parts")
    sorted_df = salted_df.repartition("group").sortWithinPartitions("group")
    return sorted_df.mapInArrow(
        partial(_search_blocks, search), f"{_POSITION_SCHEMA}, end long, text binary"
    )


def _compute_minimizers(
    units: ByteSequences | WordSequences, search: Search
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's n-gram hash (always odd) and minimizer (0 if no window starts)."""
    padded = np.pad(units.hashes(), (0, search.window - 1))
    hashes = arrays.hash_ngrams(padded, search.window - search.slack) | 1
    minimizers = arrays.sliding_extreme(np.minimum, hashes, search.slack + 1)
    return hashes[: len(minimizers)], minimizers * window_start_mask(
        units.offsets, search.window
    )


def _extract_anchors(search: Search, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        units = search.units(batch["text"])
        hashes, minimizers = _compute_minimizers(units, search)
        max_minimizers = arrays.sliding_extreme(
            np.maximum, np.pad(minimizers, (search.slack, 0)), search.slack + 1
        )
        positions = np.flatnonzero(hashes == max_minimizers)
        anchors = hashes[positions]
        rows = arrays.positions_to_rows(units.offsets, positions)
        # Periodic text yields long runs of one anchor; two occurrences suffice to detect a repeat.
        keep_mask = np.ones(len(positions), bool)
        keep_mask[2:] = (anchors[2:] != anchors[:-2]) | (anchors[2:] != anchors[1:-1])
        keep_mask[2:] |= rows[2:] != rows[:-2]
        positions = positions[keep_mask]
        anchors = anchors[keep_mask]
        rows = rows[keep_mask]
        starts = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "anchor": _truncate_hashes(anchors),
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "section": (starts + positions - units.offsets[rows]) // _SECTION_UNITS,
            }
        )


def _split_passages(search: Search, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        units = search.units(batch["text"])
        _, minimizers = _compute_minimizers(units, search)
        recurring_anchors, buckets = (
            field.to_numpy() for field in batch["homes"].flatten().sort().flatten()
        )

        run_starts = arrays.run_starts(minimizers)
        anchors = _truncate_hashes(minimizers[run_starts])
        lookup_idx = np.minimum(
            np.searchsorted(recurring_anchors, anchors), len(recurring_anchors) - 1
        )
        has_bucket = (recurring_anchors[lookup_idx] == anchors) & (
            minimizers[run_starts] > 0
        )
        is_candidate = np.repeat(
            has_bucket, np.diff(run_starts, append=len(minimizers))
        )
        boundaries = np.concatenate(
            [units.offsets, run_starts[arrays.run_starts(buckets[lookup_idx])]]
        )
        starts, ends = _split_long_ranges(
            _SECTION_UNITS + search.window,
            *arrays.find_true_runs(is_candidate, boundaries),
        )
        ends += search.window - 1
        yield pa.record_batch(
            {
                **_places(batch, units.offsets, starts),
                "text": units.texts(starts, ends),
                "home": buckets[
                    lookup_idx[arrays.positions_to_rows(run_starts, starts)]
                ],
                "weight": ends - starts,
            }
        )


def _search_blocks(search: Search, batches: Batches) -> Batches:
    for batch in arrays.rebatch_by_group(batches, max(search.block_units // 2, 1)):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("doc_id", "version", "start")]
        )
        units = search.units(batch["text"])
        block = Block.of(units.symbols(), units.offsets, batch["doc_id"].to_numpy())
        is_duplicate = np.delete(search.mark(block, search.window), block.terminators)
        is_split = np.repeat(
            batch["split"].to_numpy(zero_copy_only=False), np.diff(units.offsets)
        )
        is_unresolved = (
            is_split & ~is_duplicate & window_start_mask(units.offsets, search.window)
        )
        for window_mask in (is_duplicate, is_unresolved):
            starts, ends = arrays.find_true_runs(window_mask, units.offsets)
            ends += search.window - 1
            position_cols = _places(batch, units.offsets, starts)
            null_texts = pa.nulls(len(starts), pa.binary())
            texts = (
                units.texts(starts, ends)
                if window_mask is is_unresolved
                else null_texts
            )
            yield pa.record_batch(
                {
                    **position_cols,
                    "end": position_cols["start"] + ends - starts,
                    "text": texts,
                }
            )


def _remove_spans(search: Search, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        units = search.units(batch["text"])
        span_counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
        row_offsets = np.repeat(units.offsets[:-1], span_counts)
        starts, ends = (
            field.to_numpy() + row_offsets
            for field in batch["spans"].flatten().flatten()
        )
        is_removed = arrays.ranges_to_mask(units.offsets[-1], starts, ends)

        starts, ends = arrays.find_true_runs(is_removed, units.offsets)
        span_offsets = np.searchsorted(starts, units.offsets)
        row_offsets = np.repeat(units.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - row_offsets, ends - row_offsets], ["start", "end"]
        )
        n_units = np.diff(units.offsets)
        n_removed = np.diff(arrays.lengths_to_offsets(ends - starts)[span_offsets])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_units": n_units,
                "n_removed": n_removed,
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": units.only(~is_removed, n_units - n_removed),
            }
        )


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 1 & _ANCHOR_MASK).astype(np.int64)


def _split_long_ranges(
    size: int, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of length at most ``size``."""
    chunk_counts = -((starts - ends) // size)
    chunk_starts = np.repeat(starts, chunk_counts) + size * arrays.expand_ranges(
        0, chunk_counts
    )
    return chunk_starts, np.minimum(chunk_starts + size, np.repeat(ends, chunk_counts))


def _places(
    batch: pa.RecordBatch, offsets: np.ndarray, positions: np.ndarray
) -> dict[str, object]:
    """Convert positions in a batch's flattened units to document-relative positions."""
    rows = arrays.positions_to_rows(offsets, positions)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "version": batch["version"].take(rows),
        "start": batch["start"].to_numpy()[rows] + positions - offsets[rows],
    }
