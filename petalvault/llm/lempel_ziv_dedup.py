"""Remove passages copied from earlier documents using relative Lempel-Ziv (RLZ) parsing."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.llm import arrays
from petalvault.llm.repeats import Search, remove_repeats
from petalvault.llm.suffixes import Block, SuffixComparator, build_suffix_array
from petalvault.llm.units import WordSequences


def remove_copied_words(
    documents: DataFrame, min_words: int = 13, block_words: int = 1 << 18
) -> DataFrame:
    """Remove every run of ``min_words`` or more words that occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are found in the original
    input, before any removal. ``block_words`` is the approximate size of a reference block and does
    not affect the result.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (maximal word ranges, end exclusive) and the ``kept`` words joined by single spaces.

    Null text is treated as empty. Rows with a null id cannot be ordered, so they are kept in full
    and never used as a reference. Rows that share an id, whether identical or not, are not matched
    against each other, and each gets its own output row. Other columns are ignored. Empty input
    produces empty output.
    """
    search = Search(
        WordSequences,
        min_words,
        _mark_duplicates,
        within_document=False,
        block_units=block_words,
    )
    deduplicated = remove_repeats(documents, search).withColumnRenamed(
        "n_units", "n_words"
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


class ReferenceIndex:
    """Suffix array index over a block, for matching passages against earlier documents.

    Uses the RLZ parse of Kuruppu, Puglisi and Zobel (2010). A suffix's longest match is with its
    nearest predecessor or successor in the suffix array that belongs to an earlier document.
    """

    def __init__(self, block: Block) -> None:
        self._block = block
        self._comparer = SuffixComparator(block.symbols)
        suffix_array = build_suffix_array(block.symbols)
        doc_ids = np.repeat(block.doc_ids, np.diff(block.offsets))
        self._neighbours = [
            _find_nearest_earlier_suffix(order, doc_ids)
            for order in (suffix_array, suffix_array[::-1])
        ]

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of the longest match in an earlier document at each position."""
        match_lengths = np.zeros(len(positions), np.int64)
        for neighbours in self._neighbours:
            valid_indices = np.flatnonzero(neighbours[positions] >= 0)
            lcp_lengths = self._comparer.common_prefix(
                positions[valid_indices], neighbours[positions[valid_indices]]
            )
            match_lengths[valid_indices] = np.maximum(
                match_lengths[valid_indices], lcp_lengths
            )
        return match_lengths

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of all passages' greedy factors. Literals have length 0."""
        starts, lengths = [], []
        positions = self._block.offsets[:-1]
        ends = self._block.terminators
        while len(positions):
            starts.append(positions)
            lengths.append(self.longest_match(positions))
            positions = positions + np.maximum(lengths[-1], 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return np.concatenate(starts), np.concatenate(lengths)


def _mark_duplicates(block: Block, window: int) -> np.ndarray:
    index = ReferenceIndex(block)
    starts, lengths = index.factors()
    n_full_windows = np.maximum(lengths - window + 1, 0)
    is_duplicate = arrays.ranges_to_mask(
        len(block.symbols), starts, starts + n_full_windows
    )
    # A window that crosses a factor boundary may still match a different source.
    boundary_positions = arrays.expand_ranges(
        starts + n_full_windows, lengths - n_full_windows
    )
    is_duplicate[boundary_positions] = index.longest_match(boundary_positions) >= window
    return is_duplicate


def _find_nearest_earlier_suffix(
    suffixes: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return each position's nearest predecessor in ``suffixes`` with a smaller doc id, or -1."""
    suffix_doc_ids = doc_ids[suffixes]
    prev_rank = np.arange(len(suffix_doc_ids)) - 1
    pending = np.arange(len(suffix_doc_ids))
    while len(pending):
        pending = pending[
            (prev_rank[pending] >= 0)
            & (suffix_doc_ids[prev_rank[pending]] >= suffix_doc_ids[pending])
        ]
        prev_rank[pending] = prev_rank[prev_rank[pending]]
    nearest = np.empty(len(suffix_doc_ids), np.int64)
    nearest[suffixes] = np.where(prev_rank >= 0, suffixes[prev_rank], -1)
    return nearest
