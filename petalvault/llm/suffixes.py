"""Suffix array construction for a block of passages within a single task."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from petalvault.llm import arrays

_MAX_COMPARISON_BATCH_SIZE = 1 << 21


class Block(NamedTuple):
    """Passages concatenated in corpus order into a single symbol array.

    Passage ``i`` ends with the terminator ``i``, and all non-terminator symbols are larger. This
    makes every suffix unique and prevents matches from crossing passage boundaries.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @staticmethod
    def of(symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray) -> "Block":
        """Build a block from unterminated passages by appending a terminator to each."""
        num_passages = len(doc_ids)
        terminated = np.insert(
            symbols.astype(np.int32) + num_passages,
            offsets[1:],
            np.arange(num_passages),
        )
        return Block(terminated, offsets + np.arange(num_passages + 1), doc_ids)

    @property
    def terminators(self) -> np.ndarray:
        """The position of each passage's terminator."""
        return self.offsets[1:] - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are
    still tied, by the rank of the suffix that follows their known common prefix. The sort key packs
    as many ranks as fit, so the prefix length can more than double per pass.
    """
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    position_bits = size.bit_length()
    prefix_length = min((63 - position_bits) // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - shift] |= symbols[shift:]

    # np.sort is much faster than np.argsort, so pack the positions into the low bits of the keys.
    rows = np.arange(size)
    keys = np.sort(keys << position_bits | rows)
    tied = keys & (1 << position_bits) - 1
    keys = keys >> position_bits
    ranks = np.empty(size, np.int32)
    ranks_per_key = 63 // position_bits
    while len(tied):
        is_group_start = np.ones(len(tied) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = group_ranks[still_tied]
        for step in range(1, ranks_per_key):
            keys <<= position_bits
            keys |= ranks.take(tied + step * prefix_length, mode="clip")
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        keys = keys[order]
        prefix_length = ranks_per_key * prefix_length
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    return suffix_array


class SuffixComparator:
    """Vectorized longest common prefix (LCP) computation for pairs of suffixes."""

    _WIDEST = 256

    def __init__(self, symbols: np.ndarray) -> None:
        self._ahead = sliding_window_view(
            np.pad(symbols, (0, self._WIDEST)), self._WIDEST
        )

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of suffixes. Paired start positions must differ."""
        lengths = np.zeros(len(left), np.int64)
        active, width = np.arange(len(left)), 4
        while len(active):
            width = max(
                min(2 * width, self._WIDEST, _MAX_COMPARISON_BATCH_SIZE // len(active)),
                1,
            )
            windows = self._ahead[:, :width]
            matched_lengths = lengths[active]
            mismatches = (
                windows[left[active] + matched_lengths]
                != windows[right[active] + matched_lengths]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
            lengths[active] = matched_lengths + np.where(
                has_mismatch, first_mismatch, width
            )
            active = active[~has_mismatch]
        return lengths


def window_start_mask(offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the start positions where ``window`` units fit within a single row."""
    starts = offsets[:-1]
    return arrays.ranges_to_mask(
        offsets[-1], starts, np.maximum(starts, offsets[1:] - window + 1)
    )
