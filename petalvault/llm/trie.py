"""Hamming-distance self-join of 64-bit fingerprints using binary tries, within a single task."""

from collections.abc import Iterator

import numpy as np

_PAIR_BATCH_SIZE = 1 << 16


class TrieForest:
    """One path-compressed binary trie for each group of sorted, unsigned fingerprints.

    A node represents a range of fingerprints with a common prefix. It stores the range's first
    fingerprint, a mask of the suffix bits, and its left child's index. The right child comes next.
    """

    def __init__(self, fingerprints: np.ndarray, group_starts: np.ndarray) -> None:
        levels, n_nodes = [], 0
        first = group_starts
        last = np.append(group_starts[1:], len(fingerprints)) - 1
        while len(first):
            suffix_mask = _smear_bits_right(fingerprints[first] ^ fingerprints[last])
            is_internal = suffix_mask > 0
            n_nodes += len(first)
            levels.append(
                (first, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            split = _bisect_by_bit(
                fingerprints, first, last, (suffix_mask[is_internal] >> 1) + 1
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self._first, self._open_bits, self._child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._prefix = fingerprints[self._first]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs in the same trie within ``max_distance`` Hamming distance.

        Node pairs are traversed together, starting from each pair of siblings. Each step counts
        the differing prefix bits, and a pair that exceeds the limit is pruned with its subtrees.
        The traversal is depth-first and batched, so memory does not grow with the number of pairs.
        """
        left_children = self._child[self._open_bits > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            suffix_mask = self._open_bits[left] | self._open_bits[right]
            prefix_distance = np.bitwise_count(
                (self._prefix[left] ^ self._prefix[right]) & ~suffix_mask
            )
            in_range = prefix_distance <= max_distance
            is_match = in_range & (suffix_mask == 0)
            should_expand = in_range & (suffix_mask > 0)
            yield self._first[left[is_match]], self._first[right[is_match]]

            left = left[should_expand]
            right = right[should_expand]
            expand_left = self._open_bits[left] >= self._open_bits[right]
            child = self._child[np.where(expand_left, left, right)]
            other = np.where(expand_left, right, left)
            left = np.concatenate([child, child + 1])
            right = np.tile(other, 2)
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((left[batch], right[batch]))


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return values


def _bisect_by_bit(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Find each range's first index with ``bit`` set. It must be clear at ``low``, set at ``high``."""
    while (high - low > 1).any():
        mid = (low + high) // 2
        has_bit = values[mid] & bit > 0
        low = np.where(has_bit, low, mid)
        high = np.where(has_bit, mid, high)
    return high
