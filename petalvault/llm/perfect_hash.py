"""A minimal perfect hash function using about four bits per key (BBHash; Limasset et al., 2017).

At each level, keys are hashed into a bit array, and each key without a collision sets its bit.
Colliding keys move on to the next, smaller level. A key's slot is the rank of its bit (the number
of set bits before it), so ``n`` keys map to slots 0 to ``n - 1``. Keys are not stored, so looking
up an unknown key returns either an arbitrary slot or ``NO_SLOT``.
"""

import numpy as np

from petalvault.llm import arrays

NO_SLOT = -1

_BITS_PER_KEY = 2


class PerfectHash:
    """Per-level bit arrays stored as 64-bit ``words``, with ``level_words[i]`` in level ``i``.

    Each key is a 128-bit value, given as a row of two uint64 values.
    """

    def __init__(self, level_words: list[int], words: np.ndarray) -> None:
        self.level_words, self.words = level_words, words
        self._set_before = arrays.lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash function for ``keys``, which must be distinct."""
        level_words, packed_bits = [], b""
        while len(keys):
            n_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(level_words), n_words)
            collision_free = np.bincount(positions, minlength=64 * n_words) == 1
            level_words.append(n_words)
            packed_bits += np.packbits(collision_free, bitorder="little").tobytes()
            keys = keys[~collision_free[positions]]
        return cls(level_words, np.frombuffer(packed_bits, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``NO_SLOT`` if it matches no level."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending], level, n_words)
            word_indices = level_offset + (positions >> 6)
            prefix_bits = self.words[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            found = (prefix_bits >> 63) == 1
            inclusive_ranks = self._set_before[word_indices[found]] + np.bitwise_count(
                prefix_bits[found]
            )
            slots[pending[found]] = inclusive_ranks - 1
            pending = pending[~found]
            level_offset = level_offset + n_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = arrays.mix64(keys[:, 0] + (level + 1) * keys[:, 1])
    return (hashes % (64 * n_words)).astype(np.int64)
