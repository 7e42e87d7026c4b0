"""Represent a batch of texts as one flat sequence of bytes or words."""

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from petalvault.llm import arrays

_ASCII_SEPARATORS = string.punctuation.encode() + bytes(range(32))
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
# The Latin-1, general and CJK punctuation blocks of Unicode.
_UNICODE_SEPARATORS = re.compile(r"[\u0080-\u00BF\u2000-\u206F\u3000-\u303F]")


def fold(text: bytes) -> bytes:
    """Normalize UTF-8 text to case-folded NFKC and replace punctuation with spaces."""
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _UNICODE_SEPARATORS.sub(" ", normalized).encode()
    return text.lower().translate(_SEPARATORS_TO_SPACES)


class ByteSequences:
    """Texts as byte sequences. Text ``i`` spans units ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, self.offsets = arrays.to_byte_buffers(texts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each unit that is stable across batches."""
        return self._data.astype(np.uint64)

    def symbols(self) -> np.ndarray:
        """Return a small integer code for each unit, collision-free within the batch."""
        return self._data

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the text of each range of units."""
        data = self._data[arrays.expand_ranges(starts, ends - starts)]
        return arrays.from_byte_buffers(data, arrays.lengths_to_offsets(ends - starts))

    def only(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Filter each text to the units in ``mask``. ``counts`` is the number retained per text."""
        return arrays.from_byte_buffers(
            self._data[mask], arrays.lengths_to_offsets(counts)
        )


class WordSequences:
    """Like :class:`ByteSequences`, for words split on ASCII whitespace and rejoined with a space."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = arrays.to_byte_buffers(texts)
        in_word = (data != 32) & ((data < 9) | (data > 13))
        starts, ends = arrays.find_true_runs(in_word, offsets)
        self._words = arrays.from_byte_buffers(
            data[in_word], arrays.lengths_to_offsets(ends - starts)
        )
        self.offsets = np.searchsorted(starts, offsets)

    def hashes(self) -> np.ndarray:
        return arrays.hash_byte_ranges(*arrays.to_byte_buffers(self._words))

    def symbols(self) -> np.ndarray:
        return self._words.dictionary_encode().indices.to_numpy()

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _join_words(
            self._words.take(arrays.expand_ranges(starts, ends - starts)), ends - starts
        )

    def only(self, mask: np.ndarray, counts: np.ndarray) -> pa.Array:
        return _join_words(self._words.filter(mask), counts)


def _join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(arrays.lengths_to_offsets(counts), words), b" "
    )
