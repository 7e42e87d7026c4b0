"""NumPy and Arrow helpers for code that runs on executors.

Variable-length rows are stored in one flat array; row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions in the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at ``boundaries``."""
    in_same_run = np.zeros(len(mask) + 1, bool)
    in_same_run[1:-1] = mask[1:] & mask[:-1]
    in_same_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~in_same_run[:-1]),
        np.flatnonzero(mask & ~in_same_run[1:]) + 1,
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum or maximum over a sliding window of ``width``, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node in a forest by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` unsigned 64-bit values, in log(size) passes."""
    hashes, length = values, 1
    for bit in f"{size:b}"[1:]:
        hashes = hashes[:-length] * pow(_HASH_BASE, length, 1 << 64) + hashes[length:]
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_BASE + values[length:]
            length += 1
    return hashes * _HASH_BASE


def hash_byte_ranges(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each row of bytes. Rows must be non-empty."""
    lengths = np.diff(offsets)
    powers = np.cumprod(np.full(lengths.max(initial=0), _HASH_BASE, np.uint64))
    terms = powers[expand_ranges(0, lengths)] * data
    return mix64(np.add.reduceat(terms, offsets[:-1]) + lengths.astype(np.uint64))


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 18
) -> Batches:
    """Yield slices with about ``target_bytes`` of ``text`` each, to keep working arrays small."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise([*run_starts(offsets // target_bytes), len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(batches: Iterable[pa.RecordBatch], target_weight: int) -> Batches:
    """Rebatch rows sorted by ``group`` to about ``target_weight``, keeping groups intact."""
    pending, pending_weight, last_group = [], 0, None
    for batch in filter(len, batches):
        groups = batch["group"].to_numpy()
        offsets = lengths_to_offsets(batch["weight"].to_numpy())
        splits = run_starts(groups)[int(groups[0] == last_group) :]
        split_offsets, start = offsets[splits], 0
        while (
            i := np.searchsorted(
                split_offsets, offsets[start] + target_weight - pending_weight
            )
        ) < len(splits):
            yield pa.concat_batches([*pending, batch.slice(start, splits[i] - start)])
            pending, pending_weight, start = [], 0, splits[i]
        pending.append(batch.slice(start))
        pending_weight = pending_weight + offsets[-1] - offsets[start]
        last_group = groups[-1]
    if pending:
        yield pa.concat_batches(pending)
