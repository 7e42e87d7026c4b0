"""Seed-and-extend local alignment (Smith and Waterman, 1981) within a single task.

A seed is three words in order, with a gap of at most one word between neighbours, in both the
target and the document. Seeds still match when every other word is substituted, inserted or
deleted, which is roughly the highest edit rate that yields a positive score. Hits are clustered by
diagonal: the target start position that they imply in the document.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from petalvault.llm import arrays

MATCH, EDIT = 2, 1
# Allowed offsets of a seed's second and third words from its first.
SEED_SHAPES = ((1, 2), (1, 3), (2, 3), (2, 4))
# A seed is the XOR of its word hashes, with the second and third rotated left by these bit counts.
HASH_ROTATIONS = (21, 42)

_SIEVE_BYTES_PER_SEED = 32
_MOST_SIEVE_BYTES = 1 << 24
# Maximum diagonal shift between adjacent hits in a cluster, to allow for insertions and deletions.
_MAX_DRIFT = 8


class SeedTargets:
    """An index over a block of target texts and their ``seeds`` (``target``, ``seed``, ``place``).

    Each target has its ``words``, a masked version with only its ``own`` words, their respective
    score thresholds for a ``whole`` match and an ``excerpt``, and the minimum number of ``hits``
    and word ``span`` needed to attempt an alignment. A ``short`` target matches only a document
    that consists of exactly its words.
    """

    def __init__(self, targets: pa.Table, seeds: pa.Table) -> None:
        self._targets = targets.sort_by("target").combine_chunks()
        seeds = seeds.sort_by("seed")
        self._seeds = seeds["seed"].to_numpy()
        self._places = seeds["place"].to_numpy()
        self._holders = np.searchsorted(
            self._targets["target"], seeds["target"]
        ).astype(np.int32)
        filter_size = min(
            1 << (_SIEVE_BYTES_PER_SEED * len(seeds)).bit_length(), _MOST_SIEVE_BYTES
        )
        self._sieve = np.zeros(filter_size, bool)
        self._sieve[self._seeds & (filter_size - 1)] = True
        self._short = defaultdict(dict)
        for target in targets.filter(targets["short"]).to_pylist():
            self._short[len(target["words"])][tuple(target["words"])] = target["target"]

    def copies(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield the row, target, score, start and end of each match in a batch of hashed words."""
        for row, target_idx, min_diagonal, max_diagonal in self.candidates(
            words, offsets
        ):
            (target,) = self._targets.slice(target_idx, 1).to_pylist()
            target_length = len(target["words"])
            document = words[offsets[row] : offsets[row + 1]]
            passage_start = max(min_diagonal - target_length, 0)
            passage = document[passage_start : max_diagonal + 2 * target_length]
            score, start, end = align(np.array(target["words"]), passage)
            if score >= target["whole"] or _meets_excerpt_threshold(
                target, passage, score
            ):
                yield row, target[
                    "target"
                ], score, passage_start + start, passage_start + end
        for target_length, targets_by_words in self._short.items():
            for row in np.flatnonzero(np.diff(offsets) == target_length):
                if (
                    doc_words := tuple(words[offsets[row] : offsets[row + 1]].tolist())
                ) in targets_by_words:
                    yield row, targets_by_words[
                        doc_words
                    ], MATCH * target_length, 0, target_length

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Return the row, target index and min and max diagonal of each qualifying hit cluster."""
        rows, first_positions, last_positions, seed_indices = self._hits(words, offsets)
        target_indices = self._holders[seed_indices]
        diagonals = first_positions - self._places[seed_indices]
        order = np.lexsort((diagonals, target_indices, rows))
        rows = rows[order]
        target_indices = target_indices[order]
        diagonals = diagonals[order]
        is_cluster_start = np.ones(len(order), bool)
        is_cluster_start[1:] = (
            (np.diff(rows) != 0)
            | (np.diff(target_indices) != 0)
            | (np.diff(diagonals) > _MAX_DRIFT)
        )
        starts = np.flatnonzero(is_cluster_start)
        hit_counts = np.diff(starts, append=len(order))
        cluster_targets = target_indices[starts]
        spans = np.maximum.reduceat(last_positions[order], starts) + 1
        spans -= np.minimum.reduceat(first_positions[order], starts)
        is_candidate = hit_counts >= self._targets["hits"].to_numpy()[cluster_targets]
        is_candidate &= spans >= self._targets["span"].to_numpy()[cluster_targets]
        first_hit = starts[is_candidate]
        last_hit = (starts + hit_counts - 1)[is_candidate]
        return zip(
            rows[first_hit],
            target_indices[first_hit],
            diagonals[first_hit],
            diagonals[last_hit],
            strict=True,
        )

    def _hits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each hit's row, first and last word positions in that row, and seed index."""
        unsigned = words.view(np.uint64)
        hits_by_shape = []
        second, third = (
            (unsigned << n | unsigned >> 64 - n).view(np.int64) for n in HASH_ROTATIONS
        )
        for second_offset, third_offset in SEED_SHAPES:
            seeds = (
                words[:-third_offset]
                ^ second[second_offset : second_offset - third_offset]
                ^ third[third_offset:]
            )
            positions = np.flatnonzero(self._sieve[seeds & (len(self._sieve) - 1)])
            rows = arrays.positions_to_rows(offsets, positions)
            seed_indices = np.searchsorted(self._seeds, seeds[positions])
            counts = (
                np.searchsorted(self._seeds, seeds[positions], "right") - seed_indices
            )
            counts[positions + third_offset >= offsets[rows + 1]] = 0
            first_positions = positions - offsets[rows]
            hits = np.repeat(
                [rows, first_positions, first_positions + third_offset], counts, axis=1
            )
            hits_by_shape.append([*hits, arrays.expand_ranges(seed_indices, counts)])
        return np.concatenate(hits_by_shape, axis=1)


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and end in ``passage``."""
    score, query_end, end = _find_max_score_cell(query, passage)
    _, _, length = _find_max_score_cell(query[:query_end][::-1], passage[:end][::-1])
    return score, end - length, end


def _meets_excerpt_threshold(target: dict, passage: np.ndarray, score: int) -> bool:
    if score >= target["excerpt"] and target["own"] != target["words"]:
        score, _, _ = _find_max_score_cell(np.array(target["own"]), passage)
    return score >= target["excerpt"]


def _find_max_score_cell(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum and its row and column, storing one row at a time."""
    gap_penalties = EDIT * np.arange(len(passage) + 1)
    scores = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row, word in enumerate(query, 1):
        diagonal = scores[:-1] + np.where(passage == word, MATCH, -EDIT)
        scores[1:] = np.maximum(np.maximum(diagonal, scores[1:] - EDIT), 0)
        scores = np.maximum.accumulate(scores + gap_penalties) - gap_penalties
        column = int(scores.argmax())
        if scores[column] > best[0]:
            best = int(scores[column]), row, column
    return best
