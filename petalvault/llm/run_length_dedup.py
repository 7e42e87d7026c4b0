"""Exact substring deduplication using a run-length compressed Burrows-Wheeler index."""

import numpy as np
from pyspark.sql import DataFrame

from petalvault.llm import arrays
from petalvault.llm.repeats import Search, remove_repeats
from petalvault.llm.suffixes import Block, SuffixComparator, build_suffix_array
from petalvault.llm.units import ByteSequences


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 100, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence is one in a document with a smaller id, or at a smaller offset in the same
    document. Matches are evaluated on the original input, may overlap, and never span documents.
    Each index covers about ``block_bytes`` bytes; this setting does not affect the result.

    Returns, for each row, ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (maximal
    UTF-8 byte ranges, end exclusive) and the ``kept`` bytes, which may split a multibyte character.

    Null text is treated as empty. Rows with a null id cannot be ordered, so they are left unchanged
    and excluded from matching. Duplicate rows count as one document and each gets the same result.
    Different texts with the same id are ordered by hash. Other columns are ignored, and empty input
    produces empty output.
    """
    search = Search(
        ByteSequences,
        min_bytes,
        _mark_duplicates,
        within_document=True,
        block_units=block_bytes,
    )
    return remove_repeats(documents, search).withColumnRenamed("n_units", "n_bytes")


class RunLengthIndex:
    """An r-index (Gagie, Navarro and Prezza, 2020) over a block.

    Stores a few integers per run of equal symbols in the Burrows-Wheeler transform (BWT). The
    suffix array is sampled only at run boundaries, so duplicate text adds almost no space.
    """

    def __init__(self, block: Block) -> None:
        symbols = block.symbols
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self.run_starts = arrays.run_starts(bwt)
        self._run_lengths = run_lengths = np.diff(self.run_starts, append=len(symbols))
        first_samples = (suffix_array[self.run_starts] - 1) % len(symbols)
        last_samples = (suffix_array[self.run_starts + run_lengths - 1] - 1) % len(
            symbols
        )

        # The LF mapping sends each run to consecutive rows, ordered by symbol. The preceding row
        # comes from the end of the previous run in that order, whose text position is sampled.
        symbol_order = np.argsort(bwt[self.run_starts], kind="stable")
        self._targets, self._sources = np.empty((2, len(symbol_order)), np.int64)
        self._targets[symbol_order] = arrays.lengths_to_offsets(
            run_lengths[symbol_order]
        )[:-1]
        self._sources[symbol_order] = last_samples[np.roll(symbol_order, 1)]
        self._lengths = SuffixComparator(symbols).common_prefix(
            first_samples, self._sources
        )
        self._terminators = block.terminators

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the source position and length of each suffix's longest match in a smaller suffix.

        All passages are traversed backward in lockstep, from their last symbol to their first.
        Within a run, a match extends by one symbol; at the start of a run, it resets to a sample.
        """
        sources, lengths = np.zeros((2, self._terminators[-1] + 1), np.int64)
        passage_lengths = np.diff(self._terminators, prepend=-1) - 1
        row_to_run = np.repeat(np.arange(len(self.run_starts)), self._run_lengths)
        # Traversal of passage i starts at BWT row i, which corresponds to its terminator.
        row = np.argsort(-passage_lengths, kind="stable")
        position = self._terminators[row]
        source = self._terminators[row - 1]
        length = np.zeros(len(row), np.int64)
        for num_active in np.searchsorted(
            -passage_lengths[row], -np.arange(passage_lengths.max())
        ):
            row = row[:num_active]
            position = position[:num_active] - 1
            run = row_to_run[row]
            run_offset = row - self.run_starts[run]
            sources[position] = source = np.where(
                run_offset, source[:num_active] - 1, self._sources[run]
            )
            lengths[position] = length = np.where(
                run_offset, length[:num_active] + 1, self._lengths[run]
            )
            row = self._targets[run] + run_offset
        return sources, lengths


def _mark_duplicates(block: Block, window: int) -> np.ndarray:
    """Group positions linked by matches of at least ``window``; mark all but the first of each."""
    sources, lengths = RunLengthIndex(block).matching_statistics()
    positions = np.arange(len(sources))
    roots = arrays.find_roots(np.where(lengths >= window, sources, positions))
    first_occurrence = positions.copy()
    np.minimum.at(first_occurrence, roots, positions)
    return first_occurrence[roots] < positions
