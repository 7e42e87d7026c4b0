"""Test byte- and word-level substring deduplication against a brute-force window search."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petalvault.llm import arrays, repeats
from petalvault.llm.lempel_ziv_dedup import ReferenceIndex, remove_copied_words
from petalvault.llm.run_length_dedup import RunLengthIndex, remove_repeated_bytes
from petalvault.llm.suffixes import Block, build_suffix_array
from tests.llm.support import by_id, documents, replace_every_nth_word, odd_rows, prose
from tests.support.frames import assert_same_rows, collect_tuples

passages = st.lists(st.text("ab", min_size=1, max_size=40), min_size=1, max_size=6)


def build_block(texts):
    symbols = np.frombuffer("".join(texts).encode(), np.uint8)
    return Block.of(
        symbols, arrays.lengths_to_offsets([*map(len, texts)]), np.arange(len(texts))
    )


def reference_find_repeats(rows, window, as_words):
    first_seen, results = {}, {}
    for doc_id, text in sorted(set(rows), key=by_id):
        data = (text or "").encode()
        units = tuple(data.split()) if as_words else data
        removed = bytearray(len(units))
        for start in range(len(units) - window + 1 if doc_id is not None else 0):
            position = doc_id if as_words else (doc_id, start)
            if (
                first_seen.setdefault(units[start : start + window], position)
                < position
            ):
                removed[start : start + window] = b"\1" * window
        kept_units = [
            u for u, is_removed in zip(units, removed, strict=True) if not is_removed
        ]
        boundaries = np.flatnonzero(
            np.diff(list(removed), prepend=0, append=0)
        ).tolist()
        deduplicated = b" ".join(kept_units).decode() if as_words else bytes(kept_units)
        results[doc_id, text] = (
            doc_id,
            len(units),
            sum(removed),
            boundaries,
            deduplicated,
        )
    return [results[row] for row in rows]


def flatten_spans(result):
    return [
        (
            *counts,
            [boundary for span in spans for boundary in span.values()],
            deduplicated,
        )
        for *counts, spans, deduplicated in collect_tuples(result)
    ]


def tangled_rows():
    """Generate rows from a tiny vocabulary so that matches overlap and have multiple sources."""
    rng = random.Random(0)
    return [
        (doc_id, " ".join(rng.choices(["a", "b", "ñ"], k=rng.randrange(120))))
        for doc_id in rng.sample(range(1000), 60)
    ]


def crowded_rows():
    """Generate equal numbers of exact duplicates, near-duplicates and texts sharing one line."""
    base, shared_line = prose(1, 150), prose(2, 16)
    texts = [base] * 60 + [
        replace_every_nth_word(base, 20 + n, f"edit{n % 40}") for n in range(60)
    ]
    texts += [
        f"{prose(100 + n % 45, 9)} {shared_line} {prose(200 + n, 20)}"
        for n in range(60)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=100)
@given(passages)
def test_suffixes_are_sorted(texts):
    symbols = build_block(texts).symbols
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:].tolist())
    assert build_suffix_array(symbols).tolist() == expected


@settings(max_examples=100)
@given(passages)
def test_matching_statistics_equal_lcp_with_preceding_suffix(texts):
    block = build_block(texts)
    sources, lengths = RunLengthIndex(block).matching_statistics()
    suffix_array = build_suffix_array(block.symbols)
    symbols = block.symbols.tolist()
    for prev_pos, pos in zip(
        suffix_array[len(texts) - 1 :], suffix_array[len(texts) :], strict=False
    ):
        pairs = zip(symbols[prev_pos:], symbols[pos:], strict=False)
        assert (sources[pos], lengths[pos]) == (
            prev_pos,
            [a == b for a, b in pairs].index(False),
        )


def test_duplicate_documents_add_few_index_runs():
    single, repeated = (
        RunLengthIndex(build_block(["abracadabra" * 9] * n)) for n in (1, 50)
    )
    assert len(repeated.run_starts) <= len(single.run_starts) + 50


@settings(max_examples=100)
@given(passages)
def test_factors_are_longest_matches_in_earlier_documents(texts):
    block, expected = build_block(texts), []
    for doc_idx, text in enumerate(texts):
        earlier_text, start = "$".join(texts[:doc_idx]), 0
        while start < len(text):
            ends = range(start, len(text) + 1)
            length = max(end for end in ends if text[start:end] in earlier_text) - start
            expected.append((block.offsets[doc_idx] + start, length))
            start += max(length, 1)
    assert sorted(zip(*ReferenceIndex(block).factors(), strict=True)) == expected


@settings(max_examples=100)
@given(st.lists(st.integers(0, 9)), st.integers(1, 5), st.integers(1, 9))
def test_rebatching_never_splits_a_group(groups, batch_size, block_size):
    table = pa.table({"group": sorted(groups), "weight": [1] * len(groups)})
    blocks = arrays.rebatch_by_group(table.to_batches(batch_size), block_size)
    blocks = [block["group"].to_pylist() for block in blocks]
    assert [group for block in blocks for group in block] == sorted(groups)
    assert sum(len(set(block)) for block in blocks) == len(set(groups))
    assert all(block.index(block[-1]) < block_size for block in blocks)


@pytest.mark.parametrize(
    ("rows", "window", "block"),
    [
        (odd_rows, 100, 2**19),
        (tangled_rows, 14, 2**19),
        (crowded_rows, 100, 9000),
        (list, 9, 9),
    ],
)
def test_repeated_bytes_are_removed(spark, rows, window, block):
    result = remove_repeated_bytes(documents(spark, rows()), window, block)
    assert_same_rows(
        flatten_spans(result), reference_find_repeats(rows(), window, as_words=False)
    )


@pytest.mark.parametrize(
    ("rows", "window", "block"),
    [
        (odd_rows, 13, 2**18),
        (tangled_rows, 7, 2**18),
        (crowded_rows, 13, 1200),
        (list, 9, 9),
    ],
)
def test_copied_words_are_removed(spark, rows, window, block):
    result = remove_copied_words(documents(spark, rows()), window, block)
    assert_same_rows(
        flatten_spans(result), reference_find_repeats(rows(), window, as_words=True)
    )


@pytest.mark.parametrize(
    ("remove", "window"), [(remove_repeated_bytes, 100), (remove_copied_words, 13)]
)
def test_splits_skewed_group_even_if_it_fits_in_one_block(
    spark, monkeypatch, remove, window
):
    original_search = repeats._searched
    max_partition_sizes = []

    def search_spy(routed_df, search):
        counts_df = routed_df.groupBy("home", "parts").count()
        max_partition_sizes.append(
            counts_df.selectExpr("max(count / ifnull(parts, 1))").first()[0] or 0
        )
        return original_search(routed_df, search)

    monkeypatch.setattr(repeats, "_searched", search_spy)
    rows = [(n, f"before{n} {prose(2, 24)} after{n % 700}") for n in range(1200)]
    result = remove(documents(spark, rows))
    assert_same_rows(
        flatten_spans(result),
        reference_find_repeats(rows, window, remove is remove_copied_words),
    )
    assert max(max_partition_sizes) <= len(rows) / 3


def test_detects_duplicate_spanning_multiple_factors(spark):
    rows = [(1, "p q a b c x"), (2, "a b c d e f"), (3, "p q a b c d e f")]
    result = remove_copied_words(documents(spark, rows), min_words=6)
    assert collect_tuples(result.filter("doc_id = 3").select("kept")) == [("p q",)]


def test_deduplicates_substring_across_rows_with_same_id(spark):
    shared = "".join(prose(1, 40).split()).encode("ascii", "ignore").decode()[:120]
    result = remove_repeated_bytes(
        documents(spark, [(1, f"<{shared}>"), (1, f"[{shared}]")])
    )
    assert sorted(collect_tuples(result.select("n_removed"))) == [(0,), (120,)]
