import math
import os
from collections import defaultdict
from operator import le, sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from petalvault.llm.packing import (
    SequenceLimits,
    tokenize_and_split,
    pack_bins_by_dot_product,
    pack_pieces,
    build_sequences,
)
from petalvault.llm.tokenization import BatchEncoder
from tests.llm.support import documents, odd_rows, prose
from tests.support.frames import assert_same_rows, create_df, collect_tuples

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_PATH = str(TOKENIZER_DIR / "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0'!<1é中🌸",
    "\N{EM SPACE}",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def assert_within_limits(pieces, limits):
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            other.length for other in by_sequence[piece.sequence_id]
        )
        by_sequence[piece.sequence_id].append(piece)
    for seq_pieces in by_sequence.values():
        assert len(seq_pieces) <= limits.segments
        assert sum(piece.length for piece in seq_pieces) <= limits.tokens
        assert sum(piece.loss_tokens for piece in seq_pieces) <= limits.loss_tokens
    return by_sequence


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (TOKENIZER_DIR / request.param).read_text(encoding="utf-8")
    return BatchEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300)
@given(texts)
def test_batch_encoder_matches_reference_tokenizer(encoders, batch):
    batch_encoder, tokenizer = encoders
    ids, offsets = batch_encoder.encode(pa.array(batch))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in batch]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packs_every_token_exactly_once(spark):
    rows = odd_rows()
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=256)
    packed = pack_pieces(
        tokenize_and_split(documents(spark, rows), TOKENIZER_PATH, limits),
        limits,
        pool_size=200,
    )
    expected = [
        (doc_id, start, len(ids), ids[start : start + 256])
        for doc_id, ids in ((doc_id, [*encode_text(text), 0]) for doc_id, text in rows)
        for start in range(0, len(ids), 256)
    ]
    pieces = packed.collect()
    assert_same_rows(
        [(p.doc_id, p.start, p.doc_tokens, unpack_ids(p.ids)) for p in pieces], expected
    )

    by_sequence = assert_within_limits(pieces, limits)
    for sequence_id, ids, segments in collect_tuples(
        build_sequences(packed, limits, pad_id=7)
    ):
        seq_pieces = by_sequence.pop(sequence_id)
        unpadded_ids = [
            token for piece in seq_pieces for token in unpack_ids(piece.ids)
        ]
        assert unpack_ids(ids) == unpadded_ids + [7] * (256 - len(unpadded_ids))
        assert [segment["offset"] for segment in segments] == [
            piece.offset for piece in seq_pieces
        ]
    assert not by_sequence


def test_instruction_packing_is_near_sequence_count_lower_bound(spark):
    # The prompts and responses are synthetic.
    rows = [(n, prose(n, n % 23), prose(-n, n % 11)) for n in range(600)]
    rows += [(600, None, None), (601, prose(1, 200), prose(2, 200))]
    examples = create_df(spark, rows, "doc_id long, question string, text string")
    limits = SequenceLimits(tokens=400, segments=7, loss_tokens=130)

    def pack_and_collect(df):
        return pack_pieces(
            tokenize_and_split(df, TOKENIZER_PATH, limits, prompt="question"),
            limits,
            400,
        ).collect()

    pieces = pack_and_collect(examples)
    for doc_id, prompt, response in rows:
        doc_pieces = sorted(
            (p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start
        )
        assert unpack_ids(b"".join(p.ids for p in doc_pieces)) == [
            *encode_text(prompt),
            *encode_text(response),
            0,
        ]
        assert sum(p.loss_tokens for p in doc_pieces) == len(encode_text(response)) + 1
    min_sequences = max(
        sum(p.length for p in pieces) / limits.tokens,
        len(pieces) / limits.segments,
        sum(p.loss_tokens for p in pieces) / limits.loss_tokens,
    )
    assert len(assert_within_limits(pieces, limits)) < 1.15 * min_sequences
    assert_same_rows(pack_and_collect(examples.repartition(7)), pieces)


def test_packs_complementary_items_into_same_bin():
    bins, _ = pack_bins_by_dot_product(
        np.array([[8, 2], [8, 2], [2, 8], [2, 8]]), np.array([10, 10])
    )
    assert sorted(bins[:2]) == sorted(bins[2:]) == [0, 1]


def reference_bin_packing(items, capacity, normalize):
    """Pack items with the dot-product heuristic and return each bin's sorted item indices."""
    scaled = [
        [size / limit for size, limit in zip(item, capacity, strict=True)]
        for item in items
    ]
    total_demand = [sum(column) for column in zip(*scaled, strict=True)]
    unassigned, bins = set(range(len(items))), []
    while unassigned:
        residual, bin_items = list(capacity), []
        while candidates := [n for n in unassigned if all(map(le, items[n], residual))]:
            weights = [
                total_demand[k] * residual[k] / capacity[k]
                for k in range(len(residual))
            ]
            norms = {n: math.hypot(*scaled[n]) if normalize else 1 for n in candidates}
            _, best = max(
                (math.sumprod(scaled[n], weights) / norms[n], n) for n in candidates
            )
            unassigned.remove(best)
            residual, bin_items = list(map(sub, residual, items[best])), [
                *bin_items,
                best,
            ]
        bins.append(sorted(bin_items))
    return bins


@pytest.mark.parametrize("seed", range(8))
def test_bin_packing_matches_reference(seed):
    capacity = np.array([100_000, 6, 40_000])
    demands = np.random.default_rng(seed).integers(
        [1, 1, 0], [45_000, 2, 15_000], (70, 3)
    )
    bins, _ = pack_bins_by_dot_product(demands, capacity)
    actual = [
        np.flatnonzero(bins == bin_id).tolist() for bin_id in range(bins.max() + 1)
    ]
    references = (
        reference_bin_packing(demands.tolist(), capacity, normalize)
        for normalize in (False, True)
    )
    assert actual == min(references, key=len)


def test_rejects_item_exceeding_bin_capacity():
    with pytest.raises(ValueError, match="larger"):
        pack_bins_by_dot_product(np.array([[1, 11]]), np.array([10, 10]))


def test_packing_preserves_extra_columns_and_overwrites_output_columns(spark):
    schema = "length long, loss_tokens long, offset string, piece string, hash string"
    packed = pack_pieces(
        create_df(spark, [(5, None, "old", "p", None)], schema), SequenceLimits()
    )
    assert packed.columns == [
        "length",
        "loss_tokens",
        "piece",
        "hash",
        "sequence_id",
        "offset",
    ]
    assert collect_tuples(packed) == [(5, None, "p", None, 0, 0)]


def test_empty_input_returns_no_pieces(spark):
    packed = pack_pieces(
        tokenize_and_split(documents(spark, []), TOKENIZER_PATH, SequenceLimits()),
        SequenceLimits(),
    )
    assert packed.count() == build_sequences(packed, SequenceLimits()).count() == 0
