"""Test token alignment against a two-pointer reference implementation. All texts are synthetic."""

import os
import random
import re
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from petalvault.llm.token_alignment import (
    align,
    parse_group_ids,
    count_token_pairs,
    score_links,
)
from tests.llm.support import documents, odd_rows, prose
from tests.support.frames import assert_same_rows, create_df, collect_tuples


def files():
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


@cache
def tokenizers():
    a_path, b_path = files()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


def token_to_bytes(piece):
    if re.fullmatch("<0x..>", piece):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def reference_token_groups(text):
    """Advance the tokenization with the lower byte offset; emit a group when the offsets match."""
    a_tokenizer, b_tokenizer = tokenizers()
    b_tokens = [
        (b_id, token_to_bytes(b_tokenizer.id_to_piece(b_id)))
        for b_id in b_tokenizer.encode(text or "")
    ]
    if (
        not text
        or b"".join(token_bytes for _, token_bytes in b_tokens) != f" {text}".encode()
    ):
        return []
    encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    # Byte-level BPE tokens have one character per byte, so len() gives the byte length.
    token_iters = [zip(encoded.ids, encoded.tokens, strict=True), iter(b_tokens)]
    groups, group, offsets = [], ([], []), [0, 0]
    while token := next(token_iters[side := offsets[1] < offsets[0]], None):
        group[side].append(token[0])
        offsets[side] += len(token[1])
        if offsets[0] == offsets[1]:
            groups.append(group)
            group = ([], [])
    return groups


def reference_alignment(rows):
    """Yield each row's ID, token and group counts, serialized groups, and three scores."""
    doc_groups = [(doc_id, reference_token_groups(text)) for doc_id, text in rows]
    pair_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = defaultdict(int)
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in doc_groups:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        link_counts = [
            (pair_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups
        ]
        scores = (
            len(link_counts),
            sum(n == max_n for n, max_n in link_counts),
            sum(n for n, _ in link_counts),
        )
        yield doc_id, *token_counts, len(groups), serialized, *scores


def compute_alignment_scores(df):
    aligned_df = align(df, *files()).cache()
    try:
        return collect_tuples(score_links(aligned_df, count_token_pairs(aligned_df)))
    finally:
        aligned_df.unpersist()


def test_alignment_matches_reference_on_edge_cases_and_random_texts(spark):
    parts = [
        *" \n\t\r\0'sé霧🌸ﬁ7.",
        "  ",
        "the",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "�",
    ]
    rng = random.Random(0)
    random_rows = [(100 + n, "".join(rng.choices(parts, k=n % 25))) for n in range(600)]
    rows = [
        *odd_rows(),
        *random_rows,
        (50, "a block ▁ reads as a space"),
        (51, " "),
        (52, prose(9, 300)),
    ]
    df = documents(spark, rows).withColumns({"links": F.lit(1), "groups": F.lit(2)})
    assert_same_rows(compute_alignment_scores(df), reference_alignment(rows))


@pytest.mark.parametrize("texts", [[], [None, b"", "▁".encode(), b"cut \xe9"]])
def test_texts_that_do_not_round_trip_have_no_tokens(spark, texts):
    df = create_df(spark, list(enumerate(texts)), "doc_id int, text binary").coalesce(1)
    assert_same_rows(
        compute_alignment_scores(df),
        [(n, 0, 0, 0, "", 0, 0, 0) for n in range(len(texts))],
    )


def test_parses_group_ids_and_scores_with_counts_from_another_corpus(spark):
    texts = ["Unbelievable petals", "", "Unbelievable 霧"]
    aligned_df = align(documents(spark, list(enumerate(texts)), 1), *files()).cache()
    for doc_id, groups in collect_tuples(
        aligned_df.select("doc_id", parse_group_ids(F.col("groups")))
    ):
        assert [tuple(group.values()) for group in groups] == reference_token_groups(
            texts[doc_id]
        )
    counts_df = count_token_pairs(aligned_df.filter("doc_id = 0"))
    n_shared = len(reference_token_groups("Unbelievable"))
    ((*_, n_links, n_best, count_sum),) = collect_tuples(
        score_links(aligned_df.filter("doc_id = 2"), counts_df)
    )
    assert (n_links, n_best, count_sum) == (
        len(reference_token_groups(texts[2])),
        n_shared,
        n_shared,
    )
    aligned_df.unpersist()


def test_marks_all_tied_pairs_as_best(spark):
    links = [[(1, 7, 2), (2, 7, 1)], [(2, 7, 1), (3, 7, 1), (3, 8, 1)]]
    schema = "links array<struct<a_id int, b_id int, n long>>"
    assert_same_rows(
        count_token_pairs(
            create_df(spark, [(doc_links,) for doc_links in links], schema)
        ),
        [(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False), (3, 8, 1, True)],
    )
