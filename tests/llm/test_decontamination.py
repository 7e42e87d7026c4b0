"""Test benchmark decontamination. All benchmark items are synthetic."""

import random
import unicodedata
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from petalvault.llm.decontamination import (
    MatchConfig,
    summarize_contamination,
    find_benchmark_matches,
)
from petalvault.llm.seed_search import align
from tests.llm.support import documents, replace_every_nth_word, odd_rows, prose
from tests.support.frames import assert_same_rows, create_df, collect_tuples

ITEM_SCHEMA = "item_id long, text string"
QUESTION = prose(101, 30)
LONG_ITEM = prose(102, 200)
SHORT_ITEM = prose(103, 6)

words = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return int(scores.max())


def embed_passage(seed, passage):
    return f"{prose(seed, 70)} {passage} {prose(-seed, 70)}"


@settings(max_examples=200)
@given(words, words)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_near_duplicate_scores_match_brute_force_alignment(spark):
    question_words = QUESTION.split()
    contaminated = [
        QUESTION,
        replace_every_nth_word(QUESTION, 4),
        " ".join(word for n, word in enumerate(question_words) if n % 6),
        " ".join(
            word if n % 5 else f"{word} well then"
            for n, word in enumerate(question_words)
        ),
        " ".join(LONG_ITEM.split()[90:104]),
        SHORT_ITEM,
        f"{replace_every_nth_word(QUESTION, 5)} {prose(8, 900)} {QUESTION}",
    ]
    clean = [
        " ".join(question_words[:7]),
        " ".join(reversed(question_words)),
        replace_every_nth_word(SHORT_ITEM, 6),
        "too short",
    ]
    rows = [
        (n, embed_passage(n + 10, passage))
        for n, passage in enumerate(contaminated + clean)
    ]
    items = [(1, QUESTION), (2, LONG_ITEM), (3, SHORT_ITEM), (4, "too short")]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )

    def find_best_match(text):
        return max(
            (reference_alignment_score(item.split(), text.split()), n)
            for n, item in items
        )

    expected = [(n, *find_best_match(text)) for n, text in rows[: len(contaminated)]]
    assert_same_rows(matches_df.select("doc_id", "score", "item_id"), expected)
    assert collect_tuples(
        matches_df.filter("doc_id = 0").select("similarity", "start", "end")
    ) == [(1, 70, 100)]


def test_matches_widely_leaked_item_but_ignores_shared_template(spark):
    template = prose(104, 15)
    items = [(n, f"{template} {prose(300 + n, 20)}") for n in range(30)] + [
        (99, QUESTION)
    ]
    passages = [replace_every_nth_word(QUESTION, 10), template, "nothing"] * 40 + [
        items[7][1]
    ]
    rows = [(n, embed_passage(n + 1000, passage)) for n, passage in enumerate(passages)]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    expected = [(n, 99) for n in range(0, 120, 3)] + [(120, 7)]
    assert_same_rows(matches_df.select("doc_id", "item_id"), expected)


def apply_random_edits(words, edit_rate, rng):
    for word in words:
        random_word = prose(rng.random(), 1, vocabulary=300)
        yield from (
            rng.choice([[random_word], [], [word, random_word]])
            if rng.random() < edit_rate
            else [word]
        )


def test_seed_search_has_high_recall_against_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [(n, prose(500 + n, rng.randint(8, 60), vocabulary=300)) for n in range(12)]
    rows = []
    for n in range(240):
        edited_words = apply_random_edits(
            items[n % 12][1].split(), rng.uniform(0.1, 0.6), rng
        )
        rows.append((n, " ".join([prose(n, 4), *edited_words, prose(-n, 4)])))
    expected = set()
    for (item_id, item), (doc_id, text) in product(items, rows):
        n_words = len(item.split())
        score = reference_alignment_score(item.split(), text.split())
        if score >= 2 * max(min(n_words / 2, 13), 8):
            expected.add((doc_id, item_id, score))
    actual = find_benchmark_matches(
        documents(spark, rows),
        create_df(spark, items, ITEM_SCHEMA),
        MatchConfig(block_words=200),
    )
    actual = set(collect_tuples(actual.select("doc_id", "item_id", "score")))
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected) > 120


def test_matches_passage_regardless_of_how_many_items_share_it(spark):
    passages = {count: prose(600 + count, 60) for count in (20, 21, 300)}
    items = [
        (1000 * count + n, f"{passage} {prose(1000 * count + n, 100 if n == 0 else 6)}")
        for count, passage in passages.items()
        for n in range(count)
    ]
    rows = [
        (count, embed_passage(count, passage)) for count, passage in passages.items()
    ]
    summary_df = summarize_contamination(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        summary_df.select("doc_id", "n_items", "similarity"),
        [(20, 20, 60 / 66), (21, 20, 60 / 66), (300, 299, 60 / 66)],
    )


def test_matches_short_unsegmented_and_heavily_edited_items(spark):
    chinese = (
        "下列哪一种花的花瓣最长，并且只在清晨的山谷里开放？请说明你的理由和观察方法"
    )
    texts = [
        chinese,
        f"昨天的考题是{chinese.replace('清晨', '傍晚')}大家都答错了",
        replace_every_nth_word(QUESTION, 3),
        embed_passage(3, replace_every_nth_word(LONG_ITEM, 2)),
        "Too short?",
        "请说明你的理由和观察方法",
        "not too short",
    ]
    items = [(1, chinese), (2, QUESTION), (3, LONG_ITEM), (4, "too short")]
    matches_df = find_benchmark_matches(
        documents(spark, list(enumerate(texts))), create_df(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), [(0, 1), (1, 1), (2, 2), (3, 3), (4, 4)]
    )


def test_matches_shared_excerpt_in_every_document(spark):
    items = [(n, prose(400 + n, 60)) for n in range(4)]
    slices = [slice(13), slice(20, 33), slice(-13, None), slice(10, 33)]
    excerpts = [" ".join(text.split()[slices[n]]) for n, text in items]
    excerpts[3] = replace_every_nth_word(excerpts[3], 4)
    rows = [(n, embed_passage(n + 2000, excerpts[n % 4])) for n in range(120)]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    scores = [
        reference_alignment_score(text.split(), excerpts[n].split())
        for n, text in items
    ]
    expected = [(n, n % 4, scores[n % 4]) for n, _ in rows]
    assert_same_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_matching_normalizes_case_and_unicode(spark):
    item = "größe straße café über mäßig fließen"
    fullwidth = item.translate(
        {codepoint: codepoint + 0xFEE0 for codepoint in range(ord("a"), ord("z") + 1)}
    )
    variants = [item.upper(), unicodedata.normalize("NFD", item), fullwidth]
    rows = [(n, embed_passage(n + 1, variant)) for n, variant in enumerate(variants)]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert_same_rows(
        matches_df.select("doc_id", "similarity"), [(n, 1.0) for n, _ in rows]
    )


def test_fully_matches_periodic_item_in_long_periodic_text(spark):
    rows = [(1, "0 1 " * 30_000), (2, embed_passage(5, "0 1 " * 1500))]
    matches_df = find_benchmark_matches(
        documents(spark, rows), create_df(spark, [(1, "0 1 " * 1500)], ITEM_SCHEMA)
    )
    assert_same_rows(
        matches_df.select("doc_id", "similarity", "start"), [(1, 1.0, 0), (2, 1.0, 70)]
    )


def test_summary_includes_every_edge_case_row(spark):
    reformatted_question = f"«{QUESTION.upper().replace(' ', ', ')}»"
    contaminated_rows = [
        (4, reformatted_question),
        (None, QUESTION),
        (50, QUESTION),
        (50, QUESTION),
    ]
    items = [
        (2, QUESTION),
        (1, QUESTION),
        (1, QUESTION),
        (3, None),
        (4, ""),
        (None, LONG_ITEM),
    ]
    rows = [*odd_rows(), *contaminated_rows, (51, LONG_ITEM)]
    summary_df = summarize_contamination(
        documents(spark, rows), create_df(spark, items, ITEM_SCHEMA)
    )
    expected = [(n, False, 0, None, 0.0) for n, _ in odd_rows()] + [
        (51, True, 1, None, 1.0)
    ]
    assert_same_rows(
        summary_df, expected + [(n, True, 2, 1, 1.0) for n, _ in contaminated_rows]
    )


def test_returns_no_matches_when_either_input_is_empty(spark):
    rows = [(1, QUESTION)]
    assert (
        find_benchmark_matches(
            documents(spark, rows), create_df(spark, [], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert (
        find_benchmark_matches(
            documents(spark, []), create_df(spark, rows, ITEM_SCHEMA)
        ).count()
        == 0
    )
