"""Tests for PII detection. All addresses, numbers and codes are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petalvault.llm.identifiers import find_candidate_spans, find_formatted_spans
from petalvault.llm.personal_data import find_personal_data
from tests.llm.support import documents, odd_rows, prose
from tests.support.frames import assert_same_rows, create_df, collect_tuples

FRAGMENTS = [
    *"@@..+-_ (a7é٣",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "007",
    "+1 (555) 010",
    "4111 1111 ",
]
texts = st.lists(st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=30).map(
    "".join
)


def is_luhn_valid(digits):
    doubled = (int(digit) * (1 + n % 2) for n, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def reference_find_pii(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def build_corpus(spark, sentences):
    rows = [
        (n, f"{prose(n, 9)}. {text} {prose(-n, 9)}")
        for n, text in enumerate(sentences, 1)
    ]
    return dict(rows), documents(spark, rows)


def get_detected_kinds(findings, text_by_id):
    return {
        text_by_id[doc_id][span["start"] : span["end"]]: span["kind"]
        for doc_id, _, spans in collect_tuples(findings.documents)
        for span in spans
    }


@settings(max_examples=1500)
@given(texts)
def test_formatted_spans_match_reference_regexes(text):
    assert list(find_formatted_spans(text)) == list(reference_find_pii(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "a@", "a.", "1.", "+1 (", "é", "(", "1a"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    text, start = unit * 200_000, time.process_time()
    list(find_candidate_spans(text, list(find_formatted_spans(text))))
    assert time.process_time() - start < 3


def test_high_confidence_patterns_bootstrap_new_identifiers_from_seeds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(12)]
    sentences = [f"Call me on +1 202 555 0{n:03}" for n in range(150)]
    sentences += [f"Call me on {number}," for number in local_numbers]
    sentences += [
        f"Front desk: {number}" for number in [*local_numbers, "(020) 7946 0000"]
    ]
    sentences += [f"Write to user{n}@example.org" for n in range(20)]
    sentences += [
        "Write to kim[at]example.org",
        "Call me on Tuesday",
        "Call me on ISO-8601",
    ]
    sentences += [f"Order number 8812{n:04}" for n in range(20)]
    sentences += ["Order number +1 202 555 0100"] * 80
    text_by_id, docs_df = build_corpus(spark, sentences)

    first_round_kinds = dict.fromkeys(local_numbers, "phone") | {
        "kim[at]example.org": "email"
    }
    assert (
        get_detected_kinds(find_personal_data(docs_df, rounds=1), text_by_id)
        == first_round_kinds
    )
    findings = find_personal_data(docs_df)
    assert get_detected_kinds(findings, text_by_id) == first_round_kinds | {
        "(020) 7946 0000": "phone"
    }
    confidences = {
        pattern: score for pattern, _, score in collect_tuples(findings.patterns)
    }
    assert (
        confidences["call me on <number>"] > confidences["front desk : <number>"] >= 0.5
    )


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    badges = [f"EMP-{n:05}" for n in range(12)]
    text_by_id, docs_df = build_corpus(
        spark, [f"Badge {badge}" for badge in badges] + ["Model XR-20500"]
    )
    seeds = [("staff", badge) for badge in badges[:10]] + [
        (None, "XR-20500"),
        ("staff", None),
    ]
    findings = find_personal_data(
        docs_df, create_df(spark, seeds, "kind string, value string")
    )
    assert get_detected_kinds(findings, text_by_id) == dict.fromkeys(badges, "staff")


def test_bootstrapping_propagates_through_long_pattern_chain(spark):
    sizes = [6000, 1200, 240, 48, 8, 1]
    badges_by_hop = [
        [f"EMP-{hop}{n:05}" for n in range(size)] for hop, size in enumerate(sizes)
    ]
    contexts = ["Badge", "Locker", "Desk", "Permit", "Pass"]
    sentences = [
        f"{context} {badge}"
        for hop, context in enumerate(contexts)
        for badge in badges_by_hop[hop] + badges_by_hop[hop + 1]
    ]
    text_by_id, docs_df = build_corpus(spark, sentences)
    seeds = create_df(
        spark,
        [("staff", badge) for badge in badges_by_hop[0]],
        "kind string, value string",
    )
    findings = find_personal_data(docs_df, seeds, min_confidence=0.05)
    assert get_detected_kinds(findings, text_by_id) == {
        badge: "staff" for badges in badges_by_hop for badge in badges
    }


def test_returns_spans_for_every_edge_case_row(spark):
    pii_text = (
        "🌸 a@example.org 10.0.0.256 10.0.0.1, 4111-1111-1111-1111, +1 (202) 555-0100"
    )
    rows = odd_rows() + [
        (4, pii_text),
        (None, pii_text),
        *[(11, f"{prose(1, 30_000)} {pii_text}")] * 2,
    ]
    actual = collect_tuples(find_personal_data(documents(spark, rows)).documents)
    assert_same_rows(
        [
            (n, [(s["kind"], s["start"], s["end"]) for s in spans], discovered)
            for n, spans, discovered in actual
        ],
        [(n, [*map(tuple, find_formatted_spans(text or ""))], []) for n, text in rows],
    )
    assert [span.start for span in find_formatted_spans(pii_text)] == [2, 27, 37, 58]


def test_empty_input_returns_no_findings(spark):
    assert find_personal_data(documents(spark, [])).documents.count() == 0
