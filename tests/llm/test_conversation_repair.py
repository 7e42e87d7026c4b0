"""Test conversation repair against an exhaustive-search reference. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from petalvault.llm import edit_search
from petalvault.llm.conversation_repair import repair_conversations
from tests.support.frames import (
    assert_same_rows,
    create_df,
    explain_plan,
    collect_tuples,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
COLLIDING_COLUMN_NAMES = (
    "piece place weight total fault audit cost rows plan digest previous a.b".split()
)
WELL_FORMED = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")
SPEAKERS = ("user", "assistant")


def find_faults(turns):
    for index, turn in enumerate(turns):
        content = turn[1].strip(" \t\n\v\f\r")
        if not content:
            yield "blank"
        elif turn in turns[:index]:
            yield "duplicate"
        else:
            yield None if content[-1] in ".!?" else "truncated"


def find_min_cost_repair(turns, faults):
    """Find the cheapest complete repair by uniform-cost search, breaking ties by audit string."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, result = heapq.heappop(queue)
        if position == len(turns) and WELL_FORMED.fullmatch(initials):
            return cost, audit, result
        if not BEGINNING.fullmatch(initials) or (position, initials[-1:]) in visited:
            continue
        visited.add((position, initials[-1:]))
        edits = [("I", 2, 0, (role, "")) for role in SPEAKERS]
        if position < len(turns):
            heapq.heappush(
                queue, (cost + 3, audit + "D", position + 1, initials, result)
            )
            if faults[position] in (None, "truncated"):
                penalty = faults[position] == "truncated"
                edits += [("K", penalty, 1, turns[position])]
                edits += [
                    ("R", penalty + 2, 1, (role, turns[position][1]))
                    for role in SPEAKERS
                ]
        for op, edit_cost, consumed, turn in edits:
            extended = initials + (turn[0][:1] or "?"), (*result, turn)
            heapq.heappush(
                queue, (cost + edit_cost, audit + op, position + consumed, *extended)
            )


def reference_repair(rows):
    """Return the expected report and repaired turns for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    reports, repaired = [], {}
    for conv_id, conv_rows in conversations.items():
        turns = [row[2:] for row in sorted(conv_rows)]
        turn_numbers, faults = {row[1] for row in conv_rows if row[0]}, list(
            find_faults(turns)
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            faults.count(name) for name in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, repaired[conv_id] = find_min_cost_repair(turns, faults)
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired[conv_id])).encode()
        ).hexdigest()
        reports.append(
            (conv_id, n_gaps, *fault_counts, n_invalid_transitions, cost, audit, digest)
        )
    return reports, repaired


def generate_conversation(conv_id, length):
    rng = random.Random(conv_id)
    for turn in range(length):
        random_role = rng.choice(["system", "tool", *SPEAKERS])
        role = random_role if rng.random() < 0.35 else SPEAKERS[turn % 2]
        text = rng.choice(
            [f"Turn {turn}.", f"Turn {turn}?\n", f"Turn {turn}", "Again!", " \t"]
        )
        yield conv_id, turn + turn // 7, role, text


def edge_case_rows():
    return [
        *[(-1, 0, "user", "Hello.")] * 3,
        (-1, 0, "assistant", "A tie."),
        (-1, None, None, "No turn and no role."),
        (-1, 9, "", None),
        (-2, None, "system", "Alone."),
        (-3, None, None, None),
        (-4, -5, "user", "é" * 200_000),
        (-4, 2**40, "Assistant", "Ends in a wide space.　"),
        (-4, 2**40, "admin", "霧!"),
        (None, 1, "user", "Whose is this?"),
        (None, 2, "user", "And this?"),
        *[(None, turn, "user", "") for turn in range(3, 12)],
    ]


def table(spark, rows):
    turns_df = create_df(spark, rows, TURN_SCHEMA).repartition(3)
    return turns_df.select(
        "*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def assert_repaired(spark, rows, **options):
    result = repair_conversations(table(spark, rows), **options)
    expected_reports, expected_turns = reference_repair(rows)
    assert_same_rows(result.reports(), expected_reports)
    actual_turns = defaultdict(tuple)
    for conv_id, _, _, *turn in sorted(
        collect_tuples(result.turns()), key=lambda row: row[1:3]
    ):
        actual_turns[conv_id] += (tuple(turn),)
    assert actual_turns == {
        conv_id: turns for conv_id, turns in expected_turns.items() if turns
    }
    return result


def test_edit_search_matches_reference_for_all_conversations_up_to_four_turns():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "other", "-": "user"}
    for signature in (
        letters
        for length in range(5)
        for letters in product("suaoSUAO-", repeat=length)
    ):
        turns = [(roles[letter.lower()], "") for letter in signature]
        faults = [
            "blank" if c == "-" else "truncated" if c.isupper() else None
            for c in signature
        ]
        steps = edit_search.build_steps("".join(signature), closed=True)
        best_path = edit_search.find_min_cost_path(
            steps, edit_search.START, edit_search.END
        )
        assert (best_path.cost, best_path.letters) == find_min_cost_repair(
            turns, faults
        )[:2], signature


def test_drops_duplicate_turn_and_reassigns_role(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("user", "Anyone?"),
    ]
    result = repair_conversations(
        table(spark, [(7, 2 * n, *turn) for n, turn in enumerate(turns)])
    )
    assert collect_tuples(result.reports().drop("repaired_sha256")) == [
        (7, 3, 0, 1, 1, 2, 6, "KKDR")
    ]
    assert [turn[3:] for turn in collect_tuples(result.turns())] == [
        *turns[:2],
        ("assistant", "Anyone?"),
    ]


def test_repairs_random_and_edge_case_conversations_in_one_shuffle(spark):
    rows = [
        row
        for conv_id in range(300)
        for row in generate_conversation(conv_id, conv_id % 40)
    ]
    result = assert_repaired(spark, rows + edge_case_rows())
    assert explain_plan(result.whole, "simple").count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("piece_rows", [1, 5])
def test_chunked_repair_matches_whole_conversation_repair(
    spark, large_plans, piece_rows
):
    rows = [
        row
        for conv_id in range(60)
        for row in generate_conversation(conv_id, conv_id % 20)
    ]
    leading_blank_rows = [
        (99, turn, "system", f"Rule {turn}." * (turn > 40)) for turn in range(44)
    ]
    rows += [*generate_conversation(100, 1200), *leading_blank_rows, *edge_case_rows()]
    result = assert_repaired(spark, rows, piece_rows=piece_rows)
    assert result.split.filter("conv_id = 100").count() == 1200 // piece_rows


def test_empty_input_returns_no_rows(spark):
    assert_repaired(spark, [])
