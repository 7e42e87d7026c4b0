"""Find minimum-cost edits that make roles alternate, using depth-first branch and bound.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. The states below form the
automaton for that pattern, and a step lists the moves (transitions) out of each state. A step is
either a single row or a range of rows whose minimum-cost paths have already been computed.

Rows are encoded as a signature with one character per row: ``s``, ``u`` or ``a`` for the role and
``o`` for any other role, in upper case if the row is truncated, or ``-`` if it must be deleted.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from math import inf
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

_MIN_EXTRA_COST = min(REROLE, INSERT, DELETE - TRUNCATED)


class Move(NamedTuple):
    """A transition from state ``before`` to state ``after``, with its edit codes and cost."""

    before: int
    letters: str
    cost: int
    after: int


Step = Sequence[Move]

_CLOSING_MOVES = (
    Move(START, "", 0, END),
    Move(AFTER_SYSTEM, "II", 2 * INSERT, END),
    Move(AFTER_USER, "I", INSERT, END),
    Move(AFTER_ASSISTANT, "", 0, END),
)


def build_steps(signature: str, closed: bool) -> list[Step]:
    """Build one step per retainable row, including the forced deletions that follow it.

    The first step covers any leading deletions. If ``closed``, a final step leads to ``END``.
    """
    n_leading_deletes = len(signature) - len(signature.lstrip("-"))
    steps = [
        [
            Move(state, "D" * n_leading_deletes, DELETE * n_leading_deletes, state)
            for state in range(END)
        ]
    ]
    steps += [
        list(_generate_moves(row_code, len(deletes)))
        for row_code, deletes in re.findall("([^-])(-*)", signature)
    ]
    return [*steps, _CLOSING_MOVES] if closed else steps


def find_min_cost_path(steps: Sequence[Step], start: int, goal: int) -> Move | None:
    """Return the minimum-cost path through all steps, or None if ``goal`` is unreachable.

    Ties go to the lexicographically smallest edit script. Each step's moves are sorted by edit
    code, so prefixes are visited in that order. A prefix that reaches a node at no lower cost than
    an earlier one is therefore dominated and can be pruned.
    """
    bounds = _compute_suffix_bounds(steps, goal)
    incumbent = _find_greedy_path(steps, bounds, start)
    best_costs = [[inf] * len(STATES) for _ in bounds]
    stack = [(0, start, 0, "")]
    while stack:
        depth, state, cost, edits = stack.pop()
        if (
            cost >= best_costs[depth][state]
            or (cost + bounds[depth][state], edits) >= incumbent
        ):
            continue
        best_costs[depth][state] = cost
        if depth == len(steps):
            incumbent = cost, edits
            continue
        for move in reversed(steps[depth]):
            if move.before == state:
                stack.append(
                    (depth + 1, move.after, cost + move.cost, edits + move.letters)
                )
    cost, edits = incumbent
    return Move(start, edits, cost, goal) if cost < inf else None


def merge_steps(steps: Sequence[Step]) -> Step:
    """Merge consecutive steps into one, keeping the cheapest path per connected pair of states."""
    starts = {move.before for move in steps[0]}
    goals = {move.after for move in steps[-1]}
    paths = (
        find_min_cost_path(steps, start, goal) for start in starts for goal in goals
    )
    return sorted(filter(None, paths))


def apply_edits(
    signature: str, edits: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an edit script and yield ``(row_index, role)`` for each resulting turn.

    The index is None for an inserted turn, and the role is None if it is unchanged.
    """
    row_indices = iter(range(len(signature)))
    for edit in edits:
        row_index = None if edit == "I" else next(row_indices)
        if edit == "K":
            yield row_index, None
            state = (
                AFTER_SYSTEM
                if signature[row_index] in "sS"
                else _next_role_and_state(state)[1]
            )
        elif edit != "D":
            role, state = _next_role_and_state(state)
            yield row_index, role


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the state that follows it."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _generate_moves(row_code: str, n_trailing_deletes: int) -> Iterable[Move]:
    initial = row_code.lower()
    keep_cost = TRUNCATED * row_code.isupper()
    for state in range(END):
        expected_role, next_state = _next_role_and_state(state)
        role_after_insert, state_after_insert = _next_role_and_state(next_state)
        candidates = (
            ("D", DELETE, state, True),
            (
                "IK",
                INSERT + keep_cost,
                state_after_insert,
                initial == role_after_insert[0],
            ),
            (
                "IR",
                INSERT + REROLE + keep_cost,
                state_after_insert,
                initial != role_after_insert[0],
            ),
            ("K", keep_cost, AFTER_SYSTEM, initial == "s" and state == START),
            ("K", keep_cost, next_state, initial == expected_role[0]),
            ("R", REROLE + keep_cost, next_state, initial != expected_role[0]),
        )
        for edits, cost, to_state, is_allowed in candidates:
            if is_allowed:
                yield Move(
                    state,
                    edits + "D" * n_trailing_deletes,
                    cost + DELETE * n_trailing_deletes,
                    to_state,
                )


def _compute_suffix_bounds(steps: Sequence[Step], goal: int) -> list[list[float]]:
    """Compute a lower bound on the remaining cost for each depth and state.

    Every step costs at least its cheapest move. A range of steps whose cheap moves do not form a
    path needs a more expensive move, and each disjoint range incurs that penalty separately.
    """
    # START and AFTER_SYSTEM cannot be reached from later states.
    feasible_states = set(STATES if goal > AFTER_SYSTEM else range(goal + 1))
    base_cost, penalty_free_states = 0, {goal}
    bounds = [[0 if state == goal else inf for state in STATES]]
    for step in reversed(steps):
        min_cost = min(move.cost for move in step)
        cheap_moves = (move for move in step if move.cost < min_cost + _MIN_EXTRA_COST)
        base_cost, penalty_free_states = base_cost + min_cost, {
            move.before for move in cheap_moves if move.after in penalty_free_states
        }
        if not penalty_free_states:
            base_cost, penalty_free_states = base_cost + _MIN_EXTRA_COST, set(STATES)
        step_bounds = [
            base_cost if state in penalty_free_states else base_cost + _MIN_EXTRA_COST
            for state in STATES
        ]
        bounds.append(
            [
                step_bounds[state] if state in feasible_states else inf
                for state in STATES
            ]
        )
    return bounds[::-1]


def _find_greedy_path(
    steps: Sequence[Step], bounds: list[list[float]], state: int
) -> tuple[float, str]:
    """Build the initial incumbent greedily. Its cost is infinite if it misses the goal."""
    cost, edits = 0, ""
    for step, next_bounds in zip(steps, bounds[1:], strict=True):
        _, move = min(
            (option.cost + next_bounds[option.after], option)
            for option in step
            if option.before == state
        )
        cost, edits, state = cost + move.cost, edits + move.letters, move.after
    return cost + bounds[-1][state], edits
