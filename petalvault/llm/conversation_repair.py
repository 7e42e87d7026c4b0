"""Repair chat transcripts so that user and assistant alternate after at most one system turn.

Spark orders the turns, detects faults and applies the edits. The search in Python receives only
one letter per turn, from which :mod:`petalvault.llm.edit_search` finds the minimum-cost edits.

Long conversations are split into pieces that are processed by separate tasks. Each piece is solved
for all pairs of states, and the results are merged in a tree reduction until one path remains. That
path fixes the start and goal state of every piece, so the repair is optimal for the conversation
as a whole.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from petalvault.llm import edit_search
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import materialize
from petalvault.llm.edit_search import END, START, Move
from petalvault.operators.groups import (
    Running,
    join_lookup,
    preceding_rows_window,
    with_running,
    without,
)

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE = " \t\n\x0b\x0c\r"
_BYTES_PER_WEIGHT = 32 << 10
_PIECES_PER_SEARCH = 32
_SAMPLED_CHARS = 2048
_STEP_SCHEMA = "array<struct<before int, letters string, cost long, after int>>"
_PLAN_SCHEMA = (
    "struct<cost long, audit string, turns array<struct<row int, role string>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired pieces of single-piece (``whole``) and multi-piece (``split``) conversations.

    Both have ``conv_id``, ``piece``, the ``COUNT_COLUMNS``, the piece's ``audit``, and ``turns``.
    """

    whole: DataFrame
    split: DataFrame

    def turns(self) -> DataFrame:
        """Return each repaired ``role`` and ``text``, with sort keys ``piece`` and ``position``."""
        pieces = self.whole.unionByName(self.split)
        turns = pieces.select(
            "conv_id", "piece", F.posexplode("turns").alias("position", "turn")
        )
        return turns.select("conv_id", "piece", "position", "turn.*")

    def reports(self) -> DataFrame:
        """Return the ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256`` for each conversation.

        The digest covers the repaired ``role:text`` lines. Partial SHA-256 digests cannot be
        merged, so the pieces of a split conversation are streamed through a single task.
        """
        lines = F.transform(
            "turns", lambda turn: F.concat_ws(":", turn.role, turn.text)
        )
        text = F.array_join(lines, "\n").cast("binary")
        summary_cols = ["conv_id", *COUNT_COLUMNS, "audit"]
        reports = self.whole.select(
            *summary_cols, F.sha2(text, 256).alias("repaired_sha256")
        )
        schema = to_arrow_schema(reports.schema)

        def aggregate_pieces(batches: Batches) -> Batches:
            pieces = (piece for batch in batches for piece in batch.to_pylist())
            combined = (
                _combine_pieces(*group)
                for group in groupby(pieces, itemgetter("conv_id"))
            )
            for records in batched(combined, 64):
                yield pa.RecordBatch.from_pylist(list(records), schema)

        pieces = self.split.select(
            *summary_cols, "piece", text.alias("text")
        ).repartition("conv_id")
        sorted_pieces = pieces.sortWithinPartitions("conv_id", "piece")
        return reports.unionByName(
            sorted_pieces.mapInArrow(aggregate_pieces, reports.schema)
        )


def repair_conversations(
    conversations: DataFrame, piece_rows: int = 256
) -> RepairResult:
    """Detect and repair faults in rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each row gets the first fault that applies: ``blank`` if it contains only whitespace,
    ``duplicate`` if an earlier row has the same role and text, or ``truncated`` if it does not end
    in ``.``, ``!`` or ``?``. ``gaps`` counts missing turn numbers between the first and last turn,
    and ``illegal`` counts adjacent rows whose role initials are not ``su``, ``ua`` or ``au``.

    The ``audit`` has one letter per edit: Keep (cost 0), Rerole (2), Delete (3), or Insert an empty
    turn (2). Blank and duplicate rows are always deleted, and retaining a truncated row costs 1
    extra. Ties between minimum-cost audits are broken alphabetically.

    Null turns sort first, and rows with the same turn are ordered by role, then text. A null role
    or text is treated as empty, null ids form one conversation, and a repeated row is a duplicate.
    Text is never truncated. Other columns are ignored, and empty input produces empty output. A
    task processes about ``piece_rows`` rows of a conversation at a time, with a long text counting
    as several rows; this setting does not affect the result.
    """
    if piece_rows < 1:
        raise ValueError("a piece needs room for at least one row")
    rows = _add_row_weights(conversations, piece_rows)
    totals = rows.groupBy("conv_id").agg(F.sum("weight").alias("total"))
    long_convs = materialize(totals.where(F.col("total") > piece_rows))
    (max_weight,) = long_convs.agg(F.max("total")).first()

    short_rows = without(rows, long_convs, ["conv_id"]) if max_weight else rows
    annotated = _placed(
        short_rows.repartition("conv_id"), _with_running_in_one_task
    ).withColumn("piece", F.expr("0L"))
    whole = _repair_pieces(_pieces(annotated), F.lit(START), F.lit(END))
    if not max_weight:
        return RepairResult(whole, whole.limit(0))

    annotated = _placed(join_lookup(rows, long_convs, ["conv_id"]), with_running)
    annotated = annotated.withColumn("piece", F.expr(f"place DIV {int(piece_rows)}"))
    pieces = _pieces(annotated, F.expr("bool_or(place + weight = total) AS is_last"))
    boundary_states = materialize(
        _find_boundary_states(pieces, max_weight // piece_rows + 1)
    )
    with_states = join_lookup(pieces, boundary_states, ["conv_id", "piece"])
    return RepairResult(
        whole, _repair_pieces(with_states, F.col("start"), F.col("goal"))
    )


def _add_row_weights(conversations: DataFrame, piece_rows: int) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    weight = F.least(
        F.floor(F.octet_length(text) / _BYTES_PER_WEIGHT) + 1, F.lit(piece_rows)
    )
    return conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        weight.alias("weight"),
        # Acts as a salt, so even exact duplicates of a row can be spread across tasks.
        F.spark_partition_id().alias("origin"),
    )


def _with_running_in_one_task(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    *_: object,
    **totals: Running,
) -> DataFrame:
    """Compute :func:`with_running` with a plain window, for groups known to be small."""
    window = preceding_rows_window(by, order)
    return rows.withColumns(
        {
            name: getattr(F, agg_name)(value).over(window)
            for name, (agg_name, value) in totals.items()
        }
    )


def _placed(rows: DataFrame, running_agg: Callable[..., DataFrame]) -> DataFrame:
    """Add each row's ``fault``, weighted offset (``place``), and ``previous`` turn and role."""
    hashed = rows.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["conv_id", "role", "digest"]
    counted = running_agg(
        hashed, dedup_keys, ["turn", "origin"], copies=Running("sum", F.lit(1))
    )
    is_long = F.length("text") > _SAMPLED_CHARS
    prefix = F.substring("text", 1, _SAMPLED_CHARS)
    duplicate_index = F.when(~is_long, F.col("copies"))
    ordered = running_agg(
        counted.drop("digest", "origin"),
        ["conv_id"],
        ["turn", "role", "text", "copies"],
        ["turn", "role", prefix, is_long, duplicate_index],
        place=Running("sum", "weight"),
        previous=Running("max", F.struct("turn", "role")),
    )
    last_char = F.right(F.rtrim(F.col("text"), F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("copies").isNotNull(), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return ordered.withColumns({"place": F.zeroifnull("place"), "fault": fault})


def _pieces(annotated: DataFrame, *extra_aggs: Column) -> DataFrame:
    fault = F.col("fault")
    initial = F.substring("role", 1, 1)
    role_code = F.when(initial.isin(*"sua"), initial).otherwise("o")
    turn_code = F.when(fault.isNull(), role_code).when(
        fault == "truncated", F.upper(role_code)
    )
    role_pair = F.concat(F.substring("previous.role", 1, 1), initial)
    missing_turns = F.greatest(F.col("turn") - F.col("previous.turn") - 1, F.lit(0))
    return annotated.groupBy("conv_id", "piece").agg(
        F.sum(missing_turns).alias("gaps"),
        *[
            F.count_if(fault == name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ],
        F.count_if(~role_pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(_collect_ordered("place", turn_code.otherwise("-")), "").alias(
            "signature"
        ),
        _collect_ordered("place", F.struct("role", "text")).alias("rows"),
        *extra_aggs,
    )


def _collect_ordered(order: str, value: Column) -> Column:
    """Collect a group's values into an array sorted by ``order``. Group size must be bounded."""
    return F.sort_array(F.collect_list(F.struct(order, value.alias("value"))))["value"]


def _find_boundary_states(pieces: DataFrame, max_pieces: int) -> DataFrame:
    """Return the ``start`` and ``goal`` state of each piece along the minimum-cost path."""
    step_udf, merge_udf = (
        F.udf(func, _STEP_SCHEMA, useArrow=True)
        for func in (_signature_to_step, _merge_steps)
    )
    steps = pieces.select(
        "conv_id", "piece", step_udf("signature", "is_last").alias("step")
    )
    while max_pieces > 1:
        parent = F.expr(f"piece DIV {_PIECES_PER_SEARCH} AS above")
        grouped = steps.groupBy("conv_id", parent).agg(
            _collect_ordered("piece", F.col("step")).alias("all")
        )
        steps = grouped.select(
            "conv_id", F.col("above").alias("piece"), merge_udf("all").alias("step")
        )
        max_pieces = -(-max_pieces // _PIECES_PER_SEARCH)
    paths = steps.select("conv_id", F.inline("step")).where(F.col("before") == START)
    segments = paths.select(
        "conv_id", F.posexplode(F.regexp_extract_all("letters", F.lit(".(..)")))
    )
    state_exprs = ["int(left(col, 1)) AS start", "int(right(col, 1)) AS goal"]
    return segments.selectExpr("conv_id", "bigint(pos) AS piece", *state_exprs)


def _signature_to_step(signature: str, is_last: bool) -> list[Move]:
    """Return a piece's transitions, encoding each audit as three digits: rank, start and goal."""
    moves = edit_search.merge_steps(edit_search.build_steps(signature, is_last))
    return [
        move._replace(letters=f"{rank}{move.before}{move.after}")
        for _, candidates in groupby(moves, lambda move: move.before)
        for rank, move in enumerate(candidates)
    ]


def _merge_steps(steps: Sequence[Sequence[tuple]]) -> Sequence[Move]:
    return edit_search.merge_steps([[Move(*move) for move in step] for step in steps])


def _plan_edits(signature: str, start: int, goal: int) -> tuple[int, str, list[tuple]]:
    best = edit_search.find_min_cost_path(
        edit_search.build_steps(signature, goal == END), start, goal
    )
    return (
        best.cost,
        best.letters,
        list(edit_search.apply_edits(signature, best.letters, start)),
    )


def _repair_pieces(pieces: DataFrame, start: Column, goal: Column) -> DataFrame:
    def build_turn(edit: Column) -> Column:
        row = F.get("rows", edit.row)
        text = F.coalesce(row.text, F.lit(""))
        return F.struct(
            F.coalesce(edit.role, row.role).alias("role"), text.alias("text")
        )

    plan = F.udf(_plan_edits, _PLAN_SCHEMA, useArrow=True)("signature", start, goal)
    planned = pieces.withColumn("plan", plan).select("*", "plan.cost", "plan.audit")
    turns = F.transform("plan.turns", build_turn).alias("turns")
    return planned.select("conv_id", "piece", *COUNT_COLUMNS, "audit", turns)


def _combine_pieces(conv_id: object, pieces: Iterable[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for piece in pieces:
        totals.update({name: piece[name] for name in COUNT_COLUMNS})
        audits.append(piece["audit"])
        if piece["text"]:
            digest.update(separator + piece["text"])
            separator = b"\n"
    summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **totals, **summary}
