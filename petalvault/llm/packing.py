"""Pack examples into training sequences under multiple capacity constraints.

:func:`tokenize_and_split` turns examples into token pieces, :func:`pack_pieces` assigns the pieces
to sequences, and :func:`build_sequences` concatenates them. Token ids are stored in binary columns
as little-endian uint32 values.
"""

from dataclasses import astuple, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import doc_id_as_long, materialize, to_utf8_bytes
from petalvault.llm.tokenization import BatchEncoder

_TEXT_BYTES_PER_BATCH = 1 << 22
_COUNT_COLUMNS = ("start", "length", "loss_tokens", "doc_tokens")


@dataclass(frozen=True)
class SequenceLimits:
    """The maximum number of tokens, segments (pieces) and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_and_split(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits,
    end_id: int = 0,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each example, splitting only those that do not fit in a single sequence.

    An example consists of the token ids of the optional ``prompt`` column, then those of ``text``,
    then ``end_id``. Prompt tokens are excluded from the loss. Returns one row per piece with
    ``doc_id``, ``start`` (its offset in the example), ``length``, ``loss_tokens`` (the number of
    trailing tokens included in the loss), ``doc_tokens`` (the example's length) and ``ids``.

    A null text or prompt is treated as empty, so every row yields at least one piece. Null and
    duplicate ids pass through, and duplicate rows are processed independently. Other columns are
    ignored, and empty input produces empty output.
    """
    sc = examples.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in arrays.slice_batches(batches, _TEXT_BYTES_PER_BATCH):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            yield _pieces(batch, encoder, limits, end_id)

    prompt_col = _to_valid_utf8(prompt) if prompt else F.lit(b"")
    full_text = F.concat(prompt_col, _to_valid_utf8("text")).alias("text")
    texts = examples.select(
        doc_id_as_long(), full_text, F.length(prompt_col).alias("prompt_bytes")
    )
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    return texts.mapInArrow(
        tokenize_batches, f"doc_id long, {count_fields}, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, limits: SequenceLimits, pool_size: int = 8192
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece by its ``length`` and ``loss_tokens``.

    Pieces are hashed into pools of about ``pool_size`` rows, so the result is independent of the
    input partitioning. Each pool is packed with :func:`pack_bins_by_dot_product`. Sequence ids are
    not contiguous. All columns are preserved, except that an existing ``sequence_id`` or ``offset``
    is overwritten. Null counts are treated as 0, and a piece that exceeds a limit raises an error.
    """
    input_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    size_cols = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("length", "loss_tokens")
    ]
    sized_df = materialize(pieces.select(*size_cols, F.struct("*").alias("piece")))
    num_pools = max(-(-sized_df.count() // pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("hash")
        lengths = pool["length"].to_numpy()
        demands = np.column_stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins, offsets = pack_bins_by_dot_product(demands, np.array(astuple(limits)))
        sequence_ids = bins * num_pools + pool["pool"].to_numpy()
        return pa.table(
            {"piece": pool["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    hashed_df = sized_df.withColumn("hash", F.xxhash64(F.col("piece").cast("string")))
    schema = (
        StructType([sized_df.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    by_pool = hashed_df.withColumn("pool", F.pmod("hash", F.lit(num_pools))).groupBy(
        "pool"
    )
    passthrough_cols = [F.col("piece")[name].alias(name) for name in input_columns]
    return by_pool.applyInArrow(pack_pool, schema).select(
        *passthrough_cols, "sequence_id", "offset"
    )


def build_sequences(
    packed: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's padded ``ids`` and the ``segments`` for its attention and loss masks.

    A null ``doc_id`` passes through, other columns are ignored, and empty input produces empty
    output.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start")
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct(segment.alias("segment"), "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * limits.tokens, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    segments = F.col("pieces.segment").alias("segments")
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), segments)


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and its offset in that bin along the first resource.

    Implements the dot-product heuristic for vector bin packing (Panigrahy et al., 2011). Bins are
    filled one at a time. Among the items that fit, it selects the one whose demand has the largest
    dot product with the remaining capacity, weighting each resource by its overall scarcity.

    This favours large items, so when several constraints are tight, the remaining small items pack
    poorly into the last bins. If the bin count is more than 1% above the lower bound, the items are
    repacked with demands normalized to unit length, and the result with fewer bins is returned.
    """
    if (demands > capacity).any():
        raise ValueError("a piece is larger than the limits of a sequence")
    raw_packing = _fill_bins(demands, capacity, unit_demands=False)
    if raw_packing[0].max() < 1.01 * (demands.sum(axis=0) / capacity).max():
        return raw_packing
    normalized_packing = _fill_bins(demands, capacity, unit_demands=True)
    return min(raw_packing, normalized_packing, key=lambda packing: packing[0].max())


def _fill_bins(
    demands: np.ndarray, capacity: np.ndarray, unit_demands: bool
) -> tuple[np.ndarray, np.ndarray]:
    group_demands, group_ids, pending_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    items_by_group = np.argsort(group_ids, kind="stable")
    group_ends = np.cumsum(pending_counts)
    relative_demands = group_demands / capacity
    if unit_demands:
        relative_demands /= np.linalg.norm(relative_demands, axis=1, keepdims=True)
    scarcity = demands.mean(axis=0) / capacity
    weights = relative_demands * scarcity / capacity
    demands_by_resource = np.ascontiguousarray(group_demands.T)

    bins, offsets = np.empty((2, len(demands)), np.int64)
    current_bin, free_capacity = 0, capacity
    for _ in range(len(demands)):
        fits = (pending_counts > 0) & (
            demands_by_resource <= free_capacity[:, None]
        ).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            free_capacity = capacity
            fits = pending_counts > 0
        best_group = np.where(fits, weights @ free_capacity, -1).argmax()
        item = items_by_group[group_ends[best_group] - pending_counts[best_group]]
        bins[item], offsets[item] = current_bin, capacity[0] - free_capacity[0]
        pending_counts[best_group] -= 1
        free_capacity = free_capacity - group_demands[best_group]
    return bins, offsets


def _to_valid_utf8(column: str) -> Column:
    return F.make_valid_utf8(to_utf8_bytes(column).cast("string")).cast("binary")


def _pieces(
    batch: pa.RecordBatch, encoder: BatchEncoder, limits: SequenceLimits, end_id: int
) -> pa.RecordBatch:
    data, offsets = arrays.to_byte_buffers(batch["text"])
    byte_offsets = np.sort(
        np.append(offsets, offsets[:-1] + batch["prompt_bytes"].to_numpy())
    )
    ids, token_offsets = encoder.encode(arrays.from_byte_buffers(data, byte_offsets))
    ids = np.insert(ids, token_offsets[2::2], end_id)

    pieces = []
    for row, (prompt_len, text_len) in enumerate(
        np.diff(token_offsets).reshape(-1, 2).tolist()
    ):
        start, doc_tokens = 0, prompt_len + text_len + 1
        while start < doc_tokens:
            loss_start = max(start, prompt_len)
            end = min(
                doc_tokens, start + limits.tokens, loss_start + limits.loss_tokens
            )
            pieces.append(
                (row, start, end - start, max(end - loss_start, 0), doc_tokens)
            )
            start = end
    row_indices, *counts = np.array(pieces, np.int64).T
    columns = dict(zip(_COUNT_COLUMNS, counts, strict=True))
    piece_ids = arrays.from_byte_buffers(
        ids, 4 * arrays.lengths_to_offsets(columns["length"])
    )
    return pa.record_batch(
        {"doc_id": batch["doc_id"].take(row_indices), **columns, "ids": piece_ids}
    )
