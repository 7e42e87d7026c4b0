"""Deterministic global shuffling and sharding using a Feistel permutation of row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.llm import arrays
from petalvault.llm.corpus import materialize

_FEISTEL_ROUNDS = 6
# monotonically_increasing_id() uses this many low bits for the row offset, below the partition id.
_POSITION_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)`` with no lookup table (Black and Rogaway, 2002).

    A Feistel network permutes a domain rounded up to a power of four. Cycle walking reapplies it to
    out-of-range values until they are in range, which takes fewer than four steps on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position (the inverse permutation).

        Slot ``j`` of shard ``i`` is at position ``j * num_shards + i``.
        """
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seeds = np.full(_FEISTEL_ROUNDS, self.seed % (1 << 64), np.uint64)
        return arrays.mix64(
            arrays.mix64(seeds) + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must be from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (arrays.mix64(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, contiguous from 0. Shard sizes differ by at most one.

    Rows are numbered by ``order_by``, nulls first, with ties broken by a hash of the entire row.
    The result therefore depends on the data and the seed, not on the input partitioning. Duplicate
    rows get separate slots, and any value may be null. All columns are preserved, except that an
    existing ``shard`` or ``slot`` column is replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sorted_df = _with_sort_position(df, order_by)
    counts = dict(
        sorted_df.groupBy(F.shiftright("place", _POSITION_BITS)).count().collect()
    )
    partition_offsets = arrays.lengths_to_offsets(
        [counts.get(pid, 0) for pid in range(max(counts, default=0) + 1)]
    )
    permutation = FeistelPermutation(int(partition_offsets[-1]), seed)

    @F.arrow_udf("long")
    def to_shuffled_position(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_offsets = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
        return pa.array(
            permutation.positions(partition_offsets[partition_ids] + row_offsets)
        )

    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sorted_df.withColumn("position", to_shuffled_position("place")).select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        (F.col("position") % num_shards).cast("int").alias("shard"),
        F.expr(f"position div {num_shards:d}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with files sorted by ``slot``.

    Large shards are split across tasks by slot range. All columns are written unchanged, including
    nulls. Empty input produces a directory with no shard partitions.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_sort_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each ``row`` with a ``place`` id that increases in sort order.

    The result is materialized because range partition bounds are sampled and could change on
    recomputation.
    """
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    # The input partition id spreads out exact duplicates, whose relative order does not matter.
    sort_keys = [*map(named, order_by), row_hash, F.spark_partition_id()]
    key_names = [f"key_{i}" for i in range(len(sort_keys))]
    keyed_df = df.select(F.struct("*"), *sort_keys).toDF("row", *key_names)
    sorted_df = keyed_df.repartitionByRange(*key_names).sortWithinPartitions(*key_names)
    return materialize(
        sorted_df.select("row", F.monotonically_increasing_id().alias("place"))
    )
