import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from petalvault.llm.sharding import FeistelPermutation, assign_shards, write_shards
from petalvault.session import configured
from tests.llm.support import documents, odd_rows
from tests.support.frames import assert_same_rows, collect_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.numbers(positions)) == list(indices)


def test_permutation_supports_random_access_over_large_range():
    permutation = FeistelPermutation(3 * 10**17)
    indices = [0, 10**17, 3 * 10**17 - 1]
    assert list(permutation.numbers(permutation.positions(indices))) == indices
    with pytest.raises(ValueError, match="from 0"):
        permutation.positions([-1])


def test_positions_are_uncorrelated_across_rows_and_seeds():
    indices = np.arange(20_000)
    perm_a, perm_b = (
        FeistelPermutation(len(indices), seed).positions(indices) for seed in (0, 1)
    )
    for left, right in [(indices, perm_a), (perm_a[1:], perm_a[:-1]), (perm_a, perm_b)]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


def splitmix64(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_feistel_permute(index, size, seed):
    """Apply six Feistel rounds to two 5-bit halves, cycle-walking until the result is in range."""
    left, right = divmod(index, 32)
    for round_no in range(1, 7):
        left, right = (
            right,
            left ^ splitmix64(right ^ splitmix64(splitmix64(seed) + round_no)) % 32,
        )
    result = 32 * right + left
    return result if result < size else reference_feistel_permute(result, size, seed)


def test_derives_shard_and_slot_from_permuted_row_number(spark):
    ids_df = spark.range(-500, 2500, 3, 5).toDF("doc_id")
    positions = [
        reference_feistel_permute(index, 1000, seed=9) for index in range(1000)
    ]
    expected = [(3 * n - 500, pos % 40, pos // 40) for n, pos in enumerate(positions)]
    with configured(spark, NO_COALESCE_CONFIG):
        assert_same_rows(assign_shards(ids_df, 40, seed=9), expected)


def test_edge_case_rows_get_same_slots_regardless_of_partitioning(spark):
    rows = odd_rows()
    docs_df = documents(spark, rows).withColumn(
        "Slot", F.create_map(F.lit(1), F.lit("old"))
    )
    sharded = assign_shards(docs_df, 5)
    assert sharded.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert_same_rows(sharded.drop("shard", "slot"), docs_df.drop("Slot"))
    assert_same_rows(
        sharded.select("slot", "shard"), [divmod(n, 5) for n in range(len(rows))]
    )
    with configured(spark, NO_COALESCE_CONFIG):
        assert_same_rows(assign_shards(docs_df.repartition(7), 5), sharded)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    with configured(spark, NO_COALESCE_CONFIG):
        write_shards(
            assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "out")
        )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(100))


def test_empty_input_returns_no_shard_assignments(spark):
    assert collect_tuples(assign_shards(documents(spark, []), 40)) == []
