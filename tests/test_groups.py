"""Tests that skew-safe operators return the same rows on both plans and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from petalvault.operators import sizing
from petalvault.operators.groups import (
    Running,
    join_lookup,
    with_running,
    with_group_aggregates,
    without,
)
from petalvault.session import configured
from tests.support.frames import (
    assert_same_rows,
    create_df,
    explain_plan,
    collect_tuples,
)

NO_COALESCE_CONFIG = {
    sizing.SMALL_INPUT_BYTES: -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are 80% 'hot', 10% null and 10% infrequent values."""
    return spark.range(0, 3000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN string(id % 7) END AS k",
        "if(id % 5 = 0, NULL, hash(id) % 100) AS v",
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts().max() / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_is_null_safe(spark, skewed, both_plans, how):
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), (None, 3), ("4", 4), ("x", 5)],
        "k string, f int",
    )
    expected_df = skewed.join(lookup_df, skewed.k.eqNullSafe(lookup_df.k), how).drop(
        lookup_df.k
    )
    assert_same_rows(join_lookup(skewed, lookup_df, ["k"], how), expected_df)


def test_anti_join_drops_matching_keys(spark, skewed, both_plans):
    excluded_keys_df = create_df(spark, [("hot",), (None,)], "k string")
    assert_same_rows(
        without(skewed, excluded_keys_df, ["k"]), skewed.where("k <> 'hot'")
    )


def test_group_aggregates_match_window_functions(skewed, both_plans):
    expected_df = skewed.withColumn("top", F.max("v").over(Window.partitionBy("k")))
    assert_same_rows(with_group_aggregates(skewed, ["k"], top=F.max("v")), expected_df)


@pytest.mark.parametrize("by", [["k"], []])
def test_running_aggregates_match_window_functions(skewed, both_plans, by):
    descending_window = Window.partitionBy(*by).orderBy(F.desc("id"))
    preceding_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        *[agg_func("v").over(preceding_window) for agg_func in (F.sum, F.min, F.max)],
    )
    aggregates = {
        func_name: Running(func_name, "v") for func_name in ("sum", "min", "max")
    }
    assert_same_rows(
        with_running(skewed, by, [F.desc("id")], **aggregates), expected_df
    )


def test_join_splits_hot_key_across_tasks_even_with_duplicate_rows(spark, skewed):
    lookup_df = create_df(spark, [("hot", 1)], "k string, f int")
    with configured(
        spark,
        NO_COALESCE_CONFIG | {sizing.BROADCAST_BYTES: -1, sizing.ROWS_PER_TASK: 100},
    ):
        assert (
            largest_task_share(
                join_lookup(skewed.select("k"), lookup_df, ["k"], "left")
            )
            < 0.35
        )


def test_running_sum_splits_hot_key_across_tasks(spark, skewed):
    with configured(spark, NO_COALESCE_CONFIG):
        assert (
            largest_task_share(
                with_running(skewed, ["k"], ["id"], n=Running("sum", "v"))
            )
            < 0.55
        )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark, skewed):
    # The repeated text compresses well on disk but is large in memory.
    lookup_df = spark.range(200).selectExpr(
        "string(id) AS k", "repeat('x', 1000) AS text"
    )
    with configured(spark, NO_COALESCE_CONFIG | {sizing.BROADCAST_BYTES: 300_000}):
        assert "SortMergeJoin" not in explain_plan(
            join_lookup(skewed, lookup_df, ["k"])
        )
    with configured(spark, NO_COALESCE_CONFIG | {sizing.BROADCAST_BYTES: 100_000}):
        assert "SortMergeJoin" in explain_plan(join_lookup(skewed, lookup_df, ["k"]))


def test_only_small_inputs_are_repartitioned(spark):
    assert "Exchange" in explain_plan(
        sizing.spread(spark.range(0, 100, numPartitions=1))
    )
    assert "Exchange" not in explain_plan(sizing.spread(spark.range(10**12)))


def test_input_of_unknown_size_is_not_small(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    assert not sizing.is_small(df)
    assert sizing.is_small(sizing.materialize_if_expensive(df))
    assert collect_tuples(sizing.materialize_if_expensive(df)) == [(1,)]
