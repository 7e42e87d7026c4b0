"""Physical plan properties that the jobs need in order to scale."""

import re

import pytest

from petalvault.operators import sizing
from petalvault.operators.encryption import decrypt_numbers
from petalvault.operators.values import value_counts
from petalvault.queries import (
    charts,
    landing,
    measurements,
    other_schemas,
    stores,
    topic,
)
from petalvault.session import configured
from petalvault.sources.scratch import scratch_scope
from petalvault.sources.snapshot import read_table
from tests.conftest import CLUSTER_PLAN_CONFIG
from tests.support.frames import explain_plan
from tests.support.recordings import read_part_files

LAZY_QUERIES = [
    charts.box_stats,
    charts.petal_width_histogram,
    landing.batch_stream_divergence,
    landing.duplicate_files,
    landing.file_version_changes,
    landing.infer_column_types,
    measurements.scatter_density,
    measurements.scatter_sample,
    measurements.source_drift,
    stores.encrypt_cells,
    stores.reconcile_table_and_topic,
    topic.consumer_group_lag,
    topic.message_schema_drift,
    topic.topic_offset_audit,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_joins_or_python_udfs(spark, odd_dir, query):
    plan = explain_plan(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize(
    "query",
    [charts.box_stats, charts.box_outliers, charts.petal_width_histogram],
    ids=lambda query: query.__name__,
)
def test_no_decrypted_value_is_written_to_scratch(
    spark, odd_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        "petalvault.sources.scratch.scratch_root", lambda _: str(tmp_path)
    )
    with configured(spark, {sizing.SMALL_INPUT_BYTES: -1}), scratch_scope():
        assert query(spark, odd_dir).collect()
        assert read_part_files(tmp_path) == []


@pytest.mark.parametrize(
    "query",
    [
        charts.box_stats,
        charts.box_outliers,
        charts.petal_width_histogram,
        other_schemas.any_schema_box_stats,
        other_schemas.purchase_histogram_from_csv,
    ],
    ids=lambda query: query.__name__,
)
def test_no_decrypted_value_stays_cached(spark, odd_dir, query):
    spark.catalog.clearCache()
    with configured(spark, CLUSTER_PLAN_CONFIG):
        assert query(spark, odd_dir).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_large_table_value_counts_are_cached_for_both_join_sides(spark, large_plans):
    df = spark.range(9).selectExpr("id % 2 AS label", "id AS a", "-id AS b")
    counts_df = value_counts(df, ["a", "b"], ["label"])
    joined_df = counts_df.join(counts_df.groupBy("label").count(), "label")
    assert explain_plan(joined_df, "simple").count("InMemoryTableScan") == 2


def test_label_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(species,Iris-setosa)" in explain_plan(
        measurements.source_drift(spark, odd_dir)
    )
    lines_plan = explain_plan(landing.batch_stream_divergence(spark, odd_dir))
    assert "StringContains(line_text,Iris-setosa)" in lines_plan


def test_prunes_unused_columns_and_decrypts_each_used_column_once(spark, odd_dir, key):
    encrypted_df = read_table(spark, odd_dir, "encrypted_rows")
    decrypted_df = decrypt_numbers(encrypted_df, key, ["sepal_length", "petal_width"])
    plan = explain_plan(decrypted_df.where("petal_width > 1").select("petal_width"))
    assert "ReadSchema: struct<petal_width:string>" in plan
    assert plan.count("aesDecrypt") == 1


def test_offset_checks_never_read_payloads(spark, odd_dir):
    for query in (topic.topic_offset_audit, topic.consumer_group_lag):
        assert "payload" not in explain_plan(query(spark, odd_dir))


def test_preview_avoids_global_sort(spark, odd_dir):
    plan = explain_plan(stores.preview_table(spark, odd_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        stores.encrypt_cells,
        stores.decrypt_cells,
        landing.rename_positional,
        topic.decode_messages,
    ],
    ids=lambda query: query.__name__,
)
def test_codegen_method_size_stays_below_jit_limit(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    result_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(result_df, "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000
