"""Tests for histograms, box plots, iterative outlier removal, sampling and models on edge-case distributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalvault import FLOWERS
from petalvault.models import clustering
from petalvault.models.classification import classify
from petalvault.models.clustering import cluster
from petalvault.models.imputation import impute
from petalvault.operators.boxplot import BOX_PARTS, compute_box_parts, compute_box_stats
from petalvault.operators.peeling import peel_outliers
from petalvault.operators.scatter import sample_per_group
from petalvault.operators.values import value_counts
from tests.support import brute_force, formats
from tests.support.frames import assert_same_rows, create_df, collect_tuples

RNG = np.random.default_rng(3)
SAMPLES = {
    "tenths": [i / 10 for i in range(11)],
    "constant": [2.0, 2.0],
    "single": [-7.5],
    "one outlier": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
    "whisker held at the box": [0.0, -0.0, 0.0, 100.0],
    "both signs": RNG.standard_cauchy(300).tolist(),
    "one decimal": RNG.normal(1.4, 0.3, 400).round(1).tolist(),
    "narrow and far from zero": (1e9 + RNG.random(200)).tolist(),
    "doubling": [2.0**i for i in range(8)] + [0.0] * 4,
}
GROUP_COLUMNS = ["name", "measure"]
SPECIMEN_SCHEMA = f"row_id bigint, {' double, '.join(FLOWERS.columns)} string"


@pytest.fixture
def counts(spark, both_plans):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    return value_counts(
        create_df(spark, rows, "name string, v double"), ["v"], ["name"]
    )


def test_box_stats_match_reference_and_numpy(counts):
    stats_rows = collect_tuples(compute_box_stats(counts, GROUP_COLUMNS))
    assert len(stats_rows) == len(SAMPLES)
    for name, _, n, q1, median, q3, low, high, n_outliers in stats_rows:
        assert ((low, q1, median, q3, high), n_outliers) == formats.box(SAMPLES[name])
        assert [q1, median, q3] == pytest.approx(
            np.percentile(SAMPLES[name], [25, 50, 75])
        )
        assert n == len(SAMPLES[name])


def test_box_parts_include_quartiles_whiskers_and_all_outliers(counts):
    expected = []
    for name, values in SAMPLES.items():
        stats, (lower_fence, upper_fence) = formats.box(values)[0], formats.fences(
            values
        )
        parts = zip(BOX_PARTS, stats, strict=True)
        expected += [(name, "v", part, stat, len(values)) for part, stat in parts]
        outliers = {
            value for value in values if not lower_fence <= value <= upper_fence
        }
        expected += [
            (name, "v", "outlier", value, values.count(value)) for value in outliers
        ]
    assert_same_rows(compute_box_parts(counts, GROUP_COLUMNS), expected)


def test_outlier_removal_iterates_until_convergence(counts):
    expected = [
        (name, "v", *step)
        for name in SAMPLES
        for step in brute_force.peel(SAMPLES[name])
    ]
    assert max(step[2] for step in expected) > 4
    assert_same_rows(peel_outliers(counts, GROUP_COLUMNS), expected)


def test_sampling_selects_lowest_hashes_regardless_of_row_order(spark, both_plans):
    df = spark.range(5000).selectExpr("id", "if(id < 7, 'rare', 'common') AS kind")
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "id"), 1)
    expected_df = (
        df.filter("kind = 'common'")
        .orderBy(id_hash)
        .limit(50)
        .union(df.filter("id < 7"))
    )
    for input_df in (df, df.repartition(3).sortWithinPartitions(F.desc("id"))):
        sample_df = sample_per_group(input_df, ["kind"], "id", 50)
        assert_same_rows(sample_df.select("id", "kind"), expected_df)


def test_clustering_separates_groups_mixed_by_initial_assignment(spark):
    points = [
        (i, 100.0 * (i % 10 == 0), 0.0, float(i % 2), 0.0, None) for i in range(200)
    ]
    result_df = cluster(
        create_df(spark, points, SPECIMEN_SCHEMA),
        FLOWERS.measures,
        "row_id",
        "petal_length",
        2,
    )
    assignments = {
        (row_id % 10 == 0, cluster_id)
        for row_id, cluster_id, _ in collect_tuples(result_df)
    }
    assert assignments == {(True, 0), (False, 1)}


def test_clustering_handles_fewer_rows_than_clusters(spark):
    df = create_df(
        spark, [(i, 1.0, 1.0, 1.0, 1.0, "a") for i in range(3)], SPECIMEN_SCHEMA
    )
    result = collect_tuples(cluster(df, FLOWERS.measures, "row_id", "petal_length"))
    assert [distance for _, _, distance in result] == [0.0] * 3


def test_models_fit_noiseless_data_and_report_metrics(spark):
    specimens = [
        (i, x, 3.0, 1.0 + 9 * (i % 2), 0.5 * x + i % 2, "ab"[i % 2])
        for i, x in enumerate(RNG.uniform(4, 6, 200).tolist())
    ]
    rows_to_predict = [
        (201, 5.0, 3.0, 10.0, 3.5, "misspelt"),
        (202, 5.0, 3.0, 1.0, None, "a"),
    ]
    df = create_df(spark, specimens + rows_to_predict, SPECIMEN_SCHEMA)
    classification = classify(df, FLOWERS, "row_id")
    assert classification.test_accuracy == 1.0
    assert (201, "unlabelled", "misspelt", "b") in collect_tuples(classification.rows)
    imputation = impute(df, FLOWERS, "petal_width", "row_id")
    assert imputation.test_error == pytest.approx(0, abs=1e-6)
    assert (202, "missing", None, pytest.approx(2.5)) in collect_tuples(imputation.rows)


def test_models_predict_null_without_training_rows(spark):
    df = create_df(spark, [(5, 1.0, 2.0, 3.0, 4.0, "a")], SPECIMEN_SCHEMA)
    assert collect_tuples(classify(df, FLOWERS, "row_id").rows) == [
        (5, "test", "a", None)
    ]
    assert collect_tuples(impute(df, FLOWERS, "petal_width", "row_id").rows) == [
        (5, "test", 4.0, None)
    ]


def test_clustering_iterates_until_assignments_converge(spark, monkeypatch):
    reassigned_fractions = iter([1.0] * 1000 + [0.0])
    centroids = {0: [1.0, 1.0, 1.0, 1.0]}
    monkeypatch.setattr(
        clustering, "_step", lambda *_: (centroids, next(reassigned_fractions))
    )
    df = create_df(spark, [(1, *centroids[0], "a")], SPECIMEN_SCHEMA)
    cluster(df, FLOWERS.measures, "row_id", "petal_width", k=1)
    assert not list(reassigned_fractions)
