"""Tests for the encrypted stores and the jobs that rewrite them. All rows and keys are synthetic."""

import os
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from petalvault import FLOWERS, Key, Layout
from petalvault.functions.keys import InvalidKeyError
from petalvault.operators.encryption import decrypt
from petalvault.plans.label_outputs import LabelOutputs
from petalvault.plans.quarantine import quarantine_lines
from petalvault.plans.rotation import rotate
from petalvault.plans.upsert import CurrentFilesTable
from petalvault.sources.folders import claim_sequence_number
from petalvault.sources.scratch import cached, materialize, scratch_root, scratch_scope
from petalvault.sources.warehouse import Table
from tests.support import aes_gcm
from tests.support.formats import HEADER
from tests.support.frames import assert_same_rows, create_df, collect_tuples
from tests.support.recordings import (
    make_landing_files,
    read_part_files,
    make_setosa_lines,
)


def test_sequence_numbers_are_allocated_without_gaps(spark, tmp_path):
    assert [
        claim_sequence_number(spark, str(tmp_path / "counter")) for _ in range(18)
    ] == list(range(18))


@pytest.mark.parametrize("name", ["a; DROP DATABASE b", "a`.`b", "a.b", "", "a\n"])
def test_catalog_table_rejects_unsafe_sql_identifiers(name):
    for identifiers in ((name, "t"), ("d", name)):
        with pytest.raises(ValueError, match="only letters"):
            Table(*identifiers)


@pytest.mark.parametrize("managed", [False, True])
def test_table_replace_overwrites_previous_load(spark, settings, managed):
    table = replace(settings.table, location=None) if managed else settings.table
    assert not table.exists(spark)
    table.replace(spark.range(5))
    table.replace(spark.range(2).selectExpr("string(id) AS other"))
    assert_same_rows(table.read(spark), [("0",), ("1",)])
    table.replace(spark.range(0))
    assert table.exists(spark)
    assert table.read(spark).count() == 0
    assert spark.catalog.currentDatabase() == "default"


def test_external_table_is_readable_without_existing_catalog_entry(spark, settings):
    settings.table.replace(spark.range(3))
    unregistered_table = replace(
        settings.table, database=f"{settings.table.database}_later"
    )
    assert unregistered_table.read(spark).count() == 3


def test_frequent_labels_are_readable_separately_and_not_stored_in_plaintext(
    spark, key, tmp_path
):
    outputs = LabelOutputs(str(tmp_path), Layout(("size",), "kind"), key)
    schema = "size double, kind string"
    outputs.write(create_df(spark, [(0.0, kind) for kind in "uvwxyz"], schema))
    rows = [(1.0, "oakwood")] * 7 + [(2.0, "elmwood")] * 2 + [(3.0, None)]
    assert outputs.write(create_df(spark, rows, schema), min_percent=20) == [
        "elmwood",
        "oakwood",
    ]
    assert collect_tuples(outputs.read(spark, "elmwood")) == [(2.0, "elmwood")] * 2
    assert collect_tuples(outputs.read(spark, None)) == [(3.0, None)]
    assert outputs.read_all(spark).count() == 10
    assert not any(b"oakwood" in part for part in read_part_files(tmp_path))
    assert not list(tmp_path.rglob("*oakwood*"))


def test_rotation_is_idempotent_and_quarantines_invalid_rows_unchanged(
    spark, key, tmp_path
):
    old_key, new_key = bytes(32), b"n" * 32
    encrypted_rows = [
        (1, aes_gcm.seal("first secret"), aes_gcm.seal("second secret", old_key)),
        (2, "", None),
        (3, aes_gcm.seal("third secret"), "damaged"),
    ]
    encrypted_df = create_df(spark, encrypted_rows, "id bigint, a string, b string")
    for _ in range(2):
        result = rotate(
            encrypted_df, ["a", "b"], [key, Key(old_key)], Key(new_key), str(tmp_path)
        )
    assert (result.n_accepted, result.n_quarantined) == (2, 1)
    assert collect_tuples(result.quarantined) == encrypted_rows[2:]
    (_, *cells), empty_row = sorted(collect_tuples(result.accepted))
    assert [aes_gcm.unseal(cell, new_key) for cell in cells] == [
        "first secret",
        "second secret",
    ]
    assert [aes_gcm.unseal(cell, aes_gcm.CURRENT_KEY, old_key) for cell in cells] == [
        None,
        None,
    ]
    assert empty_row == (2, "", "")
    assert not any(b" secret" in part for part in read_part_files(tmp_path))


def test_rotation_validates_keys_before_writing(spark, key, tmp_path):
    encrypted_df = create_df(spark, [("",)], "a string")
    output_dir = tmp_path / "new"
    for old_keys, new_key in (
        ([key], key),
        ([key, None], Key(bytes(32))),
        ([key], None),
    ):
        with pytest.raises(InvalidKeyError):
            rotate(encrypted_df, ["a"], old_keys, new_key, str(output_dir))
    assert not output_dir.exists()


def test_rotation_refuses_to_overwrite_source_table(spark, key, tmp_path):
    encrypted_df = create_df(spark, [(aes_gcm.seal("x"),)], "a string")
    second_key = Key(b"2" * 32)
    rotated_df = rotate(encrypted_df, ["a"], key, second_key, str(tmp_path)).accepted
    with pytest.raises(ValueError, match="also being read from"):
        rotate(rotated_df, ["a"], second_key, Key(b"3" * 32), str(tmp_path))
    assert collect_tuples(decrypt(rotated_df, second_key, strict=True)) == [("x",)]


def test_merge_updates_only_changed_files(spark, key, tmp_path):
    table = CurrentFilesTable(str(tmp_path), key, shards=2)
    initial_files = [
        (i, name, [HEADER, *make_setosa_lines(i)])
        for i, name in enumerate(["same", "again", "emptied"])
    ]
    table.merge(*make_landing_files(spark, *initial_files))
    unchanged_rows = collect_tuples(table.read(spark).filter("file_name = 'same'"))
    changes = [
        (5, "again", [HEADER, *make_setosa_lines(5, 5)]),
        (6, "emptied", []),
        (7, "new", make_setosa_lines(0, 7)),
    ]
    table.merge(*make_landing_files(spark, *changes))
    merged_rows = collect_tuples(table.read(spark))
    decrypted_df = decrypt(table.read(spark), key, FLOWERS.columns).select(
        "file_name", "sepal_length"
    )
    assert_same_rows(
        decrypted_df,
        [("same", "0.0"), ("again", "5.0"), ("again", "5.0"), ("new", "7.0")],
    )
    assert unchanged_rows[0] in merged_rows

    late_stale_file = (4, "emptied", [HEADER, *make_setosa_lines(4)])
    table.merge(*make_landing_files(spark, changes[0], late_stale_file))
    assert_same_rows(table.read(spark), merged_rows)


def test_every_data_line_is_accepted_or_quarantined(spark, tmp_path):
    lines = [HEADER, "1,,3,4,x", " ", "1,2", "1,2,3,4,x,", "1,NA,3,4,x", "1,2,3,4,"]
    result = quarantine_lines(
        make_landing_files(spark, (1, "a", lines))[1], FLOWERS, str(tmp_path)
    )
    assert (result.n_accepted, result.n_quarantined) == (1, 4)
    assert collect_tuples(result.accepted) == [(1, 2, 1.0, None, 3.0, 4.0, "x")]
    reasons = [row[2] for row in sorted(collect_tuples(result.quarantined))]
    assert reasons == ["short", "long", "bad_number", "no_species"]


def test_scratch_scope_removes_only_its_own_checkpoints_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert outer_df.count() == 3


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    df = spark.range(71)
    caller_cached_df = spark.range(72).persist()
    with cached(df), cached(caller_cached_df):
        assert df.is_cached
    assert (df.is_cached, caller_cached_df.is_cached) == (False, True)
    caller_cached_df.unpersist()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
