import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from petalvault.llm.exact_dedup import ExactDeduplicator
from petalvault.llm.selection import KeySet
from tests.llm.support import DOCUMENT_SCHEMA, by_id, odd_rows, count_shuffled_rows
from tests.support.frames import to_arrow_table, assert_same_rows, explain_plan


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "new texts"
    source_dir.mkdir()
    return source_dir


def write_source_file(source, name, rows):
    pq.write_table(to_arrow_table(rows, DOCUMENT_SCHEMA), source / f"{name}.parquet")


def caught_up(spark, source, **settings):
    state_dir = str(source.parent / "state")
    return ExactDeduplicator(spark, str(source), state_dir, **settings).catch_up()


def assert_dedup_decisions(deduplicator, rows):
    ids_by_text = {}
    for doc_id, text in sorted(rows, key=by_id):
        ids_by_text.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(
            doc_id
        )
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]
    assert_same_rows(deduplicator.decisions().drop("place"), expected)


def test_keeps_one_row_per_normalized_text(spark, source):
    variants = [
        "a b",
        "a\tb",
        "a \x0b\x0c\r\nb",
        "a  b",
        " a b",
        "a b\n",
        "a\xa0b",
        "A b",
    ]
    rows = odd_rows() + list(enumerate(variants, 20))
    write_source_file(source, "all", rows)
    deduplicator = caught_up(spark, source)
    assert_dedup_decisions(deduplicator, rows)
    assert not re.search("Python|Pandas|Arrow", explain_plan(deduplicator.decisions()))
    assert list(
        source.parent.rglob("*.changelog")
    ), "only RocksDB state is saved as change logs"


def test_state_persists_across_runs_and_hash_collisions_do_not_merge_texts(
    spark, source
):
    initial_rows = [(1000 + n, f"text {n % 400}") for n in range(600)]
    new_rows = [(n, f"text  {n + 300}") for n in range(300)]
    write_source_file(source, "z", initial_rows)
    assert_dedup_decisions(caught_up(spark, source, digest_bytes=1), initial_rows)
    write_source_file(source, "a", new_rows)
    assert_dedup_decisions(
        caught_up(spark, source, digest_bytes=1), initial_rows + new_rows
    )


def test_incremental_run_prunes_files_and_shuffles_only_candidates(
    spark, source, monkeypatch
):
    initial_rows = [(n, f"text {n}") for n in range(3000)]
    for file_idx in range(3):
        write_source_file(
            source, file_idx, initial_rows[1000 * file_idx : 1000 * (file_idx + 1)]
        )
    caught_up(spark, source)

    def listed_spy(keys, texts):
        shuffled_counts.append(
            count_shuffled_rows(original_listed(keys, texts), "text")
        )
        return original_listed(keys, texts)

    original_listed = KeySet.listed
    shuffled_counts = []
    monkeypatch.setattr(KeySet, "listed", listed_spy)
    (source / "2.parquet").write_bytes(b"no later text has its first copy in this file")
    new_rows = [(5000 + n, f"text {250 * n}") for n in range(8)]
    write_source_file(source, "later", new_rows)
    assert_dedup_decisions(caught_up(spark, source), initial_rows + new_rows)
    assert shuffled_counts == [16]


def test_batch_retry_is_idempotent_after_post_write_failure(spark, source, monkeypatch):
    rows = [(1, "same"), (2, "same"), (3, "other")]
    write_source_file(source, "all", rows)
    original_record = ExactDeduplicator._record

    def record_and_fail(*args):
        original_record(*args)
        raise OSError("planned failure")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(ExactDeduplicator, "_record", record_and_fail)
        caught_up(spark, source)
    assert_dedup_decisions(caught_up(spark, source), rows)


def test_stream_fails_when_hash_match_cannot_be_verified(spark, source):
    write_source_file(source, "first", [(1, "same")])
    caught_up(spark, source)
    write_source_file(source, "first", [])
    write_source_file(source, "second", [(2, "same")])
    with pytest.raises(StreamingQueryException, match="changed or vanished"):
        caught_up(spark, source)


def test_empty_input_returns_no_decisions(spark, source):
    write_source_file(source, "nothing", [])
    assert_dedup_decisions(caught_up(spark, source), [])
