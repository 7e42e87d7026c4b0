"""Test line deduplication against a dictionary-based reference. All texts are synthetic."""

import random
import string
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from petalvault.llm.line_dedup import build_line_index, remove_common_lines
from petalvault.llm.perfect_hash import PerfectHash
from tests.llm.support import documents, odd_rows, prose
from tests.support.frames import assert_same_rows, explain_plan, collect_tuples

NOTICE = "All rights reserved by nobody"
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows, min_documents=3):
    def normalize(line):
        return line.strip(" \t\n\v\f\r").translate(TO_LOWER)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    postings = defaultdict(list)
    for doc_id, lines in doc_lines:
        for key in set(map(normalize, lines)):
            postings[key].append((doc_id is not None, doc_id))
    common = [
        key
        for key, ids in postings.items()
        if len(key) >= 20 and len(ids) >= min_documents
    ]
    owners = {key: max(postings[key])[1] for key in common}
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if owners.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def rows_with_shared_lines():
    rng = random.Random(0)
    variants = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f" {NOTICE}",
        "É" * 20,
        "é" * 20,
        "🌸" * 19,
        "",
    ]
    pool = [*variants * 20, *[prose(seed, 3 + seed % 4) for seed in range(400)]]
    rows = [(100 + n, "\n".join(rng.choices(pool, k=n % 9))) for n in range(300)]
    return [*rows, *[(None, "Held only by rows without an id")] * 3, *odd_rows()]


@pytest.mark.parametrize("size", [0, 1, 2, 64, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 4 * size + 256


def test_keeps_common_lines_only_in_document_with_highest_id(spark, both_plans):
    rows = rows_with_shared_lines()
    docs_df = documents(spark, rows).withColumns(
        {"dropped": F.lit(1), "shard": F.lit(2)}
    )
    index = build_line_index(docs_df, shard_lines=40)
    assert index.shards.count() == index.n_shards > 4
    for min_documents in (3, 5):
        result = remove_common_lines(docs_df, index, min_documents)
        assert_same_rows(result, reference_line_dedup(rows, min_documents))


def test_small_index_lookup_avoids_join_and_shuffle(spark, tmp_path):
    rows = [(n, f"{NOTICE}\n{NOTICE}") for n in range(300)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    docs_df = spark.read.parquet(f"{tmp_path}/documents")
    index = build_line_index(docs_df)
    for min_documents, expected_dropped in ((300, 598), (301, 0)):
        result = remove_common_lines(docs_df, index, min_documents)
        assert collect_tuples(result.agg(F.sum("n_dropped"))) == [(expected_dropped,)]
    assert not {"Exchange", "Join"} & set(explain_plan(result).split())


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, None)], [(1, NOTICE), (2, prose(1, 9))]]
)
def test_drops_nothing_without_duplicate_lines(spark, both_plans, rows):
    docs_df = documents(spark, rows)
    assert_same_rows(
        remove_common_lines(docs_df, build_line_index(docs_df)),
        reference_line_dedup(rows),
    )
