"""Test each corpus query on the sample snapshot against a SQL or row-by-row reference."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from petalvault.llm import queries, queries_sql
from tests.llm.test_packing import encode_text
from tests.llm.test_personal_data import reference_find_pii
from tests.llm.test_repeats import reference_find_repeats
from tests.llm.test_simhash import reference_simhash, group_near_duplicates
from tests.llm.test_token_alignment import reference_alignment as aligned_by_hand
from tests.support.frames import assert_same_rows, run_sql, collect_tuples


def table(sample_dir, name, *columns):
    return collect_tuples(
        pq.read_table(f"{sample_dir}/{name}.parquet", columns=list(columns))
    )


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def collect_checked_rows(df, expected_schema):
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == expected_schema
    return collect_tuples(df)


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def test_personal_data_spans(spark, sample_dir, texts):
    actual = collect_checked_rows(
        queries.personal_data_spans(spark, sample_dir),
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string, n_discovered bigint",
    )
    for (doc_id, text), (*summary, spans_csv, n_discovered) in zip(
        sorted(texts), sorted(actual), strict=True
    ):
        spans = list(reference_find_pii(text))
        base_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in queries.PERSONAL_DATA_KINDS
        ]
        assert summary == [doc_id, *counts, sha256_hex(",".join(base_spans).encode())]
        assert [
            span for span in spans_csv.split(",") if span in base_spans
        ] == base_spans
        assert spans_csv.count(":") == 2 * (len(base_spans) + n_discovered)


def test_exact_duplicates(spark, sample_dir):
    schema = "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string"
    actual = collect_checked_rows(queries.exact_duplicates(spark, sample_dir), schema)
    assert_same_rows(actual, run_sql(queries_sql.EXACT_DEDUP_SQL, sample_dir))


def test_near_duplicates(spark, sample_dir, texts):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts}
    groups = group_near_duplicates(hashes.values(), 4)
    expected = [
        (
            doc_id,
            f"{simhash % 2**64:016x}",
            min(n for n in hashes if hashes[n] in groups[simhash]),
        )
        for doc_id, simhash in hashes.items()
    ]
    schema = "doc_id bigint, fingerprint string, component_id bigint"
    assert_same_rows(
        collect_checked_rows(queries.near_duplicates(spark, sample_dir), schema),
        expected,
    )


def test_packed_documents(spark, sample_dir, texts):
    pieces = collect_checked_rows(
        queries.packed_documents(spark, sample_dir),
        ", ".join(f"{name} bigint" for name in queries.PIECE_COLUMNS),
    )
    token_ids = {
        doc_id: np.array([*encode_text(text), 0], "<u4") for doc_id, text in texts
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, total, _, _ in sorted(pieces):
        assert (start, total) == (doc_lengths[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-1]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 1024
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_toxicity_scores(spark, sample_dir, texts):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    actual = collect_checked_rows(queries.toxicity_scores(spark, sample_dir), schema)
    labels = dict(table(sample_dir, "labels", "doc_id", "toxic"))
    assert len(actual) == len(texts)
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    confusion = Counter(
        (labels[n], pred) for n, is_test, _, pred in actual if is_test and n in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    actual = collect_checked_rows(
        queries.benchmark_contamination(spark, sample_dir),
        "doc_id bigint, contaminated boolean, n_items bigint, item_id bigint, similarity double",
    )

    def extract_ngrams(text, size):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[n : n + size]) for n in range(len(words) - size + 1)}

    def find_overlapping_docs(size):
        items = table(sample_dir, "benchmark", "text")
        benchmark_ngrams = set().union(
            *(extract_ngrams(item, size) for (item,) in items)
        )
        return {
            doc_id
            for doc_id, text in texts
            if extract_ngrams(text, size) & benchmark_ngrams
        }

    assert len(actual) == len(texts)
    assert (
        set()
        < find_overlapping_docs(13)
        <= {doc_id for doc_id, flagged, *_ in actual if flagged}
        <= find_overlapping_docs(5)
    )


def test_page_texts(spark, sample_dir):
    expected = []
    for page_id, url, page in table(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    schema = "page_id bigint, url string, text string, n_chars bigint"
    assert_same_rows(
        collect_checked_rows(queries.page_texts(spark, sample_dir), schema), expected
    )


def test_shuffled_shards(spark, sample_dir, texts):
    actual = collect_checked_rows(
        queries.shuffled_shards(spark, sample_dir),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int",
    )
    records = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for n, text in texts
    ]
    assert_same_rows([row[:4] for row in actual], records)
    slots = [(n % 40, n // 40, None) for n in range(len(texts))]
    assert_same_rows([row[4:] for row in actual], slots)


def test_repeated_bytes(spark, sample_dir, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (*counts, len(boundaries) // 2, sha256_hex(kept_bytes))
        for *counts, boundaries, kept_bytes in reference_find_repeats(
            texts, 100, as_words=False
        )
    ]
    assert_same_rows(
        collect_checked_rows(queries.repeated_bytes(spark, sample_dir), schema),
        expected,
    )


def test_copied_words(spark, sample_dir):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    actual = collect_checked_rows(queries.copied_words(spark, sample_dir), schema)
    assert_same_rows(actual, run_sql(queries_sql.WORD_DEDUP_SQL, sample_dir))


def test_token_alignments(spark, sample_dir, texts):
    actual = collect_checked_rows(
        queries.token_alignments(spark, sample_dir),
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
        "count_sum bigint, groups_sha256 string",
    )
    expected = [
        (*row[:4], *row[5:], row[4] and sha256_hex(row[4].encode()))
        for row in aligned_by_hand(texts)
    ]
    assert_same_rows(actual, expected)


def test_common_lines(spark, sample_dir):
    schema = "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string"
    actual = collect_checked_rows(queries.common_lines(spark, sample_dir), schema)
    assert_same_rows(actual, run_sql(queries_sql.LINE_DEDUP_SQL, sample_dir))
