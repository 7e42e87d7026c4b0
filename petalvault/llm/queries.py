"""Queries that run each corpus operator with its production settings on a Parquet snapshot.

Texts and token ids are reported as digests, so that the results of two runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalvault.llm import packing, token_alignment, toxicity
from petalvault.llm.corpus import materialize, to_utf8_bytes
from petalvault.llm.decontamination import summarize_contamination
from petalvault.llm.exact_dedup import ExactDeduplicator
from petalvault.llm.html_text import extract_text
from petalvault.llm.lempel_ziv_dedup import remove_copied_words
from petalvault.llm.line_dedup import build_line_index, remove_common_lines
from petalvault.llm.personal_data import find_personal_data
from petalvault.llm.run_length_dedup import remove_repeated_bytes
from petalvault.llm.sharding import assign_shards
from petalvault.llm.simhash import find_near_duplicate_groups
from petalvault.sources.scratch import create_scratch_folder
from petalvault.sources.snapshot import read_table, table_path

PERSONAL_DATA_KINDS = ("email", "ip", "card", "phone")
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
TOXICITY_THRESHOLD = 0.7
NUM_SHARDS = 40
# Storage overhead per record in bytes, excluding the text.
_RECORD_OVERHEAD = 16


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those matched by format."""
    findings = find_personal_data(read_table(spark, data_dir, "documents")).documents
    formatted = F.col("formatted")
    return findings.select(
        "doc_id",
        *[
            F.size(_filter_by_kind(formatted, k)).cast("long").alias(f"n_{k}")
            for k in PERSONAL_DATA_KINDS
        ],
        F.sha2(_format_spans(formatted), 256).alias("base_sha256"),
        _format_spans(F.array_sort(F.concat(formatted, "discovered"))).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained when deduplicating on whitespace-normalized text."""
    source_path = table_path(data_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "dedup")
    return (
        ExactDeduplicator(spark, source_path, scratch_dir)
        .catch_up()
        .decisions()
        .drop("place")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of a tokenized document."""
    pieces = tokenize_documents(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_LIMITS).select(
        *PIECE_COLUMNS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score(documents, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with the closest match."""
    documents = read_table(spark, data_dir, "documents")
    return summarize_contamination(documents, read_table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a global shuffle.

    Shards are balanced by row count. Adding a shard would reassign most rows, so ``grown_shard``
    is left null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and summarize per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, and summarize per document."""
    deduped_df = remove_copied_words(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by frequency.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocab_paths = [
        os.path.join(vocab_dir, name)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]
    aligned = token_alignment.align(
        read_table(spark, data_dir, "documents"), *vocab_paths
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return token_alignment.score_links(
        aligned, token_alignment.count_token_pairs(aligned)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep lines shared by three or more documents only in the last, and summarize per document."""
    documents = read_table(spark, data_dir, "documents")
    deduped_df = remove_common_lines(
        documents, build_line_index(documents, min_chars=20), min_documents=3
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.CompressionModel:
    """Train a model on two thirds of the snapshot's labels, holding out the rest for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = packing.tokenize_and_split(documents, vocab_path, SEQUENCE_LIMITS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span.kind == kind)


def _format_spans(spans: Column) -> Column:
    """Format position-sorted spans as comma-separated ``kind:start:end``, grouped by kind."""
    by_kind = F.concat(*[_filter_by_kind(spans, kind) for kind in PERSONAL_DATA_KINDS])
    span_strings = F.transform(
        by_kind, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(span_strings, ",")
