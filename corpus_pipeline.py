"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, then exact and near duplicates, then documents that contain benchmark
items. The rest is tokenized and packed. Every stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is a snapshot with the tables ``documents``, ``labels`` and ``benchmark``.

Every stage treats null text as empty, evaluates text without truncation, and returns empty output
for empty input. The filters return rows unchanged, preserving all columns regardless of name, and
evaluate each row with a null or duplicate id on its own text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from petalvault.llm import queries
from petalvault.llm.corpus import materialize_with_cleanup
from petalvault.llm.decontamination import drop_contaminated
from petalvault.llm.exact_dedup import drop_exact_duplicates
from petalvault.llm.packing import pack_pieces
from petalvault.llm.simhash import drop_near_duplicates
from petalvault.llm.toxicity import drop_toxic
from petalvault.sources.snapshot import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the snapshot's labels, including all duplicates."""
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep one row with the lowest id, nulls last."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster. Keep one row with the lowest id, nulls last."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or edited benchmark item, including all duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's pieces with their token ``ids`` and training sequence positions."""
    packed = pack_pieces(queries.tokenize_documents(docs), queries.SEQUENCE_LIMITS)
    return packed.select(*queries.PIECE_COLUMNS, "loss_tokens", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
