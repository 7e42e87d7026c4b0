"""Detect personal data (PII) by bootstrapping from seeds (Brin, 1998; Agichtein and Gravano, 2000).

Identifiers with known formats serve as seeds. Their surrounding contexts are patterns, and patterns
and identifiers form a bipartite graph. A pattern's confidence depends on the fraction of its
matched identifiers that are labeled with the same kind. High-confidence patterns propagate that
label to the other identifiers they match, which support further patterns in the next round.
"""

from functools import partial
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from petalvault.llm import identifiers
from petalvault.llm.corpus import (
    select_keyed_texts,
    map_texts,
    materialize,
    to_utf8_bytes,
)

_SPARK_HASH_SEED = 42
_MENTIONS_SCHEMA = (
    "mentions array<struct<kind: string, start: long, end: long, "
    "instance: long, patterns: array<string>>>"
)


class PersonalDataFindings(NamedTuple):
    """Detected spans per document, and the accepted patterns as ``pattern, kind, confidence``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    rounds: int | None = None,
    min_confidence: float = 0.5,
) -> PersonalDataFindings:
    """Find emails, IP addresses, card and phone numbers, and identifiers in similar contexts.

    ``seeds`` optionally supplies extra identifiers as ``kind`` and ``value``, and may introduce new
    kinds. Each round propagates labels one hop further from the seeds, until no new identifiers are
    labeled or the optional ``rounds`` limit is reached. A pattern's confidence is the lower 95%
    Wilson bound on the fraction of its distinct identifiers that are of one kind, so duplicate
    mentions do not affect it.

    The result's ``documents`` has one row per input row, with ``doc_id``, the ``formatted`` spans
    sorted by kind and position, and the ``discovered`` spans sorted by position. Each span has a
    ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``confidence``.

    Null or empty text has no spans. Null and duplicate ids pass through, and duplicate rows each
    get a result. Seeds with a null kind or value are ignored. Confidence ties go to the kind that
    sorts last. Other columns are ignored, and empty input produces empty output.
    """
    if rounds is not None and rounds < 1:
        raise ValueError("there must be at least one round")
    parsed_df = materialize(
        map_texts(
            select_keyed_texts(documents),
            partial(map, _extract_mentions),
            _MENTIONS_SCHEMA,
        )
    )
    mentions = parsed_df.select("key", F.inline("mentions"))
    seed_labels = mentions.select("instance", "kind").dropna()
    if seeds is not None:
        valid_seeds = seeds.dropna(subset=["kind", "value"])
        seed_labels = seed_labels.union(
            valid_seeds.select(F.xxhash64(to_utf8_bytes("value")), "kind")
        )
    edges = mentions.select(
        "instance", F.explode("patterns").alias("pattern")
    ).distinct()
    labels, patterns = _bootstrap(
        materialize(edges), seed_labels, rounds, min_confidence
    )

    candidates = mentions.filter(F.col("kind").isNull()).drop("kind")
    span = F.struct("start", "end", "kind", "confidence")
    discovered_by_doc = candidates.join(labels, "instance").groupBy("key")
    discovered_by_doc = discovered_by_doc.agg(
        F.array_sort(F.collect_set(span)).alias("discovered")
    )
    formatted = F.transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda m: F.struct(m.start, m.end, m.kind, F.lit(1.0).alias("confidence")),
    )
    spans = parsed_df.select("key", formatted.alias("formatted")).join(
        discovered_by_doc, "key", "left"
    )
    discovered = F.coalesce("discovered", F.array()).alias("discovered")
    return PersonalDataFindings(
        spans.select("key.doc_id", "formatted", discovered), patterns
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, rounds: int | None, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return the kind and confidence of each labeled identifier, and the accepted patterns."""
    pattern_degrees = materialize(
        edges.groupBy("pattern").agg(F.count("*").alias("reach"))
    )
    labels = materialize(
        _select_most_confident(seeds.withColumn("confidence", F.lit(1.0)))
    )
    for _ in islice(count(), rounds):
        votes = edges.join(labels, "instance").groupBy("pattern", "kind")
        support = votes.agg(
            F.sum(F.col("confidence").cast("decimal(10, 9)")).alias("support")
        )
        confidence = _wilson_lower_bound(
            F.col("support").cast("double"), F.col("reach")
        )
        scored_patterns = support.join(pattern_degrees, "pattern").select(
            "pattern", "kind", confidence
        )
        patterns = materialize(
            scored_patterns.filter(F.col("confidence") >= min_confidence)
        )

        propagated_labels = edges.join(patterns, "pattern").drop("pattern")
        previous_labels = labels
        labels = materialize(
            _select_most_confident(labels.unionByName(propagated_labels))
        )
        if labels.count() == previous_labels.count():
            break
    return labels, patterns


def _select_most_confident(labels: DataFrame) -> DataFrame:
    best = F.max(F.struct("confidence", "kind")).alias("best")
    return labels.groupBy("instance").agg(best).select("instance", "best.*")


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    margin = z * F.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return ((successes + z * z / 2 - margin) / (trials + z * z)).alias("confidence")


def _extract_mentions(data: bytes) -> list[tuple]:
    text = data.decode(errors="replace")
    spans = list(identifiers.find_formatted_spans(text))
    spans += list(identifiers.find_candidate_spans(text, spans))
    return [
        (
            *span,
            _spark_xxhash64(text[span.start : span.end]),
            identifiers.patterns(text, span),
        )
        for span in spans
    ]


def _spark_xxhash64(value: str) -> int:
    """Compute the same hash as Spark's ``xxhash64`` for a string."""
    return int.from_bytes(xxh64_digest(value.encode(), _SPARK_HASH_SEED), signed=True)
