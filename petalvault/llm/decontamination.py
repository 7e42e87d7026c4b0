"""Detect benchmark contamination in training documents using n-gram seeds and local alignment.

Word comparison ignores case, Unicode normalization form and punctuation. In scripts without spaces,
each character is a word. An alignment scores +2 per matching word and -1 per substitution,
insertion or deletion.

Spark detects templates shared between items and selects rare n-grams as seeds. The seeds are then
joined to the documents map-side, one benchmark block at a time, so documents are never shuffled.
"""

import re
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import (
    select_keyed_texts,
    map_texts,
    materialize,
    materialize_side_table,
    materialize_with_cleanup,
    to_utf8_bytes,
)
from petalvault.llm.seed_search import MATCH, HASH_ROTATIONS, SEED_SHAPES, SeedTargets
from petalvault.llm.selection import exclude_keys
from petalvault.llm.units import WordSequences, fold
from petalvault.operators.sizing import coalesce_if_small

# Keep the six rarest of the sixteen seeds that start in each four-word segment.
_STRETCH_WORDS, _SEEDS_PER_STRETCH = 4, 6
# Sentinel for a masked word, which never matches.
_MASKED_WORD = 0
# Matches one UTF-8 encoded Thai, Lao, Myanmar, Khmer, kana or Han character.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9].|\xf0[\xa0-\xb2].).",
    re.DOTALL,
)
_MATCH_COLUMNS = ("target", "score", "start", "end")


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and benchmark block size.

    A passage is a full match if it scores at least ``min_similarity`` of the item's maximum score.
    It must also score as much as ``least_words`` consecutive words, or be the entire item. Items
    shorter than ``min_item_words`` occur by chance, so they only match documents that contain
    nothing else.

    A passage is an excerpt match if it scores as much as ``enough_words`` consecutive words. Only
    excerpt matching ignores templates, which are runs of ``least_words`` shared by more than
    ``template_items`` items. For ``least_words`` and ``enough_words``, two characters of a script
    without spaces count as one word.

    The documents are scanned once per ``block_words`` benchmark words, and a block uses about 64
    bytes per word in each task. A document's result does not depend on the other documents.
    """

    min_similarity: float = 0.5
    enough_words: int = 13
    least_words: int = 8
    min_item_words: int = 5
    template_items: int = 20
    block_words: int = 1 << 20


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity`` from 0 to 1, its
    ``start`` and ``end`` word offsets in the document, and the document's row ``key``.

    Null and empty texts never match. Null ids on either side are preserved. Duplicate rows and
    items are reported once. Ties go to the earliest match. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    texts = select_keyed_texts(documents)
    matches = materialize_with_cleanup(
        documents.sparkSession, lambda: _find_matches(texts, benchmark, config)
    )
    return matches.select(
        "key.doc_id", "item_id", "score", "similarity", "start", "end", "key"
    )


def summarize_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Summarize :func:`find_benchmark_matches` per input row, including clean and duplicate rows.

    Returns ``doc_id``, a ``contaminated`` flag, ``n_items``, and the ``item_id`` and ``similarity``
    of the closest match. Ties go to the lowest ``item_id``. Clean rows have a null ``item_id`` and
    a similarity of 0.
    """
    closest = F.min(F.struct((-F.col("similarity")).alias("distance"), "item_id"))
    matches = find_benchmark_matches(documents, benchmark, config).groupBy("key")
    matches = matches.agg(F.count("*").alias("n_items"), closest.alias("closest"))
    return (
        select_keyed_texts(documents)
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "closest.item_id",
            F.coalesce(-F.col("closest.distance"), F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_matches`, preserving all columns."""
    return exclude_keys(documents, find_benchmark_matches(documents, benchmark, config))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize and tokenize the texts, returning the word hashes and each text's offset."""
    normalized = pa.array(map(fold, texts), pa.binary())
    if arrays.to_byte_buffers(normalized)[0].max(initial=0) >= 0xE0:
        normalized = pa.array(
            [
                _UNSPACED_SCRIPT_PATTERN.sub(rb" \g<0> ", text)
                for text in normalized.to_pylist()
            ]
        )
    words = WordSequences(normalized)
    return words.hashes().view(np.int64), words.offsets


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    item_texts = benchmark.select("item_id", to_utf8_bytes().alias("text"))
    tokenized = map_texts(
        item_texts, _tokenize_items, "read struct<words array<long>, characters long>"
    )
    keyed_items = tokenized.select(
        "item_id", "read.*", F.xxhash64("read.words").alias("item")
    )
    keyed_items = materialize_side_table(
        coalesce_if_small(keyed_items).filter(F.size("words") > 0).distinct()
    )
    items = _with_thresholds(keyed_items.drop("item_id").distinct(), config)
    items = materialize_side_table(_with_templates(items, config))
    targets = materialize_side_table(_targets(items, config))
    seeds = materialize(_seeds(targets))

    (n_words,) = targets.agg(F.zeroifnull(F.sum(F.size("words")))).first()
    n_blocks = n_words // config.block_words + 1
    block_filters = (
        F.pmod("target", F.lit(n_blocks)) == block for block in range(n_blocks)
    )
    block_matches = (
        _search_documents(texts, targets.filter(cond), seeds.filter(cond))
        for cond in block_filters
    )
    candidates = reduce(DataFrame.union, block_matches)

    # A template match counts for every item with that template whose full-match threshold it meets.
    stack_expr = (
        "stack(2, item, 0D, xxhash64(template, true), whole) AS (target, needed)"
    )
    target_items = materialize(
        items.selectExpr("item", "size(words) AS size", stack_expr)
    )
    matches = candidates.join(target_items, "target").filter(
        F.col("score") >= F.col("needed")
    )
    best = F.min(
        F.struct((-F.col("score")).alias("rank"), "start", "end", "score")
    ).alias("best")
    matches = (
        matches.groupBy("key", "item", "size")
        .agg(best)
        .select("key", "item", "size", "best.*")
    )
    matches = materialize(
        matches.withColumn("similarity", F.col("score") / (MATCH * F.col("size")))
    )
    return matches.join(keyed_items.select("item", "item_id"), "item")


def _tokenize_items(texts: list[bytes]) -> list[tuple[np.ndarray, int]]:
    words, offsets = hash_words(texts)
    unspaced_counts = [
        len(_UNSPACED_SCRIPT_PATTERN.findall(fold(text))) for text in texts
    ]
    return list(zip(np.split(words, offsets[1:-1]), unspaced_counts, strict=True))


def _with_thresholds(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Add the score thresholds for a full match (``whole``) and an ``excerpt`` match."""
    size = F.size("words")
    units_per_word = 1 + F.col("characters") / size
    min_length = F.least(size, units_per_word * config.least_words)
    return items.select(
        "item",
        "words",
        (MATCH * F.greatest(size * config.min_similarity, min_length)).alias("whole"),
        (MATCH * F.greatest(units_per_word * config.enough_words, min_length)).alias(
            "excerpt"
        ),
    )


def _with_templates(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Add ``own`` (template words masked) and ``template`` (item-specific words masked)."""
    ngram_size = config.least_words

    def hash_ngram_at(_: Column, position: Column) -> Column:
        return F.xxhash64(
            *[F.get("words", position + offset) for offset in range(ngram_size)]
        )

    ngram_hashes = F.posexplode(F.transform("words", hash_ngram_at))
    ngrams = items.select("item", F.size("words").alias("size"), ngram_hashes)
    ngrams = materialize_side_table(
        ngrams.filter(F.col("pos") + ngram_size <= F.col("size"))
    )
    item_counts = ngrams.groupBy("col").agg(F.count_distinct("item").alias("holders"))
    shared_ngrams = ngrams.join(
        materialize(item_counts.filter(F.col("holders") > config.template_items)), "col"
    )
    template_starts = shared_ngrams.groupBy("item").agg(
        F.collect_list("pos").alias("starts")
    )

    def split_template(
        words: list[int], starts: list[int] | None
    ) -> tuple[list[int], list[int]]:
        start_positions = np.array([] if starts is None else starts, np.int64)
        is_shared = arrays.ranges_to_mask(
            len(words), start_positions, start_positions + ngram_size
        )
        template = np.trim_zeros(np.where(is_shared, words, _MASKED_WORD))
        return np.where(is_shared, _MASKED_WORD, words).tolist(), template.tolist()

    parts = F.udf(
        split_template, "own array<long>, template array<long>", useArrow=True
    )("words", "starts")
    split_items = items.join(template_starts, "item", "left").withColumn("parts", parts)
    return split_items.select(*items.columns, "parts.*")


def _targets(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Build search targets: all items, plus each distinct template that alone matches an item."""
    is_short = (F.size("words") < config.min_item_words).alias("short")
    item_targets = items.select(
        F.col("item").alias("target"), "words", "own", "whole", "excerpt", is_short
    )
    template_targets = (
        items.filter(_max_score("template") >= F.col("whole"))
        .groupBy("template")
        .agg(F.min("whole").alias("whole"))
        .selectExpr(
            "xxhash64(template, true)",
            "template",
            "template",
            "whole",
            "whole",
            "false",
        )
    )
    # A minimal match has score / 2 matching words, so it spans several segments. Requiring only
    # one seed hit per segment, and a span of half that length, leaves tolerance for edits.
    min_words = (
        F.least("whole", _max_score("own"), F.lit(MATCH * config.enough_words)) / MATCH
    )
    min_hits = F.greatest(F.floor(min_words / _STRETCH_WORDS), F.lit(1))
    return item_targets.union(template_targets).withColumns(
        {"hits": min_hits, "span": min_words / 2}
    )


def _max_score(words_col: str) -> Column:
    return MATCH * F.size(F.array_remove(words_col, _MASKED_WORD))


def _seeds(targets: DataFrame) -> DataFrame:
    """Select the rarest seeds in each segment of a target, so that every excerpt contains some.

    Rarity is based on word frequencies in the benchmark. Corpus frequencies are unsuitable because
    leaked items inflate the counts of their own words. A seed repeated within a target keeps only
    its first position, so repetitive text does not multiply hits.
    """
    words = targets.filter("NOT short").select(
        "target", F.posexplode("own").alias("place", "word")
    )
    word_counts = materialize(
        words.filter(F.col("word") != _MASKED_WORD).groupBy("word").count()
    )
    target_window = Window.partitionBy("target").orderBy("place")
    offsets = sorted({offset for shape in SEED_SHAPES for offset in shape})
    lead_cols = {
        f"at_{n}": F.lead(F.struct("word", "count"), n).over(target_window)
        for n in offsets
    }
    seed_exprs = [
        F.expr(
            f"struct(word ^ {_rotate_left_sql(f'at_{second}.word', HASH_ROTATIONS[0])}"
            f" ^ {_rotate_left_sql(f'at_{third}.word', HASH_ROTATIONS[1])} AS seed,"
            f" 1D * count * at_{second}.count * at_{third}.count AS commonness)"
        )
        for second, third in SEED_SHAPES
    ]
    segment_window = Window.partitionBy("target", F.expr(f"place DIV {_STRETCH_WORDS}"))
    return (
        words.join(word_counts, "word", "left")
        .withColumns(lead_cols)
        .select("target", "place", F.inline(F.array(*seed_exprs)))
        .filter(F.col("commonness").isNotNull())
        .withColumn(
            "rank", F.dense_rank().over(segment_window.orderBy("commonness", "seed"))
        )
        .filter(F.col("rank") <= _SEEDS_PER_STRETCH)
        .groupBy("target", "seed")
        .agg(F.min("place").alias("place"))
    )


def _rotate_left_sql(expr: str, bits: int) -> str:
    return f"(shiftleft({expr}, {bits}) | shiftrightunsigned({expr}, {64 - bits}))"


def _search_documents(
    texts: DataFrame, targets: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Scan the documents for one block, materialize the matches and unpersist the broadcast."""
    block = texts.sparkSession.sparkContext.broadcast(
        (targets.toArrow(), seeds.toArrow())
    )
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    schema = ", ".join([key_ddl, *[f"{name} long" for name in _MATCH_COLUMNS]])
    matches = materialize(texts.mapInArrow(partial(_search_batches, block), schema))
    block.unpersist()
    return matches


def _search_batches(block: Broadcast, batches: Batches) -> Batches:
    targets = SeedTargets(*block.value)
    for batch in arrays.slice_batches(batches):
        if matches := list(targets.copies(*hash_words(batch["text"].to_pylist()))):
            row_indices, *columns = np.array(matches, np.int64).T
            yield pa.record_batch(
                [batch["key"].take(row_indices), *columns], ["key", *_MATCH_COLUMNS]
            )
