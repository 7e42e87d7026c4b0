"""Score toxicity by comparing how well two zstandard dictionaries compress a text.

Toxic text consists mostly of ordinary words, so zstandard's frequency-based trainer builds nearly
the same dictionary for both classes. This module selects discriminative content instead. The toxic
dictionary holds word prefixes that are overrepresented in toxic text. The ordinary dictionary holds
the substrings of those prefixes that ordinary text also uses; toxic text has these too, so they go
in both. A window then compresses better with the toxic dictionary only if it has toxic wording.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.corpus import (
    select_keyed_texts,
    doc_id_as_long,
    map_texts,
    materialize,
    materialize_side_table,
    to_utf8_bytes,
)
from petalvault.llm.units import WordSequences, fold
from petalvault.sources.scratch import scratch_scope

# Below 64 bytes zstandard stores literals uncompressed, so size differences come only from matches.
_WINDOW_BYTES, _STRIDE = 56, 44
# zstandard skips compression when the saving is small. Padding ensures every block is compressed.
_WINDOW_PADDING = bytes(32)
_SHORTEST_MATCH, _LONGEST_FRAGMENT = 5, 17
# Minimum toxic-to-ordinary frequency ratio for a fragment to be typical of toxic text.
_TYPICAL_RATIO = 30
_GAIN_THRESHOLDS = (1, 2, 3, 4, 6, 8)
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionModel:
    """The toxic and ordinary compression dictionaries, with their calibration parameters.

    A window is flagged if the toxic dictionary saves at least ``min_gain`` more bytes. ``weights``
    map a text's flagged and total window counts to the log odds that it is toxic.
    """

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    min_gain: int = 1
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def gains(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each text, yield the extra bytes that the toxic dictionary saves per window."""
        compress_toxic = _build_compressor(self.toxic_dictionary).compress
        compress_ordinary = _build_compressor(self.ordinary_dictionary).compress
        for text in texts:
            yield np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in _iter_windows(text)
                ]
            )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        window_counts = [
            ((gains >= self.min_gain).sum(), len(gains)) for gains in self.gains(texts)
        ]
        return _sigmoid(_build_features(*np.array(window_counts).T) @ self.weights)


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 8000,
    most_fragments: int = 1 << 17,
) -> CompressionModel:
    """Train a model from ``labels``, which has the columns ``doc_id`` and ``toxic``.

    At most ``sample_size`` ids per class are sampled by hash. The toxic dictionary includes every
    statistically significant fragment. Raises ``ValueError`` if these exceed ``most_fragments``.

    Labels with a null or with no matching document are ignored. An id with conflicting labels is
    treated as toxic. If either class is missing, the model is constant: every text scores the
    smoothed fraction of toxic labels, which is 0.5 when there are no labels.
    """
    texts_df = documents.select(doc_id_as_long(), to_utf8_bytes().alias("text"))
    deduped_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with scratch_scope():
        valid_labels = materialize(
            deduped_labels.dropna().join(texts_df, "doc_id", "left_semi")
        )
        class_counts = {False: 0, True: 0} | dict(
            valid_labels.groupBy("toxic").count().collect()
        )
        if not all(class_counts.values()):
            log_odds = math.log((class_counts[True] + 1) / (class_counts[False] + 1))
            return CompressionModel(
                _build_dictionary([]),
                _build_dictionary([]),
                weights=(log_odds, 0.0, 0.0),
            )

        toxic_df, ordinary_df = (
            valid_labels.filter(F.col("toxic") == label)
            .orderBy(F.xxhash64("doc_id"))
            .limit(sample_size)
            for label in (True, False)
        )
        sample_df = materialize(
            texts_df.join(F.broadcast(toxic_df.union(ordinary_df)), "doc_id").distinct()
        )
        class_weights = {
            label: max(total / sample_size, 1.0)
            for label, total in class_counts.items()
        }
        return _calibrate(
            _train_dictionaries(sample_df, most_fragments), sample_df, class_weights
        )


def score(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the row ``key`` for each row.

    The score depends only on the full text; a null text is scored as an empty one. Null and
    duplicate ids pass through. Other columns are ignored; empty input gives empty output.
    """
    scored_df = map_texts(select_keyed_texts(documents), model.scores, "score double")
    return scored_df.select("key.doc_id", "score", "key")


def drop_toxic(
    documents: DataFrame, model: CompressionModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows whose :func:`score` is below ``threshold``, with all columns, in one pass."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in arrays.slice_batches(batches, 1 << 20):
            texts = batch["text"].cast(pa.binary()).fill_null(b"")
            yield batch.filter(model.scores(texts.to_pylist()) < threshold)

    # Spark cannot pass a column with a dot in its name to Python.
    original_names = documents.columns
    safe_names = [
        "text" if name.lower() == "text" else f"other_{i}"
        for i, name in enumerate(original_names)
    ]
    renamed_df = documents.toDF(*safe_names)
    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(
        *original_names
    )


def _train_dictionaries(sample_df: DataFrame, most_fragments: int) -> CompressionModel:
    # Count a word once per trigram context so that duplicate texts do not inflate the counts.
    occurrences = sample_df.mapInArrow(
        _count_word_occurrences, "word binary, context long, toxic boolean"
    ).distinct()
    padded_word = F.concat(F.lit(b" "), "word", F.lit(b" ")).alias("word")
    count_exprs = [
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("ordinary"),
    ]
    word_counts = materialize(occurrences.groupBy(padded_word).agg(*count_exprs))
    totals = word_counts.groupBy().sum("toxic", "ordinary").first()
    total_toxic, total_ordinary = ((count or 0) + 1 for count in totals)
    is_typical = (
        F.col("toxic") / total_toxic
        >= _TYPICAL_RATIO * F.col("ordinary") / total_ordinary
    )

    prefix_counts = materialize(_sum_fragment_counts(_explode_prefixes(word_counts)))
    llr = _log_likelihood_ratio(total_toxic / (total_toxic + total_ordinary))
    # Among n fragments, about one reaches a log-likelihood ratio of log n by chance.
    is_significant = llr >= math.log(prefix_counts.count() + 1)
    significant_df = materialize_side_table(
        prefix_counts.filter(is_typical & is_significant)
    )
    if (n_significant := significant_df.count()) > most_fragments:
        raise ValueError(
            f"{n_significant} fragments are typical of toxic text; raise most_fragments"
        )
    toxic_fragments = _select_maximal_fragments(significant_df)

    substrings_df = _explode_prefixes(
        _explode_suffixes(significant_df.withColumnRenamed("fragment", "word"))
    )
    substrings_df = substrings_df.select("fragment").distinct()
    matched_df = _explode_prefixes(_explode_suffixes(word_counts)).join(
        F.broadcast(substrings_df), "fragment", "left_semi"
    )
    shared_fragments = _select_maximal_fragments(
        _sum_fragment_counts(matched_df).filter(~is_typical)
    )
    return CompressionModel(
        _build_dictionary(toxic_fragments) + _build_dictionary(shared_fragments),
        _build_dictionary(shared_fragments),
    )


def _count_word_occurrences(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = WordSequences(
            pa.array(map(fold, batch["text"].to_pylist()), pa.binary())
        )
        positions = np.arange(words.offsets[-1])
        row_indices = arrays.positions_to_rows(words.offsets, positions)
        context_hashes = arrays.hash_ngrams(
            np.insert(words.hashes(), words.offsets, 0), 3
        )
        yield pa.record_batch(
            {
                "word": words.texts(positions, positions + 1),
                "context": context_hashes[positions + row_indices].view(np.int64),
                "toxic": batch["toxic"].take(row_indices),
            }
        )


def _explode_prefixes(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one ``fragment`` row per prefix that is long enough to match."""
    lengths = F.sequence(
        F.lit(_SHORTEST_MATCH), F.least(F.length("word"), F.lit(_LONGEST_FRAGMENT))
    )
    exploded_df = words_df.filter(F.length("word") >= _SHORTEST_MATCH).withColumn(
        "size", F.explode(lengths)
    )
    return exploded_df.withColumn("fragment", F.substring("word", 1, "size"))


def _explode_suffixes(words_df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per suffix, truncated to the maximum fragment length."""
    exploded_df = words_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("word")))
    )
    return exploded_df.withColumn(
        "word", F.substring("word", "place", _LONGEST_FRAGMENT)
    )


def _sum_fragment_counts(fragments_df: DataFrame) -> DataFrame:
    return fragments_df.groupBy("fragment").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "ordinary")]
    )


def _log_likelihood_ratio(toxic_fraction: float) -> Column:
    """Return the log-likelihood ratio of a fragment's class rates against the overall rates."""
    total = F.col("toxic") + F.col("ordinary")
    toxic_term, ordinary_term = (
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / total / fraction)
        ).otherwise(0.0)
        for name, fraction in (
            ("toxic", toxic_fraction),
            ("ordinary", 1 - toxic_fraction),
        )
    )
    return toxic_term + ordinary_term


def _select_maximal_fragments(fragments_df: DataFrame) -> list[bytes]:
    """Collect a bounded set of fragments, dropping those that another extends by one byte."""
    fragments = {
        bytes(fragment) for (fragment,) in fragments_df.select("fragment").collect()
    }
    return sorted(
        fragments
        - {
            substring
            for fragment in fragments
            for substring in (fragment[1:], fragment[:-1])
        }
    )


def _build_dictionary(fragments: list[bytes]) -> bytes:
    # Normalized text has no newlines, and zstandard does not index a dictionary's last eight bytes.
    return b"\n" + b"\n".join(fragments) + b"\n" * 9


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    size_log = max(len(content).bit_length() + 1, 12)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_SHORTEST_MATCH,
        search_log=6,
        target_length=_LONGEST_FRAGMENT,
        window_log=size_log,
        hash_log=size_log,
        chain_log=size_log,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _iter_windows(text: bytes) -> Iterator[bytes]:
    normalized = b" " + b" ".join(fold(text).split()) + b" "
    for start in range(0, max(len(normalized) - _WINDOW_BYTES + _STRIDE, 1), _STRIDE):
        yield normalized[start : start + _WINDOW_BYTES] + _WINDOW_PADDING


def _calibrate(
    model: CompressionModel, sample_df: DataFrame, class_weights: dict[bool, float]
) -> CompressionModel:
    """Return the model with the gain threshold and logistic weights that best fit the sample."""
    counts_df = map_texts(
        sample_df, partial(_count_windows, model), "counts array<long>"
    )
    rows = (
        counts_df.groupBy("doc_id", "toxic")
        .agg(F.max("counts").alias("counts"))
        .collect()
    )
    _, labels, counts = map(np.array, zip(*sorted(rows), strict=True))
    sample_weights = np.where(labels, class_weights[True], class_weights[False])
    fits = [
        (
            *_fit_logistic_regression(
                _build_features(n_flagged, counts[:, 0]), labels, sample_weights
            ),
            gain,
        )
        for gain, n_flagged in zip(_GAIN_THRESHOLDS, counts[:, 1:].T, strict=True)
    ]
    _, weights, gain = min(fits)
    return replace(model, min_gain=gain, weights=weights)


def _count_windows(model: CompressionModel, texts: list[bytes]) -> Iterator[list[int]]:
    for gains in model.gains(texts):
        yield [len(gains), *(gains[:, None] >= _GAIN_THRESHOLDS).sum(axis=0)]


def _build_features(n_flagged: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    # Smooth the window count by 16 so that being short has little effect on a text's score.
    return np.column_stack(
        [np.ones(len(n_windows)), np.log1p(n_flagged), np.log1p(n_windows / 16)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit a ridge logistic regression with Newton's method and return its loss and weights."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (probs - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(best_weights) > loss(weights) - 1e-9:
            return float(loss(weights)), tuple(weights.tolist())
        weights = best_weights
