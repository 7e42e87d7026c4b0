import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import zstandard

from petalvault.llm import queries, toxicity
from tests.llm.support import DOCUMENT_SCHEMA, documents, odd_rows, prose
from tests.support.frames import (
    to_arrow_table,
    assert_same_rows,
    create_df,
    explain_plan,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["grobnik", "snarfle", "blürgh", "dweezil", "fribbet"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 50):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def generate_labelled_documents(doc_ids):
    return [
        (n, (insulting if n % 5 == 0 else prose)(n, 20 + n * 7 % 300)) for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    # A heavily duplicated toxic document must not turn its benign words into toxicity markers.
    duplicates = [(1000 + n, f"{prose(77, 300)} grobnik snarfle") for n in range(40)]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels += [(None, 1), (1, None), (5, 0), (5, 1), (9999, 1), (500, 0)]
    rows = [
        *generate_labelled_documents(range(400)),
        *duplicates,
        (500, None),
        (None, "grobnik"),
    ]
    return toxicity.train(
        documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA), sample_size=250
    )


def test_classifies_held_out_documents(spark, model):
    scores_df = toxicity.score(
        documents(spark, generate_labelled_documents(range(2000, 2300))), model
    )
    scores = collect_tuples(scores_df.select("doc_id", "score"))
    assert sum((score >= 0.7) != (n % 5 == 0) for n, score in scores) <= 3


def test_toxic_dictionary_adds_exactly_the_insults(model):
    toxic_content = model.toxic_dictionary.removesuffix(model.ordinary_dictionary)
    assert sorted(toxic_content.decode().split()) == sorted(INSULTS)


def find_toxic_prefixes(labelled_texts):
    """Return the longest word prefixes that indicate toxicity, given (text, is_toxic) pairs."""
    trigrams = set()
    for text, is_toxic in labelled_texts:
        words = [None, *text.split(), None]
        trigrams |= {(*words[n : n + 3], is_toxic) for n in range(len(words) - 2)}
    totals = Counter({True: 1, False: 1})
    prefix_counts = defaultdict(Counter)
    for _, word, _, is_toxic in trigrams:
        padded_word = f" {word} ".encode()
        totals[is_toxic] += 1
        for size in range(5, min(len(padded_word), 17) + 1):
            prefix_counts[padded_word[:size]][is_toxic] += 1

    def is_marker(label_counts):
        log_likelihood_ratio = sum(
            n * math.log(n / label_counts.total() * totals.total() / totals[label])
            for label, n in label_counts.items()
        )
        is_overrepresented = (
            label_counts[True] / totals[True]
            >= 30 * label_counts[False] / totals[False]
        )
        return is_overrepresented and log_likelihood_ratio >= math.log(
            len(prefix_counts) + 1
        )

    markers = {
        prefix
        for prefix, label_counts in prefix_counts.items()
        if is_marker(label_counts)
    }
    return markers - {prefix[:-1] for prefix in markers}


def reference_toxicity_score(model, text):
    def get_compressed_size(window, dict_bytes):
        size_log = max(len(dict_bytes).bit_length() + 1, 12)
        sizes = dict(
            min_match=5,
            target_length=17,
            window_log=size_log,
            hash_log=size_log,
            chain_log=size_log,
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, search_log=6, **sizes
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return len(compressor.compress(window + bytes(32)))

    remaining, gains = f" {text} ".encode(), []
    while not gains or len(remaining) > 56 - 44:
        window, remaining = remaining[:56], remaining[44:]
        baseline_size = get_compressed_size(window, model.ordinary_dictionary)
        gains.append(
            baseline_size - get_compressed_size(window, model.toxic_dictionary)
        )
    intercept, flagged_weight, length_weight = model.weights
    n_flagged = sum(gain >= model.min_gain for gain in gains)
    log_odds = (
        intercept
        + flagged_weight * math.log(1 + n_flagged)
        + length_weight * math.log1p(len(gains) / 16)
    )
    return 1 / (1 + math.exp(-log_odds))


def test_dictionary_and_scores_match_reference(spark):
    rng, rows = random.Random(0), generate_labelled_documents(range(300))
    rows = [
        (n, text.replace("grobnik", "grobnik" + rng.choice("abcdefghij")))
        for n, text in rows
    ]
    documents_df = documents(spark, rows)
    labels_df = create_df(spark, [(n, int(n % 5 == 0)) for n, _ in rows], LABEL_SCHEMA)
    model = toxicity.train(documents_df, labels_df)
    markers = set(
        model.toxic_dictionary.removesuffix(model.ordinary_dictionary).split(b"\n")
    )
    assert markers - {b""} == find_toxic_prefixes(
        (text, n % 5 == 0) for n, text in rows
    )
    assert b" snarfle " in markers
    expected = [(n, reference_toxicity_score(model, text)) for n, text in rows]
    assert_same_rows(
        toxicity.score(documents_df, model).drop("key"), expected, tolerance=1e-9
    )
    with pytest.raises(ValueError, match="raise most_fragments"):
        toxicity.train(documents_df, labels_df, most_fragments=len(markers))


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(flipped):
        held_out_ids = {n for n, _ in rows if zlib.crc32(str(n).encode()) % 3 == 1}
        labels = [
            (n, int((n % 5 == 0) != (flipped and n in held_out_ids))) for n, _ in rows
        ]
        (data_dir := tmp_path / str(flipped)).mkdir()
        pq.write_table(
            to_arrow_table(rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
        )
        pq.write_table(
            to_arrow_table(labels, LABEL_SCHEMA), data_dir / "labels.parquet"
        )
        return collect_tuples(queries.toxicity_scores(spark, str(data_dir)))

    rows = generate_labelled_documents(range(200))
    scores = compute_scores(flipped=False)
    assert {predicted for *_, predicted in scores} == {0, 1}
    assert_same_rows(compute_scores(flipped=True), scores)


def test_drop_toxic_does_not_shuffle(spark, model):
    filtered_df = toxicity.drop_toxic(
        create_df(spark, odd_rows(), DOCUMENT_SCHEMA), model
    )
    assert "Exchange" not in explain_plan(filtered_df)


def test_detects_toxicity_despite_case_and_punctuation_and_at_end_of_text(model):
    clean = prose(1, 2000)
    texts = [
        "You GROBNIK!!! “Blürgh”, dweezil.",
        f"{clean} {' and '.join(INSULTS * 20)}",
        clean,
    ]
    assert list(model.scores([text.encode() for text in texts]) >= 0.7) == [
        True,
        True,
        False,
    ]


def test_edge_case_rows_are_scored_and_filtered_independently(spark, model):
    rows, toxic_text = odd_rows(), insulting(1, 60)
    scores = collect_tuples(
        toxicity.score(documents(spark, rows), model).select("doc_id", "score")
    )
    assert_same_rows([(n,) for n, _ in scores], [(n,) for n, _ in rows])
    assert all(0 <= score < 0.7 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    mixed_df = documents(
        spark,
        [
            *rows,
            (4, toxic_text),
            (None, toxic_text),
            (99, toxic_text),
            (99, toxic_text),
        ],
    )
    assert_same_rows(toxicity.drop_toxic(mixed_df, model), documents(spark, rows))
    assert toxicity.score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 0), (2, 0)], 0.25), ([(1, 0), (2, 1)], 0.5)],
)
def test_scores_fall_back_to_base_rate_without_training_signal(spark, labels, expected):
    empty_model = toxicity.train(
        documents(spark, [(1, ""), (2, None)]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert empty_model.scores([b"", b"any text"]) == pytest.approx([expected] * 2)
