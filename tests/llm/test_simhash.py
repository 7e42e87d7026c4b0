import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from petalvault.llm.components import connected_components
from petalvault.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from petalvault.llm.trie import TrieForest
from tests.llm.support import documents, replace_every_nth_word, odd_rows, prose
from tests.support.frames import assert_same_rows, create_df


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return components


def group_near_duplicates(fingerprints, max_distance):
    edges = (
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    )
    return reference_components(fingerprints, edges)


def generate_clustered_fingerprints(count, n_clusters):
    rng = random.Random(count)
    centers = [rng.getrandbits(64) for _ in range(n_clusters)]
    bits = [1 << bit for bit in range(64)]
    flip_masks = (sum(rng.sample(bits, rng.randrange(7))) for _ in range(count))
    return sorted(
        {rng.choice(centers) ^ mask for mask in flip_masks} | {0, 2**63, 2**64 - 1}
    )


@pytest.mark.parametrize(
    "text", ["", "\v", "One", "a B\tc", "Éa ÉA b c d", "a\xa0b c d e f a b c"]
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 4) == reference_simhash(text)


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_finds_each_near_duplicate_pair_once(budget):
    fingerprints = generate_clustered_fingerprints(400, 5)
    batches = TrieForest(np.array(fingerprints, np.uint64), np.array([0])).close_pairs(
        budget
    )
    actual = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= budget
    ]


@pytest.mark.parametrize("tile_size", [1 << 14, 8])
def test_clustering_preserves_edges_across_subtries_and_tiles(spark, tile_size):
    fingerprints = [
        to_signed_int64(fp) for fp in generate_clustered_fingerprints(900, 12)
    ]
    df = create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    groups = group_near_duplicates(fingerprints, 4)
    expected = [(fp, min(group)) for fp, group in groups.items() if fp != min(group)]
    assert_same_rows(cluster_fingerprints(df, 4, tile_size), expected)


def test_connected_components_maps_chain_and_hub_to_min_node(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(100, 300)],
    ]
    edges_df = create_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    groups = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(group)) for node, group in groups.items() if node != min(group)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    base_text = prose(9, 1500)
    rows = odd_rows() + [
        (100 + n, replace_every_nth_word(base_text, 300 + 40 * n)) for n in range(25)
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = group_near_duplicates(fingerprints, 4)
    assert max(map(len, groups.values())) > 5
    doc_fingerprints = [
        (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]

    def get_min_doc_id(fp):
        return min(
            (
                n
                for n, other in doc_fingerprints
                if other in groups[fp] and n is not None
            ),
            default=None,
        )

    result_df = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "fingerprint", "component_id"),
        [(doc_id, fp, get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints],
    )


def test_deduplication_keeps_one_row_per_group_with_tied_ids(spark):
    text = prose(1, 50)
    rows = [
        (3, text),
        (3, text),
        (3, text.upper().replace("É", "é")),
        (None, text),
        (None, "x"),
    ]
    df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", F.lower("text")), [(3, text), (None, "x")]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
