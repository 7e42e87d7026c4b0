"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from petalvault.llm import arrays
from petalvault.llm.arrays import Batches
from petalvault.llm.components import connected_components, merge_components
from petalvault.llm.corpus import (
    select_keyed_texts,
    map_texts,
    materialize,
    materialize_with_cleanup,
)
from petalvault.llm.selection import deduplicate_by_key
from petalvault.llm.trie import TrieForest

_HASH_SEED = 42
_LEAF_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance``.

    Returns, for each row, ``doc_id``, ``fingerprint`` (64 bits as a signed long), ``component_id``
    (the minimum id in its group), ``kept`` (whether it is the group's representative) and the row
    ``key``.

    Null, empty and blank texts have fingerprint zero and are grouped like any other. Rows with a
    null id are also grouped but rank last; a group with only null ids has a null ``component_id``.
    Rows with the same id are ranked by text hash. Duplicate rows get the same result. Other columns
    are ignored, and empty input produces empty output.
    """
    compute_fingerprints = partial(
        map, partial(fingerprint, shingle_words=shingle_words)
    )
    fingerprints_df = materialize(
        map_texts(
            select_keyed_texts(documents), compute_fingerprints, "fingerprint long"
        )
    )
    representatives_df = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _find_group_representatives(fingerprints_df, max_distance),
    )
    return fingerprints_df.join(representatives_df, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("key") == F.col("leader")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns."""
    return deduplicate_by_key(
        documents, find_near_duplicate_groups(documents, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash (Charikar, 2002): the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 1 << 14
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values into connected components.

    Returns each linked ``node`` with its ``root``, the minimum fingerprint in its component.

    The bits are split into ``max_distance + 2`` bands, so fingerprints within ``max_distance`` must
    match on at least two. Each pair of bands serves as a trie prefix, and tasks traverse the
    subtries below it. A subtrie with more than ``tile_size`` leaves is hash-partitioned into tiles,
    which are joined pairwise.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    prefix_hashes = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in _band_pair_masks(max_distance + 2)
    ]
    leaves_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*prefix_hashes)).alias("subtrie")
    )
    tile_counts_df = leaves_df.groupBy("subtrie").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled_df = leaves_df.join(
        materialize(tile_counts_df.filter(F.col("tiles") > 1)), "subtrie", "left"
    ).select(
        "fingerprint",
        "subtrie",
        F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    tile_pair_key = F.xxhash64(
        "subtrie", F.least("own", "other"), F.greatest("own", "other")
    )
    edges_df = (
        tiled_df.select(tile_pair_key.alias("group"), "fingerprint")
        .repartition("group")
        .sortWithinPartitions("group", F.col("fingerprint") < 0, "fingerprint")
        .withColumn("weight", F.lit(1))
        .mapInArrow(partial(_find_spanning_edges, max_distance), "node long, root long")
    )
    return connected_components(edges_df)


def _find_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint to the key of the first-ranked document in its group."""
    rank = F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(rank).alias("rank"))
    )
    components_df = cluster_fingerprints(distinct_df, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    clustered_df = distinct_df.join(components_df, "fingerprint", "left")
    clustered_df = clustered_df.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives_df = materialize(
        clustered_df.groupBy("root").agg(F.min("rank")["key"].alias("leader"))
    )
    return clustered_df.join(representatives_df, "root").select("fingerprint", "leader")


def _band_pair_masks(num_bands: int) -> list[int]:
    """Return a signed 64-bit mask for every pair of bands."""
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    return [
        (mask ^ 1 << 63) - (1 << 63) for mask in map(sum, combinations(band_masks, 2))
    ]


def _find_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    """Yield a spanning forest of the near-duplicate pairs, with at most one edge per leaf."""
    for batch in arrays.rebatch_by_group(batches, _LEAF_BATCH_SIZE):
        fingerprints = batch["fingerprint"].to_numpy()
        tries = TrieForest(
            fingerprints.view(np.uint64), arrays.run_starts(batch["group"].to_numpy())
        )
        labels = np.arange(len(fingerprints))
        for left, right in tries.close_pairs(max_distance):
            labels = merge_components(labels, left, right)
        edges = np.stack([fingerprints, fingerprints[labels]])[
            :, fingerprints != fingerprints[labels]
        ]
        yield pa.record_batch({"node": edges.max(axis=0), "root": edges.min(axis=0)})
