"""Local and distributed connected components for graphs with 64-bit node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.llm import arrays
from petalvault.llm.corpus import materialize


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges. A node's label is its component's minimum node id."""
    while len(left):
        left, right = labels[left], labels[right]
        unmerged = left != right
        left, right = (
            np.maximum(left, right)[unmerged],
            np.minimum(left, right)[unmerged],
        )
        np.minimum.at(labels, left, right)
        labels = arrays.find_roots(labels)
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's minimum id, given edges to a smaller ``root``.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the graph is a star
    forest. The number of rounds is polylogarithmic in the component size. Both steps only need a
    per-node minimum, so no task has to collect a node's adjacency list.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        min_by_root = _find_min_neighbours(edges).withColumnRenamed("node", "root")
        large_star = edges.join(min_by_root, "root", "left")
        edges = materialize(
            large_star.select("node", F.coalesce("least", "root").alias("root"))
        )

        new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
            F.col("root")
        )
        small_star = edges.join(_find_min_neighbours(edges), "node").select(
            new_node, "least"
        )
        edges = materialize(small_star.toDF("node", "root").distinct())
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every id in the ``node`` column appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "number")
    )
    violates_star = (F.max("is_node") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("number")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
