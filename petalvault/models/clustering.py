"""k-means clustering with Lloyd's algorithm, initialized from equal-frequency buckets of a measure.

No iteration increases the sum of squared distances, so the clusters are never worse than the
initial buckets. MLlib's ``KMeans`` cannot guarantee that, as it uses its own random initialization.
"""

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named, quote_identifier
from petalvault.models.features import (
    filter_finite_rows,
    sql_double,
    squared_distance_sql,
    with_argmin,
)
from petalvault.operators import sizing
from petalvault.operators.groups import Running, with_running
from petalvault.operators.values import with_cumulative_counts, value_counts
from petalvault.sources.scratch import materialize

log = logging.getLogger(__name__)

# The centroid of each non-empty cluster, keyed by cluster number.
Centroids = dict[int, list[float]]


def cluster(
    rows: DataFrame,
    measures: Sequence[str],
    id_column: str,
    band_by: str,
    k: int = 8,
    settled_share: float = 0.01,
) -> DataFrame:
    """Assign each row with finite measures a ``cluster_no`` and the ``distance_cm`` to its centroid.

    Iterates until the fraction of rows that would change cluster is at most ``settled_share``.
    Each iteration is one aggregation over the distinct points and collects up to ``k`` rows. There
    is no iteration limit: assignments never repeat, so the algorithm always converges.
    """
    if settled_share < 0:
        raise ValueError("settled_share cannot be negative")
    valid_df = filter_finite_rows(rows, measures)
    bucketed_df = valid_df.withColumn(
        "band", _equal_frequency_bucket(valid_df, band_by, id_column, k)
    )
    point_counts = bucketed_df.groupBy(*measures, "band").agg(F.count("*").alias("n"))
    points_df = filter_finite_rows(materialize(point_counts), measures)

    prev_centroids = None
    centroids, _ = _step(points_df, measures, None, None)
    for iteration in count(1):
        next_centroids, reassigned_fraction = _step(
            points_df, measures, centroids, prev_centroids
        )
        if reassigned_fraction <= settled_share:
            log.info("%d clusters settled after %d steps", len(centroids), iteration)
            break
        prev_centroids = centroids
        centroids = next_centroids

    distance = F.lit(None).cast("double")
    for cluster_no, centroid in centroids.items():
        centroid_distance = F.expr(f"sqrt({squared_distance_sql(measures, centroid)})")
        distance = F.when(
            named("cluster_no") == cluster_no, centroid_distance
        ).otherwise(distance)
    assigned_df = _assign_clusters(bucketed_df, measures, prev_centroids, "cluster_no")
    return assigned_df.select(id_column, "cluster_no", distance.alias("distance_cm"))


def _step(
    points_df: DataFrame,
    measures: Sequence[str],
    centroids: Centroids | None,
    prev_centroids: Centroids | None,
) -> tuple[Centroids, float]:
    """Run one Lloyd iteration. Return the updated centroids and the fraction of rows reassigned."""
    weighted_means = ", ".join(
        f"sum({quote_identifier(name)} * n) / sum(n)" for name in measures
    )
    agg_exprs = [
        f"array({weighted_means}) mean",
        "sum(n) n",
        "sum(if(cluster_no = before, 0, n)) moved",
    ]
    assigned_df = _assign_clusters(
        _assign_clusters(points_df, measures, prev_centroids, "before"),
        measures,
        centroids,
        "cluster_no",
    )
    clusters = sorted(
        assigned_df.groupBy("cluster_no").agg(*map(F.expr, agg_exprs)).collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        sum(row.n for row in clusters), 1
    )
    return {row.cluster_no: row.mean for row in clusters}, reassigned_fraction


def _assign_clusters(
    points_df: DataFrame,
    measures: Sequence[str],
    centroids: Centroids | None,
    output_column: str,
) -> DataFrame:
    """Assign each point to its nearest centroid, or to its bucket if there are no centroids yet."""
    if not centroids:
        return points_df.withColumn(output_column, named("band"))
    distances = [
        (
            squared_distance_sql(measures, centroids[cluster_no])
            if cluster_no in centroids
            else "NULL"
        )
        for cluster_no in range(max(centroids) + 1)
    ]
    return with_argmin(points_df, distances, output_column)


def _equal_frequency_bucket(
    rows: DataFrame, measure: str, id_column: str, k: int
) -> Column:
    """Return each row's index among ``k`` equal-frequency buckets, ordered by ``measure`` and id.

    Cumulative value counts give the boundary value at which each bucket starts, so only the rows
    that tie on a boundary value need to be sorted.
    """
    start_rank_sql = f"band * (total DIV {k}) + least(band, total % {k})"
    boundaries = (
        with_cumulative_counts(value_counts(rows, [measure]), ["measure"])
        .selectExpr("*", f"explode(sequence(0, {k - 1})) AS band")
        .withColumn("tie_no", F.expr(f"{start_rank_sql} - below"))
        .filter("band > 0 AND tie_no BETWEEN 0 AND n - 1")
        .select("value", "tie_no")
        .collect()
    )
    ties_df = rows.select(named(measure).alias("value"), named(id_column).alias("id"))
    ties_df = sizing.materialize_if_expensive(
        ties_df.filter(F.col("value").isin([value for value, _ in boundaries]))
    )
    ranked_df = with_running(
        ties_df, ["value"], ["id"], tie_no=Running("sum", F.lit(1))
    )
    predicates = [
        f"value = {sql_double(value)} AND zeroifnull(tie_no) = {tie_no}"
        for value, tie_no in boundaries
    ]

    bucket = F.lit(0)
    for value, row_id, _ in ranked_df.filter(
        " OR ".join(["false", *predicates])
    ).collect():
        tied_at_or_after = (named(measure) == value) & (named(id_column) >= row_id)
        bucket += ((named(measure) > value) | tied_at_or_after).cast("int")
    return bucket
