"""Cluster series by their normalized defect arrival profile."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, sequence, transform

from defect_curves.operators.series import cumulative_defects
from defect_curves.sources.workspace import checkpoint

Centroids = Sequence[Sequence[float]]

_PROFILES_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4
_SEEDS = range(10)
# Training stops once no centroid moves by more than this; centroids are about 1 apart.
_CONVERGENCE_TOLERANCE = 0.005


def arrival_profile(num_months: int) -> Column:
    """Return the cumulative fraction of a series' defects for each of its first `num_months`."""
    return transform(
        sequence(lit(1), lit(num_months)),
        lambda t: cumulative_defects(t) / col("observed"),
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add the k-means `cluster` of each `profile` and its `distance` from that cluster's mean.

    Cluster 0 has the earliest defect arrivals. Clusters are never empty, so there are fewer than
    `num_clusters` only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    centroids = sorted(
        _fit_centroids(profiles, num_clusters), key=lambda c: (-sum(c), list(c))
    )
    if not centroids:
        return profiles.withColumns({"cluster": lit(0), "distance": lit(0.0)})

    assigned_df = profiles.withColumn(
        "distances", _centroid_distances(centroids)
    ).selectExpr(
        *profiles.columns,
        "int(array_position(distances, array_min(distances)) - 1) AS cluster",
    )
    # Decimal sums are exact, so the means don't depend on the order in which tasks finish.
    exploded_df = assigned_df.selectExpr(
        "cluster", "posexplode(profile) AS (month, share)"
    )
    mean_expr = expr("double(avg(cast(share AS decimal(18, 17))))")
    cluster_means = [list(centroid) for centroid in centroids]
    for cluster, month, share in (
        exploded_df.groupBy("cluster", "month").agg(mean_expr).collect()
    ):
        cluster_means[cluster][month] = share
    return assigned_df.withColumn(
        "distance", _centroid_distances(cluster_means)[col("cluster")]
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Fit k-means on the distinct profiles, weighted by frequency, and return the centroids.

    Initialization samples by partition and row order, so both are made deterministic.
    """
    num_partitions = max(
        _MIN_PARTITIONS, math.ceil(profiles.count() / _PROFILES_PER_PARTITION)
    )
    weighted_df = (
        profiles.groupBy("profile")
        .count()
        .repartition(num_partitions, "profile")
        .sortWithinPartitions("profile")
        .select(array_to_vector("profile").alias("features"), "count")
        .persist()
    )
    try:
        if weighted_df.count() <= num_clusters:
            return [row.features.toArray() for row in weighted_df.collect()]
        # One init step per cluster finds enough initial centroids even with very few profiles.
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            weightCol="count",
            tol=_CONVERGENCE_TOLERANCE,
            maxIter=100,
        )
        for seed in _SEEDS:
            model = kmeans.setSeed(seed).fit(weighted_df)
            if all(model.summary.clusterSizes):
                return model.clusterCenters()
    finally:
        weighted_df.unpersist()
    raise RuntimeError(
        f"k-means left a cluster empty with each of {len(_SEEDS)} seeds."
    )


def _centroid_distances(centroids: Centroids) -> Column:
    """Return an array of the Euclidean distances from `profile` to each centroid."""
    array_literals = (
        f"array({', '.join(f'{float(share)!r}D' for share in centroid)})"
        for centroid in centroids
    )
    squared_diffs_sql = "zip_with(profile, centre, (a, b) -> pow(a - b, 2))"
    distance_sql = (
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"
    )
    return expr(
        f"transform(array({', '.join(array_literals)}), centre -> {distance_sql})"
    )
