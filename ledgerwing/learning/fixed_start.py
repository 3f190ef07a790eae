"""Deterministic k-means from a fixed initial assignment; results depend only on input values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwing.functions.names import named
from ledgerwing.learning.distances import CLUSTER_ID
from ledgerwing.learning.features import FEATURES
from ledgerwing.learning.passes import compute_cluster_stats
from ledgerwing.learning.points import WEIGHT, weighted_points, with_nearest


def fit_fixed_init_kmeans(
    df: DataFrame, feature_cols: Sequence[str], initial_cluster: Column, iterations: int
) -> DataFrame:
    """Return ``cluster_id``, ``weight`` and the feature ``mean`` for each non-empty cluster.

    ``initial_cluster`` computes each point's initial cluster ID from the feature columns, which
    must not be null. Each iteration updates every centroid to the mean of its points, then
    reassigns every point to its nearest centroid, breaking ties by lowest ID. Clusters that
    become empty are dropped permanently.
    """
    vector = F.array(*(named(name).cast("double") for name in feature_cols))
    points_df = weighted_points(df, feature_cols).withColumn(FEATURES, vector)
    initial_df = _compute_centroids(
        points_df.withColumn(CLUSTER_ID, initial_cluster.cast("int")), len(feature_cols)
    )
    initial_rows = (
        sorted(initial_df.select(CLUSTER_ID, "mean").collect())
        if iterations > 0
        else []
    )
    if not initial_rows:
        return initial_df
    cluster_ids, centroids = map(np.array, zip(*initial_rows))
    for _ in range(iterations - 1):
        [stats] = compute_cluster_stats(points_df, [centroids])
        if np.array_equal(stats.means, centroids):
            break
        cluster_ids = cluster_ids[stats.weights > 0]
        centroids = stats.means[stats.weights > 0]
    cluster_id = F.lit(cluster_ids.tolist())[F.col(CLUSTER_ID)]
    assigned_df = with_nearest(points_df, centroids).withColumn(CLUSTER_ID, cluster_id)
    return _compute_centroids(assigned_df, len(feature_cols))


def _compute_centroids(assigned_df: DataFrame, num_features: int) -> DataFrame:
    """Compute each cluster's weight and mean, summing as decimals so task order has no effect."""
    weighted_exprs = (
        f"CAST({FEATURES}[{axis}] * {WEIGHT} AS decimal(38, 12))"
        for axis in range(num_features)
    )
    means = ", ".join(f"double(sum({expr})) / sum({WEIGHT})" for expr in weighted_exprs)
    return assigned_df.groupBy(CLUSTER_ID).agg(
        F.sum(WEIGHT).alias(WEIGHT), F.expr(f"array({means})").alias("mean")
    )
