"""A single k-means pass: assign weighted points to their nearest centroids and aggregate them.

Each task computes partial sums, so only a few values per centroid are shuffled. Values are summed
in fixed point, as an integer part and a fractional part scaled by 1e12. Integer addition has no
rounding error, so results do not depend on partitioning or task completion order.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.learning.distances import Centres, as_matrix, nearest
from ledgerwing.learning.features import FEATURES
from ledgerwing.learning.points import WEIGHT

_TRILLION = 1e12
_SUMS_SCHEMA = "set_no bigint, cell bigint, whole double, trillionths bigint"


class ClusterStats(NamedTuple):
    """Per-cluster weights and means, and the total weighted squared distance to the centroids.

    An empty cluster has weight 0 and keeps its centroid as its mean.
    """

    weights: np.ndarray
    means: np.ndarray
    cost: float


def compute_cluster_stats(
    points_df: DataFrame, centroid_sets: Sequence[Centres]
) -> list[ClusterStats]:
    """Aggregate ``features`` and ``weight`` by cluster for every centroid set in a single pass."""
    centroid_arrays = [np.array(centroids, dtype=float) for centroids in centroid_sets]
    # One matrix per set, with a row per centroid holding the weight, cost and feature sums.
    shapes = [(len(centroids), 2 + centroids.shape[1]) for centroids in centroid_arrays]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch[FEATURES], centroid_arrays[0].shape[1])
            weights = batch[WEIGHT].to_numpy()[:, None]
            for set_no, (centroids, (num_rows, num_cols)) in enumerate(
                zip(centroid_arrays, shapes)
            ):
                cluster_ids, sq_dists = nearest(vectors, centroids)
                values = (
                    np.column_stack([np.ones_like(sq_dists), sq_dists, vectors])
                    * weights
                ).ravel()
                cells = (cluster_ids[:, None] * num_cols + np.arange(num_cols)).ravel()
                size = num_rows * num_cols
                int_parts = np.rint(values)
                frac_sums = np.zeros(size, np.int64)
                np.add.at(
                    frac_sums,
                    cells,
                    np.rint((values - int_parts) * _TRILLION).astype(int),
                )
                sums = np.bincount(cells, int_parts, size), frac_sums
                yield pa.record_batch(
                    [np.full(size, set_no), np.arange(size), *sums],
                    names=["set_no", "cell", "whole", "trillionths"],
                )

    total = F.expr(
        f"sum(whole) + double(sum(CAST(trillionths AS decimal(20)))) / {_TRILLION}D"
    )
    partial_sums_df = points_df.select(FEATURES, WEIGHT).mapInArrow(
        compute_partial_sums, _SUMS_SCHEMA
    )
    sum_matrices = [np.zeros(shape) for shape in shapes]
    for set_no, cell, value in (
        partial_sums_df.groupBy("set_no", "cell").agg(total).collect()
    ):
        sum_matrices[set_no].flat[cell] = value
    return [
        _build_cluster_stats(matrix, centroids)
        for matrix, centroids in zip(sum_matrices, centroid_arrays)
    ]


def _build_cluster_stats(sums: np.ndarray, centroids: np.ndarray) -> ClusterStats:
    weights, costs, feature_sums = np.hsplit(sums, [1, 2])
    means = np.divide(feature_sums, weights, out=centroids.copy(), where=weights > 0)
    return ClusterStats(weights.ravel(), means, costs.sum())
