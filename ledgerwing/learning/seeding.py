"""Weighted centroid initialisation, based on "Scalable K-Means++" (Bahmani et al., 2012).

Candidates are sampled over a few rounds, with probability proportional to weight times squared
distance to the nearest existing candidate. A final pass aggregates all points by nearest
candidate into a coreset, from which the initial centroids are chosen. The coreset size depends
only on the number of clusters.

MLlib's initialisation is unsuitable because it ignores weights: a row that occurs once would be
as likely to be sampled as one that occurs a billion times.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgerwing.learning.distances import DISTANCE, Centres, nearest
from ledgerwing.learning.features import FEATURES
from ledgerwing.learning.passes import compute_cluster_stats
from ledgerwing.learning.points import WEIGHT, with_nearest

_SAMPLING_ROUNDS = 3
_CANDIDATES_PER_CLUSTER = 4
_NUM_RESTARTS = 8
_ITERATIONS = 20


@dataclass(frozen=True)
class Coreset:
    """Means and weights of small clusters that together summarise the full dataset."""

    means: np.ndarray
    weights: np.ndarray

    def start(self, k: int, seed: int) -> Centres:
        """Return up to k centroids from the lowest-cost k-means restart on the coreset."""
        rng = np.random.default_rng(seed)
        restarts = (
            self._settled(self.extended([], k, rng)) for _ in range(_NUM_RESTARTS)
        )
        return min(restarts, key=self._cost).tolist()

    def extended(self, centroids: Centres, k: int, rng: np.random.Generator) -> Centres:
        """Extend the given centroids up to k by weighted k-means++ sampling from the coreset."""
        centroids = list(centroids)
        sq_dists = nearest(self.means, np.array(centroids))[1]
        while len(centroids) < k and sq_dists.any():
            scores = self.weights * (sq_dists if centroids else 1)
            new_centroid = self.means[rng.choice(len(scores), p=scores / scores.sum())]
            centroids.append(new_centroid.tolist())
            sq_dists = np.minimum(
                sq_dists, np.square(self.means - new_centroid).sum(axis=1)
            )
        return centroids

    def _cost(self, centroids: np.ndarray) -> float:
        return self.weights @ nearest(self.means, centroids)[1]

    def _settled(self, initial_centroids: Centres) -> np.ndarray:
        centroids = np.array(initial_centroids)
        for _ in range(_ITERATIONS):
            cluster_ids = (
                np.square(self.means[:, None] - centroids).sum(axis=2).argmin(axis=1)
            )
            member_weights = np.eye(len(centroids))[cluster_ids].T * self.weights
            totals = member_weights.sum(axis=1, keepdims=True)
            np.divide(
                member_weights @ self.means, totals, out=centroids, where=totals > 0
            )
        return centroids


def build_coreset(points_df: DataFrame, k: int, seed: int) -> Coreset | None:
    """Build a coreset for initialising up to k clusters, or return None for empty input."""
    candidates = []
    for round_idx in range(_SAMPLING_ROUNDS):
        candidates += _draw(
            points_df, candidates, _CANDIDATES_PER_CLUSTER * k, f"{seed:d}/{round_idx}"
        )
    if not candidates:
        return None
    [stats] = compute_cluster_stats(points_df, [candidates])
    return Coreset(stats.means[stats.weights > 0], stats.weights[stats.weights > 0])


def _draw(
    points_df: DataFrame, candidates: Centres, num_samples: int, salt: str
) -> list[list[float]]:
    """Select new candidates by weighted sampling without replacement, using exponential keys.

    Each point's random value is a salted hash of its features, so the sample is unaffected by
    partitioning or task retries.
    """
    rate = WEIGHT
    if candidates:
        points_df = with_nearest(points_df, candidates)
        rate = f"({WEIGHT} * {DISTANCE})"
    uniform = (
        f"(shiftrightunsigned(xxhash64('{salt}', {FEATURES}), 11) + 1) / power(2, 53)"
    )
    keyed_df = points_df.filter(f"{rate} > 0").selectExpr(
        f"-ln({uniform}) / {rate} AS wait", FEATURES
    )
    return [
        row[FEATURES] for row in keyed_df.orderBy("wait", FEATURES).take(num_samples)
    ]
