"""Weighted k-means training, deterministic for a given input and seed under any partitioning."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwing.learning.distances import DISTANCE, Centres, nearest_centre
from ledgerwing.learning.features import FEATURES
from ledgerwing.learning.passes import compute_cluster_stats
from ledgerwing.learning.points import WEIGHT
from ledgerwing.learning.seeding import build_coreset


class StoppingCriteria(NamedTuple):
    """Stop after ``max_passes``, or once the relative cost reduction is at most ``tolerance``."""

    max_passes: int = 20
    tolerance: float = 1e-3


def fit_centroids(
    points_df: DataFrame,
    k_values: Sequence[int],
    seed: int,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> dict[int, Centres]:
    """Fit centroids for each value of k from the ``features`` and ``weight`` columns.

    Fewer than k centroids are returned only if there are fewer than k distinct points. Cost never
    increases with k: a fit that is worse than the one for a smaller k is retrained, warm-started
    from the smaller fit's centroids.
    """
    k_values = sorted(set(k_values))
    if not k_values or k_values[0] < 1:
        raise ValueError(f"Numbers of clusters must be 1 or more, got {k_values}")
    coreset = build_coreset(points_df, k_values[-1], seed)
    if coreset is None:
        return {k: [] for k in k_values}
    centroids_by_k = refine_centroids(
        points_df, {k: coreset.start(k, seed) for k in k_values}, stopping
    )
    costs = _compute_costs(points_df, centroids_by_k) if len(k_values) > 1 else {}
    for smaller_k, larger_k in pairwise(k_values):
        if costs[larger_k] > costs[smaller_k]:
            warm_start = coreset.extended(
                centroids_by_k[smaller_k], larger_k, np.random.default_rng(seed)
            )
            refitted = refine_centroids(points_df, {larger_k: warm_start}, stopping)
            centroids_by_k = centroids_by_k | refitted
            costs = costs | _compute_costs(points_df, refitted)
    return centroids_by_k


def refine_centroids(
    points_df: DataFrame,
    initial_by_k: Mapping[int, Centres],
    stopping: StoppingCriteria = StoppingCriteria(),
) -> dict[int, Centres]:
    """Run Lloyd's algorithm from the initial centroids until the stopping criteria are met.

    All centroid sets that have not yet converged are updated in the same pass over the data.
    """
    centroids_by_k = {k: np.array(initial) for k, initial in initial_by_k.items()}
    active_ks = list(initial_by_k)
    for _ in range(stopping.max_passes):
        current_ks, active_ks = active_ks, []
        for k, stats in zip(
            current_ks,
            compute_cluster_stats(points_df, [centroids_by_k[k] for k in current_ks]),
        ):
            cost_reduction = stats.weights @ np.square(
                stats.means - centroids_by_k[k]
            ).sum(axis=1)
            centroids_by_k[k] = stats.means
            if cost_reduction > stopping.tolerance * stats.cost:
                active_ks.append(k)
        if not active_ks:
            break
    return {k: centroids.tolist() for k, centroids in centroids_by_k.items()}


def _compute_costs(
    points_df: DataFrame, centroids_by_k: Mapping[int, Centres]
) -> dict[int, float]:
    all_stats = compute_cluster_stats(
        points_df, [np.array(centroids) for centroids in centroids_by_k.values()]
    )
    return {k: stats.cost for k, stats in zip(centroids_by_k, all_stats)}


def compare_costs(
    centroids_by_k: Mapping[int, Centres], **datasets: DataFrame
) -> DataFrame:
    """Compute ``<name>_rows`` and ``<name>_cost`` per ``k`` for each named dataset in one pass."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            df.select(FEATURES, F.col(WEIGHT).alias(name))
            for name, df in datasets.items()
        ),
    )
    scored_df = combined_df.withColumns(
        {
            f"gap_{k}": nearest_centre(F.col(FEATURES), centroids)[DISTANCE]
            for k, centroids in centroids_by_k.items()
        }
    )

    def build_metrics_expr(k: int) -> str:
        count_exprs = [f"zeroifnull(sum({name})) AS {name}_rows" for name in datasets]
        cost_exprs = [
            f"zeroifnull(sum({name} * gap_{k})) AS {name}_cost" for name in datasets
        ]
        return f"struct({k} AS k, {', '.join(count_exprs + cost_exprs)})"

    metrics_df = scored_df.selectExpr(
        f"array({', '.join(map(build_metrics_expr, centroids_by_k))}) AS figures"
    )
    return metrics_df.select(F.inline_outer("figures"))
