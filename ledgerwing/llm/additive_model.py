"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup table entries: one table per feature, indexed by bin, and one per
selected feature pair. The tables are trained by cyclic gradient boosting: for each term in turn,
a shallow tree is fitted to the residuals, scaled by the learning rate and added to its table.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

Term = tuple[int, ...]

# Added to each leaf's Hessian sum to shrink leaves with little support towards zero.
L2_PENALTY = 2.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Pairwise interactions are fitted after the main effects."""

    bins: int = 64
    leaves: int = 3
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """Bin ``edges`` per feature, and a log-odds lookup table for each feature or feature pair."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.array(
            [np.searchsorted(*args) for args in zip(self.edges, features.T)]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Compute log odds as the intercept plus each term's contribution."""
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        return _sigmoid(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit an additive model on binary (0/1) labels.

    If either class is missing, the model predicts the smoothed label mean (0.5 for empty input).
    """
    num_positives = labels.sum()
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(column, config.bins) for column in features.T],
        {},
    )
    if 0 < num_positives < len(labels):
        bins = model.bins(features)
        main_terms = [
            (feature,) for feature, edges in enumerate(model.edges) if len(edges)
        ]
        _boost(model, main_terms * config.cycles, bins, labels, config)
        pair_terms = _rank_feature_pairs(model, main_terms, bins, labels)[
            : config.pairs
        ]
        _boost(model, pair_terms * config.pair_cycles, bins, labels, config)
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent distinct values, at quantiles and the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile = (np.cumsum(counts) - counts / 2) * num_bins // max(len(values), 1)
    is_edge = np.diff(quantile) > 0
    is_edge[np.argsort(-np.diff(distinct), kind="stable")[: num_bins // 16]] = True
    return ((distinct[:-1] + distinct[1:]) / 2)[is_edge]


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> None:
    log_odds = model.log_odds(bins)
    for term in terms:
        hist = _residual_sums(model, term, bins, labels, _sigmoid(log_odds))
        tree = (
            _fit_single_feature_tree(hist, config.leaves)
            if len(term) == 1
            else _fit_pairwise_tree(hist)
        )
        model.tables[term] = model.tables.get(term, 0) + config.learning_rate * tree
        log_odds += config.learning_rate * tree[tuple(bins[list(term)])]


def _rank_feature_pairs(
    model: AdditiveModel, main_terms: list[Term], bins: np.ndarray, labels: np.ndarray
) -> list[Term]:
    """Rank all feature pairs by the gain of one tree fitted to the residuals, highest first."""
    probs = _sigmoid(model.log_odds(bins))

    def compute_gain(pair: Term) -> float:
        hist = _residual_sums(model, pair, bins, labels, probs)
        return (hist[0] * _fit_pairwise_tree(hist)).sum()

    return sorted(
        (a + b for a, b in combinations(main_terms, 2)), key=compute_gain, reverse=True
    )


def _residual_sums(
    model: AdditiveModel,
    term: Term,
    bins: np.ndarray,
    labels: np.ndarray,
    probs: np.ndarray,
) -> np.ndarray:
    """Build histograms of residual and Hessian sums over the cells of a term's table."""
    shape = [len(model.edges[feature]) + 1 for feature in term]
    cells = np.ravel_multi_index(bins[list(term)], shape)
    weights = labels - probs, probs * (1 - probs)
    return np.array(
        [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
    )


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + L2_PENALTY)


def _split_gains(hist: np.ndarray) -> np.ndarray:
    """Sum both leaf gains for a split after each bin of the last axis; the last means no split."""
    left_sums = np.cumsum(hist, axis=-1)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:] - left_sums)


def _fit_single_feature_tree(hist: np.ndarray, max_leaves: int) -> np.ndarray:
    """Fit a single-feature tree by greedy best-first splitting and return its value per bin."""
    bounds = [0, hist.shape[1]]
    for _ in range(max_leaves - 1):
        split_scores = [
            _split_gains(hist[:, start:stop]) for start, stop in pairwise(bounds)
        ]
        gains = np.concatenate([scores - scores[-1] for scores in split_scores])
        bounds = sorted({*bounds, int(np.argmax(gains)) + 1})
    residual, hessian = np.add.reduceat(hist, bounds[:-1], axis=1)
    return np.repeat(residual / (hessian + L2_PENALTY), np.diff(bounds))


def _fit_pairwise_tree(hist: np.ndarray) -> np.ndarray:
    """Fit the best depth-2 tree on a feature pair and return its value per cell.

    The root splits on one feature and each child splits on the other.
    """

    def split_rows_first(grid: np.ndarray) -> np.ndarray:
        left_sums = np.cumsum(grid, axis=1)
        children = left_sums, left_sums[:, -1:] - left_sums
        split_row = np.argmax(
            sum(_split_gains(child).max(axis=1) for child in children)
        )
        subtrees = [
            _fit_single_feature_tree(child[:, split_row], 2) for child in children
        ]
        return np.repeat(
            subtrees, [split_row + 1, grid.shape[1] - split_row - 1], axis=0
        )

    trees = split_rows_first(hist), split_rows_first(hist.transpose(0, 2, 1)).T
    return max(trees, key=lambda tree: (hist[0] * tree).sum())
