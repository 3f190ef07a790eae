"""Tests for encoding and clustering against brute-force NumPy, including degenerate training sets."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from ledgerwing.learning.passes import compute_cluster_stats
from ledgerwing.learning.seeding import Coreset
from ledgerwing.learning.training import (
    StoppingCriteria,
    compare_costs,
    fit_centroids,
    refine_centroids,
)
from ledgerwing.plans import features
from ledgerwing.plans.invoice_files import invoice_csv_load
from ledgerwing.sources.tables import INVOICE_LINES, create_dataframe
from tests import awkward
from tests.support import collect_tuples, make_text_df, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def train_test_vectors(lines: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Return the training and test feature vectors, preserving input order."""
    dated_rows = [
        (ts, price or 0, units or 0) for _, _, _, units, ts, price, *_ in lines if ts
    ]
    train_mask = np.array([ts < datetime(2011, 7, 1) for ts, _, _ in dated_rows])
    counts = Counter(
        f"{line[0]:%A}" for line, is_train in zip(dated_rows, train_mask) if is_train
    )
    weekdays = sorted(counts, key=lambda name: (-counts[name], name))[:-1]
    encoded = np.array(
        [
            [*numeric_features, *(f"{ts:%A}" == name for name in weekdays)]
            for ts, *numeric_features in dated_rows
        ],
        dtype=float,
    )
    return encoded[train_mask], encoded[~train_mask]


def squared_distances(points: np.ndarray, centroids: list) -> np.ndarray:
    return ((points[:, None, :] - np.array(centroids)[None, :, :]) ** 2).sum(axis=2)


def total_sum_of_squares(
    points: np.ndarray, reference_points: np.ndarray | None = None
) -> float:
    return (
        (
            points
            - (points if reference_points is None else reference_points).mean(axis=0)
        )
        ** 2
    ).sum()


def collect_by_cluster(df) -> dict[str, list]:
    report = df.orderBy("cluster_id").toArrow().to_pydict()
    assert report["cluster_id"] == list(range(len(report["centre"])))
    return report


def sum_by_nearest_centroid(points: np.ndarray, centroids: list, weights=None) -> list:
    cluster_ids = squared_distances(points, centroids).argmin(axis=1)
    return np.bincount(cluster_ids, weights, len(centroids)).tolist()


def assert_good_fit(report: dict[str, list], train_points: np.ndarray) -> None:
    centroids = report["centre"]
    assert len(centroids) == min(20, len(np.unique(train_points, axis=0)))
    assert report["train_rows"] == sum_by_nearest_centroid(train_points, centroids)
    costs = squared_distances(train_points, centroids).min(axis=1)
    assert report["train_cost"] == pytest.approx(
        sum_by_nearest_centroid(train_points, centroids, costs)
    )
    assert costs.sum() <= total_sum_of_squares(train_points) / 5


def make_collinear_points(spark, weights: dict[float, int]):
    rows = [([position], weight) for position, weight in weights.items()]
    return create_dataframe(spark, rows, "features array<double>, weight bigint")


def test_cluster_stats_give_weighted_means_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    points = rng.lognormal(0, 2, (3000, 2))
    weights = rng.integers(1, 1000, 3000)
    rows = list(zip(points.tolist(), weights.tolist()))
    points_df = create_dataframe(spark, rows, "features array<double>, weight bigint")
    centroids = [[0.0, 0.0], [9.0, 9.0], [-1e6, 0.0]]
    [stats], [partitioned_stats] = (
        compute_cluster_stats(points_df.repartition(n), [centroids]) for n in (1, 7)
    )
    assert (stats.means.tolist(), stats.cost) == (
        partitioned_stats.means.tolist(),
        partitioned_stats.cost,
    )

    distances = squared_distances(points, centroids)
    in_first_cluster = distances.argmin(axis=1) == 0
    assert stats.weights.tolist() == sum_by_nearest_centroid(points, centroids, weights)
    assert stats.means[0] == pytest.approx(
        np.average(points[in_first_cluster], 0, weights[in_first_cluster])
    )
    assert stats.means[2].tolist() == centroids[2]
    assert stats.cost == pytest.approx(weights @ distances.min(axis=1))


def test_refits_when_larger_k_has_higher_cost(spark, monkeypatch):
    points_df = make_collinear_points(spark, {0.0: 1, 1.0: 1, 100.0: 1, 101.0: 1})
    initial_centroids = {2: [[0.0], [100.0]], 3: [[500.0], [600.0], [700.0]]}
    monkeypatch.setattr(Coreset, "start", lambda self, k, seed: initial_centroids[k])
    costs_df = compare_costs(fit_centroids(points_df, [2, 3], seed=1), all=points_df)
    assert collect_tuples(costs_df) == [(2, 4, 1.0), (3, 4, 0.5)]


def test_training_respects_stopping_criteria_and_returns_final_centroids(spark):
    points_df = make_collinear_points(spark, {0.0: 1, 2.0: 1, 4.0: 1, 12.0: 1})
    initial_centroids = {2: [[0.0], [2.0]]}
    assert refine_centroids(
        points_df, initial_centroids, StoppingCriteria(max_passes=1)
    ) == {2: [[0.0], [6.0]]}
    assert refine_centroids(
        points_df, initial_centroids, StoppingCriteria(tolerance=0.9)
    ) == {2: [[0.0], [6.0]]}
    assert refine_centroids(
        points_df, initial_centroids, StoppingCriteria(tolerance=0)
    ) == {2: [[2.0], [12.0]]}


def test_extreme_outliers_do_not_reduce_cluster_count(spark):
    weights = {float(x): 1 for x in range(100)} | {1e6: 1, 1e11: 1, 1e16: 1}
    assert (
        len(fit_centroids(make_collinear_points(spark, weights), [20], seed=1)[20])
        == 20
    )


def test_high_weight_points_get_centroids_despite_low_weight_outliers(spark):
    weights = {0.0: 10**9, 100.0: 10**9} | {1000.0 * step: 1 for step in range(1, 60)}
    centroids = fit_centroids(make_collinear_points(spark, weights), [5], seed=1)[5]
    min_distances = squared_distances(np.array([[0.0], [100.0]]), centroids).min(axis=1)
    assert min_distances.max() < 1


def test_saved_feature_pipeline_transforms_new_rows(spark, tmp_path):
    days = ["2011-06-20", "2011-06-21", "2011-06-21"]
    data_dir = write_tables(
        tmp_path, invoice_lines=[awkward.line(invoice_date=d) for d in days]
    )
    features.line_feature_vectors(spark, data_dir, save_to=str(tmp_path / "encoding"))
    rows = [(2.5, 4, "Tuesday"), (None, 1, "Sunday")]
    new_df = create_dataframe(
        spark, rows, "unit_price double, quantity int, day_of_week string"
    )
    encoded_df = PipelineModel.load(str(tmp_path / "encoding")).transform(new_df)
    assert [row[3:] for row in collect_tuples(encoded_df)] == [
        (0, [2.5, 4, 1]),
        (None, [0, 1, 0]),
    ]


def test_saved_weekday_indexer_transforms_new_rows(spark, tmp_path):
    days = ["2011-06-20", "2011-06-24", "2011-06-21", "2011-06-21"]
    data_dir = write_tables(
        tmp_path, invoice_lines=[awkward.line(invoice_date=d) for d in days]
    )
    features.weekday_index(spark, data_dir, save_to=str(tmp_path / "codes"))
    new_df = make_text_df(
        spark, ["Tuesday", "Friday", "Monday", "Sunday"], "day_of_week"
    )
    indexed_df = StringIndexerModel.load(str(tmp_path / "codes")).transform(new_df)
    assert [index for _, index in collect_tuples(indexed_df)] == [0, 1, 2, 3]
