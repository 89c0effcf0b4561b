from __future__ import annotations

import numpy as np
import pytest

from pricewright.models.neighbours import NearestNeighbours
from pricewright.queries.models import knn_regression, knn_regression_approx
from tests import by_hand
from tests.support import to_pandas, make_training_set


def brute_force_knn(points, query, k):
    """Return the indices and distances of the k nearest points, breaking ties by lowest index."""
    distances = np.linalg.norm(points - query, axis=1).round(9)
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def test_exact_knn_matches_brute_force_on_test_offers(any_size, medium_tables):
    ids, x, y, is_train = by_hand.offers(medium_tables)
    result = to_pandas(knn_regression(any_size, medium_tables), "offer_id")
    assert result.index.tolist() == ids[~is_train].tolist()
    points = x[is_train]
    point_ids = ids[is_train]
    prices = y[is_train]
    for query, row in zip(x[~is_train], result.itertuples()):
        indices, distances = brute_force_knn(points, query, 5)
        assert row.neighbour_ids.tolist() == point_ids[indices].tolist()
        assert (row.predicted_price, row.radius) == pytest.approx(
            (prices[indices].mean(), distances[-1]), abs=2e-9
        )


def test_approximate_knn_has_high_recall(spark, medium_tables):
    ids, x, y, is_train = by_hand.offers(medium_tables)
    result = to_pandas(knn_regression_approx(spark, medium_tables), "offer_id")
    points = x[is_train]
    hits = []
    assert result.index.tolist() == ids[~is_train].tolist()
    for query, row in zip(x[~is_train], result.itertuples()):
        indices = np.searchsorted(ids, row.neighbour_ids)
        distances = np.linalg.norm(x[indices] - query, axis=1)
        assert (
            len(set(indices)) == 5
            and is_train[indices].all()
            and (np.diff(distances) > -2e-9).all()
        )
        assert (row.predicted_price, row.radius) == pytest.approx(
            (y[indices].mean(), distances[-1]), abs=2e-9
        )
        hits.extend(distances <= brute_force_knn(points, query, 5)[1][-1] + 1e-9)
    assert np.mean(hits) > 0.97


def test_knn_is_exact_with_small_cells_duplicate_points_and_distant_queries(any_size):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 6, (600, 3)).astype(float)
    points[::3] = [2, 2, 2]
    queries = np.vstack(
        [points[:40], rng.normal(2.5, 2, (60, 3)), rng.normal(40, 1, (60, 3))]
    )
    model = NearestNeighbours(k=4, points_per_cell=25).fit(
        make_training_set(any_size, points, np.arange(600))
    )
    result = to_pandas(
        model.with_neighbours(make_training_set(any_size, queries, np.zeros(160)).rows),
        "key",
    )
    expected = [brute_force_knn(points, query, 4)[0] for query in queries]
    np.testing.assert_array_equal(np.stack(result.neighbour_keys), expected)


def test_knn_uses_all_training_rows_when_fewer_than_k(spark):
    train = make_training_set(spark, np.array([[0.0], [1.0]]), np.array([10.0, 20.0]))
    assert [
        row.prediction
        for row in NearestNeighbours().fit(train).transform(train.rows).collect()
    ] == [15.0, 15.0]


def test_cell_size_is_bounded_with_small_sample_budget(spark):
    points = np.random.default_rng(5).normal(size=(6000, 2))
    model = NearestNeighbours(points_per_cell=100, sample_bytes=10_000).fit(
        make_training_set(spark, points, points[:, 0])
    )
    assert (
        max(n for _, n in model.points_in_cells.groupBy("cell").count().collect())
        <= 200
    )
    result = to_pandas(
        model.with_neighbours(
            make_training_set(spark, points[:30] + 0.1, np.zeros(30)).rows
        ),
        "key",
    )
    expected = [brute_force_knn(points, query, 5)[0] for query in points[:30] + 0.1]
    np.testing.assert_array_equal(np.stack(result.neighbour_keys), expected)
