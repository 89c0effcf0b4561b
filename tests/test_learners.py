"""Tests for the non-linear models: held-out accuracy, invariants and persistence."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricewright.functions.columns import as_number
from pricewright.models.adaboost import AdaBoost, WeightedMedian
from pricewright.models.classifiers import RandomForestClassifier
from pricewright.models.fitted import FittedModel
from pricewright.models.linear import ElasticNet
from pricewright.models.neighbours import NearestNeighbours
from pricewright.models.neural import NeuralNetwork
from pricewright.models.preprocessing import prepare_dataset
from pricewright.models.support_vector import SupportVectorRegression
from pricewright.models.trees import DecisionTree, GradientBoosting, RandomForest
from pricewright.queries import models
from pricewright.queries.inputs import (
    LAPTOP_CATEGORICAL_COLUMNS,
    SPECS,
    SPECS_AND_PRICE,
    OFFER_TEST_CONDITION,
)
from pricewright.runtime import map_concurrently
from pricewright.sources.tables import read_table
from tests import by_hand
from tests.support import load, read_json, to_pandas, make_training_set

MAX_ERROR_RATIOS = {
    "decision_tree_regression": 0.6,
    "random_forest_regression": 0.55,
    "gradient_boosting_regression": 0.55,
    "mlp_regression": 0.6,
    "svr_regression": 0.55,
}
SMALL_ESTIMATORS = [
    ElasticNet(),
    DecisionTree(max_depth=3),
    RandomForest(n_estimators=30, max_depth=3),
    GradientBoosting(n_estimators=3, subsample=0.8),
    AdaBoost(n_estimators=3),
    NearestNeighbours(),
    NeuralNetwork(max_passes=2),
    SupportVectorRegression(n_landmarks=20, max_passes=2),
]


@pytest.fixture(scope="module")
def predictions(spark, medium_tables):
    """Return each single-model query's predictions with the actual price and features added."""
    names = ["adaboost_regression", *MAX_ERROR_RATIOS]
    tables = map_concurrently(
        spark, lambda name: getattr(models, name)(spark, medium_tables), names
    )
    results = [to_pandas(table, "offer_id") for table in tables]
    ids, x, y, is_train = by_hand.offers(medium_tables)
    for table in results:
        assert (
            table.index.tolist() == ids.tolist()
            and table.split.eq("train").tolist() == is_train.tolist()
        )
    return {
        name: table.assign(price=y, point=list(map(tuple, x)))
        for name, table in zip(names, results)
    }


@pytest.mark.parametrize("name", MAX_ERROR_RATIOS)
def test_models_beat_mean_baseline_on_held_out_offers(predictions, name):
    train, test = (
        predictions[name].query("split == @split") for split in ("train", "test")
    )
    baseline_mae = (test.price - train.price.mean()).abs().mean()
    assert (test.price - test.predicted_price).abs().mean() < MAX_ERROR_RATIOS[
        name
    ] * baseline_mae


def test_equal_features_give_identical_predictions(predictions):
    for table in predictions.values():
        assert table.groupby("point").predicted_price.nunique().eq(1).all()


def test_leaf_predicts_mean_of_its_training_labels(predictions):
    leaf_means = (
        predictions["decision_tree_regression"]
        .query("split == 'train'")
        .groupby("predicted_price")
        .price.mean()
    )
    assert 100 < len(leaf_means) <= 1024
    np.testing.assert_allclose(leaf_means, leaf_means.index, atol=1e-6)


def test_adaboost_ranks_held_out_offers_by_price(predictions):
    test = predictions["adaboost_regression"].query("split == 'test'")
    assert test.price.rank().corr(test.predicted_price.rank()) > 0.6
    assert test.n_trees.nunique() == 1 and 1 <= test.n_trees.iloc[0] <= 100


def test_adaboost_stops_early_on_perfect_fit_and_uses_weighted_median(spark):
    train = make_training_set(
        spark, np.array([[0.0], [0.0], [1.0], [1.0]]), np.array([3.0, 3.0, 8.0, 8.0])
    )
    assert len(AdaBoost().fit(train).trees) == 1
    ensemble = WeightedMedian(["9D", "1D", "5D"], [0.2, 0.3, 0.4])
    assert ensemble.transform(train.rows).first().prediction == 5.0


def test_gradient_boosting_scales_residuals_by_learning_rate(spark):
    x = np.array([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]])
    train = make_training_set(spark, x, x @ [100, 10])
    model = GradientBoosting(n_estimators=2, max_depth=1, learning_rate=0.1).fit(train)
    assert to_pandas(
        model.transform(train.rows), "key"
    ).prediction.tolist() == pytest.approx([4.5, 5.5, 104.5, 105.5])


def test_min_samples_leaf_counts_rows_not_distinct_points(spark):
    train = make_training_set(
        spark, np.repeat([[0.0], [1.0]], [3, 9], axis=0), np.repeat([0.0, 4.0], [3, 9])
    )
    leaf_values = [
        {
            row.prediction
            for row in DecisionTree(min_samples_leaf=size)
            .fit(train)
            .transform(train.rows)
            .collect()
        }
        for size in (3, 4)
    ]
    assert leaf_values == [{0.0, 4.0}, {3.0}]


def test_size_limits_do_not_change_predictions(spark, crowded):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 4, (3000, 2)).astype(float)
    y = x @ [100, 10] + rng.normal(0, 5, 3000)

    def fit_predict_per_session(estimator, labels):
        train_sets = [
            make_training_set(session, x, labels) for session in (spark, crowded)
        ]
        return [
            to_pandas(estimator.fit(train).transform(train.rows), "key").prediction
            for train in train_sets
        ]

    np.testing.assert_allclose(*fit_predict_per_session(AdaBoost(n_estimators=3), y))
    np.testing.assert_allclose(*fit_predict_per_session(NeuralNetwork(max_passes=3), y))
    np.testing.assert_array_equal(
        *fit_predict_per_session(RandomForest(n_estimators=25), y)
    )
    np.testing.assert_array_equal(
        *fit_predict_per_session(RandomForestClassifier(n_estimators=25), x[:, 0] % 3)
    )


def test_pruned_tree_matches_tree_fitted_with_same_limits(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 9, (400, 3)).astype(float)
    train = make_training_set(spark, x, x @ [5, 3, 1] + rng.normal(size=400))
    pruned, _ = DecisionTree.fit_all(
        [DecisionTree(max_depth=2), DecisionTree(max_depth=None)], train
    )
    reference = DecisionTree(max_depth=2).fit(train)
    np.testing.assert_allclose(
        *(
            to_pandas(tree.transform(train.rows), "key").prediction
            for tree in (pruned, reference)
        )
    )
    np.testing.assert_allclose(
        pruned.importances(), reference.grown.featureImportances.toArray()
    )


def test_pruned_tree_scores_without_full_tree_and_matches_after_reload(
    spark, output, monkeypatch
):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 3))
    y = x @ [5, 3, 1] + rng.normal(size=400)
    train = make_training_set(spark, x, y)
    pruned, _ = DecisionTree.fit_all(
        [DecisionTree(6, min_samples_split=19), DecisionTree(max_depth=None)], train
    )
    pruned.save(output)
    monkeypatch.setattr(
        type(pruned.grown),
        "transform",
        lambda *_: pytest.fail("the grown tree was sent to the tasks"),
    )
    result, reloaded = (
        to_pandas(tree.transform(train.rows), "key")
        for tree in (pruned, type(pruned).load(output))
    )
    np.testing.assert_array_equal(result.prediction, reloaded.prediction)
    np.testing.assert_allclose(
        result.prediction, result.groupby("prediction").label.transform("mean")
    )
    assert 16 < result.prediction.nunique() < 64


def test_tree_respects_min_samples_split_and_rejects_excessive_depth(spark):
    train = make_training_set(
        spark,
        np.repeat([[0.0], [1.0], [2.0]], [2, 2, 6], axis=0),
        np.repeat([0, 2, 50], [2, 2, 6]),
    )
    trees = DecisionTree.fit_all(
        [DecisionTree(min_samples_split=size) for size in (4, 5, 11)], train
    )
    leaf_values = [
        sorted({row.prediction for row in tree.transform(train.rows).collect()})
        for tree in trees
    ]
    assert leaf_values == [[0, 2, 50], [1, 50], [pytest.approx(30.4)]]
    with pytest.raises(ValueError, match="max_depth"):
        DecisionTree(max_depth=31).fit(train)


def test_forest_importances_are_mean_of_tree_importances(spark):
    x = np.tile([[0.0, 0.0], [0.0, 1.0], [1.0, 0.0], [1.0, 1.0]], (500, 1))
    forest = RandomForest(n_estimators=30).fit(make_training_set(spark, x, x @ [3, 1]))
    tree_importances = [
        tree.featureImportances.toArray()
        for part in forest.parts
        for tree in part.trees
    ]
    assert (
        forest.importances() == pytest.approx(np.mean(tree_importances, axis=0))
        and len(tree_importances) == 30
    )
    assert forest.importances() == pytest.approx([0.9, 0.1], abs=0.01)


def test_svr_landmarks_are_distinct_despite_duplicate_points(spark):
    x = np.append(np.zeros(900), np.arange(100))[:, None]
    model = SupportVectorRegression(n_landmarks=30, max_passes=1).fit(
        make_training_set(spark, x, x[:, 0])
    )
    assert len(np.unique(model.landmarks)) == 30


def test_svr_is_robust_to_large_outliers(spark):
    x = np.linspace(-2, 2, 400)[:, None]
    y = np.sin(2 * x[:, 0]) + np.where(np.arange(400) % 20 == 0, 8.0, 0.0)
    train = make_training_set(spark, x, y)
    model = SupportVectorRegression(epsilon=0.01, n_landmarks=30).fit(train)
    assert (
        np.abs(
            to_pandas(model.transform(train.rows), "key").prediction
            - np.sin(2 * x[:, 0])
        ).max()
        < 0.1
    )


@pytest.mark.parametrize(
    "estimator", SMALL_ESTIMATORS, ids=lambda estimator: type(estimator).__name__
)
def test_model_round_trips_without_test_label_leakage(
    spark, awkward_tables, estimator, output
):
    offers = read_table(spark, awkward_tables, "offers").select(
        "offer_id", *SPECS_AND_PRICE
    )
    price = as_number(offers, "final_price")

    def fit(label):
        dataset = prepare_dataset(
            offers, "offer_id", label, SPECS, is_test=OFFER_TEST_CONDITION
        )
        return FittedModel(dataset.preprocessor, estimator.fit(dataset.train))

    original, perturbed = map_concurrently(
        spark, fit, [price, f"{price} * IF({OFFER_TEST_CONDITION}, 50, 1)"]
    )
    original.save(output)
    result, expected = (
        to_pandas(model.predict(offers), "offer_id")
        for model in (FittedModel.load(output), perturbed)
    )
    assert result.prediction.notna().all() and result.prediction.nunique() > 3
    pd.testing.assert_frame_equal(result, expected, rtol=1e-9)


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="no training rows"):
        DecisionTree().fit(make_training_set(spark, np.empty((0, 2)), np.empty(0)))


def test_logistic_regression_matches_newtons_method(spark, awkward_tables, tmp_path):
    offers = load(awkward_tables, "offers").dropna(subset="status")
    is_train = (offers.offer_id % 5 != 0).to_numpy()
    y = offers.status.eq("Refurbished").to_numpy()
    raw = offers[list(SPECS_AND_PRICE)].astype(float)
    x = np.column_stack([by_hand.standardise(raw, raw[is_train]), np.ones(len(raw))])
    weights = np.zeros(7)
    penalty = np.diag([1.0] * 6 + [0.0])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x[is_train] @ weights))
        hessian = (
            x[is_train].T * (probabilities * (1 - probabilities)) @ x[is_train]
            + penalty
        )
        weights -= np.linalg.solve(
            hessian, x[is_train].T @ (probabilities - y[is_train]) + penalty @ weights
        )
    result = to_pandas(
        models.logistic_status_classifier(spark, awkward_tables, str(tmp_path)), "term"
    )
    np.testing.assert_allclose(
        result.coefficient[[*SPECS_AND_PRICE, "intercept"]], weights, atol=2e-5
    )
    logits = x[~is_train] @ weights
    np.testing.assert_allclose(
        result.test_log_loss,
        np.mean(np.logaddexp(0, logits) - y[~is_train] * logits),
        rtol=1e-5,
    )
    assert read_json(tmp_path / "report.json")["test_accuracy"] == pytest.approx(
        np.mean((logits > 0) == y[~is_train])
    )


def test_importance_ranking_covers_every_feature(spark, medium_tables):
    result = to_pandas(
        models.feature_importance_ranking(spark, medium_tables), "position"
    )
    laptops = load(medium_tables, "laptops").dropna(subset="price")
    dummies = {
        f"{column}_{value}"
        for column in LAPTOP_CATEGORICAL_COLUMNS
        for value in laptops[column].dropna()
    }
    assert set(result.feature) == {"inches", *dummies}
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance.is_monotonic_decreasing
    )
    assert result.groupby("source_column").importance.sum().idxmax() == "ram"
    assert result.in_top_20.tolist() == [
        position <= 20 for position in range(1, len(result) + 1)
    ]


def test_kmeans_clusters_are_compact_converged_and_ordered_by_price(
    spark, medium_tables, output
):
    columns = ["final_price", "ram_gb", "storage_gb", "cpu_speed"]
    ids, x, y, _ = by_hand.offers(medium_tables, hold_out=False, columns=columns)
    result = to_pandas(
        models.price_segments_kmeans(spark, medium_tables, output.path), "offer_id"
    )
    labels = result.cluster.to_numpy() - 1
    distances = np.square(
        x[:, None] - [x[labels == cluster].mean(axis=0) for cluster in range(4)]
    ).sum(axis=2)
    assert (
        result.index.tolist() == ids.tolist()
        and np.mean(distances.argmin(axis=1) == labels) >= 0.99
    )
    assert distances[np.arange(len(x)), labels].sum() < 0.55 * np.square(x).sum()
    mean_prices = np.bincount(labels, y) / np.bincount(labels)
    assert (np.diff(mean_prices) > 0).all() and output.read_table(
        "segments"
    ).count() == 4
    np.testing.assert_allclose(result.cluster_mean_price, mean_prices[labels])
    np.testing.assert_array_equal(result.cluster_size, np.bincount(labels)[labels])
