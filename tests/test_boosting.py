"""Compare gradient boosting on aggregated rows with MLlib's boosting on the original rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from pricewright.jobs.comparison import compare_models, run_leaderboard, split_scores
from pricewright.models import binned
from pricewright.models.classifiers import GradientBoostingClassifier, OneAgainstRest
from pricewright.models.fitted import FittedModel
from pricewright.models.preprocessing import prepare_dataset
from pricewright.models.trees import GradientBoosting, add_dense_vectors
from tests.support import to_pandas, make_training_set


@pytest.fixture(autouse=True)
def always_merged(monkeypatch):
    """Force small inputs through the row aggregation path used for large inputs."""
    monkeypatch.setattr(binned, "_FEWEST_MERGED_ROWS", 0)


def spy_on_fit_row_counts(estimator_cls, monkeypatch):
    """Return a list that records the input row count of each subsequent fit of an MLlib estimator."""
    counts, fit = [], estimator_cls.fit
    monkeypatch.setattr(
        estimator_cls,
        "fit",
        lambda self, df: counts.append(df.count()) or fit(self, df),
    )
    return counts


def make_distinct_features(rng):
    """Generate unique feature rows, about a third of which share the same value for the second feature."""
    return np.column_stack(
        [rng.normal(size=4000), np.maximum(rng.normal(size=4000), -0.4)]
    )


def test_regressor_fits_one_row_per_cell_and_matches_mllib(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = make_distinct_features(rng)
    train = make_training_set(
        spark, x, np.sin(x[:, 0]) + x[:, 1] ** 2 + rng.normal(size=len(x))
    )
    baseline = GBTRegressor(
        featuresCol="_vector",
        maxIter=4,
        maxDepth=3,
        stepSize=0.05,
        minInstancesPerNode=150,
    )
    expected = (
        baseline.fit(add_dense_vectors(train.rows))
        .transform(add_dense_vectors(train.rows))
        .drop("_vector")
    )
    counts = spy_on_fit_row_counts(GBTRegressor, monkeypatch)
    actual = (
        GradientBoosting(n_estimators=4, min_samples_leaf=150)
        .fit(train)
        .transform(train.rows)
    )
    np.testing.assert_allclose(
        to_pandas(actual, "key").prediction, to_pandas(expected, "key").prediction
    )
    assert len(counts) == 1 and counts[0] <= 32 * 32


def test_classifier_fits_one_row_per_cell_and_class_and_matches_mllib(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    x = make_distinct_features(rng)
    train = make_training_set(
        spark, x, (x.sum(axis=1) > rng.normal(size=len(x))).astype(float)
    )
    df = add_dense_vectors(train.rows)
    expected = (
        GBTClassifier(featuresCol="_vector", maxIter=3, maxDepth=3)
        .fit(df)
        .transform(df)
        .orderBy("key")
    )
    counts = spy_on_fit_row_counts(GBTClassifier, monkeypatch)
    actual = to_pandas(
        GradientBoostingClassifier(n_estimators=3).fit(train).transform(train.rows),
        "key",
    )
    np.testing.assert_allclose(
        np.stack(actual.probabilities),
        [row.probability.toArray() for row in expected.collect()],
    )
    assert len(counts) == 2 and max(counts) <= 2 * 32 * 32


def test_classifier_scores_duplicates_once_and_counts_all_rows(any_size, monkeypatch):
    input_df = any_size.range(900).selectExpr(
        "id", "id % 7 AS x", "(id % 7 DIV 3 + int(id % 11 < 3)) % 3 AS y"
    )
    dataset = prepare_dataset(input_df, "id", "y", ["x"], is_test="id % 5 = 0")
    classes = ["a", "b", "c"]
    counts, transform = [], OneAgainstRest.transform
    monkeypatch.setattr(
        OneAgainstRest,
        "transform",
        lambda self, df: counts.append(df.count()) or transform(self, df),
    )
    (result,) = compare_models(
        dataset, {"boosted": GradientBoostingClassifier(n_estimators=1)}, classes
    )
    expected = split_scores(transform(result.model.predictor, dataset.rows), classes)
    assert result.scores == {
        name: pytest.approx(score, rel=1e-12) for name, score in expected.items()
    }
    assert counts == [2 * 7 * 2] and (
        result.scores["n_train"],
        result.scores["n_test"],
    ) == (720, 180)


def test_leaderboard_fits_on_cells_and_saved_best_model_predicts_raw_rows(
    spark, output, monkeypatch
):
    df = spark.range(2000).selectExpr("id", "sqrt(id) AS x", "sin(x / 7) AS label")
    dataset = prepare_dataset(df, "id", "label", ["x"], is_test="id % 5 = 0")
    counts = spy_on_fit_row_counts(GBTRegressor, monkeypatch)
    (result,) = run_leaderboard(dataset, output, ["gradient_boosting"]).collect()
    predictions = to_pandas(
        FittedModel.load(output / "best_model").predict(df.where("id % 5 = 0")), "id"
    )
    assert counts == [32] and result.n_train == 1600 and result.test_r2 > 0.95
    assert (predictions.label - predictions.prediction).abs().mean() == pytest.approx(
        result.test_mae
    )
