"""Tests for fitting, saving and scoring models with high-cardinality categorical columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricewright.models.base import TrainingSet
from pricewright.models.fitted import FittedModel
from pricewright.models.linear import CodedLinearModel, ElasticNet, Ridge
from pricewright.models.preprocessing import PreprocessingOptions, prepare_dataset
from pricewright.models.trees import DecisionTree
from pricewright.queries.models import wide_category_price_model
from tests import by_hand
from tests.support import frame, load, to_pandas, make_training_set


def make_skewed_listings(spark, n_values):
    """Build listings where just over half share one high-priced category and the rest each have a unique category."""
    kind_expr = f"IF(id < {n_values}, format_string('k%04d', id), 'top') AS kind"
    return spark.range(2 * n_values + 1).selectExpr(
        "id", "id % 3 AS x", kind_expr, "x + IF(kind = 'top', 100, 0) AS y"
    )


@pytest.mark.parametrize(
    ("settings", "n_weights"),
    [({"min_category_share": 0.01}, 3), ({"encoding": "label"}, 2), ({}, 5002)],
)
def test_fit_save_and_score_with_high_cardinality_column(
    any_size, output, settings, n_weights
):
    dataset = prepare_dataset(
        make_skewed_listings(any_size, 5000),
        "id",
        "y",
        ["x"],
        ["kind"],
        options=PreprocessingOptions(**settings),
    )
    FittedModel(dataset.preprocessor, Ridge().fit(dataset.train)).save(output)
    model = FittedModel.load(output)
    categories_df = frame(
        output.spark, "id int, kind string", enumerate(["top", None, "k0001", "new"])
    )
    scoring_df = categories_df.selectExpr("*", "1 AS x")
    frequent, imputed, rare, unseen = to_pandas(
        model.predict(scoring_df), "id"
    ).prediction
    assert frequent == imputed > 70 > 30 > max(rare, unseen)
    assert model.importances(output.spark).count() == n_weights


@pytest.mark.parametrize(
    "estimator",
    [ElasticNet(alpha=0.01), Ridge(fit_intercept=False), DecisionTree(max_depth=2)],
)
def test_category_codes_match_dense_one_hot_predictions(spark, output, estimator):
    df = make_skewed_listings(spark, 300)
    dataset = prepare_dataset(
        df, "id", "y", ["x"], ["kind"], options=PreprocessingOptions(drop_first=True)
    )
    assert (dataset.train.width, dataset.train.dense.width) == (2, 301)
    FittedModel(dataset.preprocessor, estimator.fit(dataset.train)).save(output)
    expected = estimator.fit(dataset.train.dense).transform(dataset.train.dense.rows)
    actual = to_pandas(FittedModel.load(output).predict(df), "id").prediction
    np.testing.assert_allclose(actual, to_pandas(expected, "key").prediction, atol=0.01)


def test_importances_are_named_and_ranked_without_collecting_categories(
    any_size, monkeypatch
):
    preprocessor = prepare_dataset(
        make_skewed_listings(any_size, 300), "id", "y", ["x"], ["kind"]
    ).preprocessor
    features = [
        (*feature, index % 7 - 3.0)
        for index, feature in enumerate(preprocessor.written_out_features())
    ]
    model = FittedModel(
        preprocessor,
        CodedLinearModel(0.0, [weight for *_, weight in features], preprocessor.levels),
    )
    dataframe_cls = type(any_size.range(0))

    def collect_without_strings(df, collect=dataframe_cls.collect):
        assert "string" not in dict(df.dtypes).values()
        return collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(dataframe_cls, "collect", collect_without_strings)
        actual = model.importances(any_size)
    ranked = enumerate(
        sorted(features, key=lambda feature: (-feature[2], feature[0])), 1
    )
    assert actual.orderBy("position").collect() == [
        (*feature, position) for position, feature in ranked
    ]


def test_wide_category_price_model_matches_closed_form_ridge(
    spark, medium_tables, output
):
    _, specs, y, is_train = by_hand.offers(medium_tables)
    offers = (
        load(medium_tables, "offers")
        .dropna(subset="final_price")
        .sort_values("offer_id")
    )
    feature_blocks = [specs]
    for column in ("model_id", "shop", "brand", "status"):
        imputed = offers[column].fillna(offers[column][is_train].mode()[0])
        feature_blocks.append(
            pd.get_dummies(
                pd.Categorical(imputed, imputed[is_train].unique())
            ).to_numpy(float)
        )
    x = np.hstack(feature_blocks)
    centred = x - x[is_train].mean(axis=0)
    weights = np.linalg.solve(
        centred[is_train].T @ centred[is_train] + np.eye(x.shape[1]),
        centred[is_train].T @ y[is_train],
    )
    actual = to_pandas(
        wide_category_price_model(spark, medium_tables, output.path), "offer_id"
    )
    np.testing.assert_allclose(
        actual.predicted_price, centred @ weights + y[is_train].mean(), atol=0.1
    )
    assert (
        spark.read.csv((output / "model" / "importances").path, header=True).count()
        == x.shape[1]
        > 1000
    )
    assert output.read_document("report")["test_r2"] > 0.3


def test_high_cardinality_ridge_is_exact_and_scans_input_once(spark):
    rng = np.random.default_rng(3)
    x = np.column_stack(
        [rng.normal(50, 1, 900), rng.integers(-1, 400, 900), rng.integers(-1, 30, 900)]
    )
    y = x @ [3, 0.1, -2] + rng.normal(size=900)
    df = make_training_set(spark, x, y).rows
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = Ridge().fit(
        TrainingSet(df.mapInArrow(count_rows, df.schema), 3, 900, [0, 400, 30])
    )
    dense = np.hstack(
        [x[:, :1], x[:, 1:2] == np.arange(400), x[:, 2:] == np.arange(30)]
    )
    centred = dense - dense.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(431), centred.T @ y)
    np.testing.assert_allclose(model.coefficients, weights, atol=1e-8)
    assert (
        model.intercept == pytest.approx(y.mean() - dense.mean(axis=0) @ weights)
        and rows_read.value == 900
    )
