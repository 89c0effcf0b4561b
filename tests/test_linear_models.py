"""Tests comparing moment-based linear models and their evaluation with reference fits on row-level data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricewright.models.linear import Lasso, LeastSquares, LinearModel
from pricewright.models.moments import compute_moments_by_group
from pricewright.queries import evaluation, models
from pricewright.queries.inputs import SPECS
from tests import by_hand
from tests.support import INF, NAN, load, to_pandas, make_training_set

TERMS = [*SPECS, "intercept"]


@pytest.mark.parametrize("tables", ["awkward_tables", "flat_tables"])
def test_coefficients_and_test_errors_match_reference(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    _, x, y, is_train = by_hand.offers(data_dir)
    expected = {
        "linear": by_hand.ridge(x[is_train], y[is_train], 0),
        "ridge": by_hand.ridge(x[is_train], y[is_train], 1),
        "lasso": by_hand.elastic_net(x[is_train], y[is_train], 1, 1),
        "elastic_net": by_hand.elastic_net(x[is_train], y[is_train], 1, 0.5),
    }
    fits_df = models.linear_and_ridge_fit(spark, data_dir).union(
        models.lasso_and_elastic_net_fit(spark, data_dir)
    )
    result = to_pandas(fits_df, ["model_name", "term"])
    for name, model in expected.items():
        np.testing.assert_allclose(
            result.loc[name].coefficient[TERMS], model, atol=1e-6
        )
        np.testing.assert_allclose(
            result.loc[name].test_rmse ** 2,
            by_hand.mse(model, x[~is_train], y[~is_train]),
        )


def test_collinear_features_give_minimum_norm_solution(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 80))
    x = np.column_stack([a, 3 * a, b, a - b, np.full(80, 0.1)])
    y = 2 * a - b + noise
    model = LeastSquares().fit(make_training_set(spark, x, y))
    np.testing.assert_allclose(
        [*model.coefficients, model.intercept], by_hand.ridge(x, y, 0), atol=1e-9
    )


def test_fit_is_numerically_stable_with_large_offset_and_mixed_scales(spark):
    x = np.random.default_rng(1).normal(size=(90, 2)) * [1e-4, 1e5] + [0, 1e9]
    train = make_training_set(spark, x, x @ [2e4, 3e-5] + 1e9)
    model = LeastSquares().fit(train)
    assert model.coefficients == pytest.approx([2e4, 3e-5], rel=1e-6)
    assert model.mean_squared_error(compute_moments_by_group(train.rows)[0]) < 1e-9


def test_fit_without_intercept_passes_through_origin(spark):
    x = np.array([[1.0], [2.0], [3.0]])
    y = np.array([3.0, 4.0, 5.0])
    model = LeastSquares(fit_intercept=False).fit(make_training_set(spark, x, y))
    assert [model.intercept, *model.coefficients] == pytest.approx([0, 26 / 14])


def test_lasso_converges_on_one_hot_features(spark):
    rng = np.random.default_rng(2)
    x = np.hstack(
        [np.eye(6)[rng.integers(0, 6, 300)], np.eye(4)[rng.integers(0, 4, 300)]]
    )
    y = x @ rng.normal(0, 100, 10) + rng.normal(size=300)

    def objective(weights):
        return by_hand.mse(weights, x, y) / 2 + 0.1 * np.abs(weights[:-1]).sum()

    model = Lasso(alpha=0.1).fit(make_training_set(spark, x, y))
    optimum = objective(by_hand.elastic_net(x, y, 0.1, 1, sweeps=3000))
    assert objective(np.array([*model.coefficients, model.intercept])) == pytest.approx(
        optimum, rel=1e-9
    )


def test_spec_text_price_model_matches_reference(spark, awkward_tables):
    laptops = (
        load(awkward_tables, "laptops")
        .dropna(subset="price")
        .set_index("laptop_id")
        .sort_index()
    )
    patterns = {
        "ram": r"(\d+)GB",
        "memory": r"(\d+)GB SSD",
        "cpu": r"(\d+(?:\.\d+)?)GHz",
    }
    ram, ssd, cpu = (
        laptops[column].str.extract(pattern)[0].astype(float).fillna(0)
        for column, pattern in patterns.items()
    )
    terms = [
        ram,
        ssd,
        cpu,
        ram * ram,
        ssd * ssd,
        ram * cpu,
        ram / cpu,
        cpu / ram,
        ram + cpu,
        ram - cpu,
        cpu - ram,
    ]
    raw = pd.concat(terms, axis=1, ignore_index=True).replace(INF, NAN)
    is_train = laptops.index % 5 != 0
    x = by_hand.standardise(raw, raw[is_train])
    expected = by_hand.predict(
        by_hand.ridge(x[is_train], laptops.price[is_train].to_numpy()), x
    )
    result = to_pandas(models.spec_text_price_model(spark, awkward_tables), "laptop_id")
    np.testing.assert_allclose(result.predicted_price, expected)
    assert result.split.eq("train").tolist() == is_train.tolist()


def test_cross_validation_over_consecutive_folds(any_size, awkward_tables):
    _, x, y, _ = by_hand.offers(awkward_tables, hold_out=False)
    folds = np.array_split(np.arange(len(y)), 5)
    errors = [
        by_hand.mse(by_hand.ridge(np.delete(x, f, 0), np.delete(y, f)), x[f], y[f])
        for f in folds
    ]
    result = to_pandas(
        evaluation.cross_validation_scores(any_size, awkward_tables), "fold"
    )
    assert result.n_rows.tolist() == [len(fold) for fold in folds]
    np.testing.assert_allclose(result.mse, errors)
    np.testing.assert_allclose(
        result[["mean_mse", "std_mse"]], [[np.mean(errors), np.std(errors)]] * 5
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "flat_tables"])
def test_learning_curve(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    ids, x, y, _ = by_hand.offers(data_dir, hold_out=False)
    result = to_pandas(evaluation.learning_curve(spark, data_dir), "step")
    for step in range(1, 11):
        fold_stats = []
        for fold in range(5):
            is_train, is_test = (ids % 5 != fold) & (
                ids // 5 % 10 < step
            ), ids % 5 == fold
            model = by_hand.ridge(x[is_train], y[is_train])
            fold_stats.append(
                [
                    is_train.sum(),
                    *(
                        by_hand.mse(model, x[mask], y[mask])
                        for mask in (is_train, is_test)
                    ),
                ]
            )
        mean = np.mean(fold_stats, axis=0)
        std = np.std(fold_stats, axis=0)
        np.testing.assert_allclose(
            result.loc[step], [mean[0], mean[1], std[1], mean[2], std[2]]
        )


@pytest.mark.parametrize("width", [100, 300])
def test_wide_model_predictions_match_dot_product(spark, width):
    x = np.random.default_rng(width).normal(size=(5, width))
    weights = np.linspace(-1, 1, width)
    scored_df = LinearModel(2.0, weights.tolist()).transform(
        make_training_set(spark, x, np.zeros(5)).rows
    )
    np.testing.assert_allclose(to_pandas(scored_df, "key").prediction, x @ weights + 2)
