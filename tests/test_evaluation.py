from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pytest

from pricewright.evaluation.intervals import bootstrap_intervals
from pricewright.evaluation.regression import residual_summary
from pricewright.functions.normal import normal_quantile
from pricewright.models.trees import DecisionTree
from pricewright.operators.frames import apply_stages
from pricewright.queries.evaluation import (
    bootstrap_prediction_intervals,
    residual_qq_points,
)
from tests import by_hand
from tests.support import (
    assert_same_rows,
    frame,
    load,
    read_json,
    to_pandas,
    make_training_set,
)


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.07, 0.08, 0.5, 0.9, 0.975, 1 - 1e-12]
    actual = (
        apply_stages(
            frame(spark, "p double", zip(probabilities)), normal_quantile("p", "z")
        )
        .select("p", "z")
        .collect()
    )
    assert_same_rows(
        actual, [(p, NormalDist().inv_cdf(p)) for p in probabilities], tolerance=1e-13
    )


def test_qq_points_match_sorted_residuals(any_size, awkward_tables):
    quotes = load(awkward_tables, "valuations").drop(columns="valued_at").dropna()
    quotes = quotes.assign(
        residual=quotes.actual_price - quotes.quoted_price
    ).sort_values(["residual", "valuation_id"])
    expected = []
    for (model, split), group in quotes.groupby(["model_name", "split"]):
        n = len(group)
        for i, row in enumerate(group.itertuples(), 1):
            probability = {1: 1 - 0.5 ** (1 / n), n: 0.5 ** (1 / n)}.get(
                i, (i - 0.3175) / (n + 0.365)
            )
            expected.append(
                (
                    row.valuation_id,
                    model,
                    split,
                    i,
                    row.residual,
                    NormalDist().inv_cdf(probability),
                )
            )
    assert_same_rows(residual_qq_points(any_size, awkward_tables).collect(), expected)


def test_normality_check_rejects_five_percent_of_normal_and_all_skewed_samples(spark):
    def compute_pass_rate(noise_expr):
        scored_df = spark.range(200_000).selectExpr(
            "id % 1000 AS sample", f"{noise_expr} AS label", "0D AS prediction"
        )
        return (
            residual_summary(scored_df, ["sample"])
            .selectExpr("avg(int(is_normal))")
            .first()[0]
        )

    assert compute_pass_rate("randn(1)") == pytest.approx(0.95, abs=0.025)
    assert compute_pass_rate("exp(randn(1))") == 0


def test_bootstrap_intervals_match_row_resampling(spark, small_tables, tmp_path):
    _, x, y, _ = by_hand.offers(small_tables, hold_out=False)
    draws = np.random.default_rng(0).integers(0, len(y), (4000, len(y)))
    lower, upper = np.quantile(
        [by_hand.predict(by_hand.ridge(x[d], y[d]), x) for d in draws],
        [0.025, 0.975],
        axis=0,
    )
    actual = to_pandas(
        bootstrap_prediction_intervals(spark, small_tables, str(tmp_path)), "offer_id"
    )
    np.testing.assert_allclose(
        actual.predicted_price, by_hand.predict(by_hand.ridge(x, y), x)
    )
    bound_error = np.maximum((actual.lower - lower).abs(), (actual.upper - upper).abs())
    assert np.mean(bound_error <= 0.15 * (upper - lower)) >= 0.95
    assert actual.groupby([*x.T])[["lower", "upper"]].nunique().eq(1).all().all()
    assert read_json(tmp_path / "report.json")["mean_width"] == pytest.approx(
        (actual.upper - actual.lower).mean()
    )


def test_bootstrap_intervals_support_arbitrary_estimators(spark):
    x = np.repeat([[0.0], [1.0]], 100, axis=0)
    train = make_training_set(
        spark, x, 10 * x[:, 0] + np.random.default_rng(0).normal(size=200)
    )
    actual = to_pandas(
        bootstrap_intervals(train, DecisionTree(max_depth=1), n_resamples=6), "key"
    )
    assert len(actual) == 200 and (actual.upper - actual.lower).between(0.02, 1).all()
