"""Validate reports, features and their output tables against pandas, independently of the SQL versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pricewright.queries import cleaning, evaluation, exploration, features
from pricewright.queries.inputs import SPECS_AND_PRICE
from tests.support import load, to_pandas

GROUP = ["model_name", "split"]


@pytest.fixture(scope="module")
def quotes(small_tables):
    valid = load(small_tables, "valuations").dropna(
        subset=[*GROUP, "actual_price", "quoted_price"]
    )
    return (
        valid.assign(residual=valid.actual_price - valid.quoted_price)
        .set_index("valuation_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def offers(small_tables):
    return load(small_tables, "offers").set_index("offer_id").sort_index()


@pytest.fixture(scope="module")
def trials(medium_tables):
    table = (
        pd.read_parquet(f"{medium_tables}/search_trials.parquet")
        .set_index("trial_id")
        .sort_index()
    )
    errors = [
        -np.mean(scores) if scores is not None and len(scores) else np.nan
        for scores in table.test_scores
    ]
    params = pd.DataFrame(
        [trial_params or {} for trial_params in table.params], table.index
    )
    return table.assign(error=errors).join(params)


def test_spearman_uses_average_rank_for_ties(spark, small_tables, offers):
    expected = offers[list(SPECS_AND_PRICE)].corr("spearman")
    actual = exploration.spearman_correlation_matrix(spark, small_tables).collect()
    assert [row["corr"] for row in actual] == pytest.approx(
        [expected[row.column_a][row.column_b] for row in actual]
    )


def test_roc_auc_matches_pairwise_ranking_probability(spark, medium_tables):
    predictions = load(medium_tables, "tier_guesses").dropna(
        subset=["model_name", "actual_tier", "guessed_tier"]
    )
    actual = to_pandas(
        evaluation.classification_metrics(spark, medium_tables), "model_name"
    )
    for name, rows in predictions.groupby("model_name"):
        for tier in evaluation.TIERS:
            is_positive = rows.actual_tier.eq(tier)
            pos, neg = (
                rows[f"p_{tier}"][mask].dropna().to_numpy()
                for mask in (is_positive, ~is_positive)
            )
            assert actual[f"auc_{tier}"][name] == pytest.approx(
                (np.sign(pos[:, None] - neg).mean() + 1) / 2
            )


def test_residual_intervals_use_group_standard_deviation(spark, small_tables, quotes):
    margin = 1.959963984540054 * quotes.groupby(GROUP).residual.transform("std", ddof=0)
    actual = to_pandas(
        evaluation.residual_prediction_intervals(spark, small_tables), "valuation_id"
    )
    np.testing.assert_allclose(actual.lower, quotes.quoted_price - margin)
    np.testing.assert_allclose(actual.mean_width, 2 * margin, atol=1e-9)
    covered = quotes.assign(covered=quotes.residual.abs() <= margin)
    np.testing.assert_allclose(
        actual.coverage, covered.groupby(GROUP).covered.transform("mean")
    )


def test_error_distribution_computes_percentiles_and_histograms(
    spark, small_tables, quotes, output
):
    errors = quotes.assign(error=quotes.residual.abs()).groupby(GROUP).error
    summary = evaluation.error_distribution(spark, small_tables, output.path)
    actual = to_pandas(summary.where("error_type = 'absolute'"), GROUP)
    np.testing.assert_allclose(
        actual[["median", "p90", "p95"]], errors.quantile([0.5, 0.9, 0.95]).unstack()
    )
    assert_histograms(
        output.read_table("histograms").where("error_type = 'absolute'"), errors
    )


def test_residual_diagnostics_writes_residuals_and_histograms(
    spark, small_tables, quotes, output
):
    evaluation.residual_diagnostics(spark, small_tables, output.path)
    np.testing.assert_allclose(
        to_pandas(output.read_table("residuals"), "valuation_id").residual,
        quotes.residual,
    )
    assert_histograms(output.read_table("histograms"), quotes.groupby(GROUP).residual)


def assert_histograms(histograms_df, groups):
    expected = np.concatenate([np.histogram(values, 30)[0] for _, values in groups])
    np.testing.assert_array_equal(
        to_pandas(histograms_df, [*GROUP, "bin"]).n_values, expected
    )


def test_model_comparison_pivots_metrics_by_split(spark, small_tables, quotes, output):
    evaluation.model_evaluation_report(spark, small_tables, output.path)
    expected = (
        quotes.assign(error=quotes.residual.abs()).groupby(GROUP).error.mean().unstack()
    )
    actual = to_pandas(output.read_table("comparison"), "model_name")
    np.testing.assert_allclose(
        actual[["test_mae", "train_mae"]], expected[["test", "train"]]
    )


def test_spec_flags_ignore_case_and_nulls(spark, small_tables):
    screens = (
        load(small_tables, "laptops")
        .sort_values("laptop_id")
        .screenresolution.fillna("")
        .str.lower()
    )
    actual = to_pandas(features.spec_text_extraction(spark, small_tables), "laptop_id")
    for keyword in ("touch", "ips"):
        assert (
            actual[f"is_{keyword}"].tolist()
            == screens.str.contains(keyword).astype(int).tolist()
        )


def test_cyclical_time_features_use_sin_cos_encoding(spark, small_tables, offers):
    actual = to_pandas(features.time_features(spark, small_tables), "offer_id")
    for part, period in {"month": 12, "dayofweek": 7, "hour": 24}.items():
        angle = 2 * np.pi * getattr(offers.listed_at.dt, part) / period
        np.testing.assert_allclose(
            actual[[f"{part}_sin", f"{part}_cos"]].T,
            [np.sin(angle), np.cos(angle)],
            atol=1e-8,
        )


def test_dedup_writes_first_occurrence_with_all_columns(
    spark, small_tables, offers, output
):
    cleaning.dedup_keep_first(spark, small_tables, output.path)
    actual = to_pandas(output.read_table("kept"), "offer_id")
    pd.testing.assert_frame_equal(
        actual[offers.columns], offers.drop_duplicates(), check_dtype=False
    )
    assert actual.n_copies.sum() == len(offers) > len(actual)


def test_auto_feature_build_adds_features_and_merges_rare_categories(
    spark, small_tables, offers, output
):
    features.auto_feature_build(spark, small_tables, output.path)
    actual = to_pandas(output.read_table("engineered"), "offer_id")
    np.testing.assert_allclose(
        actual.ram_gb_to_screen_ratio, offers.ram_gb / offers.screen
    )
    for column in ("brand", "gpu"):
        is_rare = offers[column].map(offers[column].value_counts()) < len(offers) / 100
        assert (
            actual[column].fillna("").tolist()
            == offers[column].mask(is_rare, "Other").fillna("").tolist()
        )
    assert actual.shop.nunique() == offers.shop.nunique()


def test_chart_data_applies_per_request_settings(spark, small_tables, offers, output):
    actual = to_pandas(
        exploration.configured_chart_data(spark, small_tables, output.path),
        ["request_no", "position"],
    )
    prices = offers.final_price.dropna()
    series = offers.dropna(subset="listed_at").set_index("listed_at").final_price
    np.testing.assert_allclose(
        actual.value[1], np.linspace(prices.min(), prices.max(), 2001)[:-1]
    )
    np.testing.assert_allclose(
        actual.value[2], 100 * offers.shop.value_counts()[:25] / len(offers)
    )
    assert (
        actual.label[3].tolist()
        == offers.groupby("shop").final_price.mean().nlargest(15).index.tolist()
    )
    assert actual.value[4, 1] == pytest.approx(
        offers[["ram_gb", "final_price"]].corr("spearman").iloc[0, 1]
    )
    for request_no, rule in ((5, "W"), (6, "10D")):
        means = series.resample(rule).mean()
        assert (
            actual.label[request_no].tolist()
            == means.index.strftime("%Y-%m-%d").tolist()
        )
        np.testing.assert_allclose(actual.value[request_no], means)
    assert (
        actual.n_rows[1].sum() == len(prices)
        and output.read_document("requests")[0]["settings"]["bins"] == 2000
    )
