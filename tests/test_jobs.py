"""End-to-end tests for the training, leaderboard and scoring jobs."""

from __future__ import annotations

import json

import numpy as np
import pytest

from pricewright.__main__ import main
from pricewright.jobs.comparison import run_leaderboard
from pricewright.jobs.scoring import score_table
from pricewright.models.fitted import FittedModel
from pricewright.queries import runs
from pricewright.queries.inputs import build_offer_dataset, publish_price_model
from pricewright.queries.models import linear_feature_effects
from pricewright.sources.tables import read_table
from tests import by_hand
from tests.support import assert_same_rows, load, to_pandas


@pytest.fixture(scope="module")
def laptop_prices(medium_tables):
    """Return the laptop prices for the training and test splits."""
    laptops = load(medium_tables, "laptops").dropna(subset="price")
    return (
        laptops.price[laptops.laptop_id % 5 != 0],
        laptops.price[laptops.laptop_id % 5 == 0],
    )


def compute_saved_model_rmse(model_dir, data_dir):
    test_df = read_table(model_dir.spark, data_dir, "laptops").where(
        "laptop_id % 5 = 0 AND NOT isnan(price)"
    )
    return (
        FittedModel.load(model_dir)
        .predict(test_df)
        .selectExpr("sqrt(avg(pow(price - prediction, 2)))")
        .first()[0]
    )


def test_training_saves_best_of_five_models(
    spark, medium_tables, laptop_prices, output, tmp_path
):
    result = to_pandas(
        runs.price_training_run(spark, medium_tables, output.path), "model_name"
    )
    train, test = laptop_prices
    assert (
        len(result) == 5
        and result[["n_train", "n_test"]].eq([len(train), len(test)]).all().all()
    )
    assert (result.test_mae < 0.7 * (test - train.mean()).abs().mean()).all()
    assert result.train_rmse["linear"] <= result.train_rmse[["ridge", "lasso"]].min()
    (best_name,) = result.index[result.is_best]
    assert best_name == result.test_r2.idxmax()
    assert compute_saved_model_rmse(
        output / "best_model", medium_tables
    ) == pytest.approx(result.test_rmse[best_name])
    assert (
        "inches^2" in FittedModel.load(output / "best_model").preprocessor.feature_names
    )
    for artifact in (
        "exploration/target_histogram",
        "results",
        "predictions/lasso",
        "importances/random_forest",
    ):
        assert (tmp_path / artifact / "_SUCCESS").exists()


def test_tuning_refits_and_saves_top_three_models(
    spark, medium_tables, laptop_prices, output
):
    result = to_pandas(
        runs.price_tuning_run(spark, medium_tables, output.path), "base_rank"
    )
    train, test = laptop_prices
    assert (
        result.index.tolist() == [1, 2, 3]
        and result.base_test_r2.is_monotonic_decreasing
    )
    assert (result.test_mae < 0.7 * (test - train.mean()).abs().mean()).all()
    assert output.read_table("trials").count() == result.n_settings.sum()
    for row in result.itertuples():
        assert json.loads(row.best_params)
        assert compute_saved_model_rmse(
            output / "tuned_models" / row.model_name, medium_tables
        ) == pytest.approx(row.test_rmse)


def test_leaderboard_ranks_eight_models(spark, medium_tables):
    result = to_pandas(runs.model_leaderboard(spark, medium_tables), "position")
    _, x, y, is_train = by_hand.offers(medium_tables)
    assert (
        result.index.tolist() == list(range(1, 9))
        and result.test_r2.is_monotonic_decreasing
    )
    assert (
        result.test_mae < 0.65 * np.abs(y[~is_train] - y[is_train].mean()).mean()
    ).all()
    expected_rmse = (
        by_hand.mse(
            by_hand.ridge(x[is_train], y[is_train], 0), x[~is_train], y[~is_train]
        )
        ** 0.5
    )
    assert result.set_index("model_name").test_rmse[
        "linear_regression"
    ] == pytest.approx(expected_rmse)


def test_leaderboard_selects_models_by_name(spark, small_tables, output):
    dataset = build_offer_dataset(spark, small_tables)
    result = run_leaderboard(dataset, output, ["ridge", "lasso"])
    assert {row.model_name for row in result.collect()} == {"ridge", "lasso"}
    with pytest.raises(ValueError, match="model must be one of"):
        run_leaderboard(dataset, output, ["crystal_ball"])


@pytest.mark.parametrize("tables", ["awkward_tables", "flat_tables"])
def test_saved_model_scores_every_request(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    expected = by_hand.predict_request_prices(data_dir)[
        ["request_id", "predicted_price"]
    ].itertuples(index=False)
    assert_same_rows(
        runs.batch_price_scoring(spark, data_dir).drop("listing_id").collect(), expected
    )


def test_uploaded_laptops_are_scored_like_requests(spark, awkward_tables, output):
    result = to_pandas(
        runs.uploaded_laptop_pricing(spark, awkward_tables, output.path),
        ["file_id", "line_no"],
    )
    valid_lines = to_pandas(
        output.read_table("lines").where("status = 'ok'"), ["file_id", "line_no"]
    )
    expected = by_hand.predict_request_prices(awkward_tables, valid_lines)
    assert len(result) == len(valid_lines) > 100
    np.testing.assert_allclose(result.predicted_price, expected.predicted_price)
    np.testing.assert_allclose(
        result.premium, expected.price - expected.predicted_price
    )


def test_feature_effects_match_predicted_price_differences(spark, awkward_tables):
    effects = to_pandas(
        linear_feature_effects(spark, awkward_tables), "feature"
    ).coefficient
    ram_variants = (
        load(awkward_tables, "new_laptops").iloc[[0, 0]].assign(ram=["8GB", "16GB"])
    )
    price_8gb, price_16gb = by_hand.predict_request_prices(
        awkward_tables, ram_variants
    ).predicted_price
    assert effects["ram_16GB"] - effects["ram_8GB"] == pytest.approx(
        price_16gb - price_8gb
    )


def test_scoring_writes_nothing_when_model_or_columns_are_missing(
    spark, small_tables, output, tmp_path
):
    requests = read_table(spark, small_tables, "new_laptops")
    scores_path = tmp_path / "scores"
    with pytest.raises(FileNotFoundError):
        score_table(spark, requests, (output / "model").path, str(scores_path))
    model_dir = publish_price_model(spark, small_tables, output)
    with pytest.raises(ValueError, match="no column ram"):
        score_table(spark, requests.drop("ram"), model_dir.path, str(scores_path))
    assert not scores_path.exists()


def test_cli_trains_on_one_csv_and_scores_another(spark, output, tmp_path):
    # Synthetic catalogue where price is an exact linear function of RAM and maker.
    lines = [
        f"{n},{'AB'[n % 2]},{4 + n % 7},{100 * (4 + n % 7) + 50 * (n % 2)}"
        for n in range(60)
    ]
    (tmp_path / "train.csv").write_text("\n".join([",Maker,Ram GB,Price", *lines]))
    (tmp_path / "new.csv").write_text("RAM GB,MAKER\n5,B\n")
    main(
        f"train --input {tmp_path}/train.csv --output {tmp_path}/run --target Price --models linear lasso".split()
    )
    model_dir = tmp_path / "run" / "best_model"
    main(
        f"score --input {tmp_path}/new.csv --model {model_dir} --output {tmp_path} --include-inputs".split()
    )
    assert_same_rows(output.read_table("predictions").collect(), [(5, "B", 550.0)])
    assert (
        output.read_table("run/predictions/linear").where("split = 'test'").count()
        == 12
    )


def test_stratified_training_run_preserves_company_proportions(
    spark, small_tables, output
):
    result = to_pandas(
        runs.stratified_training_run(spark, small_tables, output.path), "laptop_id"
    )
    is_test = result.split.eq("test")
    assert is_test.sum() == np.ceil(len(result) / 5)
    by_company = is_test.groupby(result.company, dropna=False)
    assert ((by_company.sum() - by_company.size() * is_test.mean()).abs() < 1).all()
    laptops = spark.read.parquet(f"{small_tables}/laptops.parquet")
    rescored = to_pandas(
        FittedModel.load(output / "best_model").predict(laptops), "laptop_id"
    )
    np.testing.assert_allclose(
        result.predicted_price, rescored.prediction[result.index]
    )
    assert result.predicted_price[~is_test].mean() == pytest.approx(
        rescored.price[result.index[~is_test]].mean()
    )


def test_multiline_csv_record_gets_one_prediction(spark, small_tables, output):
    request_df = (
        spark.read.parquet(f"{small_tables}/new_laptops.parquet").limit(1).drop("cpu")
    )
    output.write_csv(
        "requests", request_df.selectExpr("*", "concat('Core', chr(10), 'i5') AS cpu")
    )
    model_dir = publish_price_model(spark, small_tables, output)
    assert (
        score_table(
            spark, (output / "requests").path, model_dir.path, output.path
        ).count()
        == 1
    )
