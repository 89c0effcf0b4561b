"""Single-model queries, each fitted on the training set of the fixed holdout split."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_number
from pricewright.jobs.comparison import save_with_importances, split_scores
from pricewright.models.adaboost import AdaBoost
from pricewright.models.base import Estimator, Predictor
from pricewright.models.classifiers import (
    LogisticRegression,
    class_index,
    has_multiple_classes,
)
from pricewright.models.clustering import fit_segments
from pricewright.models.fitted import FittedModel
from pricewright.models.linear import (
    ElasticNet,
    Lasso,
    LeastSquares,
    LinearEstimator,
    LinearModel,
    Ridge,
)
from pricewright.models.moments import compute_moments_by_group
from pricewright.models.neighbours import NearestNeighbours
from pricewright.models.neural import NeuralNetwork
from pricewright.models.preprocessing import Dataset, prepare_dataset
from pricewright.models.support_vector import SupportVectorRegression
from pricewright.models.trees import DecisionTree, GradientBoosting, RandomForest
from pricewright.operators.features import (
    build_interaction_features,
    build_power_features,
)
from pricewright.operators.frames import with_expressions
from pricewright.operators.splitting import split_name_expr
from pricewright.queries.features import SPEC_TEXT_FEATURES
from pricewright.queries.inputs import (
    PRICE,
    SPECS,
    SPECS_AND_PRICE,
    LAPTOP_TEST_CONDITION,
    OFFER_TEST_CONDITION,
    build_laptop_dataset,
    build_offer_dataset,
)
from pricewright.runtime import run_concurrently, create_small_dataframe
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table


def linear_and_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of least-squares and ridge regressions of price on specs."""
    return _fit_and_report_coefficients(
        build_offer_dataset(spark, data_dir),
        {"linear": LeastSquares(), "ridge": Ridge()},
    )


def lasso_and_elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test RMSE of lasso and elastic-net regressions of price on specs."""
    return _fit_and_report_coefficients(
        build_offer_dataset(spark, data_dir),
        {"lasso": Lasso(), "elastic_net": ElasticNet()},
    )


def spec_text_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict laptop prices with ridge regression on parsed spec values, plus squared and interaction terms."""
    laptops = read_table(spark, data_dir, "laptops")
    spec_exprs = {
        name: SPEC_TEXT_FEATURES[name] for name in ("ram_gb", "ssd_gb", "cpu_ghz")
    }
    specs_df = with_expressions(laptops, spec_exprs)
    derived_exprs = build_power_features(
        specs_df, ["ram_gb", "ssd_gb"]
    ) | build_interaction_features(specs_df, [("ram_gb", "cpu_ghz")])
    label = as_number(laptops, "price")
    features = [*spec_exprs, *derived_exprs]
    dataset = prepare_dataset(
        laptops,
        "laptop_id",
        label,
        features,
        is_test=LAPTOP_TEST_CONDITION,
        derived=[spec_exprs, derived_exprs],
    )
    predictions_df = _add_predictions(dataset, _fit(dataset, Ridge()))
    return predictions_df.selectExpr(
        "key AS laptop_id", "split", "prediction AS predicted_price"
    )


def wide_category_price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict offer prices with a ridge regression that has one coefficient per laptop model and per shop.

    The model is saved with its named coefficients, then reloaded to generate the predictions.
    """
    offers = read_table(spark, data_dir, "offers")
    output = Folder.for_run(spark, "wide_category_price_model", output_dir)
    price_expr = as_number(offers, PRICE)
    dataset = prepare_dataset(
        offers,
        "offer_id",
        price_expr,
        SPECS,
        ["model_id", "shop", "brand", "status"],
        OFFER_TEST_CONDITION,
    )
    if not (ridge := _fit(dataset, Ridge())):
        return _write_and_evaluate_predictions(_add_predictions(dataset, None), output)
    save_with_importances(FittedModel(dataset.preprocessor, ridge), output / "model")
    model = FittedModel.load(output / "model")
    passthrough_exprs = {
        "key": "offer_id",
        "split": split_name_expr(OFFER_TEST_CONDITION),
        "label": price_expr,
    }
    features_df = model.preprocessor.transform(
        offers.filter(f"{price_expr} IS NOT NULL"), passthrough_exprs
    )
    return _write_and_evaluate_predictions(
        model.predictor.transform(features_df), output
    )


def decision_tree_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with one regression tree of depth 10."""
    return _predict_offers(
        data_dir,
        DecisionTree(),
        Folder.for_run(spark, "decision_tree_regression", output_dir),
    )


def random_forest_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with a random forest of 100 trees."""
    return _predict_offers(
        data_dir,
        RandomForest(),
        Folder.for_run(spark, "random_forest_regression", output_dir),
    )


def gradient_boosting_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with 100 gradient-boosted trees of depth 3."""
    output = Folder.for_run(spark, "gradient_boosting_regression", output_dir)
    return _predict_offers(data_dir, GradientBoosting(), output)


def adaboost_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with an AdaBoost ensemble of up to 100 trees."""
    dataset = build_offer_dataset(spark, data_dir).spread_out()
    model = _fit(dataset, AdaBoost())
    predictions_df = _write_and_evaluate_predictions(
        _add_predictions(dataset, model),
        Folder.for_run(spark, "adaboost_regression", output_dir),
    )
    return predictions_df.selectExpr(
        "*", f"{len(model.trees) if model else 0} AS n_trees"
    )


def mlp_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with a neural network of 100 hidden units."""
    return _predict_offers(
        data_dir, NeuralNetwork(), Folder.for_run(spark, "mlp_regression", output_dir)
    )


def svr_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every offer's price with support vector regression, whose loss is robust to price outliers."""
    return _predict_offers(
        data_dir,
        SupportVectorRegression(),
        Folder.for_run(spark, "svr_regression", output_dir),
    )


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test offer's price as the mean of its five nearest training offers, using exact search."""
    return _predict_knn_prices(
        build_offer_dataset(spark, data_dir), NearestNeighbours()
    )


def knn_regression_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test offer's price from five approximate nearest neighbours, searching fewer cells."""
    return _predict_knn_prices(
        build_offer_dataset(spark, data_dir), NearestNeighbours(reach=0.5)
    )


def logistic_status_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression of refurbished vs. new on specs and price; return coefficients and test log loss."""
    offers = read_table(spark, data_dir, "offers")
    classes = ["New", "Refurbished"]
    dataset = prepare_dataset(
        offers,
        "offer_id",
        class_index(offers, "status", classes),
        SPECS_AND_PRICE,
        is_test=OFFER_TEST_CONDITION,
    )
    schema = "term string, coefficient double, test_log_loss double"
    if not has_multiple_classes(dataset.train):
        return create_small_dataframe(spark, [], schema)
    model = LogisticRegression().fit(dataset.train)
    metrics, (test_log_loss,) = run_concurrently(
        spark,
        lambda: split_scores(model.transform(dataset.rows), classes),
        dataset.test.selectExpr(f"avg({model.log_loss}) AS loss").first,
    )
    Folder.for_run(spark, "logistic_status_classifier", output_dir).report(**metrics)
    coefficients = dict(
        zip(SPECS_AND_PRICE, model.coefficients[1]), intercept=model.intercepts[1]
    )
    rows = (
        {"term": term, "coefficient": value, "test_log_loss": test_log_loss}
        for term, value in coefficients.items()
    )
    return create_small_dataframe(spark, rows, schema)


def feature_importance_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the catalogue features, including one-hot features, by random forest importance."""
    importances_df = _compute_feature_importances(
        build_laptop_dataset(spark, data_dir), RandomForest()
    )
    ranking_df = importances_df.selectExpr("*", "position <= 20 AS in_top_20")
    Folder.for_run(spark, "feature_importance_ranking", output_dir).write_csv(
        "importances", ranking_df
    )
    return ranking_df


def linear_feature_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue ridge model's coefficients for features such as manufacturer, type, RAM and OS."""
    return _compute_feature_importances(
        build_laptop_dataset(spark, data_dir), Ridge()
    ).withColumnRenamed("importance", "coefficient")


def price_segments_kmeans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster offers into four segments with k-means on price and main specs, numbered by ascending price."""
    offers = read_table(spark, data_dir, "offers")
    features = [PRICE, "ram_gb", "storage_gb", "cpu_speed"]
    segments = fit_segments(
        prepare_dataset(offers, "offer_id", as_number(offers, PRICE), features)
    )
    Folder.for_run(spark, "price_segments_kmeans", output_dir).write_table(
        "segments", segments.summary
    )
    return segments.members.toDF(
        "offer_id", "cluster", "cluster_size", "cluster_mean_price"
    )


def _fit_and_report_coefficients(
    dataset: Dataset, estimators: Mapping[str, LinearEstimator]
) -> DataFrame:
    """Fit and evaluate all estimators from train and test moments computed in a single pass."""
    moments_by_split = compute_moments_by_group(dataset.rows, "split = 'test'")
    train_moments = moments_by_split.get(0)
    test_moments = moments_by_split.get(1)
    schema = "model_name string, term string, coefficient double, test_rmse double"
    if train_moments is None:
        return create_small_dataframe(dataset.train.spark, [], schema)
    rows = []
    for name, estimator in estimators.items():
        model = estimator.solve(train_moments)
        model_fields = {
            "model_name": name,
            "test_rmse": (
                math.sqrt(model.mean_squared_error(test_moments))
                if test_moments
                else None
            ),
        }
        coefficients = dict(
            zip(dataset.preprocessor.feature_names, model.coefficients),
            intercept=model.intercept,
        )
        rows += [
            model_fields | {"term": term, "coefficient": value}
            for term, value in coefficients.items()
        ]
    return create_small_dataframe(dataset.train.spark, rows, schema)


def _compute_feature_importances(dataset: Dataset, estimator: Estimator) -> DataFrame:
    """Fit the estimator and return ranked feature importances, all zero if the training set is empty."""
    predictor = _fit(dataset, estimator) or LinearModel(
        0.0, [0.0] * dataset.train.width
    )
    return FittedModel(dataset.preprocessor, predictor).importances(dataset.train.spark)


def _fit(dataset: Dataset, estimator: Estimator) -> Predictor | None:
    return estimator.fit(dataset.train) if dataset.train.n_rows else None


def _add_predictions(dataset: Dataset, model: Predictor | None) -> DataFrame:
    """Add a prediction column to all rows. Predictions are null if no model was fitted."""
    return (
        model.transform(dataset.rows)
        if model
        else dataset.rows.selectExpr("*", "double(NULL) AS prediction")
    )


def _predict_offers(data_dir: str, estimator: Estimator, output: Folder) -> DataFrame:
    dataset = build_offer_dataset(output.spark, data_dir).spread_out()
    return _write_and_evaluate_predictions(
        _add_predictions(dataset, _fit(dataset, estimator)), output
    )


def _write_and_evaluate_predictions(
    predictions_df: DataFrame, output: Folder
) -> DataFrame:
    """Write the predictions, then report train and test metrics from the saved table to avoid recomputation."""
    saved_df = output.write_table("predictions", predictions_df.drop("features"))
    output.report(**split_scores(saved_df))
    return saved_df.selectExpr(
        "key AS offer_id", "split", "prediction AS predicted_price"
    )


def _predict_knn_prices(dataset: Dataset, estimator: NearestNeighbours) -> DataFrame:
    column_types = {
        "offer_id": "bigint",
        "neighbour_ids": "array<bigint>",
        "predicted_price": "double",
        "radius": "double",
    }
    if not dataset.train.n_rows:
        return create_small_dataframe(
            dataset.train.spark, [], ", ".join(map(" ".join, column_types.items()))
        )
    neighbours_df = estimator.fit(dataset.train).with_neighbours(dataset.test)
    return neighbours_df.select("key", "neighbour_keys", "prediction", "radius").toDF(
        *column_types
    )
