"""Queries that evaluate external models on their recorded predictions and a ridge model by resampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright.evaluation import regression
from pricewright.evaluation.classification import (
    classification_metrics as score_classifiers,
)
from pricewright.evaluation.intervals import (
    bootstrap_intervals,
    interval_coverage,
    residual_intervals,
)
from pricewright.evaluation.validation import CrossValidation, cross_validate
from pricewright.models.linear import Ridge
from pricewright.operators.histograms import histogram
from pricewright.operators.lookup import join_lookup
from pricewright.queries.inputs import KEY_WITHOUT_LAST_DIGIT, build_offer_dataset
from pricewright.runtime import (
    run_concurrently,
    create_small_dataframe,
    checkpoint_with_size,
)
from pricewright.sources.folders import Folder
from pricewright.sources.tables import read_table

MODEL_AND_SPLIT = ("model_name", "split")
TIERS = ("budget", "mid", "premium")


def model_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute all regression metrics per model and split, rank the models and write a comparison table."""
    metrics = regression.regression_metrics(
        _load_scored_quotes(spark, data_dir), MODEL_AND_SPLIT
    )
    report = regression.rank_models(metrics, "model_name", ["split"]).selectExpr(
        *MODEL_AND_SPLIT,
        "n_rows",
        "mse",
        "rmse",
        "mae",
        "max_error",
        *(
            f"round({metric}, 9) AS {metric}"
            for metric in ("r2", "explained_variance", "adjusted_r2")
        ),
        "mape",
        "has_zero_actual",
        "position",
    )
    output = Folder.for_run(spark, "model_evaluation_report", output_dir)
    output.write_table(
        "comparison", regression.pivot_metrics_by_split(report, "model_name")
    )
    return report


def residual_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each model's residuals, test for normality, and write the residuals and their histograms."""
    output = Folder.for_run(spark, "residual_diagnostics", output_dir)
    residuals = _load_scored_quotes(spark, data_dir).selectExpr(
        "*", f"{regression.RESIDUAL} AS residual"
    )
    saved_residuals = output.write_table("residuals", residuals)
    output.write_table(
        "histograms",
        histogram(
            saved_residuals.withColumnRenamed("residual", "value"), MODEL_AND_SPLIT
        ),
    )
    return regression.residual_summary(saved_residuals, MODEL_AND_SPLIT)


def residual_qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each residual with its theoretical normal quantile for a Q-Q plot per model and split."""
    return regression.qq_points(
        _load_scored_quotes(spark, data_dir), "valuation_id", MODEL_AND_SPLIT
    )


def actual_vs_predicted_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of actual and predicted prices per model and split."""
    return regression.compare_distributions(
        _load_scored_quotes(spark, data_dir), MODEL_AND_SPLIT
    )


def error_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each model's absolute, squared and relative errors, and write their histograms."""
    predictions = _load_scored_quotes(spark, data_dir)
    output = Folder.for_run(spark, "error_distribution", output_dir)
    errors = regression.error_values(predictions, MODEL_AND_SPLIT)
    summary, _ = run_concurrently(
        spark,
        lambda: regression.error_summary(predictions, MODEL_AND_SPLIT),
        lambda: output.write_table(
            "histograms", histogram(errors, [*MODEL_AND_SPLIT, "error_type"])
        ),
    )
    return summary


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and one-vs-rest ROC AUC for the price tier classifiers."""
    predictions = (
        read_table(spark, data_dir, "tier_guesses")
        .withColumnsRenamed({"actual_tier": "label", "guessed_tier": "prediction"})
        .dropna(subset=["model_name", "label", "prediction"])
    )
    return score_classifiers(
        predictions, ["model_name"], {tier: f"p_{tier}" for tier in TIERS}
    ).selectExpr(
        "model_name",
        "n_rows",
        "accuracy",
        "f1 AS weighted_f1",
        *(f"roc_aucs[{index}] AS auc_{tier}" for index, tier in enumerate(TIERS)),
        "roc_auc AS macro_auc",
    )


def residual_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual-based 95% prediction intervals, with coverage and mean width per model and split."""
    intervals = residual_intervals(
        _load_scored_quotes(spark, data_dir), MODEL_AND_SPLIT
    )
    return join_lookup(
        intervals,
        checkpoint_with_size(interval_coverage(intervals, MODEL_AND_SPLIT)),
        MODEL_AND_SPLIT,
    ).selectExpr(
        "valuation_id",
        *MODEL_AND_SPLIT,
        "lower",
        "upper",
        "label BETWEEN lower AND upper AS covered",
        "coverage",
        "mean_width",
    )


def bootstrap_prediction_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a 95% interval for each offer's ridge prediction from 1,000 bootstrap refits."""
    train = build_offer_dataset(spark, data_dir, is_test="FALSE").train
    if not train.n_rows:
        return create_small_dataframe(
            spark,
            [],
            "offer_id bigint, predicted_price double, lower double, upper double",
        )
    output = Folder.for_run(spark, "bootstrap_prediction_intervals", output_dir)
    intervals = output.write_table("intervals", bootstrap_intervals(train, Ridge()))
    output.report(**interval_coverage(intervals).first().asDict())
    return intervals.selectExpr(
        "key AS offer_id", "prediction AS predicted_price", "lower", "upper"
    )


def cross_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a ridge price model on five contiguous folds of the offers."""
    train = build_offer_dataset(spark, data_dir, is_test="FALSE").train
    rows = []
    if train.n_rows >= 5:
        scores = cross_validate(train, Ridge(), n_folds=5)
        aggregate_metrics = {
            "mean_mse": scores.held_out.mean,
            "std_mse": scores.held_out.std,
        }
        rows = [
            {"fold": s.fold, "n_rows": s.n_held_out, "mse": s.held_out}
            | aggregate_metrics
            for s in scores.folds
        ]
    return create_small_dataframe(
        spark,
        rows,
        "fold int, n_rows bigint, mse double, mean_mse double, std_mse double",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ridge model's training and validation errors as the training set grows in 10% increments."""
    train = build_offer_dataset(spark, data_dir, is_test="FALSE").train
    validation = CrossValidation(
        train,
        "pmod(key, 5)",
        portion=f"pmod({KEY_WITHOUT_LAST_DIGIT}, 10)",
        n_portions=10,
    )
    return validation.learning_curve(Ridge())


def _load_scored_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    valuations = read_table(spark, data_dir, "valuations")
    return regression.select_scored_rows(
        valuations, "actual_price", "quoted_price", ["valuation_id", *MODEL_AND_SPLIT]
    )
