"""Train several models on one dataset and compare their scores."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pricewright.evaluation.classification import classification_metrics
from pricewright.evaluation.regression import RESIDUAL, as_loss, regression_metrics
from pricewright.models.base import Estimator
from pricewright.models.batches import group_labels_by_features
from pricewright.models.catalog import REGRESSORS, select_estimators
from pricewright.models.fitted import FittedModel
from pricewright.models.linear import ElasticNet, Lasso, LeastSquares
from pricewright.models.preprocessing import Dataset
from pricewright.operators.frames import aggregate
from pricewright.runtime import (
    JOB_ERRORS,
    checkpoint,
    describe_error,
    map_concurrently,
    create_small_dataframe,
    ensure_parallelism,
    checkpoint_with_size,
)
from pricewright.sources.folders import Folder, sanitize_path_component

LEADERBOARD: Mapping[str, Estimator] = {
    "linear_regression": LeastSquares(),
    "lasso": Lasso(alpha=0.1),
    "elastic_net": ElasticNet(alpha=0.1),
    **select_estimators(
        ["ridge", "decision_tree", "random_forest", "gradient_boosting", "knn"]
    ),
}
HEADLINE_METRICS = ("rmse", "mae", "r2")


@dataclass(frozen=True)
class ModelResult:
    """A trained model and its scores, such as `n_test` and `test_rmse`, or the `error` if it failed."""

    name: str
    model: FittedModel | None = None
    scores: Mapping[str, float | None] = field(default_factory=dict)
    train_seconds: float | None = None
    error: str | None = None

    def loss(self, metric: str) -> float:
        """Return the test metric as a loss (lower is better). A failed model has the worst loss."""
        return as_loss(metric, self.scores.get(f"test_{metric}"))


def split_scores(
    scored_df: DataFrame, classes: Sequence[str] | None = None, weight_expr: str = "1"
) -> dict[str, float | None]:
    """Return `n_train`, `n_test` and every metric as `train_<metric>` and `test_<metric>`.

    When `classes` is given, each row is weighted by the SQL expression `weight_expr`.
    """
    if classes:
        # In binary classification both classes have the same AUC, so one curve is enough.
        class_indices = [1] if len(classes) == 2 else range(len(classes))
        probability_exprs = {
            index: f"get(probabilities, {index})" for index in class_indices
        }
        metrics = classification_metrics(
            checkpoint(scored_df.drop("key", "features")),
            ["split"],
            probability_exprs,
            weight_expr,
        )
    else:
        metrics = regression_metrics(scored_df, ["split"])
    scores = {"n_train": 0, "n_test": 0}
    for split, n_rows, *values in metrics.collect():
        scores[f"n_{split}"] = n_rows
        scores |= {
            f"{split}_{name}": value for name, value in zip(metrics.columns[2:], values)
        }
    return scores


def compare_models(
    dataset: Dataset,
    estimators: Mapping[str, Estimator],
    classes: Sequence[str] | None = None,
    predictions: Folder | None = None,
    keep_going: bool = False,
    merge_equal: bool = False,
) -> list[ModelResult]:
    """Train the estimators concurrently and evaluate each on both splits. Pass `classes` for classification.

    If `predictions` is given, each model's labels, predictions and residuals are written there. With
    `keep_going`, a model's error is recorded in its result instead of being raised. `merge_equal` adds a pass
    to group rows with identical features, so regressors predict once per group; every label is still scored.
    """
    df, weight_expr = dataset.rows, "1"
    if classes and not predictions:
        # Rows with the same features and label score identically, so deduplicate them before predicting and ranking.
        deduplicated = checkpoint_with_size(
            aggregate(
                df,
                ["split", "label", "features"],
                {"key": "min(key)", "copies": "count(1)"},
            )
        )
        df, weight_expr = (
            ensure_parallelism(deduplicated.frame, deduplicated.n_rows, ["key"]),
            "copies",
        )
    elif merge_equal and not predictions:
        df = checkpoint(group_labels_by_features(df))

    def train(name: str) -> ModelResult:
        start_time = time.perf_counter()
        predictor = estimators[name].fit(dataset.train)
        train_seconds = time.perf_counter() - start_time
        scored_df = predictor.transform(df)
        if "labels" in df.columns:
            scored_df = scored_df.selectExpr(
                "split", "prediction", "explode(labels) AS label"
            )
        if predictions:
            predictions_df = scored_df.selectExpr(
                "key", "split", "label", "prediction", f"{RESIDUAL} AS residual"
            )
            scored_df = predictions.write_table(
                sanitize_path_component(name), predictions_df
            )
        model = FittedModel(dataset.preprocessor, predictor, classes)
        return ModelResult(
            name, model, split_scores(scored_df, classes, weight_expr), train_seconds
        )

    def try_train(name: str) -> ModelResult:
        try:
            return train(name)
        except JOB_ERRORS as error:
            return ModelResult(name, error=describe_error(error))

    return map_concurrently(
        dataset.train.spark, try_train if keep_going else train, estimators
    )


def rank_results(results: Sequence[ModelResult], metric: str) -> list[ModelResult]:
    """Sort results by a test metric, best first. Ties keep their order and failed models come last."""
    return sorted(
        results, key=lambda result: (result.model is None, result.loss(metric))
    )


def results_table(
    spark: SparkSession, ranked: Sequence[ModelResult], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per result, in the given order, with row counts and metrics for both splits."""
    split_sizes = {
        key: max((result.scores.get(key, 0) for result in ranked), default=0)
        for key in ("n_train", "n_test")
    }
    rows = (
        {
            **result.scores,
            **split_sizes,
            "model_name": result.name,
            "position": position,
            "status": "ok" if result.model else "error",
            "train_seconds": result.train_seconds,
            "is_best": position == 1 and result.model is not None,
        }
        for position, result in enumerate(ranked, 1)
    )
    base_fields = (
        "model_name string, position int, status string, n_train bigint, n_test bigint"
    )
    metric_fields = [
        f"{split}_{metric} double" for metric in metrics for split in ("train", "test")
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(
            [base_fields, *metric_fields, "train_seconds double, is_best boolean"]
        ),
    )


def save_with_importances(model: FittedModel, folder: Folder) -> None:
    """Save a model and write its feature importances, if any, to `importances` in the same folder."""
    model.save(folder)
    if (importances := model.importances(folder.spark)) is not None:
        folder.write_csv("importances", importances)


def run_leaderboard(
    dataset: Dataset, output: Folder, models: Sequence[str] | None = None
) -> DataFrame:
    """Rank the default regressors, or the given `models`, by test R2; write `results` and save `best_model`."""
    estimators = select_estimators(
        sorted(models or LEADERBOARD), {**REGRESSORS, **LEADERBOARD}
    )
    ranked = rank_results(
        compare_models(dataset.spread_out(), estimators, merge_equal=True), "r2"
    )
    results_df = results_table(output.spark, ranked, HEADLINE_METRICS).drop(
        "status", "is_best"
    )
    output.write_csv("results", results_df)
    save_with_importances(ranked[0].model, output / "best_model")
    return results_df
