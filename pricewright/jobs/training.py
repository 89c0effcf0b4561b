"""Training job: explore a table, build features, train and compare models, and save the best."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pricewright.evaluation.regression import METRICS
from pricewright.evaluation.validation import CrossValidation
from pricewright.functions.columns import as_number
from pricewright.jobs.comparison import (
    ModelResult,
    rank_results,
    compare_models,
    results_table,
)
from pricewright.jobs.exploration import explore
from pricewright.models.base import Estimator
from pricewright.models.catalog import select_estimators
from pricewright.models.preprocessing import (
    Dataset,
    PreprocessingOptions,
    prepare_dataset,
)
from pricewright.operators.features import build_features_by_correlation
from pricewright.operators.profiling import infer_roles, resolve_target
from pricewright.operators.splitting import (
    CUTOFF,
    build_holdout_split,
    shuffled_fold_expr,
)
from pricewright.runtime import (
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
)
from pricewright.sources.files import load_table, with_row_key
from pricewright.sources.folders import Folder, sanitize_path_component
from pricewright.tuning.search import best_estimators, tune_models
from pricewright.tuning.spaces import GRIDS, Grid
from pricewright.tuning.trials import build_trial_history

DEFAULT_MODELS = ("linear", "ridge", "lasso", "decision_tree", "random_forest")
THOROUGH_CLEANING = PreprocessingOptions(
    max_missing_share=0.5, min_category_share=0.01, outliers="clip"
)

_TUNED_RESULTS_SCHEMA = (
    "base_rank int, model_name string, n_train bigint, n_test bigint, base_test_r2 double, n_settings int, "
    "best_params string, cv_mse double, test_rmse double, test_mae double, test_r2 double"
)


@dataclass(frozen=True)
class TrainingOptions:
    """Configuration for a training job.

    `key` names a unique column; if omitted, row numbers are used. `is_test` is a SQL predicate that
    overrides the random split. `stratify` names a column to stratify the random split by.
    `models` lists catalog names or maps names to estimators. `numeric` and `categorical` are
    inferred unless either is given. With `tune`, the top `n_tuned` models are also grid-searched
    over `grids`; the full grids need hundreds of fits for a random forest or boosted trees.
    """

    target: str = "price"
    key: str | None = None
    test_share: float = 0.2
    seed: int = 42
    stratify: str | None = None
    is_test: str | None = None
    models: Sequence[str] | Mapping[str, Estimator] = DEFAULT_MODELS
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    derive_features: bool = True
    preprocessing: PreprocessingOptions = THOROUGH_CLEANING
    tune: bool = False
    n_tuned: int = 3
    n_folds: int = 5
    grids: Mapping[type[Estimator], Grid] = field(default_factory=lambda: GRIDS)


@dataclass(frozen=True)
class TrainingRun:
    """A run's model `results` (best test R2 first), `tuned` results if tuning was enabled, and `output` folder."""

    results: DataFrame
    tuned: DataFrame | None
    output: Folder


def run_training(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str | None,
    options: TrainingOptions = TrainingOptions(),
) -> TrainingRun:
    """Train price models on a CSV or Parquet table. Test rows are never used for fitting.

    Writes `exploration`, `results`, each model's `predictions` and `importances`, and `best_model`, which
    `score_table` can load, to the output folder. Tuning adds `trials`, `tuned_results` and `tuned_models`.
    """
    output = Folder.for_run(spark, "training", output_dir)
    estimators = (
        options.models
        if isinstance(options.models, Mapping)
        else select_estimators(options.models)
    )
    df, key = with_row_key(load_table(spark, source), options.key)
    target = resolve_target(df.columns, options.target)
    is_labelled, is_test = f"{as_number(df, target)} IS NOT NULL", options.is_test
    if is_test is None:
        df, is_test = build_holdout_split(
            df, key, options.test_share, options.seed, options.stratify, is_labelled
        )
    train_df = df.filter(f"{is_labelled} AND ({is_test}) IS NOT TRUE")

    numeric, categorical = list(options.numeric), list(options.categorical)
    if not numeric and not categorical:
        roles = infer_roles(train_df.drop(key, target, CUTOFF))
        numeric, categorical = roles.having("numeric"), roles.having(
            "categorical", "binary"
        )

    def write_exploration() -> None:
        folder = output / "exploration"
        folder.write_table(
            "overview", explore(df.drop(key, CUTOFF), target, numeric, folder)
        )

    def train_models() -> TrainingRun:
        features_by_kind = (
            build_features_by_correlation(train_df, numeric, target)
            if options.derive_features
            else {}
        )
        derived = {
            name: expression
            for stage in features_by_kind.values()
            for name, expression in stage.items()
        }
        features = [*numeric, *derived]
        label = as_number(df, target)
        dataset = prepare_dataset(
            df,
            key,
            label,
            features,
            categorical,
            is_test,
            options.preprocessing,
            [derived],
        )
        return _train_and_save(dataset.checkpointed(), estimators, options, output)

    return run_concurrently(spark, train_models, write_exploration)[0]


def _train_and_save(
    dataset: Dataset,
    estimators: Mapping[str, Estimator],
    options: TrainingOptions,
    output: Folder,
) -> TrainingRun:
    spark = output.spark
    ranked = rank_results(
        compare_models(dataset, estimators, predictions=output / "predictions"), "r2"
    )
    results_df = results_table(spark, ranked, [*METRICS, "adjusted_r2"]).drop("status")

    def write_importances(result: ModelResult) -> None:
        if (importances := result.model.importances(spark)) is not None:
            (output / "importances").write_csv(
                sanitize_path_component(result.name), importances
            )

    tuned_df, *_ = run_concurrently(
        spark,
        lambda: (
            _tune(dataset, ranked, estimators, options, output)
            if options.tune
            else None
        ),
        lambda: ranked[0].model.save(output / "best_model"),
        lambda: output.write_csv("results", results_df),
        lambda: map_concurrently(spark, write_importances, ranked),
    )
    return TrainingRun(results_df, tuned_df, output)


def _tune(
    dataset: Dataset,
    ranked: Sequence[ModelResult],
    estimators: Mapping[str, Estimator],
    options: TrainingOptions,
    output: Folder,
) -> DataFrame:
    """Grid-search the top models that have a grid, cross-validating on the training set, then refit and save them."""
    top_results = [
        result for result in ranked if type(estimators[result.name]) in options.grids
    ][: options.n_tuned]
    folds = shuffled_fold_expr(dataset.train.rows, "key", options.n_folds, options.seed)
    candidates = {result.name: estimators[result.name] for result in top_results}
    searches = tune_models(
        CrossValidation(dataset.train, folds), candidates, grids=options.grids
    )
    refits = compare_models(dataset, best_estimators(searches))

    rows = []
    for rank, (baseline, refit) in enumerate(zip(top_results, refits), 1):
        search = searches[baseline.name]["grid"]
        rows.append(
            {
                **refit.scores,
                "base_rank": rank,
                "model_name": baseline.name,
                "base_test_r2": baseline.scores.get("test_r2"),
                "n_settings": len(search.trials),
                "best_params": json.dumps(search.best.setting),
                "cv_mse": search.best.scores.held_out.mean,
            }
        )
    results_df = create_small_dataframe(output.spark, rows, _TUNED_RESULTS_SCHEMA)
    models_folder = output / "tuned_models"
    run_concurrently(
        output.spark,
        lambda: map_concurrently(
            output.spark,
            lambda refit: refit.model.save(
                models_folder / sanitize_path_component(refit.name)
            ),
            refits,
        ),
        lambda: output.write_csv("tuned_results", results_df),
        lambda: (
            output.write_table("trials", build_trial_history(searches))
            if searches
            else None
        ),
    )
    return results_df
