"""End-to-end pipelines for feature engineering, model training and batch scoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import as_number
from pricewright.functions.numbers import fast_round
from pricewright.functions.sql import literal
from pricewright.jobs.comparison import run_leaderboard
from pricewright.jobs.scoring import score_table
from pricewright.jobs.training import TrainingOptions, run_training
from pricewright.models.indicators import expand_one_hot
from pricewright.models.preprocessing import PreprocessingOptions, prepare_dataset
from pricewright.models.trees import DecisionTree, RandomForest
from pricewright.operators.features import build_interaction_features
from pricewright.plans.features import fit_feature_plan
from pricewright.plans.from_replies import run_from_replies
from pricewright.plans.preprocessing import parse_preprocessing_options
from pricewright.plans.replies import parse_replies
from pricewright.plans.run import Plans, run_planned
from pricewright.queries.inputs import (
    LAPTOP_CATEGORICAL_COLUMNS,
    LAPTOP_NUMERIC_COLUMNS,
    PRICE,
    SPECS,
    LAPTOP_TEST_CONDITION,
    OFFER_TEST_CONDITION,
    conform_to_schema,
    build_offer_dataset,
    publish_price_model,
)
from pricewright.runtime import run_concurrently
from pricewright.sources.folders import Folder
from pricewright.sources.tables import UPLOAD_SCHEMA, read_table
from pricewright.sources.uploads import ingest_uploads
from pricewright.tuning.spaces import GRIDS

OFFER_FEATURE_PLAN = """{
  "interaction_features": [["ram_gb", "cpu_speed"], ["ram_gb", "bezel"]],
  "polynomial_features": {"columns": ["screen"], "degree": 3},
  "ratio_features": {"numerators": ["ram_gb"], "denominators": ["storage_gb"]},
  "other_transformations": {"log_storage": "log1p(storage_gb)"},
  "text_extraction": [{"column": "title", "patterns": {"title_number": "([0-9]+)"}}],
  "binning": [{"column": "weight_kg", "n_bins": 5, "strategy": "quantile"}]
}"""
# The columns are selected manually, so impute missing values rather than drop columns. Other settings use defaults.
OFFER_PREPROCESSING_PLAN = '{"missing_values": {"strategy": "impute"}}'
SEGMENT_PLANS = Plans(
    dataset={"target_column": "segment", "feature_columns": list(SPECS)},
    preprocessing='{"missing_values": {"strategy": "impute"}, "outlier_handling": {"method": "none"}}',
    modeling="""{
      "model_types": ["LogisticRegression", "RandomForestClassifier", "GradientBoostingClassifier"],
      "evaluation_metrics": ["accuracy", "f1", "roc_auc"]
    }""",
)
# The grid for the catalogue's tree models covers the defaults, a shallower tree and larger leaves.
CATALOGUE_TREE_GRID = {"max_depth": [5, 10], "min_samples_leaf": [1, 8]}

_PLAIN_LAPTOP_FEATURES = TrainingOptions(
    key="laptop_id",
    numeric=LAPTOP_NUMERIC_COLUMNS,
    categorical=LAPTOP_CATEGORICAL_COLUMNS,
    derive_features=False,
    preprocessing=PreprocessingOptions(),
)
_SCORES = (
    "n_train",
    "n_test",
    "train_rmse",
    "test_rmse",
    "train_mae",
    "test_mae",
    "train_r2",
    "test_r2",
)


def plan_reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON plan from each free-text reply and parse its settings, falling back to the defaults."""
    replies = read_table(spark, data_dir, "plan_replies").select(
        "reply_id", "stage", "reply"
    )
    return parse_replies(replies, default_target=PRICE)


def feature_plan_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a JSON feature plan to the offers, skipping entries that fail, and write the engineered table."""
    offers = read_table(spark, data_dir, "offers")
    output = Folder.for_run(spark, "feature_plan_apply", output_dir)
    fitted_plan = fit_feature_plan(offers, OFFER_FEATURE_PLAN)
    features_df = output.write_table("engineered", fitted_plan.transform(offers))
    output.report(
        features_added=fitted_plan.added,
        total_columns=len(features_df.columns),
        skipped=fitted_plan.skipped,
    )
    trailing_columns = ["log_storage", "title_number", "weight_kg_binned"]
    # An interaction without numeric values is skipped, but its columns must stay in the output schema.
    interaction_exprs = build_interaction_features(offers, [("ram_gb", "cpu_speed")])
    output_columns = dict.fromkeys(
        [
            "offer_id",
            *interaction_exprs,
            *(name for name in fitted_plan.added if name not in trailing_columns),
            *trailing_columns,
        ]
    )
    return conform_to_schema(
        features_df,
        [
            (name, dict(features_df.dtypes).get(name, "double"))
            for name in output_columns
        ],
    )


def preprocessing_plan_apply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the offers into model-ready train and test sets, and save the fitted preprocessor."""
    offers = read_table(spark, data_dir, "offers")
    categorical_columns = ["status", "brand", "segment", "storage_type", "touch"]
    options = parse_preprocessing_options(OFFER_PREPROCESSING_PLAN)
    dataset = prepare_dataset(
        offers,
        "offer_id",
        as_number(offers, PRICE),
        SPECS,
        categorical_columns,
        OFFER_TEST_CONDITION,
        options,
    )
    output = Folder.for_run(spark, "preprocessing_plan_apply", output_dir)
    dataset.preprocessor.save(output)
    output.write_document(
        "feature_names",
        [name for name, _ in dataset.preprocessor.written_out_features()],
    )
    encoded_df = expand_one_hot(dataset.rows, dataset.train.levels)
    return output.write_table("dataset", encoded_df, partition_by="split").selectExpr(
        "key AS offer_id",
        "split",
        *(
            f"{fast_round(f'features[{index}]')} AS {spec}"
            for index, spec in enumerate(SPECS)
        ),
        f"CAST(slice(features, {len(SPECS) + 1}, {dataset.train.dense.width}) AS ARRAY<INT>) AS onehot",
        f"label AS {PRICE}",
    )


def price_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explore the catalogue, build features, train five regressors, compare them and save the best."""
    options = TrainingOptions(key="laptop_id", is_test=LAPTOP_TEST_CONDITION)
    run = run_training(
        spark, read_table(spark, data_dir, "laptops"), output_dir, options
    )
    return run.results.selectExpr("model_name", *_SCORES, "is_best")


def price_tuning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five regressors on the catalogue's base features, then grid-search and save the best three."""
    grids = {
        **GRIDS,
        DecisionTree: CATALOGUE_TREE_GRID,
        RandomForest: CATALOGUE_TREE_GRID,
    }
    options = replace(
        _PLAIN_LAPTOP_FEATURES, is_test=LAPTOP_TEST_CONDITION, tune=True, grids=grids
    )
    return run_training(
        spark, read_table(spark, data_dir, "laptops"), output_dir, options
    ).tuned


def stratified_training_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a ridge model with a 20% holdout stratified by manufacturer, then score all laptops."""
    laptops = read_table(spark, data_dir, "laptops")
    options = replace(_PLAIN_LAPTOP_FEATURES, stratify="company", models=["ridge"])
    run = run_training(spark, laptops, output_dir, options)
    predictions_df = (run.output / "predictions").read_table("ridge")
    predictions_df = predictions_df.selectExpr(
        "key AS laptop_id", "split", "prediction AS predicted_price"
    )
    return laptops.select("laptop_id", "company").join(predictions_df, "laptop_id")


def planned_regression_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train offer price models using the default plans, saving four models and a JSON report."""
    run = run_planned(
        spark,
        read_table(spark, data_dir, "offers"),
        output_dir,
        key="offer_id",
        is_test=OFFER_TEST_CONDITION,
    )
    target_expr = f"{literal(run.target)} AS target_column"
    return run.results.selectExpr(
        "model_name", target_expr, "status", *_SCORES, "is_best"
    )


def planned_run_from_replies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train offer price models using the stored replies of the run with the most complete set of plans."""
    offers, replies = (
        read_table(spark, data_dir, name) for name in ("offers", "plan_replies")
    )
    selected_replies, run = run_from_replies(
        spark, offers, replies, output_dir, key="offer_id", is_test=OFFER_TEST_CONDITION
    )
    return run.results.selectExpr(
        "model_name",
        f"bigint({literal(selected_replies.run_id)}) AS run_id",
        f"CAST({literal(sorted(selected_replies.reply_ids.values()))} AS ARRAY<BIGINT>) AS reply_ids",
        f"{literal(run.target)} AS target_column",
        f"{len(run.report['feature_engineering']['features_added'])} AS n_added",
        "status",
        *_SCORES,
        "is_best",
    )


def planned_classification_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the plan's three classifiers to predict offer segment from specs, and select the most accurate."""
    run = run_planned(
        spark,
        read_table(spark, data_dir, "offers"),
        output_dir,
        SEGMENT_PLANS,
        "offer_id",
        OFFER_TEST_CONDITION,
    )
    count_exprs = (
        "n_train",
        "n_test",
        f"{literal(len(run.report['preprocessing']['classes']))} AS n_classes",
    )
    metric_columns = ("train_accuracy", "test_accuracy", "test_f1", "test_roc_auc")
    return run.results.selectExpr(
        "model_name", "status", *count_exprs, *metric_columns, "is_best"
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the eight standard regressors on the offers, rank them by test R2 and save the best model."""
    return run_leaderboard(
        build_offer_dataset(spark, data_dir),
        Folder.for_run(spark, "model_leaderboard", output_dir),
    )


def batch_price_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload a catalogue price model, score every request and write the predictions."""
    output = Folder.for_run(spark, "batch_price_scoring", output_dir)
    model_folder = publish_price_model(spark, data_dir, output)
    requests = read_table(spark, data_dir, "new_laptops")
    return score_table(
        spark,
        requests,
        model_folder.path,
        output.path,
        keep=["request_id", "listing_id"],
    )


def uploaded_laptop_pricing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every valid uploaded record and compute the seller's premium over the predicted price."""
    output = Folder.for_run(spark, "uploaded_laptop_pricing", output_dir)
    model_folder, uploads_df = run_concurrently(
        spark,
        lambda: publish_price_model(spark, data_dir, output),
        lambda: ingest_uploads(
            read_table(spark, data_dir, "upload_lines"), UPLOAD_SCHEMA, output
        ),
    )
    predictions_df = score_table(
        spark,
        uploads_df.filter("status = 'ok'"),
        model_folder.path,
        output.path,
        ["file_id", "line_no", "price"],
    )
    return predictions_df.selectExpr("*", "price - predicted_price AS premium")
