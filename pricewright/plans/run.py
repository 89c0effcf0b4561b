"""Plan-driven pipeline that takes a table and four plans and produces saved models and a report."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.columns import (
    as_category,
    as_number,
    is_numeric,
    is_text,
    require_columns,
)
from pricewright.functions.sql import quote, quoted
from pricewright.jobs.charts import COLUMN_COUNTS, write_chart_tables
from pricewright.jobs.comparison import (
    HEADLINE_METRICS,
    ModelResult,
    rank_results,
    compare_models,
    results_table,
    save_with_importances,
)
from pricewright.jobs.exploration import explore
from pricewright.models.classifiers import class_index
from pricewright.models.preprocessing import Dataset, prepare_dataset
from pricewright.operators.categories import (
    CLASS_LIMIT,
    collect_low_cardinality_vocabularies,
    collect_vocabularies,
)
from pricewright.operators.outliers import iqr_outliers
from pricewright.operators.profiling import infer_roles, resolve_target
from pricewright.operators.splitting import CUTOFF, build_holdout_split
from pricewright.plans.documents import DEFAULT_PLANS, Plan, read_plan
from pricewright.plans.features import fit_feature_plan
from pricewright.plans.modeling import ModelingPlan
from pricewright.plans.preprocessing import parse_preprocessing_options
from pricewright.runtime import run_concurrently, map_concurrently
from pricewright.sources.files import load_table, with_row_key
from pricewright.sources.folders import Folder


@dataclass(frozen=True)
class Plans:
    """The plans for a run, each given as a mapping or a string containing a JSON object.

    `DEFAULT_PLANS` lists the supported keys and is the fallback for any missing or unparsable plan.
    """

    dataset: str | Plan | None = None
    feature: str | Plan | None = None
    preprocessing: str | Plan | None = None
    modeling: str | Plan | None = None


@dataclass(frozen=True)
class PlannedRun:
    """Output of a run: the resolved `target`, the model `results` (best first) and the saved `report`."""

    target: str
    results: DataFrame
    report: Mapping[str, Any]


def run_planned(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str | None,
    plans: Plans = Plans(),
    key: str | None = None,
    is_test: str | None = None,
    stratify: str | None = None,
) -> PlannedRun:
    """Run EDA, feature engineering and model training on a CSV or Parquet table according to `plans`.

    Numeric targets use regression. Other targets use classification and must have fewer than ten classes.
    `key` names a unique column. The default split is a random 80/20 split, optionally stratified by the
    `stratify` column; the SQL predicate `is_test` overrides it. Writes `exploration`, `engineered`, each
    model under `models`, `results`, and `report.json`, which contains one section per stage and the plans.
    """
    output = Folder.for_run(spark, "planned-run", output_dir)
    df, key = with_row_key(load_table(spark, source), key)
    dataset_plan = read_plan(plans.dataset, DEFAULT_PLANS["dataset"])
    require_columns(df, dataset_plan["feature_columns"])
    target = resolve_target(df.columns, dataset_plan["target_column"])
    is_classification = not _is_numeric_column(df, target)
    if is_classification and not collect_low_cardinality_vocabularies(
        df, [target], CLASS_LIMIT - 1
    ):
        raise ValueError(
            f"{target} holds neither numbers nor fewer than {CLASS_LIMIT} classes"
        )
    options = parse_preprocessing_options(plans.preprocessing)
    modeling_plan = ModelingPlan.read(plans.modeling, is_classification)

    target_expr = (
        as_category(df, target) if is_classification else as_number(df, target)
    )
    split_df = df
    if is_test is None:
        split_df, is_test = build_holdout_split(
            df, key, stratify=stratify, among=f"{target_expr} IS NOT NULL"
        )
    labelled_df = split_df.filter(f"{target_expr} IS NOT NULL")
    is_training = f"{target_expr} IS NOT NULL AND ({is_test}) IS NOT TRUE"
    feature_pipeline = fit_feature_plan(
        split_df, plans.feature, is_training, reserved=[key, target, CUTOFF]
    )

    def preprocess_and_train() -> tuple[list[ModelResult], dict[str, Any]]:
        train_df = split_df.filter(is_training)
        label_expr = target_expr
        classes = None
        if is_classification:
            classes = list(collect_vocabularies(train_df, [target])[target].counts)
            # Classes unseen in training map to an extra index that no model predicts.
            label_expr = f"coalesce({class_index(df, target, classes)}, {len(classes)})"
        input_columns = [
            column
            for column in dataset_plan["feature_columns"] or df.columns
            if column not in (key, target)
        ]
        roles = infer_roles(
            feature_pipeline.transform(train_df).selectExpr(
                *quoted([*input_columns, *feature_pipeline.added])
            )
        )
        numeric_columns = roles.having("numeric")
        categorical_columns = roles.having("categorical", "binary")
        dataset = prepare_dataset(
            labelled_df,
            key,
            label_expr,
            numeric_columns,
            categorical_columns,
            is_test,
            options,
            feature_pipeline.stages,
        )
        section = {
            "settings": asdict(options),
            "feature_names": dataset.preprocessor.feature_names,
            "classes": classes,
        }
        return (
            _train_and_save(dataset, modeling_plan, classes, output / "models"),
            section,
        )

    (ranked_results, preprocessing_section), exploration_sections, engineered_df = (
        run_concurrently(
            spark,
            preprocess_and_train,
            lambda: _build_exploration_sections(
                df, key, target, is_classification, dataset_plan, output / "exploration"
            ),
            lambda: output.write_table("engineered", feature_pipeline.transform(df)),
        )
    )
    report = exploration_sections | {
        "feature_engineering": {
            "features_added": feature_pipeline.added,
            "skipped": feature_pipeline.skipped,
            "total_columns": len(engineered_df.columns),
        },
        "preprocessing": preprocessing_section,
        "modeling": _build_modeling_section(ranked_results, modeling_plan),
        "plans": {
            stage: read_plan(plan, DEFAULT_PLANS[stage])
            for stage, plan in vars(plans).items()
        }
        | {"modeling": modeling_plan.document},
    }
    metrics = dict.fromkeys(
        [*modeling_plan.metrics, *(() if is_classification else HEADLINE_METRICS)]
    )
    results_df = results_table(spark, ranked_results, list(metrics))
    output.write_csv("results", results_df)
    output.write_document("report", report)
    return PlannedRun(target, results_df, report)


def _train_and_save(
    dataset: Dataset, plan: ModelingPlan, classes: list[str] | None, output: Folder
) -> list[ModelResult]:
    """Train the plan's models, save the successful ones, and rank all results by the plan's first metric."""
    results = compare_models(
        dataset.checkpointed(), plan.estimators, classes, keep_going=True
    )
    successful_results = [result for result in results if result.model]
    map_concurrently(
        output.spark,
        lambda result: save_with_importances(result.model, output / result.name),
        successful_results,
    )
    return rank_results(results, plan.metrics[0])


def _is_numeric_column(df: DataFrame, column: str) -> bool:
    if is_text(df, column):
        return infer_roles(df.select(quote(column))).roles[column] == "numeric"
    return is_numeric(df, column)


def _build_exploration_sections(
    df: DataFrame,
    key: str,
    target: str,
    is_classification: bool,
    plan: Plan,
    output: Folder,
) -> dict[str, Any]:
    """Build the `dataset_info` and `eda` report sections from the raw input table."""
    roles, first_rows = run_concurrently(
        df.sparkSession,
        lambda: infer_roles(df),
        df.orderBy(quote(key)).limit(5).collect,
    )
    numeric_columns = [
        column for column in roles.having("numeric") if column not in (key, target)
    ]
    eda = {"target_column": target, "column_types": roles.roles}
    if is_classification:
        class_counts = collect_vocabularies(df, [target])[target].counts
        eda["class_balance"] = {
            name: count / sum(class_counts.values())
            for name, count in class_counts.items()
        }
        eda["numeric_columns"] = (
            iqr_outliers(df, key, numeric_columns).report.collect()
            if numeric_columns
            else []
        )
    else:
        eda["numeric_columns"] = explore(
            df, target, numeric_columns, output, roles
        ).collect()
    if chart_specs := plan["recommended_visualizations"]:
        requests = [
            _parse_chart_request(chart_spec, df.columns, target, numeric_columns)
            for chart_spec in chart_specs
        ]
        eda["charts"] = write_chart_tables(
            df, key, requests, output / "charts"
        ).collect()
    dataset_info = {
        "shape": [roles.n_rows, len(df.columns)],
        "data_types": dict(df.dtypes),
        "missing_values": roles.n_missing,
        "first_rows": first_rows,
    }
    return {"dataset_info": dataset_info, "eda": eda}


def _parse_chart_request(
    chart_spec: Any, columns: Sequence[str], target: str, numeric_columns: Sequence[str]
) -> Any:
    """Parse the chart type and columns from a free-text request. Return non-string requests unchanged.

    In text such as 'screen against price', 'price' is an alias for the target. A chart type without
    columns defaults to plotting the target.
    """
    if not isinstance(chart_spec, str):
        return chart_spec
    tokens = re.findall(r"\w+", chart_spec.lower())
    column_lookup = {"price": target} | {column: column for column in columns}
    matched_columns = [
        column_lookup[token] for token in tokens if token in column_lookup
    ]
    chart_types = [
        token for token in tokens if token.removesuffix("plot") in COLUMN_COUNTS
    ]
    chart_type = (
        chart_types[0]
        if chart_types
        else {1: "histogram", 2: "scatter"}.get(len(matched_columns), chart_spec)
    )
    default_features = {
        "correlation": numeric_columns,
        "pair": numeric_columns,
        "scatter": numeric_columns[:1],
    }.get(chart_type, [])
    return {
        "kind": chart_type,
        "columns": (
            matched_columns
            if matched_columns or chart_type == "missing_values"
            else [*default_features, target]
        ),
    }


def _build_modeling_section(
    ranked_results: Sequence[ModelResult], plan: ModelingPlan
) -> dict[str, Any]:
    return {
        "best_model": ranked_results[0].name if ranked_results[0].model else None,
        "chosen_by": f"test_{plan.metrics[0]}",
        "ignored": plan.ignored,
        "models": {
            r.name: {
                "scores": r.scores,
                "train_seconds": r.train_seconds,
                "error": r.error,
            }
            for r in ranked_results
        },
    }
