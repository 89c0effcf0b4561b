"""Tests for plans and planned runs. All replies and plans, including the malicious ones, are synthetic."""

from __future__ import annotations

import json

import numpy as np
import pytest

from pricewright.models.fitted import FittedModel
from pricewright.models.linear import Ridge
from pricewright.models.preprocessing import (
    PreprocessingOptions,
    Preprocessor,
    prepare_dataset,
)
from pricewright.plans.documents import find_plan
from pricewright.plans.features import fit_feature_plan
from pricewright.plans.modeling import ModelingPlan
from pricewright.plans.preprocessing import (
    parse_preprocessing_options,
    replace_unknown_methods,
)
from pricewright.plans.replies import parse_replies
from pricewright.plans.run import Plans, run_planned
from pricewright.queries import runs
from pricewright.sources.tables import read_table
from tests import by_hand
from tests.support import frame, load, read_json, collect_sorted_rows, to_pandas

DEFAULT_MODELS = ["LinearRegression", "Ridge", "Lasso", "RandomForestRegressor"]
REPLIES = [
    (
        "dataset",
        'Sure:\n```json\n{"target_column": "Cost"}\n```',
        True,
        "target_column",
        "Cost",
    ),
    (
        "dataset",
        '{"target_column": "a", "target_column": "b"}',
        True,
        "target_column",
        "b",
    ),
    (
        "dataset",
        '{"target_column": 7, "Target_Column": "x"}',
        True,
        "target_column",
        "price",
    ),
    ("dataset", '{"target_column": "\\ud800"}', True, "target_column", "?"),
    ("dataset", "{'target_column': 'a'}", False, "target_column", "price"),
    ("dataset", '{"target_column": "a",}', False, "target_column", "price"),
    (
        "dataset",
        '{"target_column": "a"} or {"target_column": "b"}',
        False,
        "target_column",
        "price",
    ),
    ("dataset", "} {", False, "target_column", "price"),
    ("dataset", None, False, "target_column", "price"),
    ("Dataset", '{"target_column": "a"}', True, "target_column", None),
    ("feature", '{"polynomial_features": {"degree": 3}}', True, "degree", 3.0),
    ("feature", '{"polynomial_features": {"degree": "3"}}', True, "degree", 2.0),
    ("feature", '{"polynomial_features": {"degree": true}}', True, "degree", 2.0),
    ("feature", '{"polynomial_features": {"degree": NaN}}', False, "degree", 2.0),
    ("feature", '{"polynomial_features": "{\\"degree\\": 5}"}', True, "degree", 2.0),
    (
        "preprocessing",
        '{"outlier_handling": {"threshold": -2.5e0}}',
        True,
        "outlier_threshold",
        -2.5,
    ),
    (
        "preprocessing",
        '{"missing_values": [1], "outlier_handling": {"method": "x"}}',
        True,
        "outlier_method",
        "x",
    ),
    ("modeling", '{"model_types": []}', True, "model_types", []),
    ("modeling", '{"model_types": ["Ridge", 1]}', True, "model_types", DEFAULT_MODELS),
    ("modeling", '{"a":' * 100_000 + "1}", False, "model_types", DEFAULT_MODELS),
]


def test_replies_are_parsed_strictly(spark):
    rows = [
        (reply_id, stage, reply) for reply_id, (stage, reply, *_) in enumerate(REPLIES)
    ]
    result = (
        parse_replies(frame(spark, "id int, stage string, reply string", rows), "price")
        .orderBy("id")
        .collect()
    )
    assert [(row.parsed, row[case[3]]) for row, case in zip(result, REPLIES)] == [
        (case[2], case[4]) for case in REPLIES
    ]


def test_stored_replies_populate_only_their_own_stage_settings(spark, medium_tables):
    def contains_json_object(reply):
        try:
            return isinstance(
                json.loads(reply[reply.index("{") : reply.rindex("}") + 1]), dict
            )
        except (ValueError, AttributeError):
            return False

    result = to_pandas(runs.plan_reply_parsing(spark, medium_tables), "reply_id")
    replies = load(medium_tables, "plan_replies").sort_values("reply_id")
    assert result.parsed.tolist() == replies.reply.map(contains_json_object).tolist()
    for column, stage in [
        ("target_column", "dataset"),
        ("degree", "feature"),
        ("model_types", "modeling"),
    ]:
        assert result[column].notna().equals(result.stage == stage)


def test_plan_entries_can_reference_earlier_derived_columns(spark):
    df = frame(
        spark, "title string, `list price` double", [("8GB", 400.0), ("16GB", 1000.0)]
    )
    plan = {
        "text_extraction": [{"column": "title", "patterns": {"gb": r"(\d+)GB"}}],
        "other_transformations": {
            "dear": "CASE WHEN `list price` > 5e2 AND title != 'x(' THEN 1 ELSE 0 END"
        },
        "ratio_features": {"numerators": ["list price"], "denominators": ["gb"]},
        "binning": [
            {"column": "gb", "n_bins": 2, "strategy": "uniform", "labels": "ranges"}
        ],
    }
    pipeline = fit_feature_plan(df, json.dumps(plan))
    assert pipeline.skipped == []
    assert pipeline.transform(df).orderBy("gb").collect()[1][2:] == (
        16.0,
        1,
        62.5,
        "12.00-16.00",
    )


def test_failing_and_unsafe_entries_are_skipped(spark):
    df = frame(spark, "x int, title string, reflect int", [(0, "a", 1), (2, "b", 1)])
    expressions = {
        "by_zero": "1 / x",
        "jvm": "reflect('java.lang.System', 'getProperty', 'user.dir')",
        "quoted_jvm": "`reflect` ('java.lang.System', 'getProperty', 'user.dir')",
        "commented_jvm": "reflect/**/('java.lang.System', 'getProperty', 'user.dir')",
        "subquery": "(SELECT 1)",
        "variable": "'${env:HOME}'",
        "X": "x + 1",
    }
    plan = {
        "other_transformations": expressions | {"fine": "x + 1"},
        "text_extraction": [
            {"column": "title", "patterns": {"n": pattern}}
            for pattern in ("([0-9]", "[0-9]+")
        ],
        "interaction_features": [["x", "absent"], ["x"]],
        "polynomial_features": {"columns": ["x"], "degree": 1e12},
        "binning": [
            {"column": "x", "strategy": "magic"},
            {"column": "x", "n_bins": 2.5},
            "x",
        ],
    }
    pipeline = fit_feature_plan(df, plan)
    assert pipeline.added == ["fine"] and len(pipeline.skipped) == len(expressions) + 8


def test_feature_plan_is_fitted_on_training_rows_and_validated_on_all_rows(spark):
    df = frame(spark, "id int, x double", [(1, 2.0), (2, 4.0), (3, 0.0), (4, 100.0)])
    plan = {
        "other_transformations": {"inverse": "1 / x"},
        "binning": {"column": "x", "n_bins": 2, "labels": "ranges"},
    }
    pipeline = fit_feature_plan(df, plan, is_training="id <= 2", reserved=["id"])
    assert pipeline.added == ["x_binned"]
    assert [
        row[2] for row in collect_sorted_rows(pipeline.transform(df).orderBy("id"))
    ] == ["2.00-3.00", "3.00-4.00"] * 2


def test_unparseable_preprocessing_plan_falls_back_to_defaults():
    assert parse_preprocessing_options("try again later") == PreprocessingOptions(
        max_missing_share=0.5, outliers="clip"
    )
    with pytest.raises(ValueError, match="scaling must be one of"):
        parse_preprocessing_options({"numerical_scaling": {"method": "magic"}})


@pytest.fixture(scope="module")
def raw_rows(spark):
    """Return 30 training rows (including one outlier and one with nulls) and two test rows."""
    rows = [(key, float(key % 4), "ab"[key % 3 == 0], 1.0) for key in range(28)]
    rows += [
        (28, 100.0, "a", 1.0),
        (29, None, None, 1.0),
        (100, 1e6, "unseen", 1.0),
        (101, None, None, 1.0),
    ]
    return frame(spark, "id int, x double, kind string, y double", rows)


@pytest.mark.parametrize(
    ("settings", "n_train", "extreme", "gappy"),
    [
        ({"scaling": "none", "numeric_fill": "median"}, 30, [1e6, 0, 0], [2, 1, 0]),
        (
            {"scaling": "minmax", "numeric_fill": "constant", "drop_first": True},
            30,
            [1e4, 0],
            [0, 0],
        ),
        (
            {"scaling": "none", "outliers": "remove", "encoding": "label"},
            29,
            [1e6, -1],
            [1.5, 0],
        ),
        (
            {"scaling": "robust", "outliers": "winsorize", "numeric_fill": "median"},
            30,
            [27 / 14, 0, 0],
            [0, 1, 0],
        ),
        (
            {"scaling": "none", "drop_incomplete_rows": True},
            29,
            [1e6, 0, 0],
            [142 / 29, 1, 0],
        ),
        (
            {"scaling": "none", "category_fill": "constant"},
            30,
            [1e6, 0, 0, 0],
            [142 / 29, 1, 0, 0],
        ),
    ],
)
def test_preprocessing_settings(raw_rows, settings, n_train, extreme, gappy):
    dataset = prepare_dataset(
        raw_rows,
        "id",
        "y",
        ["x"],
        ["kind"],
        "id >= 100",
        PreprocessingOptions(**settings),
    )
    result = to_pandas(dataset.rows, "key")
    assert dataset.train.n_rows == result.split.eq("train").sum() == n_train
    np.testing.assert_allclose(np.stack(result.features[[100, 101]]), [extreme, gappy])


def test_preprocessing_handles_changed_column_types(spark):
    train_df = frame(
        spark,
        "id int, battery string, ram int, y double",
        [(1, "40", 4, 1.0), (2, "n/a", 8, 2.0)],
    )
    preprocessor = prepare_dataset(
        train_df,
        "id",
        "y",
        ["battery", "ram"],
        options=PreprocessingOptions(scaling="none"),
    ).preprocessor
    scoring_df = frame(spark, "battery double, ram string", [(55.5, "?")])
    assert preprocessor.transform(scoring_df, {}).first().features == [55.5, 6.0]


def test_preprocessing_raises_when_no_features_remain(raw_rows):
    with pytest.raises(ValueError, match="No feature remains"):
        prepare_dataset(
            raw_rows,
            "id",
            "y",
            ["x"],
            ["kind"],
            options=PreprocessingOptions(max_missing_share=0.01),
        )


def test_saved_preprocessor_reproduces_written_features(spark, awkward_tables, output):
    runs.preprocessing_plan_apply(spark, awkward_tables, output.path)
    expected = to_pandas(output.read_table("dataset"), "key").features
    result = Preprocessor.load(output).transform(
        read_table(spark, awkward_tables, "offers"), {"key": "offer_id"}
    )
    np.testing.assert_array_equal(
        np.stack(to_pandas(result, "key").features[expected.index]), np.stack(expected)
    )
    assert len(output.read_document("feature_names")) == len(expected.iloc[0])


def test_planned_run_saves_remaining_models_when_one_fails(
    spark, small_tables, output, tmp_path
):
    plans = Plans(
        dataset='The target: {"target_column": "PRICE", "recommended_visualizations": ["scatter", "pie"]}',
        feature={
            "text_extraction": [{"column": "ram", "patterns": {"gb": "([0-9]+)"}}],
            "polynomial_features": {"columns": ["price"]},
        },
        preprocessing="The planner is busy",
        modeling={
            "model_types": ["DecisionTreeRegressor", "Ridge"],
            "hyperparameter_ranges": {
                "DecisionTree": {"max_depth": [-1, -2]},
                "Ridge": {"alpha": [1, 1e9]},
            },
        },
    )
    run = run_planned(
        spark, f"{small_tables}/laptops.parquet", output.path, plans, key="laptop_id"
    )
    outcomes = [
        (row.model_name, row.status, row.is_best) for row in run.results.collect()
    ]
    assert outcomes == [("Ridge", "ok", True), ("DecisionTree", "error", False)]
    report = read_json(tmp_path / "report.json")
    assert list(report) == [
        "dataset_info",
        "eda",
        "feature_engineering",
        "preprocessing",
        "modeling",
        "plans",
    ]
    assert (
        report["feature_engineering"]["features_added"] == ["gb"]
        and len(report["dataset_info"]["first_rows"]) == 5
    )
    assert [chart["chart"] for chart in report["eda"]["charts"]] == ["scatter", "error"]
    scored_df = FittedModel.load(output / "models" / "Ridge").predict(
        read_table(spark, small_tables, "new_laptops")
    )
    assert to_pandas(scored_df, "request_id").prediction.std() > 100


def test_planned_run_uses_latest_parseable_replies(spark, small_tables, output):
    replies = load(small_tables, "plan_replies").dropna()
    latest_ids = (
        replies[replies.reply.map(find_plan).notna()]
        .groupby(["run_id", "stage"])
        .reply_id.max()
    )
    _, run_id = max((len(stages), run) for run, stages in latest_ids.groupby("run_id"))
    plans = latest_ids[run_id].map(replies.set_index("reply_id").reply).map(find_plan)
    result = runs.planned_run_from_replies(spark, small_tables, output.path).collect()
    assert {(row.run_id, *row.reply_ids) for row in result} == {
        (run_id, *sorted(latest_ids[run_id]))
    }
    assert len(result) == len(set(plans["modeling"]["model_types"]) - {"SVR"})
    assert {(row.status, row.target_column) for row in result} == {
        ("ok", "final_price")
    }
    _, _, y, is_train = by_hand.offers(small_tables)
    assert (
        result[0].is_best
        and result[0].test_mae < 0.6 * np.abs(y[~is_train] - y[is_train].mean()).mean()
    )
    report = output.read_document("report")
    assert result[0].n_added == len(report["feature_engineering"]["features_added"]) > 0
    assert report["plans"]["feature"]["interaction_features"] == plans["feature"].get(
        "interaction_features"
    )
    assert {chart["chart"] for chart in report["eda"]["charts"]} == {
        "histogram",
        "scatter",
    }


def test_unknown_methods_in_reply_fall_back_to_defaults():
    reply = '{"numerical_scaling": {"method": "magic"}, "outlier_handling": {"method": "None"}}'
    assert parse_preprocessing_options(
        replace_unknown_methods(reply)
    ) == PreprocessingOptions(max_missing_share=0.5)


def test_interaction_with_non_numeric_column_is_skipped(spark):
    df = frame(
        spark,
        "ram int, brand string, battery string",
        [(8, "a", "n/a"), (4, "b", "50")],
    )
    pipeline = fit_feature_plan(
        df, {"interaction_features": [["ram", "brand"], ["ram", "battery"]]}
    )
    assert len(pipeline.added) == 6 and [
        skipped["entry"] for skipped in pipeline.skipped
    ] == [["ram", "brand"]]


def test_high_cardinality_string_target_is_rejected(spark, small_tables):
    with pytest.raises(ValueError, match="fewer than 10 classes"):
        run_planned(
            spark,
            f"{small_tables}/offers.parquet",
            None,
            Plans({"target_column": "shop"}),
            "offer_id",
        )


def test_planned_run_supports_stratified_split(spark, small_tables, output):
    laptops = read_table(spark, small_tables, "laptops")
    plans = Plans(modeling={"model_types": ["Ridge"]})
    run = run_planned(
        spark, laptops, output.path, plans, "laptop_id", stratify="typename"
    )
    (row,) = run.results.collect()
    assert row.n_test == np.ceil((row.n_train + row.n_test) / 5)
    assert output.read_table("engineered").columns == laptops.columns


def test_modeling_plan_accepts_third_party_model_and_parameter_aliases():
    ranges = {
        "LGBM": {"min_child_samples": [5], "num_leaves": [31]},
        "KNeighbors": {"n_neighbors": [3]},
    }
    raw_plan = {
        "model_types": ["KNeighborsRegressor", "MLPRegressor", "LGBMRegressor"],
        "hyperparameter_ranges": ranges,
    }
    plan = ModelingPlan.read(raw_plan, classification=False)
    assert list(plan.estimators) == [
        "KNeighbors",
        "MLP",
        "LightGBM",
    ] and plan.ignored == ["LGBM.num_leaves"]
    assert (
        plan.estimators["KNeighbors"].k,
        plan.estimators["LightGBM"].min_samples_leaf,
    ) == (3, 5)


def test_default_plans_train_offer_price_models(spark, medium_tables):
    result = to_pandas(runs.planned_regression_run(spark, medium_tables), "model_name")
    offers = load(medium_tables, "offers").dropna(subset="final_price")
    test = offers.final_price[offers.offer_id % 5 == 0]
    train = offers.final_price[offers.offer_id % 5 != 0]
    assert result.index.tolist() == [
        "Lasso",
        "LinearRegression",
        "RandomForest",
        "Ridge",
    ]
    assert result.target_column.eq("final_price").all() and result.status.eq("ok").all()
    assert result.n_train.eq(len(train)).all() and result.n_test.eq(len(test)).all()
    assert (result.test_mae < 0.6 * (test - train.mean()).abs().mean()).all()
    assert result.index[result.is_best].tolist() == [result.test_rmse.idxmin()]
    np.testing.assert_allclose(
        result.test_r2, 1 - result.test_rmse**2 / test.var(ddof=0)
    )


def test_planned_classifiers_predict_segment_with_reported_accuracy(
    spark, medium_tables, output
):
    result = to_pandas(
        runs.planned_classification_run(spark, medium_tables, output.path), "model_name"
    )
    assert result.status.tolist() == ["ok"] * 3 and result.n_classes.eq(6).all()
    assert (result[["test_accuracy", "test_f1", "test_roc_auc"]] > 0.75).all().all()
    assert result.index[result.is_best].tolist() == [result.test_accuracy.idxmax()]
    test_df = read_table(spark, medium_tables, "offers").where(
        "offer_id % 5 = 0 AND segment IS NOT NULL"
    )
    for name, accuracy in result.test_accuracy.items():
        scored_df = FittedModel.load(output / "models" / name).predict(test_df)
        assert scored_df.selectExpr("avg(int(prediction = segment))").first()[
            0
        ] == pytest.approx(accuracy)
