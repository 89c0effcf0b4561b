"""Tests for the physical plan properties that queries need to scale, and for results on empty tables."""

from __future__ import annotations

import re

import pytest

from pricewright.models.fitted import FittedModel
from pricewright.operators.splitting import add_split
from pricewright.queries.inputs import publish_price_model
from pricewright.runtime import map_concurrently
from pricewright.sources.tables import read_table
from tests.support import all_queries

COLUMNS_READ = {
    "spec_text_extraction": {
        "laptop_id",
        "screenresolution",
        "cpu",
        "ram",
        "memory",
        "weight",
    },
    "interaction_features": {
        "offer_id",
        "ram_gb",
        "storage_gb",
        "weight_kg",
        "battery_wh",
    },
    "rare_category_grouping": {"offer_id", "brand", "storage_type", "gpu", "shop"},
    "bins_quantile": {"offer_id", "ram_gb", "final_price"},
    "time_features": {"offer_id", "listed_at"},
    "kfold_assignment": {"offer_id"},
    "plan_reply_parsing": {"reply_id", "stage", "reply"},
    "spec_text_price_model": {"laptop_id", "cpu", "ram", "memory", "price"},
}
EMPTY_RESULT_QUERIES = [
    "csv_upload_ingest",
    "missing_value_report",
    "value_histograms",
    "price_violin_data",
    "price_resample",
    "outlier_winsorize",
    "missing_values_auto",
    "encode_categories_auto",
    "bins_kmeans",
    "stratified_split",
    "kfold_assignment",
    "linear_and_ridge_fit",
    "random_forest_regression",
    "knn_regression",
    "wide_category_price_model",
    "csv_folder_round_trip",
    "logistic_status_classifier",
    "price_segments_kmeans",
    "learning_curve",
    "classification_metrics",
    "stream_daily_price",
]


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_fitted_transformation_is_single_pruned_scan_without_shuffle_or_python(
    spark, small_tables, name, capsys
):
    plan = get_physical_plan(all_queries()[name](spark, small_tables), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == COLUMNS_READ[name]
    assert not re.search("Exchange|Python|Arrow", plan)


def test_splitting_and_scoring_do_not_shuffle(spark, small_tables, output, capsys):
    laptops = read_table(spark, small_tables, "laptops")
    model = FittedModel.load(publish_price_model(spark, small_tables, output))
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(model.predict(add_split(laptops, "laptop_id")), capsys),
    )


def test_null_filters_are_pushed_down(spark, small_tables, capsys):
    plan = get_physical_plan(
        all_queries()["category_cross_counts"](spark, small_tables), capsys
    )
    assert "PushedFilters: [IsNotNull(shop), IsNotNull(segment)]" in plan


def test_large_groups_are_ranked_without_window_functions(
    crowded, small_tables, capsys
):
    assert "Window" not in get_physical_plan(
        all_queries()["residual_qq_points"](crowded, small_tables), capsys
    )


def test_empty_tables_give_empty_results(spark, empty_tables):
    def count_rows(name):
        return name, all_queries()[name](spark, empty_tables).count()

    assert [
        name
        for name, n_rows in map_concurrently(spark, count_rows, EMPTY_RESULT_QUERIES)
        if n_rows
    ] == []


@pytest.mark.parametrize(
    ("name", "n_rows"), [("eda_report", 6), ("kendall_correlation_matrix", 15)]
)
def test_reports_on_empty_table_still_list_columns(spark, empty_tables, name, n_rows):
    assert all_queries()[name](spark, empty_tables).count() == n_rows
