"""Edge case tests for column role inference, missing values, outliers and deduplication."""

from __future__ import annotations

import pytest

from pricewright.operators.categories import (
    RareCategoryMerger,
    most_frequent,
    collect_low_cardinality_vocabularies,
    get_top_categories,
)
from pricewright.operators.duplicates import deduplicate, count_duplicates
from pricewright.operators.missing import Imputer, handle_missing_values
from pricewright.operators.outliers import (
    Clipper,
    OutlierFilter,
    iqr_outliers,
    find_zscore_outliers,
)
from pricewright.operators.profiling import infer_roles, resolve_target
from pricewright.operators.summaries import summarize
from tests.support import INF, NAN, assert_same_rows, frame, collect_sorted_rows


def test_infer_roles_at_threshold_boundaries(spark):
    columns = {
        "seventy_percent": ("IF(id < 70, string(id), 'n/a')", "numeric"),
        "under_seventy": ("IF(id < 69, string(id), NULL)", "text"),
        "twenty": ("concat('v', id % 20)", "categorical"),
        "twenty_one": ("concat('v', id % 21)", "text"),
        "order_id": ("concat('v', id)", "id"),
        "two_texts_and_null": ("nullif(concat('v', id % 3), 'v0')", "binary"),
        "empty_text_counts": ("repeat('x', int(id % 3))", "categorical"),
        "flag": ("id % 2", "binary"),
        "flag_and_null": ("nullif(id % 3, 2)", "numeric"),
        "signed_zeros": ("array(0.0D, -0.0D, 1.0D)[int(id % 3)]", "binary"),
        "ItemID": ("id", "id"),
        "years": ("string(1950 + id)", "numeric"),
        "dates": ("string(date_add(DATE'2020-01-01', int(id)))", "datetime"),
        "one_bad_date": (
            "IF(id = 5, '2021-02-30', string(date_add(DATE'2020-01-01', int(id))))",
            "text",
        ),
        "nested": ("map('k', id)", "text"),
    }
    df = spark.range(100).selectExpr(
        *(f"{sql} AS {name}" for name, (sql, _) in columns.items())
    )
    assert infer_roles(df).roles == {name: role for name, (_, role) in columns.items()}


@pytest.mark.parametrize(
    ("wanted", "found"),
    [
        (None, "last"),
        ("RAM", "ram"),
        ("List Price", "list_price"),
        ("cost", "net_price"),
    ],
)
def test_resolve_target_uses_fuzzy_matching_and_fallbacks(wanted, found):
    assert resolve_target(["ram", "net_price", "list_price", "last"], wanted) == found


def test_resolve_target_raises_when_no_column_matches():
    with pytest.raises(ValueError, match="cost"):
        resolve_target(["ram"], "cost")


@pytest.fixture(scope="module")
def gappy(spark):
    rows = [
        (1.0, "b", 1.0, None),
        (2.0, "a", 5.0, None),
        (9.0, None, None, None),
        (NAN, None, None, 3),
    ]
    return frame(spark, "size double, kind string, half double, sparse int", rows)


def test_auto_strategy_drops_columns_over_half_missing_and_imputes_the_rest(gappy):
    cleaned_df = handle_missing_values(gappy)
    assert_same_rows(
        cleaned_df.collect(),
        [(1.0, "b", 1.0), (2.0, "a", 5.0), (9.0, "a", 3.0), (4.0, "a", 3.0)],
    )
    assert collect_sorted_rows(
        handle_missing_values(cleaned_df)
    ) == collect_sorted_rows(cleaned_df)


def test_explicit_missing_value_strategies(gappy):
    assert handle_missing_values(gappy, "drop_columns").columns == [
        "size",
        "kind",
        "half",
    ]
    assert handle_missing_values(gappy.drop("sparse"), "drop_rows").count() == 2
    imputed_df = handle_missing_values(gappy, "impute", "median", "constant")
    assert (2.0, "Unknown", 3.0, "3") in collect_sorted_rows(imputed_df)
    with pytest.raises(ValueError, match="strategy must be one of"):
        handle_missing_values(gappy, "guess")


def test_numeric_mode_breaks_ties_by_smallest_value_and_preserves_type(spark):
    df = frame(spark, "cores int", [(10,), (9,), (None,)])
    assert most_frequent(df, ["cores"]) == {"cores": "9"}
    assert list(
        collect_low_cardinality_vocabularies(df, ["cores"], 2)["cores"].counts
    ) == ["9", "10"]
    assert_same_rows(
        Imputer.fit(df, categorical=["cores"]).transform(df).collect(),
        [(9,), (9,), (10,)],
    )


def test_top_categories_supports_no_limit_and_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "CASE WHEN id < 1 THEN 'one' WHEN id < 4 THEN 'three' END AS kind"
    )
    expected = [("kind", 1, "three", 3, 0.38), ("kind", 2, "one", 1, 0.12)]
    assert collect_sorted_rows(get_top_categories(df, ["kind"], n=None)) == expected


def test_vocabularies_exclude_high_cardinality_columns(spark):
    actual = collect_low_cardinality_vocabularies(
        spark.range(5000).selectExpr("id", "id % 2 AS side"), ["id", "side"], 100
    )
    assert {column: vocabulary.counts for column, vocabulary in actual.items()} == {
        "side": {"0": 2500, "1": 2500}
    }


def test_category_exactly_at_min_share_is_not_rare(spark):
    df = spark.range(100).selectExpr(
        "CASE WHEN id < 7 THEN 'seven' WHEN id < 13 THEN 'six' END AS kind"
    )
    new_df = frame(spark, "kind string", [("seven",), ("six",), ("unseen",), (None,)])
    merged_df = RareCategoryMerger.fit(df, ["kind"], min_share=0.07).transform(new_df)
    assert_same_rows(merged_df.collect(), [("seven",), ("Other",), ("Other",), (None,)])


def test_summary_reflects_imputation_without_rescanning(spark):
    df = frame(spark, "x double", [(1.0,), (4.0,), (None,), (INF,), (10.0,)])
    expected = summarize(Imputer({"x": -2.0}).transform(df), ["x"])["x"]
    assert vars(summarize(df, ["x"])["x"].filled(-2.0)) == pytest.approx(vars(expected))


def test_outliers_are_listed_counted_clipped_and_removed(spark):
    rows = [(key, float(key % 5), 0.1) for key in range(40)] + [
        (40, 500.0, 0.1),
        (41, None, 0.1),
        (42, INF, 0.1),
    ]
    df = frame(spark, "id int, x double, flat double", rows)
    columns = ["x", "flat"]
    assert collect_sorted_rows(iqr_outliers(df, "id", columns).rows) == [
        ("x", 40, 500.0)
    ]
    zscore_outliers = find_zscore_outliers(df, "id", columns)
    assert [row.id for row in zscore_outliers.rows.collect()] == [40]
    assert [row.n_outliers for row in zscore_outliers.report.collect()] == [1, 0]
    assert Clipper.at_deviations(summarize(df, columns)).changes_per_column(df) == {
        "x": 1,
        "flat": 0,
    }
    outlier_filter = OutlierFilter.fit(df, columns)
    assert (
        outlier_filter.removed == {"x": 1, "flat": 0}
        and outlier_filter.transform(df).count() == 42
    )


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", [1, 3, 5]), ("last", [2, 4, 5]), ("none", [5])]
)
def test_deduplicate_treats_nan_as_null_and_signed_zeros_as_equal(spark, keep, kept):
    rows = [
        (1, None, "a"),
        (2, NAN, None),
        (3, 0.0, "c"),
        (4, -0.0, "d"),
        (5, 1.0, "e"),
    ]
    actual = deduplicate(
        frame(spark, "id int, x double, note string", rows), "id", ["x"], keep
    )
    assert_same_rows(
        actual.drop("n_copies").collect(), [row for row in rows if row[0] in kept]
    )
    if keep != "none":
        assert count_duplicates(actual) == {
            "rows_in_duplicate_groups": 4,
            "rows_removed": 2,
        }
