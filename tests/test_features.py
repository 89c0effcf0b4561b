from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from pricewright.operators import features, times
from pricewright.operators.binning import Binner
from pricewright.operators.encoding import encode_categories
from pricewright.operators.frames import with_expressions
from pricewright.operators.scaling import Scaler
from pricewright.queries.features import bins_kmeans, scale_numeric_columns
from tests.support import (
    assert_same_rows,
    frame,
    load,
    read_json,
    collect_sorted_rows,
    to_pandas,
)


def test_kmeans_bins_match_lloyds_algorithm_on_raw_rows(any_size, awkward_tables):
    speeds = load(awkward_tables, "offers").set_index("offer_id").sort_index().cpu_speed
    values = speeds.dropna().to_numpy()
    centroids = values.min() + (np.arange(5) + 0.5) * np.ptp(values) / 5
    for _ in range(300):
        bins = ((centroids[1:] + centroids[:-1]) / 2 <= values[:, None] + 1e-9).sum(
            axis=1
        )
        centroids = np.array(
            [
                values[bins == b].mean() if (bins == b).any() else centroids[b]
                for b in range(5)
            ]
        )
    actual = to_pandas(bins_kmeans(any_size, awkward_tables), "offer_id")
    assert actual.bin.isna().equals(speeds.isna())
    assert actual.bin.dropna().tolist() == bins.tolist()
    np.testing.assert_allclose(actual.centre.dropna(), centroids[bins])


@pytest.mark.parametrize("strategy", ["uniform", "quantile", "kmeans"])
def test_binner_applies_custom_labels_and_handles_constant_columns(spark, strategy):
    df = frame(
        spark,
        "x double, flat int, empty double",
        [(x, 7, None) for x in (1.0, 2.0, 9.0, 10.0)],
    )
    binned = (
        Binner.fit(df, df.columns, 2, strategy, labels=["low", "high"])
        .transform(df)
        .drop("flat", "empty")
    )
    assert_same_rows(
        binned.collect(),
        [(x, "low" if x < 5 else "high", "low", None) for x in (1.0, 2.0, 9.0, 10.0)],
    )


def test_one_hot_encoding_avoids_case_insensitive_name_collisions(spark, output):
    df = frame(spark, "id int, kind string", [(1, "Gaming"), (2, "gaming"), (3, None)])
    encoded = encode_categories(df, ["kind"], drop_first=False)
    assert encoded.columns == ["kind_Gaming", "kind_gaming_2"]
    assert collect_sorted_rows(output.write_table("encoded", encoded.table)) == [
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, 0),
    ]


def test_label_encoding_orders_nulls_by_string_representation(spark):
    df = frame(
        spark,
        "id int, kind string, on boolean",
        [(1, "z", True), (2, "a", False), (3, None, True)],
    )
    assert collect_sorted_rows(encode_categories(df, method="label").table) == [
        (1, 2, 1),
        (2, 0, 0),
        (3, 1, 1),
    ]


def test_saved_scalers_apply_to_new_rows(spark, small_tables, tmp_path):
    scale_numeric_columns(spark, small_tables, str(tmp_path))
    scaler = Scaler(**read_json(tmp_path / "scalers.json")["minmax"])
    ram = load(small_tables, "offers").ram_gb
    new_df = spark.range(1).selectExpr(
        *(f"1000 AS {column}" for column in scaler.centres)
    )
    assert scaler.transform(new_df).first().ram_gb == pytest.approx(
        (1000 - ram.min()) / (ram.max() - ram.min())
    )


def test_derived_features_are_null_on_overflow_or_division_by_zero(spark):
    df = frame(spark, "a double, b double", [(1e308, 0.0)])
    derived = (
        features.build_interaction_features(df)
        | features.build_power_features(df, ["a"])
        | features.build_ratio_features(df, ["a", "b"], ["a"])
    )
    assert with_expressions(df, derived).drop("a", "b").first().asDict() == {
        "a_x_b": 0.0,
        "a_div_b": None,
        "b_div_a": 0.0,
        "a_plus_b": 1e308,
        "a_minus_b": 1e308,
        "b_minus_a": -1e308,
        "a^2": None,
        "b_to_a_ratio": 0.0,
    }


def test_filter_numeric_pairs_excludes_missing_and_non_numeric_columns(spark):
    df = frame(spark, "a int, b string, words string", [(1, "2", "two")])
    assert features.filter_numeric_pairs(
        df, [("a", "b"), ("a", "words"), ("a", "absent")]
    ) == [("a", "b")]


def test_group_statistics_support_additional_aggregations(any_size):
    rows = [("a", 1.0), ("a", 1.0), ("a", 10.0), ("a", None), ("b", None), (None, 5.0)]
    statistics = ["sum", "count", "nunique", "var", "median"]
    actual = features.add_group_statistics(
        frame(any_size, "g string, x double", rows), ["g"], ["x"], statistics
    )
    expected_by_group = {
        "a": (12.0, 3, 2, 27.0, 1.0),
        "b": (0.0, 0, 0, None, None),
        None: (None,) * 5,
    }
    assert_same_rows(
        actual.collect(), [(*row, *expected_by_group[row[0]]) for row in rows]
    )


def test_weeks_and_years_are_resampled_without_gaps(spark):
    df = frame(
        spark,
        "day string, x int",
        [("1969-12-28", 1), ("1969-12-22", 3), ("1970-01-05", 8), ("soon", 9)],
    )
    assert_same_rows(
        times.resample(df, "day", "x", ["week", "year"]).collect(),
        [
            ("week", date(1969, 12, 28), 2, 2.0),
            ("week", date(1970, 1, 4), 0, None),
            ("week", date(1970, 1, 11), 1, 8.0),
            ("year", date(1969, 12, 31), 2, 2.0),
            ("year", date(1970, 12, 31), 1, 8.0),
        ],
    )


def test_hours_are_resampled_across_a_daylight_saving_gap(spark):
    df = frame(
        spark,
        "at timestamp_ntz, x int",
        [(datetime(2018, 11, 3, 23, 5), 1), (datetime(2018, 11, 4, 1, 59), 3)],
    )
    assert_same_rows(
        times.resample_intraday(df, "at", "x").collect(),
        [
            (datetime(2018, 11, 3, 23), 1, 1.0),
            (datetime(2018, 11, 4, 0), 0, None),
            (datetime(2018, 11, 4, 1), 1, 3.0),
        ],
    )


def test_only_valid_date_columns_are_expanded(spark):
    df = frame(
        spark,
        "sold date, made string, note string",
        [(date(2022, 1, 1), "2020-03-04 05:06:07", "2020")],
    )
    row = times.expand_dates(df).first().asDict()
    assert (
        row["sold_dayofweek"],
        row["sold_is_weekend"],
        row["made_minute"],
        row["note"],
    ) == (5, 1, 6, "2020")
    assert not {"sold", "made", "sold_hour", "note_year"} & set(row)
