from __future__ import annotations

import numpy as np
import pytest

from pricewright.jobs.charts import write_chart_tables
from pricewright.operators.distributions import Distribution, unpivot_numeric
from pricewright.operators.histograms import density_curve
from pricewright.queries.exploration import (
    eda_report,
    price_density_curve,
    price_violin_data,
)
from pricewright.queries.profiling import approx_column_profile
from tests.support import frame, load, read_json, to_pandas


def assert_density(curve, values, n_points, cut):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(
        values.min() - cut * bandwidth, values.max() + cut * bandwidth, n_points
    )
    exact = (
        np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )
    assert curve.index.tolist() == list(range(n_points))
    np.testing.assert_allclose(curve.x, grid, atol=1e-7)
    np.testing.assert_allclose(curve.density, exact, atol=0.003 * exact.max())


def test_quantiles_match_numpy(any_size):
    rng = np.random.default_rng(5)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "tied": rng.integers(0, 4, 150),
        "wide": rng.lognormal(size=151),
    }
    rows = [
        (name, float(value)) for name, values in groups.items() for value in values
    ] + [("none", None)]
    levels = {"low": 0.0, "third": 1 / 3, "median": 0.5, "p99": 0.99, "high": 1.0}
    actual = to_pandas(
        Distribution(frame(any_size, "g string, value double", rows), ["g"]).summary(
            levels
        ),
        "g",
    )
    for name, values in groups.items():
        assert actual.loc[name, list(levels)].tolist() == pytest.approx(
            np.quantile(values, list(levels.values()))
        )
    assert (
        actual.n_values["none"] == 0
        and actual.loc["none"].drop("n_values").isna().all()
    )


def test_box_statistics_and_moments_match_numpy_across_magnitudes(any_size):
    rng = np.random.default_rng(8)
    groups = {
        "one_bucket": 1e9 + rng.standard_t(3, 900),
        "around_zero": np.append(rng.standard_t(2, 2000), [0.0] * 50).round(2),
        "dense_at_the_fences": -100 + rng.laplace(size=3000),
        "tiny_to_huge": 10.0 ** rng.uniform(-30, 30, 300),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    distribution = Distribution(
        frame(any_size, "g string, value double", rows), ["g"], with_shape=True
    )
    for box in distribution.box_summary().collect():
        values = groups[box.g]
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1) - 1e-9)
            & (values <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        z = (values - values.mean()) / values.std()
        assert (box.q1, box.median, box.q3) == pytest.approx(
            (q1, median, q3), rel=1e-14, abs=0
        )
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())
        assert box.n_outliers == len(values) - len(inliers) > 0
        expected = (values.std(ddof=1), np.mean(z**3), np.mean(z**4) - 3)
        assert (box.std, box.skewness, box.kurtosis) == pytest.approx(
            expected, rel=1e-5, abs=1e-5
        )


def test_price_density_approximates_exact_kde(any_size, awkward_tables):
    prices = load(awkward_tables, "offers").final_price.dropna().to_numpy()
    assert_density(
        to_pandas(price_density_curve(any_size, awkward_tables), "point"),
        prices,
        200,
        3,
    )


def test_density_is_accurate_when_outlier_coarsens_grid(spark):
    values = np.append(np.random.default_rng(2).normal(size=5000), 1e6)
    curve = density_curve(
        unpivot_numeric(frame(spark, "v double", zip(values.tolist())), ["v"]),
        ["column_name"],
    )
    assert_density(to_pandas(curve, "point"), values, 200, 3)


def test_density_curve_is_empty_for_constant_column(spark):
    assert density_curve(
        unpivot_numeric(frame(spark, "v double", [(0.1,)] * 7), ["v"]), ["column_name"]
    ).isEmpty()


def test_violin_data_has_density_and_exact_quartiles_per_segment(spark, awkward_tables):
    actual = to_pandas(price_violin_data(spark, awkward_tables), ["segment", "point"])
    by_segment = (
        load(awkward_tables, "offers")
        .dropna(subset="final_price")
        .groupby("segment")
        .final_price
    )
    non_constant = {
        segment: prices.to_numpy()
        for segment, prices in by_segment
        if prices.nunique() > 1
    }
    assert set(actual.index.unique("segment")) == set(non_constant)
    for segment, prices in non_constant.items():
        assert_density(actual.loc[segment], prices, 100, 2)
        assert np.allclose(
            actual.loc[segment][["q1", "median", "q3"]],
            np.quantile(prices, [0.25, 0.5, 0.75]),
        )


def test_approx_column_profile_is_within_error_bounds(spark, medium_tables):
    offers = load(medium_tables, "offers")
    for row in approx_column_profile(spark, medium_tables).collect():
        values = offers[row.column_name].dropna()
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if row.column_name in ("model_id", "shop", "title"):
            assert row.median is None
            continue
        tolerance = 0.001 + 1 / len(values)
        assert (row["min"], row["max"]) == (values.min(), values.max())
        for level, estimate in [(0.25, row.q25), (0.5, row.median), (0.75, row.q75)]:
            assert (values < estimate).mean() <= level + tolerance and (
                values <= estimate
            ).mean() >= level - tolerance


def test_eda_report_writes_chart_tables(spark, small_tables, output):
    eda_report(spark, small_tables, output.path)
    offers = load(small_tables, "offers")
    bars = output.read_table("target_histogram").where("scale = 'linear'").collect()
    assert (
        len(bars) == 30
        and sum(bar.n_values for bar in bars) == offers.final_price.count()
    )
    assert output.read_table("correlations").count() == 15
    assert (
        to_pandas(output.read_table("columns"), "column_name").n_missing["gpu"]
        == offers.gpu.isna().sum()
    )
    assert {"segment", "storage_type"} <= {
        row.column_name for row in output.read_table("target_by_category").collect()
    }


def test_write_chart_tables_handles_each_chart_kind_and_records_failures(
    spark, output, tmp_path
):
    rows = [
        (
            key,
            "ab"[key % 2],
            "xyz"[key % 3],
            float(key % 7 + 1),
            key * 2.0 if key else None,
        )
        for key in range(40)
    ]
    df = frame(
        spark,
        "id int, value string, `shop name` string, size double, price double",
        rows,
    )
    valid = [
        {"kind": "distribution", "columns": ["size"], "hue": "value"},
        {"kind": "box", "columns": ["price"]},
        {"kind": "violinplot", "columns": ["value", "price"], "hue": "shop name"},
        {"kind": "bar", "columns": ["shop name", "price"], "hue": "value"},
        {"kind": "scatter", "columns": ["size", "price"], "hue": "value"},
        {"kind": "correlation"},
        {"kind": "missing_values"},
        {"kind": "density", "columns": ["price"], "hue": "value"},
    ]
    invalid = [
        {"kind": "line", "columns": ["size", "absent"]},
        {"kind": "pair", "columns": ["value"]},
        {"colour": "red"},
    ]
    actual = to_pandas(
        write_chart_tables(df, "id", valid + invalid, output), "request_no"
    )
    assert actual.chart.eq("error").tolist() == [False] * len(valid) + [True] * len(
        invalid
    )
    row_counts = [
        output.read_table(table).count() for table in actual.table_name.dropna()
    ]
    assert row_counts[1:4] == [1, 600, 6] and row_counts[5:] == [3, 1, 400]
    assert "absent" in read_json(tmp_path / "requests.json")[len(valid)]["reason"]
