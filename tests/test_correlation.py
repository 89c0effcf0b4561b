from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from pricewright.operators.correlation import (
    Correlation,
    correlations,
    sort_by_strength,
    get_target_correlations,
)
from pricewright.queries.exploration import kendall_correlation_matrix
from pricewright.queries.inputs import SPECS_AND_PRICE
from tests.support import INF, NAN, assert_same_rows, frame, load

METHODS = ["pearson", "spearman", "kendall"]


def test_kendall_matches_brute_force_pairwise_comparison(any_size, awkward_tables):
    offers = load(awkward_tables, "offers")
    expected = []
    for a, b in combinations(SPECS_AND_PRICE, 2):
        x, y = (
            np.sign(np.subtract.outer(values, values))
            for values in offers[[a, b]].dropna().to_numpy(float).T
        )
        expected.append(
            (
                a,
                b,
                len(x),
                float((x * y).sum() / np.sqrt(np.abs(x).sum() * np.abs(y).sum())),
            )
        )
    assert_same_rows(
        kendall_correlation_matrix(any_size, awkward_tables).collect(), expected
    )


@pytest.mark.parametrize("method", METHODS)
def test_correlation_is_null_for_constant_and_empty_columns(spark, method):
    rows = [
        (1.0, 0.1, None, 3.0),
        (2.0, 0.1, NAN, 2.0),
        (3.0, 0.1, INF, 1.0),
        (None, 0.1, None, 9.0),
    ]
    df = frame(spark, "x double, flat double, empty double, falling double", rows)
    assert correlations(df, df.columns, method)[:3] == [
        Correlation("x", "flat", 3, None),
        Correlation("x", "empty", 0, None),
        Correlation("x", "falling", 3, pytest.approx(-1.0)),
    ]


def test_pearson_is_numerically_stable_with_large_offset(spark):
    x, noise = np.random.default_rng(0).normal(size=(2, 200))
    df = frame(
        spark, "x double, y double", zip((x + 1e9).tolist(), (x + noise).tolist())
    )
    assert correlations(df, ["x", "y"])[0].corr == pytest.approx(
        np.corrcoef(x, x + noise)[0, 1], abs=1e-6
    )


def test_target_correlations_are_sorted_by_strength():
    pairs = [
        Correlation("a", "y", 5, None),
        Correlation("b", "y", 5, 0.2),
        Correlation("y", "c", 5, -0.9),
    ]
    assert [
        pair.column_a for pair in sort_by_strength(get_target_correlations(pairs, "y"))
    ] == ["c", "b", "a"]
