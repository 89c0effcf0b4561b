from __future__ import annotations

import math

import numpy as np
import pytest

from pricewright.operators.splitting import (
    add_split,
    bootstrap_weight_expr,
    consecutive_fold_expr,
    shuffled_fold_expr,
)
from pricewright.queries.splits import (
    kfold_assignment,
    stratified_split,
    train_test_split,
)
from tests.support import frame, load, collect_sorted_rows, to_pandas


def assert_uniform_sample(is_sampled):
    """Assert that about 20% of each contiguous ID range and each ID modulo bucket is sampled."""
    ids = is_sampled.index.to_numpy()
    for grouping in (np.arange(len(ids)) * 8 // len(ids), ids % 5, ids % 2):
        for _, group in is_sampled.groupby(grouping):
            assert abs(group.mean() - 0.2) < 2 / math.sqrt(len(group))


def test_train_test_split_has_exact_size_and_writes_partitioned_output(
    any_size, awkward_tables, output
):
    is_test = (
        to_pandas(
            train_test_split(any_size, awkward_tables, output.path), "offer_id"
        ).split
        == "test"
    )
    offers = load(awkward_tables, "offers")
    assert len(is_test) == len(offers) and is_test.sum() == math.ceil(len(offers) / 5)
    assert_uniform_sample(is_test)
    assert output.read_table("offers/split=test").columns == list(offers.columns)


def test_stratified_split_preserves_stratum_proportions(any_size, awkward_tables):
    actual = to_pandas(stratified_split(any_size, awkward_tables), "offer_id")
    is_test = actual.split == "test"
    n_test = math.ceil(len(actual) / 5)
    assert is_test.sum() == n_test
    for _, stratum in is_test.groupby(actual.brand, dropna=False):
        assert abs(stratum.sum() - len(stratum) * n_test / len(actual)) < 1
    assert_uniform_sample(is_test)


def test_folds_have_exact_sizes(any_size, awkward_tables):
    actual = to_pandas(kfold_assignment(any_size, awkward_tables), "offer_id")
    expected = [
        fold
        for fold, fold_keys in enumerate(np.array_split(actual.index, 5))
        for _ in fold_keys
    ]
    assert actual.fold.tolist() == sorted(actual.shuffled_fold) == expected
    for fold in range(5):
        assert_uniform_sample(actual.shuffled_fold == fold)


@pytest.mark.parametrize("stratify", [None, "kind"])
def test_split_depends_on_seed_but_not_partitioning(spark, stratify):
    df = spark.range(101).selectExpr("concat('key ', id) AS name", "id % 3 AS kind")
    baseline = collect_sorted_rows(add_split(df, "name", 0.3, stratify=stratify))
    assert sum(row[2] == "test" for row in baseline) == 31
    assert (
        collect_sorted_rows(
            add_split(df.repartition(5, "kind"), "name", 0.3, stratify=stratify)
        )
        == baseline
    )
    assert (
        collect_sorted_rows(add_split(df, "name", 0.3, seed=7, stratify=stratify))
        != baseline
    )


def test_fewer_rows_than_folds_fill_the_first_folds(spark):
    df = frame(spark, "id bigint", [(2**63 - 1,), (-(2**63),), (0,)])
    folds = (
        df.selectExpr(
            "id", consecutive_fold_expr(df, "id"), shuffled_fold_expr(df, "id")
        )
        .orderBy("id")
        .collect()
    )
    assert [row[1] for row in folds] == sorted(row[2] for row in folds) == [0, 1, 2]


def test_bootstrap_weights_have_poisson_mean_and_variance(spark):
    weights_df = spark.range(50_000).selectExpr(
        f"{bootstrap_weight_expr('id', 1)} AS n"
    )
    assert list(weights_df.selectExpr("avg(n)", "var_pop(n)").first()) == pytest.approx(
        [1, 1], abs=0.03
    )


def test_consecutive_folds_handle_sparse_keys_without_row_numbers(spark, monkeypatch):
    monkeypatch.delattr("pricewright.operators.splitting.row_numbers")
    keys = [
        -(2**63),
        *range(-3000, 3000, 3),
        *(2**40 + 7 * i for i in range(501)),
        2**63 - 1,
    ]
    df = frame(spark, "id bigint", [(key,) for key in keys])
    actual = to_pandas(
        df.selectExpr("id", f"{consecutive_fold_expr(df, 'id', 7)} AS fold"), "id"
    ).fold
    assert actual.tolist() == [
        fold
        for fold, fold_keys in enumerate(np.array_split(keys, 7))
        for _ in fold_keys
    ]
