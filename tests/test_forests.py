"""Tests for random forest row storage and for the work shared across trees and hyperparameter settings."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pricewright.models import bagging, binned
from pricewright.models.base import TrainingSet
from pricewright.models.trees import RandomForest
from tests.support import to_pandas, make_training_set


@pytest.fixture
def small_shards(monkeypatch):
    """Reduce the shard size to 1,000 rows of two features each."""
    monkeypatch.setattr(binned, "_SHARD_BYTES", 34_000)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records the input of each forest training pass."""
    calls, find_splits = [], bagging._find_splits
    monkeypatch.setattr(
        bagging,
        "_find_splits",
        lambda rows, *args: calls.append(rows) or find_splits(rows, *args),
    )
    return calls


def test_only_oversized_cells_are_split_across_shards(spark, small_shards):
    grid = np.indices((20, 20), float).reshape(2, -1).T
    x = np.vstack([np.tile(grid, (5, 1)), np.zeros((2000, 2))])
    rows = binned.binned_rows(
        make_training_set(spark, x, np.arange(4000.0)), by_label=False
    )
    blocks = [pickle.loads(row.block) for row in rows.blocks.collect()]
    assert sorted(label for block in blocks for label in block["labels"]) == list(
        range(4000)
    )
    assert len(blocks) == 4 and max(len(block["labels"]) for block in blocks) < 1250
    assert sum(len(block["starts"]) for block in blocks) == 399 + 4


def test_forest_trains_in_one_pass_per_level_regardless_of_partitioning(
    spark, small_shards, passes
):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (3000, 2)).astype(float)
    df = make_training_set(spark, x, x @ [100, 10] + rng.normal(size=3000)).rows
    forests = [
        RandomForest(max_depth=2).fit(TrainingSet(df.repartition(n), 2)) for n in (1, 5)
    ]
    single_partition, multi_partition = (
        to_pandas(forest.transform(df), "key").prediction for forest in forests
    )
    assert (
        len(passes) == 2 * 2
        and len({tree.value[0, 0] for tree in forests[0].trees}) == 100
    )
    np.testing.assert_array_equal(single_partition, multi_partition)
    np.testing.assert_allclose(single_partition, x @ [100, 10], atol=0.2)


def test_one_hot_features_are_packed_losslessly_into_one_column(
    spark, small_shards, passes
):
    category = np.arange(1200) % 8
    size = np.arange(1200) // 8 % 30
    y = 10.0 * category
    train = make_training_set(spark, np.column_stack([np.eye(8)[category], size]), y)
    forest = RandomForest(n_estimators=2).fit(train)
    np.testing.assert_allclose(
        to_pandas(forest.transform(train.rows), "key").prediction, y
    )
    blocks = [pickle.loads(row.block) for row in passes[0].blocks.collect()]
    assert [len(block["codes"]) for block in blocks] == [2, 2]
    assert sum(len(block["starts"]) for block in blocks) == 8 * 30


def test_large_cells_are_preaggregated_without_changing_trees(
    spark, passes, monkeypatch
):
    rng = np.random.default_rng(3)
    x = np.vstack(
        [rng.integers(0, 2, (20_000, 2)), rng.integers(2, 6, (25, 2))]
    ).astype(float)
    df = make_training_set(spark, x, x @ [7, 2] + rng.normal(size=len(x))).rows
    forest = RandomForest(8, 3).fit(TrainingSet(df, 2))
    assert sum(len(row.block) for row in passes[-1].blocks.collect()) < len(x)
    monkeypatch.setattr("pricewright.models.resamples._STORED_BYTES_PER_ROW", 0)
    for actual, expected in zip(
        forest.trees, RandomForest(8, 3).fit(TrainingSet(df, 2)).trees, strict=True
    ):
        np.testing.assert_array_equal(actual.threshold, expected.threshold)
        np.testing.assert_array_equal(actual.value, expected.value)


def test_prediction_routes_upper_levels_bitwise_and_averages_trees(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 20, (1003, 3)).astype(float)
    full_forest = RandomForest(4).fit(
        make_training_set(spark, x, np.exp(x[:, 0] / 4) + rng.normal(size=len(x)))
    )
    x_boundary = x + rng.integers(-1, 2, x.shape) / 2

    def predict_row(tree, row):
        node = 0
        while tree.left[node] != node:
            node = tree.left[node] + (row[tree.feature[node]] > tree.threshold[node])
        return tree.value[node, 0]

    def fail_on_leaf_lookup(tree, matrix):
        raise AssertionError("Every row was looked up on every level")

    monkeypatch.setattr(type(full_forest.trees[0]), "leaves", fail_on_leaf_lookup)
    df = make_training_set(spark, x_boundary, np.zeros(len(x))).rows
    for depths in ([0, 3, 8, 10], [0]):
        forest = replace(
            full_forest,
            trees=[tree.cut(depth) for tree, depth in zip(full_forest.trees, depths)],
        )
        expected = [
            np.mean([predict_row(tree, row) for tree in forest.trees])
            for row in x_boundary
        ]
        np.testing.assert_allclose(
            to_pandas(forest.transform(df), "key").prediction, expected, rtol=1e-12
        )


def test_training_pass_computes_node_totals_without_per_cell_traversal_of_upper_levels(
    spark, monkeypatch
):
    x = np.random.default_rng(5).normal(size=(2001, 3))
    calls = []
    find_splits = bagging._find_splits
    lookups = []
    gather = bagging.gather

    def spy_on_find_splits(rows, step, trees):
        calls.append((rows, step, trees[0]))
        return find_splits(rows, step, trees)

    monkeypatch.setattr(bagging, "_find_splits", spy_on_find_splits)
    RandomForest(1, 9).fit(make_training_set(spark, x, 50 + x @ [3, 2, 1]))
    monkeypatch.setattr(
        bagging,
        "gather",
        lambda table, idx: lookups.append((level, table.ndim)) or gather(table, idx),
    )
    blocks = calls[0][0].blocks.toArrow().to_batches()
    for level, (_, step, tree) in enumerate(calls[1:], 1):
        (totals,) = bagging._total(step, {0: tree}, iter(blocks))
        weights, sums = pickle.loads(totals["content"][0].as_py())[1][:, :, -1]
        np.testing.assert_allclose(sums / weights, tree.value[step.nodes[0], 0])
    traversed_levels = {level for level, ndim in lookups if ndim == 2}
    assert len(calls) == 9 and traversed_levels == {7, 8}
