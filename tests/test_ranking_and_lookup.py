"""Tests for the operators that avoid data skew from hot keys and large groups."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.models.batches import reduce_batches
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import (
    row_numbers,
    add_running_totals,
    get_top_n_per_group,
)
from pricewright.runtime import BROADCAST_BYTES_SETTING, checkpoint_with_size
from tests.support import assert_same_rows, frame, collect_sorted_rows

GROUPS = ["hot"] * 6 + [None, None, "", "rare"]


@pytest.fixture(scope="module")
def weighted_rows():
    rng = random.Random(3)
    return [
        (rng.choice(GROUPS), key, rng.randint(0, 9))
        for key in rng.sample(range(-500, 500), 300)
    ]


def test_row_numbers_are_sequential_within_each_group(any_size, weighted_rows):
    table = checkpoint_with_size(
        frame(any_size, "g string, key int, n int", weighted_rows)
    )
    expected = []
    for group in set(GROUPS):
        group_rows = sorted(
            (row for row in weighted_rows if row[0] == group), key=lambda row: -row[1]
        )
        expected += [
            (*row, position, len(group_rows))
            for position, row in enumerate(group_rows, 1)
        ]
    assert_same_rows(row_numbers(table, ["g"], [F.desc("key")]).collect(), expected)


def test_running_totals_sum_preceding_rows_within_each_group(any_size, weighted_rows):
    table = checkpoint_with_size(
        frame(any_size, "g string, key int, n int", weighted_rows)
    )
    expected = []
    for group in set(GROUPS):
        group_rows = sorted(
            (row for row in weighted_rows if row[0] == group), key=lambda row: row[1]
        )
        prefix_sums = [0, *accumulate(row[2] for row in group_rows)]
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    assert_same_rows(
        add_running_totals(table, ["g"], ["key"], ["n"]).collect(), expected
    )


def test_top_n_per_group_applies_limit_before_shuffle(spark, weighted_rows, capsys):
    top_df = get_top_n_per_group(
        frame(spark, "g string, key int, n int", weighted_rows), ["g"], "key", 2
    )
    expected_keys = sorted(key for group, key, _ in weighted_rows if group == "hot")[:2]
    assert (
        sorted(row.key for row in top_df.collect() if row.g == "hot") == expected_keys
    )
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_join_lookup_matches_null_keys_and_keeps_unmatched_rows(
    any_size, weighted_rows
):
    codes = {"hot": 1, None: 2, "": 3} | {f"unused {i}": 0 for i in range(20)}
    lookup = checkpoint_with_size(frame(any_size, "g string, code int", codes.items()))
    actual = join_lookup(
        frame(any_size, "g string, key int, n int", weighted_rows), lookup, ["g"]
    )
    assert_same_rows(
        actual.collect(), [(*row, codes.get(row[0])) for row in weighted_rows]
    )


def test_shuffle_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(0, 30_000, 1, 32).selectExpr("IF(id % 3 = 0, -1, id) AS key")
    lookup = checkpoint_with_size(
        session.range(-1, 30_000).selectExpr("id AS key", "2 * id AS twice")
    )
    actual = (
        join_lookup(df, lookup, ["key"])
        .selectExpr("twice = 2 * key AS matches", "spark_partition_id()")
        .collect()
    )
    assert len(actual) == 30_000 and all(row.matches for row in actual)
    assert max(Counter(row[1] for row in actual).values()) < 30_000 / 6


def test_checkpoint_reports_row_count_and_byte_size(spark):
    table = checkpoint_with_size(frame(spark, "text string", [("x" * 1000,), (None,)]))
    assert table.n_rows == 2 and 1000 < table.n_bytes < 1200
    empty_table = checkpoint_with_size(table.frame.filter("FALSE"))
    assert (
        empty_table.n_rows,
        empty_table.n_bytes,
        collect_sorted_rows(empty_table.frame),
    ) == (0, 0, [])


def test_reduce_batches_tree_reduces_many_partitions(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert reduce_batches(
        spark.range(0, 1000, 1, 70), count_and_sum, np.add
    ).tolist() == [1000, 499_500]
    assert reduce_batches(spark.range(0), count_and_sum, np.add) is None
