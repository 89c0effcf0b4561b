"""Tests for the Feistel permutation and the shard assignment based on it."""

from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewright.llm import queries
from pricewright.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.support import collect_by_doc_id, documents, get_physical_plan
from tests.support import frame


@pytest.mark.parametrize("n", [1, 2, 17, 1024, 1025])
def test_cycle_walking_produces_permutation(spark, n):
    permuted = [
        row[0]
        for row in spark.range(n)
        .select(permute_index(F.col("id"), n, seed=3))
        .collect()
    ]
    assert sorted(permuted) == list(range(n))
    assert n < 1000 or abs(np.corrcoef(permuted, range(n))[0, 1]) < 0.15


def test_positions_depend_on_seed_but_not_partitioning(spark):
    docs = documents(spark, ["the same text"] * 200)
    positions = collect_by_doc_id(assign_shards(docs, 7), "position")
    assert positions == collect_by_doc_id(
        assign_shards(docs.repartition(11), 7), "position"
    )
    assert positions != collect_by_doc_id(assign_shards(docs, 7, seed=1), "position")


def test_splitting_hot_key_preserves_positions(spark, crowded):
    rows = [(i, f"text {i}", {"copy": 0}) for i in range(100)] + [
        (None, None, {"copy": i % 40}) for i in range(120)
    ]

    def run_sharding(session, rows):
        sharded_df = assign_shards(
            frame(session, "doc_id bigint, text string, notes map<string, int>", rows),
            7,
        )
        return sorted(
            (row.position, row.doc_id, row.notes["copy"])
            for row in sharded_df.collect()
        ), get_physical_plan(sharded_df)

    (unsplit, unsplit_plan), (split, split_plan) = run_sharding(
        spark, rows
    ), run_sharding(crowded, rows[::-1])
    assert "Union" in split_plan and "Union" not in unsplit_plan
    assert split == unsplit and [assignment[0] for assignment in unsplit] == list(
        range(len(rows))
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, map(str, range(100))), 3),
        str(tmp_path / "shards"),
    )
    for shard, n_rows in enumerate([34, 33, 33]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(n_rows))


def test_shard_assignment_query_does_not_shuffle_text(spark, small_tables, capsys):
    queries.shard_assignment(spark, small_tables).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        re.search(r"\b(row|text)#", columns) for columns in exchange_inputs
    )


def test_shard_assignment_query_is_balanced_and_contiguous_without_udfs(
    spark, small_tables
):
    sharded_df = queries.shard_assignment(spark, small_tables)
    assert "Python" not in get_physical_plan(sharded_df)
    assignments = sorted((row.slot, row.shard) for row in sharded_df.collect())
    assert assignments == [divmod(position, 24) for position in range(len(assignments))]
