"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricewright.queries import get_equivalent_sql, streams
from pricewright.streaming.keyed_table import KeyedTable
from tests import by_hand
from tests.support import assert_same_rows, frame, collect_sorted_rows, run_sql


@pytest.fixture
def deliver(spark, awkward_tables, tmp_path):
    """Return a function that streams a table in two randomly ordered batches and returns the final result.

    The checkpoint's commit log is cleared between batches to simulate a crash, forcing a replay of the first batch.
    """

    def run_stream(query, table_name):
        source_dir = tmp_path / "in" / f"{table_name}.parquet"
        output_dir = tmp_path / "out"
        source_dir.mkdir(parents=True)
        shutil.copy(f"{awkward_tables}/laptops.parquet", source_dir.parent)
        rows = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        first_indices, second_indices = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 2
        )
        pq.write_table(rows.take(first_indices), source_dir / "first.parquet")
        query(spark, str(source_dir.parent), str(output_dir))
        for commit in list((output_dir / "checkpoint" / "commits").iterdir()):
            commit.unlink()
        pq.write_table(rows.take(second_indices), source_dir / "second.parquet")
        return query(spark, str(source_dir.parent), str(output_dir))

    return run_stream


def test_price_scoring_deduplicates_requests(deliver, awkward_tables):
    requests = by_hand.predict_request_prices(awkward_tables)
    assert requests.request_id.duplicated().any()
    expected = requests.drop_duplicates("request_id")[["request_id", "predicted_price"]]
    actual = deliver(streams.stream_price_scoring, "new_laptops").drop("listing_id")
    assert_same_rows(actual.collect(), expected.itertuples(index=False))


def test_upsert_keeps_latest_price_per_listing(deliver, awkward_tables):
    requests = (
        by_hand.predict_request_prices(awkward_tables)
        .dropna(subset="listing_id")
        .astype({"listing_id": int})
    )
    latest = (
        requests.sort_values(["sent_at", "request_id"], na_position="first")
        .groupby("listing_id")
        .tail(1)
    )
    expected = latest[["listing_id", "request_id", "predicted_price"]].itertuples(
        index=False
    )
    assert_same_rows(
        deliver(streams.stream_latest_price_upsert, "new_laptops").collect(), expected
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [("stream_daily_price", "offers"), ("stream_error_monitor", "valuations")],
)
def test_late_rows_are_aggregated_by_event_time(deliver, awkward_tables, name, table):
    _, expected = run_sql(get_equivalent_sql(name), awkward_tables)
    assert_same_rows(deliver(getattr(streams, name), table).collect(), expected)


def test_keyed_table_ignores_replayed_batches_and_uncommitted_writes(spark, output):
    def make_batch(*rows):
        return frame(spark, "key string, value int", rows)

    table = KeyedTable(output, make_batch().schema, ["key"])
    assert collect_sorted_rows(table.read()) == []
    table.merge(make_batch(("a", 1), ("b", 1)), 0)
    table.merge(make_batch(("b", None), ("c", 2)), 1)
    table.merge(make_batch(("b", 99)), 1)
    output.write_table("part-crashed", make_batch(("a", 99)))
    assert_same_rows(table.read().collect(), [("a", 1), ("b", None), ("c", 2)])
    table.merge(make_batch(("a", 3)), 2)
    table.merge(make_batch(("c", 4)), 3)
    assert_same_rows(table.read().collect(), [("a", 3), ("b", None), ("c", 4)])


def test_small_batches_do_not_rewrite_large_keyed_table(spark, output):
    def make_batch(n_keys, value):
        return spark.range(n_keys).selectExpr("id AS key", f"{value} AS value")

    table = KeyedTable(output, make_batch(0, 0).schema, ["key"])
    table.merge(make_batch(1000, 0), 0)
    (base_part,) = table.live_parts()
    for batch_id in range(1, 23):
        table.merge(make_batch(3, batch_id), batch_id)
    assert base_part in table.live_parts() and len(table.live_parts()) == 2
    assert sorted(collect_sorted_rows(table.read().filter("value > 0"))) == [
        (0, 22),
        (1, 22),
        (2, 22),
    ]
