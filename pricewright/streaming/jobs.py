"""Streaming jobs that score price requests and maintain price and error tables.

No job uses a watermark, so arbitrarily late rows are still aggregated into the correct period or
deduplicated. Each job stores its progress in `checkpoint` next to its output, so restarting with the
same folder resumes without losing or duplicating rows. By default a job processes the available data
and stops; with a `trigger_interval`, such as '1 minute', it keeps running.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.evaluation.regression import METRICS, RESIDUAL
from pricewright.functions.aggregates import mean
from pricewright.functions.columns import as_number, as_time
from pricewright.functions.sql import quote, quoted
from pricewright.jobs.scoring import PREDICTION
from pricewright.models.fitted import FittedModel
from pricewright.operators.frames import aggregate
from pricewright.sources.folders import Folder
from pricewright.streaming.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def price_requests(
    requests: DataFrame,
    model: FittedModel,
    key: str,
    passthrough_columns: Sequence[str],
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append one (`key`, `passthrough_columns`..., predicted_price) row per distinct request to `predictions`."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Streaming deduplication has no map-side step, so all duplicates of a request would be shuffled to one task.
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    # Score first so that only these few columns are shuffled; the state store holds only the keys.
    predictions = model.predict(requests, PREDICTION).select(
        *quoted([key, *passthrough_columns, PREDICTION])
    )
    predictions = predictions.mapInArrow(
        deduplicate_batches, predictions.schema
    ).dropDuplicates([key])
    path = (output / "predictions").path
    query = _start_stream(
        predictions.writeStream.format("parquet").option("path", path),
        output,
        trigger_interval,
        growing_state=True,
    )
    return StreamJob(
        query, lambda: output.spark.read.schema(predictions.schema).parquet(path)
    )


def track_latest_prices(
    requests: DataFrame,
    model: FittedModel,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain (listing_id, request_id, predicted_price) for the latest request of each listing.

    Requests are ordered by `sent_at`, with nulls treated as oldest. Ties go to the highest `request_id`.
    """
    predictions = model.predict(requests.filter("listing_id IS NOT NULL"), PREDICTION)
    latest = aggregate(
        predictions,
        ["listing_id"],
        {"latest": f"max(struct(sent_at, request_id, {PREDICTION}))"},
    )
    latest_prices = latest.select(
        "listing_id", "latest.request_id", f"latest.{PREDICTION}"
    )
    return _start_upsert_stream(
        latest_prices, ["listing_id"], output, trigger_interval, growing_state=True
    )


def track_daily_prices(
    offers: DataFrame,
    time_column: str,
    group_column: str,
    price_column: str,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain n_values, mean_price, min_price and max_price per `day` and group."""
    prices = offers.selectExpr(
        f"date({as_time(offers, time_column)}) AS day",
        quote(group_column),
        f"{as_number(offers, price_column)} AS price",
    )
    aggregations = {
        "n_values": "count(1)",
        "mean_price": mean("price"),
        "min_price": "min(price)",
        "max_price": "max(price)",
    }
    return _start_upsert_stream(
        aggregate(prices.dropna(), ["day", group_column], aggregations),
        ["day", group_column],
        output,
        trigger_interval,
    )


def track_monthly_errors(
    scored: DataFrame,
    time_column: str,
    model_column: str,
    output: Folder,
    trigger_interval: str | None = None,
) -> StreamJob:
    """Maintain the error metrics of scored rows per model and `month_end`."""
    predictions = scored.selectExpr(
        quote(model_column),
        f"last_day({as_time(scored, time_column)}) AS month_end",
        "label",
        "prediction",
    )
    aggregations = {"n_rows": "count(1)", "mean_residual": f"round(avg({RESIDUAL}), 9)"}
    aggregations |= {name: METRICS[name] for name in ("rmse", "mae", "max_error", "r2")}
    keys = [model_column, "month_end"]
    return _start_upsert_stream(
        aggregate(predictions.dropna(), keys, aggregations),
        keys,
        output,
        trigger_interval,
    )


def _start_upsert_stream(
    aggregated: DataFrame,
    keys: Sequence[str],
    output: Folder,
    trigger_interval: str | None,
    growing_state: bool = False,
) -> StreamJob:
    """Start a stream that upserts the groups updated by each micro-batch into `table`."""
    table = KeyedTable(output / "table", aggregated.schema, keys)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(table.merge)
    return StreamJob(
        _start_stream(writer, output, trigger_interval, growing_state), table.read
    )


def _start_stream(
    writer: DataStreamWriter,
    output: Folder,
    trigger_interval: str | None,
    growing_state: bool,
) -> StreamingQuery:
    """Start a stream. Use RocksDB for state that grows with the data, unless a state store is already configured."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer = writer.option("checkpointLocation", (output / "checkpoint").path)
    conf = output.spark.conf
    with _start_lock:
        if not growing_state or conf.get(_STATE_STORE, None):
            return writer.start()
        # A query copies the session config on start, so the override can be unset right afterwards.
        conf.set(_STATE_STORE, _ROCKSDB)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE)
