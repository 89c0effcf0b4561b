"""Utilities for processing the Arrow batches of a feature table with NumPy."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MERGE_FAN_IN = 64
_MAX_COLLECTED_SUMMARIES = 8
_CHUNK_ROWS = 512
_VALUES_PER_ROW = 1 << 15
_MERGED_BYTES = 64 << 20


def feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return features.flatten().to_numpy().reshape(len(features), -1)


def row_products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute `rows @ weights` with identical results for equal rows, which BLAS does not guarantee."""
    return np.einsum("ij,j...->i...", rows, weights)


def map_features(
    func: Callable[[np.ndarray], np.ndarray],
    several: bool = False,
    chunk_rows: int = _CHUNK_ROWS,
) -> Column:
    """Apply `func` to the `features` matrix in an Arrow UDF, returning a double per row, or an array if `several`."""

    def process_batch(features: pa.Array) -> pa.Array:
        matrix = feature_matrix(features)
        chunks = np.array_split(matrix, math.ceil(len(matrix) / chunk_rows))
        values = np.concatenate([func(chunk) for chunk in chunks])
        if not several:
            return pa.array(values)
        return pa.ListArray.from_arrays(
            np.arange(0, values.size + 1, values.shape[1]), values.ravel()
        )

    return F.arrow_udf(process_batch, "array<double>" if several else "double")(
        "features"
    )


def group_labels_by_features(rows: DataFrame) -> DataFrame:
    """Partially aggregate by `split` and `features`, collecting every label into a `labels` array.

    Aggregation runs map-side on bounded batches, which avoids a shuffle and keeps array sizes bounded.
    """
    return rows.select("split", "features", "label").mapInArrow(
        lambda batches: map(_merged, _coalesce_batches(batches)),
        "split string, features array<double>, labels array<double>",
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _MERGED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    keys = np.column_stack(
        [feature_matrix(rows["features"]), rows["split"].dictionary_encode().indices]
    )
    packed_keys = pa.Array.from_buffers(
        pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys.ravel())]
    )
    group_ids = packed_keys.dictionary_encode().indices.to_numpy()
    order = group_ids.argsort(kind="stable")
    offsets = np.append(0, np.bincount(group_ids).cumsum())
    labels = pa.ListArray.from_arrays(offsets, rows["label"].take(order))
    return (
        rows.select(["split", "features"])
        .take(order[offsets[:-1]])
        .append_column("labels", labels)
    )


def indexed_values(spark: SparkSession, values: Sequence[float]) -> DataFrame:
    """Convert model weights to (index, value) rows. They are sent as large arrays and exploded on the executors."""
    offsets = np.append(np.arange(0, len(values), _VALUES_PER_ROW), len(values))
    chunks = pa.table(
        {
            "start": offsets[:-1],
            "run": pa.ListArray.from_arrays(offsets, np.asarray(values, float)),
        }
    )
    exploded_df = spark.createDataFrame(chunks).selectExpr(
        "start", "posexplode(run) AS (at, value)"
    )
    return exploded_df.selectExpr("start + at AS index", "value")


def reduce_partitions[Partial](
    df: DataFrame,
    summarise: Callable[[Iterable[pa.RecordBatch]], Partial],
    merge: Callable[[Partial, Partial], Partial],
) -> Partial | None:
    """Reduce each non-empty partition to a fixed-size summary and merge the results. Return None if `df` is empty.

    Uses a tree reduction, so each task receives at most a few dozen summaries and the driver collects
    at most eight, regardless of the partition count.
    """

    def make_partition_mapper(reducer: Callable) -> Callable:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if first := list(islice(batches, 1)):
                yield pa.record_batch(
                    {"summary": [pickle.dumps(reducer(chain(first, batches)))]}
                )

        return map_partition

    def merge_summaries(batches: Iterable[pa.RecordBatch]) -> Partial:
        return reduce(
            merge,
            (
                pickle.loads(blob)
                for batch in batches
                for blob in batch["summary"].to_pylist()
            ),
        )

    n_summaries = df.rdd.getNumPartitions()
    summaries_df = df.mapInArrow(make_partition_mapper(summarise), "summary binary")
    while n_summaries > _MAX_COLLECTED_SUMMARIES:
        n_summaries = math.ceil(n_summaries / _MERGE_FAN_IN)
        summaries_df = summaries_df.repartition(n_summaries).mapInArrow(
            make_partition_mapper(merge_summaries), "summary binary"
        )
    summaries = [pickle.loads(row.summary) for row in summaries_df.collect()]
    return reduce(merge, summaries) if summaries else None


def reduce_batches[Partial](
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Partial],
    merge: Callable[[Partial, Partial], Partial],
) -> Partial | None:
    """Like `reduce_partitions`, but apply `summarise` to one batch at a time."""
    return reduce_partitions(
        df, lambda batches: reduce(merge, map(summarise, batches)), merge
    )
