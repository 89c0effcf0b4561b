"""Feature binning and compact row storage for multi-pass tree training.

A feature's bin index is the number of candidate thresholds below its value. Adjacent features with low joint
cardinality, such as a one-hot block, are bundled into a one-byte code. Rows with identical codes form a cell.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.aggregates import mean
from pricewright.functions.sql import literal
from pricewright.models.base import TrainingSet
from pricewright.models.batches import feature_matrix, map_features
from pricewright.operators.frames import aggregate
from pricewright.operators.splitting import uniform_random_expr
from pricewright.runtime import checkpoint, checkpoint_with_size

N_CODES = 64
# As in MLlib, candidate thresholds are the 32-quantiles of about 10,000 sampled rows. Split selection uses all rows.
_N_BINS = 32
_THRESHOLD_ROWS = 10_000
_CELL_THRESHOLD_ROWS = 50_000
_THRESHOLD_SEED = 7_919
# Below this row count a pass is a single short task, so aggregating rows into cells gives no speedup.
_FEWEST_MERGED_ROWS = 50_000
# Each task holds one shard in memory and processes it in blocks sized for the CPU cache.
_SHARD_BYTES = 96 << 20
_ROW_OVERHEAD_BYTES = 32
_BLOCK_ROWS = 1 << 17
# Cells estimated by sampling to exceed this fraction of a shard count as skewed. This only affects partitioning.
_MAX_CELL_FRACTION = 1 / 16
_SAMPLE_PER_SHARD = 1024


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data: candidate `thresholds` per feature, and row `blocks` with one partition per shard.

    Each block is a pickled dict of `labels` (ordered by cell), `starts` (row offset per cell), `codes` (per cell),
    `bundle` (each feature's row in `codes`), `bins` (each feature's code-to-bin lookup) and a `salt` for sampling.
    """

    thresholds: Sequence[np.ndarray]
    blocks: DataFrame
    n_shards: int


def binned_rows(train: TrainingSet, by_label: bool) -> BinnedRows:
    """Bin and checkpoint all rows in a layout that depends only on the data. `by_label` also splits cells by label."""

    def build() -> BinnedRows:
        thresholds = _compute_thresholds(train, _THRESHOLD_ROWS, _midpoint_thresholds)
        n_shards = math.ceil(
            train.n_rows * (train.width + _ROW_OVERHEAD_BYTES) / _SHARD_BYTES
        )
        sharded_df = _binned(train.rows, thresholds).repartition(
            n_shards, _shard_key(train, thresholds, n_shards)
        )
        blocks_df = sharded_df.mapInArrow(
            partial(_pack_blocks, by_label), "block binary"
        )
        return BinnedRows(thresholds, checkpoint(blocks_df), n_shards)

    return train.once(("binned", by_label), build)


def weighted_cells(
    train: TrainingSet, by_label: bool
) -> tuple[DataFrame, list[list[float]]]:
    """Return one row per cell, with its `weight`, mean label and `bin_numbers` as features, plus the thresholds.

    Boosted trees predict the same value for all rows in a cell, so their many passes only need these aggregates.
    `by_label` also splits cells by label. Small training sets are deduplicated without binning and have no thresholds.
    """
    if train.n_rows < _FEWEST_MERGED_ROWS:
        return train.points(apart="label" if by_label else "0").frame, []

    def unpack_bin_numbers(bins: pa.Array) -> pa.Array:
        bin_matrix = _bin_columns(bins).T + 1.0
        return pa.ListArray.from_arrays(
            np.arange(0, bin_matrix.size + 1, bin_matrix.shape[1]), bin_matrix.ravel()
        )

    def build() -> tuple[DataFrame, list[list[float]]]:
        thresholds = _compute_thresholds(
            train, _CELL_THRESHOLD_ROWS, _equal_frequency_thresholds
        )
        binned_df = _binned(train.rows, thresholds).selectExpr(
            "*", f"{'label' if by_label else 0} AS _apart"
        )
        agg_exprs = {
            "key": "min(draw)",
            "weight": "double(count(1))",
            "label": mean("label"),
        }
        cells = checkpoint_with_size(
            aggregate(binned_df, ["bins", "_apart"], agg_exprs)
        )
        features = F.arrow_udf(unpack_bin_numbers, "array<double>")("bins").alias(
            "features"
        )
        partitioned_df = train.lay_out(cells.frame, cells.n_rows).select(
            *agg_exprs, features
        )
        return checkpoint(partitioned_df), [
            bin_edges.tolist() for bin_edges in thresholds
        ]

    return train.once(("cells", by_label), build)


def bin_numbers(thresholds: Sequence[Sequence[float]]) -> Column:
    """Map each value in `features` to its bin number. Bins are 1-based because MLlib's sampling can miss zeros."""

    def assign_bins(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(list(map(np.searchsorted, thresholds, matrix.T))) + 1.0

    return map_features(assign_bins, several=True, chunk_rows=_BLOCK_ROWS)


def _shard_key(
    train: TrainingSet, thresholds: Sequence[np.ndarray], n_shards: int
) -> Column:
    """Build a partition key that co-locates each cell so a pass routes it once. Skewed cells span all shards."""
    if n_shards == 1:
        return F.col("draw")
    n_sampled = min(train.n_rows, n_shards * _SAMPLE_PER_SHARD)
    cell_hash = F.xxhash64("bins")
    cell_counts_df = (
        _binned(_sample(train, n_sampled), thresholds).groupBy(cell_hash).count()
    )
    skewed_keys = [
        row[0]
        for row in cell_counts_df.filter(
            F.col("count") > _MAX_CELL_FRACTION * n_sampled / n_shards
        ).collect()
    ]
    return F.when(cell_hash.isin(skewed_keys), F.col("draw")).otherwise(cell_hash)


def _sample(train: TrainingSet, n_rows: int) -> DataFrame:
    return train.rows.filter(
        f"{uniform_random_expr('key', _THRESHOLD_SEED)} < {literal(n_rows / train.n_rows)}"
    )


def _compute_thresholds(
    train: TrainingSet, n_rows: int, threshold_func: Callable[..., np.ndarray]
) -> list[np.ndarray]:
    sample_df = _sample(train, n_rows)
    value_counts_df = (
        sample_df.selectExpr("posexplode(features) AS (feature, value)")
        .groupBy("feature", "value")
        .count()
    )
    table = value_counts_df.toArrow().sort_by(
        [("feature", "ascending"), ("value", "ascending")]
    )
    features, values, counts = (column.to_numpy() for column in table.columns)
    offsets = np.searchsorted(features, np.arange(1, train.width))
    return list(
        map(threshold_func, np.split(values, offsets), np.split(counts, offsets))
    )


def _midpoint_thresholds(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the midpoints between sorted values. Above `_N_BINS` values, keep only those nearest the quantiles."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= _N_BINS:
        return midpoints
    quantiles = np.arange(1, _N_BINS) * counts.sum() / _N_BINS
    return midpoints[
        np.unique(np.abs(counts.cumsum()[:-1] - quantiles[:, None]).argmin(axis=1))
    ]


def _equal_frequency_thresholds(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Like `_midpoint_thresholds`, but use the next midpoint if the nearest is already used, as MLlib's trees do."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= _N_BINS:
        return midpoints
    steps = np.arange(1, _N_BINS)
    mid_ranks = (counts.cumsum() - counts / 2)[1:]
    nearest = np.searchsorted(mid_ranks, steps * counts.sum() / _N_BINS, "right")
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def _binned(rows: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    hashed_df = rows.selectExpr("xxhash64(key) AS draw", "label", "features")
    return hashed_df.mapInArrow(
        partial(_bin, thresholds), "draw bigint, label double, bins binary"
    )


def _bin(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = feature_matrix(batch["features"])
        bins = np.empty(matrix.shape, np.uint8)
        for feature, bin_edges in enumerate(thresholds):
            bins[:, feature] = np.searchsorted(bin_edges, matrix[:, feature])
        packed = pa.Array.from_buffers(
            pa.binary(len(thresholds)), len(bins), [None, pa.py_buffer(bins)]
        )
        yield batch.select(["draw", "label"]).append_column(
            "bins", packed.cast(pa.binary())
        )


def _pack_blocks(
    by_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_arrays = [
        (np.array(batch["draw"]), np.array(batch["label"]), _bin_columns(batch["bins"]))
        for batch in batches
    ]
    if not batch_arrays:
        return
    key_hashes, labels, columns = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*batch_arrays)
    )
    batch_arrays.clear()
    codes, bundle_ids, bins = _bundle_features(columns)
    order = np.lexsort([key_hashes, labels, *codes])
    for start in range(0, len(order), _BLOCK_ROWS):
        indices = order[start : start + _BLOCK_ROWS]
        is_boundary = np.diff(codes[:, indices]).any(axis=0) | (
            by_label & (np.diff(labels[indices]) != 0)
        )
        offsets = np.flatnonzero(np.append(True, is_boundary))
        block = {
            "labels": labels[indices],
            "starts": offsets,
            "codes": codes.take(indices[offsets], axis=1),
        }
        block |= {
            "bundle": bundle_ids,
            "bins": bins,
            "salt": [int(key_hashes[indices[0]]) % (1 << 64), start],
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _bin_columns(bins: pa.Array) -> np.ndarray:
    """Unpack equal-length byte strings into a matrix with one row per feature."""
    width = len(bins[0].as_py())
    packed = bins.cast(pa.binary(width))
    return (
        np.frombuffer(packed.buffers()[1], np.uint8, len(bins) * width)
        .reshape(-1, width)
        .T.copy()
    )


def _bundle_features(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's `codes`, `bundle` and `bins`, greedily bundling features up to `N_CODES` bin combinations."""
    codes = []
    bundle_ids = np.full(len(columns), -1)
    bins = np.zeros((len(columns), N_CODES), np.uint8)
    for feature, column in enumerate(columns):
        if codes:
            joint_codes = codes[-1].astype(np.intp) * _N_BINS + column
            is_present = np.bincount(joint_codes) > 0
        if codes and is_present.sum() <= N_CODES:
            prev_codes, feature_bins = np.divmod(np.flatnonzero(is_present), _N_BINS)
            in_bundle = bundle_ids == len(codes) - 1
            bins[in_bundle, : len(feature_bins)], bins[feature, : len(feature_bins)] = (
                bins[in_bundle][:, prev_codes],
                feature_bins,
            )
            codes[-1] = (is_present.cumsum() - 1).astype(np.uint8).take(joint_codes)
        else:
            codes.append(column)
            bins[feature] = np.arange(N_CODES)
        bundle_ids[feature] = len(codes) - 1
    return np.array(codes), bundle_ids, bins
