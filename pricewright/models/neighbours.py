"""Nearest-neighbour regression as a spatial join.

A k-d tree partitions feature space into cells with similar numbers of training points. A query first
searches its own cell, which bounds the distance to its k-th neighbour, and then only the other cells
within that distance. The result is exact, and each query is compared with only a few cells' points.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import literal
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.batches import feature_matrix
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import fits_one_task, get_top_n_per_group
from pricewright.operators.splitting import uniform_random_expr
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    choose_partition_count,
    checkpoint_with_size,
    get_max_task_rows,
)
from pricewright.sources.folders import Folder

# A k-d tree node: a leaf's cell ID, or (axis, threshold, subtree below the threshold, subtree at or above it).
_Cells = int | tuple[int, float, "_Cells", "_Cells"]

# Cell boundaries come from a sample. Sampling affects only how balanced the cells are, never the result.
_SAMPLE_PER_CELL = 32
_DISTANCE_DECIMALS = 9
_DISTANCE_TOLERANCE = 2e-9
_DISTANCES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class NearestNeighbours(Estimator):
    """Predicts the mean label of the `k` nearest training rows, breaking ties by lowest key.

    A `reach` below 1 searches only the cells within that fraction of the distance bound, which skips most of
    the second search but misses a few true neighbours. `sample_bytes` caps the sample that one task uses to
    split cells; cells that are still too large are split again, each in its own task.
    """

    k: int = 5
    reach: float = 1.0
    points_per_cell: int = 1000
    sample_bytes: int = 16 << 20

    def _fit(self, train: TrainingSet) -> NeighbourModel:
        # Among rows with duplicate features, only the k lowest keys can ever be selected.
        # Sorting by a hash first avoids most full-array comparisons.
        hashed_df = train.rows.selectExpr("*", "xxhash64(features) AS point")
        points_df = get_top_n_per_group(hashed_df, ["point", "features"], "key", self.k)
        return NeighbourModel(
            checkpoint_with_size(points_df.select("key", "features", "label")), self
        )


@dataclass(frozen=True)
class NeighbourModel(Predictor):
    """A fitted k-NN model that stores its candidate training points as a distributed table."""

    points: SizedCheckpoint
    settings: NearestNeighbours

    def transform(self, df: DataFrame) -> DataFrame:
        return self.with_neighbours(df).drop("neighbour_keys", "radius")

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Add `neighbour_keys` (nearest first), `prediction` and `radius` (distance to the farthest neighbour)."""
        neighbours_df = self._search(df.select("features").distinct()).selectExpr(
            "features",
            "nearest.key AS neighbour_keys",
            "aggregate(nearest.label, 0D, (so_far, label) -> so_far + label) / size(nearest) AS prediction",
            "element_at(nearest, -1).distance AS radius",
        )
        return join_lookup(df, checkpoint_with_size(neighbours_df), ["features"])

    @property
    def points_in_cells(self) -> DataFrame:
        """The training points with a `cell` column holding each point's cell ID."""
        return self.points.frame.withColumn("cell", _cell_id_column(self._cells))

    def save(self, folder: Folder) -> None:
        folder.write_table("points", self.points.frame)
        folder.write_document("settings", vars(self.settings))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(
            checkpoint_with_size(folder.read_table("points")),
            NearestNeighbours(**folder.read_document("settings")),
        )

    def _search(self, queries_df: DataFrame) -> DataFrame:
        """Return `features` and `nearest`, a sorted array of (distance, key, label), for each distinct query."""
        tree = self._cells
        points = replace(self.points, frame=self.points_in_cells)
        same_cell_df = checkpoint(
            self._search_cells(
                points, queries_df.withColumn("cell", _cell_id_column(tree))
            )
        )
        if isinstance(tree, int):
            return same_cell_df

        bound_expr = f"element_at(nearest, -1).distance * {literal(self.settings.reach)} + {literal(_DISTANCE_TOLERANCE)}"
        probes_df = same_cell_df.selectExpr(
            "features", "cell", f"{bound_expr} AS bound"
        ).mapInArrow(
            lambda batches: (_find_candidate_cells(tree, batch) for batch in batches),
            "features array<double>, cell bigint",
        )
        candidates_df = same_cell_df.union(self._search_cells(points, probes_df))
        top_k_expr = (
            f"slice(sort_array(flatten(collect_list(nearest))), 1, {self.settings.k})"
        )
        return aggregate(candidates_df, ["features"], {"nearest": top_k_expr})

    @cached_property
    def _cells(self) -> _Cells:
        """Build the k-d tree level by level from bounded per-cell samples, until cells reach the target size."""
        samples_per_cell = max(_SAMPLE_PER_CELL, 4 * self.settings.k)
        target_size = self.settings.points_per_cell
        tree = 0
        cell_size = self.points.n_rows
        level_counter = count()
        fan_out = max(
            2,
            self.settings.sample_bytes
            * cell_size
            // max(self.points.n_bytes * samples_per_cell, 1),
        )

        def split_cell(sample: pa.Table) -> pa.Table:
            subtree = _build_kd_tree(
                feature_matrix(sample["features"]), samples_per_cell, count()
            )
            return pa.table(
                {"cell": sample["cell"][:1], "parts": [json.dumps(subtree)]}
            )

        while cell_size > target_size:
            cell_size = max(target_size, cell_size // fan_out)
            sample_df = self.points.frame.filter(
                f"{uniform_random_expr('key', next(level_counter))} < {literal(samples_per_cell / cell_size)}"
            )
            by_cell = sample_df.select(
                "features", _cell_id_column(tree).alias("cell")
            ).groupBy("cell")
            subtree_rows = by_cell.applyInArrow(
                split_cell, "cell bigint, parts string"
            ).collect()
            tree = _replace_cells_with_subtrees(
                tree, {row.cell: json.loads(row.parts) for row in subtree_rows}, count()
            )
        return tree

    def _search_cells(self, points: SizedCheckpoint, probes_df: DataFrame) -> DataFrame:
        """Find the nearest points within the given cell for each (features, cell) probe.

        A cell with too many probes for one task is salted: its points are replicated to shards that split the probes.
        """
        spark, k = probes_df.sparkSession, self.settings.k
        probes = checkpoint_with_size(probes_df)
        points_df, queries_df, group_keys = points.frame, probes.frame, ["cell"]
        if not fits_one_task(probes):
            shard_counts = checkpoint_with_size(
                aggregate(
                    queries_df,
                    ["cell"],
                    {"n_shards": f"ceil(count(1) / {get_max_task_rows(spark)})"},
                )
            )
            points_df = join_lookup(points_df, shard_counts, group_keys).selectExpr(
                "*", "explode(sequence(1L, n_shards)) AS shard"
            )
            queries_df = join_lookup(queries_df, shard_counts, group_keys).selectExpr(
                "*", "1 + pmod(xxhash64(features), n_shards) AS shard"
            )
            group_keys = ["cell", "shard"]
        # Size partitions by row count: the input is small but CPU-intensive, so sizing by bytes gives too few tasks.
        n_partitions = choose_partition_count(
            spark, points.n_rows + probes.n_rows, smallest=10_000, largest=1_000_000
        )
        # Both sides may share lineage; re-aliasing their columns avoids ambiguous references.
        points_df, queries_df = (
            df.toDF(*df.columns)
            .repartition(n_partitions, *group_keys)
            .groupBy(*group_keys)
            for df in (points_df, queries_df)
        )
        key_type = points.frame.schema["key"].dataType.simpleString()
        nearest_type = (
            f"array<struct<distance: double, key: {key_type}, label: double>>"
        )
        return points_df.cogroup(queries_df).applyInArrow(
            lambda cell_points, cell_queries: _find_nearest_in_cell(
                cell_points, cell_queries, k
            ),
            f"features array<double>, cell bigint, nearest {nearest_type}",
        )


def _build_kd_tree(
    sample: np.ndarray, leaf_size: int, id_counter: Iterator[int]
) -> _Cells:
    """Recursively split near the median of the highest-variance axis, leaving at least `leaf_size // 4` per side."""
    if len(sample) <= leaf_size:
        return next(id_counter)
    for axis in np.argsort(-sample.var(axis=0)).tolist():
        values = np.sort(sample[:, axis])
        split_indices = np.flatnonzero(np.diff(values)) + 1
        split_indices = split_indices[
            np.minimum(split_indices, len(values) - split_indices) >= leaf_size // 4
        ]
        if len(split_indices):
            split_index = split_indices[
                np.abs(split_indices - len(values) / 2).argmin()
            ]
            threshold = float(
                np.nextafter(
                    values[split_index - 1 : split_index + 1].mean(),
                    values[split_index],
                )
            )
            below = sample[:, axis] < threshold
            return (
                axis,
                threshold,
                _build_kd_tree(sample[below], leaf_size, id_counter),
                _build_kd_tree(sample[~below], leaf_size, id_counter),
            )
    return next(id_counter)


def _replace_cells_with_subtrees(
    tree: _Cells, subtrees: Mapping[int, _Cells], id_counter: Iterator[int]
) -> _Cells:
    """Replace the cells listed in `subtrees` with their subtrees and renumber all leaves."""
    if isinstance(tree, int):
        return (
            _replace_cells_with_subtrees(subtrees[tree], {}, id_counter)
            if tree in subtrees
            else next(id_counter)
        )
    axis, threshold, left, right = tree
    return (
        axis,
        threshold,
        _replace_cells_with_subtrees(left, subtrees, id_counter),
        _replace_cells_with_subtrees(right, subtrees, id_counter),
    )


def _cell_id_column(tree: _Cells) -> Column:
    if isinstance(tree, int):
        return F.lit(tree).cast("long")
    return F.arrow_udf(
        lambda features: pa.array(_assign_cells(tree, feature_matrix(features))),
        "bigint",
    )("features")


def _assign_cells(tree: _Cells, points: np.ndarray) -> np.ndarray:
    cell_ids = np.full(len(points), tree if isinstance(tree, int) else -1)
    if len(points) and not isinstance(tree, int):
        axis, threshold, left, right = tree
        below = points[:, axis] < threshold
        cell_ids[below], cell_ids[~below] = _assign_cells(
            left, points[below]
        ), _assign_cells(right, points[~below])
    return cell_ids


def _find_candidate_cells(tree: _Cells, queries: pa.RecordBatch) -> pa.RecordBatch:
    """Return a (features, cell) row for each cell within a query's distance bound, excluding its own cell."""
    points = feature_matrix(queries["features"])
    squared_bounds = queries["bound"].to_numpy() ** 2

    def traverse(
        node: _Cells, query_indices: np.ndarray, axis_distances: np.ndarray
    ) -> Iterator[np.ndarray]:
        if isinstance(node, int):
            yield np.stack([query_indices, np.full(len(query_indices), node)])
            return
        axis, threshold, left, right = node
        for child, sign in ((left, 1), (right, -1)):
            child_distances = axis_distances.copy()
            child_distances[:, axis] = np.maximum(
                axis_distances[:, axis],
                sign * (points[query_indices, axis] - threshold),
            )
            within_bound = (
                np.square(child_distances).sum(axis=1) <= squared_bounds[query_indices]
            )
            if within_bound.any():
                yield from traverse(
                    child, query_indices[within_bound], child_distances[within_bound]
                )

    query_indices, cell_ids = np.hstack(
        list(traverse(tree, np.arange(len(points)), np.zeros_like(points)))
    )
    is_other_cell = cell_ids != queries["cell"].to_numpy()[query_indices]
    return pa.record_batch(
        {
            "features": queries["features"].take(query_indices[is_other_cell]),
            "cell": cell_ids[is_other_cell],
        }
    )


def _find_nearest_in_cell(
    cell_points: pa.Table, cell_queries: pa.Table, k: int
) -> pa.Table:
    if not len(cell_queries):
        return pa.table({})
    cell_points = cell_points.sort_by("key")
    points = feature_matrix(cell_points["features"])
    queries = feature_matrix(cell_queries["features"])
    k = min(k, len(points))
    n_blocks = min(
        len(queries), math.ceil(len(queries) * len(points) / _DISTANCES_PER_BATCH)
    )
    block_results = (
        _find_k_nearest(points, block, k) for block in np.array_split(queries, n_blocks)
    )
    indices, distances = map(np.concatenate, zip(*block_results))
    keys, labels = (
        cell_points[name].take(indices).combine_chunks() for name in ("key", "label")
    )
    neighbours = pa.StructArray.from_arrays(
        [distances, keys, labels], ["distance", "key", "label"]
    )
    nearest = pa.ListArray.from_arrays(np.arange(0, len(indices) + 1, k), neighbours)
    return cell_queries.select(["features", "cell"]).append_column("nearest", nearest)


def _find_k_nearest(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened indices and distances of each query's k nearest points, breaking ties by lowest index.

    A matrix product selects candidates with a margin for rounding error; exact distances are computed only for those.
    """
    point_sq_norms = np.square(points).sum(axis=1)
    query_sq_norms = np.square(queries).sum(axis=1)
    approx_sq_distances = (
        query_sq_norms[:, None] - 2 * queries @ points.T + point_sq_norms
    )
    error_margin = 1e-13 * (query_sq_norms + point_sq_norms.max())
    kth_distance = np.sqrt(
        np.maximum(np.partition(approx_sq_distances, k - 1, axis=1)[:, k - 1], 0)
        + error_margin
    )
    query_indices, point_indices = np.nonzero(
        approx_sq_distances
        <= (np.square(kth_distance + _DISTANCE_TOLERANCE) + error_margin)[:, None]
    )
    distances = np.linalg.norm(
        queries[query_indices] - points[point_indices], axis=1
    ).round(_DISTANCE_DECIMALS)
    query_offsets = np.searchsorted(query_indices, np.arange(len(queries)))
    top_k = np.lexsort((point_indices, distances, query_indices))[
        (query_offsets[:, None] + np.arange(k)).ravel()
    ]
    return point_indices[top_k], distances[top_k]
