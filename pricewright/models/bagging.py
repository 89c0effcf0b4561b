"""Level-wise training of all trees in a forest, with one Spark job per level.

Each task sums its shard's bootstrapped labels to the left of every candidate split. The totals are shuffled by
tree, and only the chosen splits are collected. Rows are sampled independently but pre-aggregated by cell, so
routing and aggregation cost one step per cell instead of one per row and feature.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa

from pricewright.models.binned import N_CODES, BinnedRows
from pricewright.models.crowns import Crowns
from pricewright.models.nodes import Tree, gather
from pricewright.models.resamples import (
    compute_bootstrap_totals,
    checkpoint_bootstrap_blocks,
)
from pricewright.runtime import collect

# A level is processed in multiple passes if one tree's histograms would exceed this many entries.
_MAX_HISTOGRAM_ENTRIES = 1 << 22
_GAIN_TOLERANCE = 1e-20
# Beyond this depth, a block's bitmaps (one bit per node and cell) would no longer fit in the CPU cache.
_TOP_LEVELS = 6


@dataclass(frozen=True)
class Growth:
    """Tree hyperparameters. `n_classes` is 0 for regression, and each split considers `n_tried` features."""

    depth: int
    min_leaf: int
    n_tried: int
    n_classes: int
    seed: int


@dataclass(frozen=True)
class _SplitPass:
    """Inputs to one pass: the `nodes` to split by tree number, and each candidate's feature, bin and threshold."""

    growth: Growth
    nodes: Mapping[int, range]
    width: int
    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray


def grow_trees(rows: BinnedRows, n_trees: int, params: Growth) -> list[Tree]:
    """Grow each tree on its own bootstrap sample. Individual trees do not depend on `n_trees`."""
    n_thresholds = list(map(len, rows.thresholds))
    features = np.repeat(np.arange(len(n_thresholds)), n_thresholds)
    bins = np.concatenate(list(map(np.arange, n_thresholds)))
    max_nodes = max(
        1,
        _MAX_HISTOGRAM_ENTRIES
        // ((sum(n_thresholds) + N_CODES) * max(2, 1 + params.n_classes)),
    )
    zero = np.zeros(1, np.intp)
    root = Tree(
        len(n_thresholds),
        zero,
        zero,
        np.full(1, np.inf),
        zero,
        np.zeros(1),
        np.zeros((1, params.n_classes or 1)),
    )
    trees = [root] * n_trees
    pending = dict.fromkeys(range(n_trees), range(1))
    rows = replace(
        rows, blocks=checkpoint_bootstrap_blocks(rows.blocks, n_trees, params.seed)
    )
    while pending:
        step = _SplitPass(
            params,
            dict(pending),
            len(n_thresholds),
            features,
            bins,
            np.concatenate(rows.thresholds),
        )
        for number, splits in _find_splits(rows, step, trees):
            nodes = pending.pop(number)
            trees[number] = _apply_splits(trees[number], nodes, *pickle.loads(splits))
            splittable_end = int(np.searchsorted(trees[number].level, params.depth))
            if next_nodes := range(
                nodes.stop, min(splittable_end, nodes.stop + max_nodes)
            ):
                pending[number] = next_nodes
    return trees


def _find_splits(
    rows: BinnedRows, step: _SplitPass, trees: Sequence[Tree]
) -> list[tuple[int, bytes]]:
    """Run one split-finding pass. Trees are grouped round-robin to keep all cores busy even with few shards."""
    n_cores = rows.blocks.sparkSession.sparkContext.defaultParallelism
    tree_numbers = list(step.nodes)
    n_groups = min(len(tree_numbers), n_cores, math.ceil(3 * n_cores / rows.n_shards))
    groups = [
        {number: trees[number] for number in tree_numbers[offset::n_groups]}
        for offset in range(n_groups)
    ]
    choose_splits = partial(_choose_splits, step)
    is_single_shard = rows.n_shards == 1
    schema = "tree bigint, content binary"

    def scan_shard(
        group: Mapping[int, Tree], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = _total(step, group, batches)
        return choose_splits(totals) if is_single_shard else totals

    group_dfs = (
        rows.blocks.mapInArrow(partial(scan_shard, group), schema) for group in groups
    )
    result_df = reduce(lambda acc, df: acc.union(df), group_dfs)
    if not is_single_shard:
        partitioned_df = result_df.repartition(
            min(len(tree_numbers), n_cores), "tree"
        ).sortWithinPartitions("tree")
        result_df = partitioned_df.mapInArrow(choose_splits, schema)
    return collect(result_df)


def _total(
    step: _SplitPass, trees: Mapping[int, Tree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tree's totals for one shard, indexed by (weight or output, node, candidate split).

    An extra final candidate holds the totals for the entire node.
    """
    blocks = [
        pickle.loads(blob.as_buffer()) for batch in batches for blob in batch["block"]
    ]
    if not blocks:
        return
    bundle = blocks[0]["bundle"]
    bins = blocks[0]["bins"]
    goes_left = (bins[step.feature] <= step.bin[:, None]).astype(float)
    left_masks = [
        goes_left[bundle[step.feature] == bundle_id].T
        for bundle_id in range(len(blocks[0]["codes"]))
    ]
    # Compute the upper bound of each feature's value for each code.
    edges = [
        np.append(step.threshold[step.feature == feature], np.inf)
        for feature in range(len(bins))
    ]
    upper_bounds = np.array(
        [
            bin_edges.take(code_bins, mode="clip")
            for bin_edges, code_bins in zip(edges, bins)
        ]
    )
    levels = [tree.level[step.nodes[number][-1]] for number, tree in trees.items()]
    top_splits = Crowns.of(list(trees.values()), np.minimum(levels, _TOP_LEVELS))
    outcomes = [
        top_splits.outcomes(
            len(block["starts"]), partial(_is_above_threshold, block, edges)
        )
        for block in blocks
    ]
    for index, (number, tree) in enumerate(trees.items()):
        child_by_code = tree.left[:, None] + (
            upper_bounds[tree.feature] > tree.threshold[:, None]
        )
        shape = (
            len(left_masks),
            step.growth.n_classes or 1,
            len(step.nodes[number]),
            N_CODES,
        )
        histograms = np.zeros(shape, float if step.growth.n_classes else complex)
        for block, block_outcomes in zip(blocks, outcomes):
            weights, label_sums = compute_bootstrap_totals(block, number)
            cells = np.flatnonzero(weights > 0)
            offsets = bundle[tree.feature] * len(weights)
            node = gather(
                top_splits.ends[index],
                gather(top_splits.paths(index, block_outcomes, len(weights)), cells),
            )
            for _ in range(_TOP_LEVELS, levels[index]):
                node = gather(
                    child_by_code,
                    node * N_CODES
                    + gather(block["codes"], gather(offsets, node) + cells),
                )
            _accumulate_histograms(
                histograms,
                block,
                cells,
                node - step.nodes[number].start,
                weights,
                label_sums,
            )
        if not step.growth.n_classes:
            histograms = np.concatenate([histograms.real, histograms.imag], axis=1)
        left_totals = [
            histogram @ mask for histogram, mask in zip(histograms, left_masks)
        ]
        totals = np.concatenate(
            [*left_totals, histograms[0].sum(axis=2, keepdims=True)], axis=2
        )
        if step.growth.n_classes:
            totals = np.concatenate([totals.sum(axis=0, keepdims=True), totals])
        yield pa.record_batch(
            {"tree": [number], "content": [pickle.dumps((blocks[0]["salt"], totals))]}
        )


def _is_above_threshold(
    block: Mapping[str, Any],
    edges: Sequence[np.ndarray],
    feature: int,
    cuts: np.ndarray,
) -> np.ndarray:
    bins = gather(block["bins"][feature], block["codes"][block["bundle"][feature]])
    return bins >= np.searchsorted(edges[feature], cuts, "right").astype(np.uint8)


def _accumulate_histograms(
    histograms: np.ndarray,
    block: Mapping[str, Any],
    cells: np.ndarray,
    node: np.ndarray,
    *bootstrap_totals: np.ndarray,
) -> None:
    """Add cells to `histograms`, indexed by (bundle, class, node, code). Skip cells whose `node` is out of range.

    Regression uses a single class, and packs the weights and label sums from `bootstrap_totals` into the real
    and imaginary parts of complex numbers to accumulate both in one operation.
    """
    (weights, label_sums), n_nodes = bootstrap_totals, histograms.shape[2]
    if not (is_active := (node >= 0) & (node < n_nodes)).all():
        cells, node = cells[is_active], node[is_active]
    # `add.at` is about 30x slower unless both operands share the same dtype object, which unpickled arrays do not.
    flat_indices = node * N_CODES
    increments = np.empty(len(cells), histograms.dtype)
    increments.real = gather(weights, cells)
    if np.iscomplexobj(histograms):
        increments.imag = gather(label_sums, cells)
    else:
        flat_indices += gather(block["labels"], cells).astype(np.intp) * (
            n_nodes * N_CODES
        )
    for totals, codes in zip(histograms.reshape(len(histograms), -1), block["codes"]):
        np.add.at(totals, flat_indices + gather(codes, cells), increments)


def _choose_splits(
    step: _SplitPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the per-shard totals and yield each tree's best splits. The input must be grouped by tree."""
    rows = (
        (tree.as_py(), content)
        for batch in batches
        for tree, content in zip(batch["tree"], batch["content"])
    )
    for number, shards in groupby(rows, lambda row: row[0]):
        # Sum in a fixed order so that rounding, and therefore tie-breaking between equal gains, is deterministic.
        parts = sorted(
            (pickle.loads(content.as_buffer()) for _, content in shards),
            key=lambda part: part[0],
        )
        splits = _best_splits(sum(totals for _, totals in parts), step, number)
        yield pa.record_batch({"tree": [number], "content": [pickle.dumps(splits)]})


def _best_splits(
    totals: np.ndarray, step: _SplitPass, number: int
) -> tuple[np.ndarray, ...]:
    """Return the node values, the nodes to split, and each split's feature, threshold, gain and child values.

    Gain is the reduction in squared error, which for one-hot class labels is the decrease in Gini impurity.
    """
    nodes, params = step.nodes[number], step.growth
    parent = totals[:, :, -1:]
    right = parent - totals
    values, left_values, right_values = (
        stats[1:] / np.maximum(stats[0], 1) for stats in (parent, totals, right)
    )
    gains = (
        totals[0]
        * right[0]
        / np.maximum(parent[0], 1)
        * np.square(left_values - right_values).sum(axis=0)
    )
    gains *= np.minimum(totals[0], right[0]) >= params.min_leaf
    gains *= gains > _GAIN_TOLERANCE * parent[0] * np.square(values).sum(axis=0)
    if params.n_tried < step.width:
        rng = np.random.default_rng([params.seed % (1 << 64), number, nodes.start])
        gains[:, :-1] *= (
            rng.random((len(nodes), step.width)).argsort(axis=1) < params.n_tried
        )[:, step.feature]
    split_nodes = np.flatnonzero((gains.max(axis=1) > 0) & (params.depth > 0))
    best = gains.argmax(axis=1)[split_nodes]
    child_values = np.stack(
        [left_values[:, split_nodes, best].T, right_values[:, split_nodes, best].T],
        axis=1,
    )
    values = np.where(parent[0] > 0, values[:, :, 0].T, np.nan)
    return (
        values,
        split_nodes,
        step.feature[best],
        step.threshold[best],
        gains[split_nodes, best],
        child_values,
    )


def _apply_splits(tree: Tree, nodes: range, *splits: np.ndarray) -> Tree:
    """Return a new tree with the `_best_splits` result applied to `nodes` and their children appended as leaves."""
    values, split_nodes, features, thresholds, gains, child_values = splits
    parents = nodes.start + split_nodes
    leaves = len(tree.left) + np.arange(2 * len(split_nodes))

    def extend(
        original: np.ndarray,
        parent_values: np.ndarray,
        leaf_values: Sequence[float] | float,
    ) -> np.ndarray:
        extended = np.append(original, np.broadcast_to(leaf_values, len(leaves)))
        extended[parents] = parent_values
        return extended

    all_values = np.concatenate(
        [tree.value, child_values.reshape(len(leaves), tree.value.shape[1])]
    )
    all_values[nodes.start : nodes.stop] = values
    return Tree(
        tree.width,
        np.append(tree.level, np.repeat(tree.level[parents] + 1, 2)),
        extend(tree.feature, features, 0),
        extend(tree.threshold, thresholds, np.inf),
        extend(tree.left, leaves[::2], leaves),
        extend(tree.gain, gains, 0.0),
        all_values,
    )
