"""Pruning of a fitted MLlib regression tree to a lower maximum depth or a higher minimum split size.

Splits are chosen greedily from the root, so pruning gives the same tree as training with those limits.
This adds `min_samples_split`, which MLlib lacks, and lets a hyperparameter search reuse one tree for many candidates.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from pricewright.models.nodes import Tree

# A tree's debug string lists its nodes depth first, and is MLlib's only in-memory export.
SPLIT_OR_LEAF = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True, eq=False)
class GrownTree:
    """An unpruned tree in depth-first order, with each node's training row count, mean label and leaf count."""

    width: int
    level: np.ndarray
    parent: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    n_rows: np.ndarray
    mean: np.ndarray
    n_leaves: np.ndarray

    @classmethod
    def read(
        cls, debug_string: str, n_features: int, leaf_row_counts: Mapping[int, float]
    ) -> GrownTree:
        """Parse a tree from its MLlib debug string, given row counts keyed by MLlib leaf index."""
        matches = iter(SPLIT_OR_LEAF.findall(debug_string))
        leaf_indices = count()
        nodes = []

        def parse_subtree(level: int, parent: int) -> list[float]:
            (feature, threshold, value), node_index = next(matches), len(nodes)
            nodes.append([level, parent, int(feature or 0), float(threshold or "inf")])
            if value:
                nodes[node_index] += [
                    leaf_row_counts.get(next(leaf_indices), 0.0),
                    float(value),
                    1,
                ]
            else:
                n_left, left_mean, left_leaves = parse_subtree(level + 1, node_index)
                n_right, right_mean, right_leaves = parse_subtree(level + 1, node_index)
                n_rows = n_left + n_right
                nodes[node_index] += [
                    n_rows,
                    left_mean + (right_mean - left_mean) * n_right / (n_rows or 1),
                    left_leaves + right_leaves,
                ]
            return nodes[node_index][-3:]

        parse_subtree(0, 0)
        return cls(n_features, *map(np.array, zip(*nodes)))

    def with_leaf_values(self, values: Sequence[float]) -> GrownTree:
        """Return a copy with the same splits and the given leaf predictions."""
        mean = self.mean.copy()
        mean[self.n_leaves == 1] = values
        return replace(self, mean=mean)

    def pruned(self, max_depth: int, min_samples_split: int) -> tuple[Tree, np.ndarray]:
        """Return the tree pruned to `max_depth` and `min_samples_split`, and its prediction for each original leaf."""
        # Depth increases and row counts decrease along a path, so all ancestors of a retained split are retained too.
        is_split = (
            (self.n_leaves > 1)
            & (self.level < max_depth)
            & (self.n_rows >= min_samples_split)
        )
        is_reachable = is_split[self.parent] | (self.level == 0)
        gain = np.bincount(
            self.parent,
            self.n_rows * np.square(self.mean - self.mean[self.parent]),
            len(is_split),
        )
        retained_nodes = np.flatnonzero(is_reachable)[
            np.argsort(self.level[is_reachable], kind="stable")
        ]
        tree = Tree(
            self.width,
            self.level[retained_nodes],
            self.feature[retained_nodes],
            np.where(is_split, self.threshold, np.inf)[retained_nodes],
            np.where(
                is_split[retained_nodes],
                2 * is_split[retained_nodes].cumsum() - 1,
                np.arange(len(retained_nodes)),
            ),
            np.where(is_split, gain, 0.0)[retained_nodes],
            self.mean[retained_nodes, None],
        )
        return tree, np.repeat(self.mean, self.n_leaves * (is_reachable & ~is_split))
