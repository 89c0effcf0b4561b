"""Bitmap-based traversal of the top levels of a tree ensemble, using one bit per row.

Trees in a forest share many of the same splits, so each distinct split is evaluated once per batch. Bitwise
operations then find the rows that reach each node, which is faster than per-row lookups on levels with few nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from pricewright.models.nodes import Tree

# A row's path is encoded in one byte, with one bit per level for the branch taken.
MAX_TOP_LEVELS = 8


@dataclass(frozen=True, eq=False)
class Crowns:
    """Deduplicated split `thresholds` by feature, with each tree's `splits` and the end node of each path (`ends`).

    `splits` holds indices into the distinct splits, in level order. Leaves repeat on deeper levels and route rows left.
    """

    thresholds: Mapping[int, np.ndarray]
    splits: Sequence[np.ndarray]
    ends: Sequence[np.ndarray]

    @classmethod
    def of(cls, trees: Sequence[Tree], depths: Sequence[int]) -> Self:
        """Extract each tree's splits down to its entry in `depths`, capped at `MAX_TOP_LEVELS`."""
        tree_splits, end_nodes = [], []
        for tree, depth in zip(trees, depths):
            visited = np.zeros(0, np.intp)
            nodes = np.zeros(1, np.intp)
            for _ in range(min(depth, MAX_TOP_LEVELS)):
                left = tree.left[nodes]
                visited = np.append(visited, nodes)
                nodes = np.append(left, left + (left != nodes))
            tree_splits.append(
                np.column_stack([tree.feature[visited], tree.threshold[visited]])
            )
            end_nodes.append(nodes)
        distinct, split_ids = np.unique(
            np.concatenate(tree_splits).view(complex).ravel(), return_inverse=True
        )
        thresholds = {
            int(feature): distinct.imag[distinct.real == feature]
            for feature in np.unique(distinct.real)
        }
        return cls(
            thresholds,
            np.split(split_ids, np.cumsum(list(map(len, tree_splits)))[:-1]),
            end_nodes,
        )

    def outcomes(
        self, n_rows: int, is_above: Callable[[int, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return a bitmap of rows routed right per distinct split. `is_above` takes a feature and a threshold column."""
        bitmaps = (
            np.packbits(is_above(feature, thresholds[:, None]), axis=1)
            for feature, thresholds in self.thresholds.items()
        )
        return np.concatenate([np.zeros((0, (n_rows + 7) // 8), np.uint8), *bitmaps])

    def paths(self, tree_index: int, outcomes: np.ndarray, n_rows: int) -> np.ndarray:
        """Return each row's path through a tree as an index into that tree's `ends`."""
        splits = self.splits[tree_index]
        paths = np.zeros(n_rows, np.uint8)
        node_bitmaps = np.empty((len(splits) + 1, outcomes.shape[1]), np.uint8)
        node_bitmaps[0] = 255
        for n_nodes in (1 << level for level in range(len(splits).bit_length())):
            left = node_bitmaps[:n_nodes]
            right = node_bitmaps[n_nodes : 2 * n_nodes]
            outcomes.take(
                splits[n_nodes - 1 : 2 * n_nodes - 1], axis=0, out=right, mode="wrap"
            )
            right &= left
            left ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right), count=n_rows
            ) * np.uint8(n_nodes)
        return paths
