"""Fitted decision trees stored as parallel per-node arrays for vectorised batch traversal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.linalg import DenseVector


def gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `values.take(places)` using NumPy's fastest mode. The indices must be in bounds."""
    return values.take(places, mode="wrap")


@dataclass(frozen=True, eq=False)
class Tree:
    """A tree in level order. A row goes to `left` if its feature is at most the threshold, else to `left + 1`.

    A leaf's `left` points to itself and its threshold is infinite. `value` has one column for regression and one
    per class for classification. `gain` is the error reduction from a node's split.
    """

    width: int
    level: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total gain, in the same format as MLlib's tree models."""
        gains = np.bincount(self.feature, self.gain, self.width)
        return DenseVector(gains / (gains.sum() or 1.0))

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row of a feature matrix."""
        return self.descend(matrix, np.zeros(len(matrix), np.intp), 0)

    def descend(
        self, matrix: np.ndarray, node_ids: np.ndarray, start_level: int
    ) -> np.ndarray:
        """Return each row's leaf node ID, resuming traversal from `node_ids` at `start_level`."""
        values = matrix.ravel()
        row_offsets = np.arange(len(matrix)) * matrix.shape[1]
        for _ in range(start_level, self.level.max()):
            goes_right = gather(
                values, row_offsets + gather(self.feature, node_ids)
            ) > gather(self.threshold, node_ids)
            node_ids = gather(self.left, node_ids) + goes_right
        return node_ids

    def cut(self, max_depth: int) -> Tree:
        """Return the tree pruned to `max_depth`."""
        n_nodes = np.searchsorted(self.level, max_depth, "right")
        keep_split = self.level[:n_nodes] < max_depth
        return Tree(
            self.width,
            self.level[:n_nodes],
            self.feature[:n_nodes],
            np.where(keep_split, self.threshold[:n_nodes], np.inf),
            np.where(keep_split, self.left[:n_nodes], np.arange(n_nodes)),
            np.where(keep_split, self.gain[:n_nodes], 0.0),
            self.value[:n_nodes],
        )
