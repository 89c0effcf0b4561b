"""Sufficient statistics for linear models.

The count, means and scatter matrix of features and label determine every least-squares, ridge,
lasso and elastic-net fit, and the squared error of any such model. They are mergeable, so computing
them per fold in a single pass is enough for an entire cross-validation or hyperparameter search.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.models.batches import feature_matrix, reduce_batches

_MomentTuple = tuple[float, np.ndarray, np.ndarray]


class Moments(NamedTuple):
    """Row count, means and scatter matrix (sums of centred cross-products). The label is the last variable."""

    n: float
    mean: np.ndarray
    scatter: np.ndarray


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge the moments of disjoint, non-empty sets of rows."""
    return Moments(*reduce(_merge_moment_tuples, partial_moments))


def compute_moments_by_group(
    df: DataFrame, group_expr: str = "0"
) -> dict[int, Moments]:
    """Compute the moments of (features, label) rows, grouped by a small-integer SQL expression."""
    keyed_df = df.selectExpr(f"int({group_expr}) AS cell", "features", "label")
    moments_by_group = (
        reduce_batches(keyed_df, _compute_batch_moments, _merge_grouped_moments) or {}
    )
    return {
        group_id: Moments(*moments_by_group[group_id])
        for group_id in sorted(moments_by_group)
    }


def to_feature_label_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch to a feature matrix with the label appended as the last column."""
    return np.column_stack(
        [feature_matrix(batch["features"]), batch["label"].to_numpy()]
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> dict[int, _MomentTuple]:
    values = to_feature_label_matrix(batch)
    group_ids = batch["cell"].to_numpy()
    moments_by_group = {}
    for group_id in np.unique(group_ids).tolist():
        group_values = values[group_ids == group_id]
        # Shift by the first row so that a constant variable has exactly zero scatter.
        deviations = group_values - group_values[0]
        shifted_mean = deviations.mean(axis=0)
        deviations -= shifted_mean
        moments_by_group[group_id] = (
            len(group_values),
            group_values[0] + shifted_mean,
            deviations.T @ deviations,
        )
    return moments_by_group


def _merge_moment_tuples(first: _MomentTuple, second: _MomentTuple) -> _MomentTuple:
    (n_a, mean_a, scatter_a), (n_b, mean_b, scatter_b) = first, second
    n, delta = n_a + n_b, mean_b - mean_a
    return (
        n,
        mean_a + delta * (n_b / n),
        scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n),
    )


def _merge_grouped_moments(
    first: dict[int, _MomentTuple], second: dict[int, _MomentTuple]
) -> dict[int, _MomentTuple]:
    return first | {
        group_id: (
            _merge_moment_tuples(first[group_id], moments)
            if group_id in first
            else moments
        )
        for group_id, moments in second.items()
    }
