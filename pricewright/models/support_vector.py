"""Support vector regression with an RBF kernel that scales linearly with the number of rows.

The exact problem requires the full pairwise kernel matrix. Here the solution is restricted to
kernels centered on a fixed number of distinct landmark points (the Nystrom method; Williams and Seeger, 2001),
while the loss still covers every training row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import literal
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.batches import (
    feature_matrix,
    map_features,
    reduce_batches,
    row_products,
)

# The loss is smoothed within this distance of the epsilon-tube boundary, measured in label standard deviations.
_SMOOTHING = 1e-3


@dataclass(frozen=True)
class KernelModel(Predictor):
    """A weighted sum of RBF kernels centered on landmarks; the last weight is the intercept."""

    landmarks: Sequence[Sequence[float]]
    gamma: float
    weights: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        landmarks = np.array(self.landmarks)
        gamma = self.gamma
        weights = np.array(self.weights)

        def predict(features: np.ndarray) -> np.ndarray:
            return (
                _build_design_matrix(features, landmarks, gamma, row_products) * weights
            ).sum(axis=1)

        return df.withColumn("prediction", map_features(predict))


@dataclass(frozen=True)
class SupportVectorRegression(Estimator):
    """Minimizes `cost` times the epsilon-insensitive loss plus half the function's squared kernel norm.

    The label is standardized first, so `cost` and `epsilon` do not depend on the currency. `gamma`
    defaults to the inverse of the total feature variance. Each pass solves a weighted least-squares
    problem that is an upper bound on the loss, so the objective never increases.
    """

    cost: float = 1.0
    epsilon: float = 0.1
    gamma: float | None = None
    n_landmarks: int = 200
    max_passes: int = 20
    tolerance: float = 2e-3
    seed: int = 42

    def _fit(self, train: TrainingSet) -> KernelModel:
        n_rows, mean, scatter = train.moments
        *feature_variances, label_variance = np.diag(scatter) / n_rows
        gamma = self.gamma or float(1 / (sum(feature_variances) or 1.0))
        label_std = float(np.sqrt(label_variance))
        standardized_df = train.parallel.selectExpr(
            "features",
            f"(label - {literal(mean[-1])}) / {literal(label_std or 1.0)} AS label",
        )

        candidates_df = train.parallel.groupBy("features").agg(
            F.min(F.xxhash64(F.lit(self.seed), "key")).alias("draw")
        )
        landmarks = np.array(
            [
                row.features
                for row in candidates_df.orderBy("draw")
                .limit(self.n_landmarks)
                .collect()
            ]
        )
        regularizer = (
            np.pad(_build_design_matrix(landmarks, landmarks, gamma)[:, :-1], (0, 1))
            / self.cost
        )

        weights, objective = None, np.inf
        for _ in range(self.max_passes):
            compute_equations = partial(
                _compute_normal_equations, landmarks, gamma, self.epsilon, weights
            )
            gram, rhs, loss = reduce_batches(
                standardized_df,
                compute_equations,
                lambda a, b: [x + y for x, y in zip(a, b)],
            )
            previous_objective = objective
            objective = (
                np.inf
                if weights is None
                else loss + weights @ regularizer @ weights / 2
            )
            weights = np.linalg.lstsq(gram + regularizer, rhs, rcond=1e-13)[0]
            if objective > previous_objective * (1 - self.tolerance) or not objective:
                break
        weights = weights * label_std
        weights[-1] += mean[-1]
        return KernelModel(landmarks.tolist(), gamma, weights.tolist())


def _build_design_matrix(
    features: np.ndarray,
    landmarks: np.ndarray,
    gamma: float,
    matmul: Callable = np.matmul,
) -> np.ndarray:
    """Return the RBF kernel matrix between rows and landmarks, with an intercept column of ones appended."""
    squared_norms = np.square(features).sum(axis=1)[:, None] + np.square(landmarks).sum(
        axis=1
    )
    kernel = np.exp(
        -gamma * np.maximum(squared_norms - 2 * matmul(features, landmarks.T.copy()), 0)
    )
    return np.column_stack([kernel, np.ones(len(features))])


def _compute_normal_equations(
    landmarks: np.ndarray,
    gamma: float,
    epsilon: float,
    weights: np.ndarray | None,
    batch: pa.RecordBatch,
) -> list:
    """Return a batch's normal equations and loss at `weights`, using ordinary least squares on the first pass.

    The epsilon-insensitive loss is the mean distance to the two tube boundaries minus epsilon. Each
    distance |u| is bounded above by the quadratic tangent to it at its current value.
    """
    design = _build_design_matrix(feature_matrix(batch["features"]), landmarks, gamma)
    labels = batch["label"].to_numpy()
    if weights is None:
        return [design.T @ design, labels @ design, 0.0]
    residuals = labels - design @ weights
    upper_weights, lower_weights = (
        0.5 / np.maximum(np.abs(residuals - boundary), _SMOOTHING)
        for boundary in (epsilon, -epsilon)
    )
    weighted_design = design * np.sqrt(upper_weights + lower_weights)[:, None]
    weighted_targets = upper_weights * (labels - epsilon) + lower_weights * (
        labels + epsilon
    )
    return [
        weighted_design.T @ weighted_design,
        weighted_targets @ design,
        np.maximum(np.abs(residuals) - epsilon, 0).sum(),
    ]
