"""Least squares, ridge, lasso and elastic net, solved from moments computed in a single pass.

This follows MLlib's normal-equation solver. Retaining the moments lets many fits share one pass,
and collinear one-hot features get the minimum-norm solution instead of an iterative fallback.
Moments grow quadratically with the feature count, so ridge regression eliminates its widest one-hot block first.
Other fits with high-cardinality features use MLlib's sparse iterative solver.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numbers import finite_or_null
from pricewright.functions.sql import double_array_literal, literal, total
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.batches import indexed_values
from pricewright.models.elimination import (
    MAX_REDUCED_WIDTH,
    get_reduced_width,
    solve_ridge,
)
from pricewright.models.indicators import add_sparse_vectors
from pricewright.models.moments import Moments
from pricewright.sources.folders import Folder

# An unrolled sum runs four times faster than a loop over the array, but a long one is slow to plan.
_MAX_UNROLLED_TERMS = 256
_TERMS_PER_METHOD = 16
# Longer coefficient lists are broadcast to the tasks instead of being inlined in the plan.
_MAX_INLINED_COEFFICIENTS = 4096

_RANK_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-12
_MAX_STEPS = 50_000
_SPARSE_TOLERANCE = 1e-11
# A smaller per-row penalty would be lost to rounding error in the sums that block elimination subtracts.
_MIN_ELIMINATION_PENALTY = 1e-13


@dataclass(frozen=True)
class LinearModel(Predictor):
    """Predicts the intercept plus a weighted sum of the features."""

    intercept: float
    coefficients: Sequence[float]

    @property
    def expression(self) -> str:
        """The prediction as a SQL expression over `features`."""
        if len(self.coefficients) > _MAX_UNROLLED_TERMS:
            products = f"zip_with(features, {literal(self.coefficients)}, (feature, weight) -> feature * weight)"
            return f"aggregate({products}, {literal(self.intercept)}, (so_far, term) -> so_far + term)"
        terms = [
            f"get(features, {i}) * {literal(weight)}"
            for i, weight in enumerate(self.coefficients)
            if weight
        ]
        # Codegen emits a separate method for each `finite_or_null`, so a wide model still compiles.
        return total(
            [
                literal(self.intercept),
                *(
                    finite_or_null(total(chunk))
                    for chunk in batched(terms, _TERMS_PER_METHOD)
                ),
            ]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", f"{self.expression} AS prediction")

    def importances(self) -> list[float]:
        return list(self.coefficients)

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the mean squared error from `moments`, without scanning the data."""
        residual_weights = np.append(np.negative(self.coefficients), 1.0)
        bias = residual_weights @ moments.mean - self.intercept
        return float(
            max(residual_weights @ moments.scatter @ residual_weights / moments.n, 0.0)
            + bias * bias
        )


@dataclass(frozen=True)
class CodedLinearModel(Predictor):
    """A linear model that looks up one-hot coefficients by category index."""

    intercept: float
    coefficients: Sequence[float]
    levels: Sequence[int]

    def transform(self, df: DataFrame) -> DataFrame:
        spans = list(
            zip(accumulate((n or 1 for n in self.levels), initial=0), self.levels)
        )
        numeric_model = LinearModel(
            self.intercept,
            [0.0 if n else self.coefficients[start] for start, n in spans],
        )
        categorical_terms = [
            _lookup_coefficient(i, self.coefficients[start : start + n])
            for i, (start, n) in enumerate(spans)
            if n
        ]
        return df.select(
            "*",
            sum(categorical_terms, F.expr(numeric_model.expression)).alias(
                "prediction"
            ),
        )

    def importances(self) -> list[float]:
        return list(self.coefficients)

    def save(self, folder: Folder) -> None:
        folder.write_table(
            "coefficients", indexed_values(folder.spark, self.coefficients)
        )
        folder.write_document(
            "parameters", {"intercept": self.intercept, "levels": self.levels}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        params = folder.read_document("parameters")
        # Models saved by earlier versions store their coefficients in the parameters document.
        if "coefficients" not in params:
            table = folder.read_table("coefficients").toArrow().sort_by("index")
            params["coefficients"] = table["value"].to_numpy().tolist()
        return cls(**params)


@dataclass(frozen=True, kw_only=True)
class LinearEstimator(Estimator):
    """Base class for estimators that can be fitted from moments alone. The intercept is not penalised."""

    fit_intercept: bool = True

    def solve(self, moments: Moments) -> LinearModel:
        """Fit a model from precomputed moments."""
        n, mean, scatter = moments
        cross_products = (
            scatter if self.fit_intercept else scatter + n * np.outer(mean, mean)
        )
        weights = _solve_elastic_net(
            cross_products[:-1, :-1] / n,
            cross_products[:-1, -1] / n,
            *self._penalties(n),
        )
        intercept = mean[-1] - weights @ mean[:-1] if self.fit_intercept else 0.0
        return LinearModel(float(intercept), (weights + 0.0).tolist())

    def _fit(self, train: TrainingSet) -> LinearModel:
        return self.solve(train.moments)

    def _fit_coded(self, train: TrainingSet) -> CodedLinearModel:
        l1, l2 = self._penalties(train.n_rows)
        if (
            not l1
            and l2 >= _MIN_ELIMINATION_PENALTY
            and get_reduced_width(train.levels) <= MAX_REDUCED_WIDTH
        ):
            intercept, weights = solve_ridge(
                train, l2 * train.n_rows, self.fit_intercept
            )
            return CodedLinearModel(intercept, weights.tolist(), train.levels)
        label_mean, label_std = train.rows.selectExpr(
            "avg(label)", "stddev(label)"
        ).first()
        # MLlib divides the L2 penalty by the label's standard deviation, or by its magnitude if the label is constant.
        reg_param = l1 + l2 * (label_std or abs(label_mean))
        model = LinearRegression(
            featuresCol="_vector",
            regParam=reg_param,
            elasticNetParam=l1 / reg_param if reg_param else 0.0,
            fitIntercept=self.fit_intercept,
            standardization=False,
            solver="l-bfgs",
            tol=_SPARSE_TOLERANCE,
            maxIter=_MAX_STEPS,
        ).fit(add_sparse_vectors(train.rows, train.levels))
        return CodedLinearModel(
            model.intercept, model.coefficients.toArray().tolist(), train.levels
        )

    @abstractmethod
    def _penalties(self, n: float) -> tuple[float, float]:
        """Return `(l1, l2)` for the objective `MSE / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2`."""


@dataclass(frozen=True)
class LeastSquares(LinearEstimator):
    """Minimises the sum of squared errors, choosing the minimum-norm solution if there are several."""

    def _penalties(self, n: float) -> tuple[float, float]:
        return 0.0, 0.0


@dataclass(frozen=True)
class Ridge(LinearEstimator):
    """Minimises the sum of squared errors plus `alpha` times the squared L2 norm of the coefficients."""

    alpha: float = 1.0

    def _penalties(self, n: float) -> tuple[float, float]:
        return 0.0, self.alpha / n


@dataclass(frozen=True)
class Lasso(LinearEstimator):
    """Minimises half the mean squared error plus `alpha` times the L1 norm of the coefficients."""

    alpha: float = 1.0

    def _penalties(self, n: float) -> tuple[float, float]:
        return self.alpha, 0.0


@dataclass(frozen=True)
class ElasticNet(LinearEstimator):
    """Like lasso, but `1 - l1_ratio` of the penalty applies to half the squared L2 norm of the coefficients."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def _penalties(self, n: float) -> tuple[float, float]:
        return self.alpha * self.l1_ratio, self.alpha * (1 - self.l1_ratio)


def _lookup_coefficient(pos: int, coefficients: Sequence[float]) -> Column:
    """Look up the coefficient for the category index in `features[pos]`; index -1 returns 0."""
    index_expr = f"int(features[{pos}])"
    if len(coefficients) <= _MAX_INLINED_COEFFICIENTS:
        return F.expr(
            f"coalesce(get({double_array_literal(coefficients)}, {index_expr}), 0D)"
        )
    lookup = np.append(coefficients, 0.0)
    return F.arrow_udf(lambda indices: pa.array(lookup[indices.to_numpy()]), "double")(
        F.expr(index_expr)
    )


def _solve_ridge_from_gram(
    gram: np.ndarray, xty: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve the ridge normal equations in the range of the Gram matrix, using a scale-invariant rank test."""
    weights = np.zeros(len(xty))
    scale = np.sqrt(np.maximum(np.diag(gram), 0.0))
    nonzero_mask = scale > 0
    if nonzero_mask.any():
        gram = gram[np.ix_(nonzero_mask, nonzero_mask)]
        scale = scale[nonzero_mask]
        eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
        components = eigenvectors[:, eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]]
        full_rank = components.shape[1] == len(scale)
        basis = (
            np.eye(len(scale))
            if full_rank
            else np.linalg.qr(scale[:, None] * components).Q
        )
        reduced_gram = basis.T @ gram @ basis + penalty * np.eye(basis.shape[1])
        weights[nonzero_mask] = basis @ np.linalg.solve(
            reduced_gram, basis.T @ xty[nonzero_mask]
        )
    return weights


def _solve_elastic_net(
    gram: np.ndarray, xty: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    """Solve by accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with adaptive restart."""
    weights = _solve_ridge_from_gram(gram, xty, l2)
    if not l1 or not weights.any():
        return weights
    hessian = gram + l2 * np.eye(len(xty))
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
    step_size = 1 / (
        np.linalg.eigvalsh(hessian / np.outer(scale, scale))[-1] * scale**2
    )
    tolerance = _STEP_TOLERANCE * np.abs(weights * scale).max()
    lookahead, momentum_steps = weights, 0
    for _ in range(_MAX_STEPS):
        unthresholded = lookahead - step_size * (hessian @ lookahead - xty)
        new_weights = unthresholded - np.clip(
            unthresholded, -l1 * step_size, l1 * step_size
        )
        if np.abs((new_weights - lookahead) * scale).max() <= tolerance:
            return new_weights
        momentum_steps = (
            0
            if ((lookahead - new_weights) / step_size) @ (new_weights - weights) > 0
            else momentum_steps + 1
        )
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    return weights
