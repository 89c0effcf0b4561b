"""Logistic regression, random forest and gradient boosting classifiers. Labels are 0-based class indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Model, classification
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from pricewright.functions.columns import as_category
from pricewright.functions.sql import array, literal, total
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.binned import weighted_cells
from pricewright.models.linear import LinearModel
from pricewright.models.trees import (
    Forest,
    RandomForest,
    TreeEnsemble,
    build_binning_params,
    build_tree_params,
    add_dense_vectors,
)
from pricewright.runtime import map_concurrently


def class_index(df: DataFrame, target: str, classes: Sequence[str]) -> str:
    """Build a SQL expression for the index of a row's class in `classes`, or null if it is not listed."""
    return (
        f"nullif(array_position({literal(classes)}, {as_category(df, target)}), 0) - 1"
    )


def has_multiple_classes(train: TrainingSet) -> bool:
    """Return whether the training set contains at least two classes."""
    min_label, max_label = train.label_range
    return min_label != max_label


@dataclass(frozen=True)
class SoftmaxModel(Predictor):
    """Linear classifier with one logit per class. In the binary case, the first is zero and the second is the log-odds."""

    intercepts: Sequence[float]
    coefficients: Sequence[Sequence[float]]

    @property
    def log_loss(self) -> str:
        """The SQL expression for per-row log loss, using log-sum-exp for numerical stability."""
        logits = self._scores
        max_logit = f"greatest({', '.join(self._scores)})"
        return f"{max_logit} + ln({total([f'exp({logit} - {max_logit})' for logit in logits])}) - {array(logits)}[int(label)]"

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = rows.selectExpr("*", f"{array(self._scores)} AS _scores")
        score_exprs = [
            f"exp(_scores[{class_id}] - array_max(_scores))"
            for class_id in range(len(self.intercepts))
        ]
        return _with_class_predictions(scored_df, rows.columns, score_exprs)

    def importances(self) -> list[float]:
        """Return signed coefficients for binary models, otherwise the mean absolute coefficients across classes."""
        if len(self.coefficients) == 2:
            return list(self.coefficients[1])
        return np.abs(self.coefficients).mean(axis=0).tolist()

    @property
    def _scores(self) -> list[str]:
        return [
            LinearModel(*params).expression
            for params in zip(self.intercepts, self.coefficients)
        ]


@dataclass(frozen=True)
class LogisticRegression(Estimator):
    """L2-regularised logistic regression. Minimises `sum(log_loss) + sum(coefficients ** 2) / (2 * cost)`."""

    cost: float = 1.0
    tolerance: float = 1e-10

    def _fit(self, train: TrainingSet) -> SoftmaxModel:
        # Binary training passes are so cheap that deduplicating first would cost more than it saves.
        is_binary = _count_classes(train) == 2
        weighted_df = (
            train.rows.selectExpr("*", "1D AS weight")
            if is_binary
            else train.points(apart="label").frame
        )
        model = classification.LogisticRegression(
            featuresCol="_vector",
            weightCol="weight",
            regParam=1 / (self.cost * train.n_rows),
            standardization=False,
            tol=self.tolerance,
            maxIter=500,
        ).fit(add_dense_vectors(weighted_df))
        intercepts = model.interceptVector.toArray()
        coefficients = model.coefficientMatrix.toArray()
        if len(intercepts) == 1:
            intercepts = np.pad(intercepts, (1, 0))
            coefficients = np.pad(coefficients, ((1, 0), (0, 0)))
        return SoftmaxModel(intercepts.tolist(), coefficients.tolist())


class VotingForest(TreeEnsemble):
    """Soft-voting ensemble that averages the class probabilities of MLlib forests."""

    def transform(self, rows: DataFrame) -> DataFrame:
        probability_cols = {
            f"_chance{i}": vector_to_array(f"_chance{i}")
            for i in range(len(self.parts))
        }
        return _with_class_predictions(
            self._with_part_outputs(rows).withColumns(probability_cols),
            rows.columns,
            self._odds(),
        )

    def _odds(self) -> list[str]:
        return [
            total(
                [
                    f"_chance{i}[{class_id}] * {literal(weight)}"
                    for i, weight in enumerate(self.shares)
                ]
            )
            for class_id in range(self.parts[0].numClasses)
        ]


class OneAgainstRest(VotingForest):
    """One binary MLlib model per class. Unlike `OneVsRestModel`, it scores without Python UDFs."""

    def _odds(self) -> list[str]:
        return [f"_chance{class_id}[1]" for class_id in range(len(self.parts))]


class ClassForest(Forest):
    """Forest that predicts by averaging the leaf class distributions across trees."""

    def transform(self, rows: DataFrame) -> DataFrame:
        score_exprs = [
            f"_shares[{class_id}]" for class_id in range(self.trees[0].value.shape[1])
        ]
        return _with_class_predictions(
            rows.withColumn("_shares", self._mean_values), rows.columns, score_exprs
        )


@dataclass(frozen=True)
class RandomForestClassifier(RandomForest):
    """Random forest classifier that trains each tree on its own bootstrap sample of the full training set."""

    max_features: str | float = "sqrt"

    def _fit(self, train: TrainingSet) -> ClassForest:
        estimator = (
            replace(self, max_features="sqrt") if self.max_features == "auto" else self
        )
        return ClassForest(estimator._grow(train, _count_classes(train)), (0.0, 1.0))


@dataclass(frozen=True)
class GradientBoostingClassifier(Estimator):
    """One-vs-rest gradient-boosted trees, trained concurrently on the output of `weighted_cells`."""

    n_estimators: int = 100
    max_depth: int | None = 3
    learning_rate: float = 0.1
    seed: int = 42

    def _fit(self, train: TrainingSet) -> OneAgainstRest:
        n_classes = _count_classes(train)
        cells_df, thresholds = weighted_cells(train, by_label=True)

        def fit_binary_classifier(class_id: int) -> Model:
            classifier = classification.GBTClassifier(
                **build_tree_params(class_id, self.max_depth, self.seed),
                weightCol="weight",
                **build_binning_params(thresholds),
                maxIter=self.n_estimators,
                stepSize=self.learning_rate,
            )
            binary_df = add_dense_vectors(cells_df).selectExpr(
                "_vector", "weight", f"double(label = {class_id}) AS label"
            )
            return (
                classifier.setProbabilityCol(f"_chance{class_id}")
                .setRawPredictionCol("")
                .fit(binary_df)
            )

        models = map_concurrently(train.spark, fit_binary_classifier, range(n_classes))
        return OneAgainstRest(models, [1 / n_classes] * n_classes, thresholds)


def _count_classes(train: TrainingSet) -> int:
    """Return the number of classes. Raise ValueError if there are fewer than two."""
    if not has_multiple_classes(train):
        raise ValueError("The training rows hold only one class")
    return int(train.label_range[1]) + 1


def _with_class_predictions(
    scored_df: DataFrame, columns: Sequence[str], score_exprs: Sequence[str]
) -> DataFrame:
    """Normalise class scores into `probabilities` and add the argmax as `prediction`. Ties go to the lowest index."""
    totals_df = scored_df.selectExpr(
        *columns, f"{array(score_exprs)} AS _odds", f"{total(score_exprs)} AS _total"
    )
    return totals_df.selectExpr(
        *columns,
        f"{array(f'try_divide(_odds[{class_id}], _total)' for class_id in range(len(score_exprs)))} AS probabilities",
        "double(array_position(_odds, array_max(_odds)) - 1) AS prediction",
    )
