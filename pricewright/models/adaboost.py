"""AdaBoost.R2 (Drucker, 1997) using MLlib's weighted regression trees."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame

from pricewright.functions.numbers import finite_or_null
from pricewright.functions.sql import array, literal, total
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.pruning import SPLIT_OR_LEAF
from pricewright.models.trees import build_tree_params, add_dense_vectors


@dataclass(frozen=True)
class WeightedMedian(Predictor):
    """Weighted median of tree predictions. Trees are stored as SQL, so a single projection evaluates them all."""

    trees: Sequence[str]
    votes: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        # Codegen emits a separate method for each `finite_or_null`, so a hundred trees still compile.
        weighted_predictions = array(
            f"named_struct('value', {finite_or_null(tree)}, 'vote', {literal(weight)})"
            for tree, weight in zip(self.trees, self.votes)
        )
        # Scan the sorted predictions until their cumulative weight reaches half of the total.
        median = f"""aggregate(
            _ballots,
            named_struct('value', _ballots[0].value, 'short', {literal(sum(self.votes) / 2)}),
            (so_far, ballot) -> IF(
                so_far.short > 0, named_struct('value', ballot.value, 'short', so_far.short - ballot.vote), so_far
            )
        ).value"""
        predictions_df = df.selectExpr(
            "*", f"sort_array({weighted_predictions}) AS _ballots"
        )
        return predictions_df.selectExpr("*", f"{median} AS prediction").drop(
            "_ballots"
        )


@dataclass(frozen=True)
class AdaBoost(Estimator):
    """AdaBoost.R2 with linear loss. Each round upweights the rows where the previous tree had the largest errors.

    Boosting stops early if a tree has zero error or a weighted loss of at least 0.5. Rows are shuffled once,
    and sample weights are an expression over the earlier trees, so each round only needs to scan the rows.
    """

    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 1.0
    seed: int = 42

    def _fit(self, train: TrainingSet) -> WeightedMedian:
        learner = DecisionTreeRegressor(
            weightCol="weight", **build_tree_params(0, self.max_depth, self.seed)
        )
        trees = []
        tree_weights = []
        log_weight_updates = []
        while len(trees) < self.n_estimators:
            weighted_df = train.shuffled.selectExpr(
                "features", "label", f"exp({total(log_weight_updates)}) AS weight"
            )
            tree, max_error, mean_error, mean_weight = _boost_once(learner, weighted_df)
            if not mean_error:
                return WeightedMedian([*trees, tree], [*tree_weights, 1.0])
            loss = mean_error / max_error
            if loss >= 0.5:
                return WeightedMedian(trees or [tree], tree_weights or [1.0])
            trees.append(tree)
            tree_weights.append(self.learning_rate * math.log((1 - loss) / loss))
            log_weight_update = f"{literal(tree_weights[-1])} * (abs(label - {tree}) / {literal(max_error)} - 1)"
            log_weight_updates.append(
                finite_or_null(
                    f"{log_weight_update} - {literal(math.log(mean_weight))}"
                )
            )
        return WeightedMedian(trees, tree_weights)


def _boost_once(
    learner: DecisionTreeRegressor, weighted_df: DataFrame
) -> tuple[str, float, float, float]:
    """Fit one tree and return its SQL, its maximum and weighted mean absolute errors, and the mean sample weight."""
    # The learner scans its input several times, so persist it to avoid recomputing the weights.
    weighted_df.persist()
    try:
        tree = _tree_to_sql(learner.fit(add_dense_vectors(weighted_df)))
        errors_df = weighted_df.selectExpr("weight", f"abs(label - {tree}) AS error")
        return (
            tree,
            *errors_df.selectExpr(
                "max(error)", "sum(weight * error) / sum(weight)", "avg(weight)"
            ).first(),
        )
    finally:
        weighted_df.unpersist()


def _tree_to_sql(tree: DecisionTreeRegressionModel) -> str:
    """Convert the tree to nested SQL IFs by parsing its depth-first debug string, the only export MLlib offers."""
    nodes = iter(SPLIT_OR_LEAF.findall(tree.toDebugString))

    def build_subtree() -> str:
        feature, threshold, value = next(nodes)
        if value:
            return literal(float(value))
        return f"IF(features[{feature}] <= {literal(float(threshold))}, {build_subtree()}, {build_subtree()})"

    return build_subtree()
