"""Regression trees and gradient boosting backed by MLlib, and random forests trained on binned rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame

from pricewright.functions.sql import literal, total
from pricewright.models.bagging import Growth, grow_trees
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.batches import map_features
from pricewright.models.binned import bin_numbers, binned_rows, weighted_cells
from pricewright.models.crowns import MAX_TOP_LEVELS, Crowns
from pricewright.models.nodes import Tree, gather
from pricewright.models.pruning import GrownTree
from pricewright.runtime import map_concurrently
from pricewright.sources.folders import Folder

# MLlib's maximum supported depth, used when no limit is requested.
MAX_TREE_DEPTH = 30
# Exceeds the bin count of any pre-binned feature, so MLlib never merges bins.
_CELL_BINS = 256
# Forests are saved and loaded concurrently, in parts of this many trees.
_TREES_PER_PART = 25
_ROUTING_BATCH_ROWS = 4096
_FOREST_ROWS = 16_384
_NODE_FIELDS = ("level", "feature", "threshold", "left", "gain", "value")

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        regression.RandomForestRegressionModel,
        regression.GBTRegressionModel,
        classification.RandomForestClassificationModel,
        classification.GBTClassificationModel,
    )
}


def add_dense_vectors(df: DataFrame) -> DataFrame:
    """Add a `_vector` column containing the features as an MLlib dense vector."""
    return df.withColumn("_vector", array_to_vector("features"))


def build_tree_params(
    part_index: int, max_depth: int | None, seed: int
) -> dict[str, Any]:
    """Return the params shared by all MLlib tree estimators; `part_index` is the model's index in its ensemble."""
    return {
        "featuresCol": "_vector",
        "predictionCol": f"_part{part_index}",
        "maxDepth": _depth(max_depth),
        # MLlib adds the partition index to the seed, so consecutive seeds would share random streams.
        "seed": seed + 1_000_003 * part_index,
    }


def build_binning_params(thresholds: Sequence[Sequence[float]]) -> dict[str, Any]:
    """Return the extra MLlib tree params needed when features are already binned by `thresholds`."""
    return {"maxBins": _CELL_BINS} if thresholds else {}


@dataclass(frozen=True)
class TreeEnsemble(Predictor):
    """A weighted average of MLlib tree models. Features are binned first if `thresholds` is set."""

    parts: Sequence[Model]
    shares: Sequence[float] = (1.0,)
    thresholds: Sequence[Sequence[float]] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        mean_expr = total(
            [f"_part{i} * {literal(weight)}" for i, weight in enumerate(self.shares)]
        )
        return self._with_part_outputs(df).selectExpr(
            *df.columns, f"{mean_expr} AS prediction"
        )

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, averaged over the trees."""
        mean = np.asarray(self.shares) @ [
            part.featureImportances.toArray() for part in self.parts
        ]
        return (mean / (mean.sum() or 1.0)).tolist()

    def save(self, folder: Folder) -> None:
        part_indices = range(len(self.parts))
        map_concurrently(
            folder.spark,
            lambda i: self.parts[i].save((folder / f"part{i}").path),
            part_indices,
        )
        class_names = [type(part).__name__ for part in self.parts]
        folder.write_document(
            "parts",
            {
                "classes": class_names,
                "shares": self.shares,
                "thresholds": self.thresholds,
            },
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        metadata = folder.read_document("parts")

        def load_part(index: int) -> Model:
            return _MODEL_CLASSES[metadata["classes"][index]].load(
                (folder / f"part{index}").path
            )

        parts = map_concurrently(
            folder.spark, load_part, range(len(metadata["classes"]))
        )
        return cls(parts, metadata["shares"], metadata.get("thresholds", ()))

    def _with_part_outputs(self, df: DataFrame) -> DataFrame:
        features = bin_numbers(self.thresholds) if self.thresholds else "features"
        df = df.withColumn("_vector", array_to_vector(features))
        for part in self.parts:
            df = part.transform(df)
        return df


@dataclass(frozen=True, eq=False)
class PrunedTree(Predictor):
    """A pruned `tree`, with the original MLlib model and the pruned prediction for each original leaf.

    Only the retained nodes are serialized to tasks, so scoring many pruned variants of a large tree is cheap.
    """

    grown: Model
    tree: Tree
    values: np.ndarray
    gains: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        tree = self.tree
        prediction = map_features(
            lambda matrix: tree.value.take(tree.leaves(matrix)),
            chunk_rows=_ROUTING_BATCH_ROWS,
        )
        return df.withColumn("prediction", prediction)

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances."""
        return list(self.gains)

    def save(self, folder: Folder) -> None:
        self.grown.save((folder / "grown").path)
        folder.write_document(
            "leaves", {"values": self.values.tolist(), "gains": self.gains}
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        model = regression.RandomForestRegressionModel.load((folder / "grown").path)
        metadata = folder.read_document("leaves")
        full_tree = GrownTree.read(
            model.toDebugString, model.numFeatures, {}
        ).with_leaf_values(metadata["values"])
        return cls(model, *full_tree.pruned(MAX_TREE_DEPTH, 0), metadata["gains"])


@dataclass(frozen=True)
class DecisionTree(Estimator):
    """A regression tree that minimizes squared error. See `RandomForest` for `max_features`."""

    max_depth: int | None = 10
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    max_features: str | float = "all"
    seed: int = 42

    @classmethod
    def fit_all(cls, estimators: Sequence[Self], train: TrainingSet) -> list[Predictor]:
        """Fit one tree for estimators that differ only in `max_depth` and `min_samples_split`, then prune it for each."""
        if train.levels or not train.n_rows:
            return super().fit_all(estimators, train)
        depths: dict[DecisionTree, int] = {}
        for estimator in estimators:
            depths[estimator._unpruned] = max(
                depths.get(estimator._unpruned, 0), _depth(estimator.max_depth)
            )
        fitted = dict(
            zip(
                depths,
                map_concurrently(
                    train.spark,
                    lambda estimator: estimator._grow(train, depths[estimator]),
                    depths,
                ),
            )
        )
        return [
            estimator._cut_back(*fitted[estimator._unpruned])
            for estimator in estimators
        ]

    @property
    def _unpruned(self) -> Self:
        return replace(self, max_depth=None, min_samples_split=2)

    def _fit(self, train: TrainingSet) -> PrunedTree:
        return self._cut_back(*self._grow(train, self.max_depth))

    def _grow(
        self, train: TrainingSet, max_depth: int | None
    ) -> tuple[Model, GrownTree]:
        train_df = add_dense_vectors(train.points().frame)
        leaf_params = _build_weighted_leaf_params(train, self.min_samples_leaf)
        # MLlib's decision tree cannot subsample features, so use a single-tree forest without bootstrapping.
        model = regression.RandomForestRegressor(
            **build_tree_params(0, max_depth, self.seed)
            | leaf_params
            | {"predictionCol": "", "leafCol": "_leaf"},
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy=str(self.max_features),
        ).fit(train_df)
        leaf_counts_df = (
            model.transform(train_df).groupBy(_leaf_index_column()).sum("weight")
        )
        return model, GrownTree.read(
            model.toDebugString, train.width, dict(leaf_counts_df.collect())
        )

    def _cut_back(self, model: Model, full_tree: GrownTree) -> PrunedTree:
        tree, leaf_values = full_tree.pruned(
            _depth(self.max_depth), self.min_samples_split
        )
        return PrunedTree(
            model, tree, leaf_values, tree.featureImportances.toArray().tolist()
        )


@dataclass(frozen=True)
class ForestPart:
    """A batch of trees stored as a table with one row per tree."""

    trees: Sequence[Tree]

    def save(self, folder: Folder, name: str) -> None:
        """Write the trees to the table `name`."""
        columns = {
            "number": range(len(self.trees)),
            "width": [tree.width for tree in self.trees],
        }
        columns |= {
            field: [getattr(tree, field).ravel() for tree in self.trees]
            for field in _NODE_FIELDS
        }
        folder.write_table(
            name, folder.spark.createDataFrame(pa.table(columns)).coalesce(1)
        )

    @classmethod
    def load(cls, folder: Folder, name: str) -> Self:
        """Load the trees written by `save`."""
        table = folder.read_table(name).toArrow().sort_by("number")
        trees = []
        for n_features, *fields in zip(*table.select(["width", *_NODE_FIELDS]).columns):
            *node_arrays, values = (field.values.to_numpy() for field in fields)
            trees.append(
                Tree(
                    n_features.as_py(),
                    *node_arrays,
                    values.reshape(len(node_arrays[0]), -1),
                )
            )
        return cls(trees)


@dataclass(frozen=True)
class Forest(Predictor):
    """A fitted forest that averages its trees' predictions, clipped to `bounds` to guard against rounding error."""

    trees: Sequence[Tree]
    bounds: Sequence[float]

    @property
    def parts(self) -> list[ForestPart]:
        """The trees, batched for storage."""
        return [ForestPart(trees) for trees in batched(self.trees, _TREES_PER_PART)]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self._mean_values[0])

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, averaged over the trees."""
        importance_sums = np.sum(
            [tree.featureImportances.toArray() for tree in self.trees], axis=0
        )
        return (importance_sums / (importance_sums.sum() or 1.0)).tolist()

    def save(self, folder: Folder) -> None:
        parts = {f"part{index}": part for index, part in enumerate(self.parts)}
        map_concurrently(
            folder.spark, lambda name: parts[name].save(folder, name), parts
        )
        folder.write_document("forest", {"parts": list(parts), "bounds": self.bounds})

    @classmethod
    def load(cls, folder: Folder) -> Self:
        metadata = folder.read_document("forest")
        parts = map_concurrently(
            folder.spark, partial(ForestPart.load, folder), metadata["parts"]
        )
        return cls([tree for part in parts for tree in part.trees], metadata["bounds"])

    @property
    def _mean_values(self) -> Column:
        top_splits = Crowns.of(self.trees, [tree.level.max() for tree in self.trees])
        predict = partial(_mean_of_trees, self.trees, top_splits, self.bounds)
        return map_features(predict, several=True, chunk_rows=_FOREST_ROWS)


@dataclass(frozen=True)
class RandomForest(Estimator):
    """A random forest that averages trees, each trained on its own bootstrap sample of all rows.

    `max_features` sets how many features are considered per split: 'all', 'sqrt', 'log2' or a fraction.
    Every row gets an independent Poisson(1) bootstrap weight, regardless of dataset size.
    """

    n_estimators: int = 100
    max_depth: int | None = 10
    min_samples_leaf: int = 1
    max_features: str | float = "all"
    seed: int = 42

    @classmethod
    def fit_all(cls, estimators: Sequence[Self], train: TrainingSet) -> list[Predictor]:
        """Fit one forest for estimators that differ only in `n_estimators` and `max_depth`, then prune it for each."""
        if train.levels or not train.n_rows:
            return super().fit_all(estimators, train)
        group_keys = [
            replace(estimator, n_estimators=0, max_depth=0) for estimator in estimators
        ]
        largest_by_group: dict[RandomForest, RandomForest] = {}
        for key, estimator in zip(group_keys, estimators):
            largest = largest_by_group.get(key, key)
            n_trees = max(largest.n_estimators, estimator._size)
            depth = max(largest.max_depth, _depth(estimator.max_depth))
            largest_by_group[key] = replace(key, n_estimators=n_trees, max_depth=depth)
        fitted = dict(
            zip(
                largest_by_group,
                super().fit_all(list(largest_by_group.values()), train),
            )
        )
        return [
            estimator._cut_back(fitted[key])
            for key, estimator in zip(group_keys, estimators)
        ]

    @property
    def _size(self) -> int:
        return _require_positive_int("n_estimators", self.n_estimators)

    def _fit(self, train: TrainingSet) -> Forest:
        return Forest(self._grow(train), train.label_range)

    def _grow(self, train: TrainingSet, n_classes: int = 0) -> list[Tree]:
        min_samples_leaf = _require_positive_int(
            "min_samples_leaf", self.min_samples_leaf
        )
        n_trees = self._size
        features_per_split = _resolve_max_features(self.max_features, train.width)
        params = Growth(
            _depth(self.max_depth),
            min_samples_leaf,
            features_per_split,
            n_classes,
            self.seed,
        )

        def compute_global_mean() -> np.ndarray:
            target_exprs = [
                f"double(label = {class_index})" for class_index in range(n_classes)
            ] or ["label"]
            return np.array(
                [
                    train.rows.selectExpr(
                        *(f"avg({expr})" for expr in target_exprs)
                    ).first()
                ]
            )

        trees = train.once(
            (params, n_trees),
            lambda: grow_trees(binned_rows(train, n_classes > 0), n_trees, params),
        )
        # A bootstrap sample of a tiny dataset can be empty; its tree falls back to the global mean.
        get_fallback = partial(train.once, ("overall", n_classes), compute_global_mean)
        return [
            replace(tree, value=get_fallback()) if np.isnan(tree.value[0, 0]) else tree
            for tree in trees
        ]

    def _cut_back(self, forest: Forest) -> Forest:
        return replace(
            forest,
            trees=[
                tree.cut(_depth(self.max_depth)) for tree in forest.trees[: self._size]
            ],
        )


@dataclass(frozen=True)
class GradientBoosting(Estimator):
    """Gradient-boosted trees, fitted sequentially to the residuals; the first tree gives the initial prediction."""

    n_estimators: int = 100
    max_depth: int | None = 3
    learning_rate: float = 0.1
    min_samples_leaf: int = 1
    subsample: float = 1.0
    max_features: str | float = "all"
    seed: int = 42

    def _fit(self, train: TrainingSet) -> TreeEnsemble:
        if self.subsample < 1:
            train_df = train.shuffled
            thresholds = ()
            extra_params = {"minInstancesPerNode": self.min_samples_leaf}
        else:
            train_df, thresholds = weighted_cells(train, by_label=False)
            extra_params = _build_weighted_leaf_params(
                train, self.min_samples_leaf
            ) | build_binning_params(thresholds)
        regressor = regression.GBTRegressor(
            **build_tree_params(0, self.max_depth, self.seed),
            **extra_params,
            maxIter=self.n_estimators,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(self.max_features),
        )
        return TreeEnsemble(
            [regressor.fit(add_dense_vectors(train_df))], thresholds=thresholds
        )


@dataclass(frozen=True)
class XGBoostStyle(GradientBoosting):
    """MLlib gradient boosting with the tree depth, learning rate and search ranges typical of XGBoost."""

    max_depth: int | None = 6
    learning_rate: float = 0.3


@dataclass(frozen=True)
class LightGBMStyle(GradientBoosting):
    """MLlib gradient boosting with the tree size, leaf size and search ranges typical of LightGBM."""

    max_depth: int | None = 5
    min_samples_leaf: int = 20


def _mean_of_trees(
    trees: Sequence[Tree], crowns: Crowns, bounds: Sequence[float], matrix: np.ndarray
) -> np.ndarray:
    split_outcomes = crowns.outcomes(
        len(matrix), lambda feature, thresholds: matrix[:, feature].copy() > thresholds
    )
    prediction_sum = 0
    for tree_index, tree in enumerate(trees):
        node_indices = gather(
            crowns.ends[tree_index],
            crowns.paths(tree_index, split_outcomes, len(matrix)),
        )
        prediction_sum += tree.value.take(
            tree.descend(matrix, node_indices, MAX_TOP_LEVELS), axis=0, mode="wrap"
        )
    return np.clip(prediction_sum / len(trees), *bounds)


def _depth(max_depth: int | None) -> int:
    if max_depth is not None and not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(
            f"max_depth must be None or from 0 to {MAX_TREE_DEPTH}, not {max_depth}"
        )
    return MAX_TREE_DEPTH if max_depth is None else max_depth


def _require_positive_int(name: str, value: int) -> int:
    if value < 1 or value != int(value):
        raise ValueError(f"{name} must be a whole number from 1, not {value}")
    return int(value)


def _resolve_max_features(max_features: str | float, n_features: int) -> int:
    """Resolve a strategy name, count or fraction to the number of features per split, following MLlib's rules."""
    strategy = str(max_features).lower()
    named_strategies = {
        "all": n_features,
        "sqrt": math.sqrt(n_features),
        "log2": math.log2(n_features),
        "onethird": n_features / 3,
        "auto": n_features / 3,
    }
    if strategy in named_strategies:
        return max(1, math.ceil(named_strategies[strategy]))
    if strategy.isdigit():
        return min(n_features, _require_positive_int("max_features", int(strategy)))
    if not 0 < float(strategy) <= 1:
        raise ValueError(
            f"max_features must be one of {list(named_strategies)}, a count or a share, not {max_features}"
        )
    return math.ceil(float(strategy) * n_features)


def _leaf_index_column() -> Column:
    return vector_to_array("_leaf")[0].cast("int")


def _build_weighted_leaf_params(
    train: TrainingSet, min_samples_leaf: int
) -> dict[str, Any]:
    """Return the MLlib params that enforce `min_samples_leaf` on aggregated, weighted rows."""
    min_weight_fraction = min(
        (min_samples_leaf - 0.5) / train.n_rows, math.nextafter(0.5, 0)
    )
    return {"weightCol": "weight", "minWeightFractionPerNode": min_weight_fraction}
