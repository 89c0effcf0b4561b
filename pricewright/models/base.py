"""Base classes shared by all estimators, including their training set and fitted predictor."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.aggregates import has_multiple_values
from pricewright.models.indicators import expand_one_hot
from pricewright.models.moments import Moments, compute_moments_by_group
from pricewright.operators.frames import aggregate
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    map_concurrently,
    ensure_parallelism,
    checkpoint_with_size,
)
from pricewright.sources.folders import Folder

# Iterative algorithms incur overhead per task and per pass, so partition count and size scale together until a
# partition reaches the number of feature values that fit in task memory. Partitioning ignores cluster size, so
# fitted models do not depend on it.
_MIN_PARTITION_ROWS = 20_000
_MAX_PARTITION_VALUES = 16_000_000
# Each model scored in the same scan increases the depth of the query plan.
MODELS_PER_SCAN = 25


class TrainingSet:
    """Training rows of (key, features, label), with a cache of derived data shared across estimators.

    `key` is unique, `features` is an array of `width` finite doubles and `label` is a finite double.
    If `levels` is set, some features are category indices representing one-hot vectors; see `indicators`.
    """

    def __init__(
        self,
        rows: DataFrame,
        width: int,
        n_rows: int | None = None,
        levels: Sequence[int] = (),
    ):
        self.rows = rows
        self.width = width
        self.levels = levels
        self.spark = rows.sparkSession
        self._shuffle = lambda: self.lay_out(rows, self.n_rows)
        self._shared: dict[Hashable, Any] = {} if n_rows is None else {"n_rows": n_rows}
        self._locks: dict[Hashable, threading.Lock] = {}

    def once[Shared](self, cache_key: Hashable, build: Callable[[], Shared]) -> Shared:
        """Return the cached value for `cache_key`, building it only once even under concurrent access."""
        with self._locks.setdefault(cache_key, threading.Lock()):
            if cache_key not in self._shared:
                self._shared[cache_key] = build()
            return self._shared[cache_key]

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return self.once("n_rows", self.rows.count)

    @property
    def label_range(self) -> tuple[float | None, float | None]:
        """The minimum and maximum label."""
        return self.once(
            "label range",
            lambda: tuple(self.rows.selectExpr("min(label)", "max(label)").first()),
        )

    @property
    def parallel(self) -> DataFrame:
        """The rows in enough partitions to use the available cores. Large tables are not repartitioned."""
        return self.once(
            "parallel", lambda: ensure_parallelism(self.rows, self.n_rows, ["key"])
        )

    @property
    def shuffled(self) -> DataFrame:
        """The rows in a pseudorandom order determined only by key, checkpointed for iterative training."""
        return self.once("shuffled", self._shuffle)

    @property
    def moments(self) -> Moments:
        """The sufficient statistics for linear models."""
        return self.once("moments", lambda: compute_moments_by_group(self.rows)[0])

    @property
    def dense(self) -> TrainingSet:
        """The training set with category indices expanded into one-hot vectors."""
        width = self.width + sum(n_levels - 1 for n_levels in self.levels if n_levels)
        return self.once(
            "dense",
            lambda: TrainingSet(
                expand_one_hot(self.rows, self.levels), width, self.n_rows
            ),
        )

    def points(self, apart: str = "0") -> SizedCheckpoint:
        """Group by features and the `apart` expression, returning each group's row count (`weight`) and mean label.

        These aggregates are sufficient for squared-error trees and k-means. Specs are heavily duplicated,
        so each training pass scans a table that grows much more slowly than the input.
        """

        def build_points() -> SizedCheckpoint:
            label_expr = f"IF({has_multiple_values('label')}, avg(label), min(label))"
            rows = self.rows.selectExpr("*", f"{apart} AS _apart")
            aggregations = {
                "key": "min(key)",
                "weight": "double(count(1))",
                "label": label_expr,
            }
            points = checkpoint_with_size(
                aggregate(rows, ["features", "_apart"], aggregations).drop("_apart")
            )
            return replace(points, frame=self.lay_out(points.frame, points.n_rows))

        return self.once(("points", apart), build_points)

    def subset(self, condition: str, n_rows: int | None = None) -> TrainingSet:
        """Filter the training set by `condition`. All subsets reuse this set's shuffled checkpoint."""

        def build_subset() -> TrainingSet:
            filtered = TrainingSet(
                self.rows.filter(condition), self.width, n_rows, self.levels
            )
            filtered._shuffle = lambda: self.shuffled.filter(condition)
            return filtered

        return self.once(("subset", condition), build_subset)

    def lay_out(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Repartition and sort by key hash, then checkpoint, so that seeded training is reproducible."""
        n_partitions = max(
            1,
            math.isqrt(n_rows // _MIN_PARTITION_ROWS),
            math.ceil(n_rows * (self.width + 2) / _MAX_PARTITION_VALUES),
        )
        key_hash = F.xxhash64("key")
        return checkpoint(
            df.repartition(n_partitions, key_hash).sortWithinPartitions(key_hash)
        )


class Predictor(ABC):
    """A fitted model. Subclasses that are dataclasses of plain values need no custom serialization."""

    @abstractmethod
    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from `features`; classifiers also add `probabilities`."""

    def importances(self) -> list[float] | None:
        """Return the feature importances, or None if the model does not provide them."""
        return None

    def save(self, folder: Folder) -> None:
        """Write the model's parameters to `folder`."""
        folder.write_document("parameters", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        """Load a model written by `save`."""
        return cls(**folder.read_document("parameters"))


@dataclass(frozen=True)
class OnIndicators(Predictor):
    """Adapts a model that expects one-hot vectors to rows that contain category indices."""

    model: Predictor
    levels: Sequence[int]

    def transform(self, rows: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            expand_one_hot(rows.selectExpr("*", "features AS _coded"), self.levels)
        )
        return scored_df.withColumn("features", F.col("_coded")).drop("_coded")

    def importances(self) -> list[float] | None:
        return self.model.importances()


def with_model_predictions(models: Sequence[Predictor], rows: DataFrame) -> DataFrame:
    """Score all models in a single scan, adding the columns `prediction0`, `prediction1` and so on."""
    for index, model in enumerate(models):
        rows = model.transform(rows).selectExpr(
            *rows.columns, f"prediction AS prediction{index}"
        )
    return rows


class Estimator(ABC):
    """A learning algorithm. Hyperparameters are dataclass fields, so `dataclasses.replace` can override them."""

    def fit(self, train: TrainingSet) -> Predictor:
        """Fit a model on all rows of `train`."""
        if not train.n_rows:
            raise ValueError("There are no training rows")
        return self._fit_coded(train) if train.levels else self._fit(train)

    @classmethod
    def fit_all(cls, estimators: Sequence[Self], train: TrainingSet) -> list[Predictor]:
        """Fit several hyperparameter configurations. Implementations may share computation between them."""
        return map_concurrently(
            train.spark, lambda estimator: estimator.fit(train), estimators
        )

    @abstractmethod
    def _fit(self, train: TrainingSet) -> Predictor: ...

    def _fit_coded(self, train: TrainingSet) -> Predictor:
        return OnIndicators(self._fit(train.dense), train.levels)
