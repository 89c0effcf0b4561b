"""A one-hidden-layer regression network with data-parallel training. MLlib provides only a classifier."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.functions.sql import literal
from pricewright.models.base import Estimator, Predictor, TrainingSet
from pricewright.models.batches import (
    feature_matrix,
    map_features,
    reduce_partitions,
    row_products,
)
from pricewright.operators.summaries import summarize

_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.999
_RATE_CUT, _FINAL_RATE_SHARE = 0.3, 0.02


@dataclass(frozen=True)
class Network(Predictor):
    """A fitted network with a ReLU hidden layer and a linear output. The last entry of each layer is its bias."""

    hidden: Sequence[Sequence[float]]
    output: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        hidden = np.array(self.hidden)
        output = np.array(self.output)

        def predict(features: np.ndarray) -> np.ndarray:
            activations = np.maximum(
                row_products(features, hidden[:-1]) + hidden[-1], 0
            )
            return (activations * output[:-1]).sum(axis=1) + output[-1]

        return df.withColumn("prediction", map_features(predict))


@dataclass(frozen=True)
class NeuralNetwork(Estimator):
    """Minimises the squared error by local SGD (Stich, 2019).

    Each partition runs mini-batch Adam from the same starting weights, and the results are averaged, weighted
    by row count. This needs one job per epoch instead of one per gradient step. The learning rate is reduced
    whenever an epoch fails to lower the loss by the fraction `tolerance`; training stops after a few reductions.
    """

    hidden_units: int = 100
    tolerance: float = 0.005
    max_passes: int = 200
    batch_size: int = 200
    learning_rate: float = 0.01
    seed: int = 42

    def _fit(self, train: TrainingSet) -> Network:
        label_stats = summarize(train.shuffled, ["label"])["label"]
        label_std = label_stats.population_std
        scaled_df = train.shuffled.selectExpr(
            "features",
            f"(label - {literal(label_stats.mean)}) / {literal(label_std or 1.0)} AS label",
        )
        rng = np.random.default_rng(self.seed)
        shapes = [(train.width + 1, self.hidden_units), (self.hidden_units + 1,)]
        layers = [
            rng.uniform(-1, 1, shape) * math.sqrt(6 / sum(shape)) for shape in shapes
        ]
        rate, best_loss = self.learning_rate, math.inf
        for _ in range(self.max_passes):
            train_epoch = partial(_train_partition, layers, rate, self.batch_size)
            n_rows, loss, *weighted_sums = reduce_partitions(
                scaled_df, train_epoch, lambda a, b: [x + y for x, y in zip(a, b)]
            )
            layers = [layer / n_rows for layer in weighted_sums]
            rate = rate * (_RATE_CUT if loss >= best_loss * (1 - self.tolerance) else 1)
            best_loss = min(best_loss, loss)
            if rate < self.learning_rate * _FINAL_RATE_SHARE:
                break
        hidden, output = layers[0], layers[1] * label_std
        output[-1] += label_stats.mean
        return Network(hidden.tolist(), output.tolist())


def _train_partition(
    start: Sequence[np.ndarray],
    rate: float,
    batch_size: int,
    partition: Iterable[pa.RecordBatch],
) -> list:
    """Train one epoch on a partition; return its row count, squared error and layers weighted by row count."""
    table = pa.Table.from_batches(partition)
    features = feature_matrix(table["features"])
    labels = table["label"].to_numpy()
    layers = [layer.copy() for layer in start]
    momenta, variances = ([np.zeros_like(layer) for layer in layers] for _ in range(2))
    loss = 0.0
    for step, offset in enumerate(range(0, len(table), batch_size), 1):
        batch = slice(offset, offset + batch_size)
        squared_error, *gradients = _compute_gradients(
            *layers, features[batch], labels[batch]
        )
        loss += squared_error
        step_size = (
            rate * math.sqrt(1 - _VARIANCE_DECAY**step) / (1 - _MOMENTUM_DECAY**step)
        )
        for layer, gradient, momentum, variance in zip(
            layers, gradients, momenta, variances
        ):
            momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
            variance += (1 - _VARIANCE_DECAY) * (gradient * gradient - variance)
            layer -= step_size * momentum / (np.sqrt(variance) + 1e-8)
    return [len(table), loss, *(layer * len(table) for layer in layers)]


def _compute_gradients(
    hidden: np.ndarray, output: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> list:
    activations = np.maximum(features @ hidden[:-1] + hidden[-1], 0)
    output_deltas = (activations @ output[:-1] + output[-1] - labels) / len(labels)
    hidden_deltas = np.outer(output_deltas, output[:-1]) * (activations > 0)
    return [
        np.square(output_deltas * len(labels)).sum(),
        np.vstack([features.T @ hidden_deltas, hidden_deltas.sum(axis=0)]),
        np.append(output_deltas @ activations, output_deltas.sum()),
    ]
