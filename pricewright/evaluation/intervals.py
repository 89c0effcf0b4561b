"""Residual-based and bootstrap intervals for predictions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.evaluation.regression import RESIDUAL
from pricewright.functions.aggregates import mean, population_std
from pricewright.functions.normal import two_sided_z
from pricewright.functions.sql import array, literal, quoted
from pricewright.models.base import (
    MODELS_PER_SCAN,
    Estimator,
    Predictor,
    TrainingSet,
    with_model_predictions,
)
from pricewright.models.batches import map_features, reduce_batches, row_products
from pricewright.models.linear import LinearEstimator
from pricewright.models.moments import Moments, to_feature_label_matrix
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.splitting import bootstrap_weight_expr
from pricewright.runtime import (
    checkpoint,
    map_concurrently,
    ensure_parallelism,
    checkpoint_with_size,
)

_DRAW_LEVELS = 1 << 16
_CHUNK_ROWS = 128


def residual_intervals(
    scored_df: DataFrame, group_cols: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Add `lower` and `upper` bounds: prediction +/- z times the group's residual standard deviation."""
    margin = f"{literal(two_sided_z(confidence))} * {population_std(RESIDUAL)}"
    return join_lookup(
        scored_df,
        checkpoint_with_size(aggregate(scored_df, group_cols, {"_margin": margin})),
        group_cols,
    ).selectExpr(
        *quoted(scored_df.columns),
        "prediction - _margin AS lower",
        "prediction + _margin AS upper",
    )


def interval_coverage(
    intervals_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `coverage` (the fraction of labels within their interval) and `mean_width` per group."""
    metric_exprs = {
        "coverage": "avg(double(label BETWEEN lower AND upper))",
        "mean_width": mean("upper - lower"),
    }
    return aggregate(intervals_df, group_cols, metric_exprs)


def bootstrap_intervals(
    train: TrainingSet,
    estimator: Estimator,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return (key, label, prediction, lower, upper) with bootstrap percentile bounds for each prediction.

    Each row appears in a resample a Poisson(1) number of times, so tasks can sample independently. All
    refits of a linear estimator share one pass. Other estimators are trained `n_resamples` times, so use
    far fewer resamples for them.
    """
    levels = [(1 - confidence) / 2, (1 + confidence) / 2]
    predictions_df = estimator.fit(train).transform(train.parallel)
    if isinstance(estimator, LinearEstimator) and not train.levels:
        models = [
            estimator.solve(moments)
            for moments in _resampled_moments(train, n_resamples, seed)
        ]
        weights = np.array(
            [[*model.coefficients, model.intercept] for model in models]
        ).T.copy()
        distinct_features = checkpoint_with_size(
            train.parallel.select("features").distinct()
        )
        bounds = map_features(partial(_quantile_bounds, weights, levels), several=True)
        bounds_df = ensure_parallelism(
            distinct_features.frame, distinct_features.n_rows, ["features"]
        ).withColumn("bounds", bounds)
        intervals_df = join_lookup(
            predictions_df, checkpoint_with_size(bounds_df), ["features"]
        )
    else:
        intervals_df = _with_bootstrap_bounds(
            predictions_df, train, estimator, range(seed, seed + n_resamples), levels[0]
        )
    return intervals_df.selectExpr(
        "key", "label", "prediction", "bounds[0] AS lower", "bounds[1] AS upper"
    )


def _with_bootstrap_bounds(
    predictions_df: DataFrame,
    train: TrainingSet,
    estimator: Estimator,
    seeds: range,
    lower_quantile: float,
) -> DataFrame:
    """Add `bounds` by scoring bootstrap models in batches, keeping only the tail predictions each row needs."""
    rank, fraction = divmod(lower_quantile * (len(seeds) - 1), 1)
    tail_size = min(int(rank) + 2, len(seeds))
    tails_df = predictions_df.selectExpr(
        "key", "label", "features", "prediction AS fitted", "array() AS tails"
    )
    for seed_batch in batched(seeds, MODELS_PER_SCAN):
        scored_df = with_model_predictions(
            map_concurrently(
                train.spark, partial(_fit_on_resample, train, estimator), seed_batch
            ),
            tails_df,
        )
        merged_expr = f"sort_array(concat(tails, {array(f'prediction{index}' for index in range(len(seed_batch)))})) AS seen"
        tails_expr = f"filter(seen, (value, i) -> i < {tail_size} OR i >= size(seen) - {tail_size}) AS tails"
        tails_df = checkpoint(
            scored_df.selectExpr("*", merged_expr).selectExpr(
                "key", "label", "features", "fitted", tails_expr
            )
        )
    outer_weight = literal(1 - fraction)
    inner_weight = literal(fraction)
    bounds = (
        f"{outer_weight} * element_at(tails, {sign * (int(rank) + 1)}) + {inner_weight} * element_at(tails, {sign * tail_size})"
        for sign in (1, -1)
    )
    return tails_df.selectExpr(
        "key", "label", "fitted AS prediction", f"{array(bounds)} AS bounds"
    )


def _fit_on_resample(train: TrainingSet, estimator: Estimator, seed: int) -> Predictor:
    # Use negative seeds so resampling is independent of the train/test split.
    explode_expr = f"posexplode(array_repeat(0, {bootstrap_weight_expr('key', -1 - seed)})) AS (copy, unused)"
    resampled_df = train.parallel.selectExpr("*", explode_expr).selectExpr(
        "xxhash64(key, copy) AS key", "features", "label"
    )
    return estimator.fit(TrainingSet(resampled_df, train.width, levels=train.levels))


def _resampled_moments(
    train: TrainingSet, n_resamples: int, seed: int
) -> list[Moments]:
    """Compute the moments of each non-empty bootstrap resample."""
    centre = train.moments.mean
    seeded_df = train.parallel.selectExpr(
        "features", "label", f"xxhash64({literal(seed)}, key) AS draw"
    )
    sums = reduce_batches(
        seeded_df, partial(_resampled_cross_products, centre, n_resamples), np.add
    )
    row_idx, col_idx = np.triu_indices(len(centre) + 1)
    gram_matrices = np.empty((n_resamples, len(centre) + 1, len(centre) + 1))
    gram_matrices[:, row_idx, col_idx] = gram_matrices[:, col_idx, row_idx] = sums
    moments = []
    for gram in gram_matrices[gram_matrices[:, 0, 0] > 0]:
        n = gram[0, 0]
        mean_shift = gram[0, 1:] / gram[0, 0]
        moments.append(
            Moments(
                n,
                centre + mean_shift,
                gram[1:, 1:] - n * np.outer(mean_shift, mean_shift),
            )
        )
    return moments


def _resampled_cross_products(
    centre: np.ndarray, n_resamples: int, batch: pa.RecordBatch
) -> np.ndarray:
    """Sum the batch's pairwise products of the intercept column and centred variables for each resample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(_DRAW_LEVELS) + 0.5) / _DRAW_LEVELS
    ).astype(np.uint8)
    rng = np.random.default_rng(abs(batch["draw"][0].as_py()))
    matrix = np.column_stack(
        [np.ones(len(batch)), to_feature_label_matrix(batch) - centre]
    )
    row_idx, col_idx = np.triu_indices(matrix.shape[1])
    sums = np.zeros((n_resamples, len(row_idx)))
    for chunk in np.array_split(matrix, math.ceil(len(matrix) / _CHUNK_ROWS)):
        sample_weights = poisson_lookup.take(
            rng.integers(_DRAW_LEVELS, size=(n_resamples, len(chunk)), dtype=np.uint16)
        )
        sums += sample_weights.astype(float) @ (chunk[:, row_idx] * chunk[:, col_idx])
    return sums


def _quantile_bounds(
    weights: np.ndarray, levels: Sequence[float], features: np.ndarray
) -> np.ndarray:
    predictions = np.sort(row_products(features, weights[:-1]) + weights[-1], axis=1)
    ranks = np.multiply(levels, predictions.shape[1] - 1)
    lower, upper = (
        predictions[:, round_fn(ranks).astype(int)] for round_fn in (np.floor, np.ceil)
    )
    return lower + (upper - lower) * (ranks % 1)
