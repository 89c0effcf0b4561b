"""Exact ridge regression with one high-cardinality one-hot block, in a fixed number of passes.

Each row sets at most one indicator per block, so a category's coefficient depends only on its own rows and the
coefficients outside the block. Eliminating the block leaves a reduced system, the Schur complement, for the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.functions.sql import double_array_literal, literal
from pricewright.models.base import TrainingSet
from pricewright.models.batches import feature_matrix, reduce_partitions
from pricewright.operators.frames import aggregate
from pricewright.runtime import checkpoint, ensure_parallelism

# Memory use of the reduced system is quadratic in this width.
MAX_REDUCED_WIDTH = 2048
_CODES_PER_BATCH = 1024


def get_reduced_width(levels: Sequence[int]) -> int:
    """Return the number of features after one-hot expansion, excluding the widest block."""
    return sum(n or 1 for n in levels) - max(levels)


def solve_ridge(
    train: TrainingSet, alpha: float, fit_intercept: bool
) -> tuple[float, np.ndarray]:
    """Return the ridge intercept and one-hot expanded coefficients. The penalty `alpha` must be positive."""
    levels = train.levels
    reduced_width = get_reduced_width(train.levels)
    widest = int(np.argmax(levels))
    # Column order in the reduced system: remaining features, constant term, label.
    starts = list(
        accumulate(
            (0 if i == widest else n or 1 for i, n in enumerate([*levels, 0])),
            initial=0,
        )
    )
    # Checkpoint so that each pass does not repeat the dictionary joins that produce the category codes.
    encoded_df = checkpoint(train.rows.select("features", "label"))
    # Shift numeric values by a reference row to keep the sums numerically stable when values are far from zero.
    first_row = encoded_df.selectExpr("concat(features, array(0D, label))").first()[0]
    origin = np.where(np.array([*levels, 0, 0]) == 0, first_row, 0.0) * fit_intercept
    augmented_df = encoded_df.selectExpr(
        "concat(features, array(1D, label)) AS entries"
    )
    layout = (np.array(starts), np.array([*levels, 0, 0]), widest, origin)

    sums_df = ensure_parallelism(
        checkpoint(_aggregate_by_code(augmented_df, *layout)), levels[widest], ["code"]
    )
    system = reduce_partitions(
        augmented_df, partial(_compute_gram_matrix, *layout), np.add
    )
    correction = reduce_partitions(
        sums_df, partial(_compute_schur_correction, reduced_width + 2, alpha), np.add
    )
    system -= 0.0 if correction is None else correction
    system[np.arange(reduced_width), np.arange(reduced_width)] += alpha

    n_params = reduced_width + fit_intercept
    weights = np.zeros(reduced_width + 1)
    weights[:n_params] = np.linalg.solve(
        system[:n_params, :n_params], system[:n_params, -1]
    )
    residual_weights = double_array_literal([*(-weights).tolist(), 1.0])
    residual_sum_expr = f"aggregate(sums, 0D, (so_far, entry) -> so_far + entry.total * {residual_weights}[entry.place])"
    effects_table = sums_df.selectExpr(
        "code", f"{residual_sum_expr} / (n_rows + {literal(alpha)}) AS effect"
    ).toArrow()
    effects = np.zeros(levels[widest])
    effects[effects_table["code"].to_numpy()] = effects_table["effect"].to_numpy()
    intercept = weights[-1] + origin[-1] - origin[:-1] @ weights[starts[:-1]]
    return float(intercept), np.insert(weights[:-1], starts[widest], effects)


def _aggregate_by_code(
    df: DataFrame,
    starts: np.ndarray,
    levels: np.ndarray,
    widest: int,
    origin: np.ndarray,
) -> DataFrame:
    """Compute the row count (`n_rows`) and sparse column `sums` for each category `code` of the widest block."""
    is_categorical = f"{literal((levels > 0).tolist())}[at]"
    entries_df = df.selectExpr(
        f"int(entries[{widest}]) AS code", "posexplode(entries) AS (at, value)"
    )
    entries_df = entries_df.filter(
        f"code >= 0 AND at != {widest} AND (value >= 0 OR NOT {is_categorical})"
    ).selectExpr(
        "code",
        f"int({literal(starts.tolist())}[at] + IF({is_categorical}, value, 0)) AS place",
        f"IF({is_categorical}, 1D, value - {double_array_literal(origin.tolist())}[at]) AS value",
    )
    totals_df = aggregate(
        entries_df.filter("value != 0"), ["code", "place"], {"total": "sum(value)"}
    )
    count_expr = f"sum(IF(place = {starts[-2]}, total, 0))"
    return aggregate(
        totals_df,
        ["code"],
        {
            "n_rows": count_expr,
            "sums": "sort_array(collect_list(struct(place, total)))",
        },
    )


def _compute_gram_matrix(
    starts: np.ndarray,
    levels: np.ndarray,
    widest: int,
    origin: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Compute the Gram matrix of the reduced system's columns without expanding any one-hot block."""
    gram = np.zeros((starts[-1] + 1, starts[-1] + 1))
    numeric_indices = np.flatnonzero(levels == 0)
    categorical_indices = [i for i in np.flatnonzero(levels) if i != widest]
    for batch in batches:
        entries = feature_matrix(batch["entries"])
        shifted = entries[:, numeric_indices] - origin[numeric_indices]
        gram[np.ix_(starts[numeric_indices], starts[numeric_indices])] += (
            shifted.T @ shifted
        )
        codes_by_feature = {
            i: entries[:, i].astype(np.intp) for i in categorical_indices
        }
        for i, codes_i in codes_by_feature.items():
            block = slice(starts[i], starts[i] + levels[i])
            sums = np.array(
                [
                    np.bincount(codes_i + 1, column, levels[i] + 1)[1:]
                    for column in shifted.T
                ]
            )
            gram[starts[numeric_indices], block] += sums
            gram[block, starts[numeric_indices]] += sums.T
            for j, codes_j in codes_by_feature.items():
                both_valid = (codes_i >= 0) & (codes_j >= 0)
                np.add.at(
                    gram,
                    (starts[i] + codes_i[both_valid], starts[j] + codes_j[both_valid]),
                    1.0,
                )
    return gram


def _compute_schur_correction(
    width: int, alpha: float, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Compute the term subtracted from the Gram matrix to eliminate the widest block."""
    correction = np.zeros((width, width))
    for batch in _slice_batches(batches):
        entries = batch["sums"].flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["sums"].value_lengths())
        sums = np.zeros((len(batch), width))
        sums[row_indices, entries.field("place").to_numpy()] = entries.field(
            "total"
        ).to_numpy()
        sums /= np.sqrt(batch["n_rows"].to_numpy() + alpha)[:, None]
        correction += sums.T @ sums
    return correction


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _CODES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _CODES_PER_BATCH)
    )
