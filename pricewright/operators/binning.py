"""Binning of numeric columns with uniform, quantile or k-means strategies."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from pricewright.functions.columns import as_number
from pricewright.functions.numbers import EDGE_TOLERANCE
from pricewright.functions.sql import literal, total
from pricewright.operators.distributions import compute_column_quantiles
from pricewright.operators.frames import Stage, aggregate
from pricewright.operators.ranking import fits_one_task
from pricewright.operators.steps import FittedStep, require_choice
from pricewright.operators.summaries import summarize
from pricewright.runtime import SizedCheckpoint, map_concurrently, checkpoint_with_size

STRATEGIES = ("uniform", "quantile", "kmeans")

_MIN_BIN_WIDTH = 1e-8
_MAX_KMEANS_ITERATIONS = 300


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges, including the outer edges; empty for a column with no values.

    `centres` holds the cluster means when the bins were fitted with k-means.
    """

    edges: Sequence[float] = ()
    centres: Sequence[float] = ()

    @property
    def range_labels(self) -> list[str]:
        """A label such as '1.20-1.75' for each bin."""
        return [f"{low:.2f}-{high:.2f}" for low, high in pairwise(self.edges)]

    def index(self, value: str) -> str:
        """Return a SQL expression for the zero-based bin index. A value on an edge falls in the upper bin."""
        adjusted_value = f"{value} + {literal(EDGE_TOLERANCE)}"
        index_expr = total(
            [f"int({literal(edge)} <= {adjusted_value})" for edge in self.edges[1:-1]]
        )
        return f"IF({value} IS NULL, NULL, {index_expr})"

    def label(self, value: str, labels: Sequence[str] | None = None) -> str:
        """Return a SQL expression for the bin label, taken from `labels` or defaulting to the bin's range."""
        return f"get(CAST({literal(labels or self.range_labels)} AS ARRAY<STRING>), {self.index(value)})"

    def centre(self, value: str) -> str:
        """Return a SQL expression for the centre of the bin containing `value`."""
        return (
            f"get(CAST({literal(self.centres)} AS ARRAY<DOUBLE>), {self.index(value)})"
        )


@dataclass(frozen=True)
class Binner(FittedStep):
    """Adds `<column>_binned`: the bin index, or a label if `labels` is 'ranges' or a list of names."""

    bins: Mapping[str, Bins]
    labels: str | Sequence[str] | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        n_bins: int = 5,
        strategy: str = "quantile",
        labels: str | Sequence[str] | None = None,
    ) -> Binner:
        """Fit the bin edges. Duplicate quantiles are dropped, so a column may get fewer than `n_bins` bins."""
        require_choice("strategy", strategy, STRATEGIES)
        if n_bins < 2:
            raise ValueError("n_bins must be at least 2")
        if strategy == "uniform":
            bins = {
                c: Bins(_compute_uniform_edges(s.min, s.max, n_bins))
                for c, s in summarize(df, columns).items()
            }
        elif strategy == "quantile":
            quantiles = compute_column_quantiles(
                df, columns, [i / n_bins for i in range(n_bins + 1)]
            )
            bins = {
                column: Bins(_deduplicate_edges(quantiles.get(column, [])))
                for column in columns
            }
        else:
            kmeans_bins = map_concurrently(
                df.sparkSession, lambda c: _fit_kmeans_bins(df, c, n_bins), columns
            )
            bins = dict(zip(columns, kmeans_bins))
        return cls(bins, labels)

    def expressions(self, df: DataFrame) -> Stage:
        custom_labels = None if self.labels == "ranges" else self.labels
        stage = {}
        for column, bins in self.bins.items():
            value = as_number(df, column)
            stage[f"{column}_binned"] = (
                bins.index(value)
                if self.labels is None
                else bins.label(value, custom_labels)
            )
        return stage


def _compute_uniform_edges(
    low: float | None, high: float | None, n_bins: int
) -> list[float]:
    if low is None:
        return []
    return (
        [low, low]
        if low == high
        else [low + i * (high - low) / n_bins for i in range(n_bins + 1)]
    )


def _deduplicate_edges(edges: Sequence[float]) -> list[float]:
    unique_edges = [
        *edges[:1],
        *(
            edge
            for previous, edge in pairwise(edges)
            if edge - previous > _MIN_BIN_WIDTH
        ),
    ]
    return unique_edges * 2 if len(unique_edges) == 1 else unique_edges


def _fit_kmeans_bins(df: DataFrame, column: str, n_bins: int) -> Bins:
    """Run Lloyd's algorithm on the count-weighted distinct values, starting from evenly spaced centres."""
    values_df = df.selectExpr(f"{as_number(df, column)} AS value").filter(
        "value IS NOT NULL"
    )
    value_counts = checkpoint_with_size(
        aggregate(values_df, ["value"], {"n": "count(1)"})
    )
    summary = summarize(value_counts.frame, ["value"])["value"]
    if value_counts.n_rows < 2:
        return Bins([summary.min] * 2, [summary.min]) if value_counts.n_rows else Bins()

    aggregate_bins = _make_bin_aggregator(value_counts, n_bins)
    centres = _midpoints(
        np.array(_compute_uniform_edges(summary.min, summary.max, n_bins))
    )
    previous_sizes = None
    for _ in range(_MAX_KMEANS_ITERATIONS):
        edges = [summary.min, *_midpoints(centres).tolist(), summary.max]
        sizes, sums = aggregate_bins(Bins(edges))
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
        if np.array_equal(sizes, previous_sizes):
            break
        previous_sizes = sizes
    return Bins(edges, centres.tolist())


def _make_bin_aggregator(
    value_counts: SizedCheckpoint, n_bins: int
) -> Callable[[Bins], np.ndarray]:
    """Return a function that computes the row count and value sum of each bin.

    Each call triggers a Spark job, unless there are few enough distinct values to collect to the driver once.
    """

    def sum_by_bin(
        bin_indices: np.ndarray, sizes: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        return np.array(
            [np.bincount(bin_indices, weights, n_bins) for weights in (sizes, sums)]
        )

    def aggregate_in_spark(bins: Bins) -> np.ndarray:
        binned_df = value_counts.frame.selectExpr("*", f"{bins.index('value')} AS bin")
        totals_df = aggregate(
            binned_df, ["bin"], {"n": "sum(n)", "mass": "sum(n * value)"}
        )
        return sum_by_bin(
            *(column.to_numpy() for column in totals_df.toArrow().columns)
        )

    if not fits_one_task(value_counts):
        return aggregate_in_spark
    values, counts = (
        column.to_numpy() for column in value_counts.frame.toArrow().columns
    )
    return lambda bins: sum_by_bin(
        np.searchsorted(bins.edges[1:-1], values + EDGE_TOLERANCE, "right"),
        counts,
        counts * values,
    )


def _midpoints(points: np.ndarray) -> np.ndarray:
    return (points[:-1] + points[1:]) / 2
