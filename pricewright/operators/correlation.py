"""Exact Pearson, Spearman and Kendall correlations over the rows where both columns are non-null."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.functions.aggregates import pearson
from pricewright.functions.columns import as_number
from pricewright.functions.sql import stack_rows
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import partition_by_range, add_running_totals
from pricewright.operators.steps import require_choice
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_small_dataframe,
    checkpoint_with_size,
    get_max_task_rows,
)

# Maps each column pair's index to its (row count, coefficient).
_Coefficients = dict[int, tuple[int, float | None]]


@dataclass(frozen=True)
class Correlation:
    """The correlation of two columns; `corr` is None with fewer than two rows or a constant column."""

    column_a: str
    column_b: str
    n_pairs: int
    corr: float | None


def correlations(
    df: DataFrame, columns: Sequence[str], method: str = "pearson"
) -> list[Correlation]:
    """Compute the correlation of every pair of columns."""
    methods = {"pearson": _pearson, "spearman": _spearman, "kendall": _kendall}
    require_choice("method", method, methods)
    if len(columns) < 2:
        return []
    values = df.selectExpr(
        *(f"{as_number(df, column)} AS v{i}" for i, column in enumerate(columns))
    )
    coefficients = methods[method](values)
    pairs = enumerate(combinations(columns, 2))
    return [
        Correlation(a, b, *coefficients.get(pair_id, (0, None)))
        for pair_id, (a, b) in pairs
    ]


def sort_by_strength(results: Sequence[Correlation]) -> list[Correlation]:
    """Stable-sort by absolute coefficient in descending order, with undefined coefficients last."""
    return sorted(
        results,
        key=lambda pair: math.inf if pair.corr is None else -round(abs(pair.corr), 9),
    )


def get_target_correlations(
    results: Sequence[Correlation], target: str
) -> list[Correlation]:
    """Return the correlations that involve `target`, with `target` always in `column_b`."""
    return [
        Correlation(
            pair.column_b if pair.column_a == target else pair.column_a,
            target,
            pair.n_pairs,
            pair.corr,
        )
        for pair in results
        if target in (pair.column_a, pair.column_b)
    ]


def build_correlation_table(df: DataFrame, results: Sequence[Correlation]) -> DataFrame:
    """Build a DataFrame of correlations in the Spark session of `df`; `position` 1 is the strongest pair."""
    rows = (
        asdict(pair) | {"position": position}
        for position, pair in enumerate(sort_by_strength(results), 1)
    )
    schema = (
        "column_a string, column_b string, n_pairs bigint, corr double, position int"
    )
    return create_small_dataframe(df.sparkSession, rows, schema)


def _unpivot_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    row_exprs = [(str(pair_id), x, y) for pair_id, (x, y) in enumerate(pairs)]
    return df.selectExpr(stack_rows(row_exprs, ["pair", "x", "y"])).filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )


def _compute_linear_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> _Coefficients:
    corr_df = aggregate(
        _unpivot_pairs(df, pairs),
        ["pair"],
        {"n": "count(1)", "corr": pearson("x", "y")},
    )
    return {row.pair: (row.n, row.corr) for row in corr_df.collect()}


def _pearson(values: DataFrame) -> _Coefficients:
    return _compute_linear_correlations(values, list(combinations(values.columns, 2)))


def _spearman(values: DataFrame) -> _Coefficients:
    """Rank the distinct values, join the ranks back to the rows and compute their Pearson correlation.

    Ranks are computed per column pair, because dropping nulls excludes different rows for each pair.
    """
    columns = values.columns
    unpivoted_df = values.selectExpr(
        stack_rows([(f"'{column}'", column) for column in columns], ["name", "value"]),
        *columns,
    )
    count_exprs = {f"with_{column}": f"count({column})" for column in columns}
    counts = checkpoint_with_size(
        aggregate(
            unpivoted_df.filter("value IS NOT NULL"), ["name", "value"], count_exprs
        )
    )
    cumulative_df = checkpoint(
        add_running_totals(counts, ["name"], ["value"], list(count_exprs))
    )

    def build_rank_lookup(column: str) -> SizedCheckpoint:
        rank_exprs = [
            f"with_{other}_before + (with_{other} + 1) / 2 AS {column}_{other}"
            for other in columns
        ]
        return checkpoint_with_size(
            cumulative_df.filter(f"name = '{column}'").selectExpr(
                f"value AS {column}", *rank_exprs
            )
        )

    for column, rank_lookup in zip(
        columns, map_concurrently(values.sparkSession, build_rank_lookup, columns)
    ):
        values = join_lookup(values, rank_lookup, [column])
    return _compute_linear_correlations(
        values, [(f"{a}_{b}", f"{b}_{a}") for a, b in combinations(columns, 2)]
    )


def _kendall(values: DataFrame) -> _Coefficients:
    """Compute Kendall's tau-b from counts of tied and discordant row pairs, without materializing the pairs."""
    unpivoted_df = _unpivot_pairs(values, list(combinations(values.columns, 2)))
    joint_counts = checkpoint_with_size(
        aggregate(unpivoted_df, ["pair", "x", "y"], {"n": "count(1)"})
    )
    axis_values_df = joint_counts.frame.selectExpr(
        "pair", "n", stack_rows([("'x'", "x"), ("'y'", "y")], ["side", "value"])
    )
    marginal_counts_df = aggregate(
        axis_values_df, ["pair", "side", "value"], {"n": "sum(n)"}
    ).drop("value")
    tie_counts_df = marginal_counts_df.union(
        joint_counts.frame.selectExpr("pair", "'both'", "n")
    )
    aggregations = {
        "n": "sum(n)",
        "squares": "sum(CAST(n AS DECIMAL(18)) * n)",
        "n_cells": "count(1)",
    }
    tie_stats = {
        (row.pair, row.side): row
        for row in aggregate(tie_counts_df, ["pair", "side"], aggregations).collect()
    }
    discordant_counts = _count_discordant_pairs(
        joint_counts, max((row.n_cells for row in tie_stats.values()), default=0)
    )

    coefficients: _Coefficients = {}
    for pair_id in {pair_id for pair_id, _ in tie_stats}:
        n = tie_stats[pair_id, "both"].n
        untied_x, untied_y, untied_any = (
            (n * n - int(tie_stats[pair_id, side].squares)) // 2
            for side in ("x", "y", "both")
        )
        numerator = untied_x + untied_y - untied_any - 2 * discordant_counts[pair_id]
        denominator = math.sqrt(untied_x * untied_y)
        coefficients[pair_id] = (
            n,
            max(-1.0, min(1.0, numerator / denominator)) if denominator else None,
        )
    return coefficients


def _count_discordant_pairs(
    joint_counts: SizedCheckpoint, max_rows_per_pair: int
) -> Counter[int]:
    """Count discordant row pairs for each column pair from a (pair, x, y, n) frequency table.

    Input too large for one task is range-partitioned by (x, y) and again by (y, x). Two rows then
    share an x range, only a y range, or neither. The first two cases are counted within each
    range. The third is counted recursively on the much smaller grid of range IDs.
    """
    spark = joint_counts.frame.sparkSession
    if max_rows_per_pair <= get_max_task_rows(spark):
        return _count_discordant_within_groups(joint_counts.frame, ["pair"])
    x_partitioned = checkpoint_with_size(
        partition_by_range(joint_counts, ["pair", "x", "y"], "x_range")
    )
    xy_partitioned_df = checkpoint(
        partition_by_range(x_partitioned, ["pair", "y", "x"], "y_range")
    )
    range_ids_df = xy_partitioned_df.selectExpr(
        "pair", "double(x_range) AS x", "double(y_range) AS y", "n"
    )
    grid = checkpoint_with_size(
        aggregate(range_ids_df, ["pair", "x", "y"], {"n": "sum(n)"})
    )
    across_x_ranges_df = xy_partitioned_df.selectExpr(
        "pair", "y_range", "double(x_range) AS x", "y", "n"
    )
    partial_counts = run_concurrently(
        spark,
        lambda: _count_discordant_within_groups(
            x_partitioned.frame, ["pair", "x_range"]
        ),
        lambda: _count_discordant_within_groups(
            across_x_ranges_df, ["pair", "y_range"]
        ),
        lambda: _count_discordant_pairs(
            grid, grid.n_rows if grid.n_rows < joint_counts.n_rows else 0
        ),
    )
    return sum(partial_counts, Counter())


def _count_discordant_within_groups(
    joint_counts_df: DataFrame, group_cols: Sequence[str]
) -> Counter[int]:
    def count_discordant(group: pa.Table) -> pa.Table:
        ranks = (
            np.unique(group[axis].to_numpy(), return_inverse=True)[1]
            for axis in ("x", "y")
        )
        low_cardinality_ranks, high_cardinality_ranks = sorted(ranks, key=np.max)
        order = np.lexsort((low_cardinality_ranks, high_cardinality_ranks))
        weights = group["n"].to_numpy().astype(float)
        return pa.table(
            {
                "pair": group["pair"][:1],
                "n": [
                    _count_weighted_inversions(
                        low_cardinality_ranks[order], weights[order]
                    )
                ],
            }
        )

    discordant_counts_df = joint_counts_df.groupBy(*group_cols).applyInArrow(
        count_discordant, "pair int, n double"
    )
    return Counter(
        dict(aggregate(discordant_counts_df, ["pair"], {"n": "sum(n)"}).collect())
    )


def _count_weighted_inversions(ranks: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted count of inversions (pairs in which the higher rank comes first).

    Each inversion is counted at the most significant bit where the two ranks differ.
    """
    inversions = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        prefix = ranks >> (bit + 1)
        set_bit_weights = weights * ((ranks >> bit) & 1)
        preceding_weights = np.cumsum(set_bit_weights) - set_bit_weights
        inversions += (weights - set_bit_weights) @ (
            preceding_weights - preceding_weights[np.searchsorted(prefix, prefix)]
        )
        order = np.argsort(ranks >> bit, kind="stable")
        ranks, weights = ranks[order], weights[order]
    return float(inversions)
