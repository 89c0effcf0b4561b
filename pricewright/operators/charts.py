"""Chart data, aggregated in Spark to a size that a plotting library can handle."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from pricewright.functions.aggregates import mean, sample_std
from pricewright.functions.columns import as_number, is_missing
from pricewright.functions.normal import two_sided_z
from pricewright.functions.numbers import equal_width_bin
from pricewright.functions.sql import (
    aliased,
    all_of,
    literal,
    quote,
    quoted,
    stack_rows,
    unique_column_name,
)
from pricewright.operators.distributions import (
    QUARTILES,
    ColumnDistribution,
    Distribution,
    unpivot_numeric,
)
from pricewright.operators.frames import aggregate
from pricewright.operators.histograms import density_curve, histogram
from pricewright.operators.lookup import join_lookup
from pricewright.operators.summaries import Summary, summarize
from pricewright.runtime import (
    run_concurrently,
    create_small_dataframe,
    checkpoint_with_size,
)

GRID_BINS = 30


def count_by_groups(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Return the row count `n_rows` per group, excluding rows with a missing group key."""
    return aggregate(
        _drop_missing_group_keys(df, group_columns),
        group_columns,
        {"n_rows": "count(1)"},
    )


def histograms(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    n_bins: int,
    with_log: bool = False,
) -> DataFrame:
    """Compute a histogram per group."""
    return _per_group(
        df,
        group_columns,
        value_column,
        lambda values_df, keys: histogram(
            values_df, keys, n_bins, with_log, exact_edges=True
        ),
    )


def estimate_densities(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Estimate a smooth density curve per group."""
    return _per_group(df, group_columns, value_column, density_curve)


def compute_mean_confidence_intervals(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute n_values, the mean and its normal confidence interval per group, for line and bar charts."""
    margin = f"{literal(round(two_sided_z(confidence), 6))} * {sample_std('value')} / sqrt(count(1))"
    statistics = {
        "n_values": "count(1)",
        "mean": mean("value"),
        "ci_low": f"{mean('value')} - {margin}",
        "ci_high": f"{mean('value')} + {margin}",
    }
    return _per_group(
        df,
        group_columns,
        value_column,
        lambda values_df, keys: aggregate(values_df, keys, statistics),
    )


def compute_box_statistics(
    df: DataFrame, group_columns: Sequence[str], value_column: str
) -> DataFrame:
    """Compute box plot statistics per group: quartiles, whiskers within 1.5 * IQR and outlier counts."""

    def compute_boxes(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        summary_df = Distribution(values_df, keys).box_summary()
        return summary_df.selectExpr(
            *keys, "n_values", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
        )

    return _per_group(df, group_columns, value_column, compute_boxes)


def compute_violin_statistics(
    df: DataFrame, group_columns: Sequence[str], value_column: str, n_points: int = 100
) -> DataFrame:
    """Compute violin plot data per group: a density curve with the exact quartiles joined to each point."""

    def compute_violins(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        density_df, quartiles = run_concurrently(
            df.sparkSession,
            lambda: density_curve(values_df, keys, n_points, cut=2.0),
            lambda: checkpoint_with_size(
                Distribution(values_df, keys).summary().selectExpr(*keys, *QUARTILES)
            ),
        )
        return join_lookup(density_df.drop("bandwidth"), quartiles, keys)

    return _per_group(df, group_columns, value_column, compute_violins)


@dataclass(frozen=True)
class ScatterGrid:
    """Binned scatter plot data: each grid cell's row count and centre in `counts`, and each column's bin `edges`."""

    counts: DataFrame
    edges: DataFrame


def compute_scatter_grid(
    df: DataFrame,
    columns: Sequence[str],
    n_bins: int = GRID_BINS,
    group_columns: Sequence[str] = (),
) -> ScatterGrid:
    """Compute a 2D histogram for every pair of columns; a single column is paired with itself."""
    summaries = summarize(df, columns)
    bin_exprs = [
        f"{equal_width_bin(as_number(df, column), literal(s.min or 0.0), literal(s.max or 0.0), n_bins)} AS _bin{i}"
        for i, (column, s) in enumerate(summaries.items())
    ]
    bin_columns = {column: f"_bin{i}" for i, column in enumerate(summaries)}
    pairs = list(combinations(columns, 2)) or [(columns[0], columns[0])]
    cell_keys = ["column_a", "column_b", "bin_a", "bin_b"]
    points_df = (
        _drop_missing_group_keys(df, group_columns)
        .selectExpr(*quoted(group_columns), *bin_exprs)
        .selectExpr(
            *quoted(group_columns),
            stack_rows(
                [
                    (literal(a), literal(b), bin_columns[a], bin_columns[b])
                    for a, b in pairs
                ],
                cell_keys,
            ),
        )
        .filter("bin_a IS NOT NULL AND bin_b IS NOT NULL")
    )
    edge_rows = (
        {
            "column_name": column,
            "edge": edge,
            "value": s.min + edge * (s.max - s.min) / n_bins,
        }
        for column, s in summaries.items()
        for edge in range(n_bins + 1 if s.n_values else 0)
    )
    centre_exprs = [
        f"{_bin_centre_expr(summaries, axis, n_bins)} AS centre_{axis}"
        for axis in ("a", "b")
    ]
    return ScatterGrid(
        aggregate(
            points_df, [*group_columns, *cell_keys], {"n_rows": "count(1)"}
        ).selectExpr("*", *centre_exprs),
        create_small_dataframe(
            df.sparkSession, edge_rows, "column_name string, edge int, value double"
        ),
    )


def suggest_bin_count(df: DataFrame, column: str) -> int:
    """Choose a histogram bin count using NumPy's automatic rule.

    This is the Freedman-Diaconis count, clamped between Sturges' count and 2 * sqrt(n_values).
    """
    (summary,) = ColumnDistribution(df, [column]).summary().collect()
    if not summary.n_values:
        return 1
    fd_width = 2 * (summary.q3 - summary.q1) / summary.n_values ** (1 / 3)
    fd_bin_count = (summary["max"] - summary["min"]) / fd_width if fd_width else 0.0
    return math.ceil(
        max(
            math.log2(summary.n_values) + 1,
            min(fd_bin_count, 2 * math.sqrt(summary.n_values)),
        )
    )


def _bin_centre_expr(summaries: Mapping[str, Summary], axis: str, n_bins: int) -> str:
    cases = [
        f"WHEN {literal(column)} THEN {literal(s.min)} + (bin_{axis} + 0.5D) * {literal((s.max - s.min) / n_bins)}"
        for column, s in summaries.items()
        if s.n_values
    ]
    return f"CASE column_{axis} {' '.join(cases)} END" if cases else "double(NULL)"


def _per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    operator: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply a long-format operator to a column's finite values, excluding rows with a missing group key.

    Group columns are temporarily aliased to avoid collisions with internal names such as `value` or `n`.
    """
    group_aliases = {
        f"_group{index}": quote(column) for index, column in enumerate(group_columns)
    }
    aliased_df = _drop_missing_group_keys(df, group_columns).selectExpr(
        *aliased(group_aliases), quote(value_column)
    )
    values_df = unpivot_numeric(
        aliased_df, [value_column], keep=list(group_aliases)
    ).filter("value IS NOT NULL")
    keys = list(group_aliases) or ["column_name"]
    result_df = operator(values_df, keys)
    stat_columns = [column for column in result_df.columns if column not in keys]
    output_aliases = {
        unique_column_name(column, stat_columns): alias
        for column, alias in zip(group_columns, group_aliases)
    }
    return result_df.selectExpr(*aliased(output_aliases), *stat_columns)


def _drop_missing_group_keys(df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    return df.filter(
        all_of([f"NOT {is_missing(df, column)}" for column in group_columns])
    )
