"""Outlier detection, clipping and removal. Missing and non-finite values never count as outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_number
from pricewright.functions.numbers import clamp, is_out_of_bounds
from pricewright.functions.sql import all_of, array, literal, quote, stack_rows, total
from pricewright.operators.distributions import (
    ColumnDistribution,
    compute_column_quantiles,
)
from pricewright.operators.frames import Stage
from pricewright.operators.steps import FittedStep
from pricewright.operators.summaries import Summary, summarize
from pricewright.runtime import checkpoint, create_small_dataframe


@dataclass(frozen=True)
class Outliers:
    """Detection results: a per-column `report`, and the outlier `rows` as (column_name, key, value)."""

    report: DataFrame
    rows: DataFrame


def iqr_outliers(
    df: DataFrame, key_column: str, columns: Sequence[str], iqr_multiplier: float = 1.5
) -> Outliers:
    """Find values more than `iqr_multiplier` interquartile ranges below Q1 or above Q3."""
    n_rows = df.count()
    box_stats = ColumnDistribution(df, columns).box_summary(iqr_multiplier).collect()
    report_df = create_small_dataframe(
        df.sparkSession,
        (stats.asDict() for stats in box_stats),
        "column_name string, q1 double, q3 double, lower_fence double, upper_fence double, "
        "n_outliers bigint, min double, max double",
    ).selectExpr(
        "column_name",
        "q1",
        "q3",
        "round(lower_fence, 9) AS lower_bound",
        "round(upper_fence, 9) AS upper_bound",
        "n_outliers",
        f"try_divide(100D * n_outliers, {literal(n_rows)}) AS percent",
        "min",
        "max",
    )
    row_exprs = []
    for stats in box_stats:
        value = as_number(df, stats.column_name)
        is_outlier = is_out_of_bounds(
            value, literal(stats.lower_fence), literal(stats.upper_fence)
        )
        row_exprs.append(
            (literal(stats.column_name), quote(key_column), value, is_outlier)
        )
    flagged_df = df.selectExpr(
        stack_rows(row_exprs, ["column_name", key_column, "value", "beyond"])
    )
    return Outliers(report_df, flagged_df.filter("beyond").drop("beyond"))


def find_zscore_outliers(
    df: DataFrame, key_column: str, columns: Sequence[str], threshold: float = 3.0
) -> Outliers:
    """Find values more than `threshold` population standard deviations from the mean.

    Each outlier row includes its signed z-score in `z`.
    """
    summaries = summarize(df, columns)
    row_exprs = []
    for column, summary in summaries.items():
        value = as_number(df, column)
        zscore = f"try_divide({value} - {literal(summary.mean)}, {literal(summary.population_std)})"
        row_exprs.append((literal(column), quote(key_column), value, zscore))
    scored_df = df.selectExpr(
        stack_rows(row_exprs, ["column_name", key_column, "value", "z"])
    )
    outliers_df = checkpoint(scored_df.filter(f"abs(z) > {literal(threshold)}"))
    counts = dict(outliers_df.groupBy("column_name").count().collect())
    report_rows = (
        {
            "column_name": column,
            "n_outliers": counts.get(column, 0),
            "percent": (
                100 * counts.get(column, 0) / summary.n_rows if summary.n_rows else None
            ),
            "min": summary.min,
            "max": summary.max,
        }
        for column, summary in summaries.items()
    )
    schema = (
        "column_name string, n_outliers bigint, percent double, min double, max double"
    )
    return Outliers(
        create_small_dataframe(df.sparkSession, report_rows, schema), outliers_df
    )


@dataclass(frozen=True)
class Clipper(FittedStep):
    """Clips values to per-column (lower, upper) bounds. Columns with None are only converted to numbers."""

    bounds: Mapping[str, tuple[float, float] | None]

    @classmethod
    def at_deviations(
        cls, summaries: Mapping[str, Summary], threshold: float = 3.0
    ) -> Clipper:
        """Create a clipper with bounds at `threshold` sample standard deviations from the mean."""
        return cls(
            {
                column: _compute_zscore_bounds(summary, threshold)
                for column, summary in summaries.items()
            }
        )

    @classmethod
    def at_fences(
        cls,
        df: DataFrame,
        summaries: Mapping[str, Summary],
        threshold: float = 3.0,
        iqr_multiplier: float = 1.5,
    ) -> Clipper:
        """Create a clipper that winsorizes at the IQR fences.

        Only columns with a value more than `threshold` sample standard deviations from the mean are clipped.
        """
        outlier_columns = [
            column
            for column, s in summaries.items()
            if s.sample_std
            and max(s.max - s.mean, s.mean - s.min) > threshold * s.sample_std
        ]
        fences = {
            column: (q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
            for column, (q1, q3) in compute_column_quantiles(
                df, outlier_columns, [0.25, 0.75]
            ).items()
        }
        return cls({column: fences.get(column) for column in summaries})

    def clipped(self, column: str, value: str) -> str:
        """Return an expression that clips `value` to the column's bounds."""
        bounds = self.bounds[column]
        return clamp(value, *map(literal, bounds)) if bounds else value

    def expressions(self, df: DataFrame) -> Stage:
        return {
            column: self.clipped(column, as_number(df, column))
            for column in self.bounds
        }

    def changes_per_row(self, df: DataFrame) -> str:
        """Return an expression that counts the clipped values in each row."""
        return total([f"IF({is_clipped}, 1, 0)" for is_clipped in self._changes(df)])

    def changes_per_column(self, df: DataFrame) -> dict[str, int]:
        """Count the values that clipping changes in each column."""
        counts_expr = array(
            f"count_if({is_clipped})" for is_clipped in self._changes(df)
        )
        ((counts,),) = df.selectExpr(f"{counts_expr} AS counts").collect()
        return dict(zip(self.bounds, counts))

    def _changes(self, df: DataFrame) -> list[str]:
        return [
            f"{clipped} != {as_number(df, column)}"
            for column, clipped in self.expressions(df).items()
        ]


@dataclass(frozen=True)
class OutlierFilter:
    """Filters out rows with outliers.

    `condition` is true for the rows to keep, and `removed` counts the rows dropped because of each column.
    """

    condition: str
    removed: Mapping[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], threshold: float = 3.0
    ) -> OutlierFilter:
        """Fit a filter that drops rows more than `threshold` sample standard deviations from a column's mean.

        Each column's statistics are computed on the rows that pass the earlier filters, so each needs its own
        pass. The plan only gains one filter per step, and a pass reads only the columns processed so far.
        """
        row_counts, conditions = [], []
        for column in columns:
            summary = summarize(df.filter(all_of(conditions)), [column])[column]
            row_counts.append(summary.n_rows)
            if summary.sample_std:
                distance = f"abs({as_number(df, column)} - {literal(summary.mean)})"
                conditions.append(
                    f"({distance} > {literal(threshold * summary.sample_std)}) IS NOT TRUE"
                )
        row_counts.append(df.filter(all_of(conditions)).count())
        removed_counts = {
            column: before - after
            for column, before, after in zip(columns, row_counts, row_counts[1:])
        }
        return cls(all_of(conditions), removed_counts)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the rows without outliers."""
        return df.filter(self.condition)


def _compute_zscore_bounds(
    summary: Summary, threshold: float
) -> tuple[float, float] | None:
    margin = threshold * summary.sample_std
    return (
        (summary.mean - margin, summary.mean + margin) if summary.sample_std else None
    )
