"""Single-pass count, mean, variance, min and max for many numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from pricewright.functions.aggregates import mean, population_variance
from pricewright.functions.columns import as_number
from pricewright.functions.sql import aliased, stack_rows
from pricewright.operators.frames import aggregate

# Aggregating more columns exceeds Spark's codegen limits and runs ten times slower,
# so wider rows are unpivoted into multiple rows with this many columns each.
_COLUMNS_PER_GROUP = 8


@dataclass(frozen=True)
class Summary:
    """Summary statistics of a column's finite values. All but the counts are None if there are no such values."""

    n_rows: int = 0
    n_values: int = 0
    mean: float | None = None
    variance: float | None = None
    min: float | None = None
    max: float | None = None

    @property
    def missing_share(self) -> float:
        """The fraction of rows without a finite value."""
        return (self.n_rows - self.n_values) / self.n_rows if self.n_rows else 0.0

    @property
    def population_std(self) -> float:
        """The population standard deviation (divisor n), or 0 if there are no values."""
        return math.sqrt(self.variance or 0.0)

    @property
    def sample_std(self) -> float:
        """The sample standard deviation (divisor n - 1), or 0 if there are fewer than two values."""
        return (
            math.sqrt(self.variance * self.n_values / (self.n_values - 1))
            if self.n_values > 1
            else 0.0
        )

    def filled(self, value: float) -> Summary:
        """Return the summary after imputing missing values with `value`, without rescanning the column."""
        missing_fraction = self.missing_share
        if not self.n_values:
            return Summary(self.n_rows, self.n_rows, value, 0.0, value, value)
        if not missing_fraction:
            return self
        delta = value - self.mean
        variance = (1 - missing_fraction) * (
            self.variance + missing_fraction * delta * delta
        )
        low = min(self.min, value)
        high = max(self.max, value)
        return Summary(
            self.n_rows,
            self.n_rows,
            self.mean + missing_fraction * delta,
            variance,
            low,
            high,
        )


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, Summary]:
    """Cast the columns to numbers and compute their summary statistics in a single aggregation."""
    if not columns:
        return {}
    groups = list(batched(columns, _COLUMNS_PER_GROUP))
    aliases = [f"v{index}" for index in range(len(groups[0]))]
    agg_exprs = {
        v: f"struct(count(1), count({v}), {mean(v)}, {population_variance(v)}, min({v}), max({v}))"
        for v in aliases
    }
    values = [
        [as_number(df, column) for column in group]
        + ["NULL"] * (len(aliases) - len(group))
        for group in groups
    ]
    if len(groups) == 1:
        stats_df = df.selectExpr(*aliased(dict(zip(aliases, values[0])))).selectExpr(
            "0 AS bank", *aliased(agg_exprs)
        )
    else:
        unpivot_expr = stack_rows(
            [[str(group_id), *exprs] for group_id, exprs in enumerate(values)],
            ["bank", *aliases],
        )
        stats_df = aggregate(df.selectExpr(unpivot_expr), ["bank"], agg_exprs)
    column_stats = {
        column: stats
        for group_id, *row in stats_df.collect()
        for column, stats in zip(groups[group_id], row)
    }
    return {column: Summary(*column_stats.get(column, ())) for column in columns}
