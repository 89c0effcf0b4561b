"""Exact quantiles, moments and box plot statistics per group, without sorting or shuffling the input rows.

Spark's `percentile` holds all distinct values of a group in one task's memory. Instead, a first pass
counts values in narrow buckets to identify the few that may contain a quantile or an outlier fence.
A second pass counts the distinct values in those buckets only; it is skipped if each has just one.

The input is in long format: group columns plus a `value` column that is finite or null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pricewright.functions.aggregates import mean, population_variance
from pricewright.functions.columns import as_number
from pricewright.functions.numbers import EDGE_TOLERANCE, is_out_of_bounds
from pricewright.functions.sql import aliased, literal, quoted, stack_rows
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import add_running_totals
from pricewright.runtime import (
    SizedCheckpoint,
    checkpoint,
    create_small_dataframe,
    checkpoint_with_size,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The 256th root replaces a logarithm because it is several times cheaper. Buckets preserve value order and are
# under 1% wide at typical magnitudes. All doubles map to about a million buckets, which bounds the window size.
_BUCKET_EXPR = f"int(sign(value) * 32768 * {'sqrt(' * 8}abs(value){')' * 8})"
_BUCKET_STATISTICS = {
    "n": "count(value)",
    "low": "min(value)",
    "high": "max(value)",
    "centre": mean("value"),
    "m2": population_variance("value"),
}
_BUCKET_HIGHER_MOMENTS = {
    "m3": f"coalesce(skewness(value), 0D) * pow({population_variance('value')}, 1.5D)",
    "m4": f"coalesce(kurtosis(value) + 3, 0D) * pow({population_variance('value')}, 2)",
}
_IS_NON_CONSTANT = "min(low) < max(high)"
# Terms for pooling bucket central moments into group moments; `shift` is the bucket mean minus the group mean.
_POOLED_MOMENTS = {
    "m2": "m2 + pow(shift, 2)",
    "m3": "m3 + 3 * shift * m2 + pow(shift, 3)",
    "m4": "m4 + 4 * shift * m3 + 6 * pow(shift, 2) * m2 + pow(shift, 4)",
}


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (`keep`..., column_name, value) rows, casting each value to a number."""
    row_exprs = [(literal(column), as_number(df, column)) for column in columns]
    return df.selectExpr(*quoted(keep), stack_rows(row_exprs, ["column_name", "value"]))


class Distribution:
    """The per-group distribution of a long-format DataFrame. Groups with only null values are retained.

    Skewness and kurtosis nearly double the cost of the first pass, and are null unless `with_shape` is set.
    """

    def __init__(
        self, values: DataFrame, group_columns: Sequence[str], with_shape: bool = False
    ):
        self._values = values
        self._groups = list(group_columns)
        self._per_group = f"PARTITION BY {', '.join(quoted(group_columns))}"
        self._shape = (
            _BUCKET_HIGHER_MOMENTS
            if with_shape
            else dict.fromkeys(_BUCKET_HIGHER_MOMENTS, "double(NULL)")
        )

    def summary(self, quantiles: Mapping[str, float] = QUARTILES) -> DataFrame:
        """Compute n_values, mean, min, max, the named quantiles, std, std_pop, skewness and kurtosis per group.

        Quantiles use linear interpolation; skewness and excess kurtosis use population moments.
        """
        return self._summarise(
            self._pieces([self._bracket(level) for level in quantiles.values()]),
            quantiles,
        )

    def box_summary(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Return `summary` plus fences `iqr_multiplier` * IQR beyond the quartiles, whiskers and `n_outliers`."""

        def build_fence_expr(near_quartile: str, far_quartile: str) -> str:
            return f"{near_quartile} + {literal(iqr_multiplier)} * ({near_quartile} - {far_quartile})"

        q1, median, q3 = (self._bracket(level) for level in QUARTILES.values())
        fence_bounds = [
            (build_fence_expr(near[0], far[1]), build_fence_expr(near[1], far[0]))
            for near, far in ((q1, q3), (q3, q1))
        ]
        buckets_df = self._pieces([q1, median, q3, *fence_bounds])
        summary_df = self._summarise(buckets_df, QUARTILES).selectExpr(
            "*",
            f"{build_fence_expr('q1', 'q3')} AS lower_fence",
            f"{build_fence_expr('q3', 'q1')} AS upper_fence",
        )
        is_outlier = is_out_of_bounds("low", "lower_fence", "upper_fence")
        box_aggs = {
            "whisker_low": f"least(min(IF({is_outlier}, NULL, low)), first(q1))",
            "whisker_high": f"greatest(max(IF({is_outlier}, NULL, high)), first(q3))",
            "n_outliers": f"sum(IF({is_outlier}, n, 0))",
        }
        passthrough_aggs = {
            name: f"first({name})"
            for name in summary_df.columns
            if name not in self._groups
        }
        joined_df = join_lookup(
            buckets_df.selectExpr(*quoted(self._groups), "n", "low", "high"),
            checkpoint_with_size(summary_df),
            self._groups,
        )
        return aggregate(joined_df, self._groups, passthrough_aggs | box_aggs)

    def _bracket(self, level: float) -> tuple[str, str]:
        """Return a quantile's lower and upper bounds as window expressions over a group's buckets."""
        window = f"OVER ({self._per_group})"
        return (
            f"{_bound_at_rank_expr('low', level, 0)} {window}",
            f"{_bound_at_rank_expr('high', level, 1)} {window}",
        )

    def _pieces(self, intervals: Sequence[tuple[str, str]]) -> DataFrame:
        """Return each group's buckets with running counts, splitting those that overlap an interval by distinct value."""
        bucket_keys = [*self._groups, "bucket"]
        tolerance = literal(2 * EDGE_TOLERANCE)
        overlaps_interval = " OR ".join(
            f"high >= {start} - {tolerance} AND low <= {end} + {tolerance}"
            for start, end in intervals
        )
        buckets_df = checkpoint(
            aggregate(
                self._in_buckets(self._values),
                bucket_keys,
                _BUCKET_STATISTICS | self._shape,
            )
            .selectExpr(
                "*",
                f"sum(n) OVER ({self._per_group} ORDER BY bucket) - n AS n_earlier",
                f"sum(n) OVER ({self._per_group}) AS n_values",
                f"try_divide(sum(n * centre) OVER ({self._per_group}), sum(n) OVER ({self._per_group})) AS mean",
            )
            .selectExpr(
                "*",
                f"(low < high AND ({overlaps_interval or 'FALSE'})) IS TRUE AS is_split",
            )
        )
        split_buckets = checkpoint_with_size(
            buckets_df.filter("is_split").selectExpr(
                *quoted(bucket_keys), "n_earlier", "n_values", "mean"
            )
        )
        if not split_buckets.n_rows:
            return buckets_df

        split_values_df = join_lookup(
            self._in_buckets(self._values_of(split_buckets)), split_buckets, bucket_keys
        ).filter("n_earlier IS NOT NULL")
        passthrough_aggs = {
            name: f"first({name})" for name in ("n_earlier", "n_values", "mean")
        }
        value_counts = checkpoint_with_size(
            aggregate(
                split_values_df,
                [*bucket_keys, "value"],
                {"n": "count(1)"} | passthrough_aggs,
            )
        )
        bucket_stat_exprs = dict.fromkeys(
            ["low", "high", "centre"], "value"
        ) | dict.fromkeys(_POOLED_MOMENTS, "0D")
        single_value_buckets_df = add_running_totals(
            value_counts, bucket_keys, ["value"], ["n"]
        ).selectExpr(
            *quoted(bucket_keys),
            "n",
            *aliased(bucket_stat_exprs),
            "n_earlier + n_before AS n_earlier",
            "n_values",
            "mean",
        )
        return (
            buckets_df.filter("NOT is_split")
            .drop("is_split")
            .unionByName(single_value_buckets_df)
        )

    def _in_buckets(self, values: DataFrame) -> DataFrame:
        return values.selectExpr(
            *quoted(self._groups), "value", f"{_BUCKET_EXPR} AS bucket"
        )

    def _values_of(self, buckets: SizedCheckpoint) -> DataFrame:
        """Return the long-format rows that must be rescanned to get the values in `buckets`."""
        return self._values

    def _summarise(
        self, buckets_df: DataFrame, quantiles: Mapping[str, float]
    ) -> DataFrame:
        statistics = {
            "n_values": "sum(n)",
            "mean": f"IF({_IS_NON_CONSTANT}, first(mean), min(low))",
            "min": "min(low)",
            "max": "max(high)",
            **{name: _quantile_expr(level) for name, level in quantiles.items()},
        }
        moments = {
            name: f"IF({_IS_NON_CONSTANT}, sum(n * ({term})) / sum(n), 0D)"
            for name, term in _POOLED_MOMENTS.items()
        }
        return aggregate(
            buckets_df.selectExpr("*", "centre - mean AS shift"),
            self._groups,
            statistics | moments,
        ).selectExpr(
            *quoted([*self._groups, *statistics]),
            "IF(n_values > 1, sqrt(m2 * n_values / (n_values - 1)), NULL) AS std",
            "IF(n_values > 0, sqrt(m2), NULL) AS std_pop",
            "try_divide(m3, pow(m2, 1.5D)) AS skewness",
            "try_divide(m4, m2 * m2) - 3 AS kurtosis",
        )


class ColumnDistribution(Distribution):
    """The distribution of each column, grouped by `column_name`. Every column has a group, even for empty input."""

    def __init__(self, df: DataFrame, columns: Sequence[str], with_shape: bool = False):
        placeholder_rows = ({"column_name": column} for column in columns)
        placeholder_df = create_small_dataframe(
            df.sparkSession, placeholder_rows, "column_name string, value double"
        )
        super().__init__(
            unpivot_numeric(df, columns).union(placeholder_df),
            ["column_name"],
            with_shape,
        )
        self._table = df

    def _values_of(self, buckets: SizedCheckpoint) -> DataFrame:
        return unpivot_numeric(
            self._table,
            sorted({name for (name,) in buckets.frame.select("column_name").collect()}),
        )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float]
) -> dict[str, list[float]]:
    """Compute the exact quantiles of each column, omitting columns with no values."""
    if not columns:
        return {}
    quantiles = {f"level{index}": level for index, level in enumerate(levels)}
    summary_df = ColumnDistribution(df, columns).summary(quantiles)
    rows = (
        summary_df.filter("n_values > 0")
        .selectExpr("column_name", *quantiles)
        .collect()
    )
    return {row[0]: list(row[1:]) for row in rows}


def _quantile_rank_expr(level: float) -> str:
    return f"(n_values - 1) * {literal(float(level))}"


def _bound_at_rank_expr(bound_column: str, level: float, offset: int) -> str:
    """Return SQL for a bound of the bucket holding the value just below (offset 0) or above (offset 1) a quantile."""
    return f"max(IF(n_earlier <= floor({_quantile_rank_expr(level)}) + {offset}, {bound_column}, NULL))"


def _quantile_expr(level: float) -> str:
    lower, upper = (_bound_at_rank_expr("low", level, offset) for offset in (0, 1))
    return f"{lower} + max({_quantile_rank_expr(level)} % 1) * ({upper} - {lower})"
