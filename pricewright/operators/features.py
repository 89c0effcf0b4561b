"""Derived features: interactions, powers, ratios and group statistics.

The row-wise builders return named expressions, which `with_expressions` adds to a DataFrame in one
projection and a model can save for scoring. Operands are converted to numbers, and an undefined or
non-finite result is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame

from pricewright.functions.aggregates import mean, sample_std
from pricewright.functions.columns import as_number, as_comparable, numeric_columns
from pricewright.functions.numbers import finite_or_null, safe_divide
from pricewright.functions.sql import quote
from pricewright.operators.correlation import (
    correlations,
    sort_by_strength,
    get_target_correlations,
)
from pricewright.operators.distributions import Distribution
from pricewright.operators.frames import Stage, aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.steps import require_choice
from pricewright.runtime import SizedCheckpoint, map_concurrently, checkpoint_with_size

_GROUP_STATISTICS = {
    "mean": mean,
    "std": sample_std,
    "var": lambda value: f"pow({sample_std(value)}, 2)",
    "min": "min({})".format,
    "max": "max({})".format,
    "sum": "coalesce(sum({}), 0D)".format,
    "count": "count({})".format,
    "nunique": "count(DISTINCT {})".format,
}


def build_interaction_features(
    df: DataFrame, pairs: Iterable[tuple[str, str]] | None = None
) -> Stage:
    """Build the product, sum, both ratios and both differences of each pair (default: all numeric pairs)."""
    features = {}
    for a, b in combinations(numeric_columns(df), 2) if pairs is None else pairs:
        x, y = as_number(df, a), as_number(df, b)
        features |= {
            f"{a}_x_{b}": finite_or_null(f"{x} * {y}"),
            f"{a}_div_{b}": safe_divide(x, y),
            f"{b}_div_{a}": safe_divide(y, x),
            f"{a}_plus_{b}": finite_or_null(f"{x} + {y}"),
            f"{a}_minus_{b}": finite_or_null(f"{x} - {y}"),
            f"{b}_minus_{a}": finite_or_null(f"{y} - {x}"),
        }
    return features


def filter_numeric_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> list[tuple[str, str]]:
    """Return the pairs whose columns both exist and contain at least one numeric value."""
    referenced_columns = [
        column for column in df.columns if any(column in pair for pair in pairs)
    ]
    valid_columns = {
        column
        for column in referenced_columns
        if not df.filter(f"{as_number(df, column)} IS NOT NULL").isEmpty()
    }
    return [pair for pair in pairs if valid_columns.issuperset(pair)]


def build_power_features(
    df: DataFrame,
    columns: Sequence[str],
    degree: int = 2,
    name_template: str = "{column}^{power}",
) -> Stage:
    """Build expressions for the powers of each column, from 2 through `degree`."""
    return {
        name_template.format(column=column, power=power): finite_or_null(
            f"pow({as_number(df, column)}, {power})"
        )
        for column, power in product(columns, range(2, degree + 1))
    }


def build_ratio_features(
    df: DataFrame,
    numerators: Sequence[str],
    denominators: Sequence[str],
    suffix: str = "_ratio",
) -> Stage:
    """Build the ratio of each numerator to each denominator, skipping a column paired with itself."""
    return {
        f"{a}_to_{b}{suffix}": safe_divide(as_number(df, a), as_number(df, b))
        for a, b in product(numerators, denominators)
        if a != b
    }


def build_features_by_correlation(
    df: DataFrame,
    input_columns: Sequence[str],
    target: str,
    n_pairs: int = 5,
    n_squares: int = 3,
) -> dict[str, Stage]:
    """Select features from a single correlation pass and return them by type. The target is never an operand.

    Builds interactions for the most correlated input pairs, squares for the inputs most correlated with
    the target, and ratios of the first two inputs to the next two.
    """
    valid_pairs = [
        pair
        for pair in correlations(df, [*input_columns, target])
        if pair.corr is not None
    ]
    top_input_pairs = sort_by_strength(
        [pair for pair in valid_pairs if pair.column_b != target]
    )[:n_pairs]
    top_target_pairs = sort_by_strength(get_target_correlations(valid_pairs, target))[
        :n_squares
    ]
    return {
        "interaction": build_interaction_features(
            df, [(pair.column_a, pair.column_b) for pair in top_input_pairs]
        ),
        "square": build_power_features(
            df, [pair.column_a for pair in top_target_pairs]
        ),
        "ratio": build_ratio_features(df, input_columns[:2], input_columns[2:4]),
    }


def add_group_statistics(
    df: DataFrame,
    group_columns: Sequence[str],
    value_columns: Sequence[str],
    statistics: Sequence[str] = ("mean", "std", "min", "max"),
) -> DataFrame:
    """Add `<value>_by_<group>_<statistic>` columns, grouping by each group column separately.

    Rows with a missing key get nulls. Statistics are aggregated first and then joined back, so no
    task has to hold all the rows of a group.
    """
    for statistic in statistics:
        require_choice("statistic", statistic, [*_GROUP_STATISTICS, "median"])
    lookups = map_concurrently(
        df.sparkSession,
        lambda group: _build_group_statistics_tables(
            df, group, value_columns, statistics
        ),
        group_columns,
    )
    enriched_df = df
    for group, tables in zip(group_columns, lookups):
        enriched_df = enriched_df.selectExpr(
            "*", f"{as_comparable(df, group)} AS _group"
        )
        for table in tables:
            enriched_df = join_lookup(enriched_df, table, ["_group"])
        enriched_df = enriched_df.drop("_group")
    return enriched_df


def _build_group_statistics_tables(
    df: DataFrame, group: str, value_columns: Sequence[str], statistics: Sequence[str]
) -> list[SizedCheckpoint]:
    numeric_exprs = [
        f"{as_number(df, column)} AS v{index}"
        for index, column in enumerate(value_columns)
    ]
    keyed_df = df.selectExpr(
        f"{as_comparable(df, group)} AS _group", *numeric_exprs
    ).filter("_group IS NOT NULL")
    agg_exprs = {
        f"{column}_by_{group}_{statistic}": _GROUP_STATISTICS[statistic](f"v{index}")
        for (index, column), statistic in product(enumerate(value_columns), statistics)
        if statistic != "median"
    }
    tables = [aggregate(keyed_df, ["_group"], agg_exprs)] if agg_exprs else []
    if "median" in statistics:
        for index, column in enumerate(value_columns):
            distribution = Distribution(
                keyed_df.selectExpr("_group", f"v{index} AS value"), ["_group"]
            )
            name = f"{column}_by_{group}_median"
            tables.append(
                distribution.summary({name: 0.5}).selectExpr("_group", quote(name))
            )
    return [checkpoint_with_size(table) for table in tables]
