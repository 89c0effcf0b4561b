"""Dropping and imputing missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricewright.functions.columns import (
    as_category,
    as_number,
    column_type,
    as_comparable,
    is_missing,
)
from pricewright.functions.sql import all_of, array, literal
from pricewright.operators.categories import most_frequent
from pricewright.operators.distributions import compute_column_quantiles
from pricewright.operators.frames import Stage
from pricewright.operators.profiling import infer_roles
from pricewright.operators.steps import FittedStep, require_choice
from pricewright.operators.summaries import summarize
from pricewright.runtime import run_concurrently

UNKNOWN = "Unknown"
STRATEGIES = ("auto", "impute", "drop_columns", "drop_rows")
NUMERIC_FILLS = ("mean", "median", "constant")
CATEGORY_FILLS = ("most_frequent", "constant")


@dataclass(frozen=True)
class Imputer(FittedStep):
    """Imputes missing values with one fill value per column. Imputed numeric columns become doubles."""

    numbers: Mapping[str, float | None] = field(default_factory=dict)
    categories: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        numeric_fill: str = "mean",
        category_fill: str = "most_frequent",
    ) -> Imputer:
        """Compute fill values from `df`. 'constant' uses 0 for numeric and 'Unknown' for categorical columns."""
        require_choice("numeric_fill", numeric_fill, NUMERIC_FILLS)
        require_choice("category_fill", category_fill, CATEGORY_FILLS)
        constant_fills = dict.fromkeys(categorical, UNKNOWN)
        numeric_values, category_values = run_concurrently(
            df.sparkSession,
            lambda: _compute_numeric_fill_values(df, numeric, numeric_fill),
            lambda: (
                constant_fills
                if category_fill == "constant"
                else most_frequent(df, categorical)
            ),
        )
        return cls(numeric_values, category_values)

    def expressions(self, df: DataFrame) -> Stage:
        fill_exprs = {
            c: f"coalesce({as_number(df, c)}, {literal(value)})"
            for c, value in self.numbers.items()
        }
        for column, value in self.categories.items():
            if value == UNKNOWN:
                fill_exprs[column] = (
                    f"coalesce({as_category(df, column)}, {literal(value)})"
                )
            else:
                data_type = column_type(df, column).simpleString()
                fill_exprs[column] = (
                    f"coalesce({as_comparable(df, column)}, CAST({literal(value)} AS {data_type}))"
                )
        return fill_exprs


def find_sparse_columns(
    df: DataFrame, numeric: Sequence[str] = (), max_missing_fraction: float = 0.5
) -> list[str]:
    """Return the columns whose fraction of missing values exceeds `max_missing_fraction`.

    In `numeric` columns, non-numeric values also count as missing.
    """
    missing_conditions = [
        f"{as_number(df, c)} IS NULL" if c in numeric else is_missing(df, c)
        for c in df.columns
    ]
    fractions_expr = array(
        f"try_divide(count_if({condition}), count(1))"
        for condition in missing_conditions
    )
    ((fractions,),) = df.selectExpr(f"{fractions_expr} AS shares").collect()
    return [
        column
        for column, fraction in zip(df.columns, fractions)
        if fraction and fraction > max_missing_fraction
    ]


def is_complete(df: DataFrame) -> str:
    """Return a SQL predicate that is true for rows with no nulls or NaNs."""
    return all_of([f"NOT {is_missing(df, column)}" for column in df.columns])


def handle_missing_values(
    df: DataFrame,
    strategy: str = "auto",
    numeric_fill: str = "mean",
    category_fill: str = "most_frequent",
    max_missing_fraction: float = 0.5,
    numeric: Sequence[str] | None = None,
    categorical: Sequence[str] | None = None,
) -> DataFrame:
    """Drop incomplete rows ('drop_rows'), drop sparse columns ('drop_columns'), impute missing values
    ('impute'), or both drop sparse columns and impute ('auto').

    Column roles are inferred unless provided. Free text, ID and date columns are never imputed.
    """
    require_choice("strategy", strategy, STRATEGIES)
    if strategy == "drop_rows":
        return df.filter(is_complete(df))
    if strategy == "drop_columns":
        return df.drop(*find_sparse_columns(df, numeric or (), max_missing_fraction))
    if numeric is None or categorical is None:
        roles = infer_roles(df)
        numeric = roles.having("numeric") if numeric is None else numeric
        categorical = (
            roles.having("categorical", "binary")
            if categorical is None
            else categorical
        )
    imputer, sparse_columns = run_concurrently(
        df.sparkSession,
        lambda: Imputer.fit(df, numeric, categorical, numeric_fill, category_fill),
        lambda: (
            find_sparse_columns(df, numeric, max_missing_fraction)
            if strategy == "auto"
            else []
        ),
    )
    return imputer.transform(df).drop(*sparse_columns)


def _compute_numeric_fill_values(
    df: DataFrame, columns: Sequence[str], method: str
) -> dict[str, float | None]:
    if method == "mean":
        return {
            column: summary.mean for column, summary in summarize(df, columns).items()
        }
    if method == "median":
        medians = compute_column_quantiles(df, columns, [0.5])
        return {column: medians.get(column, [None])[0] for column in columns}
    return dict.fromkeys(columns, 0.0)
