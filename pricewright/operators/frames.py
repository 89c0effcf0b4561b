"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import aliased, quoted

# Maps each column name to the SQL expression that computes it.
Stage = dict[str, str]


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return (
        df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})
        if expressions
        else df
    )


def apply_stages(df: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply projections in order. Each stage can reference columns from earlier stages."""
    for stage in stages:
        df = with_expressions(df, stage)
    return df


def aggregate(
    df: DataFrame, groups: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    return df.groupBy(*quoted(groups)).agg(*map(F.expr, aliased(expressions)))
