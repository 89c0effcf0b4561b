"""Helpers for passing input columns through an operator and joining per-key aggregates back to their rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import quote, quoted

_MAX_HOT_KEYS = 1 << 16


def pack_row(df: DataFrame, **working_cols: Column | str) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `working_cols` alongside it."""
    return df.select(
        F.struct(*quoted(df.columns)).alias("row"), *_alias_columns(working_cols)
    )


def unpack_row(df: DataFrame, *names: str, **result_cols: Column | str) -> DataFrame:
    """Restore the input columns from `row`, followed by the working columns in `names` and then `result_cols`.

    A result column with the same name as an input column replaces it in place.
    """
    input_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    result_cols = {name: quote(name) for name in names} | result_cols
    return df.select(
        *(
            input_cols
            | dict(zip(map(str.lower, result_cols), _alias_columns(result_cols)))
        ).values()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines an ordinary column into the filters and lambdas that use it, so splitting the full
    text would be repeated for every word. Wrapping the columns in a generator prevents this inlining.
    """
    return df.select("*", F.inline(F.array(F.struct(*_alias_columns(columns)))))


def with_duplicate_key_totals(
    df: DataFrame, key: str, aggregates: Mapping[str, str], n_rows: int
) -> DataFrame:
    """Return rows with a duplicate 64-bit hash `key`, adding the key's row count `n_sharing` and its `aggregates`.

    This is a skew-safe window aggregate that never gathers a hot key in one task. `n_rows` must be an upper bound
    on the row count, so at most 65,536 hot keys can have more than `n_rows / 65,536` rows each. Their aggregates
    are broadcast and their rows are spread across partitions, while the other keys use a shuffle join.
    """
    aggregates = {"n_sharing": "count(1)", **aggregates}
    duplicate_keys = (
        df.groupBy(key).agg(*_alias_columns(aggregates)).filter("n_sharing > 1")
    )
    is_hot = F.col("n_sharing") > n_rows // _MAX_HOT_KEYS
    hot_totals = duplicate_keys.filter(is_hot).select(
        key, F.struct(*aggregates).alias("hot")
    )
    cold_totals = duplicate_keys.filter(~is_hot).select(
        F.col(key).alias("route"), F.struct(*aggregates).alias("cold")
    )
    join_key = F.when(F.isnull("hot"), F.col(key)).otherwise(F.xxhash64(*df.columns))
    salted = df.join(F.broadcast(hot_totals), key, "left").withColumn("route", join_key)
    joined = salted.join(cold_totals.hint("merge"), "route", "left")
    with_totals = joined.select(*df.columns, F.coalesce("hot", "cold").alias("found"))
    return with_totals.filter("found IS NOT NULL").select(*df.columns, "found.*")


def _alias_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    return [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]
