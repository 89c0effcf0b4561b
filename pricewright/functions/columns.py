"""Column type checks and conversions to numeric, categorical or timestamp values."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from pricewright.functions.dates import parse_time
from pricewright.functions.numbers import finite_or_null, parse_number
from pricewright.functions.sql import quote


def column_type(df: DataFrame, column: str) -> DataType:
    """Return the column's data type."""
    require_columns(df, [column])
    return df.schema[column].dataType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns missing from the schema."""
    missing_cols = [column for column in columns if column not in df.schema.names]
    if missing_cols:
        raise ValueError(f"The table has no column {', '.join(missing_cols)}")


def is_numeric(df: DataFrame, column: str) -> bool:
    """Check whether the column has a numeric type."""
    return isinstance(column_type(df, column), NumericType)


def is_floating(df: DataFrame, column: str) -> bool:
    """Check whether the column has a floating-point type and can therefore contain NaN."""
    return isinstance(column_type(df, column), (FloatType, DoubleType))


def is_boolean(df: DataFrame, column: str) -> bool:
    """Check whether the column has a boolean type."""
    return isinstance(column_type(df, column), BooleanType)


def is_text(df: DataFrame, column: str) -> bool:
    """Check whether the column has a string type."""
    return isinstance(column_type(df, column), StringType)


def is_temporal(df: DataFrame, column: str) -> bool:
    """Check whether the column has a date or timestamp type."""
    return isinstance(
        column_type(df, column), (DateType, TimestampType, TimestampNTZType)
    )


def is_nested(df: DataFrame, column: str) -> bool:
    """Check whether the column has a complex type, such as array, map, struct or variant."""
    data_type = column_type(df, column)
    return not isinstance(data_type, AtomicType) or isinstance(data_type, VariantType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return [column for column in df.columns if is_numeric(df, column)]


def as_comparable(df: DataFrame, column: str) -> str:
    """Normalise the column for comparison: NaN becomes null and -0.0 becomes 0.0."""
    identifier = quote(column)
    return (
        f"IF(isnan({identifier}), NULL, {identifier} + 0F)"
        if is_floating(df, column)
        else identifier
    )


def is_missing(df: DataFrame, column: str) -> str:
    """Build a predicate for null or NaN values. Infinities and empty strings do not count as missing."""
    return f"({as_comparable(df, column)} IS NULL)"


def as_number(df: DataFrame, column: str) -> str:
    """Convert the column to a finite double or null; strings are parsed and true becomes 1.

    The expression stays valid if a saved model is later applied to data where the column type differs.
    """
    if is_text(df, column):
        return parse_number(f"string({quote(column)})")
    return finite_or_null(f"try_cast({quote(column)} AS DOUBLE)")


def as_category(df: DataFrame, column: str) -> str:
    """Cast the column to string, with null for missing values."""
    return f"string({as_comparable(df, column)})"


def as_time(df: DataFrame, column: str) -> str:
    """Convert the column to TIMESTAMP_NTZ; invalid date strings become null."""
    identifier = quote(column)
    return (
        parse_time(identifier)
        if is_text(df, column)
        else f"CAST({identifier} AS TIMESTAMP_NTZ)"
    )
