"""Data profiling: column roles, missing values, duplicates and summary statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from pricewright.functions.columns import (
    as_category,
    as_number,
    as_comparable,
    is_boolean,
    is_missing,
    is_nested,
    is_numeric,
    is_text,
    is_temporal,
)
from pricewright.functions.dates import parse_time
from pricewright.functions.numbers import parse_number, percent
from pricewright.functions.sql import (
    aliased,
    array,
    fingerprint,
    literal,
    quote,
    stack_rows,
)
from pricewright.operators.distributions import ColumnDistribution
from pricewright.operators.duplicates import count_distinct_rows
from pricewright.operators.frames import aggregate
from pricewright.runtime import run_concurrently, create_small_dataframe

ROLES = ("numeric", "categorical", "datetime", "text", "binary", "id")


@dataclass(frozen=True)
class ColumnRoles:
    """The inferred role of each column and the statistics used to infer it.

    `numeric_shares` maps each text column to the fraction of rows that parse as a number.
    """

    roles: Mapping[str, str]
    n_rows: int
    n_missing: Mapping[str, int]
    n_distinct: Mapping[str, int]
    numeric_shares: Mapping[str, float]

    def having(self, *roles: str) -> list[str]:
        """Return the columns with any of the given roles, in schema order."""
        return [column for column, role in self.roles.items() if role in roles]

    def counts(self) -> dict[str, int]:
        """Return the number of columns with each role."""
        role_counts = Counter(self.roles.values())
        return {role: role_counts[role] for role in ROLES}


def infer_roles(
    df: DataFrame,
    min_numeric_share: float = 0.7,
    max_categories: int = 20,
    exact_counts: bool = False,
) -> ColumnRoles:
    """Infer each column's role from its values, in one pass and without shuffling the data.

    Roles only need accurate distinct counts at low cardinality, and a theta sketch is exact until it
    reaches capacity. `exact_counts` makes high-cardinality counts exact too, at the cost of a shuffle.
    """
    if not df.columns:
        return ColumnRoles({}, 0, {}, {}, {})
    scalar_columns = [column for column in df.columns if not is_nested(df, column)]
    sketch_bits = dict.fromkeys(
        [] if exact_counts else scalar_columns, max(6, max_categories.bit_length() + 1)
    )
    (row,), exact_distinct = run_concurrently(
        df.sparkSession,
        df.selectExpr(
            *(
                _column_stats_expr(df, column, sketch_bits.get(column))
                for column in df.columns
            )
        ).collect,
        lambda: count_distinct_values(df, scalar_columns if exact_counts else []),
    )
    column_stats = dict(zip(df.columns, row))
    n_rows = row[0].n_rows
    n_distinct = {
        column: exact_distinct.get(column, column_stats[column].n_distinct)
        for column in scalar_columns
    }
    numeric_shares = {
        column: column_stats[column].n_numbers / n_rows
        for column in scalar_columns
        if is_text(df, column) and n_rows
    }
    roles = {
        column: (
            "numeric"
            if column in numeric_shares and numeric_shares[column] >= min_numeric_share
            else _infer_column_role(
                df, column, stats, n_distinct.get(column), max_categories
            )
        )
        for column, stats in column_stats.items()
    }
    n_missing = {
        column: n_rows - stats.n_values for column, stats in column_stats.items()
    }
    return ColumnRoles(roles, n_rows, n_missing, n_distinct, numeric_shares)


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count the distinct non-missing values in each column."""
    if not columns:
        return {}
    row_exprs = [
        (
            str(index),
            is_missing(df, column),
            *fingerprint(as_comparable(df, column)).values(),
        )
        for index, column in enumerate(columns)
    ]
    hashed_df = (
        df.selectExpr(stack_rows(row_exprs, ["place", "missing", "high", "low"]))
        .filter("NOT missing")
        .drop("missing")
    )
    counts = dict(hashed_df.distinct().groupBy("place").count().collect())
    return {column: counts.get(index, 0) for index, column in enumerate(columns)}


def count_missing_values(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the number of nulls and NaNs in each column."""
    counts_expr = array(f"count_if({is_missing(df, column)})" for column in df.columns)
    ((n_rows, counts),) = df.selectExpr("count(1)", f"{counts_expr} AS gaps").collect()
    return n_rows, dict(zip(df.columns, counts))


def build_missing_value_report(df: DataFrame) -> DataFrame:
    """Report counts and percentages for the columns with missing values, sorted by descending count."""
    n_rows, counts = count_missing_values(df)
    sorted_columns = sorted(
        (column for column in counts if counts[column]), key=lambda c: (-counts[c], c)
    )
    rows = (
        {"column_name": column, "n_missing": counts[column], "position": position}
        for position, column in enumerate(sorted_columns, 1)
    )
    return create_small_dataframe(
        df.sparkSession, rows, "column_name string, n_missing bigint, position int"
    ).selectExpr(
        "column_name",
        "n_missing",
        f"{percent('n_missing', literal(n_rows))} AS percent",
        "position",
        f"{literal(sum(counts.values()))} AS total_missing",
    )


def inspect_table(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its missing count and the table's row and duplicate counts.

    Summary statistics are included for `numeric_columns`.
    """
    (n_rows, missing_counts), n_distinct, box_stats = run_concurrently(
        df.sparkSession,
        lambda: count_missing_values(df),
        lambda: count_distinct_rows(df),
        lambda: (
            ColumnDistribution(df, numeric_columns).box_summary().collect()
            if numeric_columns
            else []
        ),
    )
    table_stats = {
        "n_rows": n_rows,
        "duplicate_rows": n_rows - n_distinct,
        "rows_complete": not any(missing_counts.values()),
    }
    column_stats = {
        stats.column_name: stats.asDict()
        | {"q25": stats.q1, "q75": stats.q3, "iqr_outliers": stats.n_outliers}
        for stats in box_stats
    }
    return create_small_dataframe(
        df.sparkSession,
        (
            {
                "column_name": name,
                "n_missing": missing_counts[name],
                **table_stats,
                **column_stats.get(name, {}),
            }
            for name in missing_counts
        ),
        "column_name string, n_rows bigint, n_missing bigint, duplicate_rows bigint, rows_complete boolean, "
        "mean double, std double, min double, q25 double, median double, q75 double, max double, "
        "iqr_outliers bigint",
    )


def compute_approximate_profile(
    df: DataFrame, categorical_columns: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Profile columns in one pass using fixed-size sketches. Only the sketches are shuffled.

    Distinct counts have a standard error of 0.8%; quartiles have a relative rank error of at most 0.0001.
    Only counts are computed for `categorical_columns`.
    """
    row_exprs = [
        (literal(column), as_category(df, column), "double(NULL)")
        for column in categorical_columns
    ]
    row_exprs += [
        (literal(column), "string(NULL)", as_number(df, column))
        for column in numeric_columns
    ]
    placeholder_rows = (
        {"column_name": column} for column in [*categorical_columns, *numeric_columns]
    )
    placeholder_df = create_small_dataframe(
        df.sparkSession,
        placeholder_rows,
        "column_name string, label string, value double",
    )
    unpivoted_df = df.selectExpr(
        stack_rows(row_exprs, ["column_name", "label", "value"])
    ).union(placeholder_df)
    hashed_df = unpivoted_df.selectExpr(
        "*", "IF(label IS NULL AND value IS NULL, NULL, xxhash64(label, value)) AS code"
    )
    agg_exprs = {
        "n_values": "count(code)",
        "n_distinct": "least(hll_sketch_estimate(hll_sketch_agg(code, 14)), count(code))",
        "min": "min(value)",
        "q": "percentile_approx(value, array(0.25D, 0.5D, 0.75D), 10000)",
        "max": "max(value)",
    }
    return aggregate(hashed_df, ["column_name"], agg_exprs).selectExpr(
        "column_name",
        "n_values",
        "n_distinct",
        "min",
        "q[0] AS q25",
        "q[1] AS median",
        "q[2] AS q75",
        "max",
        "q[0] - 1.5D * (q[2] - q[0]) AS lower_fence",
        "q[2] + 1.5D * (q[2] - q[0]) AS upper_fence",
    )


def resolve_target(columns: Sequence[str], target: str | None = None) -> str:
    """Return the column matching `target` case-insensitively, falling back to one with 'price' in its name.

    Defaults to the last column if `target` is not provided.
    """
    if not target:
        return columns[-1]
    candidates = (
        [column for column in columns if column == target]
        or [
            column
            for column in columns
            if column.lower() in (target.lower(), target.lower().replace(" ", "_"))
        ]
        or [column for column in columns if "price" in column.lower()]
    )
    if not candidates:
        raise ValueError(
            f"The table has no column {target} and none with 'price' in its name"
        )
    return candidates[0]


def _column_stats_expr(df: DataFrame, column: str, sketch_bits: int | None) -> str:
    value = as_comparable(df, column)
    is_text_column = is_text(df, column)
    sketch = (
        f"theta_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {sketch_bits})"
    )
    stats_exprs = {
        "n_rows": "count(1)",
        "n_values": f"count({value})",
        "n_distinct": f"theta_sketch_estimate({sketch})" if sketch_bits else "NULL",
        "n_numbers": f"count({parse_number(value)})" if is_text_column else "0",
        "n_times": f"count({parse_time(value)})" if is_text_column else "0",
    }
    return f"struct({', '.join(aliased(stats_exprs))}) AS {quote(column)}"


def _infer_column_role(
    df: DataFrame, column: str, stats: Row, n_distinct: int | None, max_categories: int
) -> str:
    has_id_suffix = column.lower().endswith("id")
    if is_temporal(df, column) or 0 < stats.n_times == stats.n_values:
        return "datetime"
    if is_numeric(df, column) or is_boolean(df, column):
        if n_distinct + (stats.n_values < stats.n_rows) <= 2:
            return "binary"
        return "id" if has_id_suffix else "numeric"
    if is_text(df, column) and n_distinct <= max(2, max_categories):
        return "binary" if n_distinct <= 2 else "categorical"
    return "id" if has_id_suffix else "text"
