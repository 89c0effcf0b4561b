"""Detecting and removing duplicate rows.

These operators use aggregations rather than windows, so partial aggregation reduces millions of duplicates
to one row per task before the shuffle. Null and NaN are treated as equal, and strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_comparable, is_floating
from pricewright.functions.sql import (
    aliased,
    fingerprint,
    literal,
    quote,
    quoted,
    stack_rows,
)
from pricewright.operators.frames import aggregate
from pricewright.operators.steps import require_choice

KEEP_MODES = ("first", "last", "none")


def count_distinct_rows(df: DataFrame) -> int:
    """Return the number of distinct rows."""
    hashes = fingerprint(*(as_comparable(df, column) for column in df.columns))
    return df.selectExpr(*aliased(hashes)).distinct().count()


def deduplicate(
    df: DataFrame, key: str, subset: Sequence[str] | None = None, keep: str = "first"
) -> DataFrame:
    """Keep one full row per duplicate group, with the group size in `n_copies`.

    Rows are duplicates if they match on `subset`, which defaults to all columns except the unique `key`.
    The key determines which row is first or last. `keep='none'` keeps only rows that have no duplicates.
    """
    require_choice("keep", keep, KEEP_MODES)
    subset = (
        [column for column in df.columns if column != key] if subset is None else subset
    )
    group_aliases = {column: f"_group{index}" for index, column in enumerate(subset)}
    # A group key can be reused as the retained row's value, unless it was normalised for comparison.
    reusable_aliases = {
        column: alias
        for column, alias in group_aliases.items()
        if not is_floating(df, column)
    }
    agg_function = "max_by" if keep == "last" else "min_by"
    value_aggs = {
        c: f"{agg_function}({quote(c)}, {quote(key)})"
        for c in df.columns
        if c not in reusable_aliases
    }
    keyed_df = df.selectExpr(
        "*",
        *aliased(
            {
                alias: as_comparable(df, column)
                for column, alias in group_aliases.items()
            }
        ),
    )
    deduplicated_df = aggregate(
        keyed_df, list(group_aliases.values()), value_aggs | {"n_copies": "count(1)"}
    ).selectExpr(
        *aliased(
            {
                column: reusable_aliases.get(column, quote(column))
                for column in df.columns
            }
        ),
        "n_copies",
    )
    return deduplicated_df.filter("n_copies = 1") if keep == "none" else deduplicated_df


def count_duplicates(deduplicated_df: DataFrame) -> dict[str, int]:
    """Count rows in duplicate groups and rows removed, given `deduplicate` output with `keep` 'first' or 'last'."""
    (row,) = deduplicated_df.selectExpr(
        "coalesce(sum(IF(n_copies > 1, n_copies, 0)), 0) AS rows_in_duplicate_groups",
        "coalesce(sum(n_copies - 1), 0) AS rows_removed",
    ).collect()
    return row.asDict()


def get_retained_keys_by_mode(
    df: DataFrame, key: str, subset: Sequence[str]
) -> DataFrame:
    """Return the keys each `keep_mode` would retain, with `subset` and `group_size`, using a single shuffle."""
    quoted_key = quote(key)
    comparable_df = df.selectExpr(
        quoted_key, *aliased({column: as_comparable(df, column) for column in subset})
    )
    groups_df = aggregate(
        comparable_df,
        subset,
        {
            "_first": f"min({quoted_key})",
            "_last": f"max({quoted_key})",
            "group_size": "count(1)",
        },
    )
    row_exprs = list(
        zip(
            map(literal, KEEP_MODES),
            ["_first", "_last", "IF(group_size = 1, _first, NULL)"],
        )
    )
    return groups_df.selectExpr(
        stack_rows(row_exprs, ["keep_mode", key]), *quoted(subset), "group_size"
    ).filter(f"{quoted_key} IS NOT NULL")
