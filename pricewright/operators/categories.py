"""Counting, ranking and merging the values of categorical columns."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.aggregates import mean, sample_std
from pricewright.functions.columns import as_category, as_number, is_numeric
from pricewright.functions.numbers import percent
from pricewright.functions.sql import literal, stack_rows
from pricewright.operators.frames import Stage, aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import row_numbers, get_top_n_per_group
from pricewright.operators.steps import FittedStep
from pricewright.runtime import checkpoint_with_size

OTHER = "Other"
# A target with fewer classes than this is treated as a classification target.
CLASS_LIMIT = 10
# Each vocabulary value becomes a column or a class, which is impractical above this cardinality.
MAX_VOCABULARY = 4096


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot `columns` into (column_name, category) rows, also selecting any `extra_exprs`."""
    row_exprs = [(literal(column), as_category(df, column)) for column in columns]
    return df.selectExpr(
        stack_rows(row_exprs, ["column_name", "category"]), *extra_exprs
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n_rows` per (column_name, category), excluding missing values."""
    non_null_df = unpivot_categories(df, columns).filter("category IS NOT NULL")
    return aggregate(non_null_df, ["column_name", "category"], {"n_rows": "count(1)"})


def get_top_categories(
    df: DataFrame, columns: Sequence[str], n: int | None = 10
) -> DataFrame:
    """Return each column's `n` most frequent values (all if None), with their percentage of all rows."""
    counts_df = count_categories(df, columns)
    if n is None:
        top_df = row_numbers(
            checkpoint_with_size(counts_df),
            ["column_name"],
            [F.desc("n_rows"), "category"],
        )
    else:
        top_df = get_top_n_per_group(
            counts_df, ["column_name"], "n_rows DESC, category", n
        )
    percent_expr = percent("n_rows", literal(df.count()))
    return top_df.selectExpr(
        "column_name",
        "int(position) AS position",
        "category",
        "n_rows",
        f"{percent_expr} AS percent",
    )


def class_balance(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return each candidate target's class proportions and whether it has few enough classes for classification."""
    counts_df = checkpoint_with_size(count_categories(df, targets)).frame
    totals = checkpoint_with_size(
        aggregate(
            counts_df,
            ["column_name"],
            {"n_labelled": "sum(n_rows)", "n_classes": "count(1)"},
        )
    )
    return join_lookup(counts_df, totals, ["column_name"]).selectExpr(
        "column_name AS target_column",
        "category AS class_value",
        "n_rows",
        "n_rows / n_labelled AS share",
        "n_classes",
        f"n_classes < {CLASS_LIMIT} AS is_classification",
    )


def target_by_category(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Summarize a numeric target per category of each column; `position` 1 has the highest mean."""
    values_df = unpivot_categories(
        df, columns, f"{as_number(df, target)} AS value"
    ).filter("category IS NOT NULL")
    statistics = {
        "n_values": "count(value)",
        "mean": mean("value"),
        "std": sample_std("value"),
        "min": "min(value)",
        "max": "max(value)",
    }
    category_stats = checkpoint_with_size(
        aggregate(values_df, ["column_name", "category"], statistics)
    )
    ranked_df = row_numbers(
        category_stats,
        ["column_name"],
        [F.expr("round(mean, 6)").desc_nulls_last(), "category"],
    )
    return ranked_df.selectExpr(
        "column_name", "category", *statistics, "int(position) AS position"
    )


def most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode, as a string, of each column that has values; ties resolve to the smallest value."""
    if not columns:
        return {}
    numeric_columns = literal([column for column in columns if is_numeric(df, column)])
    numeric_sort_key = (
        f"IF(array_contains({numeric_columns}, column_name), double(category), NULL)"
    )
    mode_agg = {
        "category": f"min_by(category, struct(-n_rows, {numeric_sort_key}, category))"
    }
    return dict(
        aggregate(count_categories(df, columns), ["column_name"], mode_agg).collect()
    )


@dataclass(frozen=True)
class Vocabulary:
    """Value counts of a low-cardinality column, keyed by string value in the column's sort order."""

    counts: dict[str, int]
    n_missing: int

    @property
    def n_rows(self) -> int:
        """The total row count, including rows with a missing value."""
        return sum(self.counts.values()) + self.n_missing

    @property
    def missing_share(self) -> float:
        """The fraction of rows with a missing value."""
        return self.n_missing / self.n_rows if self.n_rows else 0.0

    @property
    def most_frequent(self) -> str | None:
        """The most frequent value; ties resolve to the first in sort order."""
        return max(self.counts, key=self.counts.get, default=None)

    def common(self, min_share: float) -> list[str]:
        """Return the values that occur in at least `min_share` of all rows."""
        min_count = _min_rows_for_share(min_share, self.n_rows)
        return [value for value, count in self.counts.items() if count >= min_count]

    def merged(self, retained_values: Sequence[str]) -> Vocabulary:
        """Return the vocabulary with all values outside `retained_values` merged into 'Other'."""
        counts: Counter[str] = Counter()
        for value, count in self.counts.items():
            counts[value if value in retained_values else OTHER] += count
        return Vocabulary(dict(sorted(counts.items())), self.n_missing)

    def filled(self, value: str) -> Vocabulary:
        """Return the vocabulary with missing values imputed as `value`."""
        if not self.n_missing:
            return self
        counts = self.counts | {value: self.counts.get(value, 0) + self.n_missing}
        return Vocabulary(
            counts if value in self.counts else dict(sorted(counts.items())), 0
        )


def collect_vocabularies(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Vocabulary]:
    """Collect value counts in one pass; raise ValueError if a column's cardinality exceeds `MAX_VOCABULARY`."""
    vocabularies = collect_low_cardinality_vocabularies(df, columns, MAX_VOCABULARY)
    if high_cardinality := [column for column in columns if column not in vocabularies]:
        raise ValueError(
            f"{', '.join(high_cardinality)}: over {MAX_VOCABULARY} values cannot each become a column or a class"
        )
    return vocabularies


def collect_low_cardinality_vocabularies(
    df: DataFrame, columns: Sequence[str], max_cardinality: int
) -> dict[str, Vocabulary]:
    """Return the vocabularies of columns within `max_cardinality`, limiting the rows collected to the driver."""
    if not columns:
        return {}
    counts_df = aggregate(
        unpivot_categories(df, columns),
        ["column_name", "category"],
        {"n_rows": "count(1)"},
    )
    max_rows = len(columns) * (max_cardinality + 1)
    rows = counts_df.orderBy("n_rows").limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        cardinalities = dict(
            aggregate(
                counts_df, ["column_name"], {"n_values": "count(category)"}
            ).collect()
        )
        return collect_low_cardinality_vocabularies(
            df,
            [column for column in columns if cardinalities[column] <= max_cardinality],
            max_cardinality,
        )
    vocabularies = {}
    for column in columns:
        value_counts = {
            row.category: row.n_rows for row in rows if row.column_name == column
        }
        n_missing = value_counts.pop(None, 0)
        sorted_values = sorted(
            value_counts, key=float if is_numeric(df, column) else None
        )
        vocabularies[column] = Vocabulary(
            {value: value_counts[value] for value in sorted_values}, n_missing
        )
    return {
        column: vocabulary
        for column, vocabulary in vocabularies.items()
        if len(vocabulary.counts) <= max_cardinality
    }


@dataclass(frozen=True)
class RareCategoryMerger(FittedStep):
    """Replaces categories not listed in `kept` with 'Other'. Missing values stay missing."""

    kept: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], min_share: float = 0.01
    ) -> RareCategoryMerger:
        """Retain the values that occur in at least `min_share` of all rows (at most 1 / min_share per column)."""
        if not 0 < min_share <= 1:
            raise ValueError("min_share must lie above 0 and at most at 1")
        if not columns:
            return cls({})
        frequent_rows = (
            count_categories(df, columns)
            .filter(f"n_rows >= {_min_rows_for_share(min_share, df.count())}")
            .collect()
        )
        return cls(
            {
                c: sorted(row.category for row in frequent_rows if row.column_name == c)
                for c in columns
            }
        )

    def expressions(self, df: DataFrame) -> Stage:
        return {
            column: self._merged(as_category(df, column), retained_values)
            for column, retained_values in self.kept.items()
        }

    @staticmethod
    def _merged(value: str, retained_values: Sequence[str]) -> str:
        is_retained = (
            f"{value} IN ({', '.join(map(literal, retained_values))})"
            if retained_values
            else "FALSE"
        )
        return f"IF({value} IS NULL OR {is_retained}, {value}, {literal(OTHER)})"


def _min_rows_for_share(share: float, n_rows: int) -> int:
    # Use exact arithmetic: in floating point, 0.07 * 100 exceeds 7 and would round up to 8.
    return math.ceil(Fraction(str(share)) * n_rows)
