"""One-hot and label encoding of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_category, is_boolean, is_numeric
from pricewright.functions.sql import (
    aliased,
    fingerprint,
    literal,
    quote,
    quoted,
    unique_column_name,
)
from pricewright.operators.categories import Vocabulary, collect_vocabularies
from pricewright.operators.frames import Stage, with_expressions
from pricewright.operators.lookup import join_lookup
from pricewright.operators.profiling import count_distinct_values, infer_roles
from pricewright.operators.ranking import row_numbers
from pricewright.operators.steps import require_choice
from pricewright.runtime import SizedCheckpoint, map_concurrently, checkpoint_with_size

METHODS = ("auto", "onehot", "label")
# With 'auto', columns with at least this many distinct values are label encoded rather than one-hot encoded.
MIN_LABEL_ENCODING_CARDINALITY = 10
# Placeholder category for missing values during label encoding.
MISSING_LABEL = "nan"


@dataclass(frozen=True)
class EncodingResult:
    """The encoded `table` and the names of its encoded `columns`, in source column order."""

    table: DataFrame
    columns: list[str]


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its zero-based index among the column's distinct values, sorted as strings.

    The lookup tables stay distributed, so a column may have as many distinct values as rows. They use
    fingerprints as join keys, so long strings are shuffled only for the sort and not again for the join.
    """
    label_exprs = {
        column: f"coalesce({as_category(df, column)}, {literal(MISSING_LABEL)})"
        for column in columns
    }

    def build_code_lookup(column: str) -> SizedCheckpoint:
        ranked_df = row_numbers(
            checkpoint_with_size(
                df.selectExpr(f"{label_exprs[column]} AS text").distinct()
            ),
            [],
            ["text"],
        )
        return checkpoint_with_size(
            ranked_df.selectExpr(*aliased(fingerprint("text")), "position - 1 AS _code")
        )

    encoded_df = df
    for column, code_lookup in zip(
        columns, map_concurrently(df.sparkSession, build_code_lookup, columns)
    ):
        join_keys = fingerprint(label_exprs[column])
        joined_df = join_lookup(
            with_expressions(encoded_df, join_keys), code_lookup, list(join_keys)
        )
        encoded_df = with_expressions(joined_df, {column: "_code"}).drop(
            *join_keys, "_code"
        )
    return encoded_df


def encode_categories(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    method: str = "auto",
    drop_first: bool = True,
) -> EncodingResult:
    """Encode categorical columns as one-hot columns named `<column>_<value>` or as label codes.

    Constant columns are left unchanged. Two-valued boolean or whole-number columns with no missing values
    are cast to integers. A missing value is encoded as 0 in every one-hot column.
    """
    require_choice("method", method, METHODS)
    columns = (
        infer_roles(df).having("categorical", "binary") if columns is None else columns
    )
    cardinalities = {
        column: n_distinct
        for column, n_distinct in count_distinct_values(df, columns).items()
        if n_distinct > 1
    }
    label_columns = {
        c
        for c, n_distinct in cardinalities.items()
        if method == "label"
        or (method == "auto" and n_distinct >= MIN_LABEL_ENCODING_CARDINALITY)
    }
    vocabularies = collect_vocabularies(
        df,
        [
            column
            for column, n_distinct in cardinalities.items()
            if n_distinct == 2 or column not in label_columns
        ],
    )

    encoding_exprs: Stage = {}
    for column in cardinalities:
        if cardinalities[column] == 2 and _is_integer_flag(
            df, column, vocabularies[column]
        ):
            label_columns.discard(column)
            encoding_exprs[column] = f"int({quote(column)})"
        elif column in label_columns:
            encoding_exprs[column] = quote(column)
        else:
            for value in list(vocabularies[column].counts)[int(drop_first) :]:
                name = unique_column_name(
                    f"{column}_{value}", chain(df.columns, encoding_exprs)
                )
                encoding_exprs[name] = (
                    f"int({as_category(df, column)} <=> {literal(value)})"
                )
    passthrough_columns = quoted(
        column for column in df.columns if column not in cardinalities
    )
    label_encoded_df = label_encode(
        df, [column for column in cardinalities if column in label_columns]
    )
    return EncodingResult(
        label_encoded_df.selectExpr(*passthrough_columns, *aliased(encoding_exprs)),
        list(encoding_exprs),
    )


def _is_integer_flag(df: DataFrame, column: str, vocabulary: Vocabulary) -> bool:
    fits_int32 = is_numeric(df, column) and all(
        float(v).is_integer() and abs(float(v)) < 2**31 for v in vocabulary.counts
    )
    return not vocabulary.n_missing and (fits_int32 or is_boolean(df, column))
