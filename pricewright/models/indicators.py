"""High-cardinality one-hot blocks, stored as a single category index within `features`.

`levels` has one entry per entry of `features`: 0 for a numeric feature, otherwise the cardinality of the
categorical feature. Index -1 encodes as all zeros. `levels` is empty if no feature is index-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.operators.frames import with_expressions


def one_hot(index_expr: str, n: int) -> str:
    """Return SQL for a one-hot array of length `n`, which is all zeros if the index is -1."""
    # Slicing a constant 0..0 1 0..0 array keeps the plan small and compatible with codegen.
    return f"slice(concat(array_repeat(0D, {n - 1}), array(1D), array_repeat(0D, {n})), {n} - int({index_expr}), {n})"


def expand_one_hot(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Replace each category index in `features` with its dense one-hot encoding."""
    if not levels:
        return df
    span_exprs = [
        (
            one_hot(f"features[{pos}]", n)
            if is_categorical
            else f"slice(features, {pos + 1}, {n})"
        )
        for pos, n, is_categorical in _iter_feature_spans(levels)
    ]
    return with_expressions(df, {"features": f"concat({', '.join(span_exprs)})"})


def add_sparse_vectors(df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Add a `_vector` column holding the expanded features as a sparse MLlib vector."""
    encoded_df, input_cols = df, []
    for pos, n, is_categorical in _iter_feature_spans(levels):
        input_cols.append(span_col := f"_from{pos}")
        if is_categorical:
            # Map -1 to the last category, which the encoder drops. Cardinality metadata saves a pass over the data.
            category_index = F.expr(f"pmod(features[{pos}], {n + 1})")
            metadata = {"ml_attr": {"type": "nominal", "num_vals": n + 1}}
            encoded_df = encoded_df.select(
                "*", category_index.alias(f"_code{pos}", metadata=metadata)
            )
            encoded_df = (
                OneHotEncoder(inputCol=f"_code{pos}", outputCol=span_col)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        else:
            encoded_df = encoded_df.withColumn(
                span_col, array_to_vector(F.slice("features", pos + 1, n))
            )
        encoded_df = encoded_df.withMetadata(span_col, {"ml_attr": {"num_attrs": n}})
    return (
        VectorAssembler(inputCols=input_cols, outputCol="_vector")
        .transform(encoded_df)
        .select(*df.columns, "_vector")
    )


def _iter_feature_spans(levels: Sequence[int]) -> Iterator[tuple[int, int, bool]]:
    """Yield `(position, expanded length, is_categorical)` for each category index and run of numeric features."""
    start = 0
    for pos, n in enumerate(levels):
        if n:
            if start < pos:
                yield start, pos - start, False
            yield pos, n, True
            start = pos + 1
    if start < len(levels):
        yield start, len(levels) - start, False
