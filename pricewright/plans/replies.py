"""Extract plan settings from a DataFrame of planning service replies."""

from __future__ import annotations

from functools import reduce
from operator import getitem
from typing import Any

from pyspark.sql import DataFrame

from pricewright.functions.sql import literal, quoted
from pricewright.plans.documents import DEFAULT_PLANS

# Maps each output column to its stage and its path within that stage's plan.
_SETTINGS = {
    "target_column": ("dataset", "target_column"),
    "degree": ("feature", "polynomial_features", "degree"),
    "missing_strategy": ("preprocessing", "missing_values", "strategy"),
    "numeric_strategy": ("preprocessing", "missing_values", "numeric_strategy"),
    "outlier_method": ("preprocessing", "outlier_handling", "method"),
    "outlier_threshold": ("preprocessing", "outlier_handling", "threshold"),
    "model_types": ("modeling", "model_types"),
}
_JSON_OBJECT_PATTERN = literal(r"(?s)\A[^{]*+(\{.*\})")


def parse_replies(replies_df: DataFrame, default_target: str) -> DataFrame:
    """Replace `reply` with a `parsed` flag and the settings for the row's `stage`.

    Invalid or missing settings fall back to their defaults. Replies are parsed as VARIANT to preserve
    JSON types. Enables `spark.sql.variant.allowDuplicateKeys` on the session so that duplicate keys
    resolve to their last value.
    """
    replies_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    defaults = {**DEFAULT_PLANS, "dataset": {"target_column": default_target}}
    # The parser ignores trailing content, so wrap the candidate in an array followed by a sentinel it cannot
    # forge. The candidate is exactly one JSON object only if the sentinel is parsed as the second element.
    candidate = f"regexp_extract(reply, {_JSON_OBJECT_PATTERN}, 1)"
    sentinel = "md5(reply)"
    parse_expr = f"""try_parse_json(concat('[', {candidate}, ',"', {sentinel}, '"]'))"""
    parsed_df = replies_df.selectExpr("*", f"{parse_expr} AS _pair").selectExpr(
        "*",
        f"(try_variant_get(_pair, '$[1]', 'string') = {sentinel}) IS TRUE AS parsed",
    )
    setting_exprs = (
        f"IF(stage = {literal(stage)}, {_setting_expr(path, reduce(getitem, path, defaults[stage]))}, NULL) AS {column}"
        for column, (stage, *path) in _SETTINGS.items()
    )
    return parsed_df.selectExpr(
        *quoted(replies_df.drop("reply").columns), "parsed", *setting_exprs
    )


def _setting_expr(path: list[str], default: Any) -> str:
    """Return a SQL expression for the value at `path`, or `default` on a parse failure or JSON type mismatch."""
    value = f"try_variant_get(_pair, '$[0].{'.'.join(path)}')"
    if isinstance(default, list):
        is_string = "item -> schema_of_variant(item) <=> 'STRING'"
        sql_type = "ARRAY<STRING>"
        type_check = f"forall(try_cast({value} AS ARRAY<VARIANT>), {is_string})"
    elif isinstance(default, str):
        sql_type = "STRING"
        type_check = f"schema_of_variant({value}) = 'STRING'"
    else:
        sql_type = "DOUBLE"
        type_check = f"schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF(parsed AND {type_check}, try_cast({value} AS {sql_type}), {literal(default)})"
