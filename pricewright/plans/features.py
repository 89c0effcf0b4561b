"""Compile a feature plan into projections."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_category, is_floating
from pricewright.functions.numbers import finite_or_null
from pricewright.functions.sql import array, literal
from pricewright.functions.text import extract_number
from pricewright.operators.binning import Binner
from pricewright.operators.features import (
    build_interaction_features,
    build_power_features,
    build_ratio_features,
    filter_numeric_pairs,
)
from pricewright.operators.frames import Stage, apply_stages, with_expressions
from pricewright.plans.documents import DEFAULT_PLANS, Plan, read_plan
from pricewright.runtime import JOB_ERRORS, describe_error

# Plans may come from an external service. Their expressions are restricted to columns, literals and
# this allowlist, which rules out subqueries, window functions and calls into the JVM.
ALLOWED_SQL_WORDS = frozenset("""
    case when then else end if and or not in is null true false between like rlike
    cast try_cast as double int bigint string boolean coalesce nullif isnan least greatest
    abs sign sqrt cbrt exp expm1 ln log log10 log1p log2 pow power floor ceil round try_divide sin cos pi
    length lower upper trim concat substring replace contains startswith endswith regexp_extract
    year quarter month day weekday hour minute datediff
    """.split())
_EXPRESSION_TOKEN = re.compile(
    r"'[^'\\$]*'|`([^`$]+)`|\d+\.?\d*(?:[eE][+-]?\d+)?(?!\w)|([A-Za-z_]\w*)"
)
_OPERATORS = re.compile(r"(?!.*(?:--|/\*))[\s()+*/%<>=!,.-]*", re.DOTALL)
# Maximum polynomial degree or number of bins that a plan may request.
_MAX_COUNT = 256


@dataclass(frozen=True)
class FeatureRecipe:
    """The `stages` that add a plan's features, and the entries that were `skipped`, each with its reason."""

    stages: Sequence[Stage]
    skipped: Sequence[Mapping[str, Any]]

    @property
    def added(self) -> list[str]:
        """The names of the added feature columns."""
        return [name for stage in self.stages for name in stage]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature columns to `df`."""
        return apply_stages(df, self.stages)


def fit_feature_plan(
    df: DataFrame,
    plan: str | Plan | None,
    is_training: str = "TRUE",
    reserved: Sequence[str] = (),
) -> FeatureRecipe:
    """Build a feature recipe from a plan. Bin edges are fitted on the rows matching `is_training`.

    Number extraction and named expressions run first so that other entries can reference their output.
    An entry is recorded and skipped if it fails, would overwrite a column or uses a `reserved` column,
    such as the target.
    """
    df, train_df = df.drop(*reserved), df.filter(is_training).drop(*reserved)
    stages, skipped = [], []
    for section, build_stage, entry in _iter_plan_entries(
        read_plan(plan, DEFAULT_PLANS["feature"])
    ):
        try:
            stage = build_stage(
                apply_stages(train_df, stages) if section == "binning" else df, entry
            )
            if conflicts := {name.lower() for name in stage} & {
                name.lower() for name in [*df.columns, *reserved]
            }:
                raise ValueError(
                    f"The table already has {', '.join(sorted(conflicts))}"
                )
            df = with_expressions(df, stage)
            stages.append(stage)
        except JOB_ERRORS as error:
            skipped.append(
                {"section": section, "entry": entry, "reason": describe_error(error)}
            )
    return FeatureRecipe(stages, skipped)


def _iter_plan_entries(
    plan: Plan,
) -> Iterator[tuple[str, Callable[[DataFrame, Any], Stage], Any]]:
    polynomial = plan["polynomial_features"]
    ratio = plan["ratio_features"]
    exprs = plan["other_transformations"]
    sections = {
        "text_extraction": (
            _build_extraction_stage,
            _as_sequence(plan["text_extraction"]),
        ),
        "other_transformations": (
            _build_expression_stage,
            exprs.items() if isinstance(exprs, Mapping) else _as_sequence(exprs),
        ),
        "interaction_features": (
            _build_interaction_stage,
            _as_sequence(plan["interaction_features"]),
        ),
        "polynomial_features": (
            lambda df, column: build_power_features(
                df, [column], _parse_count(polynomial["degree"]), "{column}_pow{power}"
            ),
            _as_sequence(polynomial["columns"]),
        ),
        "ratio_features": (
            lambda df, pair: build_ratio_features(df, pair[:1], pair[1:]),
            product(
                _as_sequence(ratio["numerators"]), _as_sequence(ratio["denominators"])
            ),
        ),
        "binning": (_build_binning_stage, _as_sequence(plan["binning"])),
    }
    for section, (build_stage, entries) in sections.items():
        for entry in entries:
            yield section, build_stage, entry


def _as_sequence(entries: Any) -> Sequence:
    if entries is None:
        return []
    return entries if isinstance(entries, (list, tuple)) else [entries]


def _parse_count(value: Any) -> int:
    if value not in range(1, _MAX_COUNT + 1):
        raise ValueError(f"{value!r} is not a whole number from 1 to {_MAX_COUNT}")
    return int(value)


def _build_extraction_stage(df: DataFrame, entry: Mapping[str, Any]) -> Stage:
    # Spark compiles a regex only when it evaluates a row, so run each pattern on a literal to fail fast.
    # The empty alternative forces a match, which also catches patterns without a capture group.
    checks = [
        f"regexp_extract('', {literal(pattern + '|')}, 1)"
        for pattern in entry["patterns"].values()
    ]
    df.sparkSession.sql("VALUES (0)").selectExpr(array(checks)).collect()
    text_expr = as_category(df, entry["column"])
    return {
        name: finite_or_null(extract_number(text_expr, pattern))
        for name, pattern in entry["patterns"].items()
    }


def _build_interaction_stage(df: DataFrame, pair: Sequence[str]) -> Stage:
    stage = build_interaction_features(df, [pair])
    # An empty DataFrame has no values to validate, and must produce the same schema as a non-empty one.
    if not filter_numeric_pairs(df, [pair]) and not df.isEmpty():
        raise ValueError(f"{' or '.join(pair)} holds no numbers")
    return stage


def _build_expression_stage(df: DataFrame, entry: Any) -> Stage:
    if isinstance(entry, str):
        raise ValueError("A transformation needs a name and a SQL expression")
    name, expression = entry
    allowed = ALLOWED_SQL_WORDS | {column.lower() for column in df.columns}
    for token in _EXPRESSION_TOKEN.finditer(expression):
        identifier = token[1] or token[2]
        is_function_call = expression[token.end() :].lstrip().startswith("(")
        if identifier and identifier.lower() not in (
            ALLOWED_SQL_WORDS if is_function_call else allowed
        ):
            raise ValueError(
                f"{identifier} is neither a column nor an allowed function"
            )
    if not _OPERATORS.fullmatch(_EXPRESSION_TOKEN.sub(" ", expression)):
        raise ValueError("The expression holds characters that are not allowed")
    values_df = df.selectExpr(f"({expression}) AS value")
    # Force evaluation with one scan of the input columns, so a bad row fails this entry rather than the whole run.
    values_df.selectExpr("max(hash(value))").collect()
    return {
        name: (
            finite_or_null(f"({expression})")
            if is_floating(values_df, "value")
            else f"({expression})"
        )
    }


def _build_binning_stage(df: DataFrame, entry: Mapping[str, Any]) -> Stage:
    settings = {
        "n_bins": _parse_count(entry.get("n_bins", 5)),
        "strategy": entry.get("strategy", "quantile"),
    }
    return Binner.fit(
        df, [entry["column"]], **settings, labels=entry.get("labels")
    ).expressions(df)
