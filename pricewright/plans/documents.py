"""Defaults for a run's four plans, and helpers for parsing plans from free text."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

Plan = Mapping[str, Any]

# A plan overrides a default only with a value of the same JSON type. A default of None accepts any value.
DEFAULT_PLANS: Mapping[str, Plan] = {
    "dataset": {
        "target_column": "",
        "feature_columns": [],
        "recommended_visualizations": [],
    },
    "feature": {
        "text_extraction": None,
        "other_transformations": None,
        "interaction_features": None,
        "polynomial_features": {"columns": None, "degree": 2},
        "ratio_features": {"numerators": None, "denominators": None},
        "binning": None,
    },
    "preprocessing": {
        "missing_values": {
            "strategy": "auto",
            "numeric_strategy": "mean",
            "categorical_strategy": "most_frequent",
            "threshold": 0.5,
        },
        "outlier_handling": {"method": "clip", "threshold": 3},
        "numerical_scaling": {"method": "standard"},
        "categorical_encoding": {"method": "onehot", "drop_first": False},
    },
    "modeling": {
        "model_types": ["LinearRegression", "Ridge", "Lasso", "RandomForestRegressor"],
        "evaluation_metrics": ["rmse", "mae", "r2"],
        "hyperparameter_ranges": None,
    },
}


def find_plan(reply: str | None) -> dict[str, Any] | None:
    """Parse the text from the first '{' to the last '}' as a single strict JSON object, or return None."""
    if not reply or "{" not in reply:
        return None
    candidate = reply[reply.index("{") : reply.rfind("}") + 1]
    try:
        return json.loads(
            candidate, parse_int=_parse_json_int, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None


def read_plan(plan: str | Plan | None, defaults: Plan) -> dict[str, Any]:
    """Read a plan from a mapping or text and fill in defaults. Return the defaults if it cannot be parsed."""
    overrides = plan if isinstance(plan, Mapping) else find_plan(plan) or {}
    return {
        name: _resolve_setting(overrides.get(name), default)
        for name, default in defaults.items()
    }


def _resolve_setting(value: Any, default: Any) -> Any:
    if isinstance(default, Mapping):
        return read_plan(value if isinstance(value, Mapping) else {}, default)
    return value if default is None or _same_json_type(value, default) else default


def _same_json_type(value: Any, default: Any) -> bool:
    if isinstance(default, list):
        is_list = isinstance(value, (list, tuple))
        return is_list and all(
            not default or _same_json_type(item, default[0]) for item in value
        )
    return type(value) is type(default) or {type(value), type(default)} == {int, float}


def _parse_json_int(digits: str) -> int | float:
    return int(digits) if len(digits) < 19 else float(digits)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
