"""Convert a preprocessing plan to `PreprocessingOptions`."""

from __future__ import annotations

from pricewright.models.preprocessing import OUTLIER_METHODS, PreprocessingOptions
from pricewright.operators import encoding, scaling
from pricewright.operators.missing import CATEGORY_FILLS, NUMERIC_FILLS, STRATEGIES
from pricewright.operators.steps import require_choice
from pricewright.plans.documents import DEFAULT_PLANS, Plan, read_plan

_CHOICES = {
    ("missing_values", "strategy"): STRATEGIES,
    ("missing_values", "numeric_strategy"): NUMERIC_FILLS,
    ("missing_values", "categorical_strategy"): CATEGORY_FILLS,
    ("outlier_handling", "method"): OUTLIER_METHODS,
    ("numerical_scaling", "method"): ("none", *scaling.METHODS),
    ("categorical_encoding", "method"): encoding.METHODS,
}


def replace_unknown_methods(plan: str | Plan | None) -> Plan:
    """Return the complete plan with each unknown method replaced by its default."""
    plan = read_plan(plan, DEFAULT_PLANS["preprocessing"])
    for (section, setting), choices in _CHOICES.items():
        if plan[section][setting].lower() not in choices:
            plan[section][setting] = DEFAULT_PLANS["preprocessing"][section][setting]
    return plan


def parse_preprocessing_options(plan: str | Plan | None) -> PreprocessingOptions:
    """Parse a plan into preprocessing options, using defaults for missing keys.

    Method names are case-insensitive, and an unknown method raises ValueError. Models cannot handle
    missing values, so any that the strategy does not drop are always imputed.
    """
    plan = read_plan(plan, DEFAULT_PLANS["preprocessing"])
    missing_cfg = plan["missing_values"]
    outlier_cfg = plan["outlier_handling"]
    encoding_cfg = plan["categorical_encoding"]
    strategy = missing_cfg["strategy"].lower()
    require_choice("strategy", strategy, STRATEGIES)
    return PreprocessingOptions(
        drop_incomplete_rows=strategy == "drop_rows",
        max_missing_share=(
            missing_cfg["threshold"] if strategy in ("auto", "drop_columns") else 1.0
        ),
        numeric_fill=missing_cfg["numeric_strategy"].lower(),
        category_fill=missing_cfg["categorical_strategy"].lower(),
        outliers=outlier_cfg["method"].lower(),
        outlier_threshold=outlier_cfg["threshold"],
        scaling=plan["numerical_scaling"]["method"].lower(),
        encoding=encoding_cfg["method"].lower(),
        drop_first=encoding_cfg["drop_first"],
    )
