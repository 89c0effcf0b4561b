"""Regression metrics and error analysis.

These functions operate on scored rows (a finite `label` and `prediction` plus any grouping columns),
so they work with both this library's models and external ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.aggregates import (
    mean,
    population_std,
    population_variance,
    has_multiple_values,
)
from pricewright.functions.columns import as_number
from pricewright.functions.normal import kurtosis_score, normal_quantile, skewness_score
from pricewright.functions.numbers import fast_round
from pricewright.functions.sql import aliased, literal, quote, quoted, stack_rows
from pricewright.operators.distributions import Distribution
from pricewright.operators.frames import aggregate, apply_stages
from pricewright.operators.ranking import row_numbers
from pricewright.runtime import checkpoint_with_size

RESIDUAL = "(label - prediction)"

_MSE = f"avg({RESIDUAL} * {RESIDUAL})"
METRICS = {
    "mse": _MSE,
    "rmse": f"sqrt({_MSE})",
    "mae": f"avg(abs({RESIDUAL}))",
    "max_error": f"max(abs({RESIDUAL}))",
    "r2": f"1 - try_divide({_MSE}, {population_variance('label')})",
    "explained_variance": f"1 - try_divide({population_variance(RESIDUAL)}, {population_variance('label')})",
    "mape": f"100 * avg(abs(try_divide({RESIDUAL}, label)))",
}
HIGHER_IS_BETTER = frozenset(
    {"r2", "adjusted_r2", "explained_variance", "accuracy", "f1", "roc_auc"}
)

_ERROR_EXPRESSIONS = {
    "absolute": f"abs({RESIDUAL})",
    "squared": f"{RESIDUAL} * {RESIDUAL}",
    "relative": f"100 * abs(try_divide({RESIDUAL}, label))",
}
_MIN_NORMALITY_SAMPLES = 8


def as_loss(metric: str, value: float | None) -> float:
    """Convert a metric value to a loss (lower is better), treating None as infinite loss."""
    if value is None:
        return float("inf")
    return -value if metric in HIGHER_IS_BETTER else value


def select_scored_rows(
    df: DataFrame, label_col: str, prediction_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Select (`keep_cols`..., label, prediction), dropping rows with any null after numeric conversion."""
    score_exprs = {
        "label": as_number(df, label_col),
        "prediction": as_number(df, prediction_col),
    }
    scored_df = df.selectExpr(*quoted(keep_cols), *aliased(score_exprs))
    return scored_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in quoted(scored_df.columns))
    )


def regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], n_features: int = 1
) -> DataFrame:
    """Compute all `METRICS`, n_rows, adjusted_r2 and has_zero_actual per group in one aggregation.

    R2 and related metrics are null for constant labels, and `mape` excludes zero labels.
    """
    dof = f"count(1) - {n_features + 1}"
    extra_metrics = {
        "adjusted_r2": f"IF({dof} > 0, 1 - (1 - ({METRICS['r2']})) * (count(1) - 1) / ({dof}), NULL)",
        "has_zero_actual": "bool_or(label = 0)",
    }
    return aggregate(
        scored_df, group_cols, {"n_rows": "count(1)"} | METRICS | extra_metrics
    )


def rank_models(
    metrics_df: DataFrame,
    model_col: str,
    group_cols: Sequence[str],
    metric: str = "rmse",
) -> DataFrame:
    """Add `position`, each model's rank by `metric` within its group (1 is best), breaking ties by name."""
    score = F.col(metric)
    order = (
        score.desc_nulls_last()
        if metric in HIGHER_IS_BETTER
        else score.asc_nulls_last()
    )
    ranked_df = row_numbers(
        checkpoint_with_size(metrics_df), group_cols, [order, quote(model_col)]
    )
    return ranked_df.selectExpr(
        *quoted(metrics_df.columns), "int(position) AS position"
    )


def pivot_metrics_by_split(
    metrics_df: DataFrame, model_col: str, split_col: str = "split"
) -> DataFrame:
    """Pivot to one row per model, with `train_<metric>` and `test_<metric>` columns."""
    pivot_exprs = {
        f"{split}_{name}": f"max(IF({quote(split_col)} = {literal(split)}, {quote(name)}, NULL))"
        for split in ("train", "test")
        for name in metrics_df.columns
        if name not in (model_col, split_col)
    }
    return aggregate(metrics_df, [model_col], pivot_exprs)


def residual_summary(
    scored_df: DataFrame, group_cols: Sequence[str], significance: float = 0.05
) -> DataFrame:
    """Summarise each group's residuals and test them for normality with D'Agostino and Pearson's K2."""
    is_testable = (
        f"count(1) >= {_MIN_NORMALITY_SAMPLES} AND {has_multiple_values('residual')}"
    )
    summary_stats = {
        "n_rows": "count(1)",
        "mean": mean("residual"),
        "std": population_std("residual"),
        "min": "min(residual)",
        "max": "max(residual)",
    }
    shape_stats = {
        "n": f"IF({is_testable}, count(1), NULL)",
        "skew": "skewness(residual)",
        "tails": "kurtosis(residual)",
    }
    k2 = f"pow({skewness_score('n', 'skew')}, 2) + pow({kurtosis_score('n', 'tails')}, 2)"
    return (
        aggregate(
            scored_df.selectExpr(*quoted(group_cols), f"{RESIDUAL} AS residual"),
            group_cols,
            summary_stats | shape_stats,
        )
        .selectExpr(*quoted(group_cols), *summary_stats, f"{k2} AS k2")
        .selectExpr("*", "round(exp(-k2 / 2), 12) AS p_value")
        .selectExpr("*", f"p_value >= {literal(significance)} AS is_normal")
    )


def qq_points(
    scored_df: DataFrame, key_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Pair each residual with its theoretical normal quantile for a Q-Q plot (Filliben, 1975)."""
    id_cols = quoted([key_col, *group_cols])
    residuals = checkpoint_with_size(
        scored_df.selectExpr(*id_cols, f"{RESIDUAL} AS residual")
    )
    # Rank from the nearer tail to keep the quantiles symmetric and preserve upper-tail precision.
    tail_rank = "least(position, group_size + 1 - position)"
    tail_prob = f"IF({tail_rank} = 1, -expm1(ln(0.5D) / group_size), ({tail_rank} - 0.3175D) / (group_size + 0.365D))"
    ranked_df = apply_stages(
        row_numbers(residuals, group_cols, ["residual", quote(key_col)]),
        normal_quantile(tail_prob, "_lower"),
    )
    signed_quantile = fast_round("sign(group_size + 1 - 2 * position) * _lower")
    return ranked_df.selectExpr(
        *id_cols, "position", "residual", f"{signed_quantile} AS normal_quantile"
    )


def compare_distributions(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise each group's 'actual' and 'predicted' series, including the endpoints of the identity line."""
    keys = quoted(group_cols)
    stack_expr = stack_rows(
        [("'actual'", "label"), ("'predicted'", "prediction")], ["series", "value"]
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})" if keys else "OVER ()"
    summary_df = Distribution(
        scored_df.selectExpr(*keys, stack_expr), [*group_cols, "series"]
    ).summary({"median": 0.5})
    return summary_df.selectExpr(
        *keys,
        "series",
        "n_values AS n_rows",
        "mean",
        "median",
        "std_pop AS std",
        "min",
        "max",
        f"min(min) {window} AS line_min",
        f"max(max) {window} AS line_max",
    )


def error_values(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each row's absolute, squared and relative error as (`group_cols`..., error_type, value)."""
    stack_expr = stack_rows(
        [(literal(name), expr) for name, expr in _ERROR_EXPRESSIONS.items()],
        ["error_type", "value"],
    )
    return scored_df.selectExpr(*quoted(group_cols), stack_expr).filter(
        "value IS NOT NULL"
    )


def error_summary(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Summarise each error type per group, including exact tail percentiles."""
    keys = [*group_cols, "error_type"]
    summary_df = Distribution(error_values(scored_df, group_cols), keys).summary(
        {"median": 0.5, "p90": 0.9, "p95": 0.95}
    )
    return summary_df.selectExpr(
        *quoted(keys),
        "n_values",
        "mean",
        "median",
        "std_pop AS std",
        "min",
        "max",
        "p90",
        "p95",
    )
