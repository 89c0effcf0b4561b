"""Analysis of hyperparameter search trial history.

A history has one row per trial: trial_id, search_id, model_name, method, a `params` struct, and
`train_scores` and `test_scores`, which hold a negated error per fold. A trial is successful if its test
scores are present and all finite. Errors are compared at six decimal places, so floating-point noise
does not break ties.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.evaluation.regression import HIGHER_IS_BETTER
from pricewright.functions.numbers import finite_or_null
from pricewright.functions.sql import literal, quote, stack_rows
from pricewright.operators.frames import aggregate
from pricewright.operators.lookup import join_lookup
from pricewright.operators.ranking import add_running_totals, get_top_n_per_group
from pricewright.runtime import checkpoint_with_size
from pricewright.tuning.search import Search


def build_trial_history(
    searches_by_model: Mapping[str, Mapping[str, Search]],
) -> DataFrame:
    """Combine the searches run by `tune_models` into a trial history for the functions in this module."""
    trial_dfs, trial_offset = [], 0
    searches = (
        (model, method, search)
        for model, by_method in searches_by_model.items()
        for method, search in by_method.items()
    )
    for search_id, (model, method, search) in enumerate(searches, 1):
        sign = "+" if search.validation.metric in HIGHER_IS_BETTER else "-"
        trial_dfs.append(
            search.results().selectExpr(
                f"trial_no + {literal(trial_offset)} AS trial_id",
                f"{literal(search_id)} AS search_id",
                f"{literal(model)} AS model_name",
                f"{literal(method)} AS method",
                "params",
                f"transform(train_scores, score -> {sign}score) AS train_scores",
                f"transform(cv_scores, score -> {sign}score) AS test_scores",
            )
        )
        trial_offset += len(search.trials)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), trial_dfs)


def rank_trials(history: DataFrame) -> DataFrame:
    """Return each trial's errors and `position` within its search. Ties share the lowest rank; failures rank last."""
    errors = history.selectExpr(
        "*",
        f"{_mean_error_expr('test_scores')} AS test_error",
        f"{_mean_error_expr('train_scores')} AS train_error",
    )
    trials = errors.selectExpr(
        "trial_id",
        "search_id",
        "test_error",
        f"{_stddev_expr('test_scores', 'test_error')} AS test_std",
        "train_error",
        f"{_stddev_expr('train_scores', 'train_error')} AS train_std",
        "round(test_error, 6) AS level",
    )
    tie_groups = checkpoint_with_size(
        aggregate(
            trials,
            ["search_id", "level"],
            {"n": "count(1)", "first_trial": "min(trial_id)"},
        )
    )
    ranks = add_running_totals(
        tie_groups, ["search_id"], [F.col("level").asc_nulls_last()], ["n"]
    )
    return join_lookup(
        trials, checkpoint_with_size(ranks), ["search_id", "level"]
    ).selectExpr(
        *trials.columns[:-1],
        "n_before + 1 AS position",
        "level IS NOT NULL AND n_before = 0 AND trial_id = first_trial AS is_best",
    )


def parameter_effects(history: DataFrame, n_values: int = 10) -> DataFrame:
    """Return the `n_values` values with the lowest mean error for each search and tuned parameter.

    For a tuned parameter, null counts as a distinct value: for a tree it means no depth limit.
    """
    fields = history.schema["params"].dataType.names
    param_exprs = [
        (literal(field), f"try_cast(params.{quote(field)} AS DOUBLE)")
        for field in fields
    ]
    param_values = (
        _successful_trials(history)
        .filter("params IS NOT NULL")
        .selectExpr(
            "search_id", "error", stack_rows(param_exprs, ["param_name", "param_value"])
        )
    )
    group_keys = ["search_id", "param_name"]
    effects = aggregate(
        param_values,
        [*group_keys, "param_value"],
        {"n_trials": "count(1)", "mean_error": "avg(error)"},
    )
    # Keep at least two values to distinguish a parameter that was never set from one whose best value is null.
    top_values = get_top_n_per_group(
        effects,
        group_keys,
        "round(mean_error, 6), param_value NULLS LAST",
        max(n_values, 2),
    )
    return (
        top_values.selectExpr(
            "*",
            "count(param_value) OVER (PARTITION BY search_id, param_name) > 0 AS was_set",
        )
        .filter(f"was_set AND position <= {n_values}")
        .selectExpr(*group_keys, "position", "param_value", "n_trials", "mean_error")
    )


def parameter_interaction(
    history: DataFrame, row_param: str, column_param: str
) -> DataFrame:
    """Return heatmap data per model: the mean error for each evaluated combination of two parameters.

    Only trials that set `row_param` are included. `column_param` is cast to string, with 'None' where unset.
    """
    param_values = _successful_trials(history).selectExpr(
        "model_name",
        f"params.{quote(row_param)} AS {quote(row_param)}",
        f"coalesce(string(params.{quote(column_param)}), 'None') AS {quote(column_param)}",
        "error",
    )
    aggregations = {"n_trials": "count(1)", "mean_error": "avg(error)"}
    return aggregate(
        param_values.filter(f"{quote(row_param)} IS NOT NULL"),
        ["model_name", row_param, column_param],
        aggregations,
    )


def compare_methods(history: DataFrame) -> DataFrame:
    """Return the best trial per model and method. `is_kept` flags grid search, falling back to random search."""
    aggregations = {
        "n_trials": "count(1)",
        "best": "min_by(struct(trial_id, error, params), struct(round(error, 6), trial_id))",
    }
    window_spec = (
        "PARTITION BY model_name, IF(method IN ('grid', 'random'), NULL, method)"
    )
    return aggregate(
        _successful_trials(history), ["model_name", "method"], aggregations
    ).selectExpr(
        "model_name",
        "method",
        "n_trials",
        "best.trial_id AS best_trial_id",
        "best.error AS best_error",
        "best.params.*",
        f"method = 'grid' OR (method = 'random' AND count(1) OVER ({window_spec}) = 1) AS is_kept",
    )


def _successful_trials(history: DataFrame) -> DataFrame:
    return history.selectExpr(
        "*", f"{_mean_error_expr('test_scores')} AS error"
    ).filter("error IS NOT NULL")


def _mean_error_expr(scores: str) -> str:
    """Build a SQL expression for the negated mean score. Any null, NaN or infinite score makes the result null."""
    return finite_or_null(
        f"try_divide(aggregate({scores}, 0D, (so_far, score) -> so_far - score), array_size({scores}))"
    )


def _stddev_expr(scores: str, mean_error: str) -> str:
    sum_of_squares = f"aggregate({scores}, 0D, (so_far, score) -> so_far + pow(score + {mean_error}, 2))"
    return f"sqrt(try_divide({sum_of_squares}, array_size({scores})))"
