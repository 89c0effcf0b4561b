"""Parse a modeling plan, resolving its free-form names to estimators and metrics."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace

from pricewright.models.base import Estimator
from pricewright.models.catalog import REGRESSORS
from pricewright.models.classifiers import (
    GradientBoostingClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pricewright.plans.documents import DEFAULT_PLANS, Plan, read_plan
from pricewright.tuning.search import GridSearched
from pricewright.tuning.spaces import Grid

# A model type resolves to the first key that is a substring of its normalized (lowercase alphanumeric) name.
_REGRESSORS = {
    "randomforest": ("RandomForest", REGRESSORS["random_forest"]),
    "xgb": ("XGBoost", REGRESSORS["xgboost"]),
    "lightgbm": ("LightGBM", REGRESSORS["lightgbm"]),
    "lgbm": ("LightGBM", REGRESSORS["lightgbm"]),
    "catboost": ("CatBoost", REGRESSORS["catboost"]),
    "gradient": ("GradientBoosting", REGRESSORS["gradient_boosting"]),
    "adaboost": ("AdaBoost", REGRESSORS["adaboost"]),
    "decisiontree": ("DecisionTree", REGRESSORS["decision_tree"]),
    "supportvector": ("SVR", REGRESSORS["svr"]),
    "svr": ("SVR", REGRESSORS["svr"]),
    "neighbo": ("KNeighbors", REGRESSORS["knn"]),
    "knn": ("KNeighbors", REGRESSORS["knn"]),
    "mlp": ("MLP", REGRESSORS["mlp"]),
    "neural": ("MLP", REGRESSORS["mlp"]),
    "ridge": ("Ridge", REGRESSORS["ridge"]),
    "lasso": ("Lasso", REGRESSORS["lasso"]),
    "elasticnet": ("ElasticNet", REGRESSORS["elastic_net"]),
    "linear": ("LinearRegression", REGRESSORS["linear"]),
}
_CLASSIFIERS = {
    "randomforest": ("RandomForest", RandomForestClassifier()),
    "xgb": ("GradientBoosting", GradientBoostingClassifier()),
    "gradient": ("GradientBoosting", GradientBoostingClassifier()),
    "logistic": ("LogisticRegression", LogisticRegression()),
}
# Metric names use the same substring matching.
_REGRESSION_METRICS = {
    "rmse": "rmse",
    "rootmeansquared": "rmse",
    "mse": "mse",
    "meansquared": "mse",
    "mape": "mape",
    "percentage": "mape",
    "mae": "mae",
    "meanabsolute": "mae",
    "r2": "r2",
    "rsquared": "r2",
}
_CLASSIFICATION_METRICS = {"accuracy": "accuracy", "f1": "f1", "auc": "roc_auc"}
# Hyperparameter names used by other libraries. Under squared error, a leaf's hessian weight equals its row count.
_PARAM_ALIASES = {
    "min_child_weight": "min_samples_leaf",
    "min_child_samples": "min_samples_leaf",
    "colsample_bynode": "max_features",
    "n_neighbors": "k",
    "C": "cost",
}

_DEFAULT_CLASSIFICATION_PLAN = {
    **DEFAULT_PLANS["modeling"],
    "model_types": ["LogisticRegression", "RandomForestClassifier"],
    "evaluation_metrics": ["accuracy", "f1"],
}


@dataclass(frozen=True)
class ModelingPlan:
    """A parsed modeling plan: `estimators` by name, evaluation `metrics` and `ignored` entries.

    The first metric is used for model selection. `document` is the input plan with defaults applied.
    """

    estimators: Mapping[str, Estimator]
    metrics: Sequence[str]
    ignored: Sequence[str]
    document: Plan

    @classmethod
    def read(cls, plan: str | Plan | None, classification: bool) -> ModelingPlan:
        """Parse a plan, raising ValueError if none of its model types is supported for the target type."""
        defaults = (
            _DEFAULT_CLASSIFICATION_PLAN
            if classification
            else DEFAULT_PLANS["modeling"]
        )
        models = _CLASSIFIERS if classification else _REGRESSORS
        metrics = _CLASSIFICATION_METRICS if classification else _REGRESSION_METRICS
        plan = read_plan(plan, defaults)
        model_matches = {
            name: _match_name(name, models) for name in plan["model_types"]
        }
        estimators = dict(filter(None, model_matches.values()))
        if not estimators:
            raise ValueError(
                f"None of the model types {plan['model_types']} is known for this target"
            )
        metric_matches = {
            name: _match_name(name, metrics) for name in plan["evaluation_metrics"]
        }
        selected_metrics = (
            list(dict.fromkeys(filter(None, metric_matches.values())))
            or defaults["evaluation_metrics"]
        )
        ignored = [
            name
            for name, match in (model_matches | metric_matches).items()
            if match is None
        ]

        for raw_name, ranges in _as_mapping(plan["hyperparameter_ranges"]).items():
            name, estimator = _match_name(raw_name, models) or (None, None)
            if name in estimators:
                canonical_names = {
                    parameter: _PARAM_ALIASES.get(parameter, parameter)
                    for parameter in _as_mapping(ranges)
                }
                grid = _filter_param_grid(
                    {
                        canonical: ranges[parameter]
                        for parameter, canonical in canonical_names.items()
                    },
                    estimator,
                )
                ignored += [
                    f"{raw_name}.{parameter}"
                    for parameter, canonical in canonical_names.items()
                    if canonical not in grid
                ]
                estimators[name] = _apply_param_grid(
                    estimator,
                    grid,
                    "accuracy" if classification else selected_metrics[0],
                )
        return cls(estimators, selected_metrics, ignored, plan)


def _apply_param_grid(estimator: Estimator, grid: Grid, metric: str) -> Estimator:
    """Wrap the estimator in a grid search, or set its parameters directly if there is only one combination."""
    if any(len(values) > 1 for values in grid.values()):
        return GridSearched(estimator, grid, metric)
    return replace(
        estimator, **{parameter: values[0] for parameter, values in grid.items()}
    )


def _as_mapping(value: object) -> Mapping:
    return value if isinstance(value, Mapping) else {}


def _filter_param_grid(grid: Mapping[str, object], estimator: Estimator) -> Grid:
    supported_params = {field.name for field in fields(estimator)}
    return {
        name: values
        for name, values in grid.items()
        if name in supported_params and values and isinstance(values, list)
    }


def _match_name[Meaning](name: str, lookup: Mapping[str, Meaning]) -> Meaning | None:
    normalized_name = re.sub(r"[^a-z0-9]", "", name.lower())
    return next(
        (value for substring, value in lookup.items() if substring in normalized_name),
        None,
    )
