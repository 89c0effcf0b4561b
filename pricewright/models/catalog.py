"""Registry of estimators by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pricewright.models.adaboost import AdaBoost
from pricewright.models.base import Estimator
from pricewright.models.linear import ElasticNet, Lasso, LeastSquares, Ridge
from pricewright.models.neighbours import NearestNeighbours
from pricewright.models.neural import NeuralNetwork
from pricewright.models.support_vector import SupportVectorRegression
from pricewright.models.trees import (
    DecisionTree,
    GradientBoosting,
    LightGBMStyle,
    RandomForest,
    XGBoostStyle,
)
from pricewright.operators.steps import require_choice

REGRESSORS: Mapping[str, Estimator] = {
    "linear": LeastSquares(),
    "ridge": Ridge(),
    "lasso": Lasso(),
    "elastic_net": ElasticNet(),
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "gradient_boosting": GradientBoosting(),
    "adaboost": AdaBoost(),
    "knn": NearestNeighbours(),
    "svr": SupportVectorRegression(),
    "mlp": NeuralNetwork(),
    # These use MLlib boosting with each library's typical tree size and learning rate, not the libraries themselves.
    "xgboost": XGBoostStyle(),
    "lightgbm": LightGBMStyle(),
    "catboost": GradientBoosting(max_depth=6),
}


def select_estimators(
    names: Iterable[str], catalog: Mapping[str, Estimator] = REGRESSORS
) -> dict[str, Estimator]:
    """Return the named estimators in the requested order. Raise ValueError for an unknown name."""
    selected = {}
    for name in names:
        require_choice("model", name, catalog)
        selected[name] = catalog[name]
    return selected
