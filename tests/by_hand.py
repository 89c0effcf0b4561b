"""In-memory reference implementations of the model computations, used to derive expected test results."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from pricewright.queries.inputs import LAPTOP_CATEGORICAL_COLUMNS, SPECS
from tests.support import load


class Offers(NamedTuple):
    """Offers that have a price, sorted by id, with features standardised using training set statistics."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    trains: np.ndarray


def standardise(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    mean = train_df.mean().fillna(0)
    std = train_df.fillna(mean).std(ddof=0)
    return (
        ((df.fillna(mean) - mean) / std.where(std > 1e-12, 1.0))
        .to_numpy(float)
        .round(14)
    )


def offers(
    data_dir: str, hold_out: bool = True, columns: Sequence[str] = SPECS
) -> Offers:
    df = load(data_dir, "offers").dropna(subset="final_price").sort_values("offer_id")
    train_mask = (df.offer_id % 5 != 0).to_numpy() | (not hold_out)
    features = df[list(columns)].astype(float)
    return Offers(
        df.offer_id.to_numpy(),
        standardise(features, features[train_mask]),
        df.final_price.to_numpy(),
        train_mask,
    )


def ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Fit a ridge regression and return the coefficients followed by the intercept."""
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.append(y - y.mean(), np.zeros(x.shape[1])), rcond=1e-10
    )[0]
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def elastic_net(
    x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float, sweeps: int = 200
) -> np.ndarray:
    """Fit an elastic net to the rows by coordinate descent and return the coefficients followed by the intercept."""
    centred = x - x.mean(axis=0)
    residual = y - y.mean()
    weights = np.zeros(x.shape[1])
    for _ in range(sweeps):
        for j, column in enumerate(centred.T):
            residual += column * weights[j]
            covariance = column @ residual / len(y)
            curvature = column.var() + alpha * (1 - l1_ratio)
            weights[j] = (
                np.sign(covariance)
                * max(abs(covariance) - alpha * l1_ratio, 0)
                / (curvature or 1)
            )
            residual -= column * weights[j]
    return np.append(weights, y.mean() - x.mean(axis=0) @ weights)


def predict(model: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ model[:-1] + model[-1]


def mse(model: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean((y - predict(model, x)) ** 2))


def predict_request_prices(
    data_dir: str, requests: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Add `predicted_price` to the requests, using a ridge model fitted on the full catalogue."""
    laptops = load(data_dir, "laptops").dropna(subset="price")
    requests = load(data_dir, "new_laptops") if requests is None else requests

    def build_features(df: pd.DataFrame) -> np.ndarray:
        blocks = [
            standardise(df[["inches"]].astype(float), laptops[["inches"]].astype(float))
        ]
        for column in LAPTOP_CATEGORICAL_COLUMNS:
            train_values = laptops[column].dropna()
            blocks += [
                df[column].fillna(train_values.mode()[0]).eq(value).to_numpy(float)
                for value in train_values.unique()
            ]
        return np.column_stack(blocks)

    model = ridge(build_features(laptops), laptops.price.to_numpy())
    return requests.assign(predicted_price=predict(model, build_features(requests)))
