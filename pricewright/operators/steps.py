"""Transformations that are fitted on one DataFrame and can be applied to any other."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame

from pricewright.operators.frames import Stage, with_expressions


def require_choice(setting: str, value: object, choices: Iterable[str]) -> None:
    """Raise a ValueError that lists the choices if `value` is not among them."""
    allowed = list(choices)
    if value not in allowed:
        raise ValueError(
            f"{setting} must be one of {', '.join(allowed)}, not {value!r}"
        )


class FittedStep(ABC):
    """A row-wise transformation with precomputed parameters, so it needs no shuffle and supports streaming."""

    @abstractmethod
    def expressions(self, df: DataFrame) -> Stage:
        """Return the expressions for the columns that this step adds or replaces in `df`."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the step."""
        return with_expressions(df, self.expressions(df))
