"""Feature scaling for numeric columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions.columns import as_number
from pricewright.functions.sql import literal
from pricewright.operators.distributions import compute_column_quantiles
from pricewright.operators.frames import Stage
from pricewright.operators.steps import FittedStep, require_choice
from pricewright.operators.summaries import Summary, summarize

METHODS = ("standard", "minmax", "robust")


@dataclass(frozen=True)
class Scaler(FittedStep):
    """Scales each column as (value - centre) / divisor."""

    centres: Mapping[str, float]
    divisors: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        method: str = "standard",
        summaries: Mapping[str, Summary] | None = None,
    ) -> Scaler:
        """Fit using the mean and population standard deviation ('standard'), minimum and range ('minmax'),
        or median and interquartile range ('robust').

        A divisor of 0 is replaced with 1. Pass precomputed `summaries` to skip the pass that computes them.
        """
        require_choice("method", method, METHODS)
        if method == "robust":
            quartiles = compute_column_quantiles(df, columns, [0.25, 0.5, 0.75])
            scale_params = {
                column: (median, q3 - q1)
                for column, (q1, median, q3) in quartiles.items()
            }
        else:
            scale_params = {
                column: (
                    (s.mean, s.population_std)
                    if method == "standard"
                    else (s.min, s.max - s.min)
                )
                for column, s in (summaries or summarize(df, columns)).items()
                if s.n_values
            }
        scale_params = {
            column: scale_params.get(column, (0.0, 1.0)) for column in columns
        }
        return cls(
            {column: centre for column, (centre, _) in scale_params.items()},
            {column: divisor or 1.0 for column, (_, divisor) in scale_params.items()},
        )

    def scaled(self, column: str, value: str) -> str:
        """Return an expression that scales `value` with the column's fitted parameters."""
        return f"({value} - {literal(self.centres[column])}) / {literal(self.divisors[column])}"

    def expressions(self, df: DataFrame) -> Stage:
        return {
            column: self.scaled(column, as_number(df, column))
            for column in self.centres
        }
