"""Aggregate expressions that are exact on constant input.

Merging partial sums introduces floating-point error of about 1e-16, enough to give a constant column
nonzero variance and invalidate a later division. Comparing min and max detects that case exactly.
"""

from __future__ import annotations

from pricewright.functions.numbers import clamp, finite_or_null


def has_multiple_values(value: str) -> str:
    """Check whether the group has at least two distinct values."""
    return f"(min({value}) < max({value}))"


def mean(value: str) -> str:
    """Compute the arithmetic mean."""
    return f"IF({has_multiple_values(value)}, avg({value}), min({value}))"


def population_variance(value: str) -> str:
    """Compute the population variance, or null if there are no values."""
    return f"CASE WHEN {has_multiple_values(value)} THEN var_pop({value}) WHEN count({value}) > 0 THEN 0D END"


def population_std(value: str) -> str:
    """Compute the population standard deviation (divisor n), or null if there are no values."""
    return f"sqrt({population_variance(value)})"


def sample_std(value: str) -> str:
    """Compute the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return f"CASE WHEN {has_multiple_values(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def pearson(x: str, y: str) -> str:
    """Compute the Pearson correlation, or null if either input is constant. Inputs must be null on the same rows."""
    correlation = finite_or_null(
        f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    )
    return f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {clamp(correlation, '-1D', '1D')}, NULL)"
