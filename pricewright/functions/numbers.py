"""Numeric expressions that return null instead of NaN, infinity or an error."""

from __future__ import annotations

from pricewright.functions.sql import literal

# Values within this tolerance of a bin edge or outlier bound are treated as equal to it.
EDGE_TOLERANCE = 1e-9

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite doubles with null.

    This relies on zero times infinity being NaN. Unlike a conditional, it lets Spark evaluate the value
    once in a separate method, which keeps the generated code for wide tables small enough to compile.
    """
    return f"nanvl(({value}) + 0D * ({value}), NULL)"


def matches_format(text: str, pattern: str) -> str:
    """Check whether text matches a number or date regex. A cheap string comparison filters out words first."""
    return f"({text} < ':' AND {text} RLIKE {literal(pattern)})"


def parse_number(text: str) -> str:
    """Parse a decimal string as a finite double, or null if invalid. Stricter than a cast, which reads '52d' as 52."""
    return finite_or_null(
        f"try_cast(IF({matches_format(text, _DECIMAL_NUMBER)}, {text}, NULL) AS DOUBLE)"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null for a zero denominator or a non-finite result."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def clamp(value: str, lower: str, upper: str) -> str:
    """Clamp the value to [lower, upper]. Unlike `least` and `greatest`, this preserves nulls."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def is_out_of_bounds(value: str, lower: str, upper: str) -> str:
    """Check whether the value is outside the bounds by more than the floating-point tolerance."""
    tolerance = literal(EDGE_TOLERANCE)
    return f"({value} < {lower} - {tolerance} OR {value} > {upper} + {tolerance})"


def fast_round(value: str, digits: int = 9) -> str:
    """Round a double in floating point, which is far cheaper per row than Spark's decimal `round`."""
    factor = literal(10.0**digits)
    precision_limit = literal(2.0**53 / 10**digits)
    return f"IF(abs({value}) < {precision_limit}, rint(({value}) * {factor}) / {factor} + 0D, {value})"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage to two decimal places using half-even rounding."""
    return f"bround(try_divide(100D * {numerator}, {denominator}), 2)"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Compute the zero-based bin index in [low, high]. The last bin is closed; a zero-width range gives bin 0."""
    offset = f"coalesce(try_divide({n_bins} * ({value} - {low}), {high} - {low}), 0D)"
    return f"IF({value} IS NULL, NULL, int(least({n_bins - 1}, floor({offset} + {literal(EDGE_TOLERANCE)}))))"
