"""SQL expressions for the standard normal quantile function and normality test statistics."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pricewright.functions.sql import literal

# Numerator and denominator coefficients, highest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The percentage points of the normal distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def two_sided_z(confidence: float) -> float:
    """Return the two-sided critical z-value for the given confidence level."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie strictly between 0 and 1")
    return NormalDist().inv_cdf((1 + confidence) / 2)


def normal_quantile(probability: str, output_col: str) -> list[dict[str, str]]:
    """Build successive projections that compute the standard normal quantile of `probability` as `output_col`.

    A single expression would repeat its argument fifty times and be too large to compile.
    """

    def build_piecewise(centre: str, tail: str, far_tail: str) -> str:
        return f"CASE WHEN abs(_offset) <= 0.425D THEN {centre} WHEN _depth <= 5 THEN {tail} ELSE {far_tail} END"

    tail_exprs = (
        f"sign(_offset) * {_rational(coefficients, '_x')}"
        for coefficients in (_TAIL_COEFFICIENTS, _FAR_TAIL_COEFFICIENTS)
    )
    return [
        {
            "_offset": f"({probability}) - 0.5D",
            "_depth": f"sqrt(-ln(least({probability}, 1 - ({probability}))))",
        },
        {
            "_x": build_piecewise(
                "0.180625D - _offset * _offset", "_depth - 1.6D", "_depth - 5D"
            )
        },
        {
            output_col: build_piecewise(
                f"_offset * {_rational(_CENTRAL_COEFFICIENTS, '_x')}", *tail_exprs
            )
        },
    ]


def skewness_score(count: str, skewness: str) -> str:
    """Compute D'Agostino's (1970) z-score for population skewness. Requires at least 8 values."""
    n = f"double({count})"
    scaled_skewness = f"({skewness} * sqrt(({n} + 1) * ({n} + 3) / (6 * ({n} - 2))))"
    beta2 = (
        f"(3 * ({n} * {n} + 27 * {n} - 70) * ({n} + 1) * ({n} + 3)"
        f" / (({n} - 2) * ({n} + 5) * ({n} + 7) * ({n} + 9)))"
    )
    w2_minus_one = f"(sqrt(2 * ({beta2} - 1)) - 2)"
    return f"(asinh({scaled_skewness} * sqrt({w2_minus_one} / 2)) / sqrt(log1p({w2_minus_one}) / 2))"


def kurtosis_score(count: str, excess_kurtosis: str) -> str:
    """Compute Anscombe and Glynn's (1983) z-score for population excess kurtosis."""
    n = f"double({count})"
    variance = f"(24 * {n} * ({n} - 2) * ({n} - 3) / (pow({n} + 1, 2) * ({n} + 3) * ({n} + 5)))"
    standardised = f"(({excess_kurtosis} + 6 / ({n} + 1)) / sqrt({variance}))"
    skew = (
        f"(6 * ({n} * {n} - 5 * {n} + 2) / (({n} + 7) * ({n} + 9))"
        f" * sqrt(6 * ({n} + 3) * ({n} + 5) / ({n} * ({n} - 2) * ({n} - 3))))"
    )
    dof = f"(6 + 8 / {skew} * (2 / {skew} + sqrt(1 + 4 / pow({skew}, 2))))"
    cube_root = (
        f"cbrt(try_divide(1 - 2 / {dof}, 1 + {standardised} * sqrt(2 / ({dof} - 4))))"
    )
    return f"((1 - 2 / (9 * {dof}) - {cube_root}) / sqrt(2 / (9 * {dof})))"


def _rational(coefficients: tuple[Sequence[float], Sequence[float]], x: str) -> str:
    numerator, denominator = (
        _polynomial(poly_coefficients, x) for poly_coefficients in coefficients
    )
    return f"({numerator} / {denominator})"


def _polynomial(coefficients: Sequence[float], x: str) -> str:
    expr = literal(coefficients[0])
    for coefficient in coefficients[1:]:
        expr = f"({expr} * {x} + {literal(coefficient)})"
    return expr
