"""Tail probabilities and quantiles of the normal, Student t, F and chi-square distributions."""

import math
from collections.abc import Callable, Iterator
from itertools import count
from statistics import NormalDist

from pyspark.sql import DataFrame

from ogive.functions.sql import constant, quoted

MIN_P_VALUE = 1e-12

# Above this many degrees of freedom, the t distribution uses a normal approximation with error below 1e-12.
_LARGE_DEGREES_OF_FREEDOM = 1e6

# Rational approximations of the normal quantile (Wichura 1988, algorithm AS 241): eight numerator and
# eight denominator coefficients in ascending powers, for the centre, the tails and the far tails.
_NORMAL_QUANTILE_COEFFICIENTS = (
    (
        3.3871328727963665,
        133.14166789178438,
        1971.5909503065513,
        13731.69376550946,
        45921.95393154987,
        67265.7709270087,
        33430.57558358813,
        2509.0809287301227,
        1.0,
        42.31333070160091,
        687.1870074920579,
        5394.196021424751,
        21213.794301586597,
        39307.89580009271,
        28729.085735721943,
        5226.495278852854,
    ),
    (
        1.4234371107496835,
        4.630337846156546,
        5.769497221460691,
        3.6478483247632045,
        1.2704582524523684,
        0.2417807251774506,
        0.022723844989269184,
        0.0007745450142783414,
        1.0,
        2.053191626637759,
        1.6763848301838038,
        0.6897673349851,
        0.14810397642748008,
        0.015198666563616457,
        0.0005475938084995345,
        1.0507500716444169e-09,
    ),
    (
        6.657904643501103,
        5.463784911164114,
        1.7848265399172913,
        0.29656057182850487,
        0.026532189526576124,
        0.0012426609473880784,
        2.7115555687434876e-05,
        2.0103343992922881e-07,
        1.0,
        0.599832206555888,
        0.1369298809227358,
        0.014875361290850615,
        0.0007868691311456133,
        1.8463183175100548e-05,
        1.421511758316446e-07,
        2.0442631033899397e-15,
    ),
)


def with_normal_quantile(df: DataFrame, probability: str, output_col: str) -> DataFrame:
    """Add the standard normal quantile of an expression that lies strictly between 0 and 1."""

    def polynomial_sql(polynomial_index: int) -> str:
        terms = [f"_table[{8 * polynomial_index + power}]" for power in range(8)]
        return "(" + " + _x * (".join(terms) + ")" * len(terms)

    tail_depth = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    region = (
        "CASE WHEN abs(_offset) <= 0.425D THEN 0 WHEN _depth <= 5 THEN 1 ELSE 2 END"
    )
    x = "CASE _region WHEN 0 THEN 0.180625D - _offset * _offset WHEN 1 THEN _depth - 1.6D ELSE _depth - 5 END"
    quantile = f"IF(_region = 0, _offset, signum(_offset)) * {polynomial_sql(0)} / {polynomial_sql(1)}"
    return (
        df.selectExpr(
            "*", f"{probability} - 0.5D AS _offset", f"{tail_depth} AS _depth"
        )
        .selectExpr("*", f"{region} AS _region")
        .selectExpr(
            "*",
            f"{x} AS _x",
            f"{constant(_NORMAL_QUANTILE_COEFFICIENTS, 'array<array<double>>')}[_region] AS _table",
        )
        .selectExpr(*map(quoted, df.columns), f"{quantile} AS {quoted(output_col)}")
    )


def clip_p_value(p_value: float) -> float:
    """Return the p-value for reporting, with values below ``MIN_P_VALUE`` set to 0."""
    return 0.0 if p_value < MIN_P_VALUE else p_value


def two_sided_p_value(statistic: float, dof: float | None = None) -> float:
    """Return the two-sided p-value under Student's t, or under the normal distribution if ``dof`` is None."""
    if math.isnan(statistic) or (dof is not None and dof <= 0):
        return math.nan
    if dof is None:
        return math.erfc(abs(statistic) / math.sqrt(2))
    if dof > _LARGE_DEGREES_OF_FREEDOM:
        return two_sided_p_value(
            math.sqrt((dof - 0.5) * math.log1p(statistic * statistic / dof))
        )
    return f_survival(statistic * statistic, 1, dof)


def critical_value(confidence_level: float, dof: float | None = None) -> float:
    """Return the two-sided critical value of Student's t, or of the normal distribution if ``dof`` is None."""
    if dof is None:
        return NormalDist().inv_cdf((1 + confidence_level) / 2)
    return (
        _inverse_survival(lambda t: two_sided_p_value(t, dof), 1 - confidence_level)
        if dof > 0
        else math.nan
    )


def f_survival(statistic: float, numerator_dof: float, denominator_dof: float) -> float:
    """Return the upper-tail probability of the F distribution."""
    if math.isnan(statistic) or min(numerator_dof, denominator_dof) <= 0:
        return math.nan
    if statistic <= 0 or math.isinf(statistic):
        return float(statistic <= 0)
    odds = statistic * numerator_dof / denominator_dof
    a = denominator_dof / 2
    b = numerator_dof / 2
    x = 1 / (1 + odds)
    one_minus_x = odds / (1 + odds)
    if x < (a + 1) / (a + b + 2):
        return _incomplete_beta(a, b, x, one_minus_x)
    return 1 - _incomplete_beta(b, a, one_minus_x, x)


def chi_square_survival(statistic: float, dof: float) -> float:
    """Return the upper-tail probability of the chi-square distribution (Abramowitz and Stegun 6.5.29 and 6.5.31)."""
    if statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return prefactor / _continued_fraction(
            x + 1 - a, ((i * (a - i), x + 2 * i + 1 - a) for i in count(1))
        )
    term = total = 1 / a
    while term > total * 1e-17:
        a += 1
        term *= x / a
        total += term
    return 1 - prefactor * total


def chi_square_quantile(probability: float, dof: float) -> float:
    """Return the quantile (inverse CDF) of the chi-square distribution."""
    return _inverse_survival(lambda x: chi_square_survival(x, dof), 1 - probability)


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularized incomplete beta function (Abramowitz and Stegun 26.5.8)."""

    def iter_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return (
        math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta)
        / a
        / _continued_fraction(1.0, iter_terms())
    )


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value = b0
    c = b0
    d = 0.0
    for numerator, denominator in terms:
        c = (denominator + numerator / c) or 1e-300
        d = 1 / ((denominator + numerator * d) or 1e-300)
        value *= c * d
        if not abs(c * d - 1) > 1e-15:
            break
    return value


def _inverse_survival(
    survival_fn: Callable[[float], float], probability: float
) -> float:
    """Solve ``survival_fn(x) = probability`` by bisection. The function must be decreasing."""
    low, high = 0.0, 1.0
    while survival_fn(high) > probability:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if survival_fn(middle) > probability else (low, middle)
        )
    return high
