"""Tail probabilities of the F, t and chi-squared distributions, for any sample size."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

# Above this shape the beta function suffers catastrophic cancellation, while its gamma limit is exact up to rounding.
_LARGE_SHAPE = 1e5
_MAX_TERMS = 10_000


def f_tail(value: float, df_model: int, df_resid: int) -> float:
    """Return P(F > value), or NaN if it is undefined."""
    if math.isnan(value) or df_model <= 0 or df_resid <= 0:
        return math.nan
    if value <= 0 or math.isinf(value):
        return float(value <= 0)
    a = df_resid / 2
    b = df_model / 2
    odds = value * df_model / df_resid
    if a > _LARGE_SHAPE:
        return _upper_gamma(b, (a + (b - 1) / 2) * math.log1p(odds))
    if odds > (b + 1) / (a + 1):
        return _lower_beta(a, b, 1 / (1 + odds), odds / (1 + odds))
    return 1 - _lower_beta(b, a, odds / (1 + odds), 1 / (1 + odds))


def t_two_sided(value: float, df: int) -> float:
    """Return P(|T| > |value|) under Student's t distribution."""
    return f_tail(float(value) * float(value), 1, df)


@lru_cache(maxsize=256)
def t_critical(alpha: float, df: int) -> float:
    """Return the two-sided critical t value at significance level ``alpha``."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie between 0 and 1, not {alpha}")
    if df <= 0:
        return math.nan
    low, high = 0.0, 2.0
    while t_two_sided(high, df) > alpha:
        low, high = high, high * 2
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if t_two_sided(middle, df) > alpha else (low, middle)
    return high


def chi2_tail(value: float, df: int) -> float:
    """Return P(chi-squared > value), or NaN if it is undefined."""
    return math.nan if math.isnan(value) or df <= 0 else _upper_gamma(df / 2, value / 2)


def _lower_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularized incomplete beta function at ``x`` (DLMF 8.17.22)."""
    if x == 0:
        return 0.0

    def get_term(k: int) -> tuple[float, float]:
        m = k // 2
        numerator = -(a + m) * (a + b + m) if k % 2 else m * (b - m)
        return numerator * x / ((a + k - 1) * (a + k)), 1.0

    log_prefactor = (
        math.lgamma(a + b)
        - math.lgamma(a)
        - math.lgamma(b)
        + a * math.log(x)
        + b * math.log(one_minus_x)
    )
    return math.exp(log_prefactor) / (a * _continued_fraction(1.0, get_term))


def _upper_gamma(a: float, x: float) -> float:
    """Evaluate the regularized upper incomplete gamma function (DLMF 8.7.1 and 8.9.2)."""
    if x <= 0 or math.isinf(x):
        return float(x <= 0)
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x > a + 1:
        return prefactor / _continued_fraction(
            x + 1 - a, lambda k: (k * (a - k), x + 2 * k + 1 - a)
        )
    total = term = 1 / a
    for k in range(1, _MAX_TERMS):
        term *= x / (a + k)
        total += term
        if term < total * 1e-17:
            break
    return 1 - prefactor * total


def _continued_fraction(
    b0: float, get_term: Callable[[int], tuple[float, float]]
) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method. ``get_term(k)`` returns ``(ak, bk)``."""
    value = b0
    numerator_ratio = b0
    denominator_ratio = 0.0
    for k in range(1, _MAX_TERMS):
        a, b = get_term(k)
        numerator_ratio = (b + a / numerator_ratio) or 1e-300
        denominator_ratio = 1 / ((b + a * denominator_ratio) or 1e-300)
        value *= numerator_ratio * denominator_ratio
        if abs(numerator_ratio * denominator_ratio - 1) < 1e-15:
            break
    return value
