"""Normality test statistics computed from sample size, uncorrected skewness and Pearson kurtosis (3 if normal).

Under normality, both asymptotically follow a chi-squared distribution with two degrees of freedom.
"""

from __future__ import annotations

import math

from tierfit.numerics.arrays import safe_divide


def jarque_bera(n: int, skew: float, kurtosis: float) -> float:
    """Return the Jarque-Bera (1980) test statistic."""
    return n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)


def omnibus(n: int, skew: float, kurtosis: float) -> float:
    """Return the K-squared statistic of D'Agostino, Belanger and D'Agostino (1990), or NaN if ``n < 8``."""
    return (
        _skew_score(n, skew) ** 2 + _kurtosis_score(n, kurtosis) ** 2
        if n >= 8
        else math.nan
    )


def _skew_score(n: int, skew: float) -> float:
    standardized = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Excess kurtosis of the sample skewness. Integer arithmetic avoids cancellation as it approaches 0.
    divisor = (n - 2) * (n + 5) * (n + 7) * (n + 9)
    excess_kurtosis = (
        3 * ((n * n + 27 * n - 70) * (n + 1) * (n + 3) - divisor) / divisor
    )
    w2_minus_one = excess_kurtosis / (1 + math.sqrt(1 + excess_kurtosis / 2))
    return math.asinh(standardized * math.sqrt(w2_minus_one / 2)) / math.sqrt(
        math.log1p(w2_minus_one) / 2
    )


def _kurtosis_score(n: int, kurtosis: float) -> float:
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardized = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    cube_root = math.cbrt(
        safe_divide(1 - 2 / shape, 1 + standardized * math.sqrt(2 / (shape - 4)))
    )
    return (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))
