"""The lasso regularization path, computed from moments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from tierfit.numerics.least_squares import Fit, least_squares
from tierfit.numerics.moments import Moments

_MAX_SWEEPS = 10_000


def penalty_grid(
    moments: Moments, features: Sequence[str], target: str, steps: int, floor: float
) -> list[float]:
    """Return log-spaced penalties, from the smallest that zeroes every slope down to ``floor`` times that value."""
    covariances = moments.select([*features, target]).centred[-1, :-1] / max(
        moments.n, 1
    )
    return (
        np.abs(covariances).max(initial=0) * floor ** np.linspace(0, 1, steps)
    ).tolist()


def lasso_path(
    moments: Moments, features: Sequence[str], target: str, alphas: Sequence[float]
) -> list[Fit]:
    """For each alpha, minimize half the mean squared error plus alpha times the L1 norm of the slopes."""
    ols_fit = least_squares(moments, features, target)
    if not moments.n:
        return [ols_fit] * len(alphas)
    selected = moments.select([*features, target])
    covariance = selected.centred / selected.n
    slopes, path = np.zeros(len(features)), []
    for alpha in alphas:
        slopes = _coordinate_descent(covariance, alpha, slopes.copy())
        fit = replace(
            ols_fit,
            slopes=slopes,
            constant=float(selected.mean[-1] - slopes @ selected.mean[:-1]),
        )
        path.append(replace(fit, ssr=fit.squared_error(selected)))
    return path


def _coordinate_descent(
    covariance: np.ndarray, alpha: float, slopes: np.ndarray
) -> np.ndarray:
    """Run coordinate descent, with an exact active-set step on the non-zero slopes after each sweep."""
    gram = covariance[:-1, :-1]
    rhs = covariance[:-1, -1]
    variance = np.diag(gram)
    tolerance = 1e-11 * np.sqrt(variance * covariance[-1, -1])
    for _ in range(_MAX_SWEEPS):
        for j in np.flatnonzero(variance):
            rho = rhs[j] - gram[j] @ slopes + variance[j] * slopes[j]
            slopes[j] = (rho - min(max(rho, -alpha), alpha)) / variance[j]
        slopes = _active_set_step(gram, rhs, alpha, slopes)
        gradient = rhs - gram @ slopes
        kkt_violation = np.where(
            slopes == 0,
            np.abs(gradient) - alpha,
            np.abs(gradient - alpha * np.sign(slopes)),
        )
        if np.all(kkt_violation <= tolerance):
            return slopes
    raise ArithmeticError(f"The lasso did not converge at alpha {alpha}")


def _active_set_step(
    gram: np.ndarray, rhs: np.ndarray, alpha: float, slopes: np.ndarray
) -> np.ndarray:
    """Step towards the optimum for the current signs, stopping where a slope would cross zero."""
    active = np.flatnonzero(slopes)
    scale = np.sqrt(np.diag(gram)[active])
    gradient = (rhs - gram @ slopes - alpha * np.sign(slopes))[active]
    step = (
        np.linalg.lstsq(
            gram[np.ix_(active, active)] / np.outer(scale, scale), gradient / scale
        )[0]
        / scale
    )
    overshoot = np.max(-step / slopes[active], initial=1.0)
    updated = slopes.copy()
    updated[active] = np.where(
        -step / slopes[active] >= overshoot, 0.0, slopes[active] + step / overshoot
    )
    return updated
