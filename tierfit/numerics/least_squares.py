"""Least squares regression and classical inference, computed from moments rather than raw rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierfit.numerics.arrays import safe_divide
from tierfit.numerics.moments import Moments, lengths

INTERCEPT = "const"

# A residual column is treated as rounding error if its norm, relative to its source columns, is below this.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class Fit:
    """A fitted linear model. An aliased (collinear) feature has slope 0 and no standard error.

    ``(X - centre) @ whitener`` is orthonormal over the training rows. ``sst`` is the target's sum of squares
    about its mean, or about zero without an intercept. A fit on empty input is all NaN.
    """

    features: tuple[str, ...]
    target: str
    has_intercept: bool
    n: int
    constant: float
    slopes: np.ndarray
    centre: np.ndarray
    whitener: np.ndarray
    ssr: float
    sst: float

    @property
    def coefficients(self) -> dict[str, float]:
        """The coefficient of each term, with the intercept first."""
        return self._by_term(self.constant, self.slopes)

    @property
    def rank(self) -> int:
        """The number of non-aliased terms, including the intercept."""
        return int(np.count_nonzero(np.diag(self.whitener))) + (
            self.has_intercept and self.n > 0
        )

    @property
    def df_resid(self) -> int:
        """Residual degrees of freedom."""
        return self.n - self.rank

    @property
    def variance(self) -> float:
        """The unbiased estimate of the error variance."""
        return safe_divide(self.ssr, max(self.df_resid, 0))

    @property
    def r2(self) -> float:
        """R-squared on the training rows; uncentred without an intercept."""
        return 1 - safe_divide(self.ssr, self.sst)

    @property
    def std_errors(self) -> dict[str, float]:
        """The classical standard error of each term."""
        norms = lengths(self.whitener.T)
        origin_leverage = self.leverage(np.zeros((1, len(self.features))))[0]
        slope_errors = math.sqrt(self.variance) * np.where(norms > 0, norms, np.nan)
        return self._by_term(math.sqrt(self.variance * origin_leverage), slope_errors)

    @property
    def t_values(self) -> dict[str, float]:
        """The t-statistic of each term: its coefficient divided by its standard error."""
        errors = self.std_errors
        with np.errstate(divide="ignore", invalid="ignore"):
            return {
                term: float(np.divide(value, errors[term]))
                for term, value in self.coefficients.items()
            }

    def leverage(self, rows: np.ndarray) -> np.ndarray:
        """Return the variance of the fitted mean at each feature row, divided by the error variance."""
        with np.errstate(invalid="ignore", over="ignore"):
            whitened = (rows - self.centre) @ self.whitener
            return np.einsum("ij,ij->i", whitened, whitened) + safe_divide(
                self.has_intercept, self.n
            )

    def mean_error(self, moments: Moments) -> float:
        """Return the mean residual over the rows summarized by ``moments``."""
        mean = moments.select([*self.features, self.target]).mean
        return float(mean[-1] - self.constant - self.slopes @ mean[:-1])

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared residuals over the rows summarized by ``moments``."""
        selected = moments.select([*self.features, self.target])
        with np.errstate(over="ignore"):
            residuals = selected.root @ np.append(-self.slopes, 1.0)
            return float(
                residuals @ residuals
                + selected.n * np.square(self.mean_error(selected))
            )

    def rmse_on(self, moments: Moments) -> float:
        """Return the root mean squared error over the rows summarized by ``moments``."""
        return math.sqrt(safe_divide(self.squared_error(moments), moments.n))

    def r2_on(self, moments: Moments) -> float:
        """Return R-squared over the rows summarized by ``moments``, using their own mean as the baseline."""
        target_norm = float(lengths(moments.select([self.target]).root)[0])
        return 1 - safe_divide(self.squared_error(moments), target_norm * target_norm)

    def _by_term(
        self, intercept_value: float, feature_values: np.ndarray
    ) -> dict[str, float]:
        intercept_entry = (
            {INTERCEPT: float(intercept_value)} if self.has_intercept else {}
        )
        return intercept_entry | dict(zip(self.features, feature_values.tolist()))


class Elimination(NamedTuple):
    """The result of orthonormalizing the leading columns and projecting them out of all later columns.

    Each column of ``left`` is the original matrix times the matching column of ``weights``. Columns that contain
    only rounding error are set to zero.
    """

    left: np.ndarray
    weights: np.ndarray


def eliminate(
    moments: Moments, n_leading: int, intercept: bool = True, ridge: float = 0.0
) -> Elimination:
    """Run modified Gram-Schmidt on the R factor of ``moments``. Aliased leading columns get zero weights."""
    width = len(moments.columns)
    input_norms = lengths(moments.uncentred_root)
    penalty = math.sqrt(ridge) * np.eye(n_leading if ridge else 0, width)
    augmented = np.vstack(
        [moments.root if intercept else moments.uncentred_root, penalty, np.eye(width)]
    )
    residuals = augmented[:-width]
    weights = augmented[-width:]
    for j in range(n_leading):
        norm = lengths(residuals[:, j])
        augmented[:, j] *= (
            1 / norm
            if norm > ROUNDING_TOLERANCE * (input_norms @ np.abs(weights[:, j]))
            else 0.0
        )
        augmented[:, j + 1 :] -= np.outer(
            augmented[:, j], residuals[:, j] @ residuals[:, j + 1 :]
        )
    return Elimination(
        residuals
        * (lengths(residuals) > ROUNDING_TOLERANCE * (input_norms @ np.abs(weights))),
        weights,
    )


def least_squares(
    moments: Moments,
    features: Sequence[str],
    target: str,
    intercept: bool = True,
    ridge: float = 0.0,
) -> Fit:
    """Minimize the sum of squared residuals plus ``ridge`` times the sum of squared slopes."""
    stats = moments.select([*features, target])
    if stats.not_finite:
        raise ValueError(
            f"Cannot fit on null, NaN or infinite values in: {', '.join(stats.not_finite)}"
        )
    centre, root = (
        (stats.mean, stats.root)
        if intercept
        else (np.zeros_like(stats.mean), stats.uncentred_root)
    )
    weights = eliminate(stats, len(features), intercept, ridge).weights
    residual_weights = weights[:, -1] if stats.n else np.full(len(centre), np.nan)
    residuals = root @ residual_weights
    return Fit(
        features=tuple(features),
        target=target,
        has_intercept=intercept,
        n=stats.n,
        constant=float(residual_weights @ centre),
        slopes=0.0 - residual_weights[:-1],
        centre=centre[:-1],
        whitener=weights[:-1, :-1],
        ssr=float(residuals @ residuals) if stats.n else math.nan,
        sst=float(root[:, -1] @ root[:, -1]),
    )


def condition_number(
    moments: Moments, features: Sequence[str], intercept: bool = True
) -> float:
    """Return the ratio of the largest to the smallest singular value of the unscaled, uncentred design matrix."""
    selected = moments.select(features)
    constant = np.append(np.zeros(len(selected.root)), math.sqrt(selected.n))
    root = (
        np.column_stack([constant, selected.uncentred_root])
        if intercept
        else selected.uncentred_root
    )
    # Zero padding preserves the singular values and exposes the zero ones when there are fewer rows than columns.
    return (
        float(np.linalg.cond(np.pad(root, [(0, len(features)), (0, 0)])))
        if selected.n
        else math.nan
    )
