"""Leave-one-group-out fitting by downdating: subtracting a group's Gram matrix from that of the full table."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tierfit.numerics.least_squares import Fit

# A term is aliased when the preceding terms leave less than this fraction of its sum of squares unexplained.
_ALIASING_TOLERANCE = 1e-11
# A downdate that leaves less than this fraction of a term's unexplained sum of squares is too imprecise to fit on.
MIN_REMAINING_FRACTION = 1e-6


class Basis(NamedTuple):
    """A change of basis that orthonormalizes a fit's features over its table and maps its target to the residual.

    It leaves the residuals of any refit unchanged and keeps the Gram matrix accurate however the terms are scaled.
    """

    origin: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, fit: Fit, origin: np.ndarray) -> Basis:
        """Build the basis for rows holding a constant 1, then the features and target with ``origin`` subtracted."""
        matrix = np.zeros((len(origin) + 1,) * 2)
        matrix[0, 0] = fit.has_intercept
        matrix[0, 1:-1], matrix[1:-1, 1:-1] = (
            origin[:-1] - fit.centre
        ) @ fit.whitener, fit.whitener
        matrix[:, -1] = (
            origin[-1] - fit.constant - fit.slopes @ origin[:-1],
            *-fit.slopes,
            1.0,
        )
        return cls(origin, matrix)


def held_out_weights(total_gram: np.ndarray, group_grams: np.ndarray) -> np.ndarray:
    """For each group, return the weights that map a row to its residual under the fit that excludes the group.

    Both arguments are Gram matrices of the terms followed by the target, expressed in a ``Basis``. The weights are
    NaN for a group that alone determines a term, for example through a single extreme value.
    """
    total_gram = total_gram.reshape(-1, *group_grams.shape[1:])
    scale = np.diagonal(total_gram, axis1=1, axis2=2).T
    (lower, inv_diag), (_, total_inv_diag) = _cholesky(
        total_gram - group_grams, scale
    ), _cholesky(total_gram, scale)
    weights = np.ones(lower.shape[1:])
    for j in reversed(range(len(inv_diag))):
        weights[j] = (
            -np.einsum("kg,kg->g", lower[j + 1 :, j], weights[j + 1 :]) * inv_diag[j]
        )
    is_unstable = (total_inv_diag > 0) & (
        (inv_diag == 0) | (total_inv_diag**2 < MIN_REMAINING_FRACTION * inv_diag**2)
    )
    return np.where(is_unstable.any(axis=0), np.nan, weights).T


def _cholesky(grams: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return batched Cholesky factors and each term's reciprocal pivot (0 if aliased), with the batch axis last."""
    batch = np.ascontiguousarray(np.moveaxis(grams, 0, -1))
    lower = np.zeros_like(batch)
    inv_diag = np.zeros((len(batch) - 1, len(grams)))
    for j in range(len(inv_diag)):
        column = batch[j:, j] - np.einsum("ikg,kg->ig", lower[j:, :j], lower[j, :j])
        is_independent = column[0] > _ALIASING_TOLERANCE * scale[j]
        inv_diag[j, is_independent] = column[0, is_independent] ** -0.5
        lower[j:, j] = column * inv_diag[j]
    return lower, inv_diag
