"""Sufficient statistics for a linear model: row count, column means and a square root of the centred Gram matrix."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Deviations above this could overflow during factorization and corrupt other columns.
_MAX_MAGNITUDE = 1e300
# Deviations below this could underflow when squared.
_MIN_MAGNITUDE = 1e-140
# Using the Gram matrix loses at most four digits if no eigenvalue of the correlation matrix is below this.
_CONDITIONING_THRESHOLD = 1e-4


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics for ``n`` rows. Adding the moments of disjoint sets of rows gives those of their union.

    ``root`` is a small matrix with the same Gram matrix as the centred rows: the R factor of their QR
    decomposition, merged as in TSQR (Demmel et al., 2012). Storing the Gram matrix would lose twice as many
    digits, so a single outlier could mask the contribution of every other record to a column.

    A non-finite value sets its column's mean to NaN and does not affect other columns.
    """

    columns: tuple[Hashable, ...]
    n: int
    mean: np.ndarray
    root: np.ndarray

    @classmethod
    def empty(cls, columns: Iterable[Hashable]) -> Moments:
        """Return the moments of an empty dataset."""
        names = tuple(columns)
        return cls(names, 0, np.zeros(len(names)), np.zeros((0, len(names))))

    @classmethod
    def of(cls, columns: Iterable[Hashable], rows: np.ndarray) -> Moments:
        """Summarize one or more rows. Shifting by a sample median keeps a constant column's variance exactly 0."""
        origin = np.quantile(rows[:5], 0.5, axis=0, method="lower")
        with np.errstate(invalid="ignore", over="ignore"):
            deviations = rows - origin
            offset = np.full(len(rows), 1 / len(rows)) @ deviations
            deviations -= offset
            return cls._factored(tuple(columns), len(rows), origin + offset, deviations)

    @classmethod
    def from_array(cls, columns: Iterable[Hashable], packed: np.ndarray) -> Moments:
        """Deserialize an array produced by ``to_array``."""
        names = tuple(columns)
        (n,), mean, root = np.split(packed, [1, 1 + len(names)])
        return cls(names, int(n), mean, root.reshape(-1, len(names)))

    def to_array(self) -> np.ndarray:
        """Serialize to a flat array for transfer between tasks."""
        return np.concatenate([[self.n], self.mean, self.root.ravel()])

    def __add__(self, other: Moments) -> Moments:
        """Stack both factors with the scaled difference in means (Chan, Golub and LeVeque, 1983) and refactorize."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        with np.errstate(invalid="ignore", over="ignore"):
            delta = other.mean - self.mean
            stacked = np.vstack(
                [self.root, other.root, delta * math.sqrt(self.n * other.n / n)]
            )
            return self._factored(
                self.columns, n, self.mean + delta * (other.n / n), stacked
            )

    def select(
        self, columns: Sequence[Hashable] | Mapping[Hashable, Hashable]
    ) -> Moments:
        """Return the moments of the given columns. A mapping from new to old names also renames them."""
        sources = columns.values() if isinstance(columns, Mapping) else columns
        indices = [self.columns.index(source) for source in sources]
        return Moments(
            tuple(columns), self.n, self.mean[indices], self.root[:, indices]
        )

    def standardized(self, columns: Sequence[Hashable]) -> Moments:
        """Return the moments with ``columns`` as z-scores, using their mean and population standard deviation."""
        is_selected = np.array([column in columns for column in self.columns])
        std = lengths(self.root) / math.sqrt(max(self.n, 1))
        scale = np.where(is_selected & (std > 0), std, 1.0)
        return Moments(
            self.columns,
            self.n,
            np.where(is_selected, 0.0, self.mean),
            self.root / scale,
        )

    @property
    def centred(self) -> np.ndarray:
        """The centred Gram matrix (cross-products about the means)."""
        return self.root.T @ self.root

    @property
    def uncentred_root(self) -> np.ndarray:
        """A small matrix with the same Gram matrix as the uncentred rows."""
        return np.vstack([self.root, math.sqrt(self.n) * self.mean])

    @property
    def not_finite(self) -> list[Hashable]:
        """The columns that contained null, NaN or infinite values."""
        return [
            column for column, mean in zip(self.columns, self.mean) if math.isnan(mean)
        ]

    @classmethod
    def _factored(
        cls,
        columns: tuple[Hashable, ...],
        n: int,
        mean: np.ndarray,
        deviations: np.ndarray,
    ) -> Moments:
        if (root := _cholesky_factor(deviations)) is not None:
            return cls(columns, n, mean, root)
        is_valid = np.abs(deviations).max(axis=0) <= _MAX_MAGNITUDE
        deviations[:, ~is_valid] = 0.0
        return cls(columns, n, np.where(is_valid, mean, np.nan), _qr_factor(deviations))


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each column, even if the squared norm would overflow."""
    return np.hypot.reduce(matrix, axis=0, initial=0.0)


def _qr_factor(rows: np.ndarray) -> np.ndarray:
    """Return the R factor of a QR decomposition, first reducing blocks that fit in the CPU cache."""
    width = rows.shape[1]
    block_size = max(256, 4 * width)
    tail_start = len(rows) // block_size * block_size
    reduced = np.linalg.qr(
        rows[:tail_start].reshape(-1, block_size, width), mode="r"
    ).reshape(-1, width)
    return np.linalg.qr(np.vstack([reduced, rows[tail_start:]]), mode="r")


def _cholesky_factor(rows: np.ndarray) -> np.ndarray | None:
    """Return the R factor via Cholesky, which is much cheaper than QR, or None if that would lose precision."""
    gram = rows.T @ rows
    norms = np.sqrt(np.diag(gram))
    if not np.isfinite(gram).all() or rows[:, norms < _MIN_MAGNITUDE].any():
        return None
    has_variance = norms > 0
    correlations = gram[np.ix_(has_variance, has_variance)] / np.outer(
        norms[has_variance], norms[has_variance]
    )
    if np.linalg.eigvalsh(correlations).min(initial=1) < _CONDITIONING_THRESHOLD:
        return None
    r_factor = np.zeros((len(correlations), len(norms)))
    r_factor[:, has_variance] = np.linalg.cholesky(correlations).T * norms[has_variance]
    return r_factor
