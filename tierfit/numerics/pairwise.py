"""Pairwise-complete moments: each pair of columns is summarized over the rows where both are finite."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


@dataclass(frozen=True, eq=False)
class PairwiseMoments:
    """Moments per column pair. Entry ``[i, j]`` of each matrix covers the rows where columns i and j are finite.

    ``mean`` and ``spread`` (the sum of squared deviations) describe column i. As with ``Moments``, results for
    disjoint sets of rows can be merged with ``+``.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    cross: np.ndarray

    @classmethod
    def empty(cls, columns: Sequence[Hashable]) -> PairwiseMoments:
        """Return the moments of an empty dataset."""
        return cls(*np.zeros((4, len(columns), len(columns))))

    @classmethod
    def of(cls, columns: Sequence[Hashable], rows: np.ndarray) -> PairwiseMoments:
        """Summarize one or more rows. A column that is constant within a pair gets a ``spread`` of exactly 0."""
        is_finite = np.isfinite(rows)
        first_values = rows[is_finite.argmax(axis=0), np.arange(len(columns))]
        origin = np.nan_to_num(first_values, posinf=0, neginf=0)
        values = np.where(is_finite, rows - origin, 0.0)
        weights = is_finite.astype(float)

        n = weights.T @ weights
        sums = values.T @ weights
        sum_sq = (values * values).T @ weights
        offset = sums / np.maximum(n, 1)
        mean = origin[:, None] + offset
        spread = sum_sq - offset * sums
        cross = values.T @ values - offset * sums.T
        for i, j in np.argwhere(spread < _CANCELLATION_THRESHOLD * sum_sq):
            pair = rows[np.ix_(is_finite[:, i] & is_finite[:, j], [i, j])]
            deviations = pair - pair[0]
            pair_offset = deviations.mean(axis=0)
            deviations -= pair_offset
            mean[i, j] = pair[0, 0] + pair_offset[0]
            spread[i, j], cross[i, j] = deviations[:, 0] @ deviations
            cross[j, i] = cross[i, j]
        return cls(n, mean, spread, cross)

    @classmethod
    def from_array(
        cls, columns: Sequence[Hashable], packed: np.ndarray
    ) -> PairwiseMoments:
        """Deserialize an array produced by ``to_array``."""
        return cls(*packed.reshape(4, len(columns), len(columns)))

    def to_array(self) -> np.ndarray:
        """Serialize to a flat array for transfer between tasks."""
        return np.ravel([self.n, self.mean, self.spread, self.cross])

    def __add__(self, other: PairwiseMoments) -> PairwiseMoments:
        n = self.n + other.n
        delta = other.mean - self.mean
        other_weight = other.n / np.maximum(n, 1)
        weighted_delta = delta * self.n * other_weight
        return PairwiseMoments(
            n=n,
            mean=self.mean + delta * other_weight,
            spread=self.spread + other.spread + weighted_delta * delta,
            cross=self.cross + other.cross + weighted_delta * delta.T,
        )

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with NaN where either column is constant."""
        scale = np.sqrt(self.spread) * np.sqrt(self.spread.T)
        return np.clip(
            (self.cross + self.cross.T) / 2 / np.where(scale > 0, scale, np.nan), -1, 1
        )
