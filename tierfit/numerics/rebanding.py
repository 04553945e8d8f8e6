"""Incremental Gram matrix updates for changed band edges, computed from aggregates instead of raw rows.

A band code is the number of edges below a value, so moving an edge changes the code by one, and only for the rows it
crosses. The code's cross-products with the other design columns change by the sum of those rows, which is a difference
of prefix sums along one column. The cross-product of two changing codes also needs the rows crossed in both columns,
which is a two-dimensional dominance count. All of these are additive over value ranges, so any task can take any range.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tierfit.numerics.arrays import band_codes
from tierfit.numerics.subtraction import Basis

_VISIT_BATCH_SIZE = 1 << 18

EdgesByColumn = Mapping[int, np.ndarray]
"""The edges of each banded column: one row of them, or a row for each group."""


@dataclass(frozen=True, eq=False)
class DesignLayout:
    """The layout of one model's design matrix, built from input rows that start with a 1 and are shared by all models.

    The columns are that constant, the unbanded (``plain``) terms, a band code for each column with baseline
    (``usual``) edges, and the target. All but the codes are transformed by ``basis`` for numerical stability.
    """

    model: str
    plain: list[int]
    basis: Basis
    usual: EdgesByColumn

    @property
    def width(self) -> int:
        """The number of columns in the design matrix."""
        return 1 + len(self.plain) + len(self.usual)

    @property
    def is_fitted(self) -> np.ndarray:
        """A mask of the design columns a fit may use. Without an intercept, the constant only counts rows."""
        return np.append(self.basis.matrix[0, 0], np.ones(self.width - 1))

    def place(self, column: int) -> int:
        """Return the index of a banded column's code in the design matrix."""
        return len(self.plain) + list(self.usual).index(column)

    def design(self, rows: np.ndarray, edges: EdgesByColumn) -> np.ndarray:
        """Build the design matrix using ``edges``, which are either shared by all rows or given per row."""
        unbanded = (rows[:, self.plain] - self.basis.origin) @ self.basis.matrix[
            1:
        ] + self.basis.matrix[0]
        codes = [
            band_codes(rows[:, column].copy(), edges[column]) for column in self.usual
        ]
        return np.column_stack([rows[:, 0], unbanded[:, 1:-1], *codes, unbanded[:, -1]])


class Grid(NamedTuple):
    """A division of a column's values into ranges, with ``bounds`` as their inclusive upper bounds.

    Only ranges that may contain an edge are ``exact``. Other values are rounded up to their range's bound, which
    changes no band code. ``in_reach`` marks the ranges an edge can cross. ``shelves`` assigns each range to a shard.
    """

    bounds: np.ndarray
    exact: np.ndarray
    in_reach: np.ndarray
    shelves: np.ndarray

    def ranges(self, values: np.ndarray) -> np.ndarray:
        """Return the range index of each value."""
        return np.searchsorted(self.bounds, values)

    def coarsened(self, values: np.ndarray) -> np.ndarray:
        """Quantize values for aggregation, rounding those in non-exact ranges up to the range's bound."""
        range_indices = self.ranges(values)
        return np.where(self.exact[range_indices], values, self.bounds[range_indices])


class GroupValueCounts(NamedTuple):
    """Row counts by zero-based group index and value."""

    group: np.ndarray
    value: np.ndarray
    count: np.ndarray


class BandHistogram(NamedTuple):
    """Aggregates for one value range of a banded column, indexed by its ascending ``values``.

    ``before[i]`` is the prefix sum of the baseline design rows below ``values[i]``. ``pairs`` maps another banded
    column to three rows: the value in this column, the value in that column, and the joint row count. Each pair of
    values is stored under only one of its two columns.
    """

    values: np.ndarray
    before: np.ndarray
    pairs: Mapping[int, np.ndarray]

    def changes(
        self, layout: DesignLayout, column: int, edges: EdgesByColumn
    ) -> np.ndarray:
        """Return this range's per-group contribution to the column's row of ``C``. The Gram update is ``C + C.T``."""
        old, new = (
            np.searchsorted(self.values, edge_map[column], "right")
            for edge_map in (layout.usual, edges)
        )
        crossed_sums = self.before[old] - self.before[new]
        deltas = crossed_sums.sum(axis=1)
        # The square of code k is the sum of the first k odd numbers.
        deltas[:, layout.place(column)] = crossed_sums[:, :, 0] @ np.arange(
            0.5, len(old)
        )
        for other, pairs in self.pairs.items():
            deltas[:, layout.place(other)] += _code_change_cross_products(
                pairs, column, other, layout.usual, edges
            )
        return deltas


def edge_positions(n: np.ndarray | int, n_bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each quantile edge's lower and upper indices among ``n`` sorted values, and its interpolation weight."""
    lower, remainder = np.divmod(
        np.multiply.outer(np.maximum(n - 1, 0), np.arange(1, n_bands)), n_bands
    )
    return np.stack([lower, lower + (remainder > 0)]), remainder / n_bands


def order_statistics_excluding_group(
    values: np.ndarray,
    cum_counts: np.ndarray,
    group_counts: GroupValueCounts,
    groups: np.ndarray,
    ranks: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Return the value at each rank among the rows above the matching lower bound, excluding the given group.

    ``cum_counts`` holds the row count across all groups below each of the ascending ``values``, followed by the total.
    A rank among the remaining rows is converted to a global rank by adding the excluded rows that precede it.
    """
    stride = cum_counts[-1] + 1
    keys = (
        group_counts.group * stride
        + cum_counts[np.searchsorted(values, group_counts.value)]
    )
    order = np.argsort(keys)
    keys, group_cum_counts = keys[order], np.cumulative_sum(
        group_counts.count[order], include_initial=True
    )

    def count_group_rows(group: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (
            group_cum_counts[stop]
            - group_cum_counts[np.searchsorted(keys, group * stride)]
        )

    def exclude_group(key: np.ndarray) -> np.ndarray:
        return key - count_group_rows(key // stride, np.searchsorted(keys, key))

    targets = (
        exclude_group(
            groups * stride + cum_counts[np.searchsorted(values, lower_bounds, "right")]
        )
        + ranks
    )
    global_ranks = (
        targets
        - groups * stride
        + count_group_rows(
            groups, np.searchsorted(exclude_group(keys), targets, "right")
        )
    )
    return values.take(
        np.searchsorted(cum_counts, global_ranks, "right") - 1, mode="clip"
    )


def _code_change_cross_products(
    pairs: np.ndarray,
    column: int,
    other: int,
    base_edges: EdgesByColumn,
    edges: EdgesByColumn,
) -> np.ndarray:
    """For each group, sum the product of the two band codes' changes over all rows. Only crossed values are visited."""
    values, other_values, counts = pairs
    old, new = (
        np.searchsorted(values, edge_map[column], "right")
        for edge_map in (base_edges, edges)
    )
    stops = np.maximum(old, new).ravel()
    signs = np.sign(old - new).ravel()
    ends = np.cumsum(np.abs(old - new))
    levels, ranks = np.unique(other_values, return_inverse=True)
    # Give each group a disjoint integer range so one search finds the other column's code under any group's edges.
    offsets = np.arange(len(new)) * (len(levels) + 1)
    base_codes = np.searchsorted(base_edges[other], other_values)
    edge_keys = np.ravel(
        offsets[:, None] + np.searchsorted(levels, edges[other], "right")
    )

    totals = np.zeros(len(new))
    for start in range(0, ends[-1], _VISIT_BATCH_SIZE):
        visits = np.arange(start, min(start + _VISIT_BATCH_SIZE, ends[-1]))
        edge_idx = np.searchsorted(ends, visits, "right")
        pair_idx = stops[edge_idx] - (ends[edge_idx] - visits)
        group = edge_idx // len(old)
        codes = np.searchsorted(
            edge_keys, offsets[group] + ranks[pair_idx], "right"
        ) - group * len(base_edges[other])
        totals += np.bincount(
            group,
            signs[edge_idx] * counts[pair_idx] * (codes - base_codes[pair_idx]),
            len(totals),
        )
    return totals
