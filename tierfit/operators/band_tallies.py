"""Single-pass aggregation of several banded models' design matrices by the values of their banded columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.numerics.arrays import as_columns, as_lists, make_record_batch
from tierfit.numerics.rebanding import Grid, DesignLayout, BandHistogram

# Sentinel index: position 0 holds the constant 1, so it is never a banded column. In ``column``, it marks a model's
# cross-products under the full-table edges. In ``other``, it marks a sum of design rows rather than a pair count.
NO_COLUMN = 0

_KEY_SCHEMA = "model bigint, column bigint, shelf bigint, other bigint, value double, other_value double"


def build_histogram_entries(
    rows: DataFrame, layouts: Sequence[DesignLayout], grids: Mapping[int, Grid]
) -> DataFrame:
    """Compute every model's histogram entries in one pass over the array column ``numbers``."""
    entries = rows.select("numbers").mapInArrow(
        partial(_compute_entries, layouts, grids), f"{_KEY_SCHEMA}, sums array<double>"
    )
    sums_sql = ", ".join(
        f"sum(get(sums, {i}))" for i in range(max(layout.width for layout in layouts))
    )
    return entries.groupBy(*entries.columns[:-1]).agg(
        F.expr(f"array({sums_sql})").alias("sums")
    )


def to_band_histogram(entries: pa.Table, layout: DesignLayout) -> BandHistogram:
    """Build the histogram for one column of one model, from all its entries or those of some ``shelf`` partitions."""
    entries = entries.sort_by("value")
    other, values, other_values = as_columns(entries, "other", "value", "other_value")
    sums = entries["sums"].combine_chunks()
    is_sum = other == NO_COLUMN
    sums = (
        sums.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(entries), -1)[:, : layout.width]
    )
    pair_counts = np.stack([values, other_values, sums[:, 0]])
    pairs = {
        column: pair_counts[:, other == column]
        for column in np.unique(other[~is_sum]).tolist()
    }
    return BandHistogram(
        values[is_sum],
        np.cumulative_sum(sums[is_sum], axis=0, include_initial=True),
        pairs,
    )


class _Cells(NamedTuple):
    """The distinct quantized ``values`` of one column in a batch, and each row's index into them."""

    values: np.ndarray
    of_rows: np.ndarray
    shelves: np.ndarray
    is_bound: np.ndarray
    in_reach: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, grid: Grid) -> _Cells:
        distinct, inverse = np.unique(grid.coarsened(values), return_inverse=True)
        ranges = grid.ranges(distinct)
        return cls(
            distinct,
            inverse,
            grid.shelves[ranges],
            distinct == grid.bounds[ranges],
            grid.in_reach[ranges],
        )


def _compute_entries(
    layouts: Sequence[DesignLayout],
    grids: Mapping[int, Grid],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        cells = {
            column: _Cells.of(rows[:, column], grid) for column, grid in grids.items()
        }
        entries = [
            entry
            for i, layout in enumerate(layouts)
            for entry in _model_entries(i, layout, rows, cells)
        ]
        yield from pa.Table.from_batches(entries).combine_chunks().to_batches()


def _model_entries(
    model: int, layout: DesignLayout, rows: np.ndarray, cells: Mapping[int, _Cells]
) -> Iterator[pa.RecordBatch]:
    def to_batch(
        column: int,
        idx: np.ndarray,
        other: int,
        other_value: np.ndarray,
        sums: np.ndarray,
    ) -> pa.RecordBatch:
        partition, value = (
            (cells[column].shelves[idx], cells[column].values[idx])
            if column != NO_COLUMN
            else (0, 1.0 * idx)
        )
        keys = {"model": model, "column": column, "shelf": partition, "other": other}
        return make_record_batch(
            **keys, value=value, other_value=other_value
        ).append_column("sums", as_lists(sums))

    design_t = np.ascontiguousarray(layout.design(rows, layout.usual).T)
    yield to_batch(
        NO_COLUMN,
        np.arange(layout.width),
        NO_COLUMN,
        np.zeros(1),
        design_t @ design_t.T,
    )
    for column in layout.usual:
        sums = np.transpose(
            [np.bincount(cells[column].of_rows, values) for values in design_t]
        )
        yield to_batch(column, np.arange(len(sums)), NO_COLUMN, np.zeros(1), sums)

    for column, other in combinations(layout.usual, 2):
        left, right = cells[column], cells[other]
        pair_keys = (left.of_rows << 32 | right.of_rows)[
            left.in_reach[left.of_rows] & right.in_reach[right.of_rows]
        ]
        pairs, counts = np.unique(pair_keys, return_counts=True)
        left_idx = pairs >> 32
        right_idx = pairs & 0xFFFFFFFF
        counts = 1.0 * counts[:, None]
        # Only a grid bound can represent a large share of the rows, so key pairs by a non-bound value to limit skew.
        swap = left.is_bound[left_idx] & ~right.is_bound[right_idx]
        yield to_batch(
            column,
            left_idx[~swap],
            other,
            right.values[right_idx[~swap]],
            counts[~swap],
        )
        yield to_batch(
            other, right_idx[swap], column, left.values[left_idx[swap]], counts[swap]
        )
