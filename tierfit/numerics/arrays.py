"""Conversions between Arrow batches and NumPy, and arithmetic helpers that return NaN for undefined results."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# Up to this many edges, one vectorized comparison per edge is faster than a binary search per value.
_LINEAR_SEARCH_MAX_EDGES = 24


def as_matrix(rows: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length, non-null arrays to a matrix. Null elements become NaN."""
    return np.asarray(rows.flatten().to_numpy(zero_copy_only=False), float).reshape(
        len(rows), width
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def as_columns(table: pa.Table | pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return tuple(table[name].to_numpy() for name in names)


def make_record_batch(**columns: np.ndarray | float) -> pa.RecordBatch:
    """Broadcast the arrays to a common shape and build a record batch with one row per element."""
    return pa.record_batch(
        [values.ravel() for values in np.broadcast_arrays(*columns.values())],
        list(columns),
    )


def band_codes(values: np.ndarray, edges: np.ndarray | Sequence[float]) -> np.ndarray:
    """Count the edges strictly below each value, returning NaN for non-finite values. Edges may be given per value."""
    if np.shape(edges)[-1] > _LINEAR_SEARCH_MAX_EDGES:
        codes = (
            np.searchsorted(edges, values)
            if np.ndim(edges) == 1
            else (values[:, None] > edges).sum(axis=1)
        )
    else:
        codes = np.zeros(len(values), np.int32)
        for edge in np.transpose(edges):
            codes += values > edge
    return np.where(np.isfinite(values), codes, np.nan)


def safe_divide(numerator: float, denominator: float) -> float:
    """Return the quotient, or NaN when the denominator is zero."""
    return numerator / denominator if denominator else math.nan
