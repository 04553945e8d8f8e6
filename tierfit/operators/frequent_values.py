"""Compute each column's exact mode, avoiding a full shuffle for columns with a heavy hitter.

Each task keeps a Misra-Gries sketch with a fixed number of counters per column. When the sketch exceeds its capacity,
all counters are decremented equally (Misra and Gries, 1982), and sketches merge the same way (Agarwal et al., 2012).
The total decrement, ``slack``, bounds both the undercount of any tracked value and the frequency of any untracked
value. There are three cases:

- If ``slack`` is zero, the counts are exact and one pass is enough.
- If any count exceeds ``slack``, the mode is in the sketch and only the candidates are recounted. This is
  guaranteed when a value's relative frequency exceeds ``2 / COUNTERS``.
- Otherwise there is no heavy hitter, and every value must be counted to find the mode.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import create_report_df
from tierfit.functions import sql
from tierfit.numerics.arrays import as_matrix
from tierfit.operators.columns import stack_finite
from tierfit.operators.summaries import KeyedSummaries, aggregate_summaries

COUNTERS = 1 << 15
_BATCHES_PER_CHUNK = 16


class Mode(NamedTuple):
    """The count, maximum, mode and mode frequency of a column's finite values. The last three are None if empty."""

    n_values: int
    highest: float | None = None
    value: float | None = None
    count: int | None = None


class _FrequencySketch(NamedTuple):
    """A Misra-Gries sketch of ``n`` values: ascending ``values`` whose ``counts`` undercount by at most ``slack``."""

    n: float = 0
    highest: float = -math.inf
    slack: float = 0
    values: np.ndarray = np.empty(0)
    counts: np.ndarray = np.empty(0)

    @classmethod
    def unpacked(cls, packed: np.ndarray) -> _FrequencySketch:
        return cls(*packed[:3].tolist(), *packed[3:].reshape(2, -1))

    def packed(self) -> np.ndarray:
        return np.hstack(self)

    def merged(self, other: _FrequencySketch, size: int) -> _FrequencySketch:
        values, inverse_indices = np.unique(
            np.append(self.values, other.values), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.append(self.counts, other.counts))
        decrement = (
            np.partition(counts, -size - 1)[-size - 1] if len(counts) > size else 0
        )
        totals = (
            self.n + other.n,
            max(self.highest, other.highest),
            self.slack + other.slack + decrement,
        )
        return _FrequencySketch(
            *totals, values[counts > decrement], counts[counts > decrement] - decrement
        )

    def contenders(self) -> _FrequencySketch:
        """Filter the sketch to mode candidates: values whose count is within ``slack`` of the highest count."""
        is_candidate = self.counts + self.slack >= self.counts.max(initial=0)
        return self._replace(
            values=self.values[is_candidate], counts=self.counts[is_candidate]
        )


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, Mode]:
    """Find each column's most frequent finite value in at most two passes, breaking ties by smallest value."""
    packed_sketches = aggregate_summaries(
        df.select(sql.double_array(map(sql.name, cols)).alias("numbers")),
        summarize=partial(_build_sketches, len(cols), COUNTERS),
        merge=lambda _, left, right: _FrequencySketch.unpacked(left)
        .merged(_FrequencySketch.unpacked(right), COUNTERS)
        .packed(),
        finish=lambda _, packed: _FrequencySketch.unpacked(packed)
        .contenders()
        .packed(),
    )
    sketches = {
        cols[position]: _FrequencySketch.unpacked(packed)
        for position, packed in packed_sketches.items()
    }
    top_values = {
        column: (float(sketch.values[0]), int(sketch.counts[0]))
        for column, sketch in sketches.items()
        if not sketch.slack
    }
    if inexact_sketches := {
        column: sketch for column, sketch in sketches.items() if sketch.slack
    }:
        top_values |= _recount_candidates(df, inexact_sketches)
    modes = {
        column: Mode(int(sketch.n), sketch.highest, *top_values[column])
        for column, sketch in sketches.items()
    }
    return {column: modes.get(column, Mode(0)) for column in cols}


def _build_sketches(
    width: int, size: int, batches: Iterable[pa.RecordBatch]
) -> KeyedSummaries:
    sketches = [_FrequencySketch()] * width
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        for position, values in enumerate(
            np.vstack([as_matrix(batch["numbers"], width) for batch in chunk]).T
        ):
            # Adding zero normalizes -0.0 to 0.0.
            finite = values[np.isfinite(values)] + 0.0
            chunk_sketch = _FrequencySketch(
                len(finite),
                finite.max(initial=-math.inf),
                0,
                *np.unique(finite, return_counts=True),
            )
            sketches[position] = sketches[position].merged(chunk_sketch, size)
    return (
        (position, sketch.packed())
        for position, sketch in enumerate(sketches)
        if sketch.n
    )


def _recount_candidates(
    df: DataFrame, sketches_by_col: dict[str, _FrequencySketch]
) -> dict[str, tuple[float, int]]:
    """Recount each column's candidates to find its exact mode and frequency.

    Falls back to counting all of a column's values if its sketch may not contain the mode.
    """
    cols = list(sketches_by_col)
    sketches = list(sketches_by_col.values())
    heavy_hitter_positions = [
        i
        for i, sketch in enumerate(sketches)
        if sketch.counts.max(initial=0) > sketch.slack
    ]
    candidate_rows = [
        (i, value, True)
        for i in heavy_hitter_positions
        for value in sketches[i].values.tolist()
    ]
    candidates_df = F.broadcast(
        create_report_df(
            df.sparkSession,
            candidate_rows,
            "position int, value double, contends boolean",
        )
    )
    values_df = stack_finite(df, cols).join(
        candidates_df, ["position", "value"], "left"
    )
    counts_df = (
        values_df.filter(
            F.col("contends") | ~F.col("position").isin(heavy_hitter_positions)
        )
        .groupBy("position", "value")
        .count()
    )
    modes_df = counts_df.groupBy("position").agg(
        F.max_by("value", F.struct("count", -F.col("value"))), F.max("count")
    )
    return {
        cols[position]: (value, count) for position, value, count in modes_df.collect()
    }
