"""Exact order statistics without sorting a column or loading it into a single task.

Spark's ``percentile`` keeps all distinct values of a column in a single aggregation buffer. This module instead
builds a bounded-size histogram in one pass, with each task emitting one record per column. Refinement passes
count only the rows in cells that contain a requested rank, until each such cell has a single distinct value.
Low-precision measurements need no refinement, because each distinct value starts in its own cell.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import aggregate, create_report_df
from tierfit.functions import sql
from tierfit.numerics.arrays import as_matrix
from tierfit.numerics.histogram import Histogram
from tierfit.operators.columns import stack_finite

# Maximum cells per column histogram, at 24 bytes each. The multiplier applies to histograms grouped by part.
MAX_CELLS = 1 << 16
_PARTITIONED_CELL_MULTIPLIER = 4
# Number of tasks that merge a column's partial histograms, and therefore the number of histograms collected.
_MERGE_TASKS = 8
# A histogram is shuffled as one record, but read as rows of this many cells. Spark puts thousands of rows in each
# batch, so a batch of whole histograms would grow with the number of upstream tasks.
_CELLS_PER_CHUNK = 32
_VALUES_PER_BATCH = 1 << 22
# Minimum and maximum number of slots that a refinement pass splits each range into.
_SLOTS_PER_RANGE = (16, 4096)

_HISTOGRAM_SCHEMA = (
    "position bigint, pieces array<struct<shift bigint, part string, cells binary>>"
)
_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct({"shift": pa.int64(), "part": pa.string(), "cells": pa.binary()})
)


class QuantileRequest(NamedTuple):
    """The quantiles that split a column into ``divisions`` equal-frequency bins, excluding the parts in ``without``."""

    column: str
    divisions: int
    without: tuple[str, ...] = ()


class RankRequest(NamedTuple):
    """A zero-based rank in a column's sorted values, excluding the parts in ``without``."""

    column: str
    place: int
    without: tuple[str, ...] = ()


class CutPoint(NamedTuple):
    """A threshold and the number of column values at or below it."""

    value: float
    n_at_or_below: int


class ValueRange(NamedTuple):
    """The median, minimum and maximum of a column's finite values."""

    median: float
    low: float
    high: float


class OrderStatistics:
    """Computes order statistics over the finite values of the given columns.

    ``part`` is a low-cardinality grouping column, such as a fold. Requests can exclude parts by their string
    value, so the bin edges for every fold come from the same pass.
    """

    def __init__(
        self, df: DataFrame, columns: Iterable[str], part: Column | None = None
    ) -> None:
        self._columns = list(dict.fromkeys(columns))
        self._parted = df.withColumn("_part", F.lit(part).cast("string"))
        histograms = _histograms(
            self._parted,
            self._columns,
            MAX_CELLS * (1 if part is None else _PARTITIONED_CELL_MULTIPLIER),
        )
        self._histograms = {
            name: _RangeCounts.of(histograms[i]) for i, name in enumerate(self._columns)
        }

    def count(self, column: str, excluded_parts: Iterable[str] = ()) -> int:
        """Return the number of finite values."""
        return int(self._histograms[column].counts(excluded_parts).sum())

    def extremes(self, column: str) -> tuple[float, float]:
        """Return the minimum and maximum finite values, or NaN for both if there are none."""
        histogram = self._histograms[column]
        return (
            (float(histogram.low[0]), float(histogram.high[-1]))
            if len(histogram.low)
            else (math.nan, math.nan)
        )

    def quantiles(
        self, requests: Iterable[QuantileRequest]
    ) -> dict[QuantileRequest, tuple[float, ...]]:
        """Interpolate each quantile ``i`` linearly at rank ``i * (n - 1) / divisions``. Empty input yields NaN."""
        return {
            request: tuple(cut.value for cut in cuts)
            for request, cuts in self.quantile_cuts(requests).items()
        }

    def quantile_cuts(
        self, requests: Iterable[QuantileRequest]
    ) -> dict[QuantileRequest, list[CutPoint]]:
        """Return the ``quantiles``, each with the number of values at or below it."""
        bounds = {request: self._neighbours(request) for request in requests}
        cut_points = self.locate(
            rank
            for pairs in bounds.values()
            for pair in pairs
            for rank in (pair.lower, pair.upper)
        )
        return {
            request: [pair.interpolate(cut_points) for pair in pairs]
            or [CutPoint(math.nan, 0)] * (request.divisions - 1)
            for request, pairs in bounds.items()
        }

    def locate(self, ranks: Iterable[RankRequest]) -> dict[RankRequest, CutPoint]:
        """Return the exact value at each rank. Any refinement passes are shared across all ranks."""
        return self.cuts_near(dict.fromkeys(ranks, 0))

    def cuts_near(
        self, tolerances: Mapping[RankRequest, int]
    ) -> dict[RankRequest, CutPoint]:
        """Return the value at each rank, or at a higher rank within its tolerance to save passes. Counts stay exact."""
        grouped_ranks = defaultdict(list)
        for rank in tolerances:
            grouped_ranks[rank.column, rank.without].append(rank)
        brackets = {}
        for (column, excluded_parts), ranks in grouped_ranks.items():
            brackets |= self._histograms[column].brackets(ranks, excluded_parts)
        while unresolved := {
            rank: bracket
            for rank, bracket in brackets.items()
            if bracket.low < bracket.high and bracket.n > tolerances[rank]
        }:
            brackets |= self._narrow(unresolved)
        return {
            rank: CutPoint(bracket.high, bracket.n_before + bracket.n)
            for rank, bracket in brackets.items()
        }

    @cached_property
    def _values(self) -> DataFrame:
        return stack_finite(self._parted, self._columns, ["_part"])

    def _neighbours(self, request: QuantileRequest) -> list[_InterpolationBounds]:
        column, divisions, excluded_parts = request
        n, pairs = self.count(column, excluded_parts), []
        for i in range(1, divisions if n else 0):
            rank, remainder = divmod(i * (n - 1), divisions)
            lower = RankRequest(column, rank, excluded_parts)
            upper = RankRequest(column, rank + (remainder > 0), excluded_parts)
            pairs.append(_InterpolationBounds(lower, upper, remainder / divisions))
        return pairs

    def _narrow(
        self, brackets: dict[RankRequest, _Bracket]
    ) -> dict[RankRequest, _Bracket]:
        """Split each bracket into equal-width slots, count them in one pass, and keep the slot containing the rank."""
        ranks_by_bracket = defaultdict(list)
        for rank, bracket in brackets.items():
            ranks_by_bracket[rank.column, rank.without, bracket].append(rank)
        rows = [
            (
                range_id,
                self._columns.index(column),
                excluded_parts,
                bracket.low,
                bracket.high,
            )
            for range_id, (column, excluded_parts, bracket) in enumerate(
                ranks_by_bracket
            )
        ]
        schema = "range_no int, position int, without array<string>, start double, stop double"
        buckets = F.explode(
            F.sequence(_log_scale_bucket("start"), _log_scale_bucket("stop"))
        )
        ranges_df = create_report_df(
            self._values.sparkSession, rows, schema
        ).withColumn("bucket", buckets)

        value = F.col("value")
        start = F.col("start")
        stop = F.col("stop")
        in_range_df = (
            self._values.withColumn("bucket", _log_scale_bucket())
            .join(F.broadcast(ranges_df), ["position", "bucket"])
            .where(
                value.between(start, stop)
                & ~F.array_contains("without", F.col("_part")).eqNullSafe(True)
            )
        )
        n_slots = int(
            np.clip(
                MAX_CELLS * len(self._columns) // len(ranks_by_bracket),
                *_SLOTS_PER_RANGE,
            )
        )
        binned_df = in_range_df.withColumn(
            "key", F.floor((value - start) / (stop - start) * n_slots)
        )
        agg_exprs = {
            "low": F.min("value"),
            "high": F.max("value"),
            "count": F.count("*"),
        }
        cells = (
            aggregate(binned_df, ["range_no", "key"], agg_exprs).toArrow().to_pandas()
        )

        cells_by_range = cells.assign(_part=None).groupby("range_no")
        refined = {}
        for range_id, ((*_, bracket), ranks) in enumerate(ranks_by_bracket.items()):
            refined |= _RangeCounts(cells_by_range.get_group(range_id)).brackets(
                ranks, n_before=bracket.n_before
            )
        return refined


def column_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, ValueRange]:
    """Compute the exact median, minimum and maximum of each column."""
    statistics = OrderStatistics(df, cols)
    medians = statistics.quantiles(QuantileRequest(column, 2) for column in cols)
    return {
        column: ValueRange(
            *medians[QuantileRequest(column, 2)], *statistics.extremes(column)
        )
        for column in cols
    }


class _InterpolationBounds(NamedTuple):
    """The lower and upper ranks around a quantile, with the interpolation fraction as ``share``."""

    lower: RankRequest
    upper: RankRequest
    share: float

    def interpolate(self, cut_points: dict[RankRequest, CutPoint]) -> CutPoint:
        lower = cut_points[self.lower]
        upper = cut_points[self.upper]
        value = lower.value + (upper.value - lower.value) * self.share
        return CutPoint(value, lower.n_at_or_below) if value < upper.value else upper


class _Bracket(NamedTuple):
    """A closed interval of same-sign values, with the counts of values below and within it."""

    low: float
    high: float
    n_before: int
    n: int


class _RangeCounts:
    """Sorted, disjoint value ranges of one column, with per-part counts for each range."""

    def __init__(self, cells: pd.DataFrame) -> None:
        ranges = cells.groupby("key")
        self.low = ranges["low"].min().to_numpy()
        self.high = ranges["high"].max().to_numpy()
        self._totals = ranges["count"].sum().to_numpy()
        self._range_of_cell = ranges.ngroup().to_numpy()
        self._count_of_cell = cells["count"].to_numpy()
        self._cells_of_part = cells.groupby("_part").indices

    @classmethod
    def of(cls, histogram: Histogram) -> _RangeCounts:
        low, high, count = np.hstack([np.empty((3, 0)), *histogram.cells.values()])
        keys = [histogram.keys(part) for part in histogram.cells]
        parts = np.repeat(np.array(list(histogram.cells), object), list(map(len, keys)))
        cells = {
            "_part": parts,
            "key": np.concatenate([np.empty(0, np.int64), *keys]),
            "low": low,
            "high": high,
        }
        return cls(pd.DataFrame(cells | {"count": count.astype(np.int64)}))

    def counts(self, excluded_parts: Iterable[str]) -> np.ndarray:
        counts = self._totals.copy()
        for part in self._cells_of_part.keys() & excluded_parts:
            cells = self._cells_of_part[part]
            counts[self._range_of_cell[cells]] -= self._count_of_cell[cells]
        return counts

    def brackets(
        self,
        ranks: Sequence[RankRequest],
        excluded_parts: Iterable[str] = (),
        n_before: int = 0,
    ) -> dict[RankRequest, _Bracket]:
        counts = self.counts(excluded_parts)
        cumulative_counts = n_before + np.cumsum(counts)
        range_indices = np.searchsorted(
            cumulative_counts, [rank.place for rank in ranks], "right"
        )
        return {
            rank: _Bracket(
                float(self.low[i]),
                float(self.high[i]),
                int(cumulative_counts[i] - counts[i]),
                int(counts[i]),
            )
            for rank, i in zip(ranks, range_indices)
        }


def _histograms(
    df: DataFrame, columns: Sequence[str], max_cells: int
) -> dict[int, Histogram]:
    """Build a histogram for each column in a single pass, keyed by column index."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _serialize_histograms(_merged(_unpacked(batches), max_cells))

    histograms_df = (
        df.select("_part", sql.double_array(map(sql.name, columns)).alias("numbers"))
        .mapInArrow(
            partial(_build_partition_histograms, len(columns), max_cells),
            _HISTOGRAM_SCHEMA,
        )
        .repartition("position", F.spark_partition_id() % _MERGE_TASKS)
        .select("position", F.inline("pieces"))
        .mapInArrow(merge_partition, _HISTOGRAM_SCHEMA)
        .select("position", F.inline("pieces"))
    )
    return _merged(_unpacked(histograms_df.toArrow().to_batches()), max_cells)


def _build_partition_histograms(
    width: int, max_cells: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_histograms(
        buffers: Mapping[str | None, list[np.ndarray]],
    ) -> Iterator[tuple[int, Histogram]]:
        for i in range(width):
            yield i, Histogram.of(
                {
                    part: np.concatenate([rows[:, i] for rows in buffer])
                    for part, buffer in buffers.items()
                }
            )

    def iter_buffered_histograms() -> Iterator[tuple[int, Histogram]]:
        buffers, n_buffered = defaultdict(list), 0
        for batch in batches:
            values = as_matrix(batch["numbers"], width)
            parts = batch["_part"].dictionary_encode(null_encoding="encode")
            for code, part in enumerate(parts.dictionary.to_pylist()):
                buffers[part].append(
                    values.compress(parts.indices.to_numpy() == code, axis=0)
                )
            if (n_buffered := n_buffered + values.size) >= _VALUES_PER_BATCH:
                yield from build_histograms(buffers)
                buffers, n_buffered = defaultdict(list), 0
        if buffers:
            yield from build_histograms(buffers)

    yield from _serialize_histograms(_merged(iter_buffered_histograms(), max_cells))


def _merged(
    histograms: Iterable[tuple[int, Histogram]], max_cells: int
) -> dict[int, Histogram]:
    totals = defaultdict(lambda: Histogram.of({}))
    for column_index, histogram in histograms:
        totals[column_index] = totals[column_index].merged(histogram, max_cells)
    return totals


def _serialize_histograms(histograms: dict[int, Histogram]) -> Iterator[pa.RecordBatch]:
    for column_index, histogram in histograms.items():
        chunks = pa.array(
            [list(histogram.pieces(_CELLS_PER_CHUNK))], _CHUNKS_ARROW_TYPE
        )
        yield pa.record_batch({"position": [column_index], "pieces": chunks})


def _unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Histogram]]:
    """Deserialize each batch into partial histograms by column. Each row holds a column index and one chunk."""
    for batch in batches:
        chunks = defaultdict(list)
        for column_index, *chunk in zip(*batch.to_pydict().values()):
            chunks[column_index].append(chunk)
        for column_index in list(chunks):
            yield column_index, Histogram.from_pieces(chunks.pop(column_index))


def _log_scale_bucket(column: str = "value") -> Column:
    """Return an order-preserving bucket ID, with eight buckets per power of two. No min/max pass is required."""
    value = F.col(column)
    magnitude = F.floor(8 * F.log2(F.abs(value))) + 10_000
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)
