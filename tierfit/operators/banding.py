"""Quantile binning: disclose the band that a value falls in instead of the exact value."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import create_report_df
from tierfit.functions import numeric, sql
from tierfit.functions.sql import ref
from tierfit.model import Edges
from tierfit.operators.quantiles import (
    CutPoint,
    OrderStatistics,
    RankRequest,
    QuantileRequest,
)

_BAND_SCHEMA = """column_name string, band int, lower_edge double, upper_edge double,
    n_train bigint, median_value double, label string"""


class Bands(NamedTuple):
    """A column's inner edges, and each band's training count and median. An empty band has a NaN median."""

    edges: tuple[float, ...]
    counts: tuple[int, ...]
    medians: tuple[float, ...]


def learn_bands(
    train: DataFrame, requests: Iterable[QuantileRequest], part: Column | None = None
) -> dict[QuantileRequest, Bands]:
    """Learn equal-frequency bands for each request. All requests share one pass over the rows."""
    requests = list(requests)
    if not requests:
        return {}
    statistics = OrderStatistics(train, (request.column for request in requests), part)
    return _describe_bands(statistics, statistics.quantile_cuts(requests))


def quantile_edges(
    train: DataFrame, cols: Sequence[str], bands: int = 10, duplicates: str = "keep"
) -> Edges:
    """Compute the exact, interpolated inner edges of ``bands`` equal-frequency bands for each column.

    Tied values can produce duplicate edges. ``duplicates`` controls whether to ``keep`` them (leaving an
    empty band and stable codes), ``drop`` them, or ``raise`` an error.
    """
    if duplicates not in ("keep", "drop", "raise"):
        raise ValueError(f"duplicates must be keep, drop or raise, not {duplicates!r}")
    quantiles = OrderStatistics(train, cols).quantiles(
        QuantileRequest(column, bands) for column in cols
    )
    edges = {request.column: cuts for request, cuts in quantiles.items()}
    distinct_edges = {
        column: tuple(dict.fromkeys(cuts)) for column, cuts in edges.items()
    }
    if duplicates == "raise" and (
        tied_cols := [
            column for column in cols if distinct_edges[column] != edges[column]
        ]
    ):
        raise ValueError(
            f"Tied values make band edges equal in: {', '.join(tied_cols)}"
        )
    return distinct_edges if duplicates == "drop" else edges


def band_medians(train: DataFrame, edges: Edges) -> dict[str, tuple[float, ...]]:
    """Compute the median training value of each band defined by ``edges``, or NaN for an empty band."""
    count_exprs = [
        F.array(*(F.count_if(numeric.finite(ref(column)) <= edge) for edge in bounds))
        for column, bounds in edges.items()
    ]
    cuts = {
        QuantileRequest(column, len(bounds) + 1): list(map(CutPoint, bounds, counts))
        for (column, bounds), counts in zip(
            edges.items(), train.agg(*count_exprs).first()
        )
    }
    return {
        request.column: bands.medians
        for request, bands in _describe_bands(
            OrderStatistics(train, edges), cuts
        ).items()
    }


def band_table(train: DataFrame, cols: Sequence[str], bands: int = 10) -> DataFrame:
    """Learn each column's bands and return one row per band with its bounds, count, median and label."""
    rows = []
    for request, column_bands in learn_bands(
        train, (QuantileRequest(column, bands) for column in cols)
    ).items():
        bounds, labels = (None, *column_bands.edges, None), label_texts(
            column_bands.edges
        )
        rows += [
            {
                "column_name": request.column,
                "band": code + 1,
                "lower_edge": bounds[code],
                "upper_edge": bounds[code + 1],
                "n_train": column_bands.counts[code],
                "median_value": column_bands.medians[code],
                "label": labels[code] if any(column_bands.counts) else None,
            }
            for code in range(bands)
        ]
    return create_report_df(train.sparkSession, rows, _BAND_SCHEMA)


def band_assign(
    df: DataFrame, edges: Edges, suffix: str = "", first: int = 0
) -> DataFrame:
    """Map each value to its band number, starting at ``first``. Null and non-finite values map to null.

    Bands are right-closed, unlike those of ``Bucketizer``: a value equal to an edge falls in the lower band.
    """
    return df.withColumns(
        {
            column + suffix: _band_code(column, cuts) + first
            for column, cuts in edges.items()
        }
    )


def band_labels(df: DataFrame, edges: Edges, suffix: str = "") -> DataFrame:
    """Map each value to the human-readable label of its band."""
    return df.withColumns(
        {
            column + suffix: F.get(F.lit(label_texts(cuts)), _band_code(column, cuts))
            for column, cuts in edges.items()
        }
    )


def band_decode(
    df: DataFrame, medians: Mapping[str, Sequence[float]], suffix: str = "_band"
) -> DataFrame:
    """Decode each 1-based band number to its training median, or null if it is out of range."""
    median_arrays = {
        column: F.array(*map(numeric.literal, (None, *values)))
        for column, values in medians.items()
    }
    return df.withColumns(
        {
            column: F.get(values, ref(column + suffix))
            for column, values in median_arrays.items()
        }
    )


def label_texts(edges: Sequence[float]) -> list[str]:
    """Format one label per band, with two decimals if the highest edge is below 10 and none otherwise."""
    decimals = 2 if edges[-1] < 10 else 0
    bounds = [None, *(f"{edge:,.{decimals}f}" for edge in edges), None]
    # Label templates for the first band, each inner band and the last band.
    templates = [
        "Lowest {n}th (under {high})",
        *["{low} to {high}"] * (len(edges) - 1),
        "Highest {n}th (over {low})",
    ]
    return [
        fmt.format(n=len(templates), low=low, high=high)
        for fmt, (low, high) in zip(templates, pairwise(bounds))
    ]


def _band_code(column: str, edges: Sequence[float]) -> Column:
    return F.expr(sql.band_code(sql.name(column), edges))


def _describe_bands(
    statistics: OrderStatistics, cuts: Mapping[QuantileRequest, Sequence[CutPoint]]
) -> dict[QuantileRequest, Bands]:
    """Compute band counts and medians. A band is a range of ranks, so its median comes from the middle one or two."""
    rank_spans = {}
    for request, cut_points in cuts.items():
        bounds = [
            0,
            *(cut.n_at_or_below for cut in cut_points),
            statistics.count(request.column, request.without),
        ]
        rank_spans[request] = [range(start, stop) for start, stop in pairwise(bounds)]

    def get_median_ranks(request: QuantileRequest, span: range) -> list[RankRequest]:
        ranks = span[(len(span) - 1) // 2 : len(span) // 2 + 1]
        return [RankRequest(request.column, rank, request.without) for rank in ranks]

    results = statistics.locate(
        rank
        for request in rank_spans
        for span in rank_spans[request]
        for rank in get_median_ranks(request, span)
    )

    def get_median(request: QuantileRequest, span: range) -> float:
        values = [results[rank].value for rank in get_median_ranks(request, span)]
        return sum(values) / len(values) if values else math.nan

    return {
        request: Bands(
            edges=tuple(cut.value for cut in cuts[request]),
            counts=tuple(len(span) for span in rank_spans[request]),
            medians=tuple(get_median(request, span) for span in rank_spans[request]),
        )
        for request in cuts
    }
