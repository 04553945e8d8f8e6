"""Leave-one-group-out cross-validation for banded models, whose edges must also be learned without the group.

The results match full refits, and the number of passes is independent of the number of groups and models. Holding
out ``m`` rows shifts an edge by at most ``m`` ranks, so a *small* group can only change the band codes of values in a
narrow window around each edge. The histograms of those windows have a fixed size regardless of the table size. They
are sent to every task, which then computes the edges and the fit for each small group in its partition.

Holding out a *large* group can shift the edges arbitrarily far. Its histograms stay distributed, range-partitioned by
value, as described in ``large_groups``. None of the thresholds below affects the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, create_report_df
from tierfit.functions import sql
from tierfit.functions.sql import ref
from tierfit.model import ModelSpec
from tierfit.numerics.arrays import as_matrix
from tierfit.numerics.groups import GroupBatch, iter_complete_groups
from tierfit.numerics.rebanding import (
    Grid,
    DesignLayout,
    GroupValueCounts,
    BandHistogram,
    edge_positions,
    order_statistics_excluding_group,
)
from tierfit.numerics.subtraction import Basis
from tierfit.operators.band_tallies import (
    NO_COLUMN,
    to_band_histogram,
    build_histogram_entries,
)
from tierfit.operators.joins import sized_lookup_join
from tierfit.operators.large_groups import LargeGroups, value_ranges
from tierfit.operators.quantiles import OrderStatistics, RankRequest, QuantileRequest
from tierfit.operators.training import fit_on_all_rows
from tierfit.session import run_concurrently

# Budget for the total number of values across all edge windows. Determines the row limit for a small group.
WINDOW_VALUES = 1 << 15
# That row limit is clamped to this range, regardless of the number of edges.
SMALL_GROUP_ROWS = (64, 8192)
# With up to this many large groups, full refits are cheaper: they share two passes and shuffle no rows.
FEW_LARGE_GROUPS = 8


def group_errors_schema(df: DataFrame, group: str) -> str:
    """Return the DDL schema for error metrics per model and group."""
    return f"model string, key {dict(df.dtypes)[group]}, n_records bigint, rmse double, mean_error double"


def banded_group_errors(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    group: str,
    refit: Callable[[Sequence[tuple]], DataFrame],
) -> DataFrame:
    """Compute holdout errors per model and group, with edges and coefficients learned from all other groups.

    Errors are null for the few groups whose contribution cannot be subtracted without losing precision. If there are
    only a few large groups, their errors come from calling ``refit`` with their keys and row counts.
    """
    spark = df.sparkSession
    schema = group_errors_schema(df, group)
    columns = _SharedColumns(specs)
    # Wrap the join key in a struct to make the join null-safe.
    rows = df.select(
        F.struct(ref(group).alias("key")).alias("box"),
        sql.double_array(columns.formulas).alias("numbers"),
    )
    n_edges = sum(term.bands - 1 for spec in specs for term in spec.banded_terms)
    small_group_limit = int(np.clip(WINDOW_VALUES // n_edges, *SMALL_GROUP_ROWS))
    sizes, statistics, fitted = run_concurrently(
        spark,
        partial(_GroupSizes.of, rows, small_group_limit),
        partial(
            OrderStatistics, df, [request.column for request in columns.banded.values()]
        ),
        partial(fit_on_all_rows, df, columns.unbanded),
    )
    if not sizes.n:
        return create_report_df(spark, [], schema)
    for spec in specs:
        spec.require_finite(
            [
                term.name
                for term in spec.banded_terms
                if statistics.count(term.source) < sizes.n
            ]
        )

    global_edges, windows = _edges_and_windows(statistics, columns.banded, sizes)
    bases = [
        Basis.of(model.fit, np.append(model.fit.centre, 0.0))
        for model in fitted.values()
    ]
    layouts = columns.layouts(bases, global_edges)
    aggregate_windows = partial(_aggregate_windows, rows, layouts, windows)
    if not sizes.n_large:
        window_stats, large_errors_df = aggregate_windows(), create_report_df(
            spark, [], schema
        )
    elif sizes.n_large <= FEW_LARGE_GROUPS:
        large_sizes_df = sizes.large.select("box.key", "n_records")
        window_stats, large_errors_df = run_concurrently(
            spark, aggregate_windows, lambda: refit(large_sizes_df.collect())
        )
    else:
        ranges = value_ranges(spark, statistics, columns.banded, small_group_limit)
        find_edges = partial(LargeGroups, sizes.rows, ranges, layouts, sizes.n_large)
        window_stats, large_groups = run_concurrently(
            spark, aggregate_windows, find_edges
        )
        scored_df = sizes.large.join(
            large_groups.errors(rows, [stats.products for stats in window_stats]),
            "group",
        )
        large_errors_df = scored_df.select(
            "model", "box.key", "n_records", "rmse", "mean_error"
        )

    small_groups_df = sizes.rows.filter(F.isnull("group")).select("box.key", "numbers")
    sorted_df = small_groups_df.repartition("key").sortWithinPartitions("key")
    small_errors_df = sorted_df.mapInArrow(
        partial(_score_small_groups, window_stats, len(columns.formulas)), schema
    )
    return small_errors_df.unionByName(large_errors_df)


class _SharedColumns:
    """The columns shared by all models: a constant 1, the raw value for each banding, unbanded terms and targets."""

    def __init__(self, specs: Sequence[ModelSpec]) -> None:
        self._bandings = [
            [QuantileRequest(term.source, term.bands) for term in spec.banded_terms]
            for spec in specs
        ]
        self.banded = dict(
            enumerate(
                dict.fromkeys(
                    request for requests in self._bandings for request in requests
                ),
                1,
            )
        )
        self.unbanded = [
            spec.only(term.name for term in spec.terms if not term.is_banded)
            for spec in specs
        ]
        self._plain = [
            [column.formula for column in spec.design().values()]
            for spec in self.unbanded
        ]
        unbanded_formulas = dict.fromkeys(
            formula for formulas in self._plain for formula in formulas
        )
        self.formulas = [
            "1",
            *(sql.name(request.column) for request in self.banded.values()),
            *unbanded_formulas,
        ]

    def layouts(
        self, bases: Sequence[Basis], global_edges: Mapping[int, np.ndarray]
    ) -> list[DesignLayout]:
        """Build each model's design layout from the basis of its unbanded terms and the full-table edges."""
        layouts = []
        for spec, formulas, requests, basis in zip(
            self.unbanded, self._plain, self._bandings, bases, strict=True
        ):
            edges = {
                column: global_edges[column]
                for column, request in self.banded.items()
                if request in requests
            }
            layouts.append(
                DesignLayout(
                    spec.name, list(map(self.formulas.index, formulas)), basis, edges
                )
            )
        return layouts


class _GroupSizes(NamedTuple):
    """The ``large`` groups, each with a ``group`` ID and ``n_records``, and the input ``rows`` left-joined to them.

    ``reach`` is the row count of the largest small group, and ``n`` is the total row count.
    """

    rows: DataFrame
    large: DataFrame
    n: int
    n_large: int
    reach: int

    @classmethod
    def of(cls, rows: DataFrame, limit: int) -> _GroupSizes:
        size = F.col("n_records")
        counts_df = rows.groupBy("box").agg(F.count("*").alias("n_records"))
        sizes_df = frozen(
            counts_df.withColumn("group", F.monotonically_increasing_id())
        )
        large_groups_df = sizes_df.filter(size > limit)
        joined_df, totals = run_concurrently(
            rows.sparkSession,
            partial(
                sized_lookup_join, rows, large_groups_df, ["box"], "left", ["numbers"]
            ),
            sizes_df.agg(
                F.sum(size),
                F.count_if(size > limit),
                F.max(F.when(size > limit, 0).otherwise(size)),
            ).first,
        )
        return cls(joined_df, large_groups_df, *totals)


class _Windows(NamedTuple):
    """One model's cross-products under the full-table edges, and the edge-window histogram of each banded column."""

    layout: DesignLayout
    products: np.ndarray
    tallies: dict[int, BandHistogram]

    def errors(self, groups: GroupBatch) -> pa.RecordBatch:
        """Compute each small group's holdout errors, using the edges and the fit learned from all other rows."""
        layout = self.layout
        group_ids = np.repeat(np.arange(len(groups)), groups.sizes)
        edges = {
            column: self._edges_without(groups, group_ids, column)
            for column in self.tallies
        }
        deltas = np.zeros((len(groups), layout.width, layout.width))
        for column, histogram in self.tallies.items():
            deltas[:, layout.place(column)] = histogram.changes(layout, column, edges)
        total_products = (self.products + deltas + deltas.mT) * np.outer(
            layout.is_fitted, layout.is_fitted
        )
        design = layout.design(
            groups.rows,
            {column: group_edges[group_ids] for column, group_edges in edges.items()},
        )
        errors = groups.held_out_errors(design * layout.is_fitted, total_products)
        return pa.record_batch(
            {"model": pa.repeat(layout.model, len(groups)), **errors}
        )

    def _edges_without(
        self, groups: GroupBatch, group_ids: np.ndarray, column: int
    ) -> np.ndarray:
        values = self.tallies[column].values
        cum_counts = self.tallies[column].before[:, 0].astype(np.int64)
        ranks, fractions = edge_positions(
            cum_counts[-1] - groups.sizes, len(self.layout.usual[column]) + 1
        )
        held_out = GroupValueCounts(
            group_ids, groups.rows[:, column], np.ones_like(group_ids)
        )
        lower, upper = order_statistics_excluding_group(
            values,
            cum_counts,
            held_out,
            np.arange(len(groups))[:, None],
            ranks,
            -np.inf,
        )
        return lower + (upper - lower) * fractions


def _edges_and_windows(
    statistics: OrderStatistics,
    banded: Mapping[int, QuantileRequest],
    sizes: _GroupSizes,
) -> tuple[dict[int, np.ndarray], dict[int, Grid]]:
    """Return each column's full-table edges and a grid that is exact wherever a small group can shift an edge."""
    rank_requests = {}
    for column, (source, bands, _) in banded.items():
        start = edge_positions(sizes.n - sizes.reach, bands)[0][0]
        ranks = [
            *edge_positions(sizes.n, bands)[0],
            start,
            np.minimum(start + sizes.reach + 1, sizes.n - 1),
        ]
        rank_requests[column] = [
            RankRequest(source, rank) for rank in np.ravel(ranks).tolist()
        ]
    results = statistics.locate(
        request for requests in rank_requests.values() for request in requests
    )

    global_edges, windows = {}, {}
    for column, (source, bands, _) in banded.items():
        lower, upper, starts, stops = np.reshape(
            [results[request].value for request in rank_requests[column]], (4, -1)
        )
        global_edges[column] = (
            lower + (upper - lower) * edge_positions(sizes.n, bands)[1]
        )
        bounds = np.unique(
            [
                *np.nextafter(starts, -np.inf),
                *starts,
                *stops,
                statistics.extremes(source)[1],
            ]
        )
        in_window = np.searchsorted(starts, bounds, "right") > np.searchsorted(
            stops, bounds
        )
        windows[column] = Grid(
            bounds, in_window, in_window, np.zeros(len(bounds), np.int64)
        )
    return global_edges, windows


def _aggregate_windows(
    rows: DataFrame, layouts: Sequence[DesignLayout], windows: Mapping[int, Grid]
) -> list[_Windows]:
    all_entries = (
        build_histogram_entries(rows, layouts, windows).drop("shelf").toArrow()
    )
    window_stats = []
    for model, layout in enumerate(layouts):
        entries = all_entries.filter(pc.field("model") == model)
        histograms = {
            column: to_band_histogram(
                entries.filter(pc.field("column") == column), layout
            )
            for column in layout.usual
        }
        products = np.array(
            entries.filter(pc.field("column") == NO_COLUMN)
            .sort_by("value")["sums"]
            .to_pylist(),
            float,
        )
        window_stats.append(_Windows(layout, products[:, : layout.width], histograms))
    return window_stats


def _score_small_groups(
    tallied: Sequence[_Windows], width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    group_batches = (
        GroupBatch.of_records(batch["key"], as_matrix(batch["numbers"], width))
        for batch in batches
    )
    for groups in iter_complete_groups(group_batches):
        yield from (
            windows.errors(chunk) for chunk in groups.in_stacks() for windows in tallied
        )
