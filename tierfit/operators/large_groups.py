"""Holdout validation of banded models for large groups, using range-partitioned counts and histograms.

Each banded column is split into ranges with roughly equal row counts. Adjacent ranges form *buckets* (the ``shelf``
column), each small enough for one task, and each group's queries are routed to the relevant buckets:

1. Count each group's rows by range to find which ranges contain its band edges, and at which ranks.
2. Count the values in only those ranges. Each bucket resolves its rank queries to values, which determine the edges.
3. Build design matrix histograms, exact in the ranges that contain an edge. Each bucket crossed by a group's shifted
   edges computes the cross-product deltas for its rows.
4. Compute each group's cross-products under its edges, chunk by chunk. Subtract them, and solve.

Only lists of ranges are collected to the driver. There is no limit on the size or number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.numerics.arrays import as_columns, as_lists, as_matrix, make_record_batch
from tierfit.numerics.rebanding import (
    Grid,
    DesignLayout,
    GroupValueCounts,
    edge_positions,
    order_statistics_excluding_group,
)
from tierfit.numerics.subtraction import held_out_weights
from tierfit.operators.band_tallies import to_band_histogram, build_histogram_entries
from tierfit.operators.joins import sized_lookup_join
from tierfit.operators.quantiles import OrderStatistics, RankRequest, QuantileRequest

# Number of ranges per shuffle partition, and the minimum total number of ranges, for each column.
_RANGES_PER_PARTITION, MIN_RANGES = 4, 1024
# Start a new bucket once the current bucket's exact ranges contain this many rows.
SHELF_ROWS = 1 << 15
# Approximate number of groups that share a salt (the ``lane`` column) and query the same bucket replica.
GROUPS_PER_LANE = 4096
# Approximate rows per chunk when distributing a group across tasks, and rows per matrix multiplication batch.
PIECE_ROWS, _ROWS_AT_ONCE = 1 << 17, 1 << 13
# Approximate total number of cross-product entries in each batch of groups solved together.
SLOTS_PER_SOLVE = 1 << 17

_ALL_GROUPS = -1
_RANK_QUERY_SCHEMA = "column bigint, group bigint, edge_no bigint, range bigint, place bigint, share double"
_TOTALS_SCHEMA = "model bigint, group bigint, slot bigint, total double"

_Batches = Iterable[pa.RecordBatch]


class ValueRanges(NamedTuple):
    """A column's number of ``bands``, and the upper ``bounds`` and row ``counts`` of its value ranges."""

    bands: int
    bounds: np.ndarray
    counts: np.ndarray

    def grid(self, wanted: np.ndarray) -> Grid:
        """Build a grid that is exact in the ``wanted`` ranges, merging each run of other ranges into one."""
        is_exact = np.isin(np.arange(len(self.bounds)), wanted)
        buckets = (
            np.cumsum(self.counts * is_exact) - self.counts * is_exact
        ) // SHELF_ROWS
        keep_mask = is_exact.copy()
        keep_mask[:-1] |= is_exact[1:]
        keep_mask[-1] = True
        return Grid(
            self.bounds[keep_mask],
            is_exact[keep_mask],
            np.ones(keep_mask.sum(), bool),
            buckets[keep_mask],
        )


def value_ranges(
    spark: SparkSession,
    statistics: OrderStatistics,
    banded: Mapping[int, QuantileRequest],
    smallest: int,
) -> dict[int, ValueRanges]:
    """Split each column into equal-frequency ranges, refined near each edge down to the ``smallest`` group size.

    A group then queries only ranges that are not much larger than itself. A range is never split across tasks, so
    once ranges reach the bucket size, larger tables get more ranges.
    """
    n_ranges = max(
        MIN_RANGES,
        _RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tolerances = {column: {} for column in banded}
    for column, (source, bands, _) in banded.items():
        n = statistics.count(source)
        step = min(math.ceil(n / n_ranges), SHELF_ROWS)
        tolerances[column] = {
            RankRequest(source, rank): step for rank in range(n - 1, -1, -step)
        }
        while (step := step // 2) > smallest:
            nearby_ranks = np.add.outer(
                edge_positions(n, bands)[0][0], [-step, step]
            ).clip(0, n - 1)
            tolerances[column] |= {
                RankRequest(source, rank): step
                for rank in nearby_ranks.ravel().tolist()
            }
    cut_points = statistics.cuts_near(
        {
            request: tol
            for requests in tolerances.values()
            for request, tol in requests.items()
        }
    )

    ranges = {}
    for column, requests in tolerances.items():
        bounds, cum_counts = map(
            np.array,
            zip(*sorted({cut_points[request] for request in requests}), strict=True),
        )
        ranges[column] = ValueRanges(
            banded[column].divisions, bounds, np.diff(cum_counts, prepend=0)
        )
    return ranges


class LargeGroups:
    """Computes band edges and holdout errors for large groups.

    ``rows`` has a ``numbers`` column, plus ``group`` and ``n_records``, which are set for rows in a large group.
    """

    def __init__(
        self,
        rows: DataFrame,
        ranges: Mapping[int, ValueRanges],
        layouts: Sequence[DesignLayout],
        n_groups: int,
    ) -> None:
        self._own_rows = rows.where(F.isnotnull("group"))
        self._layouts = layouts
        self._n_groups = n_groups
        self._lanes = math.ceil(n_groups / GROUPS_PER_LANE)
        self._lane = F.pmod(F.xxhash64("group"), F.lit(self._lanes))
        self._n_edges = {
            column: col_ranges.bands - 1 for column, col_ranges in ranges.items()
        }
        self._edges = frozen(self._found_edges(rows, ranges))

        schema = "column bigint, range bigint"
        edge_ranges_df = self._edges.mapInArrow(
            partial(_ranges_of_edges, ranges, self._n_edges), schema
        )
        global_edges = {
            column: edges
            for layout in layouts
            for column, edges in layout.usual.items()
        }
        self._grids = _grids(edge_ranges_df, ranges, global_edges)

    def errors(self, all_rows: DataFrame, products: Sequence[np.ndarray]) -> DataFrame:
        """Return ``model``, ``group``, ``rmse`` and ``mean_error``, given each model's cross-products under the global edges."""
        layouts, n_edges = self._layouts, self._n_edges
        schema = "model bigint, column bigint, group bigint, edges array<double>, shelves array<bigint>"
        shifts_df = self._edges.mapInArrow(
            partial(_edge_shifts, layouts, self._grids, n_edges), schema
        )
        queries_df = shifts_df.withColumn("shelf", F.explode("shelves")).drop("shelves")
        histogram_df = build_histogram_entries(all_rows, layouts, self._grids)
        keys = ["model", "column", "shelf"]
        deltas_df = self._answers(
            histogram_df, queries_df, keys, partial(_changes, layouts), _TOTALS_SCHEMA
        )

        n_chunks = F.ceil(F.col("n_records") / PIECE_ROWS)
        chunk_id = F.pmod(
            F.xxhash64(F.spark_partition_id(), "numbers"), n_chunks
        ).alias("piece")
        chunks = self._own_rows.select("group", chunk_id, "numbers").groupBy(
            "group", "piece"
        )
        all_chunk_ids = F.explode(F.sequence(F.lit(0), n_chunks - 1))
        replicated_edges = self._edges.withColumn("piece", all_chunk_ids).groupBy(
            "group", "piece"
        )
        group_products_df = chunks.cogroup(replicated_edges).applyInArrow(
            lambda rows, edges: _group_cross_products(layouts, n_edges, rows, edges),
            _TOTALS_SCHEMA,
        )

        totals_df = (
            deltas_df.union(group_products_df)
            .groupBy("model", "group", "slot")
            .agg(F.sum("total").alias("total"))
        )
        schema = "model string, group bigint, rmse double, mean_error double"
        n_slots = self._n_groups * 2 * max(layout.width for layout in layouts) ** 2
        batch_id = F.pmod(
            F.xxhash64("group"), F.lit(math.ceil(n_slots / SLOTS_PER_SOLVE))
        )
        return totals_df.groupBy("model", batch_id).applyInArrow(
            lambda batch: _solved(layouts, products, batch), schema
        )

    def _found_edges(
        self, rows: DataFrame, ranges: Mapping[int, ValueRanges]
    ) -> DataFrame:
        """Return each ``group`` with its ``n_records`` and the concatenated ``edges`` of all columns."""
        bounds = {column: col_ranges.bounds for column, col_ranges in ranges.items()}
        range_counts_df = _aggregate_counts(
            self._own_rows, partial(_range_counts, bounds), "range bigint"
        )
        schema = f"{_RANK_QUERY_SCHEMA}, n_records bigint"
        queries_df = frozen(
            range_counts_df.groupBy("group").applyInArrow(
                lambda counts: _build_rank_queries(ranges, counts), schema
            )
        )

        grids = _grids(queries_df, ranges, dict.fromkeys(ranges, np.empty(0)))
        counts_df = frozen(
            _aggregate_counts(
                rows, partial(_value_counts, grids), "shelf bigint, value double"
            )
        )
        bucketed_df = queries_df.mapInArrow(
            partial(_with_bucket, ranges, grids), f"{schema}, shelf bigint"
        )
        queries_and_counts_df = bucketed_df.unionByName(
            counts_df.where(F.col("group") != _ALL_GROUPS), allowMissingColumns=True
        )
        global_counts_df = counts_df.where(F.col("group") == _ALL_GROUPS).toDF(
            *counts_df.columns
        )
        keys = ["column", "shelf"]
        values_df = self._answers(
            global_counts_df,
            queries_and_counts_df,
            keys,
            partial(_values, ranges),
            f"{schema}, value double",
        )

        edge = F.min("value") + (F.max("value") - F.min("value")) * F.col("share")
        by_edge = values_df.repartition("group").groupBy(
            "group", "n_records", "column", "edge_no", "share"
        )
        sorted_edges = F.sort_array(
            F.collect_list(F.struct("column", "edge_no", "edge"))
        )["edge"]
        return (
            by_edge.agg(edge.alias("edge"))
            .groupBy("group", "n_records")
            .agg(sorted_edges.alias("edges"))
        )

    def _answers(
        self,
        buckets_df: DataFrame,
        asked: DataFrame,
        keys: Sequence[str],
        answer: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup each bucket with its queries in ``asked`` and apply ``answer``.

        Queries are salted by group (the ``lane`` column), and each bucket is replicated for every salt that queries it.
        """
        asked = asked.withColumn("lane", self._lane)
        if self._lanes == 1:
            replicated_df = buckets_df.withColumn("lane", F.lit(0).cast("bigint"))
        else:
            salts_df = frozen(
                asked.groupBy(*keys).agg(F.collect_set("lane").alias("lane"))
            )
            replicated_df = sized_lookup_join(
                buckets_df, salts_df, keys, "inner", ["value"]
            ).withColumn("lane", F.explode("lane"))

        def resolve_queries(shelf: pa.Table, queries: pa.Table) -> pa.Table:
            return pa.table(
                answer(shelf, queries) if len(shelf) and len(queries) else {}
            )

        cogrouped = replicated_df.groupBy(*keys, "lane").cogroup(
            asked.groupBy(*keys, "lane")
        )
        return cogrouped.applyInArrow(
            lambda shelf, queries: resolve_queries(shelf, queries), schema
        )


def _grids(
    wanted: DataFrame,
    ranges: Mapping[int, ValueRanges],
    values: Mapping[int, np.ndarray],
) -> dict[int, Grid]:
    """Build a grid per column that is exact in each ``range`` listed in ``wanted`` and in those containing ``values``."""
    columns, range_ids = as_columns(
        wanted.select("column", "range").distinct().toArrow(), "column", "range"
    )
    return {
        column: col_ranges.grid(
            np.append(
                range_ids[columns == column],
                np.searchsorted(col_ranges.bounds, values[column]),
            )
        )
        for column, col_ranges in ranges.items()
    }


def _aggregate_counts(
    rows: DataFrame, count: Callable[[np.ndarray, np.ndarray], _Batches], keys: str
) -> DataFrame:
    def count_batches(batches: _Batches) -> _Batches:
        for batch in batches:
            matrix = batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
            yield from count(batch["group"].fill_null(_ALL_GROUPS).to_numpy(), matrix)

    counts_df = rows.select("group", "numbers").mapInArrow(
        count_batches, f"column bigint, group bigint, {keys}, n bigint"
    )
    return counts_df.groupBy(*counts_df.columns[:-1]).agg(F.sum("n").alias("n"))


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    pair_counts = (
        pa.table({"a": first, "b": second})
        .group_by(["a", "b"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    return as_columns(pair_counts, "a", "b", "count_all")


def _range_counts(
    bounds: Mapping[int, np.ndarray], groups: np.ndarray, rows: np.ndarray
) -> _Batches:
    for column, col_bounds in bounds.items():
        group, range_id, n = _count_pairs(
            groups, np.searchsorted(col_bounds, rows[:, column])
        )
        yield make_record_batch(column=column, group=group, range=range_id, n=n)


def _value_counts(
    grids: Mapping[int, Grid], groups: np.ndarray, rows: np.ndarray
) -> _Batches:
    """Count rows per value in the exact ranges, both overall (``_ALL_GROUPS``) and for each large group."""
    for column, grid in grids.items():
        is_exact = grid.exact[grid.ranges(rows[:, column])]
        for group_ids, mask in (
            (np.full_like(groups, _ALL_GROUPS), is_exact),
            (groups, is_exact & (groups != _ALL_GROUPS)),
        ):
            group, value, n = _count_pairs(group_ids[mask], rows[mask, column])
            yield make_record_batch(
                column=column,
                group=group,
                shelf=grid.shelves[grid.ranges(value)],
                value=value,
                n=n,
            )


def _build_rank_queries(
    ranges: Mapping[int, ValueRanges], counts: pa.Table
) -> pa.Table:
    """Locate the two values adjacent to each of a group's edges by range and rank within it, excluding the group's rows."""
    (columns, groups, range_ids, n), queries = (
        as_columns(counts, "column", "group", "range", "n"),
        [],
    )
    for column, (bands, _, global_counts) in ranges.items():
        train_counts = global_counts.copy()
        train_counts[range_ids[columns == column]] -= n[columns == column]
        (ranks, fraction), cum_counts = edge_positions(
            train_counts.sum(), bands
        ), np.cumsum(train_counts)
        indices = np.searchsorted(cum_counts[:-1], ranks, "right")
        edge = {
            "edge_no": np.arange(1, bands),
            "range": indices,
            "place": ranks - cum_counts[indices] + train_counts[indices],
            "share": fraction,
        }
        queries.append(
            make_record_batch(
                column=column,
                group=groups[0],
                **edge,
                n_records=(global_counts - train_counts).sum(),
            )
        )
    return pa.Table.from_batches(queries)


def _with_bucket(
    ranges: Mapping[int, ValueRanges], grids: Mapping[int, Grid], batches: _Batches
) -> _Batches:
    for batch in batches:
        (columns, range_ids), buckets = as_columns(batch, "column", "range"), np.zeros(
            len(batch), np.int64
        )
        for column, grid in grids.items():
            buckets[columns == column] = grid.shelves[
                grid.ranges(ranges[column].bounds[range_ids[columns == column]])
            ]
        yield batch.append_column("shelf", pa.array(buckets))


def _values(
    ranges: Mapping[int, ValueRanges], shelf: pa.Table, lane: pa.Table
) -> pa.Table:
    """Resolve each rank query to a value. ``lane`` contains both the queries and their groups' value counts."""
    values, counts = as_columns(shelf.sort_by("value"), "value", "n")
    _, groups = np.unique(lane["group"], return_inverse=True)
    is_count = lane["n"].is_valid().to_numpy()
    group_counts = GroupValueCounts(
        groups[is_count], *as_columns(lane.filter(is_count), "value", "n")
    )
    queries = lane.filter(~is_count)

    range_ids, ranks = as_columns(queries, "range", "place")
    lower_bounds = np.append(-np.inf, ranges[shelf["column"][0].as_py()].bounds)[
        range_ids
    ]
    cum_counts = np.cumulative_sum(counts, include_initial=True)
    resolved_values = order_statistics_excluding_group(
        values, cum_counts, group_counts, groups[~is_count], ranks, lower_bounds
    )
    return queries.drop_columns(["shelf", "value", "n", "lane"]).append_column(
        "value", pa.array(resolved_values)
    )


def _split_edges_by_column(
    edges: pa.Array, n_edges: Mapping[int, int]
) -> dict[int, np.ndarray]:
    widths = list(n_edges.values())
    return dict(
        zip(
            n_edges,
            np.hsplit(as_matrix(edges, sum(widths)), np.cumsum(widths[:-1], dtype=int)),
            strict=True,
        )
    )


def _ranges_of_edges(
    ranges: Mapping[int, ValueRanges], n_edges: Mapping[int, int], batches: _Batches
) -> _Batches:
    for batch in batches:
        for column, edges in _split_edges_by_column(batch["edges"], n_edges).items():
            yield make_record_batch(
                column=column,
                range=np.unique(np.searchsorted(ranges[column].bounds, edges)),
            )


def _edge_shifts(
    layouts: Sequence[DesignLayout],
    grids: Mapping[int, Grid],
    n_edges: Mapping[int, int],
    batches: _Batches,
) -> _Batches:
    """Per group, model and banded column, yield the model's ``edges`` and the buckets (``shelves``) that column's edges cross."""
    for batch in batches:
        edges, groups = (
            _split_edges_by_column(batch["edges"], n_edges),
            batch["group"].to_numpy(),
        )
        for model, layout in enumerate(layouts):
            model_edges = as_lists(
                np.hstack([edges[column] for column in layout.usual])
            )
            for column, global_edges in layout.usual.items():
                keys = make_record_batch(model=model, column=column, group=groups)
                crossed_buckets = pa.array(
                    _buckets_between(grids[column], global_edges, edges[column]),
                    pa.list_(pa.int64()),
                )
                yield keys.append_column("edges", model_edges).append_column(
                    "shelves", crossed_buckets
                )


def _buckets_between(
    grid: Grid, global_edges: np.ndarray, shifted_edges: np.ndarray
) -> Iterator[np.ndarray]:
    buckets, range_to_bucket = np.unique(grid.shelves, return_inverse=True)
    old = range_to_bucket[grid.ranges(global_edges)]
    new = range_to_bucket[grid.ranges(shifted_edges)]
    count_by_bucket = partial(np.bincount, minlength=len(buckets) + 1)
    for first, last, is_shifted in zip(
        np.minimum(old, new),
        np.maximum(old, new),
        shifted_edges != global_edges,
        strict=True,
    ):
        yield buckets[
            np.flatnonzero(
                np.cumsum(
                    count_by_bucket(first[is_shifted])
                    - count_by_bucket(last[is_shifted] + 1)
                )
            )
        ]


def _changes(
    layouts: Sequence[DesignLayout], shelf: pa.Table, asked: pa.Table
) -> pa.RecordBatch:
    """Compute one bucket's cross-product deltas for each group.

    ``slot`` indexes a group's flattened delta matrix followed by the group's own cross-products.
    """
    model, column = (asked[key][0].as_py() for key in ("model", "column"))
    layout = layouts[model]
    edges = _split_edges_by_column(
        asked["edges"].combine_chunks(),
        {key: len(global_edges) for key, global_edges in layout.usual.items()},
    )
    slots = layout.place(column) * layout.width + np.arange(layout.width)
    deltas = to_band_histogram(shelf, layout).changes(layout, column, edges)
    return make_record_batch(
        model=model, group=asked["group"].to_numpy()[:, None], slot=slots, total=deltas
    )


def _group_cross_products(
    layouts: Sequence[DesignLayout],
    n_edges: Mapping[int, int],
    piece: pa.Table,
    group: pa.Table,
) -> pa.Table:
    if not len(piece):
        return pa.table({})
    row_batches = [
        batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
        for batch in piece.to_batches(_ROWS_AT_ONCE)
    ]
    edges = {
        key: col_edges[0]
        for key, col_edges in _split_edges_by_column(
            group["edges"].combine_chunks(), n_edges
        ).items()
    }
    results = []
    for model, layout in enumerate(layouts):
        designs, slots = (
            layout.design(rows, edges) for rows in row_batches
        ), layout.width**2 + np.arange(layout.width**2)
        products = np.ravel(sum(design.T @ design for design in designs))
        results.append(
            make_record_batch(
                model=model, group=group["group"].to_numpy(), slot=slots, total=products
            )
        )
    return pa.Table.from_batches(results)


def _solved(
    layouts: Sequence[DesignLayout], products: Sequence[np.ndarray], totals: pa.Table
) -> pa.Table:
    model = totals["model"][0].as_py()
    layout, (groups, group_indices) = layouts[model], np.unique(
        totals["group"], return_inverse=True
    )
    flat_totals = np.zeros((len(groups), 2 * layout.width**2))
    flat_totals[group_indices, totals["slot"].to_numpy()] = totals["total"].to_numpy()
    deltas, group_products = flat_totals.reshape(
        -1, 2, layout.width, layout.width
    ).swapaxes(0, 1)

    is_fitted = np.outer(layout.is_fitted, layout.is_fitted)
    weights = held_out_weights(
        (products[model] + deltas + deltas.mT) * is_fitted, group_products * is_fitted
    )
    means = np.einsum("gij,gj->gi", group_products, weights) / group_products[:, 0, :1]
    errors = {
        "rmse": np.sqrt(np.maximum(np.einsum("gi,gi->g", means, weights), 0)),
        "mean_error": means[:, 0],
    }
    error_columns = {
        name: pa.array(values, from_pandas=True) for name, values in errors.items()
    }
    return pa.table(
        {
            "model": pa.repeat(layout.model, len(groups)),
            "group": groups,
            **error_columns,
        }
    )
