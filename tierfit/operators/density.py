"""Aggregations for histograms, kernel density estimates and pair plots."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.functions import numeric, sql
from tierfit.functions.sql import ref
from tierfit.operators.columns import stack_finite
from tierfit.operators.quantiles import OrderStatistics, QuantileRequest

# Distance, in bandwidths, at which the Gaussian kernel underflows to zero in double precision.
_KERNEL_RADIUS = 39
# This bin width and series degree keep the truncation error below 1e-20 of the kernel's peak. An even degree keeps
# the series positive.
_BINS_PER_BANDWIDTH, _SERIES_DEGREE = 4, 16


def histogram(df: DataFrame, col: str, bins: int | str = "auto") -> DataFrame:
    """Count a column's finite values in equal-width bins, including empty bins. The last bin is right-inclusive."""
    if bins == "auto":
        order_stats = OrderStatistics(df, [col])
        (quartiles,) = order_stats.quantiles([QuantileRequest(col, 4)]).values()
        low, high = order_stats.extremes(col)
        bins = _auto_bins(
            order_stats.count(col), high - low, quartiles[2] - quartiles[0]
        )
    else:
        low, high = finite_extremes(df, [col])[col]
    if math.isnan(low):
        return create_report_df(
            df.sparkSession,
            [],
            "bin_no int, lower_edge double, upper_edge double, n_values bigint",
        )

    binned_df = df.select(
        numeric.equal_width_bin(ref(col), low, high, bins).alias("bin_no"),
        F.lit(1).alias("n_values"),
    )
    bin_no = F.col("bin_no")
    return _sum_by_index(binned_df.filter(bin_no.isNotNull()), bins).select(
        "bin_no",
        (low + bin_no * (high - low) / bins).alias("lower_edge"),
        (low + (bin_no + 1) * (high - low) / bins).alias("upper_edge"),
        "n_values",
    )


def kernel_density(df: DataFrame, col: str, grid: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE at ``grid`` points from the minimum to the maximum, using Scott's bandwidth.

    Uses the fast Gauss transform (Greengard and Strain, 1991). For a value ``s`` bandwidths from its bin center and
    a grid point ``t`` bandwidths from that center, the kernel is ``exp(-t * t / 2) * exp(-s * s / 2) * exp(t * s)``.
    The last factor expands as a power series, so a few moments of ``s`` summarize a bin for every grid point. Only
    those moments are shuffled, for at most 320 bins per point, regardless of the column's cardinality.
    """
    values_df = stack_finite(df, [col])
    value = F.col("value")
    n, stddev, low, high = values_df.agg(
        F.count("*"), F.stddev_samp(value), F.min(value), F.max(value)
    ).first()
    if low == high:
        return create_report_df(
            df.sparkSession,
            [],
            "point_no int, x double, density double, bandwidth double",
        )

    bandwidth = stddev * n**-0.2
    step = (high - low) / (grid - 1)
    radius = _KERNEL_RADIUS * bandwidth
    width = bandwidth / _BINS_PER_BANDWIDTH
    x = low + F.col("point_no") * (high - low) / (grid - 1)
    bin_center = low + F.col("bin") * width
    is_near_grid_point = (
        F.abs(value - low - F.rint((value - low) / step) * step) < radius
    )
    binned_df = values_df.filter(is_near_grid_point).withColumn(
        "bin", F.rint((value - low) / width)
    )
    offsets_df = binned_df.select(
        "bin", ((value - bin_center) / bandwidth).alias("s")
    ).selectExpr("*", "exp(-s * s / 2) AS bell")
    powers = range(_SERIES_DEGREE + 1)
    moments_df = offsets_df.groupBy("bin").agg(
        *(F.expr(f"sum(bell{' * s' * power}) AS m{power}") for power in powers)
    )

    first_point = F.floor((bin_center - radius - low) / step)
    last_point = F.ceil((bin_center + radius - low) / step)
    point_indices = F.sequence(
        F.greatest(first_point, F.lit(0)).cast("int"),
        F.least(last_point, F.lit(grid - 1)).cast("int"),
    )
    series = sql.linear_combination(
        0,
        (1 / math.factorial(power) for power in powers),
        (f"m{k} * pow(t, {k})" for k in powers),
    )
    exploded_df = moments_df.withColumn(
        "point_no", F.explode(point_indices)
    ).withColumn("t", (x - bin_center) / bandwidth)
    weights_df = exploded_df.selectExpr(
        "point_no", f"exp(-t * t / 2) * {series} AS weight"
    )
    density = F.col("weight") / (n * bandwidth * math.sqrt(2 * math.pi))
    curve_cols = {"x": x, "density": density, "bandwidth": F.lit(bandwidth)}
    return project(_sum_by_index(weights_df, grid), ["point_no"], curve_cols)


def pairwise_density(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Compute a ``bins`` by ``bins`` 2D histogram for every column pair, omitting empty cells.

    Each task accumulates all counts in one array to avoid emitting a row per record and pair.
    """
    bin_indices = [
        F.coalesce(numeric.equal_width_bin(ref(column), low, high, bins), F.lit(bins))
        for column, (low, high) in finite_extremes(df, cols).items()
    ]
    indexed_pairs = [(index, *pair) for index, pair in enumerate(combinations(cols, 2))]
    pairs_df = create_report_df(
        df.sparkSession, indexed_pairs, "pair int, column_x string, column_y string"
    )
    return (
        df.select(F.array(*bin_indices).alias("codes"))
        .mapInArrow(
            partial(_count_pair_bins, len(cols), bins),
            "pair int, bin_x int, bin_y int, n bigint",
        )
        .groupBy("pair", "bin_x", "bin_y")
        .agg(F.sum("n").alias("n_records"))
        .join(F.broadcast(pairs_df), "pair")
        .select("column_x", "column_y", "bin_x", "bin_y", "n_records")
    )


def finite_extremes(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return each column's minimum and maximum finite values, or NaN if it has none."""
    values = [numeric.finite(ref(column)) for column in cols]
    bounds = df.agg(*(F.array(F.min(value), F.max(value)) for value in values)).first()
    return {
        column: (math.nan, math.nan) if low is None else (low, high)
        for column, (low, high) in zip(cols, bounds)
    }


def _auto_bins(n: int, value_range: float, iqr: float) -> int:
    """Choose a bin count from the smaller of the Sturges and Freedman-Diaconis bin widths.

    The Freedman-Diaconis width is bounded below by half the width from the square-root rule.
    """
    if not value_range > 0:
        return 1
    fd_width = max(2 * iqr / n ** (1 / 3), value_range / (2 * math.sqrt(n)))
    return math.ceil(value_range / min(value_range / (math.log2(n) + 1), fd_width))


def _sum_by_index(df: DataFrame, size: int) -> DataFrame:
    """Sum the second column grouped by the first, zero-filling missing indices from 0 to ``size - 1``."""
    index_col, value_col = df.columns
    zeros_df = df.sparkSession.range(size, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0)
    )
    return df.union(zeros_df).groupBy(index_col).agg(F.sum(value_col).alias(value_col))


def _count_pair_bins(
    width: int, bins: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's rows by column pair and 2D bin.

    Missing values use the sentinel index ``bins``, whose cells are dropped from the output.
    """
    pairs = list(combinations(range(width), 2))
    grid_size = bins + 1
    counts = np.zeros((len(pairs), grid_size * grid_size), np.int64)
    for batch in batches:
        bin_indices = (
            batch["codes"]
            .flatten()
            .to_numpy()
            .reshape(-1, width)
            .T.astype(np.intp, order="C")
        )
        row_offsets = bin_indices * grid_size
        for pair_counts, (x, y) in zip(counts, pairs):
            pair_counts += np.bincount(
                row_offsets[x] + bin_indices[y], minlength=grid_size * grid_size
            )
    grids = counts.reshape(-1, grid_size, grid_size)[:, :bins, :bins]
    pair, bin_x, bin_y = (index.astype(np.int32) for index in np.nonzero(grids))
    yield pa.record_batch(
        {"pair": pair, "bin_x": bin_x, "bin_y": bin_y, "n": grids[pair, bin_x, bin_y]}
    )
