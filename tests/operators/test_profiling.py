"""Tests for profiling constant, empty and boolean columns, where statistics can be undefined."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support.frames import collect_column, table
from tests.support.traffic import watching
from tierfit.operators import correlation, density, profiling


@pytest.fixture
def degenerate(spark):
    return table(
        spark,
        x=[1.0, 2.0, 4.0, 8.0],
        constant=[0.1] * 4,
        empty=[math.nan, None, math.inf, None],
    )


def test_undefined_statistics_are_null(degenerate):
    profile = {
        row.column_name: row
        for row in profiling.profile_columns(degenerate, "x").collect()
    }
    skewness = {
        name: stats
        for name, *stats in profiling.skewness_profile(
            degenerate, degenerate.columns
        ).collect()
    }

    assert profile["constant"][5:] == (0, 0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, None)
    assert profile["empty"][5:] == (4, *[None] * 8)
    assert (skewness["constant"], skewness["empty"]) == (
        [4, None, 4, None],
        [0, None, 0, None],
    )
    assert skewness["x"][3] == pytest.approx(0)


def test_correlation_is_null_for_constant_and_empty_columns(degenerate):
    correlations = dict(
        correlation.target_correlations(degenerate, degenerate.columns, "x").collect()
    )
    best_df = correlation.transform_correlation(
        degenerate, degenerate.columns, "x"
    ).where("is_best")

    assert correlations == {"x": pytest.approx(1), "constant": None, "empty": None}
    assert best_df.select("column_name", "form").collect() == [("x", "raw")]


def test_mode_ties_resolve_to_smallest_value(degenerate):
    modes = sorted(profiling.placeholder_values(degenerate, ["x", "empty"]).collect())
    assert modes == [("empty", 0, None, None, None, None), ("x", 4, 1, 1, 0.25, 8)]


def test_opposite_boolean_flags_are_redundant(spark):
    df = table(
        spark,
        on=[True, False, True, None],
        off=[False, True, False, True],
        x=[1, 2, 3, 4],
    )
    assert correlation.redundant_pairs(df, df.columns).collect() == [
        ("off", "on", 3, pytest.approx(-1), True)
    ]


def test_constant_column_has_one_bin_and_no_density_curve(degenerate):
    assert density.histogram(degenerate, "constant").collect() == [(0, 0.1, 0.1, 4)]
    assert density.histogram(degenerate, "empty").isEmpty()
    assert density.kernel_density(degenerate, "constant").isEmpty()


@pytest.mark.parametrize("bins", ["auto", 7])
def test_histogram_matches_numpy_with_extreme_outlier(spark, bins):
    values = np.append(np.random.default_rng(4).normal(size=500), 300.0)
    histogram_df = density.histogram(table(spark, x=values), "x", bins)
    assert collect_column(histogram_df, "n_values", "bin_no") == list(
        np.histogram(values, bins)[0]
    )


def reference_mode_stats(name, values):
    distinct, counts = np.unique(values, return_counts=True)
    return (
        name,
        len(values),
        distinct[counts.argmax()],
        counts.max(),
        counts.max() / len(values),
        distinct[-1],
    )


@pytest.mark.parametrize("counters", [1, 8, 100, 10_000])
def test_mode_is_exact_for_any_number_of_counters(spark, monkeypatch, counters):
    monkeypatch.setattr("tierfit.operators.frequent_values.COUNTERS", counters)
    monkeypatch.setattr("tierfit.operators.summaries.MERGE_LOTS", 2)
    rng = np.random.default_rng(counters)
    distinct = rng.normal(size=6000)
    columns = {
        "distinct": distinct,
        "one pair": np.append(distinct[1:], distinct[77]),
        "filler": np.where(rng.random(6000) < 0.3, 0.1, distinct),
        "close race": np.concatenate(
            [[-0.0] * 500, distinct[:3001], [0.0] * 500, [5.0] * 1000, [-1.0] * 999]
        ),
        "few": rng.integers(50, size=6000),
    }
    modes_df = profiling.placeholder_values(
        table(spark, partitions=5, **columns), list(columns)
    )
    assert modes_df.collect() == [
        reference_mode_stats(*column) for column in columns.items()
    ]


def test_detects_placeholder_without_shuffling_distinct_values(spark, large_batches):
    df = spark.range(900_000, numPartitions=3).selectExpr(
        "IF(id % 1000 = 0, -1, sqrt(id)) AS x"
    )
    with watching(spark) as io_metrics:
        (result,) = profiling.placeholder_values(df, ["x"]).collect()
    assert (result.top_value, result.top_count) == (-1, 900)
    assert io_metrics.rows_shuffled < 10 and io_metrics.bytes_shuffled < 1 << 21


@pytest.mark.parametrize(
    "shape", ["bell", "far outlier", "two spikes", "two values", "large mean"]
)
def test_kernel_density_matches_exact_kde_without_shuffling_values(
    spark, large_batches, shape
):
    noise = np.random.default_rng(5).normal(size=100_000)
    values = {
        "bell": noise,
        "far outlier": np.append(noise, 1e7),
        "two spikes": np.sign(noise) + noise * 1e-9,
        "two values": noise[:2],
        "large mean": 1e9 + np.exp(noise),
    }[shape]
    df = spark.createDataFrame(pa.table({"x": values}))
    with watching(spark) as io_metrics:
        curve = density.kernel_density(df, "x").toPandas()

    bandwidth = curve.bandwidth[0]
    expected = [
        np.exp(-(((x - values) / bandwidth) ** 2) / 2).mean()
        / bandwidth
        / math.sqrt(2 * math.pi)
        for x in curve.x
    ]
    assert sorted(curve.point_no) == list(range(200)) and curve.density.min() >= 0
    assert bandwidth == pytest.approx(values.std(ddof=1) * len(values) ** -0.2)
    np.testing.assert_allclose(curve.density, expected, rtol=1e-11, atol=1e-18)
    assert io_metrics.rows_shuffled < 8000
