"""Tests that order statistics are exact whether or not the initial histogram has one bin per value."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.frames import collect_column, table
from tests.support.traffic import largest_input, watching
from tierfit.operators import banding, quantiles
from tierfit.operators.quantiles import OrderStatistics, QuantileRequest, column_ranges
from tierfit.operators.sketches import sketch_columns


@pytest.fixture(params=[500_000, 20], ids=["a cell per value", "narrowed"])
def either_way(request, monkeypatch):
    monkeypatch.setattr("tierfit.operators.quantiles.MAX_CELLS", request.param)


def edge_case_columns(n=600):
    rng = np.random.default_rng(2)
    return {
        "wide": rng.normal(size=n) * 10.0 ** rng.integers(-200, 200, n),
        "narrow": 1e9 + rng.integers(0, 300, n) * 2.0**-23,
        "hot": np.where(rng.random(n) < 1 / 3, 0.0, rng.normal(size=n).round(1)),
        "spoiled": rng.choice([math.nan, math.inf, -math.inf, 1.0, 2.0, 4.5], n),
    }


@pytest.mark.usefixtures("either_way")
def test_quantiles_match_numpy_with_groups_excluded(spark):
    columns = edge_case_columns()
    group_ids = np.arange(600) % 3
    statistics = OrderStatistics(
        table(spark, part=group_ids, **columns), columns, F.col("part")
    )
    requests = [
        QuantileRequest(column, 7, excluded)
        for column in columns
        for excluded in [(), ("0",), ("1", "2")]
    ]

    for (column, _, excluded), cuts in statistics.quantile_cuts(requests).items():
        values = columns[column][
            ~np.isin(group_ids.astype(str), excluded) & np.isfinite(columns[column])
        ]
        expected = np.quantile(values, np.arange(1, 7) / 7)
        np.testing.assert_allclose(
            [cut.value for cut in cuts], expected, rtol=1e-10, atol=1e-300
        )
        assert [cut.n_at_or_below for cut in cuts] == [
            sum(values <= cut.value) for cut in cuts
        ]


def test_quantile_edges_do_not_shuffle_high_cardinality_column(spark, tmp_path):
    values = np.random.default_rng(3).lognormal(size=1_000_000)
    pq.write_table(
        pa.table({"x": values}), tmp_path / "doubles.parquet", row_group_size=100_000
    )
    with watching(spark) as io_metrics:
        edges = banding.quantile_edges(
            spark.read.parquet(str(tmp_path / "doubles.parquet")), ["x"]
        )

    np.testing.assert_allclose(
        edges["x"], np.quantile(values, np.arange(1, 10) / 10), rtol=1e-14
    )
    assert io_metrics.scans("doubles.parquet") == 2 and io_metrics.rows_shuffled < 2000


def test_peak_merge_input_does_not_grow_with_table_size(spark):
    def measure_peak_merge_bytes(n_partitions):
        n = 5000 * n_partitions
        df = spark.range(n, numPartitions=n_partitions).select(
            (F.col("id") * 7919 % n).alias("x")
        )
        with largest_input(spark, quantiles, "_unpacked") as peak_bytes:
            assert column_ranges(df, ["x"]) == {"x": ((n - 1) / 2, 0, n - 1)}
        return peak_bytes.value

    assert 0 < measure_peak_merge_bytes(64) < 1.2 * measure_peak_merge_bytes(8)


@pytest.mark.parametrize("max_cells", [1 << 16, 0])
def test_column_ranges_with_zero_one_and_two_values(spark, monkeypatch, max_cells):
    monkeypatch.setattr("tierfit.operators.quantiles.MAX_CELLS", max_cells)
    df = table(spark, none=[math.nan, None], one=[None, 3], two=[1.0, 2.0])
    ranges = column_ranges(df, df.columns)

    assert all(map(math.isnan, ranges["none"]))
    assert (ranges["one"], ranges["two"]) == ((3, 3, 3), (1.5, 1, 2))


@pytest.mark.usefixtures("either_way")
def test_band_codes_round_trip_through_medians(spark):
    values = edge_case_columns()["hot"]
    df = table(spark, x=values)
    edges = banding.quantile_edges(df, ["x"])
    medians = banding.band_medians(df, edges)
    codes = np.searchsorted(edges["x"], values)
    expected = [
        np.median(values[codes == code]) if code in codes else math.nan
        for code in range(10)
    ]
    np.testing.assert_allclose(medians["x"], expected)
    reported_medians = collect_column(
        banding.band_table(df, ["x"]), "median_value", "band"
    )
    np.testing.assert_allclose(np.array(reported_medians, float), expected)

    encoded_df = table(spark, id=range(13), x_band=[*range(12), -(2**31)])
    decoded_df = banding.band_decode(
        encoded_df.withColumn("x_band", F.col("x_band").cast("int")), medians
    )
    round_trip_codes = collect_column(
        banding.band_assign(decoded_df, edges, first=1), "x"
    )
    assert round_trip_codes == [
        band if band - 1 in codes else None for band in range(13)
    ]


def test_value_on_edge_is_assigned_to_lower_band(spark):
    df = table(spark, id=range(7), x=[-9.0, 1.0, 1.5, 2000.5, 2001.0, math.nan, None])
    edges = {"x": (1.0, 1.0, 2000.5)}
    labels = (
        ["Lowest 4th (under 1)"] * 2
        + ["1 to 2,000"] * 2
        + ["Highest 4th (over 2,000)", None, None]
    )

    assert collect_column(banding.band_assign(df, edges), "x") == [
        0,
        0,
        2,
        2,
        3,
        None,
        None,
    ]
    assert collect_column(banding.band_labels(df, edges), "x") == labels
    assert banding.label_texts((0.125, 9.0))[1] == "0.12 to 9.00"


def test_duplicate_edges_are_kept_dropped_or_rejected(spark):
    df = table(spark, x=[1, 1, 1, 1, 5])
    assert banding.quantile_edges(df, ["x"], 4) == {"x": (1, 1, 1)}
    assert banding.quantile_edges(df, ["x"], 4, duplicates="drop") == {"x": (1,)}
    with pytest.raises(ValueError, match="equal in: x"):
        banding.quantile_edges(df, ["x"], 4, duplicates="raise")


def test_sketches_stay_within_error_bounds_after_compression(spark):
    n = 600_000
    permuted_df = spark.range(n, numPartitions=12).select(
        (F.col("id") * 7919 % n).alias("x")
    )
    sketch = sketch_columns(permuted_df, ["x"], divisions=50).first()

    assert (sketch.n_values, sketch.min_value, sketch.max_value) == (n, 0, n - 1)
    assert sketch.n_distinct == pytest.approx(n, rel=0.05)
    np.testing.assert_allclose(
        np.array(sketch.quantiles) / n, np.arange(1, 50) / 50, atol=0.001
    )
