"""Approximate jobs must stay within their error bounds, and be exact where documented."""

from statistics import NormalDist

import numpy as np
import pytest

from tierfit.plans import diagnostics, exploration, features
from tierfit.schema import DATA_COLUMNS


def assert_near_quantile(values, estimate, probability):
    tolerance = 0.001 + 1 / len(values)
    assert np.mean(values < estimate - 1e-9) <= probability + tolerance
    assert np.mean(values <= estimate + 1e-9) >= probability - tolerance


def test_approx_decile_edges(spark, study):
    edges = features.approx_decile_edges(spark, study.data_dir).collect()
    assert len({(row.column_name, row.edge_no) for row in edges}) == len(edges) == 27
    for row in edges:
        values = study.train[row.column_name]
        assert_near_quantile(values, row.edge, row.edge_no / 10)
        assert (row.n_train, row.n_at_or_below) == (
            len(values),
            sum(values <= row.edge),
        )


def test_approx_column_profile(spark, study):
    profile = exploration.approx_column_profile(spark, study.data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(DATA_COLUMNS)
    for row in profile:
        values = (
            study.records[row.column_name].replace([np.inf, -np.inf], np.nan).dropna()
        )
        assert row.n_values == len(values)
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if DATA_COLUMNS[row.column_name] == "string":
            assert row[3:] == (None,) * 5
        else:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
            for estimate, probability in (
                (row.q25, 0.25),
                (row.q50, 0.5),
                (row.q75, 0.75),
            ):
                assert_near_quantile(values, estimate, probability)


def test_approx_qq_quantiles(spark, study):
    points = diagnostics.approx_qq_quantiles(spark, study.data_dir).collect()
    assert len({(row.tier, row.point_no) for row in points}) == len(points) == 3 * 199
    for row in points:
        residuals = study.tiers[row.tier].fit.residuals
        assert_near_quantile(
            residuals / residuals.std(), row.sample_quantile, row.point_no / 200
        )
        assert NormalDist().cdf(row.normal_quantile) == pytest.approx(
            row.point_no / 200
        )
        assert row.n_train == len(residuals)
