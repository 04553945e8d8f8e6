"""Property tests for moments and the regression fits computed from them."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tierfit.numerics.lasso import lasso_path, penalty_grid
from tierfit.numerics.least_squares import least_squares
from tierfit.numerics.moments import Moments
from tierfit.numerics.pairwise import PairwiseMoments
from tierfit.operators.selection import stepwise_selection, vif_prune, vif_scores

SEEDS = st.integers(0, 2**32)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, database=None, max_examples=40
)


def make_regression_data(seed, n_rows=60):
    """Generate three correlated features and a target that depends on the first two."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, 3)) + rng.normal(size=(n_rows, 1))
    return np.column_stack(
        [features, 5 + features @ [2, -1, 0] + rng.normal(size=n_rows)]
    )


@DETERMINISTIC_SETTINGS
@given(SEEDS, st.integers(1, 59))
def test_moments_are_independent_of_partitioning(seed, split_index):
    rows = make_regression_data(seed) + 1e8
    merged = (
        Moments.of("abcy", rows[:split_index])
        + Moments.empty("abcy")
        + Moments.of("abcy", rows[split_index:])
    )
    round_tripped = Moments.from_array("abcy", merged.to_array())
    np.testing.assert_allclose(
        round_tripped.centred, np.cov((rows - 1e8).T, bias=True) * 60, atol=1e-4
    )
    np.testing.assert_allclose(round_tripped.mean, rows.mean(axis=0))


@DETERMINISTIC_SETTINGS
@given(SEEDS, st.integers(1, 59))
def test_correlations_use_pairwise_complete_rows(seed, split_index):
    rows = make_regression_data(seed)
    rows[np.random.default_rng(seed).random(rows.shape) < 0.3] = np.nan
    rows[:, 2] = np.where(np.isnan(rows[:, 0]), 1e9, 0.1)
    merged = PairwiseMoments.of("abcy", rows[:split_index]) + PairwiseMoments.of(
        "abcy", rows[split_index:]
    )
    np.testing.assert_allclose(
        merged.correlations, pd.DataFrame(rows).corr(), atol=1e-9
    )
    assert math.isnan(merged.correlations[0, 2])


@DETERMINISTIC_SETTINGS
@given(SEEDS)
def test_aliased_and_constant_features_do_not_change_fit(seed):
    a, b, c, y = make_regression_data(seed).T
    moments = Moments.of("abczdy", np.column_stack([a, b, c, 0 * a, 1 - a - b, y]))
    base_fit = least_squares(moments, "abc", "y")
    redundant_fit = least_squares(moments, "abczd", "y")

    assert redundant_fit.rank == base_fit.rank == 4
    assert redundant_fit.coefficients == pytest.approx(
        base_fit.coefficients | {"z": 0, "d": 0}
    )
    assert math.isnan(redundant_fit.std_errors["d"])


@DETERMINISTIC_SETTINGS
@given(SEEDS)
def test_lasso_path_satisfies_kkt_conditions(seed):
    rows = make_regression_data(seed) * [1, 100, 0.1, 1]
    moments = Moments.of("abcy", rows)
    alphas = penalty_grid(moments, "abc", "y", steps=12, floor=1e-5)
    for alpha, fit in zip(alphas, lasso_path(moments, "abc", "y", alphas)):
        neg_gradient = (
            rows[:, :3].T
            @ (rows[:, 3] - fit.constant - rows[:, :3] @ fit.slopes)
            / len(rows)
        )
        assert np.all(np.abs(neg_gradient) <= alpha + 1e-7)
        np.testing.assert_allclose(
            neg_gradient[fit.slopes != 0],
            alpha * np.sign(fit.slopes[fit.slopes != 0]),
            atol=1e-7,
        )


def test_fit_returns_nan_for_empty_input_and_rejects_infinite_values():
    assert math.isnan(least_squares(Moments.empty("xy"), "x", "y").constant)
    with pytest.raises(ValueError, match="infinite values in: x"):
        least_squares(Moments.of("xy", np.array([[1, 2], [math.inf, 3]])), "x", "y")


def test_perfectly_collinear_features_have_infinite_vif_and_first_is_pruned():
    a, b, *_ = make_regression_data(3).T
    moments = Moments.of("aobk", np.column_stack([a, 1 - a, b, 0 * a + 7]))
    scores = vif_scores(moments, "aobk")

    assert scores["a"].vif == scores["o"].vif == math.inf
    assert math.isnan(scores["k"].vif)
    assert list(vif_prune(moments, "aobk").dropped) == ["a"]


def test_stepwise_drops_proxy_after_its_components_are_selected():
    a, b, proxy_noise, noise = np.random.default_rng(5).normal(size=(4, 500))
    columns = {
        "a": a,
        "b": b,
        "proxy": a + b + proxy_noise / 2,
        "twin": -a,
        "y": a + b + noise / 4,
    }
    moments = Moments.of(columns, np.column_stack(list(columns.values())))
    selection = stepwise_selection(moments, ["twin", "proxy", "b", "a"], "y")

    assert set(selection.features) == {"a", "b"}
    assert [step.action for step in selection.steps if step.feature == "proxy"] == [
        "add",
        "drop",
    ]


@DETERMINISTIC_SETTINGS
@given(SEEDS, st.integers(0, 59), st.sampled_from([1e5, 1e9, 1e11]))
def test_outlier_in_two_columns_aliases_only_collinear_features(
    seed, outlier_index, outlier
):
    a, b, c, y = (make_regression_data(seed) * 64).round().T
    a[outlier_index] = b[outlier_index] = outlier
    rows = np.column_stack([a, b, a - b, c, y])
    fit = least_squares(
        Moments.of("abdcy", rows[:25]) + Moments.of("abdcy", rows[25:]), "abdc", "y"
    )

    diff_coef, b_coef = np.linalg.lstsq(
        np.column_stack([a - b, b / outlier, c, 1 + 0 * c]), y
    )[0][:2]
    assert fit.slopes[:3] == pytest.approx(
        [diff_coef, b_coef / outlier - diff_coef, 0], rel=1e-5
    )
