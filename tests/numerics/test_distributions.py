"""Check tail probabilities against closed forms, numerical integration and the normal limit."""

import math
from statistics import NormalDist

import pytest

from tests.support import brute_force as slow
from tierfit.numerics.distributions import chi2_tail, f_tail, t_critical, t_two_sided


@pytest.mark.parametrize("df", [3, 10, 2274, 199_999, 200_001])
@pytest.mark.parametrize("t", [0.0, 0.3, -1.96, 4.0])
def test_t_tail_matches_numerical_integration(t, df):
    assert t_two_sided(t, df) == pytest.approx(slow.t_tail(t, df), abs=1e-9)


def test_tails_match_closed_forms():
    assert t_two_sided(3.0, 1) == pytest.approx(
        1 - 2 * math.atan(3) / math.pi, rel=1e-13
    )
    assert f_tail(2.5, 2, 30) == pytest.approx((1 + 2 * 2.5 / 30) ** -15, rel=1e-12)
    assert chi2_tail(700.0, 2) == pytest.approx(math.exp(-350), rel=1e-12)


@pytest.mark.parametrize(("value", "df"), [(0.5, 1), (13.0, 13), (40.0, 16)])
def test_chi_squared_tail_matches_numerical_integration(value, df):
    assert chi2_tail(value, df) == pytest.approx(slow.chi2_tail(value, df), abs=1e-12)


def test_t_critical_converges_to_normal_quantile():
    assert t_critical(0.05, 10**12) == pytest.approx(
        NormalDist().inv_cdf(0.975), rel=1e-10
    )


def test_undefined_tails_are_nan_and_boundary_values_are_exact():
    assert all(
        map(
            math.isnan,
            [
                t_two_sided(math.nan, 5),
                t_two_sided(1, 0),
                t_critical(0.05, 0),
                chi2_tail(1, 0),
            ],
        )
    )
    assert (t_two_sided(math.inf, 5), f_tail(0, 3, 5), chi2_tail(0, 3)) == (0, 1, 1)
    with pytest.raises(ValueError, match="alpha"):
        t_critical(95, 10)
