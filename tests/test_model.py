"""Tests for model spec validation and the input fields each tier requires."""

import pytest

from tierfit.model import ModelSpec, Term, raw_terms
from tierfit.presets import COARSE, FULL, MINIMAL
from tierfit.schema import BAND_FORM_FIELDS, SENSITIVE_MEASURES


@pytest.mark.parametrize(
    ("details", "complaint"),
    [
        ({"form": "exp"}, "unknown form"),
        ({"form": "band", "bands": 1}, "two bands"),
        ({"form": "flag"}, "a level"),
    ],
)
def test_rejects_invalid_term(details, complaint):
    with pytest.raises(ValueError, match=complaint):
        Term("x", "x", **details)


@pytest.mark.parametrize("features", [("x", "x"), ("x", "y"), ("const",)])
def test_rejects_feature_name_collisions(features):
    with pytest.raises(ValueError, match="twice"):
        ModelSpec("m", raw_terms(*features), "y")


def test_banded_term_requires_band_edges():
    with pytest.raises(ValueError, match="needs band edges"):
        COARSE.design()


def test_each_tier_requires_only_its_own_inputs():
    assert set(MINIMAL.answers) == {
        "year",
        "schooling",
        "region",
        "economy_status_developing",
        "gdp_per_capita",
    }
    assert set(COARSE.answers) == {
        "year",
        "schooling",
        "region",
        "population_mln",
        "gdp_per_capita",
        *BAND_FORM_FIELDS,
    }
    assert set(SENSITIVE_MEASURES) < set(FULL.answers)
    assert "gdp_per_capita" not in FULL.answers
