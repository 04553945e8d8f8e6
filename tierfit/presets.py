"""Presets for the life-expectancy study: validation rules, the three disclosure tiers and feature specs."""

from __future__ import annotations

from tierfit.model import ModelSpec, Term, band_terms, flag_terms, raw_terms
from tierfit.operators.checks import Rule
from tierfit.operators.forms import Form
from tierfit.operators.requests import RequestSchema
from tierfit.schema import (
    BAND_FORM_FIELDS,
    DATA_COLUMNS,
    REGIONS,
    SENSITIVE_MEASURES,
    TARGET,
)

# The test RMSE, in years, that a model has to beat.
BENCHMARK_RMSE = 1.8

# Validation rule for each data column. Inputs to a log or sqrt transform must be in that function's domain.
RECORD_RULES = {
    column: Rule(finite=dtype == "double") for column, dtype in DATA_COLUMNS.items()
} | {
    "region": Rule(one_of=REGIONS),
    "infant_deaths": Rule(finite=True, above=0),
    "adult_mortality": Rule(finite=True, at_least=0),
    "gdp_per_capita": Rule(above=0),
    "population_mln": Rule(finite=True, above=0),
    "schooling": Rule(finite=True, above=0),
}

# The first region is the reference level and has no dummy variable.
REGION_DUMMIES = flag_terms("region", REGIONS[1:])
GDP_LOG = Term("gdp_per_capita_log", "gdp_per_capita", "log")
ADULT_MORTALITY_SQRT = Term("adult_mortality", "adult_mortality", "sqrt")
INFANT_DEATHS_LOG = Term("infant_deaths", "infant_deaths", "log")
POPULATION_LOG = Term("population_mln", "population_mln", "log")
SCHOOLING_LOG = Term("schooling_log", "schooling", "log")


def build_coarse_tier(bands: int = 10, name: str = "coarse") -> ModelSpec:
    """Build the tier that bins each sensitive measure into ``bands`` quantile bands instead of using exact values."""
    binned_terms = band_terms(SENSITIVE_MEASURES, bands)
    return ModelSpec(
        name,
        (
            *raw_terms("year", "population_mln", "schooling"),
            *binned_terms,
            *REGION_DUMMIES,
            GDP_LOG,
        ),
        TARGET,
    )


MINIMAL = ModelSpec(
    "minimal",
    (
        *raw_terms("schooling", "year", "economy_status_developing", "gdp_per_capita"),
        GDP_LOG,
        *REGION_DUMMIES,
    ),
    TARGET,
)
COARSE = build_coarse_tier()
FULL = ModelSpec(
    "full",
    (
        ADULT_MORTALITY_SQRT,
        INFANT_DEATHS_LOG,
        POPULATION_LOG,
        *raw_terms(
            "under_five_deaths",
            "alcohol_consumption",
            "bmi",
            "schooling",
            "incidents_hiv",
        ),
        *raw_terms("year", "economy_status_developing"),
        *(
            dummy
            for dummy in REGION_DUMMIES
            if dummy.level not in ("Middle East", "Rest of Europe")
        ),
    ),
    TARGET,
)
TIERS = (MINIMAL, COARSE, FULL)

# Validate user input against the record rules only where a tier could not otherwise score it.
QUESTIONNAIRE = RequestSchema(
    basic=MINIMAL,
    banded=COARSE,
    exact=FULL,
    rules={
        column: RECORD_RULES[column]
        for column in (
            "region",
            "infant_deaths",
            "adult_mortality",
            "gdp_per_capita",
            "population_mln",
        )
    },
)

# The web form, with the default selection for each choice field.
WEB_FORM = Form(
    questionnaire=QUESTIONNAIRE,
    choices={"economy_status": ("Developed", "Developing"), "region": REGIONS},
    defaults={
        "economy_status": "Developed",
        "region": REGIONS[0],
        **dict.fromkeys(BAND_FORM_FIELDS, 2),
    },
    flags=flag_terms("economy_status", ["Developing"]),
)

# All candidate terms for feature selection.
CANDIDATES = ModelSpec(
    "all",
    (
        *raw_terms("year"),
        INFANT_DEATHS_LOG,
        *raw_terms("under_five_deaths"),
        ADULT_MORTALITY_SQRT,
        *raw_terms(
            "alcohol_consumption",
            "hepatitis_b",
            "measles",
            "bmi",
            "polio",
            "diphtheria",
            "incidents_hiv",
        ),
        GDP_LOG,
        POPULATION_LOG,
        *raw_terms(
            "thinness_ten_nineteen_years",
            "thinness_five_nine_years",
            "schooling",
            "economy_status_developing",
        ),
        *REGION_DUMMIES,
    ),
    TARGET,
)

# The simplest model without health data, fitted with no intercept, and its extended set of candidate terms.
BASIC = ModelSpec(
    "basic",
    (
        *raw_terms("year", "economy_status_developed", "population_mln", "schooling"),
        *REGION_DUMMIES,
        GDP_LOG,
    ),
    TARGET,
    intercept=False,
)
BASIC_CANDIDATES = ModelSpec(
    "basic_candidates",
    (
        *BASIC.terms,
        *raw_terms("economy_status_developing", "gdp_per_capita"),
        SCHOOLING_LOG,
    ),
    TARGET,
)


def get_tier_by_name(name: str) -> ModelSpec:
    """Return the tier with the given name, or raise ``ValueError`` if it is unknown."""
    for tier in TIERS:
        if tier.name == name:
            return tier
    raise ValueError(
        f"Unknown tier {name!r}; choose from {', '.join(tier.name for tier in TIERS)}"
    )
