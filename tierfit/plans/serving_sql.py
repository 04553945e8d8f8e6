"""DuckDB reference queries for routing, validating and scoring requests, form submissions and uploads."""

from tierfit.plans.features_sql import BAND_DESCRIPTIONS
from tierfit.plans.ingestion_sql import ACCEPTED_LINES
from tierfit.plans.records_sql import (
    WITH_SPLITS,
    decile_edges,
    parse_decimal,
    format_columns,
    strip_whitespace,
)
from tierfit.plans.training_sql import WITH_PREDICTIONS
from tierfit.schema import (
    BAND_FORM_FIELDS,
    NUMERIC_FORM_FIELDS,
    REGIONS,
    REQUEST_FIELDS,
    SENSITIVE_MEASURES,
)

# The tiers that may read each answer.
_TIERS_BY_ANSWER = dict.fromkeys(REQUEST_FIELDS, ["full"]) | {
    **dict.fromkeys(("region", "year", "schooling"), ["minimal", "coarse", "full"]),
    **dict.fromkeys(BAND_FORM_FIELDS, ["coarse"]),
    "economy_status_developing": ["minimal", "full"],
    "gdp_per_capita": ["minimal", "coarse"],
    "population_mln": ["coarse", "full"],
}
_NORMALIZED_CHOICE = f"lower(coalesce({strip_whitespace('{0}')}, 'n')) AS {{0}}_typed"

_WITH_TIERS = f"""
    WITH routed AS (
        SELECT *, {format_columns(_NORMALIZED_CHOICE, ["consent", "share_ranges"])},
               CASE WHEN consent_typed IN ('y', 'yes') THEN 'full'
                    WHEN consent_typed NOT IN ('n', 'no') THEN NULL
                    WHEN share_ranges_typed IN ('y', 'yes') THEN 'coarse'
                    WHEN share_ranges_typed IN ('n', 'no') THEN 'minimal' END AS tier,
               IF(tier IS NULL, IF(consent_typed IN ('n', 'no'), 'share_ranges', 'consent'), NULL) AS unclear_answer,
               [r FOR r IN {list(REGIONS)} IF lower(r) = lower({strip_whitespace("region")})][1] AS standard_region
        FROM console_requests
    )"""

CONSENT_ROUTES = f"{_WITH_TIERS} SELECT request_id, tier, unclear_answer FROM routed"

_PERMITTED_COLUMNS = ", ".join(
    f"IF(tier IN {tiers}, {field}, NULL) AS {field}"
    for field, tiers in _TIERS_BY_ANSWER.items()
)
PERMITTED_ANSWERS = f"""{_WITH_TIERS}
    SELECT request_id, tier, {_PERMITTED_COLUMNS} FROM (SELECT * REPLACE (standard_region AS region) FROM routed)"""

_REQUIRED_ANSWERS = " UNION ALL ".join(
    f"SELECT *, '{field}' AS field_name, {field} AS answer FROM routed WHERE tier IN {tiers}"
    for field, tiers in _TIERS_BY_ANSWER.items()
)
INVALID_ANSWERS = f"""{_WITH_TIERS},
    needed AS (SELECT *, {strip_whitespace("answer")} AS typed, {parse_decimal("typed")} AS figure FROM ({_REQUIRED_ANSWERS}))
    SELECT request_id, field_name,
           CASE WHEN coalesce(typed, '') = '' THEN 'missing'
                WHEN field_name = 'region' THEN IF(standard_region IS NULL, 'unknown_region', NULL)
                WHEN field_name IN {BAND_FORM_FIELDS}
                    THEN IF(regexp_full_match(typed, '[+]?0*([1-9]|10)'), NULL, 'bad_band')
                WHEN figure IS NULL THEN 'not_a_number'
                WHEN field_name IN ('gdp_per_capita', 'infant_deaths', 'population_mln') AND figure <= 0
                    OR field_name = 'adult_mortality' AND figure < 0 THEN 'out_of_range' END AS reason,
           answer
    FROM needed WHERE reason IS NOT NULL
    UNION ALL
    SELECT request_id, unclear_answer, 'not_yes_no', IF(unclear_answer = 'consent', consent, share_ranges)
    FROM routed WHERE tier IS NULL"""

CONSENT_VARIANTS = f"""{_WITH_TIERS}
    SELECT consent, count(*) AS n_requests,
           CASE WHEN consent_typed IN ('y', 'yes') THEN true WHEN consent_typed IN ('n', 'no') THEN false
           END AS means_yes
    FROM routed GROUP BY ALL"""

REGION_VARIANTS = f"{_WITH_TIERS} SELECT region, count(*) AS n_requests, standard_region FROM routed GROUP BY ALL"

VALIDATION_ERROR_COUNTS = f"""
    SELECT field_name, reason, count(*) AS n_requests
    FROM (
        SELECT field_name, {strip_whitespace("answer")} AS typed, {parse_decimal("typed")} AS figure,
               CASE WHEN typed = '' THEN 'missing'
                    WHEN figure IS NULL THEN 'not_a_number'
                    WHEN field_name IN ('gdp_per_capita', 'population_mln') AND figure <= 0 THEN 'out_of_range'
               END AS reason
        FROM (UNPIVOT console_requests ON year, population_mln, gdp_per_capita, schooling
              INTO NAME field_name VALUE answer)
    )
    WHERE reason IS NOT NULL GROUP BY ALL"""

_PARSED_BAND = f"TRY_CAST(regexp_extract({strip_whitespace('{0}_band')}, '^[+]?([0-9]+)$', 1) AS INT)"
_BAND_MEDIAN = f"(SELECT median_value FROM medians WHERE column_name = '{{0}}' AND band = {_PARSED_BAND}) AS {{0}}"

DECODED_BANDS = f"""{_WITH_TIERS}, medians AS MATERIALIZED ({BAND_DESCRIPTIONS})
    SELECT request_id, {format_columns(_BAND_MEDIAN, SENSITIVE_MEASURES)} FROM routed WHERE tier = 'coarse'"""

# SQL expression for each model term except the region dummies, based on the row's tier and answers.
_TERMS = {
    field: field
    for field in ("year", "economy_status_developing", *NUMERIC_FORM_FIELDS)
} | {
    "const": f"IF(region IN {REGIONS}, 1, NULL)",
    "gdp_per_capita_log": "ln(gdp_per_capita)",
    "infant_deaths": "ln(infant_deaths)",
    "population_mln": "IF(tier = 'full', ln(population_mln), population_mln)",
    "adult_mortality": "IF(tier = 'full', sqrt(adult_mortality), adult_mortality_band - 1)",
    "under_five_deaths": "IF(tier = 'full', under_five_deaths, under_five_deaths_band - 1)",
    "incidents_hiv": "IF(tier = 'full', incidents_hiv, incidents_hiv_band - 1)",
}
_IN_DOMAIN = f"""{format_columns("IF({0} > 0, {0}, NULL) AS {0}", ["gdp_per_capita", "infant_deaths", "population_mln"])},
    IF(adult_mortality >= 0, adult_mortality, NULL) AS adult_mortality"""
_TRAINED_BANDS = format_columns(
    "IF({0}_band IN (SELECT x + 1 FROM placed WHERE tier = 'coarse' AND term = '{0}'), {0}_band, NULL) AS {0}_band",
    SENSITIVE_MEASURES,
)


def _build_scoring_query(input_query: str) -> str:
    """Build a query that adds the tier's ``prediction`` to numeric input rows (null if a required input is invalid)."""
    weighted_sum = " + ".join(
        f"IF('{term}' NOT IN map_keys(weight), 0, weight['{term}'] * {expr})"
        for term, expr in _TERMS.items()
    )
    return f"""
        SELECT *, {weighted_sum} + coalesce(weight['region_' || replace(lower(region), ' ', '_')], 0) AS prediction
        FROM (SELECT * REPLACE ({_IN_DOMAIN}) FROM ({input_query}))
        LEFT JOIN (SELECT tier, map(list(term), list(coefficient)) AS weight FROM coefficients GROUP BY tier)
        USING (tier)"""


_PARSED_NUMBERS = f"""
    SELECT * REPLACE (
        {format_columns(parse_decimal(strip_whitespace("{0}")) + " AS {0}", ["year", "economy_status_developing", *NUMERIC_FORM_FIELDS])},
        {format_columns(_PARSED_BAND + " AS {0}_band", SENSITIVE_MEASURES)}
    )
    FROM ({PERMITTED_ANSWERS})"""

_WITH_SERVED = f"""{WITH_PREDICTIONS},
    served AS (
        SELECT request_id, tier, year, prediction IS NOT NULL AS accepted, prediction,
               IF(accepted, test_rmse, NULL) AS typical_error
        FROM ({_build_scoring_query(f"SELECT * REPLACE ({_TRAINED_BANDS}) FROM ({_PARSED_NUMBERS})")}) LEFT JOIN scores USING (tier)
    )"""

REQUEST_ESTIMATES = f"{_WITH_SERVED} SELECT * EXCLUDE (year) FROM served"

SERVED_ERRORS = f"""{_WITH_SERVED},
    misses AS (
        SELECT tier, typical_error, abs(truth - prediction) AS miss
        FROM served JOIN (SELECT request_id, country FROM console_requests) USING (request_id)
        LEFT JOIN (SELECT country, year, avg(life_expectancy) AS truth FROM usable GROUP BY ALL) USING (country, year)
        WHERE accepted
    )
    SELECT tier, count(*) AS n_accepted, count(miss) AS n_matched, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
           typical_error, avg((miss <= typical_error)::INT) AS share_within
    FROM misses GROUP BY tier, typical_error"""

_BAND_ASSIGNMENT = """(SELECT 1 + count(*) FROM deciles WHERE column_name = '{0}' AND edge < {0}) + 0 * {0} AS {0}_band"""
_LINES_BY_TIER = f"""
    SELECT * REPLACE (IF(schooling > 0, schooling, NULL) AS schooling), {format_columns(_BAND_ASSIGNMENT, SENSITIVE_MEASURES)},
           unnest(['minimal', 'coarse', 'full']) AS tier
    FROM ({ACCEPTED_LINES})"""

LINE_ESTIMATES = f"""{WITH_PREDICTIONS}, deciles AS MATERIALIZED ({decile_edges(SENSITIVE_MEASURES)})
    SELECT file_id, line_no, country, year, life_expectancy AS actual,
           {format_columns("max(prediction) FILTER (tier = '{0}') AS {0}_estimate", ["minimal", "coarse", "full"])}
    FROM ({_build_scoring_query(_LINES_BY_TIER)}) GROUP BY ALL"""

_NUMERIC_FORM_FIELDS = ("year", *NUMERIC_FORM_FIELDS)
_FORM_FIELDS = (
    "year",
    "economy_status",
    "region",
    *NUMERIC_FORM_FIELDS,
    *BAND_FORM_FIELDS,
)
_TIERS_BY_FIELD = _TIERS_BY_ANSWER | {
    "economy_status": _TIERS_BY_ANSWER["economy_status_developing"]
}
_ENTERED_VALUE_EXPRS = {
    field: (
        f"IF(isnan({field}), NULL, {field})" if field in NUMERIC_FORM_FIELDS else field
    )
    for field in _FORM_FIELDS
}
_CLAMP_TEMPLATE = (
    "least(greatest({1}, (SELECT min({0}) FROM usable)), (SELECT max({0}) FROM usable))"
)
_DEFAULTS = {
    field: f"(SELECT median({field}) FROM usable)" for field in NUMERIC_FORM_FIELDS
} | {
    "year": "(SELECT round_even(median(year), 0)::INT FROM usable)",
    "economy_status": "'Developed'",
    "region": "'Africa'",
    **dict.fromkeys(BAND_FORM_FIELDS, "2"),
}


def _build_imputed_field_sql(field: str) -> str:
    imputed_expr = f"coalesce({_ENTERED_VALUE_EXPRS[field]}, {_DEFAULTS[field]})"
    return f"IF(tier IN {_TIERS_BY_FIELD[field]}, {_CLAMP_TEMPLATE.format(field, imputed_expr) if field in _NUMERIC_FORM_FIELDS else imputed_expr}, NULL)"


def _build_field_count_sql(condition: str) -> str:
    """Build SQL that counts the tier's fields whose ``entered`` and ``completed`` values satisfy ``condition``."""
    predicates = {
        field: condition.format(
            entered=_ENTERED_VALUE_EXPRS[field],
            completed=_build_imputed_field_sql(field),
        )
        for field in _FORM_FIELDS
    }
    return " + ".join(
        f"IF(tier IN {_TIERS_BY_FIELD[field]} AND {predicate}, 1, 0)"
        for field, predicate in predicates.items()
    )


IMPUTED_FORMS = f"""{WITH_SPLITS}
    SELECT submission_id, tier, {", ".join(f"{_build_imputed_field_sql(field)} AS {field}" for field in _FORM_FIELDS)},
           {_build_field_count_sql("{entered} IS NULL")} AS n_filled, {_build_field_count_sql("{entered} <> {completed}")} AS n_clamped
    FROM (
        SELECT DISTINCT *,
               CASE WHEN consent ^@ 'Yes' THEN 'full' WHEN share_ranges ^@ 'Yes' THEN 'coarse' ELSE 'minimal'
               END AS tier
        FROM form_submissions
    )"""

_FORM_FEATURES = f"""
    SELECT * REPLACE ({_TRAINED_BANDS}),
           CASE economy_status WHEN 'Developed' THEN 0 WHEN 'Developing' THEN 1 END AS economy_status_developing
    FROM ({IMPUTED_FORMS})"""

FORM_PREDICTIONS = f"{WITH_PREDICTIONS} SELECT submission_id, tier, prediction FROM ({_build_scoring_query(_FORM_FEATURES)})"
