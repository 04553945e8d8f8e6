"""DuckDB reference queries that define the expected results of the feature engineering jobs."""

from tierfit.plans.records_sql import (
    WITH_BANDS,
    WITH_SPLITS,
    decile_edges,
    format_columns,
    region_flags,
)
from tierfit.schema import (
    BASIC_INPUTS,
    INDICATORS,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    SENSITIVE_MEASURES,
)

BASIC_COLUMNS = f"""{WITH_SPLITS}
    SELECT record_id, side, life_expectancy, {format_columns("{0}", BASIC_INPUTS)}, {region_flags("INT")} FROM usable"""

ELIGIBLE_INPUTS = """
    SELECT * EXCLUDE (life_expectancy, country, economy_status_developed, received_at) FROM country_years"""

NUMERIC_PROJECTION = (
    f"SELECT record_id, {format_columns('{0}', NUMERIC_COLUMNS)} FROM country_years"
)

KNOWN_REGION_FLAGS = (
    f"SELECT record_id, region, {region_flags('INT')} FROM country_years"
)

OBSERVED_REGION_FLAGS = """
    SELECT record_id, IF(list_contains(flagged, region), 'region_' || region, NULL) AS flag_name,
           coalesce(array_to_string([IF(spelling = region, '1', '0') FOR spelling IN flagged], ''), '') AS flags
    FROM (
        SELECT *, (SELECT list_sort(list_distinct(list(region)))[2:] FROM country_years) AS flagged FROM country_years
    )"""

LOG_TRANSFORMED_INPUTS = f"""{WITH_SPLITS}
    SELECT record_id, infant_deaths, gdp_per_capita, population_mln, ln(infant_deaths) AS infant_deaths_log,
           ln(gdp_per_capita) AS gdp_per_capita_log, ln(population_mln) AS population_mln_log
    FROM usable"""

SQRT_MORTALITY = f"{WITH_SPLITS} SELECT record_id, sqrt(adult_mortality) AS adult_mortality FROM usable"

_Z_SCORE = """(IF(isfinite({0}), {0}, NULL) - (SELECT avg({0}) FROM train))
              / (SELECT nullif(stddev_pop({0}), 0) FROM train) AS {0}_z"""
Z_SCORES = f"{WITH_SPLITS} SELECT record_id, side, {format_columns(_Z_SCORE, ['population_mln', 'schooling'])} FROM checked"

MINMAX_SCALED_INDICATORS = f"""
    SELECT record_id,
           {format_columns("({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0) AS {0}", INDICATORS)}
    FROM (
        SELECT record_id, {format_columns("IF(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL) AS {0}", INDICATORS)} FROM country_years
    )"""

CANDIDATE_INPUTS = f"""{WITH_SPLITS}
    SELECT record_id, side, life_expectancy, year::DOUBLE AS year, ln(infant_deaths) AS infant_deaths,
           under_five_deaths, sqrt(adult_mortality) AS adult_mortality, alcohol_consumption,
           {format_columns("{0}::DOUBLE AS {0}", ["hepatitis_b", "measles", "bmi", "polio", "diphtheria", "incidents_hiv"])},
           ln(gdp_per_capita) AS gdp_per_capita_log, ln(population_mln) AS population_mln,
           thinness_ten_nineteen_years, thinness_five_nine_years, schooling,
           economy_status_developing::DOUBLE AS economy_status_developing, {region_flags("DOUBLE")}
    FROM usable"""

RAW_DESIGN = f"""{WITH_SPLITS}
    SELECT record_id, side, life_expectancy, 1::DOUBLE AS const, {format_columns("{0}::DOUBLE AS {0}", NUMERIC_INPUTS)}
    FROM usable"""

FULL_DESIGN = f"""
    SELECT record_id, side, life_expectancy, 1::DOUBLE AS const, adult_mortality, infant_deaths, population_mln,
           under_five_deaths, alcohol_consumption, bmi, schooling, incidents_hiv, year, economy_status_developing,
           region_asia, region_central_america_and_caribbean, region_european_union, region_north_america,
           region_oceania, region_south_america
    FROM ({CANDIDATE_INPUTS})"""

_BAND_AND_LABEL = """max(band) FILTER (column_name = '{0}') AS {0}_band,
                     max(label) FILTER (column_name = '{0}') AS {0}_label"""
_BANDS_BY_RECORD = f"SELECT record_id, {format_columns(_BAND_AND_LABEL, SENSITIVE_MEASURES)} FROM banded GROUP BY record_id"

COARSE_DESIGN = f"""{WITH_BANDS}
    SELECT record_id, side, life_expectancy, 1::DOUBLE AS const, year::DOUBLE AS year, population_mln, schooling,
           {format_columns("{0}_band::DOUBLE - 1 AS {0}", SENSITIVE_MEASURES)}, {region_flags("DOUBLE")},
           ln(gdp_per_capita) AS gdp_per_capita_log
    FROM usable JOIN ({_BANDS_BY_RECORD}) USING (record_id)"""

INDICATOR_DECILES = f"{WITH_SPLITS} {decile_edges(INDICATORS)}"

BAND_DESCRIPTIONS = f"""{WITH_BANDS},
    contents AS (
        SELECT column_name, band, count(*) AS n, median(value) AS median_value
        FROM banded JOIN train USING (record_id) GROUP BY ALL
    )
    SELECT column_name, band, lower_edge, upper_edge, coalesce(n, 0) AS n_train, median_value, label
    FROM bands LEFT JOIN contents USING (column_name, band)"""

SHAREABLE_EXTRACT = f"""{WITH_BANDS}
    SELECT * FROM (SELECT record_id, region, year, population_mln, gdp_per_capita, schooling FROM country_years)
    LEFT JOIN ({_BANDS_BY_RECORD}) USING (record_id)"""
