"""DuckDB reference queries for the evaluation jobs that need no refits or distribution functions."""

from tierfit.plans.records_sql import WITH_SPLITS, format_columns
from tierfit.plans.training_sql import WITH_PREDICTIONS

COUNTRY_MEAN_BASELINE = f"""{WITH_SPLITS},
    means AS (SELECT country, count(*) AS n, avg(life_expectancy) AS baseline FROM train GROUP BY country)
    SELECT record_id, country, life_expectancy AS actual, coalesce(n, 0) AS n_train, baseline
    FROM usable LEFT JOIN means USING (country) WHERE side = 'test'"""

FEATURED_RECORDS = """
    SELECT * EXCLUDE (received_at) FROM country_years
    WHERE year = 2015 AND country IN (SELECT country FROM featured_countries)"""

FULL_ESTIMATES = f"{WITH_PREDICTIONS} SELECT record_id, side, estimate AS prediction FROM estimates WHERE tier = 'full'"

ACTUAL_VS_ESTIMATES = f"""{WITH_PREDICTIONS}
    SELECT record_id, country, year, life_expectancy AS actual,
           {format_columns("max(estimate) FILTER (tier = '{0}') AS {0}_estimate", ["minimal", "coarse", "full"])}
    FROM estimates WHERE side = 'test' GROUP BY ALL"""

ERRORS_BY_REGION = f"""{WITH_PREDICTIONS}
    SELECT *, rmse - max(rmse) FILTER (tier = 'full') OVER (PARTITION BY region) AS extra_rmse
    FROM (
        SELECT region, tier, count(*) AS n_test, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
               avg(error) AS mean_error
        FROM estimates WHERE side = 'test' GROUP BY ALL
    )"""

ERRORS_BY_SPLIT = f"""{WITH_PREDICTIONS}
    SELECT tier, side, count(*) AS n_records, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           avg(error) AS mean_error, 1 - avg(error * error) / var_pop(life_expectancy) AS r2
    FROM estimates GROUP BY ALL"""

BENCHMARK_COMPARISON = f"""{WITH_PREDICTIONS}
    SELECT *, (1.8 - rmse) / 1.8 AS margin
    FROM (
        SELECT 'model' AS contender, n_test AS n_scored, 0::BIGINT AS n_unmatched, test_rmse AS rmse
        FROM scores WHERE tier = 'full'
        UNION ALL
        SELECT 'country_mean', count(baseline), count(*) - count(baseline), sqrt(avg((actual - baseline) ** 2))
        FROM ({COUNTRY_MEAN_BASELINE})
        UNION ALL SELECT 'benchmark', NULL, NULL, 1.8
    )"""

_ROUNDED_COLUMNS = format_columns(
    "round_even({0} * 10, 0) / 10 AS {0}",
    ["actual", "full_estimate", "minimal_estimate"],
)

FEATURED_ESTIMATES = f"""
    SELECT record_id, row_number() OVER (ORDER BY actual DESC, record_id) AS place, * EXCLUDE (record_id)
    FROM (
        SELECT record_id, country, {_ROUNDED_COLUMNS}
        FROM ({ACTUAL_VS_ESTIMATES}) SEMI JOIN ({FEATURED_RECORDS}) USING (record_id)
    )"""

LARGEST_ERRORS = f"""
    SELECT tier, count(*) OVER (PARTITION BY tier) AS n_examples,
           round(abs(actual - estimate) * 10) / 10 AS worst_miss, record_id, country
    FROM (
        SELECT *, unnest(['full', 'minimal']) AS tier, unnest([full_estimate, minimal_estimate]) AS estimate
        FROM ({FEATURED_ESTIMATES})
    )
    QUALIFY row_number() OVER (PARTITION BY tier ORDER BY worst_miss DESC, place) = 1"""
