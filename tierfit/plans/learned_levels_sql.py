"""DuckDB SQL that fits the models with learned levels, by sweeping the covariances within the levels."""

from tierfit.plans.ingestion_sql import ACCEPTED_LINES
from tierfit.plans.records_sql import IN_TEST_SPLIT, WITH_SPLITS

_TERMS = "[schooling, year, economy_status_developing, gdp_per_capita, ln(greatest(gdp_per_capita, 1))]::DOUBLE[]"
_BY_CATEGORY = (
    "unnest(['region', 'country']) AS category, unnest([region, country]) AS level"
)
_IS_VALID = "failed_columns IN ('', 'region') AND region IS NOT NULL"

# Fit one model per ``category`` value in the ``records`` CTE.
_FITS = """
    cells AS MATERIALIZED (
        SELECT category, record_id, place, x - avg(x) OVER (PARTITION BY category, level, place) AS x
        FROM (SELECT *, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS x FROM records WHERE NOT is_test)
    ),
    products AS (
        SELECT category, a.place AS i, b.place AS j, sum(a.x * b.x) AS product
        FROM cells AS a JOIN cells AS b USING (category, record_id) GROUP BY ALL
    ),
    swept(category, k, m) AS (
        SELECT category, 1, list(entries ORDER BY i)
        FROM (SELECT category, i, list(product ORDER BY j) AS entries FROM products GROUP BY ALL) GROUP BY category
        UNION ALL
        SELECT category, k + 1,
               IF(m[k][k] = 0, m, [[IF(i = k, m[k][j] / m[k][k], m[i][j] - m[i][k] * m[k][j] / m[k][k])
                                    FOR j IN range(1, len(m) + 1)] FOR i IN range(1, len(m) + 1)])
        FROM swept WHERE k < len(m)
    ),
    fits AS (SELECT category, [entries[k] FOR entries IN m[:-2]] AS slopes FROM swept WHERE k = len(m)),
    remainders AS (
        SELECT *, numbers[-1] - list_dot_product(numbers[:-2], slopes) AS remainder
        FROM records JOIN fits USING (category)
    ),
    levels AS MATERIALIZED (
        SELECT category, level, nullif(row_number() OVER (PARTITION BY category ORDER BY level), 1) - 2 AS flag_no,
               count(*) AS n_train, avg(remainder) AS intercept
        FROM remainders WHERE NOT is_test GROUP BY category, level
    ),
    baselines AS (
        SELECT category, min_by(intercept, level) AS baseline, count(*) - 1 AS n_flags FROM levels GROUP BY ALL
    ),
    errors AS (
        SELECT category, sqrt(avg((remainder - coalesce(intercept, baseline)) ** 2)) AS test_rmse
        FROM remainders JOIN baselines USING (category) LEFT JOIN levels USING (category, level)
        WHERE is_test GROUP BY ALL
    )"""

_WITH_MODELS = f"""{WITH_SPLITS.replace("WITH", "WITH RECURSIVE", 1)},
    records AS MATERIALIZED (
        SELECT {_BY_CATEGORY}, record_id, {IN_TEST_SPLIT} AS is_test, list_append({_TERMS}, life_expectancy) AS numbers
        FROM checked WHERE {_IS_VALID}
    ),
    {_FITS},
    uploaded AS (
        SELECT *
        FROM (
            SELECT {_BY_CATEGORY}, file_id, line_no, [coalesce(x, 0) FOR x IN {_TERMS}] AS terms,
                   schooling > 0 AND gdp_per_capita > 0 AND year + economy_status_developing::BIGINT IS NOT NULL
                       AS is_sound
            FROM ({ACCEPTED_LINES})
        ) JOIN baselines USING (category) LEFT JOIN levels USING (category, level)
    )"""

LEVEL_COEFFICIENTS = f"""{_WITH_MODELS}
    SELECT category, level, flag_no, n_train, intercept - baseline AS coefficient
    FROM levels JOIN baselines USING (category)"""

LINE_FLAGS = f"""{_WITH_MODELS}
    SELECT category, file_id, line_no, level, n_train IS NOT NULL AS is_known, flag_no, n_flags FROM uploaded"""

ESTIMATES_BY_LEVEL = f"""{_WITH_MODELS}
    SELECT category, file_id, line_no, level, n_train IS NOT NULL AS is_known,
           IF(is_sound AND level IS NOT NULL, coalesce(intercept, baseline) + list_dot_product(terms, slopes), NULL)
               AS prediction,
           IF(prediction IS NULL, NULL, test_rmse) AS typical_error
    FROM uploaded JOIN fits USING (category) JOIN errors USING (category)"""

ERRORS_BY_FOLD = f"""{WITH_SPLITS.replace("WITH", "WITH RECURSIVE", 1)},
    folded AS (
        SELECT {_BY_CATEGORY}, record_id, fold, list_append({_TERMS}, life_expectancy) AS numbers
        FROM (
            SELECT *, ntile(5) OVER (ORDER BY md5('fold|42|' || record_id), record_id) - 1 AS fold
            FROM checked WHERE {_IS_VALID} AND NOT {IN_TEST_SPLIT}
        )
    ),
    refits AS (SELECT name, unnest(range(5)) AS held FROM (SELECT DISTINCT category AS name FROM folded)),
    records AS MATERIALIZED (
        SELECT name || held AS category, name, held, level, record_id, fold = held AS is_test, numbers
        FROM folded JOIN refits ON folded.category = name
    ),
    {_FITS}
    SELECT name AS category, held::INT AS fold, n_fit, n_held, n_flags + 1 AS n_levels, n_unseen, test_rmse AS rmse,
           avg(test_rmse) OVER (PARTITION BY name) AS cv_mean, stddev_pop(test_rmse) OVER (PARTITION BY name) AS cv_sd
    FROM (
        SELECT category, name, held, count(*) FILTER (NOT is_test) AS n_fit, count(*) FILTER (is_test) AS n_held,
               count(*) FILTER (n_train IS NULL) AS n_unseen
        FROM records LEFT JOIN levels USING (category, level) GROUP BY ALL
    ) JOIN baselines USING (category) JOIN errors USING (category)"""
