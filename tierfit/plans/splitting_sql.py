"""DuckDB reference queries for the splitting jobs."""

from tierfit.plans.records_sql import WITH_SPLITS

SPLIT_ASSIGNMENTS = f"{WITH_SPLITS} SELECT record_id, side FROM usable"

EXACT_SPLIT_ASSIGNMENTS = """
    SELECT record_id, IF(place <= n_test, 'test', 'train') AS side, n - n_test AS n_train, n_test
    FROM (
        SELECT record_id, row_number() OVER (ORDER BY md5('42|' || record_id), record_id) AS place,
               count(*) OVER () AS n, (count(*) OVER () + 4) // 5 AS n_test
        FROM country_years
    )"""

FOLDS = f"""{WITH_SPLITS}
    SELECT record_id, ntile(5) OVER (ORDER BY md5('fold|42|' || record_id), record_id)::INT - 1 AS fold FROM train"""

_COUNTRY_SPLIT_QUERY = """
    SELECT record_id, country, countries.side
    FROM usable JOIN (
        SELECT country, row_number() OVER (ORDER BY md5('42|' || country), country) AS place,
               IF(place <= (count(*) OVER () + 4) // 5, 'test', 'train') AS side
        FROM (SELECT DISTINCT country FROM usable)
    ) AS countries USING (country)"""

COUNTRY_SPLIT_ASSIGNMENTS = WITH_SPLITS + _COUNTRY_SPLIT_QUERY

COUNTRY_OVERLAP = f"""{WITH_SPLITS},
    countries AS (
        SELECT split_name, country, count(*) FILTER (side = 'train') AS n_train, count(*) - n_train AS n_test
        FROM (
            SELECT 'by_record' AS split_name, country, side FROM usable
            UNION ALL SELECT 'by_country', country, side FROM ({_COUNTRY_SPLIT_QUERY})
        )
        GROUP BY split_name, country
    )
    SELECT split_name, count(*) FILTER (n_train > 0) AS n_train_countries,
           count(*) FILTER (n_test > 0) AS n_test_countries, count(*) FILTER (n_train > 0 AND n_test > 0) AS n_shared,
           sum(n_test)::BIGINT AS n_test_records, sum(IF(n_train > 0, n_test, 0))::BIGINT AS n_test_seen
    FROM countries GROUP BY split_name"""
