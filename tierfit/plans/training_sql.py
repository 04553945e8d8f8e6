"""DuckDB SQL that fits the three tiers by Gauss-Jordan elimination on their covariance matrices in a recursive CTE."""

from tierfit.plans.features_sql import CANDIDATE_INPUTS, COARSE_DESIGN, FULL_DESIGN
from tierfit.plans.records_sql import REGION_FLAG_COLUMNS, WITH_SPLITS, format_columns

_MINIMAL_DESIGN = f"""
    SELECT record_id, side, life_expectancy, 1::DOUBLE AS const, schooling, year, economy_status_developing,
           gdp_per_capita::DOUBLE AS gdp_per_capita, gdp_per_capita_log, {format_columns("{0}", REGION_FLAG_COLUMNS)}
    FROM ({CANDIDATE_INPUTS}) JOIN (SELECT record_id, gdp_per_capita FROM country_years) USING (record_id)"""

_DESIGN_MATRIX_CELLS = " UNION ALL ".join(
    f"""SELECT '{tier}' AS tier, *
        FROM (UNPIVOT ({design}) ON COLUMNS(* EXCLUDE (record_id, side)) INTO NAME term VALUE x)"""
    for tier, design in {
        "minimal": _MINIMAL_DESIGN,
        "coarse": COARSE_DESIGN,
        "full": FULL_DESIGN,
    }.items()
)

WITH_PREDICTIONS = f"""{WITH_SPLITS.replace("WITH", "WITH RECURSIVE", 1)},
    cells AS MATERIALIZED ({_DESIGN_MATRIX_CELLS}),
    terms AS MATERIALIZED (
        SELECT tier, term, avg(x) AS mean,
               row_number() OVER (PARTITION BY tier ORDER BY term = 'life_expectancy', term) AS place
        FROM cells WHERE side = 'train' AND term <> 'const' GROUP BY tier, term
    ),
    placed AS (SELECT * FROM cells JOIN terms USING (tier, term) WHERE side = 'train'),
    covariances AS (
        SELECT tier, a.place AS i, b.place AS j, covar_pop(a.x, b.x) AS covariance
        FROM placed AS a JOIN placed AS b USING (tier, record_id) GROUP BY ALL
    ),
    swept(tier, k, m) AS (
        SELECT tier, 1, list(entries ORDER BY i)
        FROM (SELECT tier, i, list(covariance ORDER BY j) AS entries FROM covariances GROUP BY ALL) GROUP BY tier
        UNION ALL
        SELECT tier, k + 1,
               [[IF(i = k, m[k][j] / m[k][k], m[i][j] - m[i][k] * m[k][j] / m[k][k])
                 FOR j IN range(1, len(m) + 1)] FOR i IN range(1, len(m) + 1)]
        FROM swept WHERE k < len(m)
    ),
    slopes AS (
        SELECT tier, term, mean, IF(place < k, m[place][k], -1) AS coefficient
        FROM swept JOIN terms USING (tier) WHERE k = len(m)
    ),
    coefficients AS MATERIALIZED (
        SELECT tier, term, coefficient FROM slopes WHERE term <> 'life_expectancy'
        UNION ALL SELECT tier, 'const', -sum(coefficient * mean) FROM slopes GROUP BY tier
    ),
    estimates AS MATERIALIZED (
        SELECT *, life_expectancy - estimate AS error
        FROM usable JOIN (
            SELECT tier, record_id, sum(coefficient * x) AS estimate
            FROM cells JOIN coefficients USING (tier, term) GROUP BY ALL
        ) USING (record_id)
    ),
    scores AS (
        SELECT tier, count(*) FILTER (side = 'train') AS n_train, count(*) FILTER (side = 'test') AS n_test,
               sqrt(avg(error * error) FILTER (side = 'test')) AS test_rmse
        FROM estimates GROUP BY tier
    )"""

TIER_COEFFICIENTS = f"""{WITH_PREDICTIONS}
    SELECT tier, term, coefficient, test_rmse FROM coefficients JOIN scores USING (tier)"""
