"""DuckDB reference queries that define the expected results of the exploration jobs."""

from tierfit.plans.records_sql import (
    REGION_FLAG_COLUMNS,
    format_columns,
    unpivot_finite_values,
    region_flags,
)
from tierfit.schema import (
    BASIC_INPUTS,
    DATA_COLUMNS,
    INDICATORS,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    TABLES,
    TARGET,
)

_TARGET_CORRELATION = "IF(isfinite(corr(value, target)), corr(value, target), NULL)"
_COLUMN_METADATA = ", ".join(
    f"('{name}', {position}, '{data_type}')"
    for position, (name, data_type) in enumerate(DATA_COLUMNS.items(), 1)
)

COLUMN_TYPES = f"""
    SELECT *, IF(data_type = 'string', 'string', 'numeric') AS kind, (SELECT count(*) FROM country_years) AS n_rows
    FROM (VALUES {_COLUMN_METADATA}) AS layout(column_name, column_no, data_type)"""

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS sd,
           min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75, max(value) AS max_value
    FROM ({unpivot_finite_values(NUMERIC_COLUMNS)}) GROUP BY column_name"""

COLUMN_RANGES = f"SELECT column_name, q50 AS median_value, min_value, max_value FROM ({NUMERIC_SUMMARY})"

COLUMN_PROFILE = f"""
    WITH texts AS (
        SELECT unnest(['country', 'region']) AS column_name, unnest([count(country), count(region)]) AS n_texts
        FROM country_years
    ),
    correlations AS (
        SELECT column_name, {_TARGET_CORRELATION} AS target_r FROM ({unpivot_finite_values(NUMERIC_COLUMNS)}) GROUP BY column_name
    )
    SELECT column_name, column_no, data_type, kind, n_rows, n_rows - coalesce(n_values, n_texts) AS n_missing,
           mean, sd, min_value, q25, q50, q75, max_value, target_r
    FROM ({COLUMN_TYPES})
    LEFT JOIN ({NUMERIC_SUMMARY}) USING (column_name)
    LEFT JOIN texts USING (column_name)
    LEFT JOIN correlations USING (column_name)"""

FIRST_RECORDS = f"""
    SELECT row_number() OVER (ORDER BY record_id)::INT AS row_no, record_id, {format_columns("{0}", DATA_COLUMNS)}
    FROM country_years ORDER BY record_id LIMIT 5"""

DATASET_COVERAGE = """
    SELECT count(*) AS n_records, count(DISTINCT country) AS n_countries, min(year) AS year_min, max(year) AS year_max
    FROM country_years"""

DISTINCT_VALUES = format_columns(
    """SELECT '{0}' AS column_name, min(record_id) AS first_record_id, {0} AS column_value, count(*) AS n_records
       FROM country_years GROUP BY {0}""",
    ["region", "country"],
    " UNION ALL ",
)

_MISSING_BY_COLUMN = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL {f"OR isnan({column})" if data_type == "double" else ""}) AS n_missing
        FROM {table}"""
    for table in ("country_years", "console_requests", "form_submissions")
    for column, data_type in TABLES[table].items()
)
MISSING_VALUES = f"""
    SELECT table_name, column_name, n_missing, n_missing / n_rows AS missing_share,
           row_number() OVER (PARTITION BY table_name ORDER BY n_missing DESC, column_name)::INT AS place
    FROM ({_MISSING_BY_COLUMN}) WHERE n_missing > 0"""

MOST_FREQUENT_VALUES = f"""
    SELECT column_name, sum(n)::BIGINT AS n_values, first(value ORDER BY n DESC, value) AS top_value,
           nullif(max(n), 0) AS top_count, max(n) / nullif(sum(n), 0) AS top_share, max(value) AS max_value
    FROM (SELECT column_name, value, count(value) AS n FROM ({unpivot_finite_values(INDICATORS)}) GROUP BY ALL)
    GROUP BY column_name"""

SKEWNESS = f"""
    SELECT column_name, count(value) AS n_values, IF(min(value) < max(value), skewness(value), NULL) AS skew_raw,
           count(logged) AS n_positive, IF(min(logged) < max(logged), skewness(logged), NULL) AS skew_log
    FROM (SELECT *, ln(IF(value > 0, value, NULL)) AS logged FROM ({unpivot_finite_values(INDICATORS)}))
    GROUP BY column_name"""

_LIFE_EXPECTANCIES = (
    f"SELECT {TARGET} AS value FROM country_years WHERE isfinite({TARGET})"
)

HISTOGRAM = f"""
    WITH sample AS ({_LIFE_EXPECTANCIES}),
    shape AS (
        SELECT count(*) AS n, min(value) AS low, max(value) - low AS span,
               quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
               least(span / (log2(n) + 1), greatest(2 * iqr / cbrt(n), span / (2 * sqrt(n)))) AS width,
               IF(span = 0, 1, ceil(span / width))::INT AS bins
        FROM sample HAVING count(*) > 0
    )
    SELECT bin_no::INT AS bin_no, low + bin_no * span / bins AS lower_edge,
           low + (bin_no + 1) * span / bins AS upper_edge,
           (SELECT count(*) FROM sample WHERE least(floor((value - low) / span * bins), bins - 1) = bin_no) AS n_values
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM shape)"""

DENSITY_CURVE = f"""
    WITH sample AS ({_LIFE_EXPECTANCIES}),
    shape AS (
        SELECT min(value) AS low, max(value) - low AS span, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
        FROM sample HAVING span > 0
    ),
    points AS (
        SELECT point_no::INT AS point_no, low + point_no * span / 199 AS x, bandwidth
        FROM (SELECT *, unnest(range(200)) AS point_no FROM shape)
    )
    SELECT point_no, x,
           (SELECT avg(exp(-pow((x - value) / bandwidth, 2) / 2)) FROM sample) / bandwidth / sqrt(2 * pi()) AS density,
           bandwidth
    FROM points"""

PAIRWISE_DENSITY = f"""
    WITH spanned AS (
        SELECT *, list_position({list(NUMERIC_COLUMNS)}, column_name) AS column_no,
               min(value) OVER own AS low, max(value) OVER own AS high
        FROM ({unpivot_finite_values(NUMERIC_COLUMNS)}) WHERE value IS NOT NULL WINDOW own AS (PARTITION BY column_name)
    ),
    binned AS (
        SELECT *, IF(low = high, 0, least(floor((value - low) / (high - low) * 20), 19))::INT AS bin FROM spanned
    )
    SELECT x.column_name AS column_x, y.column_name AS column_y, x.bin AS bin_x, y.bin AS bin_y, count(*) AS n_records
    FROM binned AS x JOIN binned AS y ON x.record_id = y.record_id AND x.column_no < y.column_no
    GROUP BY ALL"""

CORRELATION_MATRIX = f"""
    WITH long AS ({unpivot_finite_values(NUMERIC_COLUMNS)})
    SELECT column_a, column_b, count(value + target) AS n_pairs, {_TARGET_CORRELATION} AS r
    FROM (
        SELECT a.column_name AS column_a, b.column_name AS column_b, a.value, b.value AS target
        FROM long AS a JOIN long AS b USING (record_id)
    )
    GROUP BY column_a, column_b"""

REDUNDANT_PAIRS = f"""
    SELECT *, r + 1 <= 1e-9 AS exact_opposite FROM ({CORRELATION_MATRIX})
    WHERE column_a < column_b AND abs(r) >= 0.9 AND column_a IN {NUMERIC_INPUTS} AND column_b IN {NUMERIC_INPUTS}"""

RANKED_CORRELATIONS = f"""
    WITH flagged AS (SELECT *, {region_flags("INT")} FROM country_years),
    correlations AS (
        SELECT column_name, {_TARGET_CORRELATION} AS r FROM ({unpivot_finite_values([*NUMERIC_COLUMNS, *REGION_FLAG_COLUMNS], "flagged")})
        GROUP BY column_name HAVING r IS NOT NULL
    ),
    listed AS (
        SELECT *, 'top' AS list_name, -r AS score, 10 AS length FROM correlations WHERE column_name NOT IN {REGION_FLAG_COLUMNS}
        UNION ALL SELECT *, 'bottom', r, 5 FROM correlations WHERE column_name NOT IN {REGION_FLAG_COLUMNS}
        UNION ALL SELECT *, 'basic', r, 15 FROM correlations WHERE column_name IN {(*BASIC_INPUTS, TARGET, *REGION_FLAG_COLUMNS)}
    )
    SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY score, column_name)::INT AS place,
           column_name, r
    FROM listed QUALIFY place <= length"""

CORRELATION_BY_TRANSFORM = f"""
    WITH positive AS (SELECT column_name, IF(value > 0, value, NULL) AS x, target FROM ({unpivot_finite_values(INDICATORS)})),
    forms AS (
        SELECT column_name, target, unnest(range(4)) AS form_no, unnest(['raw', 'sqrt', 'cbrt', 'log']) AS form,
               unnest([x, sqrt(x), cbrt(x), ln(x)]) AS value
        FROM positive
    ),
    correlations AS (
        SELECT column_name, form_no, form, count(value + target) AS n_pairs, {_TARGET_CORRELATION} AS r,
               abs(r) >= max(abs(r)) OVER (PARTITION BY column_name) - 1e-12 AS is_strongest
        FROM forms GROUP BY column_name, form_no, form
    )
    SELECT column_name, form, n_pairs, r,
           form_no IS NOT DISTINCT FROM min(form_no) FILTER (is_strongest) OVER (PARTITION BY column_name) AS is_best
    FROM correlations"""
