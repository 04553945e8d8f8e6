"""DuckDB SQL for validating, splitting and binning records, shared by the other ``*_sql`` modules."""

from collections.abc import Iterable

from tierfit.schema import DATA_COLUMNS, NUMERIC_COLUMNS, REGIONS, SENSITIVE_MEASURES


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def parse_decimal(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, yielding null unless it is a finite ASCII decimal."""
    is_decimal = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"IF({is_decimal} AND isfinite(TRY_CAST({expr} AS DOUBLE)), TRY_CAST({expr} AS DOUBLE), NULL)"


def unpivot_finite_values(columns: Iterable[str], table: str = "country_years") -> str:
    """Return SQL that unpivots to one row per record and column, with null for a non-finite ``value`` or ``target``."""
    return format_columns(
        "SELECT record_id, '{0}' AS column_name, IF(isfinite({0}::DOUBLE), {0}::DOUBLE, NULL) AS value, "
        f"IF(isfinite(life_expectancy), life_expectancy, NULL) AS target FROM {table}",
        columns,
        " UNION ALL ",
    )


def region_flags(sql_type: str) -> str:
    """Return SQL that one-hot encodes ``region``, dropping the first level."""
    return ", ".join(
        f"(region IS NOT DISTINCT FROM '{region}')::{sql_type} AS {name}"
        for region, name in zip(REGIONS[1:], REGION_FLAG_COLUMNS)
    )


def decile_edges(columns: Iterable[str]) -> str:
    """Return SQL for each column's nine decile edges on the training split, using integer arithmetic for positions."""
    return f"""
        SELECT column_name, edge_no::INT AS edge_no,
               sorted[place] + (sorted[place + sign(rest)] - sorted[place]) * (rest / 10) AS edge
        FROM (
            SELECT *, edge_no * (len(sorted) - 1) // 10 + 1 AS place, edge_no * (len(sorted) - 1) % 10 AS rest
            FROM (
                SELECT column_name, list(value ORDER BY value) AS sorted, unnest(range(1, 10)) AS edge_no
                FROM ({unpivot_finite_values(columns, "train")}) GROUP BY column_name
            )
        )"""


REGION_FLAG_COLUMNS = tuple(
    "region_" + region.lower().replace(" ", "_") for region in REGIONS[1:]
)

_VALIDITY_CONDITIONS = {
    column: f"isfinite({column}::DOUBLE)" for column in NUMERIC_COLUMNS
} | {
    "country": "country IS NOT NULL",
    "region": f"region IN {REGIONS}",
    "infant_deaths": "isfinite(infant_deaths) AND infant_deaths > 0",
    "adult_mortality": "isfinite(adult_mortality) AND adult_mortality >= 0",
    "gdp_per_capita": "gdp_per_capita > 0",
    "population_mln": "isfinite(population_mln) AND population_mln > 0",
    "schooling": "isfinite(schooling) AND schooling > 0",
}
_FAILED_COLUMN_EXPRS = ", ".join(
    f"IF({_VALIDITY_CONDITIONS[column]}, NULL, '{column}')" for column in DATA_COLUMNS
)
IN_TEST_SPLIT = "('0x' || left(md5('42|' || record_id), 8))::BIGINT / 4294967296 < 0.2"

WITH_SPLITS = f"""
    WITH checked AS (
        SELECT *, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed_columns,
               CASE WHEN failed_columns <> '' THEN 'rejected'
                    WHEN {IN_TEST_SPLIT} THEN 'test'
                    ELSE 'train' END AS side
        FROM country_years
    ),
    usable AS (SELECT * FROM checked WHERE side <> 'rejected'),
    train AS (SELECT * FROM checked WHERE side = 'train')"""

WITH_BANDS = f"""{WITH_SPLITS},
    edges AS (
        SELECT column_name, list(edge ORDER BY edge_no) AS edge FROM ({decile_edges(SENSITIVE_MEASURES)}) GROUP BY ALL
    ),
    bounds AS (
        SELECT column_name, band::INT AS band, edge[band - 1] AS lower_edge, edge[band] AS upper_edge,
               IF(edge[9] < 10, '{{:,.2f}}', '{{:,.0f}}') AS pattern
        FROM (SELECT *, unnest(range(1, 11)) AS band FROM edges)
    ),
    bands AS (
        SELECT * EXCLUDE (pattern),
               CASE band WHEN 1 THEN 'Lowest 10th (under ' || format(pattern, upper_edge) || ')'
                         WHEN 10 THEN 'Highest 10th (over ' || format(pattern, lower_edge) || ')'
                         ELSE format(pattern, lower_edge) || ' to ' || format(pattern, upper_edge) END AS label
        FROM bounds
    ),
    banded AS (
        SELECT record_id, column_name, value, band, label
        FROM ({unpivot_finite_values(SENSITIVE_MEASURES)}) JOIN bands USING (column_name)
        WHERE value > coalesce(lower_edge, '-inf'::DOUBLE) AND value <= coalesce(upper_edge, 'inf'::DOUBLE)
    )"""
