"""DuckDB reference queries that define the expected results of CSV ingestion, upserts and record validation."""

from tierfit.functions.csv_text import MISSING_MARKERS
from tierfit.plans.records_sql import (
    WITH_SPLITS,
    parse_decimal,
    format_columns,
    region_flags,
    strip_whitespace,
)
from tierfit.schema import DATA_COLUMNS

VALIDATED_RECORDS = f"{WITH_SPLITS} SELECT record_id, side, failed_columns, {region_flags('INT')} FROM checked"

_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""
_CAST_TEMPLATES = {
    "string": "{0}",
    "int": "IF(regexp_full_match({0}, ' *[+-]?[0-9]+ *'), TRY_CAST({0} AS INT), NULL)",
    "bigint": "IF(regexp_full_match({0}, ' *[+-]?[0-9]+ *'), TRY_CAST({0} AS BIGINT), NULL)",
    "double": parse_decimal("trim({0}, ' ')"),
}
_TYPED_COLUMNS = ", ".join(
    f"{_CAST_TEMPLATES[data_type].format(f'texts[{position}]')} AS {column}"
    for position, (column, data_type) in enumerate(DATA_COLUMNS.items(), 1)
)

WITH_LINES = f"""
    WITH files AS (
        SELECT file_id, uploaded_at,
               string_split_regex(regexp_replace(csv_text, '^' || chr(65279), ''), '\\r?\\n') AS parts
        FROM csv_uploads
    ),
    lines AS (
        SELECT *, [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(',' || line, ',({_FIELD_PATTERN})', 1)] AS fields
        FROM (SELECT * EXCLUDE (parts), generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line FROM files)
        WHERE line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
    ),
    headers AS (
        SELECT file_id, fields AS raw_names, [translate({strip_whitespace("f")}, ' /', '__') FOR f IN fields] AS names
        FROM lines WHERE line_no = 1
    ),
    accepted AS (
        SELECT * EXCLUDE (texts)
        FROM (
            SELECT *, {_TYPED_COLUMNS}
            FROM (
                SELECT file_id, line_no, uploaded_at,
                       [IF(f IN ('', 'NA', 'N/A', 'NaN'), NULL, f) FOR f IN fields] AS texts
                FROM lines JOIN headers USING (file_id)
                WHERE line_no > 1 AND len(fields) = len(names) AND [lower(n) FOR n IN names] = {list(DATA_COLUMNS)}
            )
        )
        WHERE list_count(texts) = {format_columns("({0} IS NOT NULL)::INT", DATA_COLUMNS, " + ")}
    ),
    newest AS (
        SELECT * EXCLUDE (uploaded_at) FROM accepted WHERE country IS NOT NULL AND year IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY country, year ORDER BY uploaded_at DESC, file_id DESC) = 1
    )"""

ACCEPTED_LINES = f"{WITH_LINES} SELECT * EXCLUDE (uploaded_at) FROM accepted"

HEADER_VARIANTS = f"""{WITH_LINES}
    SELECT raw_name, clean_name, count(DISTINCT file_id) AS n_files,
           count(DISTINCT file_id) FILTER (len([n FOR n IN names IF n = clean_name]) > 1) AS n_clashes
    FROM (SELECT file_id, names, unnest(raw_names) AS raw_name, unnest(names) AS clean_name FROM headers)
    GROUP BY ALL"""

INFERRED_TYPES = f"""{WITH_LINES},
    cells AS (
        SELECT file_id, line_no > 1 AS is_row, generate_subscripts(fields, 1)::INT AS column_no,
               unnest(names) AS column_name, unnest(fields) AS field
        FROM lines JOIN headers USING (file_id) WHERE len(fields) = len(names)
    ),
    tallies AS (
        SELECT file_id, column_no, column_name, count(*) FILTER (is_row) AS n_rows,
               count(*) FILTER (is_row AND field IN ('', 'NA', 'N/A', 'NaN')) AS n_null,
               count({_CAST_TEMPLATES["bigint"].format("field")}) FILTER (is_row) AS n_whole,
               count({_CAST_TEMPLATES["double"].format("field")}) FILTER (is_row) AS n_decimal
        FROM cells GROUP BY ALL
    )
    SELECT file_id, column_no, column_name,
           CASE WHEN n_rows = 0 OR n_decimal + n_null < n_rows THEN 'string'
                WHEN n_whole = n_rows THEN 'bigint' ELSE 'double' END AS inferred_type,
           n_rows, n_null
    FROM tallies"""

MERGED_RECORDS = f"""{WITH_LINES}
    SELECT 'stored' AS origin, record_id AS source_id, 0 AS line_no, {format_columns("{0}", DATA_COLUMNS)}
    FROM country_years ANTI JOIN newest USING (country, year)
    UNION ALL SELECT 'upload', * FROM newest"""

_QUOTED_FIELD_PATTERN = """(?:"((?:[^"]|"")*)(?:"|$))"""
_LENIENT_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}?([^,\r\n]*)"
_CLOSED_FIELD_PATTERN = """(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?"""

SCHEMA_AGNOSTIC_VALUES = f"""
    WITH files AS (
        SELECT file_id, [r FOR r IN regexp_extract_all(regexp_replace(csv_text, '^' || chr(65279), ''),
                                                       '{_LENIENT_FIELD_PATTERN}(?:,{_LENIENT_FIELD_PATTERN})*')
                         IF trim(r, ' ' || chr(9)) <> ''] AS records
        FROM csv_uploads
    ),
    parsed AS (
        SELECT file_id, row_no,
               [replace(coalesce(parts[1], ''), '""', '"') || parts[2]
                FOR parts IN list_zip(regexp_extract_all(',' || record, ',{_LENIENT_FIELD_PATTERN}', 1),
                                      regexp_extract_all(',' || record, ',{_LENIENT_FIELD_PATTERN}', 2))] AS fields
        FROM (SELECT file_id, generate_subscripts(records, 1)::INT - 1 AS row_no, unnest(records) AS record FROM files)
        WHERE regexp_full_match(record, '{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*')
    ),
    cells AS (
        SELECT file_id, row_no, column_no, translate({strip_whitespace("name")}, ' /', '__') AS column_name,
               IF(fields[column_no] IN {MISSING_MARKERS}, NULL, fields[column_no]) AS text_value,
               {_CAST_TEMPLATES["double"].format("text_value")} AS number
        FROM parsed JOIN (
            SELECT file_id, len(fields) AS width,
                   generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS name
            FROM parsed WHERE row_no = 0
        ) USING (file_id)
        WHERE row_no > 0 AND len(fields) <= width
    )
    SELECT * EXCLUDE (number), IF(count(number) OVER own = count(text_value) OVER own, number, NULL) AS number_value
    FROM cells WINDOW own AS (PARTITION BY file_id, column_no)"""
