"""Parse uploaded CSV files stored as table rows with ``file_id``, ``uploaded_at`` and the full ``csv_text``.

Small files are parsed by the task that reads them. Large files are first split into slices of lines and
repartitioned across the cluster to avoid straggler tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfit.functions import numeric, sql, text

# Field values treated as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN")

QUARANTINE_COLUMNS = ("file_id", "line_no", "reason", "line")

LONG_FILE_BYTES = 1 << 17

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_SLICE = 256

# Patterns for unquoted fields guaranteed valid for each type. Numbers may be empty and are too short to overflow.
_PLAIN_FIELD_PATTERNS = {
    "string": r'[^",]*+',
    "int": r"[0-9]{0,9}+",
    "bigint": r"[0-9]{0,18}+",
    "double": r"[0-9]{0,18}+(?:\.[0-9]++)?+",
}


def unless_null_marker(field: Column) -> Column:
    """Return a CSV field's text, or null if it is one of ``NULL_MARKERS``."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def cast_field(field: Column, dtype: str) -> Column:
    """Cast a CSV field to its declared SQL type, returning null if it is invalid for that type."""
    if dtype == "string":
        return field
    return (
        text.decimal_number(field)
        if dtype == "double"
        else text.whole_number(field, dtype)
    )


def parse_uploads(uploads_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse and validate each file against ``column_types``, a mapping of column names to SQL types.

    Returns ``file_id``, ``uploaded_at``, ``line_no``, the raw ``line`` and a rejection ``reason``. Valid lines
    have a null ``reason`` and populated typed columns. A rejected file produces one row, for its header.
    """
    header = F.col("header")
    names = F.transform("names", F.lower)
    file_error = (
        F.when(header.isNull(), "null_file")
        .when(header == "", "no_header")
        .when(
            ~names.eqNullSafe(sql.texts(column.lower() for column in column_types)),
            "unknown_header",
        )
    )
    is_rejected = F.col("file_fault").isNotNull()
    slices_df = _split_into_slices(
        _with_header(uploads_df).withColumn("file_fault", file_error),
        only_header=is_rejected,
    )
    lines_df = _explode_lines(
        slices_df,
        wanted=F.when(_is_header(), is_rejected).otherwise(
            ~is_rejected & (F.col("line") != "")
        ),
    )

    # Fast path: one regex validates nearly every line, so only the rest need field-by-field checks.
    plain_line_pattern = rf"\A{','.join(_PLAIN_FIELD_PATTERNS[dtype] for dtype in column_types.values())}\z"
    reason = (
        F.when(is_rejected, F.col("file_fault"))
        .when(F.col("line").rlike(plain_line_pattern), None)
        .when(F.isnull("fields"), "bad_quoting")
        .when(F.size("fields") != len(column_types), "wrong_field_count")
        .otherwise(
            F.concat(F.lit("bad_number:"), _find_first_invalid_column(column_types))
        )
    )
    valid_fields = F.when(F.isnull("reason"), F.transform("fields", unless_null_marker))
    cast_exprs = (
        f"try_cast(texts[{index}] AS {dtype}) {sql.name(name)}"
        for index, (name, dtype) in enumerate(column_types.items())
    )
    validated_df = lines_df.withColumn("reason", reason).withColumn(
        "texts", valid_fields
    )
    return validated_df.selectExpr(
        "file_id", "uploaded_at", "line_no", "line", "reason", *cast_exprs
    )


def summarize_header_names(uploads_df: DataFrame) -> DataFrame:
    """Return each raw header name with its normalized form, file count and count of files with a name collision.

    Most files share their header with others, so each distinct header is parsed once.
    """
    occurrences_in_header = F.count("*").over(
        Window.partitionBy("header", "clean_name")
    )
    n_files = F.col("count")
    return (
        _with_header(uploads_df)
        .groupBy("header")
        .count()
        .withColumn("raw_name", F.explode(_parse_raw_header_names()))
        .withColumn("clean_name", text.clean_name(F.col("raw_name")))
        .withColumn("clashes", occurrences_in_header > 1)
        .distinct()
        .groupBy("raw_name", "clean_name")
        .agg(
            F.sum(n_files).alias("n_files"),
            F.sum(F.when(F.col("clashes"), n_files).otherwise(0)).alias("n_clashes"),
        )
    )


def infer_column_types(uploads_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file, without sampling."""
    lines_df = _explode_lines(
        _split_into_slices(_with_header(uploads_df), only_header=F.lit(False)),
        wanted=F.col("line") != "",
    )
    complete_fields = F.when(F.size("fields") == F.size("names"), F.col("fields"))
    field = F.col("field")
    field_kind = (
        F.when(_is_header(), "name")
        .when(field.isin(*NULL_MARKERS), "null")
        .when(text.whole_number(field, "bigint").isNotNull(), "whole")
        .when(numeric.is_finite(text.decimal_number(field)), "decimal")
        .otherwise("text")
    )
    cells_df = lines_df.select(
        "*", F.posexplode(complete_fields).alias("position", "field")
    ).select(
        "file_id",
        (F.col("position") + 1).alias("column_no"),
        F.get("names", F.col("position")).alias("column_name"),
        field_kind.alias("kind"),
    )

    kind = F.col("kind")
    n_rows = F.count_if(kind != "name")
    n_integers = F.count_if(kind == "whole")
    n_strings = F.count_if(kind == "text")
    inferred_type = (
        F.when((n_rows == 0) | (n_strings > 0), "string")
        .when(n_integers == n_rows, "bigint")
        .otherwise("double")
    )
    return cells_df.groupBy("file_id", "column_no", "column_name").agg(
        inferred_type.alias("inferred_type"),
        n_rows.alias("n_rows"),
        F.count_if(kind == "null").alias("n_null"),
    )


def _find_first_invalid_column(column_types: Mapping[str, str]) -> Column:
    """Return the name of the first numeric column with a non-missing value that is unparsable or non-finite, or null."""

    def get_name_if_invalid(field: Column, index: Column) -> Column:
        dtype = F.get(sql.texts(column_types.values()), index)
        is_valid = F.when((dtype == "string") | field.isin(*NULL_MARKERS), True)
        for numeric_type in sorted(set(column_types.values()) - {"string"}):
            is_valid = is_valid.when(
                dtype == numeric_type,
                numeric.is_finite(cast_field(field, numeric_type)),
            )
        return F.when(is_valid, None).otherwise(F.get(sql.texts(column_types), index))

    return F.get(F.array_compact(F.transform("fields", get_name_if_invalid)), 0)


def _normalize_file_text() -> Column:
    """Strip the byte-order mark from a file's text and convert CRLF line endings to LF."""
    csv_text = F.col("csv_text")
    without_bom = F.when(
        csv_text.startswith(_BYTE_ORDER_MARK), F.substr(csv_text, F.lit(2))
    ).otherwise(csv_text)
    return F.replace(without_bom, F.lit("\r\n"), F.lit("\n"))


def _parse_raw_header_names() -> Column:
    return F.when(F.col("header") != "", text.csv_fields(F.col("header")))


def _is_header() -> Column:
    return F.col("line_no") == 1


def _with_header(uploads_df: DataFrame) -> DataFrame:
    """Add each file's ``header`` and its normalized column ``names``."""
    with_header_df = uploads_df.withColumn(
        "header", F.substring_index(_normalize_file_text(), "\n", 1)
    )
    return with_header_df.withColumn(
        "names", F.transform(_parse_raw_header_names(), text.clean_name)
    )


def _split_into_slices(files_df: DataFrame, only_header: Column) -> DataFrame:
    """Return one row per slice of a file's ``lines``. Small files and ``only_header`` files produce a single slice."""
    lines = F.split(
        F.when(only_header, F.col("header")).otherwise(_normalize_file_text()), "\n"
    )
    is_large = F.when(
        F.octet_length("csv_text") > LONG_FILE_BYTES, ~only_header
    ).otherwise(False)
    small_files_df, large_files_df = (
        files_df.filter(condition).withColumn("lines", lines).drop("csv_text")
        for condition in (~is_large, is_large)
    )

    starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(_LINES_PER_SLICE))
    slices = F.posexplode(
        F.transform(starts, lambda start: F.slice("lines", start, _LINES_PER_SLICE))
    )
    slices_df = large_files_df.select(
        *large_files_df.drop("lines").columns, slices.alias("slice_no", "lines")
    )
    return small_files_df.withColumn("slice_no", F.lit(0)).unionByName(
        slices_df.repartition("file_id", "slice_no")
    )


def _explode_lines(slices_df: DataFrame, wanted: Column) -> DataFrame:
    """Explode slices into one row per ``line`` matching ``wanted``, with its ``line_no`` and parsed ``fields``."""
    line_no = F.zeroifnull(F.col("slice_no") * _LINES_PER_SLICE + F.col("place")) + 1
    return (
        slices_df.select("*", F.posexplode_outer("lines").alias("place", "line"))
        .withColumn("line_no", line_no)
        .filter(wanted)
        .withColumn("fields", text.csv_fields(F.col("line")))
    )
