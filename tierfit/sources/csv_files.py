"""Read CSV files from a file system into one DataFrame. Large files are split across tasks.

Each file is parsed using its own header. Records are joined to a lookup table with one *layout* per file: the header's
column count (``width``) and the indices of the requested columns (``places``). This avoids collecting headers to the
driver, however many distinct ones there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, count
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfit.frames import frozen, project
from tierfit.functions import sql, text
from tierfit.functions.csv_text import split_fields, null_if_missing
from tierfit.operators.joins import sized_lookup_join
from tierfit.sources.csv_records import HEADER_ROW, CsvFiles, read_files
from tierfit.sources.tables import SchemaError
from tierfit.sources.uploads import cast_field

QUARANTINE_COLUMNS = ("file", "row_no", "reason", "line")
# Column names are collected to the driver, so apply the same limit as Spark's built-in CSV reader.
MAX_COLUMNS = 20_480

_INTEGRAL_TYPES = ("int", "bigint", "decimal(38,0)")
# Candidate types for schema inference. After boolean, they are ordered from narrowest to widest.
_TYPES = ("boolean", *_INTEGRAL_TYPES, "digits", "double", "string")
_BOOLEAN_LITERALS = ("true", "True", "TRUE", "false", "False", "FALSE")
_INFINITY_PATTERN = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Read CSV files into one DataFrame. Missing-value markers such as ``NA`` become null in every column.

    Quoted fields may span lines, and short records are padded with nulls. A record with extra fields, an unclosed
    quote or invalid UTF-8 raises an error; ``read_typed_csv`` quarantines such records instead. Without a schema, an
    extra pass infers the narrowest type for each column. Empty and duplicate column names are numbered,
    as in pandas.

    All files must have the same header unless ``by_name`` is set. The result then has the union of all columns, in
    order of first appearance, with nulls where a file is missing a column.
    """
    files = read_files(spark, path)
    headers = _parse_records(files.headers).select(
        "file", _raise_if_rejected(F.col("fields")).alias("names")
    )
    columns = _merge_header_columns(headers, path)
    header = [name for name, _ in columns]
    if not by_name and (
        mismatch := headers.where(F.col("names") != sql.texts(header)).first()
    ):
        raise SchemaError(
            f"{mismatch.file}: the header does not conform to {','.join(header)}"
        )

    layout = {
        "width": F.size("keys"),
        "places": _places(F.col("keys"), [key for _, key in columns]),
    }
    layouts = frozen(
        project(
            headers.withColumn("keys", _build_column_keys(F.col("names"))),
            ["file"],
            layout,
        )
    )
    records = _parse_with_layouts(files, layouts, F.size("fields") > F.col("width"))
    rows, names = records.select(
        _raise_if_rejected(F.col("fields")).alias("fields"), "places"
    ), _deduplicate_column_names(header)
    if schema is None:
        dtypes = _infer_types(rows, len(names))
    else:
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if [name.lower() for name in struct.names] != [name.lower() for name in names]:
            raise SchemaError(
                f"{path} has the columns {', '.join(names)}, not those of the schema"
            )
        names, dtypes = struct.names, [field.dataType for field in struct]
    return rows.select(
        *(
            _get_field(i).cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(zip(names, dtypes))
        )
    )


def read_typed_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the declared columns from CSV files, matching on normalized name regardless of case and order.

    Each record also includes its raw ``line``, ``file`` and ``row_no``. Records with an unclosed quote or the wrong
    field count get a rejection ``reason`` and null values, because their fields may be misaligned. Invalid UTF-8 is
    handled the same way. A field that cannot be cast to its column's type becomes null and fails record validation.

    A file with a missing or duplicate declared column contributes only its header row, with a ``reason``. Raises
    ``SchemaError`` if no file has a valid header.
    """
    files = read_files(spark, path)
    names = F.col("names")
    expected = sql.texts(columns)
    normalized_names = F.transform(
        "fields", lambda name: text.clean_name(F.lower(name))
    )
    n_matches = F.size(F.filter(names, lambda name: F.array_contains(expected, name)))
    missing = F.array_except(expected, names)
    schema_error = F.when(F.size(missing) > 0, "missing_columns").when(
        n_matches > len(columns), "clashing_columns"
    )
    header_exprs = {
        "reason": F.coalesce("reason", schema_error),
        "absent": missing,
        "places": _places(names, list(columns)),
    }
    headers = _parse_records(files.headers).withColumn("names", normalized_names)
    headers = frozen(
        project(
            headers, ["file", "row_no", "line"], header_exprs | {"width": F.size(names)}
        )
    )

    layouts = headers.where(F.isnull("reason"))
    invalid_headers = headers.where(F.isnotnull("reason"))
    if layouts.isEmpty():
        if (first_invalid := invalid_headers.orderBy("file").first()) is None:
            raise SchemaError(f"{path} has no header")
        errors = (
            "; ".join(f"{column} is absent" for column in first_invalid.absent or ())
            or first_invalid.reason
        )
        raise SchemaError(f"{path} does not fit its schema: {errors}")
    records = _parse_with_layouts(
        files,
        layouts.select("file", "width", "places"),
        F.size("fields") != F.col("width"),
    )
    records = records.withColumn("fields", F.when(F.isnull("reason"), F.col("fields")))
    cast_exprs = {
        column: cast_field(_get_field(i), dtype)
        for i, (column, dtype) in enumerate(columns.items())
    }
    quarantined = project(invalid_headers, QUARANTINE_COLUMNS)
    return project(records, QUARANTINE_COLUMNS, cast_exprs).unionByName(
        quarantined, allowMissingColumns=True
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse each record into a valid UTF-8 ``line``, its ``fields`` and a rejection ``reason`` if it is malformed."""
    parsed_exprs = {
        "line": F.make_valid_utf8("record"),
        "fields": split_fields(F.col("record")),
    }
    reason = F.when(~F.is_valid_utf8("record"), "bad_encoding").when(
        F.isnull("fields"), "bad_quoting"
    )
    return records.withColumns(parsed_exprs).withColumn("reason", reason).drop("record")


def _parse_with_layouts(
    files: CsvFiles, layouts: DataFrame, has_wrong_width: Column
) -> DataFrame:
    """Join data records to their file's layout and parse them. Files without a layout are dropped."""
    records = files.records.where(F.col("row_no") != HEADER_ROW)
    parsed = _parse_records(
        sized_lookup_join(records, layouts, ["file"], "inner", ["row_no"])
    )
    return parsed.withColumn(
        "reason", F.coalesce("reason", F.when(has_wrong_width, "wrong_field_count"))
    )


def _raise_if_rejected(value: Column) -> Column:
    return F.when(F.isnull("reason"), value).otherwise(
        F.raise_error(F.concat_ws(": ", *QUARANTINE_COLUMNS))
    )


def _merge_header_columns(headers: DataFrame, path: str) -> list[tuple[str, str]]:
    """Return ``(name, key)`` for each column across all headers, ordered by first occurrence (file, then position)."""
    distinct_headers = headers.groupBy("names").agg(F.min("file").alias("file"))
    cells = distinct_headers.select(
        "*", F.posexplode(_build_column_keys(F.col("names"))).alias("position", "key")
    )
    first_seen = F.min(
        F.struct("file", "position", F.get("names", "position").alias("name"))
    ).alias("first")
    columns = (
        cells.groupBy("key")
        .agg(first_seen)
        .orderBy("first")
        .select("first.name", "key")
        .take(MAX_COLUMNS + 1)
    )
    if not columns:
        raise SchemaError(f"{path} has no header")
    if len(columns) > MAX_COLUMNS:
        raise SchemaError(
            f"{path} has over {MAX_COLUMNS} columns; load it as one row per value instead"
        )
    return columns


def _build_column_keys(names: Column) -> Column:
    """Prefix each column name with its occurrence index, so that duplicate names get unique keys."""

    def build_key(name: Column, position: Column) -> Column:
        occurrence = F.size(
            F.filter(F.slice(names, 1, position), lambda other: other == name)
        )
        return F.concat_ws(":", occurrence.cast("string"), name)

    return F.transform(names, build_key)


def _places(header: Column, requested: Sequence[str]) -> Column:
    """Return the zero-based index of each requested column in ``header``, or -1 if it is missing."""
    return F.transform(
        sql.texts(requested),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    names = []
    for position, raw_name in enumerate(header):
        name = raw_name or f"Unnamed: {position}"
        suffixed_names = (
            suffixed
            for suffix in count(1)
            if (suffixed := f"{name}.{suffix}") not in header
        )
        names.append(
            next(
                candidate
                for candidate in chain([name], suffixed_names)
                if candidate not in names
            )
        )
    return names


def _infer_types(rows: DataFrame, n_columns: int) -> list[str]:
    """Infer each column's narrowest type, using string if it is all null or mixes booleans with other types.

    Integer columns never lose precision: if a value overflows even a decimal, the column stays a string.
    """
    field = F.col("field")
    non_digits = F.col("not_digits")
    is_decimal = text.decimal_number(field).isNotNull() | field.rlike(_INFINITY_PATTERN)
    integral_ranks = (
        F.when(field.try_cast(dtype).isNotNull(), _TYPES.index(dtype))
        for dtype in _INTEGRAL_TYPES
    )
    type_rank = (
        # Fast path: most numbers are short integers or plain decimals and need neither a regex nor a cast.
        F.when((non_digits == "") & (F.octet_length(field) < 10), _TYPES.index("int"))
        .when((non_digits == ".") & (field != "."), _TYPES.index("double"))
        .when(
            text.whole_number(field, "string").isNotNull(),
            F.coalesce(*integral_ranks, F.lit(_TYPES.index("digits"))),
        )
        .when(is_decimal, _TYPES.index("double"))
        .when(field.isin(*_BOOLEAN_LITERALS), _TYPES.index("boolean"))
        .otherwise(_TYPES.index("string"))
    )
    cells = rows.select("fields", F.posexplode("places").alias("position", "place"))
    values = cells.withColumn("field", F.get("fields", "place")).where(
        null_if_missing(field).isNotNull()
    )
    values = values.withColumn("not_digits", F.btrim(field, F.lit(digits)))
    rank_ranges = (
        values.select("position", type_rank.alias("kind"))
        .groupBy("position")
        .agg(F.min("kind"), F.max("kind"))
    )
    inferred = {
        i: _TYPES[high]
        for i, low, high in rank_ranges.collect()
        if low == high or _TYPES[low] != "boolean"
    }
    return [
        inferred.get(position, "string").replace("digits", "string")
        for position in range(n_columns)
    ]


def _get_field(position: int) -> Column:
    """Return the value of the output column at ``position``, looked up through the file's layout."""
    return null_if_missing(F.get("fields", F.get("places", position)))
