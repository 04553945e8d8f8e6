"""Unpivot arbitrary CSV files into one long-format table with a row per value, so that no schema is required."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, project
from tierfit.functions import numeric, text
from tierfit.functions.csv_text import split_fields, null_if_missing
from tierfit.operators.joins import sized_lookup_join
from tierfit.sources.csv_records import HEADER_ROW

VALUE_COLUMNS = ("row_no", "column_no", "column_name", "text_value", "number_value")
QUARANTINE_COLUMNS = ("row_no", "reason", "record")


def unpivot_records(records: DataFrame, file_col: str) -> DataFrame:
    """Unpivot each record into one row per header column. ``file_col`` names the column that identifies the file.

    Short records are padded with nulls. ``number_value`` is set when all of a column's non-null values in the file's
    valid records are finite decimals. A record with extra fields or an unclosed quote produces a single row with a
    rejection ``reason`` instead.

    Records are scanned twice, first to infer each file's layout. Only layouts are shuffled, as long as there are few.
    """
    filtered = records.filter(
        (F.col("row_no") != HEADER_ROW) | split_fields(F.col("record")).isNull()
    )
    joined = sized_lookup_join(
        filtered, frozen(_layouts(records, file_col)), [file_col], "left", ["row_no"]
    )
    reason = F.when(F.isnull("fields"), "unclosed_quoting").when(
        F.size("fields") > F.size("columns"), "surplus_fields"
    )
    validated = joined.withColumn("fields", split_fields(F.col("record"))).withColumn(
        "reason", reason
    )

    exploded_columns = F.posexplode_outer(
        F.when(F.isnull("reason"), F.col("columns"))
    ).alias("position", "column")
    cells = validated.select("*", exploded_columns).withColumn(
        "text_value", null_if_missing(F.get("fields", "position"))
    )
    output_exprs = {
        "column_no": F.col("position") + 1,
        "column_name": F.col("column.name"),
        "number_value": F.when(
            F.col("column.is_numeric"), F.col("text_value").cast("double")
        ),
    }
    return project(cells, [file_col, *QUARANTINE_COLUMNS, "text_value"], output_exprs)


def _layouts(records: DataFrame, file_col: str) -> DataFrame:
    """Infer each file's ``columns``: their normalized names and whether they are numeric.

    Text makes a column non-numeric only if it occurs in a valid record, so track the minimum field count of the records
    with text in that column. This avoids joining to the header first and allows partial aggregation of large files.
    """
    parsed = records.withColumn("fields", split_fields(F.col("record"))).withColumn(
        "width", F.size("fields")
    )
    cells = parsed.select(
        file_col,
        "row_no",
        "width",
        F.posexplode_outer("fields").alias("position", "field"),
    )
    is_header = F.col("row_no") == HEADER_ROW
    field = F.col("field")
    name = F.when(is_header, text.clean_name(field))
    record_width = F.when(~is_header, F.col("width"))
    by_column = cells.filter(is_header | _is_text(field)).groupBy(file_col, "position")
    column_stats = by_column.agg(
        F.max(name).alias("name"), F.min(record_width).alias("narrowest_text")
    )

    def build_column_metadata(column: Column) -> Column:
        is_numeric = F.coalesce(
            column["narrowest_text"] > F.size("columns"), F.lit(True)
        )
        return F.struct(column["name"].alias("name"), is_numeric.alias("is_numeric"))

    sorted_columns = F.sort_array(
        F.collect_list(F.struct("position", "name", "narrowest_text"))
    ).alias("columns")
    per_file = column_stats.dropna(subset="name").groupBy(file_col).agg(sorted_columns)
    return per_file.withColumn("columns", F.transform("columns", build_column_metadata))


def _is_text(field: Column) -> Column:
    return null_if_missing(field).isNotNull() & ~numeric.is_finite(
        text.decimal_number(field)
    ).eqNullSafe(True)
