"""Processing steps for the lines of uploaded files, shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project
from tierfit.operators.merging import get_latest_rows, get_latest_versions
from tierfit.operators.ordering import with_row_number
from tierfit.plans.records import RAW_TABLE
from tierfit.schema import DATA_COLUMNS, TABLES
from tierfit.sources import csv_files
from tierfit.sources.outputs import Version
from tierfit.sources.tables import read_table
from tierfit.sources.uploads import QUARANTINE_COLUMNS, parse_uploads

LINE_KEY = ("file_id", "line_no")
MATCH_KEY = ("country", "year")
LINE_COLUMNS = (*LINE_KEY, "uploaded_at", *DATA_COLUMNS)

_FILE_ORDER = ("uploaded_at", "file_id")


def parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded line into a record, setting ``reason`` on rejected lines."""
    return parse_uploads(read_table(spark, data_dir, "csv_uploads"), DATA_COLUMNS)


def require_match_key(parsed: DataFrame) -> DataFrame:
    """Reject lines with a null country or year, preserving any existing rejection reason."""
    missing_key_reason = F.when(
        F.col("country").isNull() | F.col("year").isNull(), "no_match_key"
    )
    return parsed.withColumn("reason", F.coalesce("reason", missing_key_reason))


def get_latest_file_per_key(lines: DataFrame) -> DataFrame:
    """Return one row per country and year, identifying its most recently uploaded file."""
    return get_latest_versions(lines, MATCH_KEY, _FILE_ORDER)


def newest_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the lines from the most recently uploaded file for each country and year.

    ``files`` is an optional precomputed result of ``get_latest_file_per_key``.
    """
    return get_latest_rows(lines, MATCH_KEY, _FILE_ORDER, LINE_KEY, files)


def route_or_quarantine(table: str) -> Column:
    """Return a parsed line's destination: ``table``, or ``quarantine`` if it has a rejection reason."""
    return F.when(F.col("reason").isNull(), table).otherwise("quarantine")


def write_lines(version: Version, parsed: DataFrame) -> DataFrame:
    """Write the ``lines`` and ``quarantine`` tables in one pass, then read back the accepted lines."""
    columns_by_table = {"lines": LINE_COLUMNS, "quarantine": QUARANTINE_COLUMNS}
    version.write_split(
        "parsed", parsed, route_or_quarantine("lines"), columns_by_table
    )
    return version.read("lines")


def write_csv_lines(version: Version, csv_path: str) -> DataFrame:
    """Parse the CSV files at ``csv_path``, write ``lines`` and ``quarantine``, then read back the accepted lines."""
    columns_by_table = {
        "lines": list(DATA_COLUMNS),
        "quarantine": csv_files.QUARANTINE_COLUMNS,
    }
    parsed = csv_files.read_typed_csv(version.spark, csv_path, DATA_COLUMNS)
    version.write_split(
        "parsed", parsed, route_or_quarantine("lines"), columns_by_table
    )
    return version.read("lines")


def write_as_records(
    version: Version, lines: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Write lines to the version's raw table, assigning IDs in ``order_by`` order. Requires ``received_at``."""
    numbered_df, _ = with_row_number(lines, order_by, "record_id")
    version.write(
        RAW_TABLE,
        project(numbered_df, dict.fromkeys([*TABLES[RAW_TABLE], *lines.columns])),
    )
    return version.read(RAW_TABLE)
