"""Jobs that ingest CSV uploads, validate records and split them into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.operators.features import encode_fixed_levels
from tierfit.operators.merging import anti_join_updates
from tierfit.plans.lines import (
    MATCH_KEY,
    get_latest_file_per_key,
    newest_lines,
    parsed_uploads,
    require_match_key,
    route_or_quarantine,
    write_as_records,
    write_csv_lines,
    write_lines,
)
from tierfit.plans.records import (
    PREPARED_FROM,
    RECORD_KEY,
    REJECTED,
    load_raw_records,
    get_records_fingerprint,
    get_rejected_records,
    validate_and_split,
)
from tierfit.presets import REGION_DUMMIES
from tierfit.schema import DATA_COLUMNS, REGIONS
from tierfit.session import run_concurrently
from tierfit.sources import csv_values, uploads
from tierfit.sources.csv_records import read_files, split_uploads_into_records
from tierfit.sources.outputs import Output
from tierfit.sources.tables import read_table


def ingest_csv_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the uploaded files into one typed table of records.

    Publishes ``lines`` and a ``quarantine`` table with the rejection reason for each invalid file and line.
    """
    with Output.of_job(spark, "ingest_csv_uploads", out_dir).publish() as version:
        lines = write_lines(version, parsed_uploads(spark, data_dir))
    return lines.drop("uploaded_at")


def load_csv_files(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load a CSV file or directory as keyed records, so that ``out_dir`` can serve as any study's data directory.

    Column order may vary between files. Publishes the records and a ``quarantine`` table of files with missing
    columns and lines whose fields do not match the header.
    """
    with Output.of_job(spark, "load_csv_files", out_dir).publish() as version:
        lines = write_csv_lines(version, csv_path).withColumn(
            "received_at", F.localtimestamp()
        )
        return write_as_records(version, lines, order_by=list(DATA_COLUMNS))


def load_csv_any_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every upload as standard CSV, regardless of schema, into a long-format table with one row per value.

    Publishes ``values`` and a ``quarantine`` table of records with extra fields or unclosed quotes.
    """
    records = split_uploads_into_records(read_table(spark, data_dir, "csv_uploads"))
    return _publish_values(
        Output.of_job(spark, "load_csv_any_layout", out_dir), records, "file_id"
    )


def load_files_any_layout(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of CSV files of any schema and size into the same tables as ``load_csv_any_layout``."""
    records = read_files(spark, csv_path).records
    return _publish_values(
        Output.of_job(spark, "load_files_any_layout", out_dir), records, "file"
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw column name in the uploads with its normalized name, and count the resulting name collisions."""
    return uploads.summarize_header_names(read_table(spark, data_dir, "csv_uploads"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uploaded file's column types to detect unknown schemas and numeric columns that contain text."""
    return uploads.infer_column_types(read_table(spark, data_dir, "csv_uploads"))


def merge_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the records, taking all rows for each (country, year) from the latest file with that key.

    Publishes ``merged``, the accepted ``lines`` and a ``quarantine`` table. The input tables are not modified.
    """
    with Output.of_job(spark, "merge_uploads", out_dir).publish() as version:
        lines = write_lines(version, require_match_key(parsed_uploads(spark, data_dir)))
        latest_files = get_latest_file_per_key(lines)
        stored, uploaded = run_concurrently(
            spark,
            lambda: anti_join_updates(
                load_raw_records(spark, data_dir), latest_files, MATCH_KEY, RECORD_KEY
            ),
            lambda: newest_lines(lines, latest_files),
        )
        unchanged = stored.selectExpr(
            "'stored' AS origin",
            "record_id AS source_id",
            "0 AS line_no",
            *DATA_COLUMNS,
        )
        upserts = uploaded.selectExpr(
            "'upload' AS origin", "file_id AS source_id", "line_no", *DATA_COLUMNS
        )
        version.write("merged", unchanged.unionByName(upserts))
    return version.read("merged")


def prepare_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the records, one-hot encode the region and apply the 80/20 train/test split.

    Publishes the valid ``records`` and a ``quarantine`` table of rejected records with their failed columns. Model
    jobs read the prepared records when given this ``out_dir`` as their ``data_dir``.
    """
    encoded = encode_fixed_levels(
        load_raw_records(spark, data_dir), "region", REGIONS[1:]
    )
    quarantine = get_rejected_records(encoded).withColumn("side", F.lit(REJECTED))
    with Output.of_job(spark, "prepare_records", out_dir).publish() as version:
        version.write_all(records=validate_and_split(encoded), quarantine=quarantine)
        version.documents[PREPARED_FROM] = get_records_fingerprint(spark, data_dir)
    all_records = version.read_together("records", "quarantine").fillna(
        {"failed_columns": ""}
    )
    return all_records.select(
        *RECORD_KEY, "side", "failed_columns", *(dummy.name for dummy in REGION_DUMMIES)
    )


def _publish_values(output: Output, records: DataFrame, file: str) -> DataFrame:
    columns_by_table = {
        "values": [file, *csv_values.VALUE_COLUMNS],
        "quarantine": [file, *csv_values.QUARANTINE_COLUMNS],
    }
    with output.publish() as version:
        version.write_split(
            "loaded",
            csv_values.unpivot_records(records, file),
            route_or_quarantine("values"),
            columns_by_table,
        )
    return version.read("values")
