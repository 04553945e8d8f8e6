"""Test CSV ingestion, merging uploads into the stored records, and record validation."""

from collections import Counter

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows, published
from tierfit.plans import ingestion
from tierfit.schema import DATA_COLUMNS
from tierfit.sources.tables import SchemaError


def test_ingested_lines_match_reference_parser(spark, study):
    expected = by_hand.ingest_uploads(study.rows("csv_uploads"))
    lines_df = ingestion.ingest_csv_uploads(spark, study.data_dir)
    assert_same_rows(lines_df, expected, "file_id line_no", rel=0, near_zero=0)


def test_ingestion_is_idempotent_and_records_quarantine_reasons(
    spark, odd_dir, tmp_path
):
    first_run_count = ingestion.ingest_csv_uploads(
        spark, odd_dir, str(tmp_path)
    ).count()
    ingestion.ingest_csv_uploads(spark, odd_dir, str(tmp_path))

    assert published(spark, tmp_path, "lines").count() == first_run_count
    assert Counter(
        row.reason for row in published(spark, tmp_path, "quarantine").collect()
    ) == {
        "null_file": 1,
        "no_header": 3,
        "unknown_header": 2,
        "bad_quoting": 3,
        "wrong_field_count": 3,
        "bad_number:year": 5,
        "bad_number:bmi": 6,
        "bad_number:life_expectancy": 1,
    }


def test_normalizes_column_names_and_counts_collisions(spark, study):
    file_counts = Counter()
    collision_counts = Counter()
    for upload in study.rows("csv_uploads"):
        header, _ = by_hand.parse_upload(upload)
        normalized_counts = Counter(map(by_hand.clean, header))
        file_counts.update(set(header))
        collision_counts.update(
            name for name in set(header) if normalized_counts[by_hand.clean(name)] > 1
        )
    expected = [
        {
            "raw_name": name,
            "clean_name": by_hand.clean(name),
            "n_files": n_files,
            "n_clashes": collision_counts[name],
        }
        for name, n_files in file_counts.items()
    ]
    assert_same_rows(
        ingestion.normalize_column_names(spark, study.data_dir), expected, "raw_name"
    )


def inferred_type(fields):
    if not fields or any(
        by_hand.decimal(field) is None
        for field in fields
        if field not in by_hand.NULL_MARKERS
    ):
        return "string"
    return (
        "double"
        if any(by_hand.whole(field, bits=64) is None for field in fields)
        else "bigint"
    )


def test_schema_inference_uses_all_lines(spark, study):
    expected = []
    for upload in study.rows("csv_uploads"):
        header, lines = by_hand.parse_upload(upload)
        for col_idx, name in enumerate(header):
            column_values = [
                fields[col_idx]
                for _, fields in lines
                if fields and len(fields) == len(header)
            ]
            expected.append(
                {
                    "file_id": upload["file_id"],
                    "column_no": col_idx + 1,
                    "column_name": by_hand.clean(name),
                    "inferred_type": inferred_type(column_values),
                    "n_rows": len(column_values),
                    "n_null": sum(
                        field in by_hand.NULL_MARKERS for field in column_values
                    ),
                }
            )
    assert_same_rows(
        ingestion.infer_csv_schema(spark, study.data_dir), expected, "file_id column_no"
    )


@pytest.mark.parametrize(
    ("hot_key_rows", "broadcast"), [(100_000, 1 << 20), (5, 0)], ids=["plain", "salted"]
)
def test_latest_upload_replaces_all_rows_for_country_year(
    spark, study, monkeypatch, hot_key_rows, broadcast
):
    monkeypatch.setattr("tierfit.operators.joins.HOT_KEY_ROWS", hot_key_rows)
    monkeypatch.setattr("tierfit.operators.merging.MAX_BROADCAST_BYTES", broadcast)
    latest_lines = by_hand.get_latest_lines(study.rows("csv_uploads"))
    upserted_keys = {(line["country"], line["year"]) for line in latest_lines}
    unchanged_rows = [
        row
        for row in study.rows("country_years")
        if (row["country"], row["year"]) not in upserted_keys
    ]
    merged_rows = [("stored", row["record_id"], 0, row) for row in unchanged_rows]
    merged_rows += [
        ("upload", line["file_id"], line["line_no"], line) for line in latest_lines
    ]
    expected = [
        {"origin": origin, "source_id": source_id, "line_no": line_no}
        | {column: row[column] for column in DATA_COLUMNS}
        for origin, source_id, line_no, row in merged_rows
    ]
    assert_same_rows(
        ingestion.merge_uploads(spark, study.data_dir),
        expected,
        "origin source_id line_no",
    )


def test_lines_without_country_or_year_are_quarantined(spark, odd_dir, tmp_path):
    ingestion.merge_uploads(spark, odd_dir, str(tmp_path))
    assert (
        published(spark, tmp_path, "quarantine")
        .where("reason = 'no_match_key'")
        .count()
        == 4
    )


def test_prepare_records_separates_valid_and_quarantined_rows(spark, study, tmp_path):
    ingestion.prepare_records(spark, study.data_dir, str(tmp_path))
    valid_pdf, quarantine_pdf = (
        published(spark, tmp_path, table).toPandas()
        for table in ("records", "quarantine")
    )

    assert set(valid_pdf.record_id) == set(study.usable.record_id)
    assert set(quarantine_pdf.record_id) == set(study.records.record_id) - set(
        study.usable.record_id
    )
    assert quarantine_pdf.failed_columns.all()


def test_schema_error_lists_missing_and_mistyped_columns(spark, sample_dir, tmp_path):
    records_df = spark.read.parquet(f"{sample_dir}/country_years.parquet")
    invalid_df = records_df.drop("bmi").withColumn(
        "year", records_df.year.cast("string")
    )
    invalid_df.write.parquet(f"{tmp_path}/country_years.parquet")
    with pytest.raises(SchemaError, match="year is string, not int; bmi is absent"):
        ingestion.prepare_records(spark, str(tmp_path))
