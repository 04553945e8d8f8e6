"""Streaming jobs that incrementally update stored models and upsert uploaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import project, create_report_df
from tierfit.operators.training import train_models, merge_models
from tierfit.plans.lines import (
    LINE_COLUMNS,
    newest_lines,
    require_match_key,
    write_lines,
)
from tierfit.plans.records import get_rejected_records, validate_and_split
from tierfit.presets import FULL, MINIMAL
from tierfit.schema import DATA_COLUMNS
from tierfit.session import resolve_output_dir, run_concurrently
from tierfit.sources.model_store import load_models_from_version, save_models
from tierfit.sources.outputs import Version
from tierfit.sources.tables import stream_table
from tierfit.sources.uploads import parse_uploads
from tierfit.streaming.sinks import publish_updates

# The banded tier is excluded because new bin edges would change the encoding of earlier records.
UPDATABLE_TIERS = (MINIMAL, FULL)


def stream_refit_tiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally refit and store the full (exact-value) and minimal (non-sensitive) tiers as records arrive.

    Each micro-batch's moments are merged with the stored moments, so earlier records are never reread.
    Rejected records are written to ``quarantine``. Returns the coefficients of the latest models.
    """
    output_dir = resolve_output_dir(spark, "stream_refit_tiers", out_dir)
    records_df = stream_table(spark, data_dir, "country_years", files_per_batch)
    latest_version = publish_updates(
        records_df, output_dir, _refresh_models, poll_seconds
    )
    rows = [
        {"tier": tier, "term": term, "coefficient": coefficient, **model.scores}
        for tier, model in (
            load_models_from_version(latest_version, UPDATABLE_TIERS)
            if latest_version
            else {}
        ).items()
        for term, coefficient in model.fit.coefficients.items()
    ]
    schema = "tier string, term string, coefficient double, n_train bigint, n_test bigint, test_rmse double"
    return create_report_df(spark, rows, schema)


def stream_upsert_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest CSV files as they arrive and return the latest uploaded lines for each country and year.

    Each micro-batch appends its latest lines to the ``changes`` table without reading older data, so its cost scales
    with its size. Superseded lines are dropped during compaction, and on read by ``read_latest_uploaded_lines``.
    Rejected files and lines are written to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, "stream_upsert_uploads", out_dir)
    uploads_df = stream_table(spark, data_dir, "csv_uploads", files_per_batch)
    parsed_df = require_match_key(parse_uploads(uploads_df, DATA_COLUMNS))
    latest_version = publish_updates(parsed_df, output_dir, _upsert_lines, poll_seconds)
    latest_df = (
        read_latest_uploaded_lines(latest_version)
        if latest_version
        else create_report_df(spark, [], project(parsed_df, LINE_COLUMNS).schema)
    )
    return latest_df.drop("uploaded_at")


def read_latest_uploaded_lines(version: Version) -> DataFrame:
    """Read the latest lines for each country and year from a version published by ``stream_upsert_uploads``."""
    return newest_lines(version.read("changes"))


def _refresh_models(
    records: DataFrame, previous: Version | None, version: Version
) -> None:
    models, _ = run_concurrently(
        records.sparkSession,
        lambda: train_models(validate_and_split(records), UPDATABLE_TIERS),
        lambda: version.write("quarantine", get_rejected_records(records)),
    )
    version.extend("quarantine", previous)
    if previous:
        previous_models = load_models_from_version(previous, UPDATABLE_TIERS)
        models = {
            tier: merge_models(previous_models[tier], model)
            for tier, model in models.items()
        }
    save_models(version, models.values())


def _upsert_lines(
    parsed: DataFrame, previous: Version | None, version: Version
) -> None:
    version.write("changes", newest_lines(write_lines(version, parsed)))
    version.extend("changes", previous, compact=newest_lines)
    version.extend("quarantine", previous)
