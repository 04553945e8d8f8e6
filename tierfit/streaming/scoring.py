"""Streaming jobs that score incoming requests, submissions and records with pinned models.

No watermarks are used, so late-arriving rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.model import Model
from tierfit.operators.forms import score_submissions
from tierfit.operators.quantiles import ValueRange
from tierfit.operators.requests import score_by_consent
from tierfit.operators.scoring import compute_errors_by_model
from tierfit.operators.splits import IS_TEST
from tierfit.operators.validation import regression_metrics
from tierfit.plans.records import rename_model_to_tier, validate_and_split
from tierfit.plans.serving import REQUEST_KEY, SUBMISSION_KEY, form_limits
from tierfit.plans.training import stored_tiers
from tierfit.presets import BENCHMARK_RMSE, QUESTIONNAIRE, TIERS, WEB_FORM
from tierfit.session import resolve_output_dir, run_concurrently
from tierfit.sources.model_store import (
    load_models_from_version,
    load_ranges,
    save_models,
    save_ranges,
)
from tierfit.sources.outputs import Output, Version
from tierfit.sources.tables import stream_table
from tierfit.streaming.sinks import publish_totals, run_stream
from tierfit.streaming.state import state_on_disk


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score incoming console requests and return all estimates so far, each with its 95% margin of error.

    Results are appended to the ``scored`` table. Its ``outcome=quarantine`` partition lists the invalid
    fields of rejected requests.
    """
    stream_dir = resolve_output_dir(spark, "stream_score_requests", out_dir)
    models = _get_pinned_tier_models(spark, data_dir, stream_dir, store_dir)
    requests_df = stream_table(spark, data_dir, "console_requests", files_per_batch)
    scored_df = score_by_consent(requests_df, QUESTIONNAIRE, models, REQUEST_KEY)
    outcome = F.when(F.col("accepted"), "estimate").otherwise("quarantine")
    outcomes_df = scored_df.withColumn("outcome", outcome).drop("accepted")
    writer = (
        outcomes_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{stream_dir}/scored")
    )
    run_stream(writer, stream_dir, poll_seconds)
    output_df = spark.read.schema(outcomes_df.schema).parquet(f"{stream_dir}/scored")
    return output_df.filter(F.col("outcome") == "estimate").drop(
        "outcome", "faulty_fields"
    )


def stream_form_usage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Maintain a ``daily`` table of form submission counts and mean predictions by selected tier.

    Duplicates can arrive arbitrarily late, so every submission ID is kept in on-disk deduplication state.
    """
    stream_dir = resolve_output_dir(spark, "stream_form_usage", out_dir)
    models, limits = run_concurrently(
        spark,
        lambda: _get_pinned_tier_models(spark, data_dir, stream_dir, store_dir),
        lambda: _get_pinned_limits(spark, data_dir, stream_dir, report_dir),
    )
    submissions_df = stream_table(spark, data_dir, "form_submissions", files_per_batch)
    dated_df = submissions_df.withColumn("submitted_on", F.to_date("submitted_at"))
    scored_df = score_submissions(
        dated_df, WEB_FORM, limits, models, [*SUBMISSION_KEY, "submitted_on"]
    )
    daily_df = (
        scored_df.drop("faulty_fields", "give_or_take", "typical_error")
        .dropDuplicates(list(SUBMISSION_KEY))
        .groupBy("submitted_on", "tier")
        .agg(
            F.count("*").alias("n_submissions"),
            F.count_if("accepted").alias("n_accepted"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )
    with state_on_disk(spark):
        return publish_totals(daily_df, stream_dir, "daily", poll_seconds)


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a ``monthly`` table of RMSE by tier on incoming test records, flagging months above the benchmark."""
    stream_dir = resolve_output_dir(spark, "stream_error_monitor", out_dir)
    models = _get_pinned_tier_models(spark, data_dir, stream_dir, store_dir)
    test_df = validate_and_split(
        stream_table(spark, data_dir, "country_years", files_per_batch)
    ).filter(IS_TEST)
    dated_df = test_df.withColumn(
        "received_month", F.trunc(F.to_date("received_at"), "month")
    )
    scored_df = rename_model_to_tier(
        compute_errors_by_model(dated_df, models.values(), ["received_month"])
    )
    monthly_df = regression_metrics(
        scored_df, "actual", "prediction", by=["received_month", "tier"]
    ).drop("mae", "r2")
    flagged_df = monthly_df.withColumn("over_benchmark", F.col("rmse") > BENCHMARK_RMSE)
    return publish_totals(flagged_df, stream_dir, "monthly", poll_seconds)


def _get_pinned_tier_models(
    spark: SparkSession, data_dir: str, folder: str, store_dir: str | None
) -> dict[str, Model]:
    def snapshot_models(version: Version) -> None:
        save_models(version, stored_tiers(spark, data_dir, store_dir).values())

    return load_models_from_version(
        _get_or_create_pinned_version(
            Output(spark, f"{folder}/models"), snapshot_models
        ),
        TIERS,
    )


def _get_pinned_limits(
    spark: SparkSession, data_dir: str, folder: str, report_dir: str | None
) -> dict[str, ValueRange]:
    def snapshot_limits(version: Version) -> None:
        save_ranges(version, form_limits(spark, data_dir, report_dir))

    return load_ranges(
        _get_or_create_pinned_version(
            Output(spark, f"{folder}/form_limits"), snapshot_limits
        )
    )


def _get_or_create_pinned_version(
    output: Output, write_snapshot: Callable[[Version], None]
) -> Version:
    """Return the snapshot from the stream's first run, creating it if needed, so restarts do not change results."""
    version = output.latest()
    if version is None:
        with output.publish() as version:
            write_snapshot(version)
    return version
