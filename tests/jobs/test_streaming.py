"""Streaming jobs must match the batch result regardless of micro-batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from random import Random

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import by_hand
from tests.support.brute_force import rms
from tests.support.compare import assert_same_rows, published
from tests.support.odd_tables import (
    HEADER,
    HOT_COUNTRY,
    to_csv_line,
    record,
    write_table,
)
from tests.support.traffic import watching
from tierfit.sources.outputs import Output
from tierfit.streaming import scoring, updating


def estimates(study):
    accepted = by_hand.score_requests(study).query("accepted")
    return accepted[
        ["request_id", "tier", "prediction", "give_or_take", "typical_error"]
    ]


def daily_usage(study):
    dates = {
        row["submission_id"]: row["submitted_at"].date()
        for row in study.rows("form_submissions")
    }
    forms = by_hand.score_forms(study)
    grouped = forms.assign(submitted_on=forms.submission_id.map(dates)).groupby(
        ["submitted_on", "tier"], as_index=False
    )
    return grouped.agg(
        n_submissions=("tier", "size"),
        n_accepted=("accepted", "sum"),
        mean_prediction=("prediction", "mean"),
    )


def monthly_errors(study):
    for month, rows in study.test.groupby(
        study.test.received_at.map(lambda ts: ts.date().replace(day=1))
    ):
        for name, tier in study.tiers.items():
            errors = tier.errors(rows)
            summary = {
                "rmse": rms(errors),
                "mean_error": errors.mean(),
                "over_benchmark": rms(errors) > 1.8,
            }
            yield {
                "received_month": month,
                "tier": name,
                "n_records": len(rows),
                **summary,
            }


def last_models(study):
    counts = {"n_train": len(study.train), "n_test": len(study.test)}
    for name in ("minimal", "full"):
        for term, value in study.tiers[name].fit.coefficients.items():
            yield {
                "tier": name,
                "term": term,
                "coefficient": value,
                **counts,
                "test_rmse": study.test_rmse[name],
            }


def newest_lines(study):
    return by_hand.get_latest_lines(study.rows("csv_uploads"))


STREAM_CASES = [
    pytest.param(
        scoring.stream_score_requests,
        "console_requests",
        estimates,
        "request_id",
        id="requests",
    ),
    pytest.param(
        scoring.stream_form_usage,
        "form_submissions",
        daily_usage,
        "submitted_on tier",
        id="usage",
    ),
    pytest.param(
        scoring.stream_error_monitor,
        "country_years",
        monthly_errors,
        "received_month tier",
        id="errors",
    ),
    pytest.param(
        updating.stream_refit_tiers,
        "country_years",
        last_models,
        "tier term",
        id="refit",
    ),
    pytest.param(
        updating.stream_upsert_uploads,
        "csv_uploads",
        newest_lines,
        "file_id line_no",
        id="upsert",
    ),
]


@pytest.fixture
def odd_study(study_of, odd_dir):
    return study_of(odd_dir)


@pytest.mark.parametrize(("job", "table", "expected", "key"), STREAM_CASES)
def test_single_file_stream_matches_batch_result(
    spark, study_of, sample_dir, job, table, expected, key
):
    assert_same_rows(job(spark, sample_dir), expected(study_of(sample_dir)), key)


@pytest.mark.parametrize(("job", "table", "expected", "key"), STREAM_CASES)
def test_next_run_picks_up_new_files(
    spark, odd_study, odd_store, tmp_path, job, table, expected, key
):
    rows = odd_study.rows(table)[::-1]
    dirs = (str(tmp_path), str(tmp_path / "out"))
    options = {"store_dir": odd_store} if job.__module__ == scoring.__name__ else {}
    if table == "form_submissions":
        write_table(tmp_path, "country_years", odd_study.rows("country_years"))

    write_table(tmp_path, table, rows[: len(rows) * 5 // 6], files=2)
    job(spark, *dirs, files_per_batch=1, **options)
    write_table(tmp_path, table, rows[len(rows) * 5 // 6 :])
    assert_same_rows(job(spark, *dirs), expected(odd_study), key)


@pytest.mark.parametrize(("job", "table", "expected", "key"), STREAM_CASES[1:])
def test_failure_after_publish_does_not_double_count(
    spark, odd_study, tmp_path, job, table, expected, key
):
    original_publish = Output.publish

    @contextmanager
    def publish_then_fail(output):
        with original_publish(output) as version:
            yield version
        if version.name.startswith("0000000002"):
            raise OSError("a stop made up for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(Output, "publish", publish_then_fail)
        job(spark, odd_study.data_dir, str(tmp_path), files_per_batch=1)
    assert_same_rows(
        job(spark, odd_study.data_dir, str(tmp_path), files_per_batch=1),
        expected(odd_study),
        key,
    )


def test_polling_stream_picks_up_files_until_stopped(spark, odd_study, tmp_path):
    rows = odd_study.rows("country_years")
    write_table(tmp_path, "country_years", rows[:500])
    write_table(tmp_path / "later", "country_years", rows[500:])

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            updating.stream_refit_tiers, spark, str(tmp_path), poll_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                new_file = (
                    tmp_path / "later" / "country_years.parquet" / "part-0.parquet"
                )
                (tmp_path / "country_years.parquet" / "part-1.parquet").hardlink_to(
                    new_file
                )
                time.sleep(1)
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result(), last_models(odd_study), "tier term")


def test_quarantined_rows_accumulate_across_batches(spark, odd_study, tmp_path):
    updating.stream_refit_tiers(
        spark, odd_study.data_dir, str(tmp_path / "refit"), files_per_batch=1
    )
    updating.stream_upsert_uploads(
        spark, odd_study.data_dir, str(tmp_path / "upsert"), files_per_batch=1
    )
    scoring.stream_score_requests(
        spark, odd_study.data_dir, str(tmp_path / "requests"), files_per_batch=2
    )
    rejected = pd.read_parquet(tmp_path / "requests" / "scored" / "outcome=quarantine")

    assert published(spark, tmp_path / "refit", "quarantine").count() == len(
        odd_study.records
    ) - len(odd_study.usable)
    assert published(spark, tmp_path / "upsert", "quarantine").count() == 28
    assert sorted(rejected.request_id) == sorted(
        by_hand.score_requests(odd_study).query("not accepted").request_id
    )
    assert rejected.faulty_fields.all()


def make_upload(file_id, countries):
    rng = Random(file_id)
    text = "\n".join(
        [
            HEADER,
            *(
                to_csv_line(record(rng, country, year=2000 + file_id % 2))
                for country in countries
            ),
        ]
    )
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "uploaded_at": datetime(2019, 1, 1 + file_id % 5),
        "csv_text": text,
    }


def test_small_upsert_batch_writes_only_its_own_rows(spark, tmp_path):
    uploads = [
        make_upload(0, [HOT_COUNTRY, *(f"Country {n}" for n in range(500))] * 4),
        make_upload(2, [HOT_COUNTRY, "Country 1"]),
    ]
    for upload in uploads:
        write_table(tmp_path, "csv_uploads", [upload])
        with watching(spark) as metrics:
            actual_df = updating.stream_upsert_uploads(
                spark, str(tmp_path), str(tmp_path / "out")
            )
    # Each line is written twice: once as a parsed row and once as a change record.
    assert metrics.rows_written == 4
    assert_same_rows(actual_df, by_hand.get_latest_lines(uploads), "file_id line_no")


def test_compaction_and_version_expiry_lose_no_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tierfit.streaming.sinks.VERSIONS_KEPT", 1)
    uploads = [
        make_upload(n, [HOT_COUNTRY, f"Country {n % 3}", f"Country {n}"])
        for n in range(9)
    ]
    write_table(tmp_path, "csv_uploads", uploads, files=len(uploads))
    actual_df = updating.stream_upsert_uploads(
        spark, str(tmp_path), str(tmp_path / "out"), files_per_batch=1
    )

    assert_same_rows(actual_df, by_hand.get_latest_lines(uploads), "file_id line_no")
    assert (
        published(spark, tmp_path / "out", "changes").count() < 27
        and len(list(tmp_path.glob("out/0*"))) <= 4
    )


def test_rejects_output_from_another_checkpoint(spark, odd_dir, tmp_path):
    with Output(spark, str(tmp_path)).publish() as version:
        version.documents.update(stream_id="another", batch_id=5)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        updating.stream_refit_tiers(spark, odd_dir, str(tmp_path))
