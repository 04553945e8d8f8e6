"""Jobs that reuse an earlier run's models or ranges return the same results without recomputing them."""

import pytest

from tests.support.brute_force import passes, tier_holdout_errors
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_table
from tierfit.plans import (
    diagnostics,
    evaluation,
    exploration,
    ingestion,
    serving,
    training,
)
from tierfit.sources.model_store import ModelStoreError
from tierfit.streaming import scoring

MODEL_SUMMARY_JOBS = {
    training.coefficient_table: "tier term",
    training.fit_summary: "tier",
    training.weakest_feature: "tier",
}
REPORT_JOBS = {
    evaluation.tier_accuracy_ladder: "tier",
    evaluation.regression_metrics: "tier side",
    evaluation.benchmark_comparison: "contender",
    evaluation.predict: "record_id",
    evaluation.worst_example: "tier",
    diagnostics.qq_points: "place",
    diagnostics.heteroscedasticity_test: "tier",
}
FORM_JOBS = {
    serving.form_fields: "tier field_name option_no",
    serving.score_form_submissions: "submission_id",
    scoring.stream_form_usage: "submitted_on tier",
}


@pytest.mark.parametrize("job", MODEL_SUMMARY_JOBS)
def test_model_summaries_need_only_model_store(
    spark, odd_dir, odd_store, tmp_path, job
):
    assert_same_rows(
        job(spark, str(tmp_path), odd_store),
        job(spark, odd_dir),
        MODEL_SUMMARY_JOBS[job],
    )


@pytest.mark.parametrize("job", REPORT_JOBS)
def test_reports_on_stored_models_do_not_retrain(
    spark, odd_dir, odd_store, monkeypatch, job
):
    expected = job(spark, odd_dir)
    monkeypatch.delattr("tierfit.operators.training.refit")
    assert_same_rows(
        job(spark, odd_dir, store_dir=odd_store), expected, REPORT_JOBS[job]
    )


def test_report_rejects_stale_model_store_after_append(
    spark, odd_dir, study_of, tmp_path
):
    data_dir, store_dir, prepared_dir = (
        str(tmp_path / name) for name in ("data", "store", "prepared")
    )
    rows = study_of(odd_dir).rows("country_years")
    write_table(data_dir, "country_years", rows[:-50])
    training.train_tiers(spark, data_dir, store_dir)
    ingestion.prepare_records(spark, data_dir, prepared_dir)
    write_table(data_dir, "country_years", rows[-50:])

    assert evaluation.regression_metrics(spark, prepared_dir, store_dir).count() == 6
    with pytest.raises(ModelStoreError, match="other records"):
        evaluation.tier_accuracy_ladder(spark, data_dir, store_dir=store_dir)


def test_merged_records_can_be_profiled_and_evaluated(spark, odd_dir, tmp_path):
    merged = ingestion.merge_uploads(spark, odd_dir, str(tmp_path)).toPandas()
    usable = merged[passes(merged).all(axis=1)]

    assert exploration.explore_dataset(spark, str(tmp_path)).first().n_rows == len(
        merged
    )
    assert evaluation.evaluate_model(
        spark, str(tmp_path)
    ).first().loco_mean == pytest.approx(
        tier_holdout_errors("full", usable).rmse.mean()
    )


def test_forms_are_scored_without_training_records(
    spark, odd_dir, odd_store, study_of, tmp_path
):
    forms_dir = str(tmp_path)
    report_dir = str(tmp_path / "report")
    write_table(
        tmp_path, "form_submissions", study_of(odd_dir).rows("form_submissions")
    )
    evaluation.tier_accuracy_ladder(spark, odd_dir, report_dir, odd_store)

    completed_df = serving.complete_form_inputs(spark, forms_dir, report_dir)
    assert_same_rows(
        completed_df, serving.complete_form_inputs(spark, odd_dir), "submission_id"
    )
    for job, key in FORM_JOBS.items():
        scored_df = job(spark, forms_dir, store_dir=odd_store, report_dir=report_dir)
        assert_same_rows(scored_df, job(spark, odd_dir, store_dir=odd_store), key)
