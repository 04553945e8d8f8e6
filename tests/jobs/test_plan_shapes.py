"""Test physical plans for the column pruning, predicate pushdown and minimal shuffling that keep jobs fast at scale."""

import re
import shutil

import pytest

from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.traffic import watching
from tierfit.operators.requests import score_by_consent
from tierfit.plans import (
    diagnostics,
    evaluation,
    exploration,
    features,
    ingestion,
    serving,
    splitting,
)
from tierfit.plans.lines import parsed_uploads
from tierfit.presets import QUESTIONNAIRE, TIERS
from tierfit.sources.model_store import load_models
from tierfit.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def steps(plan):
    """Return the plan's operator names, excluding the single-row Generate nodes added by ``method_break``."""
    nodes = re.findall(r"^\(\d+\) (\w+)(.*?)\n\n", plan, re.MULTILINE | re.DOTALL)
    assert nodes
    return [
        operator
        for operator, details in nodes
        if not (operator == "Generate" and "explode([0])" in details)
    ]


@pytest.mark.parametrize(
    "job",
    [
        features.coarse_design_matrix,
        features.standardize_columns,
        splitting.exact_train_test_split,
        splitting.kfold_assign,
        splitting.group_split,
        evaluation.parity_table,
        evaluation.prediction_interval,
        serving.validate_requests,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, sample_dir, plan_of, job):
    assert set(steps(plan_of(job(spark, sample_dir)))) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_predictions_and_intervals_are_computed_in_jvm(
    spark, odd_dir, odd_store, plan_of
):
    requests_df = read_table(spark, odd_dir, "console_requests")
    models = load_models(spark, odd_store, TIERS)
    predictions_df, intervals_df = (
        score_by_consent(
            requests_df, QUESTIONNAIRE, models, ["request_id"], with_intervals
        )
        for with_intervals in (False, True)
    )
    assert set(steps(plan_of(predictions_df))) <= {"Scan", "ColumnarToRow", "Project"}
    assert set(steps(plan_of(intervals_df))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Generate",
    }


def test_wide_parsing_and_scoring_stay_within_jit_method_size_limit(
    spark, odd_dir, odd_store, plan_of
):
    requests_df = read_table(spark, odd_dir, "console_requests")
    models = load_models(spark, odd_store, TIERS)
    wide_dfs = [
        score_by_consent(requests_df, QUESTIONNAIRE, models, ["request_id"]),
        evaluation.prediction_interval(spark, odd_dir),
        serving.validate_requests(spark, odd_dir),
        serving.complete_form_inputs(spark, odd_dir),
        parsed_uploads(spark, odd_dir),
    ]
    for df in wide_dfs:
        df.collect()
        assert (
            0
            < max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            <= 8000
        )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    assert "ReadSchema: struct<country:string,year:int>" in plan_of(
        exploration.dataset_provenance(spark, sample_dir)
    )
    assert "EqualTo(year,2015)" in plan_of(evaluation.worst_example(spark, sample_dir))


def test_leave_one_country_out_uses_one_shuffle_for_both_tiers(
    spark, sample_dir, plan_of, monkeypatch
):
    # Checkpointing would truncate the lineage and hide upstream operators from the plan.
    monkeypatch.setattr("tierfit.operators.holdout.frozen", lambda df: df)
    assert (
        steps(plan_of(evaluation.leave_one_country_out(spark, sample_dir))).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("job", "path", "scans"),
    [
        (evaluation.tier_accuracy_ladder, "country_years", 1),
        (evaluation.evaluate_model, "country_years", 1),
        (evaluation.kfold_cv, "country_years", 1),
        (evaluation.leave_one_country_out_coarse, "country_years", 1),
        (diagnostics.selected_model_report, "country_years", 1),
        (serving.disclosure_projection, "console_requests", 1),
        (ingestion.merge_uploads, "destination=lines", 2),
    ],
)
def test_multi_pass_jobs_avoid_rescanning_wide_input(
    spark, sample_dir, tmp_path, job, path, scans
):
    uncached_dir = str(shutil.copytree(sample_dir, tmp_path / "tables"))
    with watching(spark) as metrics:
        job(spark, uncached_dir).collect()
    assert metrics.scans(path) == scans


def test_only_large_accepted_files_are_shuffled(spark, odd_dir, study_of, monkeypatch):
    uploads = study_of(odd_dir).rows("csv_uploads")
    with watching(spark) as metrics:
        ingestion.ingest_csv_uploads(spark, odd_dir)
    assert metrics.rows_shuffled == 0

    expected_types = [
        row.asDict() for row in ingestion.infer_csv_schema(spark, odd_dir).collect()
    ]
    monkeypatch.setattr("tierfit.sources.uploads.LONG_FILE_BYTES", 0)
    with watching(spark) as metrics:
        lines_df = ingestion.ingest_csv_uploads(spark, odd_dir)
    # Eight files have a known header, and one of them is split into three chunks.
    assert metrics.rows_shuffled == 10
    assert_same_rows(lines_df, by_hand.ingest_uploads(uploads), "file_id line_no")
    assert_same_rows(
        ingestion.infer_csv_schema(spark, odd_dir), expected_types, "file_id column_no"
    )
