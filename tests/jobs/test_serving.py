"""Requests and form submissions are scored using only the fields the user consented to share."""

import shutil
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tests.support import brute_force as slow
from tests.support import by_hand
from tests.support.compare import assert_same_rows, published
from tests.support.odd_tables import write_table
from tierfit.plans import serving, training
from tierfit.schema import REQUEST_FIELDS


def test_scores_valid_requests_and_quarantines_invalid(spark, study, tmp_path):
    expected = by_hand.score_requests(study)[
        ["request_id", "tier", "accepted", "prediction", "typical_error"]
    ]
    assert_same_rows(
        serving.score_by_consent(spark, study.data_dir, str(tmp_path)),
        expected,
        "request_id",
    )

    reported_fields = {
        row.request_id: row.faulty_fields.split(",")
        for row in published(spark, tmp_path, "quarantine").collect()
    }
    assert set(reported_fields) == set(expected.request_id[~expected.accepted])
    for request in study.rows("console_requests"):
        invalid_fields = set(by_hand.parse_request(request)[2])
        assert (
            invalid_fields
            <= set(reported_fields.get(request["request_id"], ()))
            <= invalid_fields | set(by_hand.BAND_CODE_COLUMNS)
        )


def test_scoring_ignores_unpermitted_fields_and_needs_only_model_store(
    spark, odd_dir, study_of, tmp_path
):
    store_dir = str(tmp_path / "store")
    requests = study_of(odd_dir).rows("console_requests")
    training.train_tiers(spark, odd_dir, store_dir)
    for request in requests:
        permitted = by_hand.ANSWER_FIELDS_BY_TIER.get(
            by_hand.parse_request(request)[0], ()
        )
        request.update(
            {field: "-77" for field in REQUEST_FIELDS if field not in permitted}
        )
    write_table(tmp_path, "console_requests", requests)

    actual_df = serving.score_by_consent(spark, str(tmp_path), store_dir=store_dir)
    baseline_df = serving.score_by_consent(spark, odd_dir, store_dir=store_dir)
    assert_same_rows(actual_df, baseline_df, "request_id", rel=0, near_zero=0)


def test_scores_valid_forms_and_quarantines_invalid(spark, study, tmp_path):
    columns = [
        "submission_id",
        "tier",
        "accepted",
        "prediction",
        "give_or_take",
        "typical_error",
    ]
    expected = by_hand.score_forms(study)[columns]

    assert_same_rows(
        serving.score_form_submissions(spark, study.data_dir, str(tmp_path)),
        expected,
        "submission_id",
    )
    assert published(spark, tmp_path, "quarantine").where(
        "faulty_fields != ''"
    ).count() == sum(~expected.accepted)


def test_form_defaults_and_limits(spark, study):
    completed_df = serving.complete_form_inputs(spark, study.data_dir)
    assert_same_rows(completed_df, by_hand.completed_forms(study), "submission_id")


def test_form_defaults_match_values_imputed_for_blank_submissions(
    spark, study, tmp_path
):
    blank_submissions = [
        {
            "submission_id": submission_id,
            "consent": consent,
            "share_ranges": share_ranges,
        }
        for submission_id, (consent, share_ranges) in enumerate(
            [("Yes", None), ("No", "Yes"), ("No", "No")]
        )
    ]
    write_table(tmp_path, "form_submissions", blank_submissions)
    write_table(tmp_path, "country_years", study.rows("country_years"))
    completed_df = serving.complete_form_inputs(spark, str(tmp_path)).drop(
        "submission_id", "n_filled", "n_clamped"
    )
    imputed_values = (
        completed_df.toPandas().set_index("tier").stack().dropna().to_dict()
    )

    fields = serving.form_fields(spark, study.data_dir).toPandas()
    defaults = fields[fields.is_default].set_index(["tier", "field_name"], drop=False)
    default_options = defaults.option_no.where(
        defaults.field_name.isin(by_hand.BAND_CODE_COLUMNS), defaults.label
    )
    assert (
        default_options.where(defaults.option_no > 0, defaults.default_value).to_dict()
        == imputed_values
    )
    assert (
        list(fields.query("tier == 'full' and field_name == 'region'").label)
        == slow.REGIONS
    )
    assert (
        fields.query("field_name == 'bmi'").max_value.item() == study.usable.bmi.max()
    )


def test_upload_scoring_needs_only_model_store(spark, study, tmp_path):
    lines = pd.DataFrame(by_hand.ingest_uploads(study.rows("csv_uploads")))
    expected = lines[["file_id", "line_no", "country", "year"]].assign(
        actual=lines[slow.TARGET]
    )
    for name, tier in study.tiers.items():
        is_valid = slow.passes(lines)[
            [
                field.removesuffix("_band")
                for field in by_hand.ANSWER_FIELDS_BY_TIER[name]
            ]
        ].all(axis=1)
        expected.loc[is_valid, f"{name}_estimate"] = tier.predict(lines[is_valid])
    training.train_tiers(spark, study.data_dir, str(tmp_path / "store"))
    copied_store = shutil.copytree(tmp_path / "store", tmp_path / "elsewhere")
    write_table(tmp_path, "csv_uploads", study.rows("csv_uploads"))

    scored_df = serving.score_uploads_from_store(
        spark, str(tmp_path), store_dir=str(copied_store)
    )
    assert_same_rows(scored_df, expected, "file_id line_no")


def test_served_estimate_accuracy_against_actuals(spark, study):
    actuals = study.usable.groupby(["country", "year"])[slow.TARGET].mean()
    served = (
        by_hand.score_requests(study)
        .query("accepted")
        .join(actuals, on=["country", "year"])
    )
    expected = []
    for name, rows in served.groupby("tier"):
        abs_errors = (rows[slow.TARGET] - rows.prediction).abs().dropna()
        typical_error = study.test_rmse[name]
        counts = {"tier": name, "n_accepted": len(rows), "n_matched": len(abs_errors)}
        errors = {
            "rmse": slow.rms(abs_errors),
            "mae": abs_errors.mean(),
            "typical_error": typical_error,
        }
        expected.append(
            counts | errors | {"share_within": np.mean(abs_errors <= typical_error)}
        )
    assert_same_rows(
        serving.served_estimate_accuracy(spark, study.data_dir), expected, "tier"
    )


def test_reports_every_validation_error_with_reason(spark, study):
    expected = [
        {
            "request_id": request["request_id"],
            "field_name": field,
            "reason": reason,
            "answer": request[field],
        }
        for request in study.rows("console_requests")
        for field, reason in by_hand.parse_request(request)[2].items()
    ]
    assert_same_rows(
        serving.validate_requests(spark, study.data_dir),
        expected,
        "request_id field_name",
    )


def test_extracts_contain_only_permitted_answers(spark, study, tmp_path):
    expected = []
    for request in study.rows("console_requests"):
        tier, answers = by_hand.parse_request(request)[0], request | {
            "region": by_hand.parse_region(request["region"])
        }
        blank_row = {"request_id": request["request_id"], "tier": tier} | dict.fromkeys(
            REQUEST_FIELDS
        )
        expected.append(
            blank_row
            | {
                field: answers[field]
                for field in by_hand.ANSWER_FIELDS_BY_TIER.get(tier, ())
            }
        )

    assert_same_rows(
        serving.disclosure_projection(spark, study.data_dir, str(tmp_path)),
        expected,
        "request_id",
    )
    for tier, permitted in by_hand.ANSWER_FIELDS_BY_TIER.items():
        stored_columns = {
            name
            for file in tmp_path.glob(f"*/{tier}/*.parquet")
            for name in pq.read_schema(file).names
        }
        assert stored_columns == {"request_id", "tier", *permitted}


def test_consent_routing_and_answer_normalization(spark, study):
    requests = study.rows("console_requests")
    routes = []
    for request in requests:
        tier, _, errors = by_hand.parse_request(request)
        unclear_field = None if tier else min(errors)
        routes.append(
            {
                "request_id": request["request_id"],
                "tier": tier,
                "unclear_answer": unclear_field,
            }
        )
    consent_counts, region_counts = (
        Counter(request[column] for request in requests).items()
        for column in ("consent", "region")
    )
    parsed_consents = [
        {"consent": text, "n_requests": n, "means_yes": by_hand.parse_yes_no(text)}
        for text, n in consent_counts
    ]
    parsed_regions = [
        {"region": text, "n_requests": n, "standard_region": by_hand.parse_region(text)}
        for text, n in region_counts
    ]

    assert_same_rows(serving.route_consent(spark, study.data_dir), routes, "request_id")
    assert_same_rows(
        serving.parse_yes_no(spark, study.data_dir), parsed_consents, "consent"
    )
    assert_same_rows(
        serving.canonicalize_category(spark, study.data_dir), parsed_regions, "region"
    )


def test_numeric_validation_error_counts(spark, study):
    error_counts = Counter()
    for request in study.rows("console_requests"):
        for field in ("year", "population_mln", "gdp_per_capita", "schooling"):
            if request[field] is not None:
                error_counts[field, by_hand.parse_answer(field, request[field])[1]] += 1
    expected = [
        {"field_name": field, "reason": reason, "n_requests": n}
        for (field, reason), n in error_counts.items()
        if reason
    ]
    assert_same_rows(
        serving.validate_numeric(spark, study.data_dir), expected, "field_name reason"
    )


def test_bands_decode_to_training_medians(spark, study):
    edges, expected = study.tiers["coarse"].edges, []
    medians = {
        c: study.train.groupby(slow.assign_band_codes(study.train[c], edges[c]) + 1)[
            c
        ].median()
        for c in slow.BANDED_COLUMNS
    }
    for request in study.rows("console_requests"):
        tier, values, _ = by_hand.parse_request(request)
        if tier == "coarse":
            decoded = {
                column: medians[column].get(values[f"{column}_band"])
                for column in slow.BANDED_COLUMNS
            }
            expected.append({"request_id": request["request_id"]} | decoded)
    assert_same_rows(serving.band_decode(spark, study.data_dir), expected, "request_id")
