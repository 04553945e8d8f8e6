"""Test numerical stability on valid synthetic records with extreme outliers or a missing region."""

import math

import pytest

from tests.support import brute_force as slow
from tests.support.brute_force import Study, rms
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import make_edge_case_tables, write_table
from tierfit.plans import diagnostics, evaluation, selection, shipping, training


def write_modified_tables(output_dir, modify_record):
    """Write the edge-case tables, applying ``modify_record`` to each ``country_years`` row. None drops the row."""
    tables = make_edge_case_tables()
    tables["country_years"] = [
        row for row in map(modify_record, tables["country_years"]) if row
    ]
    for name, rows in tables.items():
        write_table(output_dir, name, rows, files=3)
    return str(output_dir)


def make_record_modifier(record_id, **values):
    return lambda row: row | values if row["record_id"] == record_id else row


@pytest.fixture(scope="module")
def huge(study_of, odd_dir, tmp_path_factory):
    outliers = {"bmi": 999_999_999.0, "alcohol_consumption": 999_999_999.0}
    inject_outliers = make_record_modifier(
        study_of(odd_dir).train.record_id.iloc[0], **outliers
    )
    return Study(
        write_modified_tables(tmp_path_factory.mktemp("huge"), inject_outliers)
    )


@pytest.fixture(scope="module")
def without_oceania(tmp_path_factory):
    return Study(
        write_modified_tables(
            tmp_path_factory.mktemp("fewer"),
            lambda row: row if row["region"] != "Oceania" else None,
        )
    )


def test_two_outliers_in_one_record_do_not_drop_either_term(spark, huge):
    expected = [
        {
            "tier": name,
            "term": term,
            "coefficient": coefficient,
            "test_rmse": huge.test_rmse[name],
        }
        for name, tier in huge.tiers.items()
        for term, coefficient in tier.fit.coefficients.items()
    ]
    assert_same_rows(
        training.train_tiers(spark, huge.data_dir),
        expected,
        "tier term",
        rel=1e-6,
        near_zero=1e-7,
    )
    assert abs(huge.tiers["full"].fit.coefficients["bmi"]) > 1e-4


def test_cross_validation_and_stepwise_selection_match_reference_with_outliers(
    spark, huge
):
    folds = (
        evaluation.kfold_cv(spark, huge.data_dir)
        .filter("tier = 'full'")
        .orderBy("fold")
        .collect()
    )
    expected_rmses = [
        rms(slow.Tier("full", train).errors(holdout)) for train, holdout in huge.folds
    ]
    assert [row.rmse for row in folds] == pytest.approx(expected_rmses, 1e-5)

    steps = (
        selection.stepwise_selection(spark, huge.data_dir).orderBy("step_no").collect()
    )
    assert [row[1:4] for row in steps] == [step[:3] for step in huge.stepwise[1]]
    assert [row.t_value for row in steps] == pytest.approx(
        [step[3] for step in huge.stepwise[1]], 1e-5
    )

    country_errors_df = (
        evaluation.leave_one_country_out(spark, huge.data_dir)
        .filter("tier = 'full'")
        .drop("tier")
    )
    assert_same_rows(
        country_errors_df,
        slow.tier_holdout_errors("full", huge.usable),
        "country",
        rel=1e-5,
        near_zero=1e-5,
    )


@pytest.mark.parametrize("value", [1e160, -1.7e308])
def test_outliers_in_test_split_do_not_affect_fit(
    spark, study_of, odd_dir, tmp_path, value
):
    inject_outliers = make_record_modifier(
        study_of(odd_dir).test.record_id.iloc[0],
        bmi=value,
        incidents_hiv=value,
        life_expectancy=value,
    )
    coefficients_df = training.train_tiers(
        spark, write_modified_tables(tmp_path, inject_outliers)
    ).drop("test_rmse")
    assert_same_rows(
        coefficients_df,
        training.train_tiers(spark, odd_dir).drop("test_rmse"),
        "tier term",
    )


def test_vif_pruning_drops_all_zero_indicator_first(spark, without_oceania):
    pruning_rows = selection.vif_prune_uncentred(
        spark, without_oceania.data_dir
    ).collect()
    expected_remaining = slow.reference_vif_pruning(
        slow.basic_inputs(without_oceania.train).drop(columns="region_oceania"),
        5,
        False,
        drop_no=2,
    )
    expected_first = {
        "feature": "region_oceania",
        "kept": False,
        "drop_no": 1,
        "vif": math.inf,
    }
    assert_same_rows(
        [row.asDict() for row in pruning_rows],
        [expected_first, *expected_remaining],
        "feature",
    )

    recipes_df = selection.compare_recipes(spark, without_oceania.data_dir)
    assert recipes_df.filter("recipe = 'vif'").first().n_features == sum(
        row.kept for row in pruning_rows
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_tiers,
        training.ridge_cv,
        training.lasso_cv,
        selection.compare_feature_sets,
        selection.feature_ablation,
        evaluation.evaluate_model,
        evaluation.tier_accuracy_ladder,
        evaluation.leave_one_country_out_coarse,
        evaluation.prediction_interval,
        diagnostics.selected_model_report,
        diagnostics.heteroscedasticity_test,
        shipping.train_selected_model,
    ],
)
def test_model_jobs_return_no_nulls_or_nans_when_region_is_missing(
    spark, without_oceania, job
):
    values = [
        value for row in job(spark, without_oceania.data_dir).collect() for value in row
    ]
    assert values and all(value is not None and value == value for value in values)
