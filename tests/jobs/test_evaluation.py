"""Test optimized validation against full refits, and evaluation reports against the reference models."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as slow
from tests.support.brute_force import TARGET, Tier, rms
from tests.support.compare import assert_same_rows, published
from tierfit.plans import evaluation, splitting


def give_or_take(study, name):
    return (
        study.tiers[name].fit.give_or_take(study.tiers[name].inputs(study.test)).mean()
    )


def baseline_errors(study):
    return study.test[TARGET] - study.test.country.map(
        study.train.groupby("country")[TARGET].mean()
    )


def summarize_country_errors(country_errors):
    pooled_rmse = math.sqrt(
        np.average(country_errors.rmse**2, weights=country_errors.n_records)
    )
    return (
        country_errors.rmse.mean(),
        country_errors.rmse.median(),
        pooled_rmse,
        sum(country_errors.rmse < 1),
        len(country_errors),
    )


def concat_tier_tables(tables_by_tier):
    return pd.concat(tables_by_tier, names=["tier"]).reset_index("tier")


def test_tier_accuracy_comparison_matches_reference(spark, study, tmp_path):
    expected, test_rmse = [], study.test_rmse
    for name, tier in study.tiers.items():
        abs_t_values = tier.fit.t.drop("const").abs()
        expected.append(
            {
                "tier": name,
                "n_features": len(tier.fit.features),
                "n_train": len(study.train),
                "n_test": len(study.test),
                "train_rmse": rms(tier.fit.residuals),
                "test_rmse": test_rmse[name],
                "gap_closed": (test_rmse["minimal"] - test_rmse[name])
                / (test_rmse["minimal"] - test_rmse["full"]),
                "benchmark_margin": (1.8 - test_rmse[name]) / 1.8,
                "give_or_take": give_or_take(study, name),
                "weakest_term": abs_t_values.idxmin(),
                "weakest_p": slow.t_tail(abs_t_values.min(), tier.fit.df),
            }
        )

    assert_same_rows(
        evaluation.tier_accuracy_ladder(spark, study.data_dir, str(tmp_path)),
        expected,
        "tier",
    )
    assert_same_rows(published(spark, tmp_path, "ladder"), expected, "tier")
    assert published(spark, tmp_path, "parity").count() == len(study.test)
    assert (
        published(spark, tmp_path, "coverage").first().n_countries
        == study.usable.country.nunique()
    )
    assert (
        published(spark, tmp_path, "ranges")
        .where("column_name = 'bmi'")
        .first()
        .max_value
        == study.usable.bmi.max()
    )


@pytest.mark.parametrize("name", ["full", "coarse"])
def test_evaluate_model_matches_reference(spark, study, name):
    errors = study.tiers[name].errors(study.test)
    fold_rmses = [
        rms(Tier(name, train).errors(holdout)) for train, holdout in study.folds
    ]
    loco_summary = summarize_country_errors(
        slow.tier_holdout_errors(name, study.usable)
    )
    expected = {
        "rmse": rms(errors),
        "r2": 1 - np.mean(errors**2) / np.var(study.test[TARGET]),
        "mae": np.abs(errors).mean(),
        "baseline_country_mean": rms(baseline_errors(study).dropna()),
        "cv_mean": np.mean(fold_rmses),
        "cv_sd": np.std(fold_rmses),
        **dict(
            zip(
                ["loco_mean", "loco_median", "loco_pooled", "loco_under_1", "loco_n"],
                loco_summary,
            )
        ),
        "n_features": len(study.tiers[name].fit.features),
    }
    assert_same_rows(
        evaluation.evaluate_model(spark, study.data_dir, name), [expected], ""
    )


def test_unknown_tier_raises_value_error(spark, sample_dir):
    with pytest.raises(ValueError, match="minimal, coarse, full"):
        evaluation.evaluate_model(spark, sample_dir, "finest")


def test_train_and_test_metrics_match_reference(spark, study):
    expected = []
    for name, tier in study.tiers.items():
        for split_name, rows in (("train", study.train), ("test", study.test)):
            errors = tier.errors(rows)
            error_metrics = {
                "n_records": len(rows),
                "rmse": rms(errors),
                "mae": np.abs(errors).mean(),
            }
            fit_metrics = {
                "mean_error": errors.mean(),
                "r2": 1 - np.mean(errors**2) / np.var(rows[TARGET]),
            }
            expected.append(
                {"tier": name, "side": split_name} | error_metrics | fit_metrics
            )
    assert_same_rows(
        evaluation.regression_metrics(spark, study.data_dir), expected, "tier side"
    )


def test_kfold_cv_refits_bin_edges_per_fold(spark, study):
    expected_by_tier = {}
    for name in slow.TIERS:
        fold_metrics = pd.DataFrame(
            {
                "fold": fold_idx,
                "n_fit": len(train),
                "n_held": len(holdout),
                "rmse": rms(Tier(name, train).errors(holdout)),
            }
            for fold_idx, (train, holdout) in enumerate(study.folds)
        )
        expected_by_tier[name] = fold_metrics.assign(
            cv_mean=fold_metrics.rmse.mean(), cv_sd=fold_metrics.rmse.std(ddof=0)
        )
    assert_same_rows(
        evaluation.kfold_cv(spark, study.data_dir),
        concat_tier_tables(expected_by_tier),
        "tier fold",
    )


def test_leave_one_country_out_matches_reference(spark, study):
    expected_by_tier = {
        name: slow.tier_holdout_errors(name, study.usable)
        for name in ("minimal", "full")
    }
    summary = dict(
        zip(
            ["mean_rmse", "median_rmse", "pooled_rmse", "n_under", "n_groups"],
            summarize_country_errors(expected_by_tier["full"]),
        )
    )

    assert_same_rows(
        evaluation.leave_one_country_out(spark, study.data_dir),
        concat_tier_tables(expected_by_tier),
        "tier country",
    )
    assert_same_rows(
        evaluation.group_holdout_summary(spark, study.data_dir), [summary], ""
    )


def test_leave_one_country_out_coarse_refits_bin_edges(spark, study):
    expected = slow.tier_holdout_errors("coarse", study.usable)
    assert_same_rows(
        evaluation.leave_one_country_out_coarse(spark, study.data_dir),
        expected,
        "country",
    )


def test_leave_one_year_out_matches_reference(spark, study):
    expected = concat_tier_tables(
        {
            name: slow.tier_holdout_errors(name, study.usable, "year")
            for name in slow.TIERS
        }
    )
    assert_same_rows(
        evaluation.leave_one_group_out(spark, study.data_dir), expected, "tier year"
    )


def test_split_leakage_comparison_matches_reference(spark, study):
    countries = sorted(
        set(study.usable.country), key=lambda name: (slow.md5(f"42|{name}"), name)
    )
    is_holdout = study.usable.country.isin(countries[: math.ceil(len(countries) / 5)])
    splits = {
        "by_record": (study.train, study.test),
        "by_country": (study.usable[~is_holdout], study.usable[is_holdout]),
    }
    expected = [
        {
            "split_name": split_name,
            "tier": name,
            "n_train": len(train),
            "n_test": len(test),
        }
        | {
            "train_rmse": rms(Tier(name, train).errors(train)),
            "test_rmse": rms(Tier(name, train).errors(test)),
        }
        for split_name, (train, test) in splits.items()
        for name in slow.TIERS
    ]
    assert_same_rows(
        splitting.split_leakage_comparison(spark, study.data_dir),
        expected,
        "split_name tier",
    )


def test_benchmark_comparison_matches_reference(spark, study):
    country_mean_errors = baseline_errors(study)
    comparison_rows = [
        ("model", len(country_mean_errors), 0, study.test_rmse["full"]),
        (
            "country_mean",
            country_mean_errors.count(),
            country_mean_errors.isna().sum(),
            rms(country_mean_errors.dropna()),
        ),
        ("benchmark", None, None, 1.8),
    ]
    expected = pd.DataFrame(
        comparison_rows, columns=["contender", "n_scored", "n_unmatched", "rmse"]
    )
    expected["margin"] = (1.8 - expected.rmse) / 1.8
    assert_same_rows(
        evaluation.benchmark_comparison(spark, study.data_dir), expected, "contender"
    )


def test_disclosure_cost_by_region_matches_reference(spark, study):
    expected = []
    for region, rows in study.test.groupby("region"):
        errors_by_tier = {name: tier.errors(rows) for name, tier in study.tiers.items()}
        expected += [
            {
                "region": region,
                "tier": name,
                "n_test": len(rows),
                "rmse": rms(errors),
                "mae": np.abs(errors).mean(),
            }
            | {
                "mean_error": errors.mean(),
                "extra_rmse": rms(errors) - rms(errors_by_tier["full"]),
            }
            for name, errors in errors_by_tier.items()
        ]
    assert_same_rows(
        evaluation.disclosure_cost_by_region(spark, study.data_dir),
        expected,
        "region tier",
    )


def test_record_predictions_match_reference(spark, study):
    estimates = {
        f"{name}_estimate": tier.predict(study.test)
        for name, tier in study.tiers.items()
    }
    expected_parity = study.test[["record_id", "country", "year"]].assign(
        actual=study.test[TARGET], **estimates
    )
    all_records = pd.concat(
        [study.train.assign(side="train"), study.test.assign(side="test")]
    )
    expected_predictions = all_records[["record_id", "side"]].assign(
        prediction=study.tiers["full"].predict(all_records)
    )

    assert_same_rows(
        evaluation.parity_table(spark, study.data_dir), expected_parity, "record_id"
    )
    assert_same_rows(
        evaluation.predict(spark, study.data_dir), expected_predictions, "record_id"
    )


def test_prediction_intervals_match_reference(spark, study):
    fit = study.tiers["full"].fit
    features = study.tiers["full"].inputs(study.test)
    predictions = fit.predict(features)
    mean_se = fit.mean_se(features)
    half_width = fit.give_or_take(features)
    expected = study.test[["record_id"]].assign(
        prediction=predictions,
        mean_se=mean_se,
        mean_low=predictions - slow.t_quantile(fit.df) * mean_se,
        mean_high=predictions + slow.t_quantile(fit.df) * mean_se,
        obs_low=predictions - half_width,
        obs_high=predictions + half_width,
        covered=(study.test[TARGET] - predictions).abs() <= half_width,
    )
    mean_half_widths = [
        {"tier": name, "give_or_take": give_or_take(study, name)} for name in slow.TIERS
    ]

    assert_same_rows(
        evaluation.prediction_interval(spark, study.data_dir), expected, "record_id"
    )
    assert_same_rows(
        evaluation.mean_interval_half_width(spark, study.data_dir),
        mean_half_widths,
        "tier",
    )
    assert 0.9 < expected.covered.mean() < 0.99


def test_featured_examples_match_reference(spark, study):
    featured_countries = [row["country"] for row in study.rows("featured_countries")]
    rows = study.test[
        (study.test.year == 2015) & study.test.country.isin(featured_countries)
    ]
    estimates = {
        f"{name}_estimate": study.tiers[name].predict(rows)
        for name in ("full", "minimal")
    }
    examples = (
        rows[["record_id", "country"]].assign(actual=rows[TARGET], **estimates).round(1)
    )
    examples = examples.sort_values(["actual", "record_id"], ascending=[False, True])
    examples.insert(1, "place", range(1, len(examples) + 1))
    worst_examples = []
    for name in ("full", "minimal"):
        abs_errors = (examples.actual - examples[f"{name}_estimate"]).abs().round(1)
        worst_record = examples.loc[abs_errors.idxmax(), ["record_id", "country"]]
        worst_examples.append(
            {
                "tier": name,
                "n_examples": len(examples),
                "worst_miss": abs_errors.max(),
                **worst_record,
            }
        )

    assert_same_rows(
        evaluation.example_predictions(spark, study.data_dir), examples, "record_id"
    )
    assert_same_rows(
        evaluation.worst_example(spark, study.data_dir), worst_examples, "tier"
    )
