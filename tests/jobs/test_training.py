"""Models fitted from aggregated moments must match models fitted on row-level data."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force as slow
from tests.support import by_hand
from tests.support.brute_force import TARGET, Ols, rms
from tests.support.compare import assert_same_rows, published
from tierfit.plans import custom_tier, ingestion, training
from tierfit.presets import TIERS
from tierfit.schema import DATA_COLUMNS, NUMERIC_INPUTS
from tierfit.sources.model_store import load_models


def test_tier_coefficients(spark, study):
    expected = [
        {
            "tier": name,
            "term": term,
            "coefficient": value,
            "test_rmse": study.test_rmse[name],
        }
        for name, tier in study.tiers.items()
        for term, value in tier.fit.coefficients.items()
    ]
    assert_same_rows(training.train_tiers(spark, study.data_dir), expected, "tier term")


def test_prepared_records_give_the_same_models(spark, odd_dir, tmp_path):
    ingestion.prepare_records(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        training.train_tiers(spark, str(tmp_path)),
        training.train_tiers(spark, odd_dir),
        "tier term",
    )


def country_year(line):
    return f"{line.country}|{int(line.year)}"


def reference_train_on_lines(lines, split_key=country_year):
    usable = lines[slow.passes(lines).all(axis=1)]
    test_mask = np.array(
        [slow.is_test(split_key(line)) for line in usable.itertuples()]
    )
    for name in slow.TIERS:
        tier = slow.Tier(name, usable[~test_mask])
        counts = {
            "n_lines": len(lines),
            "n_train": sum(~test_mask),
            "n_test": sum(test_mask),
        }
        errors = {
            "train_rmse": rms(tier.fit.residuals),
            "test_rmse": rms(tier.errors(usable[test_mask])),
        }
        yield {"tier": name} | counts | errors


def test_training_from_uploads(spark, study, tmp_path):
    expected = reference_train_on_lines(
        pd.DataFrame(by_hand.ingest_uploads(study.rows("csv_uploads")))
    )
    assert_same_rows(
        training.train_tiers_from_csv(spark, study.data_dir, str(tmp_path)),
        expected,
        "tier",
    )
    assert list(load_models(spark, str(tmp_path), TIERS)) == slow.TIERS


def test_training_from_csv_file(spark, study, tmp_path):
    lines = study.records[study.records.country != ""]
    typed_rows = lines[list(DATA_COLUMNS)].astype(
        {c: "Int64" for c, dtype in DATA_COLUMNS.items() if dtype == "int"}
    )
    csv_rows = typed_rows.iloc[:, ::-1].rename(
        columns=lambda name: name.replace("_", " ").capitalize() + " "
    )
    csv_rows.to_csv(tmp_path / "records.csv", index=False, encoding="utf-8-sig")

    actual_df = training.train_tiers_from_files(spark, str(tmp_path / "records.csv"))
    assert_same_rows(actual_df, reference_train_on_lines(lines), "tier")

    with (tmp_path / "records.csv").open("a") as file:
        file.write("1," * 21 + "1\n")
    records_df = ingestion.load_csv_files(
        spark, str(tmp_path / "records.csv"), loaded_dir := str(tmp_path / "loaded")
    )
    assert sorted(row.record_id for row in records_df.collect()) == list(
        range(1, len(lines) + 1)
    )
    assert [
        row.reason for row in published(spark, loaded_dir, "quarantine").collect()
    ] == ["wrong_field_count"]
    assert (
        training.train_tiers(spark, loaded_dir).where("coefficient IS NULL").isEmpty()
    )


def test_training_uses_merged_corrections(spark, study):
    def get_split_key(line):
        return line.record_id or country_year(line)

    uploaded_rows = [
        line | {"record_id": None}
        for line in by_hand.get_latest_lines(study.rows("csv_uploads"))
    ]
    upserted_keys = {(line["country"], line["year"]) for line in uploaded_rows}
    unchanged_rows = [
        row
        for row in study.rows("country_years")
        if (row["country"], row["year"]) not in upserted_keys
    ]
    merged = pd.DataFrame(
        [
            *uploaded_rows,
            *(row | {"record_id": str(row["record_id"])} for row in unchanged_rows),
        ]
    )

    actual_df = training.train_tiers_after_merge(spark, study.data_dir)
    assert_same_rows(actual_df, reference_train_on_lines(merged, get_split_key), "tier")


def test_coefficient_inference(spark, study):
    expected = []
    for name, tier in study.tiers.items():
        fit, margin_of_error = tier.fit, slow.t_quantile(tier.fit.df) * tier.fit.errors
        table = {
            "tier": name,
            "term": fit.terms,
            "coefficient": fit.coefficients,
            "std_error": fit.errors,
            "t_value": fit.t,
            "p_value": [slow.t_tail(t, fit.df) for t in fit.t],
            "ci_low": fit.coefficients - margin_of_error,
            "ci_high": fit.coefficients + margin_of_error,
        }
        expected.append(pd.DataFrame(table))
    assert_same_rows(
        training.coefficient_table(spark, study.data_dir),
        pd.concat(expected),
        "tier term",
    )


def test_fit_summary(spark, study):
    expected = []
    for name, tier in study.tiers.items():
        fit = tier.fit
        log_likelihood = -fit.n / 2 * (math.log(2 * math.pi * fit.ssr / fit.n) + 1)
        expected.append(
            {
                "tier": name,
                "n_train": fit.n,
                "df_model": fit.rank - 1,
                "df_resid": fit.df,
                "train_rmse": rms(fit.residuals),
                "r2": fit.r2,
                "adj_r2": 1 - (1 - fit.r2) * (fit.n - 1) / fit.df,
                "f_value": (fit.sst - fit.ssr) / (fit.rank - 1) / (fit.ssr / fit.df),
                "f_p": 0.0,
                "log_likelihood": log_likelihood,
                "aic": 2 * fit.rank - 2 * log_likelihood,
                "bic": fit.rank * math.log(fit.n) - 2 * log_likelihood,
                "condition_number": np.linalg.cond(
                    fit.design(tier.inputs(study.train))
                ),
            }
        )
    assert_same_rows(training.fit_summary(spark, study.data_dir), expected, "tier")


def test_least_significant_feature(spark, study):
    abs_t_values = {
        name: tier.fit.t.drop("const").abs() for name, tier in study.tiers.items()
    }
    expected = [
        {
            "tier": name,
            "term": t.idxmin(),
            "p_value": slow.t_tail(t.min(), study.tiers[name].fit.df),
        }
        for name, t in abs_t_values.items()
    ]
    assert_same_rows(training.weakest_feature(spark, study.data_dir), expected, "tier")


def test_ols_on_all_candidate_features(spark, study):
    fit = Ols(slow.build_candidate_features(study.train), study.train[TARGET])
    expected = pd.DataFrame({"term": fit.terms, "coefficient": fit.coefficients})
    assert_same_rows(training.ols_fit(spark, study.data_dir), expected, "term")


def test_ols_without_intercept(spark, study):
    fit = Ols(slow.basic_inputs(study.train), study.train[TARGET], intercept=False)
    test_rmse, _ = fit.scores(slow.basic_inputs(study.test), study.test[TARGET])
    expected = pd.DataFrame(
        {"term": fit.terms, "coefficient": fit.coefficients, "std_error": fit.errors}
    )
    expected = expected.assign(r2_uncentred=fit.r2, test_rmse=test_rmse)
    assert_same_rows(
        training.ols_fit_no_intercept(spark, study.data_dir), expected, "term"
    )


def fit_ridge(design, target, alpha):
    """Fit ridge regression as least squares augmented with one row per penalized term."""
    penalty = math.sqrt(alpha) * np.eye(design.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([design, penalty]), np.pad(target, (0, len(penalty))), rcond=1e-15
    )[0]


def test_ridge_leave_one_out_matches_refit_per_record(spark, study):
    expected = []
    for name in ("minimal", "coarse"):
        tier = study.tiers[name]
        (train, test), target = (
            tier.fit.design(tier.inputs(r)) for r in (study.train, study.test)
        ), tier.fit.target
        loo_rmse = {}
        for alpha in (0.1, 1.0, 10.0):
            refits = (
                fit_ridge(np.delete(train, i, 0), np.delete(target, i), alpha)
                for i in range(len(train))
            )
            loo_rmse[alpha] = rms(
                target - [row @ refit for row, refit in zip(train, refits)]
            )
        for alpha, rmse in loo_rmse.items():
            weights = fit_ridge(train, target, alpha)
            fit = pd.DataFrame(
                {
                    "tier": name,
                    "alpha": alpha,
                    "term": tier.fit.terms,
                    "coefficient": weights,
                }
            )
            test_rmse = rms(study.test[TARGET] - test @ weights)
            expected.append(
                fit.assign(
                    loo_rmse=rmse,
                    test_rmse=test_rmse,
                    chosen=rmse == min(loo_rmse.values()),
                )
            )
    assert_same_rows(
        training.ridge_cv(spark, study.data_dir),
        pd.concat(expected),
        "tier alpha term",
        rel=1e-7,
    )


def fit_lasso(design, target, alphas):
    """Fit lasso by coordinate descent for all alphas at once. Return one column per alpha, intercept first."""
    covariance = np.cov(np.column_stack([design[:, 1:], target]).T, bias=True)
    slopes = np.zeros((design.shape[1] - 1, len(alphas)))
    for _ in range(1500):
        for j, row in enumerate(covariance[:-1]):
            partial_residual_cov = row[-1] - row[:-1] @ slopes + row[j] * slopes[j]
            slopes[j] = (
                np.sign(partial_residual_cov)
                * np.maximum(np.abs(partial_residual_cov) - alphas, 0)
                / row[j]
            )
    return np.vstack([np.mean(target) - design[:, 1:].mean(axis=0) @ slopes, slopes])


def test_lasso_path_and_cross_validation(spark, study):
    tier = study.tiers["minimal"]
    term_mask = [term != "gdp_per_capita" for term in tier.fit.terms]

    def to_arrays(rows):
        return tier.fit.design(tier.inputs(rows))[:, term_mask], rows[TARGET].to_numpy()

    def compute_mse(coef_path, design, target):
        return np.mean((target[:, None] - design @ coef_path) ** 2, axis=0)

    alpha_max = np.abs(
        np.cov(np.column_stack(to_arrays(study.train)).T, bias=True)[-1, :-1]
    ).max()
    alphas = alpha_max * 0.001 ** (np.arange(100) / 99)
    coef_path = fit_lasso(*to_arrays(study.train), alphas)
    cv_mse = np.mean(
        [
            compute_mse(fit_lasso(*to_arrays(train), alphas), *to_arrays(holdout))
            for train, holdout in study.folds
        ],
        0,
    )
    scores = {
        "cv_mse": cv_mse,
        "test_rmse": np.sqrt(compute_mse(coef_path, *to_arrays(study.test))),
        "chosen": np.arange(100) == np.argmax(cv_mse <= cv_mse.min() * (1 + 1e-6)),
    }
    expected = pd.concat(
        pd.DataFrame(
            {
                "step_no": range(100),
                "term": term,
                "alpha": alphas,
                "coefficient": values,
                **scores,
            }
        )
        for term, values in zip(np.compress(term_mask, tier.fit.terms), coef_path)
    )
    actual_df = training.lasso_cv(spark, study.data_dir)

    assert_same_rows(actual_df, expected, "step_no term", rel=1e-7, near_zero=1e-7)
    assert [
        row.term
        for row in actual_df.where("step_no = 0 AND coefficient != 0").collect()
    ] == ["const"]


def spec_inputs(study, terms):
    """Return the model inputs for all usable records, or None if the specification is invalid."""
    inputs = {}
    for source, kind, n_bands in terms:
        if (source, kind) == ("region", "flags"):
            inputs |= dict(
                slow.add_region_dummies(study.usable)[list(slow.REGION_DUMMIES)].items()
            )
        elif source in NUMERIC_INPUTS and kind in ("raw", "log", "sqrt"):
            with np.errstate(all="ignore"):
                inputs[source + kind] = {
                    "raw": np.array,
                    "log": np.log,
                    "sqrt": np.sqrt,
                }[kind](study.usable[source])
        elif source in NUMERIC_INPUTS and kind == "band" and n_bands in range(2, 101):
            inputs[f"{source}{n_bands}"] = slow.assign_band_codes(
                study.usable[source],
                slow.compute_band_edges(study.train[source], n_bands),
            )
        else:
            return None
    table = pd.DataFrame(inputs, study.usable.index)
    return table if np.isfinite(table).all(axis=None) else None


def test_training_from_spec_table(spark, study, tmp_path, monkeypatch):
    monkeypatch.setattr("tierfit.operators.spec_tables.SPECS_PER_PASS", 8)
    specs, expected = {}, []
    for name, *term in map(dict.values, study.rows("model_specs")):
        specs.setdefault(name, []).append(term)
    for name, terms in specs.items():
        inputs = spec_inputs(study, terms)
        results = [None] * 3
        if inputs is not None:
            fit = Ols(inputs.loc[study.train.index], study.train[TARGET])
            test_rmse, _ = fit.scores(inputs.loc[study.test.index], study.test[TARGET])
            results = [inputs.shape[1], rms(fit.residuals), test_rmse]
        spec_status = {"spec_name": name, "is_valid": inputs is not None}
        expected.append(
            spec_status | dict(zip(["n_features", "train_rmse", "test_rmse"], results))
        )

    assert_same_rows(
        training.train_custom_specs(spark, study.data_dir, str(tmp_path)),
        expected,
        "spec_name",
    )
    assert all(
        row.is_valid != bool(row.reason)
        for row in published(spark, tmp_path, "results").collect()
    )


def test_custom_tier_refits_state_for_every_holdout(spark, study, tmp_path):
    def build_inputs(rows, median_income, mortality_cap):
        derived = {
            "income": np.log(rows.gdp_per_capita / median_income),
            "capped": rows.under_five_deaths.clip(upper=mortality_cap),
        }
        return rows[["year", "schooling"]].assign(**derived)

    expected = []
    splits = {"test": (study.train, study.test)} | {
        f"fold_{n}": fold for n, fold in enumerate(study.folds)
    }
    for name, (train, holdout) in splits.items():
        state = {
            "median_income": train.gdp_per_capita.median(),
            "mortality_cap": train.under_five_deaths.quantile(0.95),
        }
        fit = Ols(build_inputs(train, *state.values()), train[TARGET])
        holdout_rmse, _ = fit.scores(
            build_inputs(holdout, *state.values()), holdout[TARGET]
        )
        counts = {"holdout": name, "n_fit": len(train), "n_held": len(holdout)}
        expected.append(
            counts | state | {"fit_rmse": rms(fit.residuals), "held_rmse": holdout_rmse}
        )

    assert_same_rows(
        custom_tier.custom_code_tier(spark, study.data_dir, str(tmp_path)),
        expected,
        "holdout",
    )
    estimates = published(spark, tmp_path, "estimates").toPandas()
    stored_model = load_models(spark, str(tmp_path), [custom_tier.CAPPED_TIER])[
        "capped"
    ]
    assert rms(estimates.actual - estimates.capped_estimate) == pytest.approx(
        expected[0]["held_rmse"]
    )
    assert stored_model.state["median_income"] == expected[0]["median_income"]
