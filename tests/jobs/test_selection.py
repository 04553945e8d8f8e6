"""Feature selection from one set of moments must take the same steps as refitting every candidate."""

import numpy as np
import pandas as pd

from tests.support import brute_force as slow
from tests.support.brute_force import TARGET, Ols, build_candidate_features, rms
from tests.support.compare import assert_same_rows, published
from tierfit.plans import selection


def kept(pruning_rows):
    return [row["feature"] for row in pruning_rows if row["kept"]]


def prune_stepwise_features(study):
    return slow.reference_vif_pruning(
        build_candidate_features(study.train)[sorted(study.stepwise[0])],
        limit=10,
        intercept=True,
    )


def candidate_features_except(study, *excluded):
    return [
        name for name in build_candidate_features(study.train) if name not in excluded
    ]


def test_stepwise_trace(spark, study):
    selected, steps = study.stepwise
    columns = ["step_no", "round_no", "action", "feature", "t_value", "in_final_set"]
    expected = [
        dict(zip(columns, (n, *step, step[2] in selected)))
        for n, step in enumerate(steps, 1)
    ]
    assert_same_rows(
        selection.stepwise_selection(spark, study.data_dir), expected, "step_no"
    )


def test_variance_inflation_factors(spark, study):
    inputs = build_candidate_features(study.train)
    r2_by_feature = {
        name: Ols(inputs.drop(columns=name), inputs[name]).r2 for name in inputs
    }
    expected = [
        {"feature": name, "r2": r2, "vif": 1 / (1 - r2)}
        for name, r2 in r2_by_feature.items()
    ]
    assert_same_rows(selection.vif_scores(spark, study.data_dir), expected, "feature")


def test_vif_pruning_of_stepwise_features(spark, study):
    assert_same_rows(
        selection.vif_prune(spark, study.data_dir),
        prune_stepwise_features(study),
        "feature",
    )


def test_vif_pruning_without_intercept(spark, study, tmp_path):
    inputs = slow.basic_inputs(study.train)
    expected = slow.reference_vif_pruning(inputs, limit=5, intercept=False)
    reduced_train = study.train[["record_id", TARGET]].join(inputs[kept(expected)])

    assert_same_rows(
        selection.vif_prune_uncentred(spark, study.data_dir, str(tmp_path)),
        expected,
        "feature",
    )
    assert_same_rows(
        published(spark, tmp_path, "reduced_train"), reduced_train, "record_id"
    )


def test_feature_set_comparison(spark, study, tmp_path):
    selected, steps = study.stepwise
    vif_features = kept(prune_stepwise_features(study))
    feature_sets = {
        "all": candidate_features_except(study),
        "stepwise": selected,
        "manual": candidate_features_except(
            study, "infant_deaths", "diphtheria", "thinness_five_nine_years"
        ),
        "vif": vif_features,
        "vif_regions": {
            *vif_features,
            "region_asia",
            "region_middle_east",
            "region_north_america",
            "region_rest_of_europe",
        },
    }
    columns = [
        "feature_set",
        "features",
        "n_features",
        "train_rmse",
        "test_rmse",
        "test_r2",
    ]
    expected = [
        dict(
            zip(
                columns,
                (
                    name,
                    ",".join(sorted(features)),
                    len(features),
                    *study.refit(features)[1:],
                ),
            )
        )
        for name, features in feature_sets.items()
    ]

    assert_same_rows(
        selection.compare_feature_sets(spark, study.data_dir, str(tmp_path)),
        expected,
        "feature_set",
    )
    assert published(spark, tmp_path, "stepwise_steps").count() == len(steps)
    assert (
        published(spark, tmp_path, "stepwise_coefficients").count() == len(selected) + 1
    )


def test_recipe_comparison(spark, study, tmp_path):
    def build_stepwise_candidates(rows):
        extra = rows[["economy_status_developing", "gdp_per_capita"]].assign(
            schooling_log=np.log(rows.schooling)
        )
        return slow.basic_inputs(rows).join(extra)

    def build_standardized_inputs(rows):
        z_scores = {
            c: (rows[c] - rows[c].mean()) / rows[c].std(ddof=0)
            for c in ("population_mln", "schooling")
        }
        return study.tiers["coarse"].inputs(rows).assign(**z_scores)

    vif_features = kept(
        slow.reference_vif_pruning(
            slow.basic_inputs(study.train), limit=5, intercept=False
        )
    )
    selected, _ = slow.stepwise(
        build_stepwise_candidates(study.train), study.train[TARGET]
    )
    recipes = {
        "basic": (slow.basic_inputs, False),
        "vif": (lambda rows: slow.basic_inputs(rows)[vif_features], False),
        "stepwise": (lambda rows: build_stepwise_candidates(rows)[selected], True),
        "coarse": (study.tiers["coarse"].inputs, True),
        "standardized": (build_standardized_inputs, True),
    }
    expected, coefficients = [], []
    for name, (build_inputs, intercept) in recipes.items():
        fit = Ols(build_inputs(study.train), study.train[TARGET], intercept)
        errors = {
            "train_rmse": rms(fit.residuals),
            "test_rmse": fit.scores(build_inputs(study.test), study.test[TARGET])[0],
        }
        expected.append({"recipe": name, "n_features": len(fit.features), **errors})
        coefficients += [
            {"model": name, "term": term, "coefficient": value}
            for term, value in fit.coefficients.items()
        ]

    assert_same_rows(
        selection.compare_recipes(spark, study.data_dir, str(tmp_path)),
        expected,
        "recipe",
    )
    coefficients_df = published(spark, tmp_path, "coefficients").select(
        "model", "term", "coefficient"
    )
    assert_same_rows(coefficients_df, coefficients, "model term")


def test_drop_one_feature_cost(spark, study):
    drops = [
        "none",
        *candidate_features_except(study),
        "diphtheria,polio",
        "thinness_five_nine_years,thinness_ten_nineteen_years",
    ]
    refits = {
        dropped: study.refit(candidate_features_except(study, *dropped.split(",")))
        for dropped in drops
    }
    expected = [
        {
            "dropped": dropped,
            "n_features": len(fit.features),
            "train_rmse": train_rmse,
            "test_rmse": test_rmse,
        }
        | {"test_cost": test_rmse - refits["none"][2]}
        for dropped, (fit, train_rmse, test_rmse, _) in refits.items()
    ]
    assert_same_rows(
        selection.drop_one_feature_cost(spark, study.data_dir), expected, "dropped"
    )


def test_mortality_feature_ablation(spark, study):
    def compute_unseen_country_rmse(inputs):
        def compute_errors(train, holdout):
            return holdout[TARGET] - Ols(
                inputs.loc[train.index], train[TARGET]
            ).predict(inputs.loc[holdout.index])

        country_errors = slow.leave_one_group_out_errors(
            study.usable, "country", compute_errors
        )
        return np.sqrt(
            np.average(country_errors.rmse**2, weights=country_errors.n_records)
        )

    variants = {
        "all": candidate_features_except(study),
        "mortality_only": ["adult_mortality", "under_five_deaths"],
        "no_mortality": candidate_features_except(
            study, "adult_mortality", "under_five_deaths", "infant_deaths"
        ),
    }
    columns = ["variant", "n_features", "test_rmse", "test_r2", "unseen_country_rmse"]
    expected = [
        dict(
            zip(
                columns,
                (
                    name,
                    len(features),
                    *study.refit(features)[2:],
                    compute_unseen_country_rmse(
                        build_candidate_features(study.usable)[features]
                    ),
                ),
            )
        )
        for name, features in variants.items()
    ]
    assert_same_rows(
        selection.feature_ablation(spark, study.data_dir), expected, "variant"
    )


def test_transform_gain(spark, study):
    expected = []
    for column in (
        "adult_mortality",
        "infant_deaths",
        "population_mln",
        "gdp_per_capita",
    ):
        for form, transform in {
            "raw": np.array,
            "sqrt": np.sqrt,
            "cbrt": np.cbrt,
            "log": np.log,
        }.items():
            inputs = build_candidate_features(study.usable)[
                candidate_features_except(study, column, f"{column}_log")
            ]
            results = [None] * 3
            with np.errstate(divide="ignore"):
                inputs = inputs.assign(tried=transform(study.usable[column]))
            if np.isfinite(inputs.tried).all():
                fit = Ols(inputs.loc[study.train.index], study.train[TARGET])
                test_rmse, _ = fit.scores(
                    inputs.loc[study.test.index], study.test[TARGET]
                )
                results = [fit.t["tried"], rms(fit.residuals), test_rmse]
            trial = {"column_name": column, "form": form}
            expected.append(
                trial | dict(zip(["t_value", "train_rmse", "test_rmse"], results))
            )
    assert_same_rows(
        selection.transform_gain(spark, study.data_dir), expected, "column_name form"
    )


def test_band_count_sweep(spark, study):
    minimal_rmse = study.test_rmse["minimal"]
    full_rmse = study.test_rmse["full"]
    expected = []
    for n_bands in (4, 5, 10):
        tier = slow.Tier("coarse", study.train, n_bands)
        errors = {
            "train_rmse": rms(tier.fit.residuals),
            "test_rmse": rms(tier.errors(study.test)),
        }
        expected.append(
            {
                "bands": n_bands,
                **errors,
                "gap_closed": (minimal_rmse - errors["test_rmse"])
                / (minimal_rmse - full_rmse),
            }
        )
    assert_same_rows(
        selection.band_count_sweep(spark, study.data_dir), expected, "bands"
    )


def test_cross_validation_reruns_feature_selection_per_fold(spark, study, tmp_path):
    restored_regions = [
        "region_asia",
        "region_middle_east",
        "region_north_america",
        "region_rest_of_europe",
    ]
    rows, expected_steps = [], []
    for fold, (train, holdout) in enumerate(study.folds):
        selected, steps = slow.stepwise(build_candidate_features(train), train[TARGET])
        vif_features = kept(
            slow.reference_vif_pruning(
                build_candidate_features(train)[sorted(selected)],
                limit=10,
                intercept=True,
            )
        )
        feature_sets = {
            "all": candidate_features_except(study),
            "stepwise": selected,
            "vif": vif_features,
            "vif_regions": {*vif_features, *restored_regions},
        }
        feature_sets["manual"] = candidate_features_except(
            study, "infant_deaths", "diphtheria", "thinness_five_nine_years"
        )
        expected_steps += [(fold, action, feature) for _, action, feature, _ in steps]
        for name, features in feature_sets.items():
            rmse, _ = Ols(
                build_candidate_features(train)[sorted(features)], train[TARGET]
            ).scores(build_candidate_features(holdout), holdout[TARGET])
            rows.append((name, fold, ",".join(sorted(features)), len(holdout), rmse))
    expected = pd.DataFrame(
        rows, columns=["feature_set", "fold", "features", "n_held", "rmse"]
    )
    by_set = expected.groupby("feature_set")
    stable_features = by_set.features.transform(
        lambda group: ",".join(
            sorted(set.intersection(*map(set, group.str.split(","))))
        )
    )
    cv_stats = {
        "cv_mean": by_set.rmse.transform("mean"),
        "cv_sd": by_set.rmse.transform("std", ddof=0),
    }
    expected = expected.assign(stable_features=stable_features, **cv_stats)
    best_set = expected.feature_set[
        np.isclose(expected.cv_mean, expected.cv_mean.min(), rtol=1e-9, atol=0)
    ].min()

    actual_df = selection.cross_validate_selection(spark, study.data_dir, str(tmp_path))
    assert_same_rows(
        actual_df,
        expected.assign(chosen=expected.feature_set == best_set),
        "feature_set fold",
    )
    steps_df = published(spark, tmp_path, "stepwise_steps").orderBy("fold", "step_no")
    assert steps_df.select("fold", "action", "feature").collect() == expected_steps
