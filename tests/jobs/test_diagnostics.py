"""Test residual diagnostics against reference statistics computed in memory."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

from tests.support import brute_force as slow
from tests.support.compare import assert_same_rows, published
from tierfit.numerics.normality import omnibus
from tierfit.plans import diagnostics


def skewness_and_kurtosis(residuals):
    z_scores = (residuals - residuals.mean()) / residuals.std()
    return np.mean(z_scores**3), np.mean(z_scores**4)


def expected_qq_table(residuals):
    ranks = np.arange(1, len(residuals) + 1)
    sample_quantiles = np.sort(residuals - residuals.mean()) / residuals.std()
    normal_quantiles = [
        NormalDist().inv_cdf(probability) for probability in ranks / (len(ranks) + 1)
    ]
    return pd.DataFrame(
        {
            "place": ranks,
            "sample_quantile": sample_quantiles,
            "normal_quantile": normal_quantiles,
        }
    )


def expected_histogram_table(residuals):
    counts, edges = np.histogram(residuals, 40)
    return pd.DataFrame(
        {
            "bin_no": range(40),
            "lower_edge": edges[:-1],
            "upper_edge": edges[1:],
            "n_records": counts,
        }
    )


def test_selected_model_report_matches_reference(spark, study, tmp_path):
    fit, _, test_rmse, test_r2 = study.refit(study.stepwise[0])
    test_features = slow.build_candidate_features(study.test)
    expected = {
        "n_features": len(fit.features),
        "n_train": fit.n,
        "train_r2": fit.r2,
        **dict(
            zip(
                ["residual_skew", "residual_kurtosis"],
                skewness_and_kurtosis(fit.residuals),
            )
        ),
        "n_test": len(test_features),
        "test_rmse": test_rmse,
        "test_mae": np.abs(study.test[slow.TARGET] - fit.predict(test_features)).mean(),
        "test_r2": test_r2,
        "give_or_take": fit.give_or_take(test_features).mean(),
    }

    assert_same_rows(
        diagnostics.selected_model_report(spark, study.data_dir, str(tmp_path)),
        [expected],
        "",
    )
    assert_same_rows(
        published(spark, tmp_path, "qq_points"),
        expected_qq_table(fit.residuals),
        "place",
    )
    histogram_df = published(spark, tmp_path, "histogram").withColumnRenamed(
        "n_values", "n_records"
    )
    assert_same_rows(histogram_df, expected_histogram_table(fit.residuals), "bin_no")
    assert published(spark, tmp_path, "residuals").count() == fit.n
    assert published(spark, tmp_path, "coefficients").count() == len(fit.terms)


def test_residual_plot_data_matches_reference(spark, study):
    fit = study.tiers["full"].fit
    expected_residuals = study.train[["record_id"]].assign(
        fitted=fit.target - fit.residuals, residual=fit.residuals
    )

    assert_same_rows(
        diagnostics.residuals_vs_fitted(spark, study.data_dir),
        expected_residuals,
        "record_id",
    )
    assert_same_rows(
        diagnostics.residual_histogram(spark, study.data_dir),
        expected_histogram_table(fit.residuals),
        "bin_no",
    )
    assert_same_rows(
        diagnostics.qq_points(spark, study.data_dir),
        expected_qq_table(fit.residuals),
        "place",
    )


def test_durbin_watson_includes_differences_across_partition_boundaries(spark, study):
    sorted_train = study.train.sort_values(["country", "year", "record_id"])
    residuals_by_tier = {
        name: tier.errors(sorted_train) for name, tier in study.tiers.items()
    }
    expected = [
        {
            "tier": name,
            "n_train": len(residuals),
            "statistic": np.sum(np.diff(residuals) ** 2) / (residuals @ residuals),
        }
        for name, residuals in residuals_by_tier.items()
    ]
    assert_same_rows(diagnostics.durbin_watson(spark, study.data_dir), expected, "tier")


def test_normality_statistics_match_reference(spark, study):
    expected, n = [], len(study.train)
    for name, tier in study.tiers.items():
        skew, kurtosis = skewness_and_kurtosis(tier.fit.residuals)
        row = {"tier": name, "n_train": n, "skew": skew, "kurtosis": kurtosis}
        jarque_bera = n * skew**2 / 6 + n * (kurtosis - 3) ** 2 / 24
        statistics = {"jarque_bera": jarque_bera, "omnibus": omnibus(n, skew, kurtosis)}
        for test_name, statistic in statistics.items():
            row |= {test_name: statistic, f"{test_name}_p": math.exp(-statistic / 2)}
        expected.append(row)
    assert_same_rows(
        diagnostics.residual_normality(spark, study.data_dir), expected, "tier"
    )


def test_heteroscedasticity_statistics_match_reference(spark, study):
    expected = []
    for name, tier in study.tiers.items():
        fit = slow.Ols(tier.inputs(study.train), tier.fit.residuals**2)
        breusch_pagan = {
            "df": fit.rank - 1,
            "lm_value": fit.n * fit.r2,
            "p_value": slow.chi2_tail(fit.n * fit.r2, fit.rank - 1),
        }
        expected.append({"tier": name, "n_train": fit.n} | breusch_pagan)
    assert_same_rows(
        diagnostics.heteroscedasticity_test(spark, study.data_dir), expected, "tier"
    )
