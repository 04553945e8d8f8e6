"""Classical statistical inference for fitted models, computed without rescanning the data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import create_report_df
from tierfit.model import Model
from tierfit.numerics.arrays import safe_divide
from tierfit.numerics.distributions import f_tail, t_critical, t_two_sided
from tierfit.numerics.least_squares import Fit, condition_number

_COEFFICIENT_SCHEMA = """model string, term string, coefficient double, std_error double,
    t_value double, p_value double, ci_low double, ci_high double"""
_SUMMARY_SCHEMA = """model string, n_train bigint, df_model int, df_resid bigint, train_rmse double, r2 double,
    adj_r2 double, f_value double, f_p double, log_likelihood double, aic double, bic double, condition_number double"""


class LeastSignificantFeature(NamedTuple):
    """The least significant feature, if any can be tested, and its two-sided p-value."""

    weakest_term: str | None
    weakest_p: float


def coefficient_table(
    spark: SparkSession, models: Iterable[Model], alpha: float = 0.05
) -> DataFrame:
    """Return each term's coefficient, standard error, t-statistic, two-sided p-value and confidence interval."""
    return create_report_df(
        spark,
        (row for model in models for row in _coefficient_rows(model, alpha)),
        _COEFFICIENT_SCHEMA,
    )


def fit_summary(spark: SparkSession, models: Iterable[Model]) -> DataFrame:
    """Return each model's training goodness-of-fit statistics, information criteria and condition number."""
    return create_report_df(spark, map(_summary_row, models), _SUMMARY_SCHEMA)


def least_significant_feature(fit: Fit) -> LeastSignificantFeature:
    """Return the feature with the smallest absolute t-statistic, breaking ties by name in ascending order."""
    t_values = fit.t_values
    candidates = [
        (abs(t_values[feature]), feature)
        for feature in fit.features
        if not math.isnan(t_values[feature])
    ]
    t_value, feature = min(candidates, default=(math.nan, None))
    return LeastSignificantFeature(feature, t_two_sided(t_value, fit.df_resid))


def _coefficient_rows(model: Model, alpha: float) -> Iterator[dict]:
    fit = model.fit
    std_errors = fit.std_errors
    t_values = fit.t_values
    critical_value = t_critical(alpha, fit.df_resid)
    for term, value in fit.coefficients.items():
        yield {
            "model": model.name,
            "term": term,
            "coefficient": value,
            "std_error": std_errors[term],
            "t_value": t_values[term],
            "p_value": t_two_sided(t_values[term], fit.df_resid),
            "ci_low": value - critical_value * std_errors[term],
            "ci_high": value + critical_value * std_errors[term],
        }


def _summary_row(model: Model) -> dict:
    fit = model.fit
    df_model = max(fit.rank - fit.has_intercept, 0)
    f_value = safe_divide(safe_divide(fit.sst - fit.ssr, df_model), fit.variance)
    log_likelihood = (
        -fit.n / 2 * (math.log(2 * math.pi * fit.ssr / fit.n) + 1)
        if fit.ssr > 0
        else math.nan
    )
    return {
        "model": model.name,
        "n_train": fit.n,
        "df_model": df_model,
        "df_resid": fit.df_resid,
        "train_rmse": model.train_rmse,
        "r2": fit.r2,
        "adj_r2": 1
        - (1 - fit.r2) * safe_divide(fit.n - fit.has_intercept, fit.df_resid),
        "f_value": f_value,
        "f_p": f_tail(f_value, df_model, fit.df_resid),
        "log_likelihood": log_likelihood,
        "aic": 2 * fit.rank - 2 * log_likelihood,
        "bic": fit.rank * math.log(max(fit.n, 1)) - 2 * log_likelihood,
        "condition_number": condition_number(
            model.train, fit.features, fit.has_intercept
        ),
    }
