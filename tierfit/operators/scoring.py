"""Scoring with trained models. All operators are projections, so they need no shuffle and support streaming."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import compress, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project
from tierfit.functions import sql
from tierfit.functions.numeric import finite, literal
from tierfit.functions.sql import ref
from tierfit.model import Model, apply_custom_steps
from tierfit.numerics.arrays import safe_divide
from tierfit.numerics.distributions import t_critical
from tierfit.numerics.least_squares import Fit
from tierfit.operators.checks import Rule, passes_all
from tierfit.operators.columns import explode_records

_PRODUCTS_PER_METHOD = 140


def predict(df: DataFrame, model: Model, output: str = "prediction") -> DataFrame:
    """Add the model's prediction, deriving features from the raw columns with its learned state."""
    return model.engineer(df).withColumn(output, model.estimate())


def with_estimates(
    df: DataFrame, models: Collection[Model], rules: Mapping[str, Rule] | None = None
) -> DataFrame:
    """Add a ``<model>_estimate`` column per model; null where any of that model's inputs fails validation."""
    estimates = {
        f"{model.name}_estimate": _validated_estimate(model, rules or {})
        for model in models
    }
    return apply_custom_steps(df, models).withColumns(estimates)


def get_model_rules(model: Model, rules: Mapping[str, Rule]) -> dict[str, Rule]:
    """Return the rules that apply to the model's source columns."""
    return {
        column: rule for column, rule in rules.items() if column in model.spec.sources
    }


def score_with_models(
    df: DataFrame,
    models: Collection[Model],
    rules: Mapping[str, Rule],
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per input row and ``model``, with its ``prediction`` and test RMSE as ``typical_error``.

    Both are null where a model input fails validation or a term is not finite.
    """
    estimates = {
        f"_estimate_{i}": _validated_estimate(model, rules)
        for i, model in enumerate(models)
    }
    score_structs = [
        F.struct(
            F.lit(model.name),
            value,
            F.when(value.isNotNull(), literal(model.test_rmse)),
        )
        for model, value in zip(
            models, (finite(ref(estimate)) for estimate in estimates)
        )
    ]
    scores = F.array(*score_structs).cast(
        "array<struct<model: string, prediction: double, typical_error: double>>"
    )
    return project(apply_custom_steps(df, models), keep, estimates).select(
        *map(ref, keep), F.inline(scores)
    )


def compute_errors_by_model(
    df: DataFrame, models: Collection[Model], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``actual``, ``prediction`` and ``error`` (actual minus prediction) per input row and ``model``."""
    targets = [model.spec.target for model in models]
    estimates = {f"_estimate_{i}": model.estimate() for i, model in enumerate(models)}
    model_records = (
        {
            "model": F.lit(model.name),
            "actual": ref(target).cast("double"),
            "prediction": ref(estimate),
        }
        for model, target, estimate in zip(models, targets, estimates)
    )
    return (
        project(
            apply_custom_steps(df, models), dict.fromkeys([*keep, *targets]), estimates
        )
        .select(*map(ref, keep), explode_records(model_records))
        .withColumn("error", F.col("actual") - F.col("prediction"))
    )


def with_prediction_intervals(
    df: DataFrame, model: Model, alpha: float = 0.05
) -> DataFrame:
    """Add the prediction, the standard error and confidence interval of its mean, and its prediction interval."""
    leverage_df = with_leverage(predict(df, model), [model.fit], [model.formulas], "0")
    return leverage_df.withColumns(
        interval_bounds(model.fit, F.col("_leverage"), alpha)
    ).drop("_leverage")


def interval_bounds(
    fit: Fit, leverage: Column, alpha: float = 0.05
) -> dict[str, Column]:
    """Return the standard error and the confidence and prediction bounds around ``prediction``, given the leverage."""
    prediction = F.col("prediction")
    mean_se = F.sqrt(literal(fit.variance) * leverage)
    mean_margin = literal(t_critical(alpha, fit.df_resid)) * mean_se
    obs_margin = give_or_take(fit, leverage, alpha)
    return {
        "mean_se": mean_se,
        "mean_low": prediction - mean_margin,
        "mean_high": prediction + mean_margin,
        "obs_low": prediction - obs_margin,
        "obs_high": prediction + obs_margin,
    }


def give_or_take(fit: Fit, leverage: Column, alpha: float = 0.05) -> Column:
    """Return the half-width of the Student-t prediction interval for a new observation with the given leverage."""
    return literal(t_critical(alpha, fit.df_resid)) * F.sqrt(
        literal(fit.variance) * (1 + leverage)
    )


def with_leverage(
    df: DataFrame,
    fits: Sequence[Fit],
    formulas: Sequence[Sequence[str]],
    fit_index: str,
) -> DataFrame:
    """Add ``_leverage`` using the fit and ``formulas`` selected by the SQL ``fit_index``; null if none matches.

    Leverage is a sum of squared linear forms of the centred terms, evaluated in generated code. Missing terms become
    NaN to avoid null checks, and the forms are split across methods small enough for the JVM to compile.
    """

    def select_by_fit(values: Iterable[str | None]) -> str:
        cases = " ".join(
            f"WHEN {i} THEN {value}" for i, value in enumerate(values) if value
        )
        return f"coalesce(CASE {fit_index} {cases} END, double('NaN'))"

    by_fit = [
        [f"{term} - {sql.number(centre)}" for term, centre in zip(terms, fit.centre)]
        for fit, terms in zip(fits, formulas)
    ]
    centred = {
        f"_centred_{i}": select_by_fit(terms)
        for i, terms in enumerate(zip_longest(*by_fit))
    }
    base_leverage = select_by_fit(
        sql.number(safe_divide(fit.has_intercept, fit.n)) for fit in fits
    )
    input_cols = list(map(sql.name, df.columns))
    addends = ["_at_centre"]
    df = df.selectExpr(
        "*", *(f"{formula} AS {name}" for name, formula in centred.items())
    )
    df = df.selectExpr("*", f"explode(array({base_leverage})) AS _at_centre")
    for i, fit in enumerate(fits):
        for sum_sq in _build_squared_form_sums(fit.whitener, list(centred)):
            # As in ``method_break``, a single-row generator forces codegen to start a new method.
            df = df.selectExpr(
                "*",
                f"explode(array(IF({fit_index} = {i}, {sum_sq}, 0))) AS _squares_{len(addends)}",
            )
            addends.append(f"_squares_{len(addends)}")
    return df.selectExpr(
        *input_cols, f"nanvl({' + '.join(addends)}, NULL) AS _leverage"
    )


def _build_squared_form_sums(
    weights: np.ndarray, terms: Sequence[str]
) -> Iterator[str]:
    """Yield one SQL sum of squared linear forms per generated method. Each column of ``weights`` defines a form."""
    method_ids = (
        np.cumsum(np.count_nonzero(weights, axis=0)) - 1
    ) // _PRODUCTS_PER_METHOD
    for method_id in np.unique(method_ids):
        forms = (
            sql.linear_combination(0, w[w != 0], compress(terms, w != 0))
            for w in weights.T[method_ids == method_id]
        )
        yield " + ".join(f"pow({form}, 2)" for form in forms)


def _validated_estimate(model: Model, rules: Mapping[str, Rule]) -> Column:
    return F.when(passes_all(get_model_rules(model, rules)), model.estimate())
