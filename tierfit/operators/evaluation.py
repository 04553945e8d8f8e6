"""Evaluation reports that compare models with each other, a baseline and a benchmark.

The reports take a DataFrame with a ``side`` (train/test split) column and models trained on that DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.functions.numeric import literal, to_tenths
from tierfit.functions.sql import ref
from tierfit.model import Model, ModelSpec
from tierfit.numerics.arrays import safe_divide
from tierfit.operators.columns import explode_records
from tierfit.operators.holdout import (
    holdout_summaries,
    leave_one_group_out,
    pooled_rmse,
)
from tierfit.operators.inference import least_significant_feature
from tierfit.operators.ordering import with_row_number
from tierfit.operators.scoring import compute_errors_by_model, predict, with_estimates
from tierfit.operators.splits import IS_TEST, IS_TRAIN, assign_folds
from tierfit.operators.training import refit_with_features
from tierfit.operators.validation import (
    CrossValidationResult,
    group_mean_error,
    mean_interval_half_width,
    regression_metrics,
    train_with_folds,
)
from tierfit.session import run_concurrently

VALIDATION_COLUMNS = """cv_mean double, cv_sd double,
    loco_mean double, loco_median double, loco_pooled double, loco_under_1 bigint, loco_n bigint"""

_EVALUATION_SCHEMA = f"""model string, rmse double, r2 double, mae double, baseline_rmse double,
    {VALIDATION_COLUMNS}, n_features int"""
_LADDER_SCHEMA = """model string, n_features int, n_train bigint, n_test bigint, train_rmse double, test_rmse double,
    gap_closed double, benchmark_margin double, give_or_take double, weakest_term string, weakest_p double"""
_ABLATION_SCHEMA = "variant string, n_features int, test_rmse double, test_r2 double, unseen_group_rmse double"


def evaluate_model(
    df: DataFrame, spec: ModelSpec, group: str, keys: Sequence[str], k: int = 5
) -> DataFrame:
    """Return one row of test, group-mean baseline, k-fold (``cv``) and leave-one-group-out (``loco``) metrics."""
    return evaluate_models(df, [spec], group, keys, k).drop("model")


def evaluate_models(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    group: str,
    keys: Sequence[str],
    k: int = 5,
) -> DataFrame:
    """Return one row of ``evaluate_model`` metrics per ``model``, sharing data scans across models."""
    cv_results = train_with_folds(
        assign_folds(df, keys, k, exact=True, among=IS_TRAIN), specs, k
    )
    models = [result.model for result in cv_results.values()]
    scores, *baselines = run_concurrently(
        df.sparkSession,
        lambda: validation_scores(df, cv_results, group),
        *(
            group_mean_error(
                predict(df, model), group, model.spec.target, "prediction"
            ).first
            for model in models
        ),
    )
    rows = [
        {
            "model": model.name,
            "rmse": model.test_rmse,
            "r2": model.fit.r2_on(model.test),
            "mae": baseline.prediction_mae,
            "baseline_rmse": baseline.rmse,
            **scores[model.name],
            "n_features": len(model.spec.terms),
        }
        for model, baseline in zip(models, baselines)
    ]
    return create_report_df(df.sparkSession, rows, _EVALUATION_SCHEMA)


def validation_scores(
    df: DataFrame, cv_results: Mapping[str, CrossValidationResult], group: str
) -> dict[str, dict]:
    """Compute each model's ``VALIDATION_COLUMNS``: its k-fold and leave-one-group-out error statistics."""
    models = [result.model for result in cv_results.values()]
    total_moments = {model.name: model.train + model.test for model in models}
    holdout_df = leave_one_group_out(
        df, [model.spec for model in models], group, total_moments
    )
    metric_names = "loco_mean", "loco_median", "loco_pooled", "loco_under_1", "loco_n"
    summaries = holdout_summaries(holdout_df, list(cv_results))
    return {
        name: result.spread | dict(zip(metric_names, summaries[name]))
        for name, result in cv_results.items()
    }


def gap_closed(model: Model, base_model: Model, full_model: Model) -> float:
    """Return the fraction of the test RMSE gap between ``base_model`` and ``full_model`` that ``model`` closes."""
    return safe_divide(
        base_model.test_rmse - model.test_rmse,
        base_model.test_rmse - full_model.test_rmse,
    )


def compare_tier_accuracy(
    df: DataFrame, models: Sequence[Model], benchmark: float
) -> DataFrame:
    """Compare accuracy across disclosure tiers. ``models`` must be ordered from least to most disclosure."""
    half_widths = mean_interval_half_width(df.filter(IS_TEST), models)
    rows = [
        {
            "model": model.name,
            **model.scores,
            "gap_closed": gap_closed(model, models[0], models[-1]),
            "benchmark_margin": (benchmark - model.test_rmse) / benchmark,
            "give_or_take": half_widths[model.name],
            **least_significant_feature(model.fit)._asdict(),
        }
        for model in models
    ]
    return create_report_df(df.sparkSession, rows, _LADDER_SCHEMA)


def benchmark_comparison(
    df: DataFrame, model: Model, group: str, benchmark: float
) -> DataFrame:
    """Compare test RMSE with the group-mean baseline and the benchmark. A positive margin beats the benchmark."""
    rows = [
        ("model", model.test.n, 0, model.test_rmse),
        ("benchmark", None, None, benchmark),
    ]
    baseline_df = group_mean_error(df, group, model.spec.target).withColumn(
        "contender", F.lit(f"{group}_mean")
    )
    return (
        create_report_df(
            df.sparkSession,
            rows,
            "contender string, n_scored bigint, n_unmatched bigint, rmse double",
        )
        .unionByName(baseline_df)
        .withColumn("margin", (literal(benchmark) - F.col("rmse")) / benchmark)
    )


def feature_ablation(
    df: DataFrame, full_model: Model, variants: Mapping[str, Iterable[str]], group: str
) -> DataFrame:
    """Report test metrics and pooled leave-one-group-out RMSE for each named subset of ``full_model``'s features."""
    models = [
        refit_with_features(full_model, name, features)
        for name, features in variants.items()
    ]
    total_moments = dict.fromkeys(variants, full_model.train + full_model.test)
    holdout_df = leave_one_group_out(
        df, [model.spec for model in models], group, total_moments
    )
    holdout_rmse = dict(holdout_df.groupBy("model").agg(pooled_rmse()).collect())
    rows = [
        {
            "variant": model.name,
            **model.scores,
            "unseen_group_rmse": holdout_rmse.get(model.name),
        }
        for model in models
    ]
    return create_report_df(df.sparkSession, rows, _ABLATION_SCHEMA)


def errors_by_segment(
    test: DataFrame, models: Sequence[Model], segment: str
) -> DataFrame:
    """Compute error metrics by model and segment, with ``extra_rmse`` relative to the last model in each segment."""
    scored_df = compute_errors_by_model(test, models, [segment])
    metrics_df = regression_metrics(
        scored_df, "actual", "prediction", by=[segment, "model"]
    )
    reference_rmse = F.max(
        F.when(F.col("model") == models[-1].name, F.col("rmse"))
    ).over(Window.partitionBy(ref(segment)))
    return (
        metrics_df.drop("r2")
        .withColumnRenamed("n_records", "n_test")
        .withColumn("extra_rmse", F.col("rmse") - reference_rmse)
    )


def parity_table(
    test: DataFrame, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns, the target as ``actual`` and a ``<model>_estimate`` column per model."""
    predictions_df = with_estimates(test, models).withColumn(
        "actual", ref(models[0].spec.target)
    )
    return project(
        predictions_df,
        [*keep, "actual", *(f"{model.name}_estimate" for model in models)],
    )


def example_predictions(
    rows: DataFrame, models: Sequence[Model], key: str, label: str
) -> DataFrame:
    """Return ``parity_table`` rounded to one decimal and ranked (``place``) by descending actual value."""
    examples_df = _rounded_parity(rows, models, [key, label])
    ranked_df, _ = with_row_number(examples_df, [F.desc("actual"), ref(key)], "place")
    return project(ranked_df, [key, "place", *examples_df.columns[1:]])


def worst_example(
    rows: DataFrame, models: Sequence[Model], key: str, label: str
) -> DataFrame:
    """Find each model's ``example_predictions`` row with the largest absolute error, taking the first on a tie."""
    actual = F.col("actual")
    abs_errors = explode_records(
        {
            "model": F.lit(model.name),
            "miss": to_tenths(F.abs(actual - ref(f"{model.name}_estimate"))),
        }
        for model in models
    )
    sort_key = F.struct(-F.col("miss"), -actual, ref(key))
    return (
        _rounded_parity(rows, models, [key, label])
        .select("*", abs_errors)
        .groupBy("model")
        .agg(
            F.count("*").alias("n_examples"),
            F.max("miss").alias("worst_miss"),
            F.min_by(ref(key), sort_key).alias(key),
            F.min_by(ref(label), sort_key).alias(label),
        )
    )


def _rounded_parity(
    rows: DataFrame, models: Sequence[Model], keep: Sequence[str]
) -> DataFrame:
    parity_df = parity_table(rows, models, keep)
    return parity_df.withColumns(
        {
            column: to_tenths(ref(column))
            for column in parity_df.columns
            if column not in keep
        }
    )
