"""Jobs that evaluate tier accuracy on held-out records and countries.

Jobs that accept ``store_dir`` skip training when given the ``out_dir`` of a ``train_tiers`` run on the same records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.model import Model, ModelSpec
from tierfit.operators import columns, evaluation, holdout, scoring, validation
from tierfit.operators.splits import IS_TEST
from tierfit.plans.exploration import coverage, compute_column_ranges
from tierfit.plans.records import (
    RECORD_KEY,
    rename_model_to_tier,
    load_cached_records,
    load_raw_records,
    split_records,
    load_valid_records,
    with_folds,
)
from tierfit.plans.training import load_or_train_tier_models
from tierfit.presets import (
    BENCHMARK_RMSE,
    COARSE,
    FULL,
    MINIMAL,
    TIERS,
    get_tier_by_name,
)
from tierfit.schema import DATA_COLUMNS, TARGET
from tierfit.session import run_concurrently
from tierfit.sources.outputs import Output, Version
from tierfit.sources.tables import read_table

EXAMPLE_YEAR = 2015


def tier_accuracy_ladder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare accuracy across disclosure tiers and against the benchmark.

    Publishes the ``ladder``, the full tier's ``parity`` values, and the valid records' ``coverage`` and ``ranges``.
    """
    records = load_cached_records(spark, data_dir, DATA_COLUMNS)
    with Output.of_job(spark, "tier_accuracy_ladder", out_dir).publish() as version:
        accuracy_df, *_ = run_concurrently(
            spark,
            lambda: _write_accuracy_tables(
                version,
                records,
                load_or_train_tier_models(records, data_dir, TIERS, store_dir),
            ),
            lambda: version.write("coverage", coverage(records)),
            lambda: version.write("ranges", compute_column_ranges(records)),
        )
    return accuracy_df


def evaluate_model(spark: SparkSession, data_dir: str, tier: str = "full") -> DataFrame:
    """Evaluate one tier with test metrics, a naive baseline, and 5-fold and leave-one-country-out cross-validation."""
    spec = get_tier_by_name(tier)
    records = load_cached_records(spark, data_dir, ["country", *spec.sources])
    summary_df = evaluation.evaluate_model(records, spec, "country", RECORD_KEY)
    return summary_df.withColumnRenamed("baseline_rmse", "baseline_country_mean")


def regression_metrics(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each tier's error metrics and R-squared on the train and test splits to check for overfitting."""
    records = split_records(spark, data_dir)
    models = load_or_train_tier_models(records, data_dir, TIERS, store_dir)
    scored_df = rename_model_to_tier(
        scoring.compute_errors_by_model(records, models, ["side"])
    )
    return validation.regression_metrics(
        scored_df, "actual", "prediction", by=["tier", "side"]
    )


def kfold_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each tier on five folds of the training records, relearning band edges for each fold."""
    records = load_cached_records(
        spark, data_dir, (source for tier in TIERS for source in tier.sources)
    )
    return rename_model_to_tier(validation.cross_validate(with_folds(records), TIERS))


def leave_one_country_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full and minimal tiers' errors on each held-out country."""
    return rename_model_to_tier(
        _evaluate_group_holdout(spark, data_dir, [MINIMAL, FULL], "country")
    )


def leave_one_country_out_coarse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coarse tier's error on each held-out country, also excluding it when learning band edges."""
    return _evaluate_group_holdout(spark, data_dir, [COARSE], "country").drop("model")


def leave_one_group_out(
    spark: SparkSession, data_dir: str, group: str = "year"
) -> DataFrame:
    """Evaluate all three tiers, holding out each value of the ``group`` column (year by default) in turn."""
    return rename_model_to_tier(_evaluate_group_holdout(spark, data_dir, TIERS, group))


def group_holdout_summary(
    spark: SparkSession, data_dir: str, tier: str = "full"
) -> DataFrame:
    """Summarize one tier's errors on held-out countries: mean, median, pooled, and how many are below one year."""
    return holdout.group_holdout_summary(
        _evaluate_group_holdout(spark, data_dir, [get_tier_by_name(tier)], "country")
    )


def group_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test record using its country's training mean, the baseline that a model must beat."""
    baseline_df = validation.group_mean_baseline(
        split_records(spark, data_dir), "country", TARGET, RECORD_KEY
    )
    return baseline_df.selectExpr(
        *RECORD_KEY, "country", f"{TARGET} AS actual", "n_train", "baseline"
    )


def benchmark_comparison(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the full tier with the country-mean baseline and the benchmark."""
    records = split_records(spark, data_dir)
    (model,) = load_or_train_tier_models(records, data_dir, [FULL], store_dir)
    return evaluation.benchmark_comparison(records, model, "country", BENCHMARK_RMSE)


def disclosure_cost_by_region(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report, by region, each tier's bias and the accuracy lost by withholding health data."""
    return rename_model_to_tier(
        evaluation.errors_by_segment(
            *_load_test_records_and_models(spark, data_dir, TIERS, store_dir), "region"
        )
    )


def parity_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the actual life expectancy and all three tiers' predictions for every test record."""
    return evaluation.parity_table(
        *_load_test_records_and_models(spark, data_dir, TIERS, store_dir),
        [*RECORD_KEY, "country", "year"],
    )


def predict(
    spark: SparkSession, data_dir: str, tier: str = "full", store_dir: str | None = None
) -> DataFrame:
    """Score all valid train and test records with one tier."""
    records = split_records(spark, data_dir)
    (model,) = load_or_train_tier_models(
        records, data_dir, [get_tier_by_name(tier)], store_dir
    )
    return scoring.predict(records, model).select(*RECORD_KEY, "side", "prediction")


def prediction_interval(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the full tier's prediction for every test record, with 95% confidence and prediction intervals."""
    test_df, (model,) = _load_test_records_and_models(
        spark, data_dir, [FULL], store_dir
    )
    output_columns = [
        *RECORD_KEY,
        "prediction",
        "mean_se",
        "mean_low",
        "mean_high",
        "obs_low",
        "obs_high",
    ]
    is_covered = F.col(TARGET).between(F.col("obs_low"), F.col("obs_high"))
    return project(
        scoring.with_prediction_intervals(test_df, model),
        output_columns,
        {"covered": is_covered},
    )


def mean_interval_half_width(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the mean half-width of each tier's 95% prediction interval on the test records."""
    half_widths = validation.mean_interval_half_width(
        *_load_test_records_and_models(spark, data_dir, TIERS, store_dir)
    )
    return create_report_df(
        spark, half_widths.items(), "tier string, give_or_take double"
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records for the featured countries in the example year."""
    return project(
        _filter_featured_records(load_raw_records(spark, data_dir), data_dir),
        [*RECORD_KEY, *DATA_COLUMNS],
    )


def example_predictions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return actual and predicted values for the featured test records, ranked by descending life expectancy."""
    test_df, models = _load_test_records_and_models(
        spark, data_dir, [FULL, MINIMAL], store_dir
    )
    return evaluation.example_predictions(
        _filter_featured_records(test_df, data_dir), models, "record_id", "country"
    )


def worst_example(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the featured example with the largest absolute error for each of the full and minimal tiers."""
    test_df, models = _load_test_records_and_models(
        spark, data_dir, [FULL, MINIMAL], store_dir
    )
    return rename_model_to_tier(
        evaluation.worst_example(
            _filter_featured_records(test_df, data_dir), models, "record_id", "country"
        )
    )


def _write_accuracy_tables(
    version: Version, records: DataFrame, models: Sequence[Model]
) -> DataFrame:
    parity_df = evaluation.parity_table(
        records.filter(IS_TEST), [models[TIERS.index(FULL)]], RECORD_KEY
    )
    accuracy_df, _ = run_concurrently(
        version.spark,
        lambda: rename_model_to_tier(
            evaluation.compare_tier_accuracy(records, models, BENCHMARK_RMSE)
        ),
        lambda: version.write("parity", parity_df),
    )
    version.write("ladder", accuracy_df)
    return accuracy_df


def _evaluate_group_holdout(
    spark: SparkSession, data_dir: str, tiers: Sequence[ModelSpec], group: str
) -> DataFrame:
    # Tiers without bands take only two passes, too few to justify caching the validated records.
    if any(tier.banded_terms for tier in tiers):
        records = load_cached_records(
            spark,
            data_dir,
            [group, *(source for tier in tiers for source in tier.sources)],
        )
    else:
        records = load_valid_records(spark, data_dir)
    return holdout.leave_one_group_out(records, tiers, group)


def _load_test_records_and_models(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[ModelSpec],
    store_dir: str | None,
) -> tuple[DataFrame, list[Model]]:
    records = split_records(spark, data_dir)
    return records.filter(IS_TEST), load_or_train_tier_models(
        records, data_dir, tiers, store_dir
    )


def _filter_featured_records(records: DataFrame, data_dir: str) -> DataFrame:
    countries_df = read_table(records.sparkSession, data_dir, "featured_countries")
    return columns.filter_rows(
        records, equals={"year": EXAMPLE_YEAR}, isin={"country": countries_df}
    )
