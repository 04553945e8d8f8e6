"""Jobs that check model assumptions using the training residuals.

Jobs that accept ``store_dir`` skip training when given the ``out_dir`` of a ``train_tiers`` run on the same records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import cached, project, create_report_df
from tierfit.model import Model, ModelSpec
from tierfit.operators import diagnostics
from tierfit.operators.density import histogram
from tierfit.operators.inference import coefficient_table
from tierfit.operators.scoring import with_prediction_intervals
from tierfit.operators.splits import IS_TEST, IS_TRAIN
from tierfit.plans.records import (
    RECORD_KEY,
    rename_model_to_tier,
    load_cached_records,
    get_records_fingerprint,
    split_records,
)
from tierfit.plans.selection import selected_model
from tierfit.plans.training import load_or_train_tier_models
from tierfit.presets import CANDIDATES, FULL, TIERS
from tierfit.schema import TARGET
from tierfit.session import run_concurrently
from tierfit.sources.model_store import save_models
from tierfit.sources.outputs import Output, Version

RESIDUAL_BINS = 40

_REPORT_SCHEMA = """n_features int, n_train bigint, train_r2 double, residual_skew double, residual_kurtosis double,
    n_test bigint, test_rmse double, test_mae double, test_r2 double, give_or_take double"""


def selected_model_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select and fit a final model, then report its residual skewness and kurtosis and a single test-set evaluation.

    Publishes a model store along with the ``coefficients``, the training ``residuals``, and their ``histogram`` and
    ``qq_points``.
    """
    records = load_cached_records(spark, data_dir, CANDIDATES.sources)
    model = selected_model(records)
    test_metrics_df = with_prediction_intervals(records.filter(IS_TEST), model).agg(
        F.avg(F.abs(F.col(TARGET) - F.col("prediction"))).alias("test_mae"),
        F.avg(F.col("obs_high") - F.col("prediction")).alias("give_or_take"),
    )
    with Output.of_job(spark, "selected_model_report", out_dir).publish() as version:
        residual_stats, test_metrics, _ = run_concurrently(
            spark,
            lambda: _write_residual_tables(version, records.filter(IS_TRAIN), model),
            test_metrics_df.first,
            lambda: version.write("coefficients", coefficient_table(spark, [model])),
        )
        save_models(version, [model], get_records_fingerprint(spark, data_dir))
    row = (
        {"train_r2": model.fit.r2}
        | model.scores
        | residual_stats.asDict()
        | test_metrics.asDict()
    )
    return create_report_df(spark, [row], _REPORT_SCHEMA)


def residuals_vs_fitted(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the full tier's fitted value and residual for every training record."""
    train, (model,) = _load_train_records_and_models(spark, data_dir, [FULL], store_dir)
    return _compute_residuals(train, model)


def residual_histogram(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the full tier's training residuals in 40 equal-width bins."""
    train, (model,) = _load_train_records_and_models(spark, data_dir, [FULL], store_dir)
    return diagnostics.residual_histogram(
        train, model, RESIDUAL_BINS
    ).withColumnRenamed("n_values", "n_records")


def qq_points(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pair each sorted training residual of the full tier with its theoretical normal quantile."""
    # Cache the input because a sort reads it twice, first to sample the range partition boundaries.
    with cached(
        residuals_vs_fitted(spark, data_dir, store_dir).drop("fitted")
    ) as residuals_df:
        return diagnostics.qq_points(residuals_df, "residual", RECORD_KEY)


def approx_qq_quantiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return 199 normal Q-Q points per tier, using approximate quantiles of all its training residuals."""
    return rename_model_to_tier(
        diagnostics.approx_qq_quantiles(
            *_load_train_records_and_models(spark, data_dir, TIERS, store_dir)
        )
    )


def durbin_watson(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test each tier's training residuals, ordered by country and year, for first-order autocorrelation."""
    train, models = _load_train_records_and_models(spark, data_dir, TIERS, store_dir)
    return rename_model_to_tier(
        diagnostics.durbin_watson(train, models, ["country", "year", *RECORD_KEY])
    )


def residual_normality(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test whether each tier's training residuals are normally distributed."""
    return rename_model_to_tier(
        diagnostics.residual_normality(
            *_load_train_records_and_models(spark, data_dir, TIERS, store_dir)
        )
    )


def heteroscedasticity_test(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Test whether each tier's residual variance depends on its features."""
    return rename_model_to_tier(
        diagnostics.heteroscedasticity_test(
            *_load_train_records_and_models(spark, data_dir, TIERS, store_dir)
        )
    )


def _load_train_records_and_models(
    spark: SparkSession,
    data_dir: str,
    tiers: Sequence[ModelSpec],
    store_dir: str | None,
) -> tuple[DataFrame, list[Model]]:
    records = split_records(spark, data_dir)
    return records.filter(IS_TRAIN), load_or_train_tier_models(
        records, data_dir, tiers, store_dir
    )


def _compute_residuals(train: DataFrame, model: Model) -> DataFrame:
    return project(
        diagnostics.residuals_vs_fitted(train, model),
        [*RECORD_KEY, "fitted", "residual"],
    )


def _write_residual_tables(version: Version, train: DataFrame, model: Model) -> Row:
    """Write the residuals, derive the plot tables from that narrow table, and return the skewness and kurtosis."""
    version.write("residuals", _compute_residuals(train, model))
    residuals_df = version.read("residuals")
    skewness = F.skewness("residual")
    kurtosis = F.kurtosis("residual") + 3
    residual_stats, *_ = run_concurrently(
        version.spark,
        residuals_df.agg(
            skewness.alias("residual_skew"), kurtosis.alias("residual_kurtosis")
        ).first,
        lambda: version.write(
            "histogram", histogram(residuals_df, "residual", RESIDUAL_BINS)
        ),
        lambda: version.write(
            "qq_points", diagnostics.qq_points(residuals_df, "residual", RECORD_KEY)
        ),
    )
    return residual_stats
