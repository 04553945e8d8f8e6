"""Jobs that train and store models, and report their fit statistics.

Given ``store_dir``, the ``out_dir`` of a training run, reports are built from the store without reading any records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.model import Model, ModelSpec
from tierfit.operators import inference, penalized, training
from tierfit.operators.spec_tables import (
    SpecResults,
    train_spec_table,
    cross_validate_specs,
)
from tierfit.operators.splits import IS_TRAIN
from tierfit.plans.ingestion import merge_uploads
from tierfit.plans.lines import MATCH_KEY, parsed_uploads, write_csv_lines, write_lines
from tierfit.plans.records import (
    rename_model_to_tier,
    load_cached_records,
    get_records_fingerprint,
    get_rejected_records,
    split_records,
    load_train_records,
    validate_and_split,
    with_folds,
)
from tierfit.presets import BASIC, CANDIDATES, COARSE, MINIMAL, REGION_DUMMIES, TIERS
from tierfit.schema import NUMERIC_INPUTS, TARGET
from tierfit.session import resolve_output_dir, run_concurrently
from tierfit.sources.model_store import load_models, save_models
from tierfit.sources.outputs import Output, Version
from tierfit.sources.tables import read_table

_LINE_TRAINING_REPORT_SCHEMA = "tier string, n_lines bigint, n_train bigint, n_test bigint, train_rmse double, test_rmse double"


def train_tiers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the three disclosure tiers, publish them to a model store, and return their coefficients and test RMSE."""
    with Output.of_job(spark, "train_tiers", out_dir).publish() as version:
        models = train_tier_models(split_records(spark, data_dir))
        save_models(version, models, get_records_fingerprint(spark, data_dir))
    rows = [
        (model.name, term, coefficient, model.test_rmse)
        for model in models
        for term, coefficient in model.fit.coefficients.items()
    ]
    return create_report_df(
        spark, rows, "tier string, term string, coefficient double, test_rmse double"
    )


def train_tiers_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and store the tier models from the uploaded CSV files, using country and year as the split key.

    Also publishes the parsed ``lines``, a ``quarantine`` table, and the lines ``rejected`` by validation.
    """
    with Output.of_job(spark, "train_tiers_from_csv", out_dir).publish() as version:
        return _train_on_lines(
            version, write_lines(version, parsed_uploads(spark, data_dir))
        )


def train_tiers_from_files(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Train and store the tier models from a CSV file or directory of any size on the file system.

    Publishes the same tables as ``train_tiers_from_csv``.
    """
    with Output.of_job(spark, "train_tiers_from_files", out_dir).publish() as version:
        return _train_on_lines(version, write_csv_lines(version, csv_path))


def train_tiers_after_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    merged_dir: str | None = None,
) -> DataFrame:
    """Train and store the tier models after upserting the uploads into the records.

    ``merged_dir`` is the ``out_dir`` of ``merge_uploads``, which runs first if it is omitted. Stored records keep
    their split assignment, so errors are comparable with earlier runs. Uploaded lines are split by country and year.
    """
    merged_df = (
        Output(spark, merged_dir).read("merged")
        if merged_dir
        else merge_uploads(spark, data_dir)
    )
    source_id = F.col("source_id").cast("string")
    country_year = F.concat_ws("|", *MATCH_KEY)
    keyed_df = merged_df.withColumn(
        "split_key",
        F.when(F.col("origin") == "stored", source_id).otherwise(country_year),
    )
    with Output.of_job(spark, "train_tiers_after_merge", out_dir).publish() as version:
        return _train_on_lines(version, keyed_df, split_by=["split_key"])


def coefficient_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each tier's coefficients with their standard errors, significance and 95% confidence intervals."""
    return rename_model_to_tier(
        inference.coefficient_table(spark, _get_tier_models(spark, data_dir, store_dir))
    )


def fit_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize each tier's goodness of fit on the training set."""
    return rename_model_to_tier(
        inference.fit_summary(spark, _get_tier_models(spark, data_dir, store_dir))
    )


def weakest_feature(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each tier's least significant feature and its p-value."""
    models = _get_tier_models(spark, data_dir, store_dir)
    rows = [
        (model.name, *inference.least_significant_feature(model.fit))
        for model in models
    ]
    return create_report_df(spark, rows, "tier string, term string, p_value double")


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on all 25 candidate features as a baseline for feature selection."""
    train_df = project(
        load_train_records(spark, data_dir), [TARGET], CANDIDATES.columns()
    )
    fit = training.fit_ols(train_df, CANDIDATES.features, TARGET)
    return create_report_df(
        spark, fit.coefficients.items(), "term string, coefficient double"
    )


def ols_fit_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the basic model spec without an intercept."""
    model = training.train_model(split_records(spark, data_dir), BASIC)
    fit, std_errors = model.fit, model.fit.std_errors
    rows = [
        (term, coefficient, std_errors[term], fit.r2, model.test_rmse)
        for term, coefficient in fit.coefficients.items()
    ]
    schema = "term string, coefficient double, std_error double, r2_uncentred double, test_rmse double"
    return create_report_df(spark, rows, schema)


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression for the two privacy-preserving tiers, choosing the penalty by leave-one-out error."""
    records_df = split_records(spark, data_dir)
    models = training.train_models(records_df, [MINIMAL, COARSE])
    return rename_model_to_tier(
        penalized.ridge_cv(records_df.filter(IS_TRAIN), models.values())
    )


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path of the non-sensitive tier and choose its penalty by five-fold cross-validation.

    Raw GDP is excluded because, unscaled, it would push the maximum penalty far above that of every other term.
    """
    spec = MINIMAL.only(
        feature for feature in MINIMAL.features if feature != "gdp_per_capita"
    )
    return penalized.lasso_cv(with_folds(split_records(spark, data_dir)), spec)


def train_custom_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate, train and evaluate every model in ``model_specs``, and publish the valid ones to a model store.

    The published ``results`` table also includes the rejection reason for each invalid spec.
    """
    spec_results = _train_model_specs(split_records(spark, data_dir), data_dir)
    with Output.of_job(spark, "train_custom_specs", out_dir).publish() as version:
        version.write("results", spec_results.table(spark))
        save_models(
            version, spec_results.models, get_records_fingerprint(spark, data_dir)
        )
    return spec_results.table(spark).drop("reason")


def cross_validate_custom_specs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run five-fold and leave-one-country-out cross-validation on every valid model in ``model_specs``.

    Bands are refitted for each fold. Publishes the ``comparison`` and the ``refused`` specs with rejection reasons.
    """
    records_df = load_cached_records(
        spark, data_dir, ["country", "region", *NUMERIC_INPUTS]
    )
    spec_results, folds_df = run_concurrently(
        spark,
        lambda: _train_model_specs(records_df, data_dir),
        lambda: with_folds(records_df),
    )
    comparison_df = cross_validate_specs(
        folds_df, [model.spec for model in spec_results.models], "country"
    )
    with Output.of_job(
        spark, "cross_validate_custom_specs", out_dir
    ).publish() as version:
        rejected_df = create_report_df(
            spark, spec_results.refusals.items(), "spec_name string, reason string"
        )
        version.write_all(comparison=comparison_df, refused=rejected_df)
    return comparison_df


def stored_tiers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> dict[str, Model]:
    """Load the tier models from a model store. If ``store_dir`` is omitted, train and store them first."""
    if store_dir is None:
        store_dir = resolve_output_dir(spark, "train_tiers")
        train_tiers(spark, data_dir, store_dir)
    return load_models(spark, store_dir, TIERS)


def train_tier_models(
    records: DataFrame, tiers: Sequence[ModelSpec] = TIERS
) -> list[Model]:
    """Train one model per tier on records that already have a train/test assignment."""
    return list(training.train_models(records, tiers).values())


def load_or_train_tier_models(
    records: DataFrame, data_dir: str, tiers: Sequence[ModelSpec], store_dir: str | None
) -> list[Model]:
    """Load the tier models from ``store_dir`` if given, otherwise train them on the split records of ``data_dir``.

    Rejects a store trained on different data, because reports combine stored errors with metrics from the records.
    """
    if store_dir is None:
        return train_tier_models(records, tiers)
    spark = records.sparkSession
    return list(
        load_models(
            spark, store_dir, tiers, get_records_fingerprint(spark, data_dir)
        ).values()
    )


def _get_tier_models(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> list[Model]:
    if store_dir is None:
        return train_tier_models(split_records(spark, data_dir))
    return list(load_models(spark, store_dir, TIERS).values())


def _train_model_specs(records: DataFrame, data_dir: str) -> SpecResults:
    specs_df = read_table(records.sparkSession, data_dir, "model_specs")
    return train_spec_table(
        specs_df, records, TARGET, NUMERIC_INPUTS, {"region": REGION_DUMMIES}
    )


def _train_on_lines(
    version: Version, lines: DataFrame, split_by: Sequence[str] = MATCH_KEY
) -> DataFrame:
    models, n_lines, _ = run_concurrently(
        version.spark,
        lambda: train_tier_models(validate_and_split(lines, split_by)),
        lines.count,
        lambda: version.write("rejected", get_rejected_records(lines)),
    )
    save_models(version, models)
    rows = []
    for model in models:
        # Null out the training RMSE when the test set is empty, so it is not mistaken for out-of-sample accuracy.
        metric_overrides = {} if model.test.n else {"train_rmse": None}
        rows.append(
            {"tier": model.name, "n_lines": n_lines} | model.scores | metric_overrides
        )
    return create_report_df(version.spark, rows, _LINE_TRAINING_REPORT_SCHEMA)
