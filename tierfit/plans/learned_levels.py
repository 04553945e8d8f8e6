"""Jobs for the non-sensitive model, with region or country one-hot encoded using levels learned from the training data.

Training saves each model along with a table of its levels. Jobs that take a ``store_dir`` use the saved models without
refitting. If no ``store_dir`` is given, they train and save new models first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df, union_all, written
from tierfit.functions.numeric import literal
from tierfit.operators.absorbed import (
    LevelModel,
    fit_with_levels,
    predict_with_levels,
    prediction_interval_with_levels,
)
from tierfit.operators.checks import Rule, filter_valid_rows, passes_all
from tierfit.operators.level_folds import kfold_with_levels
from tierfit.operators.levels import encode_levels
from tierfit.operators.splits import train_test_split
from tierfit.plans.lines import LINE_KEY, parsed_uploads, write_lines
from tierfit.plans.records import RECORD_KEY, load_raw_records, with_folds
from tierfit.presets import MINIMAL, RECORD_RULES
from tierfit.schema import TARGET
from tierfit.session import resolve_output_dir, run_concurrently
from tierfit.sources.model_store import load_level_models, save_level_models
from tierfit.sources.outputs import Output

CATEGORICAL_COLUMNS = ("region", "country")

_BASE_SPEC = MINIMAL.only(
    term.name for term in MINIMAL.terms if term.source != "region"
)
# Levels are learned from the data, so region is not restricted to the nine known values.
_RULES = RECORD_RULES | {"region": Rule()}


def train_learned_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a model per categorical column. Return each level's one-hot index, record count and coefficient."""
    records = _materialize_valid_records(spark, data_dir)
    fit_tasks = (
        partial(
            fit_with_levels, records, _BASE_SPEC.only(_BASE_SPEC.features, name), name
        )
        for name in CATEGORICAL_COLUMNS
    )
    output = Output.of_job(spark, "train_learned_levels", out_dir)
    with output.publish() as version:
        save_level_models(version, run_concurrently(spark, *fit_tasks))
    return level_coefficient_table(spark, data_dir, output.root).drop(
        "std_error", "t_value"
    )


def cross_validate_learned_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the country and region encodings with 5-fold cross-validation, relearning the levels in each fold."""
    folds_df = with_folds(_materialize_valid_records(spark, data_dir))
    cv_results = run_concurrently(
        spark,
        *(
            partial(kfold_with_levels, folds_df, _BASE_SPEC, name)
            for name in CATEGORICAL_COLUMNS
        ),
    )
    return union_all(
        df.select(F.lit(name).alias("category"), "*")
        for name, df in zip(CATEGORICAL_COLUMNS, cv_results)
    )


def level_coefficient_table(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each region and country coefficient relative to the baseline, with its standard error and t-value."""
    models = _get_stored_models(spark, data_dir, store_dir).items()
    levels_df = union_all(
        model.levels.table.select(F.lit(name).alias("category"), "*")
        for name, model in models
    )
    return levels_df.drop("means").withColumn(
        "t_value", F.try_divide("coefficient", "std_error")
    )


def within_level_slopes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each feature's within-region and within-country coefficient, with standard errors and model RMSE."""
    rows = [
        (
            name,
            term,
            model.coefficients[term],
            model.std_errors[term],
            model.levels.count,
            model.train_rmse,
            model.test_rmse,
        )
        for name, model in _get_stored_models(spark, data_dir, store_dir).items()
        for term in model.spec.features
    ]
    schema = "category string, term string, coefficient double, std_error double, n_levels bigint"
    return create_report_df(
        spark, rows, f"{schema}, train_rmse double, test_rmse double"
    )


def encode_learned_levels(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """One-hot encode the uploaded lines in sparse form using the stored levels. Unseen levels map to the baseline."""
    accepted_df = parsed_uploads(spark, data_dir).filter(F.isnull("reason"))
    lines = written(
        project(accepted_df, [*LINE_KEY, *CATEGORICAL_COLUMNS]), "uploaded_levels"
    )
    encoded_dfs = []
    for name, model in _get_stored_models(spark, data_dir, store_dir).items():
        encoded_df = _with_category_and_level(
            encode_levels(lines, model.levels, LINE_KEY), name
        )
        encoded_dfs.append(
            encoded_df.select(
                "category", *LINE_KEY, "level", "is_known", "flag_no", "n_flags"
            )
        )
    return union_all(encoded_dfs)


def ship_learned_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded lines with the stored model for each categorical column. Unseen levels map to the baseline.

    Lines with a missing level or an invalid input get a null prediction. Publishes the ``estimates``,
    the accepted ``lines`` and the ``quarantine`` table.
    """
    with Output.of_job(spark, "ship_learned_levels", out_dir).publish() as version:
        materialize_lines = partial(
            write_lines, version, parsed_uploads(spark, data_dir)
        )
        models, lines = run_concurrently(
            spark,
            partial(_get_stored_models, spark, data_dir, store_dir),
            materialize_lines,
        )
        version.write(
            "estimates",
            union_all(_score_lines(lines, model) for model in models.values()),
        )
    return version.read("estimates")


def level_prediction_interval(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each stored model's 95% intervals for the uploaded lines. Levels with few records get wider intervals."""
    accepted_df = parsed_uploads(spark, data_dir).filter(F.isnull("reason"))
    materialize_lines = partial(
        written,
        project(accepted_df, [*LINE_KEY, *CATEGORICAL_COLUMNS, *_BASE_SPEC.sources]),
        "uploaded_inputs",
    )
    models, lines = run_concurrently(
        spark,
        partial(_get_stored_models, spark, data_dir, store_dir),
        materialize_lines,
    )
    interval_columns = {
        name: F.col(name)
        for name in (
            "prediction",
            "mean_se",
            "mean_low",
            "mean_high",
            "obs_low",
            "obs_high",
        )
    }
    return union_all(
        _mask_invalid_results(
            prediction_interval_with_levels(lines, model, LINE_KEY),
            model,
            interval_columns,
        )
        for model in models.values()
    )


def _materialize_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = train_test_split(
        filter_valid_rows(load_raw_records(spark, data_dir), _RULES), RECORD_KEY
    )
    return written(
        project(
            valid_df,
            [*RECORD_KEY, "side", TARGET, *CATEGORICAL_COLUMNS, *_BASE_SPEC.sources],
        ),
        "checked_records",
    )


def _get_stored_models(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> dict[str, LevelModel]:
    if store_dir is None:
        train_learned_levels(
            spark,
            data_dir,
            store_dir := resolve_output_dir(spark, "train_learned_levels"),
        )
    return load_level_models(spark, store_dir)


def _score_lines(lines: DataFrame, model: LevelModel) -> DataFrame:
    result_columns = {
        "prediction": F.col("prediction"),
        "typical_error": literal(model.test_rmse),
    }
    return _mask_invalid_results(
        predict_with_levels(lines, model, LINE_KEY), model, result_columns
    )


def _mask_invalid_results(
    lines: DataFrame, model: LevelModel, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Return each scored line's level and ``result_columns``, with null results if any model input is invalid."""
    category = model.levels.column
    is_valid = passes_all(
        {column: _RULES[column] for column in (category, *model.spec.sources)}
    )
    scored_df = _with_category_and_level(lines, category)
    masked_columns = {
        name: F.when(is_valid, value) for name, value in result_columns.items()
    }
    return project(
        scored_df, ["category", *LINE_KEY, "level", "is_known"], masked_columns
    )


def _with_category_and_level(lines: DataFrame, category: str) -> DataFrame:
    return lines.withColumns({"category": F.lit(category), "level": F.col(category)})
