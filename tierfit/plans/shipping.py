"""Jobs that batch score the uploaded lines with selected and user-defined models from a model store.

Scoring reads each model's features and transforms from the store alone. If ``store_dir`` is omitted, a training
run creates a new store first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.functions.numeric import literal
from tierfit.operators.checks import with_failed_columns
from tierfit.operators.inference import coefficient_table
from tierfit.operators.scoring import (
    with_prediction_intervals,
    get_model_rules,
    score_with_models,
)
from tierfit.plans.lines import LINE_KEY, parsed_uploads, write_lines
from tierfit.plans.records import get_records_fingerprint, split_records
from tierfit.plans.selection import SELECTED, selected_model
from tierfit.plans.training import train_custom_specs
from tierfit.presets import RECORD_RULES
from tierfit.session import resolve_output_dir
from tierfit.sources.model_store import ModelStoreError, load_models, save_models
from tierfit.sources.outputs import Output
from tierfit.sources.uploads import QUARANTINE_COLUMNS


def train_selected_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stepwise feature selection, publish the fitted model to a model store, and return its coefficients."""
    model = selected_model(split_records(spark, data_dir))
    with Output.of_job(spark, "train_selected_model", out_dir).publish() as version:
        save_models(version, [model], get_records_fingerprint(spark, data_dir))
    return coefficient_table(spark, [model]).drop("model")


def ship_selected_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded lines with the selected model, validating only its inputs and adding a 95% margin of error.

    ``store_dir`` is the ``out_dir`` of ``train_selected_model``, ``selected_model_report`` or ``study_from_csv``.
    Publishes ``estimates``, the ``unscored`` lines with the columns that failed validation, and a ``quarantine``
    table of the files and lines that could not be parsed.
    """
    if store_dir is None:
        train_selected_model(
            spark,
            data_dir,
            store_dir := resolve_output_dir(spark, "train_selected_model"),
        )
    if (model := load_models(spark, store_dir).get(SELECTED)) is None:
        raise ModelStoreError(f"{store_dir} holds no selected model")

    lines_df = with_failed_columns(
        parsed_uploads(spark, data_dir), get_model_rules(model, RECORD_RULES)
    )
    error_columns = {
        "give_or_take": F.col("obs_high") - F.col("prediction"),
        "typical_error": literal(model.test_rmse),
    }
    scored_df = with_prediction_intervals(lines_df, model).withColumns(error_columns)
    common_columns = [*LINE_KEY, "failed_columns"]
    columns_by_table = {
        "estimates": [*common_columns, "prediction", *error_columns],
        "unscored": common_columns,
        "quarantine": QUARANTINE_COLUMNS,
    }
    destination = (
        F.when(F.isnotnull("reason"), "quarantine")
        .when(F.col("failed_columns") != "", "unscored")
        .otherwise("estimates")
    )
    with Output.of_job(spark, "ship_selected_model", out_dir).publish() as version:
        version.write_split("scored", scored_df, destination, columns_by_table)
    return version.read_together("estimates", "unscored")


def ship_custom_specs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded lines with every valid model in ``model_specs``. Each model validates only its own inputs.

    ``store_dir`` is the ``out_dir`` of ``train_custom_specs``, whose ``results`` table has the rejection reason for
    each invalid spec. Publishes ``estimates``, the accepted ``lines`` and a ``quarantine`` table.
    """
    if store_dir is None:
        train_custom_specs(
            spark,
            data_dir,
            store_dir := resolve_output_dir(spark, "train_custom_specs"),
        )
    models = load_models(spark, store_dir).values()
    with Output.of_job(spark, "ship_custom_specs", out_dir).publish() as version:
        scored_df = score_with_models(
            write_lines(version, parsed_uploads(spark, data_dir)),
            models,
            RECORD_RULES,
            LINE_KEY,
        )
        version.write(
            "estimates",
            scored_df.selectExpr(
                "model AS spec_name", *LINE_KEY, "prediction", "typical_error"
            ),
        )
    return version.read("estimates")
