"""End-to-end study pipeline, from uploaded CSV text to a stored model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import project, create_report_df, union_all
from tierfit.functions.sql import ref
from tierfit.operators.columns import columns_of_type
from tierfit.operators.evaluation import evaluate_models
from tierfit.operators.profiling import profile_columns
from tierfit.operators.training import train_model, refit_with_features
from tierfit.plans.lines import (
    LINE_KEY,
    MATCH_KEY,
    parsed_uploads,
    write_as_records,
    write_lines,
)
from tierfit.plans.records import get_rejected_records, validate_and_split
from tierfit.plans.selection import SELECTED, select_stepwise, write_selection_study
from tierfit.presets import CANDIDATES, FULL
from tierfit.schema import NUMERIC_COLUMNS, TARGET
from tierfit.session import run_concurrently
from tierfit.sources.model_store import save_models
from tierfit.sources.outputs import Output, Version


def study_from_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the uploads, select features, fit and evaluate a model, and report by section, item and metric.

    Lines with the same country and year go to the same split. Publishes the ``report``; the lines as keyed records,
    so that ``out_dir`` can be another job's ``data_dir``; the ``quarantine`` table and the lines ``rejected`` by
    validation; the feature selection steps; and the selected model, as a model store for ``ship_selected_model``.
    """
    with Output.of_job(spark, "study_from_csv", out_dir).publish() as version:
        lines_df = write_lines(version, parsed_uploads(spark, data_dir))
        profile_df, model_sections, *_ = run_concurrently(
            spark,
            lambda: profile_columns(project(lines_df, NUMERIC_COLUMNS), TARGET).drop(
                "column_no"
            ),
            lambda: _select_and_evaluate(
                version, validate_and_split(lines_df, MATCH_KEY)
            ),
            lambda: write_as_records(
                version,
                lines_df.withColumnRenamed("uploaded_at", "received_at"),
                LINE_KEY,
            ),
            lambda: version.write("rejected", get_rejected_records(lines_df)),
        )
        sections = {"profile": profile_df, **model_sections}
        version.write(
            "report",
            union_all(
                _unpivot_section(name, table) for name, table in sections.items()
            ).coalesce(1),
        )
    return version.read("report")


def _select_and_evaluate(version: Version, valid_df: DataFrame) -> dict[str, DataFrame]:
    candidate_model = train_model(valid_df, CANDIDATES)
    selection = select_stepwise(candidate_model)
    model = refit_with_features(candidate_model, SELECTED, selection.features)
    save_models(version, [model])
    feature_sets_df, evaluation_df = run_concurrently(
        version.spark,
        lambda: write_selection_study(version, candidate_model, selection),
        lambda: evaluate_models(
            valid_df, [FULL, replace(model.spec, name="stepwise")], "country", LINE_KEY
        ),
    )
    return {
        "selection": feature_sets_df,
        "model": create_report_df(
            version.spark,
            model.fit.coefficients.items(),
            "term string, coefficient double",
        ),
        "evaluation": evaluation_df.withColumnRenamed(
            "baseline_rmse", "baseline_country_mean"
        ),
    }


def _unpivot_section(name: str, table: DataFrame) -> DataFrame:
    """Unpivot the numeric columns of a small table to long format, using its first column as the item label."""
    metric_columns = {
        column: ref(column).cast("double")
        for column in columns_of_type(table, "numeric")
    }
    wide_df = project(table, [], {"item": ref(table.columns[0]), **metric_columns})
    return wide_df.unpivot("item", list(metric_columns), "metric", "value").selectExpr(
        f"'{name}' AS section", "*"
    )
