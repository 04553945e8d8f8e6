"""Jobs that serve prediction requests, using only the fields each requester consented to share.

Scoring jobs take ``store_dir``, the ``out_dir`` of a training run. If it is omitted, they train the models first.
Form jobs also take ``report_dir``, the ``out_dir`` of ``tier_accuracy_ladder``, whose column ranges set the
form's defaults and limits. When both are provided, scoring does not read any country-year records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import frozen, project, create_report_df
from tierfit.functions.numeric import root_mean_square
from tierfit.model import Edges
from tierfit.operators import banding, forms, requests
from tierfit.operators.checks import Rule
from tierfit.operators.joins import lookup_join
from tierfit.operators.quantiles import QuantileRequest, ValueRange, column_ranges
from tierfit.operators.scoring import with_estimates
from tierfit.plans.lines import LINE_KEY, MATCH_KEY, parsed_uploads, route_or_quarantine
from tierfit.plans.records import load_train_records, load_valid_records
from tierfit.plans.training import stored_tiers
from tierfit.presets import COARSE, QUESTIONNAIRE, RECORD_RULES, TIERS, WEB_FORM
from tierfit.schema import (
    BAND_FORM_FIELDS,
    REGIONS,
    REQUEST_FIELDS,
    SENSITIVE_MEASURES,
    TABLES,
    TARGET,
)
from tierfit.session import run_concurrently
from tierfit.sources.outputs import Output, Version
from tierfit.sources.tables import read_table
from tierfit.sources.uploads import QUARANTINE_COLUMNS

REQUEST_KEY = ("request_id",)
SUBMISSION_KEY = ("submission_id",)

_FORM_SCHEMA = """tier string, field_name string, option_no int, label string, is_default boolean,
    default_value double, min_value double, max_value double"""


def score_by_consent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate the console requests and score each with the tier that its consent allows.

    Publishes ``estimates`` and a ``quarantine`` table listing the invalid fields. Neither contains submitted values.
    """
    models = stored_tiers(spark, data_dir, store_dir)
    scored_df = requests.score_by_consent(
        _load_requests(spark, data_dir),
        QUESTIONNAIRE,
        models,
        REQUEST_KEY,
        intervals=False,
    )
    with Output.of_job(spark, "score_by_consent", out_dir).publish() as version:
        _write_estimates(
            version, scored_df, REQUEST_KEY, ["prediction", "typical_error"]
        )
    return _read_outcomes(version)


def score_form_submissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """Deduplicate, impute and clamp the form submissions, then score each with a 95% margin of error.

    Publishes ``estimates`` and a ``quarantine`` table listing the invalid fields. Neither contains submitted values.
    """
    models, limits = run_concurrently(
        spark,
        lambda: stored_tiers(spark, data_dir, store_dir),
        lambda: form_limits(spark, data_dir, report_dir),
    )
    scored_df = forms.score_submissions(
        _load_deduplicated_submissions(spark, data_dir),
        WEB_FORM,
        limits,
        models,
        SUBMISSION_KEY,
    )
    with Output.of_job(spark, "score_form_submissions", out_dir).publish() as version:
        _write_estimates(
            version,
            scored_df,
            SUBMISSION_KEY,
            ["prediction", "give_or_take", "typical_error"],
        )
    return _read_outcomes(version)


def score_uploads_from_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the uploaded lines with stored models. A tier's estimate is null if any of its inputs is invalid.

    Publishes ``estimates`` and a ``quarantine`` table of the files and lines that could not be parsed.
    """
    models = stored_tiers(spark, data_dir, store_dir)
    lines_df = parsed_uploads(spark, data_dir).withColumnRenamed(TARGET, "actual")
    scored_df = with_estimates(lines_df, models.values(), RECORD_RULES)
    columns_by_table = {
        "estimates": [
            *LINE_KEY,
            *MATCH_KEY,
            "actual",
            *(f"{tier}_estimate" for tier in models),
        ],
        "quarantine": QUARANTINE_COLUMNS,
    }
    with Output.of_job(spark, "score_uploads_from_store", out_dir).publish() as version:
        version.write_split(
            "scored", scored_df, route_or_quarantine("estimates"), columns_by_table
        )
    return version.read("estimates")


def served_estimate_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare each tier's reported typical error with its observed error, joining actuals on country and year.

    Publishes the ``estimates`` with their country and year, and a ``quarantine`` table of rejected requests.
    """
    models = stored_tiers(spark, data_dir, store_dir)
    passthrough_columns = [*REQUEST_KEY, *MATCH_KEY]
    scored_df = requests.score_by_consent(
        _load_requests(spark, data_dir),
        QUESTIONNAIRE,
        models,
        passthrough_columns,
        intervals=False,
    )
    with Output.of_job(spark, "served_estimate_accuracy", out_dir).publish() as version:
        _write_estimates(
            version, scored_df, REQUEST_KEY, [*MATCH_KEY, "prediction", "typical_error"]
        )

    records_df = load_valid_records(spark, data_dir).withColumn(
        "year", F.col("year").cast("double")
    )
    actuals_df = records_df.groupBy(*MATCH_KEY).agg(F.avg(TARGET).alias("truth"))
    abs_error = F.abs(F.col("truth") - F.col("prediction"))
    return (
        lookup_join(
            version.read("estimates"), actuals_df, MATCH_KEY, "left", REQUEST_KEY
        )
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_accepted"),
            F.count("truth").alias("n_matched"),
            root_mean_square(abs_error).alias("rmse"),
            F.avg(abs_error).alias("mae"),
            F.max("typical_error").alias("typical_error"),
            F.avg((abs_error <= F.col("typical_error")).cast("int")).alias(
                "share_within"
            ),
        )
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid answer with its failure reason. Does not require a model."""
    return requests.validate_requests(
        _load_requests(spark, data_dir), QUESTIONNAIRE, REQUEST_KEY
    )


def disclosure_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restrict each request to the answers that its consent allows.

    Publishes one table per tier with only that tier's columns, and the IDs of the ``unrouted`` requests.
    """
    permitted_df = frozen(
        requests.project_permitted_answers(
            _load_requests(spark, data_dir), QUESTIONNAIRE, REQUEST_KEY
        )
    )
    tier_dfs = {
        tier.name: project(
            permitted_df.filter(F.col("tier") == tier.name),
            [*REQUEST_KEY, "tier", *tier.answers],
        )
        for tier in TIERS
    }
    with Output.of_job(spark, "disclosure_projection", out_dir).publish() as version:
        version.write_all(
            **tier_dfs,
            unrouted=project(permitted_df.filter(F.col("tier").isNull()), REQUEST_KEY),
        )
    return project(
        version.read_together(*tier_dfs, "unrouted"),
        [*REQUEST_KEY, "tier", *REQUEST_FIELDS],
    )


def route_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request a tier, or report the consent field that could not be parsed as yes or no."""
    routed_df = requests.route_consent(_load_requests(spark, data_dir), QUESTIONNAIRE)
    return routed_df.select(*REQUEST_KEY, "tier", "unclear_answer")


def parse_yes_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw consent value with its request count and parsed boolean."""
    return requests.parse_yes_no(
        _count_answer_variants(spark, data_dir, "consent"), "consent", "means_yes"
    )


def canonicalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw region value with its request count and canonical region."""
    return requests.canonicalize_category(
        _count_answer_variants(spark, data_dir, "region"),
        "region",
        REGIONS,
        "standard_region",
    )


def validate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors in the basic numeric answers provided, to show which questions confuse requesters."""
    numeric_fields = ("year", "population_mln", "gdp_per_capita", "schooling")
    rules = {field: QUESTIONNAIRE.rules.get(field, Rule()) for field in numeric_fields}
    return (
        requests.validate_numeric(_load_requests(spark, data_dir), rules)
        .select(F.inline_outer("errors"))
        .filter(F.col("answer").isNotNull())
        .groupBy("field_name", "reason")
        .agg(F.count("*").alias("n_requests"))
    )


def band_decode(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode each band in the coarse-tier requests to its median value."""
    medians = _load_band_medians(spark, data_dir, store_dir)
    coarse_df = requests.route_consent(
        _load_requests(spark, data_dir), QUESTIONNAIRE
    ).filter(F.col("tier") == COARSE.name)
    bands_df = requests.validate_numeric(
        coarse_df.select(*REQUEST_KEY, *BAND_FORM_FIELDS), {}, QUESTIONNAIRE.bands
    )
    return banding.band_decode(bands_df, medians).select(
        *REQUEST_KEY, *SENSITIVE_MEASURES
    )


def complete_form_inputs(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Return the inputs used to score each form submission, after imputation and clamping."""
    limits = form_limits(spark, data_dir, report_dir)
    return forms.complete_inputs(
        _load_deduplicated_submissions(spark, data_dir),
        WEB_FORM,
        limits,
        SUBMISSION_KEY,
    )


def form_fields(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    report_dir: str | None = None,
) -> DataFrame:
    """List each tier's web form fields, with defaults and bounds for numeric fields and options for choice fields.

    A numeric field has a single row with ``option_no`` 0. A band field uses its band labels as options.
    """
    limits, edges = run_concurrently(
        spark,
        lambda: form_limits(spark, data_dir, report_dir),
        lambda: _load_band_edges(spark, data_dir, store_dir),
    )
    rows_by_field = {}
    for field, (median, min_value, max_value) in limits.items():
        is_integer = TABLES["form_submissions"][field] == "int"
        rows_by_field[field] = [
            (
                0,
                None,
                True,
                round(median, 0) if is_integer else median,
                min_value,
                max_value,
            )
        ]
    band_options = {
        term.answer: banding.label_texts(edges[term.source])
        for term in COARSE.banded_terms
    }
    for field, options in {**WEB_FORM.choices, **band_options}.items():
        rows_by_field[field] = [
            (
                option_no,
                label,
                WEB_FORM.defaults[field] in (option_no, label),
                None,
                None,
                None,
            )
            for option_no, label in enumerate(options, 1)
        ]
    tier_fields = [
        (tier.name, field)
        for tier in TIERS
        for field in rows_by_field
        if WEB_FORM.fields[field] in tier.answers
    ]
    return create_report_df(
        spark,
        [
            (tier, field, *row)
            for tier, field in tier_fields
            for row in rows_by_field[field]
        ],
        _FORM_SCHEMA,
    )


def form_limits(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> dict[str, ValueRange]:
    """Return the default and bounds of each numeric form field, from a published report or from all valid records."""
    if report_dir is None:
        return column_ranges(load_valid_records(spark, data_dir), WEB_FORM.numbers)
    ranges = Output(spark, report_dir).read("ranges").fillna(math.nan).collect()
    return {
        column: ValueRange(*stats)
        for column, *stats in ranges
        if column in WEB_FORM.numbers
    }


def _load_band_edges(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Edges:
    if store_dir is None:
        return banding.quantile_edges(
            load_train_records(spark, data_dir), SENSITIVE_MEASURES
        )
    return stored_tiers(spark, data_dir, store_dir)[COARSE.name].edges


def _load_band_medians(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Mapping[str, Sequence[float]]:
    if store_dir is None:
        quantile_requests = (
            QuantileRequest(term.source, term.bands) for term in COARSE.banded_terms
        )
        bands_by_request = banding.learn_bands(
            load_train_records(spark, data_dir), quantile_requests
        )
        return {
            request.column: bands.medians for request, bands in bands_by_request.items()
        }
    return stored_tiers(spark, data_dir, store_dir)[COARSE.name].band_medians


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "console_requests")


def _count_answer_variants(
    spark: SparkSession, data_dir: str, answer: str
) -> DataFrame:
    return (
        _load_requests(spark, data_dir)
        .groupBy(answer)
        .agg(F.count("*").alias("n_requests"))
    )


def _load_deduplicated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load distinct submissions. Redeliveries are exact duplicates, so a hash aggregate removes them without a sort."""
    return read_table(spark, data_dir, "form_submissions").distinct()


def _write_estimates(
    version: Version,
    scored_df: DataFrame,
    key: Sequence[str],
    result_columns: Sequence[str],
) -> None:
    common_columns = [*key, "tier", "accepted"]
    columns_by_table = {
        "estimates": [*common_columns, *result_columns],
        "quarantine": [*common_columns, "faulty_fields"],
    }
    version.write_split(
        "scored",
        scored_df,
        F.when(F.col("accepted"), "estimates").otherwise("quarantine"),
        columns_by_table,
    )


def _read_outcomes(version: Version) -> DataFrame:
    return version.read_together("estimates", "quarantine").drop("faulty_fields")
