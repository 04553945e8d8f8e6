"""Process web form submissions: fill missing fields with defaults and clamp numeric fields to the observed range."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierfit.frames import method_break, project
from tierfit.functions.numeric import clamp, literal
from tierfit.functions.sql import ref
from tierfit.model import Model, Term
from tierfit.operators.features import with_terms
from tierfit.operators.quantiles import ValueRange
from tierfit.operators.requests import RequestSchema, score_answers

Ranges = Mapping[str, ValueRange]


@dataclass(frozen=True)
class Form:
    """The web form definition for a request schema.

    ``choices`` lists the allowed options for each text field and ``defaults`` holds each list's default selection.
    ``flags`` are indicator terms derived from a selected option rather than entered directly.
    """

    questionnaire: RequestSchema
    choices: Mapping[str, tuple[str, ...]]
    defaults: Mapping[str, str | int]
    flags: tuple[Term, ...] = ()

    @property
    def fields(self) -> dict[str, str]:
        """Mapping from each form field to the questionnaire answer it supplies."""
        source_by_flag = {flag.name: flag.source for flag in self.flags}
        return {
            source_by_flag.get(answer, answer): answer
            for answer in self.questionnaire.answers
        }

    @property
    def numbers(self) -> list[str]:
        """Numeric fields that default to the median and are clamped to the observed range."""
        return [field for field in self.fields if field not in self.defaults]


def fill_with_medians(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Impute nulls and NaNs with the column median, rounded half to even for integer columns."""
    imputed_cols = {}
    for column, value_range in ranges.items():
        value = ref(column)
        data_type = df.schema[column].dataType
        median = literal(value_range.median)
        default = F.rint(median) if isinstance(data_type, IntegralType) else median
        imputed_cols[column] = F.when(
            _is_missing(value), default.cast(data_type)
        ).otherwise(value)
    return df.withColumns(imputed_cols)


def clamp_to_range(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Clamp values to each column's observed range, leaving nulls and NaNs unchanged."""
    clamped_cols = {
        column: clamp(ref(column), value_range.low, value_range.high)
        for column, value_range in ranges.items()
    }
    return df.withColumns(
        {
            column: value.cast(df.schema[column].dataType)
            for column, value in clamped_cols.items()
        }
    )


def complete_inputs(
    submissions: DataFrame, form: Form, ranges: Ranges, keep: Sequence[str]
) -> DataFrame:
    """Return each submission's ``tier`` and scoring inputs, setting fields the tier does not use to null.

    ``n_filled`` counts the fields filled with a default and ``n_clamped`` counts those that were out of range.
    """
    questionnaire = form.questionnaire
    numeric_ranges = {field: ranges[field] for field in form.numbers}
    is_used = {
        field: questionnaire.reads(form.fields[field])
        for field in submissions.columns
        if field in form.fields
    }
    is_missing = {
        field: (
            _is_missing(ref(field)) if field in numeric_ranges else ref(field).isNull()
        )
        for field in is_used
    }
    is_out_of_range = {
        field: _is_out_of_range(ref(field), value_range)
        for field, value_range in numeric_ranges.items()
    }
    counts = {
        "n_filled": _count_true(
            is_used[field] & missing for field, missing in is_missing.items()
        ),
        "n_clamped": _count_true(
            is_used[field] & out_of_range
            for field, out_of_range in is_out_of_range.items()
        ),
    }
    tier = questionnaire.tier_for(_is_yes("consent"), _is_yes("share_ranges"))
    annotated_df = (
        submissions.withColumn("tier", tier).withColumns(counts).transform(method_break)
    )
    imputed_df = clamp_to_range(
        fill_with_medians(annotated_df, numeric_ranges), numeric_ranges
    ).fillna(dict(form.defaults))
    masked_df = imputed_df.withColumns(
        {field: F.when(used, ref(field)) for field, used in is_used.items()}
    )
    return project(masked_df, [*keep, "tier", *is_used, *counts])


def score_submissions(
    submissions: DataFrame,
    form: Form,
    ranges: Ranges,
    models: Mapping[str, Model],
    keep: Sequence[str],
) -> DataFrame:
    """Preprocess each submission and score it with ``score_answers``. An unlisted option is a validation error."""
    answers_df = with_terms(
        method_break(complete_inputs(submissions, form, ranges, keep)), form.flags
    )
    is_invalid = {
        field: ~ref(field).isin(*options) for field, options in form.choices.items()
    }
    return score_answers(
        answers_df,
        [models[tier.name] for tier in form.questionnaire.tiers],
        is_invalid,
        keep,
    )


def _is_yes(field: str) -> Column:
    return F.coalesce(ref(field).startswith("Yes"), F.lit(False))


def _is_missing(value: Column) -> Column:
    return F.isnull(value) | F.isnan(value)


def _is_out_of_range(value: Column, value_range: ValueRange) -> Column:
    return ~F.isnan(value) & ~value.between(
        literal(value_range.low), literal(value_range.high)
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )
