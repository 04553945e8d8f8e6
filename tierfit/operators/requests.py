"""Consent routing, validation, redaction and scoring for user-entered prediction requests.

Every step is a projection, so both batch and streaming DataFrames are supported. Answers that a
request's tier is not permitted to read are set to null before parsing and cannot affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import method_break, project
from tierfit.functions import sql, text
from tierfit.functions.numeric import literal
from tierfit.functions.sql import ref
from tierfit.model import Model, ModelSpec, apply_custom_steps
from tierfit.operators.checks import Rule, concat_matching_names
from tierfit.operators.scoring import give_or_take, with_leverage


@dataclass(frozen=True)
class AnswerField:
    """Parser and validation rules for one answer column. ``checks`` maps each error reason to its rule."""

    column: str
    parse: Callable[[Column], Column]
    checks: Mapping[str, Rule]

    @classmethod
    def with_rule(cls, column: str, rule: Rule | None) -> AnswerField:
        """Create a categorical field if the rule lists allowed levels, otherwise a numeric field."""
        if rule and rule.one_of:
            return cls(
                column,
                partial(text.canonical_level, levels=rule.one_of),
                {f"unknown_{column}": Rule()},
            )
        checks = {"not_a_number": Rule(finite=True)}
        return cls(
            column,
            text.decimal_number,
            checks | {"out_of_range": rule} if rule else checks,
        )

    @classmethod
    def for_band(cls, column: str, n_bands: int) -> AnswerField:
        """Create a field for a 1-based band number."""
        return cls(
            column, text.whole_number, {"bad_band": Rule(at_least=1, at_most=n_bands)}
        )

    @property
    def trimmed(self) -> str:
        """Name of the intermediate column holding the trimmed text."""
        return f"_text_{self.column}"

    @property
    def parsed(self) -> str:
        """Name of the intermediate column holding the parsed value."""
        return f"_value_{self.column}"

    def is_faulty(self) -> Column:
        """Return a condition that is true when the parsed value is missing or fails a check."""
        return ~F.expr(
            " AND ".join(rule.formula(self.parsed) for rule in self.checks.values())
        )

    def fault(self) -> Column:
        """Return the parsed answer's first error reason, or null if it is valid."""
        error_reason = F.when(F.coalesce(ref(self.trimmed), F.lit("")) == "", "missing")
        for reason, rule in self.checks.items():
            error_reason = error_reason.when(~rule.passes(self.parsed), reason)
        return error_reason


@dataclass(frozen=True)
class RequestSchema:
    """Model spec for each consent tier, plus validation rules for categorical and constrained numeric answers."""

    basic: ModelSpec
    banded: ModelSpec
    exact: ModelSpec
    rules: Mapping[str, Rule]

    @property
    def tiers(self) -> tuple[ModelSpec, ...]:
        """Model specs ordered from least to most data access."""
        return self.basic, self.banded, self.exact

    @property
    def answers(self) -> tuple[str, ...]:
        """Distinct answer columns across all tiers."""
        return tuple(
            dict.fromkeys(answer for tier in self.tiers for answer in tier.answers)
        )

    @property
    def bands(self) -> dict[str, int]:
        """Number of bands for each banded answer."""
        return {
            term.answer: term.bands for tier in self.tiers for term in tier.banded_terms
        }

    @property
    def questions(self) -> list[AnswerField]:
        """Field definitions for all answers."""
        unbanded_rules = {
            answer: self.rules.get(answer)
            for answer in self.answers
            if answer not in self.bands
        }
        return _build_answer_fields(unbanded_rules, self.bands)

    def tier_for(self, has_consent: Column, shares_ranges: Column) -> Column:
        """Return the tier name for the two consent flags, or null if a flag needed to decide is null."""
        fallback_tier = F.when(shares_ranges, self.banded.name).when(
            ~shares_ranges, self.basic.name
        )
        return F.when(has_consent, self.exact.name).when(~has_consent, fallback_tier)

    def reads(self, answer: str) -> Column:
        """Return a condition that is true when the row's ``tier`` is permitted to read the answer."""
        return Rule(
            one_of=tuple(tier.name for tier in self.tiers if answer in tier.answers)
        ).passes("tier")


def parse_yes_no(df: DataFrame, col: str, output: str | None = None) -> DataFrame:
    """Parse y/yes/n/no as a boolean, ignoring case. Missing answers become false; other values become null."""
    return df.withColumn(output or col, text.yes_no(ref(col)))


def canonicalize_category(
    df: DataFrame, col: str, levels: Iterable[str], output: str | None = None
) -> DataFrame:
    """Normalize text to the canonical spelling of the matching level, or null if none matches."""
    return df.withColumn(output or col, text.canonical_level(ref(col), levels))


def route_consent(requests: DataFrame, schema: RequestSchema) -> DataFrame:
    """Derive ``tier`` from raw ``consent`` and ``share_ranges``. On failure, ``unclear_answer`` names the field."""
    parsed_df = parse_yes_no(
        parse_yes_no(requests, "consent", "_consents"), "share_ranges", "_shares"
    )
    consents = F.col("_consents")
    shares = F.col("_shares")
    routing_cols = {
        "tier": schema.tier_for(consents, shares),
        "unclear_answer": F.when(consents.isNull(), "consent").when(
            ~consents & shares.isNull(), "share_ranges"
        ),
    }
    return parsed_df.withColumns(routing_cols).drop("_consents", "_shares")


def validate_numeric(
    df: DataFrame, rules: Mapping[str, Rule], bands: Mapping[str, int] | None = None
) -> DataFrame:
    """Parse and validate numeric and band answers. Invalid values become null and are listed in ``errors``.

    Each error contains ``field_name``, ``reason`` and the raw ``answer``.
    """
    fields = _build_answer_fields(rules, bands or {})
    parsed_df = _parse_answers(df, fields, lambda _: F.lit(True))
    values = {
        field.column: F.when(~field.is_faulty(), ref(field.parsed)) for field in fields
    }
    errors = F.array(
        *(_build_error_struct(field.column, field.fault()) for field in fields)
    )
    return parsed_df.withColumns(
        values | {"errors": F.filter(errors, lambda error: error.reason.isNotNull())}
    ).select(*map(ref, df.columns), "errors")


def validate_requests(
    requests: DataFrame, schema: RequestSchema, keep: Sequence[str]
) -> DataFrame:
    """Return one row per invalid answer required by the request's tier: ``field_name``, ``reason`` and ``answer``."""
    reasons = {
        column: F.when(is_invalid, "not_yes_no")
        for column, is_invalid in _invalid_consent_conditions().items()
    }
    for field in schema.questions:
        reasons[field.column] = F.when(schema.reads(field.column), field.fault())
    errors = {
        f"_error_{column}": _build_error_struct(column, reason)
        for column, reason in reasons.items()
    }
    return (
        project(_parse_requests(requests, schema), keep, errors)
        .select(*map(ref, keep), F.inline(F.array(*map(ref, errors))))
        .filter(F.col("reason").isNotNull())
    )


def project_permitted_answers(
    requests: DataFrame, schema: RequestSchema, keep: Sequence[str]
) -> DataFrame:
    """Select each request's ``tier`` and permitted answers. Categories are canonicalized; other values stay raw."""
    permitted_cols = {}
    for answer in schema.answers:
        levels = schema.rules.get(answer, Rule()).one_of
        value = text.canonical_level(ref(answer), levels) if levels else ref(answer)
        permitted_cols[answer] = F.when(schema.reads(answer), value)
    return project(route_consent(requests, schema), [*keep, "tier"], permitted_cols)


def score_by_consent(
    requests: DataFrame,
    schema: RequestSchema,
    models: Mapping[str, Model],
    keep: Sequence[str],
    intervals: bool = True,
) -> DataFrame:
    """Validate and route raw requests, then score them with ``score_answers``."""
    error_conditions = _invalid_consent_conditions()
    values = {}
    for field in schema.questions:
        error_conditions[field.column] = schema.reads(field.column) & field.is_faulty()
        values[field.column] = ref(field.parsed)
    answers_df = _parse_requests(requests, schema).withColumns(values)
    return score_answers(
        answers_df,
        [models[tier.name] for tier in schema.tiers],
        error_conditions,
        keep,
        intervals,
    )


def score_answers(
    answers_df: DataFrame,
    models: Sequence[Model],
    error_conditions: Mapping[str, Column],
    keep: Sequence[str],
    intervals: bool = True,
) -> DataFrame:
    """Score each row with the model for its ``tier``, unless it matches any of the per-field ``error_conditions``.

    Returns the ``keep`` columns, ``tier``, ``accepted``, ``faulty_fields``, ``prediction`` and the tier's
    ``typical_error``. With ``intervals``, also returns the 95% prediction interval half-width as ``give_or_take``.
    A band not seen in training is also treated as invalid.
    """
    error_conditions = dict(error_conditions)
    for model in models:
        for column, is_untrained in _untrained_band_conditions(model).items():
            error_conditions[column] = (
                error_conditions.get(column, F.lit(False)) | is_untrained
            )
    model_no = F.col("_model_no")
    leverage = F.col("_leverage")

    def select_by_model(values: Iterable[Column]) -> Column:
        return F.coalesce(
            *(F.when(model_no == i, value) for i, value in enumerate(values))
        )

    names = F.lit([model.name for model in models])
    routed_df = (
        apply_custom_steps(answers_df, models)
        .withColumn("faulty_fields", concat_matching_names(error_conditions))
        .withColumn(
            "_model_no",
            F.when(
                F.col("faulty_fields") == "", F.array_position(names, F.col("tier")) - 1
            ),
        )
        .transform(method_break)
    )
    interval_cols = {}
    if intervals:
        fits = [model.fit for model in models]
        formulas = list(map(_build_answer_formulas, models))
        routed_df = method_break(with_leverage(routed_df, fits, formulas, "_model_no"))
        interval_cols = {
            "give_or_take": select_by_model(give_or_take(fit, leverage) for fit in fits)
        }
    result_cols = {
        "accepted": model_no.isNotNull(),
        "faulty_fields": F.col("faulty_fields"),
        "prediction": select_by_model(
            model.estimate(_build_answer_formulas(model)) for model in models
        ),
        **interval_cols,
        "typical_error": select_by_model(literal(model.test_rmse) for model in models),
    }
    return project(routed_df, [*keep, "tier"], result_cols)


def _build_answer_fields(
    rules: Mapping[str, Rule | None], bands: Mapping[str, int]
) -> list[AnswerField]:
    fields = [AnswerField.with_rule(column, rule) for column, rule in rules.items()]
    return fields + [
        AnswerField.for_band(column, n_bands) for column, n_bands in bands.items()
    ]


def _parse_answers(
    df: DataFrame, fields: Sequence[AnswerField], is_permitted: Callable[[str], Column]
) -> DataFrame:
    """Trim and parse in separate projections so each step is evaluated only once per answer."""
    trimmed_cols, parsed_cols = {}, {}
    for field in fields:
        trimmed_cols[field.trimmed] = F.when(
            is_permitted(field.column), text.trimmed(ref(field.column))
        )
        parsed_cols[field.parsed] = field.parse(ref(field.trimmed))
    return (
        df.withColumns(trimmed_cols)
        .transform(method_break)
        .withColumns(parsed_cols)
        .transform(method_break)
    )


def _parse_requests(requests: DataFrame, schema: RequestSchema) -> DataFrame:
    return _parse_answers(
        route_consent(requests, schema), schema.questions, schema.reads
    )


def _invalid_consent_conditions() -> dict[str, Column]:
    return {
        column: F.col("unclear_answer") == column
        for column in ("consent", "share_ranges")
    }


def _build_error_struct(column: str, reason: Column) -> Column:
    return F.struct(
        F.lit(column).alias("field_name"),
        reason.alias("reason"),
        ref(column).alias("answer"),
    )


def _untrained_band_conditions(model: Model) -> dict[str, Column]:
    conditions = {}
    for term in model.spec.banded_terms:
        seen_bands = [
            band
            for band, median in enumerate(model.band_medians[term.name], 1)
            if not math.isnan(median)
        ]
        conditions[term.answer] = (F.col("tier") == model.name) & ~ref(
            term.answer
        ).isin(seen_bands).eqNullSafe(True)
    return conditions


def _build_answer_formulas(model: Model) -> list[str]:
    """Build the SQL for each term. Banded terms use the submitted band number, so the exact value is never needed."""
    return [
        f"(double({sql.name(term.answer)}) - 1)" if term.is_banded else formula
        for term, formula in zip(model.spec.terms, model.formulas)
    ]
