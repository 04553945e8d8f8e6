"""Model specifications defined in a table, with one row per term, rather than in code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import create_report_df
from tierfit.model import Model, ModelSpec, Term
from tierfit.operators.checks import Rule
from tierfit.operators.evaluation import VALIDATION_COLUMNS, validation_scores
from tierfit.operators.training import summarize_designs
from tierfit.operators.validation import train_with_folds

NUMERIC_KINDS = ("raw", "log", "sqrt", "band")
MAX_BANDS = 100

# Number of specs batched together to share scans of the data.
SPECS_PER_PASS = 64

_RESULT_SCHEMA = """spec_name string, is_valid boolean, n_features int,
    train_rmse double, test_rmse double, reason string"""


class SpecResults(NamedTuple):
    """Trained models for valid specs and rejection reasons for invalid ones."""

    models: list[Model]
    refusals: dict[str, str]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per spec."""
        rows = [
            (
                model.name,
                True,
                len(model.spec.terms),
                model.train_rmse,
                model.test_rmse,
                None,
            )
            for model in self.models
        ]
        rows += [
            (name, False, None, None, None, reason)
            for name, reason in self.refusals.items()
        ]
        return create_report_df(spark, rows, _RESULT_SCHEMA)


def train_spec_table(
    spec_df: DataFrame,
    df: DataFrame,
    target: str,
    numeric_cols: Sequence[str],
    flags: Mapping[str, Sequence[Term]],
) -> SpecResults:
    """Validate, train and evaluate each spec on ``df``, which must have a ``side`` column.

    ``spec_df`` has ``spec_name``, ``source_column``, ``term_kind`` and ``bands``. Each row either defines a term
    on one of ``numeric_cols`` or selects a categorical column's indicator terms from ``flags``.
    """
    models, rejections = [], {}
    for batch in batched(
        _validate_spec_rows(spec_df, numeric_cols, flags).toLocalIterator(),
        SPECS_PER_PASS,
    ):
        rejections |= {
            row.spec_name: "; ".join(row.faults) for row in batch if row.faults
        }
        valid_rows = [row for row in batch if not row.faults]
        specs = [
            ModelSpec(row.spec_name, tuple(_build_terms(row.terms, flags)), target)
            for row in valid_rows
        ]
        for design in summarize_designs(df, specs):
            if design.not_finite:
                rejections[design.spec.name] = (
                    f"not finite on some record: {', '.join(design.not_finite)}"
                )
            else:
                models.append(design.fitted())
    return SpecResults(models, rejections)


def cross_validate_specs(
    df: DataFrame, specs: Sequence[ModelSpec], group_col: str
) -> DataFrame:
    """Return k-fold and held-out group errors per ``spec_name``. ``df`` must have a ``fold`` column."""
    rows = [
        {"spec_name": name, **scores}
        for batch in batched(specs, SPECS_PER_PASS)
        for name, scores in validation_scores(
            df, train_with_folds(df, batch), group_col
        ).items()
    ]
    return create_report_df(
        df.sparkSession, rows, f"spec_name string, {VALIDATION_COLUMNS}"
    )


def _validate_spec_rows(
    spec_df: DataFrame, numeric_cols: Iterable[str], categorical_cols: Iterable[str]
) -> DataFrame:
    """Aggregate the distinct errors and valid terms per spec. Both sets are bounded regardless of row count."""
    is_flags = F.col("term_kind") == "flags"
    is_band = F.col("term_kind") == "band"
    error_reason = (
        F.when(
            is_flags & Rule(one_of=tuple(categorical_cols)).passes("source_column"),
            None,
        )
        .when(is_flags, "flags of a column that is not a category")
        .when(~Rule(one_of=NUMERIC_KINDS).passes("term_kind"), "unknown term kind")
        .when(
            ~Rule(one_of=tuple(numeric_cols)).passes("source_column"),
            "source is not a numeric input",
        )
        .when(
            is_band & ~Rule(at_least=2, at_most=MAX_BANDS).passes("bands"),
            "bad number of bands",
        )
    )
    term = F.struct(
        "source_column", "term_kind", F.when(is_band, F.col("bands")).alias("bands")
    )
    return spec_df.groupBy("spec_name").agg(
        F.sort_array(F.collect_set(error_reason)).alias("faults"),
        F.sort_array(F.collect_set(F.when(error_reason.isNull(), term))).alias("terms"),
    )


def _build_terms(
    rows: Iterable[Row], flags: Mapping[str, Sequence[Term]]
) -> Iterator[Term]:
    for source, kind, bands in rows:
        if kind == "flags":
            yield from flags[source]
        else:
            yield Term(f"{source}_{kind}{bands or ''}", source, kind, bands)
