"""Feature encoding, transformation, scaling and design matrix construction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project
from tierfit.functions import numeric
from tierfit.functions.sql import ref
from tierfit.model import Edges, ModelSpec, Term, flag_terms
from tierfit.numerics.least_squares import INTERCEPT
from tierfit.operators.columns import drop_columns
from tierfit.operators.density import finite_extremes
from tierfit.operators.levels import Levels, encode_levels, learn_levels


class Scale(NamedTuple):
    """Parameters for scaling a column as ``(value - origin) / unit``. NaN if unknown."""

    origin: float
    unit: float


Scales = Mapping[str, Scale]


def with_terms(
    df: DataFrame, terms: Iterable[Term], edges: Edges | None = None
) -> DataFrame:
    """Add or replace one double column per term."""
    return df.withColumns({term.name: F.expr(term.formula(edges)) for term in terms})


def encode_fixed_levels(df: DataFrame, col: str, levels: Iterable[str]) -> DataFrame:
    """Add a 0/1 indicator column for each given level. Other values and nulls map to the reference level."""
    return df.withColumns(
        {
            flag.name: ref(col).eqNullSafe(flag.level).cast("int")
            for flag in flag_terms(col, levels)
        }
    )


def one_hot_drop_first(
    df: DataFrame, col: str, keys: Sequence[str], levels: Levels | None = None
) -> DataFrame:
    """One-hot encode a column of any cardinality, dropping the first of its sorted levels.

    The encoding is sparse: it adds ``n_flags`` and ``flag_no``, the zero-based index of the active indicator, which
    is null for the reference level and for nulls. ``keys`` identify rows and are used to distribute skewed levels
    across tasks. If ``levels`` from a training set are given, they are used instead of the column's own, and unseen
    values map to the reference level.
    """
    encoded_df = encode_levels(
        df, (levels or learn_levels(df, col))._replace(column=col), keys
    )
    return project(encoded_df, [*df.columns, "n_flags", "flag_no"])


def one_hot_columns(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` with ``<col>_<level>`` indicator columns, the dense form of ``one_hot_drop_first``."""
    levels = sorted(
        level for (level,) in project(df, [col]).dropna().distinct().collect()
    )
    indicators = {
        f"{col}_{level}": ref(col).eqNullSafe(level).cast("double")
        for level in levels[1:]
    }
    return project(df, [column for column in df.columns if column != col], indicators)


def one_hot_text(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Format the ``one_hot_drop_first`` encoding as text.

    Returns the ``keys``, the active indicator's ``flag_name``, if any, and ``flags``, a bit string of all indicators.
    """
    flag_no = F.col("flag_no").cast("int")
    zeros = F.repeat(F.lit("0"), F.col("n_flags").cast("int"))
    text_cols = {
        "flag_name": F.when(flag_no.isNotNull(), F.concat(F.lit(f"{col}_"), ref(col))),
        "flags": F.coalesce(F.overlay(zeros, F.lit("1"), flag_no + 1), zeros),
    }
    return project(
        one_hot_drop_first(project(df, [*keys, col]), col, keys), keys, text_cols
    )


def log_transform(
    df: DataFrame, cols: Iterable[str], suffix: str | None = None, keep: bool = False
) -> DataFrame:
    """Replace columns with their natural logs, skipping missing columns.

    With a ``suffix``, add new columns instead and drop the source columns unless ``keep`` is true.
    """
    existing_cols = [column for column in cols if column in df.columns]
    transformed_df = with_terms(
        df, (Term(column + (suffix or ""), column, "log") for column in existing_cols)
    )
    return (
        drop_columns(transformed_df, existing_cols)
        if suffix and not keep
        else transformed_df
    )


def sqrt_transform(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace columns with their square roots, skipping missing columns."""
    return with_terms(
        df, (Term(column, column, "sqrt") for column in cols if column in df.columns)
    )


def standard_scales(df: DataFrame, cols: Sequence[str]) -> Scales:
    """Compute the mean and population standard deviation of each column's finite values."""
    values = [numeric.finite(ref(column)) for column in cols]
    agg_exprs = [
        F.when(
            numeric.is_non_constant(value), F.array(F.avg(value), F.stddev_pop(value))
        )
        for value in values
    ]
    return {
        column: Scale(*(stats or (math.nan, math.nan)))
        for column, stats in zip(cols, df.agg(*agg_exprs).first())
    }


def minmax_scales(df: DataFrame, cols: Sequence[str]) -> Scales:
    """Compute the minimum and range of each column's finite values."""
    return {
        column: Scale(low, high - low)
        for column, (low, high) in finite_extremes(df, cols).items()
    }


def standardize(
    df: DataFrame, cols: Sequence[str], stats: Scales | None = None, suffix: str = ""
) -> DataFrame:
    """Convert columns to z-scores using ``standard_scales`` from a training set or, by default, from ``df``."""
    return _rescale(df, cols, stats or standard_scales(df, cols), suffix)


def minmax_normalize(
    df: DataFrame, cols: Sequence[str], stats: Scales | None = None, suffix: str = ""
) -> DataFrame:
    """Scale columns to [0, 1] using ``minmax_scales`` from a training set or, by default, from ``df``."""
    return _rescale(df, cols, stats or minmax_scales(df, cols), suffix)


def design_matrix(
    df: DataFrame,
    features: Iterable[str],
    intercept: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, an optional ``const`` intercept and the features as doubles in the given order."""
    return _select_with_intercept(
        df,
        keep,
        intercept,
        {feature: ref(feature).cast("double") for feature in features},
    )


def tier_features(
    df: DataFrame, spec: ModelSpec, edges: Edges | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the design matrix for ``spec`` from raw columns using precomputed bin edges."""
    return _select_with_intercept(df, keep, spec.intercept, spec.columns(edges))


def _select_with_intercept(
    df: DataFrame, keep: Sequence[str], intercept: bool, features: Mapping[str, Column]
) -> DataFrame:
    return project(
        df, keep, {INTERCEPT: F.lit(1.0), **features} if intercept else features
    )


def _rescale(
    df: DataFrame, cols: Sequence[str], scales: Scales, suffix: str
) -> DataFrame:
    return df.withColumns(
        {
            column + suffix: numeric.rescale(ref(column), *scales[column])
            for column in cols
        }
    )
