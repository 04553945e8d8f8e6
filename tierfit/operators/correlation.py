"""Pearson correlations. Each pair uses all rows in which both of its values are finite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import create_report_df
from tierfit.functions import numeric, sql
from tierfit.functions.sql import ref
from tierfit.model import Input
from tierfit.numerics.pairwise import PairwiseMoments
from tierfit.operators.columns import explode_records, stack_finite, summarize_stack
from tierfit.operators.moments import moments_by

# Correlations that agree to this many decimals count as tied, since they differ only by rounding error.
_TIE_DECIMALS = 12
_OPPOSITE_TOLERANCE = 1e-9


class Ranking(NamedTuple):
    """A named ranking of ``columns``, limited to ``length`` entries."""

    name: str
    columns: Sequence[str]
    length: int
    highest_first: bool = False


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> PairwiseMoments:
    """Compute the moments of every pair of the distinct columns in one pass, using matrix products."""
    return moments_by(
        df, (Input(sql.name(column)) for column in cols), F.lit(None), PairwiseMoments
    )[None]


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``r`` for every ordered pair of the given numeric or boolean columns."""
    names = list(dict.fromkeys(cols))
    moments = pairwise_moments(df, names)
    n, r = moments.n.astype(int), moments.correlations
    pairs = [
        (col_a, col_b, n[i, j], r[i, j])
        for i, col_a in enumerate(names)
        for j, col_b in enumerate(names)
    ]
    return create_report_df(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, n_pairs bigint, r double",
    )


def redundant_pairs(
    df: DataFrame, cols: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Return the column pairs whose absolute r is at least ``threshold``, flagging perfect negative correlations."""
    return (
        correlation_matrix(df, cols)
        .filter((F.col("column_a") < F.col("column_b")) & (F.abs("r") >= threshold))
        .withColumn("exact_opposite", F.col("r") + 1 <= _OPPOSITE_TOLERANCE)
    )


def target_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Return each ``column_name`` and its correlation ``r`` with the target."""
    r = numeric.pearson(F.col("value"), F.col("_target"))
    return summarize_stack(_stack_with_target(df, cols, target), cols, {"r": r})


def rank_correlations(
    correlations: DataFrame, rankings: Iterable[Ranking]
) -> DataFrame:
    """Rank the output of ``target_correlations`` by signed r within each ranking, breaking ties by column name."""
    entries = [
        (ranking.name, column, -1 if ranking.highest_first else 1, ranking.length)
        for ranking in rankings
        for column in ranking.columns
    ]
    schema = "list_name string, column_name string, direction int, length int"
    rankings_df = create_report_df(correlations.sparkSession, entries, schema)
    signed_r = F.round(F.col("direction") * F.col("r"), _TIE_DECIMALS)
    return (
        correlations.filter(F.col("r").isNotNull())
        .join(F.broadcast(rankings_df), "column_name")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("list_name").orderBy(signed_r, "column_name")
            ),
        )
        .filter(F.col("place") <= F.col("length"))
        .select("list_name", "place", "column_name", "r")
    )


def transform_correlation(
    df: DataFrame,
    cols: Sequence[str],
    target: str,
    transforms: Sequence[str] = tuple(numeric.TRANSFORMS),
) -> DataFrame:
    """Correlate the target with each transform of each column, using only rows where the column is positive.

    ``is_best`` marks the transform with the highest absolute r. Ties go to the transform listed first.
    """
    positive_df = _stack_with_target(df, cols, target).filter(F.col("value") > 0)
    transformed_df = positive_df.withColumns(
        {name: numeric.apply_transform(F.col("value"), name) for name in transforms}
    )
    correlations = {
        name: numeric.pearson(F.col(name), F.col("_target")) for name in transforms
    }
    summary_df = summarize_stack(
        transformed_df, cols, {"n_pairs": F.count("*"), **correlations}
    ).fillna(0, ["n_pairs"])

    tie_threshold = F.array_max(F.array(*map(F.abs, transforms))) - 10.0**-_TIE_DECIMALS
    best_transform = F.coalesce(
        *(F.when(F.abs(name) >= tie_threshold, name) for name in transforms)
    )
    records = (
        {
            "form": F.lit(name),
            "n_pairs": F.col("n_pairs"),
            "r": F.col(name),
            "is_best": best_transform.eqNullSafe(name),
        }
        for name in transforms
    )
    return summary_df.select("column_name", explode_records(records))


def _stack_with_target(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    labelled_df = df.filter(numeric.is_finite(ref(target))).withColumn(
        "_target", ref(target).cast("double")
    )
    return stack_finite(labelled_df, cols, ["_target"])
