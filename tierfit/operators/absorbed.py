"""Least squares with a dummy variable for every level of a categorical column, at any cardinality.

The dummies are absorbed rather than materialized. Demeaning the rows within each level gives the same slopes and
residuals as the full dummy regression (Frisch and Waugh, 1933; Lovell, 1963), and each level's coefficient is then
recovered from its means. Each task pre-aggregates its rows into one row of means per level and a small R factor of
the demeaned data. Only those are shuffled, so the rows of a skewed level are never collected in one partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierfit.frames import frozen, project
from tierfit.functions import sql
from tierfit.functions.numeric import literal
from tierfit.functions.sql import ref
from tierfit.model import Input, ModelSpec, raw_terms
from tierfit.numerics.arrays import as_lists, as_matrix, safe_divide
from tierfit.numerics.least_squares import INTERCEPT, Fit, least_squares
from tierfit.numerics.moments import Moments
from tierfit.operators.levels import Levels
from tierfit.operators.moments import moments_by
from tierfit.operators.scoring import interval_bounds, with_leverage
from tierfit.operators.splits import IS_TEST, IS_TRAIN, TRAIN
from tierfit.session import run_concurrently


@dataclass(frozen=True, eq=False)
class LevelModel:
    """A model with the terms of ``spec`` and fixed effects for the ``levels`` of a categorical column.

    ``coefficients`` holds the intercept of the ``baseline`` level, followed by the term coefficients. The levels
    table adds each level's ``n_train``, term ``means``, ``coefficient`` (its effect relative to the baseline) and
    ``std_error``. ``within`` is the fit on the rows demeaned by level. Its row count is reduced by one per level to
    account for the degrees of freedom used by the dummies.
    """

    spec: ModelSpec
    levels: Levels
    baseline: Any
    coefficients: Mapping[str, float]
    within: Fit
    train_rmse: float
    test_rmse: float

    @property
    def std_errors(self) -> dict[str, float]:
        """The classical standard errors of the terms."""
        return self.within.std_errors

    def baseline_estimate(self) -> Column:
        """Return each row's prediction as if it belonged to the baseline level."""
        intercept, *slopes = self.coefficients.values()
        return F.expr(
            sql.linear_combination(
                intercept, slopes, (term.formula() for term in self.spec.terms)
            )
        )


def fit_with_levels(df: DataFrame, spec: ModelSpec, category: str) -> LevelModel:
    """Fit the terms and level effects on the training split and evaluate on the test split, as given by ``side``.

    A term that is constant within every level is collinear with the levels and gets coefficient 0. Test rows with an
    unseen level fall back to the baseline. A training row with a null level or a non-finite term raises an error.
    """
    rows = to_level_rows(df.filter(IS_TRAIN), spec, category)
    combine = partial(pooled_by_level, len(spec.design()))
    schema = rows.schema.toNullable()
    partial_df = rows.sortWithinPartitions("level").mapInArrow(combine, schema)
    aggregated_df = frozen(
        partial_df.repartition("level")
        .sortWithinPartitions("level")
        .mapInArrow(combine, schema)
    )

    inputs = {name: Input(f"numbers[{i}]") for i, name in enumerate(spec.design())}
    is_level = F.col("n_train") > 0
    first_level = F.min(F.struct("level", "n_train", "numbers"))
    moments_by_kind, levels, (n, baseline) = run_concurrently(
        df.sparkSession,
        partial(
            moments_by,
            aggregated_df,
            inputs.values(),
            F.when(is_level, "means").otherwise("within"),
        ),
        partial(Levels.numbered, category, aggregated_df.filter(is_level)),
        aggregated_df.filter(is_level)
        .agg(F.zeroifnull(F.sum("n_train")), first_level)
        .first,
    )
    means, demeaned = (
        moments_by_kind[kind].select(inputs) for kind in ("means", "within")
    )
    spec.require_finite(
        means.not_finite + [category] * bool(n and baseline.level is None)
    )
    fit = least_squares(
        Moments(means.columns, n, means.mean, demeaned.uncentred_root),
        spec.features,
        spec.target,
    )

    baseline = baseline or Row(level=None, n_train=0, numbers=[math.nan] * len(inputs))
    within = replace(
        fit,
        has_intercept=False,
        n=n - levels.count,
        constant=0.0,
        centre=np.zeros_like(fit.centre),
    )
    model = LevelModel(
        spec=spec,
        levels=levels._replace(
            table=_with_coefficients(levels.table, within, baseline)
        ),
        baseline=baseline.level,
        coefficients=fit.coefficients
        | {INTERCEPT: float(np.append(-fit.slopes, 1.0) @ baseline.numbers)},
        within=within,
        train_rmse=math.sqrt(safe_divide(fit.ssr, n)),
        test_rmse=math.nan,
    )
    return replace(model, test_rmse=_rmse(df.filter(IS_TEST), model))


def ols_fit_with_flags(
    encoded_df: DataFrame, features: Sequence[str], target: str
) -> LevelModel:
    """Fit OLS on all rows, using numeric columns and the sparse dummies added by ``one_hot_drop_first``.

    Each ``flag_no`` is treated as a level, and rows with no dummy set form the baseline.
    """
    train_df = encoded_df.withColumns(
        {"side": F.lit(TRAIN), "flag_no": F.coalesce("flag_no", F.lit(-1))}
    )
    return fit_with_levels(
        train_df, ModelSpec("flags", raw_terms(*features), target), "flag_no"
    )


def predict_with_levels(
    df: DataFrame, model: LevelModel, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_known`` and ``prediction``. Null and unseen levels use the baseline. ``keys`` uniquely identify rows."""
    joined_df = model.levels.looked_up(df, {"prediction": "coefficient"}, keys)
    return joined_df.withColumn(
        "prediction", model.baseline_estimate() + F.zeroifnull("prediction")
    )


def prediction_interval_with_levels(
    df: DataFrame, model: LevelModel, keys: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Add the columns of ``predict_with_levels`` and the bounds of ``with_prediction_intervals``.

    The bounds match those of a full dummy regression. A row's leverage is the reciprocal of its level's row count
    plus the leverage of its deviation from the level means, so rare levels get wide intervals. Null and unseen levels
    get the baseline's interval, which does not account for how far such a level may differ from the baseline.
    """
    baseline_row = (
        model.levels.table.filter(F.isnull("flag_no"))
        .select("n_train", "means")
        .first()
    )
    n_baseline, baseline_means = baseline_row or (None, ())
    joined_df = model.levels.looked_up(
        df,
        {"prediction": "coefficient", "_n_train": "n_train", "_means": "means"},
        keys,
    )
    updated_columns = {
        "prediction": model.baseline_estimate() + F.zeroifnull("prediction"),
        "_means": F.coalesce(
            "_means", sql.double_array(map(sql.number, baseline_means))
        ),
    }
    deviations = [
        f"({term.formula()} - get(_means, {i}))"
        for i, term in enumerate(model.spec.terms)
    ]
    scored_df = with_leverage(
        joined_df.withColumns(updated_columns), [model.within], [deviations], "0"
    )
    leverage = F.col("_leverage") + 1 / F.coalesce("_n_train", literal(n_baseline))
    return scored_df.withColumns(interval_bounds(model.within, leverage, alpha)).drop(
        "_leverage", "_n_train", "_means"
    )


def to_level_rows(
    df: DataFrame, spec: ModelSpec, category: str, *extra_columns: Column
) -> DataFrame:
    """Project records to the input schema of ``pooled_by_level``, followed by any ``extra_columns``."""
    if spec.has_state or not spec.intercept:
        raise ValueError(
            f"Model {spec.name!r} needs an intercept, and neither bands nor own steps, to take levels"
        )
    numbers = sql.double_array(
        column.formula for column in spec.design().values()
    ).alias("numbers")
    return df.select(
        ref(category).alias("level"),
        F.lit(1).cast("bigint").alias("n_train"),
        numbers,
        *extra_columns,
    )


def pooled_by_level(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial aggregates, each the mean ``numbers`` of ``n_train`` records, into one row per level.

    The input must be sorted by level. The within-level deviations are emitted as the rows of an R factor with the
    same cross-products, marked by an ``n_train`` of 0.
    """
    within, pending = np.zeros((0, width)), []
    for batch in batches:
        is_level = batch["n_train"].to_numpy() > 0
        within_blocks = [within, as_matrix(batch["numbers"].filter(~is_level), width)]
        rows = pa.Table.from_batches([*pending, batch.filter(is_level)])
        levels = rows["level"].combine_chunks()
        weights = rows["n_train"].to_numpy()[:, None]
        if len(rows):
            values = as_matrix(rows["numbers"].combine_chunks(), width)
            level_ids = levels.dictionary_encode(
                null_encoding="encode"
            ).indices.to_numpy()
            starts = np.flatnonzero(np.diff(level_ids, prepend=-1))
            # Subtract each level's first row so that a term that is constant within the level becomes exactly zero.
            offsets = values - values[starts][level_ids]
            sizes = np.add.reduceat(weights, starts)
            mean_offsets = np.add.reduceat(offsets * weights, starts) / sizes
            within_blocks.append((offsets - mean_offsets[level_ids]) * np.sqrt(weights))
            means = as_lists(values[starts] + mean_offsets).cast(batch["numbers"].type)
            merged = pa.record_batch(
                [levels.take(starts), sizes[:, 0], means], batch.schema
            )
            yield merged[:-1]
            pending = [merged[-1:]]
        within = np.linalg.qr(np.vstack(within_blocks), mode="r")
    yield from pending
    if len(within):
        null_levels = pa.nulls(len(within), levels.type)
        factor = as_lists(within).cast(batch["numbers"].type)
        yield pa.record_batch(
            [null_levels, np.zeros(len(within), np.int64), factor], batch.schema
        )


def _with_coefficients(levels: DataFrame, within: Fit, baseline: Row) -> DataFrame:
    """Add each level's coefficient (its difference from the baseline, adjusted for the terms) and standard error."""
    deltas = [
        f"(numbers[{i}] - {sql.number(baseline_mean)})"
        for i, baseline_mean in enumerate(baseline.numbers)
    ]
    variance_factor = (
        1 / F.col("n_train") + safe_divide(1, baseline.n_train) + F.col("_leverage")
    )
    estimates = {
        "means": F.slice("numbers", 1, len(within.features)),
        "coefficient": F.expr(
            sql.linear_combination(0.0, [*-within.slopes, 1.0], deltas)
        ),
        "std_error": F.when(
            F.isnotnull("flag_no"), F.sqrt(literal(within.variance) * variance_factor)
        ),
    }
    return project(
        with_leverage(levels, [within], [deltas[:-1]], "0"),
        ["level", "flag_no", "n_train"],
        estimates,
    )


def _rmse(df: DataFrame, model: LevelModel) -> float:
    """Compute RMSE from each level's error variance and squared mean error, so only aggregates need to be joined."""
    residual = F.coalesce(
        ref(model.spec.target) - model.baseline_estimate(), F.lit(math.nan)
    )
    aggregates = (
        F.count("*").alias("n"),
        F.avg(residual).alias("mean"),
        F.var_pop(residual).alias("variance"),
    )
    level_stats_df = df.groupBy(ref(model.levels.column).alias("level")).agg(
        *aggregates
    )
    level_mse = F.col("variance") + (F.col("mean") - F.zeroifnull("coefficient")) ** 2
    rmse_expr = F.sqrt(F.try_divide(F.sum(F.col("n") * level_mse), F.sum("n")))
    (rmse,) = (
        level_stats_df.join(model.levels.table, "level", "left").agg(rmse_expr).first()
    )
    return math.nan if rmse is None else rmse
