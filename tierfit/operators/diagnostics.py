"""Residual diagnostics for normality, heteroscedasticity and autocorrelation.

Throughout this module, ``train`` is the data the models were fitted on.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import cached, project, create_report_df
from tierfit.functions import numeric
from tierfit.functions.normal import with_normal_quantile
from tierfit.functions.sql import ref
from tierfit.model import Input, Model, apply_custom_steps
from tierfit.numerics.arrays import safe_divide
from tierfit.numerics.distributions import chi2_tail
from tierfit.numerics.least_squares import least_squares
from tierfit.numerics.normality import jarque_bera, omnibus
from tierfit.operators.density import histogram
from tierfit.operators.features import standard_scales, standardize
from tierfit.operators.moments import moments_by
from tierfit.operators.ordering import range_partition_and_sort, with_row_number
from tierfit.operators.scoring import predict
from tierfit.operators.sketches import sketch_columns
from tierfit.session import run_concurrently

_QQ_SCHEMA = "model string, point_no int, n_train bigint, normal_quantile double, sample_quantile double"
_NORMALITY_SCHEMA = """model string, n_train bigint, skew double, kurtosis double,
    jarque_bera double, jarque_bera_p double, omnibus double, omnibus_p double"""
_RANGE_SCHEMA = (
    "residual string, first double, last double, steps double, squares double"
)


def residuals_vs_fitted(train: DataFrame, model: Model) -> DataFrame:
    """Add ``fitted`` and ``residual`` (target minus fitted value) columns."""
    return predict(train, model, "fitted").withColumn(
        "residual", ref(model.spec.target) - F.col("fitted")
    )


def residual_histogram(train: DataFrame, model: Model, bins: int = 40) -> DataFrame:
    """Count the residuals in equal-width bins spanning their full range."""
    with cached(residuals_vs_fitted(train, model).select("residual")) as residuals_df:
        histogram_df = histogram(residuals_df, "residual", bins)
        return create_report_df(
            train.sparkSession, histogram_df.collect(), histogram_df.schema
        )


def qq_points(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """Return each finite value's z-score, ascending rank (``place``) and normal quantile at ``place / (n + 1)``.

    The unique ``keys`` are only used to distribute tied values across tasks.
    """
    values_df = project(
        df.filter(numeric.is_finite(ref(col))), keys, {"sample_quantile": ref(col)}
    )
    (ranked_df, n), scales = run_concurrently(
        df.sparkSession,
        lambda: with_row_number(
            values_df, ["sample_quantile", *map(ref, keys)], "place"
        ),
        lambda: standard_scales(values_df, ["sample_quantile"]),
    )
    points_df = standardize(
        ranked_df.select("place", "sample_quantile"), ["sample_quantile"], scales
    )
    return with_normal_quantile(
        points_df, F.col("place"), n + 1 - F.col("place"), "normal_quantile"
    )


def approx_qq_quantiles(
    train: DataFrame, models: Sequence[Model], divisions: int = 200
) -> DataFrame:
    """Approximate ``divisions - 1`` Q-Q plot points per model in a single pass using quantile sketches."""
    residuals_df, models_by_col = _with_residuals(train, models)
    sketches_df = sketch_columns(residuals_df, list(models_by_col), divisions).select(
        "column_name", "quantiles"
    )
    rows = []
    for residual_col, quantiles in sketches_df.collect():
        model = models_by_col[residual_col]
        mean = model.fit.mean_error(model.train)
        stddev = math.sqrt(max(model.train_rmse**2 - mean**2, 0))
        for point_no, value in enumerate(quantiles or [math.nan] * (divisions - 1), 1):
            normal_quantile = NormalDist().inv_cdf(point_no / divisions)
            rows.append(
                (
                    model.name,
                    point_no,
                    model.train.n,
                    normal_quantile,
                    safe_divide(value - mean, stddev),
                )
            )
    return create_report_df(train.sparkSession, rows, _QQ_SCHEMA)


def durbin_watson(
    train: DataFrame, models: Sequence[Model], order_by: Sequence[str]
) -> DataFrame:
    """Compute each model's Durbin-Watson statistic over globally sorted rows. ``order_by`` must end in a unique key.

    Each range partition is aggregated in its own task. A window over those aggregates, one row per partition,
    then adds the squared differences across partition boundaries.
    """
    residuals_df, models_by_col = _with_residuals(train, models)
    boundary_diff = F.zeroifnull(
        F.col("first")
        - F.lag("last").over(Window.partitionBy("residual").orderBy("range"))
    )
    # Cache the input because the sort reads it twice, first to sample the partition boundaries.
    with cached(project(residuals_df, [*order_by, *models_by_col])) as unsorted_df:
        statistics = dict(
            range_partition_and_sort(unsorted_df, list(map(ref, order_by)))
            .select(*models_by_col)
            .mapInArrow(_summarize_partition, _RANGE_SCHEMA)
            .withColumn("range", F.spark_partition_id())
            .withColumn("steps", F.col("steps") + boundary_diff * boundary_diff)
            .groupBy("residual")
            .agg(F.try_divide(F.sum("steps"), F.sum("squares")))
            .collect()
        )
    rows = [
        (model.name, model.train.n, statistics.get(residual_col))
        for residual_col, model in models_by_col.items()
    ]
    return create_report_df(
        train.sparkSession, rows, "model string, n_train bigint, statistic double"
    )


def residual_normality(train: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Report skewness, kurtosis and the Jarque-Bera and D'Agostino-Pearson tests for each model's residuals."""
    residuals_df, models_by_col = _with_residuals(train, models)
    shape_exprs = [
        F.when(numeric.is_non_constant(e), F.array(F.skewness(e), F.kurtosis(e) + 3))
        for e in map(F.col, models_by_col)
    ]
    n, *shape_stats = residuals_df.agg(F.count("*"), *shape_exprs).first()
    rows = []
    for model, stats in zip(models, shape_stats):
        skew, kurtosis = stats or (math.nan, math.nan)
        tests = {
            "jarque_bera": jarque_bera(n, skew, kurtosis),
            "omnibus": omnibus(n, skew, kurtosis),
        }
        p_values = {
            f"{test}_p": chi2_tail(statistic, 2) for test, statistic in tests.items()
        }
        rows.append(
            {"model": model.name, "n_train": n, "skew": skew, "kurtosis": kurtosis}
            | tests
            | p_values
        )
    return create_report_df(train.sparkSession, rows, _NORMALITY_SCHEMA)


def heteroscedasticity_test(train: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Run the studentized Breusch-Pagan test by regressing each model's squared residuals on its features."""
    residuals_df, models_by_col = _with_residuals(train, models)
    designs = [
        model.design | {model.spec.target: Input(f"{e} * {e}")}
        for e, model in models_by_col.items()
    ]
    moments = moments_by(
        residuals_df,
        (column for design in designs for column in design.values()),
        F.lit(None),
    )
    rows = []
    for model, design in zip(models, designs):
        fit = least_squares(
            moments[None].select(design), model.spec.features, model.spec.target
        )
        dof = max(fit.rank - 1, 0)
        statistic = fit.n * fit.r2
        rows.append((model.name, fit.n, dof, statistic, chi2_tail(statistic, dof)))
    return create_report_df(
        train.sparkSession,
        rows,
        "model string, n_train bigint, df int, lm_value double, p_value double",
    )


def _with_residuals(
    train: DataFrame, models: Sequence[Model]
) -> tuple[DataFrame, dict[str, Model]]:
    """Add a residual column per model and return the DataFrame with a mapping from column name to model."""
    models_by_col = {f"_residual_{index}": model for index, model in enumerate(models)}
    residual_exprs = {
        residual_col: model.residual() for residual_col, model in models_by_col.items()
    }
    return apply_custom_steps(train, models).withColumns(residual_exprs), models_by_col


def _summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each column's first and last values, sum of squared successive differences and sum of squares."""
    summary = {}
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if not summary:
            summary = {
                "residual": batch.column_names,
                "first": values[0],
                "last": values[0],
                "steps": 0,
                "squares": 0,
            }
        summary["steps"] += (
            np.diff(values, axis=0, prepend=[summary["last"]]) ** 2
        ).sum(axis=0)
        summary["squares"] += (values**2).sum(axis=0)
        summary["last"] = values[-1]
    if summary:
        yield pa.record_batch(summary)
