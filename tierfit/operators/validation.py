"""Error metrics, k-fold cross-validation and the group-mean baseline."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import aggregate, frozen, project, create_report_df
from tierfit.functions.numeric import root_mean_square, is_non_constant
from tierfit.functions.sql import ref
from tierfit.model import Model, ModelSpec
from tierfit.numerics.distributions import t_critical
from tierfit.numerics.least_squares import Fit
from tierfit.operators.joins import lookup_join
from tierfit.operators.moments import mean_over_rows
from tierfit.operators.splits import IS_TEST, IS_TRAIN, TEST
from tierfit.operators.training import TEST_HOLDOUT, Holdout, refit

_FOLD_SCHEMA = "model string, fold int, n_fit bigint, n_held bigint, rmse double, cv_mean double, cv_sd double"


class CrossValidationResult(NamedTuple):
    """A model and its cross-validation refits, each holding out one fold of the training rows."""

    model: Model
    folds: list[Model]

    @property
    def spread(self) -> dict[str, float]:
        """The mean and population standard deviation of the per-fold RMSE."""
        fold_rmses = [fold.test_rmse for fold in self.folds]
        return {
            "cv_mean": float(np.mean(fold_rmses)),
            "cv_sd": float(np.std(fold_rmses)),
        }


def regression_metrics(
    scored_df: DataFrame, target: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_records``, ``rmse``, ``mae``, ``mean_error`` and ``r2``, skipping null targets and predictions.

    R-squared uses the target mean of the remaining rows. Streaming input produces running aggregates.
    """
    residual = ref(target) - ref(prediction)
    errors_df = project(
        scored_df,
        by,
        {"error": residual, "actual": F.when(residual.isNotNull(), ref(target))},
    )
    error, actual = F.col("error"), F.col("actual")
    metrics = {
        "n_records": F.count(error),
        "rmse": root_mean_square(error),
        "mae": F.avg(F.abs(error)),
        "mean_error": F.avg(error),
        "r2": F.when(
            is_non_constant(actual),
            1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
        ),
    }
    return aggregate(errors_df, by, metrics)


def mean_interval_half_width(
    test_df: DataFrame, models: Sequence[Model], alpha: float = 0.05
) -> dict[str, float]:
    """Return each model's prediction interval half-width, averaged over the rows."""
    mean_std_errors = mean_over_rows(test_df, models, _prediction_standard_error)
    return {
        model.name: t_critical(alpha, model.fit.df_resid) * se
        for model, se in zip(models, mean_std_errors)
    }


def train_with_folds(
    df: DataFrame, specs: Sequence[ModelSpec], k: int = 5
) -> dict[str, CrossValidationResult]:
    """Train each spec and refit it with each fold held out. Every refit relearns its state.

    ``df`` must have a ``fold`` column that is set for training rows and null for test rows.
    """
    holdouts = [Holdout((str(fold),), ignored=(TEST,)) for fold in range(k)]
    part = F.coalesce(F.col("fold").cast("string"), F.lit(TEST))
    models = refit(df, specs, part, [TEST_HOLDOUT, *holdouts])
    return {
        name: CrossValidationResult(
            model, [models[holdout][name] for holdout in holdouts]
        )
        for name, model in models[TEST_HOLDOUT].items()
    }


def cross_validate(df: DataFrame, specs: Sequence[ModelSpec], k: int = 5) -> DataFrame:
    """Return each spec's RMSE per fold, with the mean and standard deviation across folds."""
    rows = [
        (
            name,
            idx,
            fold.train.n,
            fold.test.n,
            fold.test_rmse,
            *cv_result.spread.values(),
        )
        for name, cv_result in train_with_folds(df, specs, k).items()
        for idx, fold in enumerate(cv_result.folds)
    ]
    return create_report_df(df.sparkSession, rows, _FOLD_SCHEMA)


def group_mean_baseline(
    df: DataFrame, group: str, target: str, keys: Sequence[str]
) -> DataFrame:
    """Return each test row's ``keys``, group and target, joined to its group's training row count and target mean.

    The added columns are ``n_train`` and ``baseline``. The mean is null for groups with no training rows.
    """
    means_df = aggregate(
        df.filter(IS_TRAIN),
        [group],
        {"n_train": F.count("*"), "baseline": F.avg(ref(target))},
    )
    # Materialize the test rows: the join reads them twice, and they are a small fraction of the table.
    test_df = frozen(project(df.filter(IS_TEST), dict.fromkeys([*keys, group, target])))
    return lookup_join(test_df, means_df, [group], "left", keys).fillna(0, ["n_train"])


def group_mean_error(
    df: DataFrame, group: str, target: str, prediction: str | None = None
) -> DataFrame:
    """Return one row with the test ``rmse``, ``n_scored`` and ``n_unmatched`` of ``group_mean_baseline``.

    A group's MSE is its test variance plus the squared difference between its train and test means. This allows
    a plain aggregation with no join, in which skewed groups are partially aggregated within each task.
    If a model's ``prediction`` column is given, the same pass also computes its test MAE as ``prediction_mae``.
    """
    train_target, test_target = (
        F.when(F.expr(predicate), ref(target)) for predicate in (IS_TRAIN, IS_TEST)
    )
    mean_diff = F.avg(test_target) - F.avg(train_target)
    group_aggs = {
        "_n": F.count(test_target),
        "_mse": F.when(
            ref(group).isNotNull(), F.var_pop(test_target) + mean_diff * mean_diff
        ),
    }

    n, mse = F.col("_n"), F.col("_mse")
    n_scored = F.zeroifnull(F.sum(F.when(mse.isNotNull(), n)))
    overall_aggs = {
        "n_scored": n_scored,
        "n_unmatched": F.zeroifnull(F.sum(n)) - n_scored,
        "rmse": F.sqrt(F.try_divide(F.sum(n * mse), n_scored)),
    }
    if prediction:
        group_aggs["_misses"] = F.sum(F.abs(test_target - ref(prediction)))
        overall_aggs["prediction_mae"] = F.try_divide(F.sum("_misses"), F.sum(n))
    return aggregate(aggregate(df, [group], group_aggs), [], overall_aggs)


def _prediction_standard_error(fit: Fit, design: np.ndarray) -> np.ndarray:
    return np.sqrt(fit.variance * (1 + fit.leverage(design[:, :-1])))
