"""Cross-validated ridge and lasso regression. Features are not standardized, and the intercept is not penalized."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame

from tierfit.frames import create_report_df
from tierfit.model import Model, ModelSpec
from tierfit.numerics.lasso import lasso_path, penalty_grid
from tierfit.numerics.least_squares import Fit, least_squares
from tierfit.operators.moments import mean_over_rows
from tierfit.operators.validation import train_with_folds

_RIDGE_SCHEMA = """model string, alpha double, term string, coefficient double,
    loo_rmse double, test_rmse double, chosen boolean"""
_LASSO_SCHEMA = """step_no int, term string, alpha double, coefficient double,
    cv_mse double, test_rmse double, chosen boolean"""


def ridge_cv(
    train_df: DataFrame,
    models: Iterable[Model],
    alphas: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Refit trained models with each ridge penalty and select the smallest that minimizes leave-one-out error.

    A row with residual ``e`` has leave-one-out residual ``e / (1 - leverage)``, so one additional pass over
    the training data gives the exact error of every refit.
    """
    alphas = sorted(map(float, alphas))
    candidates = [
        _refit_with_ridge(model, alpha) for model in models for alpha in alphas
    ]
    errors = np.sqrt(mean_over_rows(train_df, candidates, _loo_squared_error))

    rows = []
    for model_candidates, model_errors in zip(
        batched(candidates, len(alphas)), batched(errors, len(alphas))
    ):
        best_alpha = alphas[_argmin_with_tolerance(model_errors, tolerance=1e-9)]
        for alpha, candidate, loo_rmse in zip(alphas, model_candidates, model_errors):
            scores = (loo_rmse, candidate.test_rmse, alpha == best_alpha)
            rows += [
                (candidate.name, alpha, term, value, *scores)
                for term, value in candidate.fit.coefficients.items()
            ]
    return create_report_df(train_df.sparkSession, rows, _RIDGE_SCHEMA)


def lasso_cv(
    df: DataFrame,
    spec: ModelSpec,
    k: int = 5,
    n_alphas: int = 100,
    min_alpha_ratio: float = 1e-3,
) -> DataFrame:
    """Compute the lasso path and select the largest penalty that minimizes k-fold cross-validation error.

    ``df`` must have a ``fold`` column that is null for test rows. All paths are computed from a single pass.
    """
    if not spec.intercept:
        raise ValueError("The lasso is fitted with an intercept")
    model, folds = train_with_folds(df, [spec], k)[spec.name]
    alphas = penalty_grid(
        model.train, spec.features, spec.target, n_alphas, min_alpha_ratio
    )

    def fit_path(trained_model: Model) -> list[Fit]:
        return lasso_path(trained_model.train, spec.features, spec.target, alphas)

    cv_mse = np.mean(
        [[fit.rmse_on(fold.test) ** 2 for fit in fit_path(fold)] for fold in folds],
        axis=0,
    )
    best_step = _argmin_with_tolerance(cv_mse, tolerance=1e-6)
    rows = []
    for step, (alpha, fit) in enumerate(zip(alphas, fit_path(model))):
        scores = (cv_mse[step], fit.rmse_on(model.test), step == best_step)
        rows += [
            (step, term, alpha, value, *scores)
            for term, value in fit.coefficients.items()
        ]
    return create_report_df(df.sparkSession, rows, _LASSO_SCHEMA)


def _refit_with_ridge(model: Model, alpha: float) -> Model:
    spec = model.spec
    return replace(
        model,
        fit=least_squares(
            model.train, spec.features, spec.target, spec.intercept, ridge=alpha
        ),
    )


def _loo_squared_error(fit: Fit, design: np.ndarray) -> np.ndarray:
    features, target = design[:, :-1], design[:, -1]
    with np.errstate(divide="ignore", invalid="ignore"):
        return (
            (target - fit.constant - features @ fit.slopes)
            / (1 - fit.leverage(features))
        ) ** 2


def _argmin_with_tolerance(errors: Sequence[float], tolerance: float) -> int:
    return int(np.argmax(np.less_equal(errors, np.min(errors) * (1 + tolerance))))
