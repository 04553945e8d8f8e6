"""Feature selection. All candidate fits are solved from the same moments, so no step rescans the data."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import create_report_df
from tierfit.model import Model
from tierfit.numerics.distributions import t_two_sided
from tierfit.numerics.least_squares import Fit, eliminate, least_squares
from tierfit.numerics.moments import Moments, lengths
from tierfit.operators.training import refit_with_features

# Relative tolerance for tied scores, and the distance from an R-squared of 1 that counts as exact collinearity.
_TIE_TOLERANCE = 1e-9
_PERFECT_FIT_TOLERANCE = 1e-10

_STEP_SCHEMA = "step_no int, round_no int, action string, feature string, t_value double, in_final_set boolean"
_FEATURE_SET_SCHEMA = "feature_set string, features string, n_features int, train_rmse double, test_rmse double, test_r2 double"
_FOLD_SCHEMA = """feature_set string, fold int, features string, n_held bigint, rmse double,
    stable_features string, cv_mean double, cv_sd double, chosen boolean"""


class SelectionStep(NamedTuple):
    """One add or drop step in stepwise selection, with the t-statistic that triggered it."""

    round_no: int
    action: str
    feature: str
    t_value: float


class SelectionResult(NamedTuple):
    """Selected features in order of entry, with the history of selection steps."""

    features: tuple[str, ...]
    steps: tuple[SelectionStep, ...]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per selection step."""
        rows = (
            (step_no, *step, step.feature in self.features)
            for step_no, step in enumerate(self.steps, 1)
        )
        return create_report_df(spark, rows, _STEP_SCHEMA)


class PruningResult(NamedTuple):
    """Variance inflation factors of the retained features, and of each dropped feature at the time of removal."""

    kept: dict[str, float]
    dropped: dict[str, float]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a report with one row per input feature."""
        rows = [
            (feature, False, drop_no, vif)
            for drop_no, (feature, vif) in enumerate(self.dropped.items(), 1)
        ]
        rows += [(feature, True, None, vif) for feature, vif in self.kept.items()]
        return create_report_df(
            spark, rows, "feature string, kept boolean, drop_no int, vif double"
        )


class VarianceInflation(NamedTuple):
    """R-squared and VIF from regressing a feature on the others. With an intercept, both are NaN for a constant."""

    r2: float
    vif: float


def stepwise_selection(
    moments: Moments,
    features: Sequence[str],
    target: str,
    threshold_in: float = 0.01,
    threshold_out: float = 0.05,
) -> SelectionResult:
    """Alternately add the most significant candidate and drop the least significant selected feature.

    The intercept is always included, and ties are broken by name. Selection stops when a feature
    set repeats, which covers both convergence and cycles.
    """
    fit, steps, visited = least_squares(moments, [], target), [], set()
    for round_no in count(1):
        if frozenset(fit.features) in visited:
            break
        visited.add(frozenset(fit.features))

        entry_t_values = _compute_entry_t_values(
            moments, fit, sorted(set(features) - set(fit.features))
        )
        best = _argmax_with_tolerance(
            {feature: abs(t) for feature, t in entry_t_values.items()}
        )
        if (
            best is not None
            and t_two_sided(entry_t_values[best], fit.df_resid - 1) < threshold_in
        ):
            steps.append(SelectionStep(round_no, "add", best, entry_t_values[best]))
            fit = least_squares(moments, [*fit.features, best], target)

        current_t_values = fit.t_values
        worst = _argmax_with_tolerance(
            {
                feature: -abs(current_t_values[feature])
                for feature in sorted(fit.features)
            }
        )
        if (
            worst is not None
            and t_two_sided(current_t_values[worst], fit.df_resid) > threshold_out
        ):
            steps.append(
                SelectionStep(round_no, "drop", worst, current_t_values[worst])
            )
            fit = least_squares(moments, _exclude_feature(fit.features, worst), target)
    return SelectionResult(fit.features, tuple(steps))


def vif_scores(
    moments: Moments, features: Sequence[str], intercept: bool = True
) -> dict[str, VarianceInflation]:
    """Compute each feature's VIF by regressing it on the others. Without an intercept, the VIF is uncentred."""
    scores = {}
    for feature in features:
        fit = least_squares(
            moments, _exclude_feature(features, feature), feature, intercept
        )
        # Without an intercept, any other feature fits an all-zero feature exactly, leaving no residual.
        is_all_zero = not intercept and fit.n > 0 and fit.sst == 0
        r2 = float(len(features) > 1) if is_all_zero else float(np.clip(fit.r2, 0, 1))
        scores[feature] = VarianceInflation(
            r2, math.inf if 1 - r2 <= _PERFECT_FIT_TOLERANCE else 1 / (1 - r2)
        )
    return scores


def vif_prune(
    moments: Moments,
    features: Sequence[str],
    max_vif: float = 10.0,
    intercept: bool = True,
) -> PruningResult:
    """Repeatedly drop the feature with the highest VIF until none exceeds ``max_vif``. Ties drop the first listed."""
    scores = {
        feature: inflation.vif
        for feature, inflation in vif_scores(moments, features, intercept).items()
    }
    worst = _argmax_with_tolerance(
        {feature: vif for feature, vif in scores.items() if vif > max_vif}
    )
    if worst is None:
        return PruningResult(scores, {})
    pruned = vif_prune(moments, _exclude_feature(features, worst), max_vif, intercept)
    return PruningResult(pruned.kept, {worst: scores[worst], **pruned.dropped})


def vif_prune_uncentred(
    moments: Moments, features: Sequence[str], max_vif: float = 5.0
) -> PruningResult:
    """Run ``vif_prune`` without an intercept, where a large mean also counts as collinearity."""
    return vif_prune(moments, features, max_vif, intercept=False)


def compare_feature_sets(
    spark: SparkSession, full_model: Model, feature_sets: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Refit ``full_model`` on each named subset of its terms and report train and test errors.

    Selecting on these errors turns the held-out rows into a validation set, so test the selected model on new data.
    """
    rows = []
    for name, features in feature_sets.items():
        model = refit_with_features(full_model, name, features)
        rows.append(
            {
                "feature_set": name,
                "features": ",".join(sorted(model.spec.features)),
                **model.scores,
            }
        )
    return create_report_df(spark, rows, _FEATURE_SET_SCHEMA)


def cross_validate_feature_sets(
    spark: SparkSession,
    folds: Sequence[Model],
    sets_by_fold: Sequence[Mapping[str, Iterable[str]]],
) -> DataFrame:
    """Cross-validate feature selection methods, returning one row per feature set and fold.

    ``sets_by_fold`` holds each fold's feature sets, selected without its held-out rows. ``stable_features`` lists the
    features a set has in every fold. The set with the lowest mean RMSE is marked ``chosen``, with ties broken by name.
    """
    names = sorted(sets_by_fold[0])
    refits = {
        name: [
            refit_with_features(model, name, sets[name])
            for model, sets in zip(folds, sets_by_fold)
        ]
        for name in names
    }
    errors = {
        name: [model.test_rmse for model in models] for name, models in refits.items()
    }
    best = _argmax_with_tolerance(
        {name: -np.mean(fold_errors) for name, fold_errors in errors.items()}
    )
    rows = []
    for name, models in refits.items():
        stable_features = ",".join(
            sorted(set.intersection(*(set(model.spec.features) for model in models)))
        )
        summary = (
            stable_features,
            np.mean(errors[name]),
            np.std(errors[name]),
            name == best,
        )
        for fold, model in enumerate(models):
            rows.append(
                (
                    name,
                    fold,
                    ",".join(sorted(model.spec.features)),
                    model.test.n,
                    model.test_rmse,
                    *summary,
                )
            )
    return create_report_df(spark, rows, _FOLD_SCHEMA)


def _compute_entry_t_values(
    moments: Moments, fit: Fit, candidates: Sequence[str]
) -> dict[str, float]:
    """Compute the t-statistic each candidate would have if added, using residuals against the current features."""
    if fit.df_resid < 2:
        return {}
    n_selected = len(fit.features)
    residuals = eliminate(
        moments.select([*fit.features, *candidates, fit.target]), n_selected
    ).left[:, n_selected:]
    has_residual = residuals.any(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        projections = residuals[:, -1] @ (
            residuals[:, :-1] / lengths(residuals[:, :-1])
        )
        t_values = projections * np.sqrt(
            (fit.df_resid - 1) / np.maximum(fit.ssr - projections**2, 0)
        )
    return {
        feature: float(t)
        for feature, t, is_independent in zip(candidates, t_values, has_residual)
        if is_independent and has_residual[-1]
    }


def _argmax_with_tolerance(scores: Mapping[str, float]) -> str | None:
    highest = max(
        (score for score in scores.values() if not math.isnan(score)), default=math.nan
    )
    return next(
        (
            name
            for name, score in scores.items()
            if math.isclose(score, highest, rel_tol=_TIE_TOLERANCE)
        ),
        None,
    )


def _exclude_feature(features: Sequence[str], excluded: str) -> list[str]:
    return [feature for feature in features if feature != excluded]
