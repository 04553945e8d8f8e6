"""Model training. All models and holdouts share one pass to compute band edges and one to compute moments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.model import SumAggregator, Model, ModelSpec
from tierfit.numerics.least_squares import Fit, least_squares
from tierfit.numerics.moments import Moments
from tierfit.operators.banding import Bands, learn_bands
from tierfit.operators.moments import compute_moments
from tierfit.operators.quantiles import QuantileRequest
from tierfit.operators.splits import TEST
from tierfit.operators.trials import Trial, run_trials
from tierfit.session import run_concurrently


@dataclass(frozen=True)
class Holdout:
    """The splits used to test a model, plus any other splits to exclude from training."""

    tested: tuple[str, ...]
    ignored: tuple[str, ...] = ()

    @property
    def unseen(self) -> tuple[str, ...]:
        """All splits excluded from training."""
        return self.tested + self.ignored


TEST_HOLDOUT = Holdout((TEST,))


class Design(NamedTuple):
    """A model spec with its learned bands, train and test moments, and least-squares fit for one holdout."""

    spec: ModelSpec
    bands: Mapping[str, Bands]
    train: Moments
    test: Moments
    fit: Fit | None

    @property
    def not_finite(self) -> list[str]:
        """The terms that are null, NaN or infinite in at least one row."""
        return sorted({*self.train.not_finite, *self.test.not_finite})

    def fitted(self) -> Model:
        """Return the least-squares model. Non-finite test values do not raise, but make the test errors NaN."""
        spec = self.spec
        spec.require_finite(sorted(self.train.not_finite))
        return Model(
            spec=spec,
            fit=self.fit,
            train=self.train,
            test=self.test,
            edges={term: bands.edges for term, bands in self.bands.items()},
            band_medians={term: bands.medians for term, bands in self.bands.items()},
        )


def fit_ols(
    train_df: DataFrame, features: Sequence[str], target: str, intercept: bool = True
) -> Fit:
    """Fit ordinary least squares on existing numeric columns, with an optional intercept."""
    return least_squares(
        compute_moments(train_df, [*features, target]), features, target, intercept
    )


def train_models(df: DataFrame, specs: Sequence[ModelSpec]) -> dict[str, Model]:
    """Fit each spec on the rows whose ``side`` is not ``test``, and evaluate it on the test rows."""
    return refit(df, specs, F.col("side"), [TEST_HOLDOUT])[TEST_HOLDOUT]


def train_model(df: DataFrame, spec: ModelSpec) -> Model:
    """Run ``train_models`` for a single spec."""
    return train_models(df, [spec])[spec.name]


def fit_on_all_rows(df: DataFrame, specs: Sequence[ModelSpec]) -> dict[str, Model]:
    """Fit each spec on the full dataset, with no holdout."""
    return refit(df, specs, F.lit(None), [Holdout(())])[Holdout(())]


def summarize_designs(df: DataFrame, specs: Sequence[ModelSpec]) -> list[Design]:
    """Return the intermediate designs of ``train_models``, for callers that expect non-finite terms."""
    return _build_designs(df, [(spec, TEST_HOLDOUT) for spec in specs], F.col("side"))


def refit(
    df: DataFrame, specs: Sequence[ModelSpec], part: Column, holdouts: Sequence[Holdout]
) -> dict[Holdout, dict[str, Model]]:
    """Fit every spec for each holdout, learning all model state without that holdout's excluded splits.

    ``part`` must be a low-cardinality column of split labels, which the holdouts reference as strings.
    """
    require_distinct_names(specs)
    trials = [
        (spec, holdout) for holdout in holdouts for spec in specs if not spec.steps
    ]
    designs = _build_designs(df, trials, part)
    models = {
        (holdout, spec.name): design.fitted()
        for (spec, holdout), design in zip(trials, designs)
    }

    custom_specs = [spec for spec in specs if spec.steps]
    for fitted in run_concurrently(
        df.sparkSession,
        *(
            partial(_fit_custom_steps, df, spec, part, holdouts)
            for spec in custom_specs
        ),
    ):
        models.update(
            ((holdout, model.name), model) for holdout, model in zip(holdouts, fitted)
        )
    return {
        holdout: {spec.name: models[holdout, spec.name] for spec in specs}
        for holdout in holdouts
    }


def require_distinct_names(specs: Sequence[ModelSpec]) -> None:
    """Raise ``ValueError`` on duplicate model names, since results are keyed by name."""
    if len({spec.name for spec in specs}) < len(specs):
        raise ValueError("Models that are trained together need different names")


def refit_with_features(model: Model, name: str, features: Iterable[str]) -> Model:
    """Refit the model on a subset of its terms without rescanning the data."""
    spec = model.spec.only(features, name)
    return replace(
        model,
        spec=spec,
        fit=least_squares(model.train, spec.features, spec.target, spec.intercept),
    )


def merge_models(model: Model, other: Model) -> Model:
    """Merge two models' moments and refit without rescanning the data. They must share a spec with no learned state."""
    if model.spec != other.spec or model.spec.has_state:
        raise ValueError(
            f"Model {model.name!r} cannot be updated without its earlier rows"
        )
    merged = replace(
        model, train=model.train + other.train, test=model.test + other.test
    )
    return refit_with_features(merged, model.name, model.spec.features)


def _build_designs(
    df: DataFrame, trials: Sequence[tuple[ModelSpec, Holdout]], part: Column
) -> list[Design]:
    """Build a design for each (spec, holdout) pair. Shared terms are computed only once."""
    bands = _learn_bands(df, trials, part)
    planned_trials = [
        Trial(
            spec.design(
                {term: term_bands.edges for term, term_bands in by_term.items()}
            ),
            spec.intercept,
            holdout.unseen,
            holdout.tested,
        )
        for (spec, holdout), by_term in zip(trials, bands)
    ]
    results = run_trials(df, planned_trials, part)
    return [
        Design(spec, by_term, *result)
        for (spec, _), by_term, result in zip(trials, bands, results)
    ]


def _learn_bands(
    df: DataFrame, trials: Sequence[tuple[ModelSpec, Holdout]], part: Column
) -> list[dict[str, Bands]]:
    """Learn the bands for every banded term in each trial."""
    trial_requests = [
        _build_quantile_requests(spec, holdout) for spec, holdout in trials
    ]
    all_requests = [
        request for by_term in trial_requests for request in by_term.values()
    ]
    if len({request.without for request in all_requests}) == 1:
        # A single holdout needs no per-split counts, so filtering up front leaves fewer counts to collect.
        df = _exclude_parts(df, part, all_requests[0].without)
        part = None
    bands_by_request = learn_bands(df, all_requests, part)
    return [
        {term: bands_by_request[request] for term, request in by_term.items()}
        for by_term in trial_requests
    ]


def _build_quantile_requests(
    spec: ModelSpec, holdout: Holdout
) -> dict[str, QuantileRequest]:
    banded_terms = [term for term in spec.engineered_terms if term.is_banded]
    return {
        term.name: QuantileRequest(term.source, term.bands, holdout.unseen)
        for term in banded_terms
    }


def _fit_custom_steps(
    df: DataFrame, spec: ModelSpec, part: Column, holdouts: Sequence[Holdout]
) -> list[Model]:
    """Fit one model per holdout. Each holdout's state adds separate feature columns, so all fits share one pass."""
    learn = spec.steps.learn
    exclusions = [holdout.unseen for holdout in holdouts]
    if isinstance(learn, SumAggregator):
        states = learn.without_each(df, part, exclusions)
    else:
        states = run_concurrently(
            df.sparkSession,
            *(partial(learn, _exclude_parts(df, part, parts)) for parts in exclusions),
        )
    holdout_specs = [
        replace(spec, name=f"{spec.name}_{idx}") for idx in range(len(holdouts))
    ]
    for holdout_spec, state in zip(holdout_specs, states):
        df = holdout_spec.engineer(df, state)
    designs = _build_designs(df, list(zip(holdout_specs, holdouts)), part)
    return [
        replace(design._replace(spec=spec).fitted(), state=state)
        for design, state in zip(designs, states)
    ]


def _exclude_parts(df: DataFrame, part: Column, names: Sequence[str]) -> DataFrame:
    return df.filter(~F.coalesce(part.cast("string").isin(list(names)), F.lit(False)))
