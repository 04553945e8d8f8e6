"""Model specifications, feature engineering steps and trained models."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import alias_columns
from tierfit.functions import sql
from tierfit.functions.numeric import TRANSFORMS
from tierfit.functions.sql import ref
from tierfit.numerics.least_squares import INTERCEPT, Fit
from tierfit.numerics.moments import Moments

Edges = Mapping[str, Sequence[float]]
"""The ascending inner band edges of each banded term or column."""


class Input(NamedTuple):
    """A design matrix column defined by a SQL formula. Values are binned into band codes if ``edges`` is set."""

    formula: str
    edges: tuple[float, ...] | None = None


@dataclass(frozen=True)
class Term:
    """A model feature derived from a single source column.

    ``form`` is ``raw``, ``sqrt``, ``cbrt`` or ``log``; ``band`` to bin the source into ``bands``
    quantile bands; or ``flag`` for an indicator that is 1 where the source equals ``level``.
    """

    name: str
    source: str
    form: str = "raw"
    bands: int | None = None
    level: str | None = None

    def __post_init__(self) -> None:
        if self.form not in (*TRANSFORMS, "band", "flag"):
            raise ValueError(f"Term {self.name!r} has the unknown form {self.form!r}")
        if self.is_banded and (self.bands or 0) < 2:
            raise ValueError(f"Term {self.name!r} needs at least two bands")
        if self.form == "flag" and self.level is None:
            raise ValueError(f"Term {self.name!r} needs a level to flag")

    @property
    def is_banded(self) -> bool:
        """Whether the term needs band edges learned from the training data."""
        return self.form == "band"

    @property
    def answer(self) -> str:
        """The scoring request field for this term. Banded terms take a band instead of the raw value."""
        return f"{self.source}_band" if self.is_banded else self.source

    def formula(self, edges: Edges | None = None) -> str:
        """Return the SQL expression that computes the term as a double from its source column."""
        source = sql.name(self.source)
        if self.is_banded:
            return f"double({sql.band_code(source, self._own_edges(edges))})"
        if self.form == "flag":
            return f"double({source} <=> {sql.text(self.level)})"
        return f"{TRANSFORMS[self.form]}({source})"

    def as_input(self, edges: Edges | None = None) -> Input:
        """Convert the term to a design matrix column."""
        return (
            Input(sql.name(self.source), self._own_edges(edges))
            if self.is_banded
            else Input(self.formula())
        )

    def _own_edges(self, edges: Edges | None) -> tuple[float, ...]:
        if edges is None or self.name not in edges:
            raise ValueError(f"Term {self.name!r} needs band edges")
        return tuple(edges[self.name])


def raw_terms(*columns: str) -> tuple[Term, ...]:
    """Create an untransformed term for each column."""
    return tuple(Term(column, column) for column in columns)


def band_terms(columns: Iterable[str], bands: int = 10) -> tuple[Term, ...]:
    """Create a quantile-banded term for each column, named after the column."""
    return tuple(Term(column, column, "band", bands) for column in columns)


def flag_terms(column: str, levels: Iterable[str]) -> tuple[Term, ...]:
    """Create one indicator term per level, named like ``region_middle_east``."""
    return tuple(
        Term(f"{column}_{level}".lower().replace(" ", "_"), column, "flag", level=level)
        for level in levels
    )


@dataclass(frozen=True, eq=False)
class SumAggregator:
    """A ``learn`` step that sums the named ``values`` and passes the totals to ``finish`` to compute its state.

    Partial sums can be combined, so a single pass yields the states for any number of holdouts. Any other
    ``learn`` step is opaque and must be run separately for each holdout.
    """

    values: Mapping[str, str]
    finish: Callable[[dict[str, float]], Any]

    def __call__(self, train: DataFrame) -> Any:
        return self.without_each(train, F.lit(None), [()])[0]

    def without_each(
        self, df: DataFrame, group_col: Column, holdouts: Iterable[Sequence[str]]
    ) -> list:
        """Compute one state per holdout, excluding the rows in its groups. ``values`` are row-level SQL expressions."""
        sums = (
            F.zeroifnull(F.sum(F.expr(value).cast("double")))
            for value in self.values.values()
        )
        sums_by_group = df.groupBy(group_col.cast("string")).agg(*sums).collect()

        def sum_excluding(holdout: Sequence[str]) -> dict[str, float]:
            train_sums = [
                group_sums for name, *group_sums in sums_by_group if name not in holdout
            ]
            return {
                name: math.fsum(group_sums[i] for group_sums in train_sums)
                for i, name in enumerate(self.values)
            }

        return [self.finish(sum_excluding(holdout)) for holdout in holdouts]


@dataclass(frozen=True, eq=False)
class WeightedSums:
    """An ``apply`` step that computes each column as a weighted sum of its ``parts`` (row-level SQL expressions).

    ``weights`` maps the state to one weight per part of each column. This covers scaling, mean imputation, centred
    powers and products, and indices such as principal components. Combined with ``SumAggregator``, it allows any
    number of groups to be held out with one shuffle. Both functions then run on executors, so they must not use Spark.
    """

    parts: Mapping[str, Sequence[str]]
    weights: Callable[[Any], Mapping[str, Sequence[float]]]

    def __call__(self, df: DataFrame, state: Any) -> DataFrame:
        weights = self.weights(state)
        sums = {
            name: sql.linear_combination(
                0, weights[name], map("double({})".format, exprs)
            )
            for name, exprs in self.parts.items()
        }
        return df.withColumns({name: F.expr(formula) for name, formula in sums.items()})


@dataclass(frozen=True)
class CustomSteps:
    """User-defined feature engineering that runs before a model's terms are evaluated.

    ``learn`` receives only the training rows and returns arbitrary state. ``apply`` uses that state to
    add or replace columns, and must preserve the rows and all other columns. Its changes are visible
    only to this model's terms. Both may run concurrently for multiple holdouts.
    """

    learn: Callable[[DataFrame], Any]
    apply: Callable[[DataFrame, Any], DataFrame]


@dataclass(frozen=True)
class ModelSpec:
    """The definition of a linear model."""

    name: str
    terms: tuple[Term, ...]
    target: str
    intercept: bool = True
    steps: CustomSteps | None = None

    def __post_init__(self) -> None:
        name_counts = Counter([*self.features, self.target, INTERCEPT])
        if duplicates := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"Model {self.name!r} uses these names twice: {', '.join(duplicates)}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the terms."""
        return tuple(term.name for term in self.terms)

    @property
    def banded_terms(self) -> tuple[Term, ...]:
        """The terms that need band edges."""
        return tuple(term for term in self.terms if term.is_banded)

    @property
    def has_state(self) -> bool:
        """Whether the model learns any state besides its coefficients from the training data."""
        return bool(self.banded_terms or self.steps)

    @property
    def sources(self) -> tuple[str, ...]:
        """The distinct source columns that the terms are derived from."""
        return tuple(dict.fromkeys(term.source for term in self.terms))

    @property
    def answers(self) -> tuple[str, ...]:
        """The fields that a scoring request must provide for this model."""
        return tuple(dict.fromkeys(term.answer for term in self.terms))

    @property
    def engineered_terms(self) -> tuple[Term, ...]:
        """The terms, with their sources mapped to the column names in the output of ``engineer``."""
        if not self.steps:
            return self.terms
        return tuple(
            replace(term, source=f"_{self.name}_{term.source}") for term in self.terms
        )

    def engineer(self, df: DataFrame, state: Any) -> DataFrame:
        """Apply any custom steps and add the resulting source columns under model-specific names."""
        if not self.steps:
            return df
        engineered_cols = {
            engineered.source: ref(term.source)
            for term, engineered in zip(self.terms, self.engineered_terms)
        }
        transformed = self.steps.apply(
            df.drop(*engineered_cols).withColumn("_untouched", F.struct("*")), state
        )
        return transformed.select("_untouched.*", *alias_columns(engineered_cols))

    def columns(self, edges: Edges | None = None) -> dict[str, Column]:
        """Return each term's column expression by name, for use on the output of ``engineer``."""
        return {
            term.name: F.expr(term.formula(edges)) for term in self.engineered_terms
        }

    def design(self, edges: Edges | None = None) -> dict[str, Input]:
        """Return the design matrix columns by name: the terms followed by the target."""
        return {
            term.name: term.as_input(edges)
            for term in (*self.engineered_terms, *raw_terms(self.target))
        }

    def require_finite(self, non_finite_terms: Sequence[str]) -> None:
        """Raise if any terms had null, NaN or infinite values. Such rows are never dropped silently."""
        if non_finite_terms:
            raise ValueError(
                f"Model {self.name!r} meets null, NaN or infinite values in: {', '.join(non_finite_terms)}"
            )

    def only(self, features: Iterable[str], name: str | None = None) -> ModelSpec:
        """Return a copy with only the named terms, deduplicated and in the given order."""
        terms = {term.name: term for term in self.terms}
        return replace(
            self,
            name=name or self.name,
            terms=tuple(terms[feature] for feature in dict.fromkeys(features)),
        )


def custom_spec(
    name: str,
    features: Sequence[str],
    target: str,
    learn: Callable[[DataFrame], Any],
    apply: Callable[[DataFrame, Any], DataFrame],
    band_cols: Sequence[str] = (),
    bands: int = 10,
) -> ModelSpec:
    """Create a model spec with user-defined feature engineering. Features in ``band_cols`` are banded afterwards."""
    banded = {term.name: term for term in band_terms(band_cols, bands)}
    terms = tuple(banded.get(term.name, term) for term in raw_terms(*features))
    return ModelSpec(name, terms, target, steps=CustomSteps(learn, apply))


@dataclass(frozen=True, eq=False)
class Model:
    """A trained model, with summary statistics of its training and test sets.

    ``band_medians`` holds the median training value of each band, or NaN for an empty band.
    ``state`` is the state learned by the spec's custom steps.
    """

    spec: ModelSpec
    fit: Fit
    train: Moments
    test: Moments
    edges: Edges = field(default_factory=dict)
    band_medians: Mapping[str, Sequence[float]] = field(default_factory=dict)
    state: Any = None

    @property
    def name(self) -> str:
        """The name of the model spec."""
        return self.spec.name

    @property
    def train_rmse(self) -> float:
        """The root mean squared error on the training set."""
        return self.fit.rmse_on(self.train)

    @property
    def test_rmse(self) -> float:
        """The root mean squared error on the test set."""
        return self.fit.rmse_on(self.test)

    @property
    def scores(self) -> dict[str, float]:
        """Counts and evaluation metrics, keyed by their names in reports. R-squared is relative to the test mean."""
        return {
            "n_features": len(self.spec.terms),
            "n_train": self.train.n,
            "n_test": self.test.n,
            "train_rmse": self.train_rmse,
            "test_rmse": self.test_rmse,
            "test_r2": self.fit.r2_on(self.test),
        }

    @property
    def design(self) -> dict[str, Input]:
        """The design matrix columns, using the learned band edges."""
        return self.spec.design(self.edges)

    @property
    def formulas(self) -> list[str]:
        """The SQL expression for each term, using the learned band edges."""
        return [term.formula(self.edges) for term in self.spec.engineered_terms]

    def engineer(self, df: DataFrame) -> DataFrame:
        """Apply the spec's custom steps, if any, using the learned state."""
        return self.spec.engineer(df, self.state)

    def estimate(self, formulas: Sequence[str] | None = None) -> Column:
        """Return the prediction, computed from the source columns unless ``formulas`` overrides the terms."""
        return F.expr(
            sql.linear_combination(
                self.fit.constant,
                self.fit.slopes,
                self.formulas if formulas is None else formulas,
            )
        )

    def residual(self) -> Column:
        """Return the target minus the prediction."""
        return ref(self.spec.target) - self.estimate()


def apply_custom_steps(df: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Return ``df`` with the columns added by each model's custom steps."""
    for model in models:
        df = model.engineer(df)
    return df
