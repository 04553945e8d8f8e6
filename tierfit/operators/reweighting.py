"""Leave-one-group-out validation without a pass per group, for models whose custom steps only learn weights.

These models learn with ``SumAggregator`` and apply ``WeightedSums``. For any learned state, the design matrix is a
fixed component matrix times a small weight matrix. The task holding a group can therefore refit locally: it subtracts
the group's sums from the totals, runs the user's code on the remainder, and transforms both the group and total
cross-products with the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from tierfit.model import SumAggregator, Input, ModelSpec, Term, WeightedSums, raw_terms
from tierfit.numerics.groups import GroupBatch
from tierfit.numerics.least_squares import ROUNDING_TOLERANCE
from tierfit.numerics.moments import Moments, lengths
from tierfit.numerics.subtraction import MIN_REMAINING_FRACTION


def supports_reweighting(spec: ModelSpec) -> bool:
    """Return whether the model has custom steps whose learned state affects its terms only through weights."""
    if not (
        spec.steps
        and isinstance(spec.steps.learn, SumAggregator)
        and isinstance(spec.steps.apply, WeightedSums)
    ):
        return False
    return not spec.banded_terms and all(
        term.form == "raw" for term in spec.terms if _find_derived_column(spec, term)
    )


def get_fixed_inputs(spec: ModelSpec) -> dict[str, Input]:
    """Return the state-independent inputs keyed by formula: summed values, term components and the target."""
    components = (
        formula
        for term in _terms_and_target(spec)
        for formula in _get_component_formulas(spec, term)
    )
    return {
        formula: Input(formula)
        for formula in (*_get_sum_formulas(spec).values(), *components)
    }


@dataclass(frozen=True, eq=False)
class ReweightedDesign:
    """A model design that is refitted for each held-out group by reweighting its fixed inputs.

    ``columns`` indexes the shuffled columns, starting with the constant 1 of each record. ``origin`` is the offset
    subtracted from the inputs, and ``moments`` summarizes them over the full table.
    """

    spec: ModelSpec
    columns: list[int]
    origin: np.ndarray
    moments: Moments

    def errors(self, groups: GroupBatch) -> dict[str, pa.Array]:
        """Return each group's errors using the state and fit from all other groups; null if a full refit is needed."""
        batch = replace(groups, rows=groups.rows.take(self.columns, axis=1))
        bases, total_cross_products = self._orthonormal(self._weights(batch))
        return batch.held_out_errors(batch.times(bases), total_cross_products)

    def _states(self, batch: GroupBatch) -> Iterator[tuple[int, object]]:
        """Yield each group's index and the state learned without it, unless subtraction loses too much precision.

        A group is skipped only if it accounts for nearly all of a summed input's sum of squares, so at most one
        group is skipped per sum.
        """
        sum_formulas = _get_sum_formulas(self.spec)
        total = self.moments
        indices = [total.columns.index(formula) for formula in sum_formulas.values()]
        ones = batch.rows[:, :1]
        shifted = batch.rows[:, 1:][:, indices]
        origin = self.origin[indices]
        n_train = total.n - batch.n_records
        norms = lengths(total.uncentred_root)[indices]
        shifted_train_sums = total.n * (total.mean[indices] - origin) - np.add.reduceat(
            ones * shifted, batch.starts
        )
        train_sums = (np.outer(n_train, origin) + shifted_train_sums).tolist()
        fractions = np.add.reduceat(
            np.square((shifted + ones * origin) / np.where(norms > 0, norms, 1)),
            batch.starts,
        )
        for i in np.flatnonzero(
            (n_train > 0) & (fractions < 1 - MIN_REMAINING_FRACTION).all(axis=1)
        ).tolist():
            yield i, self.spec.steps.learn.finish(
                dict(zip(sum_formulas, train_sums[i]))
            )

    def _weights(self, batch: GroupBatch) -> np.ndarray:
        """Build each group's matrix mapping a row to the intercept, terms and target; NaN if it has no state."""
        spec = self.spec
        terms = _terms_and_target(self.spec)
        group_weights = {
            i: spec.steps.apply.weights(state) for i, state in self._states(batch)
        }
        valid_matrices = np.zeros(
            (len(group_weights), len(self.columns), 1 + len(terms))
        )
        for j, term in enumerate(terms if group_weights else (), 1):
            derived = _find_derived_column(spec, term)
            coeffs = (
                np.array(
                    [weights[derived] for weights in group_weights.values()], float
                ).T
                if derived
                else [1.0]
            )
            spec.require_finite([] if np.isfinite(coeffs).all() else [term.name])
            for component, weight in zip(
                _get_component_formulas(spec, term), coeffs, strict=True
            ):
                valid_matrices[
                    :, 1 + self.moments.columns.index(component), j
                ] += weight
        # Rows are shifted by the origin. An intercept absorbs the shift; without one, it must be added back.
        valid_matrices[:, 0] = (
            np.eye(1, 1 + len(terms))
            if spec.intercept
            else self.origin @ valid_matrices[:, 1:]
        )
        matrices = np.full((len(batch), *valid_matrices.shape[1:]), np.nan)
        matrices[list(group_weights)] = valid_matrices
        return matrices

    def _orthonormal(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Orthonormalize the terms over the full table and return the bases and the table's cross-products.

        Each group gets its own basis, so its fit stays accurate even when its state differs greatly from the others.
        """
        total = self.moments
        sqrt_n = math.sqrt(self.moments.n)
        factor = np.vstack(
            [
                sqrt_n * np.append(1, total.mean - self.origin),
                np.pad(total.root, [(0, 0), (1, 0)]),
            ]
        )
        input_norms = np.append(sqrt_n, lengths(total.uncentred_root))
        work = np.ascontiguousarray(
            np.concatenate([factor @ weights, weights], axis=1).T
        )
        residuals = work[:, : len(factor)]
        bases = work[:, len(factor) :]
        for j in range(len(work) - 1):
            norm = lengths(residuals[j])
            work[j] /= np.where(
                norm > ROUNDING_TOLERANCE * (input_norms @ np.abs(bases[j])),
                norm,
                np.inf,
            )
            work[j + 1 :] -= (
                work[j]
                * np.einsum("rg,krg->kg", residuals[j], residuals[j + 1 :])[:, None]
            )
        return bases.T, np.einsum("jrg,krg->gjk", residuals, residuals)


def _terms_and_target(spec: ModelSpec) -> tuple[Term, ...]:
    return *spec.terms, *raw_terms(spec.target)


def _find_derived_column(spec: ModelSpec, term: Term) -> str | None:
    """Find the custom-step column a term reads, ignoring case as Spark does. Always None for the target."""
    matches = (
        name for name in spec.steps.apply.parts if name.lower() == term.source.lower()
    )
    return next(matches, None) if term in spec.terms else None


def _get_component_formulas(spec: ModelSpec, term: Term) -> list[str]:
    derived = _find_derived_column(spec, term)
    return list(spec.steps.apply.parts[derived]) if derived else [term.formula()]


def _get_sum_formulas(spec: ModelSpec) -> dict[str, str]:
    """Return the formula for each sum, treating nulls as 0.

    Formulas that are also term components have no nulls, so they are left unwrapped and shuffled only once.
    """
    components = {
        formula
        for term in spec.terms
        for formula in _get_component_formulas(spec, term)
    }
    formulas = spec.steps.learn.values
    return {
        name: expr if expr in components else f"zeroifnull(double({expr}))"
        for name, expr in formulas.items()
    }
