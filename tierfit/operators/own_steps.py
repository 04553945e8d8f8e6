"""Built-in custom steps. Each is fitted from sums and applies weights, so any number of groups can be held out."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from tierfit.functions import sql
from tierfit.model import SumAggregator, CustomSteps, WeightedSums

# A variance below this fraction of the mean square is treated as rounding error in a constant column.
_CONSTANT_TOLERANCE = 1e-12


def correlation_index(name: str, measures: Sequence[str], target: str) -> CustomSteps:
    """Build steps that add ``name``: the sum of the measures' z-scores, weighted by correlation with the target.

    This is the first partial least squares component. The state holds each measure's ``mean``, population standard
    ``deviation`` and ``correlation``. Constant measures get zero weight, and all three are 0 for empty input.
    """
    target_expr = f"double({sql.name(target)})"
    sum_exprs = {"n": "1"}
    for i, column in enumerate([target, *measures]):
        expr = f"double({sql.name(column)})"
        sum_exprs |= {
            f"sum_{i}": expr,
            f"squares_{i}": f"{expr} * {expr}",
            f"products_{i}": f"{expr} * {target_expr}",
        }
    terms = ["1", *(f"double({sql.name(measure)})" for measure in measures)]
    aggregator = SumAggregator(sum_exprs, partial(_index_state, tuple(measures)))
    return CustomSteps(
        aggregator,
        WeightedSums({name: terms}, partial(_index_weights, name, tuple(measures))),
    )


def mean_imputer(columns: Sequence[str]) -> CustomSteps:
    """Build steps that impute nulls, NaN and infinities with the mean of each column's finite values, or 0 if none.

    The state maps each column to its mean.
    """
    sum_exprs, terms = {}, {}
    for column in columns:
        is_finite = sql.is_finite(sql.name(column))
        terms[column] = [
            f"IF({is_finite}, double({sql.name(column)}), 0)",
            f"IF({is_finite}, 0, 1)",
        ]
        sum_exprs |= {
            f"sum_{column}": terms[column][0],
            f"n_{column}": f"IF({is_finite}, 1, 0)",
        }

    def compute_means(sums: Mapping[str, float]) -> dict[str, float]:
        return {
            column: sums[f"sum_{column}"] / max(sums[f"n_{column}"], 1)
            for column in terms
        }

    def compute_weights(state: Mapping[str, float]) -> dict[str, list[float]]:
        return {column: [1.0, mean] for column, mean in state.items()}

    return CustomSteps(
        SumAggregator(sum_exprs, compute_means), WeightedSums(terms, compute_weights)
    )


def _index_state(
    measures: Sequence[str], sums: Mapping[str, float]
) -> dict[str, dict[str, float]]:
    n = max(sums["n"], 1)

    def compute_mean_and_stddev(i: int) -> tuple[float, float]:
        mean = sums[f"sum_{i}"] / n
        mean_square = sums[f"squares_{i}"] / n
        variance = mean_square - mean * mean
        return mean, (
            math.sqrt(variance) if variance > _CONSTANT_TOLERANCE * mean_square else 0.0
        )

    (target_mean, target_stddev), state = compute_mean_and_stddev(0), {}
    for i, measure in enumerate(measures, 1):
        mean, stddev = compute_mean_and_stddev(i)
        covariance = sums[f"products_{i}"] / n - mean * target_mean
        scale = stddev * target_stddev
        state[measure] = {
            "mean": mean,
            "deviation": stddev,
            "correlation": covariance / scale if scale else 0.0,
        }
    return state


def _index_weights(
    name: str, measures: Sequence[str], state: Mapping[str, Mapping]
) -> dict[str, list[float]]:
    measure_stats = [state[measure] for measure in measures]
    slopes = [
        stats["correlation"] / stats["deviation"] if stats["deviation"] else 0.0
        for stats in measure_stats
    ]
    return {
        name: [
            -sum(slope * stats["mean"] for slope, stats in zip(slopes, measure_stats)),
            *slopes,
        ]
    }
