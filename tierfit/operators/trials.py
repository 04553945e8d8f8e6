"""Fit multiple designs across multiple holdouts in a single pass, each from its own small matrix factor.

No fit needs cross-products between terms of different designs, so each task factorizes only narrow bundles of designs
with shared columns and emits one summary per trial. Each trial's summaries are merged and solved on the executors.
The data collected to the driver scales with the sum of the designs' squared column counts, not with row or task count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tierfit.model import Input
from tierfit.numerics.least_squares import Fit, least_squares
from tierfit.numerics.moments import Moments
from tierfit.operators.moments import InputMatrix
from tierfit.operators.summaries import KeyedSummaries, aggregate_summaries

# Designs share a matrix factor as long as they have at most this many distinct columns in total.
BUNDLE_WIDTH = 40


class Trial(NamedTuple):
    """A design's named columns (target last), fitted without the ``unseen`` splits and evaluated on ``tested``."""

    inputs: Mapping[str, Input]
    intercept: bool
    unseen: Sequence[str]
    tested: Sequence[str]


class TrialResult(NamedTuple):
    """A trial's train and test moments and its fit, which is ``None`` if any training value is non-finite."""

    train: Moments
    test: Moments
    fit: Fit | None


def run_trials(
    df: DataFrame, trials: Sequence[Trial], part: Column
) -> list[TrialResult]:
    """Return each trial's result. ``part`` must hold low-cardinality split labels, which trials reference as strings."""
    if not trials:
        return []
    matrix = InputMatrix(column for trial in trials for column in trial.inputs.values())
    packed_results = aggregate_summaries(
        df.select(part.cast("string").alias("part"), matrix.numbers()),
        summarize=partial(_summarize_trials, matrix, trials, _bundle_trials(trials)),
        merge=lambda key, *summaries: _pack_moments(
            *(
                a + b
                for a, b in zip(
                    *(
                        _unpack_moments(trials[key], summary)[:2]
                        for summary in summaries
                    )
                )
            )
        ),
        finish=lambda key, total: _append_fit(trials[key], total),
    )
    for key, trial in enumerate(trials):
        if key not in packed_results:
            packed_results[key] = _append_fit(
                trial, _pack_moments(*[Moments.empty(trial.inputs)] * 2)
            )
    return [
        _unpack_trial_result(trial, packed_results[key])
        for key, trial in enumerate(trials)
    ]


class _TrialBundle(NamedTuple):
    inputs: dict[Input, None]
    keys: list[int]


def _bundle_trials(trials: Sequence[Trial]) -> list[_TrialBundle]:
    """Greedily assign each trial to the bundle needing the fewest new columns, or to a new one if none has capacity."""
    bundles = []
    for key, trial in enumerate(trials):
        trial_inputs = dict.fromkeys(trial.inputs.values())
        new_column_counts = [
            (len(trial_inputs.keys() - bundle.inputs.keys()), idx)
            for idx, bundle in enumerate(bundles)
        ]
        candidates = [
            (n_new, idx)
            for n_new, idx in new_column_counts
            if not n_new or len(bundles[idx].inputs) + n_new <= BUNDLE_WIDTH
        ]
        if not candidates:
            bundles.append(_TrialBundle({}, []))
        best_bundle = bundles[min(candidates)[1] if candidates else -1]
        best_bundle.inputs.update(trial_inputs)
        best_bundle.keys.append(key)
    return bundles


def _summarize_trials(
    matrix: InputMatrix,
    trials: Sequence[Trial],
    bundles: Sequence[_TrialBundle],
    batches: Iterable[pa.RecordBatch],
) -> KeyedSummaries:
    column_indices = [matrix.places(bundle.inputs) for bundle in bundles]
    bundle_moments = [
        defaultdict(partial(Moments.empty, bundle.inputs)) for bundle in bundles
    ]
    for batch in batches:
        values = matrix.values(batch)
        parts = batch["part"].dictionary_encode(null_encoding="encode")
        for code, part in enumerate(parts.dictionary.to_pylist()):
            part_values = values.compress(parts.indices.to_numpy() == code, axis=0)
            for bundle, indices, by_part in zip(
                bundles, column_indices, bundle_moments, strict=True
            ):
                by_part[part] += Moments.of(
                    bundle.inputs, matrix.columns(part_values, indices)
                )

    for bundle, by_part in zip(bundles, bundle_moments, strict=True):
        for key in bundle.keys if by_part else ():
            inputs, _, excluded_parts, test_parts = trials[key]
            train = (
                moments.select(inputs)
                for part, moments in by_part.items()
                if part not in excluded_parts
            )
            test = (
                moments.select(inputs)
                for part, moments in by_part.items()
                if part in test_parts
            )
            yield key, _pack_moments(
                sum(train, Moments.empty(inputs)), sum(test, Moments.empty(inputs))
            )


def _pack_moments(train: Moments, test: Moments) -> np.ndarray:
    arrays = [train.to_array(), test.to_array()]
    return np.concatenate([list(map(len, arrays)), *arrays])


def _unpack_moments(
    trial: Trial, packed: np.ndarray
) -> tuple[Moments, Moments, np.ndarray]:
    """Invert ``_pack_moments``, returning the train and test moments plus any appended values."""
    train, test, remainder = np.split(packed[2:], np.cumsum(packed[:2]).astype(int))
    return (
        Moments.from_array(trial.inputs, train),
        Moments.from_array(trial.inputs, test),
        remainder,
    )


def _append_fit(trial: Trial, packed: np.ndarray) -> np.ndarray:
    train, (*features, target) = _unpack_moments(trial, packed)[0], trial.inputs
    if train.not_finite:
        return packed
    fit = least_squares(train, features, target, trial.intercept)
    return np.concatenate(
        [
            packed,
            [fit.constant, fit.ssr, fit.sst],
            fit.slopes,
            fit.centre,
            fit.whitener.ravel(),
        ]
    )


def _unpack_trial_result(trial: Trial, packed: np.ndarray) -> TrialResult:
    (train, test, packed_fit), (*features, target) = (
        _unpack_moments(trial, packed),
        trial.inputs,
    )
    if not len(packed_fit):
        return TrialResult(train, test, None)
    (constant, ssr, sst), rows = packed_fit[:3].tolist(), packed_fit[3:].reshape(
        len(features) + 2, len(features)
    )
    fit = Fit(
        tuple(features),
        target,
        trial.intercept,
        train.n,
        constant,
        rows[0],
        rows[1],
        rows[2:],
        ssr,
        sst,
    )
    return TrialResult(train, test, fit)
