"""K-fold cross-validation of a model with a dummy variable per level, relearning the levels for each training split.

The data is scanned once, regardless of the number of folds and levels, and aggregated into *cells*: the means for one
(level, fold) pair. Refits differ only in the level means used to center the cells, which can be derived from the
level's other cells. The task holding a level's cells therefore computes their training and held-out contributions for
every refit and emits two small QR factors per fold. Per-level coefficients are never computed, stored or joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, create_report_df
from tierfit.model import Input, ModelSpec
from tierfit.numerics.arrays import as_lists, as_matrix, safe_divide
from tierfit.numerics.least_squares import least_squares
from tierfit.numerics.moments import Moments, lengths
from tierfit.operators.absorbed import to_level_rows, pooled_by_level
from tierfit.operators.moments import moments_by
from tierfit.session import run_concurrently

_SCHEMA = """fold int, n_fit bigint, n_held bigint, n_levels bigint, n_unseen bigint, rmse double,
    cv_mean double, cv_sd double"""

_Batches = Iterable[pa.RecordBatch]


def kfold_with_levels(
    df: DataFrame, spec: ModelSpec, category: str, k: int = 5
) -> DataFrame:
    """Cross-validate ``fit_with_levels``, returning the RMSE per ``fold`` with its mean and standard deviation.

    Each refit uses only the ``n_levels`` levels in its training data, with the first as the baseline. The ``n_unseen``
    held-out rows with any other level map to that baseline. Rows with a fold outside 0 to ``k - 1`` are ignored.
    The RMSE is null if the training or held-out set is empty. A null level or an undefined term raises an error.
    """
    rows_df = to_level_rows(
        df.filter(F.col("fold").between(0, k - 1)),
        spec,
        category,
        F.col("fold").cast("int"),
    )
    inputs = {name: Input(f"numbers[{i}]") for i, name in enumerate(spec.design())}
    aggregate_cells = partial(_pool_by_cell, len(inputs))
    schema = rows_df.schema.toNullable()
    partial_agg_df = rows_df.sortWithinPartitions("fold", "level").mapInArrow(
        aggregate_cells, schema
    )
    aggregated_df = frozen(
        partial_agg_df.repartition("level")
        .sortWithinPartitions("fold", "level")
        .mapInArrow(aggregate_cells, schema)
    )

    is_cell = F.col("n_train") > 0
    cells = F.collect_list(F.struct("fold", "n_train", "numbers")).alias("cells")
    moments_by_fold, levels = run_concurrently(
        df.sparkSession,
        partial(
            moments_by, aggregated_df, inputs.values(), F.when(~is_cell, F.col("fold"))
        ),
        partial(
            frozen,
            aggregated_df.filter(is_cell)
            .groupBy("level")
            .agg(cells, F.sum("n_train").alias("n_rows")),
        ),
    )
    cell_moments = moments_by_fold[None].select(inputs)
    fold_counts, baselines, has_null_level = _collect_fold_stats(levels, k, len(inputs))
    spec.require_finite(cell_moments.not_finite + [category] * has_null_level)

    factors_df = levels.select("cells").mapInArrow(
        partial(_between_cell_factors, baselines), "part int, numbers array<double>"
    )
    between_moments = moments_by(factors_df, inputs.values(), F.col("part"))
    within_factors = [moments_by_fold[str(fold)].uncentred_root for fold in range(k)]
    errors = []
    for fold, (n_train, n_test, *_) in enumerate(fold_counts):
        train_factor, test_factor = (
            between_moments[str(2 * fold + split)].uncentred_root for split in range(2)
        )
        root = np.vstack(
            [train_factor, *within_factors[:fold], *within_factors[fold + 1 :]]
        )
        fit = least_squares(
            Moments(cell_moments.columns, n_train, cell_moments.mean, root),
            spec.features,
            spec.target,
        )
        residuals = np.vstack([test_factor, within_factors[fold]]) @ np.append(
            -fit.slopes, 1.0
        )
        errors.append(
            safe_divide(float(lengths(residuals)), math.sqrt(n_test))
            if n_train
            else math.nan
        )
    cv_stats = float(np.mean(errors)), float(np.std(errors))
    return create_report_df(
        df.sparkSession,
        [(fold, *fold_counts[fold], errors[fold], *cv_stats) for fold in range(k)],
        _SCHEMA,
    )


def _pool_by_cell(width: int, batches: _Batches) -> Iterator[pa.RecordBatch]:
    """Apply ``pooled_by_level`` within each fold. The input must be sorted by fold, then by level."""

    def split_by_fold() -> _Batches:
        for batch in batches:
            boundaries = np.flatnonzero(np.diff(batch["fold"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for fold, fold_batches in groupby(split_by_fold(), lambda batch: batch["fold"][0]):
        for rows in pooled_by_level(
            width, (batch.drop_columns("fold") for batch in fold_batches)
        ):
            yield rows.append_column("fold", pa.repeat(fold, len(rows)))


def _collect_fold_stats(
    levels: DataFrame, k: int, width: int
) -> tuple[list[list[int]], np.ndarray, bool]:
    """Return each refit's counts and baseline level means, and whether any row has a null level.

    The counts are ``n_fit``, ``n_held``, ``n_levels`` and ``n_unseen``.
    """
    count_aggs, baseline_aggs = [], []
    for fold in range(k):
        n_test = f"zeroifnull(get(cells.n_train, int(array_position(cells.fold, {fold})) - 1))"
        is_seen = f"n_rows > {n_test}"
        count_exprs = (
            f"n_rows - {n_test}",
            n_test,
            f"int({is_seen})",
            f"IF({is_seen}, 0, n_rows)",
        )
        count_aggs.append(
            F.array(*(F.expr(f"zeroifnull(sum({expr}))") for expr in count_exprs))
        )
        baseline_aggs.append(F.expr(f"min_by(cells, level) FILTER (WHERE {is_seen})"))
    stats = levels.agg(
        F.array(*count_aggs), F.array(*baseline_aggs), F.count_if(F.isnull("level")) > 0
    ).toArrow()
    counts, means = _as_grid(stats[1][0].values, k, width)
    baselines = [np.add(*_level_means(counts, means, fold))[fold] for fold in range(k)]
    return stats[0][0].as_py(), np.array(baselines), stats[2][0].as_py()


def _between_cell_factors(
    baselines: np.ndarray, batches: _Batches
) -> Iterator[pa.RecordBatch]:
    """Yield QR factors of the cells after centering them on their level means.

    Part ``2 * fold`` holds a refit's training factor, and part ``2 * fold + 1`` its held-out factor.
    """
    k, width = baselines.shape
    for batch in batches:
        counts, means = _as_grid(batch["cells"], k, width)
        for fold, baseline in enumerate(baselines):
            origin, offset = _level_means(counts, means, fold)
            origin[counts[:, fold] == counts.sum(axis=1)] = baseline
            centered = (means - origin[:, None] - offset[:, None]) * np.sqrt(counts)[
                :, :, None
            ]
            for split, split_rows in enumerate(
                [
                    np.delete(centered, fold, axis=1).reshape(-1, width),
                    centered[:, fold],
                ]
            ):
                factor = as_lists(np.linalg.qr(split_rows, mode="r"))
                yield pa.record_batch(
                    {
                        "part": np.full(len(factor), 2 * fold + split, np.int32),
                        "numbers": factor,
                    }
                )


def _as_grid(cells: pa.ListArray, k: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return dense arrays of counts and means indexed by level and fold, with zeros for empty cells."""
    counts = np.zeros((len(cells), k))
    means = np.zeros((len(cells), k, width))
    flat_cells = cells.flatten()
    indices = (
        cells.value_parent_indices().to_numpy(),
        flat_cells.field("fold").to_numpy(),
    )
    counts[indices], means[indices] = flat_cells.field("n_train").to_numpy(), as_matrix(
        flat_cells.field("numbers"), width
    )
    return counts, means


def _level_means(
    counts: np.ndarray, means: np.ndarray, fold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's means excluding ``fold``, as a reference cell and an offset (exactly 0 for a constant term)."""
    weights = counts * (np.arange(counts.shape[1]) != fold)
    origin = means[np.arange(len(means)), weights.argmax(axis=1)]
    normalized_weights = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    return origin, np.einsum("lf,lfw->lw", normalized_weights, means - origin[:, None])
