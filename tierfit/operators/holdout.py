"""Leave-one-group-out cross-validation: measure a model's error on groups excluded from training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, project, create_report_df, union_all
from tierfit.functions.sql import ref
from tierfit.model import ModelSpec
from tierfit.numerics.groups import GroupBatch, iter_complete_groups
from tierfit.numerics.least_squares import least_squares
from tierfit.numerics.moments import Moments
from tierfit.numerics.subtraction import Basis
from tierfit.operators.banded_holdout import banded_group_errors, group_errors_schema
from tierfit.operators.moments import InputMatrix
from tierfit.operators.quantiles import column_ranges
from tierfit.operators.reweighting import (
    ReweightedDesign,
    get_fixed_inputs,
    supports_reweighting,
)
from tierfit.operators.training import Holdout, refit, require_distinct_names
from tierfit.operators.trials import Trial, run_trials
from tierfit.session import resolve_output_dir, run_concurrently

# Maximum number of full refits that share the same passes over the data.
_REFITS_AT_ONCE = 32


class HoldoutSummary(NamedTuple):
    """A model's errors on held-out groups. Mean and median weight groups equally; pooled RMSE weights records equally."""

    mean_rmse: float | None
    median_rmse: float | None
    pooled_rmse: float | None
    n_under: int
    n_groups: int


class _StatelessModel(NamedTuple):
    """A model's column indices in the shuffled matrix, its basis, and the full-table cross-products in that basis."""

    columns: list[int]
    basis: Basis
    products: np.ndarray

    @classmethod
    def of(
        cls, spec: ModelSpec, columns: list[int], origin: np.ndarray, moments: Moments
    ) -> _StatelessModel:
        fit = least_squares(moments, spec.features, spec.target, spec.intercept)
        products = np.diag(
            [fit.n * spec.intercept, *(np.diag(fit.whitener) != 0), fit.ssr]
        )
        return cls(columns, Basis.of(fit, origin), products)

    def errors(self, groups: GroupBatch) -> dict[str, pa.Array]:
        return groups.held_out_errors(
            groups.rows.take(self.columns, axis=1) @ self.basis.matrix, self.products
        )


def leave_one_group_out(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    group: str,
    totals: Mapping[str, Moments] | None = None,
) -> DataFrame:
    """Return ``n_records``, ``rmse`` and ``mean_error`` per ``model`` and group, training on all other groups.

    Results match full refits, with band edges and custom step state relearned. Provide ``totals`` to skip a pass
    when each model's moments over all rows are already known.

    Custom steps that fit with ``SumAggregator`` and apply ``WeightedSums`` take two passes for any number of groups,
    unless the model has bands or transforms their output. Other steps recompute the features of every row for each
    group, so use them only with few groups. Those refits share passes in batches of 32, and their errors are
    persisted as a table in the shared directory.
    """
    require_distinct_names(specs)
    subtraction_specs = [
        spec for spec in specs if not spec.has_state or supports_reweighting(spec)
    ]
    error_dfs = (
        [_errors_by_subtraction(df, subtraction_specs, group, totals)]
        if subtraction_specs
        else []
    )
    if banded_specs := [spec for spec in specs if spec.banded_terms and not spec.steps]:
        error_dfs.append(
            banded_group_errors(
                df,
                banded_specs,
                group,
                lambda sizes: _by_refitting(df, banded_specs, group, sizes),
            )
        )
    error_dfs = (
        [_refit_unsolved_groups(union_all(error_dfs), df, specs, group)]
        if error_dfs
        else []
    )
    error_dfs += [
        _refit_all_groups(df, spec, group)
        for spec in specs
        if spec.steps and spec not in subtraction_specs
    ]
    return union_all(error_dfs).withColumnRenamed("key", group)


def group_holdout_summary(
    group_errors_df: DataFrame, rmse_threshold: float = 1.0
) -> DataFrame:
    """Summarize one model's group errors in one row: mean, median and pooled RMSE, and groups below ``rmse_threshold``."""
    summaries = holdout_summaries(
        group_errors_df.withColumn("model", F.lit("only")), ["only"], rmse_threshold
    )
    schema = "mean_rmse double, median_rmse double, pooled_rmse double, n_under bigint, n_groups bigint"
    return create_report_df(group_errors_df.sparkSession, summaries.values(), schema)


def holdout_summaries(
    group_errors_df: DataFrame, models: Sequence[str], rmse_threshold: float = 1.0
) -> dict[str, HoldoutSummary]:
    """Compute the ``group_holdout_summary`` metrics for several models at once.

    ``group_errors_df`` is read several times, which is cheap for the checkpointed result of ``leave_one_group_out``.
    """
    rmse = F.col("rmse")
    metrics_df = group_errors_df.groupBy("model").agg(
        F.avg(rmse), pooled_rmse(), F.count_if(rmse < rmse_threshold), F.count("*")
    )
    rmse_df = project(
        group_errors_df,
        [],
        {str(i): F.when(F.col("model") == name, rmse) for i, name in enumerate(models)},
    )
    compute_medians = partial(column_ranges, rmse_df, rmse_df.columns)
    rows, ranges = run_concurrently(
        group_errors_df.sparkSession, metrics_df.collect, compute_medians
    )
    summaries = dict.fromkeys(models, HoldoutSummary(None, None, None, 0, 0))
    for name, mean, *rest in rows:
        summaries[name] = HoldoutSummary(
            mean, ranges[str(models.index(name))].median, *rest
        )
    return summaries


def pooled_rmse() -> Column:
    """Return an aggregate expression that combines per-group errors into the RMSE over all their records."""
    return F.sqrt(
        F.try_divide(F.sum(F.col("n_records") * F.col("rmse") ** 2), F.sum("n_records"))
    )


def _errors_by_subtraction(
    df: DataFrame,
    specs: Sequence[ModelSpec],
    group: str,
    totals: Mapping[str, Moments] | None,
) -> DataFrame:
    """Subtract each group's cross-products from the full-table totals and solve within the group's task.

    This takes one shuffle. As in a map-side partial aggregation, each task first compresses its part of a large
    group to a few rows, so the raw rows of a skewed group are never shuffled to a single task.
    """
    inputs = {
        spec: get_fixed_inputs(spec) if spec.steps else spec.design() for spec in specs
    }
    moments = {
        spec: totals[spec.name].select(list(inputs[spec]))
        for spec in specs
        if totals and not spec.steps
    }
    pending_trials = {
        spec: Trial(inputs[spec], spec.intercept, (), ())
        for spec in specs
        if spec not in moments
    }
    for spec, result in zip(
        pending_trials, run_trials(df, list(pending_trials.values()), F.lit(None))
    ):
        spec.require_finite(sorted(result.train.not_finite))
        moments[spec] = result.train

    matrix = InputMatrix(
        column for spec_inputs in inputs.values() for column in spec_inputs.values()
    )
    column_indices = {
        spec: matrix.places(spec_inputs.values())
        for spec, spec_inputs in inputs.items()
    }
    origin, models = np.zeros(len(matrix.inputs)), {}
    for spec, indices in column_indices.items():
        origin[indices] = moments[spec].mean
    for spec, indices in column_indices.items():
        solver = ReweightedDesign if spec.steps else _StatelessModel.of
        models[spec.name] = solver(
            spec, [0, *(1 + index for index in indices)], origin[indices], moments[spec]
        )

    return (
        df.select(ref(group).alias("key"), matrix.numbers())
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_condense_groups, matrix, origin),
            f"key {dict(df.dtypes)[group]}, n_records bigint, block binary",
        )
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            partial(_score_groups, 1 + len(origin), models),
            group_errors_schema(df, group),
        )
    )


def _condense_groups(
    matrix: InputMatrix, origin: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_group_batch(batch: pa.RecordBatch) -> GroupBatch:
        return GroupBatch.of_records(
            batch["key"],
            np.column_stack([np.ones(len(batch)), matrix.read(batch) - origin]),
        )

    for groups in iter_complete_groups(
        map(to_group_batch, batches), GroupBatch.condensed
    ):
        yield groups.condensed().packed()


def _score_groups(
    width: int,
    models: Mapping[str, _StatelessModel | ReweightedDesign],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for groups in iter_complete_groups(
        (GroupBatch.unpacked(batch, width) for batch in batches), GroupBatch.condensed
    ):
        for chunk in groups.in_stacks():
            for name, model in models.items():
                yield pa.record_batch(
                    {"model": pa.repeat(name, len(chunk)), **model.errors(chunk)}
                )


def _refit_unsolved_groups(
    errors_df: DataFrame, df: DataFrame, specs: Sequence[ModelSpec], group: str
) -> DataFrame:
    """Fall back to full refits for groups whose errors are null because they alone determine a term or sum.

    Most tables have no such groups. A model's leverages sum to its number of inputs, which bounds how many it can have.
    Models with the same unsolved groups share passes over the data.
    """
    errors_df = frozen(errors_df)
    unsolved_by_model = defaultdict(set)
    specs_by_groups = defaultdict(list)
    unsolved_df = errors_df.filter(F.isnull("rmse")).select("model", "key", "n_records")
    for model, *key_and_count in unsolved_df.collect():
        unsolved_by_model[model].add(tuple(key_and_count))
    if unsolved_by_model and errors_df.count() == len(unsolved_by_model):
        # Holding out the only group leaves no training rows.
        return errors_df
    for spec in specs:
        if spec.name in unsolved_by_model:
            specs_by_groups[frozenset(unsolved_by_model[spec.name])].append(spec)
    refits = (
        partial(_by_refitting, df, refit_specs, group, sizes)
        for sizes, refit_specs in specs_by_groups.items()
    )
    return union_all(
        [
            errors_df.filter(F.isnotnull("rmse")),
            *run_concurrently(df.sparkSession, *refits),
        ]
    )


def _refit_all_groups(df: DataFrame, spec: ModelSpec, group: str) -> DataFrame:
    """Run a full refit for every group, appending each batch's errors to a new table to bound memory use."""
    spark = df.sparkSession
    schema = group_errors_schema(df, group)
    n_records = df.count()
    path = resolve_output_dir(spark, "group_errors")
    for batch in batched(
        df.groupBy(ref(group)).count().toLocalIterator(), _REFITS_AT_ONCE
    ):
        # Never fit custom steps on an empty training set.
        is_only_group = batch[0][1] == n_records
        null_error_rows = [(spec.name, *batch[0], None, None)]
        errors_df = (
            create_report_df(spark, null_error_rows, schema)
            if is_only_group
            else _by_refitting(df, [spec], group, batch)
        )
        errors_df.coalesce(1).write.mode("append").parquet(path)
    return (
        spark.read.schema(schema).parquet(path)
        if n_records
        else create_report_df(spark, [], schema)
    )


def _by_refitting(
    df: DataFrame, specs: Sequence[ModelSpec], group: str, sizes: Iterable[tuple]
) -> DataFrame:
    """Compute holdout errors by fully refitting each model for each (group key, record count) pair in ``sizes``."""
    errors, key_type = [], df.schema[group].dataType
    for batch in batched(sizes, _REFITS_AT_ONCE):
        group_predicates = [
            ref(group).eqNullSafe(F.lit(key).cast(key_type)) for key, _ in batch
        ]
        holdouts = [Holdout((str(position),)) for position in range(1, len(batch) + 1)]
        models = refit(
            df, specs, F.array_position(F.array(*group_predicates), True), holdouts
        )
        for key_and_count, holdout in zip(batch, holdouts):
            for name, model in models[holdout].items():
                errors.append(
                    (
                        name,
                        *key_and_count,
                        model.test_rmse,
                        model.fit.mean_error(model.test),
                    )
                )
    return create_report_df(df.sparkSession, errors, group_errors_schema(df, group))
