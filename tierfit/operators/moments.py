"""Aggregations that reduce a table to the sufficient statistics for fitting a linear model.

Spark evaluates each row's inputs, and each task computes cross-products on its Arrow batches. As SQL aggregates,
the hundreds of cross-products of a wide design matrix would exceed the limits of whole-stage code generation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.functions import sql
from tierfit.model import Input, Model, apply_custom_steps
from tierfit.numerics.arrays import as_matrix, band_codes
from tierfit.numerics.least_squares import Fit
from tierfit.numerics.moments import Moments
from tierfit.numerics.pairwise import PairwiseMoments

# Maximum number of tasks that merge partial aggregates, so the collected result does not grow with the table.
MERGE_TASKS = 128

Summary = Moments | PairwiseMoments

_SUMMARY_SCHEMA = "part string, summary binary"


class InputMatrix:
    """Maps deduplicated inputs to the columns of a matrix.

    Spark evaluates each formula once and each task applies the bin edges. A column that is binned in several
    ways, as in k-fold cross-validation, is therefore transferred once and adds no generated code.
    """

    def __init__(self, inputs: Iterable[Input]) -> None:
        self.inputs = tuple(dict.fromkeys(inputs))
        self._places = {column: index for index, column in enumerate(self.inputs)}
        self._formulas = list(dict.fromkeys(formula for formula, _ in self.inputs))
        self._sources = [self._formulas.index(formula) for formula, _ in self.inputs]
        self._edges = {
            index: edges
            for index, (_, edges) in enumerate(self.inputs)
            if edges is not None
        }

    def numbers(self) -> Column:
        """Return the ``numbers`` array column that ``read`` expects."""
        return sql.double_array(self._formulas).alias("numbers")

    def places(self, inputs: Iterable[Input]) -> list[int]:
        """Return the matrix column indices of the given inputs."""
        return [self._places[column] for column in inputs]

    def read(self, batch: pa.RecordBatch) -> np.ndarray:
        """Convert an Arrow batch to the input matrix."""
        values = self.values(batch)
        return self.columns(values, range(len(self.inputs))) if self._edges else values

    def values(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a batch's formula values before binning."""
        return as_matrix(batch["numbers"], len(self._formulas))

    def columns(self, values: np.ndarray, indices: Sequence[int]) -> np.ndarray:
        """Build the matrix columns at ``indices`` from ``values``, binning them where required."""
        matrix = values.take(
            [self._sources[input_index] for input_index in indices], axis=1
        )
        for output_index, input_index in enumerate(indices):
            if input_index in self._edges:
                matrix[:, output_index] = band_codes(
                    matrix[:, output_index].copy(), self._edges[input_index]
                )
        return matrix


def moments_by(
    df: DataFrame, inputs: Iterable[Input], part: Column, kind: type[Summary] = Moments
) -> dict[str | None, Summary]:
    """Compute the moments of the inputs in a single pass, grouped by ``part``, such as a split or a fold.

    ``part`` must have low cardinality and is cast to string for the result keys. Missing groups yield empty moments.
    """
    matrix = InputMatrix(inputs)
    summaries_df = (
        df.select(part.cast("string").alias("part"), matrix.numbers())
        .mapInArrow(partial(_summarize_partition, kind, matrix), _SUMMARY_SCHEMA)
        .repartition(merge_task_id())
        .mapInArrow(partial(_merge_summaries, kind, matrix.inputs), _SUMMARY_SCHEMA)
    )
    return _sum_by_part(kind, matrix.inputs, summaries_df.collect())


def compute_moments(df: DataFrame, columns: Iterable[str]) -> Moments:
    """Compute the moments of the given columns over all rows."""
    inputs = {column: Input(sql.name(column)) for column in columns}
    return moments_by(df, inputs.values(), F.lit(None))[None].select(inputs)


def mean_over_rows(
    df: DataFrame,
    models: Sequence[Model],
    metric_fn: Callable[[Fit, np.ndarray], np.ndarray],
) -> list[float]:
    """Average a per-row metric over each model's design matrix in a single pass. Empty input yields NaN."""
    matrix = InputMatrix(column for model in models for column in model.design.values())
    fits = [(model.fit, matrix.places(model.design.values())) for model in models]

    def sum_metrics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix.read(batch)
            totals = [
                metric_fn(fit, rows.take(indices, axis=1)).sum()
                for fit, indices in fits
            ]
            yield pa.record_batch(
                {
                    "model_no": range(len(fits)),
                    "n": [len(rows)] * len(fits),
                    "total": totals,
                }
            )

    totals_df = (
        apply_custom_steps(df, models)
        .select(matrix.numbers())
        .mapInArrow(sum_metrics, "model_no long, n long, total double")
    )
    means = dict(
        totals_df.groupBy("model_no").agg(F.sum("total") / F.sum("n")).collect()
    )
    return [means.get(model_index, math.nan) for model_index in range(len(models))]


def merge_task_id() -> Column:
    """Return the ID of the merge task that receives the current partition's summary."""
    return F.spark_partition_id() % MERGE_TASKS


def _summarize_partition(
    kind: type[Summary], matrix: InputMatrix, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(partial(kind.empty, matrix.inputs))
    for batch in batches:
        rows = matrix.read(batch)
        parts = batch["part"].dictionary_encode(null_encoding="encode")
        codes = parts.indices.to_numpy()
        for code, part in enumerate(parts.dictionary.to_pylist()):
            totals[part] += kind.of(matrix.inputs, rows.compress(codes == code, axis=0))
    yield _as_batch(totals)


def _merge_summaries(
    kind: type[Summary], inputs: Sequence[Input], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summaries = (summary.values() for batch in batches for summary in batch.to_pylist())
    yield _as_batch(_sum_by_part(kind, inputs, summaries))


def _sum_by_part(
    kind: type[Summary], inputs: Sequence[Input], summaries: Iterable
) -> dict[str | None, Summary]:
    totals = defaultdict(partial(kind.empty, inputs))
    for part, serialized in summaries:
        totals[part] += kind.from_array(inputs, np.frombuffer(serialized))
    return totals


def _as_batch(totals: dict[str | None, Summary]) -> pa.RecordBatch:
    serialized = [total.to_array().tobytes() for total in totals.values()]
    return pa.record_batch(
        {
            "part": pa.array(list(totals), pa.string()),
            "summary": pa.array(serialized, pa.binary()),
        }
    )
