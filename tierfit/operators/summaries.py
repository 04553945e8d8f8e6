"""Aggregate mergeable summaries by key: each task computes partial summaries, which are merged on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt buckets per key for pre-aggregation, used only when the shuffle partition count exceeds this value.
MERGE_LOTS = 256

KeyedSummaries = Iterable[tuple[int, np.ndarray]]

_SUMMARY_SCHEMA = "key bigint, summary binary"


def aggregate_summaries(
    df: DataFrame,
    summarize: Callable[[Iterable[pa.RecordBatch]], KeyedSummaries],
    merge: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[int, np.ndarray], np.ndarray],
) -> dict[int, np.ndarray]:
    """Compute one array of doubles per key in a single pass, collecting only those arrays regardless of task count.

    ``summarize`` computes partial summaries from a task's batches, ``merge`` combines two summaries with the same key,
    and ``finish`` converts a key's merged summary to its final result. All three run on the executors.
    """

    def merge_by_key(batches: Iterable[pa.RecordBatch]) -> KeyedSummaries:
        merged = {}
        for key, payload in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            merged[key] = (
                merge(key, merged[key], np.frombuffer(payload))
                if key in merged
                else np.frombuffer(payload)
            )
        return merged.items()

    def finalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _serialize_summaries(
            (key, finish(key, total)) for key, total in merge_by_key(batches)
        )

    summaries_df = df.mapInArrow(
        lambda batches: _serialize_summaries(summarize(batches)), _SUMMARY_SCHEMA
    )
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MERGE_LOTS:
        salted_df = summaries_df.repartition("key", F.spark_partition_id() % MERGE_LOTS)
        summaries_df = salted_df.mapInArrow(
            lambda batches: _serialize_summaries(merge_by_key(batches)), _SUMMARY_SCHEMA
        )
    results_df = summaries_df.repartition("key").mapInArrow(
        finalize_partition, _SUMMARY_SCHEMA
    )
    return {key: np.frombuffer(payload) for key, payload in results_df.collect()}


def _serialize_summaries(summaries: KeyedSummaries) -> Iterator[pa.RecordBatch]:
    if serialized := {key: summary.tobytes() for key, summary in summaries}:
        yield pa.record_batch(
            {"key": list(serialized), "summary": list(serialized.values())}
        )
