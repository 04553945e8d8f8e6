"""Substring deduplication: remove passages that occur in an earlier document, using level-wise doubling.

A window can repeat only if all of its sub-windows do. Each window is therefore first represented by a short
*anchor*: the sub-window with the minimum hash, which adjacent windows usually share (winnowing;
Schleimer et al., 2003). At each level, only the anchors that repeat are doubled in length and compared again,
until no candidates remain.

Consecutive windows with the same anchor are grouped into one row, a *run*. At each level a run is either

- *repeated*: its word sequence matches a run in an earlier document, so its windows are marked for removal;
- a *candidate*: another unresolved run has the same anchor, so the anchor is doubled; or
- pruned, because nothing else can match it.

Once an anchor spans the whole window, every run is either repeated or pruned. Most text is pruned at the
first level, which shuffles roughly one narrow row per twenty words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StringType

from tierfit.functions.sql import ref
from tierfit.llm.relations import unique_column_name
from tierfit.llm.texts import (
    TokenizedTexts,
    slice_batches,
    ranges,
    make_text_udf,
    xxh64,
)

# Each row holds all runs with the same words in one text. A run covers the windows starting in ``[first, stop)``.
_RUNS_SCHEMA = (
    "doc_id bigint, row_hash int, anchor_hash bigint, run_hash bigint, repeated boolean, candidate boolean, "
    "places array<struct<first: int, stop: int, anchor: int>>"
)
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"
_POSITION_FIELDS = ["first", "stop", "anchor"]
_PLAIN_TYPES = (BooleanType, DatetimeType, NumericType, StringType)
_RUN_BATCH_SIZE = 1 << 18
# Odd multipliers for two independent polynomial hashes.
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xC2B2AE3D27D4EB4B


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_length: int = 13
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the half-open ranges of removed word
    positions. Windows are matched against the original input. Whitespace between retained words is preserved.
    ``first_length`` is the initial anchor length and only affects performance. Word sequences are compared
    using two 64-bit hashes.

    A null text stays null and has no words, a text shorter than the window is unchanged, and a fully duplicated
    text becomes empty. Repeats within a document or between rows with the same id are kept. A row with a null id
    is unchanged and causes no removals. Texts of any length are searched in full. Other columns pass through,
    unless their names collide with the three added columns. Empty input produces empty output.
    """
    if window < 1 or first_length < 1:
        raise ValueError("window and first_length must be positive")
    doc_id, result = F.col("doc_id").cast("bigint"), F.col(
        result_name := unique_column_name(docs, "_found")
    )
    # Distinguishes rows that share an id. Hashing all scalar columns also makes each level's join require the
    # same columns as the final join, so they can all reuse one shuffle of the documents.
    row_hash = F.hash(
        *(
            ref(field.name)
            for field in docs.schema
            if isinstance(field.dataType, _PLAIN_TYPES)
        )
    )

    def find_matching_runs(
        texts: DataFrame, runs_of: Callable, length: int
    ) -> DataFrame:
        compare = partial(
            _compare_within_partition, runs_of=runs_of, window=window, length=length
        )
        # The map-side combine depends on row order, so sort to keep task retries deterministic.
        ordered = texts.sortWithinPartitions("doc_id", "row_hash")
        return _compare_across_partitions(
            ordered.mapInArrow(compare, _RUNS_SCHEMA)
        ).select(F.struct("*").alias(result_name))

    def join_with_docs(runs: DataFrame, how: str) -> DataFrame:
        # Null-safe join keys avoid pushing a not-null filter down to the scan, which would prevent shuffle reuse.
        return docs.join(
            runs, doc_id.eqNullSafe(result.doc_id) & (row_hash == result.row_hash), how
        )

    length, docs_with_id = min(first_length, window), docs.filter(
        F.col("doc_id").isNotNull()
    )
    runs = find_matching_runs(
        docs_with_id.select(doc_id, row_hash.alias("row_hash"), "text"),
        _Windows.first_runs,
        length,
    )
    while length < window:
        candidate_text = F.when(result.has_candidates, F.col("text")).alias("text")
        runs = find_matching_runs(
            join_with_docs(runs, "inner").select(f"{result_name}.*", candidate_text),
            _Windows.doubled_runs,
            length,
        )
        length = min(2 * length, window)

    removal = make_text_udf(
        partial(_remove_repeated_runs, window=window), _REMOVAL_SCHEMA
    )(F.col("text"), result.runs)
    output_columns = {
        field: result[field] for field in ("n_words", "n_removed", "removed_spans")
    }
    output_columns["text"] = F.coalesce(result.text, F.col("text"))
    return (
        join_with_docs(runs, "left")
        .withColumn(result_name, removal)
        .withColumns(output_columns)
        .drop(result_name)
    )


@dataclass(frozen=True)
class _Windows:
    """Sliding windows of ``window`` words over a slice of documents. Positions index the slice's flattened words."""

    docs: pa.RecordBatch
    window: int

    @cached_property
    def words(self) -> TokenizedTexts:
        return TokenizedTexts.of(self.docs["text"])

    @cached_property
    def hashes(self) -> np.ndarray:
        vocabulary, token_ids = self.words.vocabulary()
        return xxh64(vocabulary, 0)[token_ids]

    def first_runs(self, length: int) -> list[pa.RecordBatch]:
        """Build the initial runs, anchoring each window at its leftmost minimum-hash sub-window of ``length`` words."""
        positions = np.arange(max(len(self.hashes) - length + 1, 0))
        minimizers = (
            _sequence_hashes(self.hashes, positions, length, _ANCHOR_BASE) >> 32 << 32
            | positions
        )
        n_covered = 1
        n_subwindows = self.window - length + 1
        while n_covered < n_subwindows:
            step = min(n_covered, n_subwindows - n_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            n_covered = n_covered + step
        starts = self.words.window_starts(self.window)
        return [self._runs(starts, minimizers[starts] & 0xFFFFFFFF, length)]

    def doubled_runs(self, length: int) -> list[pa.RecordBatch]:
        """Double the ``length`` of candidate anchors, up to the window size, and carry repeated runs forward."""
        doc_idx, first, stop, anchor, repeated = _flatten_runs(self.docs["runs"])
        doc_offsets = self.words.offsets[doc_idx]
        sizes = np.where(repeated, 0, stop - first)
        starts = ranges(doc_offsets + first, sizes)
        anchors = np.repeat(doc_offsets + anchor, sizes)
        new_length = min(2 * length, self.window)
        # Extend right if the anchor still fits in its window, otherwise left. Identical windows extend the same way.
        left_extended = np.maximum(anchors + length - new_length, starts)
        anchors = np.where(
            anchors + new_length <= starts + self.window, anchors, left_extended
        )

        doc_idx, first, stop = _merge_ranges(
            doc_idx[repeated], first[repeated], stop[repeated]
        )
        doc_ids = self.docs["doc_id"].to_numpy()[doc_idx]
        return [
            self._runs(starts, anchors, new_length),
            self._rows(doc_idx, (first, stop, first), (doc_ids, doc_ids), True),
        ]

    def _runs(
        self, starts: np.ndarray, anchors: np.ndarray, length: int
    ) -> pa.RecordBatch:
        """Return one row per group of consecutive windows at ``starts`` that share an anchor of ``length`` words."""
        run_offsets = np.flatnonzero(_changes(anchors, starts - np.arange(len(starts))))
        first = starts[run_offsets]
        anchors = anchors[run_offsets]
        sizes = np.diff(run_offsets, append=len(starts))
        anchor_hash = _sequence_hashes(self.hashes, anchors, length, _ANCHOR_BASE)
        run_hash = _sequence_hashes(
            self.hashes.byteswap(), first, sizes + self.window - 1, _RUN_BASE
        )
        doc_idx = self.words.owners[first]
        positions = (
            np.stack([first, first + sizes, anchors]) - self.words.offsets[doc_idx]
        )
        return self._rows(doc_idx, tuple(positions), (anchor_hash, run_hash), False)

    def _rows(
        self, doc_idx: np.ndarray, positions: tuple, hashes: tuple, repeated: bool
    ) -> pa.RecordBatch:
        columns = {
            name: self.docs[name].take(doc_idx) for name in ("doc_id", "row_hash")
        }
        columns.update(
            zip(_POSITION_FIELDS, np.array(positions, np.int32), strict=True)
        )
        columns.update(zip(("anchor_hash", "run_hash"), hashes, strict=True))
        return pa.record_batch(columns | {"repeated": np.full(len(doc_idx), repeated)})


def _compare_within_partition(
    batches: Iterator[pa.RecordBatch], runs_of: Callable, window: int, length: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for docs in slice_batches(batches):
        buffer += runs_of(_Windows(docs, window), length)
        if sum(map(len, buffer)) >= _RUN_BATCH_SIZE:
            yield from _combine_runs(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield from _combine_runs(buffer)


def _combine_runs(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Classify the runs that can be resolved within one task, acting as a map-side combiner.

    Only the first row for each anchor is compared with rows from other tasks. The rest are already marked as
    repeated or candidates and are shuffled by document id instead. This avoids hot keys, even when a passage
    appears in a third of the corpus or repeats many times within one text.
    """
    table = pa.Table.from_batches(batches)
    group_keys = ("row_hash", "doc_id", "run_hash", "anchor_hash")
    order = np.lexsort([table[name].to_numpy() for name in group_keys])
    group_starts = np.flatnonzero(
        _changes(*(table[name].to_numpy()[order] for name in group_keys))
    )
    rows = {
        name: table[name].to_numpy()[order[group_starts]]
        for name in table.column_names
        if name not in _POSITION_FIELDS
    }

    doc_id = rows["doc_id"]
    is_new_anchor = _changes(rows["anchor_hash"])
    is_new_run = _changes(rows["anchor_hash"], rows["run_hash"])
    anchor_idx = np.cumsum(is_new_anchor) - 1
    rows["repeated"] |= doc_id > doc_id[is_new_run][np.cumsum(is_new_run) - 1]
    differs_from_first = rows["run_hash"] != rows["run_hash"][is_new_anchor][anchor_idx]
    rows["candidate"] = (np.bincount(anchor_idx, differs_from_first) > 0)[
        anchor_idx
    ] & ~rows["repeated"]
    for name in ("anchor_hash", "run_hash"):
        rows[name] = np.where(differs_from_first | rows["repeated"], doc_id, rows[name])

    positions = (
        table.select(_POSITION_FIELDS).take(order).to_struct_array().combine_chunks()
    )
    rows["places"] = pa.ListArray.from_arrays(
        np.append(group_starts, len(order)), positions
    )
    # Keep each document's rows adjacent for better compression.
    return pa.table(rows).take(np.argsort(order[group_starts])).to_batches(1 << 15)


def _compare_across_partitions(runs: DataFrame) -> DataFrame:
    """Collect the repeated and candidate ``runs`` into one row per document, with at most one run per word."""
    by_anchor = Window.partitionBy("anchor_hash")
    by_run = Window.partitionBy("anchor_hash", "run_hash")
    repeated = F.col("repeated") | (F.col("doc_id") > F.min("doc_id").over(by_run))
    unresolved_id = F.when(~F.col("repeated"), F.col("doc_id"))
    in_multiple_docs = F.min(unresolved_id).over(by_anchor) < F.max(unresolved_id).over(
        by_anchor
    )
    classified_runs = (
        runs.repartition("anchor_hash")
        .withColumn("repeated", repeated)
        .withColumn("candidate", F.max("candidate").over(by_anchor) | in_multiple_docs)
    )
    matches = classified_runs.filter(F.col("repeated") | F.col("candidate")).select(
        "*", F.inline("places")
    )
    run_list = F.sort_array(
        F.collect_set(F.struct(*_POSITION_FIELDS, "repeated"))
    ).alias("runs")
    return matches.groupBy("doc_id", "row_hash").agg(
        run_list, F.bool_or(~F.col("repeated")).alias("has_candidates")
    )


def _remove_repeated_runs(texts: pa.Array, runs: pa.Array, window: int) -> dict:
    """Remove the repeated runs from each text. The returned text is null if nothing was removed."""
    doc_idx, first, stop, _, repeated = _flatten_runs(runs)
    doc_idx, first, stop = _merge_ranges(
        doc_idx[repeated], first[repeated], stop[repeated] + window - 1
    )
    spans = [[] for _ in range(len(texts))]
    for idx, *span in zip(doc_idx.tolist(), first.tolist(), stop.tolist(), strict=True):
        spans[idx].append(tuple(span))
    return {
        "text": [
            _remove_spans(texts[row].as_buffer(), doc_spans) if doc_spans else None
            for row, doc_spans in enumerate(spans)
        ],
        "n_words": TokenizedTexts.of(texts).counts,
        "n_removed": np.bincount(doc_idx, stop - first, len(texts)).astype(np.int64),
        "removed_spans": spans,
    }


def _remove_spans(text: pa.Buffer, spans: list[tuple[int, int]]) -> str:
    """Remove the words in each span, along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(np.flatnonzero(in_word & _changes(in_word)), len(data))
    bounds = [0, *word_starts[np.ravel(spans)], len(data)]
    retained_bytes = b"".join(
        data[start:stop].tobytes()
        for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return (
        retained_bytes.rstrip() if bounds[-2] == len(data) else retained_bytes
    ).decode(errors="replace")


def _flatten_runs(runs: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten the run lists into arrays of document index, ``first``, ``stop``, ``anchor`` and ``repeated``."""
    doc_idx = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0))
    return doc_idx, *(
        field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten()
    )


def _merge_ranges(
    doc_idx: np.ndarray, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges per document. Input must be sorted by ``doc_idx`` and ``first``."""
    running_max_stop = np.maximum.accumulate((doc_idx << 32) + stop)
    group_starts = np.flatnonzero(
        (doc_idx << 32) + first > np.append(-1, running_max_stop)[:-1]
    )
    return (
        doc_idx[group_starts],
        first[group_starts],
        np.maximum.reduceat(stop, group_starts),
    )


def _sequence_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int
) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of each range of word hashes given by ``starts`` and ``lengths``."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (base, pow(base, -1, 2**64))
    )
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    return ((sums[starts + lengths] - sums[starts]) * inverses[starts]).view(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and for rows that differ from the previous row in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed
