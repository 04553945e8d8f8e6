"""Split CSV files of any size into numbered records, with support for multiline quoted fields.

Spark's built-in reader handles quoted line breaks only by reading a whole file in one task. This reader keeps files
splittable. A split's initial quote state is unknown, so a first pass scans it as starting both inside and outside
quotes, and summarizes the final state and the number of records started in each case. Combining a file's summaries in
order resolves each split's actual state and first row number. Records are then assembled within their partition, and
only those that cross a split boundary are shuffled. The first pass also extracts each file's header.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise, tee
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierfit.frames import frozen, project, union_all
from tierfit.functions.csv_text import split_records
from tierfit.sources.files import FileStore
from tierfit.sources.uploads import LONG_FILE_BYTES

HEADER_ROW = 0
# An unclosed quote can turn the rest of a file into one record. A record that spans splits and exceeds this size is
# not reassembled. Only its first fragment is returned, which has an unclosed quote and so is rejected downstream.
MAX_RECORD_BYTES = 1 << 26

_RECORDS_PER_SLICE = 256
# Line separator detection samples this many bytes from this many of the largest files. Affects performance only.
_HEAD_BYTES, _FILES_LOOKED_AT = 1 << 16, 32
_ALTERNATE_LINE_SEPARATOR = {"\n": "\r", "\r": "\n"}
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?'
_ENDS_OUTSIDE_QUOTES_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*$"
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "split_id": pa.int64(),
        "header": pa.binary(),
        "ends_inside": pa.list_(pa.bool_()),
        "n_records": pa.list_(pa.int64()),
    }
)
_SPLIT_STATE_SCHEMA = (
    "split_id bigint, starts_inside boolean, goes_on boolean, first_row bigint"
)
_FRAGMENT_SCHEMA = (
    "file string, offset bigint, row_no bigint, record binary, is_whole boolean"
)

_Batches = Iterable[pa.RecordBatch]


class CsvFiles(NamedTuple):
    """All ``records`` of a set of files, and just their ``headers``. Both have ``file``, ``row_no`` and ``record``."""

    records: DataFrame
    headers: DataFrame


def split_uploads_into_records(uploads: DataFrame) -> DataFrame:
    """Explode each upload's CSV text into ``file_id``, ``row_no`` and ``record`` rows. The header is ``HEADER_ROW``.

    Records from large files are repartitioned across the cluster; the rest are not shuffled.
    """
    is_large = F.octet_length("csv_text") > LONG_FILE_BYTES
    records = F.posexplode(split_records(F.col("csv_text"))).alias("row_no", "record")
    small_df, large_df = (
        uploads.where(predicate).select("file_id", records)
        for predicate in (~is_large, is_large)
    )
    return small_df.union(
        large_df.repartition("file_id", F.floor(F.col("row_no") / _RECORDS_PER_SLICE))
    )


def read_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read the records of a CSV file or directory. Headers are numbered ``HEADER_ROW``; blank files have none.

    Split states are broadcast. They take 18 bytes each, a small fraction of Spark's own split metadata, and unsplit
    files need no entry.
    """
    lines = _read_lines(spark, path)
    summaries = frozen(
        lines.mapInArrow(_summarize_splits, from_arrow_schema(_SPLIT_SUMMARY_SCHEMA))
    )
    split_summaries = summaries.where(F.isnotnull("split_id"))
    states = frozen(
        split_summaries.drop("header")
        .groupBy("file")
        .applyInArrow(lambda group: _resolve_split_states(group), _SPLIT_STATE_SCHEMA)
    )
    default_first_row = F.when(F.isnull("split_id"), HEADER_ROW).otherwise(
        F.raise_error(f"{path} changed while it was read")
    )
    joined = lines.join(F.broadcast(states), "split_id", "left")
    joined = joined.withColumn("first_row", F.coalesce("first_row", default_first_row))

    records = (
        joined.mapInArrow(_assemble_records, _FRAGMENT_SCHEMA)
        .where("is_whole")
        .select("file", "row_no", "record")
    )
    if not states.where("starts_inside").isEmpty():
        fragments = (
            joined.where("starts_inside OR goes_on")
            .mapInArrow(_assemble_records, _FRAGMENT_SCHEMA)
            .where("NOT is_whole")
        )
        records = records.union(_merge_fragments(frozen(fragments)))
    headers = project(
        summaries.dropna(subset="header"),
        ["file"],
        {"row_no": F.lit(HEADER_ROW), "record": F.col("header")},
    )
    if not split_summaries.where("offset = 0 AND header IS NULL").isEmpty():
        # At least one header does not end within its file's first split, so use the assembled records.
        headers = frozen(records.where(F.col("row_no") == HEADER_ROW))
    return CsvFiles(
        *(
            df.withColumn("record", F.col("record").cast("string"))
            for df in (records, headers)
        )
    )


@dataclass(frozen=True)
class _LineBatch:
    """Lines terminated by one CR or LF. ``ends_inside[s]`` marks those ending inside quotes given start state ``s``."""

    texts: pa.Array
    is_blank: np.ndarray
    ends_inside: np.ndarray

    @classmethod
    def of(cls, lines: pa.Array, line_sep: str) -> _LineBatch:
        """Build a batch from lines Spark split on LF or CR by also splitting on the other. CRLF leaves a blank line."""
        primary_sep = line_sep.encode()
        alternate_sep = _ALTERNATE_LINE_SEPARATOR[line_sep].encode()
        parts = pc.split_pattern(lines, alternate_sep)
        flat_lines = parts.flatten()
        is_last = np.zeros(len(parts.values), bool)
        is_last[parts.offsets.to_numpy()[1:] - 1] = True
        has_quote = _to_numpy_mask(pc.match_substring(flat_lines, b'"'))
        ends_inside = np.repeat([[False], [True]], len(flat_lines), axis=1)
        for state, prefix in enumerate((b"", b'"')):
            prefixed = pc.binary_join_element_wise(
                prefix, flat_lines.filter(has_quote), b""
            )
            ends_inside[state, has_quote] = ~_to_numpy_mask(
                pc.match_substring_regex(prefixed, _ENDS_OUTSIDE_QUOTES_PATTERN)
            )
        texts = pc.binary_join_element_wise(
            flat_lines, pc.if_else(is_last, primary_sep, alternate_sep), b""
        )
        return cls(
            texts,
            _to_numpy_mask(pc.match_substring_regex(flat_lines, r"^[ \t]*$")),
            ends_inside,
        )

    def read(self, starts_inside: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the lines that start a record and the lines that end inside quotes.

        Each line either resets the quote state to a fixed value, preserves it or toggles it. The state therefore
        follows from the parity of the toggles since the last reset.
        """
        from_outside, from_inside = np.column_stack(
            [[starts_inside] * 2, self.ends_inside]
        )
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(from_outside)), 0)
        )
        parity = np.logical_xor.accumulate(from_outside)
        in_quotes = parity ^ parity[last_reset] ^ from_outside[last_reset]
        return ~in_quotes[:-1] & ~self.is_blank, in_quotes[1:]


def _to_numpy_mask(array: pa.Array) -> np.ndarray:
    return array.to_numpy(zero_copy_only=False)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``line_end``, ``file``, split ``offset`` and ``split_id`` (null if unsplit)."""
    # Spark sizes splits by the current core count. Pin it so that all passes agree, even if an executor is lost.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    metadata_fields = "path", "size", "block_start", "block_length"
    file, size, offset, length = (
        F.col(f"_metadata.file_{field}") for field in metadata_fields
    )
    split_exprs = {
        "file": file,
        "offset": offset,
        "split_id": F.when(length < size, F.xxhash64(file, offset, length)),
    }
    primary_sep, alternate_files = _detect_line_separators(spark, path)
    scans = {primary_sep: spark.read.text(path, lineSep=primary_sep)}
    if alternate_files:
        alternate_sep = _ALTERNATE_LINE_SEPARATOR[primary_sep]
        uses_alternate = file.isin(alternate_files)
        scans = {
            primary_sep: scans[primary_sep].where(~uses_alternate),
            alternate_sep: spark.read.text(path, lineSep=alternate_sep).where(
                uses_alternate
            ),
        }
    line = F.col("value").cast("binary")
    return union_all(
        project(scan, [], split_exprs | {"line_end": F.lit(sep), "line": line})
        for sep, scan in scans.items()
    )


def _detect_line_separators(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Sample the largest files and return their most common line separator (LF or CR) and those that use the other.

    Spark splits a file only on the configured separator. With the wrong one, a single task reads the whole file.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path", "path", "length")
    )
    files_by_sep = {"\n": [], "\r": []}
    for file, location, _ in listing.orderBy(F.desc("length"), "path").take(
        _FILES_LOOKED_AT
    ):
        head = FileStore(spark, location).head(location, _HEAD_BYTES)
        files_by_sep[
            "\r" if head.count(b"\r") > 2 * head.count(b"\n") else "\n"
        ].append(file)
    primary_sep = max(files_by_sep, key=lambda sep: len(files_by_sep[sep]))
    return primary_sep, files_by_sep[_ALTERNATE_LINE_SEPARATOR[primary_sep]]


def _group_by_split(batches: _Batches) -> Iterator[tuple[dict, Iterator[_LineBatch]]]:
    """Yield each split's metadata and its line batches. Relies on each task reading its splits sequentially."""

    def slice_at_split_boundaries() -> _Batches:
        for batch in batches:
            file = batch["file"]
            offset = batch["offset"].to_numpy()
            boundaries = (
                np.flatnonzero(
                    _to_numpy_mask(pc.not_equal(file[1:], file[:-1]))
                    | (np.diff(offset) != 0)
                )
                + 1
            )
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries.tolist(), len(batch)])
            )

    for split, chunks in groupby(
        slice_at_split_boundaries(),
        lambda chunk: chunk[:1].drop_columns("line").to_pylist()[0],
    ):
        yield split, (
            _LineBatch.of(chunk["line"], split["line_end"]) for chunk in chunks
        )


def _summarize_splits(batches: _Batches) -> _Batches:
    for split, line_batches in _group_by_split(batches):
        in_quotes, n_records, header, is_split = (
            [False, True],
            [0, 0],
            None,
            split["split_id"] is not None,
        )
        if split["offset"] == 0:
            header, line_batches = _peek_first_record(line_batches, is_split)
        for lines in line_batches if is_split else ():
            for start_state, (starts_record, ends_inside) in enumerate(
                [lines.read(state) for state in in_quotes]
            ):
                in_quotes[start_state], n_records[start_state] = bool(
                    ends_inside[-1]
                ), n_records[start_state] + int(starts_record.sum())
        summary = {"header": header, "ends_inside": in_quotes, "n_records": n_records}
        yield pa.RecordBatch.from_pylist([split | summary], _SPLIT_SUMMARY_SCHEMA)


def _peek_first_record(
    line_batches: Iterator[_LineBatch], may_continue: bool
) -> tuple[bytes | None, Iterator[_LineBatch]]:
    """Return a file's first record (None if absent or possibly incomplete) and an iterator that replays the batches."""
    line_batches, replay = tee(line_batches)
    records, are_complete = next(_iter_records(line_batches, inside=False), ((), False))
    return (
        records[0].as_py()
        if len(records) and (are_complete or not may_continue)
        else None
    ), replay


def _resolve_split_states(summaries: pa.Table) -> pa.Table:
    """Resolve the state of each split in a file. ``goes_on`` means its last record continues into the next split."""
    summaries = summaries.sort_by("offset")
    in_quotes = [False]
    first_rows = [HEADER_ROW]
    for summary in summaries[:-1].to_pylist():
        first_rows.append(first_rows[-1] + summary["n_records"][in_quotes[-1]])
        in_quotes.append(summary["ends_inside"][in_quotes[-1]])
    continues = [*in_quotes[1:], False]
    return pa.table(
        {
            "split_id": summaries["split_id"],
            "starts_inside": in_quotes,
            "goes_on": continues,
            "first_row": first_rows,
        }
    )


def _assemble_records(batches: _Batches) -> _Batches:
    for split, line_batches in _group_by_split(batches):
        row_no = split["first_row"] - bool(split["starts_inside"])
        for records, are_complete in _iter_records(
            line_batches, bool(split["starts_inside"])
        ):
            row_numbers = row_no + np.arange(len(records))
            is_whole = (row_numbers >= split["first_row"]) & (
                are_complete or not split["goes_on"]
            )
            source_columns = {
                name: pa.repeat(split[name], len(records))
                for name in ("file", "offset")
            }
            yield pa.record_batch(
                {
                    **source_columns,
                    "row_no": row_numbers,
                    "record": records,
                    "is_whole": is_whole,
                }
            )
            row_no += len(records)


def _iter_records(
    line_batches: Iterable[_LineBatch], inside: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield the records that end in a split, without line terminators, then any unterminated record unchanged."""

    def join_lines(texts: pa.Array, end_offsets: Iterable[int]) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, end_offsets), texts), b""
        )

    pending = []
    for lines in line_batches:
        starts_record, ends_inside = lines.read(inside)
        in_record = starts_record | np.append(inside, ends_inside[:-1])
        inside = bool(ends_inside[-1])
        end_offsets = (
            sum(map(len, pending)) + np.flatnonzero(~ends_inside[in_record]) + 1
        )
        pending.append(lines.texts.filter(in_record))
        if len(end_offsets):
            texts = pa.concat_arrays(pending)
            yield pc.binary_slice(join_lines(texts, end_offsets), 0, -1), True
            pending = [texts[end_offsets[-1] :]]
    if inside:
        yield join_lines(pa.concat_arrays(pending), [sum(map(len, pending))]), False


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble records that cross split boundaries from their fragments."""
    agg_exprs = F.sum(F.octet_length("record")).alias("size"), F.min("offset").alias(
        "first"
    )
    with_sizes = fragments.join(
        fragments.groupBy("file", "row_no").agg(*agg_exprs), ["file", "row_no"]
    )
    filtered = with_sizes.where(
        (F.col("size") <= MAX_RECORD_BYTES) | (F.col("offset") == F.col("first"))
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("offset", F.col("record").cast("string").alias("text")))
    )
    return filtered.groupBy("file", "row_no").agg(
        F.array_join(sorted_fragments["text"], "").cast("binary").alias("record")
    )
