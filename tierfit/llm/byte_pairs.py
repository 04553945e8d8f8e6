"""Byte-level BPE encoding and decoding, using overlapping chunks to encode long texts.

A regex first splits each text into *pre-tokens*, and no merge crosses their boundaries. Long texts are
pre-tokenized in parallel: they are split into overlapping chunks, which are distributed across the cluster and
processed independently. A chunk may start inside a pre-token, so its first boundaries may be wrong. The regex has
no lookbehind, however, so once a chunk shares a boundary with the preceding text, all its later boundaries are
correct. The chunks are merged at those points, and then the pre-tokens are encoded.

A text that fits in one chunk needs no merging, so it is encoded by the task that reads it, without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType

from tierfit.llm.texts import (
    MAX_SLICE_BYTES,
    from_utf8_bytes,
    slice_batches,
    prefix_sums,
    to_python_strings,
    slice_by_size,
)
from tierfit.llm.vocabulary import Vocabulary

# Pre-tokenization regex for byte-level vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex reads at most this many characters past a match, so boundaries closer to a chunk's end are unreliable.
_LOOK_AHEAD = 2
_TOKEN_ID_BATCH_SIZE = 1 << 20

_Batches = Iterator[pa.RecordBatch]


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 14,
    overlap: int = 256,
) -> DataFrame:
    """Return the ``doc_id`` and full-text ``token_ids`` of each input row, without special tokens.

    Chunks start every ``chunk_chars`` characters and overlap by ``overlap``. Both only affect performance: if a
    pre-token is longer than the overlap, the merge step scans ahead until it reaches a later chunk's boundary.

    Null or empty text gives an empty list. Duplicate rows and rows with a null id are encoded normally, and
    duplicates of a long row are encoded only once. When several BPE merges produce the same id, the leftmost is
    applied first. Other columns are not read, and empty input gives empty output. The input is scanned twice, once
    for short texts and once for long ones.
    """
    if chunk_chars < 1 or overlap < 0:
        raise ValueError(
            "chunk_chars must be positive, and overlap must not be negative"
        )
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_ddl = texts_df.select("doc_id").schema.toDDL()
    pattern = _compile_split_pattern()
    output_ddl = f"{id_ddl}, token_ids array<int>"
    chunk_ddl = f"{id_ddl}, digest string, start bigint, text string"
    # Byte length is cheaper to compute than character length and is an upper bound on it.
    is_long = F.octet_length("text") > chunk_chars + overlap

    # Key long rows by content hash so that a retried task sends its chunks to the same partitions.
    long_df = texts_df.where(is_long).withColumn("digest", F.sha2("text", 256))
    chunks_df = long_df.mapInArrow(
        partial(_chunk_documents, chunk_chars, overlap), f"{chunk_ddl}, is_last boolean"
    )
    deduped_df = chunks_df.groupBy(*chunks_df.columns).agg(F.count("*").alias("copies"))
    split_df = deduped_df.mapInArrow(
        partial(_pretokenize_chunks, pattern),
        f"{chunk_ddl}, copies bigint, boundaries binary",
    )
    sorted_df = split_df.repartition("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest", "start"
    )
    encode_chunks = partial(
        _encode_chunked, vocabulary, pattern, to_arrow_type(texts_df.schema[0].dataType)
    )
    encoded_short_df = texts_df.where(~is_long).mapInArrow(
        partial(_encode_unchunked, vocabulary, pattern), output_ddl
    )
    return encoded_short_df.unionByName(sorted_df.mapInArrow(encode_chunks, output_ddl))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of the ``token_ids``, without a shuffle.

    The output is binary because a slice of ids may end inside a character. An empty list decodes to empty bytes.
    The result is null if the list is null or contains a null or unknown id. An existing ``decoded`` column is
    overwritten, other columns pass through, and empty input gives empty output.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        slices = slice_by_size(
            token_ids.value_lengths().fill_null(0).to_numpy(), _TOKEN_ID_BATCH_SIZE
        )
        return pa.concat_arrays(
            [vocabulary.spell(token_ids[row_slice]) for row_slice in slices]
        )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batch, BinaryType())("token_ids")
    )


@cache
def _compile_split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN`` using only the letters and digits that Arrow recognizes, which match tiktoken's.

    The ``regex`` package uses a newer Unicode version than both and would treat newly added characters as letters.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    pattern = SPLIT_PATTERN
    for category, ascii_set, is_known in (
        (r"\p{L}", "a-zA-Z", pc.utf8_is_alpha),
        (r"\p{N}", "0-9", pc.utf8_is_numeric),
    ):
        members = pa.array(regex.findall(category, all_chars))
        if unknown_codes := list(
            map(ord, members.filter(pc.invert(is_known(members))).to_pylist())
        ):
            runs = np.split(
                unknown_codes, np.flatnonzero(np.diff(unknown_codes) > 1) + 1
            )
            excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(
                category, f"[{ascii_set}[{category}--[{excluded_ranges}]]]"
            )
    return regex.compile(pattern, regex.VERSION1)


def _encode_unchunked(
    vocabulary: Vocabulary, pattern: regex.Pattern, batches: _Batches
) -> _Batches:
    for batch in slice_batches(batches):
        pretokens = pa.array(
            map(pattern.findall, to_python_strings(batch["text"])),
            pa.list_(pa.string()),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": vocabulary.encode(pretokens)}
        )


def _chunk_documents(chunk_chars: int, overlap: int, batches: _Batches) -> _Batches:
    window_size = chunk_chars + overlap
    for batch in slice_batches(batches):
        chunks = [
            (
                row,
                start,
                text[start : start + window_size],
                start + window_size >= len(text),
            )
            for row, text in enumerate(to_python_strings(batch["text"]))
            for start in range(0, max(len(text) - overlap, 1), chunk_chars)
        ]
        row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
        names = ["doc_id", "digest", "start", "text", "is_last"]
        yield pa.record_batch(
            [
                batch["doc_id"].take(row_indices),
                batch["digest"].take(row_indices),
                *columns,
            ],
            names,
        )


def _pretokenize_chunks(pattern: regex.Pattern, batches: _Batches) -> _Batches:
    for batch in slice_batches(batches):
        bitmaps = map(
            partial(_boundary_bitmap, pattern),
            to_python_strings(batch["text"]),
            batch["is_last"].to_pylist(),
        )
        yield batch.drop_columns("is_last").append_column(
            "boundaries", pa.array(bitmaps, pa.binary())
        )


def _boundary_bitmap(pattern: regex.Pattern, chunk: str, is_last: bool) -> bytes:
    """Return a bitmap of the chunk's pre-token boundaries, assuming the chunk starts on a boundary."""
    lengths = np.fromiter(map(len, pattern.findall(chunk)), np.int64)
    is_boundary = np.zeros(len(chunk) + 1, bool)
    is_boundary[prefix_sums(lengths)] = True
    if not is_last:
        is_boundary[1:][-_LOOK_AHEAD:] = False
    return np.packbits(is_boundary).tobytes()


def _encode_chunked(
    vocabulary: Vocabulary,
    pattern: regex.Pattern,
    id_type: pa.DataType,
    batches: _Batches,
) -> _Batches:
    def encode_batch(docs: list[tuple]) -> _Batches:
        doc_ids, copies, pretokens = zip(*docs, strict=True)
        pretoken_lists = pa.ListArray.from_arrays(
            prefix_sums(list(map(len, pretokens))), pa.concat_arrays(pretokens)
        )
        batch = pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, id_type),
                "token_ids": vocabulary.encode(pretoken_lists),
            }
        )
        yield batch
        for row, count in enumerate(copies):
            yield from repeat(batch[row : row + 1], count - 1)

    chunks = (chunk for batch in slice_batches(batches) for chunk in batch.to_pylist())
    buffer = []
    buffer_bytes = 0
    for (doc_id, copies, _), doc_chunks in groupby(
        chunks, itemgetter("doc_id", "copies", "digest")
    ):
        buffer.append(
            (
                doc_id,
                copies,
                pretokens := _merge_chunk_pretokens(pattern, list(doc_chunks)),
            )
        )
        if (buffer_bytes := buffer_bytes + pretokens.nbytes) >= MAX_SLICE_BYTES:
            yield from encode_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield from encode_batch(buffer)


def _merge_chunk_pretokens(pattern: regex.Pattern, chunks: Sequence[dict]) -> pa.Array:
    """Reconstruct the pre-tokens of one text from its ordered chunks."""
    strides = [*np.diff([chunk["start"] for chunk in chunks]), None]
    text = "".join(
        chunk["text"][:stride] for chunk, stride in zip(chunks, strides, strict=True)
    )
    bitmaps = (
        np.unpackbits(np.frombuffer(chunk["boundaries"], np.uint8)) for chunk in chunks
    )
    chunk_candidates = (
        chunk["start"] + np.flatnonzero(bitmap)
        for chunk, bitmap in zip(chunks, bitmaps, strict=True)
    )
    boundaries = _resolve_boundaries(pattern, text, chunk_candidates)

    utf8_bytes = np.frombuffer(text.encode(), np.uint8)
    character_starts = np.append(
        np.flatnonzero(utf8_bytes & 0xC0 != 0x80), len(utf8_bytes)
    )
    return from_utf8_bytes(utf8_bytes, character_starts[boundaries])


def _resolve_boundaries(
    pattern: regex.Pattern, text: str, chunk_candidates: Iterable[np.ndarray]
) -> np.ndarray:
    """Resolve pre-token boundaries, accepting a chunk's candidates once one matches the last confirmed boundary."""
    position, confirmed = 0, [[0]]
    for candidates in chunk_candidates:
        while (
            position < candidates[-1]
            and candidates[np.searchsorted(candidates, position)] != position
        ):
            position = pattern.match(text, position).end()
            confirmed.append([position])
        confirmed.append(candidates[candidates > position])
        position = max(position, int(candidates[-1]))
    return np.concatenate(confirmed)
