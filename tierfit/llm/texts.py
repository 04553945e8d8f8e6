"""Arrow and NumPy utilities for tokenizing and processing batches of text inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Per-word and per-character arrays are many times larger than the source text, so tasks process at most this many
# bytes at a time, regardless of Spark's Arrow batch size. A text that exceeds the limit gets its own slice.
MAX_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as a flat array of words. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``.

    Words are delimited by the six ASCII whitespace characters. A null text has no words.
    """

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize each text on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        values = token_lists.flatten()
        is_word = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_word), prefix_sums(is_word)[token_lists.offsets.to_numpy()]
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of ``length`` words that fits within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(prefix_sums(word_values)[self.offsets])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of integer ``values``, with a leading zero."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def xxh64(strings: pa.Array, seed: int) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and their start offsets followed by the final end offset."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. This is the inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = prefix_sums(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``MAX_SLICE_BYTES`` each that together cover the texts."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), MAX_SLICE_BYTES
    )


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``MAX_SLICE_BYTES`` in the ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in text_slices(batch["text"]))


def make_text_udf(
    compute: Callable[..., Mapping], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps a text column, and any additional columns, to a struct matching ``schema_ddl``.

    ``compute`` receives one slice of each input column and returns an array or list for each output field.
    """
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def apply(*columns):
        results = [
            compute(*(column[chunk] for column in columns))
            for chunk in text_slices(columns[0])
        ]
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(result, schema).to_struct_array()
                for result in results
            ]
        )

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from re-evaluating it below a filter.
    return F.arrow_udf(apply, return_type).asNondeterministic()
