"""Batch token sequences using optimal length buckets.

Every sequence is padded to the length of its bucket. The bucket lengths that minimize padding over the
whole corpus are found by dynamic programming on the histogram of sequence lengths, which has at most
``max_length`` entries. Within a bucket, sequences fill batches up to a token budget, shuffled or in storage
order. The buckets are then interleaved, so that any window of training steps sees all lengths proportionally.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import written
from tierfit.llm.relations import running_total, sliced_running_total, int_array_literal
from tierfit.llm.texts import slice_batches, prefix_sums, to_python_strings, ranges

Tokenizer = Callable[[str], Sequence[int]]

# When preserving storage order, sequences are ranked in slices of at most 2 ** _SLICE_BITS documents.
_SLICE_BITS = 16
# Pre-tokenization regex for byte-level BPE. Whitespace runs are matched in bounded chunks, because the regex
# engine overflows its stack on a run of a million characters.
_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,65536}(?!\S)|\s+"""


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer. The vocabulary is serialized with each task, so executors need no local file."""

    rank_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> BytePairTokenizer:
        """Read a ``.tiktoken`` rank file, by default ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
            "rb",
        ) as file:
            return cls(file.read())

    @property
    def end_token(self) -> int:
        """The end-of-text token id, which is the first id not used by the vocabulary."""
        return len(self.rank_file.splitlines())

    def __call__(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        special_tokens = {"<|endoftext|>": self.end_token}
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def pack_by_length(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    buckets: int = 16,
    token_budget: int = 65536,
    end_token: int | None = None,
    seed: int = 42,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per sequence with its batch assignment. Reads only ``doc_id`` and ``text``.

    Each document's tokens plus one end-of-text token are split into sequences of at most ``max_length``; nothing
    is truncated. A row has ``doc_id``, the sequence's ``token_start`` and ``n_tokens``, its ``bucket`` and that
    bucket's ``padded_length``, a consecutive ``batch_id`` and the ``batch_row``. Each batch except a bucket's last has
    as many rows as fit ``token_budget`` when padded, and each bucket's batches are spread evenly over the ids.

    A bucket's sequences are shuffled using ``seed``. With ``keep_order`` they follow the documents' storage order
    instead, file by file, so that a mixture or a curriculum is preserved in the batches.

    If ``end_token`` is given, each row also includes its ``token_ids``. Otherwise only the batching plan is
    returned, and no tokens are stored or shuffled.

    A null or empty text gives a sequence with only the end token. Duplicate rows and rows with null ids are packed
    normally, and empty input gives no batches. Ties between bucket boundaries go to the shorter lengths.
    """
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and buckets must be positive"
        )
    texts = docs.select("doc_id", "text")
    texts = (
        _with_storage_order(texts)
        if keep_order
        else texts.withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "text"))
    )
    schema = f"{texts.drop('text').schema.toDDL()}, token_start bigint, n_tokens int"
    schema += "" if end_token is None else ", token_ids array<int>"
    # Materialize so the texts are tokenized only once. The histogram and the ranking read only the narrow columns.
    sequences = written(
        texts.mapInArrow(
            partial(_tokenize_to_sequences, tokenizer, max_length, end_token), schema
        ),
        "sequences",
    )

    length_counts = sequences.groupBy("n_tokens").count().toArrow()
    histogram = np.zeros(max_length + 1, np.int64)
    histogram[length_counts[0].to_numpy()] = length_counts[1].to_numpy()
    bounds = optimal_boundaries(histogram, buckets)
    rows_per_batch = token_budget // bounds
    batch_counts = -(
        -np.diff(np.cumsum(histogram)[bounds], prepend=0) // rows_per_batch
    )

    length_to_bucket = int_array_literal(
        np.searchsorted(bounds, np.arange(max_length + 1))
    )
    bucketed = sequences.withColumn(
        "bucket", length_to_bucket[F.col("n_tokens")].cast("int")
    )
    sort_key = F.col("place")
    token_start = F.col("token_start")
    if keep_order:
        ranked = sliced_running_total(
            bucketed,
            "rank",
            "bucket",
            F.lit(1),
            sort_key["slice"],
            [sort_key["row"], token_start],
        )
    else:
        ranked = running_total(
            bucketed, "rank", "bucket", F.lit(1), [sort_key, token_start]
        )
    bucket, rank = F.col("bucket"), F.col("rank")
    batch_size = int_array_literal(rows_per_batch)[bucket]
    batch_cols = {
        "padded_length": int_array_literal(bounds)[bucket].cast("int"),
        "batch_id": _batch_id(
            bucket,
            F.call_function("div", rank, batch_size),
            int_array_literal(batch_counts),
        ),
        "batch_row": (rank % batch_size).cast("int"),
    }
    return ranked.withColumns(batch_cols).drop("place", "rank")


def collate(packed: DataFrame, pad_token: int) -> DataFrame:
    """Collate packed rows with ``token_ids`` into training batches: ``batch_id``, ``lengths`` and ``input_ids``.

    ``input_ids`` has one padded array per batch row, and its total size never exceeds the token budget.
    """
    padded = F.concat(
        "token_ids",
        F.array_repeat(F.lit(pad_token), F.col("padded_length") - F.col("n_tokens")),
    )
    row = F.struct("batch_row", "n_tokens", padded.alias("ids"))
    batches = packed.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return batches.select(
        "batch_id",
        F.col("rows.n_tokens").alias("lengths"),
        F.col("rows.ids").alias("input_ids"),
    )


def optimal_boundaries(histogram: np.ndarray, buckets: int) -> np.ndarray:
    """Return up to ``buckets`` bucket lengths that minimize total padding, in ascending order.

    ``histogram[n]`` is the number of sequences of ``n`` tokens.
    """
    lengths = np.flatnonzero(histogram)
    cum_counts = prefix_sums(histogram[lengths])
    buckets = min(buckets, len(lengths))
    # cost[k, j]: the minimum token count, including padding, for k buckets covering the j shortest lengths.
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for stop, length in enumerate(lengths, 1):
        candidates = cost[:-1, :stop] + length * (cum_counts[stop] - cum_counts[:stop])
        backpointers[1:, stop] = candidates.argmin(axis=1)
        cost[1:, stop] = candidates[np.arange(buckets), backpointers[1:, stop]]

    bounds, stop = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        bounds.append(lengths[stop - 1])
        stop = backpointers[bucket, stop]
    return np.array(bounds[::-1], np.int64)


def _with_storage_order(texts: DataFrame) -> DataFrame:
    """Add a ``place`` sort key that reflects storage order: by file, or by partition if there are no input files."""

    def with_sort_key(file_name: Column, offset: Column) -> DataFrame:
        # Sort by file name length first, because part numbers can exceed five digits.
        slice_key = (
            F.length(file_name),
            file_name,
            offset,
            F.shiftright("row", _SLICE_BITS),
        )
        with_row_ids = texts.withColumn("row", F.monotonically_increasing_id())
        return with_row_ids.withColumn(
            "place", F.struct(F.struct(*slice_key).alias("slice"), "row")
        ).drop("row")

    try:
        return with_sort_key(F.input_file_name(), F.input_file_block_start())
    except AnalysisException as error:
        # Joined rows have no single input file, so fall back to partition order.
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return with_sort_key(F.lit(""), F.lit(0))


def _batch_id(bucket: Column, batch_idx: Column, batches: Column) -> Column:
    """Count the batches scheduled before this one, where batch ``k`` of a bucket's ``n`` runs at ``(k + 1/2) / n``.

    ``batches`` holds each bucket's ``n``. Ties go to the bucket with shorter sequences.
    """

    def count_preceding(n_batches: Column, other_bucket: Column) -> Column:
        numerator = (
            (2 * batch_idx + 1) * n_batches
            + batches[bucket]
            - (other_bucket >= bucket).cast("int")
        )
        return F.call_function("div", numerator, 2 * batches[bucket])

    return F.aggregate(
        F.transform(batches, count_preceding),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc + x,
    )


def _tokenize_to_sequences(
    tokenizer: Tokenizer,
    max_length: int,
    end_token: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches):
        tokens = [tokenizer(text) for text in to_python_strings(docs["text"])]
        doc_lengths = np.fromiter(map(len, tokens), np.int64) + 1
        n_seqs = -(-doc_lengths // max_length)
        doc_indices, starts = (
            np.repeat(np.arange(len(docs)), n_seqs),
            ranges(np.zeros_like(n_seqs), n_seqs) * max_length,
        )
        seq_lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length).astype(
            np.int32
        )
        columns = {name: docs[name].take(doc_indices) for name in ("doc_id", "place")}
        columns |= {"token_start": starts, "n_tokens": seq_lengths}
        if end_token is not None:
            ids = np.concatenate(
                [part for doc_tokens in tokens for part in (doc_tokens, [end_token])]
            ).astype(np.int32)
            columns["token_ids"] = pa.ListArray.from_arrays(
                prefix_sums(seq_lengths), ids
            )
        yield pa.record_batch(columns)
