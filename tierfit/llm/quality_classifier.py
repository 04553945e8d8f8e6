"""A quality classifier built from pooled random-indexing word vectors and a small calibrated network.

In random indexing (Kanerva, Kristoferson and Holst, 2000) every word has a fixed sparse *index vector* with a few
+1 and -1 entries, and its *context vector* is the sum of its neighbours' index vectors across the corpus. Training
takes a single pass and no optimisation. Words are hashed into a fixed number of rows, so the embedding table does
not grow with the vocabulary. Because rare words are subject to hash collisions, each word vector also includes
index vectors for spelling features: prefix, suffix and length.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.llm.labels import get_consistent_labels
from tierfit.llm.network import Network, train_network
from tierfit.llm.relations import with_struct_fields
from tierfit.llm.texts import (
    TokenizedTexts,
    slice_batches,
    make_text_udf,
    utf8_bytes,
    xxh64,
)

_NON_ZEROS = 4
_SPELLING_ROWS, _SPELLING_DIMENSIONS = 4093, 32
_WORD_BATCH_SIZE = 2048
# Spelling features use one class for uppercase letters, one for digits, and one for lowercase and non-ASCII bytes.
_BYTE_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised context vectors for each word hash bucket, and index vectors for spelling features."""

    contexts: np.ndarray
    spellings: np.ndarray
    seed: int

    @property
    def n_features(self) -> int:
        """The length of a pooled document vector."""
        return 2 * (self.contexts.shape[1] + _SPELLING_DIMENSIONS) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the concatenated context and spelling vectors for each word."""
        data, offsets = utf8_bytes(words)
        first, last = offsets[:-1], offsets[1:] - 1
        suffix = _BYTE_CLASS[data[last]] * 128 + np.where(
            last > first, _BYTE_CLASS[data[last - 1]], 0
        )
        features = (
            np.minimum(np.diff(offsets), 31),
            32 + _BYTE_CLASS[data[first]],
            160 + suffix,
        )
        spelling = sum(self.spellings[feature % _SPELLING_ROWS] for feature in features)
        return np.hstack(
            [
                self.contexts[_rows(xxh64(words, self.seed), len(self.contexts))],
                spelling,
            ]
        )

    def pool(self, words: TokenizedTexts) -> np.ndarray:
        """Return each text's mean word vector, mean absolute difference of adjacent vectors, and 1 / word count.

        The differences capture some word order: they are zero when the same word repeats consecutively.
        """
        vocabulary, codes = words.vocabulary()
        vectors = self.of(vocabulary)
        sums, diffs = np.zeros((2, len(words.counts), vectors.shape[1]))
        for row, (first, stop) in enumerate(pairwise(words.offsets.tolist())):
            for start in range(first, stop, _WORD_BATCH_SIZE):
                chunk = vectors[codes[start : min(start + _WORD_BATCH_SIZE + 1, stop)]]
                sums[row] += chunk[:_WORD_BATCH_SIZE].sum(axis=0)
                diffs[row] += np.abs(chunk[1:] - chunk[:-1]).sum(axis=0)
        counts = np.maximum(words.counts, 1)[:, None]
        return np.hstack(
            [sums / counts, diffs / np.maximum(counts - 1, 1), 1 / counts]
        ).astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that scores the pooled document vectors."""

    vectors: WordVectors
    network: Network

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the probability of label 1 for each text, or 0 for texts with no words."""
        words = TokenizedTexts.of(texts)
        probabilities = self.network.probabilities(self.vectors.pool(words))
        # Round so that identical texts tie: floating-point error in matrix products can vary between batches.
        return {
            "quality_score": np.where(words.counts > 0, probabilities.round(9), 0.0)
        }


def train_word_vectors(
    docs: DataFrame,
    rows: int = 1 << 15,
    dimensions: int = 48,
    reach: int = 1,
    seed: int = 42,
) -> WordVectors:
    """Train context vectors on all texts without truncation, using a context window of ``reach`` words per side.

    Training is unsupervised. Each task's output and the final table hold at most ``rows * dimensions`` values.
    """
    names = [f"d{dim}" for dim in range(dimensions)]
    sum_partition = partial(
        _sum_context_vectors, rows=rows, names=names, reach=reach, seed=seed
    )
    partial_sums = docs.select("text").mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in ["row", *names])
    )
    row_ids, *sums = partial_sums.groupBy("row").sum(*names).toArrow().columns
    contexts = np.zeros((rows, dimensions))
    contexts[row_ids.to_numpy()] = np.transpose([column.to_numpy() for column in sums])
    contexts /= np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
    shape = _SPELLING_ROWS, _SPELLING_DIMENSIONS
    spellings = np.random.default_rng(seed).choice([-0.25, 0, 0, 0, 0, 0.25], shape)
    return WordVectors(contexts.astype(np.float32), spellings.astype(np.float32), seed)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    vectors: WordVectors,
    max_labelled: int = 20_000,
    seed: int = 42,
) -> QualityClassifier:
    """Fit and calibrate the network on documents with a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_labelled`` documents are sampled by ID hash. Null labels, null IDs, IDs with conflicting
    labels and texts with no words are skipped, and rows are deduplicated. If there are no labels, every text
    that contains words scores 0.5.
    """
    matched_labels = get_consistent_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint"))
    ).limit(max_labelled)
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    def extract_features(texts: pa.Array) -> dict:
        words = TokenizedTexts.of(texts)
        return {"features": list(vectors.pool(words)), "n_words": words.counts}

    pooled = with_struct_fields(
        sample,
        make_text_udf(extract_features, "features array<float>, n_words bigint")(
            F.col("text")
        ),
    )
    deduped = (
        pooled.filter(F.col("n_words") > 0)
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
    rows = deduped.toArrow().sort_by("doc_id")
    inputs = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.n_features)
    )
    return QualityClassifier(
        vectors, train_network(inputs, rows["label"].to_numpy(), seed=seed)
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add ``quality_score``, the calibrated probability that the full text would be labelled 1.

    Only ``text`` is read, so identical texts and duplicate rows get the same score. Null texts and texts with no
    words score 0. An existing ``quality_score`` column is replaced and all others are preserved. Empty input
    produces empty output.
    """
    return with_struct_fields(
        docs, make_text_udf(classifier.score, "quality_score double")(F.col("text"))
    )


def _rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    """Map word hashes to table rows. A prime modulus uses every bit, decorrelating the row from the index vector."""
    return (hashes % np.uint64(2**31 - 1)).astype(np.int64) % rows


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch],
    rows: int,
    names: list[str],
    reach: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(rows * len(names), np.int64)
    for docs in slice_batches(batches):
        words = TokenizedTexts.of(docs["text"])
        vocabulary, codes = words.vocabulary()
        hashes = xxh64(vocabulary, seed)
        # Each 16-bit chunk of a word's hash sets the position and sign of one entry in its index vector.
        chunks = (
            hashes.view(np.uint16).reshape(-1, _NON_ZEROS).T.astype(np.int64, order="C")
        )
        positions = chunks // 2 % len(names)
        signs = chunks % 2 * 2 - 1
        row_start = _rows(hashes, rows) * len(names)
        for distance in range(1, reach + 1):
            window_starts = words.window_starts(distance + 1)
            pair = codes[window_starts], codes[window_starts + distance]
            for word, neighbour in (pair, pair[::-1]):
                start = row_start[word]
                for position, sign in zip(positions, signs, strict=True):
                    np.add.at(sums, start + position[neighbour], sign[neighbour])
    table = sums.reshape(rows, len(names))
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch([nonzero_rows, *table[nonzero_rows].T], ["row", *names])
