"""Select the documents most similar to a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. Bucket counts from both corpora give each bucket's target-to-source log
probability ratio, in thousandths (``gains``). A document's weight is the mean log ratio of its features. Adding
Gumbel noise and taking the top scores gives a weighted sample without replacement.

The corpus is never sorted. A distributed quickselect finds the cutoff key, and only the sampled rows are
ranked. Weights and scores are integers, so they do not depend on summation order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import written
from tierfit.llm.quickselect import kth_smallest
from tierfit.llm.relations import int_array_literal, with_struct_fields
from tierfit.llm.texts import (
    TokenizedTexts,
    from_utf8_bytes,
    slice_batches,
    make_text_udf,
    utf8_bytes,
)
from tierfit.operators.ordering import with_row_number
from tierfit.session import run_concurrently

# Log ratios, weights and scores are natural logarithms scaled by this factor and stored as integers.
FIXED_POINT_SCALE = 1000

# Byte lookup table for tokenization: lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    "u1",
)


@dataclass(frozen=True)
class HashedFeatures:
    """N-grams of 1 to ``max_words`` words, joined by spaces and hashed with CRC-32 modulo ``buckets``."""

    buckets: int = 10_000
    max_words: int = 1

    def __post_init__(self) -> None:
        if self.buckets < 1 or self.max_words < 1:
            raise ValueError("buckets and max_words must be positive")

    def of(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and hash buckets of the n-grams of each length."""
        for length in range(1, self.max_words + 1):
            starts = words.window_starts(length)
            parts = (words.values.take(starts + offset) for offset in range(length))
            ngrams = pc.binary_join_element_wise(*parts, " ").dictionary_encode()
            unique_ngrams = ngrams.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            checksums = np.fromiter(
                map(zlib.crc32, unique_ngrams), np.int64, len(unique_ngrams)
            )
            yield starts, (checksums % self.buckets)[ngrams.indices.to_numpy()]


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """A feature hasher and the log probability ratio (``gains``) of each of its buckets."""

    features: HashedFeatures
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's word count, feature count and weight (the mean log ratio, rounded down)."""
        words = _tokenize(texts)
        log_ratio_sums, feature_counts = np.zeros((2, len(words.values)), np.int64)
        for starts, buckets in self.features.of(words):
            log_ratio_sums[starts] += self.gains[buckets]
            feature_counts[starts] += 1
        n_features = words.total(feature_counts)
        weights = words.total(log_ratio_sums) // np.maximum(n_features, 1)
        return {"n_words": words.counts, "n_features": n_features, "weight": weights}


def fit_importance_model(
    docs: DataFrame, target: DataFrame, buckets: int = 10_000, max_words: int = 1
) -> ImportanceModel:
    """Fit per-bucket log ratios on the full ``text`` of both tables. Only bucket counts are collected to the driver.

    Both sides use add-one smoothing, so an empty table gives a uniform distribution. Duplicate rows are
    all counted, and a null text has no features.
    """
    features = HashedFeatures(buckets, max_words)
    counts = run_concurrently(
        docs.sparkSession,
        *(partial(_bucket_counts, df, features) for df in (docs, target)),
    )
    (source_counts, source_total), (target_counts, target_total) = (
        (c + 1.0, float(c.sum() + buckets)) for c in counts
    )
    ratios = target_counts * source_total / (source_counts * target_total)
    return ImportanceModel(
        features,
        np.array(
            [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios],
            np.int64,
        ),
    )


def add_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, computed on the untruncated text without a shuffle.

    All three are 0 for a null text or one with no words. Duplicate rows get identical values. Existing columns with
    those names are replaced, other columns pass through, and empty input produces empty output.
    """
    weight_udf = make_text_udf(
        model.weigh, "n_words bigint, n_features bigint, weight bigint"
    )
    return with_struct_fields(docs, weight_udf(F.col("text")))


def sample_by_weight(
    weighted: DataFrame, share: float = 0.1, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add ``score`` and ``rank`` to the output of ``add_importance_weights``. Unsampled rows have a null rank.

    Of the rows with at least ``min_words`` words, exactly the fraction ``share``, rounded down, is sampled by highest
    score, with ties going to the smaller ``doc_id``. A row's noise depends only on ``seed`` and its id. Duplicate rows
    get distinct ranks, so the cutoff may fall between them. A row with a null id has a null score and is ineligible.

    Existing ``score`` and ``rank`` columns are replaced, other columns pass through, and empty input produces empty
    output. The rows are persisted as a table in the shared directory, so drop the text first if only ranks are needed.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    score = F.col("weight") + _gumbel_noise(seed)
    # The last element breaks ties between duplicate rows. It is nondeterministic until the table is written.
    sort_order = F.array(
        -score, F.col("doc_id").cast("bigint"), F.monotonically_increasing_id()
    )
    sort_key = F.when(
        (F.col("n_words") >= min_words) & score.isNotNull(), sort_order
    ).alias("key")
    keyed = weighted.drop("score", "rank").select(
        F.struct("*").alias("row"), score.alias("score"), sort_key
    )
    scored = written(keyed, "importance_scores")

    unranked = scored.withColumn("rank", F.lit(None).cast("bigint"))
    eligible = scored.filter(F.isnotnull("key"))
    if not (sample_size := math.floor(Fraction(str(share)) * eligible.count())):
        return unranked.select("row.*", "score", "rank")
    is_sampled = (
        F.col("key")
        <= int_array_literal(kth_smallest(eligible, F.col("key"), sample_size, seed))
    ).eqNullSafe(True)
    sampled, _ = with_row_number(scored.filter(is_sampled), ["key"], "rank")
    return sampled.unionByName(unranked.filter(~is_sampled)).select(
        "row.*", "score", "rank"
    )


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    share: float = 0.1,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return only the sampled documents, in full.

    Output columns and sampling rules follow ``add_importance_weights`` and ``sample_by_weight``. The cutoff is
    computed from the sort keys alone. Weights are then recomputed and rows filtered against the cutoff, so text is
    written or shuffled only for sampled documents and duplicates of the cutoff row.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1")
    weighted = add_importance_weights(docs, fit_importance_model(docs, target)).drop(
        "score", "rank"
    )
    score = F.col("weight") + _gumbel_noise(seed)
    sort_key = F.array(-F.col("score"), F.col("row.doc_id").cast("bigint"))
    eligible = weighted.filter((F.col("n_words") >= min_words) & F.isnotnull("doc_id"))
    keyed = eligible.select(
        F.struct("*").alias("row"), score.alias("score")
    ).withColumn("key", sort_key)

    keys = written(keyed.select("key"), "importance_keys")
    if not (sample_size := math.floor(Fraction(str(share)) * keys.count())):
        return keyed.filter("false").select(
            "row.*", "score", F.lit(None).cast("bigint").alias("rank")
        )
    within_cutoff = keyed.filter(
        F.col("key")
        <= int_array_literal(kth_smallest(keys, F.col("key"), sample_size, seed))
    )
    # A unique tie-breaker lets heavily duplicated rows be ranked across several tasks.
    with_tie_breaker = written(
        within_cutoff.withColumn("copy", F.monotonically_increasing_id()),
        "drawn_documents",
    )
    ranked, _ = with_row_number(with_tie_breaker, ["key", "copy"], "rank")
    return ranked.filter(F.col("rank") <= sample_size).select("row.*", "score", "rank")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    data, offsets = utf8_bytes(texts.fill_null(""))
    return TokenizedTexts.of(from_utf8_bytes(_BYTE_NORMALIZATION_TABLE[data], offsets))


def _bucket_counts(docs: DataFrame, features: HashedFeatures) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in slice_batches(batches):
            for _, buckets in features.of(_tokenize(batch["text"])):
                np.add.at(totals, buckets, 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    aggregated = partial_counts.groupBy("bucket").sum("n").toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return counts


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-FIXED_POINT_SCALE * F.log(-F.log(uniform)))
