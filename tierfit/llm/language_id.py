"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its frequent n-grams, and one lookup returns a bitmask of the languages that
contain an n-gram. A language's score for a text is the fraction of the text's n-grams that hit its filter,
corrected for the expected false positives.

The filters are sized from the n-gram counts, so they grow with the corpus. Small filters are shipped to every task.
Larger ones are partitioned by hash range and kept in a DataFrame, and the n-grams are shuffled to their range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import frozen, create_report_df, written
from tierfit.llm.bloom import (
    NormalizedTexts,
    BitSlicedBloomFilters,
    ngram_bit_positions,
    assign_hash_ranges,
)
from tierfit.llm.relations import shuffle_partitions, with_struct_fields
from tierfit.llm.texts import slice_batches, make_text_udf, xxh64
from tierfit.numerics.arrays import as_columns, as_lists, as_matrix, make_record_batch

UNDETERMINED = "und"

# ``corroborate`` only applies to a language if it retains at least this fraction of its n-gram occurrences.
_WELL_ATTESTED = 0.75
# A text with fewer highest-order n-grams than this is too short to be scored on them alone.
_MIN_LONG_NGRAMS = 50
_COUNT_BATCH_SIZE = 1 << 20
_PREDICTION_SCHEMA = "lang_pred string, lang_score double, long_ngram_score double"

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class LanguageFilters:
    """Trained filters that fit in task memory. Languages are sorted by amount of training text, descending."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    sliced: BitSlicedBloomFilters

    def identify(self, texts: pa.Array) -> dict:
        """Compute the ``identify_language`` columns for a batch of texts."""
        normalized = NormalizedTexts.of(texts)
        hit_counts = np.zeros(
            (len(texts), len(self.orders), 1 + 8 * len(self.sliced.cells))
        )
        for order_idx, order in enumerate(self.orders if self.languages else ()):
            for ngrams, rows in normalized.ngrams(order):
                hit_counts[rows[0] : rows[-1] + 1, order_idx] += self.sliced.known(
                    ngrams, rows - rows[0]
                )
        return _prediction_columns(self.languages, hit_counts, normalized.has_letter)


@dataclass(frozen=True)
class PartitionedLanguageFilters:
    """Trained filters stored in ``table``, which holds the ``masks`` for each of ``n_ranges`` hash ranges."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    n_ranges: int
    table: DataFrame


def train_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_share: float = 2e-6,
    min_ratio: float = 0.2,
    max_bytes: int = 1 << 26,
    min_coverage: float = 0.99,
    cells_per_ngram: float = 16,
    corroborate: bool = False,
) -> LanguageFilters | PartitionedLanguageFilters:
    """Build a Bloom filter per ``lang`` from the full text of all its documents. Rows with nulls are skipped.

    A language's n-grams are added in descending frequency until they cover ``min_coverage`` of its occurrences,
    with no cap on their number. Ties are added together, as is any n-gram with a relative frequency of at least
    ``min_share``. The rest are treated as typos. To exclude quoted foreign text, an n-gram's relative frequency
    must also be at least ``min_ratio`` times its maximum across the languages that select it.

    With ``corroborate``, an n-gram must also occur in two distinct texts. Each training text is then scored as if
    it had been held out, so labelled junk cannot match on its own n-grams. Languages with too little text for most
    of their n-grams to recur are exempt, because valid unseen text would score like junk too.

    No task holds more than ``max_bytes`` of filters. Larger ones are partitioned, which affects cost but not size.
    """
    spark = docs.sparkSession
    orders = tuple(sorted(orders))
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    count_ngrams = partial(_count_ngrams, orders=orders, with_witness=corroborate)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, ngram bigint, n bigint, witness int"
    )
    in_single_text = (
        (F.min("witness") == F.max("witness")) & (F.min("witness") != 0)
    ).alias("is_lone")
    counts = frozen(
        partial_counts.groupBy("lang", "ngram").agg(
            F.sum("n").alias("n"), in_single_text
        )
    )
    stats = sorted(
        _language_ngram_stats(counts, min_share, min_coverage).collect(),
        key=lambda row: (-row.total, row.lang),
    )
    languages = tuple(row.lang for row in stats)
    indexed_stats = ((bit, *row[:4]) for bit, row in enumerate(stats))

    totals = create_report_df(
        spark,
        indexed_stats,
        "bit bigint, lang string, total bigint, min_n bigint, is_sparse boolean",
    )
    share = F.col("n") / F.col("total")
    has_support = F.col("is_sparse") | ~F.col("is_lone")
    frequent = counts.join(F.broadcast(totals), "lang").filter(
        (F.col("n") >= F.col("min_n")) & has_support
    )
    ratios = frequent.select(
        "bit",
        "ngram",
        (share / F.max(share).over(Window.partitionBy("ngram"))).alias("ratio"),
    )

    capacities = [max(row.admitted, min(row.kinds, 1 / min_share)) for row in stats]
    target_cells = cells_per_ngram * np.array(
        [max(capacities[start : start + 8]) for start in range(0, len(stats), 8)]
    )
    n_ranges = max(1, int(np.ceil(target_cells.sum() / max_bytes)))
    cells = np.maximum(target_cells // n_ranges, 1).astype(np.int64)
    set_bits = partial(_set_bits, cells=cells, n_ranges=n_ranges)
    bits = ratios.filter(F.col("ratio") >= min_ratio).mapInArrow(
        set_bits, "range bigint, word bigint, bits bigint"
    )
    words = bits.groupBy("range", "word").agg(F.bit_or("bits").alias("bits"))
    by_range = words.repartition("range").sortWithinPartitions("range")
    table = by_range.mapInArrow(
        partial(_build_masks, size=cells.sum()), "range bigint, masks binary"
    )
    if n_ranges > 1:
        return PartitionedLanguageFilters(
            languages, orders, cells, n_ranges, frozen(table)
        )
    (masks,) = table.toArrow()["masks"].to_pylist() or [bytes(int(cells.sum()))]
    return LanguageFilters(
        languages, orders, BitSlicedBloomFilters(cells, np.frombuffer(masks, np.uint8))
    )


def identify_language(
    docs: DataFrame, filters: LanguageFilters | PartitionedLanguageFilters
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the fraction (0 to 1) of the full text's n-grams matching that language.

    ``long_ngram_score`` is the same fraction for the highest-order n-grams only, and is null for very short texts.

    Only ``text`` is read, so duplicate rows get the same result. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the filters had no training data. Ties are broken by most training text, then
    by language name. Existing columns with those three names are replaced and all others pass through. Empty input
    gives empty output.
    """
    if isinstance(filters, PartitionedLanguageFilters):
        return _identify_partitioned(docs, filters)
    return with_struct_fields(
        docs, make_text_udf(filters.identify, _PREDICTION_SCHEMA)(F.col("text"))
    )


def filter_by_language_score(
    docs: DataFrame,
    filters: LanguageFilters | PartitionedLanguageFilters,
    min_score: float = 0.25,
    min_long_score: float = 0.1,
) -> DataFrame:
    """Run ``identify_language`` and keep the rows whose predicted language scores at least ``min_score``.

    Random letters quickly produce every short n-gram, so a non-null ``long_ngram_score`` must also reach
    ``min_long_score``. Filters with no training data cannot score texts, so only texts without letters are dropped.
    """
    predictions = identify_language(docs, filters)
    if not filters.languages:
        return predictions.filter(F.col("text").rlike(r"\p{L}"))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("lang_score") >= min_score
    )
    return predictions.filter(
        is_identified
        & F.coalesce(F.col("long_ngram_score") >= min_long_score, F.lit(True))
    )


def _prediction_columns(
    languages: Sequence[str], hit_counts: np.ndarray, has_letter: np.ndarray
) -> dict:
    """Build the prediction columns from ``BitSlicedBloomFilters.known`` counts per n-gram order, highest last."""
    is_scorable = has_letter & bool(languages)
    total_hits = hit_counts.sum(axis=1)
    long_hits = hit_counts[:, -1]
    scores, long_scores = (
        np.clip(hits / np.maximum(hits[:, :1], 1), 0, 1)
        for hits in (total_hits, long_hits)
    )
    best_lang = 1 + scores[:, 1 : 1 + len(languages)].argmax(axis=1) if languages else 0
    pred_idx = np.arange(len(hit_counts)), best_lang * is_scorable
    return {
        "lang_pred": np.array([UNDETERMINED, *languages], object)[pred_idx[1]],
        "lang_score": scores[pred_idx] * is_scorable,
        "long_ngram_score": pa.array(
            long_scores[pred_idx] * is_scorable, mask=long_hits[:, 0] < _MIN_LONG_NGRAMS
        ),
    }


def _identify_partitioned(
    docs: DataFrame, filters: PartitionedLanguageFilters
) -> DataFrame:
    """Shuffle n-grams to their filter partitions, sum the hits per text, and join them back to predict a language."""
    languages = filters.languages
    orders = filters.orders
    cells = filters.cells
    n_ranges = filters.n_ranges
    nested_docs = docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")
    )
    rows = written(nested_docs, "unidentified")
    width = len(orders) * (1 + 8 * len(cells))
    split_by_range = partial(_ngrams_by_range, orders=orders, n_ranges=n_ranges)
    schema = "row bigint, order_no bigint, range bigint, ngrams array<bigint>"

    # Replicate each range's masks across enough salts to keep all partitions busy. Masks sort before their probes.
    n_salts = max(1, shuffle_partitions(docs) // n_ranges)
    salted_filters = filters.table.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    probes = rows.select("row", "document.text").mapInArrow(split_by_range, schema)
    probes = probes.withColumn("lane", F.pmod(F.hash("row"), n_salts))
    colocated = salted_filters.unionByName(
        probes, allowMissingColumns=True
    ).repartition("range", "lane")
    probe_filters = partial(_probe_filters, cells=cells, n_orders=len(orders))
    hits = colocated.sortWithinPartitions("range", "row").mapInArrow(
        probe_filters, "row bigint, known array<double>"
    )

    zeros = F.array_repeat(F.lit(0.0), width)
    total_hits = F.aggregate(
        F.collect_list("known"),
        zeros,
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    joined = rows.join(
        hits.groupBy("row").agg(total_hits.alias("known")), "row", "left"
    )

    def predict(texts: pa.Array, hit_counts: pa.Array) -> dict:
        by_order = as_matrix(hit_counts, width).reshape(len(texts), len(orders), -1)
        # Round so that floating-point summation order does not affect tie-breaking.
        return _prediction_columns(
            languages, by_order.round(6), NormalizedTexts.of(texts).has_letter
        )

    prediction = make_text_udf(predict, _PREDICTION_SCHEMA)(
        F.col("document.text"), F.coalesce("known", zeros)
    ).alias("verdict")
    output_cols = [field.split()[0] for field in _PREDICTION_SCHEMA.split(",")]
    return joined.select(
        F.col("document").dropFields(*output_cols).alias("rest"), prediction
    ).select("rest.*", "verdict.*")


def _ngrams_by_range(
    batches: _Batches, orders: Sequence[int], n_ranges: int
) -> _Batches:
    for docs in slice_batches(batches):
        normalized = NormalizedTexts.of(docs["text"])
        for order_idx, order in enumerate(orders):
            for ngrams, doc_indices in normalized.ngrams(order):
                keys = {
                    "row": docs["row"].to_numpy()[doc_indices],
                    "order_no": order_idx,
                }
                batch = make_record_batch(
                    **keys,
                    range=assign_hash_ranges(ngrams, n_ranges),
                    ngrams=ngrams.view(np.int64),
                )
                grouped = (
                    pa.table(batch)
                    .group_by([*keys, "range"], use_threads=False)
                    .aggregate([("ngrams", "list")])
                )
                yield from grouped.rename_columns(batch.column_names).to_batches()


def _probe_filters(batches: _Batches, cells: np.ndarray, n_orders: int) -> _Batches:
    """Count the filter hits for each n-gram list. A range's masks, if it has any, must precede its lists."""
    for _, range_batches in _group_by_range(batches):
        filters = BitSlicedBloomFilters(cells, np.zeros(cells.sum(), np.uint8))
        for batch in range_batches:
            if masks := batch["masks"][0].as_py():
                filters = BitSlicedBloomFilters(cells, np.frombuffer(masks, np.uint8))
            if len(probes := batch.filter(batch["row"].is_valid())):
                ngrams = probes["ngrams"].flatten().to_numpy()
                rows = probes["ngrams"].value_parent_indices().to_numpy()
                hit_counts = np.zeros((len(probes), n_orders, 1 + 8 * len(cells)))
                hit_counts[np.arange(len(probes)), probes["order_no"]] = filters.known(
                    ngrams.view(np.uint64), rows
                )
                yield pa.record_batch(
                    {
                        "row": probes["row"],
                        "known": as_lists(hit_counts.reshape(len(probes), -1)),
                    }
                )


def _language_ngram_stats(
    counts: DataFrame, min_share: float, min_coverage: float
) -> DataFrame:
    """Compute per-``lang`` statistics: ``total`` occurrences, the count threshold ``min_n``, the ``is_sparse`` flag,
    and the numbers of distinct (``kinds``) and selected (``admitted``) n-grams.

    The windows run over a language's distinct counts, of which there are fewer than ``sqrt(2 * total)``.
    """
    histogram = counts.groupBy("lang", "n").agg(
        F.count("*").alias("kinds"), F.count_if("is_lone").alias("lone_kinds")
    )
    lang_window = Window.partitionBy("lang")
    occurrences = F.col("n") * F.col("kinds")
    total = F.sum(occurrences).over(lang_window)
    more_frequent = (
        F.sum(occurrences).over(lang_window.orderBy(F.desc("n"))) - occurrences
    )
    flagged = histogram.withColumn(
        "enters",
        (F.col("n") / total >= min_share) | (more_frequent < min_coverage * total),
    )
    return flagged.groupBy("lang").agg(
        F.sum(occurrences).alias("total"),
        F.min(F.when(F.col("enters"), F.col("n"))).alias("min_n"),
        (
            F.sum(F.col("n") * F.col("lone_kinds"))
            > (1 - _WELL_ATTESTED) * F.sum(occurrences)
        ).alias("is_sparse"),
        F.sum("kinds").alias("kinds"),
        F.sum(F.when(F.col("enters"), F.col("kinds")).otherwise(0)).alias("admitted"),
    )


def _count_ngrams(
    batches: _Batches, orders: Sequence[int], with_witness: bool
) -> _Batches:
    """Yield partial counts by language and n-gram.

    If ``with_witness`` is set and an n-gram occurs in only one text, ``witness`` is that text's hash; otherwise 0.
    """

    def merge_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        totals = pa.Table.from_batches(partials).group_by(
            ["lang", "ngram"], use_threads=False
        )
        totals = totals.aggregate(
            [("n", "sum"), ("witness", "min"), ("witness", "max")]
        )
        witness_min, witness_max = as_columns(totals, "witness_min", "witness_max")
        columns = [
            totals["lang"],
            totals["ngram"],
            totals["n_sum"],
            witness_min * (witness_min == witness_max),
        ]
        return pa.table(columns, partials[0].column_names).to_batches()

    def count_for_language(lang: pa.Scalar, texts: pa.Array) -> _Batches:
        normalized = NormalizedTexts.of(texts)
        text_hashes = xxh64(texts, 0).astype(np.int32) | 1
        for blocks in filter(
            None, (list(normalized.ngrams(order)) for order in orders)
        ):
            ngrams, doc_indices = map(np.concatenate, zip(*blocks, strict=True))
            encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
            codes = encoded.indices.to_numpy().astype(np.intp)
            witness = np.zeros(len(encoded.dictionary), np.int32)
            if with_witness:
                witness[codes] = source_hashes = text_hashes.take(doc_indices)
                witness[
                    np.bincount(codes, witness.take(codes) != source_hashes) > 0
                ] = 0
            counts = {
                "ngram": encoded.dictionary,
                "n": np.bincount(codes),
                "witness": witness,
            }
            yield pa.record_batch({"lang": pa.repeat(lang, len(witness)), **counts})

    buffer = []
    for docs in slice_batches(batches):
        for lang in docs["lang"].unique():
            buffer += count_for_language(
                lang, docs["text"].filter(pc.equal(docs["lang"], lang))
            )
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _set_bits(batches: _Batches, cells: np.ndarray, n_ranges: int) -> _Batches:
    """Yield the filter bits to set for each language's n-grams, keyed by hash range and 64-bit word index."""
    for batch in batches:
        ngrams = batch["ngram"].to_numpy().view(np.uint64)
        bit = ngram_bit_positions(ngrams, batch["bit"].to_numpy(), cells)
        yield make_record_batch(
            range=assign_hash_ranges(ngrams, n_ranges),
            word=bit // 64,
            bits=np.int64(1) << bit % 64,
        )


def _build_masks(batches: _Batches, size: int) -> _Batches:
    for range_id, range_batches in _group_by_range(batches):
        words = np.zeros(-(-size // 8), "<i8")
        for batch in range_batches:
            words[batch["word"].to_numpy()] = batch["bits"].to_numpy()
        yield pa.record_batch({"range": [range_id], "masks": [words.tobytes()[:size]]})


def _group_by_range(batches: _Batches) -> Iterator[tuple[int, _Batches]]:
    """Group rows into ``(range, batches)`` pairs. The input must be sorted by ``range``."""
    chunks = (
        batch.filter(pc.equal(batch["range"], key))
        for batch in batches
        for key in batch["range"].unique()
    )
    return groupby(chunks, lambda chunk: chunk["range"][0].as_py())
