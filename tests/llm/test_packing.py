"""Test length bucketing against brute-force search, and batching with a token round trip."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    generate_text,
    with_conflicting_columns,
)
from tierfit.llm.packing import (
    BytePairTokenizer,
    collate,
    optimal_boundaries,
    pack_by_length,
)

END, PAD = 50_256, -1


def count_padded_tokens(histogram, bounds):
    return sum(
        count * min(bound for bound in bounds if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    bounds = optimal_boundaries(
        np.array([histogram.get(length, 0) for length in range(41)]), buckets
    )
    candidates = [
        (*inner, max(histogram))
        for size in range(buckets)
        for inner in combinations(histogram, size)
    ]
    assert len(bounds) <= buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_boundary_ties_prefer_shorter_length():
    assert optimal_boundaries(np.array([0, 1, 1, 1]), 2).tolist() == [1, 3]


def test_batches_respect_token_budget_and_preserve_all_tokens(spark):
    rows = [make_document(n, generate_text(n, n % 40)) for n in range(200)] + [
        make_document(200, generate_text(0, 9000))
    ]
    rows += [
        make_document(None, text) for text in (*EDGE_CASE_TEXTS, "<|endoftext|>")
    ] + [rows[39]] * 3
    docs = with_conflicting_columns(create_dataframe(spark, rows), "bucket", "length")
    tokenizer = BytePairTokenizer.load()
    packed = pack_by_length(
        docs,
        tokenizer,
        max_length=64,
        buckets=4,
        token_budget=256,
        end_token=tokenizer.end_token,
    )
    sequences = packed.collect()
    batches = {row.batch_id: row for row in collate(packed, PAD).collect()}

    actual, batch_sizes = Counter(), defaultdict(dict)
    for sequence in sequences:
        batch = batches[sequence.batch_id]
        ids, length = (
            batch.input_ids[sequence.batch_row],
            batch.lengths[sequence.batch_row],
        )
        assert length == sequence.n_tokens and ids[length:] == [PAD] * (
            sequence.padded_length - length
        )
        actual[sequence.doc_id, sequence.token_start, *ids[:length]] += 1
        batch_sizes[sequence.padded_length][sequence.batch_id] = len(batch.input_ids)
    tokens = [
        (row["doc_id"], [*tokenizer(row["text"] or "").tolist(), END]) for row in rows
    ]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 64])
        for doc_id, ids in tokens
        for i in range(0, len(ids), 64)
    )
    assert all(END not in ids[:-1] for _, ids in tokens)

    plan = pack_by_length(docs, tokenizer, max_length=64, buckets=4, token_budget=256)
    assert Counter(plan.collect()) == Counter(packed.drop("token_ids").collect())
    assert sorted(batches) == list(range(len(batches)))
    assert (
        sorted(batch_sizes)
        == optimal_boundaries(
            np.bincount([row.n_tokens for row in sequences]), 4
        ).tolist()
    )
    for padded_length, size_by_batch in batch_sizes.items():
        *full_sizes, last_size = (
            size_by_batch[batch_id] for batch_id in sorted(size_by_batch)
        )
        assert (
            set(full_sizes) <= {256 // padded_length}
            and last_size <= 256 // padded_length
        )


def test_packing_accepts_custom_tokenizer_and_is_independent_of_partitioning(spark):
    rows = [make_document(n, "x" * (n % 23)) for n in range(150)]
    baseline, repartitioned = (
        pack_by_length(
            create_dataframe(spark, rows, partitions=n), str.encode, 16, 3, 64
        ).collect()
        for n in (1, 7)
    )
    assert sorted(baseline) == sorted(repartitioned) and sum(
        row.n_tokens for row in baseline
    ) == sum(n % 23 + 1 for n in range(150))


def test_buckets_are_interleaved_in_proportion_to_batch_count(spark):
    lengths = [3] * 16 + [7] * 54 + [15] * 36
    packed = pack_by_length(
        create_dataframe(spark, [make_document(n, "x" * n) for n in lengths]),
        str.encode,
        16,
        3,
        48,
    )
    batches = sorted({(row.batch_id, row.bucket) for row in packed.collect()})
    schedule = sorted(
        (Fraction(2 * k + 1, 2 * n), bucket)
        for bucket, n in enumerate([2, 9, 12])
        for k in range(n)
    )
    assert batches == list(enumerate(bucket for _, bucket in schedule))


def test_interleaving_ties_are_ordered_by_ascending_length(spark):
    packed = pack_by_length(
        create_dataframe(spark, [make_document(n, "x" * n) for n in [5, 6, 7] * 2]),
        str.encode,
        8,
        3,
        8,
    )
    assert sorted((row.batch_id, row.bucket) for row in packed.collect()) == list(
        enumerate([0, 1, 2] * 2)
    )


def test_keep_order_preserves_file_or_sorted_join_order_within_buckets(spark, tmp_path):
    rows = [make_document(n, "x" * (n * 7 % 40)) for n in range(300)]
    # Spark reads the largest file first, and a lexicographic sort would put the last two files second and third.
    for part, (start, stop) in zip(
        (0, 20_000, 100_000, 100_001), pairwise((0, 10, 60, 270, 300)), strict=True
    ):
        pq.write_table(
            pa.Table.from_pylist(rows[start:stop]), tmp_path / f"part-{part:05}.parquet"
        )
    parquet_df = with_conflicting_columns(
        spark.read.parquet(str(tmp_path)), "row", "place"
    )
    joined_df = parquet_df.join(parquet_df.select("doc_id"), "doc_id").orderBy("doc_id")

    for docs in (parquet_df, joined_df):
        packed = pack_by_length(docs, str.encode, 16, 3, 64, keep_order=True).collect()
        in_batch_order = sorted(
            packed, key=lambda row: (row.bucket, row.batch_id, row.batch_row)
        )
        assert in_batch_order == sorted(
            packed, key=lambda row: (row.bucket, row.doc_id, row.token_start)
        )
        assert len({(row.batch_id, row.batch_row) for row in packed}) == len(packed)
        assert sum(row.n_tokens for row in packed) == sum(
            len(row["text"]) + 1 for row in rows
        )


def test_tokenizer_handles_millions_of_consecutive_spaces():
    tokenizer = BytePairTokenizer.load()
    assert tokenizer(" " * 3_000_000 + "word").tolist() == [
        *tokenizer(" ")
    ] * 2_999_999 + [*tokenizer(" word")]
