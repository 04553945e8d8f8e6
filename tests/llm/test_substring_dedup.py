"""Test substring deduplication against a brute-force reference that enumerates every window."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.brute_force import reference_substring_dedup
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tierfit.llm import substring_dedup as module
from tierfit.llm.substring_dedup import remove_repeated_passages


def make_overlapping_documents(seed, window):
    """Build documents from slices of earlier ones and a tiny vocabulary to produce many near matches."""
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            source = (
                rng.choice(texts)
                if texts and rng.random() < 0.7
                else rng.choices("aaab", k=2 * window)
            )
            start = rng.randint(0, len(source))
            words += source[
                start : start + rng.randint(window - 2, 3 * window)
            ] + rng.choices("xyz", k=start % 2)
        texts.append(words)
    return [
        make_document(doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), 150), texts)
    ]


def assert_matches_brute_force(result, rows, window):
    reference = zip(rows, reference_substring_dedup(rows, window), strict=True)
    expected = Counter(
        (row["doc_id"], len(split_words(row["text"])), *words)
        for row, words in reference
    )
    assert (
        Counter((row.doc_id, row.n_words, *split_words(row.text)) for row in result)
        == expected
    )
    for row in result:
        assert (
            row.n_removed
            == row.n_words - len(split_words(row.text))
            == sum(end - start for start, end in row.removed_spans)
        )


@pytest.mark.parametrize(
    ("window", "first_length", "partitions"),
    [(50, 13, 1), (50, 13, 12), (16, 2, 5), (9, 20, 3)],
)
def test_removes_exactly_the_words_in_duplicate_windows(
    spark, window, first_length, partitions
):
    rows = make_overlapping_documents(partitions, window)
    result = remove_repeated_passages(
        create_dataframe(spark, rows, partitions=partitions), window, first_length
    ).collect()
    assert_matches_brute_force(result, rows, window)
    assert sum(0 < row.n_removed < row.n_words for row in result) > 20


def test_removal_requires_fifty_words_and_preserves_other_whitespace(spark):
    passage = generate_text(1, 50)
    truncated = passage.rpartition(" ")[0]
    texts = [
        passage,
        f" Title\n\n{passage}  tail\tend\n",
        f"lead {truncated} other",
        f"head\n{passage}\n",
        f"\n{passage}",
    ]
    result = remove_repeated_passages(
        create_dataframe(spark, [make_document(*item) for item in enumerate(texts)])
    ).orderBy("doc_id")

    assert [
        (row.text, list(map(tuple, row.removed_spans))) for row in result.collect()
    ] == [
        (passage, []),
        (" Title\n\ntail\tend\n", [(1, 51)]),
        (texts[2], []),
        ("head", [(1, 51)]),
        ("", [(0, 50)]),
    ]


def test_handles_nulls_duplicate_rows_duplicate_ids_and_extra_columns(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        make_document(1, f"{first} {first}"),
        make_document(2, first),
        make_document(2, first),
        make_document(2, f"new {second}"),
    ]
    rows += [
        make_document(2, second),
        make_document(3, second),
        make_document(None, first),
        make_document(None, third),
        make_document(4, third),
    ]
    rows += [make_document(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    result = remove_repeated_passages(
        with_conflicting_columns(create_dataframe(spark, rows), "n_words")
    ).collect()

    assert_matches_brute_force(result, rows, 50)
    assert {row.doc_id: row.text for row in result if (row.doc_id or 0) >= 10} == dict(
        enumerate(EDGE_CASE_TEXTS, 10)
    )
    assert extra_columns_preserved(result)


@pytest.mark.parametrize(
    "shared", [generate_text("shared", 80), "echo " * 80], ids=["prose", "one word"]
)
def test_passage_shared_by_all_documents_does_not_create_hot_key(shared):
    texts = [
        " ".join(
            [
                generate_text(n, 60),
                *shared.split()[: 20 + n % 60],
                generate_text(-n, 60),
            ]
            * 3
        )
        for n in range(500)
    ]
    docs = pa.record_batch(
        {
            "doc_id": range(500),
            "row_hash": pa.array([0] * 500, pa.int32()),
            "text": texts,
        }
    )
    runs = pa.Table.from_batches(
        module._compare_within_partition(
            iter([docs]), module._Windows.first_runs, 50, 13
        )
    )
    keys = zip(runs["anchor_hash"].to_pylist(), runs["doc_id"].to_pylist(), strict=True)
    assert set(Counter(key for key, doc_id in keys if key != doc_id).values()) == {1}


def test_all_levels_reuse_a_single_text_shuffle(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cleaned = remove_repeated_passages(
        session.read.parquet(f"{awkward_dir}/documents.parquet")
    )
    cleaned.collect()
    final_plan = (
        cleaned._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 2
