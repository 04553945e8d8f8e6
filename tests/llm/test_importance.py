"""Tests for importance resampling and quickselect against a pure-Python reference and a full sort."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import reference_importance_sample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import table
from tests.support.traffic import watching
from tierfit.llm.importance import (
    sample_by_weight,
    add_importance_weights,
    fit_importance_model,
    resample_documents,
)
from tierfit.llm.quickselect import kth_smallest

TARGET_TEXTS = [generate_text(-n, 300, "south") for n in range(20)]
RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


@pytest.mark.parametrize(
    ("k", "pivots"), [(1, 32), (300, 32), (600, 32), (451, 1), (77, 3)]
)
def test_quickselect_matches_full_sort(spark, monkeypatch, k, pivots):
    monkeypatch.setattr("tierfit.llm.quickselect.PIVOTS_PER_ROUND", pivots)
    rng = random.Random(3)
    keys = [(0, 5)] * 200 + [
        (rng.randint(-9, 9), rng.randint(-(2**63), 2**63 - 1)) for _ in range(399)
    ]
    keys.append((-(2**63), -(2**63)))
    df = table(spark, first=[key[0] for key in keys], second=[key[1] for key in keys])
    assert kth_smallest(df, F.array("first", "second"), k) == sorted(keys)[k - 1]


def test_quickselect_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="no place 4 among 3"):
        kth_smallest(spark.range(3), F.array("id"), 4)


@pytest.mark.parametrize(
    ("percent", "buckets", "max_words"),
    [(10, 10_000, 1), (57, 101, 3), (100, 1, 2), (0, 7, 1)],
)
def test_weights_and_ranks_match_reference_for_edge_cases_and_duplicates(
    spark, percent, buckets, max_words
):
    rows = [
        make_document(n, generate_text(n, 3 * n, ["north", "south"][n % 2]).title())
        for n in range(60)
    ]
    rows += [
        make_document(100 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "a_b-c@D[e`f{g/0:9\x7fÉ " * 5])
    ]
    rows += [rows[31]] * 30 + [
        make_document(None, generate_text(1, 50)),
        make_document(-(2**62), generate_text("huge", 130_000)),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "weight", "score", "row", "_range", "_slot"
    ).drop("rank")
    model = fit_importance_model(
        docs, table(spark, text=[*TARGET_TEXTS, None]), buckets, max_words
    )
    result_df = sample_by_weight(
        add_importance_weights(docs, model), share=percent / 100
    )

    expected = reference_importance_sample(
        rows, TARGET_TEXTS, percent, buckets=buckets, max_words=max_words
    )
    assert Counter(map(tuple, result_df.select(*RESULT_COLUMNS).collect())) == Counter(
        expected
    )
    assert extra_columns_preserved(
        result_df.withColumn("rank", F.col("_slot")).collect()
    )


def test_score_ties_are_broken_by_smallest_id(spark):
    df = spark.range(200).selectExpr("id AS doc_id", "20 AS n_words", "0L AS weight")
    tied_df = sample_by_weight(df).withColumn("weight", -F.col("score"))
    assert sorted(
        sample_by_weight(tied_df).dropna().select("doc_id", "rank").collect()
    ) == [(n, n + 1) for n in range(20)]


def test_sampled_documents_keep_full_text_and_resemble_target(spark):
    rows = [
        make_document(n, generate_text(n, 60, lang), lang)
        for n, lang in enumerate(["north", "east", "north", "south"] * 50)
    ]
    sampled = resample_documents(
        create_dataframe(spark, rows),
        table(spark, text=[generate_text(0, 100_000, "south")]),
    ).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 21))
    assert all(row.text == rows[row.doc_id]["text"] for row in sampled)
    assert sum(row.lang == "south" for row in sampled) >= 16


def test_resampling_splits_duplicates_at_cutoff_and_preserves_extra_columns(spark):
    rows = [make_document(n, generate_text(n, 3 * n)) for n in range(40)] + [
        make_document(50, generate_text(50, 30))
    ] * 60
    rows += [
        make_document(None, generate_text(1, 50)),
        *(make_document(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, rows), "score", "row", "copy"
    )
    actual = resample_documents(
        docs, table(spark, text=TARGET_TEXTS), share=0.5
    ).collect()

    expected = [
        row for row in reference_importance_sample(rows, TARGET_TEXTS, 50) if row[-1]
    ]
    assert sorted(
        tuple(row[name] for name in RESULT_COLUMNS) for row in actual
    ) == sorted(expected)
    assert 0 < sum(row.doc_id == 50 for row in actual) < 60
    assert extra_columns_preserved(
        [row.asDict() | {"rank": row["copy"]} for row in actual]
    )


def test_resampling_materializes_only_sampled_texts(spark):
    docs = create_dataframe(
        spark,
        [
            make_document(n, random.Random(n).randbytes(6000).hex(" ", 30))
            for n in range(200)
        ],
    )
    with watching(spark) as metrics:
        assert (
            resample_documents(
                docs, table(spark, text=TARGET_TEXTS), share=0.05
            ).count()
            == 10
        )
    assert metrics.total("Output Metrics", "Bytes Written") < 0.15 * 200 * 12_000


def test_only_sampled_rows_are_sorted(spark):
    df = spark.range(200_000, numPartitions=2).selectExpr(
        "id AS doc_id", "20 AS n_words", "id % 3 AS weight"
    )
    with watching(spark) as metrics:
        ranks = sample_by_weight(df, share=0.01).dropna().select("rank").collect()
    assert (
        sorted(rank for (rank,) in ranks) == list(range(1, 2001))
        and metrics.rows_shuffled < 12_000
    )


def test_empty_tables(spark):
    empty_df = create_dataframe(spark, [])
    docs = create_dataframe(
        spark, [make_document(n, generate_text(n, 30)) for n in range(10)]
    )
    assert resample_documents(empty_df, docs).collect() == []
    assert [row.rank for row in resample_documents(docs, empty_df).collect()] == [1]
