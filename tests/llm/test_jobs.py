"""End-to-end tests for the corpus jobs against SQL, brute-force references and held-out labels."""

import os
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.brute_force import (
    fingerprint,
    hamming_components,
    reference_importance_sample,
    library_tokenizer,
    summarize_runs,
    sha256,
)
from tests.llm.corpora import split_words
from tierfit.llm import jobs, jobs_sql

JOBS = (
    jobs.near_duplicate_documents,
    jobs.quality_scores,
    jobs.repeated_passages,
    jobs.source_mixture,
    jobs.quality_verdicts,
    jobs.document_shards,
    jobs.near_duplicate_embeddings,
    jobs.length_batches,
    jobs.document_languages,
    jobs.canonical_chats,
    jobs.benchmark_like_sample,
    jobs.periodic_runs,
    jobs.token_round_trip,
    jobs.benchmark_like_documents,
    jobs.documents_without_loops,
    jobs.document_tokens,
)


@pytest.fixture(scope="module")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_column_by_doc_id(data_dir, name, column):
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table[column].to_pylist(), strict=True)
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES, id="passages"),
        pytest.param(jobs.quality_verdicts, jobs_sql.BASE_RULE_COUNTS, id="counts"),
        pytest.param(
            jobs.near_duplicate_embeddings, jobs_sql.COSINE_COMPONENTS, id="embeddings"
        ),
    ],
)
def test_job_matches_reference_sql(spark, corpus_dir, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        actual = job(spark, corpus_dir).select(expected.columns).collect()
        assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def test_near_duplicate_documents_match_all_pairs_comparison(spark, corpus_dir):
    fingerprints = {
        doc_id: fingerprint(text)
        for doc_id, text in read_column_by_doc_id(
            corpus_dir, "documents", "text"
        ).items()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in hamming_components(fingerprints).items()
    ]
    assert sorted(
        map(tuple, jobs.near_duplicate_documents(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_benchmark_like_sample_matches_full_sort(spark, corpus_dir):
    docs, target = (
        pq.read_table(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = reference_importance_sample(docs.to_pylist(), target["text"].to_pylist())
    assert sorted(
        map(tuple, jobs.benchmark_like_sample(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_periodic_runs_match_brute_force(spark, corpus_dir):
    texts = read_column_by_doc_id(corpus_dir, "documents", "text")
    expected = [
        (doc_id, *summarize_runs(split_words(text))) for doc_id, text in texts.items()
    ]
    assert sorted(
        map(tuple, jobs.periodic_runs(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_tokens_match_tiktoken_and_round_trip(spark, corpus_dir):
    expected = []
    for doc_id, text in read_column_by_doc_id(corpus_dir, "documents", "text").items():
        token_ids = library_tokenizer()(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    assert sorted(
        map(tuple, jobs.token_round_trip(spark, corpus_dir).collect())
    ) == sorted(expected)


def test_shard_metadata_covers_every_document(spark, corpus_dir):
    contents = {
        doc_id: (text or "").encode()
        for doc_id, text in read_column_by_doc_id(
            corpus_dir, "documents", "text"
        ).items()
    }
    rows = jobs.document_shards(spark, corpus_dir).collect()
    shard_sizes = Counter(row.shard for row in rows)
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents.items()
    ]

    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {(row.shard, row.slot) for row in rows} == {
        (n, slot) for n in range(16) for slot in range(shard_sizes[n])
    }
    assert all(row.grown_shard in (row.shard, 16) for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_scores,
        jobs.document_languages,
        jobs.source_mixture,
        jobs.length_batches,
    ],
)
def test_edge_case_documents_are_not_dropped(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).drop("source").collect()
    assert {row.doc_id for row in rows} == read_column_by_doc_id(
        awkward_dir, "documents", "text"
    ).keys()
    assert all(value is not None and value == value for row in rows for value in row)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "name", "label", "predicted"),
    [
        (jobs.quality_scores, "labels", "quality", "predicted"),
        (jobs.document_languages, "documents", "lang", "lang_pred"),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, larger_dir, tmp_path, job, name, label, predicted
):
    true_labels = read_column_by_doc_id(larger_dir, name, label)
    rows = sorted(job(spark, larger_dir).collect())
    correct = [
        row[predicted] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    assert sum(correct) / len(correct) >= 0.98

    tables = {
        table_name: pq.read_table(f"{larger_dir}/{table_name}.parquet")
        for table_name in ("documents", "labels")
    }
    corrupted_labels = [
        min(true_labels.values()) if is_held_out(doc_id) else value
        for doc_id, value in true_labels.items()
    ]
    tables[name] = (
        tables[name]
        .drop_columns(label)
        .append_column(label, pa.array(corrupted_labels))
    )
    for table_name, table in tables.items():
        pq.write_table(table, tmp_path / f"{table_name}.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == rows


def test_calibrated_rules_reject_low_quality_and_keep_high_quality_documents(
    spark, larger_dir
):
    quality = read_column_by_doc_id(larger_dir, "labels", "quality")
    rows = jobs.quality_verdicts(spark, larger_dir).collect()
    confusion_matrix = Counter(
        (quality.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


@pytest.mark.parametrize("job", [jobs.source_mixture, jobs.document_shards])
def test_query_plan_has_no_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Pandas", job(spark, sample_dir)._jdf.queryExecution().toString()
    )
