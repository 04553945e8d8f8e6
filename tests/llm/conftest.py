"""Fixtures that provide edge-case and empty corpus tables in addition to the sample tables."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, edge_case_documents, generate_text


def edge_case_tables():
    docs = pa.Table.from_pylist(edge_case_documents(), DOCUMENT_SCHEMA)
    quality = [
        None if n % 7 == 0 else int(doc_id < 400)
        for n, doc_id in enumerate(docs["doc_id"].to_pylist())
    ]
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(12, 8)).repeat(8, axis=0) + rng.normal(0, 0.25, (96, 8))
    ).tolist()
    vectors += [
        None,
        [0.0] * 8,
        [1.0] * 7 + [None],
        [1.0] * 7 + [np.nan],
        [np.inf] * 8,
        vectors[0],
    ] * 2
    return {
        "documents": docs,
        "benchmark": pa.table(
            {"text": [None, "", *(generate_text(n, 40, "south") for n in range(9))]}
        ),
        "conversations": pa.table(
            {
                "conv_id": [1, 1],
                "turn": [0, 1],
                "role": ["user", None],
                "text": [None, ""],
            }
        ),
        "labels": pa.table(
            {"doc_id": docs["doc_id"], "quality": pa.array(quality, pa.int32())}
        ),
        "embeddings": pa.table(
            {
                "vec_id": range(len(vectors)),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
            }
        ),
    }


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, table in edge_case_tables().items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, table in edge_case_tables().items():
        pq.write_table(table[:0], data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
