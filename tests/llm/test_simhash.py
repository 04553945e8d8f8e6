"""Test SimHash fingerprints and their connected components against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import fingerprint, hamming_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import apply_to_values, table
from tierfit.llm import simhash as module
from tierfit.llm.simhash import (
    deduplicate_by_component,
    cluster_fingerprints,
    simhash,
    simhash_near_duplicates,
)


def make_clustered_fingerprints():
    """Return fingerprints by ID: a dense cluster that varies in few bits, sparse clusters, and random outliers."""
    rng = random.Random(3)

    def flip_bits(centre, bits, max_flips):
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    fingerprints = [flip_bits(2**64 - 1, range(0, 64, 3), 7) for _ in range(300)]
    fingerprints += [
        flip_bits(centre, range(64), 4)
        for centre in [rng.getrandbits(64) for _ in range(60)]
        for _ in range(6)
    ]
    fingerprints += [rng.getrandbits(64) for _ in range(100)]
    return dict(
        zip(rng.sample(range(10_000), len(fingerprints)), fingerprints, strict=True)
    )


def create_fingerprints_df(spark, fingerprints):
    return table(
        spark,
        doc_id=list(fingerprints),
        fingerprint=np.array(list(fingerprints.values()), np.uint64).view(np.int64),
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A\tB\n\nC  d ",
        "la la la la la lo",
        generate_text(1, 40_000),
    ]
    actual = apply_to_values(spark, lambda text: simhash(text, width), texts)
    assert [value % 2**64 for value in actual] == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize(
    ("max_distance", "pivots", "cell_size"),
    [(3, 32, 1024), (3, 32, 24), (0, 4, 2), (5, 1, 200)],
)
def test_components_match_brute_force(spark, max_distance, pivots, cell_size):
    fingerprints = make_clustered_fingerprints()
    result = cluster_fingerprints(
        create_fingerprints_df(spark, fingerprints), max_distance, pivots, cell_size
    ).collect()
    assert {row.doc_id: row.component_id for row in result} == hamming_components(
        fingerprints, max_distance
    )


def test_oversized_cells_are_split_until_within_size_limit(spark):
    nodes = (
        create_fingerprints_df(spark, make_clustered_fingerprints())
        .dropDuplicates(["fingerprint"])
        .withColumnRenamed("doc_id", "node")
    )
    sizes = {
        size: [
            len(row.members)
            for row in module._build_candidate_cells(nodes, 3, size).collect()
        ]
        for size in (1024, 24)
    }
    assert max(sizes[24]) <= 24 < max(sizes[1024])


def test_handles_blank_texts_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        make_document(5, None),
        make_document(3, ""),
        make_document(7, text),
        make_document(7, text),
        make_document(9, text.title()),
    ]
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [*rows, make_document(None, text), make_document(None, other_text)]
        ),
        "fingerprint",
    )
    components = simhash_near_duplicates(docs)

    actual = sorted(
        ((row.doc_id, row.component_id) for row in components.collect()), key=str
    )
    assert actual == [(3, 3), (5, 3), (7, 7), (7, 7), (9, 7), (None, 7), (None, None)]
    deduplicated = deduplicate_by_component(docs, components).collect()
    assert sorted(row.doc_id for row in deduplicated) == [
        3,
        7,
    ] and extra_columns_preserved(deduplicated)
