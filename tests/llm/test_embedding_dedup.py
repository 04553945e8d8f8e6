"""Tests for cover trees and embedding near-duplicate detection against all-pairs cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import reference_connected_components
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import table
from tests.support.traffic import watching
from tierfit.llm.cover_tree import (
    CoverTree,
    safe_arccos,
    find_similar_node_pairs,
    normalize_vectors,
)
from tierfit.llm.crowns import choose_num_block_groups, find_candidate_subtrees
from tierfit.llm.embedding_dedup import embedding_near_duplicates
from tierfit.llm.vector_blocks import build_blocks


def make_clustered_vectors(seed, n, dimensions):
    """Generate vectors of varying magnitude around a few centres, from exact duplicates to loose clusters."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dimensions))[rng.integers(0, 6, n)]
    noise = rng.choice([0, 1e-9, 0.02, 0.2, 0.3, 1], (n, 1)) * rng.normal(
        size=(n, dimensions)
    )
    return (centres + noise) * rng.choice([1, 1, 0.01, 50], (n, 1))


def create_vectors_df(spark, ids, vectors, element_type=pa.float64()):
    return table(
        spark,
        vec_id=pa.array(ids, pa.int64()),
        embedding=pa.array(vectors, pa.list_(element_type)),
    )


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 300),
    st.integers(1, 12),
    st.sampled_from([-0.5, 0.3, 0.95, 0.9999]),
)
def test_dual_tree_search_finds_each_similar_pair_exactly_once(
    seed, n, dimensions, threshold
):
    points = normalize_vectors(make_clustered_vectors(seed, n, dimensions))
    left, right = points[: n // 2], points[n // 3 :]
    trees = (CoverTree.build(left), CoverTree.build(right))
    pair_counts = np.zeros((len(left), len(right)))
    for left_nodes, right_nodes in find_similar_node_pairs(
        trees[0], left, trees[1], right, threshold
    ):
        for a, b in zip(left_nodes[:, None], right_nodes[:, None], strict=True):
            pair_counts[np.ix_(trees[0].members(a), trees[1].members(b))] += 1
    assert np.array_equal(pair_counts, left @ right.T >= threshold)


def test_levels_are_nested_and_their_radii_halve():
    points = normalize_vectors(make_clustered_vectors(1, 2000, 3))
    tree = CoverTree.build(points)
    level = np.zeros(1, int)
    for depth in range(12):
        assert sorted(tree.members(level)) == list(range(len(points)))
        centres = np.repeat(tree.centres(level), tree.sizes(level))
        assert (
            safe_arccos(
                (points[tree.members(level)] * points[centres]).sum(axis=1)
            ).max()
            <= np.pi / 2**depth + 1e-7
        )
        assert set(tree.centres(level)) <= set(tree.centres(level := tree.below(level)))


@pytest.mark.parametrize(
    ("block_values", "max_cells"), [(1 << 19, 1024), (400, 1024), (400, 2), (60, 25)]
)
def test_links_and_components_are_exact_for_any_partitioning(
    spark, block_values, max_cells
):
    vectors = make_clustered_vectors(2, 600, 8).astype(np.float32)
    ids = np.random.default_rng(0).permutation(600) - 300
    points = normalize_vectors(vectors)
    adjacency = points @ points.T >= 0.95
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, degree - 1, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]

    vectors_df = create_vectors_df(spark, ids, list(vectors), pa.float32())
    actual = embedding_near_duplicates(
        vectors_df, 0.95, block_values, max_cells
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_blocks_do_not_double_count_links(spark):
    vectors_df = create_vectors_df(spark, range(5), [[1.0, n / 100] for n in range(5)])
    assert {
        row[1:3]
        for row in embedding_near_duplicates(
            vectors_df, block_values=1, max_cells=1
        ).collect()
    } == {(4, 0)}


@pytest.mark.parametrize("kind", [pa.float32(), pa.float64()])
def test_duplicates_differing_only_by_signed_zero_are_linked(spark, kind):
    vectors_df = create_vectors_df(
        spark, range(3), [[1.0, -0.0], [1.0, 0.0], [1.0, -0.0]], kind
    )
    assert [row[1:3] for row in embedding_near_duplicates(vectors_df).collect()] == [
        (2, 0)
    ] * 3


def test_distant_or_fully_linked_subtrees_are_not_shuffled(spark):
    vectors = np.eye(16).repeat([20] * 15 + [300], axis=0) + np.random.default_rng(
        0
    ).normal(0, 0.01, (600, 16))
    vectors_df = create_vectors_df(spark, range(600), list(vectors))
    points_df = vectors_df.selectExpr(
        "vec_id AS node", "embedding", "1L AS copies", "xxhash64(embedding) AS digest"
    )
    candidates = find_candidate_subtrees(
        build_blocks(points_df, 400, 1024), 0.95, 400
    ).collect()
    assert candidates and all(candidate.near for candidate in candidates)

    expected = [(n, 19, n // 20 * 20) if n < 300 else (n, 299, 300) for n in range(600)]
    assert (
        sorted(
            row[:3]
            for row in embedding_near_duplicates(vectors_df, block_values=400).collect()
        )
        == expected
    )


def test_shuffle_bytes_scale_linearly_for_clustered_vectors(spark, large_batches):
    def measure_shuffle_bytes(n):
        rng = np.random.default_rng(n)
        vectors = rng.normal(size=(n // 200, 64)).repeat(200, axis=0) + rng.normal(
            0, 0.22, (n, 64)
        )
        vectors_df = create_vectors_df(spark, range(n), list(vectors))
        with watching(spark) as metrics:
            (n_links,) = (
                embedding_near_duplicates(vectors_df, block_values=1 << 16)
                .agg(F.sum("n_links"))
                .first()
            )
        clusters = normalize_vectors(vectors).reshape(-1, 200, 64)
        assert n_links == np.count_nonzero(clusters @ clusters.mT >= 0.95) - n
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(48_000) < 4.6 * measure_shuffle_bytes(12_000)


def test_block_groups_limit_replication_when_nothing_is_pruned(spark):
    assert [
        choose_num_block_groups(spark.range(1), n_blocks)
        for n_blocks in (0, 3, 100, 320)
    ] == [1, 3, 8, 20]


def test_handles_invalid_vectors_mixed_dimensions_duplicate_rows_and_null_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    rows = [
        (1, [1e200, 1e200]),
        (2, [1e-200, 1.1e-200]),
        (2, [1e-200, 1.1e-200]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (4, [1.0, 1.0, 0.1]),
        (5, [-1.0, -1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_vectors_df(spark, *zip(*rows)), "n_links", "kept", "digest"
    )

    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (None, 0, None, False),
        (3, 1, 3, True),
    ]
    expected += [
        (4, 1, 3, False),
        (5, 0, 5, True),
        *((n, 0, n, True) for n in range(10, 22)),
    ]
    assert sorted(
        map(tuple, embedding_near_duplicates(vectors_df).collect()), key=str
    ) == sorted(expected, key=str)
