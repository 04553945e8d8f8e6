"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Distinct vectors are partitioned into blocks of nearby vectors, each with its own cover tree. The upper levels of all
trees are traversed first, without the vectors (see ``crowns``), and only the unpruned subtrees are shuffled. Blocks
are assigned to small groups, and each task traverses the remaining subtree pairs between two groups. Vector pairs are
never materialized: a task returns each vector's neighbour count and just enough edges to preserve connectivity.

Pruning is effective when the vectors are clustered. When they are uniformly distributed in high dimensions, no
exact search can prune much, and the cost approaches that of a blocked all-pairs matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.llm.components import (
    LINKS_AT_ONCE,
    connected_components,
    local_connected_components,
)
from tierfit.llm.cover_tree import find_similar_node_pairs, normalize_vectors
from tierfit.llm.crowns import choose_num_block_groups, find_candidate_subtrees
from tierfit.llm.relations import salted_join
from tierfit.llm.vector_blocks import Block, build_blocks

_NEIGHBOUR_COLUMNS = ("node", "digest", "near", "root")


def embedding_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    block_values: int = 1 << 19,
    max_cells: int = 1024,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows match when the cosine similarity of their ``embedding``, in double precision, is at least ``threshold``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the minimum id in its connected component, and
    ``kept`` flags that id. No match is missed. ``block_values`` (the approximate number of values per block) and
    ``max_cells`` (the approximate fan-out when splitting an oversized cell) affect performance only.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different dimensions never match. Duplicate rows match each other and are all returned. A row with a null
    id matches nothing, has no component and is not kept. Other columns are not read, and empty input
    produces empty output.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be at least -1 and below 1")
    embedding, [(_, dtype)] = F.col("embedding"), vectors.select("embedding").dtypes
    rows = vectors.select(
        "vec_id",
        embedding if dtype == "array<float>" else embedding.cast("array<double>"),
    )
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(embedding, lambda value: value != 0)
    )
    rows = rows.withColumn("embedding", F.when(is_valid, embedding))

    # Map-side aggregation collapses identical vectors into one point, weighted by their row count.
    aggregates = F.min("vec_id").cast("bigint").alias("node"), F.count("*").alias(
        "copies"
    )
    points = frozen(
        rows.dropna()
        .groupBy("embedding")
        .agg(*aggregates)
        .withColumn("digest", F.xxhash64(embedding))
    )
    neighbours = frozen(
        _find_all_neighbours(
            frozen(build_blocks(points, block_values, max_cells)),
            threshold,
            block_values,
        )
    )

    roots = connected_components(neighbours.filter(F.col("node") != F.col("root")))
    neighbour_counts = neighbours.groupBy("node", "digest").agg(
        F.sum("near").alias("near")
    )
    # Join rows back to their points on a 128-bit hash to avoid shuffling the vectors again.
    join_key = F.when(
        embedding.isNotNull(),
        F.array(*(F.xxhash64(F.lit(seed), embedding) for seed in range(2))),
    )
    keyed_rows = frozen(rows.select("vec_id", join_key.alias("identity")))
    keyed_points = points.select("node", "digest", join_key.alias("identity"))
    results = keyed_points.join(neighbour_counts, ["node", "digest"], "left").join(
        roots, "node", "left"
    )
    component_id = F.coalesce("root", "node", F.col("vec_id").cast("bigint"))
    return salted_join(keyed_rows, results, "identity", "vec_id").select(
        "vec_id",
        # Exclude each point's match with itself.
        F.coalesce(F.col("near") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _find_all_neighbours(
    blocks: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Combine the neighbours found within blocks, resolved from summaries, and found between candidate subtrees."""
    candidates = frozen(find_candidate_subtrees(blocks, threshold, block_values))
    n_groups = choose_num_block_groups(blocks, blocks.count())
    schema = ", ".join(f"{name} bigint" for name in _NEIGHBOUR_COLUMNS)
    group_id = F.pmod("block_id", F.lit(n_groups))

    def join_to_blocks(df: DataFrame, how: str) -> DataFrame:
        entries = F.collect_list(F.struct(*df.drop("block_id").columns)).alias("listed")
        return blocks.join(df.groupBy("block_id").agg(entries), "block_id", how)

    resolved = (
        candidates.filter("near > 0")
        .groupBy("block_id", "subtree", "root")
        .agg(F.sum("near").alias("near"))
    )
    local_neighbours = join_to_blocks(resolved, "left").mapInArrow(
        lambda batches: _find_local_neighbours(batches, threshold), schema
    )

    by_target_group = candidates.filter("near = 0").groupBy(
        "block_id", F.pmod("other", F.lit(n_groups)).alias("opposite")
    )
    requests = by_target_group.agg(
        F.collect_set("other").alias("others"),
        F.collect_set("subtree").alias("subtrees"),
    )
    pruned_schema = (
        "opposite bigint, others array<bigint>, block_id bigint, block binary"
    )
    pruned_blocks = join_to_blocks(requests, "inner").mapInArrow(
        _emit_candidate_subtrees, pruned_schema
    )
    by_group_pair = pruned_blocks.groupBy(
        F.least(group_id, "opposite"), F.greatest(group_id, "opposite")
    )
    return local_neighbours.union(
        by_group_pair.applyInArrow(
            lambda table: _find_cross_block_neighbours(table, threshold), schema
        )
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Block, list[dict]]]:
    for block_id, data, entries in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        yield block_id, Block.from_bytes(data), entries or []


def _find_local_neighbours(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for _, block, resolved in _iter_blocks(batches):
        yield _neighbours([block], threshold)
        if resolved:
            subtrees, roots, counts = np.transpose(
                [list(entry.values()) for entry in resolved]
            )
            rows = block.tree.members(subtrees)
            sizes = block.tree.sizes(subtrees)
            columns = [
                block.node[rows],
                block.digest[rows],
                np.repeat(counts, sizes),
                np.repeat(roots, sizes),
            ]
            yield pa.record_batch(columns, list(_NEIGHBOUR_COLUMNS))


def _emit_candidate_subtrees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit each block once per target group, pruned to the subtrees that group needs."""
    for block_id, block, requests in _iter_blocks(batches):
        for request in requests:
            pruned_block = block.holding(np.array(request.pop("subtrees")))
            yield pa.RecordBatch.from_pylist(
                [request | {"block_id": block_id, "block": pruned_block.to_bytes()}]
            )


def _find_cross_block_neighbours(table: pa.Table, threshold: float) -> pa.Table:
    """Find neighbours for the candidate block pairs across two groups, or within a single group."""
    ids = table["block_id"].to_pylist()
    blocks = {
        block_id: Block.from_bytes(data.as_py())
        for block_id, data in zip(ids, table["block"], strict=True)
    }
    pairs = (
        (left, right)
        for left, right_ids in zip(ids, table["others"].to_pylist(), strict=True)
        for right in right_ids
    )
    results = (
        _neighbours([blocks[left], blocks[right]], threshold)
        for left, right in pairs
        if left < right
    )
    return pa.Table.from_batches(
        results, pa.schema(dict.fromkeys(_NEIGHBOUR_COLUMNS, pa.int64()))
    )


def _neighbours(blocks: list[Block], threshold: float) -> pa.RecordBatch:
    """Return the points that have neighbours in the other block, or in the same block if only one is given.

    ``near`` is the total row count of those neighbours, and ``root`` is the minimum node id reachable through
    the edges found here.
    """
    left, right = blocks[0], blocks[-1]
    weights = [block.tree.totals(block.copies) for block in (left, right)]
    counts_by_node = [np.zeros_like(weight) for weight in weights]
    edges = []
    n_buffered = 0
    for a, b in find_similar_node_pairs(
        left.tree,
        normalize_vectors(left.vectors),
        right.tree,
        normalize_vectors(right.vectors),
        threshold,
    ):
        np.add.at(counts_by_node[0], a, weights[1][b])
        np.add.at(counts_by_node[1], b, weights[0][a])
        edges.append(
            (left.node[left.tree.centres(a)], right.node[right.tree.centres(b)])
        )
        if (n_buffered := n_buffered + len(a)) > LINKS_AT_ONCE:
            edges = [local_connected_components(*np.hstack(edges))]
            n_buffered = 0

    block_results = []
    for block, counts in zip(blocks, counts_by_node, strict=False):
        nodes = np.flatnonzero(counts)
        members = block.tree.members(nodes)
        sizes = block.tree.sizes(nodes)
        edges.append(
            (
                block.node[members],
                np.repeat(block.node[block.tree.centres(nodes)], sizes),
            )
        )
        n_neighbours = np.zeros_like(block.copies)
        np.add.at(n_neighbours, members, np.repeat(counts[nodes], sizes))
        block_results.append(
            np.stack([block.node, block.digest, n_neighbours])[:, n_neighbours > 0]
        )
    node, digest, n_neighbours = np.hstack(block_results)
    linked_nodes, roots = local_connected_components(*np.hstack(edges))
    return pa.record_batch(
        [node, digest, n_neighbours, roots[np.searchsorted(linked_nodes, node)]],
        list(_NEIGHBOUR_COLUMNS),
    )
