"""Connected components of the near-duplicate graph.

Implements the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
with each task first merging the edges in its own partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.llm.relations import salted_join

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_AT_ONCE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per non-root ``node``, with the smallest node in its component as ``root``.

    Each edge points from a ``node`` to a smaller ``root``, as produced by ``to_star_edges``. A retried task may
    connect the same nodes with different edges, and mixing two attempts could lose connectivity. ``edges_df`` must
    therefore be checkpointed, as every iteration here is. The iteration count is logarithmic in the longest path.
    """
    while True:
        sorted_df = (
            edges_df.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest_df = frozen(sorted_df.mapInArrow(_merge_partition_edges, EDGE_SCHEMA))
        unconverged_df = frozen(_find_unconverged_nodes(forest_df))
        if unconverged_df.isEmpty():
            return forest_df
        joined_df = salted_join(forest_df, unconverged_df, "root", spread_by="node")
        edges_df = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the ``(left, right)`` edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its smallest node."""
    nodes, roots = local_connected_components(left, right)
    is_non_root = nodes != roots
    return pa.record_batch({"node": nodes[is_non_root], "root": roots[is_non_root]})


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
        )
        if buffer.shape[1] >= LINKS_AT_ONCE:
            # The last node's edges may continue in the next batch and must be merged together.
            split_index = np.searchsorted(buffer[0], buffer[0, -1])
            yield to_star_edges(*buffer[:, :split_index])
            buffer = buffer[:, split_index:]
    yield to_star_edges(*buffer)


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Find nodes with multiple parents or with both a parent and a child. ``above`` is the smallest parent."""
    as_node = F.struct(F.col("node").alias("root"), F.col("root").alias("above"))
    as_root = F.struct(F.col("root"), F.lit(None).cast("bigint").alias("above"))
    endpoints_df = forest_df.select(F.inline(F.array(as_node, as_root)))
    degrees_df = endpoints_df.groupBy("root").agg(
        F.min("above").alias("above"), F.count("*").alias("roles")
    )
    return degrees_df.filter(F.col("above").isNotNull() & (F.col("roles") > 1)).drop(
        "roles"
    )
