"""Partition a table of vectors into blocks of neighbours, each indexed by its own cover tree.

Oversized cells are split recursively by sampling some of their vectors as centres and assigning each vector to the
nearest one. Centres are sampled at random, so they follow the data density, and are never collected to the driver.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, union_all
from tierfit.llm.cover_tree import CoverTree, normalize_vectors
from tierfit.operators.joins import sized_lookup_join

# A cell is hash-partitioned into blocks once it fits in _BLOCKS_PER_CELL blocks or reaches depth _MAX_LEVELS.
_BLOCKS_PER_CELL, _MAX_LEVELS = 2, 4
_BLOCKS_PER_TASK = 4
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Block:
    """Distinct vectors of the same dimension and their cover tree. ``node`` and ``digest`` identify each vector."""

    node: np.ndarray
    digest: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    tree: CoverTree

    @classmethod
    def of(
        cls,
        node: np.ndarray,
        digest: np.ndarray,
        copies: np.ndarray,
        vectors: np.ndarray,
    ) -> Block:
        """Create a block and build its cover tree."""
        return cls(
            node, digest, copies, vectors, CoverTree.build(normalize_vectors(vectors))
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Block:
        """Deserialize a block written by ``to_bytes``."""
        node, digest, copies, vectors, *tree_arrays = np.load(io.BytesIO(data)).values()
        return cls(node, digest, copies, vectors, CoverTree(*tree_arrays))

    def to_bytes(self) -> bytes:
        """Serialize the block to a single binary value that Spark can shuffle without decoding."""
        buffer = io.BytesIO()
        np.savez(
            buffer,
            self.node,
            self.digest,
            self.copies,
            self.vectors,
            *vars(self.tree).values(),
        )
        return buffer.getvalue()

    def holding(self, subtrees: np.ndarray) -> Block:
        """Return a block containing all vectors in the disjoint ``subtrees``, and at most twice that many in total."""
        rows = np.sort(self.tree.members(subtrees))
        if 2 * len(rows) > len(self.node):
            return self
        return Block.of(
            self.node[rows], self.digest[rows], self.copies[rows], self.vectors[rows]
        )


def build_blocks(points: DataFrame, values_per_block: int, max_cells: int) -> DataFrame:
    """Partition points into blocks of about ``values_per_block`` scalars, returning ``block_id`` and ``block``.

    ``max_cells`` caps the expected number of child cells per split.
    """
    pending = points.withColumn("cell", F.size("embedding").cast("bigint"))
    leaves = []
    n_blocks = F.ceil(
        F.sum(F.size("embedding").cast("bigint")) / values_per_block
    ).alias("blocks")
    for level in range(_MAX_LEVELS + 1):
        cell_sizes = frozen(
            pending.groupBy("cell").agg(F.count("*").alias("size"), n_blocks)
        )
        with_sizes = sized_lookup_join(
            pending, cell_sizes, ["cell"], "inner", ["digest"]
        )
        should_split = (F.col("blocks") > _BLOCKS_PER_CELL) & (
            level < _MAX_LEVELS and max_cells > 1
        )
        leaves.append(with_sizes.filter(~should_split))
        if cell_sizes.filter(should_split).isEmpty():
            break
        pending = frozen(
            _split_cells(with_sizes.filter(should_split), level, max_cells)
        )
    assigned = union_all(leaves).withColumn(
        "block_id", F.xxhash64("cell", F.pmod("digest", "blocks"))
    )
    return assigned.groupBy("block_id").applyInArrow(
        _build_block, "block_id bigint, block binary"
    )


def _split_cells(oversized: DataFrame, level: int, max_cells: int) -> DataFrame:
    """Sample centres within each cell and reassign its points to the child ``cell`` of their nearest centre."""
    n_tasks = F.ceil(F.col("blocks") / _BLOCKS_PER_TASK)
    n_centres = F.least(F.col("blocks") * 1.5, F.lit(max_cells))
    sampled = oversized.filter(
        F.pmod(F.xxhash64(F.lit(level), "digest"), "size") < n_centres
    )
    centres = sampled.select(
        F.col("cell").alias("parent"),
        F.explode(F.sequence(F.lit(0), n_tasks - 1)).alias("task"),
        F.xxhash64("cell", "digest").alias("child"),
        F.col("embedding").alias("centre"),
    )
    points = oversized.withColumn("task", F.pmod("digest", n_tasks)).drop(
        "size", "blocks"
    )
    cogrouped = points.groupBy("cell", "task").cogroup(
        centres.groupBy("parent", "task")
    )
    return cogrouped.applyInArrow(
        lambda rows, cell_centres: _assign_nearest_centre(rows, cell_centres),
        points.drop("task").schema,
    )


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)


def _assign_nearest_centre(rows: pa.Table, centres: pa.Table) -> pa.Table:
    if len(rows) and len(centres):
        centres = centres.sort_by("child")
        points = normalize_vectors(_to_matrix(rows["embedding"]))
        unit_centres = normalize_vectors(_to_matrix(centres["centre"])).T
        batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
        nearest = np.concatenate(
            [(batch @ unit_centres).argmax(axis=1) for batch in batches]
        )
        rows = rows.drop_columns("cell").append_column(
            "cell", centres["child"].take(nearest)
        )
    return rows.drop_columns("task")


def _build_block(rows: pa.Table) -> pa.Table:
    # Sort so that the tree is deterministic across task retries.
    rows = rows.sort_by("digest")
    block = Block.of(
        *(rows[name].to_numpy() for name in ("node", "digest", "copies")),
        _to_matrix(rows["embedding"]),
    )
    return pa.table({"block_id": rows["block_id"][:1], "block": [block.to_bytes()]})
