"""Candidate generation by dual-tree traversal of the upper levels of many cover trees, without their vectors.

Each block is summarized by its tree's *crown*: the topmost nodes tight enough for pruning, each stored as a bounding
ball (a centre and a covering radius). For clustered vectors, a summary is much smaller than its block. Summaries are
partitioned into groups (the ``rack`` column), and each task compares two groups. Most ball pairs are too far apart
to contain a match, and some are so close that all their vectors match. Only the subtrees under the remaining pairs
need a vector-level comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen
from tierfit.llm.components import local_connected_components
from tierfit.llm.cover_tree import TOLERANCE, normalize_vectors
from tierfit.llm.relations import shuffle_partitions
from tierfit.llm.texts import prefix_sums
from tierfit.llm.vector_blocks import Block
from tierfit.numerics.arrays import make_record_batch

# A task loads two groups of summaries or blocks, each at most about the size of this many blocks.
_BLOCKS_PER_GROUP = 16
_TASKS_PER_PARTITION = 4
# Unrelated high-dimensional vectors are nearly orthogonal, so two radii plus the threshold angle should stay
# below 90 degrees.
_MAX_ANGULAR_SPAN = math.radians(75)
_COSINE_BATCH_SIZE = 1 << 21

_BLOCK_SUMMARY_SCHEMA = "block_id bigint, width bigint, balls binary, centres binary"
# ``copies`` is the number of rows a ball represents, and ``node`` is their minimum id.
_BALL_DTYPE = np.dtype(
    [
        ("block_id", "i8"),
        ("subtree", "i4"),
        ("radius", "f4"),
        ("copies", "i8"),
        ("node", "i8"),
    ]
)
_CANDIDATE_SCHEMA = (
    "block_id bigint, subtree bigint, other bigint, near bigint, root bigint"
)


def find_candidate_subtrees(
    blocks: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Use block summaries to find each ``subtree`` of a ``block_id`` that may have matches in another block.

    If ``near`` is 0, the subtree must still be compared with the ``other`` block. Otherwise, each of its vectors
    matches ``near`` rows of other blocks and is connected to the node ``root`` through those matches.
    """
    summaries = frozen(
        blocks.mapInArrow(
            lambda batches: _summarize_blocks(batches, math.acos(threshold)),
            _BLOCK_SUMMARY_SCHEMA,
        )
    )
    (n_bytes,) = summaries.agg(F.zeroifnull(F.sum(F.length("centres")))).first()
    n_groups = choose_num_block_groups(blocks, n_bytes / 4 / block_values)
    group_cols = {
        "rack": F.pmod("block_id", n_groups),
        "opposite": F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))),
    }
    by_group_pair = summaries.withColumns(group_cols).groupBy(
        F.least(*group_cols), F.greatest(*group_cols)
    )
    return by_group_pair.applyInArrow(
        lambda table: _compare_summary_groups(table, math.acos(threshold)),
        _CANDIDATE_SCHEMA,
    )


def choose_num_block_groups(df: DataFrame, n_blocks: float) -> int:
    """Choose a group count for ``n_blocks`` blocks of data, balancing replication against cluster parallelism."""
    target_groups = math.sqrt(2 * _TASKS_PER_PARTITION * shuffle_partitions(df))
    return math.ceil(max(1, n_blocks / _BLOCKS_PER_GROUP, min(n_blocks, target_groups)))


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], max_angle: float
) -> Iterator[pa.RecordBatch]:
    for block_id, data in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        block = Block.from_bytes(data)
        subtrees, centres, radii = block.tree.crown(
            normalize_vectors(block.vectors),
            max(_MAX_ANGULAR_SPAN - max_angle, max_angle) / 2,
        )
        balls = np.zeros(len(subtrees), _BALL_DTYPE)
        balls["block_id"], balls["subtree"], balls["radius"] = (
            block_id,
            subtrees,
            radii + TOLERANCE,
        )
        balls["copies"] = block.tree.totals(block.copies)[subtrees]
        starts = prefix_sums(block.tree.sizes(subtrees))[:-1]
        balls["node"] = np.minimum.reduceat(
            block.node[block.tree.members(subtrees)], starts
        )
        serialized = {
            "balls": [balls.tobytes()],
            "centres": [centres.astype(np.float32).tobytes()],
        }
        yield pa.record_batch(
            {"block_id": [block_id], "width": [centres.shape[1]], **serialized}
        )


def _compare_summary_groups(table: pa.Table, max_angle: float) -> pa.Table:
    """Compare all summary pairs across two groups, or each distinct pair within a single group."""
    summaries = table.sort_by(
        [("rack", "ascending"), ("block_id", "ascending")]
    ).to_pylist()
    results = []
    for dim in {summary["width"] for summary in summaries}:
        same_dim = [summary for summary in summaries if summary["width"] == dim]
        balls = np.frombuffer(
            b"".join(summary["balls"] for summary in same_dim), _BALL_DTYPE
        )
        centres = np.frombuffer(
            b"".join(summary["centres"] for summary in same_dim), np.float32
        ).reshape(-1, dim)
        first_group = (
            summary for summary in same_dim if summary["rack"] <= summary["opposite"]
        )
        stops = np.cumsum(
            [len(summary["balls"]) // _BALL_DTYPE.itemsize for summary in first_group]
        )
        for start, stop in zip([0, *stops], stops, strict=False):
            right_start = (
                stop if same_dim[0]["rack"] == same_dim[0]["opposite"] else stops[-1]
            )
            results += _compare_block_summaries(
                balls[start:stop],
                centres[start:stop],
                balls[right_start:],
                centres[right_start:],
                max_angle,
            )
    return pa.Table.from_batches(results) if results else pa.table({})


def _compare_block_summaries(
    left: np.ndarray,
    left_centres: np.ndarray,
    right: np.ndarray,
    right_centres: np.ndarray,
    max_angle: float,
) -> Iterator[pa.RecordBatch]:
    """Compare one block's summary with the summaries of other blocks.

    A block pair is resolved here only if the bounds are conclusive for all of its ball pairs.
    """
    if not len(right):
        return
    block_ids, block_index = np.unique(right["block_id"], return_inverse=True)
    is_unresolved = np.zeros(len(block_ids), bool)
    is_candidate = np.zeros(len(right), bool)
    may_match_block = np.zeros((len(left), len(block_ids)), bool)
    matches = [np.empty((2, 0), np.int64)]
    for a, b, all_match in _find_candidate_ball_pairs(
        left["radius"], left_centres, right["radius"], right_centres, max_angle
    ):
        (
            is_unresolved[block_index[b[~all_match]]],
            is_candidate[b],
            may_match_block[a, block_index[b]],
        ) = (True, True, True)
        matches.append(np.stack([a, b])[:, ~is_unresolved[block_index[b]]])

    def make_batch(
        balls: np.ndarray,
        other: np.ndarray = 0,
        near: np.ndarray = 0,
        root: np.ndarray = 0,
    ) -> pa.RecordBatch:
        subtree = balls["subtree"].astype(np.int64)
        return make_record_batch(
            block_id=balls["block_id"],
            subtree=subtree,
            other=other,
            near=near,
            root=root,
        )

    candidate_balls, candidate_blocks = np.nonzero(may_match_block & is_unresolved)
    yield make_batch(left[candidate_balls], other=block_ids[candidate_blocks])
    yield make_batch(
        right[is_candidate & is_unresolved[block_index]], other=left["block_id"][0]
    )

    pairs = np.hstack(matches)
    a, b = pairs[:, ~is_unresolved[block_index[pairs[1]]]]
    nodes, roots = local_connected_components(left["node"][a], right["node"][b])
    for balls, indices, weights in (
        (left, a, right["copies"][b]),
        (right, b, left["copies"][a]),
    ):
        counts = np.zeros(len(balls), np.int64)
        np.add.at(counts, indices, weights)
        yield make_batch(
            balls[counts > 0],
            near=counts[counts > 0],
            root=roots[np.searchsorted(nodes, balls["node"][counts > 0])],
        )


def _find_candidate_ball_pairs(
    left_radii: np.ndarray,
    left_centres: np.ndarray,
    right_radii: np.ndarray,
    right_centres: np.ndarray,
    max_angle: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ball pairs that may contain a match, flagging those whose vectors are all guaranteed to match."""

    def clipped_cos(angle: np.ndarray) -> np.ndarray:
        return np.cos(np.clip(angle, 0, math.pi))

    # A float32 cosine can be off by up to epsilon, so only prune or accept pairs outside that margin.
    epsilon = (left_centres.shape[1] + 16) * 2.0**-22
    batch_size = max(1, _COSINE_BATCH_SIZE // len(right_radii))
    min_cosines = clipped_cos(left_radii + right_radii.max() + max_angle) - epsilon
    for start in range(0, len(left_radii), batch_size):
        cosines = left_centres[start : start + batch_size] @ right_centres.T
        hits = np.flatnonzero(cosines >= min_cosines[start : start + batch_size, None])
        a = start + hits // len(right_radii)
        b = hits % len(right_radii)
        cosines = cosines.ravel()[hits]
        radius_sum = left_radii[a] + right_radii[b]
        is_candidate = cosines >= clipped_cos(max_angle + radius_sum) - epsilon
        yield a[is_candidate], b[is_candidate], (
            cosines > clipped_cos(max_angle - radius_sum) + epsilon
        )[is_candidate]
