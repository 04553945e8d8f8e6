"""A cover tree over a bounded block of unit vectors, and dual-tree similarity search.

Distances are angular. A node's children cover its points with half its covering radius and are separated by more
than that, and the first child shares its parent's centre (Beygelzimer, Kakade and Langford, 2006).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tierfit.llm.texts import prefix_sums, ranges

# Bounds are padded by this angle, far above rounding error, so borderline pairs are decided by their actual cosine.
TOLERANCE = 1e-6
# A node with at most this many points is split directly into single-point leaves.
_LEAF_SIZE = 16
_COSINE_BATCH_SIZE = 1 << 19


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def safe_arccos(cosines: np.ndarray) -> np.ndarray:
    """Return the arccosine, clipping inputs to [-1, 1] to absorb rounding error."""
    return np.arccos(np.clip(cosines, -1, 1))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Node ``i`` contains the rows ``order[first[i]:stop[i]]``, all within ``radius[i]`` of the first row, its centre.
    Its children are the nodes in ``range(children[i], children[i + 1])``. Node 0 is the root, and every
    row has its own leaf.
    """

    order: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        """Build a tree breadth-first from one or more unit vectors."""
        order = np.arange(len(points))
        nodes = [(0, len(points), math.pi)]
        radii = []
        children = []
        for first, stop, cover_radius in nodes:
            children.append(len(nodes))
            if stop - first == 1:
                radii.append(0.0)
                continue
            members = points[order[first:stop]]
            radii.append(radius := float(safe_arccos((members @ members[0]).min())))
            if len(members) <= _LEAF_SIZE or min(radius, cover_radius) < TOLERANCE:
                centres = np.arange(len(members))
            else:
                # Skip levels at which the centre alone still covers every point.
                while cover_radius >= radius:
                    cover_radius /= 2
                centres = _assign_centres(members, cover_radius)
            order[first:stop] = order[first:stop][np.argsort(centres, kind="stable")]
            bounds = first + prefix_sums(np.unique(centres, return_counts=True)[1])
            nodes += [
                (start, end, cover_radius / 2)
                for start, end in pairwise(bounds.tolist())
            ]
        first, stop, _ = zip(*nodes, strict=True)
        index_arrays = (np.array(values, np.int32) for values in (order, first, stop))
        return cls(
            *index_arrays, np.array(radii), np.array([*children, len(nodes)], np.int32)
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the row index of each node's centre."""
        return self.order[self.first[nodes]]

    def sizes(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of rows in each node."""
        return self.stop[nodes] - self.first[nodes]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the concatenated row indices of the given nodes."""
        return self.order[ranges(self.first[nodes], self.sizes(nodes))]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row integer ``values`` for every node."""
        cumulative = prefix_sums(values[self.order])
        return cumulative[self.stop] - cumulative[self.first]

    def crown(
        self, points: np.ndarray, max_radius: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the topmost nodes whose points lie within ``max_radius`` of their mean direction.

        Returns the nodes, their mean directions and their radii.
        """
        results, frontier = [], np.zeros(1, np.int64)
        while len(frontier):
            sizes = self.sizes(frontier)
            members = points[self.members(frontier)]
            starts = prefix_sums(sizes)[:-1]
            sums = np.add.reduceat(members, starts)
            centres = normalize_vectors(
                np.where(sums.any(axis=1, keepdims=True), sums, members[starts])
            )
            radii = safe_arccos(
                np.minimum.reduceat(
                    np.vecdot(members, np.repeat(centres, sizes, axis=0)), starts
                )
            )
            within_radius = (radii <= max_radius) | (sizes == 1)
            results.append(
                (frontier[within_radius], centres[within_radius], radii[within_radius])
            )
            frontier = self.below(frontier[~within_radius])
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def below(self, nodes: np.ndarray) -> np.ndarray:
        """Expand each node to its children, returning leaves unchanged."""
        child_counts = self.children[nodes + 1] - self.children[nodes]
        return ranges(
            np.where(child_counts > 0, self.children[nodes], nodes),
            np.maximum(child_counts, 1),
        )


def find_similar_node_pairs(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every left-right point pair has a cosine similarity of at least ``threshold``.

    Each matching point pair belongs to exactly one yielded node pair. A node pair is pruned if its lower distance
    bound exceeds the threshold angle, accepted if its upper bound is within that angle, and otherwise expanded
    into pairs of children.
    """
    max_angle = math.acos(threshold)
    root = np.zeros(1, np.int64)
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        right_centres = right_points[right.centres(right_nodes)].T
        max_right_radius = right.radius[right_nodes].max()
        batch_size = max(1, _COSINE_BATCH_SIZE // len(right_nodes))
        for start in range(0, len(left_nodes), batch_size):
            batch = left_nodes[start : start + batch_size]
            cosines = left_points[left.centres(batch)] @ right_centres
            search_radius = (
                left.radius[batch] + max_right_radius + max_angle + TOLERANCE
            )
            hits = np.flatnonzero(
                cosines
                >= np.where(search_radius < math.pi, np.cos(search_radius), -2)[:, None]
            )
            if not len(hits):
                continue
            a = batch[hits // len(right_nodes)]
            b = right_nodes[hits % len(right_nodes)]
            cosines = cosines.ravel()[hits]
            distance = safe_arccos(cosines)
            radius_sum = left.radius[a] + right.radius[b] + TOLERANCE
            left_is_leaf = left.sizes(a) == 1
            both_leaves = left_is_leaf & (right.sizes(b) == 1)
            accepted = np.where(
                both_leaves, cosines >= threshold, distance + radius_sum <= max_angle
            )
            if accepted.any():
                yield a[accepted], b[accepted]

            unresolved = ~accepted & ~both_leaves & (distance - radius_sum <= max_angle)
            for node, candidates in _group_by_key(a, b, unresolved & ~left_is_leaf):
                stack.append((left.below(node), right.below(candidates)))
            for node, leaves in _group_by_key(b, a, unresolved & left_is_leaf):
                stack.append((leaves, right.below(node)))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point to the first centre within ``radius``; uncovered points become new centres."""
    centres = np.full(len(points), -1)
    min_cosine = math.cos(radius)
    for row in range(len(points)):
        if centres[row] < 0:
            centres[row:][
                (centres[row:] < 0) & (points[row:] @ points[row] >= min_cosine)
            ] = row
            centres[row] = row
    return centres


def _group_by_key(
    keys: np.ndarray, values: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group the entries selected by ``mask`` into (key, values) pairs, with each key as a one-element array."""
    order = np.flatnonzero(mask)[np.argsort(keys[mask], kind="stable")]
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return zip(
        unique_keys[:, None], np.split(values[order], group_starts)[1:], strict=True
    )
