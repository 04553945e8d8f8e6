"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

A pivot table stores the Hamming distances from each fingerprint to a set of reference fingerprints. By the
triangle inequality, the largest coordinate difference between two rows is a lower bound on their distance.
Pairs whose lower bound exceeds the threshold are pruned, and exact distances are computed only for the rest.

A single table for the whole corpus would need a quadratic number of comparisons, so Spark first buckets the
distinct fingerprints into overlapping cells of bounded size, such that every close pair shares a cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfit.frames import frozen, union_all
from tierfit.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from tierfit.llm.relations import salted_join, unique_column_name, int_array_literal
from tierfit.llm.texts import (
    TokenizedTexts,
    prefix_sums,
    ranges,
    slice_by_size,
    make_text_udf,
    xxh64,
)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 14


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed ``bigint``.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` consecutive words is joined with spaces and
    hashed with XXH64. A bit is 1 if it is set in more than half of the hashes, so ties resolve to 0. A text with
    fewer words forms a single shingle. Null texts and texts without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )(text).fingerprint


def simhash_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. Null and empty texts share fingerprint 0
    and therefore one component. Empty input produces empty output. See ``simhash`` for tie-breaking and
    ``cluster_fingerprints`` for the handling of duplicate rows and null ids.
    """
    fingerprints = frozen(
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    return cluster_fingerprints(fingerprints, max_distance, pivots, cell_size)


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    pivots: int = 32,
    cell_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. The search is exact:
    ``pivots`` and ``cell_size`` only affect performance.

    Duplicate rows are preserved, and rows that share an id may merge their components. A row with a null id
    adds no edges; it gets the component of a document with the same fingerprint, or null if there is none.
    """
    if not 0 <= max_distance < 63 or pivots < 1:
        raise ValueError(
            "max_distance must be from 0 to 62, and pivots must be positive"
        )
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    # Map-side aggregation deduplicates identical fingerprints, so even a very large group becomes a single node.
    min_doc_id = F.min("doc_id").cast("bigint").alias("node")
    nodes = frozen(fingerprints.dropna().groupBy("fingerprint").agg(min_doc_id))

    pivot_fingerprints = np.random.default_rng(_SEED).integers(
        0, 1 << 64, pivots, np.uint64
    )
    find_edges = partial(
        _search_cells, pivots=pivot_fingerprints, max_distance=max_distance
    )
    roots = connected_components(
        frozen(
            _build_candidate_cells(nodes, max_distance, cell_size).mapInArrow(
                find_edges, EDGE_SCHEMA
            )
        )
    )

    component_id = F.coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    return salted_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the document with the minimum id in each component, returning one row even if it has duplicates.

    Rows with a null id cannot represent a component and are dropped.
    """
    canonical_ids = components.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    row_num_col = unique_column_name(docs, "_copy")
    doc_window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
        row_num_col, F.row_number().over(doc_window)
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(row_num_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    widths = np.repeat(width, n_shingles)
    tokens = words.values.take(ranges(ranges(words.offsets[:-1], n_shingles), widths))
    shingles = pc.binary_join(
        pa.ListArray.from_arrays(prefix_sums(widths), tokens),
        pa.scalar(" ", tokens.type),
    )
    hashes = xxh64(shingles, _SEED).view(np.uint8).reshape(-1, 8)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for row, (first, stop) in enumerate(pairwise(prefix_sums(n_shingles).tolist())):
        for start in range(first, stop, _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : min(start + _SHINGLE_BATCH_SIZE, stop)]
            ).reshape(-1, 64)
            bit_counts[row] += bits.sum(axis=0, dtype=np.uint16)
    return {
        "fingerprint": np.packbits(2 * bit_counts > n_shingles[:, None]).view(np.int64)
    }


def _build_candidate_cells(
    nodes: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Bucket fingerprints into ``members`` lists so that any pair within ``max_distance`` shares at least one.

    If the bits that vary within a cell are split into ``max_distance + 1`` bands, a close pair matches exactly
    on at least one band. Each cell is therefore split by band and band value, and oversized cells are split
    again. The ``hands`` column holds the band masks.
    """
    in_band = np.arange(64) % (max_distance + 1) == np.arange(max_distance + 1)[:, None]
    initial_band_masks = int_array_literal(np.packbits(in_band).view(np.int64))
    to_split = nodes.withColumns(
        {"cell": F.lit(0).cast("bigint"), "hands": initial_band_masks}
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    # A cell above this size has at least one varying bit per band, which guarantees that splitting makes progress.
    max_cell_size = max(cell_size, 1 << max_distance)
    leaf_cells = []
    while True:
        exploded = to_split.select(
            "node", "fingerprint", "cell", F.explode("hands").alias("hand")
        )
        cell_id = F.xxhash64(
            "cell", "hand", F.col("fingerprint").bitwiseAND(F.col("hand"))
        )
        members = exploded.select("node", "fingerprint", cell_id.alias("cell"))
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_cells = frozen(cell_stats.filter(F.col("size") > max_cell_size))
        if oversized_cells.isEmpty():
            break
        band_masks = oversized_cells.select(
            "cell", _split_bitmask(F.col("varying"), max_distance).alias("hands")
        )
        members_with_masks = frozen(salted_join(members, band_masks, "cell", "node"))
        leaf_cells.append(
            members_with_masks.filter(F.col("hands").isNull()).drop("hands")
        )
        to_split = members_with_masks.filter(F.col("hands").isNotNull())

    member_list = F.collect_list(F.struct("node", "fingerprint")).alias("members")
    return (
        union_all([*leaf_cells, members])
        .groupBy("cell")
        .agg(member_list)
        .filter(F.size("members") > 1)
        .select("members")
    )


def _split_bitmask(mask: Column, max_distance: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``max_distance + 1`` band masks."""

    def assign_bit(band_masks: Column, position: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        rotated = F.concat(
            F.slice(band_masks, 2, max_distance), F.array(band_masks[0].bitwiseOR(bit))
        )
        return F.when(mask.bitwiseAND(bit) != 0, rotated).otherwise(band_masks)

    empty_masks = F.array_repeat(F.lit(0), max_distance + 1).cast("array<bigint>")
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), empty_masks, assign_bit)


def _search_cells(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(cell_sizes, _FINGERPRINT_BATCH_SIZE):
            nodes, fingerprints = (
                field.to_numpy()
                for field in batch["members"][chunk].flatten().flatten()
            )
            cells = np.repeat(np.arange(len(cell_sizes[chunk])), cell_sizes[chunk])
            yield to_star_edges(
                *nodes[
                    _find_close_pairs(
                        fingerprints.view(np.uint64), cells, pivots, max_distance
                    )
                ]
            )


def _find_close_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of all same-cell pairs within Hamming distance ``max_distance``, as a (2, n) array."""
    distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    # Sort by cell and first pivot distance, so each row only needs comparing with later rows within max_distance.
    sort_key = cells * 128 + distances[:, 0]
    order = np.argsort(sort_key)
    sort_key = sort_key[order]
    distances = distances[order]
    fingerprints = fingerprints[order]
    upper_bounds = np.searchsorted(sort_key, sort_key + max_distance, "right")

    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(sort_key))
    for offset in count(1):
        rows = rows[rows + offset < upper_bounds[rows]]
        if not len(rows):
            return order[np.hstack(pairs)]
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
