"""Test rendezvous hashing for balanced shards, minimal key reassignment and contiguous slots."""

import math
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    edge_case_documents,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    with_conflicting_columns,
)
from tierfit.llm.sharding import assign_shards, rendezvous_shard, write_shards


def shard_transition_fractions(spark, old_weights, new_weights, n_keys=40_000):
    """Return the fraction of keys for each ``(old shard, new shard)`` pair."""
    shards = rendezvous_shard(F.col("id"), old_weights).alias("old"), rendezvous_shard(
        F.col("id"), new_weights
    ).alias("new")
    counts = spark.range(n_keys).select(*shards).groupBy("old", "new").count()
    return {(old, new): count / n_keys for old, new, count in counts.collect()}


def test_assigns_each_key_to_highest_scoring_shard(spark):
    def reference_shard(key, weights):
        # Spark chains multi-column hashes: each value is seeded with the previous hash, starting from seed 42.
        digest = xxhash.xxh64_intdigest(
            str(key).encode(), xxhash.xxh64_intdigest(struct.pack("<i", 42), 42)
        )
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", digest), 42)
        hashes = [
            (xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5
            for shard in range(len(weights))
        ]
        return max(
            range(len(weights)),
            key=lambda shard: -weights[shard] / math.log(hashes[shard] / 2**52),
        )

    weights = [1, 0, 2.5, 0.25, 7]
    actual = (
        spark.range(-500, 500)
        .select("id", rendezvous_shard(F.col("id"), weights))
        .collect()
    )
    assert actual == [(key, reference_shard(key, weights)) for key in range(-500, 500)]


def test_shard_sizes_are_proportional_to_weights(spark):
    expected = {(0, 0): 1 / 8, (1, 1): 2 / 8, (2, 2): 5 / 8}
    assert shard_transition_fractions(spark, [1, 2, 5], [10, 20, 50]) == pytest.approx(
        expected, abs=0.01
    )


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    moved = {
        pair: fraction
        for pair, fraction in shard_transition_fractions(
            spark, [1] * 16, [1] * 17
        ).items()
        if pair[0] != pair[1]
    }
    assert set(moved) == {(old, 16) for old in range(16)} and sum(
        moved.values()
    ) == pytest.approx(1 / 17, abs=0.005)


def test_removing_a_shard_moves_only_its_own_keys(spark):
    assert set(shard_transition_fractions(spark, [1, 1, 1], [1, 0, 1])) == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


def test_shard_assignment_is_independent_of_key_type(spark):
    shards = [
        rendezvous_shard(F.col("id").cast(dtype), [1] * 300).alias(dtype)
        for dtype in ("int", "bigint", "string")
    ]
    assert all(len(set(row)) == 1 for row in spark.range(50).select(*shards).collect())


def test_assigns_every_row_a_slot_and_writes_files_in_slot_order(spark, tmp_path):
    rows = (
        edge_case_documents()
        + [make_document(7, "again")] * 3
        + [make_document(None, str(n)) for n in range(5)]
    )
    docs = with_conflicting_columns(create_dataframe(spark, rows), "shard", "SLOT")
    assigned = assign_shards(docs, [1, 1, 2], tie_breakers=["text"])
    result = assigned.collect()
    write_shards(assigned, str(tmp_path / "shards"))

    assert len(result) == len(rows) and extra_columns_preserved(result)
    assert len({(row.doc_id, row.shard) for row in result}) == len(
        {row.doc_id for row in result}
    )
    for shard, size in Counter(row.shard for row in result).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(size))


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [1, float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        rendezvous_shard(F.col("id"), weights)
