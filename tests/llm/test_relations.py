"""Test the shared operators: connected components, salted join and running total."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import reference_connected_components
from tests.support.frames import table
from tierfit.llm import components as module
from tierfit.llm.components import connected_components
from tierfit.llm.relations import running_total, salted_join


@pytest.fixture
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_connected_components_merges_chains_and_stars_across_partitions(uncoalesced):
    ids = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *pairwise(ids[:150]),
        *((ids[150], leaf) for leaf in ids[151:380]),
        *zip(ids[380::2], ids[381::2]),
    ]
    edges_df = table(
        uncoalesced,
        node=[max(edge) for edge in edges * 2],
        root=[min(edge) for edge in edges * 2],
    )

    expected = [
        (node, root)
        for node, root in reference_connected_components(ids, edges).items()
        if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == sorted(
        expected
    )


def test_edges_of_same_node_are_merged_across_batches(monkeypatch):
    monkeypatch.setattr(module, "LINKS_AT_ONCE", 2)
    edges = pa.table({"node": [5, 9, 9, 9, 12], "root": [4, 3, 2, 1, 11]})
    merged = pa.Table.from_batches(
        module._merge_partition_edges(iter(edges.to_batches(2)))
    )
    assert sorted(zip(*merged.to_pydict().values())) == [
        (2, 1),
        (3, 1),
        (5, 4),
        (9, 1),
        (12, 11),
    ]


def test_salted_join_spreads_hot_key_across_partitions(uncoalesced):
    keys = [0] * 3000 + [1, 2, None]
    skewed_df = table(uncoalesced, id=range(len(keys)), key=keys)
    lookup_df = table(uncoalesced, key=[0, 1], value=["a", "b"])
    joined = (
        salted_join(skewed_df, lookup_df, "key", "id")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert Counter(row.value for row in joined) == {"a": 3000, "b": 1, None: 2}
    assert max(Counter(row.task for row in joined).values()) < 1600


def test_running_totals_are_contiguous_and_independent_of_partitioning(uncoalesced):
    def compute_totals(partitions):
        uncoalesced.conf.set("spark.sql.shuffle.partitions", partitions)
        df = uncoalesced.range(600, numPartitions=partitions).withColumn(
            "group", (F.col("id") < 500).cast("int")
        )
        totals_df = running_total(
            df, "before", "group", F.col("id") % 5 + 1, [F.col("id")]
        )
        return sorted((row.group, row.before, row.id) for row in totals_df.collect())

    result = compute_totals(2)
    assert result == compute_totals(9)
    for (group, total, row_id), (next_group, next_total, _) in pairwise(result):
        assert next_total == (total + row_id % 5 + 1 if group == next_group else 0)
