"""Check that salting redistributes rows across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import table
from tierfit.operators.joins import lookup_join
from tierfit.operators.merging import get_latest_rows, anti_join_updates


@pytest.fixture(autouse=True)
def low_threshold(monkeypatch):
    monkeypatch.setattr("tierfit.operators.joins.HOT_KEY_ROWS", 100)


def make_skewed_facts(spark, n_rows):
    """Build a fact table where a third of the rows share one join key and a sixth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 6 != 1, F.col("id") % 997)
    return spark.range(n_rows, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = make_skewed_facts(spark, 1200)
    lookup = table(spark, key=[None, *range(0, 1400, 2)], value=range(701))
    assert sorted(
        lookup_join(facts, lookup, ["key"], how, ["id"]).collect(), key=repr
    ) == sorted(facts.join(lookup, "key", how).collect(), key=repr)


def test_hot_key_is_spread_across_partitions(spark):
    facts = make_skewed_facts(spark, 60_000)
    joined = lookup_join(
        facts, facts.groupBy("key").count().hint("merge"), ["key"], "left", ["id"]
    )
    partition_ids = (
        joined.select("key", "id", "count", F.spark_partition_id().alias("task"))
        .toPandas()
        .query("key == 0")
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.4


def test_exceeding_hot_key_limit_does_not_drop_rows(spark):
    facts = spark.range(30_000).withColumn("key", F.col("id") % 200)
    joined = lookup_join(
        facts, table(spark, key=range(150), twin=range(150)), ["key"], "inner", ["id"]
    )
    assert sorted(joined.collect()) == sorted(
        (n % 200, n, n % 200) for n in range(30_000) if n % 200 < 150
    )


def test_rejects_full_join_and_mismatched_key_types(spark):
    facts = make_skewed_facts(spark, 10)
    with pytest.raises(ValueError, match="'full'"):
        lookup_join(facts, facts, ["key"], "full", ["id"])
    with pytest.raises(TypeError, match="same types"):
        lookup_join(facts, table(spark, key=[1.0]), ["key"], "left", ["id"])


@pytest.mark.parametrize(
    "words", [1, 16, 1 << 20], ids=["saturated", "crowded", "sparse"]
)
def test_bitmap_false_positives_do_not_drop_rows(spark, monkeypatch, words):
    monkeypatch.setattr("tierfit.operators.merging.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tierfit.operators.merging.BITMAP_WORDS", words)
    existing = make_skewed_facts(spark, 1200)
    updates = table(spark, key=[None, 3, *range(0, 900, 3)])
    unmatched = anti_join_updates(existing, updates, ["key"], ["id"])
    assert sorted(unmatched.collect()) == sorted(
        existing.join(updates, "key", "left_anti").select("id", "key").collect()
    )


def test_latest_version_replaces_all_rows_with_same_key(spark):
    updates = table(
        spark, id=range(5), key=["a", "a", "a", "b", None], version=[1, 2, 2, 1, 9]
    )
    existing = table(spark, id=range(4), key=["a", "a", "c", None])

    assert sorted(
        row.id
        for row in get_latest_rows(updates, ["key"], ["version"], ["id"]).collect()
    ) == [1, 2, 3]
    assert sorted(
        row.id
        for row in anti_join_updates(existing, updates, ["key"], ["id"]).collect()
    ) == [2, 3]
