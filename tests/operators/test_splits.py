"""Tests that splits, folds and row numbers depend only on keys and have the expected sizes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import md5
from tests.support.frames import collect_column, table
from tierfit.operators.ordering import with_row_number
from tierfit.operators.splits import (
    group_split,
    assign_folds,
    count_group_overlap,
    train_test_split,
)


@pytest.mark.parametrize(("n", "listed"), [(3, 20_000), (1003, 20_000), (20_002, 1)])
def test_exact_folds_are_contiguous_in_hash_order(spark, monkeypatch, n, listed):
    monkeypatch.setattr("tierfit.operators.ordering.MAX_LISTED_KEYS", listed)
    hash_ordered_keys = sorted(range(n), key=lambda key: md5(f"fold|7|{key}"))
    expected = {
        key: fold
        for fold, keys in enumerate(np.array_split(hash_ordered_keys, 5))
        for key in keys
    }
    assert (
        dict(assign_folds(spark.range(n), ["id"], seed=7, exact=True).collect())
        == expected
    )


def test_hashed_folds_are_balanced_and_independent_of_train_test_split(spark):
    sizes_df = (
        assign_folds(train_test_split(spark.range(20_000), ["id"]), ["id"], k=4)
        .groupBy("side", "fold")
        .count()
    )
    expected = {
        (split, fold): size
        for split, size in (("train", 4000), ("test", 1000))
        for fold in range(4)
    }
    assert {
        (split, fold): size for split, fold, size in sizes_df.collect()
    } == pytest.approx(expected, rel=0.1)


def test_split_assignment_is_stable_as_table_grows(spark):
    small_df, large_df = (
        train_test_split(spark.range(n, numPartitions=n // 50), ["id"])
        for n in (100, 500)
    )
    assert collect_column(small_df, "side") == collect_column(large_df, "side")[:100]


def test_exact_split_size_is_not_rounded_up_by_floating_point_error(spark):
    split_labels = collect_column(
        train_test_split(spark.range(100), ["id"], test_size=0.07, exact=True), "side"
    )
    assert Counter(split_labels) == {"train": 93, "test": 7}


def test_group_split_has_no_overlap_including_null_group(spark):
    names = [None, "", *"abcdefghi"]
    split_df = group_split(table(spark, name=names * 4), "name", test_size=0.5)
    overlap = count_group_overlap(split_df, "name", {"whole": "side"}).first()
    assert tuple(overlap) == ("whole", 5, 6, 0, 24, 0)


def test_rejects_invalid_test_size_and_fold_count(spark):
    with pytest.raises(ValueError, match="test_size"):
        train_test_split(spark.range(5), ["id"], test_size=20)
    with pytest.raises(ValueError, match="two folds"):
        assign_folds(spark.range(5), ["id"], k=1)


def test_row_numbering_stays_distributed_with_skewed_sort_key(spark):
    df = spark.range(30_000).withColumn(
        "value", F.when(F.col("id") % 3 == 0, 0).otherwise(F.hash("id"))
    )
    numbered_df, n = with_row_number(df, [F.desc("value"), "id"], "place")
    actual = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()

    assert list(
        actual.sort_values(["value", "id"], ascending=[False, True]).place
    ) == list(range(1, n + 1))
    assert actual.task.value_counts().max() < n / 4
