"""Distributed quickselect: find the k-th smallest composite key in a DataFrame without sorting it.

Each round compares the remaining rows with a few random pivot keys and counts exactly how many are less than, equal
to and greater than each. Only the bucket containing the target rank is kept, so the input shrinks geometrically and
all rounds together cost little more than one scan of the keys. The same aggregation samples the next round's pivots.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen

# Maximum number of keys collected per round from each bucket (a pivot, or a range between pivots).
PIVOTS_PER_ROUND = 32

Key = tuple[int, ...]


def kth_smallest(rows: DataFrame, key: Column, k: int, seed: int = 0) -> Key:
    """Return the ``k``-th smallest value of ``key``, where ``k`` is one-based.

    ``key`` is an array of non-null integers, compared lexicographically. Duplicate keys are counted
    separately. ``seed`` affects pivot selection but not the result.
    """
    remaining = rows.select(key.cast("array<bigint>").alias("key"))
    pivots = []
    for round_no in count():
        bucket = F.expr(_pivot_bucket_sql(pivots, 0, len(pivots)))
        key_hash = F.xxhash64(F.lit(seed), F.lit(round_no), "key")
        grouped = remaining.groupBy(
            bucket.alias("part"), F.pmod(key_hash, F.lit(PIVOTS_PER_ROUND))
        )
        group_stats = grouped.agg(
            F.count("*").alias("size"), F.min_by("key", key_hash).alias("pivot")
        ).collect()

        sizes = [0] * (2 * len(pivots) + 1)
        for row in group_stats:
            sizes[row.part] += row.size
        if not 1 <= k <= sum(sizes):
            raise ValueError(f"There is no place {k} among {sum(sizes)} keys")
        target_bucket = 0
        while k > sizes[target_bucket]:
            k, target_bucket = k - sizes[target_bucket], target_bucket + 1
        if target_bucket % 2:
            return pivots[target_bucket // 2]
        if pivots:
            remaining = frozen(remaining.filter(bucket == target_bucket))
        pivots = sorted(
            tuple(row.pivot) for row in group_stats if row.part == target_bucket
        )


def _pivot_bucket_sql(pivots: Sequence[Key], low: int, high: int) -> str:
    """Build a SQL binary search that maps pivot ``i`` to bucket ``2 * i + 1`` and the range below it to ``2 * i``."""
    if low == high:
        return f"int({2 * low})"
    middle = (low + high) // 2
    pivot = f"array({', '.join(f'{value}L' for value in pivots[middle])})"
    below = _pivot_bucket_sql(pivots, low, middle)
    above = _pivot_bucket_sql(pivots, middle + 1, high)
    return f"CASE WHEN key < {pivot} THEN {below} WHEN key = {pivot} THEN {2 * middle + 1} ELSE {above} END"
