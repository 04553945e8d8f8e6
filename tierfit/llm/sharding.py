"""Assign records to weighted shards by rendezvous hashing, using only built-in functions.

Each (key, shard) pair gets a deterministic pseudorandom score, and the key is assigned to the best-scoring shard
(Thaler and Ravishankar, 1998). Scores are independent across shards, so adding a shard moves records only into
that shard, in proportion to its weight, and retiring a shard moves only that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.functions import sql
from tierfit.llm.relations import running_total


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 42) -> Column:
    """Return the shard index for ``key``. Shard ``i`` receives a share of keys proportional to ``weights[i]``.

    Keys are hashed as strings, so widening an ID column's type does not change its shards. Null is a valid key.
    A weight of 0 retires a shard without renumbering the others. Ties go to the lowest shard index.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive"
        )

    def select_shard(digest: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(digest, shard), 12) + 0.5
            ) / float(1 << 52)
            score = F.when(weight > 0, -F.log(uniform) / weight).otherwise(math.inf)
            return F.struct(score.alias("time"), shard.alias("shard"))

        # Scores are exponentially distributed, so each is the minimum with probability proportional to its weight.
        return F.array_min(
            F.transform(sql.double_array(map(sql.number, weights)), score_shard)
        ).shard

    # Bind the digest to a lambda argument so that the key is hashed once rather than once per shard.
    return F.transform(
        F.array(F.xxhash64(F.lit(seed), key.cast("string"))), select_shard
    )[0]


def assign_shards(
    rows: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    tie_breakers: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position in the shard's pseudorandom order.

    Rows with the same key, including null, share a shard but get distinct slots. For heavily duplicated keys, pass
    ``tie_breakers`` that distinguish the rows, to make their order deterministic and spread them across tasks. No
    other column is read, so nulls and texts of any length are preserved. Existing ``shard`` and ``slot`` columns
    are replaced. Empty input produces empty output.
    """
    sharded = rows.withColumn("shard", rendezvous_shard(sql.ref(key), weights, seed))
    sort_keys = [sql.ref(key).cast("string"), *map(sql.ref, tie_breakers)]
    return running_total(sharded, "slot", "shard", F.lit(1), sort_keys)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one Parquet partition ``shard=N`` per shard. Reading its files in name order yields rows in slot order.

    Large shards are written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")
