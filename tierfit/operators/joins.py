"""Equi-joins for tables with skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.functions.sql import ref

# Keys above this row count are salted, targeting this many rows per shuffle partition.
HOT_KEY_ROWS = 100_000
# Use several salts per shuffle partition to balance the load when salts hash to the same partition.
_SALTS_PER_PARTITION = 4
# Maximum lookup size to broadcast. Each row is estimated as its string length plus 64 bytes of overhead.
MAX_BROADCAST_BYTES = 32 << 20


def sized_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``lookup_join``.

    Estimating the size evaluates ``lookup``, so persist it first.
    """
    estimated_bytes = F.sum(F.octet_length(F.struct("*").cast("string")) + 64)
    if (lookup.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(keys), how)
    return lookup_join(facts, lookup, keys, how, spread_by)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` of any size that has one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A first pass finds the hot keys. Their
    fact rows are salted by the ``spread_by`` columns and their lookup rows are replicated for each salt. Adaptive
    query execution does not split a skewed partition by itself when the lookup has just been aggregated.
    Provide ``counts`` to skip the first pass when each key's ``count`` of fact rows is already known.

    The broadcast list holds at most four hot keys per shuffle partition, regardless of table size.
    Any remaining key has under a quarter of an average partition's rows, so it needs no salting.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined as {how!r}")
    require_same_key_types(facts, lookup, keys)

    spark = facts.sparkSession
    key_hash = F.xxhash64(*map(ref, keys))
    max_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = (
        facts.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = (
        key_counts_df.filter(F.col("count") > HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(max_salts)
    )
    if not hot_keys:
        return facts.join(lookup, list(keys), how)

    salt_counts = [
        (key, min(math.ceil(n_rows / HOT_KEY_ROWS) * _SALTS_PER_PARTITION, max_salts))
        for key, n_rows in hot_keys
    ]
    salt_counts_df = F.broadcast(
        create_report_df(spark, salt_counts, "_digest bigint, _salts int")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(
            salt_counts_df, key_hash == F.col("_digest"), "left"
        ).fillna(1, ["_salts"])
        return joined_df.withColumn("_salt", salt).drop("_digest", "_salts")

    salted_facts_df = with_salt(facts, F.pmod(F.hash(*map(ref, spread_by)), "_salts"))
    replicated_lookup_df = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_facts_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` if the join key types differ, since equal keys need matching types to hash identically."""
    if project(left, keys).dtypes != project(right, keys).dtypes:
        raise TypeError(f"Both sides must hold {', '.join(keys)} with the same types")
