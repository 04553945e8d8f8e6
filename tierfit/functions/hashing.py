"""Seeded hash ordering, sampling and bucketing that depend only on a row's key, never on partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfit.functions.sql import ref

HASH_DIGITS = 32


def shuffle_key(key_cols: Iterable[str], seed: int | str) -> Column:
    """Return the hex MD5 of ``seed|key|key...``. Sorting by it gives a reproducible pseudo-random order."""
    return F.md5(
        F.concat_ws(
            "|", F.lit(str(seed)), *(ref(key).cast("string") for key in key_cols)
        )
    )


def in_hash_sample(key_cols: Iterable[str], fraction: float, seed: int | str) -> Column:
    """Check whether the first 32 bits of the shuffle key, scaled to [0, 1), are below ``fraction``."""
    threshold = math.ceil(fraction * 2**32)
    return (
        shuffle_key(key_cols, seed) < f"{threshold:08x}"
        if threshold < 2**32
        else F.lit(True)
    )


def hash_bucket(key_cols: Iterable[str], n_buckets: int, seed: int | str) -> Column:
    """Map the first 32 bits of the shuffle key to one of ``n_buckets`` equal-width buckets, numbered from 0."""
    leading_bits = F.conv(F.substring(shuffle_key(key_cols, seed), 1, 8), 16, 10).cast(
        "bigint"
    )
    return F.shiftright(leading_bits * n_buckets, 32).cast("int")
