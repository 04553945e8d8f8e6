"""Global ordering without a single-partition window: row numbers and split boundaries in seeded hash order."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tierfit.frames import cached, frozen, project, create_report_df
from tierfit.functions.hashing import HASH_DIGITS, shuffle_key
from tierfit.functions.sql import ref

# A hash range is collected to the driver once it contains at most this many keys.
MAX_LISTED_KEYS = 20_000

_DIGITS_PER_PASS = 3


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and sort each partition. End ``order_by`` with a unique key to avoid skew from ties."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 1-based row numbers in the given order, along with the row count.

    Each range partition is numbered independently and offset by the sizes of the preceding partitions.
    Range boundaries are sampled, so the partitions are checkpointed before they are counted.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = frozen(
        range_partition_and_sort(df, order_by).withColumns(position_cols)
    )
    n_rows, offsets = 0, []
    for partition_id, min_id, size in sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    ):
        offsets.append((partition_id, n_rows + 1 - min_id))
        n_rows += size
    joined_df = sorted_df.join(
        F.broadcast(
            create_report_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return (
        joined_df.withColumn(name, F.col("_slot") + F.col("_shift")).drop(
            *position_cols, "_shift"
        ),
        n_rows,
    )


class ShuffledSplits(NamedTuple):
    """Contiguous splits of keys ordered by seeded hash, with ties broken by key value.

    ``firsts`` holds the inclusive lower bound (hash and keys) of every split except the first.
    """

    keys: Sequence[str]
    seed: int | str
    size: int
    firsts: list[Column]

    def assign(self, df: DataFrame, output: str) -> DataFrame:
        """Add each row's zero-based split index. Rows are only compared with the boundaries, which needs no shuffle."""
        sort_key = F.struct("_hash", *map(ref, self.keys))
        split_index = sum(
            ((sort_key >= boundary).cast("int") for boundary in self.firsts), F.lit(0)
        )
        return (
            df.withColumn("_hash", shuffle_key(self.keys, self.seed))
            .withColumn(output, split_index)
            .drop("_hash")
        )


def compute_shuffled_splits(
    df: DataFrame,
    keys: Sequence[str],
    seed: int | str,
    offsets_fn: Callable[[int], Sequence[int]],
) -> ShuffledSplits:
    """Split rows in seeded hash order at the zero-based offsets that ``offsets_fn`` returns for the row count.

    Boundary keys are found by counting progressively longer hash prefixes, which avoids a global sort.
    Rows with equal keys share a split, so split sizes are exact when keys are unique.
    """
    with cached(project(df, keys)) as keys_df:
        hashed_df = keys_df.select(shuffle_key(keys, seed).alias("_hash"), "*")
        prefix_counts = _count_prefixes(hashed_df, _DIGITS_PER_PASS)
        n_rows = sum(row["count"] for row in prefix_counts)
        positions = [
            _HashPosition("", offset).within(prefix_counts)
            for offset in offsets_fn(n_rows)
            if offset < n_rows
        ]
        boundary_rows = (
            _members_at(hashed_df, positions, _DIGITS_PER_PASS) if positions else []
        )
    boundaries = [
        F.struct(
            *(F.lit(row[field.name]).cast(field.dataType) for field in hashed_df.schema)
        )
        for row in boundary_rows
    ]
    return ShuffledSplits(keys, seed, n_rows, boundaries)


class _HashPosition(NamedTuple):
    """An ``offset`` among the rows whose hash starts with ``prefix``. ``found`` is the count row for that range."""

    prefix: str
    offset: int
    found: Row | None = None

    def within(self, ranges: Sequence[Row]) -> _HashPosition:
        """Return this position relative to the subrange that contains it. ``ranges`` must be in ascending order."""
        subranges = [row for row in ranges if row["_hash"].startswith(self.prefix)]
        start_offsets = list(accumulate((row["count"] for row in subranges), initial=0))
        index = bisect_right(start_offsets, self.offset) - 1
        return _HashPosition(
            subranges[index]["_hash"],
            self.offset - start_offsets[index],
            subranges[index],
        )


def _members_at(
    hashed_df: DataFrame, positions: Sequence[_HashPosition], prefix_len: int
) -> list[Row]:
    candidates_df = hashed_df.filter(
        F.substring("_hash", 1, prefix_len).isin(
            [position.prefix for position in positions]
        )
    )
    if (
        prefix_len < HASH_DIGITS
        and max(position.found["count"] for position in positions) > MAX_LISTED_KEYS
    ):
        ranges = _count_prefixes(candidates_df, prefix_len + _DIGITS_PER_PASS)
        return _members_at(
            hashed_df,
            [position.within(ranges) for position in positions],
            prefix_len + _DIGITS_PER_PASS,
        )
    key_counts = sorted(
        candidates_df.groupBy(*map(ref, hashed_df.columns)).count().collect(),
        key=_nulls_first_key,
    )
    return [position.within(key_counts).found for position in positions]


def _count_prefixes(hashed_df: DataFrame, prefix_len: int) -> list[Row]:
    return sorted(
        hashed_df.groupBy(F.substring("_hash", 1, prefix_len).alias("_hash"))
        .count()
        .collect()
    )


def _nulls_first_key(row: Row) -> list[tuple]:
    return [(value is not None, value) for value in row]
