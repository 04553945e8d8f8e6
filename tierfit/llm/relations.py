"""DataFrame helpers, including a lookup join and a running total that handle key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfit.functions.sql import ref

# Split each group into several slices per shuffle partition to balance the load when slices hash to the same one.
_SLICES_PER_PARTITION = 4


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring their case."""
    existing = {column.lower() for column in df.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each field of ``struct``, evaluating the struct once per row."""
    struct_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(struct_col, struct)
    names = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(struct_col)[name] for name in names}
    ).drop(struct_col)


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a bigint array literal in a single JVM call, whereas ``F.lit`` makes one call per element."""
    return F.expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS ARRAY<BIGINT>)"
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` of any size that has one row per ``key``.

    Each row is salted by its ``spread_by`` column, and lookup rows are replicated only for the salts that occur
    with their key. This spreads hot keys across all partitions without needlessly replicating rare keys, and
    requires no separate skew detection pass. ``rows`` is read twice.
    """
    salt = unique_column_name(rows, "_salt")
    salted = rows.withColumn(
        salt, F.pmod(F.xxhash64(ref(spread_by)), F.lit(shuffle_partitions(rows)))
    )
    salted_lookup = salted.select(key, salt).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt], "left").drop(salt)


def running_total(
    rows: DataFrame, name: str, group: str, size: Column, keys: Sequence[Column]
) -> DataFrame:
    """Add column ``name``, the exclusive running total of ``size`` within each ``group``. ``group`` must be non-null.

    Rows are ordered by the hash of ``keys``, regardless of partitioning, so rows with equal keys are
    adjacent. The leading bits of that hash are the slice key for ``sliced_running_total``.
    """
    key_hash = F.xxhash64(*keys)
    bits = (_SLICES_PER_PARTITION * shuffle_partitions(rows) - 1).bit_length()
    return sliced_running_total(
        rows, name, group, size, F.shiftright(key_hash, 64 - bits), [key_hash, *keys]
    )


def sliced_running_total(
    rows: DataFrame,
    name: str,
    group: str,
    size: Column,
    slice_key: Column,
    keys: Sequence[Column],
) -> DataFrame:
    """Compute ``running_total`` ordered by a non-null ``slice_key``, then by ``keys`` within each slice.

    One window sums the rows within a slice and another sums the slice totals, so no task holds an entire group.
    ``rows`` is read twice and shuffled once.
    """
    rows = rows.drop(name)
    slice_col, size_col, offset_col = (
        unique_column_name(rows, base) for base in ("_slice", "_amount", "_start")
    )
    sliced = rows.withColumns({slice_col: slice_key, size_col: size.cast("bigint")})

    totals = sliced.groupBy(group, slice_col).agg(F.sum(size_col).alias(size_col))
    slice_offset = F.sum(size_col).over(
        Window.partitionBy(group).orderBy(slice_col)
    ) - F.col(size_col)
    offsets = totals.select(group, slice_col, slice_offset.alias(offset_col))

    window = (
        Window.partitionBy(group, slice_col)
        .orderBy(*keys, size_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = F.col(offset_col) + F.sum(size_col).over(window) - F.col(size_col)
    return sliced.join(offsets, [group, slice_col]).select(
        *map(ref, rows.columns), preceding_total.alias(name)
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster and data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
