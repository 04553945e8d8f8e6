"""Helpers for building, reshaping, caching and checkpointing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierfit.functions import sql
from tierfit.functions.sql import ref
from tierfit.session import resolve_output_dir, get_shared_dir


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as one per coefficient. NaN becomes null.

    Each row is a mapping keyed by column name or a sequence in schema order. The DataFrame is built through
    Arrow, so it is a local relation that can be read without a Python worker.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    fields = to_arrow_schema(struct)
    arrays = [
        pa.array(
            [record[field.name] for record in records], field.type, from_pandas=True
        )
        for field in fields
    ]
    return spark.createDataFrame(pa.table(arrays, schema=fields), struct)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def project(
    df: DataFrame, keep: Iterable[str], computed: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select the columns named in ``keep``, followed by the ``computed`` columns."""
    return (
        df.select(*map(ref, keep), *alias_columns(computed))
        if computed
        else df.selectExpr(*map(sql.name, keep))
    )


def aggregate(
    df: DataFrame, group_cols: Iterable[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Group by ``group_cols`` and compute the named ``aggregates``."""
    return df.groupBy(*map(ref, group_cols)).agg(*alias_columns(aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def method_break(df: DataFrame) -> DataFrame:
    """Force codegen to put downstream operators in a separate Java method, leaving the rows unchanged.

    Spark fuses a chain of projections into one method, and the JVM does not JIT-compile methods over 8,000 bytes,
    which makes parsing many text fields up to three times slower. A single-row ``explode`` breaks the chain.
    """
    return df.selectExpr("*", "explode(array(0)) AS _once").drop("_once")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the actions inside the block. Lost partitions are recomputed."""
    storage_level = df.storageLevel
    owns_cache = not (storage_level.useMemory or storage_level.useDisk)
    try:
        yield df.persist() if owns_cache else df
    finally:
        if owns_cache:
            df.unpersist()


def frozen(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so its rows and partitions survive executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. Unlike a checkpoint, this allows column pruning."""
    path = resolve_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
