"""Batch and streaming readers for the input tables, each stored as one Parquet file or folder."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.schema import TABLES
from tierfit.sources.files import FileStore


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def require_columns(
    df: DataFrame, expected_types: Mapping[str, str], table: str
) -> DataFrame:
    """Validate the expected columns and types, and return ``df``. Timestamps match with or without a time zone."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is absent"
        )
        for column, dtype in expected_types.items()
        if actual_types.get(column, "").removesuffix("_ntz")
        != dtype.removesuffix("_ntz")
    ]
    if errors:
        raise SchemaError(f"Table {table} does not fit its schema: {'; '.join(errors)}")
    return df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` and validate it against the declared schema."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), TABLES[table], table
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Hash the table's file names and total size. Copying the table preserves the hash; adding a file changes it."""
    path = f"{data_dir}/{table}.parquet"
    file_names = sorted(
        file.rpartition("/")[2]
        for file in spark.read.schema(_get_schema_ddl(table)).parquet(path).inputFiles()
    )
    return hashlib.sha256(
        repr((file_names, FileStore(spark, data_dir).size(f"{table}.parquet"))).encode()
    ).hexdigest()


def hash_table_file_metadata(
    spark: SparkSession, data_dir: str, table: str
) -> int | None:
    """Hash the path, size and modification time of the table's files to detect changes without opening them."""
    files_df = spark.read.load(
        f"{data_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(
        F.expr("bit_xor(xxhash64(path, length, modificationTime))")
    ).first()[0]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream with its declared schema. Files added to its folder are ingested as new rows."""
    reader = spark.readStream.schema(_get_schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches one.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def _get_schema_ddl(table: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLES[table].items())
