"""Loading, validation, train/test splitting and fold assignment for the country-year records.

Jobs that need only valid records also accept the ``out_dir`` of ``prepare_records`` as their ``data_dir``.
They then skip validation and hashing, and read only the columns they use. Any job that reads records also
accepts the ``out_dir`` of ``merge_uploads``, or of a job that ingests CSV text as keyed records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit import __version__
from tierfit.frames import project
from tierfit.operators.checks import (
    filter_invalid_rows,
    filter_valid_rows,
    with_failed_columns,
)
from tierfit.operators.splits import IS_TRAIN, assign_folds, train_test_split
from tierfit.presets import RECORD_RULES
from tierfit.schema import DATA_COLUMNS, TARGET
from tierfit.session import get_job_dir
from tierfit.sources.outputs import Output, Version
from tierfit.sources.tables import (
    read_table,
    compute_table_fingerprint,
    hash_table_file_metadata,
)

RECORD_KEY = ("record_id",)
REJECTED = "rejected"
RAW_TABLE = "country_years"
PREPARED_FROM = "prepared_from"

_SPLIT_PARAMS = {"test_size": 0.2, "seed": 42}


def load_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw records without validating them."""
    version = _find_published_version(spark, data_dir, RAW_TABLE, "merged")
    if version is None:
        return read_table(spark, data_dir, RAW_TABLE)
    if RAW_TABLE in version.tables:
        return version.read(RAW_TABLE)
    # Stored records keep their ID, so their split is stable. Uploaded lines use a hash of file ID and line number.
    record_id = F.when(F.col("origin") == "stored", F.col("source_id")).otherwise(
        F.xxhash64("source_id", "line_no")
    )
    return version.read("merged").select(record_id.alias("record_id"), *DATA_COLUMNS)


def get_records_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a fingerprint that uniquely identifies a source table and is shared by the records prepared from it."""
    version = _find_published_version(spark, data_dir, "records", RAW_TABLE, "merged")
    return (
        version.documents.get(PREPARED_FROM, version.name)
        if version
        else compute_table_fingerprint(spark, data_dir, RAW_TABLE)
    )


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records that pass all validation rules."""
    return split_records(spark, data_dir).drop("side")


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records with their train/test assignment in ``side``."""
    prepared_version = _find_published_version(spark, data_dir, "records")
    return (
        prepared_version.read("records")
        if prepared_version
        else validate_and_split(load_raw_records(spark, data_dir))
    )


def load_cached_records(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Load the key, ``side``, target and ``columns`` of ``split_records`` from a cache, for multi-pass jobs.

    Each pass over the raw records scans every column to repeat validation. Unless the records are already prepared,
    they are first materialized in the shared directory so that each pass reads only the columns it needs. All jobs
    using that directory reuse the cache until a source file, a validation rule or the split changes.
    """
    selected_columns = dict.fromkeys([*RECORD_KEY, "side", TARGET, *columns])
    prepared_version = _find_published_version(
        spark, data_dir, "records"
    ) or _materialize_validated_records(
        spark, data_dir, sorted(selected_columns | DATA_COLUMNS)
    )
    return project(prepared_version.read("records"), selected_columns)


def load_train_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records in the training split."""
    return split_records(spark, data_dir).filter(IS_TRAIN)


def validate_and_split(
    records: DataFrame, keys: Sequence[str] = RECORD_KEY
) -> DataFrame:
    """Drop invalid records and assign the rest to an 80/20 train/test split by key."""
    return train_test_split(
        filter_valid_rows(records, RECORD_RULES), keys, **_SPLIT_PARAMS
    )


def with_folds(records: DataFrame) -> DataFrame:
    """Add a ``fold`` column that divides the training split into five equal folds."""
    return assign_folds(records, RECORD_KEY, exact=True, among=IS_TRAIN)


def with_validation_and_split(records: DataFrame) -> DataFrame:
    """Add ``failed_columns`` and ``side``, setting ``side`` to ``rejected`` if any column fails validation."""
    split_df = train_test_split(
        with_failed_columns(records, RECORD_RULES), RECORD_KEY, **_SPLIT_PARAMS
    )
    return split_df.withColumn(
        "side", F.when(F.col("failed_columns") == "", F.col("side")).otherwise(REJECTED)
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their ``failed_columns``."""
    return with_failed_columns(filter_invalid_rows(records, RECORD_RULES), RECORD_RULES)


def rename_model_to_tier(df: DataFrame) -> DataFrame:
    """Rename a report's ``model`` column to ``tier``."""
    return df.withColumnRenamed("model", "tier")


def _materialize_validated_records(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Version:
    """Return the cached version of the validated, split records, writing it on a cache miss.

    The directory name is a hash of all dependencies. Only published versions are read, never partial writes.
    """
    source_version = _find_published_version(spark, data_dir, RAW_TABLE, "merged")
    cache_key = (
        (
            source_version.path
            if source_version
            else hash_table_file_metadata(spark, data_dir, RAW_TABLE)
        ),
        columns,
        RECORD_RULES,
        _SPLIT_PARAMS,
        __version__,
    )
    digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()
    output = Output(spark, f"{get_job_dir(spark, 'checked_records')}/{digest}")
    if (version := output.latest()) is None:
        with output.publish() as version:
            version.write(
                "records",
                project(validate_and_split(load_raw_records(spark, data_dir)), columns),
            )
    return version


def _find_published_version(
    spark: SparkSession, root_dir: str, *tables: str
) -> Version | None:
    version = Output(spark, root_dir).latest()
    return version if version and version.tables.keys() & tables else None
