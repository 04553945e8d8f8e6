"""Exploratory analysis jobs on raw, unvalidated records: profiles, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df, union_all
from tierfit.operators import (
    columns,
    correlation,
    density,
    profiling,
    quantiles,
    sketches,
)
from tierfit.operators.features import with_terms
from tierfit.plans.records import RECORD_KEY, load_raw_records
from tierfit.presets import REGION_DUMMIES
from tierfit.schema import (
    BASIC_INPUTS,
    DATA_COLUMNS,
    INDICATORS,
    NUMERIC_COLUMNS,
    NUMERIC_INPUTS,
    TARGET,
)
from tierfit.sources.tables import read_table


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each data column: type, missing values, summary statistics and correlation with life expectancy."""
    return profiling.profile_columns(_load_data_columns(spark, data_dir), TARGET)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each data column in one pass, with approximate distinct counts and quartiles."""
    return sketches.approx_column_profile(_load_data_columns(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and kind (numeric or string), along with the row count."""
    return profiling.profile_schema(_load_data_columns(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and quartiles of each numeric data column."""
    return profiling.describe_numeric(_load_data_columns(spark, data_dir))


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, min and max of each numeric data column."""
    return compute_column_ranges(load_raw_records(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records in load order."""
    return columns.preview_rows(
        project(load_raw_records(spark, data_dir), [*RECORD_KEY, *DATA_COLUMNS]),
        RECORD_KEY,
    )


def dataset_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, distinct country count and year range of the dataset."""
    return coverage(load_raw_records(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct region and country value with its frequency and first record ID."""
    value_counts = profiling.distinct_values(
        load_raw_records(spark, data_dir), ["region", "country"], "record_id"
    )
    return value_counts.select(
        "column_name", "first_record_id", "column_value", "n_records"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the columns of the records, requests and form submissions by missing value count, highest first."""
    return union_all(
        profiling.null_counts(read_table(spark, data_dir, table)).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("country_years", "console_requests", "form_submissions")
    )


def placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's most frequent value and its share, to help detect placeholder or imputed values."""
    return profiling.placeholder_values(load_raw_records(spark, data_dir), INDICATORS)


def skewness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indicator's skewness before and after a log transform."""
    return profiling.skewness_profile(load_raw_records(spark, data_dir), INDICATORS)


def auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram of life expectancy, choosing the bin count from the data."""
    return density.histogram(load_raw_records(spark, data_dir), TARGET)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate of life expectancy at 200 points."""
    return density.kernel_density(load_raw_records(spark, data_dir), TARGET)


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20x20 histogram for each pair of numeric columns, for use in a pair plot."""
    return density.pairwise_density(load_raw_records(spark, data_dir), NUMERIC_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric columns using pairwise-complete records."""
    return correlation.correlation_matrix(
        load_raw_records(spark, data_dir), NUMERIC_COLUMNS
    )


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List highly correlated feature pairs as candidates for removal."""
    return correlation.redundant_pairs(
        load_raw_records(spark, data_dir), NUMERIC_INPUTS
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by signed correlation with life expectancy: top ten, bottom five and all basic inputs."""
    dummy_columns = [dummy.name for dummy in REGION_DUMMIES]
    basic_columns = [*BASIC_INPUTS, TARGET, *dummy_columns]
    records = with_terms(load_raw_records(spark, data_dir), REGION_DUMMIES)
    return correlation.rank_correlations(
        correlation.target_correlations(
            records, [*NUMERIC_COLUMNS, *dummy_columns], TARGET
        ),
        [
            correlation.Ranking("top", NUMERIC_COLUMNS, length=10, highest_first=True),
            correlation.Ranking("bottom", NUMERIC_COLUMNS, length=5),
            correlation.Ranking("basic", basic_columns, length=len(basic_columns)),
        ],
    )


def transform_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transform of each indicator (raw, sqrt, cbrt or log) most strongly correlated with life expectancy."""
    return correlation.transform_correlation(
        load_raw_records(spark, data_dir), INDICATORS, TARGET
    )


def coverage(records: DataFrame) -> DataFrame:
    """Return the record count, distinct country count, and min and max year."""
    summary = profiling.summarize_dataset_coverage(records, "country", "year")
    return summary.toDF("n_records", "n_countries", "year_min", "year_max")


def compute_column_ranges(records: DataFrame) -> DataFrame:
    """Compute the median, min and max of each numeric data column."""
    rows = (
        (column, *stats)
        for column, stats in quantiles.column_ranges(records, NUMERIC_COLUMNS).items()
    )
    schema = (
        "column_name string, median_value double, min_value double, max_value double"
    )
    return create_report_df(records.sparkSession, rows, schema)


def _load_data_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return project(load_raw_records(spark, data_dir), DATA_COLUMNS)
