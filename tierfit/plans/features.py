"""Feature engineering jobs: column selection, one-hot encoding, transforms, scaling and quantile banding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import project, create_report_df
from tierfit.model import ModelSpec
from tierfit.operators import banding, columns, features, sketches
from tierfit.operators.splits import IS_TRAIN
from tierfit.plans.records import (
    RECORD_KEY,
    with_validation_and_split,
    load_raw_records,
    split_records,
    load_train_records,
    load_valid_records,
    validate_and_split,
)
from tierfit.presets import CANDIDATES, COARSE, get_tier_by_name
from tierfit.schema import (
    BASIC_INPUTS,
    INDICATORS,
    NUMERIC_INPUTS,
    REGIONS,
    SENSITIVE_MEASURES,
    TARGET,
)
from tierfit.sources.outputs import Output

_BASE_COLUMNS = (*RECORD_KEY, "side", TARGET)


def select_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the non-sensitive features and region dummies of the valid records."""
    encoded = features.encode_fixed_levels(
        split_records(spark, data_dir), "region", REGIONS[1:]
    )
    return columns.select_feature_set(
        encoded, [*_BASE_COLUMNS, *BASIC_INPUTS], prefixes=["region_"]
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that must never be used as features, such as the label and the redundant economy flag."""
    excluded_columns = [TARGET, "country", "economy_status_developed", "received_at"]
    return columns.drop_columns(load_raw_records(spark, data_dir), excluded_columns)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the records."""
    return columns.select_by_type(load_raw_records(spark, data_dir), "numeric")


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the region using its observed values, dropping the first as the baseline."""
    return features.one_hot_text(
        load_raw_records(spark, data_dir), "region", RECORD_KEY
    )


def encode_fixed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the region using the eight fixed levels the models expect, regardless of the observed values."""
    regions = load_raw_records(spark, data_dir).select(*RECORD_KEY, "region")
    return features.encode_fixed_levels(regions, "region", REGIONS[1:])


def log_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewed features of the valid records alongside their natural logs."""
    skewed_columns = ["infant_deaths", "gdp_per_capita", "population_mln"]
    records = load_valid_records(spark, data_dir).select(*RECORD_KEY, *skewed_columns)
    return features.log_transform(records, skewed_columns, suffix="_log", keep=True)


def sqrt_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the square root of adult mortality (the transform most linear in the target) for the valid records."""
    records = load_valid_records(spark, data_dir).select(*RECORD_KEY, "adult_mortality")
    return features.sqrt_transform(records, ["adult_mortality"])


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize population and schooling to z-scores using training set statistics only."""
    input_columns = ["population_mln", "schooling"]
    records = load_raw_records(spark, data_dir)
    scaling_params = features.standard_scales(
        validate_and_split(records).filter(IS_TRAIN), input_columns
    )
    standardized = features.standardize(
        with_validation_and_split(records), input_columns, scaling_params, suffix="_z"
    )
    return project(
        standardized,
        [*RECORD_KEY, "side", *(f"{column}_z" for column in input_columns)],
    )


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every indicator to [0, 1]."""
    return features.minmax_normalize(
        project(load_raw_records(spark, data_dir), [*RECORD_KEY, *INDICATORS]),
        INDICATORS,
    )


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 25 transformed candidate features for feature selection."""
    return project(split_records(spark, data_dir), _BASE_COLUMNS, CANDIDATES.columns())


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a design matrix for the valid records: an intercept followed by the raw numeric features as doubles."""
    return features.design_matrix(
        split_records(spark, data_dir), NUMERIC_INPUTS, keep=_BASE_COLUMNS
    )


def tier_features(spark: SparkSession, data_dir: str, tier: str = "full") -> DataFrame:
    """Build the given tier's design matrix for the training and test records."""
    return _build_design_matrix(split_records(spark, data_dir), get_tier_by_name(tier))


def coarse_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the coarse tier's design matrix, with band edges fitted on the training set only."""
    return _build_design_matrix(split_records(spark, data_dir), COARSE)


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact decile edges of every indicator from the training set."""
    edges = banding.quantile_edges(load_train_records(spark, data_dir), INDICATORS)
    rows = (
        (column, *indexed_edge)
        for column, inner_edges in edges.items()
        for indexed_edge in enumerate(inner_edges, 1)
    )
    return create_report_df(spark, rows, "column_name string, edge_no int, edge double")


def approx_decile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate decile edges of the sensitive measures, with counts to check band balance."""
    return sketches.approx_quantile_edges(
        load_train_records(spark, data_dir), SENSITIVE_MEASURES
    )


def decile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decile bands of each sensitive measure, with each band's count, median and label."""
    return banding.band_table(load_train_records(spark, data_dir), SENSITIVE_MEASURES)


def banded_disclosure_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a shareable ``extract`` of all records, with sensitive measures banded and other health data omitted."""
    records = load_raw_records(spark, data_dir)
    edges = banding.quantile_edges(
        validate_and_split(records).filter(IS_TRAIN), SENSITIVE_MEASURES
    )
    banded = banding.band_labels(
        banding.band_assign(records, edges, "_band", first=1), edges, "_label"
    )
    extract_columns = [
        *RECORD_KEY,
        "region",
        "year",
        "population_mln",
        "gdp_per_capita",
        "schooling",
    ]
    extract_columns += [
        f"{measure}_{suffix}"
        for measure in SENSITIVE_MEASURES
        for suffix in ("band", "label")
    ]
    with Output.of_job(
        spark, "banded_disclosure_extract", out_dir
    ).publish() as version:
        version.write("extract", project(banded, extract_columns))
    return version.read("extract")


def _build_design_matrix(records: DataFrame, tier: ModelSpec) -> DataFrame:
    banded_columns = [term.source for term in tier.banded_terms]
    edges = (
        banding.quantile_edges(records.filter(IS_TRAIN), banded_columns)
        if banded_columns
        else {}
    )
    return features.tier_features(records, tier, edges, keep=_BASE_COLUMNS)
