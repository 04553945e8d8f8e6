"""Jobs that create train/test splits and cross-validation folds, and check the splits for data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import create_report_df
from tierfit.operators import splits
from tierfit.operators.training import Holdout, refit
from tierfit.plans.records import (
    RECORD_KEY,
    load_raw_records,
    split_records,
    load_train_records,
    load_valid_records,
)
from tierfit.presets import TIERS


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid record to train or test. Assignments are stable as the table grows."""
    return split_records(spark, data_dir).select(*RECORD_KEY, "side")


def exact_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all records deterministically, assigning exactly 20% (rounded up) to the test set."""
    split_df = splits.train_test_split(
        load_raw_records(spark, data_dir), RECORD_KEY, exact=True
    )
    return split_df.select(*RECORD_KEY, "side", "n_train", "n_test")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training records to five shuffled folds of equal size."""
    return splits.assign_folds(
        load_train_records(spark, data_dir), RECORD_KEY, exact=True
    ).select(*RECORD_KEY, "fold")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the countries, so that no country appears in both train and test."""
    return splits.group_split(load_valid_records(spark, data_dir), "country").select(
        *RECORD_KEY, "country", "side"
    )


def split_group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the countries that appear in both train and test, for the record-level and country-level splits."""
    split_columns = {"by_record": "side", "by_country": "country_side"}
    overlap_df = splits.count_group_overlap(
        _assign_record_and_country_splits(spark, data_dir), "country", split_columns
    )
    return overlap_df.withColumnsRenamed(
        {"n_train_groups": "n_train_countries", "n_test_groups": "n_test_countries"}
    )


def split_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the record-level split understates each tier's error by retraining on a country-level split."""
    # Label each record with its record-level then country-level split, so both splits share passes over the data.
    combined_split = F.concat_ws(" ", "side", "country_side")
    holdouts = {
        "by_record": Holdout(("test train", "test test")),
        "by_country": Holdout(("train test", "test test")),
    }
    models_by_holdout = refit(
        _assign_record_and_country_splits(spark, data_dir),
        TIERS,
        combined_split,
        list(holdouts.values()),
    )
    rows = [
        {"split_name": split_name, "tier": tier, **model.scores}
        for split_name, holdout in holdouts.items()
        for tier, model in models_by_holdout[holdout].items()
    ]
    schema = "split_name string, tier string, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    return create_report_df(spark, rows, schema)


def _assign_record_and_country_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.group_split(
        split_records(spark, data_dir), "country", output="country_side"
    )
