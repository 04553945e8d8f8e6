"""An additional disclosure tier in which the requester computes a single health index and shares only that value.

The index is a weighted sum of the three sensitive measures, so the individual values cannot be recovered from it. The
published weights are fitted against the target, life expectancy. To avoid target leakage, they are refitted for each
cross-validation fold and each held-out country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfit.frames import create_report_df
from tierfit.model import ModelSpec, raw_terms
from tierfit.operators.evaluation import evaluate_models
from tierfit.operators.holdout import leave_one_group_out
from tierfit.operators.own_steps import correlation_index
from tierfit.operators.training import train_model
from tierfit.plans.records import (
    RECORD_KEY,
    rename_model_to_tier,
    load_cached_records,
    get_records_fingerprint,
    split_records,
    load_valid_records,
)
from tierfit.presets import FULL, MINIMAL
from tierfit.schema import SENSITIVE_MEASURES, TARGET
from tierfit.sources.model_store import save_models
from tierfit.sources.outputs import Output

INDEXED_TIER = ModelSpec(
    "indexed",
    (*MINIMAL.terms, *raw_terms("health_index")),
    TARGET,
    steps=correlation_index("health_index", SENSITIVE_MEASURES, TARGET),
)

_INDEX_PARAMETERS_SCHEMA = (
    "measure string, mean double, deviation double, correlation double"
)


def train_index_tier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the health-index tier, and return the parameters a requester needs to compute the index.

    The index is the sum over the measures of ``correlation * (value - mean) / deviation``. Publishes a model
    store, with the parameters in its ``recipe`` table.
    """
    model = train_model(split_records(spark, data_dir), INDEXED_TIER)
    index_params = create_report_df(
        spark,
        ({"measure": measure, **stats} for measure, stats in model.state.items()),
        _INDEX_PARAMETERS_SCHEMA,
    )
    with Output.of_job(spark, "train_index_tier", out_dir).publish() as version:
        save_models(version, [model], get_records_fingerprint(spark, data_dir))
        version.write("recipe", index_params)
    return index_params


def leave_one_country_out_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health-index tier's error on each held-out country, refitting the index without that country."""
    return leave_one_group_out(
        load_valid_records(spark, data_dir), [INDEXED_TIER], "country"
    ).drop("model")


def evaluate_index_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minimal, health-index and full tiers on the test set, CV folds and held-out countries."""
    records = load_cached_records(
        spark,
        data_dir,
        ["country", *MINIMAL.sources, *SENSITIVE_MEASURES, *FULL.sources],
    )
    summaries = evaluate_models(
        records, [MINIMAL, INDEXED_TIER, FULL], "country", RECORD_KEY
    )
    return rename_model_to_tier(summaries).withColumnRenamed(
        "baseline_rmse", "baseline_country_mean"
    )
