"""Test the health-index tier against an in-memory reference that refits the index and model for each holdout."""

import numpy as np
import pytest

from tests.support.brute_force import (
    BANDED_COLUMNS,
    TARGET,
    Ols,
    leave_one_group_out_errors,
    rms,
)
from tests.support.compare import assert_same_rows, published
from tierfit.operators.scoring import predict
from tierfit.plans import index_tier
from tierfit.plans.records import split_records
from tierfit.sources.model_store import load_models


def index_model_errors(study):
    base_features = study.tiers["minimal"].inputs(study.usable)

    def compute_errors(train, holdout):
        weights = train[BANDED_COLUMNS].corrwith(train[TARGET]) / train[
            BANDED_COLUMNS
        ].std(ddof=0)
        features = base_features.assign(
            health_index=(study.usable[BANDED_COLUMNS] - train[BANDED_COLUMNS].mean())
            @ weights
        )
        return holdout[TARGET] - Ols(features.loc[train.index], train[TARGET]).predict(
            features.loc[holdout.index]
        )

    return compute_errors


def test_index_is_refit_per_fold_and_holdout_country(spark, study):
    compute_errors = index_model_errors(study)
    country_errors = leave_one_group_out_errors(study.usable, "country", compute_errors)
    assert_same_rows(
        index_tier.leave_one_country_out_index(spark, study.data_dir),
        country_errors,
        "country",
    )

    metrics_by_tier = {
        row.tier: row
        for row in index_tier.evaluate_index_tier(spark, study.data_dir).collect()
    }
    index_metrics = metrics_by_tier.pop("indexed")
    fold_rmses = [rms(compute_errors(train, holdout)) for train, holdout in study.folds]
    expected = (
        rms(compute_errors(study.train, study.test)),
        np.mean(fold_rmses),
        country_errors.rmse.median(),
        len(country_errors),
    )
    assert (
        index_metrics.rmse,
        index_metrics.cv_mean,
        index_metrics.loco_median,
        index_metrics.loco_n,
    ) == pytest.approx(expected, rel=1e-8)
    assert all(
        metrics_by_tier[tier].rmse == pytest.approx(study.test_rmse[tier])
        for tier in ("minimal", "full")
    )


def test_reloaded_index_model_predictions_match_reference(spark, study, tmp_path):
    recipe_df = index_tier.train_index_tier(spark, study.data_dir, str(tmp_path))
    assert_same_rows(published(spark, tmp_path, "recipe"), recipe_df, "measure")

    (model,) = load_models(spark, str(tmp_path), [index_tier.INDEXED_TIER]).values()
    scored_df = predict(
        split_records(spark, study.data_dir).filter("side = 'test'").drop(TARGET), model
    )
    predictions = study.test[TARGET] - index_model_errors(study)(
        study.train, study.test
    )
    expected = study.test[["record_id"]].assign(prediction=predictions)
    assert_same_rows(scored_df.select("record_id", "prediction"), expected, "record_id")
