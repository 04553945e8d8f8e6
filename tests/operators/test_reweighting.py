"""Tests that distributed holdout matches full refits for custom steps that only relearn weights."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import Ols, leave_one_group_out_errors, rms
from tests.support.compare import assert_same_rows
from tests.support.frames import from_pandas, make_panel_data
from tests.support.traffic import watching
from tierfit.model import (
    SumAggregator,
    ModelSpec,
    CustomSteps,
    Term,
    WeightedSums,
    band_terms,
    custom_spec,
    raw_terms,
)
from tierfit.operators.holdout import leave_one_group_out
from tierfit.operators.own_steps import correlation_index, mean_imputer
from tierfit.operators.reweighting import supports_reweighting

INDEX_FEATURES = ["smooth", "tied", "noise"]
INDEX_SPEC = ModelSpec(
    "indexed",
    raw_terms("year", "blend"),
    "y",
    steps=correlation_index("blend", INDEX_FEATURES, "y"),
)
IMPUTED_SPEC = ModelSpec(
    "filled", raw_terms("gappy", "tied"), "y", steps=mean_imputer(["gappy"])
)
MEAN_STEP = SumAggregator(
    {"total": "smooth", "n": "1"}, lambda sums: sums["total"] / sums["n"]
)
SQUARED_DEVIATION_STEP = WeightedSums(
    {"SMOOTH": ["smooth * smooth", "smooth", "1"]},
    lambda mean: {"SMOOTH": [1, -2 * mean, mean**2]},
)
QUADRATIC_SPEC = custom_spec(
    "curved", ["smooth", "tied"], "y", MEAN_STEP, SQUARED_DEVIATION_STEP
)


def indexed_inputs(others, rows):
    z_scores = (rows[INDEX_FEATURES] - others[INDEX_FEATURES].mean()) / others[
        INDEX_FEATURES
    ].std(ddof=0)
    return rows[["year"]].assign(
        blend=z_scores @ others[INDEX_FEATURES].corrwith(others.y)
    )


def filled_inputs(others, rows):
    observed = others.gappy[np.isfinite(others.gappy)]
    return rows[["tied"]].assign(
        gappy=rows.gappy.where(
            np.isfinite(rows.gappy), observed.mean() if len(observed) else 0
        )
    )


def curved_inputs(others, rows):
    return rows[["tied"]].assign(smooth=(rows.smooth - others.smooth.mean()) ** 2)


CASES = {
    INDEX_SPEC: indexed_inputs,
    IMPUTED_SPEC: filled_inputs,
    QUADRATIC_SPEC: curved_inputs,
}


def errors_of(inputs, intercept, others, own):
    return own.y - Ols(inputs(others, others), others.y, intercept).predict(
        inputs(others, own)
    )


def make_panel_with_missing_values(n=400):
    rows = make_panel_data(n)
    return rows.assign(
        gappy=rows.smooth.mask(rows.id % 5 == 0).mask(rows.id % 37 == 0, np.inf)
    )


def assert_matches_refits(spark, rows, cases, partitions=3, **tolerances):
    actual = leave_one_group_out(
        from_pandas(spark, rows, partitions), list(cases), "group"
    ).toPandas()
    for spec, build_features in cases.items():
        expected = leave_one_group_out_errors(
            rows, "group", partial(errors_of, build_features, spec.intercept)
        )
        assert_same_rows(
            actual[actual.model == spec.name].drop(columns="model"),
            expected,
            "group",
            **tolerances,
        )


@pytest.mark.parametrize("partitions", [1, 12])
def test_reweighting_matches_refits_alongside_plain_model(
    spark, monkeypatch, partitions
):
    monkeypatch.delattr("tierfit.operators.holdout._by_refitting")
    rows = make_panel_with_missing_values().assign(
        group=lambda rows: [None if group == 3 else f"g{group}" for group in rows.group]
    )
    cases = CASES | {
        replace(spec, name=f"{spec.name}_origin", intercept=False): build_features
        for spec, build_features in CASES.items()
    }
    cases[ModelSpec("plain", raw_terms("smooth", "tied"), "y")] = (
        lambda others, own: own[["smooth", "tied"]]
    )
    assert_matches_refits(spark, rows, cases, partitions)


def test_learned_state_can_toggle_terms(spark, monkeypatch):
    def build_features(others, rows):
        return rows[["smooth" if others.smooth.mean() > threshold else "tied"]]

    monkeypatch.delattr("tierfit.operators.holdout._by_refitting")
    threshold = float(make_panel_data().smooth.mean())
    toggle_step = WeightedSums(
        {"a": ["smooth"], "b": ["tied"]},
        lambda mean: {"a": [mean > threshold], "b": [mean <= threshold]},
    )
    assert_matches_refits(
        spark,
        make_panel_data(),
        {
            custom_spec(
                "either", ["a", "b"], "y", MEAN_STEP, toggle_step
            ): build_features
        },
    )


@pytest.mark.parametrize("spoiled_group", [0, 5], ids=["large", "small"])
def test_outlier_in_held_out_group_does_not_affect_learned_state(spark, spoiled_group):
    rows = make_panel_with_missing_values()
    rows.loc[rows.group.eq(spoiled_group).idxmax(), ["smooth", "gappy"]] = 999_999_999
    assert_matches_refits(
        spark, rows, {INDEX_SPEC: indexed_inputs, IMPUTED_SPEC: filled_inputs}, rel=1e-6
    )


def test_imputer_handles_column_observed_only_in_held_out_group(spark):
    rows = make_panel_data().assign(
        gappy=lambda rows: rows.smooth.where(rows.group == 4)
    )
    assert_matches_refits(spark, rows, {IMPUTED_SPEC: filled_inputs})


def test_constant_feature_gets_zero_weight(spark):
    state = INDEX_SPEC.steps.learn(
        from_pandas(spark, make_panel_data().assign(tied=0.1))
    )
    assert state["tied"] == pytest.approx(
        {"mean": 0.1, "deviation": 0, "correlation": 0}
    )
    assert INDEX_SPEC.steps.apply.weights(state)["blend"][2] == 0


def test_holdout_of_many_groups_scans_twice_without_collecting_groups(
    spark, tmp_path, large_batches
):
    rows = make_panel_data(90_000).assign(
        group=lambda rows: np.where(rows.id % 3 == 0, -1, rows.id // 3)
    )
    rows.to_parquet(path := str(tmp_path / "rows"))
    with watching(spark) as io_metrics:
        holdout_df = leave_one_group_out(
            spark.read.parquet(path), [INDEX_SPEC], "group"
        )

    assert io_metrics.scans(path) == 2 and io_metrics.bytes_collected < 20_000
    # The skewed group (a third of the rows) is pre-aggregated into one block before the shuffle.
    assert io_metrics.rows_shuffled < 30_100
    assert holdout_df.dropna().count() == 30_001
    for key, rmse in (
        holdout_df.where("group IN (-1, 0, 12345)").select("group", "rmse").collect()
    ):
        errors = errors_of(
            indexed_inputs, True, rows[rows.group != key], rows[rows.group == key]
        )
        assert rmse == pytest.approx(rms(errors), rel=1e-9)


def test_custom_steps_are_not_fitted_on_empty_training_set(spark):
    single_group_df = from_pandas(spark, make_panel_data(100).assign(group=7))
    assert leave_one_group_out(
        single_group_df, [QUADRATIC_SPEC], "group"
    ).collect() == [("curved", 7, 100, None, None)]
    assert (
        leave_one_group_out(
            single_group_df.limit(0), [QUADRATIC_SPEC], "group"
        ).collect()
        == []
    )


def test_rejects_non_finite_components_and_weights(spark):
    with pytest.raises(ValueError, match="infinite values in: smooth"):
        leave_one_group_out(
            from_pandas(
                spark,
                make_panel_with_missing_values().assign(smooth=lambda rows: rows.gappy),
            ),
            [QUADRATIC_SPEC],
            "group",
        )
    nan_weights_spec = replace(
        QUADRATIC_SPEC,
        steps=CustomSteps(
            MEAN_STEP,
            replace(
                SQUARED_DEVIATION_STEP, weights=lambda mean: {"SMOOTH": [np.nan] * 3}
            ),
        ),
    )
    with pytest.raises(Exception, match="infinite values in: smooth"):
        leave_one_group_out(
            from_pandas(spark, make_panel_data()), [nan_weights_spec], "group"
        )


def test_transformed_step_output_falls_back_to_full_refits(spark):
    cbrt_spec = replace(
        QUADRATIC_SPEC, terms=(Term("smooth", "smooth", "cbrt"), *raw_terms("tied"))
    )
    assert not supports_reweighting(cbrt_spec) and not supports_reweighting(
        replace(QUADRATIC_SPEC, terms=band_terms(["smooth"]))
    )

    def build_features(others, rows):
        return pd.DataFrame(
            {"tied": rows.tied, "smooth": np.cbrt(curved_inputs(others, rows).smooth)}
        )

    assert_matches_refits(
        spark,
        make_panel_data().assign(group=lambda rows: rows.group % 3),
        {cbrt_spec: build_features},
    )
