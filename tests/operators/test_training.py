"""Tests for training and scoring on user-supplied tables whose schema differs from the study dataset."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.support.brute_force import Ols, assign_band_codes, compute_band_edges, rms
from tests.support.frames import collect_column, from_pandas, make_panel_data
from tests.support.traffic import watching
from tierfit.model import ModelSpec, Term, band_terms, custom_spec, raw_terms
from tierfit.operators.inference import coefficient_table
from tierfit.operators.scoring import predict, with_estimates
from tierfit.operators.splits import IS_TEST
from tierfit.operators.training import fit_ols, train_model, train_models, merge_models
from tierfit.operators.validation import cross_validate, regression_metrics

FEATURES = ["year", "smooth", "tied", "noise"]
RAW_SPEC = ModelSpec("plain", raw_terms(*FEATURES), "y")
BANDED_SPEC = ModelSpec(
    "banded", (*raw_terms("year"), *band_terms(["smooth", "tied"])), "y"
)


def test_inference_matches_mllib(spark):
    df = from_pandas(spark, make_panel_data().assign(side="train"))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df
    )
    mllib_model = LinearRegression(labelCol="y", solver="normal").fit(assembled_df)
    actual = (
        coefficient_table(spark, [train_model(df, RAW_SPEC)])
        .toPandas()
        .set_index("term")
        .loc[[*FEATURES, "const"]]
    )

    np.testing.assert_allclose(
        actual.coefficient,
        [*mllib_model.coefficients, mllib_model.intercept],
        rtol=1e-6,
    )
    np.testing.assert_allclose(
        actual.std_error, mllib_model.summary.coefficientStandardErrors, rtol=1e-6
    )
    np.testing.assert_allclose(actual.p_value, mllib_model.summary.pValues, atol=1e-6)


def test_slopes_are_invariant_to_partitioning_and_large_offset(spark, monkeypatch):
    monkeypatch.setattr("tierfit.operators.moments.MERGE_TASKS", 3)
    pdf = make_panel_data()
    baseline_fit = fit_ols(from_pandas(spark, pdf, partitions=1), FEATURES, "y")
    partitioned_fit = fit_ols(
        from_pandas(spark, pdf.assign(year=pdf.year + 10**8), partitions=50),
        FEATURES,
        "y",
    )
    np.testing.assert_allclose(partitioned_fit.slopes, baseline_fit.slopes, rtol=1e-6)


@pytest.mark.parametrize("lots", [2, 256])
def test_cross_validation_collects_only_small_per_spec_factors(
    spark, monkeypatch, large_batches, lots
):
    monkeypatch.setattr("tierfit.operators.summaries.MERGE_LOTS", lots)
    pdf = make_panel_data(1000).assign(fold=lambda pdf: pdf.id % 5)
    specs = [
        ModelSpec(str(n_bands), band_terms(FEATURES, n_bands), "y")
        for n_bands in range(2, 66)
    ]
    with watching(spark) as io_metrics:
        results = cross_validate(from_pandas(spark, pdf, partitions=6), specs).collect()

    assert len(results) == 64 * 5 and io_metrics.bytes_collected < 1 << 20
    for result in results:
        is_held_out = pdf.fold == result.fold
        codes = pdf[FEATURES].apply(
            lambda values: assign_band_codes(
                values, compute_band_edges(values[~is_held_out], int(result.model))
            )
        )
        assert result.rmse == pytest.approx(
            rms(
                pdf.y[is_held_out]
                - Ols(codes[~is_held_out], pdf.y[~is_held_out]).predict(
                    codes[is_held_out]
                )
            )
        )


def test_held_out_rows_do_not_leak_into_edges_or_coefficients(spark):
    original_pdf = make_panel_data()
    modified_pdf = original_pdf.assign(
        **{
            name: original_pdf[name].where(original_pdf.side == "train", 99.0)
            for name in ("smooth", "y")
        }
    )
    before, after = (
        train_model(from_pandas(spark, pdf), BANDED_SPEC)
        for pdf in (original_pdf, modified_pdf)
    )

    assert after.edges == before.edges
    assert after.fit.coefficients == pytest.approx(before.fit.coefficients)
    assert after.test_rmse > 10 * before.test_rmse


def test_scoring_reproduces_test_metrics_with_special_characters_in_names(spark):
    df = from_pandas(spark, make_panel_data()).withColumnsRenamed(
        {"smooth": "per 1.000", "tied": "a`b", "y": "life (y.)"}
    )
    model = train_model(
        df,
        ModelSpec(
            "it's", (*band_terms(["per 1.000"]), Term("b", "a`b", "cbrt")), "life (y.)"
        ),
    )
    metrics = regression_metrics(
        predict(df.where(IS_TEST), model), "life (y.)", "prediction"
    ).first()
    assert (metrics.rmse, metrics.r2) == pytest.approx(
        (model.test_rmse, model.scores["test_r2"])
    )


def test_custom_steps_are_isolated_per_model(spark):
    def apply_sign(df, sign):
        return df.withColumn("smooth", F.col("smooth") * sign)

    panel_df = from_pandas(spark, make_panel_data())
    models = train_models(
        panel_df,
        [
            custom_spec("flipped", FEATURES, "y", lambda train_df: -1, apply_sign),
            RAW_SPEC,
        ],
    )
    scored_df = with_estimates(panel_df, models.values())

    assert models["flipped"].fit.coefficients["smooth"] == pytest.approx(
        -models["plain"].fit.coefficients["smooth"]
    )
    assert collect_column(scored_df, "flipped_estimate") == pytest.approx(
        collect_column(scored_df, "plain_estimate")
    )
    assert collect_column(scored_df, "smooth") == list(make_panel_data().smooth)


def test_merge_models_supports_only_stateless_specs(spark):
    df = from_pandas(spark, make_panel_data())
    first_models, second_models = (
        train_models(df.where(predicate), [RAW_SPEC, BANDED_SPEC])
        for predicate in ("id < 150", "id >= 150")
    )

    assert merge_models(
        first_models["plain"], second_models["plain"]
    ).scores == pytest.approx(train_model(df, RAW_SPEC).scores)
    with pytest.raises(ValueError, match="earlier rows"):
        merge_models(first_models["banded"], second_models["banded"])


def test_non_finite_terms_raise_instead_of_dropping_rows(spark):
    with pytest.raises(ValueError, match="infinite values in: root"):
        train_model(
            from_pandas(spark, make_panel_data()),
            ModelSpec("m", (Term("root", "smooth", "sqrt"),), "y"),
        )


@pytest.mark.parametrize("side", ["train", "test"])
def test_empty_train_or_test_split_gives_nan_test_rmse(spark, side):
    assert math.isnan(
        train_model(
            from_pandas(spark, make_panel_data(40).assign(side=side)), BANDED_SPEC
        ).test_rmse
    )
