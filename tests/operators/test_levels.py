"""Check categorical level encoding and absorbed fixed-effects fits against OLS with dense one-hot columns."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support.brute_force import Ols, rms
from tests.support.compare import assert_same_rows
from tests.support.frames import collect_column, from_pandas, make_panel_data, table
from tests.support.traffic import watching
from tierfit.model import ModelSpec, Term, raw_terms
from tierfit.operators.absorbed import (
    fit_with_levels,
    ols_fit_with_flags,
    predict_with_levels,
    prediction_interval_with_levels,
)
from tierfit.operators.features import one_hot_drop_first
from tierfit.operators.level_folds import kfold_with_levels
from tierfit.operators.levels import encode_levels, learn_levels
from tierfit.sources.model_store import (
    ModelStoreError,
    load_levels,
    load_level_models,
    save_level_models,
    save_levels,
)
from tierfit.sources.outputs import Output

SPEC = ModelSpec("by group", raw_terms("year", "smooth", "of_group"), "y")


def make_grouped_rows():
    rows = make_panel_data(900).assign(
        of_group=lambda rows: np.sqrt(rows.group),
        y=lambda rows: rows.y + np.sin(rows.group),
    )
    rows.loc[rows.group == 7, "side"] = "test"
    return rows.assign(group="g" + rows.group.astype(str))


@pytest.mark.parametrize(("partitions", "broadcast_bytes"), [(1, 1 << 20), (13, 0)])
def test_absorbed_fit_matches_dense_fit_after_save_and_load(
    spark, monkeypatch, tmp_path, partitions, broadcast_bytes
):
    monkeypatch.setattr("tierfit.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("tierfit.operators.joins.HOT_KEY_ROWS", 100)
    rows = make_grouped_rows()
    df = from_pandas(spark, rows, partitions)
    is_train = rows.side == "train"
    with Output(spark, str(tmp_path)).publish() as version:
        save_level_models(version, [fit_with_levels(df, SPEC, "group")])
    model = load_level_models(spark, str(tmp_path))[SPEC.name]

    baseline, *encoded_levels = sorted(set(rows.group[is_train]))
    features = rows[["year", "smooth"]].assign(
        **{level: 1.0 * (rows.group == level) for level in encoded_levels}
    )
    dense_fit = Ols(features[is_train], rows.y[is_train])
    coefficients = (
        dict(model.levels.table.select("level", "coefficient").collect())
        | model.coefficients
    )
    assert coefficients == pytest.approx(
        dense_fit.coefficients.to_dict() | {baseline: 0, "of_group": 0}, rel=1e-8
    )
    assert model.std_errors == pytest.approx(
        {**dense_fit.errors[1:3], "of_group": math.nan}, nan_ok=True
    )
    level_std_errors = dict(
        model.levels.table.dropna().select("level", "std_error").collect()
    )
    assert level_std_errors == pytest.approx(dense_fit.errors[encoded_levels].to_dict())

    residuals = rows.y - dense_fit.predict(features)
    scored = predict_with_levels(df, model, ["id"])
    assert (model.train_rmse, model.test_rmse) == pytest.approx(
        (rms(residuals[is_train]), rms(residuals[~is_train]))
    )
    assert model.baseline == baseline and collect_column(scored, "is_known") == list(
        rows.group != "g7"
    )
    assert collect_column(scored, "prediction") == pytest.approx(
        dense_fit.predict(features)
    )

    intervals = (
        prediction_interval_with_levels(df, model, ["id"]).toPandas().sort_values("id")
    )
    assert (
        list(intervals)[: len(scored.columns)] == scored.columns
        and len(intervals.columns) == len(scored.columns) + 5
    )
    np.testing.assert_allclose(intervals.mean_se, dense_fit.mean_se(features))
    np.testing.assert_allclose(
        intervals.obs_low,
        dense_fit.predict(features) - dense_fit.give_or_take(features),
    )


def test_sparse_one_hot_fit_treats_null_as_baseline(spark):
    rows = make_grouped_rows().replace({"g3": None})
    rows.loc[5, "smooth"] = 999_999_999
    model = ols_fit_with_flags(
        one_hot_drop_first(from_pandas(spark, rows), "group", ["id"]), ["smooth"], "y"
    )

    dense_fit = Ols(pd.get_dummies(rows[["smooth", "group"]], drop_first=True), rows.y)
    level_coefficients = collect_column(
        model.levels.table.dropna(), "coefficient", "flag_no"
    )
    assert [*model.coefficients.values(), *level_coefficients] == pytest.approx(
        list(dense_fit.coefficients)
    )


def test_high_cardinality_fit_has_bounded_shuffle_and_collect(spark, large_batches):
    df = spark.range(300_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id DIV 15) AS level"
    )
    df = df.selectExpr(
        "level",
        "sin(id) + level AS x",
        "5 + 2 * x + sqrt(level) AS y",
        "'train' AS side",
    )
    with watching(spark) as metrics:
        model = fit_with_levels(df, ModelSpec("m", raw_terms("x"), "y"), "level")
    actual = model.levels.table.toPandas()

    assert model.levels.count == len(
        actual
    ) == 20_000 and model.coefficients == pytest.approx({"const": 5, "x": 2})
    np.testing.assert_allclose(actual.coefficient, np.sqrt(actual.level), atol=1e-6)
    assert metrics.rows_shuffled < 65_000 and metrics.bytes_collected < 1 << 19


def test_saved_levels_encode_new_rows_and_map_unseen_levels_to_baseline(
    spark, tmp_path
):
    train_df = table(spark, kind=["b", "\U0001d400", "B", None, "\uff21", "b"])
    with Output(spark, str(tmp_path)).publish() as version:
        save_levels(version, "kinds", learn_levels(train_df, "kind"))
    levels = load_levels(Output(spark, str(tmp_path)).latest(), "kinds")
    new_df = table(
        spark, id=range(6), kind=["\U0001d400", "A", None, "B", "b", "\uff21"]
    )

    expected = [
        (True, 2),
        (False, None),
        (False, None),
        (True, None),
        (True, 0),
        (True, 1),
    ]
    encoded = sorted(encode_levels(new_df, levels, ["id"]).collect())
    assert [row[2:] for row in encoded] == [(*encoding, 3) for encoding in expected]
    assert collect_column(
        one_hot_drop_first(new_df, "kind", ["id"], levels), "flag_no"
    ) == [flag for _, flag in expected]
    with pytest.raises(ModelStoreError, match="learned levels"):
        load_level_models(spark, str(tmp_path))


def test_undefined_training_values_raise_and_empty_training_set_predicts_null(spark):
    df = from_pandas(spark, make_grouped_rows())
    with pytest.raises(ValueError, match="infinite values in: logged$"):
        fit_with_levels(
            df,
            ModelSpec("m", (*raw_terms("year"), Term("logged", "smooth", "log")), "y"),
            "group",
        )
    with pytest.raises(ValueError, match="infinite values in: group$"):
        fit_with_levels(df.replace("g3", None), SPEC, "group")
    empty_model = fit_with_levels(df.where("side = 'test'"), SPEC, "group")
    assert empty_model.levels.count == 0
    assert set(
        collect_column(predict_with_levels(df, empty_model, ["id"]), "prediction")
    ) == {None}
    assert set(
        collect_column(
            prediction_interval_with_levels(df, empty_model, ["id"]), "obs_low"
        )
    ) == {None}


def test_kfold_matches_dense_refits_with_per_fold_levels_and_baseline(spark):
    rows = make_grouped_rows().assign(
        fold=lambda rows: (rows.id % 4).where(rows.side == "train").astype("Int32")
    )
    # The first two levels each appear in only one fold, so the baseline changes between refits.
    rows.loc[(rows.group == "g1") & (rows.id % 4 == 0), "group"] = "a"
    rows.loc[(rows.group == "g2") & (rows.id % 4 == 1), "group"] = "b"
    expected, cv_rows = [], rows.dropna()
    for fold in range(4):
        train = cv_rows[cv_rows.fold != fold]
        held_out = cv_rows[cv_rows.fold == fold]
        levels = sorted(set(train.group))
        features = cv_rows[["year", "smooth"]].assign(
            **{level: 1.0 * (cv_rows.group == level) for level in levels[1:]}
        )
        rmse, _ = Ols(features.loc[train.index], train.y).scores(
            features.loc[held_out.index], held_out.y
        )
        expected.append(
            (
                fold,
                len(train),
                len(held_out),
                len(levels),
                (~held_out.group.isin(levels)).sum(),
                rmse,
            )
        )
    expected = pd.DataFrame(
        expected, columns=["fold", "n_fit", "n_held", "n_levels", "n_unseen", "rmse"]
    )

    actual = kfold_with_levels(from_pandas(spark, rows, 5), SPEC, "group", k=4)
    assert_same_rows(
        actual,
        expected.assign(cv_mean=expected.rmse.mean(), cv_sd=expected.rmse.std(ddof=0)),
        "fold",
    )
    assert expected.n_unseen[:2].all()


def test_high_cardinality_kfold_scans_once_with_bounded_shuffle_under_skew(
    spark, large_batches, tmp_path
):
    df = spark.range(600_000, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, 0, id DIV 60) AS level"
    )
    df = df.selectExpr(
        "level",
        "sin(id) + level AS x",
        "5 + 2 * x + sqrt(level) AS y",
        "id % 3 AS fold",
    )
    df.write.parquet(path := str(tmp_path / "rows"))
    with watching(spark) as metrics:
        actual = kfold_with_levels(
            spark.read.parquet(path), ModelSpec("m", raw_terms("x"), "y"), "level", 3
        ).collect()

    assert all(
        row.n_levels == 10_000 and row.n_held == 200_000 and row.rmse < 1e-8
        for row in actual
    )
    assert (
        metrics.scans(path) == 1
        and metrics.rows_shuffled < 45_000
        and metrics.bytes_collected < 1 << 19
    )


def test_kfold_returns_null_rmse_for_single_fold_and_rejects_null_levels(spark):
    df = from_pandas(spark, make_grouped_rows().assign(fold=1))
    expected = [
        (0, 900, 0, 30, 0, None, None, None),
        (1, 0, 900, 0, 900, None, None, None),
    ]
    assert kfold_with_levels(df, SPEC, "group", k=2).collect() == expected
    with pytest.raises(ValueError, match="infinite values in: group$"):
        kfold_with_levels(df.replace("g3", None), SPEC, "group", k=2)
