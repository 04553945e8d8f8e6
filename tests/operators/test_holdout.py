"""Leaving out a group must equal a real refit without it, on every route that the operator can take."""

from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import (
    Ols,
    assign_band_codes,
    compute_band_edges,
    leave_one_group_out_errors,
    rms,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import from_pandas, make_panel_data
from tests.support.traffic import largest_input, watching
from tierfit.model import (
    SumAggregator,
    ModelSpec,
    Term,
    band_terms,
    custom_spec,
    raw_terms,
)
from tierfit.operators import large_groups
from tierfit.operators.holdout import group_holdout_summary, leave_one_group_out

SMALL = "banded_holdout.SMALL_GROUP_ROWS"
FEW = "banded_holdout.FEW_LARGE_GROUPS"
MANY_BUCKETS_OVERRIDES = {
    "large_groups.MIN_RANGES": 40,
    "large_groups.SHELF_ROWS": 30,
    "large_groups.GROUPS_PER_LANE": 7,
}
RAW_SPEC = ModelSpec("plain", raw_terms("year", "smooth", "tied"), "y")
BANDED_SPEC = ModelSpec(
    "banded",
    (*raw_terms("year"), *band_terms(["smooth", "tied"]), *band_terms(["noise"], 3)),
    "y",
)


def errors_of(spec, others, own):
    def inputs(part):
        edges = {
            term: compute_band_edges(others[term.source], term.bands)
            for term in spec.banded_terms
        }
        codes = {
            term.name: assign_band_codes(part[term.source], edges[term])
            for term in edges
        }
        return part.assign(**codes)[list(spec.features)]

    return own.y - Ols(inputs(others), others.y, spec.intercept).predict(inputs(own))


def reference_holdout_errors(rows, spec):
    return leave_one_group_out_errors(rows, "group", partial(errors_of, spec))


def with_null_group(rows, number):
    return rows.assign(
        group=[None if group == number else f"g{group}" for group in rows.group]
    )


@pytest.mark.parametrize(
    "spec", [RAW_SPEC, replace(RAW_SPEC, intercept=False)], ids=["intercept", "origin"]
)
@pytest.mark.parametrize("partitions", [1, 40])
def test_subtracting_a_group_equals_refitting(spark, spec, partitions):
    rows = with_null_group(make_panel_data(), 3)
    found = leave_one_group_out(from_pandas(spark, rows, partitions), [spec], "group")
    assert_same_rows(found.drop("model"), reference_holdout_errors(rows, spec), "group")


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {SMALL: (0, 0), "large_groups.PIECE_ROWS": 20},
        {SMALL: (12, 12)},
        {SMALL: (9, 9), "joins.MAX_BROADCAST_BYTES": 0, **MANY_BUCKETS_OVERRIDES},
        {"quantiles.MAX_CELLS": 10},
        {"quantiles.MAX_CELLS": 10, SMALL: (2, 2), **MANY_BUCKETS_OVERRIDES},
    ],
    ids=[
        "all small",
        "all large",
        "few large",
        "many shelves",
        "narrowed cells",
        "both",
    ],
)
def test_edges_are_relearned_without_the_group_whatever_the_limits(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(f"tierfit.operators.{name}", value)
    rows = with_null_group(make_panel_data(), 0)
    twice = (
        Term("halves", "smooth", "band", 2),
        Term("fine", "smooth", "band", 50),
        *band_terms(["tied"]),
    )
    specs = [
        BANDED_SPEC,
        replace(BANDED_SPEC, name="origin", intercept=False),
        ModelSpec("twice", twice, "y"),
    ]
    found = leave_one_group_out(from_pandas(spark, rows), specs, "group").toPandas()
    for spec in specs:
        assert_same_rows(
            found[found.model == spec.name].drop(columns="model"),
            reference_holdout_errors(rows, spec),
            "group",
        )


def test_an_edge_may_fall_among_the_groups_own_rows(spark, monkeypatch):
    for name, value in {SMALL: (20, 20), FEW: 0, **MANY_BUCKETS_OVERRIDES}.items():
        monkeypatch.setattr(f"tierfit.operators.{name}", value)
    rows = (
        make_panel_data()
        .sort_values("smooth")
        .assign(group=[*range(1, 26)] * 4 + [0] * 200 + [*range(1, 26)] * 4)
    )
    found = leave_one_group_out(from_pandas(spark, rows), [BANDED_SPEC], "group")
    assert_same_rows(
        found.drop("model"), reference_holdout_errors(rows, BANDED_SPEC), "group"
    )


def test_what_fine_bands_of_distinct_values_collect_does_not_grow_with_the_rows(
    spark, monkeypatch, large_batches
):
    monkeypatch.setattr("tierfit.operators.quantiles.MAX_CELLS", 4096)
    spec = ModelSpec("fine", band_terms("abcde", 100), "y")

    def bytes_collected(n):
        random = np.random.default_rng(n)
        group = np.where(
            random.random(n) < 0.3,
            random.zipf(1.5, n) % 50,
            50 + np.arange(n) % (n // 20),
        )
        values = {name: random.normal(size=n) + np.sin(group) for name in "abcde"}
        rows = pd.DataFrame(
            {
                "group": group,
                **values,
                "y": sum(values.values()) + random.normal(size=n),
            }
        )
        with watching(spark) as traffic:
            found = leave_one_group_out(
                from_pandas(spark, rows, partitions=2), [spec], "group"
            )
        for key, rmse in (
            found.where("group IN (1, 2, 9, 49, 50, 77)")
            .select("group", "rmse")
            .collect()
        ):
            assert rmse == pytest.approx(
                rms(errors_of(spec, rows[group != key], rows[group == key])), rel=1e-9
            )
        return traffic.bytes_collected

    assert bytes_collected(200_000) < min(1.5 * bytes_collected(50_000), 4 << 20)


@pytest.mark.parametrize("step", ["_changes", "_solved"], ids=["shelves", "solving"])
def test_what_a_task_holds_for_large_groups_does_not_grow_with_the_table(
    spark, monkeypatch, large_batches, step
):
    for name, value in {
        SMALL: (4, 4),
        "large_groups.MIN_RANGES": 32,
        "large_groups.SHELF_ROWS": 100,
    }.items():
        monkeypatch.setattr(f"tierfit.operators.{name}", value)
    inputs = [f"x{number}" for number in range(30)]
    spec = ModelSpec("wide", (*raw_terms(*inputs[2:]), *band_terms(inputs[:2], 4)), "y")

    def bytes_at_once(n):
        random = np.random.default_rng(n)
        rows = pd.DataFrame(random.normal(size=(n, 31)), columns=[*inputs, "y"])
        rows["group"] = np.where(rows.x0 > 1, 0, 1 + np.arange(n) // 40)
        with largest_input(spark, large_groups, step) as largest:
            found = leave_one_group_out(from_pandas(spark, rows), [spec], "group")
        for key, rmse in found.where("group < 3").select("group", "rmse").collect():
            is_own = rows.group == key
            assert rmse == pytest.approx(
                rms(errors_of(spec, rows[~is_own], rows[is_own])), rel=1e-9
            )
        return largest.value

    assert 0 < bytes_at_once(20_000) < 2 * bytes_at_once(2500)


@pytest.mark.parametrize(
    "spec",
    [RAW_SPEC, replace(RAW_SPEC, intercept=False), BANDED_SPEC],
    ids=["plain", "origin", "banded"],
)
@pytest.mark.parametrize("spoiled_group", [0, 5], ids=["large", "small"])
def test_a_huge_value_leaves_no_trace_in_the_fit_without_its_group(
    spark, spec, spoiled_group
):
    rows = make_panel_data()
    rows.loc[rows.group.eq(spoiled_group).idxmax(), "year"] = 999_999_999
    found = leave_one_group_out(from_pandas(spark, rows), [spec], "group")
    assert_same_rows(found.drop("model"), reference_holdout_errors(rows, spec), "group")


@pytest.mark.parametrize("terms", [(), band_terms(["tied"])], ids=["plain", "banded"])
def test_the_same_huge_value_in_two_columns_hides_neither(spark, monkeypatch, terms):
    monkeypatch.setattr(f"tierfit.operators.{SMALL}", (64, 64))
    monkeypatch.setattr(f"tierfit.operators.{FEW}", 0)
    spec = ModelSpec("both", (*raw_terms("year", "smooth", "noise"), *terms), "y")
    rows = make_panel_data()
    rows.loc[rows.group.eq(5).idxmax(), ["smooth", "noise"]] = 999_999_999
    found = leave_one_group_out(from_pandas(spark, rows), [spec], "group")
    assert_same_rows(
        found.drop("model"),
        reference_holdout_errors(rows, spec),
        "group",
        rel=1e-5,
        near_zero=1e-5,
    )


def test_neither_the_large_groups_nor_the_models_add_to_the_number_of_scans(
    spark, monkeypatch, tmp_path
):
    def scans(n_groups, n_models):
        specs = [
            ModelSpec(f"m{n}", band_terms(["smooth", "tied"], 3 + n), "y")
            for n in range(n_models)
        ]
        make_panel_data(3000).assign(group=lambda rows: rows.id % n_groups).to_parquet(
            path := str(tmp_path / f"rows{n_groups}")
        )
        with watching(spark) as traffic:
            assert (
                leave_one_group_out(spark.read.parquet(path), specs, "group")
                .dropna()
                .count()
                == n_groups * n_models
            )
        return traffic.scans(path)

    monkeypatch.setattr(f"tierfit.operators.{SMALL}", (4, 4))
    assert scans(10, 1) == scans(150, 6)


def test_constant_and_collinear_terms_cause_no_refits(spark, monkeypatch):
    monkeypatch.delattr("tierfit.operators.holdout._by_refitting")
    rows = make_panel_data().assign(year=2007.3, tied=lambda rows: 2 * rows.smooth)
    for spec in (RAW_SPEC, replace(RAW_SPEC, intercept=False), BANDED_SPEC):
        found = leave_one_group_out(from_pandas(spark, rows), [spec], "group")
        assert_same_rows(
            found.drop("model"), reference_holdout_errors(rows, spec), "group"
        )


@pytest.mark.parametrize(
    ("learn", "scans"),
    [
        (lambda train: train.agg(F.avg("smooth")).first()[0], 3 + 15),
        (
            SumAggregator(
                {"total": "smooth", "n": "1"}, lambda sums: sums["total"] / sums["n"]
            ),
            4,
        ),
    ],
    ids=["opaque", "from sums"],
)
def test_own_steps_are_relearned_without_the_group(spark, tmp_path, learn, scans):
    def errors(others, own):
        cap = others.smooth.mean()
        return own.y - Ols(others[["smooth"]].clip(upper=cap), others.y).predict(
            own[["smooth"]].clip(upper=cap)
        )

    capped = custom_spec(
        "capped",
        ["smooth"],
        "y",
        learn=learn,
        apply=lambda df, cap: df.withColumn("smooth", F.least("smooth", F.lit(cap))),
    )
    rows = with_null_group(
        make_panel_data().assign(group=lambda rows: rows.group // 2), 1
    )
    rows.to_parquet(path := str(tmp_path / "rows"))
    with watching(spark) as traffic:
        found = leave_one_group_out(spark.read.parquet(path), [capped], "group")
    assert_same_rows(
        found.drop("model"), leave_one_group_out_errors(rows, "group", errors), "group"
    )
    assert traffic.scans(path) == scans


def test_the_errors_of_own_steps_are_written_batch_by_batch(spark, monkeypatch):
    monkeypatch.setattr("tierfit.operators.holdout._REFITS_AT_ONCE", 2)
    learn = SumAggregator(
        {"total": "smooth", "n": "1"}, lambda sums: sums["total"] / sums["n"]
    )
    spec = custom_spec(
        "centred",
        ["smooth"],
        "y",
        learn,
        lambda df, mean: df.withColumn("smooth", df.smooth - mean),
    )
    rows = with_null_group(
        make_panel_data().assign(group=lambda rows: rows.group % 3), 1
    )
    found = leave_one_group_out(from_pandas(spark, rows), [spec], "group")

    assert_same_rows(found.drop("model"), reference_holdout_errors(rows, spec), "group")
    assert sorted(spark.read.parquet(path).count() for path in found.inputFiles()) == [
        1,
        2,
    ]
    assert (
        leave_one_group_out(
            from_pandas(spark, rows).limit(0), [spec], "group"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {SMALL: (0, 0)}, {SMALL: (0, 0), FEW: 0}],
    ids=["small", "few", "large"],
)
def test_a_lone_group_has_no_errors(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"tierfit.operators.{name}", value)
    found = leave_one_group_out(
        from_pandas(spark, make_panel_data(100).assign(group=7)),
        [RAW_SPEC, BANDED_SPEC],
        "group",
    )
    assert sorted(found.collect()) == [
        ("banded", 7, 100, None, None),
        ("plain", 7, 100, None, None),
    ]


@pytest.mark.parametrize("terms", [(), band_terms(["tied"])], ids=["plain", "banded"])
def test_undefined_terms_are_an_error(spark, terms):
    spec = ModelSpec("logged", (Term("logged", "smooth", "log"), *terms), "y")
    with pytest.raises(ValueError, match="infinite values in: logged"):
        leave_one_group_out(from_pandas(spark, make_panel_data(50)), [spec], "group")


def test_the_summary_weighs_groups_equally_except_when_pooling(spark):
    errors = from_pandas(
        spark, pd.DataFrame({"n_records": [1, 1, 1, 97], "rmse": [0.5, 1.0, 2.5, 4.0]})
    )
    assert tuple(group_holdout_summary(errors).first()) == pytest.approx(
        (2, 1.75, 15.595**0.5, 1, 4)
    )
