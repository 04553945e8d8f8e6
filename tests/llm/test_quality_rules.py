"""Test text signals, exact binomial bounds, and the false rejection rate guarantee."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import from_pandas, table
from tierfit.llm import quality_rules as module
from tierfit.llm.quality_rules import (
    Thresholds,
    apply_rules,
    binomial_upper_bound,
    calibrate_thresholds,
)
from tierfit.llm.text_signals import SIGNALS, measure_texts


def make_quality_metrics(seed, stratum_sizes):
    """Generate labelled metrics. Symbol counts are high in bad documents and in a third of good ``code`` documents."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {
            "lang": np.repeat(
                np.array(list(stratum_sizes), object), list(stratum_sizes.values())
            )
        }
    )
    pdf = pdf.assign(doc_id=pdf.index, quality=(rng.random(len(pdf)) > 0.3).astype(int))
    is_symbol_heavy = (pdf.quality == 0) | (
        (pdf.lang == "code") & (rng.random(len(pdf)) < 1 / 3)
    )
    symbol_counts = np.where(
        is_symbol_heavy, rng.poisson(200, len(pdf)), rng.geometric(0.03, len(pdf))
    )
    constants = {
        "n_words": 200,
        "word_chars": 1000,
        "n_capitals": 20,
        "n_lines": 9,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
    }
    return pdf.assign(n_symbols=symbol_counts, **constants)


def guarantees(thresholds):
    return {row.stratum: row for row in thresholds.guarantees.collect()}


def test_text_signals_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 1, 0, 4),
        "É😀 <B> #": (2, 7, 3, 1, 1, 0, 0),
        "x y z\nq\n\nx y z\nq \nq\r\nq": (10, 10, 0, 0, 6, 2, 8),
    }
    result = measure_texts(
        create_dataframe(
            spark, [make_document(1, text) for text in expected], partitions=1
        )
    ).collect()
    assert {
        row.text: tuple(row[signal] for signal in SIGNALS) for row in result
    } == expected


@pytest.mark.parametrize(("events", "trials"), [(0, 1), (0, 59), (3, 100), (40, 900)])
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail == pytest.approx(0.01)
    assert (
        binomial_upper_bound(trials, trials, 0.01)
        == binomial_upper_bound(0, 0, 0.01)
        == 1
    )


def test_fixed_sequence_test_controls_type_i_error_rate():
    rates = np.array([0.01, 0.03, 0.0501, 0.055, 0.06, 0.1])
    rng = np.random.default_rng(0)
    holdouts = rng.multinomial(400, np.diff([0, *rates, 1]), 600)
    selected = [
        module._fixed_sequence_test(
            [{"rate": rate} for rate in rates], counts, 0.05, 0.1
        ).cutoffs
        for counts in holdouts
    ]
    true_rates = np.array([cutoffs.get("rate", 0) for cutoffs in selected])
    assert (true_rates > 0.05).mean() <= 0.1 and (true_rates >= 0.03).mean() > 0.5


def test_cutoffs_bound_false_rejection_rate_per_stratum(spark):
    labelled = from_pandas(
        spark,
        make_quality_metrics(1, {"prose": 6000, "code": 400, "rare": 30, None: 30}),
    )
    thresholds = calibrate_thresholds(
        with_conflicting_columns(labelled.union(labelled), "symbols", "stratum"),
        labelled,
    )
    eval_df = apply_rules(
        from_pandas(
            spark, make_quality_metrics(2, {"prose": 9000, "code": 900, "new": 90})
        ),
        thresholds,
    )
    rejection_rates = 1 - eval_df.toPandas().groupby(["lang", "quality"]).kept.mean()

    assert guarantees(thresholds) == guarantees(
        calibrate_thresholds(labelled, labelled)
    )
    assert guarantees(thresholds).keys() == {"prose", "code"}
    guarantee = guarantees(thresholds)["prose"]
    assert (
        guarantee.upper_bound
        == binomial_upper_bound(guarantee.n_rejected, guarantee.n_holdout, 0.05 / 2)
        <= 0.05
    )
    assert rejection_rates[:, 1].max() <= 0.05 and rejection_rates["prose", 0] > 0.95


def test_small_stratum_does_not_inherit_cutoffs_from_other_strata(spark):
    metrics = make_quality_metrics(
        3, {"large": 2000, **{f"small {n}": 50 for n in range(40)}, "symbol-rich": 40}
    )
    metrics.loc[metrics.lang == "symbol-rich", ["quality", "n_symbols"]] = 1, 200
    labelled = from_pandas(spark, metrics)
    result = apply_rules(labelled, calibrate_thresholds(labelled, labelled)).toPandas()
    assert set(result.lang[~result.kept]) == {"large"}


def test_calibrating_thousands_of_strata_matches_per_stratum_reference(
    spark, monkeypatch, large_batches
):
    candidate_cutoffs = [{"symbols": cutoff} for cutoff in (0.3, 0.2, 0.17, 0.15, 0.12)]
    monkeypatch.setattr(module, "_build_ladder", lambda *_: candidate_cutoffs)
    monkeypatch.setattr("tierfit.operators.joins.MAX_BROADCAST_BYTES", 0)
    metrics = make_quality_metrics(
        4, {None: 700, **{str(n): 700 for n in range(1999)}, "tiny": 90}
    )
    labelled = from_pandas(spark, metrics)
    thresholds = calibrate_thresholds(labelled, labelled)
    actual = guarantees(thresholds)

    holdout = labelled.where(
        "quality = 1 AND pmod(xxhash64(doc_id), 4) > 0 AND lang IS DISTINCT FROM 'tiny'"
    )
    for lang, symbol_counts in (
        holdout.groupBy("lang").agg(F.collect_list("n_symbols")).collect()
    ):
        expected, n = {}, len(symbol_counts)
        for cutoffs in candidate_cutoffs:
            n_rejected = sum(
                count / 1000 > cutoffs["symbols"] for count in symbol_counts
            )
            if (
                sum(
                    math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                    for k in range(n_rejected + 1)
                )
                > 0.05 / 2000
            ):
                break
            expected = cutoffs
        assert actual[lang].cutoffs == expected
    assert (
        len(actual) == 2000
        and len({str(guarantee.cutoffs) for guarantee in actual.values()}) > 2
    )

    limits = metrics.lang.map(
        lambda lang: actual[lang].cutoffs.get("symbols", 9) if lang in actual else 9
    )
    assert (
        apply_rules(labelled, thresholds).where("NOT kept").count()
        == (metrics.n_symbols / 1000 > limits).sum()
    )


def test_base_rules_and_cutoffs_at_boundary_values(spark):
    def make_text(n, template="w{:03}"):
        return " ".join(map(template.format, range(n)))

    expected = {
        None: (True, []),
        "": (True, []),
        make_text(49): (True, []),
        make_text(50): (False, []),
    }
    expected |= {
        make_text(30) + " a" * 30: (False, []),
        make_text(30) + " a" * 31: (True, []),
        generate_text(1, 90_000): (False, []),
    }
    expected |= {
        make_text(60, "#{:03}"): (False, []),
        make_text(60, "#{:02}"): (False, ["symbols"]),
    }
    docs = with_conflicting_columns(
        create_dataframe(
            spark, [make_document(None, text, None) for text in expected] * 2
        ),
        "kept",
        "n_words",
    )
    thresholds = Thresholds(
        "lang",
        spark.sql("SELECT string(NULL) AS stratum, map('symbols', 0.25D) AS cutoffs"),
    )
    result = apply_rules(measure_texts(docs), thresholds).collect()

    assert len(result) == 2 * len(expected) and extra_columns_preserved(result)
    assert all(
        (row.base_failed, row.failed_rules) == expected[row.text] for row in result
    )
    assert all(row.kept == (expected[row.text] == (False, [])) for row in result)


def test_no_cutoffs_without_valid_labels(spark):
    labels = table(spark, doc_id=[1, 1, 2, None], quality=[0, 1, None, 0])
    thresholds = calibrate_thresholds(
        from_pandas(spark, make_quality_metrics(1, {"prose": 50})), labels
    )
    assert guarantees(thresholds) == {}
