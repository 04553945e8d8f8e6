"""Test periodic run detection and its exact convolution against brute-force comparison at every offset."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import collapse_runs, reference_periodic_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    create_dataframe,
    extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tierfit.llm import periodic_runs as module
from tierfit.llm.convolution import (
    NTT_PRIMITIVE_ROOTS,
    find_occurrences,
    squared_differences,
)
from tierfit.llm.periodic_runs import find_periodic_runs

# Generates texts of single-letter words with nested and overlapping repeats.
NESTED_REPEATS = st.recursive(
    st.text("abc", max_size=4),
    lambda parts: st.builds(
        lambda unit, repeats, tail: (unit * repeats + tail)[:600],
        parts,
        st.integers(1, 30),
        parts,
    ),
)


def assert_matches_reference(texts, min_length=12):
    result = module._compute_run_columns(pa.array(texts, pa.string()), min_length)
    for text, runs, collapsed in zip(
        texts, result["runs"].to_pylist(), result["collapsed"].to_pylist(), strict=True
    ):
        expected = reference_periodic_runs(split_words(text), min_length)
        assert [tuple(run.values()) for run in runs] == expected
        assert split_words(collapsed) == collapse_runs(split_words(text), expected)


@pytest.mark.parametrize("prime", NTT_PRIMITIVE_ROOTS)
def test_ntt_squared_differences_match_direct_computation(prime):
    blocks, windows = np.split(
        np.random.default_rng(0).integers(2**31, size=(130, 3)), [33]
    )
    expected = [
        ((windows[shift : shift + 33] - blocks).astype(object) ** 2).sum(axis=0) % prime
        for shift in range(65)
    ]
    assert (
        squared_differences(blocks, windows, prime).tolist()
        == np.array(expected).tolist()
    )
    assert (
        pow(NTT_PRIMITIVE_ROOTS[prime], (prime - 1) // 2, prime) == prime - 1
        and (prime - 1) % 2**27 == 0
    )


def test_sum_divisible_by_one_prime_is_not_a_match():
    remainder = next(iter(NTT_PRIMITIVE_ROOTS))
    differences = []
    while remainder:
        differences.append([int(remainder**0.5)])
        remainder -= differences[-1][0] ** 2
    block = np.zeros_like(differences)
    window = np.array(differences)
    assert (
        squared_differences(block, window, next(iter(NTT_PRIMITIVE_ROOTS))) == 0
        and not find_occurrences(block, window).any()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=3),
    st.sampled_from([2, 3, 5, 12, 12, 12, 13, 29, 70]),
)
def test_finds_all_nested_and_overlapping_runs(texts, min_length):
    assert_matches_reference([" ".join(text) for text in texts * 2], min_length)


def test_highly_repetitive_sequences_match_reference():
    fibonacci = ["b", "a"]
    while len(fibonacci[-1]) < 2500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[number.bit_count() % 2] for number in range(2048))
    texts = [
        fibonacci[-1],
        thue_morse,
        "ab" * 300 + "a" + "ab" * 300,
        ("a" * 70 + "b") * 9,
        ("a" * 500 + "b") * 2,
    ]
    assert_matches_reference([" ".join(text) for text in texts])


def test_finds_tandem_repeats_at_any_period_and_offset():
    def make_tandem_repeat(period, offset, n_missing):
        unit = [f"w{i}" for i in range(period)]
        return " ".join(
            [f"lead{i}" for i in range(offset)]
            + (unit * 12)[: max(12, 2 * period) - n_missing]
        )

    assert_matches_reference(
        [make_tandem_repeat(*params) for params in np.ndindex(70, 17, 2) if params[0]]
    )


def test_handles_edge_case_rows_large_periods_and_extra_columns(spark):
    unit = " ".join(f"w{i}" for i in range(70_001))
    expected = {
        text: ([], text)
        for text in (*EDGE_CASE_TEXTS, "so " * 11, "x " + "A a " * 2 + "\n")
    }
    expected[" go\n" + "on\tand  " * 7 + "énd\r\n"] = (
        [(1, 14, 2)],
        " go\non\tand  énd\r\n",
    )
    expected[f"x {unit} {unit} w0 y"] = ([(1, 140_003, 70_001)], f"x {unit} y")
    expected["ha " * 100_000] = ([(0, 100_000, 1)], "ha ")
    docs = with_conflicting_columns(
        create_dataframe(spark, [make_document(None, text) for text in expected] * 2),
        "collapsed",
    )
    result = find_periodic_runs(docs).collect()

    assert len(result) == 2 * len(expected) and extra_columns_preserved(
        row.asDict() | {"runs": "extra"} for row in result
    )
    for row in result:
        assert (row.runs, row.collapsed) == expected[row.text]
        assert (row.n_words, row.n_words - row.n_dropped) == (
            len(split_words(row.text)),
            len(split_words(row.collapsed)),
        )
    assert find_periodic_runs(create_dataframe(spark, [])).collect() == []


def test_runs_do_not_span_adjacent_duplicate_documents():
    assert_matches_reference([generate_text(1, 40)] * 5 + ["a"] * 30)


def test_extending_long_run_with_many_seeds_uses_bounded_memory():
    tracemalloc.start()
    try:
        result = module._compute_run_columns(
            pa.array(["ha " * 200_000]), min_length=200
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        result["runs"].to_pylist() == [[{"start": 0, "length": 200_000, "period": 1}]]
        and peak_bytes < 40 << 20
    )


def test_runs_are_independent_of_comparison_batch_size(monkeypatch):
    monkeypatch.setattr(module, "_COMPARISONS_AT_ONCE", 7)
    assert_matches_reference(
        [
            " ".join(text)
            for text in ("ab" * 90 + "a" + "ab" * 70, ("a" * 37 + "bc") * 5)
        ]
    )
