"""Tests for column functions on inputs where Spark's built-ins behave differently. All malformed text is synthetic."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tests.support.brute_force import is_test
from tests.support.frames import apply_to_values, table
from tierfit.functions import hashing, numeric, sql, text
from tierfit.functions.normal import with_normal_quantile


def test_finite_nulls_non_finite_values_and_normalizes_negative_zero(spark):
    actual = apply_to_values(
        spark, numeric.finite, [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    )
    assert actual == [1.5, 0, None, None, None, None]
    assert math.copysign(1, actual[1]) == 1


def test_clamp_preserves_null_and_nan(spark):
    *clamped, nan_result = apply_to_values(
        spark,
        lambda value: numeric.clamp(value, 1, 3),
        [0.0, 2.0, math.inf, None, math.nan],
    )
    assert clamped == [1, 2, 3, None]
    assert math.isnan(nan_result)


def test_to_tenths_rounds_half_to_even(spark):
    assert apply_to_values(spark, numeric.to_tenths, [0.25, 0.75, -0.25, 71.26]) == [
        0.2,
        0.8,
        -0.2,
        71.3,
    ]


def test_last_bin_includes_upper_bound(spark):
    values = [0.0, 2.5, 9.99, 10.0, math.nan, math.inf]
    bins = apply_to_values(
        spark, lambda value: numeric.equal_width_bin(value, 0.0, 10.0, 4), values
    )
    assert bins == [0, 1, 3, 3, None, None]


def test_trims_all_unicode_whitespace(spark):
    padded = [f"{space}a b{space}" for space in text.WHITE_SPACE]
    assert set(
        apply_to_values(spark, text.trimmed, [*padded, f"{text.WHITE_SPACE}a b"])
    ) == {"a b"}
    assert apply_to_values(spark, text.trimmed, ["\x1fa", "\N{ZERO WIDTH SPACE}a"]) == [
        "\x1fa",
        "\N{ZERO WIDTH SPACE}a",
    ]


def test_yes_no_parses_null_as_false_and_blank_as_null(spark):
    assert apply_to_values(spark, text.yes_no, ["\tYes ", "N", None, "", "yep"]) == [
        True,
        False,
        False,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            text.whole_number,
            {" +7 ": 7, "-0": 0, "010": 10},
            ["7.0", "\t7", "2147483648", "", "+", "7\n"],
        ),
        (
            text.decimal_number,
            {"5.": 5, ".5": 0.5, "-1E+2": -100, "1e999": math.inf},
            ["nan", "1f", "0x1p3", "1,5", "."],
        ),
    ],
    ids=["whole", "decimal"],
)
def test_number_parsers_accept_only_standard_formats(
    spark, parse, readable, unreadable
):
    assert apply_to_values(spark, parse, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_csv_quoting_is_strict(spark):
    lines = ["a,,b,", '"a,b","",""""', '"x""y",z', 'a"b', '"a"b', '"open,b']
    expected = [["a", "", "b", ""], ["a,b", "", '"'], ['x"y', "z"], None, None, None]
    assert apply_to_values(spark, text.csv_fields, lines) == expected


@pytest.mark.parametrize(
    "awkward", ["it's", "back\\slash", "${spark.master}", "a.b `c`", "line\nbreak"]
)
def test_strings_round_trip_as_sql_literals(spark, awkward):
    assert spark.range(1).select(F.expr(sql.text(awkward))).first()[0] == awkward


def test_numbers_round_trip_as_sql_literals(spark):
    values = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, math.inf, -math.inf]
    literals = [
        numeric.literal(value).alias(f"v{i}")
        for i, value in enumerate([*values, math.nan, None])
    ]
    assert list(spark.range(1).select(*literals).first()) == [*values, None, None]


def test_train_test_split_uses_leading_hash_bits(spark):
    assignments = (
        spark.range(-200, 200)
        .select("id", hashing.in_hash_sample(["id"], 0.2, 42))
        .collect()
    )
    assert all(in_test_set == is_test(key) for key, in_test_set in assignments)


def test_normal_quantiles_are_accurate_in_extreme_tails(spark):
    total = 10**15
    ranks = [1, 10**3, 10**9, 10**13, total // 20, total // 4, total // 2]
    df = table(spark, place=[*ranks, *(total - rank for rank in ranks)])
    quantiles = dict(
        with_normal_quantile(df, df.place, total - df.place, "z").collect()
    )
    for rank in ranks:
        assert quantiles[rank] == pytest.approx(
            NormalDist().inv_cdf(rank / total), rel=1e-13
        )
        assert quantiles[total - rank] == -quantiles[rank]
