"""Tests that the fast-path regex for simple lines accepts nothing that field validation would reject.

All file contents are synthetic.
"""

from itertools import product

import pytest

from tests.support import by_hand
from tests.support.frames import table
from tierfit.sources.uploads import parse_uploads

SHORT_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product("07.e- ", repeat=length)
]
BOUNDARY_VALUES = [
    "9" * 9,
    "9" * 10,
    "2147483647",
    "2147483648",
    "9" * 18,
    "9" * 19,
    "9" * 400,
    "0." + "1" * 400,
]
REFERENCE_PARSERS = {
    "int": by_hand.whole,
    "bigint": lambda field: by_hand.whole(field, bits=64),
    "double": by_hand.decimal,
}


def parsed(spark, columns, lines):
    upload_df = table(
        spark,
        file_id=[1],
        uploaded_at=[0],
        csv_text=["\n".join([",".join(columns), *lines])],
    )
    return (
        parse_uploads(upload_df, columns)
        .orderBy("line_no")
        .select("reason", *columns)
        .collect()
    )


@pytest.mark.parametrize("kind", REFERENCE_PARSERS)
def test_short_and_boundary_numbers_match_reference_parser(spark, kind):
    fields = [*SHORT_TEXTS, *BOUNDARY_VALUES, "NA", "N/A", "NaN", "nan", "1f", "\t1"]
    expected = []
    for field in fields:
        value = REFERENCE_PARSERS[kind](field)
        is_valid = value is not None or field in by_hand.NULL_MARKERS
        expected.append(
            (None, "a", value) if is_valid else ("bad_number:figure", None, None)
        )
    assert (
        parsed(
            spark,
            {"name": "string", "figure": kind},
            [f"a,{field}" for field in fields],
        )
        == expected
    )


def test_reports_first_validation_error_per_line(spark):
    lines = ["1,NA,2", '"1","a,b","NA"', "x,a,x", "1,a,x", "1,a", "1,a,2,", '1,a"b,2']
    assert parsed(
        spark, {"first": "int", "name": "string", "last": "double"}, lines
    ) == [
        (None, 1, None, 2),
        (None, 1, "a,b", None),
        ("bad_number:first", None, None, None),
        ("bad_number:last", None, None, None),
        ("wrong_field_count", None, None, None),
        ("wrong_field_count", None, None, None),
        ("bad_quoting", None, None, None),
    ]
