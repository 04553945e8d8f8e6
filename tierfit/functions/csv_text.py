"""Parsing for the CSV dialect used by spreadsheets and pandas.

A double quote opens a quoted section only at the start of a field. Inside it, a doubled quote is an escaped quote
and a lone one closes the section; any other quote is a literal. Outside quotes, a comma delimits fields and LF,
CRLF or CR delimits records. Blank lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers found in files from spreadsheets, databases, R and C.
MISSING_MARKERS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NULL",
        "null",
        "None",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
    ),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# All quantifiers are possessive, which keeps matching linear and avoids stack overflows.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}(?:"|\z))?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_ANY_FIELD}(?:,{_ANY_FIELD})*+"
_WELL_FORMED_FIELD = rf'(?:"({_QUOTED_CONTENT})"|(?!"))([^,]*+)'
_WELL_FORMED_RECORD = rf"\A{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"


def split_records(content: Column) -> Column:
    """Strip the BOM and split file content into records. An unclosed quote consumes the rest of the file."""
    without_bom = F.when(
        content.startswith("\ufeff"), F.substr(content, F.lit(2))
    ).otherwise(content)
    records = F.regexp_extract_all(without_bom, F.lit(_RECORD), 0)
    return F.filter(records, lambda record: F.btrim(record, F.lit(" \t")) != "")


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Return null if it has an unclosed quote."""
    quoted, rest = (
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",{_WELL_FORMED_FIELD}"), n
        )
        for n in (1, 2)
    )
    unquoted = F.zip_with(
        quoted,
        rest,
        lambda head, tail: F.concat(F.replace(head, F.lit('""'), F.lit('"')), tail),
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_WELL_FORMED_RECORD), unquoted
    )


def null_if_missing(field: Column) -> Column:
    """Replace any value in ``MISSING_MARKERS`` with null."""
    return F.when(~field.isin(*MISSING_MARKERS), field)
