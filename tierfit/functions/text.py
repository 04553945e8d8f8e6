"""Text cleaning and parsing: whitespace, yes/no answers, categories, numbers, header names and CSV fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))

# The accepted answers to a yes/no question, in lowercase.
_YES_NO = {"y": True, "yes": True, "n": False, "no": False}

# Spark's casts also accept "nan", "1f", hex floats and tabs, so the format is validated first.
# Possessive quantifiers keep matching linear on long pasted input.
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def trimmed(value: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces.

    The cost is proportional to the number of trim characters, so ASCII text uses the shorter list.
    """
    is_ascii = F.length(value) == F.octet_length(value)
    return F.btrim(value, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def clean_name(value: Column) -> Column:
    """Trim a header name and replace each space and slash with an underscore."""
    return F.translate(trimmed(value), " /", "__")


def yes_no(value: Column) -> Column:
    """Parse y/yes as true and n/no or null as false, ignoring case. Return null for anything else."""
    return F.when(F.isnull(value), False).otherwise(_lookup_normalized(value, _YES_NO))


def canonical_level(value: Column, levels: Iterable[str]) -> Column:
    """Return the matching category level, ignoring case and surrounding whitespace, or null if none matches."""
    return _lookup_normalized(value, {level.lower(): level for level in levels})


def whole_number(value: Column, sql_type: str = "int") -> Column:
    """Parse an ASCII integer with optional sign and surrounding spaces. Return null if invalid or out of range."""
    return F.when(value.rlike(_INTEGER), value.try_cast(sql_type))


def decimal_number(value: Column) -> Column:
    """Parse an ASCII decimal with optional sign, point, exponent and surrounding spaces. Return null if invalid.

    Values too large for a double overflow to infinity.
    """
    return F.when(value.rlike(_DECIMAL), value.try_cast("double"))


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, return null if the quoting violates RFC 4180."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD})"), 1
    )
    is_unquoted = ~line.contains('"')
    is_well_formed = line.rlike(_CSV_LINE)
    return F.when(is_unquoted, F.split(line, ",")).when(
        is_well_formed, F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _lookup_normalized(value: Column, mapping: Mapping[str, object]) -> Column:
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, F.lower(trimmed(value)))
