"""SQL quoting helpers and expressions built as SQL strings.

Model formulas and record validation expressions have hundreds of nodes. A SQL string reaches the JVM in one call,
whereas the Column API takes a millisecond or two per node. The query plan is the same either way.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F


def name(column: str) -> str:
    """Quote a column name so that spaces, dots and backticks are safe."""
    return "`" + column.replace("`", "``") + "`"


def ref(column: str) -> Column:
    """Reference a column by its exact name. ``F.col`` would parse a dot as struct field access."""
    return F.expr(name(column))


def number(value: float | None) -> str:
    """Format a full-precision SQL double literal. None and NaN become null."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    if math.isinf(value):
        return f"CAST('{float(value)}' AS DOUBLE)"
    return f"({float(value)!r}D)"


def text(value: str) -> str:
    """Format a SQL string literal. Dollar signs are also escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + re.sub(r"['\\$]", lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


def texts(values: Iterable[str]) -> Column:
    """Return an array column of string literals."""
    return F.expr(f"array({', '.join(map(text, values))})")


def double_array(expressions: Iterable[str]) -> Column:
    """Pack SQL expressions into an array of doubles, which is the cheapest way to pass a wide row to Arrow."""
    items = ", ".join(f"double({expression})" for expression in expressions)
    return F.expr(f"CAST(array({items}) AS ARRAY<DOUBLE>)")


def is_finite(value: str) -> str:
    """Build a predicate that is false for infinities and NaN, which Spark orders above infinity. Null stays null."""
    return f"abs(double({value})) < {number(math.inf)}"


def band_code(value: str, edges: Sequence[float]) -> str:
    """Build a SQL binary search for the band index: the number of ascending edges strictly below the value.

    Bands are right-closed, so a value on an edge falls in the lower band. Non-finite values give null.
    """

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({value} > {number(edges[mid])}, {build_search_expr(mid + 1, high)}, {build_search_expr(low, mid)})"

    if any(math.isnan(edge) for edge in edges):
        return "CAST(NULL AS INT)"
    return f"IF({is_finite(value)}, {build_search_expr(0, len(edges))}, NULL)"


def linear_combination(
    intercept: float, weights: Iterable[float], values: Iterable[str]
) -> str:
    """Build ``intercept + sum(weight * value)`` as a balanced tree to limit expression depth for wide models."""
    terms = [number(intercept)]
    terms += [
        f"{number(weight)} * {value}"
        for weight, value in zip(weights, values, strict=True)
    ]
    while len(terms) > 1:
        terms = [f"({' + '.join(pair)})" for pair in batched(terms, 2)]
    return terms[0]
