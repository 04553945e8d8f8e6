"""Column-level validation rules and functions that validate rows against them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.functions import sql


@dataclass(frozen=True)
class Rule:
    """Constraints that a value must satisfy, in addition to being non-null."""

    finite: bool = False
    above: float | None = None
    at_least: float | None = None
    at_most: float | None = None
    one_of: tuple[str, ...] | None = None

    def passes(self, column: str) -> Column:
        """Return a predicate that is true where ``column`` satisfies the rule. It never evaluates to null."""
        return F.expr(self.formula(column))

    def formula(self, column: str) -> str:
        """Return ``passes`` as a SQL expression. Its simple comparisons allow predicate pushdown to a Parquet scan."""
        value = sql.name(column)
        conditions = [f"{value} IS NOT NULL"]
        if self.finite:
            conditions.append(sql.is_finite(value))
        for comparison, bound in (
            (">", self.above),
            (">=", self.at_least),
            ("<=", self.at_most),
        ):
            if bound is not None:
                conditions.append(f"{value} {comparison} {sql.number(bound)}")
        if self.one_of is not None:
            conditions.append(
                f"{value} IN ({', '.join(map(sql.text, self.one_of))})"
                if self.one_of
                else "false"
            )
        return f"({' AND '.join(conditions)})"


def passes_all(rules: Mapping[str, Rule]) -> Column:
    """Return a predicate that is true where every column satisfies its rule."""
    return F.expr(
        " AND ".join(rule.formula(column) for column, rule in rules.items()) or "true"
    )


def filter_valid_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(passes_all(rules))


def filter_invalid_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return the rows that fail at least one rule."""
    return df.filter(~passes_all(rules))


def with_failed_columns(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add ``failed_columns``: the comma-separated names of the columns that fail validation, empty if all pass."""
    failures = {
        column: F.expr(f"NOT {rule.formula(column)}") for column, rule in rules.items()
    }
    return df.withColumn("failed_columns", concat_matching_names(failures))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
