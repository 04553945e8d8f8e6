"""Categorical levels stored as a lookup table, so new data is encoded exactly like the training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project
from tierfit.functions.sql import ref
from tierfit.operators.joins import sized_lookup_join
from tierfit.operators.ordering import with_row_number


class Levels(NamedTuple):
    """The ``count`` distinct values of a ``column``. They are never collected to the driver, so cardinality is unlimited.

    ``table`` has one row per ``level``, with its zero-based dummy variable index ``flag_no`` assigned in sorted order.
    The first level is the baseline and has a null ``flag_no``.
    """

    column: str
    table: DataFrame
    count: int

    @classmethod
    def numbered(cls, column: str, levels_df: DataFrame) -> Levels:
        """Build ``Levels`` by indexing a DataFrame with one row per ``level``, preserving its other columns."""
        indexed_df, count = with_row_number(levels_df, ["level"], "flag_no")
        return cls(
            column,
            indexed_df.withColumn(
                "flag_no", F.when(F.col("flag_no") > 1, F.col("flag_no") - 2)
            ),
            count,
        )

    def looked_up(
        self, df: DataFrame, fields: Mapping[str, str], keys: Sequence[str]
    ) -> DataFrame:
        """Left join the levels table to add ``is_known`` and the requested ``fields``, which are null for unseen levels.

        ``fields`` maps output names to columns of the levels table. ``keys`` identify rows and are used to salt
        frequent levels if the table is too large to broadcast.
        """
        new_columns = {"is_known": F.lit(True)} | {
            name: ref(field) for name, field in fields.items()
        }
        lookup_df = project(self.table, [], {self.column: F.col("level")} | new_columns)
        base_df = df.drop(*new_columns)
        joined_df = sized_lookup_join(base_df, lookup_df, [self.column], "left", keys)
        return project(joined_df, [*base_df.columns, *new_columns]).withColumn(
            "is_known", F.isnotnull("is_known")
        )


def learn_levels(train_df: DataFrame, col: str) -> Levels:
    """Return a column's distinct non-null values, compared exactly and sorted by code point."""
    return Levels.numbered(
        col, train_df.select(ref(col).alias("level")).dropna().distinct()
    )


def encode_levels(df: DataFrame, levels: Levels, keys: Sequence[str]) -> DataFrame:
    """Add sparse flags for learned levels: ``is_known``, the ``flag_no`` of the one that is set, and ``n_flags``.

    Null and unseen values join the baseline, which sets no flag.
    """
    indexed_df = levels.looked_up(df, {"flag_no": "flag_no"}, keys)
    return indexed_df.withColumn(
        "n_flags", F.lit(max(levels.count - 1, 0)).cast("bigint")
    )
