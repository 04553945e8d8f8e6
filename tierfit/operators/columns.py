"""Helpers for selecting, renaming and unpivoting columns, and for filtering rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tierfit.frames import aggregate, alias_columns, project, create_report_df
from tierfit.functions import numeric, sql
from tierfit.functions.sql import ref
from tierfit.functions.text import WHITE_SPACE

_KINDS = {"numeric": NumericType, "string": StringType}
_TO_UNDERSCORES = str.maketrans(" /", "__")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns using ``clean_names``."""
    return df.toDF(*clean_names(df.columns))


def clean_names(columns: Iterable[str]) -> list[str]:
    """Trim each name and replace spaces and slashes with underscores. Raise if the result has duplicates."""
    names = [column.strip(WHITE_SPACE).translate(_TO_UNDERSCORES) for column in columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return names


def select_feature_set(
    df: DataFrame, cols: Iterable[str], prefixes: Iterable[str] = ()
) -> DataFrame:
    """Select ``cols``, followed by every other column whose name starts with one of the ``prefixes``."""
    prefix_tuple = tuple(prefixes)
    prefixed_cols = [column for column in df.columns if column.startswith(prefix_tuple)]
    return project(df, dict.fromkeys([*cols, *prefixed_cols]))


def drop_columns(df: DataFrame, cols: Collection[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return project(df, [column for column in df.columns if column not in cols])


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the ``numeric`` or ``string`` columns. Booleans count as neither."""
    if kind not in _KINDS:
        raise ValueError(f"kind must be one of {', '.join(_KINDS)}, not {kind!r}")
    return [
        field.name for field in df.schema if isinstance(field.dataType, _KINDS[kind])
    ]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select only the ``numeric`` or only the ``string`` columns."""
    return project(df, columns_of_type(df, kind))


def filter_rows(
    df: DataFrame,
    equals: Mapping[str, Any] | None = None,
    isin: Mapping[str, Collection | DataFrame] | None = None,
) -> DataFrame:
    """Return the rows that match all ``equals`` and ``isin`` filters.

    An ``isin`` value may be a DataFrame with a column of the same name. It is applied as a left semi join, so its
    duplicates and nulls add no rows.
    """
    for column, value in (equals or {}).items():
        df = df.filter(ref(column) == value)
    for column, allowed_values in (isin or {}).items():
        if isinstance(allowed_values, DataFrame):
            df = project(
                df.join(project(allowed_values, [column]), column, "left_semi"),
                df.columns,
            )
        else:
            df = df.filter(ref(column).isin(list(allowed_values)))
    return df


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a leading ``row_no`` column."""
    sort_keys = [ref(column) for column in order_by]
    return (
        df.orderBy(*sort_keys)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*")
    )


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per record of named columns."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def stack_finite(
    df: DataFrame, cols: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to one row per finite ``value``, with its source column's ``position`` and the ``id_cols``.

    Aggregating in long format keeps the size of the generated code independent of the number of columns.
    """
    long_df = df.select(
        *map(ref, id_cols),
        F.posexplode(sql.double_array(map(sql.name, cols))).alias("position", "value"),
    )
    value = ref("value")
    # Adding zero normalizes -0.0 to 0.0.
    return long_df.filter(numeric.is_finite(value)).withColumn("value", value + 0.0)


def summarize_stack(
    long_df: DataFrame, cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate unpivoted data to one row per ``column_name``. Aggregates are null for a column with no values."""
    names_df = create_report_df(
        long_df.sparkSession, enumerate(cols), "position int, column_name string"
    )
    summary_df = aggregate(long_df, ["position"], aggregates)
    return names_df.join(F.broadcast(summary_df), "position", "left").drop("position")
