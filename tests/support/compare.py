"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tierfit.schema import TABLES
from tierfit.sources.outputs import Output


def to_row_dicts(table):
    """Return the rows as dictionaries. A pandas NaN becomes None; Spark NaN and null remain distinct."""
    if isinstance(table, DataFrame):
        return table.toArrow().to_pylist()
    if isinstance(table, pd.DataFrame):
        return table.astype(object).where(table.notna(), None).to_dict("records")
    return list(table)


def assert_same_rows(actual, expected, key, rel=1e-8, near_zero=1e-9):
    """Assert that both tables have the same columns in the same order and equal rows, matched on a unique key."""
    actual_rows = _index_by_key(actual, key)
    expected_rows = _index_by_key(expected, key)
    assert actual_rows.keys() == expected_rows.keys(), (
        list(actual_rows.keys() - expected_rows)[:5],
        list(expected_rows.keys() - actual_rows)[:5],
    )
    for row_key, row in expected_rows.items():
        assert list(actual_rows[row_key]) == list(row), (
            list(actual_rows[row_key]),
            list(row),
        )
        for column, value in row.items():
            actual_value = actual_rows[row_key][column]
            assert _values_match(
                actual_value, value, rel, near_zero
            ), f"{column} of {row_key}: {actual_value!r}, expected {value!r}"


def published(spark, out_dir, table_name):
    """Read a table from the latest version published under ``out_dir``."""
    return Output(spark, str(out_dir)).read(table_name)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = f"{data_dir}/{table_name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def _index_by_key(table, key):
    rows = to_row_dicts(table)
    rows_by_key = {tuple(row[column] for column in key.split()): row for row in rows}
    assert len(rows_by_key) == len(rows), f"the key {key!r} repeats"
    return rows_by_key


def _values_match(actual, expected, rel, near_zero):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=near_zero) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
