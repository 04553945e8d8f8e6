"""Helpers for building small Spark DataFrames from Python values."""

from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa


def table(spark, partitions=3, **columns):
    """Create a repartitioned DataFrame from the given columns. None becomes null, and NaN is preserved."""
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def from_pandas(spark, rows, partitions=3):
    return spark.createDataFrame(
        pa.Table.from_pandas(rows, preserve_index=False)
    ).repartition(partitions)


@contextmanager
def files_split_every(spark, n_bytes):
    """Temporarily make Spark read even small files in multiple input splits, as it would large ones."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    spark.conf.set("spark.sql.files.maxPartitionNum", 6)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.maxPartitionNum")


def apply_to_values(spark, column_fn, values):
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in df.select(column_fn(df.value)).collect()]


def collect_column(df, column, order_by="id"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def make_panel_data(n=400, seed=1):
    """Generate panel data with a linear signal.

    Group 0 holds about a third of the rows, ``tied`` has low cardinality and ``year`` has a large mean.
    """
    rng = np.random.default_rng(seed)
    group = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 30, n))
    df = pd.DataFrame(
        {
            "id": np.arange(n),
            "group": group,
            "year": rng.integers(2000, 2016, n),
            "smooth": rng.normal(size=n) + group / 15,
            "tied": rng.choice([0.1, 0.1, 0.1, 0.5, 2.0, 7.0], n),
            "noise": rng.normal(size=n),
            "side": np.where(rng.random(n) < 0.2, "test", "train"),
        }
    )
    return df.assign(
        y=60 + 0.2 * (df.year - 2000) + 3 * df.smooth - df.tied + rng.normal(size=n)
    )
