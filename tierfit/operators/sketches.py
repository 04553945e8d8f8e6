"""Approximate column profiling with mergeable sketches, in one pass and with memory independent of table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.functions import numeric
from tierfit.functions.sql import ref
from tierfit.operators.columns import columns_of_type, stack_finite, summarize_stack
from tierfit.operators.moments import merge_task_id

# At this size, KLL rank error is below 0.0004 with 99% confidence and almost never reaches 0.001.
QUANTILE_SKETCH_SIZE = 8192
# HyperLogLog sketches use 2 ** 14 registers, giving a standard error under 1%.
DISTINCT_SKETCH_BITS = 14


def sketch_columns(df: DataFrame, cols: Sequence[str], divisions: int) -> DataFrame:
    """Summarize the finite values of each numeric column using sketches.

    Returns ``column_name``; exact ``n_values``, ``min_value`` and ``max_value``; and approximate ``n_distinct``
    and interior ``quantiles``. Sketches are merged in two stages so no single task receives them all.
    """
    stacked_df = stack_finite(
        df.withColumn("_merger", merge_task_id()), cols, ["_merger"]
    )
    partial_df = (
        stacked_df.withColumn("digest", F.xxhash64("value"))
        .groupBy("position", "_merger")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.hll_sketch_agg("digest", DISTINCT_SKETCH_BITS).alias("digests"),
            F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("ranks"),
        )
    )
    probabilities = F.lit([i / divisions for i in range(1, divisions)])
    final_aggs = {
        "n_values": F.sum("n"),
        "n_distinct": F.least(
            F.hll_sketch_estimate(F.hll_union_agg("digests")), F.sum("n")
        ),
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "quantiles": F.kll_sketch_get_quantile_double(
            F.kll_merge_agg_double("ranks"), probabilities
        ),
    }
    return summarize_stack(partial_df, cols, final_aggs).fillna(
        0, ["n_values", "n_distinct"]
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact count, min and max, with its approximate distinct count and quartiles.

    Non-numeric columns are counted by hashing their values, and have null min, max and quartiles.
    """
    numeric_cols = columns_of_type(df, "numeric")
    non_numeric = {name: ref(name) for name in df.columns if name not in numeric_cols}
    hashed_df = df.withColumns(
        {
            name: F.when(col.isNotNull(), F.xxhash64(col))
            for name, col in non_numeric.items()
        }
    )
    quartiles = F.col("quantiles")
    numeric_stats = {
        "min_value": F.col("min_value"),
        "q25": quartiles[0],
        "q50": quartiles[1],
        "q75": quartiles[2],
        "max_value": F.col("max_value"),
    }
    is_numeric = F.col("column_name").isin(numeric_cols)
    return project(
        sketch_columns(hashed_df, df.columns, divisions=4),
        ["column_name", "n_values", "n_distinct"],
        {name: F.when(is_numeric, value) for name, value in numeric_stats.items()},
    )


def approx_quantile_edges(
    train_df: DataFrame, cols: Sequence[str], bands: int = 10
) -> DataFrame:
    """Compute approximate band edges, then count the exact number of values at or below each in a second pass."""
    edges = (
        sketch_columns(train_df, cols, bands)
        .select("column_name", "n_values", F.posexplode("quantiles"))
        .collect()
    )
    finite_cols = {column: numeric.finite(ref(column)) for column in cols}
    count_exprs = [F.count_if(ref(column) <= edge) for column, _, _, edge in edges]
    counts = (
        project(train_df, [], finite_cols).agg(*count_exprs).first()
        if count_exprs
        else ()
    )
    rows = [
        (column, pos + 1, n, edge, count)
        for (column, n, pos, edge), count in zip(edges, counts)
    ]
    return create_report_df(
        train_df.sparkSession,
        rows,
        "column_name string, edge_no int, n_train bigint, edge double, n_at_or_below bigint",
    )
