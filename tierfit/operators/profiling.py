"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import project, create_report_df
from tierfit.functions import numeric
from tierfit.functions.sql import ref
from tierfit.numerics.arrays import safe_divide
from tierfit.operators.columns import (
    explode_records,
    columns_of_type,
    stack_finite,
    summarize_stack,
)
from tierfit.operators.correlation import pairwise_moments
from tierfit.operators.frequent_values import column_modes
from tierfit.operators.quantiles import OrderStatistics, QuantileRequest
from tierfit.session import run_concurrently

_PROFILE_SCHEMA = """column_name string, column_no int, data_type string, kind string, n_rows bigint, n_missing bigint,
    mean double, sd double, min_value double, q25 double, q50 double, q75 double, max_value double, target_r double"""
_PLACEHOLDER_SCHEMA = """column_name string, n_values bigint,
    top_value double, top_count bigint, top_share double, max_value double"""
_FIVE_NUMBER_COLUMNS = ("min_value", "q25", "q50", "q75", "max_value")


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal position, data type and kind, along with the table's row count."""
    metadata_records = (
        {name: F.lit(value) for name, value in metadata.items()}
        for metadata in _get_column_metadata(df)
    )
    return df.agg(F.count("*").alias("n_rows")).select(
        explode_records(metadata_records), "n_rows"
    )


def summarize_dataset_coverage(
    df: DataFrame, group_col: str, time_col: str
) -> DataFrame:
    """Return a single row with the record count, distinct group count and time range."""
    return df.agg(
        F.count("*").alias("n_records"),
        F.count_distinct(ref(group_col)).alias("n_groups"),
        F.min(ref(time_col)).alias("time_min"),
        F.max(ref(time_col)).alias("time_max"),
    )


def profile_columns(df: DataFrame, target: str | None = None) -> DataFrame:
    """Return the ``profile_schema`` fields plus each column's missing count, statistics and target correlation.

    Null, NaN and infinite values count as missing. Quartiles are exact, and ``sd`` is the sample standard deviation.
    """
    numeric_cols = columns_of_type(df, "numeric")
    # Map non-null values of non-numeric columns to 0 and add a constant row marker to count both in the same pass.
    non_null_markers = {
        column: F.when(ref(column).isNotNull(), 0)
        for column in df.columns
        if column not in numeric_cols
    }
    encoded_df = df.withColumns({**non_null_markers, "_row": F.lit(0)})
    moments, five_number_summaries = run_concurrently(
        df.sparkSession,
        lambda: pairwise_moments(encoded_df, encoded_df.columns),
        lambda: _compute_five_number_summaries(df, numeric_cols),
    )

    n_rows, rows = int(moments.n[-1, -1]), []
    for i, metadata in enumerate(_get_column_metadata(df)):
        n_values = int(moments.n[i, i])
        statistics = dict.fromkeys(("mean", "sd", *_FIVE_NUMBER_COLUMNS, "target_r"))
        if metadata["kind"] == "numeric" and n_values:
            statistics |= five_number_summaries[metadata["column_name"]]
            statistics["mean"] = moments.mean[i, i]
            statistics["sd"] = (
                (moments.spread[i, i] / (n_values - 1)) ** 0.5 if n_values > 1 else None
            )
            statistics["target_r"] = (
                moments.correlations[i, df.columns.index(target)] if target else None
            )
        rows.append(
            metadata | {"n_rows": n_rows, "n_missing": n_rows - n_values} | statistics
        )
    return create_report_df(df.sparkSession, rows, _PROFILE_SCHEMA)


def describe_numeric(df: DataFrame) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    profile_df = profile_columns(project(df, columns_of_type(df, "numeric")))
    n_values = F.col("n_rows") - F.col("n_missing")
    return profile_df.select(
        "column_name", n_values.alias("n_values"), "mean", "sd", *_FIVE_NUMBER_COLUMNS
    )


def distinct_values(df: DataFrame, cols: Sequence[str], row_id: str) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their counts and minimum ``row_id``."""
    strings_df = project(
        df, [row_id], {column: ref(column).cast("string") for column in cols}
    )
    return (
        strings_df.unpivot(ref(row_id), None, "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(
            F.min(ref(row_id)).alias(f"first_{row_id}"), F.count("*").alias("n_records")
        )
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the missing count and fraction of columns with nulls or NaN, ranked by ``place`` (1 = most missing)."""
    count_structs = []
    for column, data_type in df.dtypes:
        value = (
            F.nanvl(ref(column), numeric.literal(None))
            if data_type in ("float", "double")
            else ref(column)
        )
        count_structs.append(
            F.struct(
                F.count(value).alias("n_present"), F.lit(column).alias("column_name")
            )
        )
    totals_df = df.agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.array(*count_structs)).alias("worst_first"),
    )
    n_missing = F.col("n_rows") - F.col("tally.n_present")
    return (
        totals_df.select(
            "n_rows", F.posexplode("worst_first").alias("position", "tally")
        )
        .filter(n_missing > 0)
        .select(
            "tally.column_name",
            n_missing.alias("n_missing"),
            (n_missing / F.col("n_rows")).alias("missing_share"),
            (F.col("position") + 1).alias("place"),
        )
    )


def placeholder_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the mode of each column's finite values (smallest on ties), its frequency and the column maximum."""
    rows = [
        (
            column,
            mode.n_values,
            mode.value,
            mode.count,
            safe_divide(mode.count or 0, mode.n_values),
            mode.highest,
        )
        for column, mode in column_modes(df, cols).items()
    ]
    return create_report_df(df.sparkSession, rows, _PLACEHOLDER_SCHEMA)


def skewness_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the bias-corrected skewness of each column's finite values and log-transformed positive values."""
    values_df = stack_finite(df, cols).withColumn("log", F.log("value"))
    agg_exprs = {
        "n_values": F.count("value"),
        "skew_raw": _bias_corrected_skewness(F.col("value")),
        "n_positive": F.count("log"),
        "skew_log": _bias_corrected_skewness(F.col("log")),
    }
    return summarize_stack(values_df, cols, agg_exprs).fillna(
        0, ["n_values", "n_positive"]
    )


def _bias_corrected_skewness(value: Column) -> Column:
    n = F.count(value).cast("double")
    return F.when(
        (n > 2) & numeric.is_non_constant(value),
        F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def _compute_five_number_summaries(
    df: DataFrame, cols: Sequence[str]
) -> dict[str, dict[str, float]]:
    statistics = OrderStatistics(df, cols)
    summaries = {}
    for request, quartiles in statistics.quantiles(
        QuantileRequest(column, 4) for column in cols
    ).items():
        min_value, max_value = statistics.extremes(request.column)
        summaries[request.column] = dict(
            zip(_FIVE_NUMBER_COLUMNS, (min_value, *quartiles, max_value))
        )
    return summaries


def _get_column_metadata(df: DataFrame) -> list[dict]:
    kinds = {
        column: kind
        for kind in ("numeric", "string")
        for column in columns_of_type(df, kind)
    }
    return [
        {
            "column_name": column,
            "column_no": ordinal,
            "data_type": data_type,
            "kind": kinds.get(column, "other"),
        }
        for ordinal, (column, data_type) in enumerate(df.dtypes, 1)
    ]
