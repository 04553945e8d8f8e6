"""Upserts in which a key may have multiple rows, such as the districts of one country and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.frames import aggregate, frozen, project
from tierfit.functions.sql import ref
from tierfit.operators.joins import lookup_join, require_same_key_types

# Broadcast threshold for update keys. Each key's size is estimated as its string length plus 64 bytes.
MAX_BROADCAST_BYTES = 64 << 20
# Above the threshold, key hashes are broadcast as a bitmap of at most this many 64-bit words.
BITMAP_WORDS = 1 << 20


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return one checkpointed row per key, with its maximum ``version_cols`` as ``_newest`` and its row ``count``."""
    return frozen(
        aggregate(
            df,
            keys,
            {
                "_newest": F.max(F.struct(*map(ref, version_cols))),
                "count": F.count("*"),
            },
        )
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    row_id: Sequence[str],
    latest_df: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with the maximum ``version_cols`` for their key, excluding keys that contain a null.

    ``latest_df`` defaults to the result of ``get_latest_versions`` and is joined back to ``df``. A window
    function would send all rows of a key to a single task.
    """
    latest_df = (
        get_latest_versions(df, keys, version_cols) if latest_df is None else latest_df
    )
    joined_df = lookup_join(
        df, latest_df.drop("count"), keys, "inner", row_id, counts=latest_df
    )
    return project(
        joined_df.filter(F.struct(*map(ref, version_cols)) >= F.col("_newest")),
        df.columns,
    )


def anti_join_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str],
) -> DataFrame:
    """Return target rows with no matching update. Keys containing a null never match, so their rows are retained.

    Updates usually affect a small fraction of the table, so this avoids a full shuffle. Small key sets are
    broadcast. Otherwise a bitmap of key hashes prefilters the rows, and only candidate matches are joined.
    """
    require_same_key_types(target_df, updates_df, keys)
    update_keys_df = project(updates_df, keys)
    key_text = F.concat_ws("", *(ref(key).cast("string") for key in keys))
    (estimated_bytes,) = update_keys_df.agg(
        F.zeroifnull(F.sum(F.octet_length(key_text) + 64))
    ).first()
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return project(
            target_df.join(
                F.broadcast(update_keys_df.distinct()), list(keys), "left_anti"
            ),
            target_df.columns,
        )

    unmatched_df, candidates_df = _split_by_bitmap(target_df, update_keys_df)
    return unmatched_df.unionByName(
        lookup_join(candidates_df, update_keys_df.distinct(), keys, "left_anti", row_id)
    )


def _split_by_bitmap(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely absent from ``keys_df`` and rows whose key may be present."""
    key_hash = F.xxhash64(*map(ref, keys_df.columns))
    word_index = F.pmod(F.shiftright(key_hash, 6), BITMAP_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_absent = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    return project(probed_df.filter(is_absent), df.columns), project(
        probed_df.filter(~is_absent), df.columns
    )
