"""Deterministic train/test splits and folds, based on keys and a seed and independent of row order."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import aggregate, project
from tierfit.functions import hashing
from tierfit.functions.sql import ref
from tierfit.operators.columns import explode_records
from tierfit.operators.ordering import ShuffledSplits, compute_shuffled_splits

TRAIN, TEST = "train", "test"
IS_TRAIN = f"side = '{TRAIN}'"
IS_TEST = f"side = '{TEST}'"


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_size: float = 0.2,
    seed: int = 42,
    exact: bool = False,
) -> DataFrame:
    """Add a ``side`` column labelling each row as ``train`` or ``test``.

    By default each row is assigned by hashing its keys, so assignments are stable as the table grows
    and streaming is supported. With ``exact``, the test set has exactly ``ceil(test_size * n)`` rows,
    and the split sizes are added as ``n_train`` and ``n_test``.
    """
    _validate_test_size(test_size)
    if not exact:
        return df.withColumn(
            "side", _split_label(hashing.in_hash_sample(keys, test_size, seed))
        )
    splits = compute_shuffled_splits(
        df, keys, seed, lambda n: [_compute_test_count(n, test_size)]
    )
    n_test = _compute_test_count(splits.size, test_size)
    size_cols = {
        "n_train": F.lit(splits.size - n_test).cast("bigint"),
        "n_test": F.lit(n_test).cast("bigint"),
    }
    return _assign_split_from_runs(df, splits, "side").withColumns(size_cols)


def group_split(
    df: DataFrame,
    group_col: str,
    test_size: float = 0.2,
    seed: int = 42,
    output: str = "side",
) -> DataFrame:
    """Add a train/test label that holds out ``ceil(test_size * n_groups)`` whole groups, regardless of their size."""
    _validate_test_size(test_size)
    splits = compute_shuffled_splits(
        project(df, [group_col]).distinct(),
        [group_col],
        seed,
        lambda n: [_compute_test_count(n, test_size)],
    )
    return _assign_split_from_runs(df, splits, output)


def assign_folds(
    df: DataFrame,
    keys: Sequence[str],
    k: int = 5,
    seed: int = 42,
    exact: bool = False,
    among: str = "true",
) -> DataFrame:
    """Add ``fold``, from 0 to ``k - 1``, for rows matching the SQL predicate ``among``; null for other rows.

    With ``exact``, fold sizes differ by at most one row, with larger folds first. The hash uses a
    different seed from the train/test split, so the two assignments are independent.
    """
    if k < 2:
        raise ValueError(f"Validation needs at least two folds, not {k}")

    def compute_fold_boundaries(n: int) -> list[int]:
        fold_size, remainder = divmod(n, k)
        return [fold * fold_size + min(fold, remainder) for fold in range(1, k)]

    fold_seed = f"fold|{seed}"
    if exact:
        folds_df = compute_shuffled_splits(
            df.filter(among), keys, fold_seed, compute_fold_boundaries
        ).assign(df, "fold")
    else:
        folds_df = df.withColumn("fold", hashing.hash_bucket(keys, k, fold_seed))
    return folds_df.withColumn("fold", F.when(F.expr(among), F.col("fold")))


def count_group_overlap(
    df: DataFrame, group_col: str, split_cols: Mapping[str, str]
) -> DataFrame:
    """Count groups that leak between train and test. ``split_cols`` maps each split name to its label column."""
    group_aggs, summaries = {}, []
    for i, (split_name, split_col) in enumerate(split_cols.items()):
        group_aggs[f"train_{i}"] = F.count_if(ref(split_col) == TRAIN)
        group_aggs[f"test_{i}"] = F.count_if(ref(split_col) == TEST)
        n_train = F.col(f"train_{i}")
        n_test = F.col(f"test_{i}")
        summaries.append(
            {
                "split_name": F.lit(split_name),
                "n_train_groups": F.count_if(n_train > 0),
                "n_test_groups": F.count_if(n_test > 0),
                "n_shared": F.count_if((n_train > 0) & (n_test > 0)),
                "n_test_records": F.zeroifnull(F.sum(n_test)),
                "n_test_seen": F.zeroifnull(F.sum(F.when(n_train > 0, n_test))),
            }
        )
    return aggregate(df, [group_col], group_aggs).agg(explode_records(summaries))


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, TEST).otherwise(TRAIN)


def _assign_split_from_runs(
    df: DataFrame, splits: ShuffledSplits, output: str
) -> DataFrame:
    return splits.assign(df, output).withColumn(output, _split_label(ref(output) == 0))


def _compute_test_count(n: int, test_size: float) -> int:
    """Return ``ceil(test_size * n)`` using exact arithmetic, since 0.07 * 100 is just above 7 in floating point."""
    return math.ceil(Fraction(str(test_size)) * n)


def _validate_test_size(test_size: float) -> None:
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
