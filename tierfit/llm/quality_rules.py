"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

This follows "Learn then Test" (Angelopoulos et al., 2021). A tuning split of the labelled documents is used to
build a sequence of increasingly strict candidate cutoffs (the ``ladder``). The remaining good documents form the
holdout. Each stratum accepts candidates in order while the exact binomial upper bound on its false rejection rate
stays within the limit. Fixed-sequence testing needs no correction across candidates, and a Bonferroni correction
is applied across strata. Each stratum's cutoffs are validated on its own holdout, and the results stay in a
DataFrame, so the number of strata is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfit.frames import frozen, project
from tierfit.functions.sql import ref
from tierfit.llm.labels import get_consistent_labels
from tierfit.llm.relations import unique_column_name
from tierfit.operators.joins import sized_lookup_join

# Each rule is a ratio of ``measure_texts`` counts with a cutoff between 0 and 1. High values suggest low quality.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "short_words": "n_words / greatest(word_chars, 1)",
    "long_words": "word_chars / greatest(40 * n_words, 1)",
}
# The base rules are fixed: a minimum word count and a maximum percentage of words in repeats.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_CUTOFF_GRID_SIZE = 500
_TUNING_SHARE = 4
# A candidate must reject more than this many bad documents per good one. The highest cost is tried first.
_FALSE_REJECTION_COSTS = (100, 20, 4)
_CALIBRATION_SCHEMA = "stratum string, cutoffs map<string, double>, n_holdout bigint, n_rejected bigint, upper_bound double"


@dataclass(frozen=True)
class StratumCalibration:
    """The per-rule ``cutoffs`` for one stratum, with their holdout statistics.

    The cutoffs rejected ``n_rejected`` of ``n_holdout`` good documents. ``upper_bound`` is the upper confidence
    bound on their true false rejection rate.
    """

    cutoffs: Mapping[str, float]
    n_holdout: int
    n_rejected: int
    upper_bound: float


@dataclass(frozen=True)
class Thresholds:
    """A table of ``StratumCalibration`` fields for each tested value of the ``stratum`` column, cast to string."""

    stratum: str
    guarantees: DataFrame


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_chance: float = 0.05,
    max_candidates: int = 16,
) -> Thresholds:
    """Calibrate cutoffs on all ``measure_texts`` rows with a ``quality`` of 0 or 1 in ``labels``.

    With probability at least ``1 - error_chance``, the cutoffs reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously. This assumes that the labelled documents
    are a random sample of their stratum.

    Null is treated as its own stratum. Strata with too few labels are not tested and get no cutoffs, so only
    the base rules apply to them. Null and conflicting labels are skipped, and rows are deduplicated.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_chance < 1):
        raise ValueError(
            "max_false_rejection and error_chance must lie between 0 and 1"
        )
    ratios = {"stratum": ref(stratum).cast("string")} | {
        rule: F.expr(ratio) for rule, ratio in RULES.items()
    }
    eligible = project(metrics.filter(~_fails_base_rules()), ["doc_id"], ratios)
    labelled = frozen(eligible.join(get_consistent_labels(labels), "doc_id").distinct())

    is_holdout = (F.col("label") == 1) & (
        F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(_TUNING_SHARE)) > 0
    )
    ladder = _build_ladder(labelled.filter(~is_holdout), max_candidates)
    holdout = labelled.filter(is_holdout)

    n_passed = sum(
        ((~_exceeds_any_cutoff(cutoffs)).cast("int") for cutoffs in ladder), F.lit(0)
    ).alias("rungs")
    pass_counts = F.array(
        *(F.count_if(F.col("rungs") == k) for k in range(len(ladder) + 1))
    ).alias("passed")
    strata = frozen(
        holdout.select("stratum", n_passed)
        .groupBy("stratum")
        .agg(F.count("*").alias("size"), pass_counts)
    )

    min_size, n_tested = _select_testable_strata(
        strata, max_false_rejection, error_chance
    )
    calibrate = partial(
        _calibrate_strata, ladder, max_false_rejection, error_chance / max(n_tested, 1)
    )
    return Thresholds(
        stratum,
        frozen(
            strata.filter(F.col("size") >= min_size).mapInArrow(
                calibrate, _CALIBRATION_SCHEMA
            )
        ),
    )


def apply_rules(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (calibrated rule names) and ``kept`` (true if no rule failed).

    A ratio equal to its cutoff passes. Null or empty texts fail the base rules. The result depends only on a
    row's counts and stratum, so duplicate rows get identical results and no ID is needed. Only the base rules
    apply to uncalibrated strata. Existing columns with the output names are replaced and all others are
    preserved. Empty input produces empty output.
    """
    join_key, cutoffs = (
        unique_column_name(metrics, name) for name in ("_stratum", "_cutoffs")
    )
    # Wrap the stratum in an array to make the join null-safe.
    lookup = project(
        thresholds.guarantees,
        [],
        {join_key: F.array("stratum"), cutoffs: F.col("cutoffs")},
    )
    keyed = metrics.withColumn(
        join_key, F.array(ref(thresholds.stratum).cast("string"))
    )
    joined = sized_lookup_join(
        keyed, lookup, [join_key], "left", ["n_words", "word_chars"]
    )

    failures = [
        F.when(F.expr(ratio) > F.try_element_at(cutoffs, F.lit(rule)), rule)
        for rule, ratio in RULES.items()
    ]
    result_columns = {
        "base_failed": _fails_base_rules(),
        "failed_rules": F.array_compact(F.array(*failures)),
    }
    evaluated = joined.withColumns(result_columns).drop(join_key, cutoffs)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact one-sided Clopper-Pearson upper bound: the rate at which ``P(X <= events) = alpha``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom = np.append(0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:])))
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _exceeds_any_cutoff(cutoffs: Mapping[str, float]) -> Column:
    return reduce(
        or_, (F.col(rule) > cutoff for rule, cutoff in cutoffs.items()), F.lit(False)
    )


def _build_ladder(tuning: DataFrame, max_candidates: int) -> list[dict[str, float]]:
    """Build candidates greedily, each tightening the cutoff with the highest gain on documents not yet rejected."""
    ladder, cutoffs = [], {}
    bucket = F.least(
        F.ceil(F.col("ratio") * _CUTOFF_GRID_SIZE), F.lit(_CUTOFF_GRID_SIZE + 1)
    ).alias("step")
    while len(ladder) < max_candidates:
        ratios = tuning.filter(~_exceeds_any_cutoff(cutoffs)).unpivot(
            "label", list(RULES), "rule", "ratio"
        )
        counts = np.zeros((2, len(RULES), _CUTOFF_GRID_SIZE + 2))
        for label, rule, bucket_idx, count in (
            ratios.groupBy("label", "rule", bucket).count().collect()
        ):
            counts[label, list(RULES).index(rule), bucket_idx] = count
        if not (
            next_cutoff := _best_cutoff(
                *(counts.sum(axis=2, keepdims=True) - counts.cumsum(axis=2))
            )
        ):
            break
        ladder.append(cutoffs := cutoffs | next_cutoff)
    return ladder


def _best_cutoff(bad_above: np.ndarray, good_above: np.ndarray) -> dict[str, float]:
    """Return the best rule and cutoff at the highest cost with a positive gain, using the median cutoff on ties."""
    for cost in _FALSE_REJECTION_COSTS:
        gains = bad_above - cost * good_above
        if gains.max() > 0:
            is_best = gains == gains.max()
            rule = is_best.sum(axis=1).argmax()
            best_buckets = np.flatnonzero(is_best[rule])
            return {
                list(RULES)[rule]: int(best_buckets[len(best_buckets) // 2])
                / _CUTOFF_GRID_SIZE
            }
    return {}


def _select_testable_strata(
    strata: DataFrame, limit: float, alpha: float
) -> tuple[float, int]:
    """Return the minimum holdout size to test and the number of strata that meet it.

    ``alpha`` is split across the tested strata, so they are added in descending order of size while a holdout
    with zero rejections could still pass. Selection depends only on holdout sizes, never on test results.
    """

    def required_size(n_strata: int) -> float:
        return math.log(alpha / n_strata) / math.log1p(-limit)

    selection, n_strata = (math.inf, 0), 0
    sizes = strata.groupBy(
        F.least("size", F.lit(math.ceil(required_size(1 << 63))))
    ).count()
    for size, count in sorted(sizes.collect(), reverse=True):
        if size < required_size(n_strata := n_strata + count):
            break
        selection = size, n_strata
    return selection


def _calibrate_strata(
    ladder: Sequence[Mapping[str, float]],
    limit: float,
    level: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for strata in batches:
        results = [
            vars(_fixed_sequence_test(ladder, np.array(pass_counts), limit, level))
            for pass_counts in strata["passed"].to_pylist()
        ]
        cutoffs = pa.array(
            [result["cutoffs"] for result in results],
            pa.map_(pa.string(), pa.float64()),
        )
        stats = {
            name: [result[name] for result in results]
            for name in ("n_holdout", "n_rejected", "upper_bound")
        }
        yield pa.record_batch(
            {"stratum": strata["stratum"], "cutoffs": cutoffs, **stats}
        )


def _fixed_sequence_test(
    ladder: Sequence[Mapping[str, float]],
    pass_counts: np.ndarray,
    limit: float,
    level: float,
) -> StratumCalibration:
    """Return the last candidate before the first failed test. ``pass_counts[k]`` documents pass exactly ``k`` candidates."""
    n_holdout = int(pass_counts.sum())
    best = StratumCalibration({}, n_holdout, 0, 0.0)
    for cutoffs, n_rejected in zip(
        ladder, pass_counts.cumsum()[:-1].tolist(), strict=True
    ):
        if (bound := binomial_upper_bound(n_rejected, n_holdout, level)) > limit:
            break
        best = StratumCalibration(cutoffs, n_holdout, n_rejected, bound)
    return best
