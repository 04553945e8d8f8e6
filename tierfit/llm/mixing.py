"""Interleave sources to match target weights with Pfair scheduling, using only built-in functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks, and the mixture is a sequence
of slots that hold one block each. Each source's release times and deadlines are derived from its exact weight, so
after any number of slots it is less than one block away from its target share. The weights and the one-period
schedule that ``pfair`` computes from them are DataFrames, so neither the source count nor the weights are limited.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfit.frames import alias_columns, frozen, create_report_df
from tierfit.llm.pfair import schedule_period_slots, release_and_deadline
from tierfit.llm.relations import running_total
from tierfit.operators.joins import sized_lookup_join

# Schedules of up to this many slots are broadcast. Longer ones have enough join keys to avoid skew.
_SHORT_PERIOD = 1 << 14
_ADDED_COLUMNS = "block target_share release deadline slot block_offset piece_start piece_size in_mixture".split()


@dataclass(frozen=True)
class Mixture:
    """A target mixture in which a source's weight is its number of ``block_size`` blocks per period.

    ``weights`` maps sources to integers, or is a DataFrame of any size with one ``weight`` per ``source``. Null is
    a valid source. The mixture ends after ``periods`` periods, or is unbounded if that is None.
    """

    weights: Mapping[str | None, int] | DataFrame
    block_size: int = 4096
    periods: int | None = None

    def __post_init__(self) -> None:
        weights = self.weights.values() if isinstance(self.weights, Mapping) else ()
        if self.block_size < 1 or not all(
            isinstance(weight, int) and weight >= 0 for weight in weights
        ):
            raise ValueError(
                "Weights must be whole and not negative, and block_size must be positive"
            )


def char_count() -> Column:
    """Return the default document size: the character count of ``text``, or 0 if it is null."""
    return F.coalesce(F.length("text"), F.lit(0))


def build_damped_mixture(
    docs: DataFrame,
    size: Column | None = None,
    exponent: float = 0.5,
    block_size: int = 4096,
) -> Mixture:
    """Build a mixture that downsamples large sources so that none dominates and none needs upsampling.

    Sources up to the mean size are included in full. A source ``k`` times that size contributes ``k ** exponent``
    times the mean, rounded up to whole blocks. This holds for any number of sources, including null. Each weight is
    the number of blocks the source contributes, so all sources last until the end of the single period.
    """
    doc_sizes = docs.select(F.col("source").cast("string"), _size(size).alias("size"))
    source_sizes = frozen(doc_sizes.groupBy("source").agg(F.sum("size").alias("size")))
    total = F.col("size")
    mean = max(1, source_sizes.agg(F.avg("size")).first()[0] or 0)
    n_blocks = F.least(total, mean * (total / mean) ** exponent) / block_size
    return Mixture(
        source_sizes.select("source", (F.floor(n_blocks) + 1).alias("weight")),
        block_size,
        periods=1,
    )


def interleave(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 42
) -> DataFrame:
    """Split documents at block boundaries, one row per piece. Sort by ``slot`` and ``block_offset`` to read in order.

    Adds the source's ``target_share``; the ``block`` index within the source with its ``release``, ``deadline`` and
    ``slot``; the piece's ``block_offset`` in the block, ``piece_start`` in the document and ``piece_size``;
    and ``in_mixture``, which is false for slots past the end of the mixture. Documents are never truncated.

    An exhausted source leaves its slots empty, so the others keep their proportions. A source without a weight has
    null scheduling columns and is not in the mixture. A null, zero or negative size (e.g. from a null or empty
    text) gives one piece of size 0. Duplicate rows are placed consecutively, and ids may be null. Deadline ties go
    to the source with the higher weight, then to the one listed first (for DataFrame weights, ordered by a hash of
    the name). Existing columns with the names above are replaced and all others pass through. Empty input gives
    empty output.
    """
    sources = _weighted_sources(docs.sparkSession, mixture)
    weight_counts = sources.groupBy("weight").count()
    period, n_weights = weight_counts.agg(
        F.zeroifnull(F.sum(F.col("weight") * F.col("count"))), F.count("*")
    ).first()
    slots = schedule_period_slots(weight_counts, period, n_weights).hint(
        "broadcast" if period <= _SHORT_PERIOD else "merge"
    )

    helper_cols = {
        "name": _null_safe_key(F.col("source")),
        "size": _size(size),
        "draw": F.xxhash64(F.lit(seed), "doc_id"),
    }
    nested_docs = docs.select(
        F.struct("*").dropFields(*_ADDED_COLUMNS).alias("document"),
        *alias_columns(helper_cols),
    )
    with_offsets = running_total(
        nested_docs, "offset", "name", F.col("size"), [F.col("draw"), F.col("size")]
    )
    weighted = sized_lookup_join(with_offsets, sources, ["name"], "left", ["offset"])

    doc_start = F.col("offset")
    doc_end = F.col("offset") + F.col("size")
    block_size = F.lit(mixture.block_size)
    blocks = F.sequence(
        _integer_divide(doc_start, block_size),
        _integer_divide(F.greatest(doc_end - 1, doc_start), block_size),
    )
    block, weight = F.col("block"), F.col("weight")
    # Blocks without a weight match no slot. Using the block index in their join key avoids skew into one task.
    pieces = weighted.withColumn("block", F.explode(blocks)).withColumn(
        "turn", F.coalesce(block % weight, block)
    )
    start = F.greatest(doc_start, block * block_size)
    columns = {
        "block": block,
        "target_share": F.zeroifnull(weight) / max(period, 1),
        **release_and_deadline(block, weight, period),
        "slot": _integer_divide(block, weight) * period + F.col("slot"),
        "block_offset": start - block * block_size,
        "piece_start": start - doc_start,
        "piece_size": F.least(doc_end, (block + 1) * block_size) - start,
        "in_mixture": weight.isNotNull()
        & (mixture.periods is None or block < weight * mixture.periods),
    }
    return pieces.join(slots, ["weight", "member", "turn"], "left").select(
        "document.*", *alias_columns(columns)
    )


def select_mixture_documents(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 42
) -> DataFrame:
    """Return the documents that start within the mixture, unchanged and ordered by start position."""
    nested_docs = docs.select(
        "doc_id", "source", _size(size).alias("size"), F.struct("*").alias("document")
    )
    pieces = interleave(nested_docs, mixture, F.col("size"), seed)
    first_pieces = pieces.filter(F.col("in_mixture") & (F.col("piece_start") == 0))
    return first_pieces.orderBy("slot", "block_offset", "piece_size").select(
        "document.*"
    )


def _weighted_sources(spark: SparkSession, mixture: Mixture) -> DataFrame:
    """Return each source's ``name``, positive ``weight`` and ``member`` index among sources of equal weight."""
    source_key = _null_safe_key(F.col("source")).alias("name")
    if isinstance(mixture.weights, Mapping):
        counters = defaultdict(count)
        rows = [
            (source, weight, next(counters[weight]))
            for source, weight in mixture.weights.items()
            if weight
        ]
        return create_report_df(
            spark, rows, "source string, weight bigint, member bigint"
        ).select(source_key, "weight", "member")
    positive_weights = mixture.weights.select(
        source_key, F.col("weight").cast("bigint")
    ).filter(F.col("weight") > 0)
    return frozen(
        running_total(positive_weights, "member", "weight", F.lit(1), [F.col("name")])
    )


def _null_safe_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _size(size: Column | None) -> Column:
    return F.greatest(char_count() if size is None else size, F.lit(0)).cast("bigint")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide using integer arithmetic to avoid the precision loss of doubles."""
    return F.call_function("div", dividend, divisor)
