"""Detect and collapse periodic runs in text, such as repetition loops in generated output.

A *run* is a maximal span of words with smallest period ``q`` that covers at least two periods. At least ``q``
consecutive words in a run match the words ``q`` positions later, and any ``2 * b - 1`` consecutive words contain
an aligned block of size ``b``. So for each block size ``b`` (2, 4, 8, ...), the text is split into blocks and an
exact convolution searches for each block in the following window, at offsets from ``2 * b - 1`` up to those covered
by the next block size. Each match is a seed that is extended in both directions. This finds every run regardless
of its period, in ``O(n * log(n) ** 2)`` time for a text of ``n`` words.

Runs never cross documents, so this is a projection with no shuffle and no risk of key skew.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.llm.convolution import find_occurrences
from tierfit.llm.relations import with_struct_fields
from tierfit.llm.texts import (
    TokenizedTexts,
    from_utf8_bytes,
    prefix_sums,
    make_text_udf,
    utf8_bytes,
)

_OUTPUT_SCHEMA = """n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, collapsed string"""
_WORD_BATCH_SIZE = 1 << 16
_COMPARISONS_AT_ONCE = 1 << 18
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


class _Runs(NamedTuple):
    """Parallel arrays of word spans ``[start, stop)`` and the ``period`` of each."""

    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray

    def at(self, chosen: np.ndarray) -> _Runs:
        return _Runs(*(field[chosen] for field in self))

    def joined(self, other: _Runs) -> _Runs:
        """Merge with ``other``, sort by start and deduplicate spans, keeping the smallest period of each."""
        merged = _Runs(*map(np.append, self, other))
        merged = merged.at(np.lexsort(merged[::-1]))
        return merged.at(
            (np.diff(merged.start, prepend=-1) != 0)
            | (np.diff(merged.stop, prepend=-1) != 0)
        )


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, all ``runs`` of at least ``min_length`` words, ``n_dropped`` and the ``collapsed`` text.

    Each run has a zero-based ``start`` word index, a ``length`` and a ``period``. Runs may overlap or nest, and are
    sorted by start, then period. Words are compared exactly. ``collapsed`` omits every word that falls after the
    first period of any run, along with its preceding whitespace, and is otherwise unchanged.

    Texts are never truncated. A null or empty text has no runs and stays null or empty. Only ``text`` is read, so
    duplicate rows get identical results. Existing columns with the four output names are replaced and all others
    are preserved. Empty input produces empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    return with_struct_fields(
        docs,
        make_text_udf(
            partial(_compute_run_columns, min_length=min_length), _OUTPUT_SCHEMA
        )(F.col("text")),
    )


def _compute_run_columns(texts: pa.Array, min_length: int) -> dict:
    words = TokenizedTexts.of(texts)
    runs = _find_all_runs(*_symbols_and_gaps(words), min_length)
    runs = runs.at(np.lexsort((runs.period, runs.start)))
    fields = [
        runs.start - words.offsets[words.owners[runs.start]],
        runs.stop - runs.start,
        runs.period,
    ]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    count_by_position = partial(np.bincount, minlength=len(words.values) + 1)
    is_dropped = (
        np.cumsum(
            count_by_position(runs.start + runs.period) - count_by_position(runs.stop)
        )[:-1]
        > 0
    )
    return {
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(runs.start, words.offsets), run_structs
        ),
        "n_dropped": words.total(is_dropped),
        "collapsed": (
            _remove_words(texts, words, is_dropped) if is_dropped.any() else texts
        ),
    }


def _symbols_and_gaps(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol ID and the distance to its next occurrence in the same text.

    IDs are unique per (text, word) pair, so matches cannot cross texts and the batch is searched as one sequence.
    """
    _, codes = words.vocabulary()
    order = np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    is_repeat = (np.diff(codes[order]) == 0) & (np.diff(words.owners[order]) == 0)
    symbols = np.zeros_like(codes)
    gaps = np.full(len(codes), np.iinfo(np.int64).max)
    symbols[order[1:]] = np.cumsum(~is_repeat)
    gaps[order[:-1][is_repeat]] = np.diff(order)[is_repeat]
    return symbols, gaps


def _find_all_runs(symbols: np.ndarray, gaps: np.ndarray, min_length: int) -> _Runs:
    # Every run matches its shifted copy for at least min_length / 2 words, so the first pass covers all short periods.
    block = 1 << ((min_length + 3) // 4).bit_length() - 1
    min_period = 1
    runs = _Runs(*np.empty((3, 0), np.int64))
    max_gaps = gaps
    for _ in range(block.bit_length() - 1):
        max_gaps = _pairwise_max(max_gaps)
    while 2 * min_period <= len(symbols):
        periods = range(min_period, 4 * block - 1)
        # Prune blocks containing a word that does not recur within the search window, since they cannot match.
        starts = np.flatnonzero(max_gaps < periods.stop) * block
        if len(starts):
            spans = _extend_seeds(
                symbols, _find_seeds(symbols, starts, block, periods), block, runs
            )
            runs = runs.joined(
                spans.at(
                    spans.stop - spans.start >= np.maximum(min_length, 2 * spans.period)
                )
            )
        block = 2 * block
        min_period = periods.stop
        max_gaps = _pairwise_max(max_gaps)
    return runs


def _pairwise_max(values: np.ndarray) -> np.ndarray:
    return np.maximum(values[:-1:2], values[1::2])


def _find_seeds(
    symbols: np.ndarray, starts: np.ndarray, block: int, periods: range
) -> _Runs:
    """Find blocks that recur at an offset in ``periods``, unless the preceding block matches at the same offset."""
    block_idx = np.arange(block)[:, None]
    window_idx = np.arange(periods.start, periods.stop + block - 1)[:, None]
    batch_size = max(1, _WORD_BATCH_SIZE // len(window_idx))
    matches = []
    for batch in np.split(starts, range(batch_size, len(starts), batch_size)):
        matches.append(
            find_occurrences(
                symbols[batch + block_idx],
                symbols.take(batch + window_idx, mode="clip"),
            )
        )
    is_match = np.hstack(matches) & (
        starts + np.array(periods)[:, None] + block <= len(symbols)
    )
    is_match[:, 1:] &= ~(is_match[:, :-1] & (np.diff(starts) == block))
    shift, column = np.nonzero(is_match)
    return _Runs(starts[column], starts[column] + block, periods.start + shift)


def _extend_seeds(symbols: np.ndarray, seeds: _Runs, block: int, known: _Runs) -> _Runs:
    """Extend each seed in both directions to the maximal span with the same period."""
    start, stop, period = _resolve_periodic_seeds(seeds, block, known)
    left_extension = _match_lengths(
        symbols[::-1], len(symbols) - start - period, period
    )
    return _Runs(
        start - left_extension,
        stop + period + _match_lengths(symbols, stop, period),
        period,
    )


def _resolve_periodic_seeds(seeds: _Runs, block: int, known: _Runs) -> _Runs:
    """Resolve the many seeds produced by periodic blocks without comparing words.

    A periodic block lies in exactly one ``known`` run whose period is at most half the block size, as does its match.
    If both lie in the same run, the seed is redundant and dropped. Otherwise the match extends as far as both runs do.
    """
    runs = known.at((2 * known.period <= block) & (known.stop - known.start >= block))
    if not len(runs.start):
        return seeds
    seed_run, match_run = (
        np.searchsorted(runs.start, seeds.start + shift, "right") - 1
        for shift in (0, seeds.period)
    )
    start = np.maximum(runs.start[seed_run], runs.start[match_run] - seeds.period)
    stop = np.minimum(runs.stop[seed_run], runs.stop[match_run] - seeds.period)
    contained = (start <= seeds.start) & (stop >= seeds.stop)
    extended = _Runs(
        np.where(contained, start, seeds.start),
        np.where(contained, stop, seeds.stop),
        seeds.period,
    )
    return extended.at(~contained | (seed_run != match_run))


def _match_lengths(
    symbols: np.ndarray, starts: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix lengths of the suffixes at ``starts`` and ``starts + distances``.

    The comparison window doubles each iteration, up to a limit shared by all starts, to bound memory on long runs.
    """
    lengths = np.zeros_like(starts)
    active = np.arange(len(starts))
    step = 1
    while len(active):
        left = (starts + lengths)[active, None] + np.arange(step)
        right = left + distances[active, None]
        mismatch = (right >= len(symbols)) | (
            symbols.take(left, mode="clip") != symbols.take(right, mode="clip")
        )
        finished = mismatch.any(axis=1)
        lengths[active] += np.where(finished, mismatch.argmax(axis=1), step)
        active = active[~finished]
        step = min(2 * step, _COMPARISONS_AT_ONCE // (len(active) + 1) + 1)
    return lengths


def _remove_words(
    texts: pa.Array, words: TokenizedTexts, is_dropped: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their preceding whitespace. The first word of a text must not be flagged."""
    data, offsets = utf8_bytes(texts.fill_null(""))
    in_word = ~_IS_SPACE[data]
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    sizes = np.diff(np.flatnonzero(in_word & ~continues_word[1:]) + 1, prepend=0)
    keep_mask = np.repeat(
        np.append(~is_dropped, True), np.append(sizes, len(data) - sizes.sum())
    )
    collapsed = from_utf8_bytes(
        data[keep_mask], offsets - prefix_sums(sizes * is_dropped)[words.offsets]
    )
    return collapsed.take(
        pa.array(
            np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )
    )
