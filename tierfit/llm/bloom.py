"""Character n-gram hashing and bit-sliced Bloom filters for per-language membership tests."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tierfit.llm.texts import prefix_sums, to_python_strings

_NUM_HASHES = 3
_NGRAM_BATCH_SIZE = 1 << 15
# An odd multiplier that mixes its input across all 64 bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


@dataclass(frozen=True)
class NormalizedTexts:
    """A batch of texts as lowercase code points, with each code point's text index and a per-text letter flag.

    Each run of characters other than letters and combining marks collapses to a single 0. Every text also starts
    and ends with a 0.
    """

    codes: np.ndarray
    owners: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        """Normalize each text in full."""
        padded = [f" {text} " for text in to_python_strings(texts)]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        starts = prefix_sums(np.fromiter(map(len, padded), np.int64))[:-1]

        code_counts = np.bincount(codes)
        lowercase = np.zeros(len(code_counts), np.uint32)
        is_letter = np.zeros(len(code_counts), bool)
        for code in np.flatnonzero(code_counts).tolist():
            if (category := unicodedata.category(chr(code))[0]) in "LM":
                lowercase[code], is_letter[code] = (
                    ord(chr(code).lower()[0]),
                    category == "L",
                )
        has_letter = np.logical_or.reduceat(is_letter[codes], starts)
        codes = lowercase[codes]

        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        keep_mask[starts] = True
        lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)
        return cls(
            codes[keep_mask],
            np.repeat(np.arange(len(texts), dtype=np.int32), lengths),
            has_letter,
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield non-empty batches of n-gram hashes and text indices, skipping n-grams that cross a text boundary."""
        codes, text_ids = self.codes, self.owners
        for start in range(0, len(codes) - order + 1, _NGRAM_BATCH_SIZE):
            stop = min(start + _NGRAM_BATCH_SIZE, len(codes) - order + 1)
            hashes = np.full(stop - start, order << 32, np.uint64)
            for offset in range(order):
                hashes ^= codes[start + offset : stop + offset]
                hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            hashes *= _HASH_MULTIPLIER
            within_text = (
                text_ids[start:stop] == text_ids[start + order - 1 : stop + order - 1]
            )
            if within_text.any():
                yield hashes[within_text], text_ids[start:stop][within_text]


@dataclass(frozen=True)
class BitSlicedBloomFilters:
    """Per-language Bloom filters, stored transposed: a cell is a byte with one bit for each of eight languages.

    Each group of eight languages has a *plane* of ``cells[plane]`` cells, and ``masks`` holds the concatenated planes.
    The bitwise AND of an n-gram's cells gives the membership mask for all languages in a plane in a single lookup.
    """

    cells: np.ndarray
    masks: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each filter, ordered by plane and then by bit."""
        fill_ratios = [
            np.count_nonzero(plane & 1 << bit) / len(plane)
            for plane in self._planes()
            for bit in range(8)
        ]
        return np.power(fill_ratios, _NUM_HASHES)

    def known(self, ngrams: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        """Return each text's n-gram count, followed by its per-language hit counts corrected for false positives.

        ``text_ids`` must be zero-based and in ascending order.
        """
        hits = []
        for plane in self._planes():
            hit_masks = np.bitwise_and.reduce(plane[_cell_indices(ngrams, len(plane))])
            mask_counts = np.bincount(
                text_ids * 256 + hit_masks, minlength=text_ids[-1] * 256 + 256
            ).reshape(-1, 256)
            hits.append(mask_counts @ _BYTE_TO_BITS)
        totals = mask_counts.sum(axis=1, keepdims=True)
        fp_rates = self.false_positive_rates
        return np.hstack(
            [
                totals,
                (np.hstack(hits) - fp_rates * totals) / np.maximum(1 - fp_rates, 1e-12),
            ]
        )

    def _planes(self) -> list[np.ndarray]:
        return np.split(self.masks, np.cumsum(self.cells)[:-1])


def ngram_bit_positions(
    ngrams: np.ndarray, lang_ids: np.ndarray, cells: np.ndarray
) -> np.ndarray:
    """Return the mask bit positions to set for each n-gram and its language, with one row per hash function."""
    return (
        prefix_sums(cells)[lang_ids // 8] + _cell_indices(ngrams, cells[lang_ids // 8])
    ) * 8 + lang_ids % 8


def assign_hash_ranges(ngrams: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each n-gram to one of ``n_ranges`` equal hash ranges, independently of its Bloom filter cells."""
    return (
        ((ngrams ^ ngrams >> 29) * _HASH_MULTIPLIER >> 32) * np.uint64(n_ranges) >> 32
    ).astype(np.int64)


def _cell_indices(ngrams: np.ndarray, n_cells: np.ndarray | int) -> np.ndarray:
    """Return one row of cell indices per hash function, by double hashing with the two halves of each n-gram hash."""
    high = (ngrams >> 32).astype(np.uint32)
    low = ngrams.astype(np.uint32)
    return (high + np.arange(_NUM_HASHES, dtype=np.uint32)[:, None] * low).astype(
        np.int64
    ) * n_cells >> 32
