"""Text statistics used by the quality filtering rules."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfit.llm.relations import with_struct_fields
from tierfit.llm.texts import TokenizedTexts, prefix_sums, make_text_udf, utf8_bytes

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
# Characters that are common in markup, menus and spam, and rare in prose.
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add quality signal columns. Each is an exact count over the full text, and is 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words and their total length in code points
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and uppercase ASCII letters
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text
    """
    schema_ddl = ", ".join(f"{signal} bigint" for signal in SIGNALS)
    return with_struct_fields(
        docs, make_text_udf(_compute_signals, schema_ddl)(F.col("text"))
    )


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    texts = texts.fill_null("")
    words, (data, offsets) = TokenizedTexts.of(texts), utf8_bytes(texts)

    def count_chars(characters: str) -> np.ndarray:
        is_target_byte = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(is_target_byte[data]), offsets))

    n_lines, n_distinct_lines = _line_counts(texts)
    return {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.values).to_numpy()),
        "n_symbols": count_chars(_SYMBOLS),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.total(_in_repeated_window(words)),
    }


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    doc_idx = np.repeat(np.arange(len(texts)), lines_per_text.value_lengths())[has_word]
    distinct_keys = np.unique(
        doc_idx << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(doc_idx, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    _, token_ids = words.vocabulary()
    starts = words.window_starts(_REPEAT_WINDOW)
    group_ids = words.owners[starts]
    for offset in range(_REPEAT_WINDOW):
        # Windows share a group id if they come from the same text and match on every word so far.
        group_ids = (
            pa.array(group_ids << 32 | token_ids[starts + offset])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[repeated]
        group_ids = group_ids[repeated]
    coverage_deltas = np.zeros(len(token_ids) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + _REPEAT_WINDOW] -= 1
    return prefix_sums(coverage_deltas)[1:-1] > 0
