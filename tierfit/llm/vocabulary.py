"""Byte-level BPE vocabulary for encoding pre-tokens to token IDs and decoding IDs back to bytes.

A pre-token that is already in the vocabulary maps directly to its ID. Otherwise, the adjacent pair that forms the
token with the lowest ID is merged, breaking ties leftmost first, until no more merges are possible.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tierfit.llm.texts import prefix_sums, utf8_bytes

# Pre-tokens up to this many bytes use the vectorized merge. It takes quadratic time, so longer ones use a heap.
SHORT_PIECE_BYTES = 48

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_TOKEN = np.iinfo(np.int32).max


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """BPE lookup tables. They are serialized with each task, so executors do not need the vocabulary file.

    ``tokens`` holds the bytes of each ID, or null for an unused ID. ``pairs`` lists every pair of IDs that merges
    into a token, and ``pair_ids`` holds the ID of that token.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ids: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken`` rank file, by default ``byte_bpe_50k.tiktoken`` in the folder ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
            "rb",
        ) as file:
            return cls.of(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, file))
                }
            )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-ID mapping, which must include all 256 single-byte tokens."""
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                f"The vocabulary has no token for the byte {byte_ids.index(None)}"
            )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )
        return cls(
            tokens,
            np.array(byte_ids),
            pd.Index(pairs, np.int64),
            np.int32([*pairs.values(), _NO_TOKEN]),
        )

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each list of pre-tokens as a flat list of token IDs. Each distinct pre-token is merged only once."""
        encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary
        exact_ids = pc.index_in(distinct, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(distinct).to_numpy() > SHORT_PIECE_BYTES
        exact_idx, short_idx, long_idx = map(
            np.flatnonzero,
            (exact_ids >= 0, (exact_ids < 0) & ~is_long, (exact_ids < 0) & is_long),
        )
        id_arrays = [
            _as_lists(exact_ids[exact_idx, None]),
            self._merged_side_by_side(distinct.take(short_idx)),
            pa.array(
                map(self._merged_by_heap, distinct.take(long_idx).to_pylist()),
                _TOKEN_IDS_TYPE,
            ),
        ]
        inverse_order = np.argsort(np.concatenate([exact_idx, short_idx, long_idx]))
        ids_by_piece = pa.concat_arrays(id_arrays).take(
            inverse_order[encoded.indices.to_numpy()]
        )
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes. The result is null if the list is null or has an unknown ID."""
        flat_ids = ids.flatten()
        offsets = prefix_sums(ids.value_lengths().fill_null(0).to_numpy())
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))),
            flat_ids,
            None,
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(in_range_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _merged_side_by_side(self, pieces: pa.Array) -> pa.Array:
        """Apply vectorized BPE merges.

        Pieces with the same token count form the rows of a matrix. Each merge moves a row to the next narrower matrix.
        """
        data, offsets = utf8_bytes(pieces)
        lengths = np.diff(offsets)
        finished_rows = [np.empty(0, np.int64)]
        results = [pa.array([], _TOKEN_IDS_TYPE)]
        rows = finished_rows[0]
        ids = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            rows = np.append(rows, new_rows)
            ids = np.append(
                ids, self.byte_ids[data[offsets[new_rows, None] + np.arange(width)]]
            ).reshape(-1, width)

            # Look up the ID produced by merging each token with its left neighbour.
            merged_ids = np.full(ids.shape, _NO_TOKEN, np.int32)
            pair_idx = self.pairs.get_indexer(np.ravel(ids[:, :-1] << 32 | ids[:, 1:]))
            merged_ids[:, 1:] = self.pair_ids[pair_idx].reshape(len(rows), width - 1)
            merge_pos = merged_ids.argmin(axis=1)
            finished_rows.append(rows[merge_pos == 0])
            results.append(_as_lists(ids[merge_pos == 0]))

            active = np.flatnonzero(merge_pos)
            ids[active, merge_pos[active] - 1] = merged_ids[active, merge_pos[active]]
            rows = rows[active]
            ids = ids[active][np.arange(width) != merge_pos[active, None]]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(finished_rows)))

    def _merged_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges in ``O(n log n)`` time using a linked list of tokens and a heap of candidate merges."""
        size, get_rank = len(piece), self._ranks.get
        # Indexed by a token's start offset: its end offset (0 once merged away) and the previous token's start offset.
        stops = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, stop = heappop(merges)
            middle = stops[start]
            if not 0 < middle < stop or stops[middle] != stop:
                continue
            stops[start], stops[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heappush(merges, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : stops[stop]])) is not None
            ):
                heappush(merges, (rank, start, stops[stop]))
        return [get_rank(piece[start:stop]) for start, stop in enumerate(stops) if stop]

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            token: rank
            for rank, token in enumerate(self.tokens.to_numpy(zero_copy_only=False))
        }


def _as_lists(ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(ids) + 1) * ids.shape[1], ids.astype(np.int32).ravel()
    )
