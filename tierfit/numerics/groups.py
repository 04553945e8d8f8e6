"""Batches of design matrix rows grouped by key, as read from a partition sorted by group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierfit.numerics.subtraction import held_out_weights

# Sized so that one batch of small matrices fits in the CPU cache.
_GROUPS_PER_SOLVE = 1024


@dataclass(frozen=True, eq=False)
class GroupBatch:
    """A batch of consecutive groups. Group ``i`` represents ``n_records[i]`` records stored as ``sizes[i]`` rows.

    Each record's row starts with a constant 1, so group sums are preserved when the rows are compressed.
    """

    keys: pa.Array
    n_records: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_records(cls, keys: pa.Array, rows: np.ndarray) -> GroupBatch:
        """Create one group per record, without merging adjacent records that share a key."""
        ones = np.ones(len(keys), np.int64)
        return cls(keys, ones, ones, rows)

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch, width: int) -> GroupBatch:
        """Deserialize a record batch produced by ``packed``."""
        blocks = batch["block"].cast(pa.large_binary())
        _, offset_buffer, data = blocks.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(blocks) + 1, blocks.offset * 8
        )
        rows = np.frombuffer(data[offsets[0] : offsets[-1]]).reshape(-1, width)
        return cls(
            batch["key"],
            batch["n_records"].to_numpy(),
            np.diff(offsets) // (8 * width),
            rows,
        )

    def packed(self) -> pa.RecordBatch:
        """Serialize to one record per group, with its rows in a binary ``block`` Spark can shuffle without decoding."""
        offsets = np.append(0, np.cumsum(self.sizes) * self.rows.shape[1] * 8).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.rows.tobytes())]
        blocks = pa.Array.from_buffers(pa.binary(), len(self), buffers)
        return pa.record_batch(
            {"key": self.keys, "n_records": self.n_records, "block": blocks}
        )

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, index: slice) -> GroupBatch:
        start, stop, _ = index.indices(len(self))
        rows = self.rows[self.sizes[:start].sum() : self.sizes[:stop].sum()]
        return GroupBatch(
            self.keys[start:stop], self.n_records[index], self.sizes[index], rows
        )

    @property
    def starts(self) -> np.ndarray:
        """The index of each group's first row."""
        return np.cumsum(self.sizes) - self.sizes

    def in_stacks(self) -> Iterator[GroupBatch]:
        """Split the groups into sub-batches for vectorized solving."""
        return (
            self[start : start + _GROUPS_PER_SOLVE]
            for start in range(0, len(self), _GROUPS_PER_SOLVE)
        )

    def condensed(self) -> GroupBatch:
        """Compress each large group to the R factor of its QR decomposition, which has the same Gram matrix."""
        width = self.rows.shape[1]
        is_large = self.sizes > 4 * width
        blocks = np.split(
            self.rows,
            np.column_stack([self.starts, self.starts + self.sizes])[is_large].ravel(),
        )
        blocks[1::2] = [np.linalg.qr(block, mode="r") for block in blocks[1::2]]
        return GroupBatch(
            self.keys,
            self.n_records,
            np.where(is_large, width, self.sizes),
            np.concatenate(blocks),
        )

    def times(self, matrices: np.ndarray) -> np.ndarray:
        """Multiply each row by its group's matrix."""
        starts = self.starts
        product = np.empty((len(self.rows), matrices.shape[2]))
        for size in np.unique(self.sizes):
            size_mask = self.sizes == size
            row_indices = starts[size_mask, None] + np.arange(size)
            product[row_indices] = self.rows[row_indices] @ matrices[size_mask]
        return product

    def held_out_errors(
        self, design: np.ndarray, total_gram: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute leave-one-group-out errors by subtracting each group's Gram matrix from ``total_gram``.

        ``design`` holds the terms and the target for each row. A group's errors are null if it covers the whole
        dataset, or if subtracting it loses too much precision.
        """
        starts = self.starts
        group_grams = np.empty((len(self), design.shape[1], design.shape[1]))
        for size in np.unique(self.sizes):
            size_mask = self.sizes == size
            blocks = design[starts[size_mask, None] + np.arange(size)]
            group_grams[size_mask] = blocks.transpose(0, 2, 1) @ blocks
        weights = held_out_weights(total_gram, group_grams)
        residuals = np.einsum(
            "ij,ij->i", design, np.repeat(weights, self.sizes, axis=0)
        )
        mse = np.add.reduceat(residuals * residuals, starts) / self.n_records
        mean_error = (
            np.add.reduceat(residuals * self.rows[:, 0], starts) / self.n_records
        )
        is_unsolved = np.isnan(mse)
        return {
            "key": self.keys,
            "n_records": pa.array(self.n_records),
            "rmse": pa.array(np.sqrt(mse), mask=is_unsolved),
            "mean_error": pa.array(mean_error, mask=is_unsolved),
        }


def iter_complete_groups(
    batches: Iterable[GroupBatch],
    compress: Callable[[GroupBatch], GroupBatch] | None = None,
) -> Iterator[GroupBatch]:
    """Merge adjacent groups with equal keys, including across batches. ``compress`` keeps the pending group small."""
    pending = []
    for batch in batches:
        groups = _merge_adjacent_groups([*pending, batch])
        if len(groups) > 1:
            yield groups[:-1]
        pending = [compress(groups[-1:]) if compress else groups[-1:]]
    yield from pending


def _merge_adjacent_groups(batches: list[GroupBatch]) -> GroupBatch:
    keys = pa.concat_arrays([batch.keys for batch in batches])
    codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
    run_starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return GroupBatch(
        keys.take(run_starts),
        np.add.reduceat(
            np.concatenate([batch.n_records for batch in batches]), run_starts
        ),
        np.add.reduceat(np.concatenate([batch.sizes for batch in batches]), run_starts),
        np.concatenate([batch.rows for batch in batches]),
    )
