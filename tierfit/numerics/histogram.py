"""A mergeable histogram that uses the narrowest bins its size limit allows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_MAGNITUDE_MASK = np.iinfo(np.int64).max


@dataclass(frozen=True, eq=False)
class Histogram:
    """Bins for each subset of the data. Each array in ``cells`` has three rows: the min, max and count per bin.

    Values share a bin when their bit patterns differ only in the lowest ``shift`` bits. While the distinct values
    fit the size limit, ``shift`` is 0 and each has its own bin. Beyond that, ``shift`` grows and bins merge in pairs.
    """

    shift: int
    cells: Mapping[str | None, np.ndarray]

    @classmethod
    def of(cls, values: Mapping[str | None, np.ndarray]) -> Histogram:
        """Build a histogram with one bin per distinct finite value in each subset."""
        # Adding zero normalizes -0.0 to 0.0.
        distinct = {
            subset: np.unique(x[np.isfinite(x)] + 0.0, return_counts=True)
            for subset, x in values.items()
        }
        return cls(
            0,
            {
                subset: np.stack([x, x, counts])
                for subset, (x, counts) in distinct.items()
                if len(x)
            },
        )

    @classmethod
    def from_pieces(cls, chunks: Iterable[tuple[int, str | None, bytes]]) -> Histogram:
        """Deserialize chunks from the ``pieces`` of any histograms. Bins may overlap until ``merged`` is called."""
        shift, buffers = 0, defaultdict(list)
        for chunk_shift, subset, payload in chunks:
            shift = max(shift, chunk_shift)
            buffers[subset].append(payload)
        decoded = (
            (subset, np.frombuffer(b"".join(payloads)).reshape(-1, 3))
            for subset, payloads in buffers.items()
        )
        return cls(
            shift,
            {
                subset: bins[np.argsort(bins[:, 0], kind="stable")].T
                for subset, bins in decoded
            },
        )

    def pieces(self, chunk_size: int) -> Iterator[tuple[int, str | None, bytes]]:
        """Serialize to ``(shift, subset, bytes)`` chunks of at most ``chunk_size`` bins."""
        for subset, bins in self.cells.items():
            for start in range(0, bins.shape[1], chunk_size):
                yield self.shift, subset, bins[
                    :, start : start + chunk_size
                ].T.tobytes()

    def merged(self, other: Histogram, max_bins: int) -> Histogram:
        """Merge two histograms into at most ``max_bins`` bins, not counting the first bin of each subset."""
        bins = {**self.cells, **other.cells}
        bit_diffs = {}
        for subset in self.cells.keys() & other.cells.keys():
            combined = np.hstack([self.cells[subset], other.cells[subset]])
            bins[subset] = combined.take(np.argsort(combined[0], kind="stable"), axis=1)
        for subset, (low, _, _) in bins.items():
            bit_diffs[subset] = low[1:].view(np.uint64) ^ low[:-1].view(np.uint64)

        shift = max(self.shift, other.shift)
        all_diffs = np.concatenate([np.zeros(1, np.uint64), *bit_diffs.values()])
        if len(all_diffs) > max_bins:
            shift = max(
                shift,
                min(
                    int(
                        np.partition(all_diffs, -max_bins - 1)[-max_bins - 1]
                    ).bit_length(),
                    63,
                ),
            )
        for subset, (low, high, count) in bins.items():
            starts = np.flatnonzero(np.append(True, bit_diffs[subset] >> shift > 0))
            bins[subset] = np.stack(
                [
                    low[starts],
                    np.maximum.reduceat(high, starts),
                    np.add.reduceat(count, starts),
                ]
            )
        return Histogram(shift, bins)

    def keys(self, subset: str | None) -> np.ndarray:
        """Return an order-preserving integer key for each bin in ``subset``, consistent across subsets."""
        bits = np.ascontiguousarray(self.cells[subset][0]).view(np.int64)
        return np.where(bits < 0, bits ^ _MAGNITUDE_MASK, bits) >> self.shift
