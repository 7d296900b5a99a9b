"""Convert Arrow batches of sparse series into small dense matrices."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CELLS_PER_BLOCK = 16_384


class Block(NamedTuple):
    """A dense matrix of similar-length series, one per row.

    `seen` is the observation mask: 1 through a row's last month and 0 for padding.
    """

    counts: np.ndarray
    seen: np.ndarray

    @property
    def months(self) -> np.ndarray:
        """The 1-based month of each matrix column, as a column vector."""
        return np.arange(1.0, self.counts.shape[1] + 1)[:, None]

    def through(self, month: int) -> "Block":
        """Return the block truncated to the months up to and including `month`."""
        return Block(self.counts[:, :month], self.seen[:, :month])

    def take(self, rows: np.ndarray) -> "Block":
        """Select rows by index. Indices may repeat."""
        return Block(self.counts[rows], self.seen[rows])


def flatten_map_entries(
    counts: pa.MapArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a map column into parallel arrays of row index, month and count."""
    offsets = counts.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    rows = np.repeat(np.arange(len(counts)), np.diff(offsets))
    return (
        rows,
        counts.keys.to_numpy()[entry_slice],
        counts.items.to_numpy()[entry_slice],
    )


def iter_dense_blocks(
    counts: pa.MapArray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, Block]]:
    """Split a batch into dense blocks, yielding each with its row indices in the batch.

    Series are bucketed by length in powers of two, so a long series does not force padding on
    short ones.
    """
    length_buckets = np.ceil(np.log2(np.maximum(lengths, 8))).astype(int)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        rows_per_block = max(1, _CELLS_PER_BLOCK >> bucket)
        for indices in np.split(
            bucket_indices, range(rows_per_block, len(bucket_indices), rows_per_block)
        ):
            block_lengths = lengths[indices]
            observed_mask = np.arange(block_lengths.max()) < block_lengths[:, None]
            row, month, count = flatten_map_entries(counts.take(indices))
            in_range = month <= block_lengths[row]
            dense = np.zeros(observed_mask.shape)
            dense[row[in_range], month[in_range] - 1] = count[in_range]
            yield indices, Block(dense, observed_mask.astype(float))


def weighted_month_sums(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum weights[row, t] * values[row, t, k] over t. A single `values` matrix is broadcast."""
    if len(values) == 1:
        return weights @ values[0]
    return np.matmul(weights[:, None, :], values)[:, 0]
