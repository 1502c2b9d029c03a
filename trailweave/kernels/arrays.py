"""Flat NumPy views of the Arrow data that a task receives."""

from collections.abc import Iterable
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Target number of items (e.g. vertices) per chunk, for kernels that can split their input.
ITEMS_PER_CHUNK = 50_000


def concat_partition_batches(
    batches: Iterable[pa.RecordBatch],
) -> pa.RecordBatch | None:
    """Concatenate all batches of a bounded-size partition, or return None if it is empty."""
    non_empty = [batch for batch in batches if batch.num_rows]
    return pa.concat_batches(non_empty) if non_empty else None


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def get_chunk_slices(item_counts: np.ndarray) -> list[slice]:
    """Group rows into slices of about ``ITEMS_PER_CHUNK`` items, without splitting any row."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(item_counts)[:-1] // ITEMS_PER_CHUNK, prepend=-1)
    )
    return list(starmap(slice, pairwise([*starts.tolist(), len(item_counts)])))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, steps: np.ndarray | None = None
) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts``, ``counts`` and ``steps`` (default 1)."""
    local_offsets = np.arange(counts.sum()) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )
    if steps is not None:
        local_offsets *= np.repeat(steps, counts)
    return np.repeat(starts, counts) + local_offsets


def list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Lines(NamedTuple):
    """Non-empty lines in flat arrays: line i has the vertices ``offsets[i]:offsets[i + 1]``."""

    x: np.ndarray
    y: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ListArray) -> "Lines":
        x, y = (axis.to_numpy() for axis in column.flatten().flatten())
        return cls(x, y, counts_to_offsets(column.value_lengths().to_numpy()))

    def to_arrow(self) -> pa.ListArray:
        return list_array(
            self.offsets, pa.StructArray.from_arrays([self.x, self.y], ["x", "y"])
        )

    @property
    def first(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def last(self) -> np.ndarray:
        return self.offsets[1:] - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line index and start vertex index of each segment."""
        counts = np.maximum(self.sizes - 1, 0)
        return np.repeat(np.arange(len(counts)), counts), expand_ranges(
            self.first, counts
        )

    def keep_lines(self, mask: np.ndarray) -> "Lines":
        vertex_mask = np.repeat(mask, self.sizes)
        return Lines(
            self.x[vertex_mask],
            self.y[vertex_mask],
            counts_to_offsets(self.sizes[mask]),
        )

    def keep_vertices(self, mask: np.ndarray) -> "Lines":
        return Lines(self.x[mask], self.y[mask], counts_to_offsets(mask)[self.offsets])

    def without_repeats(self) -> "Lines":
        keep_mask = (self.x != np.roll(self.x, 1)) | (self.y != np.roll(self.y, 1))
        keep_mask[self.first] = True
        return self.keep_vertices(keep_mask)

    def lengths(self) -> np.ndarray:
        distances = np.sqrt(
            (self.x - np.roll(self.x, 1)) ** 2 + (self.y - np.roll(self.y, 1)) ** 2
        )
        distances[self.first] = 0
        return np.bincount(np.repeat(np.arange(len(self.sizes)), self.sizes), distances)
