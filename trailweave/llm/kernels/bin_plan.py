"""Bin packing over a length histogram: pair up large items, then place small ones by best fit.

Items of equal length are interchangeable, as are bins with the same contents. Operating on counts
produces the same packing as placing items individually, with time and memory that depend only on
the bin capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """``count`` consecutive bins starting at ``first``, each with remaining capacity ``gap``."""

    gap: int
    first: int
    count: int


class PlacementRun(NamedTuple):
    """Equal-length items from ``first_rank`` on, placed in consecutive bins, ``per_bin`` each."""

    length: int
    first_rank: int
    first_bin: int
    per_bin: int
    offset: int


class BinPlan:
    """Maps each item to a bin and offset, keyed by its length and its rank within that length."""

    def __init__(self, histogram: dict[int, int], capacity: int):
        self.capacity, self.bin_count = capacity, 0
        self._histogram = histogram
        self._placed = Counter()
        self._open: list[BinGroup] = []
        self._runs: list[PlacementRun] = []
        lengths = sorted(histogram)
        num_small = bisect_right(lengths, capacity // 3)
        self._match(lengths[num_small:])
        for length in reversed(lengths[:num_small]):
            self._best_fit(length)

        self._first_item = np.cumsum(
            [0, *(histogram.get(size, 0) for size in range(capacity))]
        )
        self._table = PlacementRun(
            *np.array(sorted(self._runs), np.int64)
            .reshape(-1, len(PlacementRun._fields))
            .T
        )

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self._first_item[self._table.length] + self._table.first_rank
        run_idx = (
            np.searchsorted(starts, self._first_item[lengths] + ranks, "right") - 1
        )
        run = PlacementRun(*(column[run_idx] for column in self._table))
        bin_idx, rank_in_bin = np.divmod(ranks - run.first_rank, run.per_bin)
        return run.first_bin + bin_idx, run.offset + rank_in_bin * lengths

    def _match(self, lengths: list[int]) -> None:
        """Repeatedly pair the largest remaining item with the largest item that fits alongside it.

        A bin can hold at most two large items.
        """
        while lengths:
            length = lengths[-1]
            num_fitting = bisect_right(lengths, self.capacity - length)
            partner = lengths[num_fitting - 1] if num_fitting else None
            if partner == length and self._left(length) == 1:
                partner = lengths[-2] if num_fitting > 1 else None
            if partner is None:
                bins = self._put(self._new_bins(self._left(length)), length, 1)
            elif partner == length:
                bins = self._put(self._new_bins(self._left(length) // 2), length, 2)
            else:
                bins = self._new_bins(min(self._left(length), self._left(partner)))
                bins = self._put(self._put(bins, length, 1), partner, 1)
            insort(self._open, bins)
            for placed_length in {length, partner} - {None}:
                if not self._left(placed_length):
                    del lengths[bisect_left(lengths, placed_length)]

    def _best_fit(self, length: int) -> None:
        """Place all remaining items of the given length by best fit.

        Items are placed in bulk because a bin remains the best fit until it cannot hold another.
        """
        while remaining := self._left(length):
            best_idx = bisect_left(self._open, (length,))
            if best_idx < len(self._open):
                gap, first, count = self._open.pop(best_idx)
            else:
                gap, first, count = self._new_bins(
                    max(1, remaining // (self.capacity // length))
                )
            per_bin = min(remaining, gap // length)
            num_filled = min(count, remaining // per_bin)
            insort(
                self._open, self._put(BinGroup(gap, first, num_filled), length, per_bin)
            )
            if num_filled < count:
                insort(
                    self._open, BinGroup(gap, first + num_filled, count - num_filled)
                )

    def _left(self, length: int) -> int:
        return self._histogram[length] - self._placed[length]

    def _new_bins(self, count: int) -> BinGroup:
        self.bin_count += count
        return BinGroup(self.capacity, self.bin_count - count, count)

    def _put(self, bins: BinGroup, length: int, per_bin: int) -> BinGroup:
        offset = self.capacity - bins.gap
        self._runs.append(
            PlacementRun(length, self._placed[length], bins.first, per_bin, offset)
        )
        self._placed[length] += bins.count * per_bin
        return bins._replace(gap=bins.gap - length * per_bin)
