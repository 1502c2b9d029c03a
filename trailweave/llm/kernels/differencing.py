"""Multiway number partitioning with the Karmarkar-Karp largest differencing method."""

import heapq
from itertools import count

import numpy as np
import pyarrow as pa

PLACEMENT_SCHEMA = pa.schema(
    {"group": pa.binary(), "size": pa.int64(), "shard": pa.int32()}
)


def place_block(block: pa.Table, loads: list[int], pass_bytes: int) -> pa.Table:
    """Assign a shard to each group in one block of a placement pass totalling ``pass_bytes``.

    Each block balances a proportional share of the existing ``loads``, so the blocks together
    balance the full load.
    """
    block = block.sort_by("group")
    sizes = block["size"].to_pylist()
    block_bytes = sum(sizes)
    shards = balance_loads(sizes, [load * block_bytes // pass_bytes for load in loads])
    return pa.table([block["group"], block["size"], shards], PLACEMENT_SCHEMA)


def balance_loads(sizes: list[int], loads: list[int]) -> np.ndarray:
    """Assign items to subsets with ``partition_by_differencing``, handling skew first.

    A subset is excluded if its existing load, alone or with a single item, reaches the mean load.
    Otherwise its spread would stay the largest throughout and reduce differencing to a greedy rule.
    """
    subsets = sorted(range(len(loads)), key=loads.__getitem__)
    items = sorted(range(len(sizes)), key=sizes.__getitem__)
    assignments = np.empty(len(sizes), np.int32)
    total = sum(sizes) + sum(loads)
    while items and len(subsets) > 1:
        if loads[subsets[-1]] * len(subsets) >= total:
            total -= loads[subsets.pop()]
        elif (new_load := loads[subsets[0]] + sizes[items[-1]]) * len(subsets) >= total:
            assignments[items.pop()] = subsets.pop(0)
            total -= new_load
        else:
            break
    subset_idx = partition_by_differencing(
        [sizes[item] for item in items], [loads[subset] for subset in subsets]
    )
    assignments[items] = np.array(subsets)[subset_idx]
    return assignments


def partition_by_differencing(sizes: list[int], loads: list[int]) -> np.ndarray:
    """Return a subset index per item so that totals, starting from ``loads``, are nearly equal.

    Each item starts as its own partial partition, and the initial loads form one more. The two with
    the largest spread are merged, pairing the largest subset of one with the smallest of the other,
    until one remains. A partial partition stores only its non-empty subsets, each as a sum and a
    union-find root; roots below ``len(loads)`` identify the final subsets.
    """
    num_subsets, tiebreaker = len(loads), count()
    parents = list(range(num_subsets + len(sizes)))

    def to_heap_entry(partition: list[tuple[int, int]]) -> tuple:
        partition.sort(reverse=True)
        min_sum = partition[-1][0] if len(partition) == num_subsets else 0
        return min_sum - partition[0][0], next(tiebreaker), partition

    heap = [
        to_heap_entry([(size, item)])
        for item, size in enumerate(sizes, start=num_subsets)
    ]
    heap.append(to_heap_entry([(load, subset) for subset, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        left_only = num_subsets - len(right)
        right_only = num_subsets - len(left)
        merged = left[:left_only] + right[:right_only]
        for (left_sum, left_root), (right_sum, right_root) in zip(
            left[left_only:], reversed(right)
        ):
            parents[max(left_root, right_root)] = min(left_root, right_root)
            merged.append((left_sum + right_sum, min(left_root, right_root)))
        heapq.heappush(heap, to_heap_entry(merged))
    for item, parent in enumerate(parents):
        parents[item] = parents[parent]
    return np.array(parents[num_subsets:], np.int32)
