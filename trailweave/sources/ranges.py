"""Size-bounded range partitioning by ID or along a space-filling curve.

Each row has an integer *position*, and the table's *boundaries* (``cuts``) divide the positions
into ranges. Boundaries are derived from written data: an oversized range is split at measured
quantiles, and small adjacent ranges are merged when an update has rewritten both. As a result,
the number of rows rewritten per edit does not grow with the table.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import literals, aliased_columns, struct
from trailweave.settings import MAX_PARTITIONS, PARTITION_BYTES

# Partition column holding the start position of a row's range.
RANGE_COLUMN = "range_start"
BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")

# New ranges are filled to this fraction of the size limit to leave room for growth.
FILL_FACTOR = 0.5
# A boundary may deviate from its quantile by this fraction of a range for better binary alignment.
_QUANTILE_TOLERANCE = 0.125
_SAMPLES_PER_RANGE = 64


class RangeOrder(NamedTuple):
    """SQL expressions for a row's position and the lowest position at which its range can start.

    If a table is also partitioned by zoom, each zoom has its own positions and ``floor``. With
    ``by_place``, rows have a ``bbox``, and window queries use each range's bounding box for
    partition pruning.
    """

    position: str
    floor: str = f"{-(2**63)}L"
    by_place: bool = False

    def range_start(self, boundaries: Sequence[int]) -> str:
        if not boundaries:
            return self.floor
        boundary_expr = f"get({_array_literal(boundaries)}, {_bisect_right_expr(boundaries, self.position)} - 1)"
        return f"greatest({self.floor}, {boundary_expr})"


def start_of(partition: str) -> int:
    return int(partition.rpartition("=")[2])


def size_limit(spark: SparkSession, table_bytes: int, size_factor: float) -> int:
    """Return the split threshold in bytes, raised only as needed to cap the partition count."""
    min_bytes = table_bytes / FILL_FACTOR / MAX_PARTITIONS.of(spark)
    return math.ceil(max(PARTITION_BYTES.of(spark) * size_factor, min_bytes))


def boundaries_within(boundaries: Sequence[int], lower: str, upper: str) -> str:
    """Return a SQL array expression for the boundaries in the interval ``(lower, upper]``."""
    start_index = _bisect_right_expr(boundaries, lower)
    end_index = _bisect_right_expr(boundaries, upper)
    return (
        f"slice({_array_literal(boundaries)}, {start_index} + 1, {end_index} - {start_index})"
        if boundaries
        else "array()"
    )


def find_split_boundaries(
    df: DataFrame, order: RangeOrder, partition_sizes: Mapping[str, int], limit: int
) -> set[int]:
    """Find split boundaries for oversized partitions, given their rows and sizes in bytes.

    Sampling is weighted by row size and targets a fixed number of samples per output range.
    """
    range_counts = {
        start_of(name): math.ceil(size / limit / FILL_FACTOR)
        for name, size in partition_sizes.items()
    }
    weighted = df.selectExpr(
        RANGE_COLUMN, f"{order.position} AS position", f"{_row_size_expr(df)} AS weight"
    )
    sample_rate = (
        _SAMPLES_PER_RANGE
        * sum(range_counts.values())
        / weighted.groupBy().sum("weight").first()[0]
    )
    with_draws = weighted.selectExpr(
        "*", f"floor(weight * {sample_rate}D + rand(0)) AS draws"
    )
    sample = with_draws.where("draws > 0 AND position IS NOT NULL").groupBy(
        RANGE_COLUMN, "position"
    )
    range_starts, positions, draws = map(
        np.array, sample.sum("draws").toArrow().sort_by("position")
    )
    offsets = [*np.unique(range_starts, return_index=True)[1], None]
    return {
        boundary
        for start, end in pairwise(offsets)
        for boundary in quantile_boundaries(
            positions[start:end], draws[start:end], range_counts[range_starts[start]]
        )
    }


def quantile_boundaries(
    positions: np.ndarray, weights: np.ndarray, num_ranges: int
) -> set[int]:
    """Return boundaries that split ascending positions into ranges of roughly equal weight.

    Each boundary is the value near its quantile with the most trailing zero bits. On a Z-order
    curve, that is the edge of the largest nearby quadtree cell. A heavily skewed position gets
    its own range.
    """
    if num_ranges >= len(positions):
        return set(starmap(_most_aligned_value, pairwise(positions.tolist())))
    cumulative_weights, boundaries = np.cumsum(weights), set()
    quantile_bounds = (
        np.arange(1, num_ranges)[:, None] + [-_QUANTILE_TOLERANCE, _QUANTILE_TOLERANCE]
    ) / num_ranges
    for low, high in positions[
        cumulative_weights.searchsorted(quantile_bounds * cumulative_weights[-1])
    ].tolist():
        boundaries |= {_most_aligned_value(low, high)} if low < high else {low, low + 1}
    return {
        boundary for boundary in boundaries if positions[0] < boundary <= positions[-1]
    }


def find_mergeable_ranges(
    partition_sizes: Mapping[str, int], boundaries: Sequence[int], limit: int
) -> list[list[str]]:
    """Return groups of adjacent ranges whose combined size is at most ``limit * FILL_FACTOR``."""
    groups, group_bytes = [], math.inf
    for name in sorted(partition_sizes, key=start_of):
        group_bytes += partition_sizes[name]
        if group_bytes <= limit * FILL_FACTOR and _are_adjacent(
            groups[-1][-1], name, boundaries
        ):
            groups[-1].append(name)
        else:
            groups.append([name])
            group_bytes = partition_sizes[name]
    return [group for group in groups if len(group) > 1]


def compute_partition_bboxes(df: DataFrame, partition: str) -> dict[str, list[float]]:
    """Return the combined ``bbox`` for each value of a low-cardinality partition expression."""
    extent_columns = aliased_columns(
        **{edge: f"{edge[1:]}(bbox.{edge})" for edge in BBOX_FIELDS}
    )
    return {
        name: bbox
        for name, *bbox in df.groupBy(*aliased_columns(name=partition))
        .agg(*extent_columns)
        .collect()
    }


def range_bbox_expr(bboxes: Mapping[str, Sequence[float]]) -> str:
    """Return a SQL expression for the bounding box of a row's range.

    It references only the partition column, so filtering on it enables partition pruning.
    """
    names = sorted(bboxes, key=start_of)
    index_expr = f"{_bisect_right_expr(list(map(start_of, names)), RANGE_COLUMN)} - 1"
    edge_values = zip(BBOX_FIELDS, zip(*map(bboxes.get, names)))
    return struct(
        **{
            edge: f"{_array_literal(values, 'double')}[{index_expr}]"
            for edge, values in edge_values
        }
    )


def _are_adjacent(left: str, right: str, boundaries: Sequence[int]) -> bool:
    same_zoom = left.rpartition("=")[0] == right.rpartition("=")[0]
    return same_zoom and bisect_right(boundaries, start_of(left)) == bisect_left(
        boundaries, start_of(right)
    )


def _most_aligned_value(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    trailing_zeros = (low ^ high).bit_length() - 1
    return 0 if low < 0 <= high else high >> trailing_zeros << trailing_zeros


def _row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in 8-byte words."""
    size_exprs = [f"{len(df.columns)}D"]
    for column, dtype in df.dtypes:
        if dtype.startswith(("array", "map")):
            size_exprs.append(f"2 * greatest(size({column}), 0)")
        elif dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({column}), 0) / 8")
    return " + ".join(size_exprs)


def _bisect_right_expr(sorted_values: Sequence[int], value: str) -> str:
    """Return a SQL expression that counts the entries <= ``value`` using binary search."""
    steps = literals(
        1 << bit for bit in reversed(range(len(sorted_values).bit_length()))
    )
    step_expr = f"IF(get({_array_literal(sorted_values)}, below + step - 1) <= sought, below + step, below)"
    search_expr = f"aggregate(array({steps}), 0, (below, step) -> {step_expr})"
    return f"transform(array({value}), sought -> {search_expr})[0]"


def _array_literal(values: Iterable[float], element_type: str = "bigint") -> str:
    """Build a SQL array from one string, which parses much faster than a literal per element."""
    return f"CAST(split('{','.join(map(str, values))}', ',') AS array<{element_type}>)"
