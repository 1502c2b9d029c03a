"""Merge connected ways with equal fields into maximal lines.

A group of equal fields can span a continent (all unnamed local routes form one), so groups are
never collected into one task. An aggregation over way endpoints finds the joints. The ways are then
spatially partitioned into blocks, each block is merged locally, and only the pieces that cross a
block boundary enter the next pass. Two or three passes finish the largest maps, regardless of
chain length.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.geometry import end_points, first_vertex, last_vertex
from trailweave.functions.sql import aliased_columns, struct
from trailweave.functions.tiling import z_order
from trailweave.kernels.chains import place_block, stitch_block
from trailweave.operators.blocks import (
    count_blocks,
    partition_by_range,
    partition_by_weighted_range,
)
from trailweave.sources.schemas import to_ddl
from trailweave.sources.scratch import Snapshot, snapshot, snapshot_to_parquet

# When sizing blocks, a piece counts as one row, plus one for every eight vertices.
_WEIGHT = "1 + coalesce(size(geometry), 0) div 8"
_IS_OPEN = "coalesce(joints[0], joints[1]) IS NOT NULL"
_PLACEMENT_SCHEMA = "is_ring boolean, piece_id bigint, piece_steps bigint, start bigint, is_reversed boolean"


def snapshot_ways(ways: DataFrame) -> Snapshot:
    """Materialise ways and record their total weight, for callers that reuse them beyond merging."""
    return snapshot(ways, weight=f"coalesce(sum({_WEIGHT}), 0)")


def merge_lines(
    ways: DataFrame | Snapshot,
    group_keys: Sequence[str],
    directed: bool = False,
    stops: DataFrame | None = None,
) -> DataFrame:
    """Merge valid ways ``osm_id, geometry`` wherever exactly two endpoints of the same group meet.

    Returns ``line_id, way_ids, geometry``, the ``group_keys`` columns and ``is_ring``. A line takes
    its id and direction from the way with the lowest id, and a ring starts at that way's first
    vertex. With ``directed``, no way is reversed, so a last vertex connects only to a first one. No
    line continues through ``stops``, given as the ``group_keys`` columns and ``point``.
    """
    ways = ways if isinstance(ways, Snapshot) else snapshot_ways(ways)
    pieces = ways.frame.join(
        _find_joints(ways.frame, group_keys, directed, stops), "osm_id", "left"
    ).selectExpr(
        "osm_id AS line_id",
        "array(osm_id) AS way_ids",
        "geometry",
        f"{struct(*group_keys)} AS fields",
        "array(head_joint, tail_joint) AS joints",
        "0 AS anchor",
        "false AS is_ring",
    )
    chains = _merge_pieces(pieces, ways.rows, ways.measures["weight"])
    return chains.selectExpr(
        "line_id",
        f"{_rotate_ring('way_ids', 'int(array_position(way_ids, line_id)) - 1', 0)} AS way_ids",
        f"{_rotate_ring('geometry', 'anchor', 1)} AS geometry",
        "fields.*",
        "is_ring",
    )


def compute_way_placements(
    ways: Snapshot, group_keys: Sequence[str], stops: DataFrame | None = None
) -> DataFrame:
    """Compute where ``merge_lines`` would place each way, using only the ways' endpoints.

    Returns ``osm_id, line_id``, the line's segment count ``steps``, the way's ``start`` offset in
    segments, whether it ``is_reversed`` and whether the line ``is_ring``. The ways must have no
    repeated vertices. Each pass records the placement of its pieces within the merged chains, and
    these placements are then composed in reverse pass order.
    """
    pieces = ways.frame.join(
        _find_joints(ways.frame, group_keys, False, stops), "osm_id", "left"
    ).selectExpr(
        "osm_id AS line_id",
        f"{end_points('geometry')} AS geometry",
        "array(head_joint, tail_joint) AS joints",
        "size(geometry) - 1L AS steps",
        "0L AS anchor",
    )
    passes, row_count = [], ways.rows
    while row_count or not passes:
        num_blocks = count_blocks(
            pieces.sparkSession, row_count, use_all_cores=not passes
        )
        partitioned = partition_by_range(pieces, num_blocks, *_block_order(len(passes)))
        needs_next_pass = f"piece_id = line_id AND {_IS_OPEN}"
        placements = snapshot_to_parquet(
            partitioned.mapInArrow(
                place_block, f"{to_ddl(dict(pieces.dtypes))}, {_PLACEMENT_SCHEMA}"
            ),
            open=f"count_if({needs_next_pass})",
        )
        passes.append(placements.frame)
        pieces = placements.frame.where(needs_next_pass).select(*pieces.columns)
        row_count = placements.measures["open"]
    return reduce(_compose_placements, reversed(passes)).selectExpr(
        "piece_id AS osm_id",
        "line_id",
        "steps",
        "IF(is_ring, pmod(start - anchor, steps), start) AS start",
        "is_reversed",
        "is_ring",
    )


def _compose_placements(chains: DataFrame, pieces: DataFrame) -> DataFrame:
    """Compute each piece's placement in its final line from its chain's placement in later passes."""
    parent_chains = chains.selectExpr("piece_id AS line_id", "struct(*) AS chain")
    offset_in_chain = "IF(chain.is_reversed, steps - start - piece_steps, start)"
    line_columns = "line_id", "steps", "anchor", "is_ring"
    return pieces.join(parent_chains, "line_id", "left").selectExpr(
        *(f"coalesce(chain.{column}, {column}) AS {column}" for column in line_columns),
        "piece_id",
        "piece_steps",
        f"coalesce(chain.start, 0) + {offset_in_chain} AS start",
        "is_reversed != coalesce(chain.is_reversed, false) AS is_reversed",
    )


def _find_joints(
    ways: DataFrame, group_keys: Sequence[str], directed: bool, stops: DataFrame | None
) -> DataFrame:
    """Find each way's ``head_joint`` and ``tail_joint``, identified by the lower way id there."""
    endpoints = ways.selectExpr(
        *group_keys, "osm_id", f"posexplode({end_points('geometry')}) AS (side, point)"
    )
    if stops is not None:
        # A stop is an endpoint with a null osm_id: it raises the count there, preventing a merge.
        endpoints = endpoints.unionByName(stops, allowMissingColumns=True)
    joints = (
        endpoints.groupBy(*group_keys, "point.x", "point.y")
        .agg(
            *aliased_columns(
                ends="count(1)",
                low="min(osm_id)",
                high="max(osm_id)",
                low_side="min_by(side, osm_id)",
                high_side="max_by(side, osm_id)",
            )
        )
        .where(
            "ends = 2 AND low < high"
            + (" AND low_side != high_side" if directed else "")
        )
    )
    return (
        joints.selectExpr(
            "low", "stack(2, low, low_side, high, high_side) AS (osm_id, side)"
        )
        .groupBy("osm_id")
        .agg(
            *aliased_columns(
                head_joint="max(IF(side = 0, low, NULL))",
                tail_joint="max(IF(side = 1, low, NULL))",
            )
        )
    )


def _merge_pieces(pieces: DataFrame, row_count: int, total_weight: int) -> DataFrame:
    """Iteratively merge pieces in blocks of roughly equal weight until none has an open joint."""
    completed = []
    num_cores = pieces.sparkSession.sparkContext.defaultParallelism
    for pass_index in count():
        num_blocks = count_blocks(
            pieces.sparkSession, total_weight, use_all_cores=pass_index == 0
        )
        if num_blocks == 1:
            block = pieces.repartition(1).sortWithinPartitions(
                *map(F.expr, _block_order(pass_index))
            )
            chains = block.mapInArrow(stitch_block, pieces.schema)
            if pass_index:
                # Earlier passes leave the longest lines, so repartition to balance downstream work.
                chains = snapshot(chains.repartition(num_cores, "line_id")).frame
            completed.append(chains)
            break
        relative_weight = f"({_WEIGHT}) div {total_weight // row_count + 1}"
        chains = partition_by_weighted_range(
            pieces, num_blocks, relative_weight, *_block_order(pass_index)
        )
        chains = chains.mapInArrow(stitch_block, pieces.schema)
        merged = snapshot(
            chains,
            open=f"count_if({_IS_OPEN})",
            weight=f"sum(IF({_IS_OPEN}, {_WEIGHT}, 0))",
        )
        completed.append(merged.frame.where(f"NOT {_IS_OPEN}"))
        pieces = merged.frame.where(_IS_OPEN)
        row_count = merged.measures["open"]
        total_weight = merged.measures["weight"]
        if not row_count:
            break
    return reduce(DataFrame.union, reversed(completed))


def _block_order(seed: int) -> tuple[str, str]:
    """Return sort keys for one of a piece's open joints, chosen pseudo-randomly in each pass.

    Two pieces that choose the same joint always share a block, so even without any spatial
    locality a pass closes about a quarter of the joints.
    """
    use_head = f"joints[1] IS NULL OR (joints[0] IS NOT NULL AND xxhash64(line_id, {seed}) < 0)"
    point = f"IF({use_head}, {first_vertex('geometry')}, {last_vertex('geometry')})"
    joint = f"coalesce(IF({use_head}, joints[0], joints[1]), line_id)"
    return z_order(f"{point}.x", f"{point}.y"), joint


def _rotate_ring(array_expr: str, start: str, overlap: int) -> str:
    """Rotate a ring's array to begin at ``start``. ``overlap`` is 1 if it ends on its first entry."""
    tail = f"slice({array_expr}, {start} + 1, size({array_expr}))"
    return f"IF(is_ring, {tail} || slice({array_expr}, {1 + overlap}, {start}), {array_expr})"
