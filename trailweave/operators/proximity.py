"""Spatial joins for endpoint gaps, crossings, parallel paths and the nearest way to a sign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailweave.functions import geometry
from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.operators.grid import cover_segments, explode_segments, locate_points
from trailweave.operators.joins import materialize_and_join, spread_join
from trailweave.operators.shapes import distinct_shapes, map_shapes_to_lines
from trailweave.session import run_concurrently
from trailweave.sources.scratch import snapshot

# Distances that differ by no more than this count as equal.
TIE_TOLERANCE = 1e-6

# Segments are joined on grid cells about 150 units wide, a few times the typical segment length.
_CELL_ZOOM = 18
_CELL_COLUMNS = ("tile_x", "tile_y")
# Added to every search radius so that rounding errors cannot drop a match at a cell boundary.
_RADIUS_MARGIN = 1e-3

# The search tree for nearest ways: each cell has up to 16 by 16 children.
_TREE_STEP = 4
_TREE_ZOOMS = (4, 8, 12, 16)


def find_endpoint_gaps(
    lines: DataFrame, group_keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Pair dangling endpoints of different lines in the same group within ``max_distance``."""
    endpoints_expr = f"posexplode({geometry.end_points('geometry')}) AS (side, point)"
    dangling_endpoints = snapshot(
        lines.selectExpr("line_id", f"{struct(*group_keys)} AS fields", endpoints_expr)
        .groupBy("fields", "point")
        .agg(
            *aliased_columns(ends="count(1)", line_id="min(line_id)", side="min(side)")
        )
        .where("ends = 1")
        .selectExpr(
            "fields", "point", "line_id", "IF(side = 0, 'start', 'end') AS side"
        )
    ).frame
    endpoint_segments = dangling_endpoints.selectExpr(
        "fields",
        "line_id AS line_b",
        "side AS end_b",
        "struct(point AS a, point AS b) AS segment",
    )
    distance = geometry.distance("point", "segment.a")
    pairs = spread_join(
        locate_points(dangling_endpoints, _CELL_ZOOM),
        _explode_to_nearby_cells(endpoint_segments, max_distance),
        ["fields", *_CELL_COLUMNS],
        f"line_id < line_b AND {distance} <= {literal(max_distance)}",
    )
    return pairs.selectExpr(
        "line_id AS line_a",
        "side AS end_a",
        "line_b",
        "end_b",
        f"{distance} AS distance",
    )


def count_crossings(ways: DataFrame, roads: DataFrame) -> DataFrame:
    """Count distinct pairs of crossing segments, returning ``osm_id, road_id, crossing_count``."""
    way_shapes, way_ids_by_shape, road_shapes, road_ids_by_shape = _deduplicate_shapes(
        ways, roads
    )
    road_cells = _explode_to_nearby_cells(explode_segments(road_shapes), 0)
    crossings = spread_join(
        _explode_to_nearby_cells(explode_segments(way_shapes), 0),
        road_cells.withColumnRenamed("segment", "road_segment"),
        _CELL_COLUMNS,
        geometry.segments_cross("segment", "road_segment"),
    )
    crossing_columns = ("shape", "segment", "road_shape", "road_segment")
    per_shape = (
        materialize_and_join(
            crossings.select(*crossing_columns), road_ids_by_shape, ["road_shape"]
        )
        .groupBy("shape", "road_id")
        .agg(*aliased_columns(crossing_count="count(DISTINCT segment, road_segment)"))
    )
    per_way = materialize_and_join(way_ids_by_shape, per_shape, ["shape"]).where(
        "osm_id != road_id"
    )
    return per_way.select("osm_id", "road_id", "crossing_count")


def match_parallel(paths: DataFrame, roads: DataFrame, max_offset: float) -> DataFrame:
    """Match each path to the road with the smallest offset.

    Returns ``osm_id, road_id, road_offset``. The offset is the maximum distance from a path vertex
    to the road, treating all rows of a road as one geometry. Paths with no road within
    ``max_offset`` are omitted.
    """
    path_shapes, path_ids_by_shape, road_shapes, road_ids_by_shape = (
        _deduplicate_shapes(paths, roads)
    )
    vertices = path_shapes.selectExpr(
        "shape",
        "size(geometry) AS vertex_count",
        "posexplode(geometry) AS (vertex, point)",
    )
    distance = geometry.point_segment_distance("point", "segment")
    nearby_pairs = spread_join(
        locate_points(vertices, _CELL_ZOOM),
        _explode_to_nearby_cells(explode_segments(road_shapes), max_offset),
        _CELL_COLUMNS,
        f"{distance} <= {literal(max_offset)}",
    )
    # Break ties by lowest road id, keeping the top two in case the first is the path itself.
    rank_expr = (
        "row_number() OVER (PARTITION BY shape, distance ORDER BY road_id) AS place"
    )
    nearby_pairs = nearby_pairs.selectExpr(
        "shape", "vertex_count", "vertex", "road_shape", f"{distance} distance"
    )
    offsets = (
        materialize_and_join(nearby_pairs, road_ids_by_shape, ["road_shape"])
        .groupBy("shape", "vertex_count", "road_id", "vertex")
        .agg(*aliased_columns(distance="min(distance)"))
        .groupBy("shape", "road_id")
        .agg(
            *aliased_columns(
                distance="max(distance)", is_whole="count(1) = max(vertex_count)"
            )
        )
        .where("is_whole")
        .selectExpr("*", rank_expr)
        .where("place <= 2")
    )
    candidates = materialize_and_join(path_ids_by_shape, offsets, ["shape"]).where(
        "osm_id != road_id"
    )
    return _select_nearest(candidates, ["osm_id"], "road_id").selectExpr(
        "osm_id",
        "road_id",
        f"IF(distance < {literal(TIE_TOLERANCE)}, 0, distance) AS road_offset",
    )


def find_nearest_ways(points: DataFrame, ways: DataFrame, within: str) -> DataFrame:
    """Return ``way_id, distance`` of the group's nearest way for each distinct ``within, point``.

    The search radius is unbounded and groups may be very large, so ways are indexed in a bounding
    box tree that all points traverse level by level. Cells whose box is farther than the nearest
    vertex seen are pruned, leaving only a few candidate ways per point at the leaves.
    """
    leaves = snapshot(
        locate_points(
            map_shapes_to_lines(ways, within, "osm_id", "geometry")
            .groupBy(within, "shape")
            .agg(*aliased_columns(way_id="min(osm_id)", geometry="any_value(geometry)"))
            .selectExpr(
                "*",
                f"{geometry.bounding_box('geometry')} AS bbox",
                "geometry[0] AS point",
            ),
            _TREE_ZOOMS[-1],
        ).withColumnRenamed("point", "witness")
    ).frame
    tree = snapshot(_summarise_cells(leaves, within)).frame

    frontier = points.selectExpr(
        within, "point", "0 AS tile_x", "0 AS tile_y"
    ).distinct()
    upper_bound = f"min({geometry.distance('point', 'witness')}) OVER (PARTITION BY {within}, point)"
    may_be_nearest = f"{geometry.point_box_distance('point', 'bbox')} <= bound + {literal(_RADIUS_MARGIN)}"
    for zoom in _TREE_ZOOMS:
        frontier = (
            frontier.selectExpr(
                within, "point", "tile_x AS parent_x", "tile_y AS parent_y"
            )
            .join(tree.where(f"zoom = {zoom}"), [within, "parent_x", "parent_y"])
            .selectExpr("*", f"{upper_bound} AS bound")
            .where(may_be_nearest)
        )
    frontier = snapshot(frontier.select(within, "point", *_CELL_COLUMNS, "bound")).frame
    candidates = spread_join(frontier, leaves, [within, *_CELL_COLUMNS], may_be_nearest)
    segments = explode_segments(
        candidates.select(within, "point", "way_id", "geometry")
    )
    distance = geometry.point_segment_distance("point", "segment")
    per_way = segments.groupBy(within, "point", "way_id").agg(
        *aliased_columns(distance=f"min({distance})")
    )
    return _select_nearest(per_way, [within, "point"], "way_id")


def _summarise_cells(leaves: DataFrame, within: str) -> DataFrame:
    """Compute a bounding box and a representative vertex (``witness``) per group and tree cell."""
    shift = f"{_TREE_ZOOMS[-1]} - zoom"
    bbox_aggs = {"xmin": "min", "ymin": "min", "xmax": "max", "ymax": "max"}
    bbox = struct(
        **{field: f"{agg_func}(bbox.{field})" for field, agg_func in bbox_aggs.items()}
    )
    return (
        leaves.selectExpr("*", f"explode(array{_TREE_ZOOMS}) AS zoom")
        .groupBy(
            within,
            "zoom",
            *aliased_columns(
                **{axis: f"shiftright({axis}, {shift})" for axis in _CELL_COLUMNS}
            ),
        )
        .agg(*aliased_columns(bbox=bbox, witness="min(witness)"))
        .selectExpr(
            "*",
            f"shiftright(tile_x, {_TREE_STEP}) AS parent_x",
            f"shiftright(tile_y, {_TREE_STEP}) AS parent_y",
        )
    )


def _deduplicate_shapes(ways: DataFrame, roads: DataFrame) -> list[DataFrame]:
    """Return the distinct way shapes and their shape-to-id mapping, then the same for roads."""
    way_shapes, road_shapes = run_concurrently(
        ways.sparkSession,
        lambda: snapshot(distinct_shapes(ways)).frame,
        lambda: snapshot(distinct_shapes(roads)).frame,
    )
    return [
        way_shapes,
        map_shapes_to_lines(ways, "osm_id").distinct(),
        road_shapes.toDF("road_shape", "geometry"),
        map_shapes_to_lines(roads, "osm_id").distinct().toDF("road_shape", "road_id"),
    ]


def _explode_to_nearby_cells(segments: DataFrame, radius: float) -> DataFrame:
    return cover_segments(segments, _CELL_ZOOM, literal(radius + _RADIUS_MARGIN)).drop(
        "enters", "leaves"
    )


def _select_nearest(
    candidates: DataFrame, group_keys: Sequence[str], id_column: str
) -> DataFrame:
    """Select the candidate with the minimum ``distance`` per group, breaking ties by lowest id."""
    min_distance = (
        f"min(distance) OVER (PARTITION BY {', '.join(group_keys)}) AS least_distance"
    )
    tied = candidates.selectExpr("*", min_distance).where(
        f"distance <= least_distance + {literal(TIE_TOLERANCE)}"
    )
    aggregations = {id_column: f"min({id_column})", "distance": "min(distance)"}
    return tied.groupBy(*group_keys).agg(*aliased_columns(**aggregations))
