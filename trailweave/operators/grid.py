"""Spatial joins as equi-joins on the cells of the tile grid."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailweave.functions import tiling
from trailweave.functions.geometry import boxes_intersect, steps, undirected_segment
from trailweave.functions.sql import literals
from trailweave.operators.joins import spread_join

# A box is indexed at the finest of these zooms at which it is at most _CELLS_ACROSS cells wide.
_FINEST_ZOOM, _ZOOM_STEP, _CELLS_ACROSS = 16, 2, 4


def explode_segments(lines: DataFrame) -> DataFrame:
    """Explode a valid ``geometry`` into one row per undirected ``segment``, keeping duplicates."""
    passthrough_columns = [column for column in lines.columns if column != "geometry"]
    vertex_pairs = lines.selectExpr(
        *passthrough_columns, f"inline({steps('geometry')})"
    ).where("a != b")
    return vertex_pairs.selectExpr(
        *passthrough_columns, f"{undirected_segment('a', 'b')} AS segment"
    )


def cover_segments(
    segments: DataFrame, zoom: tiling.Zoom, margin: str = "0"
) -> DataFrame:
    """Explode each ``segment`` into one row per intersected tile, buffering tiles by ``margin``.

    Adds ``tile_x, tile_y`` and the fractions of the distance from a to b at which the segment
    ``enters`` and ``leaves`` the buffered tile. Tiles are enumerated column by column, so the row
    count of a long diagonal scales with its length rather than the area of its bounding box.
    """
    ax = "segment.a.x"
    ay = "segment.a.y"
    bx = "segment.b.x"
    by = "segment.b.y"

    def clip_to_strip(start: str, end: str, low: str, high: str) -> list[str]:
        """Clip the fractions to a strip. A parallel segment divides by zero and stays unclipped."""
        edges = (f"{low} - {margin}", f"{high} + {margin}")
        crossings = ", ".join(
            f"try_divide({edge} - {start}, {end} - {start})" for edge in edges
        )
        return [
            f"greatest(enters, least({crossings})) AS enters",
            f"least(leaves, greatest({crossings})) AS leaves",
        ]

    west = tiling.tile_x(f"least({ax}, {bx}) - {margin}", zoom)
    east = tiling.tile_x(f"greatest({ax}, {bx}) + {margin}", zoom)
    y_values = ", ".join(
        f"{ay} + {fraction} * ({by} - {ay})" for fraction in ("enters", "leaves")
    )
    north = tiling.tile_y(f"greatest({y_values}) + {margin}", zoom)
    south = tiling.tile_y(f"least({y_values}) - {margin}", zoom)
    x_clip_exprs = clip_to_strip(
        ax, bx, *(tiling.west_edge(x, zoom) for x in ("tile_x", "tile_x + 1"))
    )
    y_clip_exprs = clip_to_strip(
        ay, by, *(tiling.north_edge(y, zoom) for y in ("tile_y + 1", "tile_y"))
    )
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence({west}, {east})) AS tile_x",
            "0D AS enters",
            "1D AS leaves",
        )
        .selectExpr(*segments.columns, "tile_x", *x_clip_exprs)
        .selectExpr("*", f"explode(sequence({north}, {south})) AS tile_y")
        .selectExpr(*segments.columns, "tile_x", "tile_y", *y_clip_exprs)
    )


def locate_points(points: DataFrame, zoom: tiling.Zoom) -> DataFrame:
    """Add the ``tile_x, tile_y`` of the tile containing each ``point``."""
    tile_x = tiling.tile_x("point.x", zoom)
    tile_y = tiling.tile_y("point.y", zoom)
    return points.selectExpr("*", f"{tile_x} AS tile_x", f"{tile_y} AS tile_y")


def join_boxes(
    query_areas: DataFrame,
    features: DataFrame,
    on: Sequence[str] = (),
    scale: str = "0",
) -> DataFrame:
    """Join each ``area`` to every intersecting ``bbox`` with equal ``on`` keys, once per pair.

    Boxes range from metres to the whole world, so no single cell size suits them. Each box is
    indexed in the grid that fits its size, and a pair is matched in the grid of its larger box, in
    the cell containing the minimum corner of their intersection. A box is replicated only into
    coarser grids that the other side uses. These are determined per value of ``scale``, a
    low-cardinality integer column in ``on``.
    """
    sides = [
        query_areas.selectExpr("*", f"{_native_zoom_expr('area')} AS area_grid"),
        features.selectExpr("*", f"{_native_zoom_expr('bbox')} AS bbox_grid"),
    ]
    # Safe to collect: at most one row per side, scale and grid.
    used_grids = (
        sides[0]
        .selectExpr("'area' AS side", f"{scale} AS scale", "area_grid AS grid")
        .union(sides[1].selectExpr("'bbox'", scale, "bbox_grid"))
        .distinct()
        .collect()
    )

    def index_by_cell(df: DataFrame, bbox_column: str) -> DataFrame:
        grids_by_scale = defaultdict(list)
        for side, value, grid in sorted(used_grids):
            if side != bbox_column:
                grids_by_scale[value].append(grid)
        cases = " ".join(
            f"WHEN {value} THEN array({literals(grids)})"
            for value, grids in grids_by_scale.items()
        )
        other_grids = (
            f"CASE {scale} {cases} END" if cases else "CAST(NULL AS array<int>)"
        )
        return _explode_boxes_to_cells(df, bbox_column, other_grids)

    corner_x = tiling.tile_x("greatest(area.xmin, bbox.xmin)", "grid")
    corner_y = tiling.tile_y("greatest(area.ymin, bbox.ymin)", "grid")
    cell_keys = ["grid", "is_area_grid", "cell_x", "cell_y"]
    pairs = spread_join(
        index_by_cell(sides[0], "area"),
        index_by_cell(sides[1], "bbox"),
        [*on, *cell_keys],
        f"{boxes_intersect('area', 'bbox')} AND cell_x = {corner_x} AND cell_y = {corner_y}",
    )
    return pairs.drop(*cell_keys, "area_grid", "bbox_grid")


def _native_zoom_expr(bbox: str) -> str:
    extent = f"greatest({bbox}.xmax - {bbox}.xmin, {bbox}.ymax - {bbox}.ymin, 1D)"
    zoom = f"log2(greatest({_CELLS_ACROSS} * {tiling.tile_size(0)} / {extent}, 1D))"
    return f"least(int({zoom} / {_ZOOM_STEP}) * {_ZOOM_STEP}, {_FINEST_ZOOM})"


def _explode_boxes_to_cells(
    df: DataFrame, bbox_column: str, other_grids: str
) -> DataFrame:
    """Explode each box into one row per cell of its native grid and the other side's coarser grids.

    ``is_area_grid`` records which side the grid is native to, so that two replicated rows never
    match. When both native grids are equal, the area's is used.
    """
    is_area = bbox_column == "area"
    should_replicate = f"grid {'<' if is_area else '<='} {bbox_column}_grid"
    west, east, north, south = tiling.tile_bounds(bbox_column, "grid")
    return (
        df.selectExpr(
            "*",
            f"posexplode(array({bbox_column}_grid) || {other_grids}) AS (turn, grid)",
        )
        .where(f"turn = 0 OR {should_replicate}")
        .selectExpr(
            *df.columns,
            "grid",
            f"(turn = 0) = {is_area} AS is_area_grid",
            f"explode(sequence({west}, {east})) AS cell_x",
        )
        .selectExpr("*", f"explode(sequence({north}, {south})) AS cell_y")
    )
