"""Build and incrementally update a quadtree of size-bounded regions for each zoom of a layer.

Features are assigned to tiles by bounding box centre. A tile splits into quadrants if it has
multiple features and exceeds the vertex limit. The non-empty leaf tiles are the regions.

A tree is stored as one row per cell. A region stores its counts, its ``bbox`` and the
``release_no`` in which its features last changed. These are null for ``is_split`` cells, so an edit
updates its own region's row without rewriting every ancestor.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions import tiling
from trailweave.functions.geometry import box_centre
from trailweave.functions.sql import aliased_columns, struct
from trailweave.kernels.quadtree import AGGREGATIONS, sum_cells
from trailweave.operators.changes import to_change_images, drop_noop_changes
from trailweave.operators.joins import drop_keys, keep_keys
from trailweave.operators.refresh import Fetch
from trailweave.operators.windows import Window
from trailweave.sources.scratch import snapshot

MAX_REGION_ZOOM = 22
CELL_COLUMNS = ("zoom", "region_zoom", "tile_x", "tile_y")

_PARENT_COLUMNS = ("zoom", "region_zoom", "parent_x", "parent_y")


def build_regions(features: DataFrame, max_vertices: int, release_no: int) -> DataFrame:
    """Build the quadtree from ``zoom, geometry, bbox`` rows, shuffling only counts and boxes."""
    return _build_tree(_features_to_items(features, release_no), max_vertices)


def update_regions(
    fetch_cells: Fetch,
    fetch_features: Fetch,
    changes: DataFrame,
    max_vertices: int,
    release_no: int,
) -> DataFrame:
    """Return change images for the cells affected by feature inserts and deletes.

    ``fetch_cells`` reads the stored tree, and ``fetch_features`` reads the layer's unchanged
    features by ``zoom`` and ``bbox``. Only regions affected by ``changes`` are read. Sibling cells
    along the paths to those regions summarise their subtrees, which is enough to detect merges.
    """
    path_keys = _explode_to_cells(_features_to_items(changes, release_no)).select(
        *CELL_COLUMNS
    )
    # Most tiles on a feature's path are deeper than its region, so drop them before any shuffle.
    existing_keys = snapshot(fetch_cells(path_keys).select(*CELL_COLUMNS))
    visited_keys = snapshot(
        keep_keys(path_keys, existing_keys.key_set(*CELL_COLUMNS)).distinct()
    )
    child_keys = visited_keys.frame.selectExpr(
        "*", "explode(sequence(0, 3)) AS n"
    ).selectExpr(
        "zoom",
        "region_zoom + 1",
        "2 * tile_x + (n & 1)",
        "2 * tile_y + shiftright(n, 1)",
    )
    lookup_keys = snapshot(
        visited_keys.frame.where("region_zoom = 0").union(child_keys)
    )
    stored_cells = snapshot(
        keep_keys(fetch_cells(lookup_keys), lookup_keys.key_set(*CELL_COLUMNS))
    )
    siblings = drop_keys(stored_cells.frame, visited_keys.key_set(*CELL_COLUMNS))
    affected_regions = snapshot(
        keep_keys(
            stored_cells.frame.where("NOT is_split"),
            visited_keys.key_set(*CELL_COLUMNS),
        )
    )

    nearby = _features_to_items(fetch_features(affected_regions.frame), release_no)
    unchanged = keep_keys(
        _explode_to_cells(nearby), affected_regions.key_set(*CELL_COLUMNS)
    ).select(*nearby.columns)
    added = _features_to_items(changes.where("NOT is_old"), release_no)
    items = snapshot(
        unchanged.union(added).union(_cells_to_items(siblings, max_vertices))
    ).frame
    return drop_noop_changes(
        to_change_images(stored_cells.frame, _build_tree(items, max_vertices)),
        CELL_COLUMNS,
    )


def get_region_statuses(cells: DataFrame, change_images: DataFrame) -> DataFrame:
    """Return current and newly dropped regions with their change status from the last update."""
    current = cells.selectExpr("*", "boolean(NULL) AS is_old")
    status = """CASE WHEN count(is_old) = 0 THEN 'kept' WHEN count(is_old) = 2 THEN 'rewritten'
        WHEN bool_or(is_old) THEN 'dropped' ELSE 'created' END"""
    current_value = "max({}) FILTER (WHERE is_old IS NULL)".format
    counts = {
        column: f"coalesce({current_value(column)}, 0)"
        for column in ("feature_count", "vertex_count")
    }
    bbox = {field: current_value(f"bbox.{field}") for field in Window._fields}
    regions = (
        current.unionByName(change_images).where("NOT is_split").groupBy(*CELL_COLUMNS)
    )
    return regions.agg(*aliased_columns(status=status, **counts, **bbox))


def _features_to_items(features: DataFrame, release_no: int) -> DataFrame:
    x, y = box_centre("bbox")
    return features.selectExpr(
        "zoom",
        f"{tiling.tile_x(x, MAX_REGION_ZOOM)} AS x",
        f"{tiling.tile_y(y, MAX_REGION_ZOOM)} AS y",
        f"{MAX_REGION_ZOOM} AS depth",
        "1L AS feature_count",
        "bigint(size(geometry)) AS vertex_count",
        f"{release_no}L AS release_no",
        "bbox.*",
    )


def _cells_to_items(cells: DataFrame, max_vertices: int) -> DataFrame:
    """Convert stored cells to items. Split cells only need placeholder counts above the limit."""
    return cells.selectExpr(
        "zoom",
        *(f"shiftleft(tile_{axis}, {MAX_REGION_ZOOM} - region_zoom)" for axis in "xy"),
        "region_zoom",
        "coalesce(feature_count, 2)",
        f"coalesce(vertex_count, {max_vertices + 1})",
        "coalesce(release_no, 0)",
        *(f"coalesce(bbox.{field}, 0)" for field in Window._fields),
    )


def _explode_to_cells(items: DataFrame) -> DataFrame:
    """Explode each item into one row per containing tile, from the root to the item's depth."""
    tile_exprs = (
        f"shiftright({axis}, depth - region_zoom) AS tile_{axis}" for axis in "xy"
    )
    per_zoom = items.selectExpr("*", "explode(sequence(0, depth)) AS region_zoom")
    return per_zoom.selectExpr("*", *tile_exprs)


def _build_tree(items: DataFrame, max_vertices: int) -> DataFrame:
    sort_keys = [F.col("zoom"), F.expr(tiling.interleave("x", "y"))]
    measures_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in items.select(*AGGREGATIONS).dtypes
    )
    partial_totals = (
        # Pre-aggregate co-located features to avoid skewed range partitions.
        _aggregate_totals(items, "zoom", "x", "y", "depth")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(sum_cells, max_vertices=max_vertices, deepest=MAX_REGION_ZOOM),
            f"{' int, '.join(CELL_COLUMNS)} int, {measures_schema}",
        )
        .selectExpr(
            "*", *(f"shiftright(tile_{axis}, 1) AS parent_{axis}" for axis in "xy")
        )
    )
    parent_window = f"OVER (PARTITION BY {', '.join(_PARENT_COLUMNS)})"
    should_split = f"{{}} > 1 AND {{}} > {max_vertices}".format
    parent_is_split = should_split(
        f"sum(feature_count) {parent_window}", f"sum(vertex_count) {parent_window}"
    )
    cells = _aggregate_totals(
        partial_totals.repartition(*_PARENT_COLUMNS),
        *_PARENT_COLUMNS,
        "tile_x",
        "tile_y",
    ).selectExpr(
        "*",
        f"{struct(*Window._fields)} AS bbox",
        f"region_zoom = 0 OR {parent_is_split} AS is_in_tree",
        f"region_zoom < {MAX_REGION_ZOOM} AND {should_split('feature_count', 'vertex_count')} is_split",
    )
    region_columns = ("feature_count", "vertex_count", "bbox", "release_no")
    return cells.where("is_in_tree").selectExpr(
        *CELL_COLUMNS,
        "is_split",
        *(f"IF(is_split, NULL, {column}) AS {column}" for column in region_columns),
    )


def _aggregate_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *aliased_columns(
            **{
                column: f"{agg_func}({column})"
                for column, agg_func in AGGREGATIONS.items()
            }
        )
    )
