"""Specs for all published tables, including their keys and partition layouts."""

from trailweave.functions.geometry import box_centre
from trailweave.functions.sql import struct
from trailweave.functions.tags import NODE, RELATION, WAY
from trailweave.functions.tiling import Z_ORDER_ZOOM, interleave, z_order
from trailweave.layers import FACILITY, ROUTE
from trailweave.operators.changes import ChangeFeed
from trailweave.operators.quadtree import CELL_COLUMNS
from trailweave.operators.tiles import TILE_COLUMNS
from trailweave.sources.ranges import RangeOrder
from trailweave.sources.schemas import MEMBER_KEY
from trailweave.sources.tables import TableSpec

# Whether a release's facility features use base map road geometry instead of highway geometry.
ON_ROADS = "facilities_on_roads"
# The number of segments per chunk in a release's chunked route layer.
CHUNK_STEPS = "chunk_steps"
# Whether a release's vector tiles were built from its own layers, and so are updated with them.
LIVE_VECTOR_TILES = "live_vector_tiles"
# Whether a release's tracks were built from its own relations and members, so diffs update them.
LIVE_TRACKS = "live_tracks"

# Offset that gives each zoom its own range of Z-order values.
_ZOOM_START = f"shiftleft(bigint(zoom), {2 * Z_ORDER_ZOOM})"


def _id_range_table(
    name: str, *key: str, column: str | None = None, share: float = 1
) -> TableSpec:
    """Define a table range-partitioned by ``column`` (default: ``key[0]``) for keyed updates."""
    column = column or key[0]
    return TableSpec(name, key, order=RangeOrder(column), sort_by=column, share=share)


def _daily_table(name: str, *key: str, time: str) -> TableSpec:
    return TableSpec(name, key, {"day": f"unix_date(date({time}))"})


def _spatial_table(name: str, *key: str) -> TableSpec:
    """Define a Z-ordered table, so window queries prune partitions and row groups by bbox."""
    z_index = z_order(*box_centre("bbox"))
    if "zoom" not in key:
        return TableSpec(
            name, key, order=RangeOrder(z_index, "0L", by_place=True), sort_by=z_index
        )
    order = RangeOrder(f"{_ZOOM_START} + {z_index}", _ZOOM_START, by_place=True)
    return TableSpec(name, key, {"zoom": "zoom"}, order, sort_by=z_index)


def _tile_table(name: str, *key: str) -> TableSpec:
    order = RangeOrder(f"{_ZOOM_START} + {interleave('tile_x', 'tile_y')}", _ZOOM_START)
    return TableSpec(
        name,
        (*key, *TILE_COLUMNS),
        {"zoom": "zoom"},
        order,
        sort_by=struct("tile_x", "tile_y"),
    )


def _quadtree_table(name: str) -> TableSpec:
    """Define a table of quadtree cells, range-partitioned by each cell's first Z-order value."""
    corner = (f"shiftleft(tile_{axis}, {Z_ORDER_ZOOM} - region_zoom)" for axis in "xy")
    return TableSpec(
        name, CELL_COLUMNS, order=RangeOrder(f"{_ZOOM_START} + {interleave(*corner)}")
    )


NODES = _id_range_table("osm_nodes", "id")
WAYS = _id_range_table("osm_ways", "id")
RELATIONS = _id_range_table("osm_relations", "id")
ELEMENT_TABLES = {NODE: NODES, WAY: WAYS, RELATION: RELATIONS}
NODE_USES = _id_range_table("node_uses", "node_id", "way_id", share=1 / 8)
REGIONAL_TABLES = {
    element_type: TableSpec(table.name, layout={"tile_x": "tile_x", "tile_y": "tile_y"})
    for element_type, table in ELEMENT_TABLES.items()
}

HIGHWAYS = _id_range_table("highways", "osm_id")
ROADS = _id_range_table("roads", "osm_id")
ROAD_DIGESTS = _id_range_table("road_digests", "block")
FACILITIES = _id_range_table("facilities", "osm_id", share=1 / 32)
FACILITY_LAYER = _spatial_table(
    "facility_layer", "osm_id", "xxhash64(highway, geometry) AS piece"
)
CYCLING_EDGES = TableSpec("cycling_edges")

MEMBERS = _id_range_table("route_members", *MEMBER_KEY, column="osm_id")
ROUTE_LINES = _spatial_table("route_lines", "line_id")
ROUTE_LAYER = _spatial_table("route_layer", "zoom", "line_id")
ROUTE_CHUNKS = _spatial_table("route_chunks", "zoom", "line_id", "chunk_no")
ROUTE_LINE_WAYS = _id_range_table("route_line_ways", "line_id", "osm_id")
ROUTE_TRACKS = _id_range_table("route_tracks", "relation_id", "track_no")

LAYER_TABLES = {ROUTE: ROUTE_LAYER, FACILITY: FACILITY_LAYER}
REGION_TABLES = {
    ROUTE: _quadtree_table("route_regions"),
    FACILITY: _quadtree_table("facility_regions"),
}
REWRITTEN_ROWS = "rewritten_rows"
TILESET_TABLES = {
    ROUTE: _tile_table("route_tileset"),
    FACILITY: _tile_table("facility_tileset"),
}
TILESET_DOCUMENT = "tileset"
ROUTE_TILE_INDEX = _tile_table("route_tile_index")
VECTOR_TILES = _tile_table("vector_tiles")
MANIFEST = _tile_table("manifest", "layer")
EXPIRED_TILES = TableSpec("expired_tiles")
REDRAWN_TILES = TableSpec(
    "redrawn_tiles", ("release_no",), {"release_no": "release_no"}
)
FEATURE_CHANGES = TableSpec(
    "feature_changes", ("release_no",), {"release_no": "release_no"}
)

# Quarantine tables: rejected rows, each with its rejection reason.
REJECTED_WAYS = TableSpec("rejected_ways")
UNLOCATED_MEMBERS = TableSpec("unlocated_members")
UNPLACED_ELEMENTS = TableSpec("unplaced_elements")
UNDRAWN_ROUTE_WAYS = TableSpec("undrawn_route_ways")
UNDRAWN_FACILITIES = TableSpec("undrawn_facilities")
REJECTED_REQUESTS = _id_range_table("rejected_requests", "request_id")

PREDICTIONS = TableSpec("predictions")
MODEL_QUALITY = TableSpec("model_quality")

CHANGED_WAYS = TableSpec(
    "changed_ways", ("batch_id", "osm_id"), {"batch_id": "batch_id"}
)
EDIT_ACTIVITY = _daily_table("edit_activity", "feed", "hour_start", time="hour_start")
TILE_DEMAND = _daily_table(
    "tile_demand", "hour_start", "layer", *TILE_COLUMNS, time="hour_start"
)
STALE_REQUESTS = _id_range_table("stale_requests", "request_id", "seq")


def applied_edits(feed: ChangeFeed) -> TableSpec:
    """Define the table tracking the highest applied ``seq`` per key, including deleted keys."""
    return _id_range_table(
        f"applied_{feed.name}", *feed.key, column="id" if "id" in feed.key else "osm_id"
    )


def rejected_edits(feed: ChangeFeed) -> TableSpec:
    return _daily_table(f"rejected_{feed.name}", "seq", time="received_at")
