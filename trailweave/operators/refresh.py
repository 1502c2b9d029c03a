"""Incrementally update the imported tables and merged lines, recomputing only affected rows.

Updates are returned as old and new change images that, once applied, match a full rebuild. Large
tables are passed as a ``Fetch``, so only the partitions that a batch touches are read. Those are
filtered by the batch's keys, without a shuffle as long as the keys can be broadcast.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from trailweave.functions.geometry import end_points, point_box
from trailweave.functions.sql import aliased_columns
from trailweave.functions.tags import NODE, RELATION, WAY
from trailweave.layers import ROUTE, ROUTE_FIELDS
from trailweave.operators.changes import (
    to_change_images,
    drop_noop_changes,
    select_new_rows,
    upsert,
)
from trailweave.operators.chunks import lay_out_ways, line_ways, pyramid_of_pieces
from trailweave.operators.facilities import (
    build_facility_features,
    build_highway_features,
)
from trailweave.operators.importing import (
    extract_highways,
    attach_member_geometry,
    extract_route_entries,
    resolve_member_geometries,
)
from trailweave.operators.joins import keep_keys
from trailweave.operators.routes import drawn_route_ways, eligible_members, merge_routes
from trailweave.operators.tracks import main_entries, tracks_of_members
from trailweave.sources.schemas import MEMBER_KEY
from trailweave.sources.scratch import KeySet, Snapshot, snapshot

# Given keys or bounding boxes, returns a subset of a stored table that includes all matching rows.
Fetch = Callable[[DataFrame | Snapshot], DataFrame]

_ROUTE_POINT_KEY = (*ROUTE_FIELDS, "point")


def refresh_routes(
    fetch_lines: Fetch, fetch_members: Fetch, edits: Snapshot
) -> DataFrame:
    """Return the merged lines that the edits remove (old images) and add (new images).

    ``fetch_lines`` (by ``bbox``) and ``fetch_members`` (by ``osm_id``) read the pre-edit tables.
    ``edits`` holds member change images: their keys are deleted and the new images are inserted.
    """
    changed = snapshot(_changed_route_ways(fetch_members(edits), edits))
    changed_endpoints = _explode_endpoints(changed.frame)
    nearby = fetch_lines(changed_endpoints.selectExpr(f"{point_box('point')} AS bbox"))
    if not changed.rows:
        return to_change_images(nearby, nearby).limit(0)
    line_ids = _find_lines_through_points(
        nearby, changed_endpoints, 2 * changed.rows
    ).key_set("line_id")
    affected = snapshot(
        keep_keys(nearby, line_ids), ways="coalesce(sum(size(way_ids)), 0)"
    )

    way_ids = affected.frame.selectExpr("explode(way_ids) AS osm_id")
    ways = _ways_to_merge(
        fetch_members, edits, changed, KeySet(way_ids, affected.measures["ways"])
    )
    merged = merge_routes(
        ways,
        _find_fixed_endpoints(
            _explode_endpoints(affected.frame.where("NOT is_ring")), changed_endpoints
        ),
    )
    return drop_noop_changes(to_change_images(affected.frame, merged), ["line_id"])


def refresh_chunked_routes(
    fetch_chunks: Fetch,
    fetch_line_ways: Fetch,
    fetch_members: Fetch,
    edits: Snapshot,
    chunk_steps: int,
) -> tuple[DataFrame, DataFrame] | None:
    """Like ``refresh_routes``, but return change images for line chunks and their ``line_ways``.

    ``fetch_chunks`` reads by ``zoom`` and ``bbox``, and ``fetch_line_ways`` by ``line_id``. Each
    affected line is laid out and generalised again without being collected into one row, and only
    its changed chunks are returned. Returns None if the edits change no drawn way.
    """
    changed = snapshot(_changed_route_ways(fetch_members(edits), edits))
    if not changed.rows:
        return None
    changed_endpoints = _explode_endpoints(changed.frame)
    detail_zoom = ROUTE.detail_zoom
    nearby = fetch_chunks(
        changed_endpoints.selectExpr(
            f"{point_box('point')} AS bbox", f"{detail_zoom} AS zoom"
        )
    )
    line_ids = _find_lines_through_points(nearby, changed_endpoints, 2 * changed.rows)
    affected = snapshot(_fetch_rows_by_key(fetch_line_ways, line_ids, "line_id"))

    ways = _ways_to_merge(fetch_members, edits, changed, affected.key_set("osm_id"))
    line_endpoints = affected.frame.selectExpr(
        *ROUTE_FIELDS, "explode(line_ends) AS point"
    )
    pieces = snapshot(
        lay_out_ways(ways, _find_fixed_endpoints(line_endpoints, changed_endpoints))
    ).frame
    # Generalising only drops vertices, so at any zoom a chunk intersects one of its ways' boxes.
    zooms = f"explode(sequence({ROUTE.min_zoom}, {detail_zoom})) AS zoom"
    old_chunks = keep_keys(
        fetch_chunks(affected.frame.selectExpr("bbox", zooms)),
        line_ids.key_set("line_id"),
    )
    new_chunks = pyramid_of_pieces(pieces, chunk_steps)
    return (
        drop_noop_changes(
            to_change_images(old_chunks, new_chunks), ["zoom", "line_id", "chunk_no"]
        ),
        drop_noop_changes(
            to_change_images(affected.frame, line_ways(pieces)), ["line_id", "osm_id"]
        ),
    )


def refresh_features(
    fetch_highways: Fetch,
    fetch_roads: Fetch | None,
    edits: Snapshot,
    road_edits: Snapshot | None = None,
) -> DataFrame:
    """Return facility feature change images for edits to highways, roads or both.

    The features join the two tables on ``osm_id``, so the join is recomputed before and after the
    edits, only for ways changed on either side. Without ``fetch_roads``, highway geometry is used.
    """
    affected = edits
    if road_edits:
        affected = snapshot(
            edits.frame.select("osm_id").union(road_edits.frame.select("osm_id"))
        )
    before = keep_keys(fetch_highways(affected), affected.key_set("osm_id"))
    after = select_new_rows(edits.frame, before.columns)
    if fetch_roads is None:
        return drop_noop_changes(
            build_highway_features(to_change_images(before, after), "is_old"),
            ["osm_id"],
        )
    old_roads = new_roads = keep_keys(fetch_roads(affected), affected.key_set("osm_id"))
    if road_edits:
        after = upsert(before, edits.key_set("osm_id"), edits.frame)
        new_roads = upsert(old_roads, road_edits.key_set("osm_id"), road_edits.frame)
    images = to_change_images(
        build_facility_features(before, old_roads),
        build_facility_features(after, new_roads),
    )
    return drop_noop_changes(images, ["osm_id", "highway", "geometry"])


def node_uses(ways: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the ``node_id, way_id`` reverse index used to look up an edited node's ways."""
    node_id_expr = "explode(array_compact(array_distinct(node_ids))) AS node_id"
    return ways.selectExpr(node_id_expr, "id AS way_id", *extra_columns)


def find_affected_elements(fetch_node_uses: Fetch, edits: Snapshot) -> Snapshot:
    """Return ``element_type, id`` for edited elements and ways that reference an edited node."""
    parent_ways = _fetch_rows_by_key(
        fetch_node_uses, edits.where(f"element_type = {NODE}"), "id AS node_id"
    )
    edited = edits.frame.select("element_type", "id")
    return snapshot(edited.union(parent_ways.selectExpr(str(WAY), "way_id")).distinct())


def reimport_highways(
    fetch_highways: Fetch, fetch_ways: Fetch, fetch_nodes: Fetch, affected: Snapshot
) -> DataFrame:
    """Reimport the affected ways and return change images against the stored highways."""
    affected = affected.where(f"element_type = {WAY}")
    after = extract_highways(
        *_fetch_referenced_nodes(
            _fetch_rows_by_key(fetch_ways, affected, "id"), fetch_nodes
        )
    )
    before = _fetch_rows_by_key(fetch_highways, affected, "id AS osm_id")
    return drop_noop_changes(to_change_images(before, after), ["osm_id"])


def reimport_members(
    fetch_members: Fetch,
    relation_images: DataFrame,
    fetch_ways: Fetch,
    fetch_nodes: Fetch,
    affected: Snapshot,
) -> DataFrame:
    """Reimport the affected members and return change images against the stored members.

    ``relation_images`` holds the old and new images of edited relations, which are reimported in
    full. For other relations, only the affected stored entries have their geometry resolved again.
    """
    old_entries, new_entries = (
        extract_route_entries(relation_images.where(predicate))
        for predicate in ("is_old", "NOT is_old")
    )
    edited_relations = affected.where(f"element_type = {RELATION}")
    relation_keys = edited_relations.keys("id AS relation_id", "true AS is_rewritten")
    element_keys = affected.keys(
        "element_type AS member_type", "id AS osm_id", "true AS is_reached"
    )
    stored = fetch_members(
        old_entries.select("osm_id").union(affected.frame.select("id"))
    )
    flagged = stored.join(relation_keys, "relation_id", "left")
    flagged = flagged.join(element_keys, ["member_type", "osm_id"], "left")
    before = flagged.where("is_rewritten OR is_reached").dropDuplicates(
        list(MEMBER_KEY)
    )

    retained_entries = before.where("is_rewritten IS NULL").select(*new_entries.columns)
    entries = snapshot(
        new_entries.dropDuplicates(list(MEMBER_KEY)).union(retained_entries)
    )
    member_ways = _fetch_rows_by_key(
        fetch_ways, entries.where(f"member_type = {WAY}"), "osm_id AS id"
    ).drop("tags")
    geometries = resolve_member_geometries(
        entries.frame, *_fetch_referenced_nodes(member_ways, fetch_nodes, entries)
    )
    after = attach_member_geometry(entries.frame, geometries)
    return drop_noop_changes(
        to_change_images(before.select(*stored.columns), after), MEMBER_KEY
    )


def find_affected_relations(
    relation_images: DataFrame, member_images: DataFrame
) -> Snapshot:
    """Return the ``relation_id`` of each route whose tracks may have changed.

    Members are stored as a set, so reordering a route's member list produces no member images.
    """
    member_list_changes = drop_noop_changes(
        relation_images.select("id", "members", "is_old"), ["id"]
    )
    ids = (
        eligible_members(member_images)
        .select("relation_id")
        .union(member_list_changes.select("id"))
    )
    return snapshot(ids.distinct())


def refresh_tracks(
    fetch_tracks: Fetch, fetch_relations: Fetch, fetch_members: Fetch, routes: Snapshot
) -> DataFrame:
    """Rebuild the given routes' tracks from the edited tables and return their change images."""
    entries = snapshot(
        main_entries(_fetch_rows_by_key(fetch_relations, routes, "relation_id AS id"))
    )
    route_members = keep_keys(fetch_members(entries), routes.key_set("relation_id"))
    before = _fetch_rows_by_key(fetch_tracks, routes, "relation_id")
    after = tracks_of_members(entries.frame, route_members)
    return drop_noop_changes(
        to_change_images(before, after), ["relation_id", "track_no"]
    )


def build_change_images(fetch: Fetch, edits: Snapshot) -> DataFrame:
    """Return the stored rows of edited ids as old images and their replacements as new images."""
    before = _fetch_rows_by_key(fetch, edits, "id")
    return to_change_images(before, select_new_rows(edits.frame, before.columns))


def _fetch_rows_by_key(fetch: Fetch, keys: Snapshot, key_expr: str) -> DataFrame:
    return keep_keys(fetch(keys.frame.selectExpr(key_expr)), keys.key_set(key_expr))


def _changed_route_ways(members: DataFrame, edits: Snapshot) -> DataFrame:
    """Return change images for ways whose top-ranked routes or geometry the edits change."""
    versions = "explode(IF(is_edited, array(true), array(true, false))) AS is_old"
    stored = (
        keep_keys(members, edits.where(f"member_type = {WAY}").key_set("osm_id"))
        .join(edits.keys(*MEMBER_KEY, "true AS is_edited"), list(MEMBER_KEY), "left")
        .selectExpr(*members.columns, versions)
    )
    images = stored.union(select_new_rows(edits.frame, stored.columns))
    return drop_noop_changes(
        drawn_route_ways(images, per=("osm_id", "is_old")), ["osm_id"]
    )


def _explode_endpoints(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        *ROUTE_FIELDS, f"explode({end_points('geometry')}) AS point"
    )


def _ways_to_merge(
    fetch_members: Fetch, edits: Snapshot, changed: Snapshot, line_way_ids: KeySet
) -> DataFrame:
    """Return the changed ways and the other ways in their lines, as drawn after the edits."""
    way_ids = line_way_ids.frame.union(changed.frame.select("osm_id"))
    updated_members = upsert(
        fetch_members(way_ids), edits.key_set(*MEMBER_KEY), edits.frame
    )
    return drawn_route_ways(
        keep_keys(updated_members, KeySet(way_ids, line_way_ids.count + changed.rows))
    )


def _find_fixed_endpoints(
    line_endpoints: DataFrame, changed_endpoints: DataFrame
) -> DataFrame:
    """Return the line endpoints that no edit affects.

    They must remain endpoints, because the other branches of a junction there are not re-merged.
    """
    by_point = to_change_images(line_endpoints, changed_endpoints).groupBy(
        *_ROUTE_POINT_KEY
    )
    return by_point.agg(*aliased_columns(is_untouched="bool_and(is_old)")).where(
        "is_untouched"
    )


def _find_lines_through_points(
    lines: DataFrame, points: DataFrame, point_count: int
) -> Snapshot:
    """Return ``line_id`` for lines with a vertex at one of the points and matching route fields.

    These lines may merge or split. Points are compared by hash; a collision only causes a line to
    be re-merged with the same result.
    """
    hash_expr = f"xxhash64({', '.join(_ROUTE_POINT_KEY)}) AS place"
    vertices = lines.selectExpr("line_id", *ROUTE_FIELDS, "explode(geometry) AS point")
    point_keys = KeySet(points.selectExpr(hash_expr), point_count)
    matches = keep_keys(vertices.selectExpr("line_id", hash_expr), point_keys)
    return snapshot(matches.select("line_id"))


def _fetch_referenced_nodes(
    ways: DataFrame, fetch_nodes: Fetch, entries: Snapshot | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the ways and the nodes referenced by them or by the node members in ``entries``."""
    ways_snapshot = snapshot(ways, uses="coalesce(sum(size(node_ids)), 0)")
    node_ids = ways_snapshot.frame.selectExpr("explode(node_ids) AS id")
    count = ways_snapshot.measures["uses"]
    if entries:
        node_ids = node_ids.union(
            entries.frame.where(f"member_type = {NODE}").select("osm_id")
        )
        count += entries.rows
    return ways_snapshot.frame, keep_keys(
        fetch_nodes(node_ids), KeySet(node_ids, count)
    )
