"""Network analysis of ways: connectivity, the routing graph and bicycle access."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailweave.functions.geometry import is_sound, length, without_repeats
from trailweave.functions.sql import aliased_columns, struct
from trailweave.functions.tags import AGAINST, ALONG
from trailweave.functions.tiling import z_order
from trailweave.operators.components import connected_components
from trailweave.operators.facilities import (
    IS_CYCLEWAY,
    build_highway_features,
    with_layer_fields,
)
from trailweave.operators.joins import lookup_join
from trailweave.operators.paths import compute_distances_within
from trailweave.operators.routes import eligible_members
from trailweave.sources.scratch import snapshot

_BOTH_DIRECTIONS = f"array({ALONG}, {AGAINST})"
# Allowed cycling directions of a way. Requires the layer fields.
_DIRECTIONS = f"""IF({IS_CYCLEWAY} AND access IS NULL, {_BOTH_DIRECTIONS},
    array_intersect({_BOTH_DIRECTIONS}, array(access, access_left, access_right)))"""


def label_connected_ways(ways: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each valid way with the minimum way id in its connected component.

    Returns ``within, osm_id, group_id``. Ways are connected if they share a vertex and have equal
    ``within`` values. Each way links only to the minimum way id at a vertex, which avoids pairwise
    edges at high-degree vertices. A way's first vertex always emits an edge, possibly a self-loop.
    """
    vertex_keys = [*within, "x", "y"]
    vertices = ways.selectExpr(
        *within, "osm_id", "posexplode(geometry) AS (position, point)"
    )
    vertices = vertices.selectExpr(
        *within, "osm_id", "position = 0 AS is_first", "point.*"
    )
    id_ranges = vertices.groupBy(*vertex_keys).agg(
        *aliased_columns(low="min(osm_id)", high="max(osm_id)")
    )
    edges = (
        lookup_join(
            vertices, id_ranges.where("low < high").hint("merge"), vertex_keys, "left"
        )
        .where("is_first OR osm_id != low")
        .selectExpr(
            f"{struct(*within, 'osm_id')} AS source",
            f"{struct(*within, osm_id='coalesce(low, osm_id)')} AS target",
            f"{z_order('x', 'y')} AS place",
        )
    )
    return connected_components(edges).selectExpr("node.*", "label.osm_id AS group_id")


def build_directed_edges(highways: DataFrame) -> DataFrame:
    """Split rideable ways at junctions into routing edges, one per allowed direction."""
    ways = snapshot(_select_rideable_ways(highways)).frame
    vertices = ways.selectExpr(
        "osm_id",
        "size(geometry) - 1 AS last",
        "posexplode(geometry) AS (position, point)",
    ).selectExpr("osm_id", "last", "position", "point.*")
    junctions = vertices.groupBy("x", "y").count().where("count > 1").hint("merge")
    interior_vertices = vertices.where("position > 0 AND position < last")
    split_points = lookup_join(
        interior_vertices, junctions, ["x", "y"], "left_semi"
    ).groupBy("osm_id")
    split_points = split_points.agg(
        *aliased_columns(cuts="sort_array(collect_list(position))")
    )
    edges = (
        ways.join(split_points, "osm_id", "left")
        .selectExpr(
            "*",
            "array(0) || coalesce(cuts, array()) || array(size(geometry) - 1) AS ends",
        )
        .selectExpr("*", "explode(sequence(0, size(ends) - 2)) AS edge_index")
        .selectExpr("*", "ends[edge_index] AS first", "ends[edge_index + 1] AS last")
        .selectExpr("*", "slice(geometry, first + 1, last - first + 1) AS piece")
        .selectExpr("*", f"{length('piece')} AS length")
    )
    directed_edges = edges.selectExpr(
        "*", "explode(directions) AS direction"
    ).selectExpr(
        "*",
        f"element_at(piece, IF(direction = {ALONG}, 1, -1)) AS origin",
        f"element_at(piece, IF(direction = {ALONG}, -1, 1)) AS goal",
    )
    endpoint_exprs = (
        "origin.x AS from_x",
        "origin.y AS from_y",
        "goal.x AS to_x",
        "goal.y AS to_y",
    )
    return directed_edges.selectExpr(
        "osm_id", "edge_index", "direction", *endpoint_exprs, "length"
    )


def to_graph(edges: DataFrame) -> DataFrame:
    """Convert routing edges to the schema expected by the graph algorithms."""
    source = struct(x="from_x", y="from_y")
    target = struct(x="to_x", y="to_y")
    return edges.selectExpr(
        "osm_id", f"{source} AS source", f"{target} AS target", "length AS cost"
    )


def find_islands(highways: DataFrame) -> DataFrame:
    """Group facility ways into connected components (islands).

    Returns ``osm_id, island_id, island_ways, island_length``.
    """
    features = build_highway_features(highways).select("osm_id", "geometry")
    ways = snapshot(features.dropDuplicates(["osm_id"])).frame
    lengths = ways.selectExpr("osm_id", f"{length('geometry')} AS length")
    labels = label_connected_ways(ways).withColumnRenamed("group_id", "island_id")
    labelled = snapshot(labels.join(lengths, "osm_id")).frame
    totals = aliased_columns(island_ways="count(1)", island_length="sum(length)")
    islands = labelled.groupBy("island_id").agg(*totals)
    return lookup_join(labelled.drop("length"), islands, ["island_id"])


def find_island_links(
    islands: DataFrame, edges: DataFrame, max_length: float
) -> DataFrame:
    """Find the shortest paths between islands, up to ``max_length``, that touch no other island.

    Returns ``island_a, island_b, link_length``. Edges are treated as undirected. Each island node
    is split into a source node and a sink node so that no path can pass through it.
    """
    labelled = lookup_join(
        edges, islands.select("osm_id", "island_id"), ["osm_id"], "left"
    )
    endpoints = labelled.selectExpr(
        "explode(array(source, target)) AS point", "island_id"
    )
    island_nodes = snapshot(endpoints.where("island_id IS NOT NULL").distinct()).frame
    non_island_edges = labelled.where("island_id IS NULL").selectExpr(
        "stack(2, source, target, target, source) AS (source, point)", "cost"
    )

    def node_expr(point: str, is_goal: str) -> str:
        return struct(x=f"{point}.x", y=f"{point}.y", is_goal=f"int({is_goal})")

    graph = lookup_join(non_island_edges, island_nodes, ["point"], "left").selectExpr(
        f"{node_expr('source', 'false')} AS source",
        f"{node_expr('point', 'island_id IS NOT NULL')} AS target",
        "cost",
    )
    goals = island_nodes.selectExpr(
        f"{node_expr('point', 'true')} AS node", "island_id AS label"
    )
    distances = compute_distances_within(graph, goals, max_length).selectExpr(
        f"{struct('node.x', 'node.y')} AS point", "label AS island_a", "distance"
    )
    links = lookup_join(distances, island_nodes.toDF("point", "island_b"), ["point"])
    pairs = links.where("island_a < island_b").groupBy("island_a", "island_b")
    return pairs.agg(*aliased_columns(link_length="min(distance)"))


def find_access_conflicts(members: DataFrame, highways: DataFrame) -> DataFrame:
    """Find bicycle route members that are missing or not rideable in a signposted direction.

    Returns ``relation_id, osm_id, direction, problem, highway``.
    """
    signed_directions = f"""CASE role WHEN '' THEN {_BOTH_DIRECTIONS}
        WHEN 'forward' THEN array({ALONG}) ELSE array({AGAINST}) END"""
    route_ways = eligible_members(members).where("route = 'bicycle'")
    route_ways = route_ways.selectExpr(
        "relation_id", "osm_id", f"{signed_directions} AS signed"
    )
    ways = with_layer_fields(highways).selectExpr(
        "osm_id", "highway", f"{_DIRECTIONS} AS allowed"
    )
    conflict_type = """CASE WHEN allowed IS NULL THEN 'not_imported'
        WHEN size(allowed) = 0 THEN 'no_access' ELSE 'wrong_way' END"""
    conflicts = lookup_join(route_ways, ways.distinct(), ["osm_id"], "left").selectExpr(
        "relation_id",
        "osm_id",
        "explode(coalesce(array_except(signed, allowed), signed)) AS direction",
        f"{conflict_type} AS problem",
        "highway",
    )
    return conflicts.distinct()


def _select_rideable_ways(highways: DataFrame) -> DataFrame:
    return (
        with_layer_fields(highways.where(is_sound("geometry")))
        .selectExpr("osm_id", "geometry", f"{_DIRECTIONS} AS directions")
        .dropDuplicates(["osm_id"])
        .where("size(directions) > 0")
        .selectExpr(
            "osm_id", f"{without_repeats('geometry')} AS geometry", "directions"
        )
    )
