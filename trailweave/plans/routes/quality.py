"""Data quality checks that detect mapping errors in routes."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import first_vertex, is_in_world_bounds, is_sound
from trailweave.functions.sql import aliased_columns, one_of
from trailweave.functions.tags import NODE, RELATION, WAY
from trailweave.layers import ROUTE_FIELDS
from trailweave.operators import proximity
from trailweave.operators.joins import lookup_join
from trailweave.operators.network import label_connected_ways
from trailweave.operators.paths import compute_transitive_closure
from trailweave.operators.routes import eligible_members, overlay_modes, route_lines
from trailweave.operators.similarity import find_similar_routes
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.scratch import snapshot

MAJOR_ROAD_CLASSES = ("motorway", "trunk", "primary")


def route_continuity(spark: SparkSession, source: str) -> DataFrame:
    """Split each route into connected components. Multiple components indicate a broken route."""
    ways = _valid_main_ways(read_input(spark, source, "route_members"))
    components = (
        label_connected_ways(ways, within=["relation_id"])
        .groupBy("relation_id", *aliased_columns(piece_id="group_id"))
        .agg(*aliased_columns(way_count="count(DISTINCT osm_id)"))
    )
    component_counts = components.groupBy("relation_id").agg(
        *aliased_columns(piece_count="count(1)")
    )
    return lookup_join(components, component_counts, ["relation_id"])


def route_gap_candidates(
    spark: SparkSession, source: str, max_distance: float = 25.0
) -> DataFrame:
    """Pair nearby dangling endpoints of lines with the same routes to find likely mapping gaps."""
    lines = route_lines(read_input(spark, source, "route_members"))
    return proximity.find_endpoint_gaps(lines, ROUTE_FIELDS, max_distance)


def route_road_crossings(spark: SparkSession, source: str) -> DataFrame:
    """Find where routes cross major roads without a shared vertex (bridges, tunnels or errors)."""
    members, roads = read_inputs(spark, source, "route_members", "roads")
    major_roads = roads.where(one_of("highway", MAJOR_ROAD_CLASSES))
    ways = snapshot(overlay_modes(members).select("osm_id", "geometry")).frame
    return proximity.count_crossings(ways, major_roads)


def guidepost_snapping(spark: SparkSession, source: str) -> DataFrame:
    """Match each guidepost to its route's nearest way. Large distances indicate misplaced signs."""
    members = read_input(spark, source, "route_members")
    guideposts = (
        members.where(
            f"member_type = {NODE} AND role = 'guidepost' AND size(geometry) = 1"
        )
        .selectExpr(
            "relation_id", "osm_id AS node_id", f"{first_vertex('geometry')} AS point"
        )
        .where(is_in_world_bounds("point"))
        .distinct()
    )
    nearest_ways = proximity.find_nearest_ways(
        guideposts, _valid_main_ways(members), within="relation_id"
    )
    return lookup_join(guideposts, nearest_ways, ["relation_id", "point"], "left").drop(
        "point"
    )


def near_duplicate_routes(
    spark: SparkSession, source: str, threshold: float = 0.8
) -> DataFrame:
    """Find likely duplicates: all pairs of routes with the same mode and nearly the same ways."""
    return find_similar_routes(
        eligible_members(read_input(spark, source, "route_members")), threshold
    )


def super_route_expansion(spark: SparkSession, source: str) -> DataFrame:
    """List all descendant routes of each super-route. The route layer skips super-routes."""
    members = read_input(spark, source, "route_members")
    edges = members.where(f"member_type = {RELATION}").select("relation_id", "osm_id")
    descendants = compute_transitive_closure(edges.toDF("source", "target"))
    per_route = members.where(f"member_type = {WAY}").groupBy("relation_id")
    way_counts = per_route.agg(*aliased_columns(way_count="count(DISTINCT osm_id)"))
    joined = lookup_join(
        descendants.toDF("root_id", "relation_id", "depth"),
        way_counts,
        ["relation_id"],
        "left",
    )
    return joined.fillna(0, "way_count")


def _valid_main_ways(members: DataFrame) -> DataFrame:
    valid_members = eligible_members(members).where(is_sound("geometry"))
    return valid_members.select("relation_id", "osm_id", "geometry")
