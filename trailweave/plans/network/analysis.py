"""Routing and connectivity analysis for bicycle-accessible ways."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import aliased_columns
from trailweave.operators import network
from trailweave.operators.components import condense
from trailweave.operators.joins import keep_keys, lookup_join
from trailweave.operators.network import to_graph, build_directed_edges
from trailweave.operators.paths import shortest_distances
from trailweave.operators.routes import eligible_members
from trailweave.plans import catalog
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import publish
from trailweave.sources.scratch import snapshot


def cycling_directed_edges(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a directed graph for bicycle routing, based on each side's direction of travel."""
    with publish(spark, output) as draft:
        draft.write(
            catalog.CYCLING_EDGES,
            build_directed_edges(read_input(spark, source, "highways")),
        )
    return draft.read(catalog.CYCLING_EDGES)


def distance_to_route(spark: SparkSession, source: str) -> DataFrame:
    """Compute the shortest legal cycling distance from each junction to a signed bicycle route."""
    highways, members = read_inputs(spark, source, "highways", "route_members")
    edges = snapshot(to_graph(build_directed_edges(highways))).frame
    route_way_ids = (
        eligible_members(members).where("route = 'bicycle'").select("osm_id").distinct()
    )
    endpoints_expr = "explode(array(source, target)) AS node"
    route_nodes = (
        keep_keys(edges, route_way_ids)
        .selectExpr(endpoints_expr, "0D AS distance")
        .distinct()
    )
    distances = shortest_distances(edges, snapshot(route_nodes).frame)
    nodes = edges.selectExpr(endpoints_expr).distinct().join(distances, "node", "left")
    return nodes.selectExpr("node.*", "distance AS ride_length")


def oneway_traps(spark: SparkSession, source: str) -> DataFrame:
    """Find strongly connected components and whether cyclists can enter and leave each one.

    A component with only incoming or only outgoing edges suggests an incorrect one-way tag.
    """
    component_graph = condense(
        to_graph(build_directed_edges(read_input(spark, source, "highways")))
    )
    endpoints = component_graph.selectExpr(
        "*", "posexplode(array(source, target)) AS (side, root)"
    )
    return endpoints.groupBy(*aliased_columns(root_x="root.x", root_y="root.y")).agg(
        *aliased_columns(
            point_count="sum(IF(side = 0, points, 0))",
            can_enter="bool_or(side = 1 AND source != target)",
            can_leave="bool_or(side = 0 AND source != target)",
        )
    )


def facility_islands(spark: SparkSession, source: str) -> DataFrame:
    """Group cycleways and roads with a facility into connected components to reveal gaps."""
    return network.find_islands(read_input(spark, source, "highways"))


def facility_missing_links(
    spark: SparkSession, source: str, max_length: float = 1000.0
) -> DataFrame:
    """Find short road sections where adding a facility would connect two cycling networks.

    Returns every pair of networks within ``max_length`` of each other, with the length of the
    shortest link and the ``joined_length`` of the combined network.
    """
    highways = read_input(spark, source, "highways")
    islands, edges = run_concurrently(
        spark,
        lambda: snapshot(network.find_islands(highways)).frame,
        lambda: snapshot(to_graph(build_directed_edges(highways))).frame,
    )
    links = network.find_island_links(islands, edges, max_length)
    lengths = islands.where("osm_id = island_id").select("island_id", "island_length")
    for suffix in "ab":
        links = lookup_join(
            links,
            lengths.toDF(f"island_{suffix}", f"length_{suffix}"),
            [f"island_{suffix}"],
        )
    return links.selectExpr(
        "* EXCEPT (length_a, length_b)", "length_a + length_b AS joined_length"
    )


def route_access_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find ways on a bicycle route that cannot be ridden in the signed direction.

    The ``problem`` is ``not_imported`` if the way is missing from highways, ``no_access`` if it is
    closed in both directions, and ``wrong_way`` otherwise.
    """
    return network.find_access_conflicts(
        *read_inputs(spark, source, "route_members", "highways")
    )
