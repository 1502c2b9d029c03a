"""Summary statistics for the route network and its visibility on the map."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import is_sound, length
from trailweave.functions.mercator import ground_metres
from trailweave.functions.sql import aliased_columns
from trailweave.functions.tags import LINE_LEVEL
from trailweave.operators.facilities import HAS_FACILITY, IS_CYCLEWAY, with_side_columns
from trailweave.operators.generalize import build_pyramid
from trailweave.operators.joins import lookup_join
from trailweave.operators.routes import (
    eligible_members,
    select_best_member,
    route_lines,
)
from trailweave.sources.inputs import read_input, read_inputs


def route_length_by_network(spark: SparkSession, source: str) -> DataFrame:
    """Sum projected and ground length by mode and network level, counting ways once per mode."""
    members = read_input(spark, source, "route_members")
    best_members = select_best_member(
        members, "relation_id", "level AS network", "geometry"
    )
    return (
        best_members.where(is_sound("geometry"))
        .groupBy("route", "network")
        .agg(
            *aliased_columns(
                way_count="count(1)",
                relation_count="count(DISTINCT relation_id)",
                map_length=f"sum({length('geometry')})",
                ground_km=f"sum({length('geometry', ground_metres)}) / 1000",
            )
        )
    )


def route_facility_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Break down each bicycle route's length by cycleways, roads with a facility, and other ways."""
    members, highways = read_inputs(spark, source, "route_members", "highways")
    ways = (
        eligible_members(members)
        .where(f"route = 'bicycle' AND {is_sound('geometry')}")
        .groupBy("relation_id", "osm_id")
        .agg(*aliased_columns(length=f"max({length('geometry')})"))
    )
    kind_expr = f"""CASE WHEN {IS_CYCLEWAY} THEN 'cycleway' WHEN {HAS_FACILITY} THEN 'facility'
        ELSE 'plain' END AS kind"""
    way_kinds = with_side_columns(highways).selectExpr("osm_id", kind_expr).distinct()
    length_aggs = {
        f"{kind}_length": f"sum(IF(coalesce(kind, 'unknown') = '{kind}', length, 0))"
        for kind in ("cycleway", "facility", "plain", "unknown")
    }
    per_route = lookup_join(ways, way_kinds, ["osm_id"], "left").groupBy("relation_id")
    return per_route.agg(
        *aliased_columns(
            way_count="count(1)", total_length="sum(length)", **length_aggs
        )
    )


def route_visibility(spark: SparkSession, source: str) -> DataFrame:
    """Count the ways where each route is visible, and find the route that outranks it most often."""
    memberships = (
        eligible_members(read_input(spark, source, "route_members"))
        .groupBy("route", "osm_id", "relation_id")
        .agg(*aliased_columns(level="min(level)"))
    )
    best_route_agg = aliased_columns(
        winner="min(struct(level, relation_id)).relation_id"
    )
    with_best_route = lookup_join(
        memberships,
        memberships.groupBy("route", "osm_id").agg(*best_route_agg),
        ["route", "osm_id"],
    )
    return (
        with_best_route.groupBy("relation_id", "route", "winner")
        .count()
        .groupBy("relation_id", "route")
        .agg(
            *aliased_columns(
                way_count="sum(count)",
                shown_ways="sum(IF(winner = relation_id, count, 0))",
                top_rival="min(IF(winner = relation_id, NULL, struct(-count, winner))).winner",
                rival_ways="max(IF(winner = relation_id, 0, count))",
            )
        )
    )


def line_length_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of merged line length per level, for tuning per-zoom length thresholds.

    The mergeable sketch has a relative rank error of at most 0.001.
    """
    percentiles = (10, 50, 90, 99)
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    estimates_expr = (
        f"percentile_approx({length('geometry')}, array({fractions}), 1000)"
    )
    lines = route_lines(read_input(spark, source, "route_members"))
    per_level = lines.groupBy(*aliased_columns(level=LINE_LEVEL))
    return per_level.agg(
        *aliased_columns(line_count="count(1)", estimates=estimates_expr)
    ).selectExpr(
        "level",
        "line_count",
        *(f"estimates[{i}] AS p{p}" for i, p in enumerate(percentiles)),
    )


def pyramid_zoom_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report the line count, vertex count and length retained per zoom and network level."""
    pyramid = build_pyramid(route_lines(read_input(spark, source, "route_members")))
    totals = pyramid.groupBy("zoom", *aliased_columns(level=LINE_LEVEL)).agg(
        *aliased_columns(
            line_count="count(1)",
            vertex_count="sum(size(geometry))",
            total_length=f"sum({length('geometry')})",
        )
    )
    max_zoom_length = "first(total_length) OVER (PARTITION BY level ORDER BY zoom DESC)"
    return totals.selectExpr("*", f"total_length / {max_zoom_length} AS length_share")
