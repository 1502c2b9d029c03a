"""Select the routes that the map shows on each way."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trailweave.functions.geometry import bounding_box, is_sound
from trailweave.functions.sql import aliased_columns, one_of, struct
from trailweave.functions.tags import (
    MAIN_ROLES,
    MODES,
    NETWORK_LEVELS,
    WAY,
    network_level,
)
from trailweave.layers import ROUTE_FIELDS
from trailweave.operators.merge import merge_lines
from trailweave.sources.scratch import Snapshot

# Routes on the same way are ranked by level. Relation and role are deterministic tie-breakers.
_RANK = struct("level", "relation_id", "role")


def with_network_level(members: DataFrame) -> DataFrame:
    """Add ``level``, from 1 (international) to 4 (local), or null for an unknown network code."""
    return members.selectExpr("*", f"{network_level('network')} AS level")


def eligible_members(members: DataFrame) -> DataFrame:
    """Return the way members on the main line of a cycling or hiking route, with their level."""
    return with_network_level(
        members.where(f"""member_type = {WAY} AND {one_of("route", MODES)}
            AND {one_of("role", MAIN_ROLES)} AND {one_of("network", NETWORK_LEVELS)}""")
    )


def best_route_per_way(members: DataFrame) -> DataFrame:
    """Return the top-ranked eligible member per way and mode, with its level as ``network``."""
    return select_best_member(
        members, "relation_id", "level AS network", "name", "ref", "geometry"
    )


def select_best_member(members: DataFrame, *columns: str) -> DataFrame:
    """Return each ``osm_id, route`` with the given columns of its top-ranked eligible member."""
    best_member = aliased_columns(best=f"min_by({struct(*columns)}, {_RANK})")
    per_way = eligible_members(members).groupBy("osm_id", "route")
    return per_way.agg(*best_member).select("osm_id", "route", "best.*")


def overlay_modes(members: DataFrame, per: Sequence[str] = ("osm_id",)) -> DataFrame:
    """Pivot the top-ranked bicycle and hiking routes into one row per way.

    Both are ranked in one aggregation, so the members are shuffled once. A mode without a route
    has nulls, unlike an unnamed route, which has ``''``.
    """
    route_struct = struct("level AS network", "name", "ref", "geometry")
    best_by_mode = {
        mode: f"min_by({route_struct}, {_RANK}) FILTER (WHERE route = '{mode}')"
        for mode in MODES
    }
    fields = [
        f"{mode}.{field} AS {mode}_{field}"
        for mode in MODES
        for field in ("network", "name", "ref")
    ]
    geometry = "coalesce(bicycle.geometry, hiking.geometry) AS geometry"
    ranked = (
        eligible_members(members).groupBy(*per).agg(*aliased_columns(**best_by_mode))
    )
    return ranked.selectExpr(*per, geometry, *fields)


def drawn_route_ways(members: DataFrame, per: Sequence[str] = ("osm_id",)) -> DataFrame:
    """Return the ways from ``overlay_modes`` that have a valid geometry."""
    return overlay_modes(members, per).where(is_sound("geometry"))


def merge_routes(
    ways: DataFrame | Snapshot, stops: DataFrame | None = None
) -> DataFrame:
    """Merge drawn route ways into lines that match the stored schema."""
    lines = merge_lines(ways, ROUTE_FIELDS, stops=stops)
    return lines.selectExpr("*", f"{bounding_box('geometry')} AS bbox")


def route_lines(members: DataFrame) -> DataFrame:
    """Build the merged route lines from a member table."""
    return merge_routes(drawn_route_ways(members))
