"""Assign raw elements to the square regions of a tile grid so each can be built independently."""

from pyspark.sql import DataFrame

from trailweave.functions import tiling
from trailweave.functions.sql import aliased_columns, struct
from trailweave.functions.tags import NODE, RELATION, WAY
from trailweave.operators.importing import project_mercator
from trailweave.operators.paths import inherited_labels
from trailweave.sources.scratch import snapshot

REGION_COLUMNS = ("tile_x", "tile_y")


def assign_regions(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame, zoom: int
) -> dict[int, DataFrame]:
    """Return the elements by type, with one row per element and region and an ``inside`` flag.

    A node is inside the region that contains it, a way inside the regions of its nodes, and a
    relation inside those of its members, recursively. A region also includes the outside nodes of
    its ways. An element assigned to no region gets one row with nulls.
    """
    node_regions = project_mercator(nodes).selectExpr(
        "node_id AS id",
        f"{tiling.tile_x('x', zoom)} tile_x",
        f"{tiling.tile_y('y', zoom)} tile_y",
    )
    way_nodes = ways.selectExpr("id AS way_id", "explode(node_ids) AS id").join(
        node_regions, "id", "left"
    )
    way_region_sets = snapshot(
        way_nodes.groupBy(*aliased_columns(id="way_id")).agg(
            *aliased_columns(
                regions=f"collect_set({struct(*REGION_COLUMNS)}) FILTER (WHERE tile_x IS NOT NULL)",
                has_stray="bool_or(tile_x IS NULL)",
            )
        )
    ).frame
    way_regions = way_region_sets.selectExpr("id", "inline(regions)")

    # Only the few ways that span regions or have a node without a region can add extra nodes.
    referenced_nodes = (
        ways.join(way_region_sets.where("size(regions) > 1 OR has_stray"), "id")
        .selectExpr("regions", "explode(node_ids) AS id")
        .selectExpr("id", "inline(regions)", "false")
    )
    by_node_region = (
        _mark_inside(node_regions)
        .union(referenced_nodes)
        .groupBy("id", *REGION_COLUMNS)
    )
    relation_regions = _assign_relation_regions(relations, node_regions, way_regions)
    return {
        NODE: nodes.join(
            by_node_region.agg(*aliased_columns(inside="bool_or(inside)")), "id", "left"
        ),
        WAY: ways.join(_mark_inside(way_regions), "id", "left"),
        RELATION: relations.join(_mark_inside(relation_regions), "id", "left"),
    }


def _assign_relation_regions(
    relations: DataFrame, node_regions: DataFrame, way_regions: DataFrame
) -> DataFrame:
    entries = relations.selectExpr("id", "inline(members)")
    member_regions = node_regions.selectExpr(
        f"{NODE} AS member_type", "id AS ref", *REGION_COLUMNS
    ).union(way_regions.selectExpr(str(WAY), "id", *REGION_COLUMNS))
    direct_regions = entries.join(member_regions, ["member_type", "ref"]).select(
        "id", *REGION_COLUMNS
    )
    direct_regions = snapshot(direct_regions.distinct()).frame
    edges = entries.where(f"member_type = {RELATION} AND ref IS NOT NULL")
    labels = inherited_labels(
        edges.selectExpr("id AS source", "ref AS target"),
        direct_regions.selectExpr("id", f"tile_x * {2**32} + tile_y AS label"),
    )
    inherited_regions = labels.selectExpr(
        "id", f"int(label div {2**32})", f"int(label % {2**32})"
    )
    return direct_regions.union(inherited_regions).distinct()


def _mark_inside(element_regions: DataFrame) -> DataFrame:
    return element_regions.selectExpr("*", "true AS inside")
