"""Jobs that inspect a raw extract, import it, and build each layer from it."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import bounding_box
from trailweave.functions.tags import WAY
from trailweave.operators import importing
from trailweave.operators.mapping import apply_mapping_rules, frequent_tags
from trailweave.plans import catalog
from trailweave.plans.facilities.build import store_highway_facilities
from trailweave.plans.routes.build import store_route_layer
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import Draft, publish
from trailweave.sources.scratch import snapshot

EXTRACT_TABLES = ("osm_nodes", "osm_ways", "osm_relations")


def extract_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the invalid nodes, ways and relations of an extract before it is imported."""
    return importing.find_integrity_problems(
        *read_inputs(spark, source, *EXTRACT_TABLES)
    )


def frequent_way_tags(
    spark: SparkSession, source: str, min_share: float = 0.002
) -> DataFrame:
    """Compute exact counts of frequent way tags, to show what the import mappings should cover."""
    tags = frequent_tags(read_input(spark, source, "osm_ways"), min_share)
    return tags.withColumnRenamed("carriers", "way_estimate")


def tag_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Assign ways to additional import tables according to the ``mapping_rules`` table."""
    return apply_mapping_rules(*read_inputs(spark, source, "osm_ways", "mapping_rules"))


def node_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project the nodes from longitude and latitude to spherical Mercator."""
    return importing.project_mercator(read_input(spark, source, "osm_nodes"))


def way_geometry(spark: SparkSession, source: str) -> DataFrame:
    """Assemble the geometry and bounding box of every way whose nodes are all valid."""
    lines = importing.assemble_way_geometry(
        *read_inputs(spark, source, "osm_ways", "osm_nodes")
    )
    return lines.selectExpr("*", f"{bounding_box('geometry')} AS bbox").select(
        *lines.columns, "bbox.*"
    )


def highway_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the highways table: ways relevant to cycling, with their geometry and tags."""
    with publish(spark, output) as draft:
        store_highways(draft, *read_inputs(spark, source, "osm_nodes", "osm_ways"))
    return draft.read(catalog.HIGHWAYS)


def route_member_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the member table: each member of a cycling or hiking route, with its geometry."""
    with publish(spark, output) as draft:
        store_members(draft, *read_inputs(spark, source, *EXTRACT_TABLES))
        _report_unlocated_members(draft)
    return draft.read(catalog.MEMBERS)


def extract_to_facility_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and publish the highways, facility table and facility layer from raw nodes and ways."""
    with publish(spark, output) as draft:
        store_highways(draft, *read_inputs(spark, source, "osm_nodes", "osm_ways"))
        store_highway_facilities(draft)
    return draft.read(catalog.FACILITY_LAYER).drop("bbox")


def extract_to_route_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and publish members, merged lines and all route layer zooms from a raw extract."""
    with publish(spark, output) as draft:
        store_members(draft, *read_inputs(spark, source, *EXTRACT_TABLES))
        store_member_routes(draft)
    return draft.read(catalog.ROUTE_LAYER).drop("bbox")


def store_highways(draft: Draft, nodes: DataFrame, ways: DataFrame) -> None:
    """Write the highways table to a draft if missing, quarantining highways without geometry."""
    if catalog.HIGHWAYS not in draft:
        _store_located_highways(
            draft, importing.resolve_highway_geometries(ways, nodes)
        )


def store_members(
    draft: Draft, nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> None:
    """Write the member table to a draft if missing."""
    draft.ensure(
        catalog.MEMBERS, lambda: importing.extract_route_members(relations, ways, nodes)
    )


def store_imports(
    draft: Draft, nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> None:
    """Write highways and members to a draft if missing, assembling each way's geometry once."""
    if all(
        table in draft
        for table in (catalog.HIGHWAYS, catalog.REJECTED_WAYS, catalog.MEMBERS)
    ):
        return
    entries = importing.extract_route_entries(relations)
    is_highway = importing.HIGHWAY_FILTER.condition()
    geometries = snapshot(
        importing.resolve_member_geometries(entries, ways, nodes, also=is_highway)
    ).frame
    run_concurrently(
        draft.spark,
        lambda: _store_located_highways(
            draft, importing.attach_highway_geometry(ways, geometries)
        ),
        lambda: draft.ensure(
            catalog.MEMBERS,
            lambda: importing.attach_member_geometry(entries, geometries),
        ),
    )


def store_member_routes(draft: Draft) -> None:
    """Build the route layer from a draft's member table, unless it already exists."""
    run_concurrently(
        draft.spark,
        lambda: store_route_layer(draft, draft.read(catalog.MEMBERS)),
        lambda: _report_unlocated_members(draft),
    )


def _store_located_highways(draft: Draft, highways: DataFrame) -> None:
    highways = snapshot(highways).frame
    valid = highways.where("reason IS NULL")
    rejected = highways.where("reason IS NOT NULL")
    run_concurrently(
        draft.spark,
        lambda: draft.ensure(catalog.HIGHWAYS, lambda: valid.drop("reason")),
        lambda: draft.ensure(catalog.REJECTED_WAYS, lambda: rejected.drop("geometry")),
    )


def _report_unlocated_members(draft: Draft) -> None:
    missing_geometry = draft.read(catalog.MEMBERS).where(
        f"member_type = {WAY} AND geometry IS NULL"
    )
    report = missing_geometry.selectExpr(
        "relation_id", "osm_id", "role", "'no_line' AS reason"
    )
    draft.ensure(catalog.UNLOCATED_MEMBERS, lambda: report)
