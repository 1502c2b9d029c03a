"""Build the highways and route member tables from raw nodes, ways and relations."""

from pyspark.sql import DataFrame

from trailweave.functions import mercator
from trailweave.functions.sql import aliased_columns, one_of, struct
from trailweave.functions.tags import (
    NEGATIVE_VALUES,
    MODES,
    NETWORK_LEVELS,
    NODE,
    RELATION,
    WAY,
)
from trailweave.operators.joins import join_bucketed, lookup_join
from trailweave.operators.mapping import ANY_VALUE, TagFilter, map_tags
from trailweave.sources.schemas import HIGHWAY_TAGS, SCHEMAS

# The ways relevant to cyclists: rideable road classes, and any road that is a roundabout.
HIGHWAY_FILTER = TagFilter(
    accept={
        "highway": (
            "cycleway",
            "residential",
            "service",
            "track",
            "unclassified",
            "footway",
            "path",
            "tertiary",
            "secondary",
            "primary",
            "living_street",
            "steps",
            "pedestrian",
            "primary_link",
            "secondary_link",
            "tertiary_link",
            "road",
            "bridleway",
        ),
        "junction": ("roundabout",),
    },
    require={"highway": (ANY_VALUE,)},
    reject={
        "bicycle": NEGATIVE_VALUES,
        "cycleway": ("separate",),
        "cycleway:left": ("separate",),
        "cycleway:right": ("separate",),
        "cycleway:both": ("separate",),
        "highway": ("motorway", "motorway_link"),
        "service": ("parking_aisle",),
    },
)

# The relations that are cycling or hiking routes of a known network.
ROUTE_FILTER = TagFilter(
    accept={"route": MODES},
    require={"type": ("route",), "network": tuple(NETWORK_LEVELS)},
)

_IS_PROJECTABLE = mercator.is_projectable("lon", "lat")
_WAY_PATH = (f"{WAY} AS member_type", "id AS osm_id", "node_ids")


def project_mercator(nodes: DataFrame) -> DataFrame:
    """Project nodes to ``node_id, x, y``. Out-of-bounds nodes are dropped, not clamped or wrapped."""
    return nodes.where(_IS_PROJECTABLE).selectExpr(
        "id AS node_id",
        f"{mercator.easting('lon')} AS x",
        f"{mercator.northing('lat')} AS y",
    )


def resolve_way_geometries(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each way's ``member_type, osm_id`` and ``geometry``, or the ``reason`` it has none."""
    return _resolve_path_geometries(ways.selectExpr(*_WAY_PATH), nodes)


def resolve_member_geometries(
    entries: DataFrame, ways: DataFrame, nodes: DataFrame, also: str = "false"
) -> DataFrame:
    """Like ``resolve_way_geometries``, for ways and nodes in ``entries`` and ways matching ``also``.

    Each is resolved once, however many routes use it. A node is treated as a single-vertex path, so
    ``nodes``, by far the largest table, is joined only once.
    """
    member_keys = entries.selectExpr("member_type", "osm_id AS id").distinct()
    flagged_ways = ways.join(member_keys.where(f"member_type = {WAY}"), "id", "left")
    selected_ways = flagged_ways.where(f"member_type IS NOT NULL OR {also}")
    node_paths = member_keys.where(f"member_type = {NODE}").selectExpr("*", "array(id)")
    return _resolve_path_geometries(
        selected_ways.selectExpr(*_WAY_PATH).union(node_paths), nodes
    )


def assemble_way_geometry(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``osm_id, geometry`` for ways with at least two nodes, all present and projectable."""
    return (
        resolve_way_geometries(ways, nodes)
        .where("reason IS NULL")
        .select("osm_id", "geometry")
    )


def attach_highway_geometry(ways: DataFrame, geometries: DataFrame) -> DataFrame:
    """Return ways matching ``HIGHWAY_FILTER`` as highway rows. ``reason`` explains null geometry."""
    tag_by_column = {column: column.replace("_", ":") for column in HIGHWAY_TAGS}
    highways = map_tags(
        ways.selectExpr("id AS osm_id", "tags"), HIGHWAY_FILTER, tag_by_column
    )
    way_geometries = geometries.where(f"member_type = {WAY}")
    return highways.join(way_geometries, "osm_id").select(
        *SCHEMAS["highways"], "reason"
    )


def resolve_highway_geometries(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve geometries and run ``attach_highway_geometry`` for a highways-only import."""
    return attach_highway_geometry(
        ways, resolve_way_geometries(ways.where(HIGHWAY_FILTER.condition()), nodes)
    )


def extract_highways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build the highways table from an extract."""
    return (
        resolve_highway_geometries(ways, nodes).where("reason IS NULL").drop("reason")
    )


def extract_route_entries(relations: DataFrame) -> DataFrame:
    """Return a member row, without geometry, per valid entry of relations matching ``ROUTE_FILTER``."""
    return extract_numbered_entries(relations).drop("position")


def extract_numbered_entries(relations: DataFrame) -> DataFrame:
    """Like ``extract_route_entries``, with each entry's ``position`` in the relation's member list."""
    tags = ("route", "ref", "network", "name")
    return (
        map_tags(relations, ROUTE_FILTER, dict(zip(tags, tags)))
        .selectExpr(
            "id AS relation_id", "posexplode(members) AS (position, entry)", *tags
        )
        .where(
            f"entry.ref IS NOT NULL AND {one_of('entry.member_type', (NODE, WAY, RELATION))}"
        )
        .selectExpr(
            "relation_id",
            "entry.ref AS osm_id",
            "coalesce(entry.role, '') AS role",
            "entry.member_type",
            *tags,
            "position",
        )
    )


def attach_member_geometry(
    entries: DataFrame, geometries: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Left-join member rows to the geometry of the element they reference."""
    members = lookup_join(entries, geometries, ["member_type", "osm_id"], "left")
    return members.select(*SCHEMAS["route_members"], *passthrough_columns)


def extract_route_members(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build the route member table from an extract. Duplicate entries are preserved."""
    entries = extract_route_entries(relations)
    return attach_member_geometry(
        entries, resolve_member_geometries(entries, ways, nodes)
    )


def find_integrity_problems(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return ``element_type, id, problem, occurrences`` for invalid elements and broken references."""

    def validate_elements(
        elements: DataFrame, element_type: int, is_valid: str, problem: str
    ) -> DataFrame:
        return elements.selectExpr(
            f"{element_type} AS element_type",
            "id",
            f"IF({is_valid}, NULL, '{problem}') AS problem",
        )

    elements = (
        validate_elements(nodes, NODE, _IS_PROJECTABLE, "bad_position")
        .union(validate_elements(ways, WAY, "size(node_ids) > 1", "too_short"))
        .union(
            validate_elements(relations, RELATION, "size(members) > 0", "no_members")
        )
    )
    way_refs = ways.selectExpr(
        f"{WAY} AS element_type",
        "id",
        f"{NODE} AS member_type",
        "explode(node_ids) AS ref",
    )
    relation_refs = relations.selectExpr(str(RELATION), "id", "inline(members)").drop(
        "role"
    )
    targets = elements.selectExpr(
        "element_type AS member_type", "id AS ref", "problem IS NULL AS is_fine"
    )
    ref_problem = f"""CASE
        WHEN is_fine IS NULL THEN IF(element_type = {WAY}, 'missing_node', 'missing_member')
        WHEN NOT is_fine AND element_type = {WAY} THEN 'bad_node' END"""
    checked_refs = (
        way_refs.union(relation_refs)
        .join(targets, ["member_type", "ref"], "left")
        .selectExpr("element_type", "id", ref_problem)
    )
    problems = elements.union(checked_refs).where("problem IS NOT NULL")
    return problems.groupBy("element_type", "id", "problem").agg(
        *aliased_columns(occurrences="count(1)")
    )


def _resolve_path_geometries(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    point = struct(x=mercator.easting("lon"), y=mercator.northing("lat"))
    projected_nodes = nodes.selectExpr(
        "id AS node_id",
        f"IF({_IS_PROJECTABLE}, {point}, NULL) AS point",
        "true AS is_known",
    )
    reason = f"""CASE WHEN member_type = {WAY} AND count(position) < 2 THEN 'too_short'
        WHEN count(is_known) < count(1) THEN 'missing_node'
        WHEN count(point) < count(1) THEN 'bad_node' END"""
    node_refs = paths.selectExpr(
        "* EXCEPT (node_ids)", "posexplode_outer(node_ids) (position, node_id)"
    )
    resolved_paths = (
        join_bucketed(node_refs, projected_nodes, "node_id")
        .groupBy("member_type", "osm_id")
        .agg(
            *aliased_columns(
                vertices="sort_array(collect_list(struct(position, point)))",
                reason=reason,
            )
        )
    )
    geometry = "IF(reason IS NULL, vertices.point, NULL) AS geometry"
    return resolved_paths.selectExpr("member_type", "osm_id", geometry, "reason")
