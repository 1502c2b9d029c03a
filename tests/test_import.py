"""Tests for reading input tables and importing a raw OSM extract."""

import pytest

from tests.support import frame, highway, points, write_source
from trailweave.functions.mercator import HALF_WORLD
from trailweave.operators import importing
from trailweave.plans import catalog
from trailweave.plans.extract import imports
from trailweave.sources.inputs import SchemaMismatchError, conform_to_schema, read_input
from trailweave.sources.releases import Release

NODES = [
    {"id": 1, "lon": 0.0, "lat": 0.0},
    {"id": 2, "lon": 180.0, "lat": 85.0511},
    {"id": 3, "lon": 0.0, "lat": 90.0},
]


def test_extract_highways_filters_ways_by_tags(spark):
    included_tags = [
        {"highway": "residential"},
        {"highway": "trunk", "junction": "roundabout"},
        {"highway": "", "junction": "roundabout"},
        {"highway": "path", "bicycle": None},
    ]
    excluded_tags = [
        {"highway": "trunk"},
        {"highway": "Path"},
        {"highway": "motorway", "junction": "roundabout"},
        {"highway": None, "junction": "roundabout"},
        {"highway": "path", "bicycle": "no"},
        {"highway": "primary", "cycleway:left": "separate", "cycleway:right": "lane"},
        {"highway": "service", "service": "parking_aisle"},
        None,
    ]
    ways = [
        {"id": i, "node_ids": [1, 2], "tags": tags}
        for i, tags in enumerate(included_tags + excluded_tags)
    ]
    imported_rows = importing.extract_highways(
        frame(spark, "osm_ways", ways), frame(spark, "osm_nodes", NODES)
    ).collect()
    assert sorted(row.osm_id for row in imported_rows) == list(
        range(len(included_tags))
    )
    assert {row.bicycle for row in imported_rows} == {""}


def test_mercator_projection_spans_world_bounds(spark):
    origin, corner = sorted(
        importing.project_mercator(frame(spark, "osm_nodes", NODES)).collect()
    )
    assert origin[1:] == pytest.approx((0, 0), abs=1e-6)
    assert corner[1:] == pytest.approx((HALF_WORLD, HALF_WORLD), rel=1e-5)
    assert max(corner[1:]) <= HALF_WORLD


def test_eligible_ways_without_valid_geometry_are_quarantined(spark, tmp_path, output):
    node_id_lists = [[2, 1, 2], None, [1], [1, 99], [1, None], [1, 3]]
    ways = [
        {"id": i, "node_ids": ids, "tags": {"highway": "path"}}
        for i, ids in enumerate(node_id_lists)
    ]
    ways.append({"id": 9, "node_ids": [], "tags": {"building": "yes"}})
    source = write_source(tmp_path, osm_nodes=NODES, osm_ways=ways)

    (imported_row,) = imports.highway_import(spark, source, output).collect()
    assert [x > 0 for x, _ in points(imported_row.geometry)] == [True, False, True]
    rejected_df = (
        Release(spark, output).read(catalog.REJECTED_WAYS).select("osm_id", "reason")
    )
    assert dict(rejected_df.collect()) == {
        1: "too_short",
        2: "too_short",
        3: "missing_node",
        4: "missing_node",
        5: "bad_node",
    }


def test_member_geometry_is_resolved_by_member_type(spark, tmp_path, output):
    members = [
        {"member_type": member_type, "ref": ref}
        for member_type, ref in [(0, 1), (1, 1), (2, 1), (1, 2)]
    ]
    tags = {"type": "route", "route": "hiking", "network": "rwn"}
    source = write_source(
        tmp_path,
        osm_nodes=NODES,
        osm_ways=[{"id": 1, "node_ids": [1, 2]}],
        osm_relations=[{"id": 7, "members": members, "tags": tags}],
    )
    members_df = imports.route_member_import(spark, source, output)
    geometry_sizes = members_df.selectExpr(
        "member_type", "osm_id", "size(geometry)"
    ).collect()
    assert sorted(geometry_sizes) == [(0, 1, 1), (1, 1, 2), (1, 2, None), (2, 1, None)]
    report_df = Release(spark, output).read(catalog.UNLOCATED_MEMBERS)
    assert report_df.collect() == [(7, 2, "", "no_line")]


def test_missing_or_mistyped_column_raises_schema_mismatch(spark):
    invalid_df = frame(spark, "roads", []).selectExpr("string(osm_id)", "geometry")
    with pytest.raises(
        SchemaMismatchError, match="osm_id should be bigint but is string.*is missing"
    ):
        conform_to_schema(invalid_df, "roads")


def test_read_input_supports_other_formats_and_ignores_extra_columns(spark, tmp_path):
    roads_df = frame(spark, "roads", [highway(1)])
    roads_df.selectExpr("5 AS lanes", "*").write.orc(str(tmp_path / "roads.orc"))
    assert (
        read_input(spark, str(tmp_path), "roads", "orc").collect() == roads_df.collect()
    )
