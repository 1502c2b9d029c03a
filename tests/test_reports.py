"""Test reports and data quality checks against hand-computed results."""

from pytest import approx

from tests.support import (
    highway,
    line,
    member,
    node,
    make_relation,
    collect_sorted_rows,
    way,
    write_source,
)
from trailweave.plans import catalog
from trailweave.plans.extract import imports
from trailweave.plans.extract.regions import extract_region_split, region_source
from trailweave.plans.facilities.reports import facility_road_mismatches
from trailweave.plans.facilities.rules import side_tag_audit
from trailweave.plans.network import analysis
from trailweave.plans.routes import quality, reports
from trailweave.plans.routes.build import long_distance_lines
from trailweave.plans.tiles.reports import heaviest_tiles, layer_field_catalog
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Release


def make_horizontal_line(*xs, y=0):
    return line(*((x, y) for x in xs))


def road(osm_id, geometry, road_class="residential"):
    return {"osm_id": osm_id, "highway": road_class, "geometry": geometry}


def test_tag_mapping_applies_accept_require_reject_and_column_rules(spark, tmp_path):
    rules = [
        ("water", "accept", "waterway", "__any__"),
        ("water", "require", "boat", "yes"),
        ("water", "require", "boat", "permit"),
        ("water", "reject", "tunnel", "yes"),
        ("water", "column", "name", None),
        ("water", "column", "boat", None),
        ("nothing", "require", "boat", "yes"),
    ]
    columns = ("rule_id", "target", "kind", "tag_key", "tag_value")
    ways = [
        way(1, [], waterway="river", boat="permit"),
        way(2, [], waterway="river", boat="Yes"),
        way(3, [], waterway="canal", boat="yes", tunnel="yes"),
        way(4, [], waterway=None, boat="yes"),
    ]
    rules = [dict(zip(columns, (rule_id, *rule))) for rule_id, rule in enumerate(rules)]
    source = write_source(tmp_path, osm_ways=ways, mapping_rules=rules)
    assert collect_sorted_rows(imports.tag_mapping(spark, source)) == [
        ("water", 1, ["", "permit"])
    ]


def test_tag_frequency_denominator_includes_untagged_ways(spark, tmp_path):
    ways = [way(1, [], a="", b="x"), way(2, [], a="", b="X")]
    ways += [way(3, [], c=None), way(4, [], c=None)]
    source = write_source(
        tmp_path, osm_ways=ways + [way(osm_id, []) for osm_id in range(5, 1001)]
    )
    assert collect_sorted_rows(imports.frequent_way_tags(spark, source)) == [
        ("a", "", 2)
    ]


def test_integrity_report_covers_all_violation_types(spark, tmp_path):
    source = write_source(
        tmp_path,
        osm_nodes=[node(1, 0), node(2, 0, lat=89)],
        osm_ways=[way(1, [1, 1]), way(2, [2]), way(3, [1, None, 7, 7])],
        osm_relations=[
            make_relation(1),
            make_relation(2, ways=[3], nodes=[3], relations=[1, 3]),
        ],
    )
    assert collect_sorted_rows(imports.extract_integrity_report(spark, source)) == [
        (0, 2, "bad_position", 1),
        (1, 2, "bad_node", 1),
        (1, 2, "too_short", 1),
        (1, 3, "missing_node", 3),
        (2, 1, "no_members", 1),
        (2, 2, "missing_member", 2),
    ]


def test_regions_contain_complete_ways_and_import_independently(
    spark, tmp_path, output
):
    source = write_source(
        tmp_path,
        osm_nodes=[
            node(1, -0.01),
            node(2, 0),
            node(3, 0.01),
            node(4, None),
            node(5, None),
        ],
        osm_ways=[
            way(1, [1, 2], highway="path"),
            way(2, [3, 4, 9], highway="path"),
            way(3, [5]),
        ],
        osm_relations=[
            make_relation(1, ways=[2], relations=[3]),
            make_relation(2, relations=[1, 9]),
            make_relation(3, relations=[2]),
            make_relation(4, ways=[3], relations=[4]),
            make_relation(5, nodes=[1, 4]),
        ],
    )
    regions_df = extract_region_split(spark, source, output)

    def get_region_elements(tile_x):
        return collect_sorted_rows(
            regions_df.where(f"tile_x = {tile_x}"), "element_type", "id", "inside"
        )

    assert collect_sorted_rows(regions_df.select("tile_x", "tile_y").distinct()) == [
        (1023, 1024),
        (1024, 1024),
    ]
    assert get_region_elements(1023) == [
        (0, 1, True),
        (0, 2, False),
        (1, 1, True),
        (2, 5, True),
    ]
    assert get_region_elements(1024)[:4] == [
        (0, 1, False),
        (0, 2, True),
        (0, 3, True),
        (0, 4, False),
    ]
    assert get_region_elements(1024)[4:] == [
        (1, 1, True),
        (1, 2, True),
        (2, 1, True),
        (2, 2, True),
        (2, 3, True),
    ]
    unplaced_df = Release(spark, output).read(catalog.UNPLACED_ELEMENTS)
    assert collect_sorted_rows(unplaced_df) == [(0, 5), (1, 3), (2, 4)]

    west_source = region_source(output, 1023, 1024)
    assert collect_sorted_rows(
        imports.highway_import(spark, west_source), "osm_id", "size(geometry)"
    ) == [(1, 2)]
    assert all(
        "tile_x=1023" in file
        for file in read_input(spark, west_source, "osm_nodes").inputFiles()
    )


def test_side_tag_audit_reports_ignored_and_overridden_tags(spark, tmp_path):
    ways = [
        highway(1, cycleway="Lane"),
        highway(2, highway="cycleway", cycleway_left="track"),
        highway(3, cycleway="lane", cycleway_both="track", cycleway_left="no"),
        highway(4, cycleway="lane", cycleway_both="lane"),
    ]
    assert collect_sorted_rows(
        side_tag_audit(spark, write_source(tmp_path, highways=ways * 2))
    ) == [
        (1, "cycleway", "unknown_value", "Lane"),
        (2, "cycleway_left", "on_cycleway", "track"),
        (3, "cycleway", "shadowed", "lane"),
        (3, "cycleway_left", "ignored_no", "no"),
    ]


def test_reports_mismatches_between_facilities_and_base_map_roads(spark, tmp_path):
    geometry = make_horizontal_line(0, 9)
    ways = [highway(osm_id, geometry, cycleway="lane") for osm_id in range(1, 5)] + [
        highway(5)
    ]
    roads = [road(2, geometry), road(2, geometry), road(3, geometry[::-1])]
    roads += [road(4, geometry), road(4, [], None)]
    source = write_source(tmp_path, highways=ways, roads=roads)
    assert collect_sorted_rows(facility_road_mismatches(spark, source)) == [
        (1, "no_road", 0),
        (3, "geometry_differs", 1),
        (4, "class_differs", 2),
        (4, "several_rows", 2),
        (4, "unsound_geometry", 2),
    ]


def test_route_visibility_facility_coverage_and_length_by_network(spark, tmp_path):
    geometries = {
        1: make_horizontal_line(0, 1000),
        2: make_horizontal_line(1000, 3000),
        3: make_horizontal_line(3000, 7000),
        4: make_horizontal_line(7000, 15000),
    }
    members = [
        member(9, osm_id, geometry) for osm_id, geometry in geometries.items()
    ] * 2
    members += [
        member(5, 1, geometries[1], network="ncn"),
        member(4, 2, geometries[2], network="ncn"),
    ]
    ways = [highway(1, highway="cycleway"), highway(2, cycleway="lane"), highway(3)]
    source = write_source(tmp_path, route_members=members, highways=ways)

    assert collect_sorted_rows(reports.route_visibility(spark, source)) == [
        (4, "bicycle", 1, 1, None, 0),
        (5, "bicycle", 1, 1, None, 0),
        (9, "bicycle", 4, 2, 4, 1),
    ]
    assert collect_sorted_rows(reports.route_facility_coverage(spark, source)) == [
        (4, 1, 2000, 0, 2000, 0, 0),
        (5, 1, 1000, 1000, 0, 0, 0),
        (9, 4, 15000, 1000, 2000, 4000, 8000),
    ]
    # At the equator, one Mercator unit equals one metre.
    assert collect_sorted_rows(reports.route_length_by_network(spark, source)) == [
        ("bicycle", 2, 2, 2, 3000, approx(3)),
        ("bicycle", 4, 2, 1, 12000, approx(12)),
    ]


def test_long_distance_lines_and_pyramid_zoom_summary(spark, tmp_path):
    members = [
        member(1, 1, make_horizontal_line(0, 1000, 2000), network="ncn"),
        member(2, 2, make_horizontal_line(0, 6000, y=50), network="ncn"),
        member(3, 3, make_horizontal_line(0, 9000, y=99), network="rcn"),
    ]
    source = write_source(tmp_path, route_members=members)
    assert collect_sorted_rows(long_distance_lines(spark, source), "line_id") == [(2,)]
    assert collect_sorted_rows(
        reports.pyramid_zoom_summary(spark, source).where("level = 2")
    ) == [
        *((zoom, 2, 1, 2, 6000, 0.75) for zoom in (5, 6)),
        *((zoom, 2, 2, 4, 8000, 1) for zoom in range(7, 13)),
        (13, 2, 2, 5, 8000, 1),
    ]


def test_detects_gaps_between_dangling_endpoints_with_matching_attributes(
    spark, tmp_path
):
    members = [
        member(1, 1, make_horizontal_line(0, 100)),
        member(1, 2, make_horizontal_line(200, 125)),
        member(1, 3, make_horizontal_line(225.5, 300)),
        member(2, 4, make_horizontal_line(-90, -1), name="other"),
    ]
    gaps_df = quality.route_gap_candidates(
        spark, write_source(tmp_path, route_members=members)
    )
    assert collect_sorted_rows(gaps_df) == [(1, "end", 2, "end", 25)]


def test_guideposts_snap_to_the_nearest_segment_of_their_own_route(spark, tmp_path):
    def make_guidepost(relation_id, node_id, x, y):
        return member(
            relation_id, node_id, line((x, y)), member_type=0, role="guidepost"
        )

    members = [
        member(1, 7, make_horizontal_line(0, 100)),
        member(1, 6, make_horizontal_line(0, 100, y=20)),
    ]
    members += [
        make_guidepost(1, 1, 50, 3),
        make_guidepost(1, 2, 50, 10),
        make_guidepost(1, 3, 30_100, -40_000),
    ]
    members += [make_guidepost(2, 1, 50, 3)]
    snapped_df = quality.guidepost_snapping(
        spark, write_source(tmp_path, route_members=members)
    )
    assert collect_sorted_rows(snapped_df) == [
        (1, 1, 7, 3),
        (1, 2, 6, 10),
        (1, 3, 7, 50_000),
        (2, 1, None, None),
    ]


def test_ways_are_split_only_at_junctions_of_rideable_ways(spark, tmp_path):
    ways = [
        highway(1, make_horizontal_line(0, 10, 10, 20, 30), oneway="yes"),
        highway(2, line((20, 0), (20, 5)), highway="cycleway"),
        highway(3, line((10, 0), (10, 5)), highway="footway"),
    ]
    edges_df = analysis.cycling_directed_edges(
        spark, write_source(tmp_path, highways=ways)
    )
    assert collect_sorted_rows(edges_df) == [
        (1, 0, 1, 0, 0, 20, 0, 20),
        (1, 1, 1, 20, 0, 30, 0, 10),
        (2, 0, -1, 20, 5, 20, 0, 5),
        (2, 0, 1, 20, 0, 20, 5, 5),
    ]


def test_reports_route_access_conflicts(spark, tmp_path):
    ways = [
        highway(1, oneway="yes"),
        highway(2, highway="steps"),
        highway(3, highway="cycleway"),
    ]
    roles = [(1, "forward"), (2, "reverse"), (2, "backward"), (3, ""), (4, "forward")]
    members = [member(1, osm_id, None, role=role) for osm_id, role in roles]
    members += [member(2, 1, None), member(3, 2, None, route="hiking")]
    source = write_source(tmp_path, route_members=members, highways=ways * 2)
    assert collect_sorted_rows(analysis.route_access_conflicts(spark, source)) == [
        (1, 2, -1, "no_access", "steps"),
        (1, 4, 1, "not_imported", None),
        (2, 1, -1, "wrong_way", "residential"),
    ]


def test_missing_links_ignore_direction_and_never_cross_a_third_island(spark, tmp_path):
    spur_x_by_id = {1: 0, 2: 300, 3: 400, 4: 1400, 5: 2401}
    ways = [
        highway(osm_id, line((x, 0), (x, 10 * osm_id)), highway="cycleway")
        for osm_id, x in spur_x_by_id.items()
    ]
    ways += [
        highway(8, make_horizontal_line(0, 100), oneway="yes"),
        highway(9, make_horizontal_line(2401, 1400, 400, 300, 100)),
    ]
    links_df = analysis.facility_missing_links(
        spark, write_source(tmp_path, highways=ways)
    )
    assert collect_sorted_rows(links_df) == [
        (1, 2, 300, 30),
        (2, 3, 100, 50),
        (3, 4, 1000, 70),
    ]


def test_heaviest_tiles_and_layer_field_catalog(spark, tmp_path):
    ways = [
        highway(1, make_horizontal_line(1500, 1600, y=-1500), highway="cycleway"),
        highway(
            2,
            make_horizontal_line(3500, 3550, 3600, y=-1500),
            highway="path",
            bicycle="yes",
            oneway="yes",
        ),
    ]
    source = write_source(
        tmp_path,
        highways=ways,
        roads=[road(2, ways[1]["geometry"], "path")],
        route_members=[member(1, 1, ways[0]["geometry"], name="Ring")],
    )
    assert collect_sorted_rows(heaviest_tiles(spark, source).where("zoom > 12")) == [
        ("facility", 13, 4096, 4096, 1, 2, 5),
        ("facility", 14, 8192, 8192, 2, 1, 2),
        ("facility", 14, 8193, 8192, 1, 1, 3),
        ("route", 13, 4096, 4096, 1, 1, 2),
        ("route", 14, 8192, 8192, 1, 1, 2),
    ]
    assert collect_sorted_rows(layer_field_catalog(spark, source)) == [
        ("facility", "access_left", "0", 1, 11, False),
        ("facility", "access_right", "1", 1, 11, True),
        ("facility", "facility", "cycleway", 1, 11, True),
        ("facility", "facility_right", "pedestrian", 1, 11, False),
        ("facility", "highway", "cycleway", 1, 11, None),
        ("facility", "highway", "path", 1, 11, None),
        ("route", "bicycle_name", "Ring", 1, 11, None),
        ("route", "bicycle_network", "4", 1, 11, True),
        ("route", "bicycle_ref", "", 1, 11, None),
    ]


def test_islands_are_connected_by_any_shared_vertex_but_not_by_non_facility_roads(
    spark, tmp_path
):
    ways = [
        highway(5, make_horizontal_line(0, 10, 20), cycleway="lane"),
        highway(2, line((10, 0), (10, 7)), highway="cycleway"),
        highway(1, make_horizontal_line(20, 30)),
        highway(3, make_horizontal_line(30, 34), cycleway="track"),
        highway(4, line((5, -1), (5, 1)), highway="cycleway"),
    ]
    islands_df = analysis.facility_islands(
        spark, write_source(tmp_path, highways=ways * 2)
    )
    assert collect_sorted_rows(islands_df) == [
        (2, 2, 2, 27),
        (3, 3, 1, 4),
        (4, 4, 1, 2),
        (5, 2, 2, 27),
    ]


def test_route_continuity_ignores_excursions_and_other_routes(spark, tmp_path):
    members = [
        member(1, 4, make_horizontal_line(0, 1)),
        member(1, 3, make_horizontal_line(2, 1)),
        member(1, 6, make_horizontal_line(3, 4)),
    ]
    members += [
        member(1, 5, make_horizontal_line(2, 3), role="excursion"),
        member(2, 5, make_horizontal_line(2, 3)),
    ]
    components_df = quality.route_continuity(
        spark, write_source(tmp_path, route_members=members)
    )
    assert collect_sorted_rows(components_df) == [
        (1, 3, 2, 2),
        (1, 6, 1, 2),
        (2, 5, 1, 1),
    ]


def test_builds_route_and_facility_layers_from_raw_extract(spark, tmp_path):
    source = write_source(
        tmp_path,
        osm_nodes=[node(1, 0), node(2, 0.001), node(3, 0.002)],
        osm_ways=[
            way(8, [1, 2], highway="residential", cycleway="lane", oneway="yes"),
            way(7, [3, 2], highway="cycleway"),
            way(9, [1, 3], highway="motorway", cycleway="lane"),
        ],
        osm_relations=[make_relation(1, ways=[8, 7], network="rcn")],
    )
    routes_df = imports.extract_to_route_layer(spark, source)
    x_coords_expr = "transform(geometry, point -> int(point.x))"
    assert collect_sorted_rows(
        routes_df, "zoom", "line_id", "bicycle_network", x_coords_expr
    ) == [
        *((zoom, 7, 3, [222, 0]) for zoom in (10, 11, 12)),
        (13, 7, 3, [222, 111, 0]),
    ]
    features_df = imports.extract_to_facility_layer(spark, source).drop(
        "geometry", "highway"
    )
    assert collect_sorted_rows(features_df) == [
        (7, "cycleway", None, None, None, None, None),
        (8, None, None, None, 0, "lane", 1),
    ]
