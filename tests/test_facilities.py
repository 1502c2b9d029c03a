"""Tests for left/right facility resolution, using hand-computed cases and all tag combinations."""

from itertools import product

import pytest

from tests.support import assert_matches_sql, frame, highway, line, write_source
from trailweave.layers import SIDE_FIELDS
from trailweave.operators import facilities
from trailweave.plans import catalog
from trailweave.plans.facilities import build
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Release

STREET = line((0, 0), (50, 0))

# Tag overrides for a residential street, then the expected left and right facility and access.
SIDE_CASES = [
    ({}, (None, -1, None, 1)),
    ({"cycleway": "lane"}, ("lane", -1, "lane", 1)),
    ({"cycleway": "lane", "oneway": "yes"}, (None, 0, "lane", 1)),
    (
        {"cycleway": "lane", "oneway": "yes", "oneway_bicycle": "no"},
        ("lane", -1, "lane", 1),
    ),
    ({"cycleway": "lane", "oneway": "-1"}, ("lane", -1, "lane", 1)),
    ({"cycleway": "lane", "oneway_bicycle": "yes"}, ("lane", -1, "lane", 1)),
    ({"cycleway": "track", "junction": "roundabout"}, (None, 0, "track", 1)),
    ({"cycleway": "separate"}, ("track", -1, "track", 1)),
    ({"cycleway": "opposite_lane", "oneway": "yes"}, ("lane", -1, None, 1)),
    ({"cycleway": "opposite", "oneway": "yes"}, (None, -1, None, 1)),
    ({"cycleway": "Lane"}, (None, -1, None, 1)),
    ({"cycleway_left": "lane"}, ("lane", 1, None, 1)),
    ({"cycleway_right": "track", "cycleway": "lane"}, ("lane", -1, "track", 1)),
    ({"cycleway_right": "opposite", "cycleway": "lane"}, ("lane", -1, "lane", -1)),
    (
        {"cycleway_both": "share_busway", "cycleway": "lane"},
        ("busway", -1, "busway", 1),
    ),
    ({"cycleway_both": "no", "cycleway": "lane"}, (None, -1, None, 1)),
    ({"cycleway_left": "no", "cycleway": "lane"}, ("lane", -1, "lane", 1)),
    ({"highway": "footway", "bicycle": "yes"}, ("pedestrian", -1, "pedestrian", 1)),
    (
        {"highway": "path", "bicycle": "designated", "oneway": "yes"},
        (None, 0, "pedestrian", 1),
    ),
    ({"highway": "footway"}, (None, None, None, None)),
    ({"highway": "footway", "cycleway_right": "lane"}, (None, None, "lane", 1)),
    ({"highway": "steps"}, (None, None, None, None)),
    ({"highway": "steps", "ramp_bicycle": "yes"}, (None, -1, None, 1)),
    ({"highway": "cycleway", "cycleway_right": "lane"}, (None, None, None, None)),
]


@pytest.fixture(scope="module")
def resolved(spark):
    ways_df = frame(
        spark,
        "highways",
        [highway(i, **tags) for i, (tags, _) in enumerate(SIDE_CASES)],
    )
    rows = (
        facilities.with_side_columns(ways_df).select("osm_id", *SIDE_FIELDS).collect()
    )
    return {row.osm_id: row[1:] for row in rows}


@pytest.mark.parametrize(
    "case", range(len(SIDE_CASES)), ids=[str(tags) for tags, _ in SIDE_CASES]
)
def test_resolves_facility_and_access_per_side(resolved, case):
    assert resolved[case] == SIDE_CASES[case][1]


def test_row_and_column_based_resolution_match_sql_for_all_tag_combinations(
    spark, tmp_path
):
    cycleway_values = ["", "no", "lane", "opposite_track", "opposite", "crossing"]
    road_tags = [
        {},
        {"highway": "path"},
        {"highway": "path", "bicycle": "yes"},
        {"highway": "steps"},
    ]
    direction_tags = [
        {},
        {"junction": "roundabout"},
        {"oneway": "yes", "oneway_bicycle": "no"},
    ]
    columns = ("cycleway", "cycleway_left", "cycleway_right", "cycleway_both")
    combinations = product(
        road_tags, direction_tags, product(cycleway_values, repeat=len(columns))
    )
    rows = [
        highway(osm_id, **road, **direction, **dict(zip(columns, values)))
        for osm_id, (road, direction, values) in enumerate(combinations)
    ]
    source = write_source(tmp_path, highways=rows)
    ways_df = read_input(spark, source, "highways")
    pivoted_df = facilities.pivot_sides(
        facilities.resolve_sides(facilities.build_side_candidates(ways_df))
    )

    assert_matches_sql(
        facilities.filter_with_facility(pivoted_df), "facility_table_build", source
    )
    assert_matches_sql(
        facilities.build_facility_table(ways_df), "facility_table_build", source
    )


def test_cycleway_direction_depends_only_on_oneway_and_junction_tags(spark):
    direction_tags = [
        {},
        {"oneway": "yes", "oneway_bicycle": "no"},
        {"junction": "roundabout"},
    ]
    ways = [
        highway(i, STREET, highway="cycleway", **tags)
        for i, tags in enumerate(direction_tags)
    ]
    rows = facilities.select_dedicated_cycleways(
        frame(spark, "highways", ways * 2)
    ).collect()
    assert sorted((row.osm_id, row.facility, row.access) for row in rows) == [
        (0, "cycleway", None),
        (1, "cycleway", 1),
        (2, "cycleway", 1),
    ]


def test_unrenderable_features_are_reported(spark, tmp_path, output):
    highways = [highway(osm_id, STREET, cycleway="lane") for osm_id in (1, 2, 3)]
    highways.append(highway(4, [], highway="cycleway"))
    source = write_source(
        tmp_path, highways=highways, roads=[highway(1, STREET), highway(2, None)]
    )

    layer_df = build.facility_layer_build(spark, source, output)
    assert [row.osm_id for row in layer_df.collect()] == [1]
    report_rows = Release(spark, output).read(catalog.UNDRAWN_FACILITIES).collect()
    assert sorted(report_rows) == [
        (2, "unsound_geometry"),
        (3, "no_road"),
        (4, "unsound_geometry"),
    ]


def test_conflicting_way_rows_abort_publish(spark, tmp_path, output):
    highways = [highway(1, cycleway="lane"), highway(1, cycleway="track")]
    with pytest.raises(build.ConflictingRowsError, match="way 1 "):
        build.facility_table_build(
            spark, write_source(tmp_path, highways=highways), output
        )
    assert Release(spark, output).number == 0
