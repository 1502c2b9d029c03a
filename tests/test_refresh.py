"""Test that an incremental refresh matches a full rebuild and updates only the affected data."""

import random

import pytest

from tests.support import edit, frame, highway, line, member, write_source
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.plans import catalog
from trailweave.plans.facilities.refresh import facility_table_refresh
from trailweave.plans.routes.changes import lines_without_equal
from trailweave.plans.tiles.expiry import route_tile_expiry
from trailweave.sources.releases import Release

# Ways 1-4 form a line, 5 is a spur at the junction of 2 and 3, and 6-7 loop back to the start.
SHAPES = {
    1: line((0, 0), (3000, 0)),
    2: line((3000, 0), (6000, 0)),
    3: line((6000, 0), (9000, 0)),
    4: line((9000, 0), (12000, 0)),
    5: line((6000, 0), (6000, 3000)),
    6: line((6000, 0), (3000, 3000)),
    7: line((3000, 3000), (0, 0)),
}

# Each case: (stored ways, edits, removed lines, added lines). Negative IDs delete, positive insert.
EDIT_CASES = {
    "rewriting a relation changes nothing": ([1, 2], [-1, -2, 1, 2], [], []),
    "losing the middle way splits a line": ([1, 2, 3], [-2], [[1, 2, 3]], [[1], [3]]),
    "a way at the end extends a line": ([1, 2], [3], [[1, 2]], [[1, 2, 3]]),
    "a way in a gap joins two lines": ([1, 3], [2], [[1], [3]], [[1, 2, 3]]),
    "a third arm splits a line": ([1, 2, 3], [5], [[1, 2, 3]], [[1, 2], [3], [5]]),
    "losing the third arm fuses the others": (
        [2, 3, 5],
        [-5],
        [[2], [3], [5]],
        [[2, 3]],
    ),
    "an untouched junction holds": ([2, 3, 5], [1, 4], [[2], [3]], [[1, 2], [3, 4]]),
    "a ring opens where it is cut": ([1, 2, 6, 7], [-6], [[1, 2, 6, 7]], [[7, 1, 2]]),
    "a line closes into a ring": ([1, 2, 7], [6], [[7, 1, 2]], [[1, 2, 6, 7]]),
    "an insert that is deleted again is gone": ([1], [2, -2], [], []),
    "a deleted line leaves no trace": ([1], [-1], [[1]], []),
}


def test_deleted_line_does_not_expire_tiles_when_duplicate_remains(spark, tmp_path):
    straight = line((100, 100), (400, 100))
    bent = line((100, 100), (250, 101), (400, 100))
    members = [member(1, way_id, straight) for way_id in (1, 2, 3, 4)] + [
        member(1, 5, bent)
    ]
    members.append(member(2, 6, straight[::-1], name="drawn backwards"))
    events = [edit(1, members[4], None), edit(2, members[3], None)]
    source = write_source(tmp_path / "a", route_members=members, member_changes=events)
    # Below zoom 13, the bent line simplifies to the same geometry as the remaining straight lines.
    assert {row.zoom for row in route_tile_expiry(spark, source).collect()} == {13, 14}

    events = [edit(1, members[5], None)]
    source = write_source(tmp_path / "b", route_members=members, member_changes=events)
    assert lines_without_equal(spark, source).isEmpty()


def test_only_edited_facilities_are_recomputed(spark, tmp_path, output):
    ways = [highway(osm_id, cycleway="lane") for osm_id in (1, 2, 3, 4)] + [highway(5)]
    events = [
        edit(1, ways[0], ways[0] | {"cycleway": "track"}),
        edit(2, ways[1], ways[1] | {"highway": "cycleway"}),
        edit(3, ways[4], ways[4] | {"oneway": "yes"}),
        edit(4, ways[2], None, op="TRUNCATE"),
        edit(5, None, ways[3], op="DELETE"),
    ]
    source = write_source(tmp_path, highways=ways, highway_changes=events)
    facilities_df = facility_table_refresh(spark, source, output)
    assert sorted(
        facilities_df.select("osm_id", "facility_right", "refreshed").collect()
    ) == [
        (1, "track", True),
        (3, "lane", False),
        (4, "lane", False),
    ]
    rejected_df = Release(spark, output).read(catalog.rejected_edits(HIGHWAY_FEED))
    assert dict(rejected_df.select("seq", "reason").collect()) == {
        4: "unknown_op",
        5: "no_image",
    }
