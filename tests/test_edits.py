"""Tests for change feed processing, with hand-computed expected results."""

from datetime import datetime, timedelta

import pytest

from tests.support import (
    NOON,
    make_diff,
    edit,
    highway,
    line,
    member,
    node,
    make_relation,
    collect_sorted_rows,
    way,
    write_source,
)
from trailweave.functions.tiling import ZOOM_0_SCALE
from trailweave.plans.facilities import refresh as facilities
from trailweave.plans.routes import changes
from trailweave.plans.tiles.expiry import facility_tile_expiry
from trailweave.streaming import logs
from trailweave.streaming.requests import stale_requests_stream

WEST = line((0, 0), (100, 0))
EAST = line((100, 0), (200, 0))
FAR = line((0, 900), (100, 900))


def on(osm_id, geometry=WEST, relation_id=1, **columns):
    return member(relation_id, osm_id, geometry, **columns)


MEMBER_EVENTS = [
    # Inserted and then deleted.
    edit(1, None, on(1)),
    edit(2, on(1), None),
    # Updated and then deleted.
    edit(3, on(2, name="a"), on(2, name="b")),
    edit(4, on(2, name="b"), None),
    # Reinserted unchanged in one relation (null is normalized to '') and renamed in another.
    edit(5, on(3), None),
    edit(6, None, on(3, name=None)),
    edit(7, on(3, relation_id=2, name="a"), on(3, relation_id=2, name="A")),
    # One geometry reversed, another changed from null to empty.
    edit(8, on(4), on(4, WEST[::-1])),
    edit(9, on(5, None), on(5, [])),
    # Deleted in one batch and restored in the next.
    edit(10, on(6), None),
    edit(11, None, on(6), batch_id=2),
    # Role changed from main line to excursion.
    edit(12, on(7), on(7, role="excursion")),
    # Ignored events: non-way member, unknown operation and missing after image.
    edit(13, None, on(8, member_type=0)),
    edit(14, on(9), on(9), op="UPSERT"),
    edit(15, on(9), None, op="INSERT"),
]


@pytest.fixture(scope="module")
def member_feed(tmp_path_factory):
    events = MEMBER_EVENTS[::-1] + MEMBER_EVENTS[2:6]
    return write_source(tmp_path_factory.mktemp("feed"), member_changes=events)


def test_change_log_deduplicates_way_images(spark, member_feed):
    log_df = logs.member_change_capture_stream(spark, member_feed)
    assert [seq for (seq,) in collect_sorted_rows(log_df.where("is_old"), "seq")] == [
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
    ]
    assert collect_sorted_rows(log_df.where("NOT is_old"), "seq", "name", "role") == [
        (1, "", ""),
        (3, "b", ""),
        (6, "", ""),
        (7, "A", ""),
        (8, "", ""),
        (9, "", ""),
        (11, "", ""),
        (12, "", "excursion"),
    ]


def test_compaction_keeps_first_before_image_and_last_after_image(spark, member_feed):
    compacted_df = changes.member_change_compaction(spark, member_feed)
    assert collect_sorted_rows(compacted_df, "osm_id", "seq", "is_old", "name") == [
        (2, 3, True, "a"),
        (3, 5, True, ""),
        (3, 6, False, ""),
        (3, 7, False, "A"),
        (3, 7, True, "a"),
        (4, 8, False, ""),
        (4, 8, True, ""),
        (5, 9, False, ""),
        (5, 9, True, ""),
        (6, 10, True, ""),
        (6, 11, False, ""),
        (7, 12, False, ""),
        (7, 12, True, ""),
    ]


def test_net_changes_drop_unchanged_pairs_and_non_main_roles(spark, member_feed):
    net_changes_df = changes.member_net_changes(spark, member_feed)
    assert collect_sorted_rows(
        net_changes_df, "osm_id", "relation_id", "batch_id", "is_old"
    ) == [
        (2, 1, 1, True),
        (3, 2, 1, False),
        (3, 2, 1, True),
        (4, 1, 1, False),
        (4, 1, 1, True),
        (5, 1, 1, False),
        (5, 1, 1, True),
        (6, 1, 1, True),
        (6, 1, 2, False),
        (7, 1, 1, True),
    ]


def test_rebuild_candidates_include_after_images_and_all_members_of_affected_lines(
    spark, tmp_path
):
    existing_rows = [
        on(1),
        on(1),
        on(2, EAST),
        on(2, EAST, 5, role="excursion"),
        on(3, FAR),
    ]
    events = [edit(1, on(1), on(1, name="new")), edit(2, None, on(4, None))]
    events += [edit(3, on(3, FAR), on(3, FAR))]
    source = write_source(tmp_path, route_members=existing_rows, member_changes=events)
    assert collect_sorted_rows(
        changes.rebuild_candidates(spark, source), "relation_id", "osm_id", "name"
    ) == [
        (1, 1, ""),
        (1, 1, "new"),
        (1, 2, ""),
        (1, 4, ""),
        (5, 2, ""),
    ]


LANE = highway(1, WEST, cycleway="lane")
TRACK = highway(1, WEST, cycleway="track")
HIGHWAY_EVENTS = [
    edit(1, LANE, TRACK),
    edit(2, TRACK, LANE, received_at=NOON + timedelta(seconds=3600)),
    edit(3, TRACK, TRACK, batch_id=2, received_at=NOON + timedelta(seconds=3601)),
    edit(4, TRACK, None, batch_id=3),
    edit(5, TRACK, LANE, batch_id=4),
    edit(6, None, LANE, batch_id=4, changed_at=NOON - timedelta(seconds=1)),
    edit(7, highway(2), None, op="TRUNCATE"),
]


@pytest.fixture(scope="module")
def highway_feed(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("feed"),
        highways=[LANE, LANE],
        highway_changes=HIGHWAY_EVENTS[::-1] + HIGHWAY_EVENTS[:3],
        member_changes=[edit(1, None, on(1)), edit(2, None, on(8, member_type=0))],
    )


def test_changed_ways_are_counted_per_batch(spark, highway_feed):
    changed_df = logs.changed_ways_stream(spark, highway_feed)
    assert collect_sorted_rows(changed_df) == [
        (1, 1, 2, 2),
        (2, 1, 1, 3),
        (3, 1, 1, 4),
        (4, 1, 2, 6),
    ]


def test_activity_is_counted_per_feed_and_hour(spark, highway_feed):
    assert collect_sorted_rows(logs.edit_activity_stream(spark, highway_feed)) == [
        ("highway", datetime(2024, 3, 4, 11), 1, 0, 0, 1, 0),
        ("highway", NOON, 0, 4, 1, 2, 1),
        ("member", NOON, 2, 0, 0, 1, 0),
    ]


def test_history_skips_reverted_edits_and_leaves_gap_after_delete(spark, highway_feed):
    history_df = facilities.facility_history(spark, highway_feed)
    assert collect_sorted_rows(
        history_df, "version", "from_batch", "to_batch", "facility_right"
    ) == [
        (1, None, 2, "lane"),
        (2, 2, 3, "track"),
        (3, 4, None, "lane"),
    ]


def test_audit_reports_each_inconsistency_type(spark, highway_feed):
    assert collect_sorted_rows(facilities.highway_feed_audit(spark, highway_feed)) == [
        (3, 1, "UPDATE", "stale_before"),
        (5, 1, "UPDATE", "missing_row"),
        (6, 1, "INSERT", "already_exists"),
    ]


def test_moved_facility_expires_old_and_new_tiles(spark, tmp_path):
    old_geometry, new_geometry = (
        line((x, -1500), (x + 100, -1500)) for x in (1500, 3500)
    )
    lane = highway(1, old_geometry, cycleway="lane")
    plain_road = highway(2, old_geometry)
    events = [
        edit(1, lane, lane | {"geometry": new_geometry}),
        edit(2, plain_road, None),
    ]
    source = write_source(tmp_path, highways=[lane, plain_road], highway_changes=events)
    assert collect_sorted_rows(facility_tile_expiry(spark, source)) == [
        (11, 1024, 1024, 1),
        (12, 2048, 2048, 1),
        (13, 4096, 4096, 1),
        (14, 8192, 8192, 1),
        (14, 8193, 8192, 1),
    ]


def test_requests_are_stale_between_change_and_receipt_regardless_of_delay(
    spark, tmp_path
):
    def make_request(request_id, offset_seconds, zoom=14, ymin=0.0):
        bbox = {"xmin": 0.0, "ymin": ymin, "xmax": 10.0, "ymax": ymin + 10}
        timestamps = {
            "requested_at": NOON + timedelta(seconds=offset_seconds),
            "received_at": NOON,
        }
        params = {
            "layer": "facility",
            "bbox": bbox,
            "scale_denominator": ZOOM_0_SCALE / 2**zoom,
        }
        return {"request_id": request_id} | timestamps | params

    requests = [
        make_request(1, -1),
        make_request(2, 0),
        make_request(3, 59.9),
        make_request(4, 60),
    ]
    requests += [
        make_request(5, 9, zoom=10),
        make_request(6, 9, ymin=152.0),
        make_request(7, 9, ymin=153.0),
    ]
    requests += [make_request(8, 10**9, ymin=900.0)]
    events = [
        edit(1, LANE, TRACK, received_at=NOON + timedelta(seconds=60)),
        edit(2, None, highway(2, FAR), received_at=datetime(9999, 1, 1)),
    ]
    source = write_source(tmp_path, tile_requests=requests * 2, highway_changes=events)
    stale_df = stale_requests_stream(spark, source)
    assert collect_sorted_rows(stale_df) == [
        (2, 1, 1, 0),
        (3, 1, 1, 59),
        (6, 1, 1, 9),
        (8, 2, 2, 10**9),
    ]


@pytest.fixture(scope="module")
def raw_diffs(tmp_path_factory):
    path_tags = {"highway": "path"}
    return write_source(
        tmp_path_factory.mktemp("diffs"),
        osm_nodes=[node(node_id, node_id / 100) for node_id in range(1, 6)],
        osm_ways=[
            way(1, [1, 2], **path_tags),
            way(2, [2, 3], **path_tags),
            way(3, [4, 5], **path_tags),
        ],
        osm_relations=[make_relation(1, ways=[1, 3]), make_relation(2, ways=[2])],
        osm_diffs=[
            make_diff(9, "modify", node(1, 0.5)),
            make_diff(8, "delete", node(1, 0.01)),
            make_diff(1, "delete", node(5, 0.05)),
            make_diff(2, "modify", way(2, [2, 3], surface="sand", **path_tags)),
            make_diff(3, "modify", way(4, [3, 4], highway="track")),
            make_diff(4, "modify", make_relation(2, ways=[2], role="forward")),
            make_diff(5, "purge", way(1, [])),
        ],
    )


def test_highway_upsert_applies_latest_image_regardless_of_existing_row(
    spark, tmp_path
):
    events = [
        edit(4, highway(1), highway(1, cycleway="track", oneway=None)),
        edit(3, highway(1), highway(1, cycleway="lane")),
        edit(5, highway(2), None),
        edit(6, highway(4), highway(4, oneway="yes")),
        edit(7, highway(5), None),
        edit(8, highway(3), None, op="INSERT"),
    ]
    existing_rows = [highway(1), highway(2), highway(3), highway(3)]
    source = write_source(tmp_path, highways=existing_rows, highway_changes=events * 2)
    upserted_df = facilities.highway_table_upsert(spark, source)
    assert collect_sorted_rows(upserted_df, "osm_id", "cycleway", "oneway") == [
        (1, "track", ""),
        (3, "", ""),
        (4, "", "yes"),
    ]
