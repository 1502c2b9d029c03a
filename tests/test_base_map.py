"""Tests for road snapshot updates and publishing under stable SQL names, using synthetic maps."""

import pytest

from tests.rough_map import MessyMapGenerator
from tests.scenarios import ScenarioRegistry, unreadable
from tests.support import (
    assert_matches_sql,
    edit,
    frame,
    highway,
    line,
    member,
    collect_sorted_rows,
    write_source,
)
from trailweave.layers import FACILITY
from trailweave.plans import catalog
from trailweave.plans.facilities.build import facility_layer_build
from trailweave.plans.facilities.refresh import (
    facility_layer_refresh,
    highway_table_upsert,
)
from trailweave.plans.facilities.roads import (
    road_snapshot_update,
    seed_facility_tiles,
    update_base_roads,
)
from trailweave.plans.routes.build import route_pyramid_build
from trailweave.plans.tiles.serving import route_layer_window
from trailweave.plans.whole_map import publish_to_catalog
from trailweave.settings import PARTITION_BYTES
from trailweave.sources.releases import Release

scenario = ScenarioRegistry()


@pytest.fixture(scope="module")
def outcomes(request):
    yield from scenario.run(request)


def make_street(x: float, length: float = 400) -> list[dict]:
    return line((x, -500), (x + length, -500))


@scenario
def a_snapshot_with_edits_leaves_every_table_as_a_rebuild_would(spark, folder, output):
    tables = MessyMapGenerator(5).tables()
    source = write_source(folder, **tables)
    road_snapshot_update(spark, source, output)

    upserted_rows = highway_table_upsert(spark, source).toArrow().to_pylist()
    rebuild_source = write_source(
        folder / "rebuilt", highways=upserted_rows, roads=tables["roads"]
    )
    release = Release(spark, output)
    assert release.number == 2
    assert_matches_sql(release.read(catalog.HIGHWAYS), "highway_table_upsert", source)
    assert_matches_sql(
        release.read(catalog.FACILITIES), "facility_table_build", rebuild_source
    )
    assert_matches_sql(
        release.read(catalog.TILESET_TABLES[FACILITY]), "facility_tiles", rebuild_source
    )
    assert_matches_sql(
        facility_layer_build(spark, output), "facility_layer_build", rebuild_source
    )
    layer_df = release.read(catalog.FACILITY_LAYER).drop("bbox")
    assert_matches_sql(layer_df, "facility_layer_build", rebuild_source)


@scenario
def only_changed_roads_are_read_and_redrawn_and_a_repeat_changes_nothing(
    spark, folder, output
):
    spark.conf.set(PARTITION_BYTES.key, "1")
    lane, distant_lane = (
        highway(osm_id, make_street(500 * osm_id), cycleway="lane")
        for osm_id in (1, 9_000)
    )
    cycleway = highway(2, make_street(600), highway="cycleway")
    seed_facility_tiles(
        spark, write_source(folder, highways=[lane, cycleway, distant_lane]), output
    )
    west, east, moved = (
        lane | {"geometry": make_street(x, 200)} for x in (500, 700, 12_000)
    )

    def apply_snapshot(*roads: dict) -> list[tuple]:
        changes_df = update_base_roads(
            output, frame(spark, "roads", [*roads, distant_lane])
        )
        return collect_sorted_rows(
            changes_df, "change", "osm_id", "geometry[0].x", "geometry[1].x"
        )

    split_changes = [
        ("added", 1, 500, 700),
        ("added", 1, 700, 900),
        ("removed", 1, 500, 900),
    ]
    assert apply_snapshot(west, east, east) == split_changes
    distant_filters = dict.fromkeys(
        ["roads", "highways", "facility_layer"], "osm_id = 9000"
    )
    with unreadable(output, **distant_filters, facility_tileset="geometry[1].x > 1e6"):
        assert apply_snapshot(west, moved) == [
            ("added", 1, 12_000, 12_200),
            ("removed", 1, 700, 900),
        ]
        assert apply_snapshot(moved, west) == []

    release = Release(spark, output)
    assert release.number == 3
    layer_rows = collect_sorted_rows(
        release.read(catalog.FACILITY_LAYER), "osm_id", "bbox.xmin"
    )
    assert layer_rows == [(1, 500), (1, 12_000), (2, 600), (9_000, 4_500_000)]
    redrawn_df = release.read(catalog.REDRAWN_TILES).where("zoom = 14")
    assert collect_sorted_rows(redrawn_df, "release_no", "tile_x") == [
        (2, 8192),
        (3, 8192),
        (3, 8196),
        (3, 8197),
    ]


@scenario
def a_map_that_did_not_keep_its_roads_is_refused(spark, folder, output):
    source = write_source(folder, highways=[], roads=[])
    facility_layer_build(spark, source, output)
    with pytest.raises(ValueError, match="does not keep the roads"):
        road_snapshot_update(spark, source, output)


@scenario
def any_session_sees_every_release_under_the_same_names(spark, folder, output):
    spark.conf.set(PARTITION_BYTES.key, "1")
    ways = [highway(i, make_street(1e6 * i), highway="cycleway") for i in range(4)]
    events = [edit(1, ways[0], None), edit(2, None, ways[3])]
    source = write_source(folder, highways=ways[:3], roads=[], highway_changes=events)
    facility_layer_build(spark, source, output)
    publish_to_catalog(spark, output, "cycle_map")
    reader_session = spark.newSession()
    reader_session.sql("USE cycle_map")

    def query_visible_ids(xmax: float = 9e6) -> list[int]:
        result_df = reader_session.sql(
            f"SELECT osm_id FROM facility_layer(0, -600, {xmax}, 0, 11)"
        )
        return sorted(row.osm_id for row in result_df.collect())

    with unreadable(output, facility_layer="osm_id > 0"):
        assert query_visible_ids(xmax=900) == [0]
    pre_refresh_df = reader_session.sql("SELECT osm_id FROM facility_layer_features")
    facility_layer_refresh(spark.newSession(), source, output)
    assert query_visible_ids() == [1, 2, 3] and collect_sorted_rows(pre_refresh_df) == [
        (0,),
        (1,),
        (2,),
    ]
    facility_layer_build(spark, source, output)
    publish_to_catalog(spark, output, "cycle_map")
    assert query_visible_ids() == [0, 1, 2]
    assert reader_session.sql("SHOW TABLES").count() == 3
    with pytest.raises(ValueError, match="plain schema name"):
        publish_to_catalog(spark, output, "a; b")


@scenario
def the_lasting_route_function_answers_like_the_window_job(spark, folder, output):
    members = [
        member(i, i, make_street(9_000 * i, 3_000), network="rcn") for i in range(3)
    ]
    source = write_source(folder, route_members=members)
    window = (3_000, -500, 9_000, 0)
    route_pyramid_build(spark, source, output)
    reader_session = spark.newSession()
    reader_session.sql(f"USE {publish_to_catalog(spark, output)}")
    for zoom, expected_count in [(3, 0), (5, 0), (6, 2), (20, 2)]:
        rows = collect_sorted_rows(
            reader_session.sql(f"SELECT {zoom}, * FROM route_layer{(*window, zoom)}")
        )
        assert rows == collect_sorted_rows(
            route_layer_window(spark, source, output, window, [zoom])
        )
        assert len(rows) == expected_count


@pytest.mark.parametrize("name", scenario)
def test_scenario(outcomes, name):
    outcomes[name].result()
