"""Check that bounding box queries, SQL functions and tiles return the same features."""

import random
import re

import pyarrow.parquet as pq
import pytest

from tests.rough_map import MessyMapGenerator
from tests.scenarios import unreadable
from tests.support import (
    assert_matches_sql,
    edit,
    frame,
    highway,
    line,
    points,
    collect_sorted_rows,
    write_source,
)
from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.tiling import ZOOM_0_SCALE
from trailweave.layers import FACILITY, ROUTE
from trailweave.operators import tiles, windows
from trailweave.operators.facilities import build_highway_features
from trailweave.operators.requests import aggregate_request_features
from trailweave.operators.tiles import Tile
from trailweave.operators.windows import Window
from trailweave.plans import catalog
from trailweave.plans.edits import read_nearby_features
from trailweave.plans.facilities.build import facility_layer_build
from trailweave.plans.facilities.refresh import facility_layer_refresh
from trailweave.plans.tiles import serving, tileset
from trailweave.settings import PARTITION_BYTES
from trailweave.sources.inputs import SchemaMismatchError
from trailweave.sources.releases import Draft, Release, set_release_listener
from trailweave.streaming.layers import facility_layer_stream

DIAGONAL = [(0, 0), (1500, 1502), (3000, 3000)]


def test_range_pruning_skips_most_files_without_dropping_features(
    spark, tmp_path, output
):
    spark, rng = spark.newSession(), random.Random(8)
    spark.conf.set(PARTITION_BYTES.key, "10000")

    def sample_bbox():
        x = rng.uniform(-2e6, 2e6)
        y = rng.uniform(-2e6, 2e6)
        return Window(
            x, y, x + 10 ** rng.uniform(4, 6.2), y + 10 ** rng.uniform(4, 6.2)
        )

    bboxes = [sample_bbox() for _ in range(400)]
    ways = [
        highway(i, line(bbox[:2], bbox[2:]), highway="cycleway")
        for i, bbox in enumerate(bboxes)
    ]
    inserts = [edit(seq, None, way) for seq, way in enumerate(ways[300:])]
    source = write_source(tmp_path, highways=ways[:300], highway_changes=inserts)
    facility_layer_stream(spark, source, output, batches=1)
    release = Release(spark, output)
    features_df = serving.read_layer(release, FACILITY)

    def get_visible_ids(df, bbox):
        return sorted(
            row.osm_id for row in windows.facility_layer(df, bbox, 12).collect()
        )

    for bbox in bboxes[::50]:
        assert get_visible_ids(features_df, bbox) == get_visible_ids(
            features_df.drop("reach"), bbox
        )
    corner_bbox = Window(-2e6, 1.5e6, -1.5e6, 2e6)
    expected = get_visible_ids(features_df, corner_bbox)
    with unreadable(output, facility_layer="bbox.xmin > -1e6"):
        assert get_visible_ids(features_df, corner_bbox) == expected != []
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            get_visible_ids(features_df.drop("reach"), corner_bbox)


def test_tiles_match_requests_for_features_touching_boundary(spark):
    requested_tiles = [
        Tile(14, 8200, 5000),
        Tile(12, 1234, 77),
        Tile(11, 0, 0),
        Tile(11, 2047, 2047),
    ]
    shapes = [line((-HALF_WORLD, HALF_WORLD), (9 - HALF_WORLD, HALF_WORLD))]
    shapes.append(line((HALF_WORLD, -HALF_WORLD), (HALF_WORLD, 9 - HALF_WORLD)))
    for tile in requested_tiles[:2]:
        west, south, east, north = tile.window(FACILITY.buffer_pixels)
        for gap in (0, 1e-6):
            shapes.append(line((west - gap, south - gap), (west - 9, south - 9)))
            shapes.append(line((east + gap, north + gap), (east + 9, north + 9)))
    ways = [highway(i, shape, highway="cycleway") for i, shape in enumerate(shapes)]
    features_df = build_highway_features(frame(spark, "highways", ways))

    def make_request(request_id, tile):
        row = {
            "request_id": request_id,
            "layer": "facility",
            "bbox": tile.window()._asdict(),
        }
        return row | {"scale_denominator": ZOOM_0_SCALE / 2**tile.zoom}

    requests_df = frame(
        spark,
        "tile_requests",
        [make_request(i, tile) for i, tile in enumerate(requested_tiles)],
    )
    ids_expr = "sort_array(collect_list(osm_id))"
    responses_df = aggregate_request_features(
        FACILITY, features_df, requests_df, ids=ids_expr
    ).orderBy("request_id")
    tile_rows = (
        tiles.tile_features(FACILITY, features_df, range(15))
        .orderBy("osm_id")
        .collect()
    )
    expected = [[2, 3], [6, 7], [0], [1]]
    assert [row.ids for row in responses_df.collect()] == expected
    assert [
        [row.osm_id for row in tile_rows if row[:3] == tile] for tile in requested_tiles
    ] == expected


def test_long_line_is_stored_unclipped_in_every_tile(spark, tmp_path, output):
    num_nodes = 1_000
    nodes = [
        {"id": i, "lon": 0.01 + i / 1e4, "lat": -0.01 - i / 2e4}
        for i in range(num_nodes)
    ]
    tags = {"highway": "cycleway"}
    ways = [
        {"id": size, "node_ids": list(range(size)), "tags": tags}
        for size in (2, num_nodes)
    ]
    source = write_source(tmp_path, osm_nodes=nodes, osm_ways=ways, osm_relations=[])

    manifest_df = tileset.extract_to_tileset(spark, source, output)
    assert_matches_sql(manifest_df, "extract_to_tileset", source)
    release = Release(spark, output)
    stored_geometries = pq.read_table(release.path("facility_tileset"))[
        "geometry"
    ].combine_chunks()
    assert set(stored_geometries.value_lengths().to_pylist()) == {2, num_nodes}
    tile_rows = serving.fetch_tile(release, FACILITY, Tile(14, 8192, 8192)).collect()
    assert sorted(len(row.geometry) for row in tile_rows) == [2, num_nodes]


def test_redraw_reads_only_features_near_expired_tiles(spark, tmp_path, output):
    shapes = [line((x, -99), (x + 9, -99)) for x in range(0, 80_000, 9_000)]
    ways = [highway(i, shape, highway="cycleway") for i, shape in enumerate(shapes)]
    facility_layer_build(spark, write_source(tmp_path, highways=ways, roads=[]), output)
    expired_df = spark.createDataFrame(
        [Tile(14, 8195, 8192)], "zoom int, tile_x int, tile_y int"
    )
    areas = tiles.tile_areas(FACILITY, expired_df)
    nearby_df = read_nearby_features(
        Release(spark, output), catalog.FACILITY_LAYER, areas
    )
    assert collect_sorted_rows(nearby_df, "osm_id") == [(1,)]


def test_sql_functions_refresh_on_releases_from_another_application(
    spark, tmp_path, output
):
    def build_layer(num_ways):
        ways = [
            highway(i, line(*DIAGONAL), highway="cycleway") for i in range(num_ways)
        ]
        source = write_source(tmp_path / str(num_ways), highways=ways, roads=[])
        facility_layer_build(spark, source, output)

    build_layer(1)
    reader_session = spark.newSession()
    sql = "SELECT * FROM facility_layer(0, 0, 9, 9, 12)"
    serving.register_layer_functions(reader_session, output)
    # Use a no-op listener to simulate another application, whose releases trigger no local listener.
    set_release_listener(reader_session, output, lambda _: None)
    build_layer(2)
    assert reader_session.sql(sql).count() == 1
    refresh_query = serving.follow_releases(reader_session, output, "100 milliseconds")
    refresh_query.processAllAvailable()
    refresh_query.stop()
    assert reader_session.sql(sql).count() == 2


def test_interrupted_tileset_build_resumes_from_failed_step(
    spark, tmp_path, output, monkeypatch
):
    source = write_source(tmp_path, **MessyMapGenerator(4).tables())
    original_write, attempted_tables = Draft.write, []

    def fail_once_on_route_tiles(draft, table, *args):
        attempted_tables.append(table.name)
        if (
            attempted_tables.count("route_tileset") == 1
            and table.name == "route_tileset"
        ):
            raise OSError("made-up failure")
        original_write(draft, table, *args)

    monkeypatch.setattr(Draft, "write", fail_once_on_route_tiles)
    with pytest.raises(OSError):
        tileset.extract_to_tileset(spark, source, output)
    assert Release(spark, output).number == 0
    attempts_before_retry = len(attempted_tables)

    manifest_df = tileset.extract_to_tileset(spark, source, output)
    assert attempted_tables[attempts_before_retry:] == ["route_tileset", "manifest"]
    assert_matches_sql(manifest_df, "extract_to_tileset", source)
    layer_metadata = Release(spark, output).document(catalog.TILESET_DOCUMENT)["layers"]
    assert [
        (layer["name"], layer["buffer_pixels"], len(layer["fields"]))
        for layer in layer_metadata
    ] == [
        ("route", 4, 6),
        ("facility", 16, 7),
    ]


def test_tileset_build_respects_zoom_range_and_validates_schema_before_writing(
    spark, tmp_path, output
):
    source = write_source(tmp_path, **MessyMapGenerator(4).tables())
    manifest_df = tileset.extract_to_tileset(spark, source, min_zoom=9, max_zoom=10)
    assert sorted(manifest_df.select("layer", "zoom").distinct().collect()) == [
        (ROUTE.name, 9),
        (ROUTE.name, 10),
    ]
    (tmp_path / "osm_relations.parquet").write_bytes(
        (tmp_path / "roads.parquet").read_bytes()
    )
    with pytest.raises(SchemaMismatchError):
        tileset.extract_to_tileset(spark, source, output)
    assert not (tmp_path / "output").exists()
