"""Tests for route ranking, merging ways into lines, and line generalisation."""

import json
import random
from pathlib import Path

import pytest

from tests.support import frame, line, member, points, write_source
from trailweave.layers import ROUTE_FIELDS
from trailweave.operators import routes
from trailweave.operators.generalize import build_pyramid
from trailweave.operators.merge import merge_lines
from trailweave.plans import catalog
from trailweave.plans.routes import build
from trailweave.sources.releases import Release
from trailweave.sources.schemas import LINE_TYPE

HIKING = {"route": "hiking"}

# Each case is (memberships of one way, expected network level and name for bicycle and hiking).
RANKING_CASES = {
    "higher network wins": (
        [{"name": "A"}, {"network": "ncn", "name": "B"}],
        (2, "B", None, None),
    ),
    "modes do not compete": (
        [{"network": "rcn", "name": "A"}, HIKING | {"network": "iwn", "name": "H"}],
        (3, "A", 1, "H"),
    ),
    "unnamed is not absent": ([HIKING | {"network": "lwn"}], (None, None, 4, "")),
    "side roles are out before ranking": (
        [
            {"network": "ncn", "name": "A", "role": "alternative"},
            {"name": "B", "role": "forward"},
        ],
        (4, "B", None, None),
    ),
    "a walking code ranks a bicycle route": ([{"network": "iwn"}], (1, "", None, None)),
    "the lower relation wins a tie": (
        [{"relation_id": 9, "name": "A"}, {"relation_id": 7, "name": "B"}],
        (4, "B", None, None),
    ),
    "nodes and unknown codes are out": ([{"member_type": 0}, {"network": "xcn"}], None),
}

A = (0, 0)
B = (1, 0)
C = (2, 0)
D = (1, 1)
E = (5, 5)

# Each case is (input ways, expected merged lines), both ordered by id.
MERGE_CASES = {
    "a way is reversed to fit": ([[A, B], [C, B]], [[A, B, C]]),
    "the lowest way gives the direction": ([[C, B], [A, B], [C, E]], [[E, C, B, A]]),
    "three ends stop all lines": ([[A, B], [B, C], [B, D]], [[A, B], [B, C], [B, D]]),
    "an inner vertex joins nothing": ([[A, B, C], [B, D]], [[A, B, C], [B, D]]),
    "a ring starts with its lowest way": ([[B, D], [B, A], [D, A]], [[B, D, A, B]]),
    "two ways can make a ring": ([[A, B], [A, D, B]], [[A, B, D, A]]),
    "a closed way has two ends": ([[A, B, D, A], [A, E]], [[A, B, D, A], [A, E]]),
    "a loop on a junction starts there": (
        [[B, D], [A, B], [D, A], [A, E]],
        [[A, B, D, A], [A, E]],
    ),
    "repeated vertices go": ([[A, A, B, B], [B, C, C]], [[A, B, C]]),
    "minus zero is zero": ([[B, (-0.0, 0)], [(0.0, 0), E]], [[B, A, E]]),
    "a gap stays": ([[A, B], [C, E]], [[A, B], [C, E]]),
}


def make_ways_df(spark, rows):
    return spark.createDataFrame(
        rows, f"osm_id bigint, geometry {LINE_TYPE}, kind string"
    )


@pytest.fixture(scope="module")
def overlaid(spark):
    rows = [
        member(relation_id, way_id, None) | overrides
        for way_id, (memberships, _) in enumerate(RANKING_CASES.values())
        for relation_id, overrides in enumerate(memberships)
    ]
    columns = ("bicycle_network", "bicycle_name", "hiking_network", "hiking_name")
    overlay_df = routes.overlay_modes(frame(spark, "route_members", rows)).select(
        "osm_id", *columns
    )
    return {list(RANKING_CASES)[row.osm_id]: row[1:] for row in overlay_df.collect()}


@pytest.fixture(scope="module")
def merged(spark):
    ways = [
        (line(*way), case) for case, (ways, _) in MERGE_CASES.items() for way in ways
    ]
    rows = [(osm_id, *way) for osm_id, way in enumerate(ways)]
    return merge_lines(make_ways_df(spark, rows), ["kind"]).orderBy("line_id").collect()


@pytest.mark.parametrize("case", RANKING_CASES)
def test_ranking(overlaid, case):
    assert overlaid.get(case) == RANKING_CASES[case][1]


@pytest.mark.parametrize("case", MERGE_CASES)
def test_merging(merged, case):
    assert [points(row.geometry) for row in merged if row.kind == case] == MERGE_CASES[
        case
    ][1]


def test_directed_merge_preserves_way_direction(spark):
    rows = [(1, line(B, C), None), (2, line(A, B), None), (3, line(E, C), None)]
    lines_df = merge_lines(make_ways_df(spark, rows), ["kind"], directed=True)
    assert sorted(row.way_ids for row in lines_df.collect()) == [[2, 1], [3]]


@pytest.mark.parametrize("is_ring", [False, True])
def test_merges_long_chain_without_spatial_locality_across_blocks(cramped, is_ring):
    rng = random.Random(5)
    path = [(rng.uniform(-1e7, 1e7), rng.uniform(-1e7, 1e7)) for _ in range(201)]
    ids = rng.sample(range(1, 1000), 200)
    ids[0 if is_ring else 77] = 0
    path[-1] = path[0] if is_ring else path[-1]
    rows = [
        (osm_id, line(*path[i : i + 2])[:: rng.choice([1, -1]) if osm_id else 1], "")
        for i, osm_id in enumerate(ids)
    ]
    (chain,) = merge_lines(make_ways_df(cramped, rows), ["kind"]).collect()
    assert (chain.way_ids, points(chain.geometry), chain.is_ring) == (
        ids,
        path,
        is_ring,
    )


def test_min_zoom_depends_on_line_length_and_network_level(spark):
    zoom_by_length = {
        20: 13,
        21: 12,
        75: 12,
        76: 11,
        126: 10,
        251: 9,
        501: 8,
        1001: 7,
        2000: 7,
    }
    cases = [(1, [A, (length, 0)], zoom) for length, zoom in zoom_by_length.items()]
    cases += [
        (level, [A, (2001, 0)], zoom)
        for level, zoom in {1: 4, 2: 5, 3: 6, 4: 8}.items()
    ]
    # Simplification shortens the zigzag from 90 to 72 and collapses the ring.
    cases.append((1, [(12 * i, 9 * (i % 2)) for i in range(7)], 12))
    cases.append((1, [A, (6, 0), (6, 6), (0, 6), A], 13))
    rows = [(i, line(*shape), str(level)) for i, (level, shape, _) in enumerate(cases)]
    fields = {field: "NULL" for field in ROUTE_FIELDS} | {"hiking_network": "kind"}
    lines_df = make_ways_df(spark, rows).selectExpr(
        "osm_id AS line_id",
        "geometry",
        *(f"int({expr}) AS {field}" for field, expr in fields.items()),
    )
    min_zoom_df = (
        build_pyramid(lines_df).groupBy("line_id").min("zoom").orderBy("line_id")
    )
    assert [zoom for _, zoom in min_zoom_df.collect()] == [zoom for *_, zoom in cases]


def test_rerun_overwrites_lines_and_reports_undrawn_ways(spark, tmp_path, output):
    old_source = write_source(
        tmp_path / "first", route_members=[member(1, 5, line(A, B))]
    )
    members = [member(1, 1, line(A, B)), member(1, 2, None), member(1, 3, line(A, A))]
    new_source = write_source(tmp_path / "second", route_members=members)

    build.route_lines_build(spark, old_source, output)
    assert [
        row.line_id
        for row in build.route_lines_build(spark, new_source, output).collect()
    ] == [1]
    report_df = (
        Release(spark, output)
        .read(catalog.UNDRAWN_ROUTE_WAYS)
        .select("osm_id", "reason")
    )
    assert dict(report_df.collect()) == {2: "no_geometry", 3: "unsound_geometry"}


def test_export_writes_newline_delimited_geojson(spark, tmp_path, output):
    name = 'Süd "A"\\\n\u2028'
    source = write_source(
        tmp_path, route_members=[member(1, 4, line(A, (1e6, 0)), name=name)]
    )
    for _ in range(2):
        build.route_geojson_export(spark, source, output)

    files = Path(output, "geojson").rglob("*.json")
    (json_line,) = [
        json_line for file in files for json_line in file.read_bytes().splitlines()
    ]
    expected_properties = {
        "bicycle_network": 4,
        "bicycle_name": name,
        "bicycle_ref": "",
    }
    assert json.loads(json_line) == {
        "type": "Feature",
        "id": 4,
        "geometry": {
            "type": "LineString",
            "coordinates": [[0, 0], [pytest.approx(8.983153), 0]],
        },
        "properties": dict.fromkeys(ROUTE_FIELDS) | expected_properties,
    }
