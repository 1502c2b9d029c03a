"""Edge case tests for spatial matching by shape and by distance."""

import random
from itertools import combinations

import pytest

from tests.support import assert_matches_sql, frame, highway, line, member, write_source
from trailweave.functions.mercator import HALF_WORLD
from trailweave.operators import proximity, shapes
from trailweave.operators.clipping import compute_length_per_tile
from trailweave.operators.similarity import find_similar_routes
from trailweave.plans.routes.quality import guidepost_snapping, route_gap_candidates


def ways(spark, *paths, id_column="osm_id"):
    """Build a DataFrame of lines from (id, *vertices) tuples."""
    rows = [highway(osm_id, line(*vertices)) for osm_id, *vertices in paths]
    return (
        frame(spark, "roads", rows)
        .select("osm_id", "geometry")
        .toDF(id_column, "geometry")
    )


def test_way_is_contained_in_every_line_with_all_its_segments(spark):
    a = (0, 0)
    b = (1, 0)
    c = (2, 0)
    d = (3, 0)
    e = (2, 1)
    lines_df = ways(
        spark, (1, a, b, c, d), (2, b, c, e), (3, c, b, a), id_column="line_id"
    )
    parts = [
        (10, c, b, b, a),
        (11, b, c),
        (12, a, b, c, e),
        (13, d, c),
        (14, a, c),
        (15, a),
    ]
    parts = ways(spark, *parts, (16, b, c), (16, a, b), (17, b, c))

    contained_df = shapes.join_containing_lines(
        parts.where("osm_id < 16"), lines_df
    ).select("osm_id", "line_id")
    assert sorted(contained_df.collect()) == [
        (10, 1),
        (10, 3),
        (11, 1),
        (11, 2),
        (11, 3),
        (13, 1),
    ]
    within_df = shapes.ways_within(parts, lines_df)
    assert sorted(row.osm_id for row in within_df.collect()) == [10, 11, 13, 16, 16, 17]
    assert dict(shapes.lines_containing(lines_df, parts).collect()) == {
        1: 5,
        2: 3,
        3: 4,
    }


def test_shape_equality_ignores_direction_and_ring_start(spark):
    a, b, c = (0, 0), (1, 0), (1, 1)
    lines_df = ways(spark, (1, a, b, c, a), (2, a, b, a), (3, a, b, c))
    others_df = ways(spark, (7, b, a, c, b), (8, b, (-0.0, 0)))
    assert [
        row.osm_id for row in shapes.remove_equal_lines(lines_df, others_df).collect()
    ] == [3]


def test_counts_only_proper_crossings(spark):
    road = [(-5000, 0), (50, 0), (5000, 0)]
    routes_df = ways(
        spark,
        (1, (0, -9), (0, 9), (20, -9), (0, 9)),
        (2, (30, 0), (30, 9)),
        (3, (50, -9), (50, 9)),
        (4, (60, 0), (90, 0)),
        (5, (-4000, -4000), (4000, 4000)),
        (6, (-4000, -4000), (4000, 4000)),
    )
    roads_df = ways(spark, (6, *road), (6, *road[::-1]), (7, *road[1:]))
    assert sorted(proximity.count_crossings(routes_df, roads_df).collect()) == [
        (1, 6, 2),
        (5, 6, 1),
    ]


def test_side_path_matches_road_with_smallest_deviation(spark):
    paths_df = ways(
        spark, (1, (0, 5), (400, 25)), (2, (0, 900), (9, 900)), (3, (0, 5), (400, 25.1))
    )
    segments = [(10, (0, 0), (200, 0)), (10, (200, 0), (400, 0)), (11, (0, 5), (9, 5))]
    duplicates = [(osm_id, (0, 900), (9, 900)) for osm_id in (2, 21, 22, 23)]
    matches_df = proximity.match_parallel(
        paths_df, ways(spark, *segments, *duplicates), 25.0
    )
    assert sorted(matches_df.collect()) == [(1, 10, 25), (2, 21, 0)]


def test_finds_gaps_among_dense_endpoints(spark, tmp_path):
    rng = random.Random(4)
    grid_points = [(5 * x, 5 * y) for x in range(-20, 20) for y in range(-20, 20)]
    rows = [
        member(i, i, line(*rng.sample(grid_points, 2)), name="ab"[i % 2])
        for i in range(200)
    ]
    source = write_source(tmp_path, route_members=rows)
    gaps = route_gap_candidates(spark, source).toArrow()
    assert max(gaps["distance"].to_pylist()) == 25
    assert_matches_sql(gaps, "route_gap_candidates", source)


def test_guideposts_snap_to_ways_at_any_distance(spark, tmp_path):
    rng = random.Random(6)

    def sample_point():
        extent = 10 ** rng.uniform(1, 7.3)
        return rng.uniform(-extent, extent), rng.uniform(-extent, extent)

    starts = [sample_point() for _ in range(150)]
    rows = [
        member(1, i, line((x, y), (x + 30, y - 9))) for i, (x, y) in enumerate(starts)
    ]
    rows += [member(1, 200 + i, line(sample_point(), sample_point())) for i in range(6)]
    for node_id, relation_id in enumerate([1] * 140 + [2] * 10):
        rows.append(
            member(
                relation_id,
                node_id,
                line(sample_point()),
                role="guidepost",
                member_type=0,
            )
        )
    source = write_source(tmp_path, route_members=rows)
    assert_matches_sql(guidepost_snapping(spark, source), "guidepost_snapping", source)


def test_segment_on_tile_boundary_is_assigned_to_east_or_south_tile(spark):
    paths = [
        (1, (0, 10), (0, -30)),
        (2, (-5, 0), (7, 0)),
        (3, (HALF_WORLD, 1), (HALF_WORLD, 9)),
    ]
    lengths_df = compute_length_per_tile(ways(spark, *paths), zoom=1).where(
        "total_length > 0"
    )
    expected = {(1, 0, 1): 10, (1, 1, 1): 30, (0, 1, 2): 5, (1, 1, 2): 7, (1, 0, 3): 8}
    assert {row[:3]: row.total_length for row in lengths_df.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_routes_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(7)
    routes = [
        {0, *rng.sample(range(60), rng.choice([0, 3, 4, 9, 25]))} for _ in range(20)
    ]
    for _ in range(60):
        original = rng.choice(routes)
        routes.append(original ^ set(rng.sample(range(1, 60), rng.randrange(4))))
    rows = [
        member(i, way_id, None) for i, route in enumerate(routes) for way_id in route
    ]

    pairs_df = find_similar_routes(
        frame(spark, "route_members", rows * 2), threshold
    ).drop("route")
    scored_pairs = [
        (a, b, len(ways_a & ways_b), len(ways_a & ways_b) / len(ways_a | ways_b))
        for (a, ways_a), (b, ways_b) in combinations(enumerate(routes), 2)
    ]
    assert sorted(pairs_df.collect()) == [
        pair for pair in scored_pairs if pair[3] >= threshold
    ]
