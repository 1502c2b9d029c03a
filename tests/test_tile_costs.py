"""Check that building vector tiles costs little beyond their encoded size, using synthetic data."""

import random

from tests.costs import measure_shuffle_bytes
from tests.support import edit, frame, highway, line, member, write_source
from trailweave.layers import FACILITY
from trailweave.operators.clipping import vector_tiles
from trailweave.operators.facilities import build_highway_features
from trailweave.plans.tiles import redraw
from trailweave.plans.whole_map import vector_tile_refresh


def test_vector_tiles_shuffle_few_bytes_per_vertex(spark):
    rng = random.Random(0)
    paths = [
        [(50 * x, 99 * y + rng.uniform(0, 90)) for x in range(200)] for y in range(99)
    ]
    ways = [
        highway(osm_id, line(*path), highway="cycleway")
        for osm_id, path in enumerate(paths)
    ]
    features_df = build_highway_features(frame(spark, "highways", ways))
    tiles = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: tiles.extend(vector_tiles({FACILITY: features_df}, [14]).collect()),
    )
    assert sum(tile.feature_count for tile in tiles) >= 5 * len(paths)
    assert 0 < shuffle_bytes < 8 * sum(map(len, paths))


def test_tile_changed_by_both_feeds_is_reencoded_once(spark, tmp_path, monkeypatch):
    before = line((700, 700), (800, 800))
    after = line((700, 700), (900, 800))
    cycleways = [highway(2, shape, highway="cycleway") for shape in (before, after)]
    source = write_source(
        tmp_path / "source",
        route_members=[member(1, 1, before)],
        member_changes=[edit(1, member(1, 1, before), member(1, 1, after))],
        highways=cycleways[:1],
        highway_changes=[edit(1, *cycleways)],
        roads=[],
    )
    calls = []
    monkeypatch.setattr(
        redraw, "vector_tiles", lambda *args: calls.append(args) or vector_tiles(*args)
    )
    tiles = vector_tile_refresh(spark, source).where("zoom = 14").collect()
    assert [tile.feature_count for tile in tiles] == [2]
    assert len(calls) == 2
