"""Test the correctness and shuffle cost of overlap detection on synthetic lines."""

import random

from tests.costs import measure_shuffle_bytes
from tests.support import frame, line, collect_sorted_rows
from trailweave.operators import stretches


def table(spark, *roads):
    return frame(
        spark,
        "roads",
        [{"osm_id": osm_id, "geometry": line(*coords)} for osm_id, coords in roads],
    )


def test_dissolve_does_not_shuffle_segments_of_single_line_groups(spark):
    rng, rows = random.Random(0), []
    paths = [[(x, rng.random()) for x in range(101)] for _ in range(100)]
    lines_df = table(spark, *enumerate(paths))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(stretches.dissolve(lines_df, ["osm_id"]).collect())
    )
    assert shuffle_bytes < len(rows) == 10_000
    assert sorted(rows) == sorted(
        stretches.dissolve(lines_df.union(lines_df), ["osm_id"]).collect()
    )


def test_carrier_hash_collisions_do_not_cause_false_overlaps(spark, monkeypatch):
    monkeypatch.setattr(stretches, "_carrier_hash", lambda: "0")
    left_df = table(spark, (1, [(0, 0), (30, 40)]))
    right_df = table(
        spark, (2, [(3, 4), (6, 8)]), (3, [(3, 5), (6, 9)]), (4, [(3, 9), (9, 3)])
    )
    assert collect_sorted_rows(
        stretches.overlaps(left_df, right_df, "osm_id", "osm_id")
    ) == [(1, 2, 5, True, False)]


def test_overlaps_are_counted_once_across_sections_regardless_of_length(spark):
    left_df = table(spark, (1, [(5, -100), (5, 100)]), (2, [(-1e7, 7), (1e7, 7)]))
    right_df = table(
        spark,
        (3, [(5, 50), (5, -50)]),
        (4, [(5, 90), (5, 120)]),
        (5, [(-10, 7), (10, 7)]),
    )
    assert collect_sorted_rows(
        stretches.overlaps(left_df, right_df, "osm_id", "osm_id")
    ) == [
        (1, 3, 100, True, False),
        (1, 4, 10, False, False),
        (2, 5, 20, True, False),
    ]
