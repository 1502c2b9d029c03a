"""Test point-set containment and equality of lines against an exact-arithmetic reference model."""

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import frame, line, points, collect_sorted_rows
from trailweave.kernels.carriers import carrier_names
from trailweave.operators import stretches

COORDINATES = st.floats(-2e7, 2e7) | st.sampled_from(
    [0.0, 0.1, 0.2, 0.3, 0.4, 1.0, 5e-324]
)
POINTS = st.tuples(COORDINATES, COORDINATES)


def table(spark, *geometries):
    return frame(
        spark,
        "roads",
        [{"osm_id": osm_id, "geometry": line(*path)} for osm_id, path in geometries],
    )


def is_on_line(a, b, point) -> bool:
    ax, ay, bx, by, x, y = map(Fraction, (*a, *b, *point))
    return (bx - ax) * (y - ay) == (by - ay) * (x - ax)


def split_into_atomic_segments(geometries) -> dict[int, frozenset]:
    """Return the segments for each id, split at every vertex of any input geometry.

    Any two resulting segments are either identical or non-overlapping.
    """
    vertices = sorted({point for _, path in geometries for point in path})
    segments_by_id = {}
    for osm_id, path in geometries:
        for a, b in map(sorted, pairwise(path)):
            split_points = [
                point
                for point in vertices
                if a <= point <= b and is_on_line(a, b, point)
            ]
            segments_by_id[osm_id] = segments_by_id.get(osm_id, frozenset()).union(
                pairwise(split_points)
            )
    return {osm_id: segments for osm_id, segments in segments_by_id.items() if segments}


def make_random_geometries(seed: int) -> list:
    """Generate random lines from a small point set, so many are exactly or nearly collinear."""
    rng = random.Random(seed)
    axis = [0.0, 0.1, 0.2, 0.3, 0.4]
    vertices = [*product(axis, [0.0]), *zip(axis, axis), *zip(axis, reversed(axis))]
    offsets = (rng.randrange(len(vertices) - 4) for _ in range(120))
    return [
        (rng.randrange(100), rng.choices(vertices[i : i + 5], k=3)) for i in offsets
    ]


@given(st.lists(POINTS, min_size=3, max_size=3, unique=True))
def test_segments_share_carrier_line_iff_collinear(vertices):
    a, b, c = sorted(vertices)
    carrier_ab, carrier_bc = carrier_names(*map(pa.array, zip((*a, *b), (*b, *c))))
    assert (carrier_ab == carrier_bc) == is_on_line(a, b, c)


def test_overlaps_distinguish_containment_from_partial_overlap(spark):
    lines_df = table(spark, (1, [(0, 0), (30, 40), (60, 80), (60, 0)]))
    roads_df = table(
        spark,
        (1, [(6, 8), (3, 4)]),
        (2, [(27, 36), (33, 44)]),
        (3, [(57, 76), (63, 84)]),
        (4, [(-3, -4), (60, 80)]),
        (4, [(60, -1), (60, 99)]),
        (5, [(0, 9), (9, 0)]),
        (6, [(60, 80), (63, 84)]),
        (7, [(3, 4), (6, math.nextafter(8, 9))]),
    )
    assert collect_sorted_rows(
        stretches.overlaps(lines_df, roads_df, "osm_id", "osm_id")
    ) == [
        (1, 1, 5, True, False),
        (1, 2, 10, True, False),
        (1, 3, 5, False, False),
        (1, 4, 180, False, True),
    ]


def test_overlaps_match_reference_model(cramped):
    left = make_random_geometries(1)
    right = [(100 + osm_id, path) for osm_id, path in make_random_geometries(2)]
    expected = [
        (
            left_id,
            right_id,
            pytest.approx(
                sum(math.dist(*segment) for segment in left_segments & right_segments)
            ),
        )
        + (left_segments >= right_segments, left_segments <= right_segments)
        for (left_id, left_segments), (right_id, right_segments) in product(
            sorted(split_into_atomic_segments(left + right).items()), repeat=2
        )
        if left_id < 100 <= right_id and left_segments & right_segments
    ]
    overlaps_df = stretches.overlaps(
        table(cramped, *left), table(cramped, *right), "osm_id", "osm_id"
    )
    assert collect_sorted_rows(overlaps_df) == expected


def test_shape_equality_ignores_splits_direction_ring_start_and_retracing(spark):
    ring = [(0, 0), (4, 0), (4, 4), (0, 0)]
    originals_df = table(
        spark, (2, [(-0.0, 0), (4, 2)]), (3, ring), (4, [(7, 7), (7, 7)])
    )
    variants_df = table(
        spark,
        (1, [(4, 2), (2, 1), (3, 1.5), (0, 0)]),
        (2, [(0, 0), (2, 1)]),
        (2, [(4, 2), (1, 0.5)]),
        (5, [(2, 2), (4, 4), (4, 0), (0, 0), (2, 2)]),
        (6, [(0, 0), (2, 1.001), (4, 2)]),
    )
    assert collect_sorted_rows(
        stretches.group_equal_shapes({"a": originals_df, "b": variants_df})
    ) == [
        ("a", 2, 1, 1, "b", 3, 2),
        ("a", 3, 3, 3, "a", 2, 2),
        ("b", 1, 1, 1, "b", 3, 2),
        ("b", 2, 1, 1, "b", 3, 2),
        ("b", 5, 3, 3, "a", 2, 2),
        ("b", 6, 2, 6, "b", 1, 1),
    ]


def test_shape_classes_match_reference_model_despite_hash_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        stretches, "_stretch_digest", lambda seed: f"xxhash64({seed}, a, b) & 15"
    )
    shapes = split_into_atomic_segments(make_random_geometries(3))
    min_id_by_shape = {
        shapes[osm_id]: osm_id for osm_id in sorted(shapes, reverse=True)
    }
    classes_df = stretches.shape_classes(
        table(spark, *make_random_geometries(3)), ["osm_id"]
    )
    assert len(min_id_by_shape) < len(shapes)
    assert dict(collect_sorted_rows(classes_df, "osm_id", "first.osm_id")) == {
        osm_id: min_id_by_shape[shape] for osm_id, shape in shapes.items()
    }


def test_snap_to_grid_rounds_half_up_and_below_half_down(spark):
    lines_df = table(
        spark, (1, [(32, -32), (math.nextafter(32, 0), math.nextafter(-32, -99))])
    )
    assert points(stretches.snap_to_grid(lines_df, 64).first().geometry) == [
        (64, 0),
        (0, -64),
    ]
