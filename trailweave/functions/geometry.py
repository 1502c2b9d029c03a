"""Planar geometry on points ``struct<x, y>``, lines (arrays of points), segments and boxes."""

from collections.abc import Callable

from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import literal, struct


def is_sound(line: str) -> str:
    """Check that a line is valid: at least two distinct vertices, all within the world bounds."""
    in_bounds = f"forall({line}, vertex -> {is_in_world_bounds('vertex')})"
    return f"coalesce(exists({line}, vertex -> vertex != {line}[0]) AND {in_bounds}, false)"


def is_in_world_bounds(point: str) -> str:
    """Check that a point is in bounds. False for null, and for NaN as it sorts above any number."""
    bound = literal(HALF_WORLD)
    return f"coalesce(abs({point}.x) <= {bound} AND abs({point}.y) <= {bound}, false)"


def first_vertex(line: str) -> str:
    return f"try_element_at({line}, 1)"


def last_vertex(line: str) -> str:
    return f"try_element_at({line}, -1)"


def end_points(line: str) -> str:
    return f"array({first_vertex(line)}, {last_vertex(line)})"


def without_repeats(array_col: str) -> str:
    """Remove consecutive duplicates from an array. ``array_col`` should be a column reference."""
    return f"filter({array_col}, (item, at) -> NOT item <=> get({array_col}, at - 1))"


def geometry_digest(line: str) -> str:
    """Return a 128-bit hash of a line's exact vertices."""
    return struct(high=f"xxhash64({line})", low=f"xxhash64(1, {line})")


def distance(a: str, b: str) -> str:
    return f"sqrt(pow({b}.x - {a}.x, 2) + pow({b}.y - {a}.y, 2))"


def length(line: str, distance_fn: Callable[[str, str], str] = distance) -> str:
    """Sum ``distance_fn`` over consecutive vertex pairs."""
    length_lambda = (
        f"(here, next) -> IF(next IS NULL, 0D, {distance_fn('here', 'next')})"
    )
    segment_lengths = (
        f"zip_with({line}, slice({line}, 2, size({line})), {length_lambda})"
    )
    return f"aggregate({segment_lengths}, 0D, (total, step) -> total + step)"


def steps(line: str) -> str:
    """Return a valid line's consecutive vertex pairs as an array of ``struct<a, b>``."""
    pairs = f"arrays_zip(slice({line}, 1, size({line}) - 1), slice({line}, 2, size({line}) - 1))"
    point_type = "struct<x:double,y:double>"
    return f"CAST({pairs} AS array<struct<a:{point_type},b:{point_type}>>)"


def undirected_segment(a: str, b: str) -> str:
    """Return the segment between two points, normalized so that the smaller point comes first."""
    return struct(a=f"least({a}, {b})", b=f"greatest({a}, {b})")


def point_segment_distance(point: str, segment: str) -> str:
    """Return the distance from a point to the nearest point on a segment."""
    a, b = f"{segment}.a", f"{segment}.b"
    return f"""CASE
        WHEN {_dot(a, b, point)} <= 0 THEN {distance(a, point)}
        WHEN {_dot(b, a, point)} <= 0 THEN {distance(b, point)}
        ELSE abs({_cross(a, b, point)}) / hypot({b}.x - {a}.x, {b}.y - {a}.y) END"""


def squared_segment_distance(point: str, a: str, b: str) -> str:
    """Return the squared point-to-segment distance, rounded as in the simplification kernel."""
    dot = _dot(a, point, b)
    length_sq = _dot(a, b, b)
    cross = _cross(a, point, b)
    return f"""CASE WHEN {dot} <= 0 THEN {_dot(a, point, point)}
        WHEN {dot} >= {length_sq} THEN {_dot(b, point, point)}
        ELSE {cross} * {cross} / {length_sq} END"""


def segments_cross(left: str, right: str) -> str:
    """Check that two segments intersect at exactly one point, which is an endpoint of neither."""
    return f"({_separates(left, right)} AND {_separates(right, left)})"


def bounding_box(line: str) -> str:
    return struct(
        xmin=f"array_min({line}.x)",
        ymin=f"array_min({line}.y)",
        xmax=f"array_max({line}.x)",
        ymax=f"array_max({line}.y)",
    )


def box_centre(bbox: str) -> tuple[str, str]:
    return f"({bbox}.xmin + {bbox}.xmax) / 2", f"({bbox}.ymin + {bbox}.ymax) / 2"


def point_box(point: str) -> str:
    return struct(
        xmin=f"{point}.x", ymin=f"{point}.y", xmax=f"{point}.x", ymax=f"{point}.y"
    )


def expand_box(bbox: str, margin: str) -> str:
    return struct(
        xmin=f"{bbox}.xmin - {margin}",
        ymin=f"{bbox}.ymin - {margin}",
        xmax=f"{bbox}.xmax + {margin}",
        ymax=f"{bbox}.ymax + {margin}",
    )


def boxes_intersect(left: str, right: str) -> str:
    """Check that two boxes overlap or touch. Pushed down to the Parquet scan if one is constant."""
    return f"""({left}.xmin <= {right}.xmax AND {left}.xmax >= {right}.xmin
        AND {left}.ymin <= {right}.ymax AND {left}.ymax >= {right}.ymin)"""


def point_box_distance(point: str, bbox: str) -> str:
    dx = f"greatest({bbox}.xmin - {point}.x, {point}.x - {bbox}.xmax, 0D)"
    dy = f"greatest({bbox}.ymin - {point}.y, {point}.y - {bbox}.ymax, 0D)"
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def _dot(origin: str, a: str, b: str) -> str:
    return f"""(({a}.x - {origin}.x) * ({b}.x - {origin}.x)
        + ({a}.y - {origin}.y) * ({b}.y - {origin}.y))"""


def _cross(origin: str, a: str, b: str) -> str:
    return f"""(({a}.x - {origin}.x) * ({b}.y - {origin}.y)
        - ({a}.y - {origin}.y) * ({b}.x - {origin}.x))"""


def _separates(segment: str, other: str) -> str:
    """Check that the endpoints of ``other`` are strictly on opposite sides of a segment's line."""
    a, b = f"{segment}.a", f"{segment}.b"
    return f"signum({_cross(a, b, other + '.a')}) * signum({_cross(a, b, other + '.b')}) < 0"
