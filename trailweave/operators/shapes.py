"""Match lines by shape alone, for callers that have geometry but no ids.

Merged lines keep the vertices of their ways, so one line is contained in another if its undirected
segments are a subset of the other's, and two lines are equal if they have the same segments.
"""

from pyspark.sql import DataFrame

from trailweave.functions.geometry import (
    is_sound,
    geometry_digest,
    steps,
    undirected_segment,
    without_repeats,
)
from trailweave.functions.sql import aliased_columns
from trailweave.operators.grid import explode_segments
from trailweave.operators.joins import (
    keep_keys,
    lookup_join,
    materialize_and_join,
    spread_join,
)
from trailweave.sources.scratch import KeySet, snapshot


def map_shapes_to_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select ``shape`` and the given columns of valid lines, for joining per-shape results back."""
    valid_lines = lines.where(is_sound("geometry"))
    return valid_lines.selectExpr(f"{geometry_digest('geometry')} AS shape", *columns)


def distinct_shapes(lines: DataFrame) -> DataFrame:
    """Deduplicate valid geometries into ``shape, geometry`` rows so each is processed only once."""
    shapes = map_shapes_to_lines(lines, "geometry").select("shape.*", "geometry")
    deduplicated = shapes.dropDuplicates(["high", "low"])
    return deduplicated.selectExpr("struct(high, low) AS shape", "geometry")


def join_containing_lines(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each way, without its geometry, to every line that contains all its segments."""
    way_shapes = map_shapes_to_lines(ways, "*").drop("geometry")
    return materialize_and_join(
        way_shapes, _find_contained_shapes(ways, lines), ["shape"]
    ).drop("shape")


def ways_within(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ways contained in at least one of the lines."""
    contained_shapes = _find_contained_shapes(ways, lines).select("shape").distinct()
    return lookup_join(
        map_shapes_to_lines(ways, "*"), contained_shapes, ["shape"], "left_semi"
    ).drop("shape")


def lines_containing(lines: DataFrame, ways: DataFrame) -> DataFrame:
    """Return ``line_id, way_count`` for lines that contain ways, counting distinct ``osm_id``.

    Ways with the same shapes are represented in the join by their lowest ``osm_id``. Otherwise
    every duplicate of a way would be paired with every duplicate of its line.
    """
    way_shapes = map_shapes_to_lines(ways, "osm_id").distinct()
    canonical_ways = (
        way_shapes.groupBy("osm_id")
        .agg(*aliased_columns(shapes="struct(bit_xor(shape.high), bit_xor(shape.low))"))
        .groupBy("shapes")
        .agg(*aliased_columns(osm_id="min(osm_id)", copies="count(1)"))
    )
    matches = materialize_and_join(
        lookup_join(way_shapes, canonical_ways, ["osm_id"]),
        _find_contained_shapes(ways, lines),
        ["shape"],
    )
    per_line = (
        matches.select("line_id", "osm_id", "copies").distinct().groupBy("line_id")
    )
    return per_line.agg(*aliased_columns(way_count="sum(copies)"))


def with_segment_set(lines: DataFrame) -> DataFrame:
    """Add ``segments``, a line's distinct segments in ascending order."""
    nonzero_steps = f"filter({steps('geometry')}, step -> step.a != step.b)"
    sorted_segments = f"sort_array(transform({nonzero_steps}, step -> {undirected_segment('step.a', 'step.b')}))"
    # array_distinct takes quadratic time on structs, so sort and drop adjacent duplicates instead.
    return lines.selectExpr("*", f"{sorted_segments} AS segments").selectExpr(
        *lines.columns, f"{without_repeats('segments')} AS segments"
    )


def remove_equal_lines(lines: DataFrame, other_lines: DataFrame) -> DataFrame:
    """Return the lines, with their ``segments``, that have no equal shape in ``other_lines``."""
    other_segment_sets = (
        with_segment_set(other_lines.select("geometry")).select("segments").distinct()
    )
    return lookup_join(
        with_segment_set(lines), other_segment_sets, ["segments"], "left_anti"
    )


def _find_contained_shapes(ways: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``shape, line_id`` for each way shape and every line that contains it.

    A many-to-one join resolves nearly all shapes: either all segments belong to a single line, or
    some segment is unmatched. The remaining shapes are checked line by line, and only against the
    lines on their rarest segment, so a frequent segment never causes join fan-out.
    """
    line_segments = explode_segments(lines.select("line_id", "geometry"))
    shape_segments = explode_segments(distinct_shapes(ways))
    segment_stats = line_segments.groupBy("segment").agg(
        *aliased_columns(uses="count(1)", low="min(line_id)", high="max(line_id)")
    )
    candidates = snapshot(
        lookup_join(shape_segments, segment_stats, ["segment"], "left")
        .groupBy("shape")
        .agg(
            *aliased_columns(
                is_possible="count(uses) = count(1) AND max(low) <= min(high)",
                is_certain="min(low) = max(high)",
                line_id="min(low)",
                rarest="min_by(xxhash64(segment), uses)",
                segment_count="count(1)",
            )
        )
        .where("is_possible"),
        unsure_segments="sum(IF(is_certain, 0, segment_count))",
    )
    definite_matches = candidates.frame.where("is_certain").select("shape", "line_id")
    ambiguous_segment_count = candidates.measures["unsure_segments"]
    if not ambiguous_segment_count:
        return definite_matches

    ambiguous_shapes = candidates.where("NOT is_certain").keys(
        "shape", "rarest", "segment_count"
    )
    shape_segments = snapshot(shape_segments.join(ambiguous_shapes, "shape")).frame
    digest = "xxhash64(segment) AS digest"
    segment_keys = KeySet(shape_segments.selectExpr(digest), ambiguous_segment_count)
    line_segments = snapshot(
        keep_keys(line_segments.selectExpr("*", digest), segment_keys).distinct()
    ).frame
    checked_pairs = (
        spread_join(
            shape_segments,
            line_segments.selectExpr("digest AS rarest", "line_id"),
            ["rarest"],
        )
        .join(line_segments.hint("merge"), ["line_id", "segment"], "left_semi")
        .groupBy("shape", "line_id")
        .agg(*aliased_columns(is_inside="count(1) = max(segment_count)"))
    )
    return definite_matches.union(checked_pairs.where("is_inside").drop("is_inside"))
