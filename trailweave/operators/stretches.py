"""Compare lines exactly as point sets, whether or not they share vertices.

A *drawing* is one or more lines with the same key. Its *stretches* are its maximal straight pieces:
segments are grouped by their supporting line (the *carrier*), on which each is an interval, and
overlapping or adjacent intervals are merged. Stretches are independent of direction, splits,
retracing and collinear vertices. So two drawings are equal if their stretches are, and one contains
another if each stretch of the other lies within a single one of its own.

Collinearity is tested in integer arithmetic, and collinear points are ordered by their coordinates.
No tolerance is applied. To match nearly equal drawings, pass a ``grid`` size to snap them to.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.geometry import distance, is_sound
from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.kernels.carriers import are_collinear, carrier_names, unite_segments
from trailweave.operators.grid import explode_segments, join_boxes
from trailweave.operators.joins import (
    drop_keys,
    keep_keys,
    lookup_join,
    split_by_key_uniqueness,
    spread_join,
)
from trailweave.session import run_concurrently
from trailweave.sources.schemas import to_ddl
from trailweave.sources.scratch import snapshot, snapshot_to_parquet

_SIDES = ("left", "right")
_POINT_TYPE = "struct<x:double,y:double>"
# Stretches up to this length are joined by binning their carrier into sections of the same length.
_SECTION_LENGTH = 2048
# Equal drawings always have the same values in these columns.
_SHAPE_CLASS_KEY = ("stretch_count", "digest")


def snap_to_grid(lines: DataFrame, grid: float) -> DataFrame:
    """Round each coordinate to the nearest multiple of ``grid``, with ties towards +infinity."""

    def snap_coordinate(value: str) -> str:
        width = literal(float(grid))
        # Adding 0.5 before the floor would lose precision and round up values just below a tie.
        cell_index = f"floor({value} / {width})"
        return f"({cell_index} + int({value} >= ({cell_index} + 0.5D) * {width})) * {width}"

    point = struct(x=snap_coordinate("vertex.x"), y=snap_coordinate("vertex.y"))
    return lines.withColumn(
        "geometry", F.expr(f"transform(geometry, vertex -> {point})")
    )


def dissolve(
    lines: DataFrame, key: Sequence[str], grid: float | None = None
) -> DataFrame:
    """Dissolve valid lines by key into stretches: the key, ``carrier`` and endpoints ``a, b``."""
    single_line, multi_line = _dissolve_by_line_count(lines, key, grid)
    return single_line.selectExpr(*key, "inline(stretches)").union(multi_line)


def _dissolve_by_line_count(
    lines: DataFrame, key: Sequence[str], grid: float | None
) -> tuple[DataFrame, DataFrame]:
    """Return a ``stretches`` array per single-line key, and a row per stretch for multi-line keys.

    Most keys have one line, which is dissolved map-side without a shuffle.
    """
    valid_dfs = (
        df.where(is_sound("geometry")) for df in split_by_key_uniqueness(lines, key)
    )
    single_line, multi_line = (
        (snap_to_grid(df, grid) if grid else df).select(*key, "geometry")
        for df in valid_dfs
    )
    stretches_ddl = (
        f"stretches array<struct<carrier:string,a:{_POINT_TYPE},b:{_POINT_TYPE}>>"
    )
    dissolved = single_line.mapInArrow(
        unite_segments, f"{to_ddl(dict(single_line.dtypes[:-1]))}, {stretches_ddl}"
    )
    return dissolved, _dissolve_multi_line_keys(multi_line, key)


def _dissolve_multi_line_keys(lines: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge segments, partitioning by key and carrier since a key may have any number of lines."""
    coords = "segment.a.x", "segment.a.y", "segment.b.x", "segment.b.y"
    # Adding zero normalises -0.0 to 0.0. Segments are deduplicated before computing their carriers.
    coord_exprs = (
        f"{coord} + 0D AS {name}"
        for coord, name in zip(coords, ("ax", "ay", "bx", "by"))
    )
    segments = explode_segments(lines)
    carrier_segments = (
        segments.selectExpr(*key, *coord_exprs)
        .distinct()
        .withColumn(
            "carrier", F.arrow_udf(carrier_names, "string")("ax", "ay", "bx", "by")
        )
        .selectExpr(
            *key,
            "carrier",
            *(f"{struct(x=f'{end}x', y=f'{end}y')} AS {end}" for end in "ab"),
        )
    )
    carrier_window = f"PARTITION BY {', '.join(key)}, carrier ORDER BY a, b"
    preceding_window = (
        f"{carrier_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        carrier_segments.selectExpr("*", f"max(b) OVER ({preceding_window}) AS reached")
        .selectExpr("*", f"count_if(reached < a) OVER ({carrier_window}) AS gaps")
        .groupBy(*key, "carrier", "gaps")
        .agg(*aliased_columns(a="min(a)", b="max(b)"))
        .drop("gaps")
    )


def overlaps(
    left: DataFrame,
    right: DataFrame,
    left_id: str,
    right_id: str,
    grid: float | None = None,
) -> DataFrame:
    """Return ``left_id, right_id, shared_length, left_contains, right_contains`` for line pairs.

    A pair is included if its overlap has positive length; crossing or touching is not enough.
    Lines with the same id are dissolved together, so repeated pieces count once. Stretches are
    joined on carrier hash and position, which avoids pairing everything on a long straight street.
    The candidate pairs are then tested exactly.
    """

    def materialize_stretches(lines: DataFrame, id_column: str) -> DataFrame:
        dissolved = dissolve(
            lines.selectExpr(f"{id_column} AS id", "geometry"), ["id"], grid
        )
        return snapshot_to_parquet(
            dissolved.selectExpr(
                "id", f"{_carrier_hash()} AS carrier", *_flatten_points("a", "b")
            )
        ).frame

    left, right = run_concurrently(
        left.sparkSession,
        partial(materialize_stretches, left, left_id),
        partial(materialize_stretches, right, right_id),
    )
    endpoints = [f"{side}_{end}" for side in _SIDES for end in "ab"]
    points = (f"{struct(x=f'{end}x', y=f'{end}y')} AS {end}" for end in endpoints)
    intersections = (
        _find_overlap_candidates(left, right)
        .selectExpr("*", *points)
        .selectExpr(
            "*", "greatest(left_a, right_a) AS a", "least(left_b, right_b) AS b"
        )
        .where(
            F.arrow_udf(are_collinear, "boolean")(
                *(end + axis for end in endpoints for axis in "xy")
            )
        )
    )
    covered_counts = {
        f"{side}_covered": f"count_if(a = {side}_a AND b = {side}_b)" for side in _SIDES
    }
    pairs = (
        intersections.where("a < b")
        .groupBy("left_id", "right_id")
        .agg(
            *aliased_columns(
                shared_length=f"sum({distance('a', 'b')})", **covered_counts
            )
        )
    )
    for side, stretches in zip(_SIDES, (left, right)):
        counts = stretches.groupBy("id").count().toDF(f"{side}_id", f"{side}_count")
        pairs = lookup_join(pairs, counts, [f"{side}_id"])
    return pairs.selectExpr(
        "left_id",
        "right_id",
        "shared_length",
        "right_covered = right_count AS left_contains",
        "left_covered = left_count AS right_contains",
    )


def shape_classes(
    lines: DataFrame, key: Sequence[str], grid: float | None = None
) -> DataFrame:
    """Return each drawing's key, ``stretch_count`` and ``first``, the lowest key of equal shape.

    Drawings are grouped into candidate classes by a digest of their stretches. Those in a class are
    equal if and only if together they have no more distinct stretches than each has alone, which
    takes one shuffle to check. Classes with a hash collision are rehashed with a new seed.
    """

    def with_digests(stretches: DataFrame, seed: int) -> DataFrame:
        digest = f"xxhash64(min(digest), bit_xor({_stretch_digest(seed)}))"
        digests = stretches.groupBy("drawing").agg(
            *aliased_columns(stretch_count="count(1)", digest=digest)
        )
        return lookup_join(stretches.select("drawing", "a", "b"), digests, ["drawing"])

    keyed_lines = lines.selectExpr(f"{struct(*key)} AS drawing", "geometry")
    single_line, multi_line = _dissolve_by_line_count(keyed_lines, ["drawing"], grid)
    stretch_digests = (
        f"zip_with(stretches.a, stretches.b, (a, b) -> {_stretch_digest(0)})"
    )
    single_line = single_line.selectExpr(
        "*",
        "bigint(size(stretches)) AS stretch_count",
        f"xxhash64(0L, aggregate({stretch_digests}, 0L, (so_far, next) -> so_far ^ next)) AS digest",
    ).selectExpr("drawing", *_SHAPE_CLASS_KEY, "inline(stretches)")
    multi_line = with_digests(multi_line.selectExpr("*", "0L AS digest"), 0)
    stretches, confirmed = (
        snapshot_to_parquet(multi_line.unionByName(single_line.drop("carrier"))),
        [],
    )
    for seed in count(1):
        by_class = (
            stretches.frame.selectExpr(*_SHAPE_CLASS_KEY, *_flatten_points("a", "b"))
            .distinct()
            .groupBy(*_SHAPE_CLASS_KEY)
        )
        collisions = snapshot(by_class.count().where("count > stretch_count")).key_set(
            *_SHAPE_CLASS_KEY
        )
        drawings = (
            drop_keys(stretches.frame, collisions)
            .select("drawing", *_SHAPE_CLASS_KEY)
            .distinct()
        )
        canonical_keys = drawings.groupBy(*_SHAPE_CLASS_KEY).agg(
            *aliased_columns(first="min(drawing)")
        )
        confirmed.append(
            snapshot_to_parquet(
                lookup_join(drawings, canonical_keys, _SHAPE_CLASS_KEY).drop("digest")
            ).frame
        )
        if not collisions.count:
            return reduce(DataFrame.union, confirmed).select(
                "drawing.*", "stretch_count", "first"
            )
        stretches = stretches.succeeded_by(
            with_digests(keep_keys(stretches.frame, collisions), seed)
        )


def group_equal_shapes(
    tables: Mapping[str, DataFrame], grid: float | None = None
) -> DataFrame:
    """Group the named tables' drawings (``source, osm_id``) by shape and count each group."""
    source_dfs = (
        df.selectExpr("osm_id", "geometry", literal(name))
        for name, df in tables.items()
    )
    lines = reduce(DataFrame.union, source_dfs).toDF("osm_id", "geometry", "source")
    classes = shape_classes(lines, ["osm_id", "source"], grid)
    sizes = aliased_columns(
        drawing_count="count(1)", way_count="count(DISTINCT osm_id)"
    )
    return lookup_join(
        classes, classes.groupBy("first").agg(*sizes), ["first"]
    ).selectExpr(
        "source",
        "osm_id",
        "stretch_count",
        "first.osm_id AS first_osm_id",
        "first.source AS first_source",
        "drawing_count",
        "way_count",
    )


def _find_overlap_candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ids and endpoints once for each stretch pair with equal ``carrier`` that may overlap.

    A short stretch spans at most two sections of its carrier. Only carriers with a long stretch
    need the multi-resolution grid join, which replicates their stretches to every grid level.
    """
    all_stretches = left.drop("id").union(right.drop("id"))
    long_stretches = all_stretches.where(
        f"greatest(bx - ax, abs(by - ay)) > {_SECTION_LENGTH}"
    )
    long_carriers = snapshot(long_stretches.select("carrier").distinct()).key_set(
        "carrier"
    )
    value_columns = [column for column in left.columns if column != "carrier"]
    output_columns = [f"{side}_{column}" for side in _SIDES for column in value_columns]

    def prefix_columns(side: str) -> list[str]:
        return [
            "carrier",
            *(f"{column} AS {side}_{column}" for column in value_columns),
        ]

    def explode_sections(stretches: DataFrame, side: str) -> DataFrame:
        first, last = (f"floor({bound} / {_SECTION_LENGTH})" for bound in _span(side))
        short_stretches = (
            drop_keys(stretches, long_carriers) if long_carriers.count else stretches
        ).selectExpr(*prefix_columns(side))
        return short_stretches.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS section"
        )

    def with_bbox(stretches: DataFrame, side: str, bbox_column: str) -> DataFrame:
        bbox = struct(
            xmin="ax", ymin="least(ay, by)", xmax="bx", ymax="greatest(ay, by)"
        )
        return keep_keys(stretches, long_carriers).selectExpr(
            *prefix_columns(side), f"{bbox} AS {bbox_column}"
        )

    lower_bounds, upper_bounds = map(", ".join, zip(*map(_span, _SIDES)))
    pairs = spread_join(
        explode_sections(left, "left"),
        explode_sections(right, "right"),
        ["carrier", "section"],
        f"greatest({lower_bounds}) < least({upper_bounds}) AND section = floor(greatest({lower_bounds}) / {_SECTION_LENGTH})",
    ).select(*output_columns)
    if not long_carriers.count:
        return pairs
    bbox_dfs = with_bbox(left, "left", "area"), with_bbox(right, "right", "bbox")
    return pairs.union(join_boxes(*bbox_dfs, on=["carrier"]).select(*output_columns))


def _span(side: str) -> tuple[str, str]:
    """Return SQL for a stretch's start and end along its carrier: x, or y if it is vertical."""
    return tuple(
        f"IF({side}_ax < {side}_bx, {side}_{end}x, {side}_{end}y)" for end in "ab"
    )


def _flatten_points(*points: str) -> list[str]:
    """Flatten point structs into scalar columns, which halves their shuffle size."""
    return [f"{point}.{axis} AS {point}{axis}" for point in points for axis in "xy"]


def _carrier_hash() -> str:
    return "hash(carrier)"


def _stretch_digest(seed: int) -> str:
    return f"xxhash64({seed}, a, b)"
