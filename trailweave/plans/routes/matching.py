"""Match the route layer to the road tables by spatial overlap.

Each job runs one comparison per grid size in ``grids``. A size of 0 uses exact coordinates; any
other size first snaps them to that grid, so that nearly identical lines also match.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trailweave.operators import stretches
from trailweave.operators.routes import overlay_modes, route_lines
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_inputs
from trailweave.sources.scratch import snapshot

DEFAULT_GRIDS = (0, 64)


def route_road_overlaps(
    spark: SparkSession, source: str, grids: Sequence[int] = DEFAULT_GRIDS
) -> DataFrame:
    """Find the roads that overlap each route line, with the shared length and containment flags."""
    members, roads = read_inputs(spark, source, "route_members", "roads")
    lines = snapshot(route_lines(members).select("line_id", "geometry")).frame
    pairs = _compare_on_grids(
        spark, grids, partial(stretches.overlaps, lines, roads, "line_id", "osm_id")
    )
    return pairs.toDF(
        "grid", "line_id", "osm_id", "shared_length", "line_contains", "road_contains"
    )


def equal_shape_groups(
    spark: SparkSession, source: str, grids: Sequence[int] = DEFAULT_GRIDS
) -> DataFrame:
    """Group highways, roads and route ways by geometric equality to find duplicate ways."""
    highways, roads, members = read_inputs(
        spark, source, "highways", "roads", "route_members"
    )
    routes = snapshot(overlay_modes(members).select("osm_id", "geometry")).frame
    tables = {"highways": highways, "roads": roads, "routes": routes}
    return _compare_on_grids(
        spark, grids, partial(stretches.group_equal_shapes, tables)
    )


def _compare_on_grids(
    spark: SparkSession, grids: Sequence[int], compare: Callable[[int], DataFrame]
) -> DataFrame:
    results = run_concurrently(spark, *(partial(compare, grid) for grid in grids))
    labelled = (
        df.selectExpr(f"{grid} AS grid", "*") for grid, df in zip(grids, results)
    )
    return reduce(DataFrame.union, labelled)
