"""Generalise lines for lower zooms by filtering and simplifying them, without a shuffle."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from trailweave.functions.geometry import bounding_box, is_sound, length
from trailweave.functions.sql import literal, translate
from trailweave.functions.tags import LINE_LEVEL, NETWORK_LEVELS
from trailweave.functions.tiling import pixel_size
from trailweave.kernels.simplify import SimplifyStage, cascade
from trailweave.layers import ROUTE, ROUTE_FIELDS


class ZoomRule(NamedTuple):
    zoom: int
    min_length: float
    max_level: int

    @property
    def tolerance(self) -> float:
        return PIXEL_TOLERANCE * pixel_size(self.zoom)


# Thresholds for including a route line at each zoom: a minimum length, measured at the next higher
# zoom, and a maximum network level.
ZOOM_RULES = (
    ZoomRule(12, 20, 4),
    ZoomRule(11, 75, 4),
    ZoomRule(10, 125, 4),
    ZoomRule(9, 250, 4),
    ZoomRule(8, 500, 4),
    ZoomRule(7, 1000, 3),
    ZoomRule(6, 2000, 3),
    ZoomRule(5, 2000, 2),
    ZoomRule(4, 2000, 1),
)

# Vertices that move a line by less than this fraction of a pixel are dropped.
PIXEL_TOLERANCE = 0.25


def filter_min_length(lines: DataFrame, min_length: float) -> DataFrame:
    """Keep the valid lines whose planar length is strictly greater than ``min_length``."""
    return lines.where(
        f"{is_sound('geometry')} AND {length('geometry')} > {literal(min_length)}"
    )


def filter_network_level(lines: DataFrame, max_level: int) -> DataFrame:
    """Keep the route lines whose more important mode has a level of at most ``max_level``."""
    return lines.where(f"{LINE_LEVEL} <= {literal(max_level)}")


def simplify_lines(
    lines: DataFrame, tolerance: float, min_length: float = 0
) -> DataFrame:
    """Simplify valid lines longer than ``min_length``, dropping any that collapse to a point."""
    valid_lines = lines.where(is_sound("geometry"))
    return _simplify_in_stages(
        valid_lines, [SimplifyStage(min_length, tolerance)], "1"
    ).drop("stage")


def build_pyramid(
    lines: DataFrame, *carried: str, from_zoom: int = ROUTE.detail_zoom
) -> DataFrame:
    """Build the stored route layer: merged lines at the detail zoom, generalised at lower zooms.

    Each zoom is derived from the next higher one, all in a single pass over the lines. For lines
    that are already generalised, set ``from_zoom`` to continue from their zoom.
    """
    base_lines = lines.select("line_id", "geometry", *ROUTE_FIELDS, *carried)
    rules = [rule for rule in ZOOM_RULES if rule.zoom < from_zoom]
    stages = [SimplifyStage(rule.min_length, rule.tolerance) for rule in rules]
    stages_by_level = {
        level: sum(level <= rule.max_level for rule in rules)
        for level in NETWORK_LEVELS.values()
    }
    return _simplify_in_stages(
        base_lines, stages, translate(LINE_LEVEL, stages_by_level), True
    ).selectExpr(
        f"{from_zoom} - stage AS zoom",
        *base_lines.columns,
        f"{bounding_box('geometry')} AS bbox",
    )


def _simplify_in_stages(
    lines: DataFrame,
    stages: Sequence[SimplifyStage],
    max_stage_expr: str,
    with_input: bool = False,
) -> DataFrame:
    staged = lines.selectExpr("*", f"{max_stage_expr} AS stage")
    return staged.mapInArrow(
        partial(cascade, stages=stages, with_input=with_input), staged.schema
    )
