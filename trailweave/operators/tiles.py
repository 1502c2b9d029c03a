"""Assign layer features to tiles by intersecting their bounding boxes with buffered tile bounds."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trailweave.functions import tiling
from trailweave.functions.geometry import bounding_box, expand_box
from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import literal, aliased_columns
from trailweave.layers import Layer
from trailweave.operators.joins import keep_keys
from trailweave.operators.windows import Window, filter_bbox, select_zoom
from trailweave.sources.scratch import Snapshot

TILE_COLUMNS = ("zoom", "tile_x", "tile_y")


class Tile(NamedTuple):
    zoom: int
    x: int
    y: int

    def condition(self) -> str:
        return " AND ".join(
            f"{column} = {value}" for column, value in zip(TILE_COLUMNS, self)
        )

    def window(self, buffer_pixels: int = 0) -> Window:
        pixel = tiling.pixel_size(self.zoom)
        size = tiling.TILE_PIXELS * pixel
        buffer = buffer_pixels * pixel
        west, east = (column * size - HALF_WORLD for column in (self.x, self.x + 1))
        north, south = (HALF_WORLD - row * size for row in (self.y, self.y + 1))
        return Window(west - buffer, south - buffer, east + buffer, north + buffer)


def tile_features(layer: Layer, features: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Return one row per (feature, tile) pair, range-partitioned to co-locate adjacent tiles.

    The shuffle runs after exploding ``tile_x`` and before exploding ``tile_y``. A long line is
    therefore shuffled once per tile column, and its tiles are spread across many tasks.
    """
    strips = _explode_tile_x(layer, features, zooms)
    return _explode_tile_y(
        strips.repartitionByRange("zoom", "tile_x", "north", layer.feature_id)
    )


def explode_to_tiles(
    layer: Layer, features: DataFrame, zooms: Iterable[int]
) -> DataFrame:
    """Return ``tile_features`` rows without a shuffle, for callers that aggregate immediately."""
    return _explode_tile_y(_explode_tile_x(layer, features, zooms))


def sum_per_tile(
    layer: Layer, features: DataFrame, zooms: Iterable[int], **metrics: str
) -> DataFrame:
    """Sum expressions per tile, pre-aggregating to avoid a row per (feature, tile) pair."""
    per_strip = (
        _explode_tile_x(layer, features, zooms)
        .groupBy("zoom", "tile_x", "north", "south")
        .agg(
            *aliased_columns(**{name: f"sum({expr})" for name, expr in metrics.items()})
        )
    )
    totals = aliased_columns(**{name: f"sum({name})" for name in metrics})
    return _explode_tile_y(per_strip).groupBy(*TILE_COLUMNS).agg(*totals)


def tile_sizes(layer: Layer, features: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Count the features and vertices in each non-empty tile of a layer."""
    sizes = sum_per_tile(
        layer, features, zooms, feature_count="1", vertex_count="size(geometry)"
    )
    return sizes.selectExpr(f"{literal(layer.name)} AS layer", "*")


def tile_contents(layer: Layer, features: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Return the rows to store for each tile: unclipped geometry and feature fields, without ids."""
    return tile_features(layer, features, zooms).select(
        *TILE_COLUMNS, "geometry", *layer.field_names
    )


def get_features_in_tiles(
    layer: Layer, features: DataFrame, zooms: Iterable[int], tiles: Snapshot
) -> DataFrame:
    """Return ``tile_features`` rows for ``tiles``, pruning tile columns before exploding them."""
    strips = keep_keys(
        _explode_tile_x(layer, features, zooms), tiles.key_set("zoom", "tile_x")
    )
    repartitioned = strips.repartition("zoom", "tile_x", layer.feature_id)
    return keep_keys(_explode_tile_y(repartitioned), tiles.key_set(*TILE_COLUMNS))


def footprint_columns(layer: Layer) -> tuple[str, ...]:
    """Return expressions that determine a feature's tiles, identical for layer and tileset."""
    edges = tuple(
        f"{bounding_box('geometry')}.{edge} AS box_{edge}" for edge in Window._fields
    )
    if layer.detail_zoom is None:
        return edges
    return *edges, f"least(zoom, {layer.detail_zoom}) AS stored_zoom"


def tile_areas(layer: Layer, tiles: DataFrame) -> DataFrame:
    """Return the stored ``zoom`` and padded ``bbox`` used to look up each tile's features."""
    margin = tiling.pixels_to_mercator(layer.buffer_pixels + 1, "zoom")
    padded_bbox = expand_box(tiling.tile_box("tile_x", "tile_y", "zoom"), margin)
    stored_zoom = f"least(zoom, {literal(layer.detail_zoom)})"
    return tiles.selectExpr(f"{stored_zoom} AS zoom", f"{padded_bbox} AS bbox")


def build_manifest(layer: Layer, contents: DataFrame) -> DataFrame:
    """Count the features and vertices in stored tiles."""
    per_tile = contents.groupBy(
        *aliased_columns(layer=literal(layer.name)), *TILE_COLUMNS
    )
    return per_tile.agg(
        *aliased_columns(feature_count="count(1)", vertex_count="sum(size(geometry))")
    )


def filter_features_for_tile(
    layer: Layer, features: DataFrame, tile: Tile
) -> DataFrame:
    """Return the features of a single tile by filtering the layer directly."""
    return select_zoom(
        layer, filter_bbox(features, tile.window(layer.buffer_pixels)), [tile.zoom]
    )


def _explode_tile_x(
    layer: Layer, features: DataFrame, zooms: Iterable[int]
) -> DataFrame:
    visible = select_zoom(layer, features, zooms)
    span = tiling.tile_span("bbox", "zoom", layer.buffer_pixels)
    return visible.selectExpr("*", f"{span} AS span").selectExpr(
        *visible.columns,
        "span.north",
        "span.south",
        "explode(sequence(span.west, span.east)) AS tile_x",
    )


def _explode_tile_y(strips: DataFrame) -> DataFrame:
    other_columns = (
        column
        for column in strips.columns
        if column not in (*TILE_COLUMNS, "north", "south")
    )
    tile_y_expr = "explode(sequence(north, south)) AS tile_y"
    return strips.selectExpr("zoom", "tile_x", tile_y_expr, *other_columns)
