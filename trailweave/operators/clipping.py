"""Clip features to tile boundaries to compute per-tile lengths and encode vector tiles."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from trailweave.functions import tiling
from trailweave.functions.geometry import distance
from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import literal, aliased_columns, struct
from trailweave.kernels.clip import clip_lines
from trailweave.kernels.vector_tile import encode_tiles
from trailweave.layers import ROUTE, Layer
from trailweave.operators.grid import cover_segments, explode_segments
from trailweave.operators.joins import keep_keys
from trailweave.operators.tiles import TILE_COLUMNS, select_zoom
from trailweave.sources.schemas import to_ddl
from trailweave.sources.scratch import KeySet, snapshot_to_parquet


def compute_length_per_tile(lines: DataFrame, zoom: int) -> DataFrame:
    """Compute the ``total_length`` of valid lines per tile, grouped by their non-geometry columns."""
    group_columns = [column for column in lines.columns if column != "geometry"]
    clipped_length = (
        f"greatest(leaves - enters, 0) * {distance('segment.a', 'segment.b')}"
    )
    segments = cover_segments(explode_segments(lines), zoom)
    return segments.groupBy("tile_x", "tile_y", *group_columns).agg(
        *aliased_columns(total_length=f"sum({clipped_length})")
    )


def clip_to_tiles(
    layer: Layer,
    features: DataFrame,
    zooms: Iterable[int],
    tile_keys: KeySet | None = None,
) -> DataFrame:
    """Return the drawing ``commands`` per tile and feature, clipped to the buffered tile.

    Each line is clipped and encoded in the task that reads it, so its full geometry is never
    replicated and only a few bytes per vertex are sent to the tiles it intersects. ``tile_keys``
    optionally restricts the output tiles. ``fields`` holds the non-null fields as JSON.
    """
    lines = select_zoom(layer, features.where("size(geometry) > 1"), zooms).selectExpr(
        "zoom",
        f"{literal(layer.name)} AS layer",
        f"{layer.feature_id} AS feature",
        "xxhash64(geometry) AS piece",
        f"to_json({struct(*layer.field_names)}, map('ignoreNullFields', 'true')) AS fields",
        "geometry",
    )
    clipped = lines.mapInArrow(
        partial(
            clip_lines,
            half_world=HALF_WORLD,
            buffer=layer.buffer_pixels / tiling.TILE_PIXELS,
        ),
        f"{to_ddl(dict(lines.dtypes[:-1]))}, tile_x int, tile_y int, commands binary",
    )
    return keep_keys(clipped, tile_keys) if tile_keys else clipped


def find_changed_tiles(
    layer: Layer, images: DataFrame, zooms: Iterable[int]
) -> DataFrame:
    """Return the tiles where the old and new feature images differ after clipping.

    A local edit to a long line therefore does not invalidate its other tiles.
    """
    compare_columns = ["feature", "fields", "commands"]
    # A road can have several pieces, whose order in a tile depends on their unclipped geometry.
    compare_columns += [] if layer == ROUTE else ["piece"]
    old, new = (
        clip_to_tiles(layer, images.where(predicate), zooms).selectExpr(
            *TILE_COLUMNS, *compare_columns, f"{sign} AS sign"
        )
        for predicate, sign in (("is_old", -1), ("NOT is_old", 1))
    )
    net_changes = (
        old.union(new)
        .groupBy(*old.columns[:-1])
        .agg(*aliased_columns(gained="sum(sign)"))
    )
    return net_changes.where("gained != 0").select(*TILE_COLUMNS).distinct()


def vector_tiles(
    layers: Mapping[Layer, DataFrame],
    zooms: Iterable[int],
    tile_keys: KeySet | None = None,
) -> DataFrame:
    """Encode all layers into one gzipped vector tile per non-empty tile, partitioned spatially."""
    clipped = [
        clip_to_tiles(layer, features, zooms, tile_keys)
        for layer, features in layers.items()
    ]
    z_order = aliased_columns(place=tiling.interleave("tile_x", "tile_y"))
    materialized = snapshot_to_parquet(reduce(DataFrame.union, clipped)).frame
    features = materialized.repartitionByRange("zoom", *z_order)
    ordered = features.sortWithinPartitions(
        *TILE_COLUMNS, "layer", "feature", "piece", "fields"
    )
    schema = "zoom int, tile_x int, tile_y int, feature_count bigint, tile_data binary"
    return ordered.mapInArrow(encode_tiles, schema)
