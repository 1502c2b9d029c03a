"""Apply changes to a stored layer and keep its tiles and regions in sync."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from trailweave.functions.sql import literal
from trailweave.layers import FACILITY, ROUTE, TILE_ZOOMS, Layer
from trailweave.operators import tiles
from trailweave.operators.clipping import find_changed_tiles, vector_tiles
from trailweave.operators.joins import keep_keys
from trailweave.plans import catalog
from trailweave.plans.edits import TableChanges, apply_images, read_nearby_features
from trailweave.plans.tiles.regions import rebalance_regions
from trailweave.session import run_concurrently
from trailweave.sources.releases import Draft, Release
from trailweave.sources.scratch import Snapshot, snapshot
from trailweave.sources.tables import TableSpec

_TILE_TABLES = {
    ROUTE: (catalog.TILESET_TABLES[ROUTE], catalog.ROUTE_TILE_INDEX),
    FACILITY: (catalog.TILESET_TABLES[FACILITY],),
}

# Expired vector tiles awaiting encoding, for each draft that defers it.
_DEFERRED_TILES: WeakKeyDictionary[Draft, list[DataFrame]] = WeakKeyDictionary()


def tile_tables(release: Release, layer: Layer) -> list[TableSpec]:
    return [table for table in _TILE_TABLES[layer] if table in release]


def tile_zooms(release: Release) -> range:
    if catalog.MANIFEST not in release:
        return TILE_ZOOMS
    metadata = release.document(catalog.TILESET_DOCUMENT)
    return range(metadata["min_zoom"], metadata["max_zoom"] + 1)


def apply_layer_changes(draft: Draft, layer: Layer, images: DataFrame) -> TableChanges:
    """Apply feature change images to a draft's layer, and update its tiles and regions, if any."""
    table = catalog.LAYER_TABLES[layer]
    features = draft.snapshot_for(table, images)
    apply_images(draft, table, features)
    region_changes, *_ = run_concurrently(
        draft.spark,
        lambda: rebalance_regions(draft, layer, features),
        lambda: redraw_tiles(draft, layer, features),
        lambda: reencode_tiles(draft, layer, features),
    )
    return {table: features} | region_changes


def redraw_tiles(draft: Draft, layer: Layer, changed_features: Snapshot) -> None:
    """Rebuild the tiles covering the given old and new features from the already updated layer.

    The layer is filtered by zoom, region and bounding box before features are exploded into tiles.
    Unless a manifest or index requires whole tiles, a tile's other features are left unchanged.
    Tiles store no IDs, so all features with the same bounding box as a changed one are replaced.
    """
    if not (changed_features.rows and (tables := tile_tables(draft, layer))):
        return
    zooms = tile_zooms(draft)
    tile_keys = (
        tiles.explode_to_tiles(layer, changed_features.frame, zooms)
        .select(*tiles.TILE_COLUMNS)
        .distinct()
    )
    layer_tile_keys = tile_keys.selectExpr("*", f"{literal(layer.name)} AS layer")
    expired_tiles = draft.snapshot_for(
        tileset := catalog.TILESET_TABLES[layer], layer_tile_keys
    )
    nearby_features = read_nearby_features(
        draft, catalog.LAYER_TABLES[layer], tiles.tile_areas(layer, expired_tiles.frame)
    )
    if tables == [tileset] and catalog.MANIFEST not in draft:
        tileset_by_bbox = replace(tileset, key=tiles.footprint_columns(layer))
        bbox_matches = keep_keys(
            tileset_by_bbox.with_key(nearby_features),
            changed_features.key_set(*tileset_by_bbox.key),
        )
        draft.replace(
            tileset_by_bbox,
            changed_features,
            tiles.get_features_in_tiles(layer, bbox_matches, zooms, expired_tiles),
            expired_tiles,
        )
        return
    contents = snapshot(
        tiles.get_features_in_tiles(layer, nearby_features, zooms, expired_tiles)
    ).frame
    updates = dict.fromkeys(tables, contents)
    if catalog.MANIFEST in draft:
        updates[catalog.MANIFEST] = tiles.build_manifest(layer, contents)
    run_concurrently(
        draft.spark,
        *(
            partial(draft.replace, table, expired_tiles, updates[table])
            for table in updates
        ),
    )


def store_vector_tiles(draft: Draft) -> None:
    """Encode both layers as vector tiles, unless the draft already maintains them incrementally."""
    if not draft.facts.get(catalog.LIVE_VECTOR_TILES):
        layers = {
            layer: draft.read(table) for layer, table in catalog.LAYER_TABLES.items()
        }
        draft.write(
            catalog.VECTOR_TILES, vector_tiles(layers, TILE_ZOOMS), clustered=True
        )
        draft.facts[catalog.LIVE_VECTOR_TILES] = True


def reencode_tiles(draft: Draft, layer: Layer, changed_features: Snapshot) -> None:
    """Re-encode the vector tiles in which the given old and new features render differently.

    A tile contains both layers, which may be updated concurrently. The updates are serialised, so
    the later one sees the changes to both layers.
    """
    if not (changed_features.rows and draft.facts.get(catalog.LIVE_VECTOR_TILES)):
        return
    expired_tiles = snapshot(
        find_changed_tiles(layer, changed_features.frame, TILE_ZOOMS)
    )
    if not expired_tiles.rows:
        return
    if draft in _DEFERRED_TILES:
        _DEFERRED_TILES[draft].append(expired_tiles.frame)
    else:
        _reencode_expired_tiles(draft, expired_tiles)


@contextmanager
def encoding_once(draft: Draft) -> Iterator[None]:
    """Defer vector tile encoding until the context exits, so each expired tile is encoded once."""
    pending_tiles = _DEFERRED_TILES[draft] = []
    try:
        yield
    finally:
        del _DEFERRED_TILES[draft]
    if pending_tiles:
        _reencode_expired_tiles(
            draft, snapshot(reduce(DataFrame.union, pending_tiles).distinct())
        )


def _reencode_expired_tiles(draft: Draft, expired_tiles: Snapshot) -> None:
    def read_layer_features(layer: Layer) -> DataFrame:
        areas = tiles.tile_areas(
            layer, expired_tiles.frame.where(f"zoom >= {layer.min_zoom}")
        )
        return read_nearby_features(draft.so_far(), catalog.LAYER_TABLES[layer], areas)

    with draft.updating(catalog.VECTOR_TILES):
        layers = {layer: read_layer_features(layer) for layer in catalog.LAYER_TABLES}
        encoded_tiles = vector_tiles(
            layers, TILE_ZOOMS, expired_tiles.key_set(*tiles.TILE_COLUMNS)
        )
        draft.replace(catalog.VECTOR_TILES, expired_tiles, encoded_tiles)
