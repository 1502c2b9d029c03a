"""Generate all tiles of a layer in one batch run instead of one query per tile."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailweave.layers import FACILITY, LAYERS, MAX_TILE_ZOOM, ROUTE, TILE_ZOOMS, Layer
from trailweave.operators import tiles
from trailweave.operators.clipping import vector_tiles
from trailweave.operators.facilities import build_facility_features
from trailweave.operators.generalize import build_pyramid
from trailweave.operators.routes import route_lines
from trailweave.plans import catalog
from trailweave.plans.extract import imports
from trailweave.plans.facilities.build import store_highway_facilities
from trailweave.plans.routes.build import store_route_layer
from trailweave.session import run_concurrently
from trailweave.sources.inputs import fingerprint, read_input, read_inputs
from trailweave.sources.releases import Draft, publish

DEFAULT_ATTRIBUTION = "© OpenStreetMap contributors"


def route_tiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the route layer with an index of the lines in each tile; return the index.

    A long line's bounding box intersects many tiles, so its geometry is stored once per zoom
    rather than once per tile. ``serving.fetch_route_tile`` joins the index to the geometry.
    """
    with publish(spark, output) as draft:
        store_route_layer(draft, read_input(spark, source, "route_members"))
        lines = draft.read(catalog.ROUTE_LAYER).drop("geometry")
        index = tiles.tile_features(ROUTE, lines, TILE_ZOOMS).drop("bbox")
        draft.write(catalog.ROUTE_TILE_INDEX, index, clustered=True)
    return draft.read(catalog.ROUTE_TILE_INDEX)


def facility_tiles(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the features of every facility tile."""
    features = build_facility_features(*read_inputs(spark, source, "highways", "roads"))
    contents = tiles.tile_contents(FACILITY, features, TILE_ZOOMS)
    with publish(spark, output) as draft:
        draft.facts[catalog.ON_ROADS] = True
        draft.write(catalog.TILESET_TABLES[FACILITY], contents, clustered=True)
    return draft.read(catalog.TILESET_TABLES[FACILITY])


def extract_to_tileset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    min_zoom: int = 0,
    max_zoom: int = MAX_TILE_ZOOM,
) -> DataFrame:
    """Import a raw extract, build both layers and publish all their tiles; return the manifest.

    The layers are built concurrently. After an interruption, a rerun with the same inputs and
    zoom levels reuses every completed table. Use ``serving.fetch_tile`` to read a single tile.
    """
    extract = read_inputs(spark, source, *imports.EXTRACT_TABLES)
    input_fingerprint = fingerprint(spark, source, *imports.EXTRACT_TABLES)
    zooms = range(min_zoom, max_zoom + 1)

    def build_layer_tiles(
        layer: Layer, store_layer: Callable[[Draft], None]
    ) -> DataFrame:
        store_layer(draft)
        features = draft.read(catalog.LAYER_TABLES[layer])
        table = catalog.TILESET_TABLES[layer]
        draft.ensure(
            table, lambda: tiles.tile_contents(layer, features, zooms), clustered=True
        )
        return tiles.build_manifest(layer, draft.read(table))

    with publish(
        spark, output, resume_key=f"{input_fingerprint}-{min_zoom}-{max_zoom}"
    ) as draft:
        imports.store_imports(draft, *extract)
        route_manifest, facility_manifest = run_concurrently(
            spark,
            lambda: build_layer_tiles(ROUTE, imports.store_member_routes),
            lambda: build_layer_tiles(FACILITY, store_highway_facilities),
        )
        layers = [layer.describe() for layer in LAYERS]
        draft.write_document(
            catalog.TILESET_DOCUMENT,
            {"min_zoom": min_zoom, "max_zoom": max_zoom, "layers": layers},
        )
        draft.ensure(catalog.MANIFEST, lambda: route_manifest.union(facility_manifest))
    return draft.read(catalog.MANIFEST)


def vector_tile_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    attribution: str = DEFAULT_ATTRIBUTION,
) -> DataFrame:
    """Publish both layers as gzipped vector tiles, one Parquet row per tile.

    The ``tilejson`` document holds the attribution that maps must display and describes how to
    look up a tile with any Parquet reader. ``serving.fetch_vector_tile`` does the lookup in Spark.
    """
    encoded_tiles = vector_tiles(build_layers(spark, source), TILE_ZOOMS)
    with publish(spark, output) as draft:
        draft.write(catalog.VECTOR_TILES, encoded_tiles, clustered=True)
        relative_path = draft.path(catalog.VECTOR_TILES.name).removeprefix(
            f"{draft.folder}/"
        )
        draft.write_document("tilejson", _build_tilejson(relative_path, attribution))
    return draft.read(catalog.VECTOR_TILES)


def build_layers(spark: SparkSession, source: str) -> dict[Layer, DataFrame]:
    """Build both layers from a source's imported tables without publishing them."""
    pyramid, features = run_concurrently(
        spark,
        lambda: build_pyramid(route_lines(read_input(spark, source, "route_members"))),
        lambda: build_facility_features(
            *read_inputs(spark, source, "highways", "roads")
        ),
    )
    return {ROUTE: pyramid, FACILITY: features}


def _build_tilejson(relative_path: str, attribution: str) -> dict:
    """Build TileJSON whose tile URL is an output-relative Parquet path plus a row filter."""
    return {
        "tilejson": "3.0.0",
        "tiles": [relative_path + "/zoom={z}?tile_x={x}&tile_y={y}"],
        "storage": {
            "container": "parquet",
            "column": "tile_data",
            "compression": "gzip",
        },
        "format": "pbf",
        "scheme": "xyz",
        "attribution": attribution,
        "minzoom": min(layer.min_zoom for layer in LAYERS),
        "maxzoom": MAX_TILE_ZOOM,
        "vector_layers": [
            {
                "id": layer.name,
                "minzoom": layer.min_zoom,
                "maxzoom": MAX_TILE_ZOOM,
                "fields": {field.name: field.description for field in layer.fields},
            }
            for layer in LAYERS
        ],
    }
