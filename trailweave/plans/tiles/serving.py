"""Serve map window queries and logged requests from the stored layers.

Each job reads its layer from ``output``, building it there first if it is missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trailweave.functions.sql import literals, aliased_columns
from trailweave.layers import FACILITY, ROUTE, Layer
from trailweave.operators import tiles
from trailweave.operators.requests import (
    aggregate_request_features,
    invalid_requests,
    valid_requests,
    with_request_tile,
)
from trailweave.operators.tiles import TILE_COLUMNS, Tile
from trailweave.operators.windows import (
    Window,
    register_layer_function,
    serve_features,
    window_features,
)
from trailweave.plans import catalog
from trailweave.plans.edits import read_current_rows
from trailweave.plans.facilities.build import store_facility_layer
from trailweave.plans.routes.build import store_route_layer
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Draft, Release, amend, set_release_listener
from trailweave.sources.scratch import new_scratch_path, snapshot
from trailweave.sources.tables import TableSpec

DEFAULT_WINDOW = Window(-3000.0, 5_997_000.0, 13_000.0, 6_013_000.0)

# 2^14 HyperLogLog buckets give a standard error below 1% and near-exact results for small counts.
_VIEWER_SKETCH_BITS = 14


def route_layer_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: Sequence[float] = DEFAULT_WINDOW,
    zooms: Sequence[int] = range(3, 15),
) -> DataFrame:
    """Return the route lines visible in a map window at each of the given zoom levels."""
    with amend(spark, output) as draft:
        pyramid = _ensure_layer(draft, ROUTE, source)
    return window_features(ROUTE, pyramid, Window(*window), zooms)


def facility_layer_window(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    window: Sequence[float] = DEFAULT_WINDOW,
    zooms: Sequence[int] = (10, 11, 14),
) -> DataFrame:
    """Return the facility features visible in a map window at each of the given zoom levels."""
    with amend(spark, output) as draft:
        features = _ensure_layer(draft, FACILITY, source)
    return window_features(FACILITY, features, Window(*window), zooms)


def route_layer_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay the request log against the route layer and return the size of each response."""
    pyramid, requests = _load_layer_and_requests(spark, source, output, ROUTE)
    # Lines with the same bounding box match the same requests, so aggregate them before the join.
    bbox_stats = pyramid.groupBy("zoom", "bbox").agg(
        *aliased_columns(
            lines="count(1)",
            vertices="sum(size(geometry))",
            low="min(line_id)",
            high="max(line_id)",
        )
    )
    responses = aggregate_request_features(
        ROUTE,
        snapshot(bbox_stats).frame,
        requests,
        feature_count="sum(lines)",
        vertex_count="sum(vertices)",
        first_line_id="min(low)",
        last_line_id="max(high)",
    )
    return responses.fillna(0, ["feature_count", "vertex_count"])


def facility_layer_requests(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay the request log against the facility layer and list the way IDs in each response."""
    features, requests = _load_layer_and_requests(spark, source, output, FACILITY)
    responses = aggregate_request_features(
        FACILITY,
        features.select("bbox", "osm_id"),
        requests,
        feature_count="count(1)",
        osm_ids="sort_array(collect_set(osm_id))",
    )
    return responses.fillna(0, "feature_count").selectExpr(
        "* EXCEPT (osm_ids)", "coalesce(osm_ids, array()) AS osm_ids"
    )


def tile_viewers_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct viewers per tile, so that one busy client cannot skew caching decisions."""
    requests = valid_requests(read_input(spark, source, "tile_requests"))
    deduped = (
        with_request_tile(requests)
        .select("request_id", "viewer_id", *TILE_COLUMNS)
        .distinct()
    )
    estimate_expr = (
        f"hll_sketch_estimate(hll_sketch_agg(viewer_id, {_VIEWER_SKETCH_BITS}))"
    )
    return deduped.groupBy(*TILE_COLUMNS).agg(
        *aliased_columns(request_count="count(1)", viewer_estimate=estimate_expr)
    )


def read_layer(release: Release, layer: Layer) -> DataFrame:
    """Read a published layer with its layout columns, so window queries can prune partitions."""
    return release.read(catalog.LAYER_TABLES[layer], with_layout=True)


def register_layer_functions(spark: SparkSession, output: str) -> None:
    """Register a SQL table function for each layer published in ``output``.

    For example: ``SELECT * FROM route_layer(-3000, 5997000, 13000, 6013000, 12)``. Every call reads
    this application's latest release. Use ``follow_releases`` to also pick up releases published
    by other applications.
    """
    release = Release(spark, output)
    for layer in _published_layers(release):
        register_layer_function(layer, read_layer(release, layer))
    set_release_listener(spark, output, _serve_release)


def follow_releases(
    spark: SparkSession, output: str, interval: str = "5 seconds"
) -> StreamingQuery:
    """Start a stream that refreshes the SQL functions as other applications publish releases."""
    release_stream = spark.readStream.text(f"{output}/releases", wholetext=True)
    writer = release_stream.writeStream.foreachBatch(
        lambda *_: _serve_release(Release(spark, output))
    )
    checkpoint = new_scratch_path(spark, "seen-releases")
    return writer.trigger(processingTime=interval).start(checkpointLocation=checkpoint)


def fetch_tile(release: Release, layer: Layer, tile: Tile) -> DataFrame:
    """Return the geometry and fields of the features in one tile of a published tileset."""
    contents = _read_tile_rows(release, catalog.TILESET_TABLES[layer], tile)
    return contents.select("geometry", *layer.field_names)


def fetch_vector_tile(release: Release, tile: Tile) -> bytes | None:
    """Return one gzipped tile from a published vector tile archive, or None for an empty tile."""
    row = _read_tile_rows(release, catalog.VECTOR_TILES, tile).first()
    return row and bytes(row.tile_data)


def fetch_route_tile(release: Release, tile: Tile) -> DataFrame:
    """Return one tile's rows from the ``route_tiles`` index, joined with their line geometry."""
    index_rows = _read_tile_rows(release, catalog.ROUTE_TILE_INDEX, tile)
    lines = tiles.filter_features_for_tile(ROUTE, read_layer(release, ROUTE), tile)
    return index_rows.join(lines.select("line_id", "geometry"), "line_id")


def _read_tile_rows(release: Release, table: TableSpec, tile: Tile) -> DataFrame:
    tile_key = release.spark.sql(f"SELECT {literals(tile)}").toDF(*TILE_COLUMNS)
    return release.read_for(table, tile_key).where(tile.condition())


def _published_layers(release: Release) -> list[Layer]:
    return [layer for layer, table in catalog.LAYER_TABLES.items() if table in release]


def _serve_release(release: Release) -> None:
    for layer in _published_layers(release):
        serve_features(layer, read_layer(release, layer))


def _ensure_layer(draft: Draft, layer: Layer, source: str) -> DataFrame:
    if catalog.LAYER_TABLES[layer] not in draft:
        if layer is ROUTE:
            store_route_layer(draft, read_current_rows(draft, catalog.MEMBERS, source))
        else:
            inputs = (
                read_current_rows(draft, table, source)
                for table in (catalog.HIGHWAYS, catalog.ROADS)
            )
            store_facility_layer(draft, *inputs)
    return read_layer(draft, layer)


def _load_layer_and_requests(
    spark: SparkSession, source: str, output: str | None, layer: Layer
) -> tuple[DataFrame, DataFrame]:
    """Return the stored layer and the full request log, writing invalid requests to quarantine."""

    def read_and_validate_requests() -> DataFrame:
        requests = read_input(spark, source, "tile_requests")
        draft.write(catalog.REJECTED_REQUESTS, invalid_requests(requests))
        return requests

    with amend(spark, output) as draft:
        features, requests = run_concurrently(
            spark,
            lambda: _ensure_layer(draft, layer, source),
            read_and_validate_requests,
        )
    return features, requests
