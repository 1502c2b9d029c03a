"""Jobs that maintain both layers of a map, with facilities placed on the base map's roads."""

import hashlib
import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import bounding_box, length
from trailweave.functions.sql import literal, literals
from trailweave.layers import LAYERS, TILE_ZOOMS, Layer
from trailweave.operators.changes import HIGHWAY_FEED, MEMBER_FEED
from trailweave.operators.quadtree import get_region_statuses
from trailweave.operators.windows import WORLD, create_layer_function
from trailweave.plans import catalog
from trailweave.plans.edits import TableChanges
from trailweave.plans.facilities.refresh import apply_highway_edits, ensure_facilities
from trailweave.plans.routes.refresh import apply_member_edits, ensure_routes
from trailweave.plans.tiles.redraw import encoding_once, store_vector_tiles
from trailweave.plans.tiles.regions import store_regions
from trailweave.session import run_concurrently
from trailweave.sources import files, views
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Draft, Release, amend, publish
from trailweave.sources.scratch import new_scratch_path

_log = logging.getLogger(__name__)


def balanced_map_regions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_vertices: int = 1000,
) -> DataFrame:
    """Apply both change feeds to a map with size-bounded regions and return each region's status.

    A region is split when it has multiple features and exceeds ``max_vertices``, and merged back
    when that no longer holds. The map and its regions are built first if missing from ``output``,
    and every later job on that directory maintains them. Adjacent regions share size-bounded
    partitions, and only partitions containing a changed region are rewritten. The
    ``rewritten_rows`` document records the number of rows rewritten per table.
    """
    with amend(spark, output) as draft:
        ensure_map(draft, source)
        run_concurrently(
            spark,
            *(partial(store_regions, draft, layer, max_vertices) for layer in LAYERS),
        )
    with amend(spark, draft.folder) as draft:
        changes = apply_feeds(draft, source)
        draft.write_document(
            catalog.REWRITTEN_ROWS, rewritten_counts := draft.rewritten_rows()
        )
    _log.info("rows rewritten: %s", rewritten_counts)

    def get_layer_statuses(layer: Layer) -> DataFrame:
        cells = draft.read(table := catalog.REGION_TABLES[layer])
        empty_images = cells.selectExpr("*", "true AS is_old").limit(0)
        statuses = get_region_statuses(
            cells, changes[table].frame if table in changes else empty_images
        )
        return statuses.selectExpr(f"{literal(layer.name)} AS layer", "*")

    return reduce(DataFrame.union, map(get_layer_statuses, LAYERS))


def vector_tile_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply both change feeds to a stored map and its encoded vector tiles, and return the tiles.

    Only tiles whose rendering changes are re-encoded, and tiles that become empty are deleted. The
    result is byte-identical to ``vector_tile_archive`` on the edited tables. The map and its tiles
    are built first if missing from ``output``, and every later job on that directory maintains
    them.
    """
    with amend(spark, output) as draft:
        ensure_map(draft, source)
        store_vector_tiles(draft)
    with amend(spark, draft.folder) as draft:
        apply_feeds(draft, source)
    return draft.read(catalog.VECTOR_TILES)


def map_catalog_publish(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish a map to the SQL catalog, first as built and then with both change feeds applied.

    After each of the two releases, a new session queries the world extent at every zoom level using
    only the catalog names. The result summarizes those queries. ``schema`` defaults to a name
    derived from the output path.
    """
    with publish(spark, output) as draft:
        ensure_map(draft, source)
    schema = publish_to_catalog(spark, draft.folder, schema)
    with amend(spark, draft.folder) as draft:
        # The catalog serves the first release until this one is published, so query it concurrently.
        initial_summary, _ = run_concurrently(
            spark,
            lambda: _query_layer_summaries(spark, schema, release_no=0),
            lambda: apply_feeds(draft, source),
        )
    return initial_summary.union(_query_layer_summaries(spark, schema, release_no=1))


def publish_to_catalog(
    spark: SparkSession, output: str, schema: str | None = None
) -> str:
    """Create persistent views and functions for the layers in ``output``; return the schema name.

    Any session that shares the catalog can then run ``USE <schema>`` and
    ``SELECT * FROM route_layer(xmin, ymin, xmax, ymax, zoom)`` (or ``facility_layer``) without
    this library. Later releases in ``output`` become visible as soon as they are published.
    """
    release = Release(spark, output)
    path = files.qualify_path(spark, output)
    schema = schema or f"map_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    layer_tables = {
        layer: table
        for layer, table in catalog.LAYER_TABLES.items()
        if table in release
    }
    views.publish_views(
        release, schema, [table.name for table in layer_tables.values()]
    )
    for layer, table in layer_tables.items():
        create_layer_function(spark, layer, views.view_name(schema, table.name), schema)
    return schema


def ensure_map(draft: Draft, source: str) -> None:
    """Build both layers and their upstream tables, skipping those already in the draft."""
    run_concurrently(
        draft.spark,
        lambda: ensure_routes(draft, source),
        lambda: ensure_facilities(draft, source, on_roads=True),
    )


def apply_feeds(draft: Draft, source: str) -> TableChanges:
    """Apply unprocessed changes from the source's member and highway feeds to the draft."""
    with encoding_once(draft):
        route_changes, facility_changes = run_concurrently(
            draft.spark,
            lambda: apply_member_edits(
                draft, read_input(draft.spark, source, MEMBER_FEED.name)
            ),
            lambda: apply_highway_edits(
                draft, read_input(draft.spark, source, HIGHWAY_FEED.name)
            ),
        )
    return route_changes | facility_changes


def _query_layer_summaries(
    spark: SparkSession, schema: str, release_no: int
) -> DataFrame:
    """Query each layer's size and extent per zoom in a new session and materialize the result."""
    # The NULL-geometry placeholder ensures that an empty result still gets a summary row.
    features_sql = " UNION ALL ".join(
        f"""SELECT '{layer.name}' AS layer, {zoom} AS zoom, geometry
        FROM {layer.name}_layer({literals(WORLD)}, {zoom})
        UNION ALL VALUES ('{layer.name}', {zoom}, NULL)"""
        for layer in LAYERS
        for zoom in TILE_ZOOMS
    )
    extent_exprs = (
        f"{edge[1:]}({bounding_box('geometry')}.{edge}) AS {edge}"
        for edge in WORLD._fields
    )
    reader_session = spark.newSession()
    reader_session.sql(f"USE {schema}")
    summary = reader_session.sql(
        f"""SELECT {release_no} AS release_no, layer, zoom, count(geometry) AS feature_count,
            coalesce(sum(array_size(geometry)), 0) AS vertex_count,
            coalesce(sum({length("geometry")}), 0) AS total_length, {", ".join(extent_exprs)}
        FROM ({features_sql}) GROUP BY layer, zoom"""
    )
    summary.write.parquet(scratch_path := new_scratch_path(spark, "answers"))
    return spark.read.schema(summary.schema).parquet(scratch_path)
