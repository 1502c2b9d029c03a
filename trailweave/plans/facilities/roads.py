"""Apply new snapshots of the base map's roads to the facility layer and its tiles."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailweave.layers import FACILITY, FACILITY_FIELDS, TILE_ZOOMS
from trailweave.operators import tiles
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.operators.differences import compute_block_digests, find_differences
from trailweave.plans import catalog
from trailweave.plans.edits import apply_batch, apply_images
from trailweave.plans.facilities.refresh import ensure_facilities, refresh_facilities
from trailweave.plans.tiles.redraw import tile_zooms
from trailweave.session import run_concurrently
from trailweave.sources.inputs import conform_to_schema, has_input, read_input
from trailweave.sources.releases import Draft, amend
from trailweave.sources.schemas import SCHEMAS, to_ddl
from trailweave.sources.scratch import snapshot


def road_snapshot_update(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update a stored facility map from the source's roads; return the removed and added features.

    Any highway edits in the source are applied in the same release. If ``output`` has no map yet,
    an initial one is built from the highway geometries.
    """
    has_edits = has_input(spark, source, HIGHWAY_FEED.name)
    events = read_input(spark, source, HIGHWAY_FEED.name) if has_edits else None
    roads = read_input(spark, source, catalog.ROADS.name)
    return update_base_roads(seed_facility_tiles(spark, source, output), roads, events)


def seed_facility_tiles(
    spark: SparkSession, source: str, output: str | None = None
) -> str:
    """Publish any missing highway, facility, layer and tile tables; return the output path."""
    table = catalog.TILESET_TABLES[FACILITY]
    with amend(spark, output) as draft:
        _require_stored_roads(draft)
        ensure_facilities(
            draft, source, on_roads=draft.facts.get(catalog.ON_ROADS, False)
        )
        if table not in draft:
            build_tiles = partial(tiles.tile_contents, FACILITY, zooms=TILE_ZOOMS)
            draft.write_derived(table, draft.read(catalog.FACILITY_LAYER), build_tiles)
    return draft.folder


def update_base_roads(
    output: str, roads: DataFrame, events: DataFrame | None = None
) -> DataFrame:
    """Apply a full road snapshot and optional highway events to a stored map.

    Only features of edited ways, or ways whose roads differ from the stored ones, are replaced.
    Only their tiles are rebuilt, and are listed in ``redrawn_tiles``. All updates share one release;
    reapplying the current snapshot creates no release. Returns the features labelled by ``change``.
    """
    spark = roads.sparkSession
    roads = conform_to_schema(roads, catalog.ROADS.name)
    if events is None:
        events = spark.createDataFrame([], to_ddl(SCHEMAS[HIGHWAY_FEED.name])).limit(0)
    with amend(spark, output) as draft:
        _ensure_digests(draft)
        read_stored_roads = partial(draft.read_between, catalog.ROADS)
        diff = find_differences(
            draft.read(catalog.ROAD_DIGESTS), read_stored_roads, roads, "osm_id"
        )
        merge = partial(refresh_facilities, road_edits=diff.rows)
        changes, _ = run_concurrently(
            spark,
            lambda: apply_batch(draft, HIGHWAY_FEED, events, merge),
            lambda: apply_images(draft, catalog.ROAD_DIGESTS, diff.digests),
        )
        features = changes[catalog.FACILITY_LAYER].frame
        feature_tiles = tiles.explode_to_tiles(FACILITY, features, tile_zooms(draft))
        redrawn_tiles = snapshot(
            feature_tiles.selectExpr(
                f"{draft.number} release_no", *tiles.TILE_COLUMNS
            ).distinct()
        )
        draft.replace(catalog.REDRAWN_TILES, redrawn_tiles, redrawn_tiles.frame)
    change_expr = "IF(is_old, 'removed', 'added') AS change"
    return features.selectExpr(change_expr, "osm_id", "geometry", *FACILITY_FIELDS)


def _ensure_digests(draft: Draft) -> None:
    """Ensure road digests exist, seeding the roads from highways if the map was built on those."""
    _require_stored_roads(draft)
    is_first_snapshot = not draft.facts.get(catalog.ON_ROADS)
    if is_first_snapshot:
        draft.write_copy(
            catalog.ROADS,
            conform_to_schema(draft.read(catalog.HIGHWAYS), catalog.ROADS.name),
        )
        draft.facts[catalog.ON_ROADS] = True
    if is_first_snapshot or catalog.ROAD_DIGESTS not in draft:
        draft.write(
            catalog.ROAD_DIGESTS,
            compute_block_digests(draft.read(catalog.ROADS), "osm_id"),
        )


def _require_stored_roads(draft: Draft) -> None:
    if draft.facts.get(catalog.ON_ROADS) and catalog.ROADS not in draft:
        raise ValueError(
            f"{draft.folder} does not keep the roads that it was drawn on;"
            " run facility_layer_refresh on its source once to store them"
        )
