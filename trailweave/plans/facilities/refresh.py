"""Incrementally refresh stored facilities from highway edits, and audit the edit history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailweave.layers import FACILITY
from trailweave.operators import history
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.operators.facilities import build_facility_table, build_highway_features
from trailweave.operators.refresh import refresh_features
from trailweave.plans import catalog
from trailweave.plans.edits import (
    TableChanges,
    apply_batch,
    apply_images,
    read_current_rows,
    inherit_applied_edits,
    publish_upserted,
)
from trailweave.plans.facilities.build import store_facility_layer
from trailweave.plans.tiles.redraw import apply_layer_changes, tile_tables
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import Draft, amend
from trailweave.sources.scratch import Snapshot


def highway_table_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the highways table with all inserts, updates and deletes from its feed applied."""
    return publish_upserted(spark, source, output, catalog.HIGHWAYS, HIGHWAY_FEED)


def facility_table_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute the stored facility rows of edited ways only, and flag them as ``refreshed``.

    If ``output`` has no facility table yet, it is first built from the source.
    """
    with amend(spark, seed_facilities(spark, source, output, on_roads=None)) as draft:
        apply_highway_edits(draft, read_input(spark, source, HIGHWAY_FEED.name))
    joined = draft.read(catalog.FACILITIES).join(
        draft.read(catalog.applied_edits(HIGHWAY_FEED)), "osm_id", "left"
    )
    return joined.selectExpr("* EXCEPT (seq)", "seq IS NOT NULL AS refreshed")


def facility_layer_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply highway edits to the facility layer built on base map roads, and return the layer.

    Side facilities keep their road segment geometry even if an edit moves the way, while cycleways
    use the edited geometry. If ``output`` has no such layer yet, it is first built from the source.
    """
    with amend(spark, seed_facilities(spark, source, output, on_roads=True)) as draft:
        apply_highway_edits(draft, read_input(spark, source, HIGHWAY_FEED.name))
    return draft.read(catalog.FACILITY_LAYER).drop("bbox")


def facility_history(spark: SparkSession, source: str) -> DataFrame:
    """Version each road's facilities by edit batch, to show when lanes were added or removed."""
    return history.build_facility_history(
        *read_inputs(spark, source, "highways", HIGHWAY_FEED.name)
    )


def highway_feed_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find highway events inconsistent with the preceding state, which suggests missing edits."""
    return history.find_inconsistent_events(
        *read_inputs(spark, source, "highways", HIGHWAY_FEED.name)
    )


def seed_facilities(
    spark: SparkSession, source: str, output: str | None, on_roads: bool | None = False
) -> str:
    """Publish any missing tables required for a refresh, and return the output folder."""
    with amend(spark, output) as draft:
        ensure_facilities(draft, source, on_roads)
    return draft.folder


def ensure_facilities(draft: Draft, source: str, on_roads: bool | None) -> None:
    """Ensure a draft has highways, a facility table and a layer on road or highway geometry.

    A layer built with a different ``on_roads`` setting is rebuilt; other tables are preserved.
    With ``on_roads=None``, any existing layer is kept and no new one is created.
    """
    stored_on_roads = draft.facts.get(catalog.ON_ROADS)
    on_roads = stored_on_roads if on_roads is None else on_roads
    has_dependents = (
        tile_tables(draft, FACILITY) or catalog.REGION_TABLES[FACILITY] in draft
    )
    if on_roads != stored_on_roads and has_dependents:
        raise ValueError(
            f"{draft.folder} has facility tiles or regions that lie on other geometry"
        )
    inherit_applied_edits(draft, source, HIGHWAY_FEED, catalog.HIGHWAYS)
    highways = read_current_rows(draft, catalog.HIGHWAYS, source)
    roads = read_current_rows(draft, catalog.ROADS, source) if on_roads else None

    def build_distinct_features(ways: DataFrame) -> DataFrame:
        return build_highway_features(ways).dropDuplicates(["osm_id"])

    def ensure_layer() -> None:
        if on_roads is None or (
            on_roads == stored_on_roads and catalog.FACILITY_LAYER in draft
        ):
            return
        if on_roads:
            store_facility_layer(draft, highways, roads)
        else:
            draft.facts[catalog.ON_ROADS] = False
            draft.write_derived(
                catalog.FACILITY_LAYER, highways, build_distinct_features
            )

    run_concurrently(
        draft.spark,
        ensure_layer,
        lambda: draft.ensure_copy(catalog.HIGHWAYS, highways, distinct=True),
        lambda: draft.ensure(
            catalog.FACILITIES, lambda: build_facility_table(highways)
        ),
        lambda: on_roads and draft.ensure_copy(catalog.ROADS, roads),
    )


def apply_highway_edits(draft: Draft, events: DataFrame) -> TableChanges:
    """Apply one batch of highway events to the dependent tables present in a draft."""
    return apply_batch(draft, HIGHWAY_FEED, events, refresh_facilities)


def refresh_facilities(
    draft: Draft, edits: Snapshot, road_edits: Snapshot | None = None
) -> TableChanges:
    """Merge highway and road row images into their tables, and refresh all derived tables."""
    previous = draft.so_far()

    def refresh_table() -> None:
        if catalog.FACILITIES in draft:
            updated_rows = build_facility_table(edits.frame.where("NOT is_old"))
            draft.replace(catalog.FACILITIES, edits, updated_rows)

    def refresh_layer() -> TableChanges:
        if catalog.FACILITY_LAYER not in draft:
            return {}
        read_highways = partial(previous.read_for, catalog.HIGHWAYS)
        read_roads = (
            partial(previous.read_for, catalog.ROADS)
            if draft.facts[catalog.ON_ROADS]
            else None
        )
        return apply_layer_changes(
            draft,
            FACILITY,
            refresh_features(read_highways, read_roads, edits, road_edits),
        )

    changes, *_ = run_concurrently(
        draft.spark,
        refresh_layer,
        refresh_table,
        lambda: apply_images(draft, catalog.HIGHWAYS, edits),
        lambda: road_edits and apply_images(draft, catalog.ROADS, road_edits),
    )
    return {catalog.HIGHWAYS: edits} | changes
