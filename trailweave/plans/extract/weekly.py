"""Publish periodic map releases incrementally, by applying new diffs to the previous release."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import literal
from trailweave.layers import FACILITY, ROUTE, Layer
from trailweave.operators.changes import DIFF_FEED, to_operations, drop_noop_changes
from trailweave.plans import catalog
from trailweave.plans.extract import imports
from trailweave.plans.extract.diffs import apply_diffs, store_extract
from trailweave.plans.facilities.build import store_highway_facilities
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import Draft, Release, amend, publish
from trailweave.sources.scratch import new_scratch_path, snapshot

DEFAULT_CUTOFFS = ("2024-03-11", "2024-03-18", "2024-03-25")

# Release metadata keys: the release number, and the watermark before which all diffs are applied.
_NUMBER = "map_release"
_COMPLETE_BEFORE = "diffs_complete_before"


def weekly_map_releases(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Publish a series of map releases, and return the feature changes in each.

    Release 0 is built from the extract. Each cutoff (a UTC timestamp) adds a release with the diffs
    received before it, and a final release includes all diffs. Releases in ``output`` are skipped.
    """
    output = output or new_scratch_path(spark, "output")
    for release_no, cutoff in enumerate([None, *cutoffs, None]):
        publish_map_release(spark, source, output, release_no, cutoff)
    return Release(spark, output).read(catalog.FEATURE_CHANGES)


def publish_map_release(
    spark: SparkSession, source: str, output: str, release_no: int, cutoff: str | None
) -> None:
    """Publish the extract, both imported tables, both layers and the changelog as one release.

    After release 0, only the diffs are read from ``source``. Rerunning a release is a no-op.
    """
    last_release_no = Release(spark, output).facts.get(_NUMBER, -1)
    if release_no <= last_release_no:
        return
    if release_no > last_release_no + 1:
        raise ValueError(
            f"{output} needs release {last_release_no + 1} before release {release_no}"
        )
    with (amend if release_no else publish)(spark, output) as draft:
        images = (
            _apply_diffs(draft, source, cutoff)
            if release_no
            else _build_initial_release(draft, source)
        )
        routes, facilities = (
            _classify_changes(layer, images[layer]) for layer in (ROUTE, FACILITY)
        )
        changelog = routes.unionByName(facilities, allowMissingColumns=True)
        _store_changes(draft, changelog.selectExpr(f"{release_no} AS release_no", "*"))
        draft.facts[_NUMBER] = release_no


def _store_changes(draft: Draft, changelog: DataFrame) -> None:
    """Write a changelog. The first covers the whole map, so it is written without a shuffle."""
    if catalog.FEATURE_CHANGES in draft:
        changes = snapshot(changelog, draft.partition_of(catalog.FEATURE_CHANGES))
        draft.replace(catalog.FEATURE_CHANGES, changes, changes.frame)
    else:
        draft.write(catalog.FEATURE_CHANGES, changelog, clustered=True)


def _build_initial_release(draft: Draft, source: str) -> dict[Layer, DataFrame]:
    extract = read_inputs(draft.spark, source, *imports.EXTRACT_TABLES)

    def store_map() -> None:
        imports.store_imports(draft, *extract)
        run_concurrently(
            draft.spark,
            lambda: imports.store_member_routes(draft),
            lambda: store_highway_facilities(draft),
        )

    run_concurrently(draft.spark, store_map, lambda: store_extract(draft, extract))
    tables = catalog.LAYER_TABLES.items()
    return {
        layer: draft.read(table).selectExpr("*", "false AS is_old")
        for layer, table in tables
    }


def _apply_diffs(
    draft: Draft, source: str, cutoff: str | None
) -> dict[Layer, DataFrame]:
    diffs = read_input(draft.spark, source, DIFF_FEED.name)
    if watermark := draft.facts.get(_COMPLETE_BEFORE):
        diffs = diffs.where(f"received_at >= TIMESTAMP_NTZ {literal(watermark)}")
    if cutoff:
        diffs = diffs.where(f"received_at < TIMESTAMP_NTZ {literal(cutoff)}")
        draft.facts[_COMPLETE_BEFORE] = cutoff
    changes = apply_diffs(draft, diffs)
    return {
        layer: changes[table].frame for layer, table in catalog.LAYER_TABLES.items()
    }


def _classify_changes(layer: Layer, images: DataFrame) -> DataFrame:
    """Classify changes to a layer's full-detail features as inserts, updates or deletes."""
    if layer.detail_zoom is not None:
        images = images.where(f"zoom = {layer.detail_zoom}")
    value_columns = ("geometry", *layer.field_names)
    key = ["feature_id"]
    images = images.selectExpr(
        f"{layer.feature_id} AS feature_id", *value_columns, "is_old"
    )
    operations = to_operations(drop_noop_changes(images, key), key)
    return operations.selectExpr(
        f"{literal(layer.name)} AS layer", *key, "op", *value_columns
    )
