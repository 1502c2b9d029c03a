"""Region tables stored alongside the layers of a release."""

from pyspark.sql import DataFrame

from trailweave.layers import Layer
from trailweave.operators import quadtree
from trailweave.operators.joins import drop_keys
from trailweave.plans import catalog
from trailweave.plans.edits import TableChanges, apply_images, read_nearby_features
from trailweave.sources.releases import Draft, Release
from trailweave.sources.scratch import Snapshot


def read_regions(release: Release, layer: Layer) -> DataFrame:
    """Return a layer's leaf regions with their size, bounding box and last-modified release."""
    return (
        release.read(catalog.REGION_TABLES[layer])
        .where("NOT is_split")
        .drop("is_split")
    )


def store_regions(draft: Draft, layer: Layer, max_vertices: int) -> None:
    """Write a layer's region table, unless the draft already has one for this vertex limit."""
    table = catalog.REGION_TABLES[layer]
    if draft.facts.get(table.name) != max_vertices:
        features = _with_zoom(layer, draft.read(catalog.LAYER_TABLES[layer]))
        draft.write(table, quadtree.build_regions(features, max_vertices, draft.number))
        draft.facts[table.name] = max_vertices


def rebalance_regions(draft: Draft, layer: Layer, changes: Snapshot) -> TableChanges:
    """Split and merge the regions affected by feature changes, if the draft has a region table."""
    region_table = catalog.REGION_TABLES[layer]
    layer_table = catalog.LAYER_TABLES[layer]
    if not (changes.rows and region_table in draft):
        return {}

    def read_unchanged_features(areas: DataFrame) -> DataFrame:
        nearby = layer_table.with_key(read_nearby_features(draft, layer_table, areas))
        return _with_zoom(layer, drop_keys(nearby, changes.key_set(*layer_table.key)))

    images = quadtree.update_regions(
        lambda cells: draft.read_for(region_table, cells),
        read_unchanged_features,
        _with_zoom(layer, changes.frame),
        draft.facts[region_table.name],
        draft.number,
    )
    region_changes = draft.snapshot_for(region_table, images)
    apply_images(draft, region_table, region_changes)
    return {region_table: region_changes}


def _with_zoom(layer: Layer, features: DataFrame) -> DataFrame:
    """Add the minimum zoom as the ``zoom`` column for layers that do not vary by zoom."""
    return (
        features
        if layer.detail_zoom
        else features.selectExpr("*", f"{layer.min_zoom} AS zoom")
    )
