"""Find the tiles invalidated by edits. Edits with no visible effect do not expire any tiles."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import end_points
from trailweave.functions.sql import aliased_columns
from trailweave.layers import FACILITY, ROUTE, ROUTE_FIELDS, TILE_ZOOMS
from trailweave.operators import changes, tiles
from trailweave.operators.changes import HIGHWAY_FEED
from trailweave.operators.facilities import build_highway_features
from trailweave.operators.generalize import build_pyramid
from trailweave.operators.joins import keep_keys
from trailweave.plans import catalog
from trailweave.plans.routes.changes import line_changes
from trailweave.sources.inputs import read_inputs
from trailweave.sources.releases import publish
from trailweave.sources.scratch import snapshot


def route_tile_expiry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the route tiles expired by the member feed, with removed and added feature counts."""
    images, unchanged_lines = line_changes(spark, source)
    # An unchanged line can equal a changed one at some zoom only if their endpoints match.
    endpoint_hash = f"xxhash64({end_points('geometry')}) AS ends"
    candidates = keep_keys(
        unchanged_lines.selectExpr("*", endpoint_hash), images.key_set(endpoint_hash)
    ).drop("ends")
    pyramid = build_pyramid(
        images.frame.unionByName(candidates, allowMissingColumns=True), "is_old"
    )
    changed_features = (
        pyramid.groupBy("zoom", "geometry", "bbox", *ROUTE_FIELDS)
        .agg(
            *aliased_columns(
                before="bool_or(is_old IS NOT FALSE)",
                after="bool_or(is_old IS NOT TRUE)",
            )
        )
        .where("before != after")
    )
    expired_tiles = tiles.sum_per_tile(
        ROUTE,
        changed_features,
        TILE_ZOOMS,
        removed_count="int(before)",
        added_count="int(after)",
    )
    return _publish_expired_tiles(spark, output, expired_tiles)


def facility_tile_expiry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the facility tiles expired by the highway feed, with the number of changed ways."""
    highways, feed = read_inputs(spark, source, "highways", HIGHWAY_FEED.name)
    edits = snapshot(HIGHWAY_FEED.last_images(feed))
    images = changes.to_change_images(
        keep_keys(highways, edits.key_set("osm_id")).dropDuplicates(["osm_id"]),
        changes.select_new_rows(edits.frame, highways.columns),
    )
    changed_features = changes.drop_noop_changes(
        build_highway_features(images, "is_old"), ["osm_id"]
    )
    per_tile = tiles.explode_to_tiles(FACILITY, changed_features, TILE_ZOOMS).groupBy(
        *tiles.TILE_COLUMNS
    )
    return _publish_expired_tiles(
        spark,
        output,
        per_tile.agg(*aliased_columns(changed_ways="count(DISTINCT osm_id)")),
    )


def _publish_expired_tiles(
    spark: SparkSession, output: str | None, expired_tiles: DataFrame
) -> DataFrame:
    with publish(spark, output) as draft:
        draft.write(catalog.EXPIRED_TILES, expired_tiles)
    return draft.read(catalog.EXPIRED_TILES)
