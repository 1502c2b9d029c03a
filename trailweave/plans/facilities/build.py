"""Build the facility layer from the highways and the base map's roads."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import is_sound
from trailweave.functions.tiling import pixel_size
from trailweave.layers import FACILITY_FIELDS
from trailweave.operators import facilities, generalize
from trailweave.operators.joins import drop_keys
from trailweave.operators.merge import merge_lines
from trailweave.plans import catalog
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import Draft, publish
from trailweave.sources.scratch import snapshot

DEFAULT_TOLERANCE = pixel_size(14)


class ConflictingRowsError(ValueError):
    """Raised when conflicting rows for a way would duplicate its key in the facility table."""


def facility_table_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the facility and travel direction for each side of every road with a facility."""
    highways = read_input(spark, source, "highways")
    with publish(spark, output) as draft:
        draft.write(catalog.FACILITIES, facilities.build_facility_table(highways))
        table = draft.read(catalog.FACILITIES)
        if duplicate := table.groupBy("osm_id").count().where("count > 1").first():
            raise ConflictingRowsError(
                f"way {duplicate.osm_id} has rows with different facilities"
            )
    return table


def facility_layer_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the facility layer: side facilities on the base map's roads, and cycleways."""
    with publish(spark, output) as draft:
        store_facility_layer(draft, *read_inputs(spark, source, "highways", "roads"))
    return draft.read(catalog.FACILITY_LAYER).drop("bbox")


def dedicated_cycleways(spark: SparkSession, source: str) -> DataFrame:
    """List the dedicated cycleways, and whether each is one-way."""
    cycleways = facilities.select_dedicated_cycleways(
        read_input(spark, source, "highways")
    )
    return cycleways.select("osm_id", "geometry", "access")


def facility_lines_merge(spark: SparkSession, source: str) -> DataFrame:
    """Merge facility lines with equal fields, preserving direction so left and right never swap."""
    features = facilities.build_highway_features(read_input(spark, source, "highways"))
    ways = features.drop("bbox").dropDuplicates(["osm_id"])
    return merge_lines(ways, FACILITY_FIELDS, directed=True).drop("is_ring")


def simplify_lines(
    spark: SparkSession,
    source: str,
    min_length: float = 20.0,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Simplify highway geometries to ``tolerance``, and drop ways shorter than ``min_length``."""
    ways = read_input(spark, source, "highways").dropDuplicates(["osm_id"])
    with_counts = ways.selectExpr(
        "osm_id", "geometry", "size(geometry) AS vertices_before"
    )
    return generalize.simplify_lines(with_counts, tolerance, min_length)


def store_facility_layer(draft: Draft, highways: DataFrame, roads: DataFrame) -> None:
    """Write the facility layer to a draft, with a report of features that cannot be rendered."""
    draft.facts[catalog.ON_ROADS] = True
    candidates = snapshot(facilities.build_candidate_features(highways, roads)).frame
    invalid = candidates.where(f"NOT {is_sound('geometry')}")
    matched_ids = candidates.select("osm_id").distinct()
    unmatched = drop_keys(facilities.build_facility_table(highways), matched_ids)
    rejected = invalid.selectExpr("osm_id", "'unsound_geometry' AS reason").union(
        unmatched.selectExpr("osm_id", "'no_road'")
    )
    run_concurrently(
        draft.spark,
        lambda: draft.write_derived(
            catalog.FACILITY_LAYER, candidates, facilities.drawn_features, origin=roads
        ),
        lambda: draft.write(catalog.UNDRAWN_FACILITIES, rejected),
    )


def store_highway_facilities(draft: Draft) -> None:
    """Build the facility table and layer from a draft's highways, unless they already exist."""
    draft.facts[catalog.ON_ROADS] = False
    highways = draft.read(catalog.HIGHWAYS)
    run_concurrently(
        draft.spark,
        lambda: draft.ensure(
            catalog.FACILITIES, lambda: facilities.build_facility_table(highways)
        ),
        lambda: draft.ensure(
            catalog.FACILITY_LAYER, lambda: facilities.build_highway_features(highways)
        ),
    )
