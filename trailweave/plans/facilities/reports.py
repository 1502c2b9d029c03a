"""Reports on facility consistency with the base map and facility density."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import is_sound
from trailweave.functions.sql import labels_where, aliased_columns, one_of
from trailweave.functions.tags import FOOT_CLASSES
from trailweave.operators import facilities
from trailweave.operators.clipping import compute_length_per_tile
from trailweave.operators.proximity import match_parallel
from trailweave.sources.inputs import read_inputs

# Highway classes without motor traffic, so an adjacent cycleway does not count as a sidepath.
PATH_CLASSES = ("cycleway", *FOOT_CLASSES, "steps", "bridleway")

# Per-tile lengths below this threshold are clipping artifacts.
SLIVER_LENGTH = 0.01


def facility_road_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find facilities whose base map road is missing, repeated, or differs in class or geometry."""
    highways, roads = read_inputs(spark, source, "highways", "roads")
    ways = facilities.filter_with_facility(facilities.with_side_columns(highways))
    ways = ways.select("osm_id", "highway", "geometry").dropDuplicates(["osm_id"])
    road_aggs = aliased_columns(
        road_rows="count(1)",
        is_one_class="count(highway) = count(1) AND min(highway) = max(highway)",
        road_class="min(highway)",
        is_sound=f"bool_and({is_sound('geometry')})",
        road_geometry="any_value(geometry)",
    )
    problems = labels_where(
        no_road="road_rows IS NULL",
        several_rows="road_rows > 1",
        class_differs="NOT is_one_class OR road_class != highway",
        unsound_geometry="NOT is_sound",
        geometry_differs="road_rows = 1 AND is_sound AND NOT road_geometry <=> geometry",
    )
    joined = ways.join(
        roads.distinct().groupBy("osm_id").agg(*road_aggs), "osm_id", "left"
    )
    mismatches = joined.selectExpr(
        "osm_id",
        f"explode({problems}) AS problem",
        "coalesce(road_rows, 0) AS road_rows",
    )
    return mismatches.where("problem IS NOT NULL")


def sidepath_matching(
    spark: SparkSession, source: str, max_offset: float = 25.0
) -> DataFrame:
    """Match each separately mapped cycleway to the road it runs parallel to.

    The import drops roads tagged as having such a cycleway, so nothing else links the two.
    """
    highways, roads = read_inputs(spark, source, "highways", "roads")
    streets = roads.where(f"NOT {one_of('highway', PATH_CLASSES)}")
    return match_parallel(highways.where(facilities.IS_CYCLEWAY), streets, max_offset)


def facility_length_per_tile(
    spark: SparkSession, source: str, zoom: int = 12
) -> DataFrame:
    """Build a density map of total length per facility type and tile at the given zoom."""
    features = facilities.build_facility_features(
        *read_inputs(spark, source, "highways", "roads")
    )
    kind_expr = "coalesce(facility, facility_right, facility_left) AS kind"
    lengths = compute_length_per_tile(features.selectExpr(kind_expr, "geometry"), zoom)
    return lengths.where(f"total_length >= {SLIVER_LENGTH}")
