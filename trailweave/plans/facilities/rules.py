"""Jobs that run each side rule separately, to explain how a road is classified.

Rows for the same way are exact duplicates, so deduplication runs last, on the fewest rows and columns.
"""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import labels_where, one_of, struct
from trailweave.functions.tags import (
    CYCLEWAY_COLUMNS,
    CYCLEWAY_VALUES,
    NEGATIVE_VALUES,
    FACILITY_CLASSES,
    is_cycleway_tagged,
)
from trailweave.operators import facilities
from trailweave.operators.facilities import IS_CYCLEWAY
from trailweave.sources.inputs import read_input


def explicit_side_rules(spark: SparkSession, source: str) -> DataFrame:
    """Classify side-specific cycleway tags. This rule has the highest precedence."""
    return facilities.apply_explicit_side_rules(
        read_input(spark, source, "highways")
    ).distinct()


def shared_side_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply the road-level cycleway tag to both sides, accounting for one-way streets."""
    return facilities.apply_shared_side_rules(
        read_input(spark, source, "highways")
    ).distinct()


def default_side_rules(spark: SparkSession, source: str) -> DataFrame:
    """Assign a default direction to each side of a rideable road, and flag shared footways."""
    return facilities.apply_default_side_rules(
        read_input(spark, source, "highways")
    ).distinct()


def side_candidates(spark: SparkSession, source: str) -> DataFrame:
    """List each side's candidates from all three rules, including overridden ones."""
    return facilities.build_side_candidates(
        read_input(spark, source, "highways")
    ).distinct()


def side_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Resolve the rule candidates to one facility and one direction per road side."""
    candidates = facilities.build_side_candidates(read_input(spark, source, "highways"))
    return facilities.resolve_sides(candidates)


def road_access_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the side columns of every road matched by a rule, with or without a facility."""
    return facilities.pivot_sides(side_resolution(spark, source))


def side_tag_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find cycleway tags that the rules ignore or override, so that mappers can fix them."""
    is_known = one_of("value", CYCLEWAY_VALUES)
    resolved_facility = """CASE tag WHEN 'cycleway_left' THEN facility_left
        WHEN 'cycleway_right' THEN facility_right END"""
    problems = labels_where(
        unknown_value=f"{is_cycleway_tagged('value')} AND NOT {is_known}",
        on_cycleway=f"{IS_CYCLEWAY} AND {is_known}",
        shadowed=f"NOT {IS_CYCLEWAY} AND tag = 'cycleway' AND cycleway_both NOT IN ('', value)",
        ignored_no=f"{one_of('value', NEGATIVE_VALUES)} AND {one_of(resolved_facility, FACILITY_CLASSES)}",
    )
    tag_structs = ", ".join(
        struct(tag=f"'{column}'", value=column) for column in CYCLEWAY_COLUMNS
    )
    return (
        facilities.with_side_columns(read_input(spark, source, "highways"))
        .selectExpr("*", f"inline(array({tag_structs}))")
        .where("value != ''")
        .selectExpr("osm_id", "tag", f"explode({problems}) AS problem", "value")
        .where("problem IS NOT NULL")
        .distinct()
    )
