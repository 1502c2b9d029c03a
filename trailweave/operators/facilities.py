"""The cycling facility and direction of travel on each side of a road, for right-hand traffic.

Three rules can apply to a side: its own cycleway tag, the tag for the whole road, and the road's
defaults. Each is defined once below. The rules can be exploded into candidate rows, to explain a
result, or resolved within the way's own row, which is how the layer is built and needs no shuffle.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trailweave.functions.geometry import bounding_box, is_sound
from trailweave.functions.sql import (
    with_pushdown_barrier,
    aliased_columns,
    one_of,
    struct,
)
from trailweave.functions.tags import (
    AGAINST,
    ALONG,
    CLOSED,
    FOOT_CLASSES,
    ACCESS_ALLOWED_VALUES,
    parse_cycleway,
    is_cycleway_tagged,
)
from trailweave.layers import FACILITY_FIELDS, SIDE_FIELDS
from trailweave.operators.joins import lookup_join

# The direction in which traffic normally moves on each side.
SIDES = {"left": AGAINST, "right": ALONG}

IS_CYCLEWAY = "highway = 'cycleway'"
HAS_FACILITY = "coalesce(facility_left, facility_right) IS NOT NULL"

_IS_SIGNED_ONE_WAY = "(oneway = 'yes' OR junction = 'roundabout')"
_WHOLE_ROAD_VALUE = "IF(cycleway_both = '', cycleway, cycleway_both)"

# Intermediate columns used by the rules, computed once per row.
_DERIVED_COLUMNS = {
    "left_tag": parse_cycleway("cycleway_left"),
    "right_tag": parse_cycleway("cycleway_right"),
    "road_tag": parse_cycleway(_WHOLE_ROAD_VALUE),
    "left_is_open": f"NOT {_IS_SIGNED_ONE_WAY} OR oneway_bicycle = 'no'",
    "right_is_open": "true",
    "is_foot_way": one_of("highway", FOOT_CLASSES),
    "admits_bicycles": f"""CASE
        WHEN {one_of("highway", FOOT_CLASSES)} THEN {one_of("bicycle", ACCESS_ALLOWED_VALUES)}
        WHEN highway = 'steps' THEN ramp_bicycle = 'yes' ELSE true END""",
}


class RuleResult(NamedTuple):
    """A rule's output for one side, null where it does not apply. The lowest priority value wins."""

    priority: int
    applies: str
    facility: str
    access: str


def _side_tag_rule(side: str) -> RuleResult:
    return RuleResult(
        0,
        is_cycleway_tagged(f"cycleway_{side}"),
        f"{side}_tag.facility",
        f"{side}_tag.flow",
    )


def _whole_road_tag_rule(side: str) -> RuleResult:
    # A with-flow facility applies to every side open to cyclists, a contraflow one to the left.
    applies_to_side = f"""CASE road_tag.flow
        WHEN {ALONG} THEN {side}_is_open WHEN {AGAINST} THEN {side == "left"} END"""
    facility = _only_if(applies_to_side, "road_tag.facility")
    access = _only_if(applies_to_side, SIDES[side])
    return RuleResult(3, is_cycleway_tagged(_WHOLE_ROAD_VALUE), facility, access)


def _road_default_rule(side: str) -> RuleResult:
    facility = _only_if(
        f"admits_bicycles AND is_foot_way AND {side}_is_open", "'pedestrian'"
    )
    access = _only_if("admits_bicycles", f"IF({side}_is_open, {SIDES[side]}, {CLOSED})")
    return RuleResult(4, "admits_bicycles", facility, access)


_RULES = (_side_tag_rule, _whole_road_tag_rule, _road_default_rule)


def apply_explicit_side_rules(highways: DataFrame) -> DataFrame:
    """Return candidates from ``cycleway_left`` and ``cycleway_right``."""
    return _apply_rules(highways, _side_tag_rule)


def apply_shared_side_rules(highways: DataFrame) -> DataFrame:
    """Return candidates from ``cycleway_both``, falling back to ``cycleway``."""
    return _apply_rules(highways, _whole_road_tag_rule)


def apply_default_side_rules(highways: DataFrame) -> DataFrame:
    """Return candidates from the road's class and one-way restrictions."""
    return _apply_rules(highways, _road_default_rule)


def build_side_candidates(highways: DataFrame) -> DataFrame:
    """Return the candidates of all three rules in a single scan."""
    return _apply_rules(highways, *_RULES)


def explode_sides(
    highways: DataFrame, build_side_rows: Callable[[str], list[dict[str, str]]]
) -> DataFrame:
    """Explode each road into rows per side, with ``side`` and the expressions for that side."""
    side_structs = [
        struct(side=f"'{side}'", **fields)
        for side in SIDES
        for fields in build_side_rows(side)
    ]
    roads = highways.where(f"NOT {IS_CYCLEWAY}").selectExpr(
        "*", with_pushdown_barrier(**_DERIVED_COLUMNS)
    )
    return roads.selectExpr(
        "osm_id", "highway", f"inline(array({', '.join(side_structs)}))"
    )


def resolve_sides(candidates: DataFrame) -> DataFrame:
    """Pick the highest-precedence non-null facility and access, independently, per way and side."""
    aggregations = {
        column: f"min_by({column}, priority) FILTER (WHERE {column} IS NOT NULL)"
        for column in ("facility", "access")
    }
    return candidates.groupBy("osm_id", "side").agg(*aliased_columns(**aggregations))


def pivot_sides(sides: DataFrame) -> DataFrame:
    """Pivot a way's side rows into the four side columns. A missing side yields nulls."""
    columns = {
        f"{column}_{side}": f"max({column}) FILTER (WHERE side = '{side}')"
        for side in SIDES
        for column in ("facility", "access")
    }
    return sides.groupBy("osm_id").agg(*aliased_columns(**columns))


def with_side_columns(highways: DataFrame) -> DataFrame:
    """Add the four resolved side columns to each way. They are null on dedicated cycleways."""

    def coalesce_by_priority(column: str, side: str) -> str:
        candidates = [
            getattr(result, column) for result in sorted(rule(side) for rule in _RULES)
        ]
        return f"IF({IS_CYCLEWAY}, NULL, coalesce({', '.join(candidates)}))"

    side_exprs = {
        field: coalesce_by_priority(*field.split("_")) for field in SIDE_FIELDS
    }
    enriched = highways.selectExpr("*", with_pushdown_barrier(**_DERIVED_COLUMNS))
    return enriched.selectExpr(*highways.columns, with_pushdown_barrier(**side_exprs))


def filter_with_facility(ways: DataFrame) -> DataFrame:
    return ways.where(HAS_FACILITY)


def build_facility_table(highways: DataFrame) -> DataFrame:
    """Return the distinct ``osm_id`` and side columns of ways with a facility on either side."""
    return (
        filter_with_facility(with_side_columns(highways))
        .select("osm_id", *SIDE_FIELDS)
        .distinct()
    )


def with_layer_fields(highways: DataFrame) -> DataFrame:
    """Add the side columns, and the ``facility`` and ``access`` of a dedicated cycleway."""
    return with_side_columns(highways).selectExpr(
        "*",
        f"IF({IS_CYCLEWAY}, 'cycleway', NULL) AS facility",
        f"IF({IS_CYCLEWAY} AND {_IS_SIGNED_ONE_WAY}, {ALONG}, NULL) AS access",
    )


def select_dedicated_cycleways(highways: DataFrame) -> DataFrame:
    """Return dedicated cycleways as whole-way features, deduplicated by ``osm_id``."""
    cycleways = with_layer_fields(highways.where(IS_CYCLEWAY))
    return cycleways.select("osm_id", "geometry", *FACILITY_FIELDS).dropDuplicates(
        ["osm_id"]
    )


def attach_geometry(facilities: DataFrame, roads: DataFrame) -> DataFrame:
    """Join each facility row to every distinct road row with the same ``osm_id``."""
    return lookup_join(roads, facilities, ["osm_id"]).distinct()


def build_candidate_features(highways: DataFrame, roads: DataFrame) -> DataFrame:
    """Union side facilities on base map roads with dedicated cycleways, keeping invalid geometry."""
    sides = attach_geometry(build_facility_table(highways), roads)
    return select_dedicated_cycleways(highways).unionByName(
        sides, allowMissingColumns=True
    )


def build_facility_features(highways: DataFrame, roads: DataFrame) -> DataFrame:
    """Build the facility layer."""
    return drawn_features(build_candidate_features(highways, roads))


def drawn_features(features: DataFrame, *carried: str) -> DataFrame:
    """Return the facility features with valid geometry, in the layer's storage schema."""
    valid_features = features.where(is_sound("geometry"))
    columns = [
        "osm_id",
        "geometry",
        *FACILITY_FIELDS,
        f"{bounding_box('geometry')} AS bbox",
        *carried,
    ]
    return valid_features.selectExpr(*columns)


def build_highway_features(highways: DataFrame, *carried: str) -> DataFrame:
    """Build the facility layer from the highways' own geometry, one feature per row and no join."""
    facility_ways = with_layer_fields(highways).where(
        f"{IS_CYCLEWAY} OR {HAS_FACILITY}"
    )
    return drawn_features(facility_ways, *carried)


def _apply_rules(highways: DataFrame, *rules: Callable[[str], RuleResult]) -> DataFrame:
    rule_results = explode_sides(
        highways, lambda side: [rule(side)._asdict() for rule in rules]
    )
    columns = ("osm_id", "side", "priority", "highway", "facility", "access")
    return rule_results.where("applies").select(*columns)


def _only_if(condition: str, value: str | int) -> str:
    return f"IF({condition}, {value}, NULL)"
