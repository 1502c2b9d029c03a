"""OpenStreetMap tags and values supported by the two map layers."""

from trailweave.functions.sql import literal, one_of, struct, translate

# Type codes for elements and relation members.
NODE, WAY, RELATION = 0, 1, 2

MODES = ("bicycle", "hiking")

# Level of each cycling and walking network code: international, national, regional, local.
NETWORK_LEVELS = {
    "icn": 1,
    "ncn": 2,
    "rcn": 3,
    "lcn": 4,
    "iwn": 1,
    "nwn": 2,
    "rwn": 3,
    "lwn": 4,
}

# Roles of the ways that make up a route's main line.
MAIN_ROLES = ("", "forward", "backward", "reverse")

# Directions of travel, relative to a way's node order.
ALONG, AGAINST, CLOSED = 1, -1, 0

# Maps each cycleway tag value to its facility class and direction of travel.
CYCLEWAY_VALUES = {
    "lane": ("lane", ALONG),
    "shared_lane": ("lane", ALONG),
    "opposite_lane": ("lane", AGAINST),
    "track": ("track", ALONG),
    "separate": ("track", ALONG),
    "sidepath": ("track", ALONG),
    "shoulder": ("track", ALONG),
    "opposite_track": ("track", AGAINST),
    "share_busway": ("busway", ALONG),
    "opposite_share_busway": ("busway", AGAINST),
    "opposite": (None, AGAINST),
}
FACILITY_CLASSES = ("lane", "track", "busway")
CYCLEWAY_COLUMNS = ("cycleway", "cycleway_left", "cycleway_right", "cycleway_both")

# Negative tag values, and access values that permit cycling.
NEGATIVE_VALUES = ("no", "none")
ACCESS_ALLOWED_VALUES = ("yes", "designated")

# Road classes meant for walking, which cyclists may use only with permission.
FOOT_CLASSES = ("pedestrian", "path", "footway")

# A line takes the more important (numerically lower) of its bicycle and hiking network levels.
LINE_LEVEL = "least(bicycle_network, hiking_network)"


def network_level(network: str) -> str:
    return translate(network, NETWORK_LEVELS)


def parse_cycleway(value: str) -> str:
    """Parse a cycleway value into ``struct<facility, flow>``, or null if it is unknown."""
    entries = (
        f"{literal(tag)}, {struct(facility=literal(facility), flow=literal(flow))}"
        for tag, (facility, flow) in CYCLEWAY_VALUES.items()
    )
    return f"map({', '.join(entries)})[{value}]"


def is_cycleway_tagged(value: str) -> str:
    """Check that a cycleway tag is non-empty and not one of ``NEGATIVE_VALUES``."""
    return f"(NOT {one_of(value, ('', *NEGATIVE_VALUES))})"
