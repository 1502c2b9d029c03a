"""Spherical (Web) Mercator, the projection used by both map layers."""

from trailweave.functions.sql import literal

EARTH_RADIUS = 6378137.0
HALF_WORLD = 20037508.34278925
MAX_LATITUDE = 85.0511

_RADIUS = literal(EARTH_RADIUS)


def is_projectable(lon: str, lat: str) -> str:
    """Check that a position is within the projection bounds. False for null and NaN."""
    return (
        f"coalesce(abs({lon}) <= 180 AND abs({lat}) <= {literal(MAX_LATITUDE)}, false)"
    )


def easting(lon: str) -> str:
    return f"({_RADIUS} * radians({lon}))"


def northing(lat: str) -> str:
    return f"({_RADIUS} * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def lon_lat(point: str) -> str:
    """Convert a projected point to ``[lon, lat]`` in degrees."""
    return f"array(degrees({point}.x / {_RADIUS}), degrees({_latitude(point)}))"


def ground_metres(a: str, b: str) -> str:
    """Return the great-circle (haversine) distance in metres between two projected points."""
    haversine = f"""
        pow(sin(({_latitude(b)} - {_latitude(a)}) / 2), 2)
        + cos({_latitude(a)}) * cos({_latitude(b)}) * pow(sin(({b}.x - {a}.x) / {_RADIUS} / 2), 2)
    """
    return f"(2 * {_RADIUS} * asin(least(1, sqrt({haversine}))))"


def _latitude(point: str) -> str:
    return f"atan(sinh({point}.y / {_RADIUS}))"
