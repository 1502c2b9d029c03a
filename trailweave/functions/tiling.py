"""XYZ tile grid: 2^zoom by 2^zoom tiles of 256 pixels, indexed from the north-west corner."""

from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import literal, struct

TILE_PIXELS = 256
# Scale denominator of zoom 0 on a screen with 0.28 mm pixels.
ZOOM_0_SCALE = 559082264.028
MAX_REQUEST_ZOOM = 22
# Zoom level that sets the resolution of the Z-order curve.
Z_ORDER_ZOOM = 26

_HALF_WORLD_SQL = literal(HALF_WORLD)

Zoom = int | str


def pixel_size(zoom: int) -> float:
    """Return the width of one pixel in Mercator units."""
    return 2 * HALF_WORLD / (TILE_PIXELS * 2**zoom)


def tile_size(zoom: Zoom) -> str:
    return f"(2 * {_HALF_WORLD_SQL} / shiftleft(1L, {zoom}))"


def pixels_to_mercator(pixels: int, zoom: Zoom) -> str:
    """Convert a length in pixels to Mercator units."""
    return f"({pixels} * {tile_size(zoom)} / {TILE_PIXELS})"


def scale_to_zoom(scale: str) -> str:
    """Return the zoom nearest to a scale denominator, or null if outside the supported range."""
    zoom_plus_half = f"log2(try_divide({literal(ZOOM_0_SCALE)}, {scale})) + 0.5D"
    return f"IF({zoom_plus_half} >= 0 AND {zoom_plus_half} < {MAX_REQUEST_ZOOM + 1}, int({zoom_plus_half}), NULL)"


def tile_x(x: str, zoom: Zoom) -> str:
    """Return the tile column containing an easting. Boundary values go to the eastern column."""
    return _clamp_tile_index(f"({x} + {_HALF_WORLD_SQL}) / {tile_size(zoom)}", zoom)


def tile_y(y: str, zoom: Zoom) -> str:
    """Return the tile row containing a northing. Boundary values go to the southern row."""
    return _clamp_tile_index(f"({_HALF_WORLD_SQL} - ({y})) / {tile_size(zoom)}", zoom)


def tile_bounds(bbox: str, zoom: Zoom) -> tuple[str, str, str, str]:
    """Return a bounding box's west and east tile columns and its north and south tile rows."""
    west = tile_x(f"{bbox}.xmin", zoom)
    east = tile_x(f"{bbox}.xmax", zoom)
    return west, east, tile_y(f"{bbox}.ymax", zoom), tile_y(f"{bbox}.ymin", zoom)


def west_edge(column: str, zoom: Zoom) -> str:
    return f"(({column}) * {tile_size(zoom)} - {_HALF_WORLD_SQL})"


def north_edge(row: str, zoom: Zoom) -> str:
    return f"({_HALF_WORLD_SQL} - ({row}) * {tile_size(zoom)})"


def tile_box(column: str, row: str, zoom: Zoom) -> str:
    return struct(
        xmin=west_edge(column, zoom),
        ymin=north_edge(f"{row} + 1", zoom),
        xmax=west_edge(f"{column} + 1", zoom),
        ymax=north_edge(row, zoom),
    )


def tile_span(bbox: str, zoom: Zoom, buffer_pixels: int) -> str:
    """Return the inclusive column and row ranges of the buffered tiles that intersect a box.

    Each side of the box is rounded to the nearest tile boundary, then tested against it with the
    same comparison a window query uses. Tiles and windows therefore agree even when edges only
    touch.
    """
    buffer = pixels_to_mercator(buffer_pixels, zoom)
    size = tile_size(zoom)

    def get_first_index(low: str) -> str:
        boundary = f"rint(({low} - {buffer} + {_HALF_WORLD_SQL}) / {size})"
        intersects_previous_tile = f"{low} <= {west_edge(boundary, zoom)} + {buffer}"
        return _clamp_tile_index(f"{boundary} - int({intersects_previous_tile})", zoom)

    def get_last_index(high: str) -> str:
        boundary = f"rint(({high} + {buffer} + {_HALF_WORLD_SQL}) / {size})"
        ends_before_tile = f"{high} < {west_edge(boundary, zoom)} - {buffer}"
        return _clamp_tile_index(f"{boundary} - int({ends_before_tile})", zoom)

    return struct(
        west=get_first_index(f"{bbox}.xmin"),
        east=get_last_index(f"{bbox}.xmax"),
        north=get_first_index(f"-{bbox}.ymax"),
        south=get_last_index(f"-{bbox}.ymin"),
    )


def z_order(x: str, y: str) -> str:
    """Return a point's Z-order key. Nearby points usually sort close together."""
    return interleave(tile_x(x, Z_ORDER_ZOOM), tile_y(y, Z_ORDER_ZOOM))


def interleave(column: str, row: str) -> str:
    """Return a tile's Z-order index (Morton code) within its zoom level."""
    # Parsing binary digits as base 4 spreads them to every second bit.
    return f"(bigint(conv(bin({column}), 4, 10)) + 2 * bigint(conv(bin({row}), 4, 10)))"


def _clamp_tile_index(position: str, zoom: Zoom) -> str:
    return f"int(least(greatest({position}, 0D), shiftleft(1L, {zoom}) - 1))"
