"""Definitions of the two map layers: their fields, zoom levels and tile buffers."""

from dataclasses import asdict, dataclass

PROJECTION = "EPSG:3857"
MAX_TILE_ZOOM = 14


@dataclass(frozen=True)
class Field:
    """A feature attribute. ``values`` enumerates the values that map styles can rely on."""

    name: str
    type: str
    description: str
    values: tuple[str | int, ...] | None = None


@dataclass(frozen=True)
class Layer:
    """A map layer.

    If ``detail_zoom`` is set, the layer is stored once per zoom level up to that level, which is
    reused for all higher zooms. Otherwise it shows the same features at every zoom from ``min_zoom``.
    """

    name: str
    feature_id: str
    fields: tuple[Field, ...]
    buffer_pixels: int
    min_zoom: int
    detail_zoom: int | None = None

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    def describe(self) -> dict:
        """Return the layer metadata needed by renderers and style authors."""
        return {
            "name": self.name,
            "projection": PROJECTION,
            "buffer_pixels": self.buffer_pixels,
            "min_zoom": self.min_zoom,
            "fields": [asdict(field) for field in self.fields],
        }


# The declared values of the network, facility and access fields.
_LEVELS = (1, 2, 3, 4)
_FACILITIES = ("lane", "track", "busway", "cycleway")
_DIRECTIONS = (1, -1)

ROUTE = Layer(
    name="route",
    feature_id="line_id",
    fields=(
        Field(
            "bicycle_network",
            "int",
            "Bicycle level, 1 international to 4 local",
            _LEVELS,
        ),
        Field("bicycle_name", "string", "Name of the most important bicycle route"),
        Field(
            "bicycle_ref", "string", "Signed code of the most important bicycle route"
        ),
        Field(
            "hiking_network", "int", "Hiking level, 1 international to 4 local", _LEVELS
        ),
        Field("hiking_name", "string", "Name of the most important hiking route"),
        Field("hiking_ref", "string", "Signed code of the most important hiking route"),
    ),
    buffer_pixels=4,
    min_zoom=4,
    detail_zoom=13,
)

FACILITY = Layer(
    name="facility",
    feature_id="osm_id",
    fields=(
        Field("highway", "string", "Road class"),
        Field(
            "facility",
            "string",
            "Set if the whole way is built for cycling",
            _FACILITIES,
        ),
        Field("access", "int", "1 if a dedicated cycleway is one-way", _DIRECTIONS),
        Field("facility_left", "string", "Cycling facility on the left", _FACILITIES),
        Field(
            "access_left",
            "int",
            "Travel on the left, 1 along and -1 against",
            _DIRECTIONS,
        ),
        Field("facility_right", "string", "Cycling facility on the right", _FACILITIES),
        Field(
            "access_right",
            "int",
            "Travel on the right, 1 along and -1 against",
            _DIRECTIONS,
        ),
    ),
    buffer_pixels=16,
    min_zoom=11,
)

LAYERS = (ROUTE, FACILITY)
ROUTE_FIELDS = ROUTE.field_names
FACILITY_FIELDS = FACILITY.field_names
SIDE_FIELDS = ("facility_left", "access_left", "facility_right", "access_right")
TILE_ZOOMS = range(MAX_TILE_ZOOM + 1)
