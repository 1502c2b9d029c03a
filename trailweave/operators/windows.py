"""Map window queries on stored layers. Features are matched by ``bbox`` and returned unclipped."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import boxes_intersect
from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import literal, literals, one_of, struct
from trailweave.layers import FACILITY, ROUTE, Layer

# The columns that a window query returns for each layer.
_SERVED_COLUMNS = {
    ROUTE.name: ("geometry", *ROUTE.field_names),
    FACILITY.name: ("osm_id", "geometry", *FACILITY.field_names),
}


class Window(NamedTuple):
    """A rectangular map extent, in Mercator units."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def as_box(self) -> str:
        return struct(
            **{name: literal(float(edge)) for name, edge in self._asdict().items()}
        )


WORLD = Window(-HALF_WORLD, -HALF_WORLD, HALF_WORLD, HALF_WORLD)


def filter_bbox(features: DataFrame, window: Window) -> DataFrame:
    """Return the features whose bounding box overlaps or touches the window."""
    return features.where(_window_predicate(features, window.as_box()))


def select_zoom(layer: Layer, features: DataFrame, zooms: Iterable[int]) -> DataFrame:
    """Return each feature once per requested zoom at which it is visible, in a single scan."""
    visible_zooms = [zoom for zoom in zooms if zoom >= layer.min_zoom]
    zooms_expr = f"CAST(array({literals(visible_zooms)}) AS array<int>)"
    if layer.detail_zoom is not None:
        stored_zooms = sorted({min(zoom, layer.detail_zoom) for zoom in visible_zooms})
        detail_zooms = literals(
            zoom for zoom in visible_zooms if zoom >= layer.detail_zoom
        )
        zooms_expr = (
            f"IF(zoom < {layer.detail_zoom}, array(zoom), array({detail_zooms}))"
        )
        features = features.where(one_of("zoom", stored_zooms))
    other_columns = (column for column in features.columns if column != "zoom")
    return features.selectExpr(f"explode({zooms_expr}) AS zoom", *other_columns)


def window_features(
    layer: Layer, features: DataFrame, window: Window, zooms: Iterable[int]
) -> DataFrame:
    """Return the features visible in a map window at each of the given zooms."""
    visible = select_zoom(layer, filter_bbox(features, window), zooms)
    return visible.select("zoom", *_SERVED_COLUMNS[layer.name])


def route_layer(pyramid: DataFrame, window: Window, zoom: int) -> DataFrame:
    """Return the route lines in a map window at the given zoom."""
    return window_features(ROUTE, pyramid, window, [zoom]).drop("zoom")


def facility_layer(features: DataFrame, window: Window, zoom: int) -> DataFrame:
    """Return the facility features in a map window at the given zoom."""
    return window_features(FACILITY, features, window, [zoom]).drop("zoom")


def register_layer_function(layer: Layer, features: DataFrame) -> None:
    """Register the SQL table function ``<layer name>_layer(xmin, ymin, xmax, ymax, zoom)``."""
    serve_features(layer, features)
    create_layer_function(features.sparkSession, layer, f"{layer.name}_layer_features")


def create_layer_function(
    spark: SparkSession, layer: Layer, view: str, schema: str | None = None
) -> None:
    """Create a layer's SQL function over a view: permanent in ``schema`` if set, else temporary."""
    function_prefix = f"FUNCTION {schema}." if schema else "TEMPORARY FUNCTION "
    conditions = [_window_predicate(spark.table(view), struct(*Window._fields))]
    conditions.append(f"map_zoom >= {layer.min_zoom}")
    if layer.detail_zoom is not None:
        conditions.append(f"zoom = least(map_zoom, {layer.detail_zoom})")
    spark.sql(f"""CREATE OR REPLACE {function_prefix}{layer.name}_layer(
            xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE, map_zoom INT)
        RETURNS TABLE
        RETURN SELECT {", ".join(_SERVED_COLUMNS[layer.name])} FROM {view}
        WHERE {" AND ".join(conditions)}""")


def serve_features(layer: Layer, features: DataFrame) -> None:
    """Register ``features`` as the temp view behind a layer's temporary SQL function."""
    default_reach = (
        [] if "reach" in features.columns else [f"{WORLD.as_box()} AS reach"]
    )
    features.selectExpr("*", *default_reach).createOrReplaceTempView(
        f"{layer.name}_layer_features"
    )


def _window_predicate(features: DataFrame, window: str) -> str:
    """Build the intersection predicate, using ``reach`` (if present) for partition pruning."""
    bbox_columns = (
        column for column in ("bbox", "reach") if column in features.columns
    )
    return " AND ".join(boxes_intersect(column, window) for column in bbox_columns)
