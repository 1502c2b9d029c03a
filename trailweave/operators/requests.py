"""Validate logged map requests and evaluate them in a single spatial join."""

from pyspark.sql import DataFrame

from trailweave.functions import tiling
from trailweave.functions.geometry import expand_box
from trailweave.functions.sql import INFINITY, literal, aliased_columns, one_of, struct
from trailweave.layers import LAYERS, Layer
from trailweave.operators.grid import join_boxes, locate_points
from trailweave.operators.joins import lookup_join
from trailweave.operators.windows import Window
from trailweave.sources.scratch import snapshot


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``zoom`` and, if it is invalid, the rejection ``reason``."""
    is_finite = " AND ".join(
        f"abs(bbox.{edge}) < {INFINITY}" for edge in Window._fields
    )
    reason = f"""CASE
        WHEN {one_of("layer", (layer.name for layer in LAYERS))} IS NOT TRUE THEN 'unknown_layer'
        WHEN ({is_finite}) IS NOT TRUE THEN 'incomplete_window'
        WHEN bbox.xmin > bbox.xmax OR bbox.ymin > bbox.ymax THEN 'flipped_window'
        WHEN zoom IS NULL THEN 'bad_scale' END"""
    with_zoom = requests.selectExpr(
        "*", f"{tiling.scale_to_zoom('scale_denominator')} AS zoom"
    )
    return with_zoom.selectExpr("*", f"{reason} AS reason")


def valid_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).where("reason IS NULL").drop("reason")


def invalid_requests(requests: DataFrame) -> DataFrame:
    return (
        validate_requests(requests)
        .where("reason IS NOT NULL")
        .dropDuplicates(["request_id"])
    )


def with_request_tile(requests: DataFrame) -> DataFrame:
    """Add the tile that contains the centre of each valid request's window."""
    centre = struct(
        x="bbox.xmin / 2 + bbox.xmax / 2", y="bbox.ymin / 2 + bbox.ymax / 2"
    )
    return locate_points(requests.selectExpr("*", f"{centre} AS point"), "zoom").drop(
        "point"
    )


def layer_requests(layer: Layer, requests: DataFrame) -> DataFrame:
    """Return a layer's valid requests, with ``area``: their window plus the layer's buffer."""
    area = expand_box("bbox", tiling.pixels_to_mercator(layer.buffer_pixels, "zoom"))
    filtered_requests = valid_requests(requests).where(f"layer = {literal(layer.name)}")
    return filtered_requests.selectExpr(
        "request_id", "requested_at", "zoom", f"{area} AS area"
    )


def aggregate_request_features(
    layer: Layer, features: DataFrame, requests: DataFrame, **aggregations: str
) -> DataFrame:
    """Return ``request_id, zoom`` and aggregates over matching features, or nulls if none match.

    Most requests are for a few popular tiles, so each distinct window is evaluated only once.
    ``features`` should contain only the bounding box, zoom and columns that the aggregates need.
    """
    filtered_requests = layer_requests(layer, requests).drop("requested_at")
    windows = (
        filtered_requests.where(f"zoom >= {layer.min_zoom}")
        .select("zoom", "area")
        .distinct()
    )
    windows = snapshot(windows).frame
    if layer.detail_zoom is None:
        matches = join_boxes(windows, features)
    else:
        matches = join_boxes(
            windows.selectExpr("*", f"least(zoom, {layer.detail_zoom}) AS stored_zoom"),
            features.withColumnRenamed("zoom", "stored_zoom"),
            on=["stored_zoom"],
            scale="stored_zoom",
        )
    aggregated = matches.groupBy("zoom", "area").agg(*aliased_columns(**aggregations))
    return lookup_join(
        filtered_requests.distinct(), aggregated, ["zoom", "area"], "left"
    ).drop("area")
