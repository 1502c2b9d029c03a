"""Reports that support rendering and styling the route and facility layers."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import literal, aliased_columns, one_of, struct
from trailweave.layers import TILE_ZOOMS, Layer
from trailweave.operators.tiles import tile_sizes
from trailweave.plans.tiles.tileset import build_layers


def heaviest_tiles(spark: SparkSession, source: str, per_zoom: int = 20) -> DataFrame:
    """Return the top tiles by vertex count per layer and zoom. These are the slowest to render."""
    layers = build_layers(spark, source).items()
    sizes = [tile_sizes(layer, features, TILE_ZOOMS) for layer, features in layers]
    # Spark pushes the row_number limit below the shuffle, so no task ranks an entire zoom level.
    rank_expr = """row_number() OVER (
        PARTITION BY layer, zoom ORDER BY vertex_count DESC, tile_x, tile_y) AS tile_rank"""
    ranked = reduce(DataFrame.union, sizes).selectExpr(
        "layer", "zoom", "tile_x", "tile_y", rank_expr, "feature_count", "vertex_count"
    )
    return ranked.where(f"tile_rank <= {per_zoom:d}")


def layer_field_catalog(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct values of every layer field and flag undeclared values."""
    layers = build_layers(spark, source).items()
    return reduce(
        DataFrame.union, [_field_values(layer, features) for layer, features in layers]
    )


def _field_values(layer: Layer, features: DataFrame) -> DataFrame:
    field_structs = [
        struct(
            field=literal(field.name),
            value=f"string({field.name})",
            declared=(
                one_of(field.name, field.values) if field.values else "boolean(NULL)"
            ),
        )
        for field in layer.fields
    ]
    if layer.detail_zoom is None:
        zoom, count_condition = layer.min_zoom, "true"
    else:
        zoom = "zoom"
        count_condition = f"zoom = {layer.detail_zoom}"
    return (
        features.selectExpr("*", f"inline(array({', '.join(field_structs)}))")
        .where("value IS NOT NULL")
        .groupBy(*aliased_columns(layer=literal(layer.name)), "field", "value")
        .agg(
            *aliased_columns(
                feature_count=f"count_if({count_condition})",
                min_zoom=f"min({zoom})",
                declared="bool_and(declared)",
            )
        )
    )
