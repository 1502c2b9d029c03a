"""Build the route layer from the member table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import is_sound
from trailweave.functions.mercator import lon_lat
from trailweave.functions.sql import struct
from trailweave.layers import ROUTE_FIELDS
from trailweave.operators import routes
from trailweave.operators.chunks import lay_out_ways, line_ways, pyramid_of_pieces
from trailweave.operators.generalize import (
    build_pyramid,
    filter_min_length,
    filter_network_level,
)
from trailweave.operators.merge import snapshot_ways
from trailweave.plans import catalog
from trailweave.session import run_concurrently
from trailweave.sources import files
from trailweave.sources.inputs import read_input
from trailweave.sources.releases import Draft, publish
from trailweave.sources.scratch import new_scratch_path, snapshot

LINE_COLUMNS = ("line_id", "way_ids", "geometry", *ROUTE_FIELDS)


def main_members(spark: SparkSession, source: str) -> DataFrame:
    """List the deduplicated memberships eligible for the map, with their network levels."""
    eligible = routes.eligible_members(read_input(spark, source, "route_members"))
    return eligible.dropDuplicates(list(catalog.MEMBERS.key))


def best_route_per_way(spark: SparkSession, source: str) -> DataFrame:
    """Select the top-ranked bicycle route and hiking route for each way."""
    return routes.best_route_per_way(read_input(spark, source, "route_members"))


def route_mode_overlay(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per way, with columns for its top-ranked bicycle and hiking routes."""
    return routes.overlay_modes(read_input(spark, source, "route_members"))


def route_lines_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge ways with the same top-ranked routes into lines, for continuous labels and dashes."""
    with publish(spark, output) as draft:
        store_route_lines(draft, read_input(spark, source, "route_members"))
    return draft.read(catalog.ROUTE_LINES).select(*LINE_COLUMNS)


def route_pyramid_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the route layer: the merged lines at zoom 13, generalised for zooms 12 to 4."""
    with publish(spark, output) as draft:
        store_route_layer(draft, read_input(spark, source, "route_members"))
    return draft.read(catalog.ROUTE_LAYER).drop("bbox")


def chunked_route_pyramid(
    spark: SparkSession, source: str, output: str | None = None, chunk_steps: int = 256
) -> DataFrame:
    """Publish the route layer in chunks of ``chunk_steps`` segments, for lines too long for a row.

    No task holds an entire long line. Consecutive chunks share a vertex, and merging them in
    ``chunk_no`` order reproduces the lines of ``route_pyramid_build``. Each chunk is stored by its
    own bounding box, so a viewport query reads only the nearby part of a line.
    """
    with publish(spark, output) as draft:
        store_route_chunks(
            draft, read_input(spark, source, "route_members"), chunk_steps
        )
    return draft.read(catalog.ROUTE_CHUNKS).drop("bbox")


def long_distance_lines(
    spark: SparkSession, source: str, max_level: int = 2, min_length: float = 2000.0
) -> DataFrame:
    """Select long lines of top-level networks at full resolution, e.g. for a printed overview."""
    lines = routes.route_lines(read_input(spark, source, "route_members")).select(
        *LINE_COLUMNS
    )
    return filter_min_length(filter_network_level(lines, max_level), min_length)


def route_geojson_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the merged lines as newline-delimited GeoJSON Features and read them back.

    The export is moved to ``<output>/geojson`` once complete, so downstream consumers see only the
    latest full export. Previous exports are archived under ``<output>/_exports``.
    """
    lines = routes.route_lines(read_input(spark, source, "route_members"))
    coordinates = f"transform(geometry, point -> {lon_lat('point')})"
    features = lines.selectExpr(
        "'Feature' AS type",
        "line_id AS id",
        f"struct('LineString' AS type, {coordinates} AS coordinates) AS geometry",
        f"{struct(*ROUTE_FIELDS)} AS properties",
    )
    output = output or new_scratch_path(spark, "output")
    export_path = f"{output}/geojson"
    run_path = f"{output}/_exports/{uuid4().hex}"
    features.write.json(f"{run_path}/new", ignoreNullFields=False)
    if files.exists(spark, export_path):
        files.rename(spark, export_path, f"{run_path}/earlier")
    files.rename(spark, f"{run_path}/new", export_path)
    exported = spark.read.json(export_path, features.schema)
    return exported.selectExpr("id AS line_id", "geometry.coordinates", "properties.*")


def store_route_lines(draft: Draft, members: DataFrame) -> None:
    """Write the merged lines to the draft if they are missing."""
    draft.ensure(
        catalog.ROUTE_LINES, lambda: _build_merged_lines(draft, members), clustered=True
    )


def store_route_layer(draft: Draft, members: DataFrame) -> None:
    """Write the merged lines and the zoom pyramid to the draft if they are missing.

    Merging leaves neighbouring lines in the same partition, so writing them needs no shuffle. The
    pyramid is several times larger and is written directly to its range partitions.
    """
    has_lines = catalog.ROUTE_LINES in draft
    lines = (
        draft.read(catalog.ROUTE_LINES)
        if has_lines
        else _build_merged_lines(draft, members)
    )

    def ensure_pyramid() -> None:
        if catalog.ROUTE_LAYER not in draft:
            draft.write_derived(
                catalog.ROUTE_LAYER, lines, build_pyramid, origin=members
            )

    run_concurrently(
        draft.spark,
        lambda: draft.ensure(catalog.ROUTE_LINES, lambda: lines, clustered=True),
        ensure_pyramid,
    )


def store_route_chunks(draft: Draft, members: DataFrame, chunk_steps: int) -> None:
    """Write the chunked layer and its line-to-way mapping to the draft if they are missing."""
    if chunk_steps < 1:
        raise ValueError("a chunk has at least one segment")
    if catalog.ROUTE_LINE_WAYS in draft:
        return
    pieces = snapshot(lay_out_ways(routes.drawn_route_ways(members))).frame
    draft.facts[catalog.CHUNK_STEPS] = chunk_steps
    run_concurrently(
        draft.spark,
        lambda: draft.write(
            catalog.ROUTE_CHUNKS, pyramid_of_pieces(pieces, chunk_steps)
        ),
        lambda: draft.write(catalog.ROUTE_LINE_WAYS, line_ways(pieces)),
    )


def _build_merged_lines(draft: Draft, members: DataFrame) -> DataFrame:
    """Build the merged lines, recording ways with missing or invalid geometry in the draft."""
    overlay = routes.overlay_modes(members).selectExpr(
        "*", f"{is_sound('geometry')} AS is_sound"
    )
    ways = snapshot_ways(overlay)
    invalid_ways = ways.frame.where("NOT is_sound").selectExpr(
        "* EXCEPT (is_sound)",
        "IF(geometry IS NULL, 'no_geometry', 'unsound_geometry') AS reason",
    )
    lines, _ = run_concurrently(
        draft.spark,
        lambda: routes.merge_routes(ways.where("is_sound")),
        lambda: draft.ensure(catalog.UNDRAWN_ROUTE_WAYS, lambda: invalid_ways),
    )
    return lines
