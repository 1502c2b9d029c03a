"""Compute net changes from the member feed and find the affected lines by geometry alone."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.tags import WAY
from trailweave.operators import changes, shapes
from trailweave.operators.changes import MEMBER_VALUE_COLUMNS, MEMBER_FEED
from trailweave.operators.joins import drop_keys, keep_keys
from trailweave.operators.refresh import refresh_routes
from trailweave.operators.routes import route_lines
from trailweave.session import run_concurrently
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.scratch import Snapshot, snapshot


class LineChanges(NamedTuple):
    """Before and after images of the lines changed by a feed, plus the unchanged lines."""

    images: Snapshot
    kept: DataFrame


def member_change_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Compact each batch of member edits to the first and last version of every membership."""
    change_log = changes.capture_member_changes(
        read_input(spark, source, MEMBER_FEED.name)
    )
    return changes.compact_member_changes(change_log)


def member_net_changes(spark: SparkSession, source: str) -> DataFrame:
    """Return the net membership changes that can affect the map.

    Importers rewrite a whole relation when any part of it changes, so most events are no-ops.
    """
    return _net_changes(read_input(spark, source, MEMBER_FEED.name))


def lines_containing_changes(spark: SparkSession, source: str) -> DataFrame:
    """Find the merged lines that contain a changed way, matching on geometry only."""
    members, feed = read_inputs(spark, source, "route_members", MEMBER_FEED.name)
    affected_lines = shapes.lines_containing(*_lines_and_net_changes(members, feed))
    return affected_lines.withColumnRenamed("way_count", "changed_ways")


def members_within_lines(spark: SparkSession, source: str) -> DataFrame:
    """Find the way memberships contained in each merged line, matching on geometry only."""
    members = read_input(spark, source, "route_members")
    matches = shapes.join_containing_lines(
        members.where(f"member_type = {WAY}"), route_lines(members)
    )
    return matches.select("line_id", "relation_id", "osm_id", "role").distinct()


def rebuild_candidates(spark: SparkSession, source: str) -> DataFrame:
    """List the memberships to re-rank: new ones, and those within a line affected by an edit."""
    members, feed = read_inputs(spark, source, "route_members", MEMBER_FEED.name)
    lines, net_changes = _lines_and_net_changes(members, feed)
    affected_lines = keep_keys(
        lines, snapshot(shapes.lines_containing(lines, net_changes)).key_set("line_id")
    )
    affected_members = shapes.ways_within(
        members.where(f"member_type = {WAY}"), affected_lines
    )
    columns = ("relation_id", "osm_id", "role", *MEMBER_VALUE_COLUMNS)
    return (
        changes.select_new_rows(net_changes, columns)
        .union(affected_members.select(*columns))
        .distinct()
    )


def lines_without_equal(spark: SparkSession, source: str) -> DataFrame:
    """List the line geometries that exist only before or only after the member edits."""
    images, unchanged_lines = line_changes(spark, source)
    # Equal geometries have equal bounding boxes, which cheaply prunes almost all unchanged lines.
    bbox_hash = "xxhash64(bbox) AS box_digest"
    candidates = keep_keys(
        unchanged_lines.selectExpr("geometry", bbox_hash), images.key_set(bbox_hash)
    )

    def find_unmatched_lines(label: str, condition: str) -> DataFrame:
        other_lines = images.frame.where(f"NOT ({condition})").select("geometry")
        lines = images.frame.where(condition).select("line_id", "geometry")
        return shapes.remove_equal_lines(
            lines, other_lines.union(candidates.select("geometry"))
        ).selectExpr(
            f"'{label}' AS build", "line_id", "bigint(size(segments)) AS segment_count"
        )

    return find_unmatched_lines("before", "is_old").union(
        find_unmatched_lines("after", "NOT is_old")
    )


def line_changes(spark: SparkSession, source: str) -> LineChanges:
    """Compute how the full member feed would change the merged lines, without publishing."""
    members, feed = read_inputs(spark, source, "route_members", MEMBER_FEED.name)
    lines, edits = run_concurrently(
        spark,
        lambda: snapshot(route_lines(members)).frame,
        lambda: snapshot(MEMBER_FEED.last_images(feed)),
    )
    images = snapshot(refresh_routes(lambda _: lines, lambda _: members, edits))
    return LineChanges(images, drop_keys(lines, images.key_set("line_id")))


def _net_changes(feed: DataFrame) -> DataFrame:
    return changes.get_net_member_changes(changes.capture_member_changes(feed))


def _lines_and_net_changes(members: DataFrame, feed: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        feed.sparkSession,
        lambda: route_lines(members),
        lambda: snapshot(_net_changes(feed)).frame,
    )
