"""Historical analysis of the highway change feed: past states, lost edits and stale responses."""

from pyspark.sql import DataFrame

from trailweave.functions.geometry import bounding_box, is_sound
from trailweave.functions.sql import literals, aliased_columns, struct
from trailweave.layers import SIDE_FIELDS
from trailweave.operators.blocks import with_previous
from trailweave.operators.changes import row_images
from trailweave.operators.facilities import (
    HAS_FACILITY,
    filter_with_facility,
    with_side_columns,
)
from trailweave.operators.grid import join_boxes
from trailweave.operators.joins import keep_keys
from trailweave.sources.schemas import HIGHWAY_TAGS

# Time buckets start at one hour and grow by this factor with each time scale.
_PERIODS = 16


def build_facility_history(highways: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per way and batch range with unchanged side columns.

    Events are first reduced to one per way and batch, so window partition sizes are bounded by the
    number of batches, however often a way is edited.
    """
    sides_struct = struct(*SIDE_FIELDS)
    initial_state = filter_with_facility(with_side_columns(highways)).selectExpr(
        "osm_id", f"{sides_struct} AS sides"
    )
    changes = with_side_columns(row_images(feed)).selectExpr(
        "osm_id",
        "batch_id",
        "seq",
        "NOT is_old AS is_new",
        f"IF(NOT is_old AND {HAS_FACILITY}, {sides_struct}, NULL) AS sides",
    )
    # The initial state has a null batch_id and seq. Nulls sort first, so it precedes every event.
    batch_window = "OVER (PARTITION BY osm_id ORDER BY batch_id)"
    return (
        changes.unionByName(initial_state, allowMissingColumns=True)
        .groupBy("osm_id", "batch_id")
        .agg(*aliased_columns(latest="max(struct(seq, is_new, sides))"))
        .selectExpr(
            "osm_id", "batch_id", f"(max(latest) {batch_window}).sides AS sides"
        )
        .selectExpr("*", f"sides <=> lag(sides) {batch_window} AS is_unchanged")
        .where("NOT is_unchanged")
        .selectExpr(
            "osm_id",
            f"int(count(sides) {batch_window}) AS version",
            "batch_id AS from_batch",
            f"lead(batch_id) {batch_window} AS to_batch",
            "sides.*",
        )
        .where(HAS_FACILITY)
    )


def find_inconsistent_events(highways: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``seq, osm_id, op, problem`` for events that conflict with the way's previous state."""
    row_struct = struct("geometry", *HIGHWAY_TAGS)
    events = (
        row_images(feed)
        .groupBy("osm_id", "seq", "op")
        .agg(
            *aliased_columns(
                old=f"any_value({row_struct}) FILTER (WHERE is_old)",
                new=f"any_value({row_struct}) FILTER (WHERE NOT is_old)",
            )
        )
    )
    # Treat each stored row as an event with a null seq, which sorts first.
    initial_state = keep_keys(
        highways.dropDuplicates(["osm_id"]), feed.select("osm_id").distinct()
    )
    initial_state = initial_state.selectExpr("osm_id", f"{row_struct} AS new")
    timeline = events.unionByName(initial_state, allowMissingColumns=True)
    problem = """CASE
        WHEN op = 'INSERT' THEN IF(previous IS NULL, NULL, 'already_exists')
        WHEN previous IS NULL THEN 'missing_row'
        WHEN old != previous THEN 'stale_before' END"""
    checked_events = with_previous(timeline, "osm_id", "seq", "new").selectExpr(
        "seq", "osm_id", "op", f"{problem} AS problem"
    )
    return checked_events.where("seq IS NOT NULL AND problem IS NOT NULL")


def get_in_flight_edits(feed: DataFrame) -> DataFrame:
    """Return the bounding box and in-flight interval of each row image with valid geometry."""
    images = row_images(feed.where("changed_at < received_at")).where(
        is_sound("geometry")
    )
    bbox = f"{bounding_box('geometry')} AS bbox"
    return images.selectExpr("seq", "osm_id", "changed_at", "received_at", bbox)


def find_stale_responses(requests: DataFrame, edits: DataFrame) -> DataFrame:
    """Match each request to the edits that were in flight in its ``area`` at request time.

    The join is keyed on a time bucket as well as location. An edit uses the finest time scale on
    which it spans at most ``_PERIODS`` + 1 buckets, however long it was in flight. Each request is
    replicated to every scale used by an edit.
    """

    def to_epoch_hour(timestamp: str) -> str:
        return f"(24L * unix_date(date({timestamp})) + hour({timestamp}))"

    def to_time_bucket(timestamp: str) -> str:
        return f"floor({to_epoch_hour(timestamp)} / pow({_PERIODS}, time_scale))"

    delay_hours = (
        f"greatest({to_epoch_hour('received_at')} - {to_epoch_hour('changed_at')}, 1)"
    )
    edits = edits.selectExpr(
        "*", f"int(log({_PERIODS}, {delay_hours})) AS time_scale"
    ).selectExpr(
        "*",
        f"explode(sequence({to_time_bucket('changed_at')}, {to_time_bucket('received_at')})) AS period",
    )
    scales = literals(
        scale for (scale,) in edits.select("time_scale").distinct().collect()
    )
    requests = requests.selectExpr("*", f"explode(array({scales or 0})) AS time_scale")
    requests = requests.selectExpr("*", f"{to_time_bucket('requested_at')} AS period")
    pairs = join_boxes(requests, edits, on=["time_scale", "period"], scale="time_scale")
    stale_pairs = pairs.where(
        "changed_at <= requested_at AND requested_at < received_at"
    )
    stale_seconds = "bigint(requested_at - changed_at) AS stale_seconds"
    return stale_pairs.selectExpr(
        "request_id", "seq", "osm_id", stale_seconds
    ).distinct()
