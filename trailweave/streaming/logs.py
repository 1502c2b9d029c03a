"""Change logs and activity counts from the edit feeds."""

from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import hour_start, aliased_columns
from trailweave.functions.tags import WAY
from trailweave.operators.changes import (
    HIGHWAY_FEED,
    MEMBER_FEED,
    capture_changed_ways,
    capture_member_changes,
    extract_highway_edits,
)
from trailweave.operators.joins import keep_keys
from trailweave.plans import catalog
from trailweave.sources.releases import Draft
from trailweave.sources.scratch import Snapshot, new_scratch_path
from trailweave.streaming.deliveries import deduplicate_events
from trailweave.streaming.feeds import (
    idempotent_release_sink,
    read_stream,
    read_published_rows,
    run,
    upsert_sink,
)

# An event that takes longer than this to arrive counts as late.
LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def member_change_capture_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append the before and after images of way members to a change log exactly once."""
    output = output or new_scratch_path(spark, "output")
    log_path = f"{output}/member_change_log"
    checkpoint_path = f"{output}/checkpoints/member_change_log"
    events = read_stream(spark, source, MEMBER_FEED.name).where(f"member_type = {WAY}")
    row_images = capture_member_changes(deduplicate_events(events))
    sink = row_images.writeStream.format("parquet").options(
        path=log_path, checkpointLocation=checkpoint_path
    )
    run(spark, sink, interval=interval)
    return spark.read.schema(row_images.schema).parquet(log_path)


def changed_ways_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Log the ways that must be recomputed after each batch of highway edits."""
    output = output or new_scratch_path(spark, "output")
    table = catalog.CHANGED_WAYS

    def upsert_changed_ways(draft: Draft, edits: Snapshot) -> None:
        existing_rows = None
        if table in draft:
            existing_rows = keep_keys(
                draft.read_for(table, edits), edits.key_set(*table.key)
            )
        draft.replace(table, edits, capture_changed_ways(edits.frame, existing_rows))

    edits = deduplicate_events(
        extract_highway_edits(read_stream(spark, source, HIGHWAY_FEED.name))
    )
    run(
        spark,
        idempotent_release_sink(edits, output, table.name, upsert_changed_ways),
        interval=interval,
    )
    return read_published_rows(spark, output, table, capture_changed_ways(edits).schema)


def edit_activity_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count inserts, updates, deletes, distinct edited ways and late events per feed and hour.

    Structured Streaming does not support distinct counts, so each event is expanded into two rows,
    one keyed by ``seq`` and one by way ID. A single deduplication per feed and hour covers both.
    """
    output = output or new_scratch_path(spark, "output")

    def read_activity(feed_label: str, table_name: str, way_id_expr: str) -> DataFrame:
        is_late = f"received_at - changed_at > {LATE_ARRIVAL_THRESHOLD}"
        return read_stream(spark, source, table_name).selectExpr(
            f"'{feed_label}' AS feed",
            f"{hour_start('changed_at')} AS hour_start",
            f"""stack(2, false, seq, op, {is_late}, true, {way_id_expr}, NULL, NULL)
                AS (is_way, id, done, is_late)""",
        )

    counts = (
        read_activity(
            "member", MEMBER_FEED.name, f"IF(member_type = {WAY}, osm_id, NULL)"
        )
        .union(read_activity("highway", HIGHWAY_FEED.name, "osm_id"))
        .where("id IS NOT NULL")
        .dropDuplicates(["feed", "hour_start", "is_way", "id"])
        .groupBy("feed", "hour_start")
        .agg(
            *aliased_columns(
                inserts="count_if(done = 'INSERT')",
                updates="count_if(done = 'UPDATE')",
                deletes="count_if(done = 'DELETE')",
                way_count="count_if(is_way)",
                late_events="count_if(is_late)",
            )
        )
    )
    run(spark, upsert_sink(counts, output, catalog.EDIT_ACTIVITY), interval=interval)
    return read_published_rows(spark, output, catalog.EDIT_ACTIVITY, counts.schema)
