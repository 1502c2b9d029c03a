"""Apply a batch of change feed events to a release. Shared by all three feeds.

Each update step propagates its changes to every dependent table in the release, so the release
stays consistent regardless of which jobs share its folder.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.geometry import boxes_intersect
from trailweave.operators.changes import ChangeFeed, drop_stale_images, upsert
from trailweave.operators.joins import drop_keys
from trailweave.operators.windows import Window
from trailweave.plans import catalog
from trailweave.session import run_concurrently
from trailweave.sources import ranges
from trailweave.sources.inputs import read_input, read_inputs
from trailweave.sources.releases import Draft, Release, publish
from trailweave.sources.scratch import Snapshot, snapshot
from trailweave.sources.tables import TableSpec

# Before and after images of the rows changed by a batch, for each table that has dependents.
TableChanges = dict[TableSpec, Snapshot]

# Maximum bounding boxes per zoom in a scan filter. Above this, neighbouring boxes are merged.
_MAX_FILTER_BOXES = 16


def apply_batch(
    draft: Draft,
    feed: ChangeFeed,
    events: DataFrame,
    merge: Callable[[Draft, Snapshot], TableChanges],
) -> TableChanges:
    """Call ``merge`` with the latest row image of each edited key, and return its result.

    Events without an image are quarantined. Images no newer than the last one applied to their key
    are dropped, so late, duplicate and replayed events are safe to process.
    """
    applied_table = catalog.applied_edits(feed)

    def merge_and_record() -> TableChanges:
        images = feed.last_images(events)
        if applied_table in draft:
            images = drop_stale_images(
                images, draft.read_for(applied_table, events), feed.key
            )
        edits = draft.snapshot_for(applied_table, images)
        changes, _ = run_concurrently(
            draft.spark,
            lambda: merge(draft, edits),
            lambda: draft.replace(
                applied_table, edits, edits.frame.select(*feed.key, "seq")
            ),
        )
        return changes

    def quarantine_rejected() -> None:
        table = catalog.rejected_edits(feed)
        rejected = snapshot(feed.rejected(events))
        if rejected.rows and table in draft:
            existing_seqs = draft.read_for(table, rejected).select("seq")
            rejected = snapshot(drop_keys(rejected.frame, existing_seqs))
        draft.replace(table, rejected, rejected.frame)

    changes, _ = run_concurrently(draft.spark, merge_and_record, quarantine_rejected)
    return changes


def apply_images(draft: Draft, table: TableSpec, images: Snapshot) -> None:
    """Delete the rows matching any image's key, and insert the after images."""
    draft.replace(table, images, images.frame.where("NOT is_old"))


def read_current_rows(release: Release, table: TableSpec, source: str) -> DataFrame:
    """Read the release's updated copy of an input table, falling back to the source."""
    if table in release:
        return release.read(table)
    return read_input(release.spark, source, table.name)


def read_nearby_features(
    release: Release, table: TableSpec, areas: DataFrame
) -> DataFrame:
    """Read stored features that may intersect an area's ``bbox``, matching ``zoom`` if present.

    Areas are aggregated into one bounding box per range partition. Only partitions that intersect
    one of these boxes are scanned, and their rows are filtered by the same boxes.
    """
    query_boxes = _group_boxes_by_zoom(
        ranges.compute_partition_bboxes(areas, release.partition_of(table))
    )
    stored_boxes = _group_boxes_by_zoom(release.boxes(table))
    partitions = set()
    conditions = []
    for zoom in sorted(query_boxes.keys() & stored_boxes.keys()):
        names, extents = map(np.array, zip(*stored_boxes[zoom].items()))
        boxes = np.array(list(query_boxes[zoom].values()))
        for box in boxes:
            overlaps = (extents[:, :2] <= box[2:]) & (extents[:, 2:] >= box[:2])
            partitions.update(names[overlaps.all(axis=1)].tolist())
        for group in np.array_split(boxes, min(len(boxes), _MAX_FILTER_BOXES)):
            envelope = Window(*group[:, :2].min(axis=0), *group[:, 2:].max(axis=0))
            conditions.append(
                f"{boxes_intersect('bbox', envelope.as_box())} AND {zoom or 'true'}"
            )
    return release.read(table, partitions).where(" OR ".join(conditions) or "false")


def publish_upserted(
    spark: SparkSession,
    source: str,
    output: str | None,
    table: TableSpec,
    feed: ChangeFeed,
) -> DataFrame:
    """Apply a full change feed to an input table, and publish the result and rejected events."""
    base_rows, events = read_inputs(spark, source, table.name, feed.name)

    def upsert_edits(edits: Snapshot) -> dict[TableSpec, DataFrame]:
        deduplicated = base_rows.dropDuplicates(list(feed.key))
        return {table: upsert(deduplicated, edits.key_set(*feed.key), edits.frame)}

    return publish_edited(source, output, feed, events, upsert_edits).read(table)


def publish_edited(
    source: str,
    output: str | None,
    feed: ChangeFeed,
    events: DataFrame,
    apply_edits: Callable[[Snapshot], dict[TableSpec, DataFrame]],
) -> Release:
    """Call ``apply_edits`` with the latest row image per key, and publish the tables it returns.

    If the source is itself the output of such a job, its applied-edits table is used to drop stale
    images and is carried forward. Two chained runs therefore equal one, even with late events.
    """
    spark = events.sparkSession
    previous = Release(events.sparkSession, source)
    applied_table = catalog.applied_edits(feed)
    rejected_table = catalog.rejected_edits(feed)
    images = feed.last_images(events)
    rejected = feed.rejected(events)
    if applied_table in previous:
        images = drop_stale_images(
            images, previous.read_for(applied_table, events), feed.key
        )
    edits = snapshot(images)
    applied = edits.frame.select(*feed.key, "seq")
    if applied_table in previous:
        applied = applied.union(
            drop_keys(previous.read(applied_table), edits.key_set(*feed.key))
        )
    if rejected_table in previous:
        rejected = rejected.unionByName(previous.read(rejected_table)).dropDuplicates(
            ["seq"]
        )
    tables = apply_edits(edits) | {applied_table: applied, rejected_table: rejected}
    with publish(spark, output) as draft:
        run_concurrently(
            spark, *(partial(draft.write, *table) for table in tables.items())
        )
    return draft


def inherit_applied_edits(
    draft: Draft, source: str, feed: ChangeFeed, table: TableSpec
) -> None:
    """Copy the source release's applied edits to a draft. Call this before copying ``table``."""
    applied_table = catalog.applied_edits(feed)
    if table not in draft and applied_table in (
        previous := Release(draft.spark, source)
    ):
        draft.write(applied_table, previous.read(applied_table))


def _group_boxes_by_zoom(
    boxes: dict[str, list[float]],
) -> dict[str, dict[str, list[float]]]:
    """Group partition bounding boxes by parent folder (e.g. ``zoom=9``), sorted by range start."""
    grouped = {}
    for name in sorted(boxes, key=ranges.start_of):
        grouped.setdefault(name.rpartition("/")[0], {})[name] = boxes[name]
    return grouped
