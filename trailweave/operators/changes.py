"""Change data capture (CDC): convert change feeds to row images, then compact and apply them.

An old (before) image retracts a row and a new (after) image inserts one. Images are ordered by
``seq``, old before new, so duplicate and late-arriving events never affect a result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns, one_of, struct
from trailweave.functions.tags import MAIN_ROLES, NODE, RELATION, WAY
from trailweave.operators.joins import drop_keys
from trailweave.sources.schemas import MEMBER_KEY
from trailweave.sources.scratch import KeySet

OLD_IMAGE = "IF(op IN ('UPDATE', 'DELETE'), before, NULL)"
NEW_IMAGE = "IF(op IN ('INSERT', 'UPDATE'), after, NULL)"
MEMBER_VALUE_COLUMNS = ("route", "geometry", "ref", "network", "name")

_IMAGE_ORDER = "struct(seq, NOT is_old)"
_BATCH_MEMBERSHIP_KEY = ("batch_id", "relation_id", "osm_id", "role")


def row_images(feed: DataFrame) -> DataFrame:
    """Return one row per image of a batch or streaming CDC feed. Null strings become ``''``."""
    event_columns = [
        column for column in feed.columns if column not in ("before", "after")
    ]
    value_exprs = [
        (
            f"coalesce(image.{name}, '') AS {name}"
            if dtype == "string"
            else f"image.{name}"
        )
        for name, dtype in feed.select("after.*").dtypes
    ]
    unpivot_expr = f"stack(2, true, {OLD_IMAGE}, false, {NEW_IMAGE}) AS (is_old, image)"
    images = feed.selectExpr(*event_columns, unpivot_expr).where("image IS NOT NULL")
    return images.selectExpr(*event_columns, "is_old", *value_exprs)


def element_images(diffs: DataFrame) -> DataFrame:
    """Return one image per valid raw diff: old for a delete, otherwise new."""
    valid_diffs = diffs.where(f"{DIFF_FEED.rejection} IS NULL")
    return valid_diffs.selectExpr("*", "action = 'delete' AS is_old")


@dataclass(frozen=True)
class ChangeFeed:
    """A change feed's input table, key columns, image extractor and rejection reason expression."""

    name: str
    key: tuple[str, ...]
    images: Callable[[DataFrame], DataFrame]
    rejection: str

    def rejected(self, events: DataFrame) -> DataFrame:
        """Return the events that yield no image with their ``reason``, deduplicated by ``seq``."""
        with_reason = events.selectExpr("*", f"{self.rejection} AS reason")
        return with_reason.where("reason IS NOT NULL").dropDuplicates(["seq"])

    def last_images(self, events: DataFrame) -> DataFrame:
        """Return the latest image for each changed key."""
        images = self.images(events).drop(
            "batch_id", "changed_at", "received_at", "op", "action"
        )
        payload = struct(
            *(column for column in images.columns if column not in self.key)
        )
        latest = images.groupBy(*self.key).agg(
            *aliased_columns(last=f"max_by({payload}, {_IMAGE_ORDER})")
        )
        return latest.select(*self.key, "last.*")


_NO_IMAGE_REASON = f"""CASE WHEN op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
    WHEN {OLD_IMAGE} IS NULL AND {NEW_IMAGE} IS NULL THEN 'no_image' END"""
_INVALID_DIFF_REASON = f"""CASE
    WHEN NOT {one_of("element_type", (NODE, WAY, RELATION))} THEN 'unknown_type'
    WHEN action NOT IN ('create', 'modify', 'delete') THEN 'unknown_action' END"""

MEMBER_FEED = ChangeFeed("member_changes", MEMBER_KEY, row_images, _NO_IMAGE_REASON)
HIGHWAY_FEED = ChangeFeed("highway_changes", ("osm_id",), row_images, _NO_IMAGE_REASON)
DIFF_FEED = ChangeFeed(
    "osm_diffs", ("element_type", "id"), element_images, _INVALID_DIFF_REASON
)


def select_new_rows(images: DataFrame, columns: Sequence[str]) -> DataFrame:
    return images.where("NOT is_old").selectExpr(*columns)


def upsert(
    target: DataFrame, keys: DataFrame | KeySet, latest_images: DataFrame
) -> DataFrame:
    """Apply changes to a table by dropping the changed keys and inserting their new images."""
    return drop_keys(target, keys).union(select_new_rows(latest_images, target.columns))


def drop_stale_images(
    latest_images: DataFrame, applied: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Drop images whose ``seq`` is at or below the one already applied for their key."""
    joined = latest_images.join(
        applied.withColumnRenamed("seq", "applied_seq"), list(key), "left"
    )
    return joined.where("applied_seq IS NULL OR seq > applied_seq").drop("applied_seq")


def to_change_images(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union two versions of a set of rows as old and new images."""
    old_images = before.selectExpr("*", "true AS is_old")
    return old_images.unionByName(after.selectExpr("*", "false AS is_old"))


def compact_changes(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the net change per key: the first image if it is old and the last if it is new."""
    payload = struct(*(column for column in images.columns if column not in key))
    first_and_last = images.groupBy(*key).agg(
        *aliased_columns(
            first=f"min_by({payload}, {_IMAGE_ORDER})",
            last=f"max_by({payload}, {_IMAGE_ORDER})",
        )
    )
    net_change_expr = (
        "inline(array(IF(first.is_old, first, NULL), IF(last.is_old, NULL, last)))"
    )
    return first_and_last.selectExpr(*key, net_change_expr).where("is_old IS NOT NULL")


def drop_noop_changes(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop keys with identical old and new images. Expects at most one of each per key."""
    payload = struct(
        *(column for column in images.columns if column not in (*key, "is_old"))
    )
    key_window = f"OVER (PARTITION BY {', '.join(key)} ORDER BY is_old)"
    is_noop = f"content <=> coalesce(lag(content) {key_window}, lead(content) {key_window}) AS is_noop"
    packed = images.selectExpr(*key, "is_old", f"{payload} AS content")
    changed = packed.selectExpr("*", is_noop).where("NOT is_noop")
    return changed.selectExpr(*key, "is_old", "content.*").selectExpr(*images.columns)


def to_operations(images: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per changed key with its ``op``: the new image, or the old one for a DELETE."""
    columns = [column for column in images.columns if column != "is_old"]
    op_expr = f"""CASE WHEN count(1) OVER (PARTITION BY {", ".join(key)}) > 1 THEN 'UPDATE'
        WHEN is_old THEN 'DELETE' ELSE 'INSERT' END AS op"""
    labelled = images.selectExpr("*", op_expr)
    return labelled.where("NOT is_old OR op = 'DELETE'").selectExpr("op", *columns)


def capture_member_changes(feed: DataFrame) -> DataFrame:
    """Build the change log of way members from a batch or stream of member edits."""
    images = row_images(feed.where(f"member_type = {WAY}"))
    return images.selectExpr(
        "seq", "is_old", *_BATCH_MEMBERSHIP_KEY, *MEMBER_VALUE_COLUMNS
    )


def extract_highway_edits(feed: DataFrame) -> DataFrame:
    """Return ``seq, batch_id, osm_id`` for batch or streaming highway events that have an image."""
    return feed.where(f"{HIGHWAY_FEED.rejection} IS NULL").select(
        "seq", "batch_id", "osm_id"
    )


def capture_changed_ways(
    edits: DataFrame, existing_log: DataFrame | None = None
) -> DataFrame:
    """Aggregate edits per batch and way, merging them with ``existing_log`` if given.

    ``edits`` must be the deduplicated output of ``extract_highway_edits``.
    """
    entries = edits.selectExpr(
        "batch_id", "osm_id", "1L AS edit_count", "seq AS last_seq"
    )
    per_way = (
        entries if existing_log is None else entries.union(existing_log)
    ).groupBy("batch_id", "osm_id")
    return per_way.agg(
        *aliased_columns(edit_count="sum(edit_count)", last_seq="max(last_seq)")
    )


def compact_member_changes(change_log: DataFrame) -> DataFrame:
    """Compact a member change log per batch and membership."""
    return compact_changes(change_log, _BATCH_MEMBERSHIP_KEY).selectExpr(
        "batch_id",
        "is_old",
        "seq",
        "relation_id",
        "osm_id",
        "role",
        *MEMBER_VALUE_COLUMNS,
    )


def get_net_member_changes(change_log: DataFrame) -> DataFrame:
    """Return the compacted changes for main-line roles, excluding no-op updates."""
    compacted = compact_member_changes(change_log.where(one_of("role", MAIN_ROLES)))
    return drop_noop_changes(compacted.drop("seq"), _BATCH_MEMBERSHIP_KEY)
