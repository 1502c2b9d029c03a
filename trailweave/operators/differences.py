"""Detect changes between two full snapshots of a table that has no change feed.

Ids are bucketed into blocks, and each block's rows are aggregated into a digest. The incoming
snapshot is scanned once to compute its digests, without shuffling its rows. Only blocks whose
digest differs from the stored one are then compared by row digest, and full rows are shuffled only
for the ids that differ.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from trailweave.functions.sql import aliased_columns
from trailweave.operators.changes import to_change_images, drop_noop_changes
from trailweave.operators.joins import keep_keys
from trailweave.sources.schemas import LINE_TYPE
from trailweave.sources.scratch import Snapshot, snapshot

_BLOCK_BITS = 8


class TableDiff(NamedTuple):
    """Old and new images of the changed block digests and of all rows with a changed id."""

    digests: Snapshot
    rows: Snapshot


def compute_block_digests(df: DataFrame, key: str) -> DataFrame:
    """Return ``block, high, low``: an order-independent 128-bit digest of each id block's rows."""
    sum_exprs = {
        half: f"sum(CAST({expr} AS decimal(20)))"
        for half, expr in _row_digest_exprs(df).items()
    }
    return df.groupBy(*aliased_columns(block=_block_id_expr(key))).agg(
        *aliased_columns(**sum_exprs)
    )


def find_differences(
    digests: DataFrame,
    read_stored: Callable[[DataFrame], DataFrame],
    incoming: DataFrame,
    key: str,
) -> TableDiff:
    """Compare an incoming snapshot with the stored table, given the stored block ``digests``.

    ``read_stored`` returns the stored rows for id ranges from ``first`` to ``last``. An id has
    changed only if its set of distinct rows has, so duplicating a row affects only the digest.
    """
    changed = snapshot(
        drop_noop_changes(
            to_change_images(digests, compute_block_digests(incoming, key)), ["block"]
        )
    )
    first_id = f"shiftleft(block, {_BLOCK_BITS})"
    id_ranges = changed.frame.selectExpr(
        f"{first_id} AS first", f"{first_id} + {2**_BLOCK_BITS - 1} AS last"
    )
    images = to_change_images(read_stored(id_ranges), incoming)
    candidates = keep_keys(
        images.selectExpr("*", f"{_block_id_expr(key)} AS block"),
        changed.key_set("block"),
    )
    changed_ids = snapshot(
        (candidates if changed.rows else candidates.limit(0))
        .groupBy(
            key,
            *aliased_columns(
                **_row_digest_exprs(incoming), **_missing_coordinate_exprs(incoming)
            ),
        )
        .agg(*aliased_columns(is_one_sided="min(is_old) = max(is_old)"))
        .where("is_one_sided")
        .select(key)
    )
    changed_rows = (
        keep_keys(images, changed_ids.key_set(key))
        if changed_ids.rows
        else images.limit(0)
    )
    return TableDiff(changed, snapshot(changed_rows.distinct()))


def _row_digest_exprs(df: DataFrame) -> dict[str, str]:
    # xxhash64 ignores nulls and array boundaries, so hash a null flag or array size with each value.
    hash_inputs = ", ".join(
        f"{f'array_size({name})' if dtype.startswith('array') else f'{name} IS NULL'}, {name}"
        for name, dtype in df.dtypes
    )
    return {half: f"xxhash64('{half}', {hash_inputs})" for half in ("high", "low")}


def _missing_coordinate_exprs(df: DataFrame) -> dict[str, str]:
    """Build expressions that cast lines with a null coordinate to strings.

    The digest alone does not identify which coordinate is null.
    """

    def stringify_if_incomplete(column: str) -> str:
        # array_contains returns null if there is no match and the array contains a null.
        x, y = (f"array_contains({column}.{axis}, double('NaN'))" for axis in "xy")
        return f"IF(({x} OR {y}) IS FALSE, NULL, string({column}))"

    line_columns = (name for name, dtype in df.dtypes if dtype == LINE_TYPE)
    return {
        f"gaps_in_{column}": stringify_if_incomplete(column) for column in line_columns
    }


def _block_id_expr(key: str) -> str:
    return f"shiftright({key}, {_BLOCK_BITS})"
