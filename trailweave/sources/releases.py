"""Atomic publishing of a job's tables, so that readers see all of them or none.

A job writes plain, partitioned Parquet to new ``data/<table>/version=<id>`` directories, then
commits a small manifest, ``releases/<number>.json``, that lists the current versions. Readers use
the highest-numbered manifest. Published data is never overwritten or deleted, so a failed run
leaves the last release intact and active readers keep their files.

An update writes a new version of only the affected partitions; ``ranges`` keeps them small.
"""

import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from functools import partial, reduce
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType, StructType

from trailweave.functions.mercator import HALF_WORLD
from trailweave.functions.sql import one_of
from trailweave.operators.joins import drop_sparse_duplicates, drop_keys
from trailweave.session import run_concurrently
from trailweave.sources import files, ranges, views
from trailweave.sources.ranges import RANGE_COLUMN, RangeOrder
from trailweave.sources.schemas import to_ddl
from trailweave.sources.scratch import Snapshot, new_scratch_path, snapshot
from trailweave.sources.tables import TableSpec

_log = logging.getLogger(__name__)

# Sorted tables use small row groups, so that a bounding-box or tile query skips most of a file. One
# row can hold a very long linestring, so the size is checked from the first row on. These tables
# are the bulk of a map, and therefore use stronger compression than the others.
_SORTED_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "compression": files.COMPRESSION,
}

# Stored rows are rewritten without a shuffle if the output files reach this fraction of the size
# limit. Smaller files are compacted, which bounds the number of files in a range.
_MIN_FILE_FRACTION = 1 / 16

# If a table's input exceeds this size, its range boundaries are estimated by writing a sample.
_TRIAL_MIN_BYTES = 4 * 1024 * 1024
_TRIAL_FRACTION = 1 / 32
# Adjacent rows compress well together, so stored rows are sampled in contiguous runs. The full
# table still compresses better than the sample, so the size estimate is scaled down.
_TRIAL_RUN, _TRIAL_SHRINKS = 256, 0.8

# Above this many partitions, their sizes are computed by a Spark job.
_MAX_SEQUENTIAL_SIZE_LOOKUPS = 500

_WORLD_BBOX = [-HALF_WORLD, -HALF_WORLD, HALF_WORLD, HALF_WORLD]

_LISTENERS: WeakKeyDictionary[SparkSession, tuple[str, Callable]] = WeakKeyDictionary()


def partition_name(layout: dict[str, str]) -> str:
    """Return the SQL expression for a row's partition name, such as ``zoom=9/range_start=4``."""
    levels = (f"concat('{column}=', {expr})" for column, expr in layout.items())
    return f"concat_ws('/', {', '.join(levels) or 'NULL'})"


def _layout(entry: dict) -> dict[str, str]:
    if not entry.get("order"):
        return entry["layout"]
    return entry["layout"] | {
        RANGE_COLUMN: RangeOrder(*entry["order"]).range_start(entry["cuts"])
    }


def _stored_partition(entry: dict) -> str:
    return partition_name({column: column for column in _layout(entry)})


def _with_partition_columns(entry: dict, rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {column: F.expr(expr) for column, expr in _layout(entry).items()}
    )


def _repartition_by_layout(entry: dict, rows: DataFrame) -> DataFrame:
    """Add the partition columns and rebalance the rows by them."""
    layout = _layout(entry)
    return (
        _with_partition_columns(entry, rows).hint("rebalance", *layout)
        if layout
        else rows
    )


def _can_write_without_shuffle(entry: dict, rows: DataFrame) -> bool:
    """Return whether writing without a shuffle would produce large enough files."""
    output_files = rows.selectExpr(
        "spark_partition_id()", partition_name(_layout(entry))
    ).distinct()
    return (
        output_files.count()
        <= len(entry["cuts"]) * ranges.FILL_FACTOR / _MIN_FILE_FRACTION
    )


def _create_table_entry(table: TableSpec, rows: DataFrame) -> dict:
    return {
        "columns": dict(rows.dtypes),
        "layout": table.layout,
        "order": table.order,
        "cuts": [],
    }


def _high_cardinality_columns(data_type: DataType, *path: str) -> Iterator[str]:
    """Yield the paths of the Parquet columns that hold coordinates or ids."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _high_cardinality_columns(field.dataType, *path, field.name)
    elif isinstance(data_type, ArrayType):
        yield from _high_cardinality_columns(
            data_type.elementType, *path, "list", "element"
        )
    elif isinstance(data_type, DoubleType | LongType):
        yield ".".join(path)


def _sorted_write_options(rows: DataFrame) -> dict:
    """Return write options that skip dictionary encoding for rarely repeated coordinates and ids."""
    encoding_options = {
        f"parquet.enable.dictionary#{column}": False
        for column in _high_cardinality_columns(rows.schema)
    }
    return _SORTED_OPTIONS | encoding_options


def _single_partition_name(entry: dict) -> str | None:
    """Return the only partition's name if the table is still a single range, otherwise None."""
    if entry.get("order") and not (entry["layout"] or entry["cuts"]):
        return f"{RANGE_COLUMN}={RangeOrder(*entry['order']).floor.removesuffix('L')}"
    return None


class Release:
    """The latest published tables in an output directory. Number 0 means no release yet.

    ``build`` is the release number of the last full rebuild, and ``facts`` holds metadata that
    later jobs need about how the tables were built.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.number = self._last_number()
        manifest = (
            files.read_json(spark, self._listing_path(self.number))
            if self.number
            else {}
        )
        self.build: int = manifest.get("build", 0)
        self.facts: dict[str, Any] = manifest.get("facts", {})
        self._entries: dict[str, dict] = manifest.get("entries", {})
        self._last_opened: dict[str, tuple[tuple, DataFrame]] = {}

    def __contains__(self, table: TableSpec) -> bool:
        return table.name in self._entries

    def path(self, name: str) -> str:
        """Return the directory of the last full write of a table or document."""
        return self._version_path(name, self._entry(name)["version"])

    def paths(
        self, table: TableSpec, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return a table's current Parquet directories, optionally for the given partitions only."""
        entry = self._entry(table.name)
        if "partitions" not in entry:
            table_path = self.path(table.name)
            if partitions is None:
                return [table_path]
            return [
                path
                for name in partitions
                if files.exists(self.spark, path := f"{table_path}/{name}")
            ]
        versions = entry["partitions"]
        selected = (
            versions.keys() if partitions is None else versions.keys() & partitions
        )
        return [
            f"{self._version_path(table.name, versions[name])}/{name}"
            for name in sorted(selected)
        ]

    def read(
        self,
        table: TableSpec,
        partitions: Iterable[str] | None = None,
        with_layout: bool = False,
    ) -> DataFrame:
        """Read a table's current rows.

        ``with_layout`` adds the partition columns and, for a spatially ordered table, ``reach``,
        the bounding box of each row's range. Filters on these columns prune partitions.
        """
        entry = self._entry(table.name)
        rows = self._scan(table.name, entry, self.paths(table, partitions))
        if not with_layout:
            return rows.selectExpr(*entry["columns"])
        bboxes = entry.get("boxes") and self.boxes(table)
        return (
            rows.selectExpr("*", f"{ranges.range_bbox_expr(bboxes)} AS reach")
            if bboxes
            else rows
        )

    def partitions(self, table: TableSpec) -> list[str]:
        """Return a table's partition names, in the same order as their ``paths``."""
        return sorted(self._versions(table.name, self._entry(table.name)))

    def boxes(self, table: TableSpec) -> dict[str, list[float]]:
        """Return the bounding box of each partition of a spatially ordered table."""
        bboxes = self._entry(table.name).get("boxes", {})
        return {name: bboxes.get(name, _WORLD_BBOX) for name in self.partitions(table)}

    def partition_of(self, table: TableSpec) -> str:
        """Return the SQL expression that maps a row to its partition name."""
        return partition_name(_layout(self._entry(table.name)))

    def snapshot_for(self, table: TableSpec, rows: DataFrame) -> Snapshot:
        """Checkpoint rows and collect their partition names for all tables laid out like ``table``.

        Doing both in one pass saves ``partitions_of`` a Spark job per table.
        """
        matching_entries = (
            entry
            for entry in list(self._entries.values())
            if entry.get("layout") == table.layout
            and tuple(entry["order"] or ()) == table.order
        )
        partition_exprs = {
            partition_name(_layout(entry))
            for entry in matching_entries
            if not _single_partition_name(entry)
        }
        return snapshot(rows, *partition_exprs)

    def partitions_of(self, table: TableSpec, rows: DataFrame | Snapshot) -> list[str]:
        """Return the partitions the rows belong to. Only the columns the layout uses are required."""
        if single_partition := _single_partition_name(self._entry(table.name)):
            return [single_partition]
        partition_expr = self.partition_of(table)
        if not isinstance(rows, Snapshot):
            return [
                name for (name,) in rows.selectExpr(partition_expr).distinct().collect()
            ]
        if partition_expr not in rows.distinct_values:
            rows.distinct_values[partition_expr] = self.partitions_of(table, rows.frame)
        return rows.distinct_values[partition_expr]

    def read_for(self, table: TableSpec, keys: DataFrame | Snapshot) -> DataFrame:
        """Read all rows of the partitions that the given keys map to."""
        return self.read(table, self.partitions_of(table, keys))

    def read_between(self, table: TableSpec, id_ranges: DataFrame) -> DataFrame:
        """Like ``read_for``, for all ids from ``first`` to ``last`` in a table ordered by id."""
        inner_boundaries = ranges.boundaries_within(
            self._entry(table.name)["cuts"], "first", "last"
        )
        ids = id_ranges.selectExpr(
            f"explode(array(first) || {inner_boundaries}) AS {table.order.position}"
        )
        return self.read_for(table, ids)

    def document(self, name: str) -> dict:
        return files.read_json(self.spark, f"{self.path(name)}/{name}.json")

    def superseded_paths(self) -> list[str]:
        """Return old data paths that this release no longer uses, for a retention job to remove.

        All manifests in ``releases`` must be kept, since their numbers must be contiguous.
        """
        unused_paths = []
        for name in files.list_names(self.spark, f"{self.folder}/data"):
            entry = self._entries.get(name, {})
            current_versions = entry.get("partitions", {"": entry.get("version")})
            for version_dir in files.list_names(
                self.spark, f"{self.folder}/data/{name}"
            ):
                version = version_dir.removeprefix("version=")
                path = self._version_path(name, version)
                if version not in current_versions.values():
                    unused_paths += (
                        [path] if int(version.partition("-")[0]) <= self.number else []
                    )
                elif "partitions" in entry:
                    written = self._written(name, entry, version)
                    unused_paths += [
                        f"{path}/{partition}"
                        for partition in written
                        if current_versions.get(partition) != version
                    ]
        return unused_paths

    def _entry(self, name: str) -> dict:
        if name not in self._entries:
            raise FileNotFoundError(f"{self.folder} has not published {name}")
        return self._entries[name]

    def _versions(self, name: str, entry: dict) -> dict[str, str]:
        """Return the current version of each partition."""
        if "partitions" in entry:
            return entry["partitions"]
        return self._written(name, entry, entry["version"])

    def _written(self, name: str, entry: dict, version: str) -> dict[str, str]:
        """Map each partition in a version's directory to that version."""
        depth = len(_layout(entry))
        partitions = files.list_partitions(
            self.spark, self._version_path(name, version), depth
        )
        return dict.fromkeys(partitions, version)

    def _scan(
        self, name: str, entry: dict, paths: list[str], *metadata_columns: str
    ) -> DataFrame:
        """Read the given paths of a table, with partition columns and requested file metadata."""
        derived_columns = {
            column: "bigint"
            for column in _layout(entry)
            if column not in entry["columns"]
        }
        columns = entry["columns"] | derived_columns
        if not paths:
            null_columns = (
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_columns)
        # Written directories are immutable, so reads of the same paths reuse the file listing.
        cache_key, rows = self._last_opened.get(name, (None, None))
        if cache_key != (columns, paths):
            reader = self.spark.read.schema(to_ddl(columns | {"version": "string"}))
            rows = reader.option("basePath", f"{self.folder}/data/{name}").parquet(
                *paths
            )
            self._last_opened[name] = (columns, paths), rows
        return rows.selectExpr(*columns, *metadata_columns)

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.folder}/data/{name}/version={version}"

    def _listing_path(self, number: int) -> str:
        return f"{self.folder}/releases/{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest release. Numbers are contiguous, so exponential search avoids a listing."""
        number, step = 0, 1
        while step:
            if files.exists(self.spark, self._listing_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


class Draft(Release):
    """The next release, not yet committed. Different tables may be written concurrently."""

    def __init__(
        self, spark: SparkSession, folder: str, rebuild: bool, resume_key: str | None
    ):
        super().__init__(spark, folder)
        self.number += 1
        if rebuild or not self.build:
            self.build = self.number
            self.facts = {}
            self._entries = {}
        self._published, self._published_facts = dict(self._entries), dict(self.facts)
        self._updating: dict[str, AbstractContextManager] = {}
        self._progress = resume_key and f"{folder}/progress/{self.number}-{resume_key}"
        if self._progress:
            for name in files.list_names(spark, self._progress):
                self._entries[name] = files.read_json(spark, f"{self._progress}/{name}")

    def so_far(self) -> Release:
        """Return a point-in-time view of the tables, unaffected by later writes to the draft."""
        view = copy(self)
        view._entries = dict(self._entries)
        return view

    def write(self, table: TableSpec, rows: DataFrame, clustered: bool = False) -> None:
        """Write a full table. Pass ``clustered`` if adjacent rows already share Spark partitions."""
        entry = _create_table_entry(table, rows)
        apply_layout = (
            _with_partition_columns
            if clustered or table.order
            else _repartition_by_layout
        )
        entry["version"] = self._save(table, entry, apply_layout(entry, rows))
        if table.order:
            entry = self._cut_whole(table, entry)
        self._enter(table, entry)

    def write_copy(
        self, table: TableSpec, source_df: DataFrame, distinct: bool = False
    ) -> None:
        """Write a range-partitioned table from a source that is cheap to reread.

        A large table is written directly into its ranges, where ``write`` would write it twice.
        With ``distinct``, rows are deduplicated by key.
        """
        rows = drop_sparse_duplicates(source_df, table.key) if distinct else source_df
        if not files.input_size_exceeds(source_df, _TRIAL_MIN_BYTES):
            return self.write(table, rows)
        row_index = "monotonically_increasing_id() + hash(spark_partition_id())"
        sample_df = source_df.where(
            f"pmod({row_index}, {round(_TRIAL_RUN / _TRIAL_FRACTION)}) < {_TRIAL_RUN}"
        )
        self._write_once(table, rows, sample_df, may_stay=True)

    def write_derived(
        self,
        table: TableSpec,
        source_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        origin: DataFrame | None = None,
    ) -> None:
        """Like ``write_copy``, but apply ``transform``, which must process each row independently.

        For a checkpointed source, pass its ``origin``, whose input files give the size estimate.
        """
        if not files.input_size_exceeds(origin or source_df, _TRIAL_MIN_BYTES):
            return self.write(table, transform(source_df))
        sample_df = transform(source_df.sample(_TRIAL_FRACTION, seed=0))
        self._write_once(table, transform(source_df), sample_df, may_stay=False)

    def ensure(
        self,
        table: TableSpec,
        compute: Callable[[], DataFrame],
        clustered: bool = False,
    ) -> None:
        """Compute and write a table only if the draft does not have it yet."""
        if table not in self:
            self.write(table, compute(), clustered)

    def ensure_copy(
        self, table: TableSpec, source_df: DataFrame, distinct: bool = False
    ) -> None:
        """Call ``write_copy`` only if the draft does not have the table yet."""
        if table not in self:
            self.write_copy(table, source_df, distinct)

    def replace(
        self,
        table: TableSpec,
        changed_keys: Snapshot,
        rows: DataFrame,
        partition_keys: Snapshot | None = None,
    ) -> None:
        """Delete rows matching ``changed_keys``, then insert ``rows``, whose keys must be among them.

        Only the partitions of ``changed_keys`` are rewritten, so if a row can move between
        partitions, it must include both the old and the new row. If it lacks the columns that the
        layout uses, ``partition_keys`` supplies them for all such rows.
        """
        with self.updating(table):
            if table not in self:
                self.write(table, rows)
            elif changed_keys.rows and (
                affected_partitions := self.partitions_of(
                    table, partition_keys or changed_keys
                )
            ):
                self._rewrite(table, set(affected_partitions), changed_keys, rows)

    def updating(self, table: TableSpec) -> AbstractContextManager:
        """Return the lock that prevents other threads from replacing rows of a table."""
        return self._updating.setdefault(table.name, threading.RLock())

    def write_document(self, name: str, content: dict) -> None:
        self._entries[name] = {"version": self._new_version()}
        files.create_json(self.spark, f"{self.path(name)}/{name}.json", content)

    def rewritten_rows(self) -> dict[str, int]:
        """Return the number of rows this draft has written for each table."""

        def count_written_rows(name: str, entry: dict) -> int:
            previous_entry = self._published.get(name)
            if entry == previous_entry:
                return 0
            previous_versions = (
                self._versions(name, previous_entry).items()
                if previous_entry
                else set()
            )
            new_versions = self._versions(name, entry).items() - previous_versions
            return self.read(
                TableSpec(name), [partition for partition, _ in new_versions]
            ).count()

        tables = {
            name: entry for name, entry in self._entries.items() if "columns" in entry
        }
        counts = run_concurrently(
            self.spark, *(partial(count_written_rows, *item) for item in tables.items())
        )
        return dict(sorted(zip(tables, counts)))

    def commit(self) -> None:
        written = [
            name
            for name, entry in self._entries.items()
            if entry != self._published.get(name)
        ]
        if not written and self.facts == self._published_facts:
            return
        manifest = {"build": self.build, "facts": self.facts, "entries": self._entries}
        files.create_json(self.spark, self._listing_path(self.number), manifest)
        _log.info(
            "release %d of %s has new %s", self.number, self.folder, ", ".join(written)
        )
        views.update_views(self)
        for session, (folder, listener) in list(_LISTENERS.items()):
            if folder == files.qualify_path(self.spark, self.folder):
                listener(Release(session, self.folder))

    def _enter(self, table: TableSpec, entry: dict) -> None:
        if self._progress:
            files.create_json(self.spark, f"{self._progress}/{table.name}", entry)
        self._entries[table.name] = entry

    def _write_once(
        self, table: TableSpec, rows: DataFrame, sample_df: DataFrame, may_stay: bool
    ) -> None:
        """Write rows into ranges estimated from a sample, then split any oversized ranges."""
        entry = self._cut_by_trial(table, sample_df)
        if not entry["cuts"]:
            return self.write(table, rows)
        apply_layout = (
            _with_partition_columns
            if may_stay and _can_write_without_shuffle(entry, rows)
            else _repartition_by_layout
        )
        entry["version"] = self._save(table, entry, apply_layout(entry, rows))
        entry = self._recut(table, entry, entry["version"], fuse=False)
        self._enter(
            table,
            self._with_boxes(table, entry, self._versions(table.name, entry).keys()),
        )

    def _cut_by_trial(self, table: TableSpec, sample_df: DataFrame) -> dict:
        entry = _create_table_entry(table, sample_df)
        path = self._version_path(
            table.name,
            self._save(table, entry, _repartition_by_layout(entry, sample_df)),
        )
        scale = _TRIAL_SHRINKS / _TRIAL_FRACTION
        sizes = {
            name: round(size * scale) for name, size in self._sizes(entry, path).items()
        }
        entry["limit"] = ranges.size_limit(self.spark, sum(sizes.values()), table.share)
        entry["cuts"] = sorted(self._find_cuts(table, entry, path, sizes))
        files.remove_unpublished_folder(self.spark, path)
        return entry

    def _sizes(self, entry: dict, path: str) -> dict[str, int]:
        """Return the size in bytes of each partition in a version's directory."""
        partitions = files.list_partitions(self.spark, path, len(_layout(entry)))
        if len(partitions) <= _MAX_SEQUENTIAL_SIZE_LOOKUPS:
            return files.get_entry_sizes(self.spark, path, partitions)
        return files.partition_sizes(self.spark, path, _stored_partition(entry))

    def _rewrite(
        self,
        table: TableSpec,
        affected_partitions: set[str],
        changed_keys: Snapshot,
        rows: DataFrame,
    ) -> None:
        entry = self._entry(table.name)
        version = self._save(
            table,
            entry,
            *self._replaced(table, affected_partitions, changed_keys, rows),
        )
        written = self._written(table.name, entry, version)
        if unexpected_partitions := written.keys() - affected_partitions:
            raise ValueError(
                f"{table.name}: new rows lie in unlisted partitions {sorted(unexpected_partitions)}"
            )
        previous_versions = self._versions(table.name, entry)
        unchanged = {
            name: version
            for name, version in previous_versions.items()
            if name not in affected_partitions
        }
        entry = entry | {"partitions": unchanged | written}
        if table.order:
            empty_range_starts = set(
                map(ranges.start_of, affected_partitions - written.keys())
            )
            entry["cuts"] = [
                boundary
                for boundary in entry["cuts"]
                if boundary not in empty_range_starts
            ]
            entry = self._recut(table, entry, version) if written else entry
            entry = self._with_boxes(
                table, entry, entry["partitions"].keys() - unchanged
            )
        self._entries[table.name] = entry

    def _replaced(
        self,
        table: TableSpec,
        affected_partitions: set[str],
        changed_keys: Snapshot,
        rows: DataFrame,
    ) -> Iterator[DataFrame]:
        """Yield the partitions' updated contents. Only new rows and small files are shuffled."""

        def drop_changed_rows(existing_df: DataFrame) -> DataFrame:
            unchanged_df = drop_keys(
                table.with_key(existing_df), changed_keys.key_set(*table.key)
            )
            return unchanged_df.select(*(entry["columns"] | _layout(entry)))

        entry = self._entry(table.name)
        paths = self.paths(table, affected_partitions)
        if paths and entry.get("cuts"):
            existing_df = self._scan(table.name, entry, paths, "_metadata.file_size")
            is_large_file = F.col("file_size") >= int(
                entry["limit"] * _MIN_FILE_FRACTION
            )
            yield drop_changed_rows(existing_df.where(is_large_file))
            existing_df = existing_df.where(~is_large_file)
        else:
            existing_df = self._scan(table.name, entry, paths)
        new_df, retained_df = (
            df.selectExpr(*entry["columns"])
            for df in (rows, drop_changed_rows(existing_df))
        )
        yield _repartition_by_layout(entry, new_df.union(retained_df))

    def _cut_whole(self, table: TableSpec, entry: dict) -> dict:
        """Rewrite a new table into range partitions if the initial write exceeds the size limit."""
        path = self._version_path(table.name, entry["version"])
        size = files.get_size_bytes(self.spark, path)
        entry = entry | {"limit": ranges.size_limit(self.spark, size, table.share)}
        if size <= entry["limit"] or not files.list_names(self.spark, path):
            return entry
        if not (
            boundaries := self._find_cuts(table, entry, path, self._sizes(entry, path))
        ):
            return entry
        entry["cuts"] = sorted(boundaries)
        entry["version"] = self._save(
            table, entry, *self._into_ranges(table, entry, path)
        )
        files.remove_unpublished_folder(self.spark, path)
        return self._with_boxes(table, entry, self._versions(table.name, entry).keys())

    def _into_ranges(
        self, table: TableSpec, entry: dict, path: str
    ) -> Iterator[DataFrame]:
        """Assign a directory's rows to their new ranges, shuffling only files that span many."""
        rows = self._scan(
            table.name, entry, [path], "_metadata.file_name", "_metadata.file_size"
        )
        # A task uses the same file name in every partition, so its files are evaluated together.
        file_ranges = rows.select(
            "file_name", "file_size", F.expr(_layout(entry)[RANGE_COLUMN])
        ).distinct()
        bytes_per_range = F.sum_distinct("file_size") / F.count("*")
        size_checks = file_ranges.groupBy("file_name").agg(
            bytes_per_range >= entry["limit"] * _MIN_FILE_FRACTION
        )
        can_skip_shuffle = dict(size_checks.collect())
        for apply_layout, skip_shuffle in (
            (_with_partition_columns, True),
            (_repartition_by_layout, False),
        ):
            if file_names := [
                name
                for name in can_skip_shuffle
                if can_skip_shuffle[name] == skip_shuffle
            ]:
                selected_df = rows.where(one_of("file_name", file_names))
                yield apply_layout(entry, selected_df.drop("file_name", "file_size"))

    def _recut(
        self, table: TableSpec, entry: dict, version: str, fuse: bool = True
    ) -> dict:
        """Split a new version's oversized ranges and, with ``fuse``, merge its undersized ones."""
        path = self._version_path(table.name, version)
        limit = entry["limit"]
        if not entry["cuts"] and files.get_size_bytes(self.spark, path) <= limit:
            return entry
        sizes = self._sizes(entry, path)
        new_boundaries = self._find_cuts(table, entry, path, sizes)
        merge_groups = (
            ranges.find_mergeable_ranges(sizes, entry["cuts"], limit) if fuse else []
        )
        to_rewrite = {
            name for name, size in sizes.items() if new_boundaries and size > limit
        }.union(*merge_groups)
        if not to_rewrite:
            return entry
        dropped_boundaries = {
            ranges.start_of(name) for group in merge_groups for name in group[1:]
        }
        entry = entry | {
            "cuts": sorted(new_boundaries.union(entry["cuts"]) - dropped_boundaries)
        }
        rows = _repartition_by_layout(
            entry,
            self._scan(table.name, entry, [f"{path}/{name}" for name in to_rewrite]),
        )
        written = self._written(table.name, entry, self._save(table, entry, rows))
        previous_versions = self._versions(table.name, entry)
        unchanged = {
            name: version_id
            for name, version_id in previous_versions.items()
            if name not in to_rewrite
        }
        return entry | {"partitions": unchanged | written}

    def _find_cuts(
        self, table: TableSpec, entry: dict, path: str, sizes: dict[str, int]
    ) -> set[int]:
        if not (
            oversized := {
                name: size for name, size in sizes.items() if size > entry["limit"]
            }
        ):
            return set()
        rows = self._scan(table.name, entry, [f"{path}/{name}" for name in oversized])
        return ranges.find_split_boundaries(
            rows, table.order, oversized, entry["limit"]
        )

    def _with_boxes(
        self, table: TableSpec, entry: dict, new_partitions: Iterable[str]
    ) -> dict:
        """Add bounding boxes for a layer's new ranges. An unsplit layer needs none for pruning."""
        if not (table.order.by_place and entry["cuts"]):
            return entry | {"boxes": {}}
        versions = self._versions(table.name, entry)
        paths = [
            f"{self._version_path(table.name, versions[name])}/{name}"
            for name in sorted(new_partitions)
        ]
        rows = self._scan(table.name, entry, paths)
        bboxes = entry.get("boxes", {}) | ranges.compute_partition_bboxes(
            rows, _stored_partition(entry)
        )
        return entry | {
            "boxes": {name: bbox for name, bbox in bboxes.items() if name in versions}
        }

    def _save(self, table: TableSpec, entry: dict, *dfs: DataFrame) -> str:
        """Write a new version without shuffling. The rows must already have partition columns."""
        layout = _layout(entry)
        rows = reduce(DataFrame.unionByName, dfs)
        if table.sort_by:
            keyed_df = rows.selectExpr("*", f"{table.sort_by} AS sort_key")
            rows = keyed_df.sortWithinPartitions(*layout, "sort_key").drop("sort_key")
        version = self._new_version()
        options = _sorted_write_options(rows) if table.sort_by else {}
        writer = rows.write.partitionBy(*layout).options(**options)
        writer.parquet(self._version_path(table.name, version))
        return version

    def _new_version(self) -> str:
        return f"{self.number:010d}-{uuid4().hex[:12]}"


@contextmanager
def publish(
    spark: SparkSession, folder: str | None, resume_key: str | None = None
) -> Iterator[Draft]:
    """Write a release that replaces everything previously published in ``folder``.

    Without a ``folder``, a new one is created in the scratch directory. With a ``resume_key``,
    tables completed by an interrupted run with the same key are reused, so ``ensure`` skips them.
    """
    draft = Draft(spark, folder or new_scratch_path(spark, "output"), True, resume_key)
    yield draft
    draft.commit()


@contextmanager
def amend(spark: SparkSession, folder: str | None) -> Iterator[Draft]:
    """Write an incremental release that carries over unmodified tables."""
    draft = Draft(spark, folder or new_scratch_path(spark, "output"), False, None)
    yield draft
    draft.commit()


def set_release_listener(
    spark: SparkSession, folder: str, listener: Callable[[Release], None]
) -> None:
    """Set the session's only listener, called whenever this application publishes to ``folder``."""
    _LISTENERS[spark] = files.qualify_path(spark, folder), listener
