"""File-level WARC tasks: renaming archives and reading them in byte ranges.

A record boundary is an offset at which a sequential read from the start of the file finds a record.
A task that starts mid-file can only guess its first boundary, since a payload may embed complete
records. Reading from a true boundary always reaches the true first boundary of the next range,
which confirms or corrects that range's guess.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from trailweave.llm.kernels.batches import Batches, iter_rows, to_batches
from trailweave.llm.kernels.warc_records import (
    ENTRY_SCHEMA,
    ArchiveBuffer,
    Entry,
    recover_entries,
)

# A range is read from ``start`` to ``end``, the first record boundary at or after ``stop``.
RANGE_SCHEMA = pa.schema(
    {"path": pa.string()}
    | dict.fromkeys(["size", "start", "stop", "end"], pa.int64())
    | {"ends_in_gap": pa.bool_()}
)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def get_archive_name(part_path: str) -> str:
    return f"{part_path.removesuffix('.txt')}.warc.gz"


def name_archives(batches: Batches) -> Batches:
    """Rename each ``path`` to its archive name, unless an earlier task attempt already did."""
    for batch in batches:
        for filesystem, path in map(locate, batch["path"].to_pylist()):
            if filesystem.get_file_info(path).is_file:
                filesystem.move(path, get_archive_name(path))
        yield batch


def find_borders(batches: Batches, may_guess: bool) -> Batches:
    """Fill in missing ``end`` offsets in ``RANGE_SCHEMA`` rows.

    With ``may_guess``, also advance a nonzero ``start`` to the first candidate record boundary.
    """

    def resolve_range(
        path: str, size: int, start: int, stop: int, *end_fields
    ) -> tuple:
        if end_fields[0] is not None:
            return path, size, start, stop, *end_fields
        if may_guess and start:
            start, _ = _find_first_boundary(path, size, start, start)
        return path, size, start, stop, *_find_first_boundary(path, size, start, stop)

    return to_batches((resolve_range(*row) for row in iter_rows(batches)), RANGE_SCHEMA)


def read_ranges(batches: Batches) -> Batches:
    """Read ``path, size, start, end, follows_gap`` byte ranges into ``ENTRY_SCHEMA`` batches."""

    def read_range(
        path: str, size: int, start: int, end: int, follows_gap: bool
    ) -> Iterator[tuple]:
        with _open_entries(path, size, start, follows_gap) as entries:
            for entry in entries:
                if entry.offset >= end:
                    break
                yield path, *entry

    return to_batches(
        (entry for row in iter_rows(batches) for entry in read_range(*row)),
        ENTRY_SCHEMA,
    )


def read_files(batches: Batches) -> Batches:
    """Parse ``path, content`` rows into ``ENTRY_SCHEMA`` batches."""
    rows = (
        (path, *entry)
        for path, content in iter_rows(batches)
        for entry in recover_entries(content)
    )
    return to_batches(rows, ENTRY_SCHEMA)


def _find_first_boundary(
    path: str, size: int, start: int, min_offset: int
) -> tuple[int, bool]:
    """Scan from ``start`` for the first record at or after ``min_offset``.

    Returns its offset and whether it follows a gap, or ``(size, False)`` if there is none.
    """
    if min_offset >= size:
        return size, False
    with _open_entries(path, size, start, False) as entries:
        previous_offset = None
        for entry in entries:
            # Records in a gzip member share its offset, so only the first can be a boundary.
            if (
                entry.offset >= min_offset
                and entry.offset != previous_offset
                and not entry.problem
            ):
                return entry.offset, entry.follows_gap
            previous_offset = entry.offset
    return size, False


@contextmanager
def _open_entries(
    uri: str, size: int, start: int, follows_gap: bool
) -> Iterator[Iterator[Entry]]:
    filesystem, path = locate(uri)
    with filesystem.open_input_file(path) as file:
        file.seek(start)
        entries = recover_entries(
            ArchiveBuffer(size=size - start, read=file.read), follows_gap
        )
        yield (entry._replace(offset=start + entry.offset) for entry in entries)
