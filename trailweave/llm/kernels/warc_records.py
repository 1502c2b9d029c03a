"""Serialize WARC 1.1 records and parse them from possibly corrupt archives."""

import base64
import gzip
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa

from trailweave.llm.kernels.batches import Batches, iter_rows, to_batches

# Every compressed record ends with this byte, the most significant byte of gzip's length field.
LAST_BYTE = "\0"
PLACEHOLDER_URL = "about:blank"

MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "follows_gap": pa.bool_(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = rb"WARC/1\.[01]\r\n"
_RESYNC_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE)
_FIELD_PATTERN = re.compile(rb"([\w.-]+):([^\r\n]*(?:\r\n[ \t][^\r\n]*)*)\r\n")
_HEADER_PATTERN = re.compile(
    _VERSION_LINE + b"(?:" + _FIELD_PATTERN.pattern + rb")++\r\n"
)
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_READ_BYTES = 1 << 14
# Upper bound on the size of a record header.
_MAX_HEADER_BYTES = 1 << 22


class CorruptRecordError(ValueError):
    """Raised when bytes cannot be parsed as a valid record."""


class Entry(NamedTuple):
    """An archive byte range: a record, or an unreadable gap whose first error is ``problem``."""

    offset: int
    length: int
    problem: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    page_id: int | None = None
    url: str | None = None
    date: str | None = None
    payload: bytes | None = None
    follows_gap: bool = False


class ArchiveBuffer(bytearray):
    """A buffer of archive bytes that is filled lazily as the parser requests more."""

    def __init__(
        self, initial_bytes: bytes = b"", size: int = 0, read: Callable | None = None
    ):
        super().__init__(initial_bytes)
        self.size = max(size, len(initial_bytes))
        self._read = read

    def reach(self, end: int) -> bool:
        """Fill the buffer up to ``end`` or EOF, and return whether ``end`` bytes are available."""
        if (missing := min(end, self.size) - len(self)) > 0:
            self.extend(self._read(max(missing, _MAX_HEADER_BYTES)))
        return end <= len(self)


def compose_members(batches: Batches, date: str) -> Batches:
    """Serialize ``page_id, url, payload, original`` rows as gzip members, minus ``LAST_BYTE``."""
    members = (_compress(build_record(*page, date)) for page in iter_rows(batches))
    return to_batches(((member[:-1],) for member in members), MEMBER_SCHEMA)


def build_record(
    page_id: int, url: str | None, payload: bytes, original_id: int | None, date: str
) -> bytes:
    """Build a response record, or a revisit with no payload for a duplicate of ``original_id``."""
    digest = hashlib.sha256(payload).hexdigest()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        payload if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_id, digest),
        }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def recover_entries(
    archive: bytes | ArchiveBuffer, follows_gap: bool = False
) -> Iterator[Entry]:
    """Yield all valid records and the gaps between them, in file order.

    After a validation failure, parsing resumes at the next gzip member or version line that starts
    a valid record. That record is flagged with ``follows_gap``, since it may just be embedded in
    the corrupt record's payload. Records in the same gzip member share its byte range.
    """
    buffer = archive if isinstance(archive, ArchiveBuffer) else ArchiveBuffer(archive)
    for entry in _merge_gaps(_scan_entries(buffer, may_inflate=True)):
        yield entry._replace(follows_gap=True) if follows_gap else entry
        follows_gap = entry.problem is not None


def _scan_entries(buffer: ArchiveBuffer, may_inflate: bool) -> Iterator[Entry]:
    offset = 0
    while buffer.reach(offset + 1):
        buffer.reach(offset + _MAX_HEADER_BYTES)
        try:
            if may_inflate and buffer.startswith(_GZIP_MAGIC, offset):
                content, end = _decompress_member(buffer, offset)
                member_entries = _merge_gaps(
                    _scan_entries(ArchiveBuffer(content), may_inflate=False)
                )
                yield from (
                    _with_member_range(entry, offset, end) for entry in member_entries
                )
            else:
                record = _parse_record(buffer, offset)
                end = offset + record.length
                yield record
        except CorruptRecordError as error:
            end = _find_resync_offset(buffer, offset + 1)
            yield Entry(offset, end - offset, str(error))
        offset = end


def _find_resync_offset(buffer: ArchiveBuffer, offset: int) -> int:
    while not (match := _RESYNC_PATTERN.search(buffer, offset)):
        offset = max(offset, len(buffer) - len(_VERSION_LINE))
        if not buffer.reach(len(buffer) + 1):
            return len(buffer)
    return match.start()


def _merge_gaps(entries: Iterable[Entry]) -> Iterator[Entry]:
    gap = None
    for entry in entries:
        if gap and entry.problem and entry.offset == gap.offset + gap.length:
            gap = gap._replace(length=gap.length + entry.length)
            continue
        if gap:
            yield gap
        gap = entry if entry.problem else None
        if not gap:
            yield entry
    if gap:
        yield gap


def _with_member_range(entry: Entry, start: int, end: int) -> Entry:
    problem = (
        entry.problem
        and f"{entry.problem} ({entry.length} inflated bytes at {entry.offset})"
    )
    return entry._replace(offset=start, length=end - start, problem=problem)


def _decompress_member(buffer: ArchiveBuffer, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    parts = []
    while not decompressor.eof:
        buffer.reach(offset + _READ_BYTES)
        if not (chunk := buffer[offset : offset + _READ_BYTES]):
            raise CorruptRecordError("truncated gzip member")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        offset += len(chunk)
    return b"".join(parts), offset - len(decompressor.unused_data)


def _parse_record(buffer: ArchiveBuffer, offset: int) -> Entry:
    if not (
        header := _HEADER_PATTERN.match(buffer, offset, offset + _MAX_HEADER_BYTES)
    ):
        raise CorruptRecordError("no valid header")
    # A header truncated mid-line would otherwise be merged with the next record's header.
    if (
        _RESYNC_PATTERN.search(buffer, offset + 1, header.end())
        and header[0].lower().count(b"\nwarc-type:") > 1
    ):
        raise CorruptRecordError("truncated header")
    fields = {
        name.decode().lower(): b" ".join(value.split()).decode(errors="replace")
        for name, value in _FIELD_PATTERN.findall(header[0])
    }
    if missing := [name for name in _REQUIRED_FIELDS if name not in fields]:
        raise CorruptRecordError(f"no {missing[0]}")
    size = _parse_int(fields["content-length"])
    end = (
        math.inf if size is None or size < 0 else header.end() + size + len(_BLANK_LINE)
    )
    if not (
        end <= buffer.size
        and buffer.reach(end)
        and buffer.endswith(_BLANK_LINE, 0, end)
    ):
        raise CorruptRecordError("wrong content length")

    block = payload = bytes(buffer[header.end() : header.end() + size])
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    is_revisit = fields["warc-type"] == "revisit"
    if not _verify_digest(block, fields.get("warc-block-digest", "")):
        raise CorruptRecordError("wrong block digest")
    skip_payload_check = (
        "warc-block-digest" in fields or "warc-truncated" in fields or is_revisit
    )
    if not (
        skip_payload_check
        or _verify_digest(payload, fields.get("warc-payload-digest", ""))
    ):
        raise CorruptRecordError("wrong payload digest")
    return Entry(
        offset=offset,
        length=end - offset,
        record_type=fields["warc-type"],
        record_id=fields["warc-record-id"],
        refers_to=fields.get("warc-refers-to"),
        page_id=_parse_int(fields.get("warc-page-id", "")),
        url=fields.get("warc-target-uri", "").strip("<>") or None,
        date=fields["warc-date"],
        payload=None if is_revisit else payload,
    )


def _verify_digest(content: bytes, digest_field: str) -> bool:
    """Check content against a hex or base32 digest. Missing digests and unknown algorithms pass."""
    algorithm, _, expected = digest_field.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    if expected == digest.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")


def _parse_int(text: str) -> int | None:
    is_valid = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_valid else None


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _make_record_id(page_id: int, payload_digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _compress(record: bytes) -> bytes:
    """Gzip a record. At 16 MiB or more, append an empty member so it ends with ``LAST_BYTE``."""
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return (
        member
        if member.endswith(LAST_BYTE.encode())
        else member + gzip.compress(b"", mtime=0)
    )
