"""Write web pages to WARC files and read them back, recovering from corrupt records."""

import logging
import math
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trailweave.functions.sql import aliased_columns
from trailweave.llm.corpus import map_batches, repartition_for_compute
from trailweave.llm.kernels import warc_files
from trailweave.llm.kernels.warc_files import RANGE_SCHEMA
from trailweave.llm.kernels.warc_records import (
    ENTRY_SCHEMA,
    LAST_BYTE,
    MEMBER_SCHEMA,
    compose_members,
)
from trailweave.llm.skew import salted_lookup
from trailweave.sources import files
from trailweave.sources.scratch import snapshot_to_parquet

_log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 * 1024 * 1024
RANGE_BYTES = 64 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new directory of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest id is written as a
    response and the others as revisit records. A null ``html`` becomes an empty payload, a missing
    URL becomes ``about:blank``, and characters not allowed in a header are percent-encoded.
    Duplicate rows are all written, and rows with a null id are dropped. Each file covers about
    ``archive_bytes`` of payload, with one gzip member per record.
    """
    spark = pages.sparkSession
    pages = pages.where("page_id IS NOT NULL").selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    digest_expr = "sha2(payload, 256)"
    digests = snapshot_to_parquet(
        pages.selectExpr(
            "page_id", f"{digest_expr} AS digest", "octet_length(payload) AS size"
        ),
        mean_size="greatest(avg(size), 1)",
    )
    revisits = snapshot_to_parquet(
        _find_revisits(digests.frame.where(f"size >= {min_revisit_bytes}"))
    )
    joined = pages.join(
        revisits.keys("page_id", "digest", "original"), "page_id", "left"
    )
    original_expr = f"IF(digest = {digest_expr}, original, NULL) AS original"
    records = joined.selectExpr("page_id", "url", "payload", original_expr)
    warc_date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    members = map_batches(
        records, compose_members, MEMBER_SCHEMA, warc_date
    ).selectExpr("string(member)")

    # The text writer copies bytes unchanged, works on any file system, and discards the output of
    # failed tasks. Its line separator supplies the final byte of each gzip member.
    records_per_file = math.ceil(archive_bytes / digests.measures["mean_size"])
    members.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep=LAST_BYTE
    )
    if _is_readable_by_arrow(output_files := spark.read.load(output_dir, "binaryFile")):
        output_files.select("path").mapInArrow(
            warc_files.name_archives, "path string"
        ).count()
        return
    for name in files.list_names(spark, output_dir):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{warc_files.get_archive_name(name)}",
        )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read plain or gzipped WARC files into one row per valid record or corrupt byte range (gap).

    All rows have a ``path``, ``offset`` and ``length``. Records add ``record_type, record_id,
    refers_to, page_id, url, date, payload``; a revisit's payload is null. Gaps have a ``problem``
    instead: a failed gzip stream, header, length or digest check. The reader then resumes at the
    next valid gzip member or version line and flags that entry with ``follows_gap``.

    Large files are split across tasks in ranges of ``range_bytes``, which never changes the result.
    On a file system that only Hadoop can open, each file is read by a single task and must fit in
    its memory.
    """
    archives = spark.read.load(path, "binaryFile")
    if not _is_readable_by_arrow(archives):
        return map_batches(
            archives.select("path", "content"), warc_files.read_files, ENTRY_SCHEMA
        )
    file_sizes = archives.selectExpr("path", "length AS size")
    ranges = file_sizes.selectExpr(
        "*", "0L AS start", "size AS end", "false AS follows_gap"
    )
    if not (large_files := file_sizes.where(f"size > {range_bytes}")).isEmpty():
        ranges = ranges.where(f"size <= {range_bytes}").union(
            _split_at_record_boundaries(large_files, range_bytes)
        )
    return map_batches(ranges, warc_files.read_ranges, ENTRY_SCHEMA)


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return ``path, offset, length, problem`` for the byte ranges that yielded no valid record."""
    return entries.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def index_pages(entries: DataFrame) -> DataFrame:
    """Build an index of the response and revisit records.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``. Size and SHA-256 are
    computed from the payload that was read. A revisit takes them from its response, whose page id
    is in ``refers_to``. All three are null if that response is missing.
    """
    metadata = snapshot_to_parquet(
        entries.selectExpr(
            "page_id",
            "record_type",
            "IF(record_type = 'revisit', refers_to, record_id) AS holder",
            "bigint(octet_length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "xxhash64(path, offset) AS place",
            "IF(problem IS NOT NULL, length, NULL) AS gap",
        ),
        gaps="count(gap)",
        lost="sum(gap)",
    )
    if metadata.measures["gaps"]:
        _log.warning("quarantined %(lost)d bytes in %(gaps)d gaps", metadata.measures)
    records = metadata.frame.where("record_type IN ('response', 'revisit')")
    responses = (
        records.where("record_type = 'response'")
        .groupBy("holder")
        .agg(
            *aliased_columns(
                response="min(struct(page_id, payload_bytes, payload_digest))"
            )
        )
    )
    return salted_lookup(records, responses, "holder", identity="place").selectExpr(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "IF(record_type = 'revisit', response.page_id, NULL) AS refers_to",
    )


def _is_readable_by_arrow(archives: DataFrame) -> bool:
    """Check whether Arrow can access the files. Spark's readers cannot split or rename gzip files."""
    if not (first_file := archives.select("path").first()):
        return False
    try:
        filesystem, path = warc_files.locate(first_file.path)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError) as error:
        _log.warning("archives are handled whole, through Hadoop: %s", error)
        return False


def _split_at_record_boundaries(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Split files into contiguous byte ranges. Misdetected boundaries require another pass."""
    ranges = archives.selectExpr(
        "*", f"explode(sequence(0, size - 1, {range_bytes})) AS start"
    )
    ranges = ranges.selectExpr(
        "*",
        f"start + {range_bytes} AS stop",
        "bigint(NULL) AS end",
        "false AS ends_in_gap",
    )
    file_window = "PARTITION BY path ORDER BY stop"
    preceding_window = f"{file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    for iteration in count():
        repartitioned = repartition_for_compute(ranges, "path", "stop")
        boundaries = map_batches(
            repartitioned, warc_files.find_borders, RANGE_SCHEMA, iteration == 0
        )
        checked = snapshot_to_parquet(
            boundaries.selectExpr(
                "*",
                f"lag(end, 1, 0) OVER ({file_window}) AS border",
                f"last(IF(start < end, ends_in_gap, NULL), true) OVER ({preceding_window}) AS follows_gap",
            ),
            wrong="count_if(start != border)",
        )
        if not checked.measures["wrong"]:
            break
        ranges = checked.frame.selectExpr(
            "path",
            "size",
            "border",
            "stop",
            "IF(start = border, end, NULL)",
            "ends_in_gap",
        )
    non_empty_ranges = repartition_for_compute(
        checked.frame.where("start < end"), "path", "stop"
    )
    return non_empty_ranges.selectExpr(
        "path", "size", "start", "end", "coalesce(follows_gap, false)"
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return ``page_id, digest, original`` for duplicate payloads, with at most one row per id."""
    originals = (
        digests.groupBy("digest")
        .agg(*aliased_columns(original="min(page_id)", last="max(page_id)"))
        .where("original < last")
    )
    return (
        salted_lookup(digests, originals, "digest", identity="page_id")
        .where("original < page_id")
        .groupBy("page_id")
        .agg(*aliased_columns(first="min(struct(digest, original))"))
        .select("page_id", "first.*")
    )
