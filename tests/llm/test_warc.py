"""WARC tests using synthetic pages and URLs and deliberately corrupted archives."""

import base64
import gzip
import random
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1, sha256
from itertools import accumulate
from pathlib import Path

import duckdb
import pytest
from pyarrow.fs import FileSystem

from tests.llm.corpora import (
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trailweave.llm import queries, warc
from trailweave.llm.kernels.warc_records import build_record, recover_entries
from trailweave.llm.warc import (
    index_pages,
    get_quarantined_gaps,
    read_archives,
    write_archives,
)

DATE = "2024-03-04T12:00:00Z"
PAYLOADS = [generate_text(seed, 30).encode() for seed in range(6)]
RECORDS = [
    build_record(n, "http://a.example/", body, None, DATE)
    for n, body in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(record) for record in RECORDS]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df)


def summarize_archive(archive: bytes) -> list:
    return [entry.problem or entry.page_id for entry in recover_entries(archive)]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise \x1f\x8b\x08 WARC/1.1\r\n more noise", "no valid header"),
        (GZIP_MEMBERS[1][:-5] + b"XXXXX", "corrupt gzip member"),
        (RECORDS[1][:25], "truncated header"),
        (RECORDS[1][:-20], "wrong content length"),
        (RECORDS[1].replace(b"WARC-Date", b"WARC-Data"), "no warc-date"),
        (RECORDS[1].replace(PAYLOADS[1], PAYLOADS[1].swapcase()), "wrong block digest"),
    ],
)
def test_reports_gap_and_recovers_later_records(damaged, problem):
    archive = GZIP_MEMBERS[0] + damaged + RECORDS[2] + GZIP_MEMBERS[3]
    assert summarize_archive(archive) == [0, problem, 2, 3]
    assert list(recover_entries(archive))[1][:2] == (len(GZIP_MEMBERS[0]), len(damaged))


@pytest.mark.parametrize("units", [RECORDS, GZIP_MEMBERS], ids=["plain", "gzip"])
def test_random_corruption_loses_only_affected_records(units):
    original, rng = b"".join(units), random.Random(0)
    offsets = list(accumulate(map(len, units), initial=0))
    for _ in range(1_000):
        start = rng.randrange(len(original))
        stop = start + rng.choice([0, 1, 40, 700])
        archive = (
            original[:start] + rng.randbytes(rng.choice([0, 1, 40])) + original[stop:]
        )

        entries = list(recover_entries(archive))

        spans = zip(PAYLOADS, offsets, offsets[1:])
        intact = {
            payload for payload, begin, end in spans if end <= start or begin >= stop
        }
        recovered = {entry.payload for entry in entries if not entry.problem}
        assert intact <= recovered
        assert all(payload.endswith(tuple(PAYLOADS)) for payload in recovered)
        end_offsets = list(accumulate(entry.length for entry in entries))
        assert [entry.offset for entry in entries] + [len(archive)] == [0, *end_offsets]


def test_recovers_records_from_multi_record_gzip_member():
    archive = gzip.compress(RECORDS[0] + b"noise" + RECORDS[1]) + GZIP_MEMBERS[2][:50]
    inner_gap = f"no valid header (5 inflated bytes at {len(RECORDS[0])})"
    assert summarize_archive(archive) == [0, inner_gap, 1, "truncated gzip member"]


def test_record_embedded_in_payload_is_not_parsed():
    assert summarize_archive(
        build_record(9, None, RECORDS[0] + GZIP_MEMBERS[1], None, DATE)
    ) == [9]


def test_record_embedded_in_corrupt_record_is_flagged():
    corrupt_record = build_record(9, None, RECORDS[1], None, DATE)[3:]
    entries = recover_entries(RECORDS[0] + corrupt_record + RECORDS[2] + RECORDS[3])
    flags = {entry.page_id: entry.follows_gap for entry in entries if not entry.problem}
    assert flags == {0: False, 1: True, 2: True, 3: False}


@pytest.mark.parametrize("range_bytes", [700, 9_000])
def test_split_read_of_corrupt_archive_matches_sequential_read(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    wrapper = build_record(
        9, None, b"".join(RECORDS[:2] + GZIP_MEMBERS[:2]), None, DATE
    )
    units = [
        *RECORDS,
        *GZIP_MEMBERS,
        wrapper,
        wrapper,
        gzip.compress(b"x" + b"".join(RECORDS)),
    ]
    units += [
        rng.randbytes(1_500),
        wrapper[9:],
        RECORDS[0][:-30],
        GZIP_MEMBERS[0][:-30],
    ]
    archive = b"".join(rng.choices(units, k=150))
    (tmp_path / "100% damaged #1.warc.gz").write_bytes(archive)

    entries_df = read_archives(spark, str(tmp_path), range_bytes)

    rows = entries_df.drop("path").selectExpr("*", "spark_partition_id()").collect()
    assert Counter(row[:-1] for row in rows) == Counter(recover_entries(archive))
    assert len({row[-1] for row in rows}) > 3


def test_hadoop_only_filesystem_falls_back_to_whole_files(spark, output, monkeypatch):
    monkeypatch.setattr(
        warc.warc_files, "locate", lambda _: FileSystem.from_uri("made-up://a/b")
    )
    write_archives(pages(spark, [(1, "u", "x")]), output)
    [entry] = read_archives(spark, output, range_bytes=9).collect()
    assert entry.path.endswith(".warc.gz") and entry.payload == b"x"


def test_parses_legacy_record_with_folded_headers_and_base32_digest():
    digest = base64.b32encode(sha1(b"hello").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: 2001\r\n"
        b"WARC-Target-URI: <http://b.example/>\r\nWARC-Payload-Digest: sha1:%s\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    ) % digest
    [entry] = recover_entries(record)
    assert (entry.record_id, entry.url, entry.payload) == (
        "<urn:x>",
        "http://b.example/",
        b"hello",
    )
    assert summarize_archive(record.replace(b"hello", b"jello")) == [
        "wrong payload digest"
    ]


def test_edge_case_pages_round_trip(spark, output):
    small = "x" * 99
    large = "é" * 50
    huge = "y" * (1 << 24)
    rows = [(1, None, None), (2, "", ""), (3, "u", small), (4, "u", small)]
    rows += [(9, "a b\r\nc: d", huge)]
    rows += [
        (7, "u", large),
        (5, "u", large),
        (5, "u", large),
        (6, "u", large),
        (None, "u", large),
    ]
    write_archives(pages(spark, rows), output, datetime(2024, 3, 4, 12, tzinfo=UTC))
    entries_df = read_archives(spark, output)

    assert collect_sorted_tuples(index_pages(entries_df)) == [
        (page_id, len(payload), sha256(payload).hexdigest())
        + (("revisit", 5) if page_id in (6, 7) else ("response", None))
        for page_id, payload in sorted(
            (row[0], (row[2] or "").encode()) for row in rows[:-1]
        )
    ]
    headers_df = entries_df.where("page_id IN (1, 9) OR problem IS NOT NULL").select(
        "url", "date"
    )
    assert collect_sorted_tuples(headers_df) == [
        ("a%20b%0D%0Ac:%20d", DATE),
        ("about:blank", DATE),
    ]
    content = b"".join(
        gzip.decompress(f.read_bytes()) for f in Path(output).glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 9 and content.count(large.encode()) == 2


def test_revisit_of_missing_response_has_no_payload(spark, tmp_path, caplog):
    revisit = build_record(8, None, PAYLOADS[0], 0, DATE)
    (tmp_path / "damaged.warc").write_bytes(RECORDS[0][7:] + revisit)
    entries_df = read_archives(spark, str(tmp_path))

    assert collect_sorted_tuples(index_pages(entries_df)) == [
        (8, None, None, "revisit", None)
    ]
    [gap] = get_quarantined_gaps(entries_df).collect()
    assert gap.path.endswith("damaged.warc") and gap[1:3] == (0, len(RECORDS[0]) - 7)
    assert f"quarantined {gap.length} bytes in 1 gaps" in caplog.text


def test_empty_input_returns_no_rows(spark, output):
    write_archives(pages(spark, []), output)
    assert index_pages(read_archives(spark, output)).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL)
        actual_df = queries.archived_pages(spark, sample)
        assert actual_df.columns == expected.columns
        assert collect_sorted_tuples(actual_df) == sorted(expected.fetchall())
