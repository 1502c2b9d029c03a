import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import models
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.kernels import prefix_free
from trailweave.llm.repeats import find_repeats, remove_repeats


def get_trigger_positions(text: bytes, depth: int) -> list[int]:
    return prefix_free.find_triggers(text, np.array([0, len(text)]), depth)[1].tolist()


def parse(text: bytes, depth: int) -> list[dict]:
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    return [
        row
        for rows in prefix_free.parse_texts([batch], depth)
        for row in rows.to_pylist()
    ]


@settings(deadline=None)
@given(st.binary(min_size=250, max_size=600), st.sampled_from([2, 3, 9, 50, 200]))
def test_every_passage_contains_a_complete_trigger(text, depth):
    triggers = get_trigger_positions(text, depth)
    max_offset = depth - prefix_free.trigger_window_bytes(depth)
    for start in range(len(text) - depth + 1):
        assert any(start <= trigger <= start + max_offset for trigger in triggers)


@settings(deadline=None)
@given(st.text("ab\0", min_size=30, max_size=400), st.sampled_from([2, 5, 12, 30]))
def test_dictionary_and_parse_reproduce_suffix_order(text, depth):
    data = text.encode()
    excerpts = [
        data[row["start"] :][: row["width"] + depth - 1] for row in parse(data, depth)
    ]
    excerpts = [
        excerpt[: get_trigger_positions(excerpt, depth)[0] + depth]
        for excerpt in excerpts
    ]

    array = prefix_free.sort_suffixes(excerpts, depth)

    suffixes = [
        excerpts[idx][offset:][:depth] for idx, offset in zip(array.excerpt, array.skip)
    ]
    assert suffixes == sorted(suffixes)
    assert set(suffixes) == {
        data[pos : pos + depth] for pos in range(len(data) - depth + 1)
    }
    assert array.differs[1:].tolist() == [
        prev != curr for prev, curr in pairwise(suffixes)
    ]


def test_long_single_byte_run_parses_into_few_rows():
    rows = parse(b"z" * 600_000, 200)
    assert len(rows) < 20
    assert sum(row["width"] for row in rows) == 600_000 - 199


@pytest.mark.parametrize(
    ("size", "block", "digest_mask"),
    [(2, 1, -1), (13, 2, -1), (40, 1_000, -1), (21, 30, 1)],
)
def test_spliced_texts_match_brute_force(
    cramped, monkeypatch, size, block, digest_mask
):
    """A mask of 1 truncates every digest to a single bit, forcing hash collisions."""
    digests = prefix_free._digests
    monkeypatch.setattr(
        prefix_free, "_digests", lambda *args: digests(*args) & digest_mask
    )
    rng = random.Random(size)
    texts = ["".join(rng.choices("abcdé", k=300)) for _ in range(4)]
    for _ in range(60):
        suffixes = (text[rng.randrange(100) :] for text in rng.choices(texts, k=4))
        parts = (suffix[: rng.randint(1, 2 * size)] for suffix in suffixes)
        texts.append("".join(part + chr(rng.randrange(48, 122)) for part in parts))
    rows = list(enumerate([*texts, "x" * size, "y" * (size + 1)]))
    assert collect_sorted_tuples(
        find_repeats(documents(cramped, rows), size, block)
    ) == models.find_repeated_spans(rows, size)


def test_hash_collisions_are_not_reported_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        prefix_free, "_digests", lambda _, starts, __: np.zeros_like(starts)
    )
    rows = [(1, "abcdefgh"), (2, "ijklmnop"), (3, "abcdefgh")]
    one_doc_per_partition_df = documents(spark, rows).repartitionByRange(3, "doc_id")
    assert collect_sorted_tuples(
        find_repeats(one_doc_per_partition_df, 8)
    ) == models.find_repeated_spans(rows, 8)


def test_edge_cases_and_frequent_passage_match_brute_force(spark):
    passage = generate_text(0, 100).encode()[:196].decode(errors="ignore")
    passage_rows = [
        (100 + n, f"{generate_text(100 + n, 30)}{n}{passage}{n}{generate_text(-n, 30)}")
        for n in range(90)
    ]
    slab_boundary_text = (
        make_edge_case_documents()[-1][1]
        .encode()[65_300:65_900]
        .decode(errors="ignore")
    )
    split_passage_rows = [
        (7, generate_text(7, 30) + passage[:99]),
        (8, passage[99:] + "1" + generate_text(-1, 30)),
    ]
    rows = [
        *make_edge_case_documents(),
        (6, slab_boundary_text),
        *split_passage_rows,
        *passage_rows,
    ]
    repeats_df = find_repeats(documents(spark, rows), block_excerpts=8)
    assert collect_sorted_tuples(repeats_df) == models.find_repeated_spans(
        normalize_rows(rows), 200
    )


def test_removal_respects_utf8_boundaries_and_drops_only_emptied_documents(spark):
    rows = [(1, "1é-passage-à1"), (2, "2©-passage-á2"), (3, "-passage-")]
    rows += [(4, None), (5, ""), (6, "é")]
    df = documents(spark, rows)
    cleaned_df = remove_repeats(df, min_bytes=8)
    assert cleaned_df.dtypes == df.dtypes
    assert [row[:2] for row in collect_sorted_tuples(cleaned_df)] == [
        (1, "11"),
        (2, "22"),
        *rows[3:],
    ]


def test_query_matches_brute_force(spark, sample, sample_rows):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in models.find_repeated_spans(
            sample_rows, 200
        )
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, sample)) == expected
