"""Tests for benchmark decontamination, using synthetic documents and benchmark items."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from trailweave.llm.kernels import ngrams

TEXTS = st.lists(st.text("aAbé1 .\n", max_size=60), max_size=6)


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str, items, ngram_size: int
) -> tuple[int, int, list[str]]:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(ngram_size, len(item_words))
        item_ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in item_ngrams:
                matched_positions.update(range(i, i + n))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("is_weak", [False, True])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS, items=TEXTS, size=st.integers(1, 4))
def test_matches_brute_force_with_small_chunks_and_hash_collisions(
    is_weak, texts, items, size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngrams, "CHUNK_BYTES", 16)
        if is_weak:
            patch.setattr(ngrams, "_MULTIPLIER", np.uint64(0))
        ids = pa.array(map(str, range(len(items))), pa.string())
        ngram_set = ngrams.NgramSet.of(ids, map(str.encode, items), size)
        actual = ngrams.scan_texts(
            pa.array(texts, pa.binary()), pa.nulls(len(texts)), ngram_set, False
        )
    expected = [
        brute_force_contamination(text, enumerate(items), size) for text in texts
    ]
    assert [tuple(row.values())[:3] for row in actual.to_pylist()] == expected


@pytest.mark.parametrize("set_bytes", [10**8, 1_200])
def test_edge_cases_match_brute_force_with_one_or_more_ngram_sets(cramped, set_bytes):
    question = generate_text(50, 25)
    shared_text = generate_text(51, 12)
    items = [
        (9, question),
        (9, question),
        (10, f"{shared_text} A"),
        (2, f"B {shared_text}"),
        (3, "ONE!"),
    ]
    items += [
        (None, "中文 and"),
        (4, None),
        (5, "?!"),
        (6, generate_text(5, 30_000)[-200:]),
    ]
    rows = [
        *make_edge_case_documents(),
        (7, f"Quiz: {question.upper()} {shared_text}"),
        (8, question[:30]),
    ]
    docs_df = documents(cramped, rows)
    actual_df = find_contamination(
        docs_df, benchmark(cramped, items), set_bytes=set_bytes
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10))
        for doc_id, text in normalize_rows(rows)
    ]
    assert collect_sorted_tuples(actual_df.drop("spans")) == sorted(expected)


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "what is two plus two")])
    rows = [(1, "Café: What is TWO, plus two? Four."), (2, "two plus two.")]
    rows += [(3, "is two"), (4, None)]
    docs_df = documents(spark, rows)

    contamination_df = find_contamination(docs_df, benchmark_df, words=3)
    assert collect_sorted_tuples(contamination_df.where("doc_id = 1")) == [
        (1, 7, 5, ["1"], [(7, 28)])
    ]
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, words=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert [row[:2] for row in collect_sorted_tuples(cleaned_df)] == [
        (1, "Café: ? Four."),
        *rows[2:],
    ]
    for threshold, expected_ids in [(0, [3, 4]), (0.75, [1, 3, 4])]:
        assert [
            row[0]
            for row in collect_sorted_tuples(
                drop_contaminated(docs_df, benchmark_df, threshold, words=3)
            )
        ] == expected_ids


def test_scans_documents_once_without_shuffle(spark, sample, capsys):
    input_dfs = (
        queries.read_table(spark, sample, name) for name in ("documents", "benchmark")
    )
    remove_contaminated_spans(*input_dfs).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = benchmark(spark, [(1, "a b")])
    assert collect_sorted_tuples(find_contamination(docs_df, benchmark(spark, []))) == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    actual_df = queries.benchmark_contamination(spark, sample)
    assert_matches_sql(
        actual_df, queries.BENCHMARK_CONTAMINATION_SQL, sample, "documents", "benchmark"
    )
    assert not actual_df.where("contaminated").isEmpty()
