import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import models
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
    normalize_rows,
)
from trailweave.llm import queries
from trailweave.llm.kernels.bin_plan import BinPlan
from trailweave.llm.packing import assemble_sequences, chunk_documents, pack_pieces


def get_contiguous_loads(placements) -> list[int]:
    """Assert ``(sequence_id, offset, length)`` placements are contiguous and return sorted loads."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(reference, rows, capacity: int) -> list[tuple]:
    encodings = reference.encode_batch(
        [text for _, text in rows], add_special_tokens=False
    )
    return sorted(
        (
            doc_id,
            piece,
            start,
            len(piece_ids := ids[start : start + capacity]),
            piece_ids.tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, (np.array([*enc.ids, 1], "<u4") for enc in encodings)
        )
        for piece, start in enumerate(range(0, len(ids), capacity))
    )


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 40), st.data())
def test_histogram_plan_matches_per_item_packing(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 9), min_size=1)
    )
    items = [
        (length, rank) for length, count in histogram.items() for rank in range(count)
    ]
    lengths, ranks = np.array(items).T
    loads = get_contiguous_loads(
        zip(*BinPlan(histogram, capacity).locate(lengths, ranks), lengths)
    )
    assert loads == models.compute_best_fit_loads(lengths.tolist(), capacity)


def test_pairs_large_items_and_packs_small_items_by_best_fit():
    lengths = np.array([9, 7, 6, 5, 5, 3, 1])
    plan = BinPlan(Counter(lengths.tolist()), capacity=12)
    bins, offsets = plan.locate(lengths, np.array([0, 0, 0, 0, 1, 0, 0]))
    assert list(zip(bins, offsets)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 7),
        (2, 6),
        (0, 9),
        (2, 11),
    ]


def test_histogram_plan_scales_to_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 99) for length in range(1, 4097)}
    total_tokens = sum(length * count for length, count in histogram.items())
    assert 1 <= BinPlan(histogram, 4096).bin_count * 4096 / total_tokens < 1.0001


def test_edge_cases_round_trip_through_assembled_sequences(cramped, tokenizer, library):
    pieces_df = chunk_documents(
        documents(cramped, make_edge_case_documents()), tokenizer, capacity=300
    )
    packed_df = pack_pieces(pieces_df, capacity=300)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    rows = packed_df.collect()
    expected = expected_pieces(library, normalize_rows(make_edge_case_documents()), 300)
    assert sorted(row[:5] for row in rows) == expected
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :][: 4 * row.length] == row.token_ids
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_preserves_extra_columns_and_overwrites_existing_offsets(spark):
    df = spark.range(2).selectExpr("id AS doc_id", "0 AS piece", "9 AS offset")
    packed_df = pack_pieces(
        with_conflicting_columns(df).withColumn("length", df["doc_id"] + 2), 5
    )
    actual = packed_df.select("doc_id", "offset", "rank", "slice").collect()
    assert sorted(actual) == [(0, 3, "rank", "slice"), (1, 0, "rank", "slice")]


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), capacity=8
        )


def test_query_matches_reference_tokenization_and_packing(
    spark, sample, sample_rows, library
):
    rows = queries.packed_sequences(spark, sample).collect()
    pieces = expected_pieces(library, sample_rows, 4096)
    assert sorted(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == models.compute_best_fit_loads([row.length for row in rows], 4096)
    assert len(loads) <= sum(loads) / 4096 + 2
