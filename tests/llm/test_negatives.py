"""Tests for hard negative mining, using random or hand-written vectors."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpora import (
    assert_matches_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from trailweave.llm import queries
from trailweave.llm.kernels.sign_codes import MAX_SCORE, Codes, AnchorProbe
from trailweave.llm.negatives import mine_hard_negatives


def embeddings(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, class int"
    )
    return (
        with_conflicting_columns(df).drop("label").withColumnRenamed("class", "label")
    )


def brute_force_negatives(
    rows, is_anchor, num_positives=5, num_negatives=5, band_pct=(80, 100)
):
    valid_rows = {
        vec_id: (
            [max(-(2**63), min(math.floor(256 * x), MAX_SCORE)) for x in vector],
            label,
        )
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor_id in filter(is_anchor, valid_rows):
        anchor, anchor_label = valid_rows[anchor_id]
        ranked = sorted(
            (
                -max(-MAX_SCORE, min(math.sumprod(anchor, vector), MAX_SCORE)),
                vec_id,
                label,
            )
            for vec_id, (vector, label) in valid_rows.items()
            if vec_id != anchor_id and len(vector) == len(anchor)
        )
        positives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label == anchor_label
        ]
        negatives = [
            (vec_id, -cost) for cost, vec_id, label in ranked if label != anchor_label
        ]
        for pos_id, pos_score in positives[:num_positives]:
            hard_negatives = [
                neg
                for neg in negatives
                if band_pct[0] * pos_score <= 100 * neg[1] <= band_pct[1] * pos_score
            ]
            results += [
                (anchor_id, pos_id, rank, vec_id, pos_score, score)
                for rank, (vec_id, score) in enumerate(
                    hard_negatives[:num_negatives], 1
                )
            ]
    return sorted(results)


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.just(6), st.integers(0, 130)),
        elements=st.integers(-999, 999),
    ),
    st.integers(1, 4),
)
def test_interval_always_contains_exact_score(vectors, num_codes):
    lower, upper = AnchorProbe(vectors, num_codes, seed=1).intervals(
        Codes.of(vectors, num_codes, seed=1)
    )
    scores = vectors @ vectors.T
    assert (lower <= scores).all() and (scores <= upper).all()


def test_intervals_prune_most_unrelated_rows():
    vectors = np.floor(
        32 * np.random.default_rng(0).standard_normal((4_000, 64))
    ).astype(np.int64)
    _, upper = AnchorProbe(vectors[:20], 3, seed=0).intervals(
        Codes.of(vectors[20:], 3, seed=0)
    )
    fifth_best = np.sort(vectors[:20] @ vectors[20:].T)[:, -5:-4]
    assert (upper >= fifth_best).mean() < 0.25


@pytest.mark.parametrize(
    ("dimensions", "codes", "block"), [(3, 1, 150), (70, 3, 10**6)]
)
def test_matches_brute_force_with_many_ties_and_skewed_labels(
    spark, dimensions, codes, block
):
    rng = np.random.default_rng(dimensions)
    num_rows = 300 if block < 1_000 else 6_000
    vectors = rng.integers(-3, 4, (num_rows, dimensions)) / 256
    vectors[::3] = vectors[0]
    labels = np.minimum(rng.integers(0, 6, num_rows), 3)
    rows = list(zip(range(-50, num_rows), vectors.tolist(), labels.tolist()))
    df = embeddings(spark, rows)
    stride = num_rows // 75 + 1
    negatives_df = mine_hard_negatives(
        df,
        df.where(f"vec_id % {stride} = 0"),
        3,
        4,
        50,
        110,
        codes=codes,
        block_values=block,
    )
    expected = brute_force_negatives(
        rows, lambda vec_id: vec_id % stride == 0, 3, 4, (50, 110)
    )
    assert collect_sorted_tuples(negatives_df) == expected != []


def test_score_band_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 101, 3: 100, 4: 80, 5: 79}
    rows = [(0, [1 / 256], 0)] + [
        (i, [score / 256], int(i > 1)) for i, score in scores.items()
    ]
    df = embeddings(spark, rows)
    negatives_df = mine_hard_negatives(df, df.where("vec_id = 0"))
    assert collect_sorted_tuples(negatives_df) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
    ]


def test_edge_cases_match_brute_force(cramped):
    vectors = [
        [1.0, 0.0],
        [0.9, 0.1],
        [0.85, -0.3],
        [-1.0, 0.0],
        [0.0, 0.0],
        [],
        [1.0],
        [0.9],
    ]
    vectors += [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [4e7, 1.0],
        [1e300, -1e300],
    ]
    rows = [
        (3 * i + copy, vec, copy // 2)
        for i, vec in enumerate(vectors)
        for copy in range(3)
    ]
    rows += [
        rows[0],
        rows[5],
        (None, [1.0, 0.0], 0),
        (99, [1.0, 0.0], None),
        (2**63 - 1, [1.0], 7),
    ]
    df = embeddings(cramped, rows)
    assert collect_sorted_tuples(mine_hard_negatives(df, df)) == brute_force_negatives(
        rows, lambda _: True
    )


def test_empty_input_returns_no_rows(spark):
    df = embeddings(spark, [(1, [1.0], 0)])
    assert mine_hard_negatives(df.limit(0), df).isEmpty()
    assert mine_hard_negatives(df, df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark, sample):
    negatives_df = queries.hard_negatives(spark, sample)
    assert_matches_sql(negatives_df, queries.HARD_NEGATIVES_SQL, sample, "embeddings")
