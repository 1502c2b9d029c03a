"""Whitening tests using randomly generated or hand-written vectors."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns
from trailweave.llm import queries, whitening


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df)


def assert_matches_local_decomposition(
    projected_df, vectors: np.ndarray, components: int
) -> None:
    left_singular_vectors = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    ).U
    expected = left_singular_vectors[:, :components] * math.sqrt(len(vectors))
    actual = np.array([row[-1] for row in collect_sorted_tuples(projected_df)])
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-6
    )


def test_whitens_large_mean_vectors_across_blocks_tasks_and_panels(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 3)
    monkeypatch.setattr(whitening, "PANEL_BLOCKS", 23)
    rng = np.random.default_rng(0)
    vectors = 1e7 + rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))

    blocks = whitening.build_row_blocks(df, block_values=60)
    model = whitening.fit_whitening(blocks, 4)
    projected_df = whitening.project(blocks, model)

    assert blocks.count > 23 and blocks.height == 10
    assert_matches_local_decomposition(projected_df, vectors, 4)
    variances = np.linalg.eigvalsh(np.cov(vectors.T))[::-1]
    np.testing.assert_allclose(model.explained, variances[:4] / variances.sum())


def test_handles_edge_case_rows_and_zero_variance_component(cramped):
    rows = [(1, [1.0, 0.1]), (1, [1.0, 0.1]), (2, [5.0, 0.1]), (3, [5.0, 0.1])]
    rows += [
        (None, [9.0, 9.0]),
        (4, None),
        (5, []),
        (6, [None, 1.0]),
        (7, [math.nan, math.inf]),
    ]
    projected_df, model = whitening.whiten(
        embeddings(cramped, rows), 8, carried=["row"]
    )
    assert collect_sorted_tuples(
        whitening.build_component_report(projected_df, model)
    ) == sorted(
        (vec_id, "row", *component, 0.0)
        for vec_id, sign in [(1, -1), (1, -1), (2, 1), (3, 1)]
        for component in [(1, sign, 1.0), (2, 0.0, 0.0)]
    )

    unseen_df = whitening.project(
        whitening.build_row_blocks(embeddings(cramped, [(8, [7.0, 3.0])])), model
    )
    assert collect_sorted_tuples(unseen_df) == [(8, [2.0, 0.0])]
    assert whitening.identity_error(unseen_df, model) == 1


def test_identical_rows_do_not_amplify_rounding_error(spark):
    projected_df, _ = whitening.whiten(
        embeddings(spark, [(i, [0.1, 0.7]) for i in range(30)])
    )
    assert collect_sorted_tuples(projected_df) == [(i, [0.0, 0.0]) for i in range(30)]


def test_empty_input_returns_no_rows_and_mixed_dimensions_raise(spark):
    report_df = whitening.build_component_report(
        *whitening.whiten(embeddings(spark, []))
    )
    assert report_df.collect() == []
    assert report_df.columns == [
        "vec_id",
        "component",
        "whitened",
        "explained",
        "identity_error",
    ]
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whitening.whiten(embeddings(spark, [(1, [1.0]), (2, [1.0, 2.0])]))


def test_query_matches_local_decomposition(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert_matches_local_decomposition(
        queries.whitened_embeddings(spark, sample), vectors, 8
    )
