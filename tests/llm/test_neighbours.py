import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns
from trailweave.llm import queries
from trailweave.llm.kernels.dimension_scan import Layout, find_candidate_pairs
from trailweave.llm.neighbours import (
    build_index,
    find_neighbours,
    measure_recall,
    search,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    )


def test_early_pruning_drops_candidate_with_distant_first_block():
    query = [np.zeros((1, 16), np.float32)] * 4
    skewed = [np.full((1, 16), 0.22, np.float32), *query[1:]]
    uniform = [np.full((1, 16), 0.11, np.float32)] * 4

    def is_retained(candidate, epsilon):
        return len(find_candidate_pairs(query, candidate, np.ones(1), epsilon)[0]) == 1

    assert (
        is_retained(uniform, 2.1)
        and is_retained(skewed, math.inf)
        and not is_retained(skewed, 2.1)
    )


def test_pruning_after_rotation_retains_nearly_all_true_neighbours():
    vectors = np.random.default_rng(0).normal(size=(400, 70)) * np.geomspace(30, 1, 70)
    blocks = Layout.fit(vectors, lists=1, seed=0).column_blocks(vectors)
    results = (
        find_candidate_pairs(blocks, blocks, np.full(400, 1.3), eps)[0]
        for eps in (2.1, math.inf)
    )
    approx_count, exact_count = map(len, results)
    assert exact_count > 2_000 and approx_count >= 0.999 * exact_count


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [0.0, 2.0]),
        (3, [0.0, 1e300]),
        (4, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    neighbours_df = find_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"), k=5)
    assert collect_sorted_tuples(neighbours_df) == [
        (1, 1, 3, 0.0),
        (1, 2, 5, 0.0),
        (1, 3, 4, -1.0),
    ]


def test_searches_vectors_of_different_dimensions_separately(spark):
    df = embeddings(
        spark, [(1, [1.0]), (2, [-2.0]), *((i, [0.0, 1.0]) for i in (3, 4, 5))]
    )
    neighbours_df = find_neighbours(df, df.where("vec_id IN (1, 5)"), k=1)
    assert collect_sorted_tuples(neighbours_df) == [(1, 1, 2, -1.0), (5, 1, 3, 1.0)]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        build_index(df, k=1)


def test_scanned_fraction_decreases_with_table_size(spark, caplog):
    caplog.set_level("INFO", "trailweave.llm.neighbours")
    rng, scan_fractions = np.random.default_rng(0), []
    for size in (1_000, 10_000):
        vectors = rng.normal(size=(size, 8)) @ rng.normal(size=(8, 32))
        df = embeddings(spark, list(enumerate(vectors.tolist())))
        index = build_index(df, k=5)
        query_df = df.where("vec_id < 100")
        assert measure_recall(index, query_df, search(index, query_df, k=5), k=5) >= 0.9
        scan_fractions.append(
            sum(record.args["pairs"] for record in caplog.records[-2:]) / 100 / size
        )
    assert scan_fractions[1] < 0.7 * scan_fractions[0] and scan_fractions[1] < 0.1


def test_duplicate_vectors_are_split_across_segments_and_ranked_correctly(spark):
    vectors = np.random.default_rng(0).normal(size=(450, 20))
    vectors[::3] = vectors[0]
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, k=3, sample_bytes=200 * 160, segment_bytes=20 * 160)
    query_df = df.where("vec_id % 10 = 0")
    neighbours_df = search(index, query_df, k=3).checkpoint()

    segment_sizes = [len(row.vec_ids) // 8 for row in index.segments.collect()]
    assert sum(segment_sizes) == 450 and max(segment_sizes) < 40
    assert [
        row[2]
        for row in collect_sorted_tuples(neighbours_df.where("query_id IN (0, 30)"))
    ] == [3, 6, 9, 0, 3, 6]
    assert measure_recall(index, query_df, neighbours_df, k=3) >= 0.9
    assert measure_recall(
        index, query_df, neighbours_df.where("rank = 1"), k=3
    ) == pytest.approx(1 / 3)


def test_empty_input_returns_no_rows(spark):
    df = embeddings(spark, [])
    assert search(build_index(df, k=5), df, k=5).isEmpty()


def test_query_has_exact_scores_and_high_recall(spark, data_dir):
    columns = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").to_pydict()
    ids = np.array(columns["vec_id"])
    vectors = np.array(columns["embedding"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    actual = collect_sorted_tuples(
        queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))
    )

    query_ids = sorted(ids[ids % 50 == 0])
    assert [row[:2] for row in actual] == [
        (qid, rank) for qid in query_ids for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    hits = 0
    for query_id, _, vec_id, score in actual:
        similarities = unit_vectors @ unit_vectors[ids == query_id][0]
        assert score == pytest.approx(similarities[ids == vec_id][0], abs=1e-14)
        hits += vec_id in ids[np.argsort(-similarities)[1:6]]
    assert hits >= 0.93 * len(actual)
