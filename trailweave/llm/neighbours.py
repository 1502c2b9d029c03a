"""Approximate nearest neighbour search by cosine similarity: IVF with adaptive dimension sampling.

Each vector is assigned to the inverted list of its nearest centroid. Lists are stored as column
blocks of rotated vectors alongside the originals, in shards of bounded size (the ``shelf`` column).
A query is routed to a shard once, however many of the shard's lists it probes. It first scans its
nearest lists to get an initial search radius. That radius determines which other lists to probe,
where tests on the leading blocks prune candidates early. The remaining candidates are scored on
the original vectors in double precision.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its
id or vector is null, or if the vector is zero or has a null or non-finite component. Indexed rows
and queries are both deduplicated. Only vectors of the same dimension are compared.
"""

import logging
import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trailweave.functions.sql import literals, aliased_columns
from trailweave.llm.corpus import map_batches, map_groups, repartition_for_compute
from trailweave.llm.kernels import dimension_scan as scan
from trailweave.llm.vectors import select_finite_vectors
from trailweave.sources.scratch import snapshot_to_parquet

_log = logging.getLogger(__name__)

TARGET_RECALL = 0.98
EPSILON = 2.1
SAMPLE_BYTES = 32 * 1024 * 1024
TUNING_QUERIES = 256
SEGMENT_BYTES = 512 * 1024
SEGMENTS_PER_SHARD = 32
QUERY_BLOCK_SIZE = 16_384

_LISTS_PER_SQRT_ROWS = 4
_POINTS_PER_LIST = 8


class VectorIndex(NamedTuple):
    """An inverted file (IVF) index.

    ``vectors`` holds every indexed row with its ``list_id``. ``reach`` is the search radius
    multiplier, tuned to achieve the target recall.
    """

    layout: scan.Layout
    shelving: scan.ListPartitioning
    vectors: DataFrame
    segments: DataFrame
    reach: float


def find_neighbours(embeddings: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Build an index and run ``search`` for each vector dimension present in the queries."""
    dimensions = _get_valid_vectors(queries).selectExpr(
        "size(vector)"
    ).distinct().collect() or [(0,)]
    results = (
        search(build_index(embeddings.where(predicate), k), queries.where(predicate), k)
        for predicate in (
            f"size(embedding) = {dimension}" for (dimension,) in dimensions
        )
    )
    return reduce(DataFrame.union, results)


def build_index(
    embeddings: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_bytes: int = SAMPLE_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over vectors of a single dimension. An empty index returns no matches.

    Centroids are fitted on a sample of at most ``sample_bytes``. Their number grows with the square
    root of the row count, capped by the sample size. The radius multiplier is tuned on the exact
    ``k`` nearest neighbours of ``TUNING_QUERIES`` rows, found by brute force.
    """
    valid = snapshot_to_parquet(
        _get_valid_vectors(embeddings),
        shortest="min(size(vector))",
        longest="max(size(vector))",
    )
    if valid.measures["shortest"] != valid.measures["longest"]:
        raise ValueError(
            "vectors have {shortest} to {longest} entries".format(**valid.measures)
        )
    dimension = valid.measures["longest"] or 1
    num_rows = valid.rows

    sample = _sample_by_hash(
        valid.frame, num_rows, max(1, sample_bytes // (8 * dimension)), seed
    )
    points = scan.matrix(sample) if num_rows else np.ones((1, dimension))
    num_lists = (
        min(
            _LISTS_PER_SQRT_ROWS * math.isqrt(num_rows), len(points) // _POINTS_PER_LIST
        )
        or 1
    )
    layout = scan.Layout.fit(points, num_lists, seed)
    assigned = snapshot_to_parquet(
        map_batches(valid.frame, scan.assign_lists, scan.ASSIGNED_SCHEMA, layout)
    ).frame
    counts = dict(assigned.groupBy("list_id").count().collect())
    list_sizes = np.array(
        [counts.get(list_id, 0) for list_id in range(len(layout.centroids))]
    )

    # A list skewed by many identical vectors simply spans more segments and shards.
    rows_per_segment = max(1, segment_bytes // (8 * dimension))
    parallelism = embeddings.sparkSession.sparkContext.defaultParallelism
    segments_per_shard = min(
        SEGMENTS_PER_SHARD, num_rows // rows_per_segment // parallelism + 1
    )
    position_expr = f"{_list_lookup_expr(list_sizes.cumsum() - list_sizes)} + pmod(xxhash64(vec_id), {_list_lookup_expr(list_sizes)})"
    segmented = assigned.selectExpr(
        "*", f"({position_expr}) div {rows_per_segment} AS segment"
    )
    packed = snapshot_to_parquet(
        map_groups(
            segmented, "segment", scan.pack_segment, scan.SEGMENTS_SCHEMA, layout
        )
    ).frame
    segments = packed.selectExpr("*", f"segment div {segments_per_shard} AS shelf")
    tuning_queries = _sample_by_hash(assigned, num_rows, TUNING_QUERIES, seed + 1)
    radius_multiplier = (
        _tune_radius_multiplier(assigned, tuning_queries, layout, k, target_recall)
        if num_rows > 1
        else math.inf
    )
    partitioning = scan.ListPartitioning(
        list_sizes, segments_per_shard * rows_per_segment
    )
    return VectorIndex(layout, partitioning, assigned, segments, radius_multiplier)


def search(
    index: VectorIndex, queries: DataFrame, k: int, epsilon: float = EPSILON
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as ``query_id, rank, vec_id, score``.

    If there are fewer than k candidates, all are returned. Self-matches are excluded, and ties go
    to the smaller id. A larger ``epsilon`` prunes candidates later, which improves recall.
    """
    valid_queries = snapshot_to_parquet(
        _filter_matching_dimension(queries, index)
    ).frame
    initial_matches = _scan_lists(
        index, valid_queries.selectExpr("*", "-1D AS floor"), None, k, epsilon
    )
    initial_top_k = snapshot_to_parquet(_select_top_k(initial_matches, k)).frame
    min_scores = initial_top_k.where(f"rank = {k}").selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded_queries = valid_queries.join(min_scores, "vec_id", "left").fillna(
        -1.0, "floor"
    )
    return _select_top_k(
        initial_top_k.drop("rank").union(
            _scan_lists(index, bounded_queries, index.reach, k, epsilon)
        ),
        k,
    )


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    max_queries: int = 2048,
) -> float:
    """Estimate recall@k against a brute-force search on a sample of at most ``max_queries``."""
    queries = _filter_matching_dimension(queries, index)
    sample = _sample_by_hash(queries, queries.count(), max_queries, seed=0)
    if not sample.num_rows:
        return 1.0
    ground_truth = _search_brute_force(index.vectors, sample, k).select(
        "query_id", "vec_id"
    )
    hits = ground_truth.join(results, ["query_id", "vec_id"], "left")
    return (
        hits.agg(*aliased_columns(recall="coalesce(avg(int(rank IS NOT NULL)), 1D)"))
        .first()
        .recall
    )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    nonzero = select_finite_vectors(embeddings).where("exists(embedding, x -> x != 0)")
    return nonzero.groupBy("vec_id").agg(*aliased_columns(vector="min(embedding)"))


def _filter_matching_dimension(queries: DataFrame, index: VectorIndex) -> DataFrame:
    return _get_valid_vectors(queries).where(
        f"size(vector) = {len(index.layout.rotation)}"
    )


def _sample_by_hash(
    vectors: DataFrame, num_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect the ``sample_size`` rows with the smallest hashes.

    A loose pre-filter avoids sorting most of the rows.
    """
    hash_expr = f"abs(xxhash64(vec_id, {seed}) / {2**63}D) AS lot"
    candidates = vectors.selectExpr("vec_id", "vector", hash_expr).where(
        f"lot * {num_rows} <= {2 * sample_size + 64}"
    )
    return candidates.orderBy("lot", "vec_id").limit(sample_size).toArrow()


def _tune_radius_multiplier(
    assigned: DataFrame,
    sample: pa.Table,
    layout: scan.Layout,
    k: int,
    target_recall: float,
) -> float:
    """Find the radius multiplier that probes enough lists to achieve ``target_recall``."""
    # Safe to broadcast and collect: at most k rows per tuning query.
    min_score_expr = "min(score) OVER (PARTITION BY query_id) AS floor"
    ground_truth = _search_brute_force(assigned, sample, k).selectExpr(
        "query_id", "vec_id", min_score_expr
    )
    neighbour_lists = assigned.join(ground_truth.hint("broadcast"), "vec_id").select(
        "query_id", "list_id", "floor"
    )
    margins = dict(
        zip(
            sample["vec_id"].to_pylist(),
            scan.compute_centroid_margins(scan.matrix(sample), layout),
        )
    )
    multipliers = [
        margins[row.query_id][row.list_id] / scan.cosines_to_squared_radii(row.floor)
        for row in neighbour_lists.collect()
    ]
    return float(np.quantile(multipliers, target_recall, method="higher"))


def _search_brute_force(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    kernel_args = queries["vec_id"].to_numpy(), scan.matrix(queries), k
    candidates = vectors.select("vec_id", "vector")
    return _select_top_k(
        map_batches(
            candidates, scan.compare_with_all, scan.MATCHES_SCHEMA, *kernel_args
        ),
        k,
    )


def _scan_lists(
    index: VectorIndex,
    queries: DataFrame,
    radius_multiplier: float | None,
    k: int,
    epsilon: float,
) -> DataFrame:
    """Cogroup each shard with each block of queries that probe its lists, and scan for matches."""
    layout = index.layout
    partitioning = index.shelving
    probed_rows_expr = f"aggregate(lists, 0L, (rows, list_id) -> rows + {_list_lookup_expr(partitioning.list_sizes)})"
    routed = snapshot_to_parquet(
        map_batches(
            queries,
            scan.route_queries,
            scan.ROUTED_SCHEMA,
            layout,
            partitioning,
            radius_multiplier,
            k,
        ),
        pairs=f"coalesce(sum({probed_rows_expr}), 0)",
    )
    _log.info(
        "%(row_count)d copies of queries will meet about %(pairs)d rows",
        routed.measures,
    )
    block_counts = routed.frame.groupBy("shelf").agg(
        *aliased_columns(turns=f"ceil(count(1) / {QUERY_BLOCK_SIZE})")
    )
    blocks_per_shard = snapshot_to_parquet(block_counts).keys("shelf", "turns")
    query_side, index_side = (
        side.join(blocks_per_shard, "shelf") for side in (routed.frame, index.segments)
    )
    query_side = query_side.selectExpr("*", "pmod(xxhash64(vec_id), turns) AS block")
    index_side = index_side.selectExpr("*", "explode(sequence(0, turns - 1)) AS block")
    keys, kernel = ("shelf", "block"), scan.scan_shelf
    left, right = (
        repartition_for_compute(side.drop("turns"), *keys).groupBy(*keys)
        for side in (query_side, index_side)
    )
    return left.cogroup(right).applyInArrow(
        lambda query_block, segments: kernel(query_block, segments, layout, k, epsilon),
        from_arrow_schema(scan.MATCHES_SCHEMA),
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _list_lookup_expr(values: np.ndarray) -> str:
    """Build a SQL expression that indexes ``values`` by the row's ``list_id``."""
    return f"array({literals(values.tolist())})[int(list_id)]"
