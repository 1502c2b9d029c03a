"""Inverted file (IVF) vector search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are L2-normalized, so their squared distance is 2 - 2 * cosine, and then randomly rotated.
The first d of D dimensions therefore give a sampled estimate of that distance. The hypothesis that
a candidate lies within radius r is rejected once the estimate exceeds r * (1 + epsilon / sqrt(d)).
The probability of rejecting a true neighbour decays as exp(-c * epsilon^2).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import expand_ranges, list_array
from trailweave.llm.kernels.batches import (
    Batches,
    position_in_run,
    iter_rows,
    run_starts,
)

BLOCK_DIMENSIONS = 16

_VECTOR_FIELDS = {"vec_id": pa.int64(), "vector": pa.list_(pa.float64())}
_LIST_IDS_TYPE = pa.list_(pa.int64())
ASSIGNED_SCHEMA = pa.schema(_VECTOR_FIELDS | {"list_id": pa.int32()})
ROUTED_SCHEMA = pa.schema(
    _VECTOR_FIELDS
    | {"floor": pa.float64(), "shelf": pa.int64(), "lists": _LIST_IDS_TYPE}
)
SEGMENTS_SCHEMA = pa.schema(
    {
        "list_id": pa.int32(),
        "segment": pa.int64(),
        "vec_ids": pa.binary(),
        "blocks": pa.list_(pa.binary()),
        "originals": pa.binary(),
    }
)
MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_LLOYD_PASSES = 10
_ROWS_PER_BATCH = 512
_STRIP_ROWS = 128
# Allows for float32 rounding error in distances so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5


class Layout(NamedTuple):
    """The index's rotation matrix and the unit-length centroids of its inverted lists."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int) -> "Layout":
        """Run spherical k-means from distinct initial centroids and draw a random rotation."""
        rng = np.random.default_rng(seed)
        unit_vectors = _l2_normalize(sample).astype(np.float32)
        centroids = rng.permutation(np.unique(unit_vectors, axis=0))[:lists]
        for _ in range(_LLOYD_PASSES):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors
            )
            is_used = sums.any(axis=1)
            centroids[is_used] = _l2_normalize(sums[is_used])
        rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2)).Q
        return cls(rotation, centroids.astype(np.float64))

    @property
    def near_lists(self) -> int:
        """Number of lists a query probes to establish its initial search radius."""
        return math.isqrt(len(self.centroids))

    def column_blocks(self, vectors: np.ndarray) -> list[np.ndarray]:
        rotated = (_l2_normalize(vectors) @ self.rotation).astype(np.float32)
        boundaries = range(BLOCK_DIMENSIONS, len(self.rotation), BLOCK_DIMENSIONS)
        return [np.ascontiguousarray(block) for block in np.hsplit(rotated, boundaries)]


class ListPartitioning(NamedTuple):
    """Splits the concatenated lists into equal-sized partitions (``shelf``), one per task."""

    list_sizes: np.ndarray
    shelf_rows: int


class Matches(NamedTuple):
    """Scored candidates. ``query`` holds row indices rather than query ids."""

    query: np.ndarray = np.empty(0, np.int64)
    vec_id: np.ndarray = np.empty(0, np.int64)
    score: np.ndarray = np.empty(0)

    def with_best_of(self, other: "Matches", k: int) -> "Matches":
        query_idx, vec_id, score = map(np.concatenate, zip(self, other))
        order = np.lexsort((vec_id, -score, query_idx))
        order = order[position_in_run(run_starts(query_idx[order])) < k]
        return Matches(query_idx[order], vec_id[order], score[order])

    def to_batch(self, query_ids: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [query_ids[self.query], self.vec_id, self.score], MATCHES_SCHEMA
        )


def matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack the ``vector`` column into a matrix, scaling each row by a power of two.

    The scaling is exact and prevents overflow when the values are squared.
    """
    vectors = np.stack(rows["vector"].to_numpy(zero_copy_only=False))
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def assign_lists(batches: Batches, layout: Layout) -> Batches:
    """Assign ``vec_id, vector`` rows to their nearest list as ``ASSIGNED_SCHEMA`` batches."""
    for batch in batches:
        list_ids = _find_nearest_centroids(
            _l2_normalize(matrix(batch)), layout.centroids
        )
        yield pa.record_batch([*batch.columns, list_ids], ASSIGNED_SCHEMA)


def pack_segment(rows: pa.Table, layout: Layout) -> pa.Table:
    """Serialize a segment to ``SEGMENTS_SCHEMA``, with one row per inverted list it overlaps."""
    rows = rows.sort_by([("list_id", "ascending"), ("vec_id", "ascending")])
    parts = []
    for start, size in zip(
        *np.unique(rows["list_id"], return_index=True, return_counts=True)[1:]
    ):
        group = rows.slice(start, size)
        vectors = matrix(group)
        blocks = [block.tobytes() for block in layout.column_blocks(vectors)]
        payload = [group["vec_id"].to_numpy().tobytes()], [blocks], [vectors.tobytes()]
        parts.append(
            pa.table(
                [group["list_id"][:1], group["segment"][:1], *payload], SEGMENTS_SCHEMA
            )
        )
    return pa.concat_tables(parts).combine_chunks()


def route_queries(
    batches: Batches,
    layout: Layout,
    shelving: ListPartitioning,
    reach: float | None,
    k: int,
) -> Batches:
    """Route ``vec_id, vector, floor`` queries to the partitions holding the lists to probe.

    Emits one ``ROUTED_SCHEMA`` row per query and partition. If ``reach`` is None, selects the few
    nearest lists, enough to cover more than k rows where possible. Otherwise, selects the remaining
    lists whose centroid margin is at most ``reach`` times the query's squared radius.
    """
    ends = shelving.list_sizes.cumsum()
    first_partition = (ends - shelving.list_sizes) // shelving.shelf_rows
    spans = ((ends - 1) // shelving.shelf_rows - first_partition + 1) * (
        shelving.list_sizes > 0
    )
    for batch in _split_batches(batches):
        margins = compute_centroid_margins(matrix(batch), layout)
        ranked = np.argsort(margins, axis=1, stable=True)
        min_lists = (shelving.list_sizes[ranked].cumsum(axis=1) <= k).sum(
            axis=1, keepdims=True
        ) + 1
        is_probed = ranked.argsort(axis=1) < np.maximum(min_lists, layout.near_lists)
        if reach is not None:
            is_probed = ~is_probed & (
                margins
                <= reach * cosines_to_squared_radii(batch["floor"].to_numpy())[:, None]
            )
        query_idx, list_ids = np.nonzero(is_probed)
        partition_ids = expand_ranges(first_partition[list_ids], spans[list_ids])
        query_idx, list_ids = np.repeat([query_idx, list_ids], spans[list_ids], axis=1)
        starts = np.flatnonzero(run_starts(query_idx, partition_ids))
        probes = list_array(np.append(starts, len(list_ids)), pa.array(list_ids))
        yield pa.record_batch(
            [*batch.take(query_idx[starts]).columns, partition_ids[starts], probes],
            ROUTED_SCHEMA,
        )


def compute_centroid_margins(vectors: np.ndarray, layout: Layout) -> np.ndarray:
    """Return squared centroid distances minus that of each vector's ``near_lists``-th nearest.

    The nearest centroid would be a biased baseline, since the vector may have been used to fit it.
    """
    cosines = _l2_normalize(vectors) @ layout.centroids.T
    return 2 * (
        np.partition(cosines, -layout.near_lists)[:, [-layout.near_lists]] - cosines
    )


def cosines_to_squared_radii(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to squared distances, adding a tolerance to keep them nonzero."""
    return 2 - 2 * cosines + _DISTANCE_TOLERANCE


def scan_shelf(
    queries: pa.Table, segments: pa.Table, layout: Layout, k: int, epsilon: float
) -> pa.Table:
    """Return up to k ``MATCHES_SCHEMA`` rows for each ``ROUTED_SCHEMA`` query in a partition.

    Candidates scoring well below a query's ``floor`` are pruned. Lists are scanned in chunks, and
    each chunk tightens the query's search radius to its current k-th best match.
    """
    if not queries.num_rows:
        return MATCHES_SCHEMA.empty_table()
    query_ids = queries["vec_id"].to_numpy()
    vectors = matrix(queries)
    query_blocks = layout.column_blocks(vectors)
    min_scores = queries["floor"].to_numpy().copy()
    probes = queries["lists"].combine_chunks()
    top_k = Matches()
    list_ids = probes.flatten().to_numpy()
    parent_idx = probes.value_parent_indices().to_numpy()
    order = np.argsort(list_ids, stable=True)
    offsets = list_ids[order].searchsorted(np.arange(len(layout.centroids) + 1))
    for list_id, ids, blocks, originals in _iter_segment_chunks(segments):
        active = parent_idx[order[offsets[list_id] : offsets[list_id + 1]]]
        for batch_rows in np.split(
            active, range(_ROWS_PER_BATCH, len(active), _ROWS_PER_BATCH)
        ):
            batch_blocks = [block[batch_rows] for block in query_blocks]
            query_idx, vec_idx = find_candidate_pairs(
                batch_blocks, blocks, 2 - 2 * min_scores[batch_rows], epsilon
            )
            is_not_self = query_ids[batch_rows[query_idx]] != ids[vec_idx]
            query_idx = batch_rows[query_idx[is_not_self]]
            vec_idx = vec_idx[is_not_self]
            if len(query_idx):
                scores = _compute_paired_cosines(vectors, originals, query_idx, vec_idx)
                top_k = top_k.with_best_of(Matches(query_idx, ids[vec_idx], scores), k)
                is_kth = position_in_run(run_starts(top_k.query)) == k - 1
                np.maximum.at(min_scores, top_k.query[is_kth], top_k.score[is_kth])
    return pa.table(top_k.to_batch(query_ids))


def find_candidate_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    epsilon: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) row indices of pairs within the query's squared radius.

    Pairs are pruned early if their partial distance fails the test after any block of dimensions.
    """
    dims = np.cumsum([block.shape[1] for block in queries])
    scales = np.minimum(1, dims / dims[-1] * (1 + epsilon / np.sqrt(dims)) ** 2)
    query_idx, vec_idx = np.indices((len(radii), len(candidates[0]))).reshape(2, -1)
    partial_dist = np.zeros(len(query_idx), np.float32)
    for query_block, candidate_block, scale in zip(queries, candidates, scales):
        difference = query_block.take(query_idx, axis=0) - candidate_block.take(
            vec_idx, axis=0
        )
        partial_dist += np.einsum("ij,ij->i", difference, difference)
        active = np.flatnonzero(
            partial_dist <= (radii * scale + _DISTANCE_TOLERANCE)[query_idx]
        )
        query_idx = query_idx[active]
        vec_idx = vec_idx[active]
        partial_dist = partial_dist[active]
    return query_idx, vec_idx


def compare_with_all(
    batches: Batches, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Batches:
    """Find each query's top k matches in a partition of ``vec_id, vector`` rows by brute force."""
    top_k = Matches()
    unit_queries = _l2_normalize(queries)
    for batch in _split_batches(batches):
        ids = batch["vec_id"].to_numpy()
        vectors = matrix(batch)
        is_not_self = query_ids[:, None] != ids
        estimates = np.where(is_not_self, unit_queries @ _l2_normalize(vectors).T, -2)
        min_scores = np.sort(estimates)[:, -k:][:, :1]
        query_idx, vec_idx = np.nonzero(
            is_not_self & (estimates >= min_scores - _DISTANCE_TOLERANCE)
        )
        scores = _compute_paired_cosines(queries, vectors, query_idx, vec_idx)
        top_k = top_k.with_best_of(Matches(query_idx, ids[vec_idx], scores), k)
    yield top_k.to_batch(query_ids)


def _iter_segment_chunks(
    segments: pa.Table,
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Yield the list id, vector ids, column blocks and original vectors for each chunk of rows."""
    for list_id, _, ids, blocks, originals in iter_rows(
        segments.select(SEGMENTS_SCHEMA.names).to_batches()
    ):
        ids = np.frombuffer(ids, np.int64)
        originals = np.frombuffer(originals).reshape(len(ids), -1)
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1) for block in blocks
        ]
        for start in range(0, len(ids), _STRIP_ROWS):
            rows = slice(start, start + _STRIP_ROWS)
            yield list_id, ids[rows], [block[rows] for block in blocks], originals[rows]


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(i, _ROWS_PER_BATCH)
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    chunks = np.split(
        unit_vectors, range(_ROWS_PER_BATCH, len(unit_vectors), _ROWS_PER_BATCH)
    )
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _compute_paired_cosines(
    queries: np.ndarray, vectors: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity pair by pair so equal vectors score identically in every task."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _ROWS_PER_BATCH):
        pairs = slice(start, start + _ROWS_PER_BATCH)
        left = queries[query_idx[pairs]]
        right = vectors[vec_idx[pairs]]
        norms = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        scores[pairs] = (left * right).sum(axis=1) / norms
    return scores


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
