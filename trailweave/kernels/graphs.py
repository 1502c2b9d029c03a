"""Graph algorithms that run on a single block of edges. Nodes are structs of numeric fields."""

import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from trailweave.kernels.arrays import counts_to_offsets, concat_partition_batches


def label_connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the minimum node and ``place`` of its local connected component."""
    edges = concat_partition_batches(batches)
    if edges is None:
        return
    nodes, source, target = _index_edge_nodes(edges)
    labels = np.arange(len(nodes))
    while (is_unmerged := labels[source] != labels[target]).any():
        src_labels = labels[source[is_unmerged]]
        dst_labels = labels[target[is_unmerged]]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
    min_place = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(min_place, labels[source], edges["place"].to_numpy())
    yield pa.record_batch(
        {"node": nodes, "label": nodes.take(labels), "place": min_place[labels]}
    )


def label_cycles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label strongly connected components by their minimum node, using Kosaraju's algorithm.

    Nodes that are their own label are omitted from the output.
    """
    edges = concat_partition_batches(batches)
    if edges is None:
        return
    nodes, source, target = _index_edge_nodes(edges)
    node_indices = range(len(nodes))
    postorder = [
        node for tree in _search(source, target, node_indices) for node in tree
    ]
    labels = np.arange(len(nodes))
    for component in _search(target, source, postorder[::-1]):
        labels[component] = min(component)
    relabelled = np.flatnonzero(labels != node_indices)
    yield pa.record_batch(
        {"node": nodes.take(relabelled), "label": nodes.take(labels[relabelled])}
    )


def relax(batches: Iterable[pa.RecordBatch], floor: float) -> Iterator[pa.RecordBatch]:
    """Relax this block's edges until the distances converge locally.

    The block must be a contiguous range of the edges sorted by source, so that only its first and
    last source, and nodes with no outgoing edge here, can lead into other blocks. ``floor`` is a
    lower bound on any distance found in those blocks.

    Yields the edges that an update from another block could still relax, plus a row with a null
    target for each node whose distance improved.
    """
    edges = concat_partition_batches(batches)
    if edges is None:
        return
    nodes, source, target = _index_edge_nodes(edges)
    cost = edges["cost"].to_numpy()
    initial = np.full(len(nodes), np.inf)
    initial[source] = edges["source_distance"].to_numpy()
    initial[target] = edges["target_distance"].to_numpy()
    distances = _dijkstra(source, target, cost, initial)

    exit_bounds = np.full(len(nodes), floor)
    exit_bounds[source] = np.inf
    exit_bounds[source[[0, -1]]] = floor
    lower_bounds = _dijkstra(
        source, target, cost, np.minimum(exit_bounds, distances), settled=distances
    )
    active = np.flatnonzero(cost + lower_bounds[target] < distances[source])
    improved = np.flatnonzero(distances < initial)
    columns = edges.take(active).columns[:3] + [
        distances[source[active]],
        distances[target[active]],
    ]
    yield pa.record_batch(columns, edges.column_names)
    null_nodes = pa.nulls(len(improved), nodes.type)
    null_floats = pa.nulls(len(improved), pa.float64())
    columns = [
        nodes.take(improved),
        null_nodes,
        null_floats,
        distances[improved],
        null_floats,
    ]
    yield pa.record_batch(columns, edges.column_names)


def propagate_labels(block: pa.Table, seeds: pa.Table, only_kept: bool) -> pa.Table:
    """Run one reverse Dijkstra search per label, from ``node, label, distance`` seed rows.

    Returns those columns and the block id for nodes reached at less than their ``source_distance``,
    limited to kept nodes if ``only_kept`` is set. Only the current search is held in Python objects.
    """
    nodes, source, target, seed_index = _factorize_nodes(
        block["source"], block["target"], seeds["node"]
    )
    upper_bounds = np.zeros(len(nodes))
    should_emit = np.zeros(len(nodes), bool)
    upper_bounds[source] = block["source_distance"].to_numpy()
    should_emit[source] = block["source_is_kept"].to_numpy() | (not only_kept)
    edge_offsets, predecessors, costs = _build_adjacency(
        target, len(nodes), source, block["cost"].to_numpy()
    )
    upper_bounds = memoryview(upper_bounds)
    should_emit = memoryview(should_emit)

    unique_labels, label_index = np.unique(
        seeds["label"].to_numpy(), return_inverse=True
    )
    seed_offsets, seed_nodes, seed_distances = _build_adjacency(
        label_index, len(unique_labels), seed_index, seeds["distance"].to_numpy()
    )
    out_nodes = array("q")
    out_labels = array("q")
    out_distances = array("d")
    for label, (start, end) in zip(memoryview(unique_labels), pairwise(seed_offsets)):
        distances = dict(zip(seed_nodes[start:end], seed_distances[start:end]))
        queue = sorted((distance, node) for node, distance in distances.items())
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > distances[node]:
                continue
            if should_emit[node] and distance < upper_bounds[node]:
                out_nodes.append(node)
                out_labels.append(label)
                out_distances.append(distance)
            for edge in range(edge_offsets[node], edge_offsets[node + 1]):
                predecessor = predecessors[edge]
                new_distance = distance + costs[edge]
                if new_distance < distances.get(predecessor, upper_bounds[predecessor]):
                    distances[predecessor] = new_distance
                    heapq.heappush(queue, (new_distance, predecessor))
    return pa.table(
        {
            "node": nodes.take(np.asarray(out_nodes)),
            "label": np.asarray(out_labels),
            "distance": np.asarray(out_distances),
            "finder": pa.repeat(block["block"][0], len(out_nodes)),
        }
    )


def bypass_inner_nodes(block: pa.Table) -> pa.Table:
    """Contract nodes into shortcut edges wherever doing so does not increase the edge count.

    Preserves distances between the nodes flagged by ``source_is_kept`` and ``target_is_kept``.
    """
    edges = concat_partition_batches(block.to_batches())
    nodes, source, target = _index_edge_nodes(edges)
    is_kept = np.zeros(len(nodes), bool)
    distances = np.zeros(len(nodes))
    for end, index in (("source", source), ("target", target)):
        is_kept[index] = edges[f"{end}_is_kept"].to_numpy(zero_copy_only=False)
        distances[index] = edges[f"{end}_distance"].to_numpy()
    outgoing = defaultdict(dict)
    incoming = defaultdict(dict)

    def add_edge(start: int, end: int, cost: float) -> None:
        if start != end and cost < outgoing[start].get(end, np.inf):
            outgoing[start][end] = incoming[end][start] = cost

    for edge in zip(
        source.tolist(), target.tolist(), edges["cost"].to_numpy().tolist()
    ):
        add_edge(*edge)
    for node in np.flatnonzero(~is_kept).tolist():
        if len(incoming[node]) * len(outgoing[node]) <= len(incoming[node]) + len(
            outgoing[node]
        ):
            in_costs = {
                start: outgoing[start].pop(node) for start in incoming.pop(node)
            }
            out_costs = {end: incoming[end].pop(node) for end in outgoing.pop(node)}
            for start, end in product(in_costs, out_costs):
                add_edge(start, end, in_costs[start] + out_costs[end])

    remaining_edges = [
        (start, end, cost)
        for start, ends in outgoing.items()
        for end, cost in ends.items()
    ]
    start, end, cost = np.array(remaining_edges).reshape(-1, 3).T
    start, end = start.astype(int), end.astype(int)
    columns = [
        nodes.take(start),
        nodes.take(end),
        cost,
        distances[start],
        distances[end],
    ]
    return pa.table(
        columns, ["source", "target", "cost", "source_distance", "target_distance"]
    )


def _index_edge_nodes(
    edges: pa.RecordBatch,
) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and each edge's source and target as indices into them."""
    return _factorize_nodes(edges["source"], edges["target"])


def _factorize_nodes(*columns: pa.Array | pa.ChunkedArray) -> tuple:
    """Return the sorted distinct nodes across all columns, and each column as indices into them."""
    fields = zip(*(column.flatten() for column in columns))
    keys = [np.concatenate([part.to_numpy() for part in field]) for field in fields]
    order = np.lexsort(keys[::-1])
    is_new = np.zeros(len(order), bool)
    is_new[0] = True
    for key in keys:
        key[:] = key[order]
        is_new[1:] |= key[1:] != key[:-1]
    index = np.empty(len(order), np.int32)
    index[order] = np.cumsum(is_new, dtype=np.int32) - 1
    nodes = pa.StructArray.from_arrays(
        [key[is_new] for key in keys], fields=list(columns[0].type)
    )
    return nodes, *np.split(index, np.cumsum([len(column) for column in columns[:-1]]))


def _build_adjacency(
    source: np.ndarray, node_count: int, *values: np.ndarray
) -> list[memoryview]:
    """Build CSR adjacency arrays: per-node edge offsets, then the edge values sorted by source.

    Memory views return native Python numbers like lists do, without storing an object per element.
    """
    order = np.argsort(source, kind="stable")
    offsets = counts_to_offsets(np.bincount(source, minlength=node_count))
    return [memoryview(offsets), *(memoryview(column[order]) for column in values)]


def _search(
    source: np.ndarray, target: np.ndarray, roots: range | list[int]
) -> Iterator[list]:
    """Run a depth-first search from each unvisited root and yield each tree in postorder."""
    offsets, neighbours = _build_adjacency(source, len(roots), target)
    next_edge = offsets[:-1].tolist()
    visited = [False] * len(roots)
    for root in roots:
        if visited[root]:
            continue
        visited[root], stack, postorder = True, [root], []
        while stack:
            node = stack[-1]
            if next_edge[node] == offsets[node + 1]:
                postorder.append(stack.pop())
                continue
            neighbour = neighbours[next_edge[node]]
            next_edge[node] += 1
            if not visited[neighbour]:
                visited[neighbour] = True
                stack.append(neighbour)
        yield postorder


def _dijkstra(
    source: np.ndarray,
    target: np.ndarray,
    cost: np.ndarray,
    initial: np.ndarray,
    settled: np.ndarray | float = np.inf,
) -> np.ndarray:
    """Run multi-source Dijkstra on the reversed graph, from nodes where ``initial < settled``."""
    offsets, predecessors, costs = _build_adjacency(target, len(initial), source, cost)
    distances = initial.tolist()
    queue = [
        (distances[node], node) for node in np.flatnonzero(initial < settled).tolist()
    ]
    heapq.heapify(queue)
    while queue:
        distance, node = heapq.heappop(queue)
        if distance > distances[node]:
            continue
        for edge in range(offsets[node], offsets[node + 1]):
            if distance + costs[edge] < distances[predecessors[edge]]:
                distances[predecessors[edge]] = distance + costs[edge]
                heapq.heappush(queue, (distance + costs[edge], predecessors[edge]))
    return np.array(distances)
