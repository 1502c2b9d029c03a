"""Test in-task kernels against reference implementations. These tests do not require Spark."""

import math
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.graph_models import compute_goal_distances, find_strong_components
from tests.support import line, points
from trailweave.kernels.graphs import (
    bypass_inner_nodes,
    label_connected,
    label_cycles,
    relax,
)
from trailweave.kernels.simplify import SimplifyStage, cascade

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
grid_points = st.tuples(st.integers(0, 12), st.integers(0, 12))
nodes = st.integers(-4, 9)
edge_lists = st.lists(
    st.tuples(nodes, nodes, st.integers(0, 5)), min_size=1, max_size=30
)


def exact_squared_distance(point, start, end):
    """Return the squared point-to-segment distance, using exact arithmetic to detect ties."""
    (x, y), (dx, dy) = ((p[0] - start[0], p[1] - start[1]) for p in (point, end))
    t = (
        min(1, max(0, Fraction(x * dx + y * dy, dx * dx + dy * dy)))
        if start != end
        else 0
    )
    return (x - t * dx) ** 2 + (y - t * dy) ** 2


def douglas_peucker(path, tolerance):
    squared_distances = [
        exact_squared_distance(point, path[0], path[-1]) for point in path[1:-1]
    ]
    if max(squared_distances, default=0) <= tolerance**2:
        return [path[0], path[-1]]
    split_index = 1 + squared_distances.index(max(squared_distances))
    left = path[: split_index + 1]
    right = path[split_index:]
    return douglas_peucker(left, tolerance)[:-1] + douglas_peucker(right, tolerance)


def batches_to_rows(batches):
    return [row for batch in batches for row in batch.to_pylist()]


def make_edge_batch(edges, **columns):
    endpoints = {
        end: [{"id": edge[i]} for edge in edges]
        for i, end in enumerate(["source", "target"])
    }
    return pa.record_batch(endpoints | columns)


@thorough_settings
@given(
    st.lists(st.lists(grid_points, min_size=2, max_size=15), min_size=1),
    st.integers(0, 6),
)
def test_simplification_matches_douglas_peucker_with_first_vertex_tiebreak(
    paths, tolerance
):
    rows = [
        {"id": i, "geometry": line(*path), "stage": 1} for i, path in enumerate(paths)
    ]
    # Slice the batch to exercise Arrow arrays with a nonzero offset.
    batch = pa.RecordBatch.from_pylist(rows[:1] + rows)[1:]
    result = batches_to_rows(
        cascade([batch], [SimplifyStage(0, tolerance)], with_input=False)
    )

    simplified = {i: douglas_peucker(path, tolerance) for i, path in enumerate(paths)}
    expected = {i: path for i, path in simplified.items() if len(set(path)) > 1}
    assert {row["id"]: points(row["geometry"]) for row in result} == expected


@thorough_settings
@given(edge_lists)
def test_label_connected_finds_connected_components(edges):
    result = batches_to_rows(
        label_connected([make_edge_batch(edges, place=[0] * len(edges))])
    )
    bidirectional_edges = edges + [
        (target, source, cost) for source, target, cost in edges
    ]
    labels = {row["node"]["id"]: row["label"]["id"] for row in result}
    assert labels == find_strong_components(bidirectional_edges)


@thorough_settings
@given(edge_lists)
def test_label_cycles_finds_strongly_connected_components(edges):
    result = batches_to_rows(label_cycles([make_edge_batch(edges)]))
    expected = {
        node: label
        for node, label in find_strong_components(edges).items()
        if label != node
    }
    assert {row["node"]["id"]: row["label"]["id"] for row in result} == expected


@thorough_settings
@given(edge_lists, st.sets(nodes, max_size=3))
def test_relax_computes_shortest_distances_on_full_graph(edges, goals):
    initial_distances = [
        [0.0 if edge[end] in goals else math.inf for edge in edges] for end in (0, 1)
    ]
    costs = [float(cost) for *_, cost in edges]
    batch = make_edge_batch(
        edges,
        cost=costs,
        source_distance=initial_distances[0],
        target_distance=initial_distances[1],
    )
    result = batches_to_rows(relax([batch], floor=math.inf))

    expected = {
        node: distance
        for node, distance in compute_goal_distances(edges, goals).items()
        if node not in goals
    }
    assert {row["source"]["id"]: row["source_distance"] for row in result} == expected


@thorough_settings
@given(edge_lists, st.sets(nodes))
def test_shortcuts_preserve_distances_between_retained_nodes(edges, retained_nodes):
    columns = {"cost": [float(cost) for *_, cost in edges]}
    for i, end in enumerate(["source", "target"]):
        columns[f"{end}_distance"] = [float(edge[i]) for edge in edges]
        columns[f"{end}_is_kept"] = [edge[i] in retained_nodes for edge in edges]
    rows = bypass_inner_nodes(pa.table(make_edge_batch(edges, **columns))).to_pylist()
    shortcuts = [
        (row["source"]["id"], row["target"]["id"], row["cost"]) for row in rows
    ]

    assert len(shortcuts) <= len(edges)
    assert all(row["target_distance"] == row["target"]["id"] for row in rows)
    for goal in retained_nodes:
        before, after = compute_goal_distances(edges, {goal}), compute_goal_distances(
            shortcuts, {goal}
        )
        assert [after.get(node) for node in retained_nodes] == [
            before.get(node) for node in retained_nodes
        ]
