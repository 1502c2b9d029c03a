"""Tests comparing graph algorithms to brute-force results on graphs spanning multiple blocks."""

import math
import random
from collections import Counter
from itertools import product
from statistics import mean
from unittest.mock import Mock

import pytest

from tests.graph_models import compute_goal_distances, find_strong_components
from trailweave.operators import paths
from trailweave.operators.components import condense, connected_components
from trailweave.operators.paths import (
    inherited_labels,
    compute_transitive_closure,
    shortest_distances,
)
from trailweave.settings import BLOCK_ROWS

POINT = "struct<x:double,y:double>"


def make_random_points(count, rng):
    return [(rng.uniform(-1e6, 1e6), rng.uniform(-1e6, 1e6)) for _ in range(count)]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, f"source {POINT}, target {POINT}, cost double")


def test_connected_components_do_not_require_spatial_locality(cramped):
    rng = random.Random(1)
    nodes = make_random_points(300, rng)
    path_edges = [(a, b, 0.0) for a, b in zip(nodes[:150], nodes[1:150])]
    star_edges = [(nodes[150], node, 0.0) for node in nodes[150:250]]
    edges = (
        path_edges
        + star_edges
        + [(*rng.sample(nodes[250:], 2), 0.0) for _ in range(25)]
    )

    labels_df = connected_components(
        make_edges_df(cramped, edges).selectExpr("*", "0L AS place")
    )
    expected = find_strong_components(
        edges + [(b, a, 0.0) for a, b, _ in reversed(edges)]
    )
    assert dict(labels_df.collect()) == expected


def test_shortest_distances_handle_paths_and_hub_spanning_multiple_blocks(cramped):
    rng = random.Random(2)
    nodes = make_random_points(90, rng)
    edges = [(*rng.sample(nodes, 2), rng.uniform(1, 9)) for _ in range(130)]
    edges += [(nodes[0], node, rng.uniform(1, 50)) for node in nodes]
    goals = [(nodes[5], 0.0), (nodes[6], 0.0)]
    goals = cramped.createDataFrame(goals, f"node {POINT}, distance double")

    distances_df = shortest_distances(make_edges_df(cramped, edges), goals)
    assert dict(distances_df.collect()) == pytest.approx(
        compute_goal_distances(edges, set(nodes[5:7]))
    )


def test_winding_road_converges_in_far_fewer_iterations_than_block_crossings(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS.key, "2000")
    road = [
        (50.0 * x, 50.0 * y)
        for x in range(80)
        for y in range(80)[:: 1 if x % 2 else -1]
    ]
    edges = [(a, b, 1.0) for a, b in zip(road[1:], road)]
    edges += [(b, a, 1.0) for a, b, _ in edges[:3000]]
    goal_df = session.createDataFrame(
        [(road[0], 0.0)], f"node {POINT}, distance double"
    )
    partition_spy = Mock(wraps=paths.blocks_by_source)
    monkeypatch.setattr(paths, "blocks_by_source", partition_spy)

    distances_df = shortest_distances(make_edges_df(session, edges), goal_df)
    assert dict(distances_df.collect()) == {
        point: hops for hops, point in enumerate(road)
    }
    assert partition_spy.call_count < 15


def test_grid_is_partitioned_once_and_only_frontier_blocks_are_recomputed(
    spark, monkeypatch
):
    session, grid_size = spark.newSession(), 40
    session.conf.set(BLOCK_ROWS.key, "400")
    nodes = [(50.0 * x, 50.0 * y) for x in range(grid_size) for y in range(grid_size)]
    edges = [(a, b, 1.0) for a, b in product(nodes, repeat=2) if math.dist(a, b) == 50]
    goal_df = session.createDataFrame(
        [(nodes[0], 0.0)], f"node {POINT}, distance double"
    )
    partition_spy = Mock(wraps=paths.blocks_by_source)
    block_filter_spy = Mock(wraps=paths.one_of)
    monkeypatch.setattr(paths, "blocks_by_source", partition_spy)
    monkeypatch.setattr(paths, "one_of", block_filter_spy)

    distances_df = shortest_distances(make_edges_df(session, edges), goal_df)
    assert dict(distances_df.collect()) == {(x, y): (x + y) / 50 for x, y in nodes}
    edges_per_iteration = [
        400 * len(call.args[1]) for call in block_filter_spy.call_args_list
    ]
    assert partition_spy.call_count == 2
    assert (
        max(edges_per_iteration) < len(edges)
        and mean(edges_per_iteration) < len(edges) / 2
    )


def test_distances_within_limit_are_computed_per_label(cramped):
    rng = random.Random(4)
    nodes = make_random_points(60, rng)
    costs = [1.0, 2.0, 3.0, 4.0, 5.0]
    edges = [tuple(map(rng.choice, (nodes[4:], nodes, costs))) for _ in range(130)]
    goals_df = cramped.createDataFrame(
        zip(nodes, [7, 7, 8, 9]), f"node {POINT}, label bigint"
    )

    distances_df = paths.compute_distances_within(
        make_edges_df(cramped, edges), goals_df, limit=9.0
    )
    assert sorted(distances_df.collect()) == sorted(
        (node, label, distance)
        for label, goal_nodes in {7: nodes[:2], 8: nodes[2:3], 9: nodes[3:4]}.items()
        for node, distance in compute_goal_distances(edges, set(goal_nodes)).items()
        if 0 < distance <= 9
    )


def test_skewed_hub_join_is_salted_and_preserves_all_distances(cramped, monkeypatch):
    hub = (0.0, 0.0)
    query_plans = []
    original_join = paths.spread_join
    starts, ends = (
        [(100.0 * i, y) for i in range(n)] for y, n in ((500.0, 60), (-500.0, 8))
    )
    edges = [(start, hub, 1.0) for start in starts]
    edges += [(hub, end, 1.0 + label) for label, end in enumerate(ends)]
    goals_df = cramped.createDataFrame(
        zip(ends, range(8)), f"node {POINT}, label bigint"
    )

    def join_and_capture_plan(*args):
        joined_df = original_join(*args)
        query_plans.append(joined_df._jdf.queryExecution().analyzed().toString())
        return joined_df

    monkeypatch.setattr(paths, "spread_join", join_and_capture_plan)
    distances_df = paths.compute_distances_within(
        make_edges_df(cramped, edges), goals_df, limit=8.0
    )
    expected = [(hub, label, 1.0 + label) for label in range(8)]
    expected += [(start, label, 2.0 + label) for start in starts for label in range(7)]
    assert sorted(distances_df.collect()) == sorted(expected)
    assert any("left_salt" in plan for plan in query_plans)


def test_cycle_spanning_multiple_blocks_condenses_to_one_component(cramped):
    ring = [(100.0 * i, 0.0) for i in range(70)]
    tail = [(100.0 * i, 5000.0) for i in range(30)]
    edges = [(a, b, 0.0) for a, b in zip(ring, ring[1:] + ring[:1])]
    edges += [(a, b, 0.0) for a, b in zip(ring[:1] + tail, tail)] + [
        (tail[9], tail[5], 0.0)
    ]

    condensed = condense(make_edges_df(cramped, edges)).collect()
    roots = find_strong_components(edges)
    component_sizes = {
        row.source: row.points for row in condensed if row.source == row.target
    }
    assert component_sizes == Counter(roots.values())
    cross_component_edges = {
        (roots[a], roots[b]) for a, b, _ in edges if roots[a] != roots[b]
    }
    assert {
        row[:2] for row in condensed if row.source != row.target
    } == cross_component_edges


def test_transitive_closure_returns_minimum_depth_per_pair(spark):
    edges = [(i, i + 1, 1) for i in range(20)] + [(20, 3, 1), (2, 9, 1), (30, 30, 1)]
    closure_df = compute_transitive_closure(
        spark.createDataFrame(
            [edge[:2] for edge in edges * 2], "source bigint, target bigint"
        )
    )
    expected = {}
    for target in {target for _, target, _ in edges}:
        distances = compute_goal_distances(edges, {target})
        for source, neighbor, _ in edges:
            if neighbor in distances:
                depth = 1 + distances[neighbor]
                expected[source, target] = min(
                    depth, expected.get((source, target), depth)
                )
    assert sorted(closure_df.collect()) == sorted(
        (*pair, depth) for pair, depth in expected.items()
    )


def test_labels_propagate_through_cycle_and_chain_too_deep_for_transitive_closure(
    spark,
):
    chain_df = spark.range(20_000).selectExpr("id AS source", "id + 1 AS target")
    edges_df = chain_df.union(spark.sql("SELECT 19999L, 19990L"))
    labels_df = spark.sql(
        "VALUES (20000L, 1L), (19995L, 2L), (3L, 3L) AS labelled(id, label)"
    )
    counts_df = inherited_labels(edges_df, labels_df).groupBy("label").count()
    assert sorted(counts_df.collect()) == [(1, 20_001), (2, 20_000), (3, 4)]
