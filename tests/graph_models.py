"""Brute-force reference algorithms for small graphs given as ``(source, target, cost)`` lists."""

import math


def compute_goal_distances(edges: list[tuple], goals: set) -> dict:
    """Return the distance to the nearest goal for every node that can reach one."""
    distances = dict.fromkeys(goals, 0)
    converged = False
    while not converged:
        converged = True
        for source, target, cost in edges:
            if distances.get(target, math.inf) + cost < distances.get(source, math.inf):
                distances[source], converged = distances[target] + cost, False
    return distances


def find_strong_components(edges: list[tuple]) -> dict:
    nodes = {node for edge in edges for node in edge[:2]}
    upstream = {node: compute_goal_distances(edges, {node}) for node in nodes}
    return {
        node: min(src for src in upstream[node] if node in upstream[src])
        for node in nodes
    }
