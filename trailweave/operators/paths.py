"""Shortest paths over ``source, target`` edges, for paths too long to shuffle once per hop."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.sql import INFINITY, literal, aliased_columns, one_of, struct
from trailweave.functions.tiling import z_order
from trailweave.kernels.graphs import bypass_inner_nodes, relax, propagate_labels
from trailweave.operators.blocks import count_blocks, partition_by_range
from trailweave.operators.joins import drop_keys, keep_keys, lookup_join, spread_join
from trailweave.sources.scratch import Snapshot, snapshot_to_parquet

_ENDPOINT_COLUMNS = ("source", "target")
# Edge relaxation: the source's distance via this edge, and whether it improves the current one.
_CANDIDATE_DISTANCE = "target_distance + cost"
_IS_SHORTER = f"{_CANDIDATE_DISTANCE} < source_distance"

_RESULT_COLUMNS = ("node", "label", "distance")
_RESULT_SCHEMA = "label bigint, distance double, finder int"


def shortest_distances(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``node, distance`` for every node that can reach a goal, weighting edges by ``cost``.

    ``goals`` has one row per ``node`` with its initial ``distance``. Each iteration runs Dijkstra's
    algorithm within spatial blocks of edges and prunes edges that no update from another block
    could make useful. Once pruning stops halving the edge count, the partitioning is fixed and
    further iterations update only the distances at block boundaries.
    """
    return _min_distance_per_node(
        [goals, *_relax_edges(_with_goals(edges, goals, INFINITY))]
    )


def compute_distances_within(
    edges: DataFrame, goals: DataFrame, limit: float, use_all_cores: bool = True
) -> DataFrame:
    """Return ``node, label, distance`` for each node and goal ``label`` reachable within ``limit``.

    ``goals`` has one row per ``node``. Goals must have no outgoing edges and are not returned.
    """
    goals = snapshot_to_parquet(
        goals.selectExpr("node", "label", "0D AS distance")
    ).frame
    initial_edges = _with_goals(
        edges, goals.drop("label"), literal(math.nextafter(limit, math.inf))
    )
    num_blocks = count_blocks(edges.sparkSession, initial_edges.rows, use_all_cores)
    blocks = _PartitionedEdges(initial_edges, num_blocks, has_many_labels=True)
    return blocks.fill_in(blocks.exchange(goals))


def inherited_labels(links: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return ``id, label`` for the labels of all reachable ids, without materialising id pairs.

    Each label becomes a goal node with an edge from each of its ids, so one search propagates it
    through cycles and chains of any depth. Ids have no spatial locality, so the graph is split into
    as few blocks as possible.
    """

    def node_expr(id_column: str, is_label: int = 0) -> str:
        return struct(x="0D", y="0D", is_label=str(is_label), id=id_column)

    labelled_targets = keep_keys(labelled, links.selectExpr("target AS id"))
    edges = links.selectExpr(
        *(f"{node_expr(endpoint)} AS {endpoint}" for endpoint in _ENDPOINT_COLUMNS)
    ).union(labelled_targets.selectExpr(node_expr("id"), node_expr("label", 1)))
    goals = labelled_targets.selectExpr(
        f"{node_expr('label', 1)} AS node", "label"
    ).distinct()
    reachable = compute_distances_within(
        edges.distinct().selectExpr("*", "0D AS cost"), goals, 0, False
    )
    return reachable.select("node.id", "label")


def compute_transitive_closure(links: DataFrame) -> DataFrame:
    """Return ``source, target, depth`` for every reachable pair; depth is the minimum hop count.

    Each iteration joins the pairs at the current maximum depth to all known pairs, which doubles
    the depth covered.
    """
    depth = 1
    closure = snapshot_to_parquet(
        links.distinct().selectExpr("*", "1 AS depth"), deepest="count(1)"
    )
    while closure.measures["deepest"]:
        frontier = closure.frame.where(f"depth = {depth}").selectExpr(
            "source", "target AS via"
        )
        extended = (
            spread_join(
                frontier, closure.frame.withColumnRenamed("source", "via"), ["via"]
            )
            .groupBy("source", "target")
            .agg(*aliased_columns(depth=f"min(depth) + {depth}"))
        )
        depth *= 2
        new_pairs = drop_keys(extended, closure.frame.select("source", "target"))
        closure = closure.succeeded_by(
            closure.frame.union(new_pairs), deepest=f"count_if(depth = {depth})"
        )
    return closure.frame


def blocks_by_source(edges: DataFrame, blocks: int) -> DataFrame:
    """Range-partition edges by source Z-order. Only a high-degree node's edges can span blocks."""
    with_z_order = edges.selectExpr("*", f"{z_order('source.x', 'source.y')} AS place")
    return partition_by_range(with_z_order, blocks, "place", "source", "target")


class _PartitionedEdges:
    """Edges partitioned into fixed blocks and stored so that each block can be read separately.

    A node is marked *kept* if it is a boundary node (shared by several blocks) or a search seed.
    """

    def __init__(self, edges: Snapshot, count: int, has_many_labels: bool = False):
        partitioned = blocks_by_source(edges.frame, count).withColumn(
            "block", F.spark_partition_id()
        )
        block_edges = snapshot_to_parquet(partitioned.drop("place")).frame
        nodes = block_edges.selectExpr(
            "*", "explode(array(source, target)) AS node"
        ).groupBy("node")
        node_flags = nodes.agg(
            *aliased_columns(
                is_kept=f"min(block) < max(block) OR bool_or({_IS_SHORTER})"
            )
        )
        for endpoint in _ENDPOINT_COLUMNS:
            block_edges = lookup_join(
                block_edges,
                node_flags.toDF(endpoint, f"{endpoint}_is_kept"),
                [endpoint],
            )
        self._schema = edges.frame.schema
        self._has_many_labels = has_many_labels
        self._edges = snapshot_to_parquet(
            partition_by_range(block_edges, count, "block").sortWithinPartitions(
                "block"
            )
        ).frame
        entry_edges = self._edges.where("target_is_kept").withColumnRenamed(
            "target", "node"
        )
        self._entries = snapshot_to_parquet(
            entry_edges.select("node", "block", "source", "cost")
        ).frame

    def shortcuts(self) -> DataFrame:
        """Contract chains into single edges, preserving the distances between kept nodes."""
        return self._edges.groupBy("block").applyInArrow(
            bypass_inner_nodes, self._schema
        )

    def exchange(self, goals: DataFrame) -> DataFrame:
        """Iteratively compute distances for kept nodes, rerunning only blocks with updates."""
        distances = snapshot_to_parquet(
            goals.selectExpr(*_RESULT_COLUMNS, "-1 AS finder")
        )
        while active_blocks := self._blocks_with_news(distances.frame):
            updates = self._search(
                distances.frame, one_of("block", active_blocks), only_kept=True
            )
            # Nulls sort first, so ties keep a null finder and do not count as updates.
            candidates = distances.frame.selectExpr(
                *_RESULT_COLUMNS, "NULL AS finder"
            ).union(updates)
            shortest = candidates.groupBy("node", "label").agg(
                *aliased_columns(best="min(struct(distance, finder))")
            )
            distances = distances.succeeded_by(
                shortest.select("node", "label", "best.*")
            )
        return distances.frame.drop("finder")

    def fill_in(self, distances: DataFrame) -> DataFrame:
        """Propagate distances from the kept nodes to all nodes."""
        candidates = self._search(distances, "true", only_kept=False)
        return candidates.groupBy("node", "label").agg(
            *aliased_columns(distance="min(distance)")
        )

    def _with_labels(self, entries: DataFrame, distances: DataFrame) -> DataFrame:
        """Join block entries to their per-label distances.

        With many labels, high-degree nodes are salted, as they yield a row per edge and label.
        """
        if self._has_many_labels:
            return spread_join(entries, distances, ["node"])
        return entries.join(distances, "node")

    def _blocks_with_news(self, distances: DataFrame) -> list[int]:
        """Return the blocks with an edge that can be relaxed by another block's latest update."""
        candidates = self._with_labels(
            self._entries, distances.where("finder IS NOT NULL")
        )
        candidates = candidates.where("finder != block")
        source_distances = distances.selectExpr(
            "node AS source", "label", "distance AS to_beat"
        )
        joined = lookup_join(candidates, source_distances, ["source", "label"], "left")
        improvements = joined.where("to_beat IS NULL OR distance + cost < to_beat")
        return [block for (block,) in improvements.select("block").distinct().collect()]

    def _search(
        self, distances: DataFrame, block_filter: str, only_kept: bool
    ) -> DataFrame:
        entries = self._entries.where(block_filter).select("node", "block").distinct()
        seeds = self._with_labels(entries, distances.select(*_RESULT_COLUMNS))
        num_partitions = int(
            distances.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        edges, seeds = (
            df.repartition(num_partitions, "block").groupBy("block")
            for df in (self._edges.where(block_filter), seeds)
        )
        schema = (
            f"node {self._schema['source'].dataType.simpleString()}, {_RESULT_SCHEMA}"
        )
        return edges.cogroup(seeds).applyInArrow(
            lambda block_edges, block_seeds: propagate_labels(
                block_edges, block_seeds, only_kept
            ),
            schema,
        )


def _relax_edges(edges: Snapshot) -> list[DataFrame]:
    """Relax edges until convergence and return each iteration's ``node, distance`` updates."""
    updates, previous_row_count = [], math.inf
    while (lower_bound := edges.measures["best_offer"]) is not None:
        num_blocks = count_blocks(
            edges.frame.sparkSession, edges.rows, use_all_cores=not updates
        )
        if num_blocks > 1 and 2 * edges.rows > previous_row_count:
            return [
                *updates,
                _search_across_blocks(edges, _PartitionedEdges(edges, num_blocks)),
            ]
        sorted_edges = blocks_by_source(edges.frame, num_blocks).sortWithinPartitions(
            "place", "source"
        )
        relaxed = sorted_edges.drop("place").mapInArrow(
            partial(relax, floor=lower_bound if num_blocks > 1 else math.inf),
            edges.frame.schema,
        )
        relaxed = snapshot_to_parquet(relaxed).frame if num_blocks > 1 else relaxed
        improved_nodes = relaxed.where("target IS NULL").select(
            "source", "source_distance"
        )
        updates.append(improved_nodes.toDF("node", "distance"))
        if num_blocks == 1:
            break
        previous_row_count = edges.rows
        edges = _update_distances(
            relaxed.where("target IS NOT NULL"), _min_distance_per_node(updates[-1:])
        )
    return updates


def _search_across_blocks(edges: Snapshot, blocks: _PartitionedEdges) -> DataFrame:
    """Compute distances across blocks, using the contracted graph if it is small enough.

    Long roads contract well. Dense meshes do not, so their blocks exchange boundary distances.
    """
    relaxable_edges = edges.frame.where(_IS_SHORTER)
    goals = relaxable_edges.selectExpr("target AS node", "target_distance AS distance")
    contracted = _snapshot_edges(blocks.shortcuts())
    is_sparse = 2 * contracted.rows < edges.rows
    distances = _min_distance_per_node(
        [goals, *(_relax_edges(contracted) if is_sparse else [])]
    )
    distances = distances.selectExpr("*", "0L AS label")
    return blocks.fill_in(distances if is_sparse else blocks.exchange(distances)).drop(
        "label"
    )


def _with_goals(edges: DataFrame, goals: DataFrame, upper_bound: str) -> Snapshot:
    initial_distances = (
        f"{upper_bound} AS {endpoint}_distance" for endpoint in _ENDPOINT_COLUMNS
    )
    return _update_distances(
        edges.selectExpr(*_ENDPOINT_COLUMNS, "cost", *initial_distances), goals
    )


def _update_distances(edges: DataFrame, distances: DataFrame) -> Snapshot:
    """Update the source and target distances of each edge where the new distance is shorter."""
    columns = edges.columns
    for endpoint in _ENDPOINT_COLUMNS:
        edges = lookup_join(
            edges, distances.toDF(endpoint, "distance"), [endpoint], "left"
        )
        edges = edges.withColumn(
            f"{endpoint}_distance", F.least(f"{endpoint}_distance", "distance")
        )
        edges = edges.selectExpr(*columns)
    return _snapshot_edges(edges)


def _snapshot_edges(edges: DataFrame) -> Snapshot:
    """Snapshot edges and record ``best_offer``, a lower bound on any distance found later."""
    return snapshot_to_parquet(
        edges, best_offer=f"min(IF({_IS_SHORTER}, {_CANDIDATE_DISTANCE}, NULL))"
    )


def _min_distance_per_node(distances: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, distances)
        .groupBy("node")
        .agg(*aliased_columns(distance="min(distance)"))
    )
