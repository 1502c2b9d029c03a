"""Connected components of road networks, whose paths are far too long for one shuffle per hop.

Edges are partitioned into blocks by locality. Each task solves its block exactly, leaving only
cross-block connections for the next pass. Nodes are numeric structs, held in an edge's ``source``
and ``target`` columns.
"""

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailweave.functions.sql import aliased_columns
from trailweave.kernels.graphs import label_connected, label_cycles
from trailweave.operators.blocks import count_blocks, partition_by_range
from trailweave.operators.joins import keep_keys, lookup_join
from trailweave.operators.paths import blocks_by_source, shortest_distances
from trailweave.session import run_concurrently
from trailweave.settings import BLOCK_ROWS
from trailweave.sources.scratch import Snapshot, snapshot, snapshot_to_parquet

# A pass has stalled if more than this fraction of the open edges remains.
_STALL_RATIO = 0.9
# An edge is open while it may still lie on a cycle.
_OPEN_EDGE_METRICS = {"open_edges": "count_if(is_open)"}


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for every edge endpoint, labelled with its component's minimum node.

    Edges need a ``place`` column: a numeric locality key that is similar for edges likely to touch.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    remaining, levels = snapshot(edges), []
    for iteration in count():
        num_blocks = count_blocks(
            edges.sparkSession, remaining.rows, use_all_cores=iteration == 0
        )
        labelled = partition_by_range(
            remaining.frame, num_blocks, "place", "source", "target"
        ).mapInArrow(
            label_connected, f"node {node_type}, label {node_type}, place bigint"
        )
        if num_blocks == 1:
            levels.append(labelled.select("node", "label"))
            break
        # A node has at most one label per block.
        labels = aliased_columns(labels="sort_array(collect_set(struct(label, place)))")
        labels_by_node = snapshot(labelled.groupBy("node").agg(*labels)).frame
        levels.append(labels_by_node.selectExpr("node", "labels[0].label AS label"))
        remaining = snapshot(_build_label_edges(labels_by_node, iteration))

    def propagate_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
        joined = fine.join(coarse.toDF("label", "root"), "label", "left")
        return joined.selectExpr("node", "coalesce(root, label) AS label")

    return reduce(propagate_labels, reversed(levels))


def condense(edges: DataFrame) -> DataFrame:
    """Contract each strongly connected component to its minimum node.

    Returns the distinct ``source, target`` edges between components, plus one self-loop per
    component with its size in ``points``. Each pass contracts the cycles within blocks and then
    closes the edges at sources and sinks. If progress stalls while the graph still exceeds one
    block, it is split by reachability from pivots.
    """
    with_loops = (
        "stack(3, source, target, source, source, target, target) AS (source, target)"
    )
    edge_exprs = (
        "*",
        "bigint(source = target) AS points",
        "source != target AS is_open",
    )
    graph = snapshot_to_parquet(
        edges.selectExpr(with_loops).distinct().selectExpr(*edge_exprs),
        **_OPEN_EDGE_METRICS,
    )
    block_rows = BLOCK_ROWS.of(edges.sparkSession)

    def contract_and_snapshot(labels: DataFrame) -> Snapshot:
        return graph.succeeded_by(_contract(graph.frame, labels), **_OPEN_EDGE_METRICS)

    for iteration in count():
        open_edges_before = graph.measures["open_edges"]
        num_blocks = count_blocks(
            edges.sparkSession, open_edges_before, use_all_cores=iteration == 0
        )
        cycles = _find_cycles_within_blocks(graph.frame, num_blocks)
        if num_blocks == 1:
            return _contract(graph.frame, cycles).drop("is_open")
        graph = contract_and_snapshot(cycles)
        if graph.measures["open_edges"] > block_rows:
            graph = contract_and_snapshot(_isolate_sources_and_sinks(graph.frame))
        if graph.measures["open_edges"] > max(
            block_rows, _STALL_RATIO * open_edges_before
        ):
            graph = contract_and_snapshot(_split_at_pivots(graph.frame, iteration))


def _build_label_edges(labels_by_node: DataFrame, seed: int) -> DataFrame:
    """Build edges connecting the labels assigned to the same node.

    Each edge takes the ``place`` of one endpoint, chosen by hash. This co-locates star subgraphs in
    single blocks, so the graph shrinks even if ``place`` carries no locality information.
    """
    is_first = f"xxhash64(one.label, {seed}) < xxhash64(other.label, {seed})"
    return (
        labels_by_node.selectExpr("labels[0] AS one", "explode(labels) AS other")
        .where("one.label != other.label")
        .selectExpr(f"IF({is_first}, array(one, other), array(other, one)) AS ends")
        .groupBy(*aliased_columns(source="ends[0].label", target="ends[1].label"))
        .agg(*aliased_columns(place="min(ends[0].place)"))
    )


def _contract(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply ``node, label, zone``: merge nodes with the same label and close edges between zones."""
    for endpoint in ("source", "target"):
        graph = lookup_join(
            graph,
            labels.toDF(endpoint, f"{endpoint}_label", f"{endpoint}_zone"),
            [endpoint],
            "left",
        )
    relabelled_endpoints = aliased_columns(
        source="coalesce(source_label, source)", target="coalesce(target_label, target)"
    )
    merged = graph.groupBy(*relabelled_endpoints).agg(
        *aliased_columns(
            points="sum(points)",
            is_open="bool_and(is_open AND source_zone <=> target_zone)",
        )
    )
    return merged.withColumn("is_open", F.expr("is_open AND source != target"))


def _find_cycles_within_blocks(graph: DataFrame, num_blocks: int) -> DataFrame:
    edges = graph.where("is_open").select("source", "target")
    schema = edges.toDF("node", "label").schema
    labels = blocks_by_source(edges, num_blocks).mapInArrow(label_cycles, schema)
    # Block boundaries are sampled, so materialize the labels to keep both endpoint joins consistent.
    return snapshot(
        labels.groupBy("node").agg(*aliased_columns(label="min(label)", zone="NULL"))
    ).frame


def _isolate_sources_and_sinks(graph: DataFrame) -> DataFrame:
    """Assign a separate zone to each node whose open edges are all incoming or all outgoing."""
    endpoints = graph.where("is_open").selectExpr(
        "posexplode(array(source, target)) AS (side, node)"
    )
    per_node = endpoints.groupBy("node").agg(
        *aliased_columns(is_dead_end="min(side) = max(side)")
    )
    return per_node.where("is_dead_end").selectExpr(
        "node", "node AS label", "node AS zone"
    )


def _split_at_pivots(graph: DataFrame, seed: int) -> DataFrame:
    """Label the pivots' strongly connected components and assign zones that no cycle crosses.

    Nodes are ranked by descending size, with ties broken at random. A node's zone pairs the best
    rank it can reach with the best rank that can reach it. If the two are equal, the node is
    strongly connected to that pivot.
    """
    edges = graph.where("is_open").selectExpr("source", "target", "0D AS cost")
    endpoints = edges.selectExpr("explode(array(source, target)) AS source").distinct()
    ranks = snapshot_to_parquet(
        keep_keys(graph.where("source = target"), endpoints)
        .orderBy(F.desc("points"), F.xxhash64("source", F.lit(seed)), "source")
        .selectExpr(
            "source AS node", "double(monotonically_increasing_id()) AS distance"
        )
    ).frame
    reaches, reached_by = run_concurrently(
        graph.sparkSession,
        partial(shortest_distances, edges, ranks),
        partial(shortest_distances, edges.toDF("target", "source", "cost"), ranks),
    )
    zones = reaches.toDF("node", "down").join(reached_by.toDF("node", "up"), "node")
    zones = snapshot_to_parquet(
        zones.selectExpr("node", "struct(down, up) AS zone")
    ).frame
    roots = (
        zones.where("zone.down = zone.up")
        .groupBy("zone")
        .agg(*aliased_columns(label="min(node)"))
    )
    return lookup_join(zones, roots, ["zone"], "left").select("node", "label", "zone")
