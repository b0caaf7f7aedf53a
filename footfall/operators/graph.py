"""Graph algorithms using iterative joins, materializing intermediate results to truncate lineage.

Edge DataFrames have `source` and `target` columns; node DataFrames have a `node` column.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import (
    fits_broadcast,
    detect_hot_keys,
    lookup,
    replicate_for_salts,
    with_salt,
)
from footfall.scratch import materialize
from footfall.session import EDGES_PER_TASK

# Number of iterations in one query plan before the result is materialized and checked.
_ITERATIONS_PER_CHECK = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every node connected to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is replaced by the
    member of its neighbourhood with the smallest hash, and self-loops are dropped. The graph never
    grows and shrinks by a constant factor per iteration, so long chains converge quickly.
    Once at most `EDGES_PER_TASK` edges remain, the contracted graph is labelled in memory.
    """
    max_edges = EDGES_PER_TASK.of(edges.sparkSession)
    mappings = []
    while (edges := materialize(_normalize_edges(edges))).count() > max_edges:
        mappings.append(materialize(_choose_representatives(edges, seed=len(mappings))))
        for endpoint in ("source", "target"):
            mapped_edges = lookup(
                edges, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = mapped_edges.drop(endpoint).withColumnRenamed("place", endpoint)

    schema = edges.toDF("node", "component").schema
    labels = materialize(edges.groupBy().applyInArrow(label_components, schema))
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, labels.withColumnRenamed("node", "place"), ["place"], "left"
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, place) AS component")
        )
    return labels


def label_components(edges: pa.Table) -> pa.Table:
    """Label each `node` of an in-memory edge list with the smallest node in its `component`."""
    endpoints = pa.concat_arrays(
        [edges[name].combine_chunks() for name in ("source", "target")]
    )
    nodes, node_indices = np.unique(
        endpoints.to_numpy(zero_copy_only=False), return_inverse=True
    )
    sources, targets = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while ((left := roots[sources]) != (right := roots[targets])).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    nodes = pa.array(nodes, endpoints.type)
    return pa.table({"node": nodes, "component": nodes.take(roots)})


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    return edges.filter("source <> target").selectExpr(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    source, target = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("place"),
        )
        for endpoint in ("source", "target")
    )
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            F.least(source, target),
        )
        .toDF("node", "offer")
        .groupBy("node")
        .agg(F.min("offer")["place"].alias("place"))
    )


def compute_shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute each reachable node's `depth` by directed breadth-first search from `start_nodes`.

    `via` is the node's smallest predecessor at the previous depth. Each level expands only the
    current frontier, so every edge is traversed once.
    """
    join_edges = _prepare_edge_join(
        materialize(edges.selectExpr("source AS node", "target")), "node"
    )
    frontier = start_nodes.selectExpr(
        "node", "0 AS depth", "nullif(node, node) AS via"
    ).distinct()
    visited = frontier
    for depth in count(1):
        successors = (
            join_edges(frontier).groupBy("target").agg(F.min("node").alias("via"))
        )
        candidates = successors.selectExpr("target AS node", f"{depth} AS depth", "via")
        frontier = materialize(candidates.join(visited, "node", "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if depth % _ITERATIONS_PER_CHECK == 0:
            visited = materialize(visited)


def compute_pagerank_scores(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each node's PageRank `score`. Nodes must be strings and edges need a `weight`.

    Iterates until the maximum relative change between convergence checks is within `tolerance`.
    """
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    transitions = materialize(
        _build_transition_matrix(nodes, edges, damping, node_count)
    )
    join_transitions = _prepare_edge_join(transitions, "state")

    def propagate_ranks(ranks: DataFrame) -> DataFrame:
        contributions = join_transitions(ranks).groupBy(F.expr("next_state AS state"))
        return contributions.agg(F.expr("sum(mass * probability) AS mass"))

    ranks = transitions.filter("state = ''").selectExpr(
        "next_state AS state", "probability AS mass"
    )
    max_change = float("inf")
    while max_change > tolerance:
        previous_ranks = ranks.withColumnRenamed("mass", "previous")
        for _ in range(_ITERATIONS_PER_CHECK):
            ranks = propagate_ranks(ranks)
        ranks = materialize(ranks)
        joined = ranks.join(previous_ranks, "state")
        (max_change,) = joined.selectExpr("max(abs(1 - previous / mass))").first()

    node_ranks = ranks.filter("state <> ''")
    score = F.col("mass") / node_ranks.agg(F.sum("mass")).scalar()
    return node_ranks.select(F.expr("substr(state, 2) AS node"), score.alias("score"))


def _prepare_edge_join(
    edges: DataFrame, join_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that joins `edges` to a DataFrame with one row per join key."""
    if fits_broadcast(edges):
        return lambda df: df.join(F.broadcast(edges), join_key)
    if hot_keys := detect_hot_keys(edges, [join_key]):
        salted = materialize(with_salt(edges, [join_key], hot_keys))
        return lambda df: replicate_for_salts(df, [join_key], hot_keys).join(
            salted, [join_key, "_salt"]
        )
    return lambda df: df.join(edges, join_key)


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the random walk's transition matrix as (state, next_state, probability) rows.

    Teleportation goes through one virtual state to avoid linking every pair of nodes. This
    preserves relative scores and makes each iteration a single join and sum. The virtual state
    is the empty string, and a node's state is its name prefixed with a colon.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("total"))
    )
    edge_transitions = lookup(edges, out_weights, ["source"]).selectExpr(
        "':' || source", "':' || target", f"{damping}D * weight / total"
    )
    to_virtual = nodes.join(out_weights, F.expr("node = source"), "left").selectExpr(
        "':' || node", "''", f"if(total IS NULL, 1, 1 - {damping}D)"
    )
    from_virtual = nodes.selectExpr("''", "':' || node", f"{damping}D / {node_count}")
    # The self-loop makes the chain aperiodic; otherwise an edgeless graph would oscillate forever.
    self_loop = nodes.sparkSession.range(1).selectExpr("''", "''", f"1 - {damping}D")
    transitions = (
        edge_transitions.union(to_virtual).union(from_virtual).union(self_loop)
    )
    return transitions.toDF("state", "next_state", "probability")
