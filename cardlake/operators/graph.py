"""Iterative graph operators. A graph is a DataFrame of undirected edges between nodes `a` and `b`.

Iterations are materialized to shared storage, which truncates lineage and limits recomputation after
executor loss. Edge-to-node joins salt high-degree nodes, and adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from cardlake.frames import observe_row_count, can_broadcast
from cardlake.operators.joins import HotKeys, lookup
from cardlake.storage.scratch import ScratchScope, materialize

_CHAIN_PRUNING_INTERVAL = 6
_MATERIALIZE_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by one of the component's nodes.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This
    shrinks any graph by a constant factor, so even a long chain needs only a logarithmic number
    of iterations (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    with ScratchScope() as scratch:
        graph, edge_count = _materialize_and_count(edges.select("a", "b"))
        mappings: list[DataFrame] = []
        while edge_count:
            mappings.append(
                materialize(_select_representatives(graph, seed=len(mappings)))
            )
            contracted = _join_endpoints(graph, mappings[-1], "inner").selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            graph, edge_count = _materialize_and_count(
                contracted.filter("a <> b").distinct()
            )

        labels = edges.selectExpr("a AS node", "a AS component").limit(0)
        for mapping in reversed(mappings):
            resolved = lookup(
                mapping, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
            )
            labels = resolved.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return scratch.keep(labels)


def two_core(edges: DataFrame) -> DataFrame:
    """Return the 2-core of the distinct edges: the largest subgraph with all degrees at least 2.

    Edges keep their columns and gain `degree_a` and `degree_b` within the core. Leaves are pruned
    until none remain. That takes one iteration per node of a dangling chain, so entire chains
    are detected and removed every few iterations.
    """
    is_leaf = col("degree") == 1
    with ScratchScope() as scratch:
        graph = materialize(edges)
        for iteration in count(1):
            degrees, leaf_count = _materialize_and_count(
                _compute_degrees(graph), is_leaf
            )
            if not leaf_count:
                break
            nodes_to_prune = degrees.filter(is_leaf).select("node")
            if iteration % _CHAIN_PRUNING_INTERVAL == 0:
                nodes_to_prune = materialize(
                    nodes_to_prune.union(
                        _find_dangling_chains(graph, degrees)
                    ).distinct()
                )
            graph = materialize(_join_endpoints(graph, nodes_to_prune, "anti"))
        return scratch.keep(_join_endpoints(graph, degrees, "inner"))


def propagate_scores(
    nodes: DataFrame, edges: DataFrame, restart_prob: float, steps: int
) -> DataFrame:
    """Propagate each node's `own` score along edges by `weight`, and add the final `score`.

    Each step synchronously updates every node to `restart_prob` times its own score plus
    `1 - restart_prob` times the weighted mean of its neighbours' previous scores. Every `node`
    must have an edge. The edges are read several times, so they should be materialized.
    """
    with ScratchScope() as scratch:
        # Numeric IDs are cheaper to shuffle than names. Materialize them so they stay stable.
        indexed_nodes = materialize(
            nodes.withColumn("id", monotonically_increasing_id())
        )
        indexed_edges = _join_endpoints(
            edges, indexed_nodes.select("node", "id", "own"), "inner"
        )
        stack_expr = (
            "stack(2, id_a, id_b, own_b, id_b, id_a, own_a) AS (id, target, own)"
        )
        # Co-locate edges by target so that most aggregation happens map-side, before the shuffle.
        directed_edges = materialize(
            indexed_edges.selectExpr(stack_expr, "weight").hint("rebalance", "target")
        )
        scores = indexed_nodes.selectExpr("id", "own AS score")
        # Every step has one score per node, so a single broadcast size check covers all steps.
        use_broadcast = can_broadcast(scores)
        hot_keys = HotKeys(directed_edges, ["id"])

        def join_scores_to_edges(scores: DataFrame) -> DataFrame:
            if use_broadcast:
                return directed_edges.join(broadcast(scores), "id")
            # Without hot keys, a plain join reuses the scores' partitioning from the previous step.
            return (
                hot_keys.lookup(directed_edges, scores)
                if hot_keys.exist()
                else directed_edges.join(scores, "id")
            )

        weighted_mean = F.sum(col("weight") * col("score")) / F.sum("weight")
        next_score = (
            restart_prob * F.max("own") + (1 - restart_prob) * weighted_mean
        ).alias("score")
        for step in range(1, steps + 1):
            scores = (
                join_scores_to_edges(scores)
                .groupBy(col("target").alias("id"))
                .agg(next_score)
            )
            if step % _MATERIALIZE_INTERVAL == 0 and step < steps:
                scores = materialize(scores)
        return scratch.keep(indexed_nodes.join(scores, "id").drop("id"))


def _materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    df, get_row_count = observe_row_count(df, condition)
    return materialize(df), get_row_count()


def _join_endpoints(edges: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Join edges to `nodes` on both endpoints, suffixing the other node columns with _a and _b."""
    joined = edges
    for endpoint in ("a", "b"):
        names = (
            endpoint if name == "node" else f"{name}_{endpoint}"
            for name in nodes.columns
        )
        joined = HotKeys(edges, [endpoint]).lookup(joined, nodes.toDF(*names), how)
    return joined


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return _symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("rank"), col(column).alias("name")
        )

    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(sort_key("neighbour")).alias("best"))
    )
    return min_neighbours.select(
        "node", least("best", sort_key("node"))["name"].alias("leader")
    )


def _find_dangling_chains(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the nodes of every unbranched path that ends in a leaf."""
    chain_edges = _join_endpoints(
        edges, degrees.filter("degree <= 2").select("node"), "semi"
    )
    chains = connected_components(chain_edges)
    dangling = (
        chains.join(degrees.filter("degree = 1"), "node", "semi")
        .select("component")
        .distinct()
    )
    return lookup(chains, dangling, ["component"], "semi").select("node")
