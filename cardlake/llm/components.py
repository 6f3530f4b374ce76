"""Connected components of a graph, each labelled by its smallest node."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnotnull

from cardlake.llm.corpus import materialize_and_count
from cardlake.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a smaller `root`.

    Each iteration links a node's other roots to its smallest root, then redirects every edge to its
    root's smallest root (pointer jumping). This halves path lengths, so few iterations are needed.
    The smallest node of a component has no output row.
    """
    edges = edges.filter("root < node").select("node", "root")
    num_changed = True
    while num_changed:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        relinked_edges = lookup(edges, min_roots, ["node"]).selectExpr(
            "IF(root = least, node, root) AS node",
            "least AS root",
            "root <> least AS forked",
        )
        compressed_edges = (
            lookup(relinked_edges, min_roots.toDF("root", "next"), ["root"], "left")
            .groupBy("node", coalesce("next", "root").alias("root"))
            .agg(bool_or(col("forked") | isnotnull("next")).alias("changed"))
        )
        edges, num_changed = materialize_and_count(compressed_edges, col("changed"))
    return edges.drop("changed")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph indexed from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
