"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.operators.relational import join_lookup
from scopesift.scratch import checkpoint, materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    return oriented_edges.filter("node != lower").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in the edges (a, b); root is the component's smallest node.

    In each iteration, a node takes its smallest neighbor as its parent. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). The edge count never
    grows and path lengths halve, so few iterations are needed. Edges with a null endpoint are ignored.
    """
    edges = materialize(_canonicalize_edges(edges), "edges")
    while True:
        parents = checkpoint(edges.groupBy("node").agg(F.min("lower").alias("root")))
        joined = join_lookup(edges, parents, ["node"], ["lower"])
        joined = join_lookup(
            joined, parents.toDF("lower", "beyond"), ["lower"], ["node"], "left"
        )
        joined = checkpoint(joined.withColumn("b", F.coalesce("beyond", "lower")))
        if joined.filter("root != b").isEmpty():
            return parents
        edges = materialize(
            _canonicalize_edges(
                joined.withColumn("a", F.expr("if(lower = root, node, root)"))
            ),
            "edges",
        )
