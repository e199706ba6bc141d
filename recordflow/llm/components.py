"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the graph with the edges ``(a, b)``; both are bigints.

    The component is its smallest node.  Each step joins every node's larger
    neighbours, then its smaller ones, to the smallest node it knows, which shortens
    paths to stars in a number of steps that grows with the logarithm of the longest
    path.  Links stay distributed and every step is checkpointed.  Nodes without an
    edge, edges with a null end, and self-links give no row.
    """
    work_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = _to_smallest(_to_smallest_above(edges)).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
