"""Connected components of a graph that is never collected: alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace


def contracted(edges: DataFrame, work: Workspace, name: str = "edges") -> DataFrame:
    """One round: every node is linked to its smallest neighbour, and what was connected stays so.

    Edges come back with a > b. Long chains shrink by half or more and hubs never gather their neighbours in one group.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = work.save(large.where("a <> b").distinct(), "large")
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    edges = work.save(small.unionByName(low.withColumnRenamed("low", "b")).where("a <> b").distinct(), name)
    work.drop("large")
    return edges


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, or only edges to larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or up = 1 and least = 0").isEmpty()


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Smallest node reachable from each node of the undirected edges (a, b), as (node, component)."""
    done = 0
    while True:
        edges = contracted(edges, work, f"edges-{done}")
        if done:
            work.drop(f"edges-{done - 1}")
        if _all_stars(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        done += 1
