"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeyard.sources.staging import materialize


def _roots(parents: DataFrame) -> DataFrame:
    """``parents(node, name)`` with every node under the end of its chain of names, which halves at each step."""
    while True:
        above = parents.select(F.col("node").alias("name"), F.col("name").alias("above"))
        jumped = materialize(parents.join(above, "name").select(
            "node", F.col("above").alias("name"), (F.col("above") != F.col("name")).alias("moved")))
        parents = jumped.drop("moved")
        if jumped.filter("moved").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to one row ``(node, component)`` per linked node; a component is named by its smallest node.

    Every node hooks onto its smallest neighbour, and whole trees of hooked
    nodes become one node.  Links between such nodes are the next, smaller
    graph.  At most half of the nodes are left each time, and a tree of any
    depth takes a logarithmic number of steps.
    """
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    levels = []
    while not levels or not edges.isEmpty():
        parents = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("name")))
        levels.append(_roots(parents))
        first, second = (levels[-1].select(F.col("node").alias(side), F.col("name").alias(f"_{side}")) for side in "ab")
        edges = materialize(edges.join(first, "a").join(second, "b").filter("_a != _b").select(
            F.col("_a").alias("a"), F.col("_b").alias("b")).distinct())
    names = levels.pop()
    while levels:
        above = names.select(F.col("node").alias("name"), F.col("name").alias("above"))
        names = levels.pop().join(above, "name", "left").select("node", F.coalesce("above", "name").alias("name"))
    return names.withColumnRenamed("name", "component")
