"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventflow.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node in ``links (a, b)``; a component is named by its least node.

    Each pass merges every node into the neighbour that comes first in an
    order drawn anew for that pass, and carries on with the links between
    merged nodes. A constant share of the nodes goes in each pass, whatever
    the shape of the graph, so long chains take few passes too. Links of a
    node to itself, nulls and repeated links do no harm; no links, no rows.
    """
    links = saved(links.where("a != b").distinct())
    labels = None
    turn = 0
    while not links.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("id"))
        both = links.select("a", "b").union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("least"))
        merged = saved(first.select(F.col("a").alias("node"), F.least("least", order("a"))["id"].alias("into")))
        if labels is None:
            labels = merged.withColumnRenamed("into", "root")
        else:
            labels = labels.join(merged, labels.root == merged.node, "left").select(
                labels.node, F.coalesce("into", "root").alias("root"))
        ends = [merged.select(F.col("node").alias(x), F.col("into").alias(f"to_{x}")) for x in "ab"]
        links = saved(links.join(ends[0], "a").join(ends[1], "b").where("to_a != to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = saved(labels)
    names = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(names, "root").select("node", "component")
