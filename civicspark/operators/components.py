"""Connected components and paths of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node is linked to.

    `edges` has columns a and b of one type. Every node starts with its own
    label and takes, each round, the smallest label among its neighbours and
    then that label's own label, so a chain closes in about as many rounds as
    its length has binary digits. Rounds go on until no label changes. Each
    round's labels are checkpointed in the shared folder, so a lost executor
    repeats one round at most.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    changed = F.count_if(F.col("component") < F.col("was")).alias("changed")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        stepped = labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        jump = stepped.select(F.col("node").alias("via"), F.col("component").alias("far"))
        labels = stepped.join(jump, stepped["component"] == jump["via"]).select(
            "node", F.least("component", "far").alias("component"), "was").checkpoint()
        if labels.agg(changed).first()["changed"] == 0:
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def fewest_steps(edges: DataFrame) -> DataFrame:
    """(a, b, steps) for every b that one or more edges lead to from a.

    `edges` has columns a and b and is followed from a to b. Each round extends
    the pairs found last by one edge and keeps those that are new, so a pair
    has the length of its shortest path and cycles end. A node reaches itself
    only over edges that lead back to it. Nulls are no nodes. Rounds are
    checkpointed in the shared folder.
    """
    edges = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("a", "b").distinct().checkpoint()
    onward = edges.select(F.col("a").alias("via"), F.col("b").alias("next"))
    found = last = edges.withColumn("steps", F.lit(1))
    while True:
        last = last.join(onward, F.col("b") == F.col("via")).select(
            "a", F.col("next").alias("b"), (F.col("steps") + 1).alias("steps")).distinct().join(
            found.select("a", "b"), ["a", "b"], "left_anti").checkpoint()
        if last.isEmpty():
            return found
        found = found.union(last).checkpoint()
