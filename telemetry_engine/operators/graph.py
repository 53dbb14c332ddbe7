"""Connected components of a graph whose nodes are any orderable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_engine.session import materialize


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, label``: each node with the least node it reaches over ``links`` (``a, b``).

    Every round first ties the neighbours of a node to its least neighbour and
    then the node itself to the least it knows, so labels jump instead of
    moving one link at a time: rounds grow with the logarithm of the longest
    chain, and there is no limit on them.  Links are stored after each round,
    so none replays an earlier one.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    while True:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        tied = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = tied.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = tied.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        after = materialize(moved.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct())
        changed = after.join(links, ["hi", "lo"], "left_anti").limit(1).count() + links.join(after, ["hi", "lo"], "left_anti").limit(1).count()
        links = after
        if not changed:
            break
    labels = links.select(F.col("hi").alias("node"), F.col("lo").alias("label"))
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
