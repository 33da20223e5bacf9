"""Connected components of links, and the local part of finding them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import saved


def connected(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (long columns a and b): node, component.

    A component is named by its smallest node.  Every round contracts each node
    into its first neighbour.  Links mostly lead to the smallest member of a
    group, so nodes are in their own order and such a group is done at once.
    Every fourth round takes a random order, which leaves a fraction of any
    graph's nodes, so rounds grow with the logarithm of the links at most.
    """
    edges = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                  "links")
    labels = edges.select("a").union(edges.select("b")).distinct().toDF("node").withColumn("label", F.col("node"))
    round_no = 0
    while not edges.isEmpty():
        round_no += 1
        rank = (lambda node: F.col(node)) if round_no % 4 else (lambda node: F.xxhash64(node, F.lit(round_no)))
        order = lambda node: F.struct(rank(node).alias("rank"), F.col(node).alias("to"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = saved(both.groupBy("a").agg(F.min(order("b")).alias("first"))
                     .select(F.col("a").alias("from"), F.least("first", order("a"))["to"].alias("to")), "contracted")
        labels = saved(labels.join(into, labels["label"] == into["from"], "left")
                       .select("node", F.coalesce("to", "label").alias("label")), "labels")
        for end in ("a", "b"):
            edges = edges.join(into, edges[end] == into["from"]).drop(end, "from").withColumnRenamed("to", end)
        edges = saved(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                      .distinct(), "links")
    names = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(names, "label").select("node", "component")


def spanning_links(rows: np.ndarray, others: np.ndarray, nodes: int) -> np.ndarray:
    """For links between positions, the smallest position that each can reach."""
    reach = np.arange(nodes)
    while True:
        least = np.minimum(reach[rows], reach[others])
        before = reach.copy()
        np.minimum.at(reach, rows, least)
        np.minimum.at(reach, others, least)
        reach = reach[reach]
        if (reach == before).all():
            return reach


def in_block_pairs(rows: DataFrame, key: str) -> DataFrame:
    """Deal the rows of a group into its ``blocks`` blocks and copy each to the pairs it takes part in.

    Adds block, low and high: a task that gets all rows of one (low, high) pair
    compares block low with block high, and all pairs cover the whole group.
    """
    block = F.pmod(F.xxhash64(key), "blocks").cast("int")
    return (rows.withColumn("block", block)
            .withColumn("with_", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "with_"), "high": F.greatest("block", "with_")})
            .drop("with_", "blocks"))
