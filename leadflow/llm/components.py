"""Connected components of links between records, as joins and aggregates.

Two steps alternate until nothing changes. The first links every larger
neighbour of a node to the node's smallest neighbour, the second links every
smaller neighbour and the node itself to it. Long chains halve each time, and
each component ends as a star around its smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from leadflow.llm.storage import Workspace


def _attach_to_smallest(pairs: DataFrame, keep_node: bool) -> DataFrame:
    """Link the ``other`` of each pair, and the node itself if ``keep_node``,
    to the smallest among a node and its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low")).withColumn(
        "low", F.least("low", "node"))
    linked = pairs.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    if keep_node:
        linked = linked.unionByName(smallest.select("node", F.col("low").alias("other")))
    return linked.where("node <> other").distinct()


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links don't matter. Returns (node, component) for nodes with a link to
    another one. Links with a null end are ignored.
    """
    a, b = links.columns
    edges = work.save(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _attach_to_smallest_larger(both)
        after = work.save(_attach_to_smallest(larger, keep_node=True))
        work.drop(edges)
        edges = after
    return edges.select("node", F.col("other").alias("component"))


def _attach_to_smallest_larger(both: DataFrame) -> DataFrame:
    """Link each neighbour that is larger than a node to that node's smallest neighbour."""
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("low", "node"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
