"""Connected components of a graph of any size and shape, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusforge.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a and b); a component is named by its
    smallest node.

    Each round hangs the larger neighbours of every node below its smallest neighbour, then does the same
    for the smaller ones, until every node hangs below the smallest of its component. Long chains shrink
    by half or more in a round, and only the links themselves are ever stored, never all pairs of a
    component. Links with a NULL end are left out.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    edges = checkpoint(links.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links")
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        larger = both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()
        least = larger.groupBy("hi").agg(F.min("lo").alias("root"))
        smaller = larger.join(least, "hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        edges = checkpoint(smaller.unionByName(least.withColumnRenamed("root", "lo")).where("hi <> lo").distinct(), "links")
        before, now = now, _fingerprint(edges)
    return nodes.join(edges.select(F.col("hi").alias("node"), "lo"), "node", "left").select(
        "node", F.coalesce("lo", "node").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    """Two equal ones mean that a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
