"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """`links` (a, b) with the `m` that `least` (a, m) gives for a.

    `least` comes grouped by a. Joined on a alone, the links of a node would have to meet in the task that
    holds its group. The hash as a second key makes Spark deal out both sides for this join, when it
    can split the links of a node with many, or copy a small `least` to all tasks.
    """
    spread = F.xxhash64("a").alias("spread")
    return links.select("*", spread).join(least.select("*", spread), ["a", "spread"]).drop("spread")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b): the smallest node that links reach.

    Alternates two steps until nothing changes: each node's larger neighbours, then its smaller
    ones, are hung on the smallest node in sight. Both group links by a node with `min` and join
    it back. The rounds needed grow with the logarithm of the number of nodes. The links of one
    node can be dealt to several tasks. Null ends and links of a node with itself are ignored.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _with_least(large, least).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        links = small.union(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    # Every remaining link now leads from a node to the smallest of its component.
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
