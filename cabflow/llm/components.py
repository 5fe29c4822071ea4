"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``: the smallest node it reaches.

    Alternates two steps until nothing changes.  The first points each node's
    larger neighbours at the smallest node it sees; the second does the same
    with its smaller neighbours.  Both keep the components as they are and
    end, after a number of rounds that grows with the logarithm of the longest path, in
    stars around the smallest nodes.  Neighbours are never gathered in a list,
    so a node with very many of them is only a larger aggregate.  An empty
    edge table gives an empty result; self-links and repeated links are
    ignored.
    """
    links = materialise(_larger_first(edges.select("a", "b")), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = _larger_first(both.where("b > a").join(low, "a")
                              .select(F.col("b").alias("a"), F.col("low").alias("b"))
                              .unionByName(low.where("low < a").select("a", F.col("low").alias("b"))))
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        links = _larger_first(links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                              .unionByName(low.select("a", F.col("low").alias("b"))))
        links = materialise(links, "components")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _larger_first(links: DataFrame) -> DataFrame:
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
