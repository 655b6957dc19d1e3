"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildledger.session import cut_lineage


def connected_components(links: DataFrame, save: Callable[[DataFrame], DataFrame] = cut_lineage) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: the smallest node it can reach.

    Each round points the larger neighbours of a node at its smallest neighbour, then does the
    same among the smaller ones. Links never grow in number and become stars around the
    smallest nodes, which ends the rounds. Self links are ignored. ``save`` stores the links
    of a round and returns a reader of them.
    """
    ordered = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = save(links.where("a <> b").select(ordered.alias("e")).select("e.*").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = save(small.union(smallest).distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
