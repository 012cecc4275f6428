"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.llm.tables import stored


def _mark(edges: DataFrame) -> tuple:
    """Fingerprint of an edge set, to see whether a step changed it."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); the component is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each step links a node's neighbours to the smallest of them, so that after
    a number of steps that grows with the logarithm of the longest path, every
    component is a star. A step is an aggregation combined before the shuffle
    and a join that adaptive execution splits for hubs. Null ends are ignored.
    """
    now = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(moved.union(least.select("u", "m")).distinct(), "links")
        if (after := _mark(now)) == mark:
            break
        mark = after
    nodes = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(now.select("v", "v").distinct())
