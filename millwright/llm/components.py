"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.workspace import Workspace


def connected_components(links: DataFrame, space: Workspace, name: str) -> DataFrame:
    """The component of every linked node: columns ``node``, ``component`` (its smallest node).

    ``links`` has columns ``a`` and ``b``; direction, repetition and loops do
    not matter.  Each step points every node of a neighbourhood at the
    smallest node in it, first from the larger neighbours' side, then from
    the smaller; the links shrink to stars in about log(n) steps.  Minima
    are combined before the shuffle, so a node with very many links is no
    bottleneck.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = space.save(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct(), f"{name}-0")
    step, before = 0, None
    while True:
        size, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, total) == before or not size:
            break
        before = (size, total)
        step += 1
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(nearest, "u").select(F.col("m").alias("a"), F.col("v").alias("b")).distinct()
        smallest = large.groupBy("b").agg(F.min("a").alias("m"))
        small = (
            large.join(smallest, "b")
            .select(F.explode(F.array("a", "b")).alias("b"), F.col("m").alias("a"))
            .where("a <> b")
            .select("a", "b")
            .distinct()
        )
        edges = space.save(small, f"{name}-{step}")
        space.drop(f"{name}-{step - 1}")
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
