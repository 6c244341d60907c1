"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``, both long).

    ``component`` is the smallest node reachable. Links are rewired in
    alternating steps: each node's larger neighbours are tied to its
    smallest neighbour, then its smaller neighbours are. Both steps only
    take minima and joins, so a node with very many links is aggregated
    before it is shuffled, and the number of links never grows. The work
    ends when a step changes nothing: every node then points at its root.
    Links with a null end or from a node to itself are ignored.
    """
    stars = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .filter("a is not null and b is not null and a != b").distinct())
    stars, before = settle(stars), None
    while True:
        size = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == before or not size[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = tuple(size)
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        wide = (both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(lowest.filter("low < a").select("a", F.col("low").alias("b"))).distinct())
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        near = (wide.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        stars = settle(near)
