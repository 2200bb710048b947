"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of ``links`` (``a``, ``b``) but the smallest ones.

    Every round hangs each node's neighbours on the smallest of them (first the
    larger neighbours, then the smaller ones) until each component is a star
    around its smallest node. The number of rounds grows with the logarithm of
    the nodes. Each round's links are stored, so a lost executor costs one round.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(smaller.union(least).distinct(), "links")
