"""Connected components of a graph of links, with every round written to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoframe.llm.text import written


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches. ``links`` has longs ``a`` and ``b``.

    Rounds tie every node to the smallest of its neighbours, first its larger
    neighbours, then its smaller ones, until each component is a star. The
    number of rounds grows with the logarithm of the graph's size.
    """
    pairs = lambda df, a, b: df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges, before = written(pairs(links, "a", "b"), "links"), None
    while (now := tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = pairs(both.join(least, "a").where("b > a"), "b", "m")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        edges = written(pairs(smaller.select("b", "m").unionAll(smaller.select(F.col("a").alias("b"), "m")), "b", "m"), "links")
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
