"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node of ``links`` (columns ``a`` and ``b``) can reach, as ``node`` and ``component``.

    Every round, each node hands the smallest neighbour it knows to all its larger and then to all its
    smaller neighbours, which at least halves long chains.  The table shrinks towards one link per
    node, and a round that changes nothing ends the search.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = stored(smaller.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
