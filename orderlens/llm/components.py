"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_lowest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours, and itself, to the lowest among them."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the lowest node it is connected to) of every linked node.

    ``links`` has the columns ``a`` and ``b``.  Every round hangs each
    neighbourhood under its lowest node, alternating between higher and lower
    neighbours; the number of rounds grows with the logarithm of the graph's
    size.  Rounds are written to the shared folder.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").distinct()

    def fingerprint(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = saved(tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                    "links")
    before = None
    while (now := fingerprint(current)) != before:
        before = now
        higher = _to_lowest(_both_ways(current)).where("a > b")
        current = saved(tidy(_to_lowest(tidy(higher)).where("a > b")), "links")
    roots = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
