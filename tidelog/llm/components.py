"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.rows import written


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's neighbours to the smallest one of them.

    With ``larger`` only neighbours above the node move, else only those below
    it and the node itself.  Every link (a, b) has a > b, before and after.
    """
    around = both_ways(links) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """For every linked node (``node``) the smallest node of its component (``component``).

    ``links`` has columns a and b.  Alternating the two star steps makes each
    component a star around its smallest node; the number of rounds grows with
    the logarithm of the number of nodes.  Every round is written to the shared
    folder, so a lost executor costs one round at most.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = written(ordered.distinct(), "components")
    while True:
        after = written(star(star(now, larger=True), larger=False), "components")
        sums = [df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first() for df in (now, after)]
        now = after
        if sums[0] == sums[1]:
            break
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
