"""Connected components of a link table, by alternating star contractions.

Links stay in Spark tables. Each pass points the neighbours of a node at
the smallest node it knows; the passes end when the links no longer
change, which takes a number of passes that grows with the logarithm of
the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest of its neighbourhood."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them; links run from larger to smaller."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node but the smallest of each component.

    ``links`` has two columns of one orderable type; order, repeats,
    self-links and links with NULL don't matter.
    """
    links = links.toDF("x", "y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"), "x", "y")
    links = links.where("a > b and x is not null and y is not null").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = _small_star(_large_star(links)).checkpoint()
