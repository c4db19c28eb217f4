"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.llm.stored import stored


def _stars(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour: one large-star and one small-star step."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
    large = large.distinct()
    small = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(small, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(small.select("a", F.col("m").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node reachable. Alternating star steps move
    links towards the smallest nodes until nothing changes; that takes a number
    of steps that grows with the logarithm of the longest chain.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    state = None
    while True:
        new = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if new == state or not new[0]:
            break
        state, links = new, stored(_stars(links), "star-links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
