"""Connected groups of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import checkpoint

MAX_ROUNDS = 100


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected(links: DataFrame) -> DataFrame:
    """Smallest id of the group of every id that has a link.

    ``links`` holds pairs (a, b) of ids in any order.  A round ties the larger
    neighbours of every id to its smallest neighbour, then the smaller ones;
    links turn into stars around the smallest ids within a number of rounds
    that grows with the logarithm of the longest chain.  Minima are aggregated
    before the shuffle, so an id with very many links is no burden.  Raises if
    the links don't settle.  Returns (id, component).
    """
    links = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a > b").distinct())
    before = None
    for _ in range(MAX_ROUNDS):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_lowest(both).select("a", F.least("a", "low").alias("low")), "a")
                 .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        small = large.join(_lowest(large), "a")
        links = checkpoint(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .unionByName(small.select("a", F.col("low").alias("b")))
                           .where("a > b").distinct())
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
