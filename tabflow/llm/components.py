"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``, roots left out.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated at will.
    In turns, every node hands its larger neighbours, then its smaller ones, to the
    smallest it knows (large star and small star), until nothing changes: a number
    of rounds that grows with the logarithm of the longest path.
    """
    found, before = stage(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "links"), None
    while True:
        now = tuple(found.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return found.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = found.union(found.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        found = stage(small.union(low).distinct(), "links")
