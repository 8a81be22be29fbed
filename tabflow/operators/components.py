"""Groups of linked ids, by joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """For every linked id but the smallest of its group: ``id`` and ``group_id``, the smallest that it can reach.

    ``links`` has the columns ``a`` and ``b``. In each round every id points to the smallest id that it or one of
    its neighbours points to, and then to what that one points to, so a chain of n links takes about log n
    rounds. ``keep`` stores each round under a name, which also cuts its lineage.
    """
    both = links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a"))
    edges = keep(both.distinct(), "edges")
    pointers = keep(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low")).select("id", F.least("id", "low").alias("group_id")), "pointers")
    while True:
        near = edges.join(pointers.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group_id").alias("near"))
        # The id pointed to learns of the smaller one as well, so whole groups move at once.
        offers = pointers.join(near, "id").select("id", "group_id", F.least("group_id", "near").alias("low"))
        told = offers.select("id", "low").union(offers.select("group_id", "low")).groupBy("id").agg(F.min("low").alias("low"))
        jump = told.select(F.col("id").alias("low"), F.col("low").alias("further"))
        moved = keep(told.join(jump, "low").join(pointers, "id").select("id", "further", "group_id"), "pointers")
        pointers = moved.select("id", F.col("further").alias("group_id"))
        if moved.filter("further <> group_id").isEmpty():
            return pointers.filter("id <> group_id")
