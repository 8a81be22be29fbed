"""Consecutive numbers for the rows of a large table, and random partners by them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``row_no``, from 0 without gaps, in no special order. ``keep`` stores a table under a name.

    Every task numbers its own rows; then they move on by the rows of the tasks before, of which there
    is one count each. So nothing is sorted or shuffled.
    """
    placed = keep(rows.withColumn("placed", F.monotonically_increasing_id()), "placed").withColumn("task", F.shiftright("placed", 33))
    sizes = placed.groupBy("task").agg(F.count("*").alias("size"))
    starts = sizes.select("task", (F.sum("size").over(Window.orderBy("task")) - F.col("size")).alias("start"))
    number = F.col("start") + F.col("placed") - F.shiftleft("task", 33)
    return placed.join(F.broadcast(starts), "task").select(*rows.columns, number.alias("row_no"))


def random_partners(numbered: DataFrame, total: int, draws: int, seed: int = 0) -> DataFrame:
    """Every row ``draws`` times, each time with a random row of the table as the struct ``partner``.

    Partners are drawn evenly and with replacement, so their shuffle has no hot keys. The
    same numbers and seed give the same partners.
    """
    drawn = F.pmod(F.xxhash64("row_no", "draw", F.lit(seed)), F.lit(total))
    columns = [c for c in numbered.columns if c != "row_no"]
    asked = numbered.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws)))).withColumn("drawn", drawn).drop("row_no", "draw")
    return asked.join(numbered.select(F.col("row_no").alias("drawn"), F.struct(*columns).alias("partner")), "drawn").drop("drawn")
