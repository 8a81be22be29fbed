"""How far the columns of one table have moved from those of another."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.running import running_sums

SHIFT_SCHEMA = "column_name string, missing_{old} double, missing_{new} double, distance double"


def _value_counts(old: DataFrame, new: DataFrame, columns: Sequence[str], value: Callable[[str], Column]) -> DataFrame:
    """``column_name``, ``value``, and how many rows of either table have it; NULL is a value."""
    def pairs(df: DataFrame, side: int) -> DataFrame:
        listed = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns]))
        return df.select(listed.alias("p")).select("p.*", F.lit(1 - side).alias("old"), F.lit(side).alias("new"))

    return pairs(old, 0).unionByName(pairs(new, 1)).groupBy("column_name", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))


def column_shift(old: DataFrame, new: DataFrame, numeric: Sequence[str], text: Sequence[str], keep: Callable[[DataFrame, str], DataFrame],
                 names: tuple[str, str] = ("old", "new")) -> DataFrame:
    """One row per column: the missing shares in both tables, and the distance of the present values.

    For numbers, ``distance`` is the greatest gap between the two cumulative distributions; for text, half the sum
    of the differences of all values' shares. It is NULL if a table has no present value. NaN counts as
    missing. ``keep`` stores a table under a name; the value counts are read several times.
    """
    number = lambda c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
    found: dict[str, list] = {c: [0, 0, 0, 0, None] for c in (*numeric, *text)}  # rows of both, present rows of both, distance
    for columns, value, name in ((numeric, number, "numbers"), (text, lambda c: F.col(c).cast("string"), "texts")):
        if not columns:
            continue
        counts = keep(_value_counts(old, new, columns, value), name)
        here = F.col("value").isNotNull()
        for r in counts.groupBy("column_name").agg(F.sum("old").alias("o"), F.sum("new").alias("n"), F.sum(F.when(here, F.col("old"))).alias("po"),
                                                   F.sum(F.when(here, F.col("new"))).alias("pn")).collect():
            found[r["column_name"]][:4] = r["o"], r["n"], r["po"] or 0, r["pn"] or 0
        sizes = [(c, *found[c][2:4]) for c in columns if found[c][2] and found[c][3]]
        if not sizes:
            continue
        sizes = F.broadcast(counts.sparkSession.createDataFrame(sizes, "column_name string, all_old long, all_new long"))
        present = counts.filter(here)
        if name == "numbers":
            summed = running_sums(present, ["column_name"], "value", ["old", "new"]).join(sizes, "column_name")
            gap = F.max(F.abs(F.col("upto_old") / F.col("all_old") - F.col("upto_new") / F.col("all_new")))
        else:
            summed = present.join(sizes, "column_name")
            gap = F.sum(F.abs(F.col("old") / F.col("all_old") - F.col("new") / F.col("all_new"))) / 2
        for r in summed.groupBy("column_name").agg(gap.alias("distance")).collect():
            found[r["column_name"]][4] = min(1.0, r["distance"])
    share = lambda present, rows: (rows - present) / rows if rows else None
    rows = [(c, share(po, o), share(pn, n), distance) for c, (o, n, po, pn, distance) in found.items()]
    return old.sparkSession.createDataFrame(rows, SHIFT_SCHEMA.format(old=names[0], new=names[1]))
