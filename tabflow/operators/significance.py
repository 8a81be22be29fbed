"""Whether a class depends on a feature: Pearson's chi-square test over cross-tabulated counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.chi_square import chi_square_tail

SIGNIFICANCE_SCHEMA = "feature string, rows long, chi_square double, degrees_of_freedom int, p_value double, cramers_v double"


def chi_square_tests(cells: DataFrame) -> DataFrame:
    """One row per ``feature`` of long crosstabs with the counts ``label_0`` and ``label_1`` of each value.

    ``chi_square`` sums (observed - expected)^2 / expected over all cells, ``p_value`` is the chance of as much
    under independence, and ``cramers_v`` its strength from 0 to 1. Values without counts are left out. With
    one value or one class there is nothing to test, and all columns after ``rows`` are NULL.
    """
    zero, one = (F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("label_0", "label_1"))
    counts = cells.select("feature", zero.alias("zero"), one.alias("one")).filter("zero + one > 0")
    # As all features count the same rows, one pair of totals would do; each has its own, so that any mix of crosstabs works.
    totals = counts.groupBy("feature").agg(F.sum("zero").alias("all_zero"), F.sum("one").alias("all_one"))
    both = F.col("zero") + F.col("one")
    # For two classes, both cells of a value together; it is the same when the classes change places.
    apart = F.col("one") * F.col("all_zero") - F.col("zero") * F.col("all_one")
    tests = counts.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.sum(both).cast("long").alias("rows"), F.count("*").alias("n"), F.min(F.least("all_zero", "all_one")).alias("smaller"),
        F.sum(F.try_divide(apart * apart, both * F.col("all_zero") * F.col("all_one"))).alias("chi_square"))
    found = []
    for r in tests.collect():
        testable = r["n"] > 1 and r["smaller"] > 0
        found.append((r["feature"], r["rows"], r["chi_square"], r["n"] - 1, chi_square_tail(r["chi_square"], r["n"] - 1),
                      math.sqrt(r["chi_square"] / r["rows"])) if testable else (r["feature"], r["rows"], None, None, None, None))
    return cells.sparkSession.createDataFrame(found, SIGNIFICANCE_SCHEMA)
