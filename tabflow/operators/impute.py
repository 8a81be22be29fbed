"""Filling missing values with learned means and most frequent values.

Learning runs as aggregations on the executors; only the fill values (one
scalar per column) reach the driver, where they become literals in a plain
``coalesce`` projection that keeps the scan's pushdown and code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of present values per column, as a double (NULL when none)."""
    if not columns:
        return {}
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def learn_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent present value per column, ties to the smallest, compared exactly.

    Counted as (column, value) groups with map-side partial counts, so a column
    with many distinct values is spread over the cluster instead of one
    aggregation buffer; only one value per column reaches the driver.
    """
    if not columns:
        return {}
    pairs = (df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*").filter(F.col("value").isNotNull()))
    tops = (pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column_name").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "value")).alias("best"))
            .select("column_name", "best.value").collect())
    found = {r["column_name"]: r["value"] for r in tops}
    return {c: found.get(c) for c in columns}


def audit_fill(raw: DataFrame, id_col: str, column: str, fill_value: object,
               before: str, after: str) -> DataFrame:
    """One row per id that has a missing value: the value before and after filling."""
    return (raw.filter(F.col(column).isNull()).select(id_col).distinct()
            .select(id_col, F.lit(None).cast(raw.schema[column].dataType).alias(before),
                    F.lit(fill_value).cast(raw.schema[column].dataType).alias(after)))
