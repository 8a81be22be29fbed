"""Data checks run before splitting, training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_ids(df: DataFrame, id_col: str = "passenger_id") -> DataFrame:
    """Ids on two or more rows: how many rows and how many distinct versions.

    Exact copies are collapsed first (grouping on every column, NULL equal to
    NULL), so a row repeated many times is counted map-side; the second
    aggregation per id is also partial, so no id's rows meet in one task.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(id_col)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("versions"))
            .filter(F.col("rows") >= 2))


def invalid_targets(df: DataFrame, target: str = "survived", classes=(0, 1),
                    keep: Sequence[str] = ("passenger_id",)) -> DataFrame:
    """Rows whose target is missing or not one of ``classes``."""
    bad = F.col(target).isNull() | ~F.col(target).isin(*classes)
    return df.filter(bad).select(*keep, target)


def labelled_only(df: DataFrame, target: str = "survived", classes=(0, 1)) -> DataFrame:
    return df.filter(F.col(target).isin(*classes))


def unseen_values(new: DataFrame, seen: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Present values of text columns in ``new`` that never occur in ``seen``, with row counts."""
    def pairs(df: DataFrame) -> DataFrame:
        return (df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("p")).select("p.*").filter(F.col("value").isNotNull()))

    new_counts = pairs(new).groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    seen_values = pairs(seen).distinct()
    return new_counts.join(seen_values, ["column_name", "value"], "left_anti")
