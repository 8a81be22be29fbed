"""Counting cases per feature value and target class.

A cross-tabulation is one grouped aggregation with a conditional count per
class, so partial aggregates are combined map-side before the shuffle and a
value held by many rows costs no more than any other. A cell with no rows is
NULL, a NULL key is a group of its own, and rows whose target is NULL or
outside the listed classes fill no cell but still give their key a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _class_cells(target: str, classes: Sequence[int]) -> list[Column]:
    return [F.sum(F.when(F.col(target) == F.lit(c), F.lit(1))).cast("bigint").alias(f"label_{c}")
            for c in classes]


def crosstab(df: DataFrame, key: Column | str, key_name: str | None = None,
             target: str = "survived", classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row per distinct key: ``label_<class>`` counts of rows of each class."""
    key_col = F.col(key) if isinstance(key, str) else key
    name = key_name or (key if isinstance(key, str) else None)
    if name is None:
        raise ValueError("key_name is required for a computed key")
    return df.groupBy(key_col.alias(name)).agg(*_class_cells(target, classes))


def crosstab_long(df: DataFrame, features: Mapping[str, Column], target: str = "survived",
                  classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Every feature at once: one row per (feature, value as text) in a single pass."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("string").alias("value"))
        for name, expr in features.items()]))
    return (df.select(F.col(target), pairs.alias("p"))
            .select("p.feature", "p.value", target)
            .groupBy("feature", "value").agg(*_class_cells(target, classes)))


def composite_key(*parts: Column, sep: str = ",") -> Column:
    """Parts joined as text with ``sep``; a NULL part becomes empty text."""
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    out = texts[0]
    for t in texts[1:]:
        out = F.concat(out, F.lit(sep), t)
    return out


def class_balance(df: DataFrame, target: str = "survived", by: Sequence[str] = ()) -> DataFrame:
    """Rows per target value (NULL included), optionally within groups."""
    return df.groupBy(*by, target).agg(F.count(F.lit(1)).alias("rows"))
