"""Joins that stay even when a few keys hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of the rows is looked up without a shuffle. At most 1 / share keys can be.
HOT_SHARE = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str, held: str, share: float = HOT_SHARE) -> DataFrame:
    """Left join of ``rows`` with ``table`` on ``key``, however unevenly the rows are spread over the keys.

    ``table`` has one row for each key; its column ``held`` says how many of ``rows`` the key has and
    isn't part of the result. The few keys that hold many rows are broadcast, so their rows
    stay where they are; all others meet in a shuffle. Rows with a null key find nothing.
    """
    total = table.agg(F.sum(held)).first()[0] or 0
    large = F.col(held) > total * share
    hot = F.broadcast(table.filter(large).drop(held))
    spread = rows.join(F.broadcast(table.filter(large).select(key)), key, "left_anti")
    found = spread.filter(F.col(key).isNotNull()).join(table.filter(~large).drop(held), key, "left")
    columns = [*rows.columns, *[c for c in table.columns if c not in (key, held)]]
    missing = spread.filter(F.col(key).isNull()).select(
        *rows.columns, *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in columns[len(rows.columns):]])
    return rows.join(hot, key).select(columns).union(found.select(columns)).union(missing)
