"""Standardising numbers by what the training rows have."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def learn_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float]]:
    """Mean of each column, and the sample standard deviation once missing values are filled with that mean.

    The mean is None for a column without values, the deviation 0 where there are fewer than two rows. Filled
    values add nothing to the squares, so one pass over the rows is enough.
    """
    if not columns:
        return {}
    numbers = {c: F.col(c).cast("double") for c in columns}
    row = df.agg(F.count("*").alias("rows"), *[f(x).alias(f"{name}_{c}") for c, x in numbers.items() for name, f in (
        ("n", F.count), ("mean", F.avg), ("variance", F.var_pop))]).first()
    return {c: (row[f"mean_{c}"], math.sqrt(row[f"variance_{c}"] * row[f"n_{c}"] / (row["rows"] - 1)) if row["rows"] > 1 and row[f"n_{c}"] else 0.0)
            for c in columns}


def standardise(df: DataFrame, scales: dict[str, tuple[float | None, float]]) -> DataFrame:
    """Each column less its mean, divided by its deviation. Missing and constant values become 0, columns without a mean NULL."""
    def scaled(c: str, mean: float | None, deviation: float):
        if mean is None:
            return F.lit(None).cast("double")
        return F.coalesce((F.col(c).cast("double") - mean) / deviation, F.lit(0.0)) if deviation else F.lit(0.0)

    return df.withColumns({c: scaled(c, *scale) for c, scale in scales.items()})
