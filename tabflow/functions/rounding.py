"""Rounding that agrees across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, places: int = 0) -> Column:
    """Round halves away from zero: ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``.

    The rule is applied to the double as stored, so any engine that evaluates
    the same formula gets the same digits (0.285 is stored just below 0.285
    and rounds to 0.28). NULL stays NULL.
    """
    scale = float(10 ** places)
    return (F.signum(value) * F.floor(F.abs(value) * F.lit(scale) + F.lit(0.5))
            / F.lit(scale)).cast("double")
