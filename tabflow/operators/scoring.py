"""Batch scores in long form, thresholding and the coverage check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_scores(class_probs: DataFrame, id_col: str = "passenger_id", unique: bool = False) -> DataFrame:
    """One row per case, class and probability, with cost = 1 - probability (expected 0/1 loss).

    Exact repeats of a row add nothing; pass ``unique`` when the cases were
    already de-duplicated, which saves the shuffle that removes repeats.
    """
    scores = class_probs.select(F.col(id_col), F.col("prediction").cast("int").alias("prediction"),
                                F.col("probability").cast("double").alias("probability"))
    if not unique:
        scores = scores.distinct()
    return scores.withColumn("cost", F.lit(1.0) - F.col("probability"))


def threshold(scores: DataFrame, cutoff: float = 0.5, id_col: str = "passenger_id",
              target: str = "survived", unique: bool = False) -> DataFrame:
    """Classes whose probability is strictly above ``cutoff``, named as the target.

    An exact tie at the cutoff keeps neither class, so its case gets no row.
    ``unique`` skips the de-duplication when each case was scored once.
    """
    kept = (scores.filter(F.col("probability") > F.lit(cutoff))
            .select(F.col(id_col), F.col("prediction").cast("int").alias(target)))
    return kept if unique else kept.distinct()


def uncovered(cases: DataFrame, predictions: DataFrame, id_col: str = "passenger_id") -> DataFrame:
    """Case ids without a prediction, in id order."""
    return (cases.select(id_col).distinct()
            .join(predictions.select(id_col), id_col, "left_anti")
            .orderBy(id_col))
