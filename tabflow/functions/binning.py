"""Labelling numbers by bands with left-closed edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ten-year age bands: upper edges (exclusive) and the labels below each edge,
# followed by the label of everything from the last edge up.
AGE_EDGES = [10, 20, 30, 40, 50, 60, 70]
AGE_LABELS = ["0-9", "10-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70plus"]


def bin_numeric(value: Column, edges: Sequence[float] = AGE_EDGES,
                labels: Sequence[str] = AGE_LABELS) -> Column:
    """First label whose upper edge exceeds ``value``; the last label from the last edge up.

    Lower edges belong to their band and everything below the first edge
    (negatives too) takes the first label. A NULL value stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))
