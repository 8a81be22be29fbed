"""Stable hash buckets for repeatable splits.

The bucket of a key is the first 8 hex digits of ``md5(seed || ':' || key)``
read as an unsigned integer, modulo the bucket count. It depends only on the
key and the seed, never on row order or partitioning, and both Spark and plain
SQL engines compute it identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: Column | str, buckets: int = 100, seed: int = 0) -> Column:
    """Bucket in ``[0, buckets)`` of a key, as an int."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    prefix = F.substring(F.md5(text), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("bigint"), F.lit(buckets)).cast("int")


def split_label(bucket: Column, cut: int = 60,
                low: str = "build", high: str = "test") -> Column:
    """``low`` for buckets up to and including ``cut``, ``high`` above it."""
    return F.when(bucket <= cut, F.lit(low)).when(bucket > cut, F.lit(high))
