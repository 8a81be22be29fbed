"""Repeatable build/test splits by hash of the case id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.functions.hashing import hash_bucket, split_label

BUILD = "build"
TEST = "test"


def with_split(df: DataFrame, id_col: str = "passenger_id", buckets: int = 100,
               cut: int = 60, seed: int = 0) -> DataFrame:
    """Add ``bucket`` and ``split``: 'build' for buckets up to ``cut``, else 'test'.

    A row-local projection: no shuffle, and every row of one id lands in the
    same split whatever the partitioning.
    """
    bucket = hash_bucket(F.col(id_col), buckets, seed)
    return df.withColumn("bucket", bucket).withColumn("split", split_label(F.col("bucket"), cut, BUILD, TEST))


def build_rows(df: DataFrame, id_col: str = "passenger_id", cut: int = 60, seed: int = 0) -> DataFrame:
    return df.filter(hash_bucket(F.col(id_col), 100, seed) <= cut)


def holdout_rows(df: DataFrame, id_col: str = "passenger_id", cut: int = 60, seed: int = 0) -> DataFrame:
    return df.filter(hash_bucket(F.col(id_col), 100, seed) > cut)


def split_counts(df: DataFrame, target: str = "survived", classes=(0, 1),
                 id_col: str = "passenger_id") -> DataFrame:
    """Rows and labelled rows of the whole view and of each split, in one pass."""
    labelled = F.col(target).isin(*classes)
    agg = (with_split(df, id_col)
           .agg(F.count(F.lit(1)).alias("all_rows"), F.count(F.when(labelled, True)).alias("all_lab"),
                F.count(F.when(F.col("split") == BUILD, True)).alias("build_rows"),
                F.count(F.when((F.col("split") == BUILD) & labelled, True)).alias("build_lab"),
                F.count(F.when(F.col("split") == TEST, True)).alias("test_rows"),
                F.count(F.when((F.col("split") == TEST) & labelled, True)).alias("test_lab")))
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("split"), F.col(f"{name}_rows").cast("bigint").alias("rows"),
                 F.col(f"{name}_lab").cast("bigint").alias("labelled"))
        for name in ("all", BUILD, TEST)])))
