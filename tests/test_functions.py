"""Column expressions: hash buckets, bands, rounding and field splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.functions import bin_numeric, hash_bucket, round_half_up


def test_hash_bucket_known_values(spark):
    df = spark.range(1, 9).select(F.col("id").alias("case_id"))
    got = [r[0] for r in df.select(hash_bucket("case_id")).orderBy("case_id").collect()]
    assert got == [28, 0, 67, 67, 33, 30, 95, 94]


def test_hash_bucket_ignores_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("k"))
    a = df.select("k", hash_bucket("k").alias("b"))
    b = df.repartition(7).select("k", hash_bucket("k").alias("b"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_bands_take_lower_edges(spark):
    values = [-1.0, 0.0, 9.99, 10.0, 19.5, 69.99, 70.0, 120.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(bin_numeric(F.col("x"))).collect()]
    assert got == ["0-9", "0-9", "0-9", "10-19", "10-19", "60-69", "70plus", "70plus", None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.285,), (2.5,), (-2.5,), (1.0004,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    assert got == [0.28, 2.5, -2.5, 1.0, None]
    got0 = [r[0] for r in df.select(round_half_up(F.col("x"), 0)).collect()]
    assert got0 == [0.0, 3.0, -3.0, 1.0, None]
