"""Laws the jobs promise, checked on the dirty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabflow.plans import exploration
from tabflow.sources.tables import read_table


def test_split_is_disjoint_complete_and_about_61_percent(spark, odd_dir):
    split = exploration.hash_split(spark, odd_dir)
    ids = spark.read.parquet(f"{odd_dir}/passengers.parquet").select("passenger_id").distinct()
    assert split.count() == ids.count() == split.select("passenger_id").distinct().count()
    share = split.agg(F.avg((F.col("split") == "build").cast("double"))).first()[0]
    assert 0.58 < share < 0.64


def test_crosstab_cells_add_up_to_labelled_rows(spark, odd_dir):
    labelled = spark.read.parquet(f"{odd_dir}/passengers.parquet").filter("survived IN (0, 1)").count()
    for job in (exploration.crosstab_pclass, exploration.crosstab_sex, exploration.crosstab_embarked,
                exploration.crosstab_age_band, exploration.crosstab_pclass_sex, exploration.crosstab_deck):
        total = job(spark, odd_dir).agg(F.sum(F.coalesce("label_0", F.lit(0)) + F.coalesce("label_1", F.lit(0)))).first()[0]
        assert total == labelled
    long = exploration.crosstab_all_features(spark, odd_dir)
    per_feature = long.groupBy("feature").agg(
        F.sum(F.coalesce("label_0", F.lit(0)) + F.coalesce("label_1", F.lit(0))).alias("n")).collect()
    assert all(r["n"] == labelled for r in per_feature) and len(per_feature) == 7


def test_filling_leaves_present_values_alone(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    for job, col in ((exploration.impute_age_mean, "age"), (exploration.impute_port_mode, "embarked")):
        filled = job(spark, odd_dir)
        assert filled.filter(F.col(col).isNull()).count() == 0
        assert raw.filter(F.col(col).isNotNull()).exceptAll(filled.filter(F.col(col).isNotNull())).count() == 0
