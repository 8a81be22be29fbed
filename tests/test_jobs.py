"""Whole jobs: exploration storage, evaluation and ranking, refit, scoring and export."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tabflow.plans import exploration, modelling
from tabflow.plans.common import stored
from tabflow.sources.tables import read_log, read_table


def test_exploration_stores_every_result(spark, odd_dir):
    cleaned = exploration.explore_labelled_passengers(spark, odd_dir)
    assert cleaned.columns == ["passenger_id", "survived", "pclass", "sex", "age_bin", "sibsp", "parch",
                               "fare", "embarked"]
    for name in ("raw_numeric", "raw_categorical", "raw_nulls", "crosstabs", "cleaned_numeric",
                 "cleaned_categorical", "cleaned_nulls"):
        assert read_table(spark, stored(spark, "explore", name)).count() > 0
    crosstabs = read_table(spark, stored(spark, "explore", "crosstabs"))
    single = exploration.crosstab_sex(spark, odd_dir)
    by_sex = crosstabs.filter(F.col("feature") == "sex").drop("feature")
    assert sorted(map(tuple, by_sex.collect()), key=repr) == sorted(map(tuple, single.collect()), key=repr)


def test_refit_scores_exports_and_reports_coverage(spark, odd_dir):
    predictions = modelling.refit_score_export(spark, odd_dir, choice="tree_model")
    new = spark.read.parquet(f"{odd_dir}/new_passengers.parquet")
    ids = new.select("passenger_id").distinct()
    uncovered = read_table(spark, stored(spark, "tables", "prediction_coverage"))
    assert predictions.select("passenger_id").distinct().count() == predictions.count()
    assert predictions.count() + uncovered.count() == ids.count()
    scores = read_table(spark, stored(spark, "tables", "batch_scores"))
    assert scores.count() == 2 * ids.count()
    newest = max(glob.glob(os.path.join(stored(spark, "exports", "predictions_csv"), "*")))
    parts = glob.glob(os.path.join(newest, "part-*.csv"))
    lines = []
    for part in parts:
        with open(part) as f:
            body = f.read().splitlines()
        assert body[0] == "PassengerId,Survived"
        lines += body[1:]
    assert len(lines) == predictions.count() and all('"' not in line for line in lines)
    log = read_log(spark, stored(spark, "tables", "accuracy_log")).filter(F.col("model_name") == "tree_model_full")
    assert log.count() >= 1 and all(r["in_sample"] for r in log.collect())
