"""Choosing among models: cross-validation, the ranked log, and models tied to their tables."""

from __future__ import annotations

import glob
import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tabflow.models.train import predict, settings_by_model, train_model
from tabflow.plans import modelling
from tabflow.sources.tables import fingerprint, read_table
from tabflow.streaming import scoring as SS


@pytest.fixture(scope="module")
def other_dir(spark, odd_dir, tmp_path_factory):
    """The odd tables with fewer labelled rows, and two quick models."""
    path = str(tmp_path_factory.mktemp("other"))
    spark.read.parquet(f"{odd_dir}/passengers.parquet").filter("passenger_id % 3 > 0").write.parquet(f"{path}/passengers.parquet")
    spark.read.parquet(f"{odd_dir}/new_passengers.parquet").write.parquet(f"{path}/new_passengers.parquet")
    spark.createDataFrame([("forest_model", "algo_name", "random_forest"), ("forest_model", "forest_num_trees", "3"),
                           ("tree_model", "algo_name", "decision_tree")],
                          "model_name string, setting_name string, setting_value string").write.parquet(f"{path}/model_settings.parquet")
    return path


def test_fingerprint_knows_content_but_not_order(spark):
    rows = spark.createDataFrame([(1, None, "a"), (2, "b", None), (2, "b", None)], "x int, y string, z string")
    assert fingerprint(rows) == fingerprint(rows.orderBy(F.desc("x")).repartition(3).select("z", "x", "y"))
    others = [rows.distinct(), rows.selectExpr("x", "z AS y", "y AS z"), rows.withColumn("x", F.col("x") + 1), rows.limit(0)]
    assert len({fingerprint(df) for df in [rows, *others]}) == 5


def test_stream_scores_with_the_model_of_its_tables(spark, odd_dir, other_dir):
    labelled = spark.read.parquet(f"{other_dir}/passengers.parquet").filter("survived IN (0, 1)")
    path = modelling.final_model_path(spark, modelling.tables_name(labelled, modelling.settings_table(spark, other_dir)))
    # A model for other tables doesn't count: the export job runs and saves one for these.
    modelling.refit_score_export(spark, odd_dir, choice="tree_model")
    assert SS.stored_version(spark, path) is None
    first = SS.stream_score_new_passengers(spark, other_dir)
    version = SS.stored_version(spark, path)
    new = spark.read.parquet(f"{other_dir}/new_passengers.parquet")
    assert first.count() == new.select("passenger_id").distinct().count()
    assert SS.stream_score_new_passengers(spark, other_dir).exceptAll(first).count() == 0 and SS.stored_version(spark, path) == version
    # A newer model scores all rows anew.
    modelling.refit_score_export(spark, other_dir, choice="tree_model")
    second = SS.stream_score_new_passengers(spark, other_dir)
    batch = SS.score_frame(modelling.TR.load_model(path), new.dropDuplicates(["passenger_id"]))
    assert second.count() == first.count() and second.select("probability").distinct().count() == batch.select("probability").distinct().count()
    # A damaged model is an error, and isn't fitted again.
    version = SS.stored_version(spark, path)
    for part in glob.glob(f"{path}/models/{version}/metadata/*"):
        with open(part, "w"):
            pass
    with pytest.raises(Exception):
        SS.stream_score_new_passengers(spark, other_dir)
    assert SS.stored_version(spark, path) == version
