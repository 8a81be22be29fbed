"""Jobs whose result plain SQL cannot state: checked by their laws against exact values."""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabflow.operators.checks import labelled_only
from tabflow.operators.split import build_rows, holdout_rows
from tabflow.plans import exploration, modelling
from tabflow.session import WORKSPACE_KEY, workspace


def test_approximate_quartiles_are_close_in_rank(spark, odd_dir):
    got = {r["column_name"]: r for r in exploration.profile_numeric_approx(spark, odd_dir).collect()}
    exact = {r["column_name"]: r for r in exploration.profile_numeric(spark, odd_dir).collect()}
    pdf = pd.read_parquet(f"{odd_dir}/passengers.parquet")
    for name, row in got.items():
        values = np.sort(pdf[name].dropna().to_numpy(dtype=float))
        n = len(values)
        assert row["count"] == exact[name]["count"] == n
        assert row["mean"] == exact[name]["mean"] and row["max"] == exact[name]["max"]
        for q, v in zip((0.25, 0.5, 0.75), (row["p25"], row["p50"], row["p75"])):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n
        assert row["min"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["max"]


def test_preview_rows_come_from_the_table(spark, odd_dir):
    rows = exploration.preview_rows(spark, odd_dir)
    table = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    assert rows.count() == 5 and rows.exceptAll(table).count() == 0


def test_report_of_every_trained_model(spark, odd_dir):
    rows = modelling.report_trained_models(spark, odd_dir).collect()
    tests = holdout_rows(labelled_only(spark.read.parquet(f"{odd_dir}/passengers.parquet"))).count()
    totals = {r["model_name"]: (r["in_sample"], r["total"]) for r in rows if r["actual"] == "TOTAL"}
    assert totals == {name: (name == "forest_model_full", tests) for name in (
        "tree_model", "forest_model", "glm_model", "bayes_model", "svm_model", "forest_model_full")}


def test_a_cluster_needs_a_shared_workspace():
    def session(master, **conf):
        settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", **conf}
        return SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master=master))

    assert workspace(session("local[4]")).endswith("spark-warehouse/tabflow")
    assert workspace(session("yarn", **{WORKSPACE_KEY: "hdfs:///shared/"})) == "hdfs:///shared"
    with pytest.raises(ValueError):
        workspace(session("yarn"))


@pytest.mark.parametrize("master", ["local[4]", "yarn"])
def test_results_go_to_the_checkpoint_folder_when_no_warehouse_is_set(master):
    def session(warehouse):
        return SimpleNamespace(conf={"spark.sql.warehouse.dir": warehouse, "spark.checkpoint.dir": "hdfs:///checkpoints/"},
                               sparkContext=SimpleNamespace(master=master))

    assert workspace(session(f"file:{os.getcwd()}/spark-warehouse")) == "hdfs:///checkpoints/tabflow"
    assert workspace(session("hdfs:///warehouse")) == "hdfs:///warehouse/tabflow"


def test_prepared_features_per_algorithm(spark, odd_dir):
    prepared = modelling.auto_prepare_features(spark, odd_dir)
    build = build_rows(labelled_only(spark.read.parquet(f"{odd_dir}/passengers.parquet"))).count()
    sizes = prepared.groupBy("algo_name").agg(F.count(F.lit(1)).alias("n"),
                                              F.min(F.size("features")).alias("lo"),
                                              F.max(F.size("features")).alias("hi")).collect()
    assert {r["algo_name"] for r in sizes} == {"decision_tree", "random_forest", "logistic_regression",
                                                "naive_bayes", "linear_svm"}
    assert all(r["n"] == build and r["lo"] == r["hi"] for r in sizes)
    assert prepared.filter(F.exists("features", lambda x: F.isnan(x) | x.isNull())).count() == 0
