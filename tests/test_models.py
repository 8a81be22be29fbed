"""Classifiers: held-out quality, laws of each model, saving and scoring unseen values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import functions as F

from tabflow.models import train as TR
from tabflow.operators.checks import labelled_only
from tabflow.operators.split import build_rows, holdout_rows
from tabflow.plans import modelling
from tabflow.schema import NUMERIC_PREDICTORS, TEXT_PREDICTORS

SETTINGS = {
    "tree": modelling.TREE_SETTINGS, "forest": modelling.FOREST_SETTINGS, "glm": modelling.GLM_SETTINGS,
    "bayes": modelling.BAYES_SETTINGS, "svm": modelling.SVM_SETTINGS,
}


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return labelled_only(spark.read.parquet(f"{small_dir}/passengers.parquet"))


@pytest.fixture(scope="module")
def models(rows):
    build = build_rows(rows)
    return {name: TR.train_model(build, s, name) for name, s in SETTINGS.items()}


@pytest.mark.parametrize("name", list(SETTINGS))
def test_held_out_accuracy(models, rows, name):
    test = holdout_rows(rows)
    assert test.count() >= 5000
    scored = models[name].transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("survived")).cast("double"))).first()[0]
    assert acc >= 0.73


@pytest.mark.parametrize("name", list(SETTINGS))
def test_one_row_per_id_with_probability_of_the_class(models, rows, name):
    test = holdout_rows(rows).dropDuplicates(["passenger_id"])
    got = TR.predict(models[name], test)
    stats = got.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("passenger_id").alias("ids"),
                    F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert stats["n"] == stats["ids"] == test.count()
    assert 0.5 <= stats["lo"] and stats["hi"] <= 1.0
    assert set(r[0] for r in got.select("predicted_value").distinct().collect()) <= {0, 1}


def test_tree_has_at_most_sixteen_leaves(models, rows):
    probs = TR.predict(models["tree"], holdout_rows(rows)).select("probability").distinct().count()
    assert probs <= 16


def test_forest_repeats_with_its_seed(models, rows):
    again = TR.train_model(build_rows(rows), SETTINGS["forest"], "forest")
    test = holdout_rows(rows).dropDuplicates(["passenger_id"])
    a = TR.predict(models["forest"], test)
    b = TR.predict(again, test)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_svm_label_follows_probability(models, rows):
    scored = models["svm"].transform(holdout_rows(rows))
    p1 = F.element_at(F.col("probability_array"), 2)
    bad = (scored.withColumn("probability_array", __import__("pyspark.ml.functions", fromlist=["x"])
                             .vector_to_array("probability"))
           .filter((p1 > 0.5) != (F.col("prediction") == 1)).count())
    assert bad == 0


@pytest.mark.parametrize("name", list(SETTINGS))
def test_saved_model_scores_the_same(models, rows, scratch, name):
    path = f"{scratch}/models/{name}"
    TR.save_model(models[name], path)
    TR.save_model(models[name], path)
    loaded = TR.load_model(path)
    assert TR.model_info(loaded).getAlgoName() == SETTINGS[name]["algo_name"]
    test = holdout_rows(rows).dropDuplicates(["passenger_id"])
    a, b = TR.predict(models[name], test), TR.predict(loaded, test)
    assert a.exceptAll(b).count() == 0


@pytest.mark.parametrize("name", list(SETTINGS))
def test_unseen_and_missing_values_score(spark, models, name):
    # Made-up passengers with values never seen in training and missing predictors.
    rows = spark.createDataFrame(
        [(1, 9, "alien", 30.0, 0, 0, 10.0, "Z"), (2, None, None, None, None, None, None, None)],
        "passenger_id long, pclass int, sex string, age double, sibsp int, parch int, fare double, embarked string")
    got = TR.predict(models[name], rows).collect()
    assert len(got) == 2 and all(r["predicted_value"] in (0, 1) for r in got)


def test_unknown_algorithm_is_an_error(rows):
    with pytest.raises(ValueError):
        TR.train_model(build_rows(rows), {"algo_name": "magic"})


@pytest.mark.parametrize("wrong", [{"tree_depth": "4"}, {"prep_auto": "maybe"}])
def test_unknown_settings_are_errors(rows, wrong):
    with pytest.raises(ValueError):
        TR.train_model(rows, modelling.TREE_SETTINGS | wrong)


def test_preparation_off_leaves_numbers_unscaled(spark):
    rows = spark.createDataFrame([(1.0, 0), (5.0, 1)], "x double, y int")
    sizes = {scale: [r.features[0] for r in TR.fit_preparation("linear_svm", rows, ["x"], [], "y", scale)
                     .transform(rows).orderBy("x").collect()] for scale in (True, False)}
    assert sizes[False] == [1.0, 5.0] and sizes[True] == pytest.approx([-(0.5 ** 0.5), 0.5 ** 0.5])


def test_naive_bayes_tie_goes_to_class_zero(spark):
    # Made-up rows: each value is seen equally often with both labels.
    data = [(i, i % 2, 1, "a", 1.0, 0, 0, 1.0, "S") for i in range(8)]
    df = spark.createDataFrame(data, "passenger_id long, survived int, pclass int, sex string, age double, "
                                     "sibsp int, parch int, fare double, embarked string")
    model = TR.train_model(df, SETTINGS["bayes"])
    got = TR.predict(model, df.drop("survived")).collect()
    assert {r["predicted_value"] for r in got} == {0} and {r["probability"] for r in got} == {0.5}


def _design(pdf, levels):
    cols = [np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in NUMERIC_PREDICTORS]
    for c in TEXT_PREDICTORS:
        cols += [(pdf[c] == v).to_numpy(dtype=float) for v in levels[c]]
    return np.column_stack(cols)


def test_logistic_regression_is_the_likelihood_maximum(models, rows):
    model = models["glm"]
    filler, indexer = model.stages[0], next(s for s in model.stages if isinstance(s, StringIndexerModel))
    levels = dict(zip(indexer.getInputCols(), indexer.labelsArray))
    build = filler.transform(build_rows(rows)).toPandas()
    x, y = _design(build, levels), build["survived"].to_numpy(dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        beta += np.linalg.solve(x.T @ (x * w[:, None]) + 1e-9 * np.eye(len(beta)), x.T @ (y - p))
    # Values whose build rows all share one label have no finite maximum; leave them out.
    pure = {c: {v for v, g in build.groupby(c)["survived"] if g.nunique() == 1} for c in TEXT_PREDICTORS}
    test = filler.transform(holdout_rows(rows).dropDuplicates(["passenger_id"])).toPandas()
    keep = ~(test["sex"].isin(pure["sex"]) | test["embarked"].isin(pure["embarked"]))
    p_ref = 1 / (1 + np.exp(-_design(test, levels) @ beta))
    got = TR.predict(model, filler.transform(holdout_rows(rows).dropDuplicates(["passenger_id"]))).toPandas()
    merged = test[["passenger_id"]].assign(p_ref=p_ref, keep=keep).merge(got, on="passenger_id")
    merged = merged[merged["keep"] & ((merged["p_ref"] - 0.5).abs() > 1e-6)]
    assert ((merged["p_ref"] > 0.5).astype(int) == merged["predicted_value"]).all()
    p_got = np.where(merged["predicted_value"] == 1, merged["probability"], 1 - merged["probability"])
    assert np.allclose(p_got, merged["p_ref"], atol=1e-3)


def test_fills_ignore_test_rows(spark, rows):
    base = modelling.learn_fills(build_rows(rows)).fills()
    shifted = rows.withColumn("age", F.when(F.hash("passenger_id") % 2 == 0, F.col("age") + 1000).otherwise(F.col("age")))
    mixed = build_rows(rows).unionByName(holdout_rows(shifted))
    assert modelling.learn_fills(build_rows(mixed)).fills() == base


@pytest.fixture(scope="module")
def wide_rows(spark):
    """Made-up rows: a text column with 20,000 values, one NaN, and columns without any value."""
    return spark.range(60_000).selectExpr(
        "id", "CAST(id % 2 AS int) AS y", "IF(id = 7, double('NaN'), CAST(id % 2 * 3 + id % 5 AS double)) AS x",
        "CAST(NULL AS double) AS no_number", "concat('v', id % 20000) AS t", "CAST(NULL AS string) AS no_text")


@pytest.mark.parametrize("algo", TR.ALGORITHMS)
def test_many_values_nan_and_empty_predictors_train(wide_rows, algo):
    settings = {"algo_name": algo, "forest_num_trees": "2", "tree_max_depth": "2"}
    model = TR.train_model(wide_rows, settings, numeric=["x", "no_number"], text=["t", "no_text"], id_col="id", target="y")
    scored = model.transform(wide_rows)
    assert scored.filter("prediction = y").count() > 0.7 * 60_000
