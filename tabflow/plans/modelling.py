"""Modelling jobs: fills, training, evaluation, refit, scoring and export.

Models learn only from rows whose target is 0 or 1. The split is the hash
split of the case id (build: buckets 0-60, test: 61-99), made once per job and
shared by every model; fills are learned on build rows only, except for the
final model, which is refit with its fills on every labelled row.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tabflow.models import train as TR
from tabflow.models.stages import FillImputer, FillImputerModel
from tabflow.operators import evaluate, scoring
from tabflow.operators.checks import labelled_only
from tabflow.operators.split import build_rows, holdout_rows
from tabflow.plans.common import new_passengers, passengers, read_input, stored
from tabflow.schema import ID_COL, NUMERIC_PREDICTORS, PREDICTORS, TARGET_COL, TEXT_PREDICTORS
from tabflow.sources.tables import append_rows, export_csv, fingerprint, materialize

# The five configured classifiers, as the settings table describes them.
TREE_SETTINGS = {"algo_name": "decision_tree", "prep_auto": "on", "tree_impurity_metric": "entropy",
                 "tree_max_depth": "4"}
FOREST_SETTINGS = {"algo_name": "random_forest", "prep_auto": "on", "forest_num_trees": "100"}
GLM_SETTINGS = {"algo_name": "logistic_regression", "prep_auto": "on"}
BAYES_SETTINGS = {"algo_name": "naive_bayes", "prep_auto": "on"}
SVM_SETTINGS = {"algo_name": "linear_svm", "prep_auto": "on"}

DEFAULT_CHOICE = "forest_model"
ACCURACY_LOG = ("tables", "accuracy_log")
#: The log has, beside each accuracy, the name of the tables that it was measured for.
LOG_SCHEMA = f"{evaluate.ACCURACY_SCHEMA}, tables string"
CONFUSION = ("tables", "confusion_matrix")
BATCH_SCORES = ("tables", "batch_scores")
COVERAGE = ("tables", "prediction_coverage")
EXPORT = ("exports", "predictions_csv")


def model_path(spark: SparkSession, name: str) -> str:
    return stored(spark, "models", name)


def tables_name(labelled: DataFrame, settings: Mapping[str, Mapping[str, str]]) -> str:
    """A name for what models are trained on: it changes with the labelled rows and with the settings."""
    configured = hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()
    return f"{fingerprint(_predictor_rows(labelled))}-{configured[:8]}"


def final_model_path(spark: SparkSession, tables: str) -> str:
    """Where the final model for these tables is saved; models of other tables have places of their own."""
    return model_path(spark, f"final_model/{tables}")


def log_accuracies(spark: SparkSession, rows: DataFrame, tables: str) -> None:
    append_rows(rows.withColumn("tables", F.lit(tables)), stored(spark, *ACCURACY_LOG))


def settings_table(spark: SparkSession, table_dir: str) -> dict[str, dict[str, str]]:
    return TR.settings_by_model(read_input(spark, table_dir, "model_settings"))


def _predictor_rows(df: DataFrame, with_target: bool = True) -> DataFrame:
    return df.select(ID_COL, *([TARGET_COL] if with_target else []), *PREDICTORS)


def learn_fills(rows: DataFrame) -> FillImputerModel:
    return FillImputer(numericCols=NUMERIC_PREDICTORS, textCols=TEXT_PREDICTORS).fit(rows)


# ---------------------------------------------------------------------------
# Fills


def fill_table(model: FillImputerModel, spark: SparkSession) -> DataFrame:
    fills = model.fills()
    rows = [(c, "mean", fills["mean"].get(c), None) for c in NUMERIC_PREDICTORS]
    rows += [(c, "mode", None, fills["mode"].get(c)) for c in TEXT_PREDICTORS]
    order = {c: i for i, c in enumerate(PREDICTORS)}
    rows.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(rows, "column_name string, method string, fill_number double, fill_text string")


def fit_fill_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fill of every predictor, learned on labelled build rows only."""
    build = build_rows(labelled_only(passengers(spark, table_dir)))
    return fill_table(learn_fills(build), spark)


def apply_fills_to_test(spark: SparkSession, table_dir: str) -> DataFrame:
    """Test rows with missing predictors filled by the build-row fills."""
    rows = labelled_only(passengers(spark, table_dir))
    filler = learn_fills(build_rows(rows))
    return filler.transform(_predictor_rows(holdout_rows(rows)))


def apply_fills_to_new(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unlabelled rows with missing predictors filled by fills learned on all labelled rows."""
    filler = learn_fills(labelled_only(passengers(spark, table_dir)))
    return filler.transform(_predictor_rows(new_passengers(spark, table_dir), with_target=False))


def auto_prepare_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The model inputs each algorithm prepares from the filled build-row predictors.

    One row per algorithm and build row: algo_name, passenger_id and the
    feature vector the classifier is fitted on, as an array of doubles (for
    naive Bayes, the bin or value index of each predictor).
    """
    build = build_rows(labelled_only(passengers(spark, table_dir)))
    filled = learn_fills(build).transform(_predictor_rows(build)).persist(StorageLevel.MEMORY_AND_DISK)
    parts = []
    for algo in TR.ALGORITHMS:
        prep = TR.fit_preparation(algo, filled, NUMERIC_PREDICTORS, TEXT_PREDICTORS)
        features = prep.transform(filled).select(
            F.lit(algo).alias("algo_name"), ID_COL, vector_to_array(F.col("features")).alias("features"))
        parts.append(features)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = materialize(out, stored(spark, "tables", "prepared_features"))
    filled.unpersist()
    return result


# ---------------------------------------------------------------------------
# Training one model


def train_and_score(spark: SparkSession, table_dir: str, model_name: str,
                    settings: Mapping[str, str]) -> DataFrame:
    """Fit on build rows, save under ``model_name``, and score each distinct test id."""
    rows = labelled_only(passengers(spark, table_dir))
    model = TR.train_model(build_rows(rows), settings, model_name)
    path = model_path(spark, model_name)
    TR.save_model(model, path)
    return TR.predict(model, holdout_rows(rows).dropDuplicates([ID_COL]))


def train_decision_tree(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_and_score(spark, table_dir, "tree_model", TREE_SETTINGS)


def train_random_forest(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_and_score(spark, table_dir, "forest_model", FOREST_SETTINGS)


def train_logistic_regression(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_and_score(spark, table_dir, "glm_model", GLM_SETTINGS)


def train_naive_bayes(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_and_score(spark, table_dir, "bayes_model", BAYES_SETTINGS)


def train_linear_svm(spark: SparkSession, table_dir: str) -> DataFrame:
    return train_and_score(spark, table_dir, "svm_model", SVM_SETTINGS)


def train_from_settings(spark: SparkSession, table_dir: str) -> DataFrame:
    """One model per name in the settings table, each scoring every distinct test id."""
    rows = labelled_only(passengers(spark, table_dir))
    build = TR.training_rows(build_rows(rows))
    test = _predictor_rows(holdout_rows(rows)).dropDuplicates([ID_COL]).persist(StorageLevel.MEMORY_AND_DISK)
    filler = learn_fills(build)
    filled = filler.transform(build)

    def one(name: str, settings: Mapping[str, str]) -> DataFrame:
        model = TR.fit_classifier(filled, settings, filler, name)
        TR.save_model(model, model_path(spark, name))
        scored = TR.predict(TR.load_model(model_path(spark, name)), test)
        return scored.select(F.lit(name).alias("model_name"), "*")

    parts = run_concurrently(spark, one, settings_table(spark, table_dir))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = materialize(out, stored(spark, "tables", "settings_predictions"))
    build.unpersist()
    test.unpersist()
    return result


def model_roundtrip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of the forest before saving and after loading it back by name, side by side."""
    rows = labelled_only(passengers(spark, table_dir))
    test = _predictor_rows(holdout_rows(rows)).dropDuplicates([ID_COL]).persist(StorageLevel.MEMORY_AND_DISK)
    model = TR.train_model(build_rows(rows), FOREST_SETTINGS, "roundtrip_model")
    path = model_path(spark, "roundtrip_model")
    TR.save_model(model, path)
    before = TR.predict(model, test).withColumnsRenamed(
        {"predicted_value": "predicted_before", "probability": "probability_before"})
    loaded = TR.load_model(path)
    if TR.model_info(loaded).getAlgoName() != FOREST_SETTINGS["algo_name"]:
        raise RuntimeError("loaded model lost its algorithm")
    after = TR.predict(loaded, test).withColumnsRenamed(
        {"predicted_value": "predicted_after", "probability": "probability_after"})
    result = materialize(before.join(after, ID_COL), stored(spark, "tables", "roundtrip_scores"))
    test.unpersist()
    return result


# ---------------------------------------------------------------------------
# Evaluation of the configured models


def _score_keep_actual(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("_actual", F.col(TARGET_COL)))
    return scored.select(ID_COL, F.col("_actual").cast("int").alias(TARGET_COL),
                         F.col("prediction").cast("int").alias("predicted_value"))


def run_concurrently(spark: SparkSession, work, settings: Mapping[str, Mapping[str, str]],
                     parallelism: int | None = None) -> list:
    """``work(name, settings)`` for every model, from a small pool of driver threads.

    The fits are independent Spark jobs over the same cached rows; submitting
    them together lets the scheduler fill idle cores between one model's short
    jobs. Results come back in the settings' order.
    """
    items = list(settings.items())
    workers = max(1, min(parallelism or len(items), len(items)))
    if workers == 1:
        return [work(name, s) for name, s in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(work), name, s) for name, s in items]
        return [f.result() for f in futures]


def evaluate_models(spark: SparkSession, labelled: DataFrame, settings: Mapping[str, Mapping[str, str]],
                    parallelism: int | None = None, matrices: dict[str, DataFrame] | None = None,
                    tables: str | None = None) -> DataFrame:
    """Train every configured model on build rows and measure it on test rows.

    Splits are made once; fills are learned once on build rows and shared;
    the models are fitted concurrently (``parallelism`` at a time).
    Each model is saved under its name, its confusion matrix replaces the
    one stored for it, and one accuracy row per model is
    appended to the accuracy log under the name ``tables`` (see :func:`tables_name`).
    Returns the rows appended, best first; ``matrices``, when given, receives the matrices by model name.
    """
    tables = tables or tables_name(labelled, settings)
    build = TR.training_rows(build_rows(labelled))
    test = _predictor_rows(holdout_rows(labelled)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        filler = learn_fills(build)
        filled = filler.transform(build)

        def one(name: str, s: Mapping[str, str]) -> tuple:
            model = TR.fit_classifier(filled, s, filler, name)
            TR.save_model(model, model_path(spark, name))
            matrix = evaluate.confusion_matrix(_score_keep_actual(model, test))
            stored_matrix = materialize(matrix, stored(spark, *CONFUSION, name))
            if matrices is not None:
                matrices[name] = stored_matrix
            return name, s["algo_name"], evaluate.accuracy(stored_matrix), False

        results = run_concurrently(spark, one, settings, parallelism)
    finally:
        build.unpersist()
        test.unpersist()
    rows = evaluate.accuracy_rows(spark, results)
    log_accuracies(spark, rows, tables)
    return rows.orderBy(F.col("accuracy").desc_nulls_last(), "model_name")


def report_trained_models(spark: SparkSession, table_dir: str) -> DataFrame:
    """The confusion matrix of every configured model and of the final refit, wide, with totals.

    Trains them all, stores their matrices and logs their accuracies. The refit has seen the
    test rows, so it is marked ``in_sample``.
    """
    labelled, settings = labelled_only(passengers(spark, table_dir)), settings_table(spark, table_dir)
    matrices: dict[str, DataFrame] = {}
    tables = tables_name(labelled, settings)
    evaluate_models(spark, labelled, settings, matrices=matrices, tables=tables)
    refit(spark, labelled, DEFAULT_CHOICE, settings[DEFAULT_CHOICE], tables, matrices=matrices)
    reports = [evaluate.confusion_report(matrix).select(F.lit(name).alias("model_name"), F.lit(name not in settings).alias("in_sample"), "*")
               for name, matrix in sorted(matrices.items())]
    return reduce(DataFrame.unionByName, reports)


def train_evaluate_classifiers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five configured classifiers ranked by held-out accuracy."""
    labelled = labelled_only(passengers(spark, table_dir))
    return evaluate_models(spark, labelled, settings_table(spark, table_dir))


def refit(spark: SparkSession, labelled: DataFrame, choice: str, settings: Mapping[str, str], tables: str,
          path: str | None = None, matrices: dict[str, DataFrame] | None = None) -> tuple[PipelineModel, DataFrame]:
    """Refit ``choice`` and its fills on every labelled row; log its in-sample accuracy.

    The model is saved at ``path`` (by default under the name ``<choice>_full``). The
    accuracy is measured on the test split, which the refit has seen, so the
    row is marked ``in_sample`` and is never a candidate.
    """
    name = f"{choice}_full"
    model = TR.train_model(labelled, settings, name)
    TR.save_model(model, path or model_path(spark, name))
    matrix = materialize(evaluate.confusion_matrix(_score_keep_actual(model, holdout_rows(labelled))),
                         stored(spark, *CONFUSION, name))
    if matrices is not None:
        matrices[name] = matrix
    row = evaluate.accuracy_rows(spark, [(name, settings["algo_name"], evaluate.accuracy(matrix), True)])
    log_accuracies(spark, row, tables)
    return model, row


def retrain_full(spark: SparkSession, table_dir: str, choice: str = DEFAULT_CHOICE) -> DataFrame:
    """Refit the chosen model on all labelled rows; its accuracy row, marked in-sample."""
    labelled, settings = labelled_only(passengers(spark, table_dir)), settings_table(spark, table_dir)
    _, row = refit(spark, labelled, choice, settings[choice], tables_name(labelled, settings))
    return row


# ---------------------------------------------------------------------------
# Scoring new passengers


def score_and_export(spark: SparkSession, model: PipelineModel, new: DataFrame) -> DataFrame:
    """Batch-score new cases, keep confident predictions, check coverage, export CSV.

    Stores the long batch scores (one row per case and class) and the ids left
    without a prediction; writes ``PassengerId,Survived`` CSV part files.
    Returns the stored predictions.
    """
    cases = new.dropDuplicates([ID_COL])
    # Each case is scored once, so the long scores and predictions need no further de-duplication.
    long = scoring.batch_scores(TR.class_probabilities(model, cases), unique=True)
    scores = materialize(long, stored(spark, *BATCH_SCORES))
    predictions = materialize(scoring.threshold(scores, unique=True), stored(spark, "tables", "predictions"))
    materialize(scoring.uncovered(new, predictions), stored(spark, *COVERAGE))
    export_csv(predictions, stored(spark, *EXPORT), header_names=["PassengerId", "Survived"])
    return predictions


def refit_score_export(spark: SparkSession, table_dir: str, choice: str | None = None) -> DataFrame:
    """Choose by held-out accuracy (or take ``choice``), refit on all labelled rows, score and export."""
    labelled = labelled_only(passengers(spark, table_dir))
    settings = settings_table(spark, table_dir)
    return _refit_score_export(spark, labelled, new_passengers(spark, table_dir), settings, choice)


def _refit_score_export(spark, labelled, new, settings, choice=None) -> DataFrame:
    tables = tables_name(labelled, settings)
    if choice is None:
        board = evaluate_models(spark, labelled, settings, tables=tables)
        choice = evaluate.best_model(board)
    path = final_model_path(spark, tables)
    refit(spark, labelled, choice, settings[choice], tables, path)
    return score_and_export(spark, TR.load_model(path), new)


def end_to_end_workflow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load both manifest kinds, explore, train and rank, refit the best, score and export.

    Each stage writes its stored tables before the next starts; an error
    stops the run and leaves earlier tables as written.
    """
    from tabflow.plans.exploration import explore
    from tabflow.plans.loading import load_kind, manifest_lines
    from tabflow.schema import LABELLED_KIND, UNLABELLED_KIND

    lines = manifest_lines(spark, table_dir)
    labelled_rows = load_kind(spark, lines, LABELLED_KIND).drop("file_name", "line_no")
    unlabelled_rows = load_kind(spark, lines, UNLABELLED_KIND).drop("file_name", "line_no")
    explore(labelled_rows, spark, prefix="workflow_explore")
    settings = settings_table(spark, table_dir)
    return _refit_score_export(spark, labelled_only(labelled_rows), unlabelled_rows, settings)
