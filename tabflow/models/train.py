"""Training classifiers from name/value settings, saving and loading them by name.

A fitted model is one ``PipelineModel``: the learned fills come first, so it
scores raw rows; then the preparation its algorithm needs; then the
classifier; last an identity stage recording the model's name, algorithm and
settings. Saving writes the whole pipeline; loading by name restores it.

Preparation by algorithm (the automatic preparation of each model):

==================  ===========================================================
decision_tree,      text values ranked by their share of positive rows, numbers
random_forest       as they are
logistic_regression one indicator per seen text value but the most frequent;
                    numbers standardized unless ``prep_auto`` is off
linear_svm          as logistic regression; the margin is turned into a
                    probability by a logistic fit on the training margins
naive_bayes         numbers cut at quantile edges, text values as they are
==================  ===========================================================
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, StringIndexerModel,
                                VectorAssembler, VectorSlicer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.models.stages import (BinnedNaiveBayes, CategoryBinner, FillImputer, FillImputerModel, ModelInfo)
from tabflow.schema import ID_COL, NUMERIC_PREDICTORS, TARGET_COL, TEXT_PREDICTORS
from tabflow.sources.tables import current_version, new_version, publish_version

ALGORITHMS = ("decision_tree", "random_forest", "logistic_regression", "naive_bayes", "linear_svm")
SETTINGS = ("algo_name", "prep_auto", "tree_impurity_metric", "tree_max_depth", "forest_num_trees")
DEFAULT_SEED = 42
# The linear models end when an iteration improves their loss by less than a share; this limit is never reached in practice.
MAX_ITER, SVM_TOLERANCE = 10_000, 1e-4


def settings_by_model(settings: DataFrame) -> dict[str, dict[str, str]]:
    """The settings table as ``{model_name: {setting_name: setting_value}}``.

    The table is configuration of fixed size (a few rows per model), so it is
    read whole; duplicate copies of a row collapse.
    """
    out: dict[str, dict[str, str]] = {}
    for r in settings.select("model_name", "setting_name", "setting_value").distinct().collect():
        out.setdefault(r["model_name"], {})[r["setting_name"]] = r["setting_value"]
    return dict(sorted(out.items()))


def _algorithm(settings: Mapping[str, str]) -> str:
    unknown = sorted(set(settings) - set(SETTINGS))
    if unknown or settings.get("prep_auto", "on") not in ("on", "off"):
        raise ValueError(f"unknown settings {unknown} or prep_auto neither on nor off; expected {SETTINGS}")
    algo = settings.get("algo_name")
    if algo not in ALGORITHMS:
        raise ValueError(f"unknown algo_name {algo!r}; expected one of {ALGORITHMS}")
    return algo


def _stable_order(df: DataFrame, id_col: str, partitions: int) -> DataFrame:
    """Fixed partitioning and row order, so seeded fits repeat exactly on the same input.

    Round-robin spreads rows evenly whatever the ids (an id on many rows does
    not make one task large); Spark sorts each input partition before dealing
    rows out, so the assignment repeats, and sorting within partitions fixes
    the order the learners see.
    """
    return df.repartition(partitions).sortWithinPartitions(*df.columns)


def training_rows(train: DataFrame, numeric: Sequence[str] = NUMERIC_PREDICTORS,
                  text: Sequence[str] = TEXT_PREDICTORS, id_col: str = ID_COL, target: str = TARGET_COL,
                  partitions: int | None = None) -> DataFrame:
    """The columns a fit reads, in a fixed partitioning and order, persisted.

    Seeded fits (the forest's bootstrap samples) then repeat exactly on the
    same input, and every model of a job reads the rows once from the cache.
    """
    rows = train.select(id_col, F.col(target).cast("double").alias(target), *numeric, *text)
    # As many parts as the input has splits, so that a part doesn't grow with the table.
    partitions = partitions or max(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                   rows.rdd.getNumPartitions())
    return _stable_order(rows, id_col, partitions).persist(StorageLevel.MEMORY_AND_DISK)


def fit_classifier(filled: DataFrame, settings: Mapping[str, str], filler: FillImputerModel,
                   model_name: str = "", numeric: Sequence[str] = NUMERIC_PREDICTORS,
                   text: Sequence[str] = TEXT_PREDICTORS, target: str = TARGET_COL,
                   seed: int = DEFAULT_SEED) -> PipelineModel:
    """Fit preparation and classifier on rows already filled by ``filler``."""
    algo = _algorithm(settings)
    prep, clf_stages = _fit_algorithm(algo, filled, settings, list(numeric), list(text), target, seed)
    info = ModelInfo(modelName=model_name, algoName=algo, settings=json.dumps(dict(settings), sort_keys=True))
    return PipelineModel(stages=[filler, *prep, *clf_stages, info])


def train_model(train: DataFrame, settings: Mapping[str, str], model_name: str = "",
                numeric: Sequence[str] = NUMERIC_PREDICTORS, text: Sequence[str] = TEXT_PREDICTORS,
                id_col: str = ID_COL, target: str = TARGET_COL, seed: int = DEFAULT_SEED,
                partitions: int | None = None, filler: FillImputerModel | None = None) -> PipelineModel:
    """Fit the classifier the settings describe on ``train`` (rows with a 0/1 target).

    Settings: ``algo_name`` (required), ``tree_impurity_metric``, ``tree_max_depth``,
    ``forest_num_trees``, ``prep_auto`` (on or off); those not given keep the
    algorithm's defaults. Unknown names and algorithms are errors. Fills are
    learned on ``train`` unless a fitted ``filler`` is passed, which lets
    several models share one set of fills learned on the same rows.
    """
    _algorithm(settings)
    numeric, text = list(numeric), list(text)
    rows = training_rows(train, numeric, text, id_col, target, partitions)
    try:
        filler = filler or FillImputer(numericCols=numeric, textCols=text).fit(rows)
        return fit_classifier(filler.transform(rows), settings, filler, model_name, numeric, text,
                              target, seed)
    finally:
        rows.unpersist()


def fit_ranks(filled: DataFrame, numeric: list[str], text: list[str], target: str) -> PipelineModel:
    """Numbers as they are, and each text value as its rank by the share of positive rows.

    For two classes, the best split of a column's values is a cut in this order, so trees
    treat the rank as a number, whatever the number of values. A share counts half a positive
    row more, of one more row, so rare values lean to the middle; ties go by value. Values
    unseen in training count as the most frequent one.
    """
    labels, ranks = [], []
    for c in text:
        values = filled.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("n"), F.sum(target).alias("positive"))
        found = values.orderBy((F.col("positive") + 0.5) / (F.col("n") + 1), c).collect()
        labels.append([r[c] for r in found])
        common = max(range(len(found)), key=lambda i: found[i]["n"], default=0)
        ranks.append(f"IF(`{c}__idx` = {len(found)}, {common}, `{c}__idx`) + 0D AS `{c}__rank`")
    stages = []
    if text:
        indexer = StringIndexerModel.from_arrays_of_labels(labels, inputCols=text, outputCols=[f"{c}__idx" for c in text],
                                                           handleInvalid="keep")
        stages = [indexer, SQLTransformer(statement=f"SELECT *, {', '.join(ranks)} FROM __THIS__")]
    return PipelineModel(stages=[*stages, VectorAssembler(inputCols=[*numeric, *(f"{c}__rank" for c in text)],
                                                          outputCol="features")])


def fit_indicators(filled: DataFrame, numeric: list[str], text: list[str], scale: bool = True) -> PipelineModel:
    """Numbers, standardized with ``scale``, and one 0/1 entry for each text value but the most frequent, as a sparse vector.

    Values unseen in training count as the most frequent one. The indicators and an
    intercept are never collinear. A column with a single value has no entry.
    """
    numbers = VectorAssembler(inputCols=numeric, outputCol="numbers")
    stages, encoded = [numbers], []
    if scale:
        scaler = StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True)
        stages.append(scaler.fit(numbers.transform(filled)))
    if text:
        indexer = StringIndexer(inputCols=text, outputCols=[f"{c}__idx" for c in text], handleInvalid="keep",
                                stringOrderType="frequencyDesc").fit(filled)
        sizes = {c: len(labels) for c, labels in zip(text, indexer.labelsArray) if len(labels) > 1}
        encoded = [f"{c}__values" for c in sizes]
        # The encoder leaves out the last index, so the most frequent and unseen values move there.
        levels = [f"IF(`{c}__idx` IN (0, {n}), {n - 1}, `{c}__idx` - 1) AS `{c}__level`" for c, n in sizes.items()]
        if levels:
            moved = SQLTransformer(statement=f"SELECT *, {', '.join(levels)} FROM __THIS__")
            rows = moved.transform(indexer.transform(filled))
            encoder = OneHotEncoder(inputCols=[f"{c}__level" for c in sizes], outputCols=encoded).fit(rows)
            stages += [indexer, moved, encoder]
    return PipelineModel(stages=[*stages, VectorAssembler(inputCols=["scaled" if scale else "numbers", *encoded], outputCol="features")])


def fit_preparation(algo: str, filled: DataFrame, numeric: Sequence[str],
                    text: Sequence[str], target: str = TARGET_COL, scale: bool = True) -> PipelineModel:
    """The fitted preparation an algorithm needs, producing a ``features`` vector."""
    numeric, text = list(numeric), list(text)
    if algo in ("decision_tree", "random_forest"):
        return fit_ranks(filled, numeric, text, target)
    if algo == "naive_bayes":
        binner = CategoryBinner(numericCols=numeric, textCols=text).fit(filled)
        return PipelineModel(stages=[binner])
    return fit_indicators(filled, numeric, text, scale)


def _fit_algorithm(algo, filled, settings, numeric, text, target, seed):
    if algo == "naive_bayes":
        nb = BinnedNaiveBayes(numericCols=numeric, textCols=text, labelCol=target).fit(filled)
        return [], [nb]
    prep = fit_preparation(algo, filled, numeric, text, target, settings.get("prep_auto", "on") == "on")
    # The learners read only the label and the assembled vector.
    prepared = prep.transform(filled).select(target, "features")
    if algo in ("decision_tree", "random_forest"):
        impurity = settings.get("tree_impurity_metric", "gini")
        depth = int(settings.get("tree_max_depth", 5))
        if algo == "decision_tree":
            clf = DecisionTreeClassifier(labelCol=target, featuresCol="features", seed=seed,
                                         impurity=impurity, maxDepth=depth)
        else:
            clf = RandomForestClassifier(labelCol=target, featuresCol="features", seed=seed,
                                         numTrees=int(settings.get("forest_num_trees", 20)),
                                         impurity=impurity, maxDepth=depth)
        # Trees cache their own binned copy of the input.
        return list(prep.stages), [clf.fit(prepared)]
    # The linear solvers make a pass per iteration; keep their assembled input cached.
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if algo == "logistic_regression":
            lr = LogisticRegression(labelCol=target, featuresCol="features", family="binomial",
                                    regParam=0.0, maxIter=MAX_ITER).fit(prepared)
            if lr.summary.totalIterations >= MAX_ITER:
                raise RuntimeError(f"logistic regression hasn't converged after {MAX_ITER} iterations")
            return list(prep.stages), [lr]
        svm = LinearSVC(labelCol=target, featuresCol="features", rawPredictionCol="svm_raw",
                        predictionCol="svm_prediction", maxIter=MAX_ITER, tol=SVM_TOLERANCE).fit(prepared)
        slicer = VectorSlicer(inputCol="svm_raw", outputCol="svm_margin", indices=[1])
        platt = LogisticRegression(labelCol=target, featuresCol="svm_margin", family="binomial",
                                   regParam=0.0).fit(slicer.transform(svm.transform(prepared)))
        return list(prep.stages), [svm, slicer, platt]
    finally:
        prepared.unpersist()


def model_info(model: PipelineModel) -> ModelInfo:
    for stage in reversed(model.stages):
        if isinstance(stage, ModelInfo):
            return stage
    raise ValueError("model carries no ModelInfo stage")


def save_model(model: PipelineModel, path: str) -> None:
    """Save under the name ``path``; from then on loading it gives this model.

    Every model gets a folder of its own, and the name switches to it only when all of
    it is stored, so jobs that save or load one name at the same time don't disturb one another.
    """
    version = new_version()
    model.save(f"{path}/models/{version}")
    publish_version(SparkSession.active(), path, version)


def load_model(path: str, version: str | None = None) -> PipelineModel:
    """The model saved last under the name ``path``, or an earlier ``version`` of it."""
    return PipelineModel.load(f"{path}/models/{version or current_version(SparkSession.active(), path)}")


def predict(model: PipelineModel, rows: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """Best class per row and its probability: (id, predicted_value, probability).

    The probability is that of the predicted class, so it lies in [0.5, 1]
    for two classes. Scoring is a row-local projection; no shuffle.
    """
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability"))
    label = F.col("prediction").cast("int")
    return scored.select(F.col(id_col), label.alias("predicted_value"),
                         F.element_at(probs, label + 1).alias("probability"))


def class_probabilities(model: PipelineModel, rows: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """Every class's probability per row: (id, prediction, probability), one row per class."""
    scored = model.transform(rows)
    return (scored.select(F.col(id_col), F.posexplode(vector_to_array(F.col("probability"))).alias("cls", "p"))
            .select(F.col(id_col), F.col("cls").cast("int").alias("prediction"),
                    F.col("p").alias("probability")))

