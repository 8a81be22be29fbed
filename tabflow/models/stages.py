"""Custom pipeline stages that save and load with the model they belong to.

Each stage keeps its learned state in ``Params`` (JSON text), so the default
parameter writer stores it next to the built-in stages, and applies it with
plain column expressions, so scoring stays inside Spark's generated code.
Learning is done by aggregations on the executors; only the learned values
(one per column, value or bin) reach the driver.
"""

from __future__ import annotations

import json
import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.operators.impute import learn_means, learn_modes


class _ColumnsParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns",
                        typeConverter=TypeConverters.toListString)
    textCols = Param(Params._dummy(), "textCols", "text input columns",
                     typeConverter=TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], textCols=[])

    def getNumericCols(self) -> list[str]:
        return self.getOrDefault(self.numericCols)

    def getTextCols(self) -> list[str]:
        return self.getOrDefault(self.textCols)


class _StateParams(Params):
    state = Param(Params._dummy(), "state", "learned state as JSON", typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(state="{}")

    def getState(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


# ---------------------------------------------------------------------------
# Filling missing predictors


def _number(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _lookup(table: dict[str, float], key: Column) -> Column:
    """The number that ``table`` has for ``key``; the table is one constant of the plan, however long."""
    return F.element_at(F.from_json(F.lit(json.dumps(table)), "map<string,double>"), key)


class FillImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a mean for every numeric column and the most frequent value for every text column.

    Numeric columns are cast to double, so a fractional mean is never
    truncated. Ties between most frequent values go to the smallest value.
    NaN counts as missing. A column without any value gets the same fill on every
    row, so it has no say in a model.
    """

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FillImputerModel":
        numbers = dataset.select([_number(c).alias(c) for c in self.getNumericCols()])
        means = learn_means(numbers, self.getNumericCols())
        modes = learn_modes(dataset, self.getTextCols())
        model = FillImputerModel(numericCols=self.getNumericCols(), textCols=self.getTextCols(),
                                 state=json.dumps({"mean": means, "mode": modes}))
        return model


class FillImputerModel(Model, _ColumnsParams, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces NULLs with the learned fills; present values are unchanged."""

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict:
        return self.getState()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.getState()
        out = []
        for c in dataset.columns:
            col = F.col(c)
            if c in self.getNumericCols():
                value = fills["mean"].get(c)
                col = F.lit(0.0) if value is None else F.coalesce(_number(c), F.lit(float(value)))
            elif c in self.getTextCols():
                value = fills["mode"].get(c)
                col = F.lit("") if value is None else F.coalesce(col, F.lit(value))
            out.append(col.alias(c))
        return dataset.select(out)


# ---------------------------------------------------------------------------
# Naive Bayes over binned numbers and text values


class BinnedNaiveBayes(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Naive Bayes with every predictor treated as categorical.

    Numbers are cut at quantile edges learned on the training rows; text
    values are taken as they are. Per feature, value and class the training
    rows are counted in one aggregation; likelihoods use add-one smoothing
    with one extra slot for values never seen in training.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    numBins = Param(Params._dummy(), "numBins", "quantile bins per numeric column",
                    typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, labelCol="label", numBins=10):
        super().__init__()
        self._setDefault(labelCol="label", numBins=10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BinnedNaiveBayesModel":
        label = self.getOrDefault(self.labelCol)
        bins = self.getOrDefault(self.numBins)
        numeric, text = self.getNumericCols(), self.getTextCols()
        edges = _quantile_edges(dataset, numeric, bins)
        keyed = dataset.select(F.col(label).cast("int").alias("_label"),
                               *[_bin_expr(F.col(c).cast("double"), edges[c]).alias(c) for c in numeric],
                               *[F.col(c) for c in text])
        pairs = keyed.select("_label", F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
            for c in numeric + text])).alias("p")).select("_label", "p.*")
        counts = pairs.groupBy("feature", "value", "_label").agg(F.count(F.lit(1)).alias("n"))
        class_counts = {r["_label"]: r["n"] for r in
                        keyed.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
        table: dict[str, dict[str, dict[int, int]]] = {}
        for r in counts.collect():
            if r["value"] is None:
                continue
            table.setdefault(r["feature"], {}).setdefault(r["value"], {})[int(r["_label"])] = int(r["n"])
        state = {"classes": sorted(int(k) for k in class_counts), "class_counts": {str(k): int(v) for k, v in
                                                                                 class_counts.items()},
                 "edges": edges, "counts": table}
        return BinnedNaiveBayesModel(numericCols=numeric, textCols=text, state=json.dumps(state))


def _bin_expr(value: Column, edges: list[float]) -> Column:
    """Index of the quantile bin of ``value``: the number of edges at or below it."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(value >= F.lit(e), F.lit(1)).otherwise(F.lit(0))
    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(expr)


class BinnedNaiveBayesModel(Model, _ColumnsParams, _StateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Scores ``rawPrediction`` (log joint per class), ``probability`` and ``prediction``.

    The predicted class is the more probable one; ties go to the smaller class.
    """

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _log_scores(self) -> tuple[list[int], dict[int, float], dict[str, dict]]:
        state = self.getState()
        classes = state["classes"]
        n_c = {c: state["class_counts"][str(c)] for c in classes}
        total = sum(n_c.values())
        prior = {c: math.log((n_c[c] + 1) / (total + len(classes))) for c in classes}
        per_feature = {}
        for feature, values in state["counts"].items():
            slots = len(values) + 1
            table = {c: {v: math.log((cnt.get(str(c), 0) + 1) / (n_c[c] + slots)) for v, cnt in values.items()}
                     for c in classes}
            unseen = {c: math.log(1 / (n_c[c] + slots)) for c in classes}
            per_feature[feature] = (table, unseen)
        return classes, prior, per_feature

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.getState()
        classes, prior, per_feature = self._log_scores()
        keys = {c: _bin_expr(F.col(c).cast("double"), state["edges"][c]).cast("string")
                for c in self.getNumericCols()}
        keys.update({c: F.col(c).cast("string") for c in self.getTextCols()})
        scores = []
        for k in classes:
            s = F.lit(prior[k])
            for feature, (table, unseen) in per_feature.items():
                if not table[k]:
                    continue
                key = keys[feature]
                s = s + F.when(key.isNull(), F.lit(0.0)).otherwise(
                    F.coalesce(_lookup(table[k], key), F.lit(unseen[k])))
            scores.append(s)
        raw = F.array(*scores)
        top = F.array_max(raw)
        exps = F.transform(raw, lambda x: F.exp(x - top))
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        probs = F.transform(exps, lambda x: x / total)
        # The first class reaching the top score wins, so ties go to the smaller class.
        pred = F.array_position(raw, top) - F.lit(1)
        cls = F.element_at(F.array(*[F.lit(float(c)) for c in classes]), pred.cast("int") + 1)
        return dataset.select("*", array_to_vector(raw).alias("rawPrediction"),
                              array_to_vector(probs).alias("probability"), cls.alias("prediction"))


class CategoryBinner(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """The categorical inputs naive Bayes reads, as a ``features`` vector.

    Each number becomes the index of its quantile bin (edges learned on the
    training rows, as in :class:`BinnedNaiveBayes`); each text value its index
    among the sorted training values, with one index past the end for values
    not seen in training.
    """

    numBins = Param(Params._dummy(), "numBins", "quantile bins per numeric column",
                    typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, numBins=10):
        super().__init__()
        self._setDefault(numBins=10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryBinnerModel":
        numeric, text = self.getNumericCols(), self.getTextCols()
        edges = _quantile_edges(dataset, numeric, self.getOrDefault(self.numBins))
        values = (dataset.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in text])).alias("p"))
            .select("p.*").filter(F.col("v").isNotNull()).distinct().collect()) if text else []
        levels: dict[str, list[str]] = {c: [] for c in text}
        for r in values:
            levels[r["c"]].append(r["v"])
        state = {"edges": edges, "levels": {c: sorted(v) for c, v in levels.items()}}
        return CategoryBinnerModel(numericCols=numeric, textCols=text, state=json.dumps(state))


class CategoryBinnerModel(Model, _ColumnsParams, _StateParams, DefaultParamsReadable, DefaultParamsWritable):

    @keyword_only
    def __init__(self, *, numericCols=None, textCols=None, state=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.getState()
        parts = [_bin_expr(F.col(c).cast("double"), state["edges"][c]).cast("double")
                 for c in self.getNumericCols()]
        for c in self.getTextCols():
            levels = state["levels"][c]
            index = {v: float(i) for i, v in enumerate(levels)}
            parts.append(F.coalesce(_lookup(index, F.col(c)), F.lit(float(len(levels)))))
        return dataset.select("*", array_to_vector(F.array(*parts)).alias("features"))


def _quantile_edges(dataset: DataFrame, numeric: list[str], bins: int) -> dict[str, list[float]]:
    if not numeric:
        return {}
    probs = [i / bins for i in range(1, bins)]
    row = dataset.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10000).alias(c)
                        for c in numeric]).first()
    return {c: sorted({e for e in (row[c] or []) if e is not None and not math.isnan(e)}) for c in numeric}


# ---------------------------------------------------------------------------
# Identity stage recording what a saved model is


class ModelInfo(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Carries the model's name and algorithm through save and load; passes rows unchanged."""

    modelName = Param(Params._dummy(), "modelName", "name the model is saved under",
                      typeConverter=TypeConverters.toString)
    algoName = Param(Params._dummy(), "algoName", "algorithm of the model", typeConverter=TypeConverters.toString)
    settings = Param(Params._dummy(), "settings", "settings as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, modelName="", algoName="", settings="{}"):
        super().__init__()
        self._setDefault(modelName="", algoName="", settings="{}")
        self._set(**self._input_kwargs)

    def getModelName(self) -> str:
        return self.getOrDefault(self.modelName)

    def getAlgoName(self) -> str:
        return self.getOrDefault(self.algoName)

    def getSettings(self) -> dict:
        return json.loads(self.getOrDefault(self.settings))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset
