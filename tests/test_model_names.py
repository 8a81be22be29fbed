"""Jobs that save models and log rows under one name at the same time."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler

from tabflow.models.train import load_model, save_model
from tabflow.sources.tables import append_rows


def test_one_name_saved_by_many(spark, scratch):
    path = f"{scratch}/names/model"
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: save_model(PipelineModel([VectorAssembler(inputCols=["a"], outputCol=f"v{i}")]), path), range(6)))
    save_model(PipelineModel([VectorAssembler(inputCols=["a"], outputCol="last")]), path)
    assert load_model(path).stages[0].getOutputCol() == "last"


def test_no_appended_row_is_lost(spark, scratch):
    path = f"{scratch}/names/log"
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: append_rows(spark.range(i, i + 1), path), range(12)))
    assert sorted(r.id for r in append_rows(spark.range(12, 13), path).collect()) == list(range(13))
