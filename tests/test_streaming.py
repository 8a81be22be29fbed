"""Streaming jobs: a stop and restart gives the same tables as one run, each line or id once."""

from __future__ import annotations

import os
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabflow.models import train as TR
from tabflow.operators.checks import labelled_only
from tabflow.streaming import manifests as SM
from tabflow.streaming import scoring as SS


def _parts(src: str, key: str, n: int) -> list[pa.Table]:
    """A table split into ``n`` pieces by a hash of ``key``, to arrive one by one."""
    table = pq.read_table(src)
    buckets = pd.util.hash_array(table.column(key).to_numpy(zero_copy_only=False)) % n
    return [table.filter(pa.array(buckets == i)) for i in range(n)]


def _arrive(parts, folder: str, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start):
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))


def test_scoring_stream_scores_each_id_once(spark, odd_dir, scratch):
    rows = labelled_only(spark.read.parquet(f"{odd_dir}/passengers.parquet"))
    model = TR.train_model(rows, {"algo_name": "naive_bayes"}, "stream_model")
    model_dir = os.path.join(scratch, "stream_model")
    TR.save_model(model, model_dir)
    src = os.path.join(scratch, "stream_new")
    parts = _parts(f"{odd_dir}/new_passengers.parquet", "passenger_id", 2)
    out, ckpt = os.path.join(scratch, "stream_scores"), os.path.join(scratch, "stream_scores_ckpt")
    _arrive(parts[:1], src)
    SS.start(spark, src, model_dir, out, ckpt).awaitTermination()
    _arrive(parts[1:], src, 1)
    SS.start(spark, src, model_dir, out, ckpt).awaitTermination()
    got = SS.scored_output(spark, out)
    new = spark.read.parquet(f"{odd_dir}/new_passengers.parquet")
    assert got.count() == got.select("passenger_id").distinct().count() == new.select("passenger_id").distinct().count()
    batch = SS.score_frame(TR.load_model(model_dir), new.dropDuplicates(["passenger_id"]))
    exact_ids = new.groupBy("passenger_id").agg(F.count_distinct(F.struct(*new.columns)).alias("v")).filter("v = 1")
    a = got.join(exact_ids, "passenger_id", "left_semi")
    b = batch.join(exact_ids, "passenger_id", "left_semi")
    assert a.exceptAll(b).count() == 0


# Made-up deliveries of one file for the test; the later one brings the same lines again.
HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
GOOD = '{},0,3,"Doe, Mx. A",male,22,1,0,A/5 21171,7.25,,S'
FILE = "inbound/labelled/2026-03-04/m000_000001.csv"


def _delivery(spark, day: int, line_nos) -> object:
    rows = [(FILE, n, datetime(2026, 3, day), HEADER if n == 1 else GOOD.format(n)) for n in line_nos]
    return spark.createDataFrame(rows, SM.LINE_SCHEMA)


@pytest.mark.parametrize("batches", [
    [(9, [1, 2, 3]), (4, [1, 2, 3])],
    [(4, [1, 2]), (4, [3])],
    [(9, [1, 2]), (4, [1, 2, 3]), (9, [3])],
])
def test_each_line_of_a_file_loads_once(spark, tmp_path, batches):
    root = str(tmp_path)
    for i, (day, line_nos) in enumerate(batches):
        SM.load_batch(_delivery(spark, day, line_nos), i, root)
    loaded = spark.read.parquet(f"{root}/labelled_passengers")
    assert sorted(r.line_no for r in loaded.collect()) == [2, 3]
    [summary] = SM.file_summary(spark, root).collect()
    assert summary.loaded == summary.records == 2
    assert summary.deliveries == len({day for day, _ in batches})


def test_stream_reads_a_table_of_part_files(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/manifest_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/manifest_lines.parquet")
    from_parts = SM.stream_load_manifests(spark, str(tmp_path))
    from_file = SM.stream_load_manifests(spark, odd_dir)
    assert from_file.count() > 0
    assert sorted(from_parts.collect()) == sorted(from_file.collect())
