"""Stored tables and CSV exports."""

from __future__ import annotations

import glob
import os

from tabflow.sources.tables import append_rows, export_csv, materialize, read_table


def test_materialize_replaces_whole_table(spark, odd_dir, scratch):
    src = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    path = os.path.join(scratch, "snapshot")
    first = materialize(src.limit(5), path)
    again = materialize(src, path)
    assert first.count() == 5
    assert read_table(spark, path).count() == src.count()
    assert again.count() == src.count()
    assert again.exceptAll(src).count() == 0 and src.exceptAll(again).count() == 0
    assert again.schema == src.schema


def test_append_keeps_earlier_rows(spark, scratch):
    path = os.path.join(scratch, "log")
    row = spark.createDataFrame([("m", 0.5)], "model_name string, accuracy double")
    append_rows(row, path)
    assert append_rows(row, path).count() == 2


def test_export_has_header_and_bare_integers(spark, scratch):
    df = spark.createDataFrame([(892, 0), (893, 1)], "passenger_id long, survived int")
    path = os.path.join(scratch, "export")
    folder = export_csv(df, path, header_names=["PassengerId", "Survived"], single_file=True)
    [part] = glob.glob(os.path.join(folder, "part-*.csv"))
    with open(part) as f:
        lines = f.read().splitlines()
    assert lines[0] == "PassengerId,Survived"
    assert sorted(lines[1:]) == ["892,0", "893,1"]
