"""Looking rows up in a table when a few keys hold most of them."""

from __future__ import annotations

from tabflow.operators.joins import look_up


def test_look_up_is_a_left_join(spark):
    # Made-up rows: key 0 holds most of them, key 7 isn't in the table, and some keys are null.
    rows = spark.range(2000).selectExpr("id", "CASE WHEN id % 10 = 1 THEN NULL WHEN id % 10 < 8 THEN 0 ELSE id % 40 END AS key")
    table = rows.filter("key IS NOT NULL AND key <> 38").groupBy("key").count().selectExpr("key", "key * 2 AS twice", "count AS held")
    want = rows.join(table.drop("held"), "key", "left").select("id", "key", "twice")
    for share in (0.001, 0.2, 1.0):
        got = look_up(rows, table, "key", "held", share)
        assert got.columns == want.columns and got.count() == 2000 and got.exceptAll(want).count() == 0


def test_look_up_in_an_empty_table(spark):
    rows = spark.range(3).selectExpr("id AS key")
    table = spark.createDataFrame([], "key long, value string, held long")
    assert {tuple(r) for r in look_up(rows, table, "key", "held").collect()} == {(0, None), (1, None), (2, None)}
