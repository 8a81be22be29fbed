"""Profiles on hand-made edge cases, and exact quartiles against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tabflow.operators import profile

# Made-up cases: ids 1-8 with missing values in grp, age and port.
MINI = [
    (1, 0, 3, "b", 22.0, "S"), (2, 1, 1, "a", 38.0, "C"), (3, 1, 3, "a", None, "S"),
    (4, 1, 1, "a", 10.0, "C"), (5, 0, 3, "b", 9.5, None), (6, 0, 2, "b", None, "Q"),
    (7, 0, 1, "b", 70.0, None), (8, 1, 2, None, 0.5, None),
]
MINI_SCHEMA = "case_id long, label int, tier int, grp string, age double, port string"


@pytest.fixture(scope="module")
def mini(spark):
    return spark.createDataFrame(MINI, MINI_SCHEMA)


def test_numeric_profile_of_age(mini):
    row = {r["column_name"]: r for r in profile.numeric_profile(mini, ["age"]).collect()}["age"]
    assert row["count"] == 6 and row["mean"] == pytest.approx(25.0)
    assert row["std"] == pytest.approx(25.568, abs=1e-3)
    assert (row["min"], row["p25"], row["p50"], row["p75"], row["max"]) == pytest.approx(
        (0.5, 9.625, 16.0, 34.0, 70.0))


def test_categorical_profile_ties_to_smallest(mini):
    rows = {r["column_name"]: r for r in profile.categorical_profile(mini).collect()}
    assert tuple(rows["grp"])[1:] == (7, 2, "b", 4)
    assert tuple(rows["port"])[1:] == (5, 3, "C", 2)


def test_null_report_lists_only_columns_with_nulls(mini):
    got = {r["column_name"]: (r["null_ct"], r["pct_null"]) for r in profile.null_report(mini).collect()}
    assert got == {"grp": (1, 13), "age": (2, 25), "port": (3, 38)}


def test_empty_and_all_null_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "x double, s string")
    num = profile.numeric_profile(df).collect()[0]
    assert num["count"] == 0 and num["mean"] is None and num["p50"] is None
    cat = profile.categorical_profile(df).collect()[0]
    assert (cat["count"], cat["unique"], cat["top"], cat["freq"]) == (0, 0, None, 0)
    empty = spark.createDataFrame([], "x double, s string")
    assert profile.null_report(empty).count() == 0
    assert profile.numeric_profile(empty).collect()[0]["count"] == 0


def test_apostrophe_top_value(spark):
    df = spark.createDataFrame([("O'Neil",), ("O'Neil",), ("Doe",)], "name string")
    assert profile.categorical_profile(df).collect()[0]["top"] == "O'Neil"


def test_quartiles_of_many_values_and_of_a_dominant_one(spark):
    rng = np.random.default_rng(7)
    many, dominant = rng.normal(50, 20, 30_000), np.where(rng.random(30_000) < 0.7, 7.3125, rng.random(30_000))
    df = spark.createDataFrame([(float(m), float(d)) for m, d in zip(many, dominant)], "many double, dominant double")
    rows = {r["column_name"]: r for r in profile.numeric_profile(df.repartition(5)).collect()}
    for name, values in (("many", many), ("dominant", dominant)):
        got = rows[name]
        assert (got["p25"], got["p50"], got["p75"]) == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75])))


def test_approximate_quartiles_stay_within_rank_error(spark):
    values = list(range(10000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    row = profile.numeric_profile(df, exact=False).collect()[0]
    for q, got in zip((0.25, 0.5, 0.75), (row["p25"], row["p50"], row["p75"])):
        assert abs(got - q * 10000) <= 0.01 * 10000
    assert row["min"] <= row["p25"] <= row["p50"] <= row["p75"] <= row["max"]
