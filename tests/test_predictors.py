"""Significance, shift, merging and scaling on rows with known answers."""

from __future__ import annotations

import math

import pytest

from tabflow.functions.chi_square import chi_square_tail
from tabflow.operators.scale import learn_scales, standardise
from tabflow.sources.tables import read_table


def tail_by_integration(x: float, degrees: int) -> float:
    """Simpson's rule over the density, with y = x + t."""
    density = lambda y: math.exp((degrees / 2 - 1) * math.log(y) - y / 2 - degrees / 2 * math.log(2) - math.lgamma(degrees / 2))
    steps, end = 40_000, 400.0
    h = end / steps
    return h / 3 * sum((1 if i in (0, steps) else 4 if i % 2 else 2) * density(x + i * h) for i in range(steps + 1))


@pytest.mark.parametrize("degrees", [1, 2, 3, 4, 7, 20, 61])
@pytest.mark.parametrize("x", [0.5, 3.84, 40.0, 300.0])
def test_chi_square_tail(x, degrees):
    assert math.isclose(chi_square_tail(x, degrees), tail_by_integration(x, degrees), rel_tol=1e-7)


def test_chi_square_tail_at_the_ends():
    # The 5 % points of the usual tables, and values beyond the range of ordinary numbers.
    for degrees, point in ((1, 3.841458821), (2, 5.991464547), (10, 18.307038053)):
        assert math.isclose(chi_square_tail(point, degrees), 0.05, abs_tol=1e-9)
    assert chi_square_tail(0, 3) == 1 and chi_square_tail(1e6, 3) == 0 and chi_square_tail(1e-12, 5) == 1


@pytest.mark.parametrize("rows", [[("f", "a", 3, 4)], [("f", "a", 3, None), ("f", "b", 2, None), ("f", "c", None, None)]])
def test_nothing_to_test(spark, rows):
    from tabflow.operators.significance import chi_square_tests

    [r] = chi_square_tests(spark.createDataFrame(rows, "feature string, value string, label_0 long, label_1 long")).collect()
    assert r.rows == sum((x or 0) + (y or 0) for *_, x, y in rows) and r[2:] == (None, None, None, None)


COLUMNS = ("passenger_id long, survived int, pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, fare double, "
           "cabin string, embarked string")


def record(i, survived=1, sex="male", embarked="S", age=20.0):
    return (i, survived, 3, "Doe, Mx. A", sex, age, 0, 0, "T", 7.0, None, embarked)


def test_scaling_of_constant_missing_and_single_values(spark):
    build = spark.createDataFrame([(1.0, 5.0, None), (3.0, 5.0, None), (None, 5.0, None)], "x double, same double, none double")
    scales = learn_scales(build, build.columns)
    assert scales == {"x": (2.0, 1.0), "same": (5.0, 0.0), "none": (None, 0.0)}
    new = spark.createDataFrame([(4.0, 9.0, 1.0), (None, None, None)], build.schema)
    assert [tuple(r) for r in standardise(new, scales).collect()] == [(2.0, 0.0, None), (0.0, 0.0, None)]
    assert learn_scales(build.limit(1), ["x"])["x"][1] == 0
