"""Jobs on delivered passengers, linked records and the worth of predictors, against exact values."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tabflow.operators.components import smallest_reachable
from tabflow.operators.numbering import number_rows, random_partners
from tabflow.sources.tables import materialize


def bucket(key):
    return int(hashlib.md5(f"0:{key}".encode()).hexdigest()[:8], 16) % 100


def groups_of(nodes, links):
    """Brute force: the smallest node that each can reach."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.fixture
def keep(tmp_path):
    return lambda df, name: materialize(df, f"{tmp_path}/{name}")


@pytest.fixture(scope="module")
def two_models(spark, odd_dir, tmp_path_factory):
    """The odd tables with two quick models."""
    path = str(tmp_path_factory.mktemp("two"))
    for name in ("passengers", "new_passengers", "manifest_lines"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    spark.createDataFrame([("forest_model", "algo_name", "random_forest"), ("forest_model", "forest_num_trees", "5"),
                           ("glm_model", "algo_name", "logistic_regression")],
                          "model_name string, setting_name string, setting_value string").write.parquet(f"{path}/model_settings.parquet")
    return path


def test_components_equal_brute_force(spark, keep):
    pick = random.Random(6)
    links = [(i + 1, i) for i in range(100, 160)] + [(0, i) for i in range(1, 30)] + [(7, 7)]
    links += [(pick.randrange(200, 400), pick.randrange(200, 400)) for _ in range(90)]
    want = groups_of({n for link in links for n in link}, links)
    got = smallest_reachable(spark.createDataFrame(links, "a long, b long"), keep).collect()
    assert {r.id: r.group_id for r in got} == {n: g for n, g in want.items() if n != g}
    assert smallest_reachable(spark.createDataFrame([], "a long, b long"), keep).count() == 0


def test_rows_are_numbered_without_gaps(spark, keep):
    rows = number_rows(spark.range(0, 1000, 1, 7).filter("id % 3 > 0 AND id NOT BETWEEN 200 AND 600"), keep)
    n = rows.count()
    assert sorted(r.row_no for r in rows.collect()) == list(range(n))
    met = random_partners(rows, n, 40).groupBy("partner.id").count().collect()
    assert sum(r["count"] for r in met) == 40 * n and len(met) == n and max(r["count"] for r in met) < 90
