"""Hard negatives against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tabflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def brute_force(rows, anchors, positives=5, negatives=3):
    """``rows`` are usable (id, label, vector) with whole numbers."""
    out = []
    for a, label, v in anchors:
        scored = sorted((-int(np.dot(v, x)), i, other) for i, other, x in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            window = [(i, -t) for t, i, other in scored if other != label and -50 * s <= -100 * t <= -95 * s][:negatives]
            out += [(a, p, n + 1, i, -s, t) for n, (i, t) in enumerate(window)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres; a third of all are copies of one, under two labels."""
    pick = random.Random(3)
    centres = [[pick.randrange(-40, 40) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(1500):
        centre = pick.randrange(12)
        vector = [float(x + pick.randrange(-6, 7)) for x in centres[centre]]
        rows.append((i, centre % 4, vector) if i % 3 else (i, i % 2, [float(x) for x in centres[0]]))
    return rows


def test_equals_brute_force_in_small_leaves(spark, rows, monkeypatch):
    for name, value in (("SAMPLE", 400), ("LEAF_ROWS", 60), ("ROWS", 40), ("ANCHORS", 10)):
        monkeypatch.setattr(H, name, value)
    odd = [(None, 1, [1.0] * 6, ""), (9001, None, [1.0] * 6, ""), (9002, 1, None, ""), (9003, 1, [None] * 6, ""), (9004, 1, [float("nan")] * 6, ""),
           (9005, 1, [1e9] * 5, "")]
    df = spark.createDataFrame([*[(*r, "x") for r in rows], *[(*r, "again") for r in rows[:20]], *odd], SCHEMA)
    got = sorted(map(tuple, H.hard_negatives(df, df.filter("vec_id % 25 = 0 OR vec_id > 9000")).collect()))
    assert got == brute_force(rows, [r for r in rows if r[0] % 25 == 0])


def test_tree_passes_over_far_leaves(rows):
    # Far fewer leaves are visited than there are, and none that holds a row of the ring is missed.
    vectors = np.array([v for _, _, v in rows])
    tree = H.SiblingTree(vectors[:500], len(vectors) * 100)
    leaf, ranges = tree.place(vectors)
    for node, point, child, low, high in ranges:
        tree.low[node, point, child], tree.high[node, point, child] = low, high
    queries = vectors[::50]
    there, found = tree.search(queries, np.full(len(queries), 0.0), np.full(len(queries), 12.0), 1e-6)
    visited = set(zip(there.tolist(), found.tolist()))
    away = H.distances(queries, vectors)
    assert {(q, int(leaf[x])) for q, x in zip(*np.nonzero(away <= 12))} <= visited
    assert len(visited) < 0.5 * len(queries) * tree.leaves


def test_few_rows(spark):
    df = spark.createDataFrame([(1, 0, [2.0, 0.0], ""), (2, 0, [1.0, 0.0], ""), (3, 1, [0.75, 5.0], ""), (4, 1, [-1.0, 0.0], "")], SCHEMA)
    assert [tuple(r) for r in H.hard_negatives(df, df.filter("vec_id = 1")).collect()] == [(1, 2, 1, 3, 2.0, 1.5)]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, empty).count() == 0
