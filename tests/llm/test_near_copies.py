"""Near copies in groups that are all close to the limit, and ids on several texts."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tabflow.llm import near_dedup


def variants(share: float, n: int, words: int = 120):
    """Made-up texts of one group: each has about this share of its words, in runs, from a common base."""
    pick = random.Random(int(share * 100))
    base = [f"b{i}" for i in range(words)]
    out = []
    for k in range(n):
        text, at = list(base), pick.randrange(words)
        for i in range(round(words * (1 - share))):
            text[(at + i) % words] = f"own{k}x{i}"
        out.append(" ".join(text))
    return out


def sets(texts, n=2):
    words = [t.split() for t in texts]
    return [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} for w in words]


def by_force(texts):
    found, root = sets(texts), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(found[a] & found[b]) >= 80 * len(found[a] | found[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_groups_close_to_the_limit(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 32)
    texts = [t for share in (0.8, 0.85, 0.88, 0.9, 0.95) for t in variants(share, 80)]
    random.Random(1).shuffle(texts)
    got = near_dedup.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()
    assert [r.component_id for r in sorted(got, key=lambda r: r.doc_id)] == by_force(texts)


def test_shared_shingles_are_counted_in_parts(monkeypatch):
    import numpy as np

    monkeypatch.setattr(near_dedup, "COUNTED", 7)
    pick = np.random.default_rng(1)
    rows = [np.unique(pick.integers(0, 60, 40)).astype(np.uint64) for _ in range(20)]
    x, y = np.arange(5), np.arange(5, 20)
    for i, both in zip(x, near_dedup.shared_shingles(rows, x, y)):
        assert both.tolist() == [len(np.intersect1d(rows[i], rows[j])) for j in y]


@pytest.mark.parametrize("turned", [False, True])
def test_rows_that_share_an_id_are_linked_by_their_own_texts(spark, turned):
    one, other = variants(0.97, 4), [f"z{i} {t[::-1]}" for i, t in enumerate(variants(0.97, 4))]
    rows = [(i, t) for i, t in enumerate(one)] + [(i, t) for i, t in enumerate(other)]
    got = near_dedup.near_copies(spark.createDataFrame(rows[::-1] if turned else rows, "doc_id long, text string"), words=2).collect()
    assert len(got) == 8 and all(r.component_id == 0 for r in got)


def test_sketching_many_long_texts_takes_little_memory():
    # Made-up texts, 8 MB in all, in one batch.
    text = [" ".join(f"w{(k * 7919 + i) % 90_000}" for i in range(14_000)) for k in range(90)]
    number = SimpleNamespace(dataType=SimpleNamespace(simpleString=lambda: "long"))
    docs = SimpleNamespace(schema={"id": number}, mapInArrow=lambda function, schema: function)
    batch = pa.record_batch({"id": np.arange(90), "print": np.arange(90), "text": text})
    sketch = near_dedup.sketch_documents(docs, 5)
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in sketch(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 90 and peak < 100e6, peak
