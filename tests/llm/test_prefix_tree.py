"""The tree of conversation beginnings against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tabflow.llm.prefix_tree import conversation_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(conversations):
    """All beginnings of ``{conv_id: [(role, text)]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = Counter(b[:-1] for b in members if b)
    leaves, saved = Counter(), Counter()
    for b, m in members.items():
        for d in range(len(b) + 1):
            saved[b[:d]] += (len(m) - 1) * len(b[-1][1].split()) if b else 0
            leaves[b[:d]] += not children[b]
    ends = {b: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(b)) for b, m in members.items()}
    return sorted((min(m), len(b), min(members[b[:-1]]) if b else -1, len(m), children[b], leaves[b], saved[b],
                   sha256(ends[b].encode()).hexdigest()) for b, m in members.items())


def rows_of(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over few different turns, so that they share much; a third of them are one chat, and some have no turns."""
    pick = random.Random(8)
    chats = {c: [(pick.choice(["user", ""]), pick.choice(["", "yes", "tell me more"])) for _ in range(pick.randrange(6))] for c in range(200)}
    chats |= {c: [("user", "hello there"), ("assistant", "hi")] for c in range(200, 300)}
    chats[300] = [("user", "go on")] * 60
    return chats


@pytest.mark.parametrize("batch", [7, 10_000])
def test_tree_equals_brute_force(spark, conversations, batch):
    # Small batches cut the ranges of shared beginnings in many places.
    rows = [(c, i or None, role or None, text or None, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
        tree = rows_of(conversation_tree(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], SCHEMA), ids))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert tree == brute_force(conversations)


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "a b", ""), (1, 0, "user", "a b", ""), (2, 5, "user", "a b", "")]
    assert rows_of(conversation_tree(spark.createDataFrame(rows, SCHEMA))) == brute_force({1: [("user", "a b")] * 2, 2: [("user", "a b")]})


def test_empty_table(spark):
    assert conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
