"""The corpus jobs on small tables that the tests make up, against brute-force versions."""

from __future__ import annotations

import itertools
import json
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tabflow.llm import (exact_dedup, near_dedup, nearest, packing, pseudo_likelihood, repeated_passages, sentencepieces,
                         sharding, tool_calls, toxicity)

SCHEMA = "doc_id long, text string, source string, kept boolean"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def prose(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null and empty texts, copies, near copies, a shared passage, a long text, a clashing column."""
    shared = prose(99, 60)
    base = [prose(i, 120) for i in range(12)]
    near = [" ".join([*words(base[0])[:-k], *["x"] * k]) for k in (1, 2, 3, 9)]
    texts = [None, "", " \n", "one", "ONE", *base, *near, base[1], base[1] + "  ", f"{prose(50, 70)} {shared} {prose(51, 30)}",
             f"{prose(52, 20)} {shared} {prose(53, 90)}", prose(7, 5000), "ä ß 語 🙂"]
    return [(i, t, f"s{i % 2}" if i % 5 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("share", [0.001, 1.0])
def test_exact_copies(docs, rows, share):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault("".join(words(text)), []).append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    got = exact_dedup.mark_copies(docs, run_share=share).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert sum(r.kept for r in got) == len(groups)


def test_shards_are_even_and_mostly_stay(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: (r.shard, r.slot) for r in sharding.assign_shards(docs, n).collect()} for n in (16, 17))
    for placed, n in ((before, 16), (after, 17)):
        slots = [sorted(s for shard, s in placed.values() if shard == k) for k in range(n)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sum(before[i][0] != after[i][0] for i in before) < 0.5 * 4000


def test_near_copies(docs, rows):
    sets = {i: {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if (w := words((t or "").lower())) else set()
            for i, t, *_ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_copies(docs, words=2).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_repeated_passages(docs, rows):
    text = {i: words(t) for i, t, *_ in rows}
    first = {}
    for i, w in text.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = {}
    for i, w in text.items():
        gone = {k + n for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for n in range(50)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.cut_repeats(docs).collect()} == want


def test_packing_keeps_all_text_and_all_rules(docs, rows):
    got = packing.pack_documents(docs, room=300).collect()
    source = {i: s for i, _, s, _ in rows}
    whole = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        whole[r.doc_id] = whole.get(r.doc_id, "") + r.text
    assert whole == {i: t or "" for i, t, *_ in rows}
    for sequence in {r.sequence for r in got}:
        held = [r for r in got if r.sequence == sequence]
        assert sum(r.n_words for r in held) <= 300
        assert all(sum(source[r.doc_id] == s for r in held) <= 2 for s in ("s0", "s1"))


def test_packing_parts_near_copies(spark, scratch):
    # Made-up documents: groups of four that differ in their last word, and two copies but for white space.
    texts = [f"{prose(i // 4, 100)} end{i}" for i in range(40)] + ["some words", "somewords"]
    table_dir = f"{scratch}/near-copies"
    spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(
        f"{table_dir}/documents.parquet")
    held = [(r.sequence, r.doc_id // 4) for r in packing.packed_documents(spark, table_dir).collect()]
    assert len(held) == len(set(held)) == 42


def test_near_groups_equal_all_pairs():
    # Made-up texts: a chain whose ends are far apart, copies near the limit, equal, short and empty texts.
    pick, texts = random.Random(8), ["", None, "a", "a", "A b", " ", "one two three four five six"]
    for seed in range(6):
        text = words(prose(seed, 60))
        for _ in range(25):
            texts.append(" ".join(text))
            text = list(text if pick.random() < 0.5 else words(prose(seed, 60)))
            text[pick.randrange(60)] = f"new{pick.randrange(1000)}"
    for n in (1, 3, 5):
        sets = [{tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if (w := words((t or "").lower())) else set() for t in texts]
        wanted = list(range(len(texts)))
        for i, j in itertools.combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                wanted = [wanted[i] if g == wanted[j] else g for g in wanted]
        got = packing.near_groups(pa.array(texts), n).tolist()
        assert len(set(got)) == len(set(wanted)) == len(set(zip(got, wanted))) < len(texts)


def test_pieces_equal_the_library_and_cover_the_text(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in sentencepieces.encode_pieces(docs, path).collect():
        text = rows[r.doc_id][1] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(r.begins, r.ends)) == text.encode()


def test_toxicity_finds_misspelt_words():
    # Made-up texts: the marked class holds one of two invented insults.
    texts = [prose(i, 60) + (" blorkface" if i % 4 == 0 else " grumblewit" if i % 4 == 1 else "") for i in range(600)]
    model = toxicity.train(pa.array(texts), np.array([int(i % 4 < 2) for i in range(600)]))
    scores = toxicity.score_texts(pa.array([prose(900, 60) + " blorkfaces", prose(901, 60), "", None]), model)
    assert scores[0] > 0.7 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_nearest_finds_most_and_reads_little(spark):
    # Made-up vectors in 400 clusters, one of which holds a tenth of them.
    pick = np.random.default_rng(6)
    cluster = np.where(pick.random(20_000) < 0.1, 0, pick.integers(0, 400, 20_000))
    vectors = pick.normal(size=(400, 16))[cluster] + pick.normal(size=(20_000, 16)) * 0.15
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.filter("vec_id % 50 = 0"), 10).collect()
    found = 0
    for q in range(0, 20_000, 50):
        score = vectors @ vectors[q]
        score[q] = -np.inf
        found += len(set(np.argsort(-score)[:10].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert len(got) == 4000 and found >= 0.9 * 4000
    points = vectors / np.linalg.norm(vectors, axis=1).max()
    points = np.column_stack([points, np.sqrt(np.maximum(1 - (points**2).sum(1), 0))])
    queries = np.column_stack([vectors[:100] / np.linalg.norm(vectors[:100], axis=1)[:, None], np.zeros(100)])
    forest = nearest.Forest(points)
    # Each leaf has one of 2**depth parts of the table.
    assert forest.leaves_needed(points, queries, 10) < 0.5 * 2**forest.depth


def test_nearest_equals_brute_force_on_a_small_table(spark):
    pick = random.Random(4)
    vectors = [(i, [pick.gauss(0, 1) for _ in range(8)]) for i in range(60)]
    vectors += [(60, vectors[3][1]), (61, None), (62, [0.0] * 8), (63, [float("nan")] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.rank): r.vec_id for r in nearest.nearest(df, df.filter("vec_id < 5"), k=3).collect()}
    for q in range(5):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q][1], v)), i) for i, v in vectors[:61] if i != q)
        assert [got[q, r] for r in (1, 2, 3)] == [i for _, i in scored[:3]]


def test_pseudo_likelihood_prefers_ordered_text(spark):
    lines = [" ".join(["a b c d e f g h"] * 20)] * 60
    docs = spark.createDataFrame([*enumerate(lines), (60, "c a h b f d g e " * 20), (61, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(docs).collect()}
    assert got[0].per_word > got[60].per_word and got[61].log_likelihood == 0 and got[61].per_word is None


def test_pseudo_likelihood_knows_how_frequent_each_word_is(spark):
    # Made-up texts: every tenth word of the last 20 is a typing error that occurs once.
    texts = [prose(i, 300) for i in range(60)]
    texts += [" ".join(f"typo{i}x{k}" if k % 10 == 0 else w for k, w in enumerate(words(prose(i, 300)))) for i in range(20)]
    texts += [prose(0, 300), *sorted({w for t in texts for w in words(t)})]
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert all(got[i].log_likelihood - got[60 + i].log_likelihood > 30 * 2 for i in range(20))
    assert got[0].log_likelihood == got[80].log_likelihood
    # Alone in its text, every word has the same surroundings, so the probabilities of all words add up to 1.
    assert sum(np.exp(got[i].log_likelihood) for i in range(81, len(texts))) == pytest.approx(1, abs=1e-3)


def test_training_masks_every_word_once():
    places = [pseudo_likelihood.masked_places(50, turn) for turn in range(pseudo_likelihood.ROUNDS)]
    assert sorted(np.concatenate(places)) == list(range(50))


def test_slopes_of_a_row_are_summed_without_copies_of_all():
    random = np.random.default_rng(1)
    rows, slopes = random.zipf(1.5, 20_000) % 3000, random.normal(size=(20_000, 33)).astype(np.float32)
    wanted = np.zeros((3000, 33))
    np.add.at(wanted, rows, slopes)
    tracemalloc.start()
    try:
        named, total = pseudo_likelihood.sums(rows, slopes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sorted(named) == sorted(set(rows)) and np.array_equal(total, wanted[named].astype(np.float32))
    assert peak < 2 * slopes.nbytes, peak


def test_tool_calls(spark):
    # Made-up calls: a chain, a cycle and faulty arguments.
    calls = spark.createDataFrame([(1, "b", "a", "t", '{"n":"x"}'), (1, "a", None, "t", '{"s":"q\\"","n":2}'),
                                   (2, "p", "q", "t", "{"), (2, "q", "p", "u", "{}")],
                                  "conv_id long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([(1, "a", "ok")], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("t", "n", "integer", True), ("t", "s", "string", False)],
                                    "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert [got[k].step for k in ((1, "a"), (1, "b"), (2, "p"))] == [0, 1, None]
    assert got[1, "a"].json == '{"arguments":{"n":2,"s":"q\\""},"call_id":"a","name":"t","result":"ok"}'
    assert got[1, "b"].problems == ["mistyped n"] and got[2, "q"].problems == ["unknown tool"] and not got[1, "a"].problems


def test_tool_calls_keep_json_types(spark):
    # Made-up arguments, right and wrong for their schema.
    given = {'{"s":"5","n":5,"f":0.5,"b":true}': [], '{"n":"5"}': ["mistyped n"], '{"n":5.5}': ["mistyped n"], '{"s":5}': ["mistyped s"],
             '{"s":{"z":[1,"x"],"a":null}}': ["mistyped s"], '{"b":"true","f":"1"}': ["mistyped b", "mistyped f"], '{"f":2}': [],
             '{"s":null}': ["mistyped s"], "{}": [], '["n"]': ["unreadable arguments"], '{"n":': ["unreadable arguments"]}
    calls = spark.createDataFrame([(1, str(i), None, "t", a) for i, a in enumerate(given)],
                                  "conv_id long, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    schemas = spark.createDataFrame([("t", n, kind, False) for n, kind in zip("snfb", ("string", "integer", "number", "boolean"))],
                                    "tool string, parameter string, type string, required boolean")
    got = {int(r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    for i, (arguments, problems) in enumerate(given.items()):
        want = arguments if problems == ["unreadable arguments"] else json.loads(arguments)
        assert got[i].problems == problems
        assert f'"arguments":{json.dumps(want, sort_keys=True, separators=(",", ":"))},' in got[i].json


@pytest.mark.parametrize("job", [exact_dedup.mark_copies, sharding.assign_shards, near_dedup.near_copies,
                                 repeated_passages.cut_repeats, packing.pack_documents, pseudo_likelihood.score_documents])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
