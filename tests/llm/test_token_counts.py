"""Token counts against the library that they stand in for."""

from __future__ import annotations

import os

import pytest
from sentencepiece import SentencePieceProcessor

from tabflow.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made-up texts: empty, only spaces, tabs, a space's mark, markers of special tokens, other scripts, one very long word.
TEXTS = [None, "", " ", "   \n\t ", "the cat  sat", "the cat  sat", "a▁b ▁ c", "<s> </s> <unk> <0x0A>", "語🙂ä" * 50, "\x00\x7f", "xq" * 20_000,
         "Whole words and rarewordsss " * 3000]


def test_counts_equal_the_library(spark):
    # The clashing column is replaced, the other one stays.
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int, lang string")
    library = SentencePieceProcessor(model_file=MODEL)
    got = token_counts.count_tokens(docs, MODEL)
    assert got.columns == ["doc_id", "text", "lang", "n_bytes", "n_tokens"]
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got.collect()} == {
        i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_counts_survive_forgetting(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_REMEMBERED", 10)
    with open(MODEL, "rb") as file:
        model = file.read()
    counter = token_counts.TokenCounter(model, token_counts.whole_tokens(model))
    texts = [f"unheardof{i} of words{i}" for i in range(20)]
    want = [len(ids) for ids in SentencePieceProcessor(model_file=MODEL).encode(texts)]
    assert [n for t in texts for n in counter.count([t])] == want


def test_whole_tokens_encode_alone():
    with open(MODEL, "rb") as file:
        model = file.read()
    whole = token_counts.whole_tokens(model)
    merge = token_counts.merging_model(model)
    assert len(whole) > 30_000 and all(len(merge.encode(s)) == 1 for s in whole[::100])


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "text string"), MODEL).count() == 0


def test_job_marks_long_texts(spark, scratch):
    spark.createDataFrame([(1, "word " * 5000), (2, "word")], "doc_id long, text string").write.parquet(f"{scratch}/counted/documents.parquet")
    got = {r.doc_id: r.over_limit for r in token_counts.token_counts(spark, f"{scratch}/counted").collect()}
    assert got == {1: True, 2: False}


@pytest.mark.parametrize("text", ["a" * 100 + " b", "ends with space "])
def test_text_column_may_have_the_name_of_a_count(spark, text):
    docs = spark.createDataFrame([(text,)], "n_bytes string")
    assert token_counts.count_tokens(docs, MODEL, "n_bytes").first().n_tokens == len(SentencePieceProcessor(model_file=MODEL).encode(text))
