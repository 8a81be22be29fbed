"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is the bag of the 3- to 6-byte pieces of its words, word edges included.
Every piece has a vector, a text is the average of its vectors, and a linear
softmax reads that average. Vectors and softmax are learned together, in numpy,
so a misspelt word that was never seen still shares most pieces with the known
one. As all after the average is linear, a fitted model comes down to one number
for each piece, which scores a text of any length in a few array operations.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.words import Words, mix, powers, slices

BUCKET_BITS = 18
PIECE_BYTES = range(3, 7)
#: Averages are taken this many times, as a few telling words in a hundred must be able to decide.
#: Every text counts as holding so many pieces more that say nothing, or chance would decide on a few words.
NEUTRAL = 100
#: Small samples are read more often, until training took so many steps.
LEAST_STEPS = 150
SPREAD = np.float32(100)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Letters and digits, and all bytes of characters outside ASCII, make up words. Capital letters count as small ones.
_IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])
_VALUES = np.where(_IN_WORD, np.array([ord(chr(b).lower()) if b < 0x80 else b for b in range(256)]), 0)
_VALUES = mix(_VALUES.astype(np.uint64) + np.uint64(77))


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """The log-odds that each hashed piece adds on average, and those of a text without pieces."""

    piece_scores: np.ndarray
    bias: float


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece length: the bucket of every piece in the texts, and the number of pieces in each text.

    A word that a text repeats counts once, so a line said a hundred times weighs no more than said once.
    """
    words = Words(texts, fold_case=True)
    text_of_word = np.repeat(np.arange(len(texts)), words.counts()).astype(np.uint64)
    _, first = np.unique(mix(words.hash + text_of_word), return_index=True)
    depth = np.zeros(len(words.data) + 1, np.int8)
    depth[words.start[first]] += 1
    depth[words.end[first] + 1] -= 1
    kept = np.cumsum(depth[:-1], dtype=np.int8).astype(bool)
    starts = np.concatenate(([0], np.cumsum(kept)))[words.text_start]
    data = np.insert(words.data[kept], starts, 0x20)
    starts = starts + np.arange(len(texts))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=total[1:])
    inverse = powers(_BASE_INVERSE, len(data) + 1)
    gap = np.zeros(len(data) + 1, np.int32)
    np.cumsum(~_IN_WORD[data], out=gap[1:])
    for n in PIECE_BYTES:
        # Spaces and punctuation may stand only at a piece's first and last place.
        at = np.flatnonzero(gap[n - 1:-1] == gap[1:len(gap) - n + 1]) if len(data) >= n else np.zeros(0, np.int64)
        buckets = mix((total[at + n] - total[at]) * inverse[at] + np.uint64(n)) >> np.uint64(64 - BUCKET_BITS)
        yield buckets.astype(np.int32), np.diff(np.searchsorted(at, np.append(starts, len(data))))


def train(texts: pa.Array, toxic: np.ndarray, dimensions: int = 8, epochs: int = 6, batch: int = 64,
          rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fit piece vectors and softmax together by Adagrad on the cross-entropy, both classes weighing the same."""
    bags = []
    for text in range(len(texts)):
        times = np.bincount(np.concatenate([b for b, _ in pieces(texts[text:text + 1])]), minlength=1 << BUCKET_BITS)
        found = np.flatnonzero(times)
        bags.append((found, (SPREAD * times[found] / (times.sum() + NEUTRAL)).astype(np.float32)))
    weight = (len(toxic) / 2 / np.bincount(toxic, minlength=2))[toxic].astype(np.float32)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-0.02, 0.02, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    softmax = random.normal(0, 1, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    seen = [np.full(x.shape, 1e-4, np.float32) for x in (vectors, softmax, bias)]
    column = np.zeros(1 << BUCKET_BITS, np.int64)
    batches = -(-len(bags) // batch)
    epochs = max(epochs, -(-LEAST_STEPS // batches))
    for epoch in range(epochs):
        for part, rows in enumerate(np.array_split(random.permutation(len(bags)), batches)):
            now = rate * (1 - (epoch + part / batches) / epochs)
            buckets = np.concatenate([bags[r][0] for r in rows])
            used = np.zeros(1 << BUCKET_BITS, bool)
            used[buckets] = True
            found = np.flatnonzero(used)
            column[found] = np.arange(len(found))
            share = np.zeros((len(rows), len(found)), np.float32)
            share[np.repeat(np.arange(len(rows)), [len(bags[r][0]) for r in rows]), column[buckets]] = np.concatenate(
                [bags[r][1] for r in rows])
            average = share @ vectors[found]
            logits = average @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(rows)), toxic[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            steps = (share.T @ (error @ softmax.T), average.T @ error, error.sum(0))
            for values, past, step, where in zip((vectors, softmax, bias), seen, steps, (found, slice(None), slice(None))):
                past[where] += step * step
                values[where] -= now * step / np.sqrt(past[where])
    return ToxicityModel(SPREAD * (vectors @ (softmax[:, 1] - softmax[:, 0])), float(bias[1] - bias[0]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic", max_rows: int = 4000) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled texts, half of them of either class where there are enough.

    The sample is the rows with the smallest hash of their id. Rows whose label
    is not 0 or 1 and ids without a text row are left out. With no row of one
    class, the model gives every text the same score: near 0 without toxic rows,
    near 1 with toxic rows only.
    """
    labelled = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).filter("id IS NOT NULL")
    clean, toxic = (labelled.filter(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(max_rows // 2)
                    for value in (0, 1))
    chosen = clean.union(toxic)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema([("id", pa.string()), ("text", pa.string()), ("toxic", pa.int32())]))
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        toxic = table.column("toxic").to_numpy()
        if len(np.unique(toxic)) < 2:
            model = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 9.0 if toxic.any() else -9.0)
        else:
            model = train(table.column("text").combine_chunks(), toxic)
        yield pa.record_batch({"piece_scores": [model.piece_scores.tobytes()], "bias": [model.bias]})

    row = (sample.select(F.col("id").cast("string"), F.col("text").cast("string"), "toxic").repartition(1)
           .mapInArrow(learn, "piece_scores binary, bias double").first())
    if row is None:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -9.0)
    return ToxicityModel(np.frombuffer(row.piece_scores, np.float32), row.bias)


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of toxicity of each text."""
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, per_text in pieces(texts):
        some = per_text > 0
        starts = np.cumsum(per_text) - per_text
        if some.any():
            total[some] += np.add.reduceat(model.piece_scores[buckets], starts[some], dtype=np.float64)
        count += per_text
    return 1 / (1 + np.exp(-np.clip(total / (count + NEUTRAL) + model.bias, -500, 500)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every document; it replaces a column of that name.

    The whole text counts. Null and empty texts get the score of a text without words.
    """
    columns = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column, 1_000_000):
            yield part.append_column("toxicity", pa.array(score_texts(part.column(text_column), model)))

    schema = docs.select(columns).schema.add("toxicity", "double")
    return docs.select(columns).mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{table_dir}/labels.parquet").filter(~held_out)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
