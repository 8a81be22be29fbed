"""Removal of passages that repeat from earlier documents, by looking up blocks and their surroundings.

Every window of words holds one reference block: its 15-word run with the
smallest hash, so equal windows hold equal blocks wherever they stand. All blocks
of all documents are indexed by their hash, together with the words around them.
Where the whole surroundings of a block occur in an earlier document, all windows
there are repeated. Where only the block itself does, the repeated text ends
nearby, and the windows there are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.llm.staging import stage
from tabflow.llm.words import Words, mix, powers, slices

BLOCK_WORDS = 15
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


class Runs:
    """Hashes of any runs of words of a batch of texts."""

    def __init__(self, words: Words):
        self.total = np.concatenate(([np.uint64(0)], np.cumsum(words.hash * powers(_BASE, len(words.hash)))))
        self.inverse = powers(_BASE_INVERSE, len(self.total))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the leftmost smallest value of each window of ``width`` neighbours, by doubling."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        reach += step
    return best


def index_blocks(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """For every block of the texts: its hash, that of its surroundings, and the windows that hold it."""
    words = Words(batch.column("text"))
    runs, count = Runs(words), words.counts()
    text = np.repeat(np.arange(len(count)), count)
    starts = np.arange(max(0, len(text) - window + 1))
    whole = text[starts] == text[starts + window - 1]
    blocks = np.arange(max(0, len(text) - BLOCK_WORDS + 1))
    held = smallest_in_windows(runs.hash(blocks, blocks + BLOCK_WORDS), window - BLOCK_WORDS + 1)[:len(starts)] if len(starts) else starts
    starts, held = starts[whole], held[whole]
    # Neighbouring windows mostly hold the same block.
    first = np.flatnonzero(np.append(True, (held[1:] != held[:-1]) | (text[starts[1:]] != text[starts[:-1]]))) if len(held) else held
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1] + window if len(held) else held
    block, owner = held[first], text[starts[first]]
    around = mix(runs.hash(low, high) + (block - low).astype(np.uint64))
    values = {"block": runs.hash(block, block + BLOCK_WORDS).view(np.int64), "around": around.view(np.int64),
              "low": (low - words.first[owner]).astype(np.int32), "high": (high - words.first[owner]).astype(np.int32)}
    ids = batch.select(["id", "print"]).take(pa.array(owner))
    return pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, values.values())], ["id", "print", *values])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """From ``id``, ``print``, ``text``: per document, the word spans (``low``, ``high``) of repeated windows."""
    kind = texts.schema["id"].dataType.simpleString()

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            yield index_blocks(part, window)

    blocks = stage(texts.mapInArrow(index, f"id {kind}, print long, block long, around long, low int, high int"), "blocks")
    seen = stage(blocks.groupBy("block", "around").agg(F.min("id").alias("first_id"), F.count("*").alias("times")), "surroundings")
    boundary = seen.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1").select("block")
    # Surroundings that occur once, around a block that occurs nowhere else, are new text.
    known = seen.join(boundary.withColumn("boundary", F.lit(True)), "block", "left").filter("times > 1 OR boundary")
    found = stage(blocks.join(known, ["block", "around"]).select(
        "id", "print", "low", "high", "boundary", (F.col("id") > F.col("first_id")).alias("repeated"))
        .filter("repeated OR boundary"), "found")
    span = F.struct("low", "high")
    asked = found.filter("NOT repeated").groupBy("id", "print").agg(F.collect_list(span).alias("spans"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            words = Words(part.column("text"))
            spans = part.column("spans")
            owner = np.repeat(np.arange(len(part)), np.diff(spans.offsets.to_numpy()))
            low, high = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
            n = high - low - window + 1
            start = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner = np.repeat(owner, n)
            at = start + words.first[owner]
            ids = part.select(["id", "print"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays(
                [*ids.columns, pa.array(Runs(words).hash(at, at + window).view(np.int64)), pa.array(start.astype(np.int32))],
                ["id", "print", "passage", "low"])

    passages = stage(texts.join(asked, ["id", "print"]).select("id", "print", "text", "spans").mapInArrow(
        windows, f"id {kind}, print long, passage long, low int"), "passages")
    earliest = passages.groupBy("passage").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter(
        "first_id < last_id")
    at_boundaries = passages.join(earliest, "passage").filter("id > first_id").select(
        "id", "print", "low", (F.col("low") + window).alias("high"))
    return found.filter("repeated").select("id", "print", "low", "high").union(at_boundaries)


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every document; they replace columns of the same name.

    A word is removed when it lies in ``window`` consecutive words that also occur, as
    they are, in a document with a smaller id. ``kept_text`` is the other words, one
    space apart; a null text has none. Rows without id keep all words and remove none
    elsewhere; rows with the same id remove nothing from one another.
    """
    added = T.StructType.fromDDL("n_words long, n_removed long, kept_text string")
    columns = [c for c in docs.columns if c not in added.names]
    keyed = docs.select(F.struct(*columns).alias("doc"), F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).withColumn("print", F.xxhash64("text"))
    spans = repeated_spans(keyed.select("id", "print", "text").filter("id IS NOT NULL"), window)
    spans = spans.groupBy("id", "print").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    schema = T.StructType([keyed.schema["doc"], *added])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            words, kept, removed = Words(part.column("text")), [], []
            for row, spans in enumerate(part.column("spans")):
                first, last = words.first[row:row + 2]
                depth = np.zeros(last - first + 1, np.int32)
                if spans.is_valid:
                    low, high = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(depth, low, 1)
                    np.add.at(depth, high, -1)
                stay = np.cumsum(depth[:-1]) == 0
                text = words.data[words.text_start[row]:words.end[last - 1] if last > first else words.text_start[row]].tobytes()
                # As words hold no white space, splitting at it gives exactly the words.
                kept.append(b" ".join(w for w, s in zip(text.split(), stay) if s) if not stay.all() else b" ".join(text.split()))
                removed.append(int((~stay).sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc", *added.names])

    return (keyed.join(spans, ["id", "print"], "left").select("doc", "text", "spans").mapInArrow(cut, schema)
            .select("doc.*", *added.names))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of every document once passages of 50 words from earlier documents are cut."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
