"""Token counts of whole texts without encoding them.

Most words of a text are tokens as they are. Which strings of the vocabulary
encode alone as one token is proved once, before any text is read. A text is then
cut into pre-tokens, each a run of spaces with the characters up to the next space;
those on the list count as one, and only the others are merged by the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tabflow.llm.words import slices

#: How a model writes a space.
MARK = "▁"
#: A task forgets the counts of merged pre-tokens when these have so many characters in all.
MAX_REMEMBERED = 20_000_000


def merging_model(model: bytes) -> SentencePieceProcessor:
    """The model without its normaliser, for pre-tokens of texts that are normalised already."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.normalizer_spec.Clear()
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.add_dummy_prefix = False
    proto.normalizer_spec.remove_extra_whitespaces = False
    proto.normalizer_spec.escape_whitespaces = False
    return SentencePieceProcessor(model_proto=proto.SerializeToString())


def whole_tokens(model: bytes) -> list[str]:
    """The strings of the vocabulary that encode alone as one token.

    Being in the vocabulary is not enough: merges may pass a string by.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    strings = [p.piece for p in proto.pieces if p.type == p.NORMAL]
    return [s for s, ids in zip(strings, merging_model(model).encode(strings, num_threads=1)) if len(ids) == 1]


class TokenCounter:
    """Counts tokens with one model, given as the bytes of its file, and its proven whole tokens."""

    def __init__(self, model: bytes, whole: Iterable[str]):
        self.normalise = SentencePieceProcessor(model_proto=model).normalize
        self.merge = merging_model(model).encode
        self.whole = dict.fromkeys(whole, 1)
        self.known, self.remembered = dict(self.whole), 0
        pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
        # Where a token may reach across a space, the whole text is one pre-token.
        across = any(MARK in p.piece.lstrip(MARK) for p in pieces)
        self.cut = (lambda text: [text]) if across else re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+").findall

    def count(self, texts: Iterable[str]) -> list[int]:
        rows = [self.cut(self.normalise(text)) for text in texts]
        if self.remembered > MAX_REMEMBERED:
            self.known, self.remembered = dict(self.whole), 0
        rest = list(set().union(*rows).difference(self.known))
        # One call for all of them, as each call of the library takes as long as many merges.
        self.known.update(zip(rest, map(len, self.merge(rest, num_threads=1))))
        self.remembered += sum(map(len, rest))
        return [sum(map(self.known.__getitem__, row)) for row in rows]


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``n_bytes`` (in UTF-8) and ``n_tokens`` to every document; they replace columns of the same name.

    ``n_tokens`` is the number of ids that the SentencePiece library gives for the whole
    text, without begin or end ids. Null and empty texts have none. Repeated rows and ids
    don't matter, as each row is counted alone; an empty table gives an empty result. The
    model file, some hundred kilobytes, is read by the driver and goes with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    whole = whole_tokens(model)
    added = T.StructType.fromDDL("n_bytes long, n_tokens long")
    rows = docs.select([c for c in docs.columns if c not in added.names or c == text_column])
    kept = [c for c in rows.columns if c not in added.names]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model, whole)
        for part in slices(batches, text_column, 1_000_000):
            texts = part.column(text_column)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            tokens = pa.array(counter.count(pc.fill_null(texts, "").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.select(kept).columns, sizes, tokens], [*kept, *added.names])

    return rows.mapInArrow(count, T.StructType([*rows.select(kept).schema, *added]))


def token_counts(spark: SparkSession, table_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and which ones are too long for a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
