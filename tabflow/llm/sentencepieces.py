"""SentencePiece encoding that keeps the byte span of every piece in the original text.

A text is first normalised: at each place the longest entry of the model's
compiled character map that matches is replaced, and the source of every
normalised byte is written down. The normalised text is then cut before each
run of spaces. No piece of such a model reaches across that cut, so each part
is segmented by itself, once, and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tabflow.llm.words import slices

#: How a model writes a space inside its pieces.
MARK = "▁"
#: A task forgets its segmented parts when it holds so many.
MAX_REMEMBERED = 200_000


class CharacterMap:
    """A model's compiled character map: a double-array trie of byte strings, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that the text has at this place."""
        found, node = None, 0
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node ^= offset(self.units[0])
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= offset(unit)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found


class PieceCodec:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.decode = SentencePieceProcessor(model_proto=model).decode
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.collapse = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        # The segmenter gets text that is normalised already.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        proto.normalizer_spec.escape_whitespaces = False
        self.segment = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode
        self.piece_bytes = [1 if p.type == p.BYTE else len(p.piece.replace(MARK, " ").encode()) for p in proto.pieces]
        self.unknown = next((i for i, p in enumerate(proto.pieces) if p.type == p.UNKNOWN), None)
        inner = any(MARK in p.piece.lstrip(MARK) for p in proto.pieces)
        self.parts = (lambda text: [text]) if inner else re.compile(" +[^ ]*|[^ ]+").findall
        self.known: dict[str, tuple[tuple[int, ...], tuple[int, ...]]] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text that is segmented, and the source of each of its bytes (none: the byte itself, after the prefix)."""
        if self.map is None and not self.collapse and MARK not in text:
            return (" " + text if self.prefix and text else text), None
        raw, out, source, at = text.encode(), bytearray(), [], 0
        while at < len(raw):
            entry = self.map.longest(raw, at) if self.map else None
            if entry is None:
                step = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                entry = step, raw[at:at + step]
            step, new = entry
            new = new.replace(MARK.encode(), b" ")
            if self.collapse and new.startswith(b" ") and (not out or out.endswith(b" ")):
                new = new.lstrip(b" ")
            # All that an entry replaces belongs to its first byte, so no piece gets half a source character.
            out += new
            source += range(at, at + step) if step == len(new) else [at, *[at + step] * (len(new) - 1)][:len(new)]
            at += step
        if self.collapse:
            while out.endswith(b" "):
                out.pop()
                source.pop()
        if self.prefix and out:
            out, source = b" " + out, [source[0], *source]
        return out.decode(), np.array([*source, len(raw)])

    def part(self, part: str) -> tuple[tuple[int, ...], tuple[int, ...]]:
        """Ids of a part of a normalised text, and the bytes that each piece covers."""
        if len(self.known) >= MAX_REMEMBERED:
            self.known.clear()
        ids = self.segment(part.replace(" ", MARK))
        sizes = [self.piece_bytes[i] for i in ids]
        if self.unknown in ids:
            pieces = self.segment(part.replace(" ", MARK), out_type=str)
            sizes = [len(p.replace(MARK, " ").encode()) if i == self.unknown else n for i, n, p in zip(ids, sizes, pieces)]
        self.known[part] = found = tuple(ids), tuple(sizes)
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and first and last byte + 1 of each piece in the UTF-8 form of the original text."""
        normal, source = self.normalise(text)
        known = self.known
        found = [known.get(p) or self.part(p) for p in self.parts(normal)]
        ids = np.fromiter(chain.from_iterable([f[0] for f in found]), np.int32)
        edges = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(np.fromiter(chain.from_iterable([f[1] for f in found]), np.int64), out=edges[1:])
        edges = source[edges] if source is not None else np.maximum(edges - self.prefix, 0)
        return ids, edges[:-1], edges[1:]


def encode_pieces(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, ``begins``, ``ends`` (byte spans of the pieces in the text) and ``decoded`` to every document.

    The whole text is encoded, without begin or end ids. Null and empty texts have
    no pieces. The four columns replace columns of the same name. The model file is
    read once, by the driver; its bytes, some hundred kilobytes, go with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    added = T.StructType.fromDDL("ids array<int>, begins array<bigint>, ends array<bigint>, decoded string")
    columns = [c for c in docs.columns if c not in added.names]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for part in slices(batches, text_column, 2_000_000):
            rows = [codec.encode(text or "") for text in part.column(text_column).to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(ids) for ids, _, _ in rows]))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate(values)) for values in zip(*rows)]
            decoded = pa.array([codec.decode(ids.tolist()) if len(ids) else "" for ids, _, _ in rows], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns, *lists, decoded], [*part.schema.names, *added.names])

    return docs.select(columns).mapInArrow(encode, T.StructType([*docs.select(columns).schema, *added]))


def document_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Digests of the piece ids and of the decoded text of every document, to compare tokenised corpora by."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
