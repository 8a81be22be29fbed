"""Packing documents into training sequences of a fixed length: best fit under conflicts.

Open sequences are kept in the order of the room they have left. A document goes
to the tightest one that has room and doesn't conflict: the search starts at the
first with enough room and goes on to its successors. Each sequence carries
bitmaps of the sources and of the groups of copies it holds, so a check is one
bit operation.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.near_dedup import shingle_sets
from tabflow.llm.words import slices

WORD, WHITE_SPACE = re.compile(r"[^\x20\x09-\x0D]+"), b" \t\n\v\f\r"
#: Documents are packed in random lots of about this size, each by one task. Copies in different lots never meet.
LOT = 4000


def best_fit(items: Iterable[tuple[int, int, int]], room: int, per_source: int) -> list[int]:
    """The sequence of each item (size, source bit or 0, copies bits or 0), taken in the given order.

    A sequence never holds two items that share a copies bit, nor more than
    ``per_source`` items with the same source bit.
    """
    left: list[tuple[int, int]] = []
    sources: list[list[int]] = []  # per sequence: sources seen once, twice, ...
    copies: list[int] = []
    out = []
    for size, source, copy in items:
        at = bisect_left(left, (size, -1))
        while at < len(left) and (copies[left[at][1]] & copy or sources[left[at][1]][-1] & source):
            at += 1
        if at < len(left):
            rest, chosen = left.pop(at)
        else:
            rest, chosen = room, len(copies)
            sources.append([0] * per_source)
            copies.append(0)
        for level in range(per_source):
            if not sources[chosen][level] & source:
                sources[chosen][level] |= source
                break
        copies[chosen] |= copy
        insort(left, (rest - size, chosen))
        out.append(chosen)
    return out


def near_groups(texts: pa.Array, words: int = 5, percent: int = 80) -> np.ndarray:
    """A number for each text, equal where links between near copies among ``texts`` connect them.

    Two texts are near copies when the intersection of their sets of word shingles has at least ``percent``
    hundredths of the size of the union. Texts without words have a number of their own.
    """
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [shingle_sets(part.column("text"), words) for part in slices([batch], max_bytes=1_000_000)]
    shingles, sizes = (np.concatenate(x) for x in zip(*parts))
    group, owner = np.arange(len(sizes)), np.repeat(np.arange(len(sizes)), sizes)
    _, kind, count = np.unique(shingles, return_inverse=True, return_counts=True)
    # Other texts hold most of the shingles of a text that has a near copy; few texts pass.
    near = (100 * np.bincount(owner, count[kind] > 1, len(sizes)) >= percent * sizes)[owner]
    owner, kind = owner[near], kind[near]
    order = np.lexsort((kind, count[kind], owner))
    owner, kind = owner[order], kind[order]
    # In one order of all shingles, rare ones first, near copies share one of so many that come first in each.
    place = np.arange(len(owner)) - np.searchsorted(owner, owner)
    early = place <= sizes[owner] + -percent * sizes[owner] // 100

    def holders(owner: np.ndarray, kind: np.ndarray):
        order = np.argsort(kind, kind="stable")
        owner, first = owner[order], np.searchsorted(kind[order], np.arange(len(count) + 1))

        def held_by(kinds: np.ndarray) -> np.ndarray:
            n = first[kinds + 1] - first[kinds]
            return owner[np.arange(n.sum()) + np.repeat(first[kinds] - np.cumsum(n) + n, n)]

        return held_by

    all_holders, early_holders = holders(owner, kind), holders(owner[early], kind[early])
    for text in np.unique(owner):
        own = slice(*np.searchsorted(owner, [text, text + 1]))
        if (group[early_holders(kind[own][early[own]])] != group[text]).any():
            both = np.bincount(all_holders(kind[own]), minlength=len(sizes))
            linked = 100 * both >= percent * (sizes + sizes[text] - both)
            group[np.isin(group, group[linked])] = group[text]
    return group


def cut_text(text: str, room: int) -> list[tuple[str, int]]:
    """Pieces of at most ``room`` words, and their sizes; joined, they are the text again."""
    starts = [m.start() for m in WORD.finditer(text)]
    edges = [0, *starts[room::room], len(text)]
    return [(text[a:b], min(room, len(starts) - i * room)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack_documents(docs: DataFrame, room: int = 2048, per_source: int = 2, id_column: str = "doc_id",
                   text_column: str = "text", source_column: str = "source", copies_column: str | None = None,
                   part_near_copies: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``room`` words.

    Returns one row for each piece: ``sequence``, ``place`` (its position there, from
    0), the document's id, ``piece`` (from 0), ``n_words`` and ``text``. Documents of
    more than ``room`` words are cut between words into pieces; only the last one
    shares a sequence. No sequence holds two documents that are equal in their text
    without white space or in ``copies_column``, if there is one, nor more than
    ``per_source`` of one source; null sources and null groups don't conflict. With
    ``part_near_copies``, near copies (see :func:`near_groups`) don't share a sequence either. Null
    and empty texts are placed as pieces without words, and rows without id like any other. Other
    columns are left out. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # As text, a group is the same to pandas whether or not others are null.
    group = F.col(copies_column).cast("string") if copies_column else F.lit(None).cast("string")
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.col(source_column).cast("string").alias("source"),
                       group.alias("group"))
    lots = max(1, -(-docs.count() // LOT))
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(lot: pd.DataFrame) -> pd.DataFrame:
        number = int(lot.lot.iloc[0])
        pieces = [(row, i, n, piece) for row, text in enumerate(lot.text) for i, (piece, n) in enumerate(cut_text(text, room))]
        pieces.sort(key=lambda p: (-p[2], p[0], p[1]))
        lot["copies"] = [hash(text.encode().translate(None, WHITE_SPACE)) for text in lot.text]
        lot["near"] = near_groups(pa.array(lot.text, pa.large_string())) if part_near_copies else None
        source = {s: 1 << i for i, s in enumerate(lot.source.dropna().unique())}
        shared = [(kind, c) for kind in ("copies", "group", "near") for c, n in lot[kind].value_counts().items() if n > 1]
        copy = {key: 1 << i for i, key in enumerate(shared)}
        bits = [(source.get(s, 0), copy.get(("copies", c), 0) | copy.get(("group", g), 0) | copy.get(("near", n), 0))
                for s, c, g, n in zip(lot.source, lot.copies, lot.group, lot.near)]
        # Full pieces fill a sequence alone, whatever they conflict with.
        chosen = best_fit([(n, *bits[row]) for row, _, n, _ in pieces], room, per_source)
        out = pd.DataFrame({"sequence": chosen, "id": lot.id.to_numpy()[[p[0] for p in pieces]], "piece": [p[1] for p in pieces],
                            "n_words": [p[2] for p in pieces], "text": [p[3] for p in pieces]})
        out["place"] = out.groupby("sequence").cumcount()
        out["sequence"] += number << 32
        return out[["sequence", "place", "id", "piece", "n_words", "text"]]

    return (rows.withColumn("lot", F.pmod(F.xxhash64("id", F.xxhash64("text")), F.lit(lots))).groupBy("lot")
            .applyInPandas(pack, f"sequence long, place int, id {kind}, piece int, n_words int, text string")
            .withColumnRenamed("id", id_column))


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The corpus as training sequences of up to 2,048 words, none with two near copies."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text", "source")
    return pack_documents(docs, part_near_copies=True)
