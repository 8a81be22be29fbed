"""The tree of conversation beginnings: which conversations share their first turns, and what that saves.

Conversations are sorted by their turns, so those with a common beginning are
neighbours. For every row the number of turns that it shares with the row before is
written down. A beginning of d turns then reaches as far to either side as these
numbers stay at d or more; a sparse table of range minima finds both ends by binary
search, each by itself. Sums over the rows in between describe the beginning.

Every turn is known by a digest of itself and all turns before it, so one comparison
tells whether two conversations agree up to there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import stage
from tabflow.operators.joins import look_up

WIDTH = 16
ROOT = bytes(WIDTH)
NODES = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, first_end long, ends string")


class RangeMinimum:
    """Smallest values of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest value from ``low`` to ``high``, both included."""
        level = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), self.levels[0].dtype)
        for k, values in enumerate(self.levels):
            at = level == k
            out[at] = np.minimum(values[low[at]], values[high[at] - 2**k + 1])
        return out

    def reach(self, start: np.ndarray, least: np.ndarray, way: int) -> np.ndarray:
        """How far one can go from ``start``, to the left (-1) or right (1), while values stay at ``least`` or more.

        A step to the left passes the value of the row that it leaves, one to the right that of the row it enters.
        """
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            low = at + 1 if way > 0 else at - 2**k + 1
            inside = np.flatnonzero((low >= 0) & (low < len(self.levels[k])))
            go = inside[self.levels[k][low[inside]] >= least[inside]]
            at[go] += way * 2**k
        return at


def chain_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` (the digests of its beginnings, shortest first) and ``words`` of its turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = (turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    if conversations is not None:
        ids = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = ids.join(rows, "conv_id", "full")

    def chain(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for digests in batch.column("digests").to_pylist():
                node, key = ROOT, []
                for digest in digests or []:
                    node = blake2b(node + digest, digest_size=WIDTH).digest()
                    key.append(node)
                keys.append(b"".join(key))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(keys, pa.binary()), batch.column("words")],
                                             ["conv_id", "key", "words"])

    return (rows.select("conv_id", F.col("turns.digest").alias("digests"), F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"))
            .mapInArrow(chain, "conv_id long, key binary, words array<int>"))


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two keys have in common."""
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[(middle - 1) * WIDTH:middle * WIDTH] == b[(middle - 1) * WIDTH:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def sort_conversations(chains: DataFrame) -> tuple[DataFrame, dict[int, tuple[int, bool]]]:
    """The conversations in order, in parts, each with what it shares with the one before.

    ``shared`` is the number of turns shared with the row before, and ``branched`` tells whether the row before
    has more than these. The first row of a part doesn't know the row before; the second result
    has both values for it, two numbers for each part.
    """
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, n, part = None, 0, TaskContext.get().partitionId()
        for batch in batches:
            shared, branched = [], []
            for key in batch.column("key").to_pylist():
                shared.append(None if before is None else shared_turns(before, key))
                branched.append(None if before is None else shared[-1] * WIDTH < len(before))
                before = key
            place = pa.array(range(n, n + len(shared)), pa.int64())
            n += len(shared)
            yield pa.RecordBatch.from_arrays([pa.array([part] * len(shared), pa.int32()), place, *batch.columns, pa.array(shared, pa.int32()),
                                              pa.array(branched, pa.bool_())], ["part", "place", *batch.schema.names, "shared", "branched"])

    rows = stage(chains.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        compare, "part int, place long, conv_id long, key binary, words array<int>, shared int, branched boolean"), "sorted-conversations")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part, first, last in zip(*(c.to_pylist() for c in batch.columns)):
                shared = -1 if before is None else shared_turns(before, first)
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "shared": pa.array([shared], pa.int32()),
                                       "branched": [before is not None and shared * WIDTH < len(before)]})
                before = last

    edges = rows.groupBy("part").agg(F.min_by("key", "place").alias("first"), F.max_by("key", "place").alias("last"))
    met = edges.repartition(1).sortWithinPartitions("part").mapInArrow(meet, "part int, shared int, branched boolean")
    return rows, {r.part: (r.shared, r.branched) for r in met.collect()}


def describe_beginnings(batch: pa.RecordBatch, first: dict[int, tuple[int, bool]]) -> pa.RecordBatch:
    """All beginnings in a run of sorted conversations, with sums over the members that the run has."""
    part, place, conv = (batch.column(c).to_numpy() for c in ("part", "place", "conv_id"))
    keys, rows = batch.column("key").to_pylist(), len(batch)
    shared = np.array([first[p][0] if s is None else s for p, s in zip(part, batch.column("shared").to_pylist())])
    branched = np.array([first[p][1] if b is None else b for p, b in zip(part, batch.column("branched").to_pylist())]).astype(np.int64)
    # Rows that aren't neighbours in the whole order begin a new stretch, which no range crosses.
    new = np.append(True, (part[1:] != part[:-1]) | (place[1:] != place[:-1] + 1))
    within = RangeMinimum(np.where(new, -1, shared))

    # A candidate for every beginning of every row, that without turns included.
    turns = np.array([len(k) // WIDTH for k in keys])
    start = np.cumsum(turns + 1) - turns - 1
    row = np.repeat(np.arange(rows), turns + 1)
    depth = np.arange(len(row)) - start[row]
    digest = np.frombuffer(b"".join(ROOT + k for k in keys), f"V{WIDTH}")
    words = np.zeros(len(row), np.int64)
    words[depth > 0] = batch.column("words").flatten().to_numpy()
    upto = np.cumsum(words)
    upto -= upto[start][row]

    left = within.reach(row, depth, -1)
    node = start[left] + depth
    own = np.flatnonzero(left == row)
    low, deep = row[own], depth[own]
    high = within.reach(low, deep, 1)
    begun = shared[low] < deep  # No earlier run has the beginning.

    repeated = np.where(shared >= 0, upto[start + np.maximum(shared, 0)], 0)
    total = lambda values: np.append(0, np.cumsum(values))
    before = np.where(deep > 0, upto[own - (deep > 0)], 0)
    after_first = total(repeated)[high + 1] - total(repeated)[low + 1] - (high - low) * before
    fresh = np.flatnonzero((depth > 0) & (shared[row] < depth))
    children = np.bincount(node[fresh - 1], minlength=len(row))[own]

    # Conversations that end with a beginning are the first ones of its range, in the order of their ids.
    ended = np.bincount(node[start + turns], minlength=len(row))[own]
    digests, firsts, pieces = [], [], []
    for at, n, d in zip(low, ended, deep):
        text = ",".join(map(str, conv[at:at + n])) if n else None
        # At either end of a stretch, other runs may hold more of them.
        part_of_more = n and ((new[at] and shared[at] >= d) or at + n == rows or new[at + n])
        digests.append(sha256(text.encode()).hexdigest() if n and not part_of_more else None)
        firsts.append(int(conv[at]) if part_of_more else None)
        pieces.append(text if part_of_more else None)

    binary = lambda values: pa.array([v.tobytes() for v in values], pa.binary())
    parent = [digest[i - 1].tobytes() if d else None for i, d in zip(own, deep)]
    return pa.RecordBatch.from_arrays([
        binary(digest[own]), pa.array(parent, pa.binary()), pa.array(deep), pa.array(RangeMinimum(conv).smallest(low, high)),
        pa.array(high - low + 1), pa.array(children),
        pa.array(total(branched)[high + 1] - total(branched)[low + 1] + np.where(begun, 1, branched[low])),
        pa.array(after_first + np.where(begun, 0, repeated[low] - before)),
        pa.array(digests, pa.string()), pa.array(firsts, pa.int64()), pa.array(pieces, pa.string())],
        [c.split()[0] for c in NODES.split(", ")])


def digest_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, of its sorted pieces joined by commas; only one piece is held at a time."""
    node, running = None, None
    row = lambda: pa.record_batch({"node": pa.array([node], pa.binary()), "joined_sha256": [running.hexdigest()]})
    for batch in batches:
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ends")):
            if key != node:
                if running:
                    yield row()
                node, running = key, sha256()
            else:
                running.update(b",")
            running.update(piece.as_py().encode())
    if running:
        yield row()


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the one without turns to whole conversations.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations``, if given, names
    in ``conv_id`` further ones that may have no turns. Returns ``conv_id``, the smallest member,
    whose first ``depth`` turns are the beginning; ``parent_conv_id``, the same of the beginning that is one
    turn shorter; ``n_convs``, ``n_children``, ``n_leaves``; ``saved_tokens``, the words that needn't be read
    again when shared turns are read once, in this and all longer beginnings; and ``ends_sha256``, the
    digest of the ids of those conversations that end here, in order and joined by commas.

    Null roles and texts count as empty, null turns come first, and turns of equal number have an order that only
    depends on their content; a repeated row is a turn of its own. Rows without ``conv_id`` are left
    out, other columns are ignored, and an empty table gives an empty result.

    No text is gathered: a task holds 20 bytes for each turn of a conversation, and ten thousand conversations.
    """
    chains = stage(chain_turns(turns, conversations), "conversations")
    rows, first = sort_conversations(chains)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield describe_beginnings(batch, first)

    found = stage(rows.mapInArrow(describe, NODES), "beginnings")
    nodes = stage(found.groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256")), "nodes")
    joined = (found.filter("ends IS NOT NULL").select("node", "first_end", "ends").repartition("node")
              .sortWithinPartitions("node", "first_end").mapInArrow(digest_pieces, "node binary, joined_sha256 string"))
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    named = look_up(nodes, parents.withColumnRenamed("n_children", "held"), "parent", "held")
    return named.join(joined, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("joined_sha256", "ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
