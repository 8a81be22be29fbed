"""Scores of documents by masked pseudo-likelihood.

A small window network sees two words on either side of a place and predicts the
word that is masked there. The sum of the log-probabilities of all words, each
given both its sides, scores a document. The network predicts a leaf of a binary
tree by the turns that lead to it: each of the most frequent words of the corpus has
a leaf of its own, all others share leaves by their hash; within a leaf every word is
as likely as it is frequent. The number of leaves grows with the cube root of the corpus.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.staging import stage
from tabflow.llm.words import Words, slices

#: Shared leaves at least, a power of two; for each there are so many words with their own leaf, and so many listed ones.
SHARED, OWN, LISTED = 32, 3, 64
DIMENSIONS, HIDDEN = 16, 32
SIDES = (-2, -1, 1, 2)
#: Each round masks one word in so many, beginning one word later than the round before, so that all words are masked once.
ROUNDS = 3
#: Words for each leaf that one task trains on, so that the networks sent grow no faster than the corpus.
WORDS_PER_LEAF = 300
#: Words in one step of the training, and in one of the scoring; the latter are as few as a processor's cache holds.
STEP, SCORED = 4096, 1024
#: So many nodes nearest the root are computed for all words at once; most turns are taken there.
TOP = 128
#: Networks are averaged in parts of so many values.
PART = 8192
NETWORK = "part int, branch int, masked long, network binary"


class Vocabulary:
    """Leaves of words. The most frequent words are listed with their counts; the counts of others stay in the table."""

    def __init__(self, counts: DataFrame):
        levels = sorted(((r.times, r.n) for r in counts.groupBy("times").agg(F.count("*").alias("n")).collect()), reverse=True)
        self.total = sum(times * n for times, n in levels)
        self.shared = max(SHARED, 1 << int(2 * self.total ** (1 / 3)).bit_length())
        fitting = int(np.searchsorted(np.cumsum([n for _, n in levels]), LISTED * self.shared, "right"))
        listed = counts.filter(F.col("times") >= (levels[fitting - 1][0] if fitting else self.total + 1)).select("word", "times").toArrow()
        word, times = (listed.column(c).to_numpy().astype(np.int64) for c in ("word", "times"))
        own = np.lexsort((word, -times))[:OWN * self.shared]
        leaf = (word.view(np.uint64) % np.uint64(self.shared)).astype(np.int32)
        # As unsigned numbers, words leave the same rest whatever their sign, as a power of two divides 2 ** 64.
        self.sizes = np.zeros(self.shared + len(own), np.int64)
        for r in counts.groupBy(F.pmod("word", F.lit(self.shared)).alias("leaf")).agg(F.sum("times").alias("times")).collect():
            self.sizes[r.leaf] = r.times
        np.subtract.at(self.sizes, leaf[own], times[own])
        leaf[own] = self.shared + np.arange(len(own))
        self.sizes[self.shared:] = times[own]
        order = np.argsort(word.view(np.uint64))
        self.word, self.leaf, self.times = word.view(np.uint64)[order], leaf[order], times[order]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of every word, and its count, which is 0 if it is not listed."""
        shared = (words % np.uint64(self.shared)).astype(np.int32)
        if not len(self.word):
            return shared, np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        known = self.word[at] == words
        return np.where(known, self.leaf[at], shared), np.where(known, self.times[at], 0)


class Tree:
    """Huffman's tree over the leaves: the nodes on the way to each, and which turn to take there."""

    def __init__(self, sizes: np.ndarray):
        heap = [(int(n), leaf) for leaf, n in enumerate(sizes) if n]
        heapq.heapify(heap)
        up, turn, odds = np.full(2 * len(sizes), -1), np.zeros(2 * len(sizes), np.float32), []
        while len(heap) > 1:
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            up[[left, right]], turn[right] = len(odds), 1
            heapq.heappush(heap, (a + b, len(sizes) + len(odds)))
            odds.append(math.log(b / a))
        # The tree grows towards its root, so the nodes that most words pass come last; they are numbered from there.
        #: Log-odds of the second turn at each node, whatever the words around.
        self.odds = np.array(odds[::-1], np.float32)
        here = leaf = np.flatnonzero(sizes)
        way = [(leaf[:0], up[:0], turn[:0])]
        while len(leaf):
            on = up[here] >= 0
            here, leaf = here[on], leaf[on]
            way.append((leaf, up[here], turn[here]))
            here = len(sizes) + up[here]
        leaf, node, turn = map(np.concatenate, zip(*way))
        order = np.argsort(leaf, kind="stable")
        self.node, self.turn = (len(odds) - 1 - node[order]).astype(np.int32), turn[order]
        self.first = np.append(0, np.cumsum(np.bincount(leaf, minlength=len(sizes))))

    def ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all nodes on the way to each leaf: the leaf's place in ``leaves``, the node, and the turn."""
        first = self.first[leaves]
        n = self.first[leaves + 1] - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.repeat(np.arange(len(leaves)), n), self.node[at], self.turn[at]


def unpack(values: np.ndarray, leaves: int) -> list[np.ndarray]:
    """Vectors of the leaves and of the edge of a text, inner weights, and weights of the tree's nodes; copies."""
    edge, inner = (leaves + 1) * DIMENSIONS, len(SIDES) * DIMENSIONS * HIDDEN
    return [part.reshape(-1, width).copy() for part, width in zip(
        np.split(values, [edge, edge + inner]), (DIMENSIONS, HIDDEN, HIDDEN + 1))]


def start_values(leaves: int, tree: Tree, seed: int = 3) -> np.ndarray:
    """A network that predicts every word by its frequency alone."""
    random = np.random.default_rng(seed)
    nodes = np.zeros((len(tree.odds), HIDDEN + 1), np.float32)
    nodes[:, -1] = tree.odds
    drawn = random.normal(0, 0.3, (leaves + 1 + len(SIDES) * HIDDEN) * DIMENSIONS)
    return np.concatenate([drawn.astype(np.float32), nodes.ravel()])


def masked_places(n_words: int, turn: int) -> np.ndarray:
    """Places of the words that a round masks."""
    return np.arange(turn, n_words, ROUNDS)


def both_sides(leaves: np.ndarray, text: np.ndarray, at: np.ndarray, edge: int) -> np.ndarray:
    """Leaves of the words around each place, given every word's text; those beyond the text count as edges."""
    sides = at[:, None] + np.array(SIDES)
    inside = np.clip(sides, 0, max(0, len(text) - 1))
    return np.where((sides == inside) & (text[inside] == text[at][:, None]), leaves[inside], edge)


def look(model: list[np.ndarray], sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the words around each place, and what the network makes of them, with a constant 1 at the end."""
    seen = model[0].take(sides, axis=0).reshape(len(sides), -1)
    hidden = np.ones((len(sides), HIDDEN + 1), seen.dtype)
    np.tanh(seen @ model[1], out=hidden[:, :-1])
    return seen, hidden


class Turns:
    """Log-odds of the second turn at each node on the way: those among the first ``TOP``, then the deeper ones.

    ``near`` and ``deep`` are the places of either kind, ``cells`` those of the near ones in a table of
    all words and first nodes; ``hidden`` and ``nodes`` are the rows that meet at the deeper ones.
    """

    def __init__(self, nodes: np.ndarray, hidden: np.ndarray, owner: np.ndarray, node: np.ndarray):
        beyond = node >= TOP
        self.near, self.deep = np.flatnonzero(~beyond), np.flatnonzero(beyond)
        table = hidden @ nodes[:TOP].T
        self.cells = owner.take(self.near) * table.shape[1] + node.take(self.near)
        self.hidden, self.nodes = hidden.take(owner.take(self.deep), axis=0), nodes.take(node.take(self.deep), axis=0)
        self.odds = np.empty(len(node), table.dtype)
        self.odds[self.near] = table.ravel().take(self.cells)
        self.odds[self.deep] = np.einsum("ij,ij->i", self.hidden, self.nodes)


def descend(values: np.ndarray, past: np.ndarray, slopes: np.ndarray, rate: float, rows=slice(None)) -> None:
    """One Adagrad step on the named rows, all different."""
    if isinstance(rows, slice):
        past[rows] += slopes * slopes
        values[rows] -= rate * slopes / np.sqrt(past[rows])
    else:
        seen = past.take(rows, axis=0) + slopes * slopes
        past[rows] = seen
        values[rows] = values.take(rows, axis=0) - rate * slopes / np.sqrt(seen)


def sums(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every row that is named, once, and the sum of its slopes."""
    if not len(rows):
        return rows, slopes
    # Numbers of 16 bits are sorted much faster.
    order = np.argsort(rows.astype(np.uint16) if rows.max() < 1 << 16 else rows, kind="stable")
    ranked = rows.take(order)
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    times = np.diff(np.append(first, len(rows)))
    most = np.argsort(-times, kind="stable")
    first, times = first.take(most), times.take(most)
    named, total = ranked.take(first), np.empty((len(first), slopes.shape[1]))
    # The few rows named most often are summed one by one, all others together: their first slopes, their second ones, and so on.
    few = np.count_nonzero(times > np.arange(len(times)))
    for row in range(few):
        total[row] = slopes.take(order[first[row]:first[row] + times[row]], axis=0).astype(np.float64).sum(0)
    first, times, rest = first[few:], times[few:], total[few:]
    rest[:] = slopes.take(order.take(first), axis=0)
    for turn in range(1, times[0] if len(times) else 0):
        n = np.searchsorted(-times, -turn)
        rest[:n] += slopes.take(order.take(first[:n] + turn), axis=0)
    return named, total.astype(np.float32)


def learn(model: list[np.ndarray], sides: np.ndarray, ways: tuple[np.ndarray, np.ndarray, np.ndarray], past: list[np.ndarray],
          rate: float = 0.05) -> None:
    """One step on the cross-entropy of the turns to the masked words."""
    owner, node, turn = ways
    if not len(node):
        return
    (seen, hidden), nodes = look(model, sides), model[2]
    turns = Turns(nodes, hidden, owner, node)
    error = 1 / (1 + np.exp(-np.clip(turns.odds, -60, 60))) - turn
    top = np.zeros((len(sides), len(nodes[:TOP])), np.float32)
    top.ravel()[turns.cells] = error.take(turns.near)
    back = top @ nodes[:TOP, :-1]
    owner, node, error = owner.take(turns.deep), node.take(turns.deep), error.take(turns.deep)[:, None]
    places, further = sums(owner, error * turns.nodes[:, :-1])
    back[places] += further
    back *= 1 - hidden[:, :-1] ** 2
    rows, slopes = sums(node, error * turns.hidden)
    descend(nodes, past[2], slopes, rate, rows)
    descend(nodes[:TOP], past[2][:TOP], top.T @ hidden, rate)
    to_vectors = (back @ model[1].T).reshape(-1, DIMENSIONS)
    descend(model[1], past[1], seen.T @ back, rate)
    rows, slopes = sums(sides.ravel(), to_vectors)
    descend(model[0], past[0], slopes, rate, rows)


def on_grid(x: np.ndarray, bits: int = 16) -> np.ndarray:
    """Rounded so that sums of products are exact, and thus the same in whatever order they are added."""
    return np.round(x.astype(np.float64) * 2.0 ** bits) / 2.0 ** bits


def log_chances(model: list[np.ndarray], sides: np.ndarray, ways: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Log-probability of each leaf between its surroundings; ``model`` lies on the grid."""
    owner, node, turn = ways
    if not len(node):
        return np.zeros(len(sides))
    odds = Turns(model[2], on_grid(look(model, sides)[1]), owner, node).odds
    against = np.where(turn, -odds, odds)
    # The chance is the product of 1 / (1 + exp(against)) on the way; factors between 1 and 2 need one logarithm for each word.
    factors = np.multiply.reduceat(1 + np.exp(-np.abs(against)), np.flatnonzero(np.append(True, owner[1:] != owner[:-1])))
    return -on_grid(np.bincount(owner, np.maximum(against, 0), minlength=len(sides)) + np.log(factors), 32)


def mean_network(parts: pa.Table) -> pa.Table:
    """The mean of one part of several networks, weighted by their masked words."""
    masked = parts.column("masked").to_numpy()
    mean = sum(n * np.frombuffer(v.as_buffer(), np.float32) for n, v in zip(masked / masked.sum(), parts.column("network")))
    return pa.table({"part": parts.column("part")[:1], "branch": parts.column("branch")[:1], "masked": pa.array([masked.sum()], pa.int64()),
                     "network": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fit the network to the corpus and score all of it: id, ``n_words``, ``log_likelihood``, ``per_word``.

    ``log_likelihood`` sums over all words of the whole text; ``per_word`` is its mean,
    null for texts without words, whose sum is 0. Null texts count as empty; repeated
    rows get equal scores. An empty table gives an empty result.

    In each round every task starts from the same network and trains on the masked words
    of its own documents; the networks are then averaged, weighted by their words.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            word, times = np.unique(Words(part.column("text"), fold_case=True).hash, return_counts=True)
            yield pa.record_batch({"word": word.view(np.int64), "times": times})

    counts = stage(texts.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")), "words")
    vocabulary = Vocabulary(counts)
    tree, edge = Tree(vocabulary.sizes), len(vocabulary.sizes)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves of all words as 32-bit numbers, the log of the listed words' shares in their leaves, and the other words."""
        sizes = np.log(np.maximum(1, vocabulary.sizes))
        for part in slices(batches):
            words = Words(part.column("text"), fold_case=True)
            leaves, times = vocabulary.find(words.hash)
            text = np.repeat(np.arange(part.num_rows), words.counts())
            share = np.bincount(text, np.log(np.maximum(1, times)) - sizes[leaves], minlength=part.num_rows)
            first, other = words.first.astype(np.int32), times == 0
            others = np.append(0, np.cumsum(np.bincount(text[other], minlength=part.num_rows))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(share),
                pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(first * np.int32(4)), pa.py_buffer(leaves.astype(np.int32))]),
                pa.ListArray.from_arrays(pa.array(others), pa.array(words.hash[other].view(np.int64)))], ["id", "share", "leaves", "others"])

    encoded = stage(texts.mapInArrow(encode, f"id {kind}, share double, leaves binary, others array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "leaves")
    # Whole numbers add up to the same sum in any order, so that equal texts get equal scores.
    others = (encoded.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
              .agg((F.sum(F.round(F.log("times") * 2.0 ** 32).cast("long")) / 2.0 ** 32).alias("others")))

    def read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Leaf and text of every word."""
        leaves = [np.frombuffer(x.as_buffer(), np.int32) for x in part.column("leaves")]
        return np.concatenate(leaves), np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])

    values = start_values(edge, tree)
    tasks = max(1, vocabulary.total // (WORDS_PER_LEAF * max(1, edge)))
    branches = math.isqrt(tasks)
    for turn in range(ROUNDS):
        def train(batches: Iterable[pa.RecordBatch], start=values, turn=turn) -> Iterator[pa.RecordBatch]:
            model, masked = unpack(start, edge), 0
            past = [np.ones_like(x) for x in model]
            for part in slices(batches, "leaves"):
                leaves, text = read(part)
                at = masked_places(len(leaves), turn)
                for some in np.array_split(np.random.default_rng(turn).permutation(at), max(1, len(at) // STEP)):
                    if len(some):
                        learn(model, both_sides(leaves, text, some, edge), tree.ways(leaves[some]), past)
                masked += len(at)
            if masked:
                network, branch = np.concatenate([x.ravel() for x in model]), TaskContext.get().partitionId() % branches
                for part, low in enumerate(range(0, len(network), PART)):
                    yield pa.record_batch({"part": pa.array([part], pa.int32()), "branch": pa.array([branch], pa.int32()), "masked": [masked],
                                           "network": [network[low:low + PART].tobytes()]})

        # Averaged in two steps, no group holds more networks than the root of their number.
        mean = (encoded.select("leaves").coalesce(tasks).mapInArrow(train, NETWORK).groupBy("part", "branch").applyInArrow(mean_network, NETWORK)
                .groupBy("part").applyInArrow(mean_network, NETWORK).select("part", "network").toArrow().sort_by("part"))
        if len(mean):
            values = np.frombuffer(b"".join(mean.column("network").to_pylist()), np.float32)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = [on_grid(x) for x in unpack(values, edge)]
        for part in slices(batches, "leaves"):
            leaves, text = read(part)
            logs = np.zeros(len(leaves))
            for low in range(0, len(leaves), SCORED):
                at = np.arange(low, min(low + SCORED, len(leaves)))
                logs[at] = log_chances(model, both_sides(leaves, text, at, edge), tree.ways(leaves[at]))
            n = np.bincount(text, minlength=part.num_rows)
            total = np.bincount(text, logs, minlength=part.num_rows) + part.column("share").to_numpy()
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(n), pa.array(total)], ["row", "id", "n_words", "known"])

    scored = encoded.select("row", "id", "share", "leaves").mapInArrow(score, f"row long, id {kind}, n_words long, known double")
    return scored.join(others, "row", "left").withColumn("log_likelihood", F.col("known") + F.coalesce("others", F.lit(0.0))).select(
        F.col("id").alias(id_column), "n_words", "log_likelihood", F.try_divide("log_likelihood", "n_words").alias("per_word"))


def document_likelihoods(spark: SparkSession, table_dir: str) -> DataFrame:
    """How well the corpus predicts each of its documents, word by word from both sides."""
    return score_documents(spark.read.parquet(f"{table_dir}/documents.parquet"))
