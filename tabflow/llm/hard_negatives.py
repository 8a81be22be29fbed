"""Hard negatives: rows of other labels that score just below an anchor's best rows of its own label.

Scores are inner products. With one more coordinate that gives all vectors the same
length, a range of scores becomes a ring of distances around the anchor. A tree cuts
the space at several split points a node, each row going with its nearest one; every
split point stores how near and how far the rows of each sibling are. A sibling is passed
over when the triangle inequality leaves no distance of the ring for its rows. In the leaves
that remain, all rows are compared, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.staging import stage

#: Split points are chosen from at most so many vectors, which also give first bounds; all vectors are indexed.
SAMPLE = 5_000
FANOUT, LEAF_ROWS = 8, 5_000
#: So many rows and so many anchors of a leaf meet in one group.
ROWS, ANCHORS = 10_000, 1_000
#: Anchors that are scored at once.
CHUNK = 200


class SiblingTree:
    """Nodes of split points. A child is another node, or a leaf, written as -1 - its number."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 11):
        self.points: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.leaves, random = 0, np.random.default_rng(seed)
        each, waiting = rows / max(1, len(sample)), [(None, 0, np.arange(len(sample)), 0)]
        while waiting:
            parent, place, own, before = waiting.pop()
            # Equal vectors can't be split.
            if parent is not None and (len(own) * each <= LEAF_ROWS or len(own) < 4 * FANOUT or len(own) == before):
                self.children[parent][place] = -1 - self.leaves
                self.leaves += 1
                continue
            points = sample[random.choice(own, min(FANOUT, len(own)), replace=False)]
            if parent is not None:
                self.children[parent][place] = len(self.points)
            nearest = distances(sample[own], points).argmin(1)
            waiting += [(len(self.points), i, own[nearest == i], len(own)) for i in range(len(points))]
            self.points.append(points)
            self.children.append(np.zeros(len(points), np.int64))
        #: Of each node and split point, the least and greatest distance to the rows of each child.
        self.low = np.full((len(self.points), FANOUT, FANOUT), np.inf)
        self.high = np.full((len(self.points), FANOUT, FANOUT), -np.inf)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """The leaf of every vector, and (node, split point, child, least distance, greatest distance)."""
        leaf, ranges, waiting = np.zeros(len(vectors), np.int64), [], [(0, np.arange(len(vectors)))]
        while waiting:
            node, own = waiting.pop()
            away = distances(vectors[own], self.points[node])
            nearest = away.argmin(1)
            for child in np.unique(nearest):
                there = away[nearest == child]
                ranges += [(node, i, int(child), low, high) for i, (low, high) in enumerate(zip(there.min(0).tolist(), there.max(0).tolist()))]
                to = self.children[node][child]
                if to < 0:
                    leaf[own[nearest == child]] = -1 - to
                else:
                    waiting.append((int(to), own[nearest == child]))
        return leaf, ranges

    def search(self, vectors: np.ndarray, near: np.ndarray, far: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's place and a leaf that may hold rows between ``near`` and ``far`` from it."""
        found, waiting = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], [(0, np.arange(len(vectors)))]
        while waiting:
            node, own = waiting.pop()
            away, n = distances(vectors[own], self.points[node]), len(self.points[node])
            least = np.maximum(0, np.maximum(away - far[own, None], near[own, None] - away)) - slack
            most = away + far[own, None] + slack
            open_ = ((least[:, :, None] <= self.high[node, :n, :n]) & (most[:, :, None] >= self.low[node, :n, :n])).all(1)
            for child, to in enumerate(self.children[node]):
                some = own[open_[:, child]]
                if len(some) and to < 0:
                    found.append((some, np.full(len(some), -1 - to)))
                elif len(some):
                    waiting.append((int(to), some))
        return tuple(map(np.concatenate, zip(*found)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def best(scores: np.ndarray, ids: pd.Series, k: int, without=None) -> list[tuple[float, int]]:
    """The ``k`` ids with the highest scores, ties to smaller ids; -inf scores don't count. Rows may have several ids."""
    kept = k + (without is not None)
    some = np.flatnonzero(scores > -np.inf)
    if len(some) > kept:
        some = some[scores[some] >= np.partition(scores[some], -kept)[-kept]]
    found: dict = {}
    for at in some:
        for i in ids.iloc[at]:
            if i != without:
                found[i] = max(scores[at], found.get(i, -np.inf))
    return sorted(((s, i) for i, s in found.items()), key=lambda f: (-f[0], f[1]))[:k]


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95),
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a window below the positive.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner product. Of the rows
    with another label whose score lies between the two ``percent`` of the positive's, the ``negatives``
    highest are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id. Scores are exact for whole numbers while they stay below 2 ** 46.

    ``anchors`` has the columns of ``vectors``. Rows take no part if their id or label is null, or their vector is
    null, of another length than most, or holds null or non-finite numbers. Rows that repeat an id count as one,
    with their best score; of such anchors the one with the smallest label and vector is used. Other
    columns are ignored, and an empty table gives an empty result. Equal vectors of one label are compared
    once, with as many of their smallest ids as a result can hold.
    """
    spark, kept = vectors.sparkSession, max(positives + 1, negatives)

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return df.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector")).filter(
            F.col("id").isNotNull() & F.col("label").isNotNull()
            & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    kind, mark = (vectors.schema[c].dataType.simpleString() for c in (id_column, label_column))
    result = (f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score double, negative_score double")
    rows = usable(vectors)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None or width[0] == 0:
        return spark.createDataFrame([], result)
    rows = rows.filter(F.size("vector") == width[0])
    # Copies are thinned in random parts first, so that no task sorts all rows of one vector.
    some = Window.partitionBy("vector", "label", F.pmod(F.xxhash64("id"), F.lit(64))).orderBy("id")
    distinct = stage(rows.withColumn("n", F.row_number().over(some)).filter(F.col("n") <= kept).groupBy("vector", "label")
                     .agg(F.slice(F.array_sort(F.collect_set("id")), 1, kept).alias("ids")), "vectors")
    longest, n = distinct.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)), F.count("*")).first()
    drawn = distinct.select("vector", "label").orderBy(F.xxhash64("vector", "label")).limit(SAMPLE).toPandas()
    known, labels = np.stack(drawn.vector), drawn.label.to_numpy()
    slack = 1e-6 * (1 + longest**0.5)

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(0, longest - (x * x).sum(1)))])

    def distance(x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How far from an anchor the rows with a score are."""
        return np.sqrt(np.maximum(0, (x * x).sum(1) + longest - 2 * score))

    tree = SiblingTree(lifted(known), n)

    def index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.assign(leaf=tree.place(lifted(np.stack(f.vector)))[0])

    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield pd.DataFrame(tree.place(lifted(np.stack(f.vector)))[1], columns=["node", "point", "child", "low", "high"])

    for r in (distinct.select("vector").mapInPandas(measure, "node int, point int, child int, low double, high double")
              .groupBy("node", "point", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()):
        tree.low[r.node, r.point, r.child], tree.high[r.node, r.point, r.child] = r.low, r.high

    indexed = stage(distinct.mapInPandas(index, f"vector array<double>, label {mark}, ids array<{kind}>, leaf long"), "leaves")
    sizes = indexed.groupBy("leaf").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("blocks"))

    def visit(asked: DataFrame, compare, schema: str) -> DataFrame:
        """Bring anchors together with the rows of the leaves that they visit, in groups of bounded size."""
        asked = stage(asked, "asked")
        crowds = asked.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("crowds")).join(sizes, "leaf")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        left = asked.join(crowds, "leaf").withColumn("crowd", F.pmod(F.hash("id"), "crowds")).withColumn("block", every("blocks"))
        right = indexed.join(crowds, "leaf").withColumn("block", F.pmod(F.hash("vector", "label"), "blocks")).withColumn("crowd", every("crowds"))
        keys = ["leaf", "crowd", "block"]

        def meet(some: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(some) and len(held):
                matrix, marks = np.stack(held.vector), held.label.to_numpy()
                for low in range(0, len(some), CHUNK):
                    chunk = some.iloc[low:low + CHUNK]
                    for row, scores in zip(chunk.itertuples(), np.stack(chunk.vector) @ matrix.T):
                        out += compare(row, scores, marks == row.label, held.ids)
            return pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

        return (left.drop("crowds", "blocks").groupBy(keys).cogroup(right.drop("crowds", "blocks").groupBy(keys)).applyInPandas(meet, schema))

    def ask(window):
        """Rows of anchors, one for each leaf that ``window`` (lowest and highest score of each) doesn't rule out."""
        def route(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                for at in range(0, len(f), CHUNK):
                    chunk = f.iloc[at:at + CHUNK]
                    x = np.stack(chunk.vector)
                    scores = x @ known.T
                    low, high = np.array([window(r, s, labels == r.label) for r, s in zip(chunk.itertuples(), scores)]).T
                    there, leaf = tree.search(np.column_stack([x, np.zeros(len(x))]), distance(x, high), distance(x, low), slack)
                    wanted = low[there] <= high[there]
                    yield chunk.iloc[there[wanted]].assign(leaf=leaf[wanted])
        return route

    def best_own(row, scores, same) -> tuple[float, float]:
        own = scores[same]
        # One of them may be the anchor itself.
        return np.partition(own, -positives - 1)[-positives - 1] if len(own) > positives else -np.inf, np.inf

    own = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    about = f"id {kind}, label {mark}, vector array<double>"
    asking = usable(anchors).filter(F.size("vector") == width[0]).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    found = visit(asking.mapInPandas(ask(best_own), f"{about}, leaf long"),
                  lambda row, scores, same, ids: [(row.id, i, s) for s, i in best(np.where(same, scores, -np.inf), ids, positives, row.id)],
                  f"anchor_id {kind}, positive_id {kind}, score double")
    nearest = (found.groupBy("anchor_id", "positive_id").agg(F.max("score").alias("score"))
               .withColumn("n", F.row_number().over(own)).filter(F.col("n") <= positives)
               .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("near"), F.collect_list("score").alias("near_scores")))

    def inside(scores: np.ndarray, same: np.ndarray, positive: float) -> np.ndarray:
        fits = ~same & (100 * scores >= percent[0] * positive) & (100 * scores <= percent[1] * positive)
        return np.where(fits, scores, -np.inf)

    def below(row, scores, same) -> tuple[float, float]:
        lows = []
        for positive in row.near_scores:
            enough = np.partition(inside(scores, same, positive), -negatives)[-negatives] if len(scores) >= negatives else -np.inf
            lows.append(max(enough, percent[0] * positive / 100))
        return min(lows), percent[1] * max(row.near_scores) / 100

    hard = visit(asking.join(nearest, "id").mapInPandas(ask(below), f"{about}, near array<{kind}>, near_scores array<double>, leaf long"),
                 lambda row, scores, same, ids: [(row.id, p, s, i, t) for p, s in zip(row.near, row.near_scores)
                                                 for t, i in best(inside(scores, same, s), ids, negatives)],
                 f"anchor_id {kind}, positive_id {kind}, positive_score double, negative_id {kind}, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.groupBy("anchor_id", "positive_id", "positive_score", "negative_id").agg(F.max("score").alias("negative_score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
