"""Approximate nearest neighbours by a forest of random-projection trees.

A tree splits the space by random directions at the median of a sample, down to
its leaves; every vector of the table is put into one leaf of each tree. A query
walks all trees at once with one priority queue, nearest split first, until it has
visited enough leaves. The vectors of those leaves are then ranked exactly. How many
leaves are enough is measured on sampled queries, so data that form clusters, and larger
tables, need a smaller share of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.staging import stage

TREES = 8
#: Trees are fitted to a sample of at most this many vectors, and every vector is indexed.
SAMPLE = 20_000
#: A query visits as many leaves as find this share of the nearest vectors for so many sampled queries, and at least so many.
WANTED_RECALL, TRIALS, LEAST_VISITED = 0.96, 300, 40
#: Vectors of a leaf, and queries, that meet at once.
BLOCK = 5_000


class Forest:
    """Complete binary trees as arrays: node i has the children 2 i + 1 and 2 i + 2."""

    def __init__(self, sample: np.ndarray, leaf_rows: int = 80, seed: int = 5):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf_rows))))
        random, inner = np.random.default_rng(seed), 2**self.depth - 1
        self.directions = np.zeros((TREES, inner, sample.shape[1]))
        self.medians = np.zeros((TREES, inner))
        for tree in range(TREES):
            rows = {0: np.arange(len(sample))}
            for node in range(inner):
                own = rows.pop(node)
                # Through two random rows, the split follows the spread of the data.
                pair = sample[random.choice(own, 2)] if len(own) else np.zeros((2, sample.shape[1]))
                way = pair[0] - pair[1]
                way = way if way.any() else random.normal(size=sample.shape[1])
                self.directions[tree, node] = way / np.linalg.norm(way)
                side = sample[own] @ self.directions[tree, node]
                self.medians[tree, node] = np.median(side) if len(own) else 0
                rows[2 * node + 1], rows[2 * node + 2] = own[side < self.medians[tree, node]], own[side >= self.medians[tree, node]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree."""
        out = np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            for _ in range(self.depth):
                node = out[:, tree]
                right = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) >= self.medians[tree, node]
                out[:, tree] = 2 * node + 1 + right
        return out

    def search(self, vector: np.ndarray, wanted: int) -> list[tuple[int, int]]:
        """The first ``wanted`` leaves as (tree, leaf), in the order of one queue over all trees."""
        margins = self.directions @ vector - self.medians
        queue, out = [(0.0, tree, 0) for tree in range(TREES)], []
        while queue and len(out) < wanted:
            away, tree, node = heapq.heappop(queue)
            while node < margins.shape[1]:
                margin = margins[tree, node]
                near, far = (2 * node + 2, 2 * node + 1) if margin >= 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(away, abs(margin)), tree, far))
                node = near
            out.append((tree, node))
        return out

    def leaves_needed(self, points: np.ndarray, queries: np.ndarray, k: int) -> int:
        """So many leaves that a search finds the wanted share of each query's ``k`` nearest ``points``, itself aside."""
        held, turns, length = self.leaves(points), [np.zeros(0)], np.linalg.norm(points[:, :-1], axis=1)
        for query in queries:
            turn = np.zeros((TREES, 2 ** (self.depth + 1)))
            for place, leaf in enumerate(self.search(query, TREES * 2**self.depth)):
                turn[leaf] = place
            score = points @ query
            # The query itself, and others in exactly its direction, would make the search look too easy.
            score[score > (1 - 1e-9) * length] = -np.inf
            turns.append(turn[np.arange(TREES), held[np.argsort(-score)[:k]]].min(1))
        return max(LEAST_VISITED, int(np.quantile(np.concatenate(turns), WANTED_RECALL)) + 1 if len(queries) else 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` rows of ``vectors`` with the largest inner product, without the query's own id.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; ties go to the
    smaller id. Vectors that are null, zero, of another length than most, or hold null or non-finite
    numbers take no part, nor do rows without id. Equal vectors are indexed once with
    their ``k + 1`` smallest ids, as no more of them can be in a result.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
        return df.select(F.col(id_column).alias("id"), vector.alias("vector")).filter(F.col("id").isNotNull() & fine)

    kind = vectors.schema[id_column].dataType.simpleString()
    rows = usable(vectors)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {id_column} {kind}, score double")
    rows = rows.filter(F.size("vector") == width[0])
    # Copies are thinned in random parts first, so that no task sorts all rows of one vector.
    part = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    few = part.withColumn("n", F.row_number().over(Window.partitionBy("vector", "part").orderBy("id"))).filter(F.col("n") <= k + 1)
    distinct = stage(few.groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("id")), 1, k + 1).alias("ids")), "vectors")
    longest = distinct.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    sample = np.array([r[0] for r in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()])

    def lifted(x: np.ndarray, query: bool) -> np.ndarray:
        # One more coordinate gives all vectors the same length, so the largest product is the nearest vector.
        last = np.zeros(len(x)) if query else np.sqrt(np.maximum(longest - (x * x).sum(1), 0))
        return np.column_stack([x, last]) / np.sqrt(longest)

    def direction(x: np.ndarray) -> np.ndarray:
        return lifted(x * (np.sqrt(longest) / np.linalg.norm(x, axis=1))[:, None], True)

    points, asking = lifted(sample, False), usable(queries).filter(F.size("vector") == width[0])
    forest = Forest(points)
    trials = [r[0] for r in asking.select("vector").orderBy(F.xxhash64("vector", "id")).limit(TRIALS).collect()]
    # Of the k nearest rows, the sample holds about its share of the table.
    among = max(1, round(k * len(sample) / distinct.count()))
    wanted = forest.leaves_needed(points, direction(np.array(trials).reshape(-1, width[0])), among)

    def index(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                leaves = forest.leaves(lifted(np.stack(f.vector), False))
                for tree in range(TREES):
                    yield pd.DataFrame({"tree": tree, "leaf": leaves[:, tree], "ids": f.ids, "vector": f.vector})

    def ask(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                places = [forest.search(x, wanted) for x in direction(np.stack(f.vector))]
                yield pd.DataFrame({"query_id": f.id, "vector": f.vector, "trees": [[t for t, _ in p] for p in places],
                                    "leaves": [[x for _, x in p] for p in places]})

    indexed = stage(distinct.mapInPandas(index, f"tree int, leaf long, ids array<{kind}>, vector array<double>"), "leaves")
    asked = stage(asking.mapInPandas(ask, f"query_id {kind}, vector array<double>, trees array<int>, leaves array<long>"), "queries")
    asked = asked.select("query_id", "vector", F.explode(F.arrays_zip("trees", "leaves")).alias("place")).select(
        F.col("place.trees").alias("tree"), F.col("place.leaves").alias("leaf"), "query_id", "vector")
    # Each leaf's rows and its queries are cut into blocks; every block of rows meets every block of queries.
    blocks = lambda rows, name: rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = stage(blocks(indexed, "blocks").join(blocks(asked, "parts"), ["tree", "leaf"]), "leaf-sizes")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = asked.join(sizes, ["tree", "leaf"]).select(
        "tree", "leaf", "query_id", "vector", F.pmod(F.hash("query_id"), "parts").alias("part"), every("blocks").alias("block"))
    held = indexed.join(sizes, ["tree", "leaf"]).select(
        "tree", "leaf", "ids", "vector", F.pmod(F.hash("vector"), "blocks").alias("block"), every("parts").alias("part"))

    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        matrix, ids, out = np.stack(rows.vector), rows.ids.to_numpy(), []
        for query, vector in zip(queries.query_id, queries.vector):
            score = (matrix * vector).sum(1)
            best = np.flatnonzero(score >= np.partition(score, -k - 1)[-k - 1]) if len(score) > k + 1 else np.arange(len(score))
            found = [(query, i, score[b]) for b in best for i in ids[b] if i != query]
            out += sorted(found, key=lambda r: (-r[2], r[1]))[:k]
        return pd.DataFrame(out, columns=["query_id", "id", "score"])

    found = (asked.groupBy("tree", "leaf", "block", "part")
             .cogroup(held.select(*[F.col(c).alias(c) for c in held.columns]).groupBy("tree", "leaf", "block", "part"))
             .applyInPandas(rank, f"query_id {kind}, id {kind}, score double").groupBy("query_id", "id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{table_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
