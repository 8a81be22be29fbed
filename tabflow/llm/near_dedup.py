"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Every shingle throws points at
random registers, at times that add up exponential steps; a register keeps the
earliest time, on an exponential scale, and late times are cut off. Registers
of two sets are equal about as often as the sets overlap. Documents that agree
on a band of registers are compared: first by the likelihood of all registers
together, then, where that leaves a chance, on a sample of their shingles and
on their full sets. Where many documents of a bucket are close to the limit, their full
sets meet block by block, and only links come out, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.components import components
from tabflow.llm.staging import stage
from tabflow.llm.words import Words, mix, slices
from tabflow.operators.joins import look_up

REGISTERS, BAND = 96, 4
#: The scale of the registers: neighbouring values stand for times in this ratio.
SCALE = 1.02
#: Pairs are dropped unread when the registers make the wanted similarity exp(8) times less likely than their best one.
LOG_DOUBT = 8.0
#: Rows of a bucket that one comparison takes from either side; so many shingles count as one more row.
BLOCK, ROW_SHINGLES = 512, 5000
#: Shared shingles that are counted at once.
COUNTED = 4_000_000
#: So many of a set's shingles, those with the smallest hashes, are compared before the full sets.
SAMPLE, NO_SHINGLE = 256, np.uint32(2**32 - 1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, text by text, as hashes, and the size of each text's set.

    Of fewer words than a shingle has, the whole sequence is the one shingle.
    """
    found = Words(texts, fold_case=True)
    count, text = found.counts(), np.repeat(np.arange(len(texts)), found.counts())
    place = np.arange(len(text)) - found.first[:-1][text]
    left = count[text] - place
    shingle = np.zeros(len(text), np.uint64)
    for n in range(words):
        shingle += np.where(left > n, mix(np.roll(found.hash, -n) + np.uint64(n + 1)), np.uint64(0))
    starts = (left >= words) | (place == 0)
    shingle, text = mix(shingle[starts]), text[starts]
    _, first = np.unique(mix(shingle + mix(text.astype(np.uint64))), return_index=True)
    first.sort()
    return shingle[first], np.bincount(text[first], minlength=len(texts))


def sketch_sets(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The registers of each set, one row for each."""
    out = np.zeros(len(sizes) * REGISTERS, np.uint16)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    latest = ((math.log(REGISTERS) + 6) / np.maximum(sizes, 1))[owner]
    time, step = np.zeros(len(shingles)), 0
    while len(shingles):
        step += 1
        random = mix(shingles + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        early = time < latest
        shingles, owner, latest, time, random = (x[early] for x in (shingles, owner, latest, time, random))
        register = ((random & np.uint64(0xFFFF)) * np.uint64(REGISTERS) >> np.uint64(16)).astype(np.int64)
        value = np.clip(200 - np.log(np.maximum(time, 1e-300)) / math.log(SCALE), 1, 65535).astype(np.uint16)
        np.maximum.at(out, owner * REGISTERS + register, value)
    return out.reshape(-1, REGISTERS)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers of each pair leave a chance that the sets are as similar as wanted."""
    more, less = (a > b).sum(-1), (a < b).sum(-1)
    u = size_a / (size_a + size_b)
    most = np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / math.log(SCALE)

    def likelihood(j):
        up, down = chance(u - (1 - u) * j), chance(1 - u - u * j)
        return more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-9))

    best = np.max([likelihood(most * part) for part in np.linspace(0, 1, 41)], 0)
    # The best likelihood among similarities from the wanted one up to the most that the sizes allow.
    wanted = np.max([likelihood(similarity + (np.maximum(most, similarity) - similarity) * part)
                     for part in np.linspace(0, 1, 9)], 0)
    return (most >= similarity - 1e-9) & (wanted >= best - LOG_DOUBT)


def sample_sets(docs: DataFrame, words: int) -> DataFrame:
    """``set_key`` and ``sample`` of each text: its smallest shingles by a 32-bit hash, in order, filled up to equal length."""
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            shingles, sizes = shingle_sets(part.column("text"), words)
            value, owner = (mix(shingles) >> np.uint64(32)).astype(np.uint32), np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((value, owner))
            place = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[owner]
            early = place < SAMPLE
            out = np.full((len(sizes), SAMPLE), NO_SHINGLE)
            out[owner[early], place[early]] = value[order][early]
            yield pa.RecordBatch.from_arrays([part.column("set_key"), pa.array([r.tobytes() for r in out], pa.binary())],
                                             ["set_key", "sample"])

    return docs.select("set_key", "text").mapInArrow(sample, "set_key binary, sample binary")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``set_key`` and ``shingles`` of each text: the hashes of all its shingles."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            shingles, sizes = shingle_sets(part.column("text"), words)
            sets = [x.tobytes() for x in np.split(shingles, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column("set_key"), pa.array(sets, pa.binary())], ["set_key", "shingles"])

    return docs.select("set_key", "text").mapInArrow(collect, "set_key binary, shingles binary")


def samples_reach(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the samples of each pair leave a chance that the sets are as similar as wanted.

    Up to the smaller of the two largest hashes, both samples are complete. Sets that fit
    into their samples are compared exactly, others with a margin of five standard deviations.
    """
    last = np.minimum(a[:, -1], b[:, -1])
    merged = np.sort(np.concatenate([a, b], 1), 1)
    seen = (merged <= last[:, None]) & (merged != NO_SHINGLE)
    both = ((merged[:, 1:] == merged[:, :-1]) & seen[:, 1:]).sum(1)
    either = seen.sum(1) - both
    margin = np.where(last == NO_SHINGLE, 1e-9, 5 * np.sqrt(either * similarity * (1 - similarity)))
    return both + margin >= similarity * either


def _registers(column: pd.Series | np.ndarray) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """From ``id``, ``print`` and ``text``: ``id``, ``print``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``registers``."""
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1_000_000):
            shingles, sizes = shingle_sets(part.column("text"), words)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            keys = []
            for salt in (0, 1):
                total = np.concatenate(([np.uint64(0)], np.cumsum(mix(shingles + np.uint64(salt)))))
                keys.append(total[ends[1:]] - total[ends[:-1]])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("print"), pa.array(sizes, pa.int64()),
                 pa.array([k.tobytes() for k in np.stack(keys, 1)], pa.binary()),
                 pa.array([r.tobytes() for r in sketch_sets(shingles, sizes)], pa.binary())],
                ["id", "print", "n_shingles", "set_key", "registers"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, print long, n_shingles long, set_key binary, registers binary")


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "text_a", 1_000_000), "text_b", 1_000_000):
            sets = []
            for side in ("text_a", "text_b"):
                shingles, sizes = shingle_sets(part.column(side), words)
                sets.append((mix(shingles + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64)), sizes))
            (a, size_a), (b, size_b) = sets
            owner = np.repeat(np.arange(len(size_a)), size_a)
            both = np.bincount(owner[np.isin(a, b)], minlength=len(size_a))
            yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (size_a + size_b - both)))

    return (pairs.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary"))


def likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs that their registers don't rule out."""
    def check(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.loc[may_reach(_registers(f.registers_a), _registers(f.registers_b), f.n_a.to_numpy(),
                                      f.n_b.to_numpy(), similarity), ["a", "b"]]

    side = lambda x: nodes.select(F.col("set_key").alias(x), F.col("registers").alias(f"registers_{x}"),
                                  F.col("n_shingles").alias(f"n_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(check, "a binary, b binary")


def meeting_blocks(members: DataFrame) -> DataFrame:
    """The rows of all buckets that hold several groups, once for each pair of blocks in which they meet others.

    ``members`` has ``bucket``, ``root``, ``set_key`` and ``n_shingles``. In each bucket, rows outside
    its largest connected group (``left``) meet all rows of other groups, block by block, so the
    connected bulk of a bucket is never compared with itself and no task holds more than two
    blocks of a bucket at once.
    """
    members = members.withColumn("weight", 1 + F.col("n_shingles") / ROW_SHINGLES)
    groups = members.groupBy("bucket", "root").agg(F.sum("weight").alias("weight")).groupBy("bucket").agg(
        F.max(F.struct("weight", "root"))["root"].alias("bulk"), F.sum("weight").alias("all"),
        F.count("*").alias("groups"), F.max("weight").alias("largest")).filter("groups > 1")
    rows = members.join(groups, "bucket").withColumn("outside", F.col("root") != F.col("bulk"))
    blocks = lambda weight: F.greatest(F.lit(1), F.ceil(weight / BLOCK)).cast("int")
    all_blocks, outside_blocks = blocks(F.col("all")), blocks(F.col("all") - F.col("largest"))
    own = lambda n: F.pmod(F.hash("set_key"), n)
    columns = [*[c for c in members.columns if c != "weight"], "outside"]
    right = rows.select(*columns, F.lit(False).alias("left"), own(all_blocks).alias("j"),
                        F.explode(F.sequence(F.lit(0), outside_blocks - 1)).alias("i"))
    left = rows.filter("outside").select(*columns, F.lit(True).alias("left"), own(outside_blocks).alias("i"),
                                         F.explode(F.sequence(F.lit(0), all_blocks - 1)).alias("j"))
    return left.unionByName(right)


def in_blocks(rows: DataFrame, compare, schema: str) -> DataFrame:
    """``compare(frame, first)`` over whole blocks; ``first`` has the place of each block's first row, and the end."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_blocks(frames):
            place = [frame[c].to_numpy() for c in ("bucket", "i", "j")]
            cuts = np.flatnonzero(np.any([p[1:] != p[:-1] for p in place], 0)) + 1
            yield compare(frame, np.array([0, *cuts, len(frame)]))

    return rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j").mapInPandas(run, schema)


def may_link(frame: pd.DataFrame, first: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within blocks that aren't connected yet and that neither registers nor samples rule out."""
    registers, sizes, roots = _registers(frame.registers), frame.n_shingles.to_numpy(), frame.root.to_numpy()
    samples = np.frombuffer(b"".join(frame["sample"]), np.uint32).reshape(-1, SAMPLE)
    keys, is_left, outside = frame.set_key.to_numpy(), frame.left.to_numpy(), frame.outside.to_numpy()
    found, a, b = [(first[:0], first[:0])], [], []
    for lo, hi in zip(first, first[1:]):
        one, other = lo + np.flatnonzero(is_left[lo:hi]), lo + np.flatnonzero(~is_left[lo:hi])
        for x in one:
            # Two rows outside the bulk meet twice; the one with the smaller key speaks for both.
            y = other[(roots[other] != roots[x]) & (~outside[other] | (keys[other] > keys[x]))]
            a.append(np.full(len(y), x))
            b.append(y)
        if a and (sum(map(len, a)) > 100_000 or hi == len(frame)):
            x, y = np.concatenate(a), np.concatenate(b)
            good = may_reach(registers[x], registers[y], sizes[x], sizes[y], similarity)
            x, y = x[good], y[good]
            for low in range(0, len(x), 4096):
                p, q = x[low:low + 4096], y[low:low + 4096]
                good = samples_reach(samples[p], samples[q], similarity)
                found.append((p[good], q[good]))
            a, b = [], []
    return tuple(map(np.concatenate, zip(*found)))


def closest_pairs(meeting: DataFrame, similarity: float) -> DataFrame:
    """The most promising partner of each row in each block where it has one (``a``, ``b``)."""
    def compare(frame: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        x, y = may_link(frame, first, similarity)
        registers, keys = _registers(frame.registers), frame.set_key.to_numpy()
        order = np.lexsort(((registers[x] != registers[y]).sum(1), x))
        x, y = x[order], y[order]
        best = np.append(True, x[1:] != x[:-1])[:len(x)]
        return pd.DataFrame({"a": keys[x[best]], "b": keys[y[best]]})

    return in_blocks(meeting, compare, "a binary, b binary")


def shared_shingles(sets: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> Iterator[np.ndarray]:
    """For each of the sets ``x``, the number of shingles that it shares with each of the sets ``y``."""
    owner = np.repeat(np.arange(len(y)), [len(sets[i]) for i in y])
    held = np.concatenate([sets[i] for i in y])
    order = np.argsort(held, kind="stable")
    owner, held = owner[order], held[order]
    for i in x:
        low, high = np.searchsorted(held, sets[i], "left"), np.searchsorted(held, sets[i], "right")
        n = high - low
        low, n = low[n > 0], n[n > 0]
        both, parts = np.zeros(len(y), np.int64), np.flatnonzero(np.diff(np.cumsum(n) // COUNTED)) + 1
        for start, count in zip(np.split(low, parts), np.split(n, parts)):
            at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
            both += np.bincount(owner[at], minlength=len(y))
        yield both


def remaining_links(meeting: DataFrame, tested: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar rows of a bucket which aren't connected yet.

    A block with fewer undecided pairs than rows names the pairs. Any other names its rows once; their full
    sets then meet there, and a link comes out only where it joins two groups of the block. So there
    are never more pairs or links than rows. Pairs that were ``tested`` before are left out.
    """
    def undecided(frame: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        x, y = may_link(frame, first, percent / 100)
        block = np.searchsorted(first, x, "right") - 1
        crowded = (np.bincount(block, minlength=len(first) - 1) > np.diff(first))[block]
        columns = ["bucket", "i", "j", "left", "root", "set_key"]
        pairs = frame.iloc[x[~crowded]][columns].assign(other=frame.set_key.to_numpy()[y[~crowded]])
        rows = frame.iloc[np.union1d(x[crowded], y[crowded])][columns].assign(other=None)
        return pd.concat([part for part in (pairs, rows) if len(part)] or [pairs])

    found = stage(in_blocks(meeting, undecided,
                            "bucket long, i int, j int, left boolean, root binary, set_key binary, other binary"), "undecided")
    pairs = found.filter("other IS NOT NULL").select(F.col("set_key").alias("a"), F.col("other").alias("b")).distinct()
    new = stage(pairs.join(tested.union(tested.select("b", "a")), ["a", "b"], "left_anti"), "pairs")
    rows = found.filter("other IS NULL").drop("other")
    sets = stage(full_sets(texts.join(rows.select("set_key").distinct(), "set_key"), words), "sets")

    def link(frame: pd.DataFrame, first: np.ndarray) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in frame.shingles]
        sizes, keys, is_left = np.array([len(s) for s in sets]), frame.set_key.to_numpy(), frame.left.to_numpy()
        group, out = np.unique(frame.root.to_numpy(), return_inverse=True)[1], []
        for lo, hi in zip(first, first[1:]):
            x, y, own = lo + np.flatnonzero(is_left[lo:hi]), lo + np.flatnonzero(~is_left[lo:hi]), group[lo:hi]
            for i, both in zip(x, shared_shingles(sets, x, y)):
                for j in y[100 * both >= percent * (sizes[i] + sizes[y] - both)]:
                    if group[i] != group[j]:
                        own[own == group[j]] = group[i]
                        out.append((keys[i], keys[j]))
        return pd.DataFrame(out, columns=["a", "b"])

    return confirm(new, texts, words, percent).union(in_blocks(rows.join(sets, "set_key"), link, "a binary, b binary"))


def _whole_blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames cut anew so that no block of a sorted stream is split."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        same = (frame[["bucket", "i", "j"]] == frame[["bucket", "i", "j"]].iloc[-1]).all(axis=1) if len(frame) else []
        rest = frame[same].reset_index(drop=True) if len(frame) else frame
        if len(frame) and not same.all():
            yield frame[~same].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                percent: int = 80) -> DataFrame:
    """One row for each document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the intersection of their shingle sets has at least
    ``percent`` hundredths of the size of the union; ``component_id`` is the smallest
    id that links lead to, and its document is the one kept. A document without
    words is linked with nothing. Rows that repeat an id with another text are linked by their own texts. A null id
    is never smallest; rows without id are only linked through equal sets, and
    stay where no row of the group has an id. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("print", F.xxhash64("text"))
    sketches = stage(sketch_documents(texts, words), "sketches")
    nodes = stage(sketches.filter("n_shingles > 0").groupBy("set_key").agg(
        F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"), F.min("id").alias("id"),
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "print"))).alias("source"), F.count("*").alias("documents")), "sets")

    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", 2 * i + 1, 2 * BAND)) for i in range(0, REGISTERS, BAND)])
    banded = nodes.select("set_key", F.explode(bands).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = stage(banded.join(shared, "bucket"), "buckets")
    sources = members.select("set_key").distinct().join(nodes, "set_key").select("set_key", "source.*")
    candidates = stage(texts.join(sources, ["id", "print"]).dropDuplicates(["set_key"]), "candidates")
    samples = stage(sample_sets(candidates, words), "samples")

    # First every document meets one leader, which connects the bulk of large groups. A bucket is led by
    # its most central document, and of its buckets' leaders a document meets the one it shares most with.
    central = members.groupBy("set_key").agg(F.sum("n").alias("weight"))
    leaders = members.join(central, "set_key").groupBy("bucket").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("a"))
    meetings = (members.join(leaders, "bucket").filter("set_key <> a").groupBy("a", F.col("set_key").alias("b")).count()
                .groupBy("b").agg(F.max(F.struct("count", "a"))["a"].alias("a")).select("a", "b"))
    led = stage(likely(meetings, nodes, percent / 100), "pairs")
    links = stage(confirm(led, candidates, words, percent), "links")

    def meeting() -> DataFrame:
        groups = components(links)
        grouped = (members.join(groups, members.set_key == groups.node, "left")
                   .select("bucket", "set_key", F.coalesce("root", "set_key").alias("root"))
                   .join(nodes.select("set_key", "n_shingles"), "set_key"))
        # Registers and samples join last, as few buckets still hold several groups.
        return meeting_blocks(grouped).join(nodes.select("set_key", "registers"), "set_key").join(samples, "set_key")

    # Then whatever shares a bucket and isn't connected yet: the most promising pairs first, as
    # they connect nearly all the rest of a group, then all that is left.
    pairs = stage(closest_pairs(meeting(), percent / 100).distinct().join(led.union(led.select("b", "a")), ["a", "b"], "left_anti"), "pairs")
    links = links.union(stage(confirm(pairs, candidates, words, percent), "links"))
    links = links.union(stage(remaining_links(meeting(), led.union(pairs), candidates, words, percent), "links"))
    groups = components(links)

    rooted = stage(nodes.join(groups, nodes.set_key == groups.node, "left").select(
        "set_key", "id", "documents", F.coalesce("root", "set_key").alias("root")), "roots")
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("held"))
    named = stage(look_up(rooted, smallest, "root", "held").select("set_key", "component_id", "documents"), "groups")
    full = look_up(sketches.filter("n_shingles > 0").select("id", "n_shingles", "set_key"), named, "set_key", "documents")
    empty = sketches.filter("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    return full.select("id", "n_shingles", "component_id").union(empty).select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The documents without those that :func:`near_copies` doesn't keep. Rows without id stay."""
    dropped = stage(near_copies(docs, id_column, text_column, words, percent).filter("NOT kept").select(id_column).distinct(),
                    "near-copies")
    return docs.join(dropped, id_column, "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each group that stays."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    return near_copies(docs, words=2)
