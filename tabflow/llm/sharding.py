"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a ring of hash values, and a row belongs to the
arc its id falls on. A shard takes at most its bound of rows; rows beyond it
continue clockwise to the next shard with room. The bounds add up to exactly
the number of rows, so shard sizes differ by one row at most, while most rows
stay on the shard of their own arc when shards are added.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_BITS = 40
#: Rows of one slice of an arc are numbered together in one task.
SLICE_ROWS = 20_000


def ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(start of the arc, owning shard), clockwise. A shard's places don't depend on the number of shards."""
    def place(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], "big") >> (64 - RING_BITS)

    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def fill_shards(arc_rows: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: (arc, first rank, last rank + 1, shard, slot of the first).

    First every arc offers its rows to its owner; what a full shard leaves moves
    clockwise, one arc at a time, until a shard has room.
    """
    total = sum(arc_rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, waiting, taken, parts = [0] * shards, list(arc_rows), [0] * len(arc_rows), []
    for step in range(len(arc_rows)):
        for arc in range(len(arc_rows)):
            shard = owners[(arc + step) % len(owners)]
            n = min(waiting[arc], room[shard])
            if n:
                parts.append((arc, taken[arc], taken[arc] + n, shard, filled[shard]))
                taken[arc] += n
                waiting[arc] -= n
                room[shard] -= n
                filled[shard] += n
        if not any(waiting):
            break
    return parts


def assign_shards(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", virtual_nodes: int = 64) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number within its shard, gapless from 0).

    Shard sizes differ by one row at most. Rows are placed by their id alone;
    repeated and null ids are placed too, each row by itself. The two columns
    replace columns of the same name. An empty table gives an empty result.

    The driver sees one row count for each arc (``shards * virtual_nodes``).
    """
    arcs = ring(shards, virtual_nodes)
    starts = F.array(*[F.lit(start) for start, _ in arcs])
    ids = docs.select(id_column)
    slice_bits = max(0, RING_BITS - (ids.count() // SLICE_ROWS).bit_length())
    place = F.shiftrightunsigned(F.xxhash64(id_column), 64 - RING_BITS)

    def placed(df: DataFrame, *columns) -> DataFrame:
        # Rows before the first arc's start belong to the last arc, which goes round.
        arc = F.size(F.filter(starts, lambda s: s <= F.col("place"))) - 1
        return (df.select(*columns, place.alias("place"))
                .withColumn("arc", F.pmod(arc, F.lit(len(arcs))))
                .withColumn("slice", F.shiftright("place", slice_bits)))

    slices = placed(ids).groupBy("arc", "slice").count()
    arc_rows = dict(slices.groupBy("arc").agg(F.sum("count")).collect())
    parts = fill_shards([arc_rows.get(a, 0) for a in range(len(arcs))], [s for _, s in arcs], shards)

    before = slices.withColumn("before", F.sum("count").over(
        Window.partitionBy("arc").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))).drop("count")
    numbered = placed(docs, F.struct("*").alias("doc"), F.col(id_column).alias("id")).withColumn(
        "number", F.row_number().over(Window.partitionBy("arc", "slice").orderBy("place", "id")) - 1)
    ranked = numbered.join(before, ["arc", "slice"]).withColumn("rank", F.col("number") + F.coalesce("before", F.lit(0)))
    table = docs.sparkSession.createDataFrame(parts, "arc int, low long, high long, shard int, first_slot long")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return (ranked.join(F.broadcast(table), "arc").filter("rank >= low AND rank < high")
            .select(*kept, "shard", (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot")))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Put every document into one of 16 training shards whose row counts differ by one at most."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
