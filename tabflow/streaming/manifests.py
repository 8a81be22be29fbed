"""Continuous loading of manifest lines as they arrive.

Each micro-batch is loaded by the same classification as the batch jobs and
written exactly once: every output table is partitioned by ``batch_id`` and a
batch overwrites only its own partition, so a batch replayed after a failure
or restart replaces what it wrote before instead of adding to it. Progress
lives in the query's checkpoint.

Redeliveries are recognised per file: the first batch that brings a file chooses
its earliest delivery (by ``received_at``), and only lines of that one are ever
loaded, in this batch and in later ones. Lines of other deliveries, even of an
earlier one that arrives late, only count as deliveries. The registry of deliveries
is one row per (file, delivery), far smaller than the lines.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.schema import KIND_PREFIXES, LABELLED_KIND, UNLABELLED_KIND
from tabflow.sources import manifests as M
from tabflow.sources.tables import read_batches, save_batch

LINE_SCHEMA = "file_name string, line_no bigint, received_at timestamp_ntz, line string"
DELIVERY_SCHEMA = "file_name string, received_at timestamp_ntz"
COUNTS = ("records", M.STATUS_LOADED, M.STATUS_REJECTED, M.STATUS_DROPPED)


def source_key(source: str) -> str:
    """Short stable name for a source, so each source keeps its own outputs and progress."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]


def file_stream(reader, source: str) -> DataFrame:
    """Stream one stored table, be it a single Parquet file or a folder of part files.

    Spark streams a plain path only if it is a folder; a pattern may match either.
    """
    folder, _, name = source.rstrip("/").rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}")


def _out(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def load_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Load one micro-batch of lines into the stored tables under ``root``."""
    spark = batch.sparkSession
    lines = batch.filter(M.kind_of(F.col("file_name")).isNotNull())
    deliveries = lines.select("file_name", "received_at").distinct()
    save_batch(deliveries, _out(root, "deliveries"), batch_id)

    # Earlier arrivals of the files in this batch only; the registry has one row per delivery.
    earlier = (read_batches(spark, _out(root, "deliveries"), DELIVERY_SCHEMA)
               .filter(F.col("batch_id") < batch_id)
               .join(deliveries.select("file_name").distinct(), "file_name", "left_semi")
               .groupBy("file_name").agg(F.min(F.struct("batch_id", "received_at"))["received_at"].alias("chosen")))
    firsts = (deliveries.groupBy("file_name").agg(F.min("received_at").alias("batch_first"))
              .join(earlier, "file_name", "left")
              .select("file_name", F.coalesce("chosen", "batch_first").alias("first_at")))
    fresh = (lines.join(firsts, "file_name")
             .filter(F.col("received_at") == F.col("first_at")).drop("first_at"))

    classified_all = []
    for kind in (LABELLED_KIND, UNLABELLED_KIND):
        classified = M.classify_lines(fresh, kind).persist()
        save_batch(M.loaded_rows(classified), _out(root, f"{kind}_passengers"), batch_id)
        classified_all.append(classified)
    # One write per table and batch: a second write into the same batch partition would replace the first.
    labelled, unlabelled = classified_all
    save_batch(M.rejected_rows(labelled, with_kind=True).unionByName(
        M.rejected_rows(unlabelled, with_kind=True)), _out(root, "quarantine"), batch_id)
    save_batch(M.dropped_rows(labelled, with_kind=True).unionByName(
        M.dropped_rows(unlabelled, with_kind=True)), _out(root, "dropped_lines"), batch_id)
    counts = [F.count(F.when(F.col("line_no") != 1, True)).alias("records"),
              *[F.count(F.when(F.col("status") == status, True)).alias(status) for status in COUNTS[1:]]]
    lines_read = labelled.select("file_name", "line_no", "status").unionByName(unlabelled.select("file_name", "line_no", "status"))
    save_batch(lines_read.groupBy("file_name").agg(*counts), _out(root, "file_counts"), batch_id)
    for classified in classified_all:
        classified.unpersist()


def start(spark: SparkSession, source: str, root: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the loading stream over Parquet files of lines under ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source) if not source.endswith(".parquet") else file_stream(reader, source)
    writer = (stream.writeStream.foreachBatch(lambda df, i: load_batch(df, i, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def file_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: kind, first arrival, deliveries and its line counts."""
    deliveries = (read_batches(spark, _out(root, "deliveries"), DELIVERY_SCHEMA)
                  .groupBy("file_name")
                  .agg(F.min("received_at").alias("first_received_at"),
                       F.count_distinct("received_at").cast("bigint").alias("deliveries")))
    counts = (read_batches(spark, _out(root, "file_counts"), "file_name string, " + ", ".join(f"{c} long" for c in COUNTS))
              .groupBy("file_name").agg(*[F.sum(c).alias(c) for c in COUNTS]))
    kind = M.kind_of(F.col("file_name"))
    return (deliveries.join(counts, "file_name", "left")
            .select("file_name", kind.alias("kind"), "first_received_at", "deliveries",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS]))


def stream_load_manifests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the stored manifest lines through the loader and summarise every file."""
    from tabflow.plans.common import stored

    source = f"{table_dir.rstrip('/')}/manifest_lines.parquet"
    key = source_key(source)
    root = stored(spark, "stream_manifests", key)
    query = start(spark, source, root, stored(spark, "checkpoints", "stream_manifests", key))
    query.awaitTermination()
    return file_summary(spark, root)


__all__ = ["start", "load_batch", "file_summary", "stream_load_manifests", "KIND_PREFIXES"]
