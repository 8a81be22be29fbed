"""Exact de-duplication by sorting documents on their content.

Texts are equal when they are identical after all white space is deleted.
Sampled splitters cut the order of normalised texts into ranges, each range is
sorted (spilling to disk where it must), so equal texts become neighbours, and
comparing neighbours in full finds where one content ends and the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.llm.staging import stage

WHITE_SPACE = " \t\n\v\f\r"

#: A content that holds more than this share of the rows is sorted in several runs. At most 1 / share contents can.
RUN_SHARE = 0.001


def without_white_space(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                run_share: float = RUN_SHARE) -> DataFrame:
    """Add to every document the id of the equal document that stays, and whether it is the one.

    Of equal texts the longest original (in characters) stays, then the smallest
    id; a null id counts as largest. A null text is an empty one, and all empty
    texts are equal. Of rows that are repeated with their id, one is kept.

    Returns the columns of ``docs`` and ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text); these replace columns of the same
    name. An empty table gives an empty result.

    A content with many copies is sorted in several runs, so that no task gets
    them all; the first rows of its runs, a small table, then decide together.
    """
    content = without_white_space(F.col(text_column))
    prints = docs.select(F.xxhash64(content).alias("print"))
    rows = prints.count()
    run_rows = max(2.0, rows * run_share)
    frequent = (prints.groupBy("print").count().filter(F.col("count") >= run_rows)
                .select("print", F.ceil(F.col("count") / run_rows).cast("int").alias("runs")))

    ranged = (docs.select(F.struct("*").alias("doc"), F.xxhash64(content).alias("print"),
                          F.substring(content, 1, 16).alias("head"))
              .join(F.broadcast(frequent), "print", "left")
              .withColumn("run", F.coalesce(F.pmod(F.xxhash64(f"doc.{id_column}", F.length(f"doc.{text_column}")),
                                                   F.col("runs")), F.lit(0)))
              .repartitionByRange("head", "print", "run")
              .withColumn("content", without_white_space(F.col(f"doc.{text_column}"))))
    equal = Window.partitionBy("head", "print", "run", "content")
    first = equal.orderBy("shortness", F.col("id").asc_nulls_last())
    sorted_runs = stage(
        ranged.withColumn("shortness", -F.coalesce(F.length(f"doc.{text_column}"), F.lit(0)))
        .withColumn("id", F.col(f"doc.{id_column}"))
        .select("doc", "run", F.col("runs").isNotNull().alias("split"), F.sha2("content", 256).alias("text_sha256"),
                F.row_number().over(first).alias("place"),
                F.first(F.struct("shortness", F.col("id").isNull().alias("no_id"), "id", "run")).over(first).alias("best"),
                F.count("*").over(equal).alias("size")),
        "sorted-contents")

    merged = (sorted_runs.filter("split AND place = 1").groupBy("text_sha256")
              .agg(F.min("best").alias("merged_best"), F.sum("size").alias("merged_size")))
    best = F.coalesce("merged_best", "best")
    found = (sorted_runs.join(F.broadcast(merged), "text_sha256", "left")
             .select("doc", best["id"].alias("keep_id"),
                     F.coalesce("merged_size", "size").alias("group_size"),
                     ((F.col("place") == 1) & (best["run"] == F.col("run"))).alias("kept"), "text_sha256"))
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    return found.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c not in added], *added)


def exact_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which document stays for every document of the corpus, white space aside."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
