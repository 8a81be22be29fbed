"""The corpus pipeline: from raw documents to packed training sequences.

Every stage is a function of (spark, docs, table_dir). It works on all documents
that the stage before it kept, and all but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.exact_dedup import mark_copies
from tabflow.llm.near_dedup import drop_near_copies
from tabflow.llm.packing import pack_documents
from tabflow.llm.repeated_passages import cut_repeats
from tabflow.llm.staging import stage
from tabflow.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that score below the threshold, by a model learned from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{table_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each content."""
    return mark_copies(docs).filter("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its runs of five words."""
    return drop_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that earlier ones hold; those with no word left go.

    Texts that lose nothing stay as they are.
    """
    cut = F.col("n_removed") > 0
    text = F.when(cut, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(cut, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))
    return (cut_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
            .withColumns({"text": text, "n_chars": n_chars}).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Training sequences of up to 2,048 words, without copies or more than two documents of a source in one."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again by the next."""
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, table_dir), name)
    return docs
