"""Stored tables: replace, append and export.

Every write goes through the executors and into a folder of its own, so a result
read earlier stays readable after its table is replaced, and jobs that write one
table at the same time don't disturb each other. Older versions are kept; clear
the workspace when no result is in use.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A folder name that no other write uses; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the current one of the name ``path``."""
    spark.range(1).select(F.lit(version).alias("version")).write.parquet(f"{path}/versions/{version}")


def current_version(spark: SparkSession, path: str) -> str:
    """The version published last under the name ``path``."""
    versions = spark.read.schema("version string").parquet(f"{path}/versions/*")
    return versions.agg(F.max("version")).first()[0]


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the stored table ``path`` with the rows of ``df`` and return the stored copy.

    The name switches to the new rows only when all of them are stored. The copy
    keeps showing these rows when the table is replaced again.
    """
    spark, version = df.sparkSession, new_version()
    df.write.parquet(f"{path}/data/{version}")
    publish_version(spark, path, version)
    return spark.read.schema(df.schema).parquet(f"{path}/data/{version}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of a table that :func:`materialize` stored."""
    return spark.read.parquet(f"{path}/data/{current_version(spark, path)}")


def save_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store a stream's batch; when the batch is repeated, its rows replace those of the first try."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows that :func:`save_batch` stored, with their ``batch_id``; none if no batch came yet."""
    schema = f"{schema}, batch_id int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add the rows of ``df`` to the log ``path`` and return all of its rows."""
    df.write.parquet(f"{path}/append={new_version()}")
    return read_log(df.sparkSession, path)


def read_log(spark: SparkSession, path: str, schema: str | None = None, written: str | None = None) -> DataFrame:
    """All rows that :func:`append_rows` added; none if there is no log yet and its ``schema`` is given.

    ``written`` names a column that tells when a row was added: later ones have greater values.
    """
    try:
        log = (spark.read.schema(f"{schema}, append string") if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if not schema or error.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], f"{schema}, append string")
    return log.withColumnRenamed("append", written) if written else log.drop("append")


def fingerprint(df: DataFrame) -> str:
    """A short name for the content of a table: the same for equal rows in any order, with repeated rows counted."""
    columns = sorted(df.columns)
    # The hash passes over NULLs, so which columns have them is hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(salt), nulls, *columns).cast("decimal(38,0)")) for salt in (0, 1)]
    values = df.agg(F.count("*"), *sums).first()
    return hashlib.sha256(repr((columns, [str(v) for v in values])).encode()).hexdigest()[:16]


def export_csv(df: DataFrame, path: str, header_names: list[str] | None = None,
               single_file: bool = False) -> str:
    """Write ``df`` as comma-separated text with a header line; return the new folder below ``path``.

    Values are quoted only when they need it, so integer columns come out bare.
    ``single_file`` writes one part file; it funnels the rows through one task
    and is meant for outputs of bounded size.
    """
    out = df.toDF(*header_names) if header_names else df
    if single_file:
        out = out.coalesce(1)
    folder = f"{path}/{new_version()}"
    out.write.option("header", True).csv(folder)
    return folder
