"""Column profiles: numeric summaries, text summaries and missing-value reports.

Profilers read the schema at run time, so they work on any table or view.
Numbers and text take different paths; columns of other types (dates,
booleans, nested) are skipped by both summaries and covered by the null report.

All statistics are computed with a fixed number of passes whatever the
table's width, and no task ever holds a whole column:

* count, mean, standard deviation, minimum and maximum come from one
  aggregation with map-side partial aggregates;
* exact quartiles count each (column, value) pair, sort the counts over the
  whole cluster and read only the partitions that hold the wanted ranks;
* text summaries count each (column, value) pair once per partition before
  the shuffle and reduce per column with a fixed-size buffer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.rounding import round_half_up

QUARTILES = (0.25, 0.5, 0.75)

NUMERIC_PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("p25", T.DoubleType()),
    T.StructField("p50", T.DoubleType()),
    T.StructField("p75", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
])

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                  T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC_TYPES)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.VarcharType,
                                                                         T.CharType))]


def _basic_stats(df: DataFrame, cols: Sequence[str], extra: Sequence[Column] = ()) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    return df.agg(*aggs, *extra).first().asDict()


def numeric_profile(df: DataFrame, columns: Sequence[str] | None = None,
                    exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row per numeric column: count, mean, std, min, p25, p50, p75, max.

    ``std`` is the sample standard deviation (NULL below two values). With
    ``exact`` the quartiles are interpolated linearly between the sorted values
    at position ``(count - 1) * q``; otherwise each is a value of the column
    whose rank is within ``count / accuracy`` of ``q * count``. An all-NULL
    column has count 0 and NULL statistics. Names are given in lower case.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], NUMERIC_PROFILE_SCHEMA)
    if exact:
        extra = []
    else:
        extra = [F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}")
                 for i, c in enumerate(cols)]
    stats = _basic_stats(df, cols, extra)

    if exact:
        quartiles = _exact_quartiles(df, cols)
    else:
        quartiles = {c: (list(stats[f"q{i}"]) if stats[f"q{i}"] is not None else [None] * 3)
                     for i, c in enumerate(cols)}

    rows = []
    for i, c in enumerate(cols):
        q = quartiles[c]
        rows.append((c.lower(), int(stats[f"n{i}"]), stats[f"mean{i}"], stats[f"std{i}"],
                     stats[f"min{i}"], q[0], q[1], q[2], stats[f"max{i}"]))
    return spark.createDataFrame(rows, NUMERIC_PROFILE_SCHEMA)


def _exact_quartiles(df: DataFrame, cols: Sequence[str]) -> dict[str, list]:
    """Interpolated quartiles per column, found in the sorted counts of its distinct values.

    The counts are range-partitioned by column and value, so a column spreads over
    many tasks; the rows per partition tell which ones hold the wanted ranks.
    """
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(j).alias("col"), F.col(c).cast("double").alias("value"))
        for j, c in enumerate(cols)])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    counts = (values.groupBy("col", "value").count().repartitionByRange("col", "value")
              .withColumn("part", F.spark_partition_id()).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # A row per partition, and one more where a partition holds the end of a column.
        sizes = counts.groupBy("col", "part").agg(F.sum("count").alias("n")).orderBy("col", "part").collect()
        totals = {j: sum(r["n"] for r in sizes if r["col"] == j) for j in range(len(cols))}
        places = {(j, q): (n - 1) * q for j, n in totals.items() if n for q in QUARTILES}
        wanted, start = set(), {}
        for r in sizes:
            j, first = r["col"], start.get(r["col"], 0)
            start[j] = first + r["n"]
            ranks = {int(f(places[j, q])) for q in QUARTILES for f in (math.floor, math.ceil)}
            wanted |= {(j, r["part"], rank - first, rank) for rank in ranks if first <= rank < start[j]}
        if not wanted:
            return {c: [None] * len(QUARTILES) for c in cols}
        targets = F.broadcast(df.sparkSession.createDataFrame(sorted(wanted), "col int, part int, place long, rank long"))
        upto = F.sum("count").over(Window.partitionBy("col", "part").orderBy("value"))
        found = (counts.join(targets.select("col", "part").distinct(), ["col", "part"]).withColumn("upto", upto)
                 .join(targets, ["col", "part"])
                 .filter("place < upto AND place >= upto - count").select("col", "rank", "value").collect())
    finally:
        counts.unpersist()
    at = {(r["col"], r["rank"]): r["value"] for r in found}

    def quartile(j: int, q: float) -> float | None:
        if not totals[j]:
            return None
        low, high = math.floor(places[j, q]), math.ceil(places[j, q])
        if at[j, low] == at[j, high]:
            return at[j, low]
        return (high - places[j, q]) * at[j, low] + (places[j, q] - low) * at[j, high]

    return {c: [quartile(j, q) for q in QUARTILES] for j, c in enumerate(cols)}


def categorical_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per text column: count, unique, top and freq.

    ``count`` is the number of present values, ``unique`` the number of
    distinct ones, ``top`` the most frequent value (ties to the smallest in
    code-point order) and ``freq`` its count. Values compare exactly. An
    all-NULL column has count 0, unique 0, top NULL and freq 0.
    """
    cols = list(columns) if columns is not None else text_columns(df)
    spark = df.sparkSession
    schema = "column_name string, count bigint, unique bigint, top string, freq bigint"
    if not cols:
        return spark.createDataFrame([], schema)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = (counts.groupBy("column_name")
               .agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
                    F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best")))
    names = spark.createDataFrame([(c.lower(), i) for i, c in enumerate(cols)], "column_name string, ord int")
    # One summary row per profiled column: a broadcast side bounded by the table's width.
    return (names.join(F.broadcast(summary), "column_name", "left")
            .select("column_name",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
                    F.col("best.value").alias("top"),
                    F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias("freq"),
                    "ord")
            .orderBy("ord").drop("ord"))


def null_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with at least one NULL: null_ct and whole percentage.

    ``pct_null`` is ``100 * null_ct / rows`` rounded half up, computed as
    ``floor((200 * null_ct + rows) / (2 * rows))`` so that no intermediate
    percentage is rounded twice; a listed column can show 0. One aggregation
    for any width.
    """
    cols = list(columns) if columns is not None else df.columns
    total = F.count(F.lit(1))
    agg = df.agg(total.alias("_rows"), *[
        F.count(F.when(F.col(c).isNull(), True)).alias(f"_null{i}") for i, c in enumerate(cols)])
    long = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c.lower()).alias("column_name"), F.lit(i).alias("ord"),
                 F.col(f"_null{i}").alias("null_ct"))
        for i, c in enumerate(cols)])).alias("p")).select("_rows", "p.*")
    pct = F.floor((F.col("null_ct") * 200 + F.col("_rows")) / (F.col("_rows") * 2))
    return (long.filter(F.col("null_ct") > 0)
            .select("column_name", F.col("null_ct").cast("bigint").alias("null_ct"),
                    pct.cast("bigint").alias("pct_null"), "ord")
            .orderBy("ord").drop("ord"))


def round_profile(profile: DataFrame, places: int = 3) -> DataFrame:
    """Every statistic but count rounded half up to ``places`` decimals, as displayed."""
    stats = [c for c in profile.columns if c not in ("column_name", "count")]
    return profile.select("column_name", "count",
                          *[round_half_up(F.col(c), places).alias(c) for c in stats])
