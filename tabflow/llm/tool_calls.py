"""Tool calls of conversations as canonical JSON lines for chat training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import stage


def quoted(text: Column) -> Column:
    """A JSON string; JSON's null for null."""
    return F.coalesce(F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1), F.lit("null"))


def order_calls(calls: DataFrame) -> DataFrame:
    """Add ``step``: how many calls come before one along its ``after`` ids; null on and behind cycles.

    Every round doubles the distance that each call looks back. An ``after`` that
    names no call of the conversation counts as none.
    """
    known = calls.select("conv_id", "call_id", F.col("after").alias("back"))
    there = known.select("conv_id", F.col("call_id").alias("back")).distinct().withColumn("found", F.lit(True))
    back = stage(known.join(there, ["conv_id", "back"], "left").select(
        "conv_id", "call_id", F.when(F.col("found"), F.col("back")).alias("back"), F.col("found").isNotNull().cast("long").alias("step"))
        .dropDuplicates(["conv_id", "call_id"]), "steps")
    waiting, before = back.filter("back IS NOT NULL").count(), None
    while waiting and waiting != before:
        far = back.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("next"), F.col("step").alias("more"))
        back = stage(back.join(far, ["conv_id", "back"], "left").select(
            "conv_id", "call_id", F.col("next").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")), "steps")
        waiting, before = back.filter("back IS NOT NULL").count(), waiting
    return calls.join(back.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("step")).alias("step")),
                      ["conv_id", "call_id"], "left")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Link calls with results, order them, check their arguments, and write each as canonical JSON.

    ``calls``: ``conv_id``, ``call_id``, ``after`` (the call whose result it needs, or null), ``tool``,
    ``arguments`` (a JSON object). ``results``: ``conv_id``, ``call_id``, ``content``; of several the
    smallest counts. ``schemas``: ``tool``, ``parameter``, ``type`` (string, integer, number or
    boolean), ``required``. Other columns are ignored.

    Returns one row for each call: ``conv_id``, ``step`` (see :func:`order_calls`), ``call_id``,
    ``answered``, ``problems`` and ``json``, whose keys are sorted. Ordered by these, the lines of a
    conversation are its calls in an order in which they can run. ``problems`` names missing,
    unknown and mistyped arguments, unreadable JSON and unknown tools; it is empty for a valid call.
    Arguments keep their JSON types, and numbers up to 38 digits; unreadable ones are written as a string.
    """
    rules = schemas.groupBy("tool").agg(F.collect_set(F.struct("parameter", "type", "required")).alias("rules"))
    answers = results.groupBy("conv_id", "call_id").agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = (order_calls(calls.select("conv_id", "call_id", "after", "tool", "arguments"))
              .join(answers, ["conv_id", "call_id"], "left").join(rules, "tool", "left")
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("given", F.expr("try_cast(parsed AS map<string,variant>)"))
              .withColumn("types", F.map_from_entries(F.transform("rules", lambda r: F.struct(r["parameter"], r["type"])))))
    given, types = F.col("given"), F.col("types")

    def fits(name: Column) -> Column:
        kind, found = types[name], F.schema_of_variant(given[name])
        whole = (found == "BIGINT") | found.rlike(r"^DECIMAL\(\d+,0\)$")
        return (F.when(kind == "integer", whole).when(kind == "number", whole | found.rlike("^(DECIMAL|DOUBLE)"))
                .when(kind == "boolean", found == "BOOLEAN").otherwise(found == "STRING"))

    names = F.array_sort(F.map_keys(given))
    problems = F.when(F.col("rules").isNull(), F.array(F.lit("unknown tool"))).when(
        given.isNull(), F.array(F.lit("unreadable arguments"))).otherwise(F.array_sort(F.concat(
            F.transform(F.filter("rules", lambda r: r["required"] & ~F.array_contains(names, r["parameter"])),
                        lambda r: F.concat(F.lit("missing "), r["parameter"])),
            F.transform(F.filter(names, lambda n: types[n].isNull()), lambda n: F.concat(F.lit("unknown "), n)),
            F.transform(F.filter(names, lambda n: types[n].isNotNull() & ~F.coalesce(fits(n), F.lit(False))),
                        lambda n: F.concat(F.lit("mistyped "), n)))))
    # Variants keep the keys of objects sorted, at every depth.
    arguments = F.when(given.isNotNull(), F.to_json("parsed")).otherwise(quoted(F.col("arguments")))
    line = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"call_id":'), quoted(F.col("call_id")),
                    F.lit(',"name":'), quoted(F.col("tool")), F.lit(',"result":'), quoted(F.col("content")), F.lit("}"))
    return linked.select("conv_id", "step", "call_id", F.coalesce("answered", F.lit(False)).alias("answered"),
                         problems.alias("problems"), line.alias("json"))
