"""Continuous scoring of arriving passengers with a saved model.

The stream drops repeated ids with Structured Streaming's state store (kept in
the checkpoint, so an id scored before a restart is never scored again), then
applies the saved pipeline, fills included, to each new row. Scores are
written per micro-batch into the batch's own partition, so a replayed batch
replaces its earlier output instead of duplicating it. The model is loaded,
never refit. Each saved version of a model has an output and progress of its own, so
no output mixes the scores of two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.models.train import load_model
from tabflow.schema import ID_COL, passenger_schema
from tabflow.sources.tables import current_version, read_batches, save_batch
from tabflow.streaming.manifests import file_stream

SCORES_SCHEMA = "passenger_id long, prediction int, probability double, cost double"


def score_frame(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(id, prediction, probability of that class, cost) for each row."""
    scored = model.transform(rows)
    label = F.col("prediction").cast("int")
    prob = F.element_at(vector_to_array(F.col("probability")), label + 1)
    return scored.select(ID_COL, label.alias("prediction"), prob.alias("probability"),
                         (F.lit(1.0) - prob).alias("cost"))


def start(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str,
          max_files_per_trigger: int | None = None, available_now: bool = True, version: str | None = None):
    model = load_model(model_path, version)
    reader = spark.readStream.schema(passenger_schema(labelled=False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source) if not source.endswith(".parquet") else file_stream(reader, source)
    unique = stream.dropDuplicates([ID_COL])

    def write(batch: DataFrame, batch_id: int) -> None:
        save_batch(score_frame(model, batch), output, batch_id)

    writer = unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_output(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, SCORES_SCHEMA).drop("batch_id")


def stored_version(spark: SparkSession, path: str) -> str | None:
    """The version of the model saved last under the name ``path``; None if there never was one."""
    try:
        return current_version(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_score_new_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score the unlabelled table as a stream with the final model that the export job saved for these tables.

    When none has been saved for them yet, the export job runs first. A saved model that can't be read is an error.
    """
    from tabflow.operators.checks import labelled_only
    from tabflow.plans.common import passengers, stored
    from tabflow.plans.modelling import final_model_path, refit_score_export, settings_table, tables_name
    from tabflow.streaming.manifests import source_key

    path = final_model_path(spark, tables_name(labelled_only(passengers(spark, table_dir)), settings_table(spark, table_dir)))
    version = stored_version(spark, path)
    if version is None:
        refit_score_export(spark, table_dir)
        version = current_version(spark, path)
    source = f"{table_dir.rstrip('/')}/new_passengers.parquet"
    key = source_key(f"{source} {version}")
    output = stored(spark, "stream_scores", key)
    query = start(spark, source, path, output, stored(spark, "checkpoints", "stream_scores", key), version=version)
    query.awaitTermination()
    return scored_output(spark, output)
