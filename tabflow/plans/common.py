"""Inputs, stored outputs and shared derivations of the passenger jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.binning import bin_numeric
from tabflow.operators.impute import learn_means, learn_modes
from tabflow.session import workspace_path


def read_input(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One input table of a table folder, e.g. ``passengers``."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_input(spark, table_dir, "passengers")


def new_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_input(spark, table_dir, "new_passengers")


def stored(spark: SparkSession, *parts: str) -> str:
    """Path of a stored table, model or export in the workspace."""
    return workspace_path(spark, *parts)


def mean_age(df: DataFrame) -> float | None:
    return learn_means(df, ["age"])["age"]


def top_port(df: DataFrame) -> str | None:
    return learn_modes(df, ["embarked"])["embarked"]


def exploration_fills(df: DataFrame) -> tuple[float | None, str | None]:
    """Mean age and most frequent port over all rows, the fills of the exploration view."""
    return mean_age(df), top_port(df)


def filled_age(age: float | None) -> Column:
    return F.coalesce(F.col("age"), F.lit(age).cast("double"))


def filled_port(mode_port: str | None) -> Column:
    return F.coalesce(F.col("embarked"), F.lit(mode_port).cast("string"))


def age_band(age: float | None) -> Column:
    return bin_numeric(filled_age(age))


def cleaned_view(df: DataFrame, fills: tuple[float | None, str | None] | None = None) -> DataFrame:
    """The exploration view: port filled, age replaced by its band, name, ticket and cabin dropped.

    ``fills`` is (mean age, most frequent port); learned from ``df`` when not given.
    """
    age, port = fills if fills is not None else exploration_fills(df)
    return df.select("passenger_id", "survived", "pclass", "sex", age_band(age).alias("age_bin"),
                     "sibsp", "parch", "fare", filled_port(port).alias("embarked"))
