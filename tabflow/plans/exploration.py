"""Exploration jobs over the labelled and unlabelled passenger tables.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame; jobs that keep a result write it to the workspace
first and return the stored copy.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from tabflow.operators import checks, crosstab, profile, split
from tabflow.operators.impute import audit_fill
from tabflow.plans.common import (age_band, cleaned_view, exploration_fills, filled_age, filled_port,
                                  mean_age, new_passengers, passengers, stored, top_port)
from tabflow.schema import PREDICTORS, TEXT_PREDICTORS
from tabflow.sources.tables import materialize

# ---------------------------------------------------------------------------
# Views and simple checks


def training_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Case id, target and the seven predictors of the labelled set."""
    return passengers(spark, table_dir).select("passenger_id", "survived", *PREDICTORS)


def scoring_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """Case id and the seven predictors of the unlabelled set."""
    return new_passengers(spark, table_dir).select("passenger_id", *PREDICTORS)


def preview_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Any five rows of the labelled table, to confirm a load."""
    return passengers(spark, table_dir).limit(5)


def passengers_missing_age(spark: SparkSession, table_dir: str) -> DataFrame:
    """Labelled rows whose age is missing: the rows mean filling changes."""
    return passengers(spark, table_dir).filter(F.col("age").isNull())


def duplicate_passenger_ids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids on several rows, with the number of rows and of distinct versions."""
    return checks.duplicate_ids(passengers(spark, table_dir))


def invalid_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows whose target is missing or not 0 or 1; they are never trained or scored on."""
    return checks.invalid_targets(passengers(spark, table_dir))


def label_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per target value, NULL included."""
    return crosstab.class_balance(passengers(spark, table_dir))


def split_label_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per split and target value."""
    return crosstab.class_balance(split.with_split(passengers(spark, table_dir)), by=["split"])


def split_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows and labelled rows of the whole view, the build split and the test split."""
    return split.split_counts(passengers(spark, table_dir))


def hash_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bucket and split of every distinct case id."""
    ids = passengers(spark, table_dir).select("passenger_id").distinct()
    return split.with_split(ids)


def unseen_categories(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text predictor values of the unlabelled set never seen on labelled training rows."""
    seen = checks.labelled_only(passengers(spark, table_dir))
    return checks.unseen_values(new_passengers(spark, table_dir), seen, TEXT_PREDICTORS)


# ---------------------------------------------------------------------------
# Filling and binning


def impute_age_mean(spark: SparkSession, table_dir: str) -> DataFrame:
    """All twelve columns, missing ages filled with the mean age of the whole table."""
    df = passengers(spark, table_dir)
    return df.withColumn("age", filled_age(mean_age(df)))


def impute_port_mode(spark: SparkSession, table_dir: str) -> DataFrame:
    """All twelve columns, missing ports filled with the most frequent port."""
    df = passengers(spark, table_dir)
    return df.withColumn("embarked", filled_port(top_port(df)))


def bin_age(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each passenger's ten-year age band, missing ages filled with the mean first."""
    df = passengers(spark, table_dir)
    return df.select("passenger_id", "age", age_band(mean_age(df)).alias("age_bin"))


def imputation_audit_age(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids with a missing age, before and after mean filling."""
    df = passengers(spark, table_dir)
    return audit_fill(df, "passenger_id", "age", mean_age(df), "age_before", "age_after")


def imputation_audit_port(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ids with a missing port, before and after mode filling."""
    df = passengers(spark, table_dir)
    return audit_fill(df, "passenger_id", "embarked", top_port(df), "embarked_before", "embarked_after")


# ---------------------------------------------------------------------------
# Cross-tabulations of survival


def crosstab_pclass(spark: SparkSession, table_dir: str) -> DataFrame:
    return crosstab.crosstab(passengers(spark, table_dir), "pclass")


def crosstab_sex(spark: SparkSession, table_dir: str) -> DataFrame:
    return crosstab.crosstab(passengers(spark, table_dir), "sex")


def crosstab_sibsp(spark: SparkSession, table_dir: str) -> DataFrame:
    return crosstab.crosstab(passengers(spark, table_dir), "sibsp")


def crosstab_parch(spark: SparkSession, table_dir: str) -> DataFrame:
    return crosstab.crosstab(passengers(spark, table_dir), "parch")


def crosstab_embarked(spark: SparkSession, table_dir: str) -> DataFrame:
    df = passengers(spark, table_dir)
    return crosstab.crosstab(df, filled_port(top_port(df)), "embarked")


def crosstab_age_band(spark: SparkSession, table_dir: str) -> DataFrame:
    df = passengers(spark, table_dir)
    return crosstab.crosstab(df, age_band(mean_age(df)), "age_bin")


def crosstab_pclass_sex(spark: SparkSession, table_dir: str) -> DataFrame:
    df = passengers(spark, table_dir)
    return crosstab.crosstab(df, crosstab.composite_key(F.col("pclass"), F.col("sex")), "cls_sex")


def cabin_deck() -> "F.Column":
    """Deck letter of a cabin entry: its first letter; NULL when the cabin is missing or has none."""
    letter = F.regexp_extract(F.col("cabin"), "([A-Za-z])", 1)
    return F.when(letter != F.lit(""), letter)


def crosstab_deck(spark: SparkSession, table_dir: str) -> DataFrame:
    """Survivors and non-survivors per cabin deck letter, missing cabins as a group of their own."""
    return crosstab.crosstab(passengers(spark, table_dir), cabin_deck(), "deck")


def feature_keys(age, port) -> dict:
    """The exploration features, as the key expressions the crosstabs use."""
    return {
        "pclass": F.col("pclass"),
        "sex": F.col("sex"),
        "sibsp": F.col("sibsp"),
        "parch": F.col("parch"),
        "embarked": filled_port(port),
        "age_bin": age_band(age),
        "cls_sex": crosstab.composite_key(F.col("pclass"), F.col("sex")),
    }


def crosstab_all_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every feature's crosstab in one long result, computed in a single aggregation."""
    df = passengers(spark, table_dir)
    fills = exploration_fills(df)
    return crosstab.crosstab_long(df, feature_keys(*fills))


# ---------------------------------------------------------------------------
# Profiles (stored, replacing earlier content)


def _stored_result(df: DataFrame, spark: SparkSession, *parts: str) -> DataFrame:
    return materialize(df, stored(spark, *parts))


def profile_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numeric profile of the labelled table, stored as the numeric profile table."""
    return _stored_result(profile.numeric_profile(passengers(spark, table_dir)), spark,
                          "profiles", "labelled_numeric")


def profile_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    """Text profile of the labelled table, stored as the categorical profile table."""
    return _stored_result(profile.categorical_profile(passengers(spark, table_dir)), spark,
                          "profiles", "labelled_categorical")


def null_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns of the labelled table with missing values, stored as the null report."""
    return _stored_result(profile.null_report(passengers(spark, table_dir)), spark,
                          "profiles", "labelled_nulls")


def profile_numeric_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The numeric profile rounded to three places, as displayed."""
    return profile.round_profile(profile.numeric_profile(passengers(spark, table_dir)), 3)


def profile_numeric_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """The numeric profile with approximate quartiles, one pass for any table size."""
    return profile.numeric_profile(passengers(spark, table_dir), exact=False)


def profile_unlabelled_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stored_result(profile.numeric_profile(new_passengers(spark, table_dir)), spark,
                          "profiles", "unlabelled_numeric")


def profile_unlabelled_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    return _stored_result(profile.categorical_profile(new_passengers(spark, table_dir)), spark,
                          "profiles", "unlabelled_categorical")


def profile_cleaned_numeric(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.numeric_profile(cleaned_view(passengers(spark, table_dir)))


def profile_cleaned_categorical(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.categorical_profile(cleaned_view(passengers(spark, table_dir)))


def null_report_cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    return profile.null_report(cleaned_view(passengers(spark, table_dir)))


def materialize_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replace the stored snapshot of the labelled table with its current rows."""
    return materialize(passengers(spark, table_dir), stored(spark, "tables", "passengers_snapshot"))


# ---------------------------------------------------------------------------
# The exploration job


def explore(df: DataFrame, spark: SparkSession, prefix: str = "explore") -> DataFrame:
    """Profile a labelled table, fill and bin it, cross-tabulate survival, profile it again.

    Stores the raw and cleaned profiles and null reports and every crosstab
    (one long table) under ``prefix`` in the workspace; returns the cleaned
    view. The fills come from one aggregation and one grouped count; the seven
    stored results are independent and are written concurrently.
    """
    fills = exploration_fills(df)
    cleaned = cleaned_view(df, fills=fills)
    results = {
        "raw_numeric": lambda: profile.numeric_profile(df),
        "raw_categorical": lambda: profile.categorical_profile(df),
        "raw_nulls": lambda: profile.null_report(df),
        "crosstabs": lambda: crosstab.crosstab_long(df, feature_keys(*fills)),
        "cleaned_numeric": lambda: profile.numeric_profile(cleaned),
        "cleaned_categorical": lambda: profile.categorical_profile(cleaned),
        "cleaned_nulls": lambda: profile.null_report(cleaned),
    }

    def keep(name: str) -> None:
        materialize(results[name](), stored(spark, prefix, name))

    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        for future in [pool.submit(inheritable_thread_target(spark)(keep), name) for name in results]:
            future.result()
    return cleaned


def explore_labelled_passengers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The exploration job over the labelled table; returns the cleaned view."""
    return explore(passengers(spark, table_dir), spark)
