"""The stored feature build: read attempts, roll them up, replace the feature table."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators.features import session_features
from sessionlens.schemas import ATTEMPT_SCHEMA
from sessionlens.sources.tables import run_stored_query, write_table


def stored_query_features(spark: SparkSession, attempts: DataFrame) -> DataFrame:
    """Session features computed by the stored SQL query shipped with the library."""
    path = str(resources.files("sessionlens.sources.stored").joinpath("session_features.sql"))
    return run_stored_query(spark, path, attempts=attempts)


def run_feature_build(spark: SparkSession, attempts_path: str, features_path: str, stored_query: bool = False) -> DataFrame:
    """Build the feature table from attempt files and write it, replacing earlier output.

    Attempts are read with the declared schema, so extra columns in the
    files are never read. The same input always gives the same table:
    every chosen value is fixed by an ordering rule, not by row order.
    With ``stored_query`` the rows come from the stored SQL query instead
    of the DataFrame plan; both give the same table. Returns the written
    table read back.
    """
    attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(attempts_path)
    built = stored_query_features(spark, attempts) if stored_query else session_features(attempts)
    # One row per session: range partitioning by key keeps files disjoint
    # in key so that lookups skip whole files.
    write_table(built, features_path, range_partition=True)
    return spark.read.parquet(features_path)
