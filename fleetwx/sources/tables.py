"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwx.schemas import INPUT_SCHEMAS

# Tables whose rows carry JSON text that every job parses (CPU-heavy per row).
JSON_TABLES = ("weather_responses", "weather_fetches", "fleet_files")


def input_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` (one Parquet dataset per table) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy parsing at least one task per core.

    A dataset stored as fewer splits than the session has cores (one small
    file, one row group) is spread round-robin; a large dataset already has
    many splits and is left alone, so no data is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema (never inferred)."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))
    return spread(df) if name in JSON_TABLES else df
