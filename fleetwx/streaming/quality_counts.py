"""Running counts of the two weather checks as payloads stream into the raw store.

A global streaming aggregation keeps the totals in checkpointed state; each
micro-batch publishes the complete (two-row) result as a new version, so the
counts only ever grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwx.operators import quality
from fleetwx.schemas import WEATHER_RESPONSES
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming.runner import each_batch, file_stream, run_available

TABLE = ("validation", "weather_check_counts_stream")
_SCHEMA = "check_name string, failed_count bigint, status string, rows_seen bigint"
_WEATHER_CHECKS = ("weather_payload_has_location", "weather_temperature_in_reasonable_range")


def _counts(raw: DataFrame) -> DataFrame:
    checks = [quality.CHECKS_BY_NAME[n] for n in _WEATHER_CHECKS]
    return quality.prepare_weather(raw).agg(
        *[F.count_if(c.failing()).alias(f"_c{i}") for i, c in enumerate(checks)],
        F.count(F.lit(1)).alias("rows_seen"),
    )


def _publish(wh: Warehouse, schema):
    def apply(totals: DataFrame, epoch_id: int) -> None:
        rows = F.array(
            *[
                F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").cast("long").alias("failed_count"))
                for i, name in enumerate(_WEATHER_CHECKS)
            ]
        )
        out = totals.select(F.inline(rows), F.col("rows_seen").cast("long").alias("rows_seen")).select(
            "check_name", "failed_count",
            F.when(F.col("failed_count") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
            "rows_seen",
        )
        wh.replace(*TABLE, out, schema)

    return apply


def quality_checks_stream(
    spark: SparkSession,
    source_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    name: str = "weather_check_counts",
) -> DataFrame:
    """Update the running check counts with every payload file not yet processed; returns them."""
    schema = spark.createDataFrame([], _SCHEMA).schema
    raw = file_stream(spark, source_path, WEATHER_RESPONSES, files_per_batch)
    run_available(each_batch(_counts(raw), _publish(wh, schema), "complete"), checkpoint, name)
    current = wh.read(*TABLE, schema)
    if wh.versions(*TABLE) == 0:
        return spark.createDataFrame(
            [(n, 0, "pass", 0) for n in _WEATHER_CHECKS], schema
        )
    return current
