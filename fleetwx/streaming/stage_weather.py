"""The clean weather model maintained continuously as raw payloads arrive.

A streaming aggregation keeps, per location query and local-time text, the
row with the greatest (fetched_at, id).  It has no watermark, so a fetch that
arrives days late still replaces an older observation; the state grows with
the number of observation groups, not with the number of rows.  Each
micro-batch appends its changed groups to a log, and readers take the newest row of
each group.  So a micro-batch costs what it changes, however large the model is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.operators import staging
from fleetwx.schemas import WEATHER_RESPONSES
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming.runner import each_batch, file_stream, run_available

CHANGES = ("clean", "stg_weather_data_stream_changes")
TABLE = ("clean", "stg_weather_data_stream")  # whole models that earlier releases wrote; the log goes on from the last one
OUTPUT_COLUMNS = (
    "id", "location_query", "city", "weather_time_local", "weather_date", "temperature_c", "temperature_band",
    "fetched_at",
)
_KEPT = ("id", "city", "weather_time_local", "temperature_c", "fetched_at")
_CHANGED = (
    "location_query string, localtime_text string, id bigint, city string, weather_time_local timestamp_ntz, "
    "temperature_c decimal(18,6), fetched_at timestamp"
)


def _newest(typed: DataFrame) -> DataFrame:
    return typed.groupBy("location_query", "localtime_text").agg(
        F.max_by(F.struct(*[F.col(c) for c in _KEPT]), F.struct("fetched_at", "id")).alias("_row")
    )


def _append(wh: Warehouse):
    """What a micro-batch adds to the log; one that is applied again adds the same rows, of which readers take one."""
    def apply(changed: DataFrame, epoch_id: int) -> None:
        wh.append(*CHANGES, changed.select("location_query", "localtime_text", "_row.*"))

    return apply


def read_model(wh: Warehouse) -> DataFrame:
    """The clean model as of the last micro-batch: the newest row of each group."""
    schema = wh.spark.createDataFrame([], _CHANGED).schema
    rows = wh.read(*CHANGES, schema).unionByName(wh.read(*TABLE, schema))
    return _newest(rows).select("location_query", "_row.*").withColumns(
        {"weather_date": F.to_date("weather_time_local"), "temperature_band": M.temperature_band(F.col("temperature_c"))}
    ).select(*OUTPUT_COLUMNS)


def stage_weather_stream(
    spark: SparkSession,
    source_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    name: str = "stage_weather",
) -> DataFrame:
    """Fold every raw payload file not yet processed into the clean model; returns the model."""
    raw = file_stream(spark, source_path, WEATHER_RESPONSES, files_per_batch)
    newest = _newest(staging.parse_weather_with_local_text(raw))
    run_available(each_batch(newest, _append(wh), "update"), checkpoint, name)
    return read_model(wh)
