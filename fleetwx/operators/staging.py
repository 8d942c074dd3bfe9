"""Clean models: typed weather observations and fleet metrics.

The raw payload is parsed once, the ten fields are extracted, and the payload
text is dropped before any shuffle so only narrow rows move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.functions import json_fields as J
from fleetwx.functions import metrics as M
from fleetwx.schemas import STAGE_FLEET_COLUMNS, STAGE_WEATHER_COLUMNS

# Where each staged weather field lives in the payload.
TEXT_FIELDS = {
    "city": "$.location.name",
    "country": "$.location.country",
    "state_or_region": "$.location.region",
}
NUMBER_FIELDS = {
    "utc_offset_hours": "$.location.utc_offset",
    "temperature_c": "$.current.temperature",
    "wind_speed_kph": "$.current.wind_speed",
    "humidity_pct": "$.current.humidity",
    "precipitation_mm": "$.current.precip",
}
LOCAL_TIME_PATH = "$.location.localtime"
DESCRIPTION_PATH = "$.current.weather_descriptions[0]"
WEATHER_NUMBER_TYPE = "decimal(18,6)"

PARSED_COLUMNS = (
    "id", "source", "location_query", "city", "country", "state_or_region", "weather_time_local",
    "utc_offset_hours", "temperature_c", "weather_description", "wind_speed_kph", "humidity_pct",
    "precipitation_mm", "fetched_at",
)


def _with_local_time_text(raw: DataFrame) -> DataFrame:
    v = J.parse(F.col("payload"))
    return raw.withColumn("_v", v).withColumn("localtime_text", J.text_at(F.col("_v"), LOCAL_TIME_PATH))


def _typed_fields(df: DataFrame) -> DataFrame:
    v = F.col("_v")
    df = df.withColumns({name: J.text_at(v, path) for name, path in TEXT_FIELDS.items()}).withColumn(
        "weather_description", J.text_at(v, DESCRIPTION_PATH)
    )
    specs = {name: (J.text_at(v, path), WEATHER_NUMBER_TYPE, path[2:]) for name, path in NUMBER_FIELDS.items()}
    specs["weather_time_local"] = (F.col("localtime_text"), "timestamp_ntz", "location.localtime")
    return J.with_checked_values(df, specs)


def parse_weather(raw: DataFrame) -> DataFrame:
    """Ten typed fields of every stored payload, one row per stored row, no deduplication.

    Text fields keep '' (JSON null and absence give null); numbers and the local
    time turn '' into null and fail the job on any other unreadable text.  The
    local time is a wall-clock timestamp and is never shifted by the offset.
    """
    return _typed_fields(_with_local_time_text(raw)).select(*PARSED_COLUMNS)


def parse_weather_with_local_text(raw: DataFrame) -> DataFrame:
    """``parse_weather`` plus the raw local-time text that keys observation groups."""
    return _typed_fields(_with_local_time_text(raw)).select(*PARSED_COLUMNS, "localtime_text")


def _latest(df: DataFrame) -> DataFrame:
    # Top-1 per group: Spark plans a partial group limit before the shuffle,
    # so a group with millions of retries sends one row per map task.
    order = Window.partitionBy("location_query", "localtime_text").orderBy(
        F.col("fetched_at").desc(), F.col("id").desc()
    )
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def latest_observation(raw: DataFrame) -> DataFrame:
    """Newest fetch per location query and exact local-time text (ties: greatest id)."""
    narrow = _with_local_time_text(raw.select("id", "location_query", "payload", "fetched_at"))
    return _latest(narrow.select("id", "location_query", "localtime_text", "fetched_at"))


def stage_from_typed(typed: DataFrame) -> DataFrame:
    """Newest row per location query and local-time text of typed rows, dated and banded.

    Keeps ``localtime_text`` so the result can be merged with later rows.
    """
    return _latest(typed).withColumns(
        {
            "weather_date": F.to_date(F.col("weather_time_local")),
            "temperature_band": M.temperature_band(F.col("temperature_c")),
        }
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """The clean weather model: newest fetch per location and local time, typed, dated and banded.

    Fields are extracted before the shuffle and the payload is dropped, so the
    window moves only the narrow typed rows.
    """
    return stage_from_typed(parse_weather_with_local_text(raw)).select(*STAGE_WEATHER_COLUMNS)


def merge_stage_weather(previous: DataFrame, appended_raw: DataFrame) -> DataFrame:
    """The clean model after raw rows were appended, from the previous model and the new rows only.

    Keeping the newest row per group is associative, so the newest of
    (previous newest rows + new rows) equals a rebuild over the whole store,
    while only the new payloads are parsed.  ``previous`` must carry
    ``localtime_text`` (as ``stage_from_typed`` returns it).
    """
    typed_previous = previous.select(*PARSED_COLUMNS, "localtime_text")
    return stage_from_typed(typed_previous.unionByName(parse_weather_with_local_text(appended_raw)))


def stage_fleet(fleet: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The clean fleet model: every vehicle with efficiency delta, penalty and estimated range.

    ``more`` names further columns to keep.
    """
    observed = F.col("observed_efficiency_kwh_per_100km")
    rated = F.col("rated_efficiency_kwh_per_100km")
    return fleet.withColumns(
        {
            "efficiency_delta_kwh_per_100km": M.efficiency_delta(observed, rated),
            "efficiency_penalty_pct": M.efficiency_penalty(observed, rated),
            "estimated_range_km": M.estimated_range(F.col("battery_kwh"), observed),
        }
    ).select(*STAGE_FLEET_COLUMNS, *more)
