"""Declared schemas of every input and stored table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()
STR = T.StringType()
LONG = T.LongType()
DEC_8_2 = T.DecimalType(8, 2)
DEC_12_2 = T.DecimalType(12, 2)
WEATHER_NUMBER = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw weather store: one row per distinct payload.  ``payload_hash`` is kept by
# the store we write; landed copies of the store may lack it.
WEATHER_RESPONSES = _struct(
    ("id", LONG), ("source", STR), ("location_query", STR), ("payload", STR), ("fetched_at", TS),
)
WEATHER_STORE = _struct(
    ("id", LONG), ("source", STR), ("location_query", STR), ("payload", STR), ("fetched_at", TS),
    ("payload_hash", STR),
)

# Landed API responses awaiting ingestion.
WEATHER_FETCHES = _struct(
    ("fetch_id", LONG), ("location_query", STR), ("body", STR), ("fetched_at", TS), ("landed_at", TS),
)

# Configured location list.
LOCATIONS = _struct(("location_id", LONG), ("location_query", STR), ("added_at", TS))

# The nine keys every fleet record must carry, in table order.
FLEET_RECORD_KEYS = (
    "vehicle_id", "model", "region", "city", "battery_kwh", "rated_efficiency_kwh_per_100km",
    "observed_efficiency_kwh_per_100km", "odometer_km", "operating_date",
)
FLEET_TEXT_KEYS = ("vehicle_id", "model", "region", "city")
FLEET_NUMBER_TYPES = {
    "battery_kwh": DEC_8_2,
    "rated_efficiency_kwh_per_100km": DEC_8_2,
    "observed_efficiency_kwh_per_100km": DEC_8_2,
    "odometer_km": DEC_12_2,
}

# Current-state fleet table, one row per vehicle.
FLEET_VEHICLES = _struct(
    ("vehicle_id", STR), ("model", STR), ("region", STR), ("city", STR),
    ("battery_kwh", DEC_8_2), ("rated_efficiency_kwh_per_100km", DEC_8_2),
    ("observed_efficiency_kwh_per_100km", DEC_8_2), ("odometer_km", DEC_12_2),
    ("operating_date", T.DateType()), ("payload", STR), ("loaded_at", TS),
)

# Landed fleet batches, one JSON array per file.
FLEET_FILES = _struct(("file_id", LONG), ("file_name", STR), ("arrived_at", TS), ("content", STR))

# Audit log of quality runs.
QUALITY_RESULTS = _struct(
    ("id", LONG), ("check_name", STR), ("layer_name", STR), ("table_name", STR), ("status", STR),
    ("failed_count", LONG), ("details", STR), ("checked_at", TS),
)

INPUT_SCHEMAS = {
    "weather_responses": WEATHER_RESPONSES,
    "weather_fetches": WEATHER_FETCHES,
    "locations": LOCATIONS,
    "fleet_vehicles": FLEET_VEHICLES,
    "fleet_files": FLEET_FILES,
    "quality_results": QUALITY_RESULTS,
}

# The fleet over time, one row per vehicle and operating day.
VEHICLE_HISTORY = T.StructType(
    [FLEET_VEHICLES["vehicle_id"], FLEET_VEHICLES["operating_date"]]
    + [FLEET_VEHICLES[key] for key in FLEET_RECORD_KEYS if key not in ("vehicle_id", "operating_date")]
)

# Clean and published models, in column order.
STAGE_WEATHER_COLUMNS = (
    "id", "source", "location_query", "city", "country", "state_or_region", "weather_time_local",
    "weather_date", "utc_offset_hours", "temperature_c", "weather_description", "wind_speed_kph",
    "humidity_pct", "precipitation_mm", "fetched_at", "temperature_band",
)
STAGE_FLEET_COLUMNS = (
    "vehicle_id", "model", "region", "city", "battery_kwh", "rated_efficiency_kwh_per_100km",
    "observed_efficiency_kwh_per_100km", "efficiency_delta_kwh_per_100km", "efficiency_penalty_pct",
    "estimated_range_km", "odometer_km", "operating_date", "loaded_at",
)
JOINED_WEATHER_COLUMNS = (
    "weather_time_local", "temperature_c", "temperature_band", "weather_description",
    "wind_speed_kph", "humidity_pct", "precipitation_mm",
)
JOINED_COLUMNS = STAGE_FLEET_COLUMNS[:-1] + JOINED_WEATHER_COLUMNS + ("operational_risk_label",)
FACT_COLUMNS = (
    "vehicle_id", "model", "region", "city", "operating_date", "temperature_c", "temperature_band",
    "weather_description", "wind_speed_kph", "humidity_pct", "precipitation_mm", "battery_kwh",
    "rated_efficiency_kwh_per_100km", "observed_efficiency_kwh_per_100km",
    "efficiency_delta_kwh_per_100km", "efficiency_penalty_pct", "estimated_range_km",
    "operational_risk_label",
)
SUMMARY_COLUMNS = (
    "region", "city", "operating_date", "vehicle_count", "avg_temperature_c",
    "avg_observed_efficiency_kwh_per_100km", "avg_efficiency_penalty_pct", "avg_estimated_range_km",
    "elevated_risk_vehicle_count",
)
SIGNAL_COLUMNS = (
    "region", "city", "operating_date", "avg_temperature_c", "avg_efficiency_penalty_pct",
    "avg_estimated_range_km", "elevated_risk_vehicle_count", "charging_planning_signal",
)
SIGNAL_SCHEMA = _struct(
    ("region", STR), ("city", STR), ("operating_date", T.DateType()),
    ("avg_temperature_c", T.DecimalType(38, 2)), ("avg_efficiency_penalty_pct", T.DecimalType(38, 2)),
    ("avg_estimated_range_km", T.DecimalType(38, 1)), ("elevated_risk_vehicle_count", LONG),
    ("charging_planning_signal", STR),
)

# Load reports: quarantined bodies and rejected error envelopes.
WEATHER_QUARANTINE = _struct(
    ("fetch_id", LONG), ("location_query", STR), ("body", STR), ("fetched_at", TS), ("landed_at", TS),
    ("reason", STR),
)
WEATHER_REJECTIONS = _struct(
    ("fetch_id", LONG), ("location_query", STR), ("fetched_at", TS), ("landed_at", TS),
    ("error_code", LONG), ("error_type", STR),
)
FLEET_QUARANTINE = _struct(
    ("file_id", LONG), ("file_name", STR), ("arrived_at", TS), ("bad_records", LONG),
    ("first_bad_position", LONG), ("reason", STR),
)
