"""Plain-SQL statements of the quality checks and reports, for DuckDB over the input tables."""

from fleetwx.operators.staging_sql import STAGE_FLEET_CTE, STAGE_WEATHER_CTE

_TEMPERATURE = "CAST(NULLIF(json_extract_string(payload, '$.current.temperature'), '') AS DECIMAL(38,6))"


def _one_check(predicate: str, table: str) -> str:
    return f"""
SELECT CAST(count(*) FILTER (WHERE {predicate}) AS BIGINT) AS failed_count,
  CASE WHEN count(*) FILTER (WHERE {predicate}) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM {table}
"""


_NO_LOCATION = "NOT json_exists(payload, '$.location')"
_OUT_OF_RANGE = f"{_TEMPERATURE} NOT BETWEEN -60 AND 60"
_NOT_POSITIVE = "observed_efficiency_kwh_per_100km <= 0"
_CITY_BLANK = "coalesce(trim(city, ' '), '') = ''"

# Stored payloads without a top-level location key.
CHECK_WEATHER_LOCATION_SQL = _one_check(_NO_LOCATION, "weather_responses")
# Stored payloads with a temperature outside -60..60.
CHECK_WEATHER_TEMPERATURE_SQL = _one_check(_OUT_OF_RANGE, "weather_responses")
# Fleet rows with zero or negative observed efficiency.
CHECK_FLEET_EFFICIENCY_SQL = _one_check(_NOT_POSITIVE, "fleet_vehicles")
# Fleet rows with a null or space-only city.
CHECK_FLEET_CITY_SQL = _one_check(_CITY_BLANK, "fleet_vehicles")

# All four checks, one row each (details are free text and left out of the comparison).
RUN_CHECKS_SQL = f"""
WITH w AS (
  SELECT CAST(count(*) FILTER (WHERE {_NO_LOCATION}) AS BIGINT) AS loc,
         CAST(count(*) FILTER (WHERE {_OUT_OF_RANGE}) AS BIGINT) AS temp FROM weather_responses),
f AS (
  SELECT CAST(count(*) FILTER (WHERE {_NOT_POSITIVE}) AS BIGINT) AS eff,
         CAST(count(*) FILTER (WHERE {_CITY_BLANK}) AS BIGINT) AS city FROM fleet_vehicles),
c AS (
  SELECT 'weather_payload_has_location' AS check_name, 'weather_api_responses' AS table_name, loc AS failed_count FROM w
  UNION ALL SELECT 'weather_temperature_in_reasonable_range', 'weather_api_responses', temp FROM w
  UNION ALL SELECT 'ev_efficiency_positive', 'ev_fleet_records', eff FROM f
  UNION ALL SELECT 'ev_city_present', 'ev_fleet_records', city FROM f)
SELECT check_name, 'raw' AS layer_name, table_name,
  CASE WHEN failed_count = 0 THEN 'pass' ELSE 'fail' END AS status, failed_count
FROM c
"""

# Stored weather rows failing the location or temperature check.
FAILING_WEATHER_ROWS_SQL = f"""
SELECT id, 'weather_payload_has_location' AS check_name, location_query, fetched_at,
  json_extract_string(payload, '$.current.temperature') AS temperature_text
FROM weather_responses WHERE {_NO_LOCATION}
UNION ALL
SELECT id, 'weather_temperature_in_reasonable_range', location_query, fetched_at,
  json_extract_string(payload, '$.current.temperature')
FROM weather_responses WHERE {_OUT_OF_RANGE}
"""

_STAGE_WEATHER_COLUMNS = (
    "id", "source", "location_query", "city", "country", "state_or_region", "weather_time_local",
    "weather_date", "utc_offset_hours", "temperature_c", "weather_description", "wind_speed_kph",
    "humidity_pct", "precipitation_mm", "fetched_at", "temperature_band",
)
_STAGE_FLEET_COLUMNS = (
    "vehicle_id", "model", "region", "city", "battery_kwh", "rated_efficiency_kwh_per_100km",
    "observed_efficiency_kwh_per_100km", "efficiency_delta_kwh_per_100km", "efficiency_penalty_pct",
    "estimated_range_km", "odometer_km", "operating_date", "loaded_at",
)


def _null_rows(relation: str, columns: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{relation}' AS relation, '{c}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows "
        f"FROM {relation}"
        for c in columns
    )


# Null counts of every column of the two clean models.
NOT_NULL_VIOLATIONS_SQL = (
    "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + "\n"
    + _null_rows("stage_weather", _STAGE_WEATHER_COLUMNS) + "\nUNION ALL\n"
    + _null_rows("stage_fleet", _STAGE_FLEET_COLUMNS)
)

# Age of the newest weather fetch and fleet load at 2026-07-22 00:00:00 UTC.
SOURCE_FRESHNESS_SQL = """
WITH w AS (SELECT max(fetched_at) AS newest FROM weather_responses),
f AS (SELECT max(loaded_at) AS newest FROM fleet_vehicles),
a AS (
  SELECT 'weather_api_responses' AS table_name, newest,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-22 00:00:00+00') - epoch_us(newest)) / 1000000.0) AS BIGINT) AS age_seconds
  FROM w
  UNION ALL
  SELECT 'ev_fleet_records', newest,
    CAST(trunc((epoch_us(TIMESTAMPTZ '2026-07-22 00:00:00+00') - epoch_us(newest)) / 1000000.0) AS BIGINT)
  FROM f)
SELECT table_name, newest, age_seconds,
  CASE WHEN table_name <> 'weather_api_responses' THEN NULL
       WHEN age_seconds IS NULL THEN 'error'
       WHEN age_seconds <= 129600 THEN 'pass'
       WHEN age_seconds <= 259200 THEN 'warn'
       ELSE 'error' END AS status
FROM a
"""

# Latest result and failure streak per check in the audit log.
QUALITY_STATUS_LATEST_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY checked_at DESC, id DESC) AS back
  FROM quality_results),
first_pass AS (
  SELECT check_name, min(back) FILTER (WHERE status = 'pass') AS pass_back, count(*) AS runs,
    count(*) FILTER (WHERE status = 'fail') AS failed_runs
  FROM ordered GROUP BY check_name)
SELECT o.check_name, o.status AS latest_status, o.failed_count AS latest_failed_count,
  o.checked_at AS latest_checked_at,
  CAST(CASE WHEN p.pass_back IS NULL THEN p.runs ELSE p.pass_back - 1 END AS BIGINT) AS fail_streak,
  CAST(p.runs AS BIGINT) AS runs, CAST(p.failed_runs AS BIGINT) AS failed_runs
FROM ordered o JOIN first_pass p USING (check_name)
WHERE o.back = 1
"""
