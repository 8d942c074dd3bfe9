"""Plain-SQL statements of the clean models, for DuckDB over the input tables.

They state independently what ``staging`` computes and serve as its test
oracle.  Rounding half away from zero is written with integer division:
``sign(n) * sign(d) * ((2|n| + |d|) // 2|d|)``.
"""

# Typed fields of every stored weather payload.
PARSE_WEATHER_SQL = """
SELECT id, source, location_query,
  json_extract_string(payload, '$.location.name') AS city,
  json_extract_string(payload, '$.location.country') AS country,
  json_extract_string(payload, '$.location.region') AS state_or_region,
  CAST(NULLIF(json_extract_string(payload, '$.location.localtime'), '') AS TIMESTAMP) AS weather_time_local,
  CAST(NULLIF(json_extract_string(payload, '$.location.utc_offset'), '') AS DECIMAL(18,6)) AS utc_offset_hours,
  CAST(NULLIF(json_extract_string(payload, '$.current.temperature'), '') AS DECIMAL(18,6)) AS temperature_c,
  json_extract_string(payload, '$.current.weather_descriptions[0]') AS weather_description,
  CAST(NULLIF(json_extract_string(payload, '$.current.wind_speed'), '') AS DECIMAL(18,6)) AS wind_speed_kph,
  CAST(NULLIF(json_extract_string(payload, '$.current.humidity'), '') AS DECIMAL(18,6)) AS humidity_pct,
  CAST(NULLIF(json_extract_string(payload, '$.current.precip'), '') AS DECIMAL(18,6)) AS precipitation_mm,
  fetched_at
FROM weather_responses
"""

# Newest fetch per location query and exact local-time text.
LATEST_OBSERVATION_SQL = """
SELECT id, location_query, localtime_text, fetched_at FROM (
  SELECT id, location_query, json_extract_string(payload, '$.location.localtime') AS localtime_text, fetched_at,
    row_number() OVER (PARTITION BY location_query, json_extract_string(payload, '$.location.localtime')
                       ORDER BY fetched_at DESC, id DESC) AS rn
  FROM weather_responses)
WHERE rn = 1
"""

# The clean weather model, as a reusable CTE body named stage_weather.
STAGE_WEATHER_CTE = """
stage_weather AS (
  SELECT p.id, p.source, p.location_query, p.city, p.country, p.state_or_region, p.weather_time_local,
    CAST(p.weather_time_local AS DATE) AS weather_date, p.utc_offset_hours, p.temperature_c,
    p.weather_description, p.wind_speed_kph, p.humidity_pct, p.precipitation_mm, p.fetched_at,
    CASE WHEN p.temperature_c < 0 THEN 'freezing' WHEN p.temperature_c < 10 THEN 'cold'
         WHEN p.temperature_c <= 25 THEN 'mild' ELSE 'hot' END AS temperature_band
  FROM (""" + PARSE_WEATHER_SQL + """) p
  JOIN (""" + LATEST_OBSERVATION_SQL + """) l ON p.id = l.id
)"""

STAGE_WEATHER_SQL = "WITH " + STAGE_WEATHER_CTE + "\nSELECT * FROM stage_weather"

# The clean fleet model, as a reusable CTE body named stage_fleet.
STAGE_FLEET_CTE = """
fleet_units AS (
  SELECT *,
    CAST(observed_efficiency_kwh_per_100km * 100 AS BIGINT) AS o,
    CAST(rated_efficiency_kwh_per_100km * 100 AS BIGINT) AS r,
    CAST(battery_kwh * 100 AS BIGINT) AS b
  FROM fleet_vehicles
),
stage_fleet AS (
  SELECT vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
    observed_efficiency_kwh_per_100km,
    CAST(observed_efficiency_kwh_per_100km - rated_efficiency_kwh_per_100km AS DECIMAL(9,2))
      AS efficiency_delta_kwh_per_100km,
    CAST(CASE WHEN r = 0 THEN NULL
         ELSE sign((o - r) * 10000) * sign(r) * ((2 * abs((o - r) * 10000) + abs(r)) // (2 * abs(r))) END
         * 0.01 AS DECIMAL(16,2)) AS efficiency_penalty_pct,
    CAST(CASE WHEN o = 0 THEN NULL
         ELSE sign(b * 1000) * sign(o) * ((2 * abs(b * 1000) + abs(o)) // (2 * abs(o))) END
         * 0.1 AS DECIMAL(14,1)) AS estimated_range_km,
    odometer_km, operating_date, loaded_at
  FROM fleet_units
)"""

STAGE_FLEET_SQL = "WITH " + STAGE_FLEET_CTE + "\nSELECT * FROM stage_fleet"
