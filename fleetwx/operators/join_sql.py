"""Plain-SQL statements of the fleet-weather join and its reports, for DuckDB over the input tables."""

from fleetwx.operators.staging_sql import STAGE_FLEET_CTE, STAGE_WEATHER_CTE

# The joined rows with the risk label, as a reusable CTE body named joined.
JOINED_CTE = STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + """,
joined AS (
  SELECT f.vehicle_id, f.model, f.region, f.city, f.battery_kwh, f.rated_efficiency_kwh_per_100km,
    f.observed_efficiency_kwh_per_100km, f.efficiency_delta_kwh_per_100km, f.efficiency_penalty_pct,
    f.estimated_range_km, f.odometer_km, f.operating_date, w.weather_time_local, w.temperature_c,
    w.temperature_band, w.weather_description, w.wind_speed_kph, w.humidity_pct, w.precipitation_mm,
    CASE WHEN w.temperature_c < 0 THEN 'high_cold_weather_risk'
         WHEN w.temperature_c > 30 THEN 'high_heat_weather_risk'
         WHEN f.efficiency_penalty_pct >= 25 THEN 'high_efficiency_penalty'
         WHEN f.efficiency_penalty_pct >= 10 THEN 'moderate_efficiency_penalty'
         ELSE 'normal' END AS operational_risk_label
  FROM stage_fleet f
  LEFT JOIN stage_weather w ON lower(w.city) = lower(f.city) AND w.weather_date = f.operating_date
)"""

JOIN_FLEET_WEATHER_SQL = "WITH " + JOINED_CTE + "\nSELECT * FROM joined"

# Vehicles without weather on their day, and whether their city has weather on any day.
UNMATCHED_VEHICLES_SQL = "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + """
SELECT f.vehicle_id, f.region, f.city, f.operating_date,
  EXISTS (SELECT 1 FROM stage_weather w WHERE lower(w.city) = lower(f.city)) AS city_known
FROM stage_fleet f
WHERE NOT EXISTS (SELECT 1 FROM stage_weather w
                  WHERE lower(w.city) = lower(f.city) AND w.weather_date = f.operating_date)
"""

# Vehicles matched by at least two observations.
JOIN_FANOUT_VEHICLES_SQL = "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + """
SELECT f.vehicle_id, f.city, f.operating_date, count(*) AS matches,
  count(DISTINCT w.location_query) AS location_queries,
  CAST(max(w.temperature_c) - min(w.temperature_c) AS DECIMAL(18,6)) AS temperature_spread
FROM stage_fleet f
JOIN stage_weather w ON lower(w.city) = lower(f.city) AND w.weather_date = f.operating_date
GROUP BY f.vehicle_id, f.city, f.operating_date
HAVING count(*) >= 2
"""

# Vehicles without weather on their day, with the newest earlier weather of their city.
LAST_KNOWN_WEATHER_SQL = "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + """,
unmatched AS (
  SELECT * FROM stage_fleet f
  WHERE NOT EXISTS (SELECT 1 FROM stage_weather w
                    WHERE lower(w.city) = lower(f.city) AND w.weather_date = f.operating_date)),
earlier AS (
  SELECT u.vehicle_id, w.id, w.weather_time_local, w.weather_date, w.temperature_c,
    row_number() OVER (PARTITION BY u.vehicle_id ORDER BY w.weather_time_local DESC, w.fetched_at DESC, w.id DESC) AS back
  FROM unmatched u JOIN stage_weather w
    ON lower(w.city) = lower(u.city) AND w.weather_date < u.operating_date AND w.temperature_c IS NOT NULL)
SELECT u.vehicle_id, u.city, u.operating_date, e.id AS weather_id, e.weather_time_local, e.temperature_c,
  u.operating_date - e.weather_date AS age_days,
  CASE WHEN e.temperature_c < 0 THEN 'high_cold_weather_risk'
       WHEN e.temperature_c > 30 THEN 'high_heat_weather_risk'
       WHEN u.efficiency_penalty_pct >= 25 THEN 'high_efficiency_penalty'
       WHEN u.efficiency_penalty_pct >= 10 THEN 'moderate_efficiency_penalty'
       ELSE 'normal' END AS operational_risk_label
FROM unmatched u LEFT JOIN earlier e ON e.vehicle_id = u.vehicle_id AND e.back = 1
"""

# Leading or trailing Unicode white space in RE2 syntax.
_EDGE_SPACE = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$"

# Unmatched vehicles per exact city text, and how many would match after trimming or NFC normalisation.
CITY_MATCH_DIAGNOSTICS_SQL = "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + f""",
w AS (
  SELECT DISTINCT weather_date AS d,
    lower(regexp_replace(lower(city), '{_EDGE_SPACE}', '', 'g')) AS t,
    lower(nfc_normalize(lower(regexp_replace(lower(city), '{_EDGE_SPACE}', '', 'g')))) AS n
  FROM stage_weather WHERE city IS NOT NULL AND weather_date IS NOT NULL),
u AS (
  SELECT f.city, f.operating_date AS d,
    lower(regexp_replace(f.city, '{_EDGE_SPACE}', '', 'g')) AS t,
    lower(nfc_normalize(lower(regexp_replace(f.city, '{_EDGE_SPACE}', '', 'g')))) AS n
  FROM stage_fleet f
  WHERE NOT EXISTS (SELECT 1 FROM stage_weather s
                    WHERE lower(s.city) = lower(f.city) AND s.weather_date = f.operating_date))
SELECT city, count(*) AS vehicles,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.t = u.t AND w.d = u.d)) AS match_after_trim,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM w WHERE w.n = u.n AND w.d = u.d)) AS match_after_normalising
FROM u GROUP BY city
"""
