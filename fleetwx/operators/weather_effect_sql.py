"""Plain-SQL statement of the charging signals for freezing days, for DuckDB over the input tables."""

from fleetwx.operators.marts_sql import rounded_mean
from fleetwx.operators.staging_sql import STAGE_FLEET_CTE, STAGE_WEATHER_CTE


def _signal(penalty: str, km: str) -> str:
    return (f"CASE WHEN {penalty} >= 25 OR {km} < 260 THEN 'prioritize_charging_capacity' "
            f"WHEN {penalty} >= 10 THEN 'monitor_capacity' ELSE 'normal_capacity' END")


# Signals per region and city as they are, and with every vehicle's penalty moved to its model's freezing level.
FREEZING_WEATHER_SIGNALS_SQL = "WITH " + STAGE_WEATHER_CTE + "," + STAGE_FLEET_CTE + """,
warmth AS (
  SELECT lower(city) AS city, weather_date, sum(temperature_c) AS total FROM stage_weather
  WHERE temperature_c BETWEEN -60 AND 60 GROUP BY 1, 2),
readings AS (
  SELECT lower(city) AS city, weather_date, count(*) AS n FROM stage_weather WHERE temperature_c BETWEEN -60 AND 60 GROUP BY 1, 2),
vehicles AS (
  SELECT f.*, CAST(f.efficiency_penalty_pct * 100 AS BIGINT) AS penalty,
    CASE WHEN w.total IS NULL THEN 'none' WHEN w.total < 0 THEN 'freezing' WHEN w.total < 10 * n.n THEN 'cold'
         WHEN w.total <= 25 * n.n THEN 'mild' ELSE 'hot' END AS band
  FROM stage_fleet f
  LEFT JOIN warmth w ON w.city = lower(f.city) AND w.weather_date = f.operating_date
  LEFT JOIN readings n ON n.city = lower(f.city) AND n.weather_date = f.operating_date
  WHERE f.observed_efficiency_kwh_per_100km > 0 AND f.efficiency_penalty_pct IS NOT NULL),
usual AS (
  SELECT model, band, CAST(100 * """ + rounded_mean("sum(penalty)", "count(penalty)", "0.01", "DECIMAL(18,2)") + """ AS BIGINT) AS m
  FROM vehicles GROUP BY 1, 2),
frozen AS (
  SELECT v.*, v.penalty + c.m - u.m AS cold FROM vehicles v
  JOIN usual u ON u.model = v.model AND u.band = v.band JOIN usual c ON c.model = v.model AND c.band = 'freezing'),
ranged AS (
  SELECT *, CASE WHEN used > 0 THEN (2 * b + used) // (2 * used) END AS km
  FROM (SELECT *, CAST(battery_kwh * 100 AS HUGEINT) * 10000000 AS b, CAST(rated_efficiency_kwh_per_100km * 100 AS HUGEINT) * (10000 + cold) AS used FROM frozen)),
cities AS (
  SELECT region, city, count(*) AS vehicle_count,
    """ + rounded_mean("sum(penalty)", "count(penalty)", "0.01", "DECIMAL(38,2)") + """ AS current_penalty_pct,
    """ + rounded_mean("sum(cold)", "count(cold)", "0.01", "DECIMAL(38,2)") + """ AS freezing_penalty_pct,
    """ + rounded_mean("sum(CAST(estimated_range_km * 10 AS BIGINT))", "count(estimated_range_km)", "0.1", "DECIMAL(38,1)") + """ AS current_range_km,
    """ + rounded_mean("sum(km)", "count(km)", "0.1", "DECIMAL(38,1)") + """ AS freezing_range_km
  FROM ranged GROUP BY region, city)
SELECT *, """ + _signal("current_penalty_pct", "current_range_km") + " AS current_signal, " + _signal("freezing_penalty_pct", "freezing_range_km") + """ AS freezing_signal
FROM cities
"""
