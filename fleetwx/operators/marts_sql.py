"""Plain-SQL statements of the fact, the marts and their reports, for DuckDB over the input tables.

Means are exact: sums of whole smallest units divided by counts with integer
division, rounded half away from zero.
"""

from fleetwx.operators.join_sql import JOINED_CTE
from fleetwx.operators.staging_sql import STAGE_FLEET_CTE, STAGE_WEATHER_CTE

_FACT_COLUMNS = """vehicle_id, model, region, city, operating_date, temperature_c, temperature_band,
  weather_description, wind_speed_kph, humidity_pct, precipitation_mm, battery_kwh,
  rated_efficiency_kwh_per_100km, observed_efficiency_kwh_per_100km, efficiency_delta_kwh_per_100km,
  efficiency_penalty_pct, estimated_range_km, operational_risk_label"""

# The eighteen-column vehicle fact, one row per joined row.
VEHICLE_FACT_SQL = "WITH " + JOINED_CTE + "\nSELECT " + _FACT_COLUMNS + " FROM joined"


def rounded_mean(units: str, count: str, scale: str, cast: str) -> str:
    return (
        f"CAST(CASE WHEN {count} = 0 THEN NULL ELSE sign({units}) * ((2 * abs({units}) + {count}) // (2 * {count})) "
        f"END * {scale} AS {cast})"
    )


_SUMMARY_BODY = """
summary AS (
  SELECT region, city, operating_date, count(DISTINCT vehicle_id) AS vehicle_count,
    """ + rounded_mean("sum(CAST(temperature_c * 1000000 AS BIGINT))", "(count(temperature_c) * 10000)", "0.01", "DECIMAL(38,2)") + """ AS avg_temperature_c,
    """ + rounded_mean("sum(CAST(observed_efficiency_kwh_per_100km * 100 AS BIGINT))", "count(observed_efficiency_kwh_per_100km)", "0.01", "DECIMAL(38,2)") + """ AS avg_observed_efficiency_kwh_per_100km,
    """ + rounded_mean("sum(CAST(efficiency_penalty_pct * 100 AS BIGINT))", "count(efficiency_penalty_pct)", "0.01", "DECIMAL(38,2)") + """ AS avg_efficiency_penalty_pct,
    """ + rounded_mean("sum(CAST(estimated_range_km * 10 AS BIGINT))", "count(estimated_range_km)", "0.1", "DECIMAL(38,1)") + """ AS avg_estimated_range_km,
    CAST(count(*) FILTER (WHERE operational_risk_label <> 'normal') AS BIGINT) AS elevated_risk_vehicle_count
  FROM joined
  GROUP BY region, city, operating_date
)"""

# Regional summary per region, city and operating day.
REGION_SUMMARY_SQL = "WITH " + JOINED_CTE + "," + _SUMMARY_BODY + "\nSELECT * FROM summary"

# Charging-capacity signal per region, city and operating day.
CHARGING_SIGNALS_SQL = "WITH " + JOINED_CTE + "," + _SUMMARY_BODY + """
SELECT region, city, operating_date, avg_temperature_c, avg_efficiency_penalty_pct, avg_estimated_range_km,
  elevated_risk_vehicle_count,
  CASE WHEN avg_efficiency_penalty_pct >= 25 OR avg_estimated_range_km < 260 THEN 'prioritize_charging_capacity'
       WHEN avg_efficiency_penalty_pct >= 10 THEN 'monitor_capacity'
       ELSE 'normal_capacity' END AS charging_planning_signal
FROM summary
"""

# Fact rows and distinct vehicles per region and risk label.
RISK_LABEL_COUNTS_SQL = "WITH " + JOINED_CTE + """
SELECT region, operational_risk_label, count(*) AS fact_rows, count(DISTINCT vehicle_id) AS vehicles
FROM joined GROUP BY region, operational_risk_label
"""

# Mean penalty and range per model and temperature band.
PENALTY_BY_TEMPERATURE_BAND_SQL = "WITH " + JOINED_CTE + """
SELECT model, temperature_band, count(*) AS fact_rows,
  """ + rounded_mean("sum(CAST(efficiency_penalty_pct * 100 AS BIGINT))", "count(efficiency_penalty_pct)", "0.01", "DECIMAL(38,2)") + """ AS avg_efficiency_penalty_pct,
  """ + rounded_mean("sum(CAST(estimated_range_km * 10 AS BIGINT))", "count(estimated_range_km)", "0.1", "DECIMAL(38,1)") + """ AS avg_estimated_range_km
FROM joined GROUP BY model, temperature_band
"""

# Clean observations per join city key and local day.
CITY_DAY_WEATHER_COVERAGE_SQL = "WITH " + STAGE_WEATHER_CTE + """
SELECT lower(city) AS city_key, weather_date, count(*) AS observations,
  count(DISTINCT location_query) AS location_queries,
  min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c
FROM stage_weather WHERE city IS NOT NULL AND weather_date IS NOT NULL
GROUP BY lower(city), weather_date
"""

# Exact mean efficiency metrics per vehicle model and business region.
MODEL_REGION_EFFICIENCY_SQL = "WITH " + STAGE_FLEET_CTE + """
SELECT model, region, count(*) AS vehicles,
  """ + rounded_mean("sum(CAST(observed_efficiency_kwh_per_100km * 100 AS BIGINT))", "count(observed_efficiency_kwh_per_100km)", "0.01", "DECIMAL(38,2)") + """ AS avg_observed_efficiency_kwh_per_100km,
  """ + rounded_mean("sum(CAST(efficiency_penalty_pct * 100 AS BIGINT))", "count(efficiency_penalty_pct)", "0.01", "DECIMAL(38,2)") + """ AS avg_efficiency_penalty_pct,
  """ + rounded_mean("sum(CAST(estimated_range_km * 10 AS BIGINT))", "count(estimated_range_km)", "0.1", "DECIMAL(38,1)") + """ AS avg_estimated_range_km,
  CAST(count(*) FILTER (WHERE efficiency_penalty_pct >= 25) AS BIGINT) AS high_penalty_vehicles
FROM stage_fleet GROUP BY model, region
"""
