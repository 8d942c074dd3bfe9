"""Plain-SQL statements of the fleet's history and its reports, for DuckDB over the input tables."""

from fleetwx.operators.marts_sql import rounded_mean
from fleetwx.operators.staging_sql import STAGE_WEATHER_CTE
from fleetwx.sources.fleet_json_sql import FLEET_RECORDS_CTE

_VALUES = """vehicle_id, operating_date, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
    observed_efficiency_kwh_per_100km, odometer_km"""

# The last record of each vehicle and operating day, from the snapshot and then the accepted files.
HISTORY_CTE = FLEET_RECORDS_CTE + f""",
arrivals AS (
  SELECT {_VALUES}, NULL AS arrived_at, NULL AS file_name, NULL AS file_id, NULL AS position, 0 AS turn FROM fleet_vehicles
  UNION ALL
  SELECT {_VALUES}, arrived_at, file_name, file_id, position, 1 FROM checked
  WHERE file_id NOT IN (SELECT file_id FROM checked WHERE NOT valid)),
history AS (
  SELECT {_VALUES} FROM arrivals
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, operating_date
                             ORDER BY turn DESC, arrived_at DESC, file_name DESC, file_id DESC, position DESC) = 1),
measured AS (
  SELECT *, CASE WHEN r <> 0 THEN sign(o - r) * sign(r) * ((20000 * abs(o - r) + abs(r)) // (2 * abs(r))) END AS penalty,
    CASE WHEN o <> 0 THEN sign(b) * sign(o) * ((2000 * abs(b) + abs(o)) // (2 * abs(o))) END AS km
  FROM (SELECT *, CAST(observed_efficiency_kwh_per_100km * 100 AS BIGINT) AS o, CAST(rated_efficiency_kwh_per_100km * 100 AS BIGINT) AS r,
          CAST(battery_kwh * 100 AS BIGINT) AS b FROM history))"""

VEHICLE_HISTORY_SQL = "WITH " + HISTORY_CTE + f"\nSELECT {_VALUES} FROM history"

# Change of penalty and temperature from one operating day of a vehicle to the next.
EFFICIENCY_CHANGES_SQL = "WITH " + STAGE_WEATHER_CTE + "," + HISTORY_CTE + """,
temperatures AS (
  SELECT lower(city) AS city, weather_date,
    """ + rounded_mean("sum(CAST(temperature_c * 1000000 AS BIGINT))", "(count(temperature_c) * 10000)", "0.01", "DECIMAL(38,2)") + """ AS t
  FROM stage_weather GROUP BY 1, 2),
days AS (
  SELECT m.vehicle_id, m.operating_date, m.penalty, t.t FROM measured m
  LEFT JOIN temperatures t ON t.city = lower(m.city) AND t.weather_date = m.operating_date)
SELECT vehicle_id, operating_date, lag(operating_date) OVER v AS previous_date,
  CAST(penalty * 0.01 AS DECIMAL(16,2)) AS efficiency_penalty_pct,
  CAST((penalty - lag(penalty) OVER v) * 0.01 AS DECIMAL(17,2)) AS penalty_change_pct, t - lag(t) OVER v AS temperature_change_c
FROM days
WINDOW v AS (PARTITION BY vehicle_id ORDER BY operating_date)
QUALIFY lag(operating_date) OVER v IS NOT NULL
"""

# Runs of reported days with the same charging signal.
CHARGING_SIGNAL_PERIODS_SQL = "WITH " + HISTORY_CTE + """,
means AS (
  SELECT region, city, operating_date,
    """ + rounded_mean("sum(penalty)", "count(penalty)", "0.01", "DECIMAL(38,2)") + """ AS p,
    """ + rounded_mean("sum(km)", "count(km)", "0.1", "DECIMAL(38,1)") + """ AS k
  FROM measured GROUP BY 1, 2, 3),
signals AS (
  SELECT *, CASE WHEN p >= 25 OR k < 260 THEN 'prioritize_charging_capacity' WHEN p >= 10 THEN 'monitor_capacity'
                 ELSE 'normal_capacity' END AS s FROM means),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY region, city ORDER BY operating_date)
    - row_number() OVER (PARTITION BY region, city, s ORDER BY operating_date) AS run FROM signals)
SELECT r.region, r.city, min(r.operating_date) AS first_date, max(r.operating_date) AS last_date, r.s AS charging_planning_signal,
  count(DISTINCT r.operating_date) AS reported_days, count(DISTINCT m.vehicle_id) AS vehicle_count
FROM runs r JOIN measured m ON m.region = r.region AND m.city = r.city AND m.operating_date = r.operating_date
GROUP BY r.region, r.city, r.s, r.run
"""
