"""Plain-SQL statements of the fleet-file rules, for DuckDB over the input tables.

The raw JSON text of each record is formatted differently by each engine and
is left out; every typed column and the validity flag are compared.
"""

# Typed records of every landed file, one row per array element.
FLEET_RECORDS_CTE = """
arrays AS (
  SELECT file_id, file_name, arrived_at, content FROM fleet_files
  WHERE coalesce(try(json_type(content)) = 'ARRAY', false)),
elements AS (
  SELECT file_id, file_name, arrived_at, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS position, content FROM arrays),
records AS (
  SELECT file_id, file_name, arrived_at, CAST(position AS BIGINT) AS position,
    json_extract(content, '$[' || position || ']') AS rec FROM elements),
typed AS (
  SELECT file_id, file_name, arrived_at, position,
    json_type(rec) = 'OBJECT' AS is_object,
    json_extract_string(rec, '$.vehicle_id') AS vehicle_id,
    json_extract_string(rec, '$.model') AS model,
    json_extract_string(rec, '$.region') AS region,
    json_extract_string(rec, '$.city') AS city,
    TRY_CAST(json_extract_string(rec, '$.battery_kwh') AS DECIMAL(8,2)) AS battery_kwh,
    TRY_CAST(json_extract_string(rec, '$.rated_efficiency_kwh_per_100km') AS DECIMAL(8,2)) AS rated_efficiency_kwh_per_100km,
    TRY_CAST(json_extract_string(rec, '$.observed_efficiency_kwh_per_100km') AS DECIMAL(8,2)) AS observed_efficiency_kwh_per_100km,
    TRY_CAST(json_extract_string(rec, '$.odometer_km') AS DECIMAL(12,2)) AS odometer_km,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.operating_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(json_extract_string(rec, '$.operating_date') AS DATE) END AS operating_date
  FROM records),
checked AS (
  SELECT *, coalesce(is_object AND vehicle_id IS NOT NULL AND model IS NOT NULL AND region IS NOT NULL
    AND city IS NOT NULL AND battery_kwh IS NOT NULL AND rated_efficiency_kwh_per_100km IS NOT NULL
    AND observed_efficiency_kwh_per_100km IS NOT NULL AND odometer_km IS NOT NULL
    AND operating_date IS NOT NULL, false) AS valid
  FROM typed)"""

READ_FLEET_JSON_SQL = "WITH " + FLEET_RECORDS_CTE + """
SELECT file_id, position, vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
  observed_efficiency_kwh_per_100km, odometer_km, operating_date, valid
FROM checked
"""

# Files to reject whole.
FLEET_BATCH_REJECTIONS_SQL = "WITH " + FLEET_RECORDS_CTE + """
SELECT file_id, file_name, CAST(0 AS BIGINT) AS bad_records, CAST(NULL AS BIGINT) AS first_bad_position
FROM fleet_files WHERE NOT coalesce(try(json_type(content)) = 'ARRAY', false)
UNION ALL
SELECT file_id, file_name, CAST(count(*) AS BIGINT), min(position)
FROM checked WHERE NOT valid GROUP BY file_id, file_name
"""

# Records of accepted files, and each vehicle's last one in arrival order.
ACCEPTED_LAST_CTE = FLEET_RECORDS_CTE + """,
accepted AS (
  SELECT * FROM checked WHERE file_id NOT IN (SELECT file_id FROM checked WHERE NOT valid)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY arrived_at DESC, file_name DESC, file_id DESC,
                                                          position DESC) AS back,
    count(*) OVER (PARTITION BY vehicle_id) AS records
  FROM accepted)"""

# Inserted versus updated vehicles of one fleet run.
FLEET_UPSERT_DIFF_SQL = "WITH " + ACCEPTED_LAST_CTE + """
SELECT r.vehicle_id, CASE WHEN v.vehicle_id IS NULL THEN 'insert' ELSE 'update' END AS action,
  CAST(r.records AS BIGINT) AS records, v.operating_date AS old_operating_date,
  r.operating_date AS new_operating_date,
  coalesce(r.operating_date < v.operating_date, false) AS moved_back
FROM ranked r LEFT JOIN fleet_vehicles v ON v.vehicle_id = r.vehicle_id
WHERE r.back = 1
"""

# The fleet table after the run, without payload text and load time.
INGEST_FLEET_FILES_SQL = "WITH " + ACCEPTED_LAST_CTE + """
SELECT vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
  observed_efficiency_kwh_per_100km, odometer_km, operating_date
FROM ranked WHERE back = 1
UNION ALL
SELECT vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
  observed_efficiency_kwh_per_100km, odometer_km, operating_date
FROM fleet_vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM ranked)
"""

# The fleet table after the valid records of all files, with the record behind each vehicle.
RECOVER_REJECTED_FILES_SQL = "WITH " + FLEET_RECORDS_CTE + """,
last_valid AS (
  SELECT *, file_id IN (SELECT file_id FROM checked WHERE NOT valid) AS recovered FROM checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY arrived_at DESC, file_name DESC, file_id DESC, position DESC) = 1)
SELECT vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
  observed_efficiency_kwh_per_100km, odometer_km, operating_date, file_id, position, recovered
FROM last_valid
UNION ALL
SELECT vehicle_id, model, region, city, battery_kwh, rated_efficiency_kwh_per_100km,
  observed_efficiency_kwh_per_100km, odometer_km, operating_date, NULL, NULL, false
FROM fleet_vehicles WHERE vehicle_id NOT IN (SELECT vehicle_id FROM last_valid)
"""
