"""Plain-SQL statements of the landing rules, for DuckDB over the input tables."""

# Leading or trailing Unicode white space in RE2 syntax.
_EDGE_SPACE = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$"

# Distinct trimmed location queries.
CLEAN_LOCATIONS_SQL = f"""
SELECT location_query, count(*) AS location_count, min(added_at) AS first_added_at
FROM (SELECT regexp_replace(location_query, '{_EDGE_SPACE}', '', 'g') AS location_query, added_at FROM locations)
WHERE location_query <> ''
GROUP BY location_query
"""

# Stored payloads and newest fetch per configured location query.
LOCATION_FETCH_STATUS_SQL = f"""
WITH q AS (
  SELECT DISTINCT regexp_replace(location_query, '{_EDGE_SPACE}', '', 'g') AS location_query FROM locations),
s AS (SELECT location_query, count(*) AS n, max(fetched_at) AS last_fetched_at FROM weather_responses GROUP BY 1)
SELECT q.location_query, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_payloads, s.last_fetched_at
FROM q LEFT JOIN s USING (location_query)
WHERE q.location_query <> ''
"""

_CLASSIFIED = """
f AS (SELECT DISTINCT * FROM weather_fetches),
c AS (
  SELECT fetch_id, location_query, fetched_at, body,
    coalesce(try(json_type(body)) = 'OBJECT', false) AS parsed
  FROM f),
r AS (
  SELECT *,
    coalesce(parsed AND try(json_type(json_extract(body, '$.success'))) = 'BOOLEAN'
             AND try(json_extract_string(body, '$.success')) = 'false', false) AS rejected
  FROM c)"""

# Parsed and rejected flags of every distinct landed response.
REJECT_ERROR_PAYLOADS_SQL = "WITH " + _CLASSIFIED + """
SELECT fetch_id, location_query, fetched_at, parsed, rejected,
  CASE WHEN rejected AND try(json_type(json_extract(body, '$.error.code'))) IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(body, '$.error.code') AS BIGINT) END AS error_code
FROM r
"""

# Error envelopes per location query and error type.
REJECTED_PAYLOAD_SUMMARY_SQL = "WITH " + _CLASSIFIED + """
SELECT location_query, json_extract_string(body, '$.error.type') AS error_type, count(*) AS rejections,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r WHERE rejected
GROUP BY 1, 2
"""

# Weather fetches per configured location and day against a daily schedule.
LOCATION_POLLING_GAPS_SQL = "WITH " + _CLASSIFIED + """,
polls AS (
  SELECT location_query, CAST(fetched_at AS DATE) AS d, true AS usable FROM weather_responses WHERE source = 'weather_api'
  UNION ALL SELECT location_query, CAST(fetched_at AS DATE), parsed AND NOT rejected FROM r),
q AS (""" + CLEAN_LOCATIONS_SQL + """),
due AS (
  SELECT location_query, CAST(unnest(generate_series(
      greatest(CAST(first_added_at AS DATE), (SELECT min(d) FROM polls)), (SELECT max(d) FROM polls), INTERVAL 1 DAY)) AS DATE) AS poll_date
  FROM q),
counted AS (
  SELECT u.location_query, u.poll_date, count(p.d) AS fetches, count(*) FILTER (WHERE p.usable) AS usable_fetches
  FROM due u LEFT JOIN polls p ON p.location_query = u.location_query AND p.d = u.poll_date GROUP BY 1, 2),
islands AS (
  SELECT *, usable_fetches = 0 AS missing, count(*) FILTER (WHERE usable_fetches > 0) OVER (PARTITION BY location_query ORDER BY poll_date) AS island
  FROM counted)
SELECT location_query, poll_date, fetches, usable_fetches, missing,
  CAST(CASE WHEN missing THEN count(*) FILTER (WHERE missing) OVER (PARTITION BY location_query, island ORDER BY poll_date) ELSE 0 END AS BIGINT) AS gap_days
FROM islands
"""
