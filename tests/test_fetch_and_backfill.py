"""The parallel fetch with an injected transport, and the day-by-day backfill."""

import json
import os
from datetime import datetime

from fleetwx import schemas
from fleetwx.sources import http, landing
from tests.builders import  fleet_df, payload, vehicle


def test_fetch_once_per_clean_query(spark):
    # Made-up locations, including blanks, padding and a repeated query.
    locations = spark.createDataFrame(
        [(1, " Marlow ", datetime(2026, 1, 1)), (2, "Marlow", datetime(2026, 1, 2)), (3, "\t", datetime(2026, 1, 3)),
         (4, "Detroit", datetime(2026, 1, 4)), (5, "broken", datetime(2026, 1, 5)), (6, "austin", datetime(2026, 1, 6))],
        schemas.LOCATIONS,
    )
    bodies = {"Marlow": payload("Marlow"), "Detroit": payload("Detroit"), "austin": payload("austin")}

    def transport(query):
        if query not in bodies:
            raise OSError("connection refused")
        return bodies[query]

    fetched = {r.location_query: r for r in http.fetch_weather(locations, transport, tasks=3).collect()}
    assert set(fetched) == {"Marlow", "Detroit", "broken", "austin"}
    assert fetched["Detroit"].body == bodies["Detroit"] and fetched["Marlow"].fetched_at is not None
    failed = json.loads(fetched["broken"].body)
    assert failed["success"] is False and "broken" not in fetched["broken"].body
    counts = {r.location_query: r.location_count for r in landing.clean_locations(locations).collect()}
    assert counts == {"Marlow": 2, "Detroit": 1, "broken": 1, "austin": 1}
