"""Small hand-built inputs for edge-case tests (all values are made up)."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal

from fleetwx import schemas

T0 = datetime(2026, 7, 26, 12, 0, tzinfo=timezone.utc)


def payload(city="Marlow", localtime="2026-07-26 09:15:00", temperature=21, description="Haze", wind=7,
            humidity=58, precip=1, utc_offset="2.0", country="Testland", region="Central", **extra) -> str:
    body = {
        "location": {"name": city, "country": country, "region": region, "localtime": localtime,
                     "utc_offset": utc_offset},
        "current": {"temperature": temperature, "weather_descriptions": [description] if description is not None else [],
                    "wind_speed": wind, "humidity": humidity, "precip": precip},
    }
    body.update(extra)
    return json.dumps(body)


def weather_df(spark, rows):
    """rows: (id, location_query, payload, fetched_at) tuples."""
    data = [(i, "weather_api", q, p, t) for i, q, p, t in rows]
    return spark.createDataFrame(data, schemas.WEATHER_RESPONSES)


def vehicle(vehicle_id, city="Marlow", rated="20.00", observed="20.00", battery="60.00", region="South",
            model="Van", operating_date=date(2026, 7, 26), odometer="1000.00"):
    return (vehicle_id, model, region, city, Decimal(battery), Decimal(rated), Decimal(observed), Decimal(odometer),
            operating_date, json.dumps({"vehicle_id": vehicle_id}), T0)


def fleet_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FLEET_VEHICLES)


def fetches_df(spark, rows):
    """rows: (fetch_id, location_query, body, fetched_at, landed_at) tuples."""
    return spark.createDataFrame(rows, schemas.WEATHER_FETCHES)


def files_df(spark, rows):
    """rows: (file_id, file_name, arrived_at, content) tuples."""
    return spark.createDataFrame(rows, schemas.FLEET_FILES)


def record(vehicle_id, **overrides) -> dict:
    rec = {"vehicle_id": vehicle_id, "model": "Van", "region": "South", "city": "Marlow", "battery_kwh": 60.0,
           "rated_efficiency_kwh_per_100km": 20.0, "observed_efficiency_kwh_per_100km": 22.0,
           "odometer_km": 1000.0, "operating_date": "2026-07-26"}
    rec.update(overrides)
    return {k: v for k, v in rec.items() if v is not _DROP}


_DROP = object()
DROP = _DROP
