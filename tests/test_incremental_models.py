"""The daily build folds only newly stored payloads into the clean weather model."""

import os
from datetime import timedelta

from fleetwx import schemas
from fleetwx.operators import staging
from fleetwx.plans import pipeline
from fleetwx.sources.warehouse import Warehouse
from tests.builders import T0, fetches_df, fleet_df, payload, vehicle


def _full(wh):
    store = wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE).drop("payload_hash")
    return sorted(map(tuple, staging.stage_weather(store).collect()))


def test_clean_weather_is_refreshed_incrementally(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.create_layers()
    wh.replace("raw", "ev_fleet_records", fleet_df(spark, [vehicle("v1", "Marlow")]))
    hour = timedelta(hours=1)
    first = fetches_df(spark, [
        (1, "Marlow", payload("Marlow", localtime="2026-07-26 10:00", temperature=20), T0, T0),
        (2, "Detroit", payload("Detroit", localtime="2026-07-26 10:00", temperature=1), T0, T0),
    ])
    pipeline.ingest_weather_batch(wh, first)
    models = pipeline.build_models(wh)
    assert sorted(map(tuple, models.stage_weather.collect())) == _full(wh)

    # A correction of an existing observation, a new one, and a replay.
    second = fetches_df(spark, [
        (3, "Marlow", payload("Marlow", localtime="2026-07-26 10:00", temperature=22), T0 + hour, T0 + hour),
        (4, "Marlow", payload("Marlow", localtime="2026-07-26 11:00", temperature=23), T0 + hour, T0 + hour),
        (5, "Detroit", payload("Detroit", localtime="2026-07-26 10:00", temperature=1), T0 + hour, T0 + hour),
    ])
    pipeline.ingest_weather_batch(wh, second)
    models = pipeline.build_models(wh)
    got = sorted(map(tuple, models.stage_weather.collect()))
    assert got == _full(wh) and len(got) == 3
    temps = {(r.location_query, r.weather_time_local.hour): r.temperature_c for r in models.stage_weather.collect()}
    assert temps[("Marlow", 10)] == 22

    # Nothing new: the model is unchanged and no new version is written.
    versions = wh.versions("clean", "stg_weather_data")
    again = pipeline.build_models(wh)
    assert sorted(map(tuple, again.stage_weather.collect())) == got
    assert wh.versions("clean", "stg_weather_data") == versions
    assert {r.vehicle_id for r in again.fact.collect()} == {"v1"}
