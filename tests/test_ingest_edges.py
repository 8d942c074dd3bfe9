"""Loads on hand-built batches: envelopes, replays, first and last arrival, atomic files, the gate."""

import json
import os
from datetime import timedelta
from decimal import Decimal

import pytest

from fleetwx import schemas
from fleetwx.operators import ingest
from fleetwx.plans import pipeline
from fleetwx.sources import landing
from fleetwx.sources.warehouse import Warehouse
from tests.builders import T0, fetches_df, files_df, fleet_df, payload, record, vehicle, weather_df

D = Decimal


def test_only_boolean_false_is_rejected(spark):
    bodies = [
        json.dumps({"success": False, "error": {"code": 4290, "type": "allowance_spent"}}),
        json.dumps({"success": "false"}), json.dumps({"success": 0}), json.dumps({"success": None}),
        json.dumps({"a": 1}), '{"truncated": ', "[1, 2]",
    ]
    rows = [(i, "q", b, T0, T0) for i, b in enumerate(bodies)] + [(0, "q", bodies[0], T0, T0)]
    out = {r.fetch_id: r for r in landing.reject_error_payloads(fetches_df(spark, rows)).collect()}
    assert len(out) == len(bodies)
    assert [out[i].rejected for i in range(len(bodies))] == [True, False, False, False, False, False, False]
    assert [out[i].parsed for i in range(len(bodies))] == [True, True, True, True, True, False, False]
    assert out[0].error_code == 4290 and out[1].error_code is None


def test_first_arrival_wins_and_store_replays_are_dropped(spark):
    body = {"location": {"name": "Marlow", "localtime": "2026-07-26 12:00"}, "current": {"temperature": 5}}
    reordered = json.dumps({"current": {"temperature": 5}, "location": {"localtime": "2026-07-26 12:00", "name": "Marlow"}}, indent=2)
    stored_body = payload("Detroit")
    fetches = fetches_df(spark, [
        (10, "Marlow", json.dumps(body), T0, T0 + timedelta(minutes=5)),
        (11, "Other", reordered, T0 + timedelta(hours=1), T0 + timedelta(hours=1)),
        (12, "Marlow", json.dumps({"location": {"name": "Marlow"}, "current": {"temperature": 5.0}}), T0, T0),
        (13, "Detroit", json.dumps(json.loads(stored_body)), T0, T0),
    ])
    store = weather_df(spark, [(7, "Detroit", stored_body, T0)])
    new = {r.fetch_id: r for r in ingest.append_new_payloads(fetches, store).collect()}
    assert set(new) == {10, 12}
    assert new[10].location_query == "Marlow" and new[10].fetched_at == T0.replace(tzinfo=None)
    assert all(r.id > 7 for r in new.values()) and len({r.id for r in new.values()}) == 2


def test_batch_load_is_idempotent_and_fails_after_storing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers()
    fetches = fetches_df(spark, [
        (1, "Marlow", payload("Marlow"), T0, T0),
        (2, "Marlow", json.dumps({"success": False, "error": {"code": 101}}), T0, T0),
        (3, "Marlow", "{broken", T0, T0),
    ])
    with pytest.raises(pipeline.RejectedEnvelopes) as failure:
        pipeline.ingest_weather_batch(wh, fetches)
    assert failure.value.load.rejected == 1 and failure.value.load.quarantined == 1
    store = wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE)
    assert store.count() == 1
    pipeline.ingest_weather_batch(wh, fetches.where("fetch_id = 1"))
    assert wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE).count() == 1


def _file(file_id, name, arrived, records):
    return (file_id, name, arrived, json.dumps(records))


def test_failed_upsert_keeps_old_snapshot(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.create_layers()
    wh.replace("raw", "ev_fleet_records", fleet_df(spark, [vehicle("v1")]))
    good = files_df(spark, [(1, "x", T0, json.dumps([record("v1", city="Changed")]))])
    # A made-up failure while reading the landed files, after parsing has started.
    failing = good.selectExpr("file_id", "file_name", "CAST(raise_error('disk gone') AS timestamp) AS arrived_at", "content")
    with pytest.raises(Exception):
        pipeline.ingest_fleet_files(wh, failing)
    assert [r.vehicle_id for r in wh.read("raw", "ev_fleet_records", schemas.FLEET_VEHICLES).collect()] == ["v1"]


def test_gate_commits_audit_rows_then_fails(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, bases={})
    wh.create_layers()
    wh.append("raw", "weather_api_responses", ingest.with_payload_hash(
        weather_df(spark, [(1, "Marlow", payload(temperature=61), T0)])).select(*schemas.WEATHER_STORE.fieldNames()))
    wh.replace("raw", "ev_fleet_records", fleet_df(spark, [vehicle("v1")]))
    for _ in range(2):
        with pytest.raises(pipeline.QualityGateFailure, match="weather_temperature_in_reasonable_range failed_count=1"):
            pipeline.validate_raw_data(wh)
    audit = wh.read("validation", "data_quality_results", schemas.QUALITY_RESULTS).collect()
    assert len(audit) == 8 and len({r.id for r in audit}) == 8
    analytics = os.path.join(scratch_dir, "analytics")
    assert not os.path.exists(analytics) or os.listdir(analytics) == []
