"""Streaming jobs end where the batch jobs end, and replays or restarts change nothing."""

import json
import os
from datetime import timedelta

from fleetwx import schemas
from fleetwx.functions.canonical import canonical_text
from fleetwx.operators import quality, staging
from fleetwx.plans import pipeline
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming import fleet_ingest, weather_ingest
from fleetwx.streaming.fleet_ingest import fleet_files_stream
from fleetwx.streaming.quality_counts import quality_checks_stream
from fleetwx.streaming.stage_weather import OUTPUT_COLUMNS, stage_weather_stream
from tests.builders import T0, fetches_df, files_df, fleet_df, payload, record, vehicle, weather_df


def _land(df, folder, index):
    path = os.path.join(folder, f"{index:03d}")
    df.coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + index
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))
    return os.path.join(folder, "*")


def _fetch_batches(spark):
    hour = timedelta(hours=1)
    envelope = json.dumps({"success": False, "error": {"code": 104, "type": "allowance_spent"}})
    b1 = [(1, "Marlow", payload("Marlow", localtime="2026-07-26 10:00"), T0, T0),
          (2, "Marlow", envelope, T0, T0), (1, "Marlow", payload("Marlow", localtime="2026-07-26 10:00"), T0, T0)]
    b2 = [(3, "Other", json.dumps(json.loads(payload("Marlow", localtime="2026-07-26 10:00")), indent=1), T0 + hour, T0 + hour),
          (4, "Detroit", payload("Detroit"), T0 + hour, T0 + hour), (5, "Detroit", "{cut", T0 + hour, T0 + hour)]
    b3 = [(6, "Detroit", payload("Detroit"), T0 + 2 * hour, T0 + 2 * hour),
          (7, "Detroit", payload("Detroit", temperature=1.5), T0 + 2 * hour, T0 + 2 * hour)]
    return [fetches_df(spark, b) for b in (b1, b2, b3)]


def _store_set(df):
    return sorted((r.location_query, canonical_text(r.payload), r.fetched_at, r.source) for r in df.collect())


def test_weather_stream_equals_batch_and_restarts_cleanly(spark, scratch_dir):
    batches = _fetch_batches(spark)
    seed = weather_df(spark, [(100, "Detroit", payload("Detroit", temperature=3), T0)])

    def fresh(name):
        wh = Warehouse(spark, os.path.join(scratch_dir, name))
        wh.create_layers()
        wh.append("raw", "weather_api_responses", pipeline.ingest.with_payload_hash(seed).select(
            *schemas.WEATHER_STORE.fieldNames()))
        return wh

    batch_wh = fresh("batch")
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    load = pipeline.ingest_weather_batch(batch_wh, everything, fail_on_rejections=False)
    assert load.rejected == 1 and load.quarantined == 1

    stream_wh = fresh("stream")
    landing, checkpoint = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "checkpoint")
    path = _land(batches[0], landing, 0)
    _land(batches[1], landing, 1)
    report = weather_ingest.ingest_weather_stream(spark, path, stream_wh, checkpoint, 1, fail_on_rejections=False)
    assert report.rejected == 1
    _land(batches[2], landing, 2)
    weather_ingest.ingest_weather_stream(spark, path, stream_wh, checkpoint, 1, fail_on_rejections=False)
    weather_ingest.ingest_weather_stream(spark, path, stream_wh, checkpoint, 1, fail_on_rejections=False)

    batch_store = batch_wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE)
    stream_store = stream_wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE)
    assert _store_set(stream_store) == _store_set(batch_store)
    ids = [r.id for r in stream_store.collect()]
    assert len(ids) == len(set(ids)) == 4 and min(i for i in ids if i != 100) > 100

    # A micro-batch applied again (as after a failure before its commit) adds nothing.
    weather_ingest.load_batch(stream_wh, "weather_ingest")(batches[2], 2)
    assert stream_wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE).count() == 4


def test_fleet_stream_equals_batch(spark, scratch_dir):
    hour = timedelta(hours=1)
    files = [
        (1, "a", T0, json.dumps([record("v1", city="A"), record("v2", city="B")])),
        (2, "b", T0 + hour, json.dumps([record("v1", city="C", operating_date="2026-07-01")])),
        (3, "c", T0 + 2 * hour, json.dumps([record("v3", city="D"), record("v9", battery_kwh="x")])),
        (4, "b", T0 + 3 * hour, json.dumps([record("v1", city="C", operating_date="2026-07-01")])),
    ]
    snapshot = fleet_df(spark, [vehicle("v0"), vehicle("v2", city="Old")])

    def fresh(name):
        wh = Warehouse(spark, os.path.join(scratch_dir, name))
        wh.create_layers()
        wh.replace("raw", "ev_fleet_records", snapshot)
        return wh

    batch_wh = fresh("batch")
    batch = pipeline.ingest_fleet_files(batch_wh, files_df(spark, files)).snapshot
    stream_wh = fresh("stream")
    landing = os.path.join(scratch_dir, "landing")
    for i, f in enumerate(files):
        path = _land(files_df(spark, [f]), landing, i)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    streamed = fleet_files_stream(spark, path, stream_wh, checkpoint, files_per_batch=1)

    def fixed(df):
        return sorted(tuple(r)[:9] for r in df.collect())

    assert fixed(streamed) == fixed(batch)
    assert {r.vehicle_id for r in streamed.collect()} == {"v0", "v1", "v2"}  # file 3 is rejected whole
    assert stream_wh.versions("raw", "ev_fleet_records") == 2 + len(files) - 1  # empty table, seed, one per accepted file


def test_a_batch_of_records_does_not_shuffle_the_fleet(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    wh.replace(*pipeline.FLEET, fleet_df(spark, [vehicle("v0"), vehicle("v1")]))
    plans, replace = [], wh.replace

    def noted(layer, name, df, schema=None):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return replace(layer, name, df, schema)

    monkeypatch.setattr(wh, "replace", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fleet_ingest.load_batch(wh, "s")(files_df(spark, [(1, "a", T0, json.dumps([record("v1", city="New"), record("v2")]))]), 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert {r.vehicle_id: r.city for r in wh.read(*pipeline.FLEET, schemas.FLEET_VEHICLES).collect()} == {"v0": "Marlow", "v1": "New", "v2": "Marlow"}


def _weather_rows(spark):
    rows = []
    for i in range(1, 41):
        fetched = T0 + timedelta(minutes=i)
        rows.append((i, f"Q{i % 3}", payload(f"City{i % 3}", localtime=f"2026-07-{10 + i % 4} 12:00",
                                              temperature=(i * 7) % 90 - 20), fetched))
    rows.append((41, "Q1", json.dumps({"current": {"temperature": ""}}), T0))
    rows.append((42, "Q1", json.dumps({"location": None, "current": {"temperature": 75}}), T0 + timedelta(days=3)))
    return rows


def test_stage_weather_stream_equals_batch_for_any_arrival_order(spark, scratch_dir):
    rows = _weather_rows(spark)
    landing = os.path.join(scratch_dir, "landing")
    chunks = [rows[30:], rows[10:30], rows[:10]]
    for i, chunk in enumerate(chunks):
        path = _land(weather_df(spark, chunk), landing, i)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    got = stage_weather_stream(spark, path, wh, checkpoint, files_per_batch=1)
    expected = staging.stage_weather(weather_df(spark, rows)).select(*OUTPUT_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    again = stage_weather_stream(spark, path, wh, checkpoint, files_per_batch=1)
    assert again.count() == expected.count()


def test_a_batch_of_weather_writes_only_its_own_groups(spark, scratch_dir, monkeypatch):
    rows = _weather_rows(spark)[:40]
    landing = os.path.join(scratch_dir, "landing")
    for i in range(0, 40, 10):
        path = _land(weather_df(spark, rows[i:i + 10]), landing, i)
    wh, written = Warehouse(spark, os.path.join(scratch_dir, "wh")), []
    for write in ("append", "replace"):
        def noted(layer, name, df, *more, write=getattr(wh, write)):
            written.append(df.count())
            return write(layer, name, df, *more)
        monkeypatch.setattr(wh, write, noted)
    stage_weather_stream(spark, path, wh, os.path.join(scratch_dir, "checkpoint"), files_per_batch=1)
    assert len(written) >= 4 and max(written) <= 10


def test_check_counts_stream_equals_batch(spark, scratch_dir):
    rows = _weather_rows(spark)
    landing = os.path.join(scratch_dir, "landing")
    for i in range(0, len(rows), 15):
        path = _land(weather_df(spark, rows[i:i + 15]), landing, i)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    got = {r.check_name: r for r in quality_checks_stream(spark, path, wh, os.path.join(scratch_dir, "cp"), 1).collect()}
    weather = weather_df(spark, rows)
    for name in ("weather_payload_has_location", "weather_temperature_in_reasonable_range"):
        expected = quality.check_result(weather, quality.CHECKS_BY_NAME[name]).first()
        assert (got[name].failed_count, got[name].status) == (expected.failed_count, expected.status)
        assert got[name].rows_seen == len(rows)
