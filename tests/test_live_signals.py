"""Live charging signals end like the batch loads, whatever the micro-batches and stops."""

import json
import os
from datetime import timedelta

import pytest

from fleetwx.plans import pipeline
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming import live_signals
from tests.builders import T0, fetches_df, files_df, fleet_df, payload, record, vehicle


def land(df, folder, parts):
    for k in range(parts):
        df.where(df[df.columns[0]] % parts == k).coalesce(1).write.mode("append").parquet(folder)


def test_signals_equal_those_of_the_batch_loads(spark, scratch_dir, monkeypatch):
    hour = timedelta(hours=1)
    # Made up for the test: a replay, an error envelope and a file with a bad record are among them.
    fetches = fetches_df(spark, [
        (1, "a", payload(temperature=-4), T0, T0), (2, "a", payload(temperature=-4), T0, T0 + hour), (3, "b", json.dumps({"success": False}), T0, T0),
        (4, "b", payload("Detroit", temperature=35), T0, T0), (5, "a", payload(temperature=12), T0 + hour, T0 + 2 * hour)])
    files = files_df(spark, [
        (1, "f", T0, json.dumps([record("v1", observed_efficiency_kwh_per_100km=30.0), record("v4", city="Detroit", region="North")])),
        (2, "g", T0 + hour, json.dumps([record("v2", city=None), record("v3")])), (3, "h", T0 + 2 * hour, json.dumps([record("v2", operating_date="2026-07-27")]))])
    fleet = fleet_df(spark, [vehicle("v1"), vehicle("v2", "Detroit"), vehicle("v3", "Nowhere")])

    batch = Warehouse(spark, os.path.join(scratch_dir, "batch"))
    batch.replace(*pipeline.FLEET, fleet)
    pipeline.ingest_weather_batch(batch, fetches, fail_on_rejections=False)
    pipeline.ingest_fleet_files(batch, files)
    expected = sorted(map(str, pipeline.build_models(batch).signals.collect()))

    landed = [os.path.join(scratch_dir, name) for name in ("fetches", "files")]
    land(fetches, landed[0], 3)
    land(files, landed[1], 3)
    wh = Warehouse(spark, os.path.join(scratch_dir, "live"))
    wh.replace(*pipeline.FLEET, fleet)
    run = lambda: live_signals.live_charging_signals(spark, *landed, wh, os.path.join(scratch_dir, "progress"), files_per_batch=1)

    refresh, calls = live_signals.LiveSignals.refresh, []

    def stopped_once(self):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("made up for the test: stopped after the load, before the signals")
        refresh(self)

    monkeypatch.setattr(live_signals.LiveSignals, "refresh", stopped_once)
    with pytest.raises(Exception, match="made up for the test"):
        run()
    for _ in range(2):
        assert sorted(map(str, run().collect())) == expected
    assert sorted(map(str, spark.table("analytics.mart_charging_planning_signals").collect())) == expected
