"""The fleet over time, weather effects and polling gaps: against plain SQL, direct fits and small cases."""

import json
import os
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwx import schemas
from fleetwx.functions.regression import with_quadratic_fit
from fleetwx.operators import history_sql, join_sql, staging, weather_effect, weather_effect_sql
from fleetwx.operators.join import last_known_weather
from fleetwx.plans import jobs, pipeline
from fleetwx.sources import landing_sql
from fleetwx.sources.warehouse import Warehouse
from tests.builders import T0, files_df, fleet_df, payload, record, vehicle, weather_df
from tests.oracle import assert_matches

CASES = {
    "last_known_weather": join_sql.LAST_KNOWN_WEATHER_SQL,
    "location_polling_gaps": landing_sql.LOCATION_POLLING_GAPS_SQL,
    "vehicle_history": history_sql.VEHICLE_HISTORY_SQL,
    "efficiency_changes": history_sql.EFFICIENCY_CHANGES_SQL,
    "charging_signal_periods": history_sql.CHARGING_SIGNAL_PERIODS_SQL,
    "freezing_weather_signals": weather_effect_sql.FREEZING_WEATHER_SIGNALS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    assert assert_matches(getattr(jobs, name)(spark, sf001), CASES[name], sf001) > 0


@pytest.mark.parametrize("name", ["last_known_weather", "location_polling_gaps"])
def test_matches_sql_on_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    assert_matches(getattr(jobs, name)(spark, odd), CASES[name], odd)


def test_last_known_weather_skips_later_and_unmeasured_weather(spark):
    at = lambda day, hour: f"2026-07-{day:02d} {hour:02d}:00"
    weather = weather_df(spark, [
        (1, "a", payload("Marlow", localtime=at(20, 9), temperature=31), T0), (2, "a", payload("Marlow", localtime=at(20, 8), temperature=5), T0),
        (3, "a", payload("Marlow", localtime=at(24, 9), temperature=None), T0), (4, "a", payload("Marlow", localtime=at(27, 9), temperature=-3), T0)])
    fleet = fleet_df(spark, [vehicle("v1", "MARLOW"), vehicle("v2", "Nowhere"), vehicle("v3", None), vehicle("v4", "Marlow", operating_date=date(2026, 7, 27))])
    got = {r.vehicle_id: (r.weather_id, r.age_days, r.operational_risk_label) for r in last_known_weather(
        staging.stage_fleet(fleet), staging.stage_weather(weather)).collect()}
    assert got == {"v1": (1, 6, "high_heat_weather_risk"), "v2": (None, None, "normal"), "v3": (None, None, "normal")}


def test_fit_matches_polyfit_for_large_and_offset_values(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.uniform(-60, 60, 300), "far": 1e6 + rng.uniform(0, 1, 300), "few": np.tile([1.0, 2.0, 3.0], 50), "four": np.array([0.0, 1, 2, 5])}
    rows = [(g, float(t), float(0.02 * (t - t.round()) + rng.normal(5, 2) + (0.01 * t * t if g == "a" else 0))) for g, ts in groups.items() for t in ts]
    got = with_quadratic_fit(spark.createDataFrame(rows, "g string, t double, y double"), "g", "t", "y", "fitted").collect()
    assert len(got) == len(rows)
    for name, ts in groups.items():
        own = [r for r in got if r.g == name]
        if name == "few":
            assert all(r.fitted is None for r in own)
            continue
        t, y, fitted = (np.array([getattr(r, c) for r in own]) for c in ("t", "y", "fitted"))
        u = t - ts.mean()
        assert np.allclose(fitted, np.polyval(np.polyfit(u, y, 2), u), atol=1e-6)
        assert abs((y - fitted).sum()) < 1e-6


def test_excess_penalty_sums_to_zero_per_model(spark, sf001):
    rows = jobs.weather_adjusted_penalty(spark, sf001).collect()
    totals = {}
    for r in rows:
        if r.excess_penalty_pct is not None:
            totals[r.model] = totals.get(r.model, 0) + r.excess_penalty_pct
    assert totals and max(map(abs, totals.values())) < 1e-6
    assert len({r.vehicle_id for r in rows}) == len(rows)


def test_wrong_readings_do_not_warm_a_vehicle(spark):
    weather = weather_df(spark, [(k, "a", payload("Marlow", localtime=f"2026-07-26 0{k}:00", temperature=t), T0) for k, t in enumerate([10, 99, None, 13])])
    fleet = fleet_df(spark, [vehicle("v1"), vehicle("v2", "Elsewhere")])
    got = weather_effect.vehicle_temperatures(staging.stage_fleet(fleet), staging.stage_weather(weather)).collect()
    assert {r.vehicle_id: r.temperature_c for r in got} == {"v1": 11.5, "v2": None}


def test_a_late_record_rewrites_its_own_day_alone(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    fleet = fleet_df(spark, [vehicle("v1"), vehicle("v2")])
    files = lambda *rows: files_df(spark, [(k, f"f{k}", T0 + timedelta(hours=k), content) for k, content in rows])
    first = (1, json.dumps([record("v1", operating_date="2026-07-27"), record("v1", operating_date="2026-07-27", city="Later")]))
    # Made up for the test: a file with an impossible date.
    bad = (2, json.dumps([record("v2", operating_date="2026-07-28"), record("v1", operating_date="2026-02-30")]))
    pipeline.load_history(wh, files(first, bad), fleet)
    before = wh._day_folders(*pipeline.HISTORY)
    late = (3, json.dumps([record("v1", operating_date="2026-07-26", city="Corrected")]))
    got = pipeline.load_history(wh, files(late), fleet)
    cities = {(r.vehicle_id, r.operating_date.day): r.city for r in got.collect()}
    assert cities == {("v1", 26): "Corrected", ("v2", 26): "Marlow", ("v1", 27): "Later"}
    after = wh._day_folders(*pipeline.HISTORY)
    assert after["2026-07-27"] == before["2026-07-27"] and after["2026-07-26"] != before["2026-07-26"]
    again = pipeline.load_history(wh, files(late, bad), fleet)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    assert [r.file_id for r in wh.read(*pipeline.HISTORY_QUARANTINE, schemas.FLEET_QUARANTINE).collect()] == [2]


def test_gaps_grow_until_a_usable_poll(spark):
    from fleetwx.operators.polling import location_polling_gaps

    day = lambda d: datetime(2026, 7, d, 12, tzinfo=timezone.utc)
    locations = spark.createDataFrame([(1, " Marlow", day(1)), (2, "New", day(4)), (3, "Future", day(9))], schemas.LOCATIONS)
    stored = weather_df(spark, [(1, "Marlow", payload(), day(2))]).unionByName(
        weather_df(spark, [(2, "Marlow", payload(), day(3))]).withColumn("source", F.lit("manual_backfill")))
    envelope = json.dumps({"success": False})
    fetches = spark.createDataFrame([(1, "Marlow", envelope, day(4), day(4)), (1, "Marlow", envelope, day(4), day(4)), (2, "New", payload(), day(5), day(5))], schemas.WEATHER_FETCHES)
    got = sorted((r.location_query, r.poll_date.day, r.fetches, r.usable_fetches, r.gap_days) for r in location_polling_gaps(locations, stored, fetches).collect())
    assert got == [("Marlow", 2, 1, 1, 0), ("Marlow", 3, 0, 0, 1), ("Marlow", 4, 1, 0, 2), ("Marlow", 5, 0, 0, 3), ("New", 4, 0, 0, 1), ("New", 5, 1, 1, 0)]
