"""Join fan-out, city matching, latest-observation and parsing edge cases."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from fleetwx.operators import join as joins
from fleetwx.operators import marts, staging
from tests.builders import fleet_df, payload, vehicle, weather_df, T0

D = Decimal


def test_fanout_counts_rows_not_vehicles(spark):
    weather = weather_df(spark, [
        (1, "Detroit", payload("Detroit", localtime="2026-07-26 08:00", temperature=-2), T0),
        (2, "Detroit", payload("Detroit", localtime="2026-07-26 09:00", temperature=-4), T0),
    ])
    fleet = fleet_df(spark, [vehicle("v1", "Detroit")])
    fact = marts.vehicle_fact(joins.join_fleet_weather(staging.stage_fleet(fleet), staging.stage_weather(weather)))
    assert fact.count() == 2
    summary = marts.region_summary(fact).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.vehicle_count, s.elevated_risk_vehicle_count, s.avg_temperature_c) == (1, 2, D("-3.00"))
    fanout = joins.join_fanout_vehicles(staging.stage_fleet(fleet), staging.stage_weather(weather)).collect()
    assert [(r.vehicle_id, r.matches, r.location_queries, r.temperature_spread) for r in fanout] == [("v1", 2, 1, D("2"))]


def test_city_match_folds_case_only(spark):
    weather = weather_df(spark, [(1, "Marlow", payload("Marlow"), T0)])
    fleet = fleet_df(spark, [vehicle("a", "Marlow"), vehicle("b", "MARLOW"), vehicle("c", "Marlow "),
                             vehicle("d", None), vehicle("e", "Marlow", operating_date=date(2026, 7, 27))])
    fs, ws = staging.stage_fleet(fleet), staging.stage_weather(weather)
    joined = {r.vehicle_id: r for r in joins.join_fleet_weather(fs, ws).collect()}
    assert joined["a"].temperature_c is not None and joined["b"].temperature_c is not None
    assert joined["c"].temperature_c is None and joined["d"].temperature_c is None
    assert len(marts.region_summary(marts.vehicle_fact(joins.join_fleet_weather(fs, ws))).collect()) == 5
    unmatched = {r.vehicle_id: r.city_known for r in joins.unmatched_vehicles(fs, ws).collect()}
    assert unmatched == {"c": False, "d": False, "e": True}


def test_latest_fetch_wins_per_exact_local_time(spark):
    t1 = T0 + timedelta(hours=1)
    weather = weather_df(spark, [
        (1, "Marlow", payload(localtime="2026-07-26 12:00", temperature=20), T0),
        (2, "Marlow", payload(localtime="2026-07-26 12:00", temperature=21), t1),
        (3, "Marlow", payload(localtime="2026-07-26 12:00:00", temperature=22), T0),
        (4, "austin", payload(localtime="2026-07-26 12:00", temperature=23), T0),
        (5, "Marlow", payload(localtime="", temperature=24), T0),
        (6, "Marlow", json.dumps({"current": {"temperature": 25}}), T0),
        (7, "Marlow", json.dumps({"current": {"temperature": 26}}), T0),
    ])
    kept = {r.id for r in staging.latest_observation(weather).collect()}
    assert kept == {2, 3, 4, 5, 7}
    staged = {r.id: r for r in staging.stage_weather(weather).collect()}
    assert set(staged) == kept


def test_local_day_ignores_offset_and_blank_fields(spark):
    weather = weather_df(spark, [
        (1, "Fremont", payload("Fremont", localtime="2026-07-26 23:30", utc_offset="-8.0", temperature=""), T0),
        (2, "Fremont", payload("Fremont", localtime="2026-07-26 23:40", description=None, temperature=None), T0),
    ])
    rows = {r.id: r for r in staging.stage_weather(weather).collect()}
    assert rows[1].weather_date == date(2026, 7, 26) and rows[1].temperature_c is None
    assert rows[1].temperature_band == "hot" and rows[1].utc_offset_hours == D("-8")
    assert rows[2].weather_description is None and rows[2].temperature_c is None


def test_text_fields_keep_empty_and_json_null(spark):
    body = json.dumps({"location": {"name": "", "country": None, "localtime": "2026-07-26 10:00"},
                       "current": {"temperature": "5.5", "weather_descriptions": ["Fog", "Rain"]}})
    row = staging.parse_weather(weather_df(spark, [(1, "x", body, T0)])).first()
    assert row.city == "" and row.country is None and row.state_or_region is None
    assert row.temperature_c == D("5.5") and row.weather_description == "Fog"


def test_unreadable_number_fails_the_job(spark):
    weather = weather_df(spark, [(1, "x", payload(temperature="abc"), T0)])
    with pytest.raises(Exception, match="not readable"):
        staging.parse_weather(weather).collect()


def test_busy_city_is_split_and_loses_no_match(spark):
    rows = [(i, "Harrow Vale", payload("Harrow Vale", localtime=f"2026-07-26 {i % 24:02d}:{i % 60:02d}",
                                       temperature=i % 40 - 10), T0) for i in range(1, 301)]
    rows += [(1000 + i, "Marlow", payload("Marlow", localtime=f"2026-07-26 {i:02d}:00"), T0) for i in range(3)]
    weather = staging.stage_weather(weather_df(spark, rows))
    fleet = staging.stage_fleet(fleet_df(spark, [vehicle(f"h{i}", "harrow vale") for i in range(7)]
                                         + [vehicle("a1", "Marlow"), vehicle("n1", "Nowhere")]))
    weather = weather.repartition(6)
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    plain = sorted(map(tuple, joins.join_fleet_weather(fleet, weather).collect()))
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = joins.join_fleet_weather(fleet, weather)
        assert sorted(map(tuple, joined.collect())) == plain
        joined.write.format("noop").mode("overwrite").save()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in low:
            spark.conf.unset(key)
    assert len(plain) == 7 * weather.where("city = 'Harrow Vale'").count() + 3 + 1


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, f"City{i % 5}", payload(f"City{i % 5}", localtime=f"2026-07-26 {i % 24:02d}:00",
                                        temperature=i % 50 - 15), T0) for i in range(1, 200)]
    weather = weather_df(spark, rows)
    fleet = fleet_df(spark, [vehicle(f"v{i}", f"city{i % 6}", observed=f"{18 + i % 9}.{i % 100:02d}") for i in range(50)])

    def signals(w, f):
        fact = marts.vehicle_fact(joins.join_fleet_weather(staging.stage_fleet(f), staging.stage_weather(w)))
        return sorted(map(tuple, marts.charging_signals(marts.region_summary(fact)).collect()))

    assert signals(weather, fleet) == signals(weather.repartition(7), fleet.repartition(3))
