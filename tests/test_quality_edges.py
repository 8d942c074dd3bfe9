"""Check predicates, column tests, freshness and audit summaries on hand-built rows."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from fleetwx import schemas
from fleetwx.operators import quality
from tests.builders import fleet_df, payload, vehicle, weather_df, T0


def _check(spark, df, name):
    return quality.check_result(df, quality.CHECKS_BY_NAME[name]).first()


def test_location_key_presence(spark):
    w = weather_df(spark, [(1, "x", "{}", T0), (2, "x", json.dumps({"location": None}), T0),
                           (3, "x", json.dumps({"location": {}}), T0), (4, "x", json.dumps({"location": 5}), T0)])
    r = _check(spark, w, "weather_payload_has_location")
    assert (r.failed_count, r.status) == (1, "fail")
    failing = quality.failing_weather_rows(w).collect()
    assert [(f.id, f.check_name) for f in failing] == [(1, "weather_payload_has_location")]


def test_temperature_bounds(spark):
    temps = [-60, 60, "", None, -60.1, 60.1, "60.5", "-7"]
    rows = [(i, "x", payload(temperature=t), T0) for i, t in enumerate(temps)]
    rows.append((99, "x", json.dumps({"current": {}}), T0))
    w = weather_df(spark, rows)
    r = _check(spark, w, "weather_temperature_in_reasonable_range")
    assert (r.failed_count, r.status) == (3, "fail")
    failing = quality.failing_weather_rows(w).collect()
    texts = sorted(f.temperature_text for f in failing if f.check_name == "weather_temperature_in_reasonable_range")
    assert texts == ["-60.1", "60.1", "60.5"]


def test_non_numeric_temperature_fails_the_check(spark):
    w = weather_df(spark, [(1, "x", payload(temperature="abc"), T0)])
    with pytest.raises(Exception, match="not readable"):
        _check(spark, w, "weather_temperature_in_reasonable_range")


def test_city_blank_trims_spaces_only(spark):
    f = fleet_df(spark, [vehicle("a", None), vehicle("b", ""), vehicle("c", "   "), vehicle("d", "\t"),
                         vehicle("e", "Marlow")])
    assert _check(spark, f, "ev_city_present").failed_count == 3


def test_efficiency_not_positive(spark):
    f = fleet_df(spark, [vehicle("a", observed="0.00"), vehicle("b", observed="-1.00"), vehicle("c", observed="0.01")])
    assert _check(spark, f, "ev_efficiency_positive").failed_count == 2


def test_checks_on_empty_tables(spark):
    out = quality.run_checks({
        quality.WEATHER_TABLE: spark.createDataFrame([], schemas.WEATHER_RESPONSES),
        quality.FLEET_TABLE: spark.createDataFrame([], schemas.FLEET_VEHICLES),
    }).collect()
    assert [(r.check_name, r.status, r.failed_count) for r in out] == [
        ("weather_payload_has_location", "pass", 0),
        ("weather_temperature_in_reasonable_range", "pass", 0),
        ("ev_efficiency_positive", "pass", 0),
        ("ev_city_present", "pass", 0),
    ]


def test_unique_counts_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "v string")
    tests = quality.column_tests([("r", df, "v")], [("r", df, "v")]).collect()
    by_test = {t.test: (t.failures, t.status) for t in tests}
    assert by_test == {"not_null": (2, "fail"), "unique": (1, "fail")}
    repeated = quality.unique_values_repeated(df, "r", "v").collect()
    assert [(r.value, r.occurrences) for r in repeated] == [("a", 3)]


def test_freshness_limits(spark):
    now = datetime(2026, 7, 22, tzinfo=timezone.utc)
    fleet = fleet_df(spark, [vehicle("a")])
    expected = {timedelta(hours=36): "pass", timedelta(hours=36, seconds=1): "warn",
                timedelta(hours=72): "warn", timedelta(hours=72, seconds=1): "error"}
    for age, status in expected.items():
        w = weather_df(spark, [(1, "x", "{}", now - age)])
        rows = {r.table_name: r for r in quality.source_freshness(w, fleet, now).collect()}
        assert rows["weather_api_responses"].status == status
        assert rows["weather_api_responses"].age_seconds == int(age.total_seconds())
        assert rows["ev_fleet_records"].status is None
    empty = quality.source_freshness(spark.createDataFrame([], schemas.WEATHER_RESPONSES), fleet, now).collect()
    assert [(r.newest, r.age_seconds, r.status) for r in empty if r.table_name == "weather_api_responses"] == [
        (None, None, "error")]
    future = quality.source_freshness(weather_df(spark, [(1, "x", "{}", now + timedelta(seconds=1.5))]), fleet, now)
    assert [r.age_seconds for r in future.collect() if r.table_name == "weather_api_responses"] == [-1]


def test_fail_streak(spark):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [
        (1, "a", "raw", "t", "fail", 1, None, t), (2, "a", "raw", "t", "pass", 0, None, t + timedelta(1)),
        (3, "a", "raw", "t", "fail", 2, None, t + timedelta(2)), (5, "a", "raw", "t", "fail", 3, None, t + timedelta(3)),
        (4, "a", "raw", "t", "pass", 0, None, t + timedelta(3)),
        (6, "b", "raw", "t", "fail", 1, None, t), (7, "b", "raw", "t", "fail", 4, None, t),
        (10, "d", "raw", "t", "fail", 1, None, t), (11, "d", "raw", "t", "skipped", 0, None, t + timedelta(1)), (12, "d", "raw", "t", "fail", 1, None, t + timedelta(2)),
        (8, "c", "raw", "t", "fail", 1, None, t), (9, "c", "raw", "t", "pass", 0, None, t + timedelta(1)),
    ]
    df = spark.createDataFrame(rows, schemas.QUALITY_RESULTS)
    got = {r.check_name: (r.latest_status, r.latest_failed_count, r.fail_streak, r.runs, r.failed_runs)
           for r in quality.quality_status_latest(df).collect()}
    # "a" ends pass (id 4) then fail (id 5, same time, larger id): a streak of one.
    assert got == {"a": ("fail", 3, 1, 5, 3), "b": ("fail", 4, 2, 2, 2), "c": ("pass", 0, 0, 2, 1), "d": ("fail", 1, 1, 3, 2)}
