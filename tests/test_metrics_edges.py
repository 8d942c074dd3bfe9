"""Rule boundaries of the metrics, bands, labels, signals and exact means."""

from decimal import Decimal

from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.operators import join as joins
from fleetwx.operators import marts, staging
from tests.builders import fleet_df, payload, vehicle, weather_df, T0

D = Decimal


def test_temperature_bands(spark):
    temps = [D("-0.1"), D("0"), D("9.9"), D("10"), D("25"), D("25.1"), None]
    df = spark.createDataFrame([(t,) for t in temps], "t decimal(18,6)")
    got = [r.b for r in df.select(M.temperature_band(F.col("t")).alias("b")).collect()]
    assert got == ["freezing", "cold", "cold", "mild", "mild", "hot", "hot"]


def test_risk_label_weather_first(spark):
    rows = [(D("-0.1"), D("0")), (D("0"), D("0")), (D("30"), D("0")), (D("30.1"), D("0")),
            (None, D("9.95")), (None, D("10.00")), (None, D("24.95")), (None, D("25.00")), (None, None)]
    df = spark.createDataFrame(rows, "t decimal(18,6), p decimal(16,2)")
    got = [r.l for r in df.select(M.risk_label(F.col("t"), F.col("p")).alias("l")).collect()]
    assert got == ["high_cold_weather_risk", "normal", "normal", "high_heat_weather_risk", "normal",
                   "moderate_efficiency_penalty", "moderate_efficiency_penalty", "high_efficiency_penalty", "normal"]


def _staged(spark, rows):
    return {r.vehicle_id: r for r in staging.stage_fleet(fleet_df(spark, rows)).collect()}


def test_penalty_and_range_rounding(spark):
    got = _staged(spark, [
        vehicle("a", rated="16.00", observed="16.02"),
        vehicle("b", rated="16.00", observed="15.98"),
        vehicle("c", rated="250.00", observed="274.99"),
        vehicle("d", rated="20.00", observed="21.99"),
        vehicle("e", rated="20.00", observed="25.00"),
        vehicle("f", rated="0.00", observed="20.00"),
        vehicle("g", rated="20.00", observed="0.00"),
        vehicle("h", rated="20.00", observed="20.00", battery="52.00"),
        vehicle("i", rated="20.00", observed="20.00", battery="51.98"),
        vehicle("j", rated="20.00", observed="-5.00", battery="50.00"),
    ])
    assert got["a"].efficiency_penalty_pct == D("0.13") and got["b"].efficiency_penalty_pct == D("-0.13")
    assert got["c"].efficiency_penalty_pct == D("10.00")
    assert got["d"].efficiency_penalty_pct == D("9.95") and got["e"].efficiency_penalty_pct == D("25.00")
    assert got["f"].efficiency_penalty_pct is None and got["f"].estimated_range_km == D("300.0")
    assert got["g"].estimated_range_km is None and got["g"].efficiency_penalty_pct == D("-100.00")
    assert got["h"].estimated_range_km == D("260.0") and got["i"].estimated_range_km == D("259.9")
    assert got["j"].estimated_range_km == D("-1000.0")
    assert got["a"].efficiency_delta_kwh_per_100km == D("0.02")


def test_golden_fleet(spark):
    rows = [
        vehicle("EV-1001", "New York", "19.80", "23.40", "78.00", "Northeast"),
        vehicle("EV-1002", "Detroit", "21.50", "28.20", "98.00", "Midwest"),
        vehicle("EV-1003", "Marlow", "16.60", "17.10", "62.00", "South"),
        vehicle("EV-1004", "Fremont", "16.60", "18.40", "62.00", "West"),
        vehicle("EV-1005", "Toronto", "19.80", "27.70", "78.00", "Canada"),
    ]
    weather = weather_df(spark, [
        (1, "New York", payload("New York", temperature=5, description="Mist"), T0),
        (2, "Detroit", payload("Detroit", temperature=-2, description="Light snow"), T0),
        (3, "Marlow", payload("Marlow", temperature=24), T0),
        (4, "Fremont", payload("Fremont", temperature=17), T0),
        (5, "Toronto", payload("Toronto", temperature=-6), T0),
    ])
    expected = {
        "EV-1001": ("3.60", "18.18", "333.3", "cold", "moderate_efficiency_penalty", "moderate_efficiency_penalty", "monitor_capacity"),
        "EV-1002": ("6.70", "31.16", "347.5", "freezing", "high_cold_weather_risk", "high_efficiency_penalty", "prioritize_charging_capacity"),
        "EV-1003": ("0.50", "3.01", "362.6", "mild", "normal", "normal", "normal_capacity"),
        "EV-1004": ("1.80", "10.84", "337.0", "mild", "moderate_efficiency_penalty", "moderate_efficiency_penalty", "monitor_capacity"),
        "EV-1005": ("7.90", "39.90", "281.6", "freezing", "high_cold_weather_risk", "high_efficiency_penalty", "prioritize_charging_capacity"),
    }
    fleet = staging.stage_fleet(fleet_df(spark, rows))
    for with_weather in (True, False):
        stage = staging.stage_weather(weather if with_weather else weather.limit(0))
        fact = marts.vehicle_fact(joins.join_fleet_weather(fleet, stage))
        signals = {r.city: r for r in marts.charging_signals(marts.region_summary(fact)).collect()}
        for r in fact.collect():
            delta, pen, rng, band, risk, risk_dry, signal = expected[r.vehicle_id]
            assert (r.efficiency_delta_kwh_per_100km, r.efficiency_penalty_pct, r.estimated_range_km) == (D(delta), D(pen), D(rng))
            assert r.temperature_band == (band if with_weather else None)
            assert r.operational_risk_label == (risk if with_weather else risk_dry)
            assert signals[r.city].charging_planning_signal == signal
        assert len(signals) == 5
        assert (signals["Marlow"].avg_temperature_c is None) != with_weather


def test_exact_mean_rounds_once(spark):
    rows = [(D("0.01"),)] * 10_000 + [(D("0.00"),)] * 10_001
    df = spark.createDataFrame(rows, "x decimal(18,6)")
    got = df.agg(M.exact_mean(F.sum("x"), F.count("x"), 2).alias("m")).first().m
    assert got == D("0.00")


def test_exact_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("-0.005"),), (D("-0.005"),), (D("0.015"),), (None,)], "x decimal(18,6)")
    assert df.agg(M.exact_mean(F.sum("x"), F.count("x"), 2).alias("m")).first().m == D("0.00")
    df = spark.createDataFrame([(D("-0.005"),)], "x decimal(18,6)")
    assert df.agg(M.exact_mean(F.sum("x"), F.count("x"), 2).alias("m")).first().m == D("-0.01")
    empty = spark.createDataFrame([(None,)], "x decimal(18,6)")
    assert empty.agg(M.exact_mean(F.sum("x"), F.count("x"), 2).alias("m")).first().m is None


def test_charging_signal_nulls_and_bounds(spark):
    rows = [(None, None), (None, D("259.9")), (D("25.00"), None), (D("10.00"), D("260.0")), (D("9.99"), D("260.0"))]
    df = spark.createDataFrame(rows, "p decimal(38,2), r decimal(38,1)")
    got = [x.s for x in df.select(M.charging_signal(F.col("p"), F.col("r")).alias("s")).collect()]
    assert got == ["normal_capacity", "prioritize_charging_capacity", "prioritize_charging_capacity",
                   "monitor_capacity", "normal_capacity"]
