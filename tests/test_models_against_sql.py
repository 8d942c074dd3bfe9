"""Clean models, join, marts and checks match their plain-SQL statements on generated tables."""

import pytest

from fleetwx.operators import join_sql, marts_sql, quality_sql, staging_sql
from fleetwx.plans import jobs
from tests.oracle import assert_matches

CASES = {
    "parse_weather": staging_sql.PARSE_WEATHER_SQL,
    "latest_observation": staging_sql.LATEST_OBSERVATION_SQL,
    "stage_weather": staging_sql.STAGE_WEATHER_SQL,
    "stage_fleet": staging_sql.STAGE_FLEET_SQL,
    "join_fleet_weather": join_sql.JOIN_FLEET_WEATHER_SQL,
    "unmatched_vehicles": join_sql.UNMATCHED_VEHICLES_SQL,
    "join_fanout_vehicles": join_sql.JOIN_FANOUT_VEHICLES_SQL,
    "vehicle_fact": marts_sql.VEHICLE_FACT_SQL,
    "region_summary": marts_sql.REGION_SUMMARY_SQL,
    "charging_signals": marts_sql.CHARGING_SIGNALS_SQL,
    "risk_label_counts": marts_sql.RISK_LABEL_COUNTS_SQL,
    "penalty_by_temperature_band": marts_sql.PENALTY_BY_TEMPERATURE_BAND_SQL,
    "city_day_weather_coverage": marts_sql.CITY_DAY_WEATHER_COVERAGE_SQL,
    "check_weather_location": quality_sql.CHECK_WEATHER_LOCATION_SQL,
    "check_weather_temperature": quality_sql.CHECK_WEATHER_TEMPERATURE_SQL,
    "check_fleet_efficiency": quality_sql.CHECK_FLEET_EFFICIENCY_SQL,
    "check_fleet_city": quality_sql.CHECK_FLEET_CITY_SQL,
    "run_checks": quality_sql.RUN_CHECKS_SQL,
    "failing_weather_rows": quality_sql.FAILING_WEATHER_ROWS_SQL,
    "not_null_violations": quality_sql.NOT_NULL_VIOLATIONS_SQL,
    "source_freshness": quality_sql.SOURCE_FRESHNESS_SQL,
    "quality_status_latest": quality_sql.QUALITY_STATUS_LATEST_SQL,
    "city_match_diagnostics": join_sql.CITY_MATCH_DIAGNOSTICS_SQL,
    "model_region_efficiency": marts_sql.MODEL_REGION_EFFICIENCY_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_at_sf001(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches(df, CASES[name], sf001)


@pytest.mark.parametrize("name", ["charging_signals", "join_fleet_weather", "region_summary"])
def test_matches_sql_at_sf0001(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert assert_matches(df, CASES[name], sf0001) > 0


@pytest.fixture(scope="session")
def odd(data_root):
    import os

    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, CASES[name], odd)
