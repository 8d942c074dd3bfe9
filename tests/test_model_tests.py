"""The thirty column tests against a plain-pandas count over the same relations."""

import pandas as pd

from fleetwx.operators import ingest
from fleetwx.plans import jobs
from fleetwx.sources.tables import read_input

NOT_NULL = {
    "weather_responses": ("id", "location_query", "payload", "fetched_at", "payload_hash"),
    "fleet_vehicles": ("vehicle_id", "city", "observed_efficiency_kwh_per_100km"),
    "stage_weather": ("id", "city", "temperature_c", "weather_date"),
    "stage_fleet": ("vehicle_id", "city", "observed_efficiency_kwh_per_100km"),
    "join_fleet_weather": ("vehicle_id", "operational_risk_label"),
    "vehicle_fact": ("vehicle_id", "region", "city"),
    "region_summary": ("region", "city"),
    "charging_signals": ("charging_planning_signal",),
}
UNIQUE = (
    ("weather_responses", "id"), ("weather_responses", "payload_hash"), ("fleet_vehicles", "vehicle_id"),
    ("stage_weather", "id"), ("stage_fleet", "vehicle_id"), ("join_fleet_weather", "vehicle_id"),
    ("vehicle_fact", "vehicle_id"),
)


def test_column_tests_match_pandas(spark, sf001):
    frames = {
        "weather_responses": ingest.with_payload_hash(read_input(spark, sf001, "weather_responses")),
        "fleet_vehicles": read_input(spark, sf001, "fleet_vehicles"),
    }
    for name in ("stage_weather", "stage_fleet", "join_fleet_weather", "vehicle_fact", "region_summary",
                 "charging_signals"):
        frames[name] = getattr(jobs, name)(spark, sf001)
    pdf = {name: pd.DataFrame([r.asDict() for r in df.collect()]) for name, df in frames.items()}
    expected = {}
    for rel, cols in NOT_NULL.items():
        for col in cols:
            expected[(rel, col, "not_null")] = int(pdf[rel][col].isna().sum())
    for rel, col in UNIQUE:
        counts = pdf[rel][col].dropna().value_counts()
        expected[(rel, col, "unique")] = int((counts > 1).sum())
    got = {(r.relation, r.column_name, r.test): r.failures for r in jobs.run_model_tests(spark, sf001).collect()}
    assert got == expected and len(got) == 30
    statuses = {(r.relation, r.column_name, r.test): r.status for r in jobs.run_model_tests(spark, sf001).collect()}
    assert all((statuses[k] == "pass") == (v == 0) for k, v in expected.items())
