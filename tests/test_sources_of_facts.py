"""Records recovered from rejected files, and facts traced to what they came from."""

import json
import os
from datetime import timedelta

from fleetwx.plans import jobs, pipeline
from fleetwx.sources import fleet_json_sql
from fleetwx.sources.warehouse import Warehouse
from tests.builders import DROP, T0, fetches_df, files_df, fleet_df, payload, record, vehicle, weather_df
from tests.oracle import assert_matches


def test_recovered_fleet_matches_sql_and_stays_the_same(spark, sf001):
    for _ in range(2):
        got = jobs.recover_rejected_files(spark, sf001)
        assert_matches(got, fleet_json_sql.RECOVER_REJECTED_FILES_SQL, sf001)
    assert got.where("recovered").count() > 0


def test_a_recovered_record_never_replaces_a_later_one(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.replace(*pipeline.FLEET, fleet_df(spark, [vehicle("v0"), vehicle("v1")]))
    # Made up for the test: the first file has a record without a city.
    files = files_df(spark, [
        (1, "a", T0, json.dumps([record("v1", city="Early"), record("v2", city="Early"), record("v3", city=DROP)])),
        (2, "b", T0 + timedelta(hours=1), json.dumps([record("v1", city="Late")])), (3, "c", T0, "{}")])
    for _ in range(2):
        got = {r.vehicle_id: (r.city, r.file_id, r.position, r.recovered) for r in pipeline.recover_rejected_files(wh, files).collect()}
        assert got == {"v0": ("Marlow", None, None, False), "v1": ("Late", 2, 0, False), "v2": ("Early", 1, 1, True)}
    aside = wh.read(*pipeline.RECORD_QUARANTINE, spark.createDataFrame([], pipeline._INVALID).schema).collect()
    assert [(r.file_id, r.position, r.reason) for r in aside] == [(1, 2, "missing or unreadable: city")]


def test_facts_name_their_landed_record_and_response(spark, scratch_dir):
    hour = timedelta(hours=1)
    tables = {
        "weather_responses": weather_df(spark, [(7, "a", payload(), T0), (8, "b", payload("Detroit", temperature=3), T0)]),
        "fleet_vehicles": fleet_df(spark, [vehicle("v1"), vehicle("v2", "Detroit"), vehicle("v3", "Nowhere")]),
        # A replay of a stored body, an error envelope, and a correction that was fetched at the same time as its predecessor.
        "weather_fetches": fetches_df(spark, [
            (1, "a", payload(), T0 + hour, T0 + hour), (2, "b", json.dumps({"success": False}), T0, T0),
            (4, "b", payload("Detroit", temperature=4), T0 + hour, T0 + hour), (3, "b", payload("Detroit", temperature=5), T0 + hour, T0 + 2 * hour)]),
        "fleet_files": files_df(spark, [(1, "f", T0, json.dumps([record("v1"), record("v1", city="Detroit")])), (2, "g", T0, json.dumps([record("v2", city=None)]))]),
    }
    for name, df in tables.items():
        df.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    traced = jobs.trace_vehicle_facts(spark, scratch_dir)
    plan = traced._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Join")  # no join moves the rows of vehicles and observations again
    got = {r.vehicle_id: tuple(r)[3:] for r in traced.collect()}
    assert got == {"v1": (1, 1, None, 3), "v2": (None, None, None, 3), "v3": (None, None, None, None)}
