"""Published names, typed tables with write rules, and recovery of a blocked run."""

import json
import os

import pytest

from fleetwx import schemas
from fleetwx.operators import quality
from fleetwx.plans import jobs, migrate, pipeline
from fleetwx.sources import rules, state
from fleetwx.sources.warehouse import Warehouse
from tests.builders import T0, fleet_df, payload, vehicle, weather_df


def stored(spark, folder, weather, fleet):
    wh = Warehouse(spark, folder)
    wh.append(*pipeline.WEATHER, weather_df(spark, weather).selectExpr("*", "cast(id as string) AS payload_hash"))
    wh.replace(*pipeline.FLEET, fleet_df(spark, fleet))
    return wh


def test_a_second_call_replaces_the_published_fact(spark, sf0001):
    first = jobs.vehicle_fact(spark, sf0001)
    second = jobs.vehicle_fact(spark, sf0001)
    named = spark.table("analytics.fct_ev_environmental_performance")
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect())) == sorted(map(str, named.collect()))
    assert first.inputFiles() != second.inputFiles() and set(named.inputFiles()) == set(second.inputFiles())


def test_state_belongs_to_the_content_of_its_input(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    spark.range(3).write.parquet(path)
    before = state.resumable_folder(spark, "job", [path])
    os.makedirs(before)
    assert state.resumable_folder(spark, "job", [path]) == before
    state.finish(spark, before)
    assert state.resumable_folder(spark, "job", [path]) == before.replace("run=1", "run=2")
    spark.range(3).write.mode("append").parquet(path)
    assert os.path.dirname(state.resumable_folder(spark, "job", [path])) != os.path.dirname(before)


# Rows made up for the test, several of them broken.
WEATHER = [(1, "a", '{"x": 1}', T0), (2, "a", '{ "x":1 }', T0), (3, None, payload(), T0), (4, "a", '{"x": 1} more', T0), (5, "a", None, T0),
           (0, None, '{"x": 1}', T0), (6, "a", '{"x": 2}', T0)]
AUDIT = [(1, "c", "raw", "t", "pass", 0, None, T0), (2, "c", "raw", "t", "Pass", 0, "d", T0), (3, "c", "raw", "t", "fail", None, "d", T0)]


def test_migration_sets_broken_rows_aside_and_guards_later_writes(spark, scratch_dir):
    from fleetwx.operators import ingest

    wh = Warehouse(spark, scratch_dir)
    stores = {"weather_api_responses": ingest.with_payload_hash(weather_df(spark, WEATHER)), "ev_fleet_records": fleet_df(spark, [vehicle("v1", None)]),
              "data_quality_results": spark.createDataFrame(AUDIT, schemas.QUALITY_RESULTS)}
    for _ in range(2):
        counts = {r.table_name: tuple(r)[1:] for r in migrate.migrate_raw_store(wh, stores).collect()}
        assert counts == {"raw.weather_api_responses": (7, 2, 5), "raw.ev_fleet_records": (1, 0, 1), "validation.data_quality_results": (3, 1, 2)}
    reasons = {(r.table_name.split(".")[1][:2], json.loads(r.row).get("id")): r.reason for r in spark.read.schema(migrate.QUARANTINE_SCHEMA).parquet(
        *wh.keyed_segments(*migrate.QUARANTINE).values()).collect()}
    assert reasons == {("we", 2): "payload_hash is stored under a smaller id", ("we", 3): "location_query is null", ("we", 4): "payload is not one JSON value",
                       ("we", 5): "payload is null", ("we", 0): "location_query is null", ("ev", None): "city is null",
                       ("da", 2): "status is neither pass nor fail", ("da", 3): "failed_count is null"}
    assert {r.id for r in spark.table("raw.weather_api_responses").collect()} == {1, 6}

    guarded = Warehouse(spark, scratch_dir, guarded=True)
    audit = lambda rows: spark.createDataFrame(rows, schemas.QUALITY_RESULTS)
    with pytest.raises(Exception, match="status is neither pass nor fail"):
        guarded.append(*pipeline.AUDIT, audit(AUDIT[1:2]))
    with pytest.raises(ValueError, match="repeat a payload_hash"):
        guarded.append(*pipeline.WEATHER, ingest.with_payload_hash(weather_df(spark, [(9, "b", '{"x":2}', T0)])))
    guarded.append(*pipeline.AUDIT, audit(AUDIT[:1]))
    assert guarded.read(*pipeline.AUDIT, schemas.QUALITY_RESULTS).count() == 2


def test_every_rule_has_a_reason(spark):
    for table, (schema, _) in rules.TABLES.items():
        row = spark.createDataFrame([tuple(None for _ in schema)], schema).select(rules.broken_rule(table).alias("r")).first()
        assert row.r.endswith("is null")
