"""Text after a JSON value, bases with keyed segments, restarted streams and missing keys."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fleetwx import schemas
from fleetwx.functions import json_fields
from fleetwx.operators import ingest, marts
from fleetwx.plans.pipeline import RejectedEnvelopes
from fleetwx.sources import http, landing
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming.weather_ingest import ingest_weather_stream
from tests.builders import T0, fetches_df, payload, weather_df

# Made up for the test: valid JSON followed by other text.
TRAILING = ['{"a":1},"end of the text"]', '{"a": 1} junk', '{"a": 1}{"b": 2}', '{"a": 1}]', '{"a": 1}, {"b": 2}', '{"a": 1},', "", "junk", '{"a": ']


def test_only_a_single_value_parses(spark):
    good = ['{"a": 1}', ' \n{"a": [1, "x]"]} ', "[1, 2]", "5"]
    rows = spark.createDataFrame([(t,) for t in TRAILING + good], "t string").select("t", json_fields.parse(F.col("t")).isNotNull().alias("ok"))
    assert {r.t for r in rows.collect() if r.ok} == set(good)


def test_bodies_with_trailing_text_are_quarantined_and_never_stored(spark):
    fetches = fetches_df(spark, [(k, "x", body, T0, T0) for k, body in enumerate([*TRAILING, payload()])])
    assert landing.unparsable_fetches(fetches).count() == len(TRAILING)
    store = weather_df(spark, []).withColumn("payload_hash", F.lit(None).cast("string"))
    first = ingest.store_rows(ingest.append_new_payloads(fetches, store))
    rows = spark.createDataFrame(first.collect(), schemas.WEATHER_STORE)
    assert rows.count() == 1 and ingest.append_new_payloads(fetches, rows).count() == 0


def test_base_stays_readable_beside_keyed_segments(spark, scratch_dir):
    base = os.path.join(scratch_dir, "base")
    weather_df(spark, [(1, "x", payload(), T0), (2, "y", payload(), T0)]).write.parquet(base)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), {"weather_api_responses": base})
    row = weather_df(spark, [(3, "z", payload(), T0)]).withColumn("payload_hash", F.lit("h"))
    wh.put_segment("raw", "weather_api_responses", "one", row.select(*schemas.WEATHER_STORE.fieldNames()))
    assert wh.read("raw", "weather_api_responses", schemas.WEATHER_STORE).count() == 3


def test_versions_are_ordered_by_number(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    for version, value in (("999999", 1), ("1000000", 2)):
        spark.range(value).write.parquet(os.path.join(wh.table_path("clean", "t"), f"v={version}"))
    assert wh.read("clean", "t", spark.range(1).schema).count() == 2


def test_envelopes_fail_only_the_run_that_reads_them(spark, scratch_dir):
    landed, wh = os.path.join(scratch_dir, "landed"), Warehouse(spark, os.path.join(scratch_dir, "wh"))
    envelope = json.dumps({"success": False, "error": {"code": 1, "type": "made_up"}})
    fetches_df(spark, [(1, "x", envelope, T0, T0)]).write.mode("append").parquet(landed)
    run = lambda: ingest_weather_stream(spark, landed, wh, os.path.join(scratch_dir, "progress"))
    with pytest.raises(RejectedEnvelopes):
        run()
    fetches_df(spark, [(2, "x", payload(), T0, T0)]).write.mode("append").parquet(landed)
    report = run()
    assert (report.rejected, report.store.count()) == (0, 1)


def test_missing_access_key_fails_early():
    with pytest.raises(ValueError, match="access key"):
        http.HttpTransport("http://localhost/current", " ")


def test_rows_with_a_digest_send_no_payload_to_python(spark):
    store = weather_df(spark, [(1, "x", payload(), T0)]).withColumn("payload_hash", F.lit("known"))
    assert ingest.with_payload_hash(store).first().payload_hash == "known"
    plan = ingest.with_payload_hash(store.repartition(2, "payload_hash"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_digest_batch(CASE WHEN" in plan or "_digest_batch" not in plan


def test_small_groups_with_null_keys_are_counted_exactly(spark):
    rows = [(None, None, f"v{k}") for k in range(100)]
    fact = spark.createDataFrame(rows, "region string, city string, vehicle_id string").selectExpr(
        "*", "CAST(NULL AS DATE) operating_date", "'normal' operational_risk_label", *[f"CAST(1 AS DECIMAL(8, 2)) {c}" for c in (
            "temperature_c", "observed_efficiency_kwh_per_100km", "efficiency_penalty_pct", "estimated_range_km")])
    assert marts.approx_region_summary(fact, 0.2).first().vehicle_count == 100
