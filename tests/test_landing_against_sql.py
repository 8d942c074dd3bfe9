"""Landing and fleet-file rules match their plain-SQL statements on generated tables."""

import os

import pytest

from fleetwx.plans import jobs
from fleetwx.sources import fleet_json_sql, landing_sql
from tests.oracle import assert_matches

CASES = {
    "clean_locations": landing_sql.CLEAN_LOCATIONS_SQL,
    "location_fetch_status": landing_sql.LOCATION_FETCH_STATUS_SQL,
    "reject_error_payloads": landing_sql.REJECT_ERROR_PAYLOADS_SQL,
    "rejected_payload_summary": landing_sql.REJECTED_PAYLOAD_SUMMARY_SQL,
    "read_fleet_json": fleet_json_sql.READ_FLEET_JSON_SQL,
    "fleet_batch_rejections": fleet_json_sql.FLEET_BATCH_REJECTIONS_SQL,
    "fleet_upsert_diff": fleet_json_sql.FLEET_UPSERT_DIFF_SQL,
    "ingest_fleet_files": fleet_json_sql.INGEST_FLEET_FILES_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    assert_matches(getattr(jobs, name)(spark, data_dir), CASES[name], data_dir)
