"""Incremental fleet ingestion: landed fleet files applied to the fleet table as they arrive.

Each micro-batch judges its files (an invalid record rejects the whole file),
quarantines rejected files under a key of the micro-batch, applies the
accepted records to the current snapshot in arrival order and publishes the
result as a new snapshot version.  A replayed micro-batch re-applies the same
records and leaves the same values.  Files are expected to land in arrival
order, which the file source preserves.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from fleetwx.operators import ingest
from fleetwx.plans.pipeline import FLEET
from fleetwx.schemas import FLEET_FILES, FLEET_VEHICLES
from fleetwx.sources import fleet_json
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming.runner import each_batch, file_stream, run_available

QUARANTINE = ("raw", "fleet_file_quarantine")


def load_batch(wh: Warehouse, stream_name: str):
    """What a micro-batch of landed files does to the fleet table."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        now = datetime.now(timezone.utc)
        parsed = fleet_json.parse_fleet_files(batch).persist()
        try:
            wh.put_segment(*QUARANTINE, f"{stream_name}-{epoch_id:09d}", fleet_json.rejection_report(parsed))
            records = fleet_json.explode_records(parsed, accepted_only=True).drop("accepted", "valid")
            found = records.count()
            if found:  # files that were all rejected leave the fleet as it is
                snapshot = wh.read(*FLEET, FLEET_VEHICLES)
                few = found <= ingest.MOST_SENT_VEHICLES
                wh.replace(*FLEET, ingest.upsert_fleet(snapshot, records, now, few), FLEET_VEHICLES)
        finally:
            parsed.unpersist()

    return apply


def fleet_files_stream(
    spark: SparkSession,
    landing_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    name: str = "fleet_ingest",
) -> DataFrame:
    """Apply every landed fleet file not yet processed, then return the current fleet snapshot."""
    stream = file_stream(spark, landing_path, FLEET_FILES, files_per_batch)
    run_available(each_batch(stream, load_batch(wh, name)), checkpoint, name)
    return wh.read(*FLEET, FLEET_VEHICLES)
