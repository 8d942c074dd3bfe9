"""Incremental weather ingestion: landed responses into the raw store, micro-batch by micro-batch.

Every micro-batch runs the batch load's rules against the store as it is at
that moment: junk bodies are quarantined, error envelopes reported, and only
payloads unseen in the store are appended with new ids.  Because the check is
against the stored digests themselves, there is no time limit on duplicates
and no streaming state to expire; a replayed micro-batch finds its payloads
already stored and adds nothing.  Rejected envelopes fail the job only after
the stream has ended, so they never block the remaining input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetwx.operators import ingest
from fleetwx.plans.pipeline import WEATHER, RejectedEnvelopes, WeatherLoad, stored_hashes
from fleetwx.schemas import WEATHER_FETCHES, WEATHER_QUARANTINE, WEATHER_REJECTIONS, WEATHER_STORE
from fleetwx.sources import landing
from fleetwx.sources.warehouse import Warehouse
from fleetwx.streaming.runner import each_batch, file_stream, run_available

QUARANTINE = ("raw", "weather_fetch_quarantine")
REJECTIONS = ("raw", "weather_fetch_rejections")


def load_batch(wh: Warehouse, stream_name: str):
    """What a micro-batch of landed responses does to the raw store."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        classified = landing.classify_fetches(batch).persist()
        accepted = ingest.hashed_accepted_fetches(batch, classified).persist()
        try:
            key = f"{stream_name}-{epoch_id:09d}"
            wh.put_segment(*QUARANTINE, key, landing.unparsable_fetches(batch, classified))
            wh.put_segment(*REJECTIONS, key, landing.rejected_envelopes(classified))
            store = wh.read(*WEATHER, WEATHER_STORE)
            new = ingest.append_new_payloads(batch, store, stored_hashes=stored_hashes(wh), accepted=accepted)
            wh.append(*WEATHER, ingest.store_rows(new))
        finally:
            accepted.unpersist()
            classified.unpersist()

    return apply


@dataclass
class StreamReport:
    store: DataFrame
    rejected: int
    quarantined: int


def ingest_weather_stream(
    spark: SparkSession,
    landing_path: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    fail_on_rejections: bool = True,
    name: str = "weather_ingest",
) -> StreamReport:
    """Ingest every landed response file not yet processed, then stop.

    Raises ``RejectedEnvelopes`` after the stream ends if a batch of this run
    held error envelopes; the stored rows stay.  Envelopes of earlier runs were
    reported then and do not count again.
    """
    before = {table: set(wh.keyed_segments(*table)) for table in (REJECTIONS, QUARANTINE)}
    stream = file_stream(spark, landing_path, WEATHER_FETCHES, files_per_batch)
    run_available(each_batch(stream, load_batch(wh, name)), checkpoint, name)

    def added(table: tuple[str, str], schema: StructType) -> int:
        paths = [path for key, path in wh.keyed_segments(*table).items() if key not in before[table]]
        return spark.read.schema(schema).parquet(*paths).select("fetch_id").distinct().count() if paths else 0

    rejected, quarantined = added(REJECTIONS, WEATHER_REJECTIONS), added(QUARANTINE, WEATHER_QUARANTINE)
    report = StreamReport(wh.read(*WEATHER, WEATHER_STORE), rejected, quarantined)
    if rejected and fail_on_rejections:
        raise RejectedEnvelopes(
            f"{rejected} weather responses were API error envelopes",
            WeatherLoad(report.store, rejected, quarantined),
        )
    return report

