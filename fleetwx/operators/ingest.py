"""Idempotent loads: append unseen weather payloads, upsert fleet records.

Weather payloads are identified by a digest of their canonical content; a
payload already stored, or seen earlier in the same batch, is never added
again, so replaying a batch adds nothing.  The fleet table holds one current
row per vehicle and takes each vehicle's last record in arrival order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.functions.canonical import payload_hash
from fleetwx.schemas import FLEET_RECORD_KEYS, FLEET_VEHICLES, WEATHER_STORE
from fleetwx.sources import landing

WEATHER_SOURCE = "weather_api"
ARRIVAL = ("landed_at", "fetched_at", "fetch_id")
FLEET_ORDER = ("arrived_at", "file_name", "file_id", "position")
MOST_SENT_VEHICLES = 2_000_000  # ids that every task may hold, about 100 bytes each


def _now(now: datetime | None) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def with_payload_hash(store: DataFrame) -> DataFrame:
    """Store rows with ``payload_hash``, computing it only where the row lacks one."""
    if "payload_hash" not in store.columns:
        store = store.withColumn("payload_hash", F.lit(None).cast("string"))
    # The digest runs in Python on every row, so rows that have one send it no payload.
    missing = F.when(F.col("payload_hash").isNull(), F.col("payload"))
    return store.withColumn("payload_hash", F.coalesce(F.col("payload_hash"), payload_hash(missing)))


def stored_payload_hashes(store: DataFrame) -> DataFrame:
    """Distinct digests of the stored payloads (one narrow column for the anti join)."""
    hashes = with_payload_hash(store).select("payload_hash")
    return hashes.where(F.col("payload_hash").isNotNull()).distinct()


def hashed_accepted_fetches(fetches: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Accepted landed bodies with their digest: fetch_id, location_query, payload, fetched_at, landed_at, payload_hash."""
    return landing.accepted_fetches(fetches, classified).select(
        "fetch_id", "location_query", F.col("body").alias("payload"), "fetched_at", "landed_at",
        payload_hash(F.col("body")).alias("payload_hash"),
    )


def new_payloads(accepted: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Accepted bodies whose digest is not stored, first arrival winning; no ids yet.

    ``accepted`` comes from ``hashed_accepted_fetches``; ``stored_hashes`` is
    the stored digest column.  The stored digests are first narrowed to those
    the batch holds (a semi join whose build side is the batch, usually small
    enough to broadcast), so the store is scanned once and never shuffled.
    First arrival is the least (landed_at, fetched_at, fetch_id).  A body without
    a digest could never be recognised when it comes again, so it is not stored.
    """
    accepted = accepted.where(F.col("payload_hash").isNotNull())
    batch_hashes = accepted.select("payload_hash").distinct()
    seen = stored_hashes.select("payload_hash").join(batch_hashes, "payload_hash", "left_semi").distinct()
    unseen = accepted.join(seen, "payload_hash", "left_anti")
    first = Window.partitionBy("payload_hash").orderBy(*ARRIVAL)
    return unseen.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def next_id(store: DataFrame) -> int:
    """One more than the greatest stored id (1 for an empty store); a single scalar aggregate."""
    top = store.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def append_new_payloads(
    fetches: DataFrame, store: DataFrame, first_id: int | None = None, stored_hashes: DataFrame | None = None,
    accepted: DataFrame | None = None,
) -> DataFrame:
    """New payloads with fresh ids above every stored id and the 'weather_api' source.

    Ids follow arrival, so that of two fetches at one time the later arrival counts as
    newer.  They are unique but not dense: rows are dealt by ranges of arrival, and each
    gets ``first_id`` plus Spark's partition-aware increasing id, so no task has to number
    rows globally.  Materialise the
    result once (write it) before using it twice, so every use sees the same ids.
    ``stored_hashes`` defaults to digests computed from the store's payloads.
    """
    start = next_id(store) if first_id is None else first_id
    hashes = stored_payload_hashes(store) if stored_hashes is None else stored_hashes
    rows = new_payloads(hashed_accepted_fetches(fetches) if accepted is None else accepted, hashes)
    rows = rows.repartitionByRange(*ARRIVAL).sortWithinPartitions(*ARRIVAL)
    return rows.select(
        (F.lit(start).cast("long") + F.monotonically_increasing_id()).alias("id"),
        "fetch_id", F.lit(WEATHER_SOURCE).alias("source"), "location_query", "payload", "fetched_at", "payload_hash",
    )


def store_rows(appended: DataFrame) -> DataFrame:
    """Appended payloads in the store's column order."""
    return appended.select(*WEATHER_STORE.fieldNames())


def duplicate_payload_report(fetches: DataFrame, store: DataFrame) -> DataFrame:
    """Payloads delivered at least twice across the store and accepted landed bodies."""
    stored = with_payload_hash(store).select("payload_hash", "location_query", "fetched_at")
    landed = landing.accepted_fetches(fetches).select(
        payload_hash(F.col("body")).alias("payload_hash"), "location_query", "fetched_at"
    )
    return (
        stored.unionByName(landed)
        .groupBy("payload_hash")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("location_query").alias("query_count"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


# -- fleet ---------------------------------------------------------------------
def latest_records(records: DataFrame) -> DataFrame:
    """Each vehicle's last record in arrival order, with how many records it had."""
    order = F.struct(*[F.col(c) for c in FLEET_ORDER])
    fields = F.struct(*[F.col(k) for k in FLEET_RECORD_KEYS], F.col("record"))
    return records.groupBy("vehicle_id").agg(
        F.max_by(fields, order).alias("_last"), F.count(F.lit(1)).alias("records")
    )


def upsert_fleet(snapshot: DataFrame, records: DataFrame, now: datetime | None = None, few: bool = False) -> DataFrame:
    """The fleet table after applying ``records`` (accepted, in arrival order) to ``snapshot``.

    Every touched vehicle takes all columns of its last record, even an older
    operating date, with ``loaded_at`` = ``now``; untouched vehicles keep their
    row exactly.  With ``few`` records (at most ``MOST_SENT_VEHICLES``) the touched ids go to
    every task, so that the snapshot, far larger than a batch, is not shuffled.
    """
    touched = latest_records(records).select(
        *[F.col(f"_last.{k}").alias(k) for k in FLEET_RECORD_KEYS],
        F.col("_last.record").alias("payload"),
        _now(now).alias("loaded_at"),
    )
    ids = records.select("vehicle_id").distinct()
    kept = snapshot.join(F.broadcast(ids) if few else ids, "vehicle_id", "left_anti")
    return kept.select(*FLEET_VEHICLES.fieldNames()).unionByName(touched.select(*FLEET_VEHICLES.fieldNames()))


def traced_fleet(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """As ``upsert_fleet`` without payloads, with the file and position of the record that last set each vehicle.

    ``file_id`` and ``position`` are null for vehicles that no record sets.  ``recovered``
    comes along if ``records`` have it.
    """
    order = F.struct(*[F.col(c) for c in FLEET_ORDER])
    source = [c for c in ("file_id", "position", "recovered") if c in records.columns]
    last = records.groupBy("vehicle_id").agg(F.max_by(F.struct(*[c for c in FLEET_RECORD_KEYS if c != "vehicle_id"], *source, "record"), order).alias("_last"))
    touched = last.select("vehicle_id", "_last.*")
    kept = snapshot.join(touched.select("vehicle_id"), "vehicle_id", "left_anti").withColumnRenamed("payload", "record")
    return kept.select(*FLEET_RECORD_KEYS, "record", "loaded_at").unionByName(touched, allowMissingColumns=True)


def fleet_upsert_diff(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Per vehicle in accepted files: insert or update, record count, old and new date, moved back."""
    last = latest_records(records).select(
        "vehicle_id", F.col("records").cast("long").alias("records"),
        F.col("_last.operating_date").alias("new_operating_date"),
    )
    old = snapshot.select("vehicle_id", F.col("operating_date").alias("old_operating_date"), F.lit(True).alias("_known"))
    return last.join(old, "vehicle_id", "left").select(
        "vehicle_id",
        F.when(F.col("_known"), F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "records", "old_operating_date", "new_operating_date",
        F.coalesce(F.col("new_operating_date") < F.col("old_operating_date"), F.lit(False)).alias("moved_back"),
    )
