"""The daily job: load, gate, build and publish, then test.

Steps, in order: the weather and fleet loads (independent), the raw-data
quality gate with its audit append, the clean models (session views), the fact
and both marts (new table versions), and the thirty column tests.  Any failure
stops the later steps; published tables then stay as they were, because every
write is a new version that only becomes current once committed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwx.operators import history, ingest, marts, quality, staging
from fleetwx.operators import join as joins
from fleetwx.schemas import (
    FLEET_QUARANTINE,
    FLEET_RECORD_KEYS,
    FLEET_VEHICLES,
    QUALITY_RESULTS,
    SIGNAL_SCHEMA,
    STAGE_WEATHER_COLUMNS,
    VEHICLE_HISTORY,
    WEATHER_RESPONSES,
    WEATHER_STORE,
)
from fleetwx.sources import fleet_json, landing
from fleetwx.sources.warehouse import Warehouse

WEATHER = ("raw", "weather_api_responses")
FLEET = ("raw", "ev_fleet_records")
AUDIT = ("validation", "data_quality_results")
CLEAN_WEATHER = ("clean", "stg_weather_data")
CLEAN_WEATHER_PROGRESS = ("clean", "stg_weather_data_progress")
_PROGRESS = T.StructType([T.StructField("last_segment", T.LongType(), True)])
_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()), T.StructField("source", T.StringType()),
        T.StructField("location_query", T.StringType()), T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()), T.StructField("state_or_region", T.StringType()),
        T.StructField("weather_time_local", T.TimestampNTZType()), T.StructField("weather_date", T.DateType()),
        T.StructField("utc_offset_hours", T.DecimalType(18, 6)), T.StructField("temperature_c", T.DecimalType(18, 6)),
        T.StructField("weather_description", T.StringType()), T.StructField("wind_speed_kph", T.DecimalType(18, 6)),
        T.StructField("humidity_pct", T.DecimalType(18, 6)), T.StructField("precipitation_mm", T.DecimalType(18, 6)),
        T.StructField("fetched_at", T.TimestampType()), T.StructField("temperature_band", T.StringType()),
        T.StructField("localtime_text", T.StringType()),
    ]
)
FACT = ("analytics", "fct_ev_environmental_performance")
SUMMARY = ("analytics", "mart_region_environment_summary")
SIGNALS = ("analytics", "mart_charging_planning_signals")


class PipelineFailure(RuntimeError):
    """A step of the daily job failed; later steps did not run."""


class RejectedEnvelopes(PipelineFailure):
    """The weather batch held API error envelopes (its good payloads were stored)."""

    def __init__(self, message: str, load: "WeatherLoad"):
        super().__init__(message)
        self.load = load


class QualityGateFailure(PipelineFailure):
    """A raw-data check failed (its audit rows were committed)."""

    def __init__(self, message: str, appended: DataFrame):
        super().__init__(message)
        self.appended = appended


class ModelTestFailure(PipelineFailure):
    """A column test failed after publication (the new tables stay published)."""


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


# -- loads -----------------------------------------------------------------------
HASH_INDEX = ("raw", "weather_payload_hash_index")
_HASHES = T.StructType([T.StructField("payload_hash", T.StringType(), True)])


def stored_hashes(wh: Warehouse) -> DataFrame:
    """Digests of every stored payload.

    Rows written by the loads carry their digest.  A store that started from
    an existing table without digests gets them computed once, into an index
    table, instead of on every load.
    """
    base = wh.bases.get(WEATHER[1])
    if base is not None and "payload_hash" in wh.spark.read.parquet(base).columns:
        return wh.read(*WEATHER, WEATHER_STORE).select("payload_hash")
    if base is not None and wh.versions(*HASH_INDEX) == 0:
        base_rows = wh.spark.read.schema(WEATHER_RESPONSES).parquet(base)
        wh.replace(*HASH_INDEX, ingest.with_payload_hash(base_rows).select("payload_hash"), _HASHES)
    written = wh.read(*WEATHER, WEATHER_STORE, include_base=False).select("payload_hash")
    if base is None:
        return written
    return wh.read(*HASH_INDEX, _HASHES).unionByName(written)

@dataclass
class WeatherLoad:
    appended: DataFrame
    rejected: int
    quarantined: int


def ingest_weather_batch(wh: Warehouse, fetches: DataFrame, fail_on_rejections: bool = True) -> WeatherLoad:
    """Land one batch of responses into the raw store.

    Unparsable bodies go to quarantine, error envelopes to the rejection
    report, and only payloads new to the store are appended (one committed
    segment).  Then, if any envelope was rejected, the load fails.
    """
    spark = wh.spark
    classified = landing.classify_fetches(fetches).persist()
    accepted = ingest.hashed_accepted_fetches(fetches, classified).persist()
    try:
        quarantine_path = wh.append("raw", "weather_fetch_quarantine", landing.unparsable_fetches(fetches, classified))
        rejected_path = wh.append("raw", "weather_fetch_rejections", landing.rejected_envelopes(classified))
        store = wh.read(*WEATHER, WEATHER_STORE)
        appended = ingest.store_rows(
            ingest.append_new_payloads(fetches, store, stored_hashes=stored_hashes(wh), accepted=accepted)
        )
        appended_path = wh.append(*WEATHER, appended)
    finally:
        accepted.unpersist()
        classified.unpersist()
    n_rejected = spark.read.parquet(rejected_path).count()
    n_quarantined = spark.read.parquet(quarantine_path).count()
    load = WeatherLoad(spark.read.schema(WEATHER_STORE).parquet(appended_path), n_rejected, n_quarantined)
    if n_rejected and fail_on_rejections:
        raise RejectedEnvelopes(f"{n_rejected} weather responses were API error envelopes", load)
    return load


@dataclass
class FleetLoad:
    snapshot: DataFrame
    rejected_files: int


def ingest_fleet_files(wh: Warehouse, files: DataFrame, now: datetime | None = None) -> FleetLoad:
    """Upsert every accepted landed file into the fleet table; rejected files go to quarantine.

    Files are atomic: one invalid record rejects the whole file.  The new
    snapshot becomes current only when fully written.
    """
    spark = wh.spark
    parsed = fleet_json.parse_fleet_files(files).persist()
    try:
        quarantine_path = wh.append("raw", "fleet_file_quarantine", fleet_json.rejection_report(parsed))
        records = fleet_json.explode_records(parsed, accepted_only=True).drop("accepted", "valid")
        snapshot = wh.read(*FLEET, FLEET_VEHICLES)
        new_snapshot = ingest.upsert_fleet(snapshot, records, now or utc_now())
        published = wh.replace(*FLEET, new_snapshot, FLEET_VEHICLES)
    finally:
        parsed.unpersist()
    return FleetLoad(published, spark.read.parquet(quarantine_path).count())


RECORD_QUARANTINE = ("raw", "fleet_record_quarantine")
_INVALID = "file_id bigint, position bigint, reason string, record string"


def recover_rejected_files(wh: Warehouse, files: DataFrame, now: datetime | None = None) -> DataFrame:
    """Apply the valid records of all files, also of those rejected for a bad record; returns the fleet with its sources.

    All records take part in arrival order, so one that is recovered never replaces one
    that arrived later.  The fleet table is replaced once everything is computed and written.
    """
    parsed = fleet_json.parse_fleet_files(files).persist()
    try:
        known = wh.read(*RECORD_QUARANTINE, wh.spark.createDataFrame([], _INVALID).schema).select("file_id", "position")
        wh.append(*RECORD_QUARANTINE, fleet_json.invalid_records(parsed).join(known, ["file_id", "position"], "left_anti"))
        traced = ingest.traced_fleet(wh.read(*FLEET, FLEET_VEHICLES), fleet_json.valid_records(parsed))
        traced = wh.replace("raw", "fleet_record_sources", traced)
        loaded = F.coalesce("loaded_at", F.lit(now or utc_now()).cast("timestamp")).alias("loaded_at")
        wh.replace(*FLEET, traced.select(*FLEET_RECORD_KEYS, F.col("record").alias("payload"), loaded), FLEET_VEHICLES)
    finally:
        parsed.unpersist()
    return traced.select(*FLEET_RECORD_KEYS, "file_id", "position", F.coalesce("recovered", F.lit(False)).alias("recovered"))


HISTORY = ("clean", "ev_fleet_history")
HISTORY_QUARANTINE = ("clean", "ev_fleet_history_quarantine")


def load_history(wh: Warehouse, files: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Add every accepted file to the history of the fleet, which starts from ``snapshot``; returns the history.

    Only the operating days that the records are from are read and written.  Loading the
    same files again changes nothing.
    """
    parsed = fleet_json.parse_fleet_files(files).persist()
    try:
        known = wh.read(*HISTORY_QUARANTINE, FLEET_QUARANTINE).select("file_id")
        wh.append(*HISTORY_QUARANTINE, fleet_json.rejection_report(parsed).join(known, "file_id", "left_anti"))
        records = fleet_json.explode_records(parsed, accepted_only=True).select(*ingest.FLEET_ORDER, *FLEET_RECORD_KEYS)
        if wh.read_days(*HISTORY, VEHICLE_HISTORY).isEmpty():
            records = snapshot.select(*FLEET_RECORD_KEYS).unionByName(records, allowMissingColumns=True)
        days = [row[0] for row in records.select("operating_date").distinct().collect()]  # at most the days of the calendar
        wh.replace_days(*HISTORY, history.merged(wh.read_days(*HISTORY, VEHICLE_HISTORY, days), records), "operating_date")
    finally:
        parsed.unpersist()
    return wh.read_days(*HISTORY, VEHICLE_HISTORY)


# -- quality gate ----------------------------------------------------------------
def evaluate_checks(wh: Warehouse) -> DataFrame:
    return quality.run_checks(
        {quality.WEATHER_TABLE: wh.read(*WEATHER, WEATHER_STORE), quality.FLEET_TABLE: wh.read(*FLEET, FLEET_VEHICLES)}
    )


def validate_raw_data(wh: Warehouse, now: datetime | None = None, fail: bool = True, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate the four checks, append them to the audit log, then fail if any failed.

    ``tables`` stand in for the warehouse's raw tables, for checks of a part of their rows.
    The four result rows are tiny and are brought to the driver once.  If a
    check itself errors (unreadable temperature), nothing is appended.
    """
    spark = wh.spark
    results = (evaluate_checks(wh) if tables is None else quality.run_checks(tables)).collect()
    audit = wh.read(*AUDIT, QUALITY_RESULTS)
    first_id = ingest.next_id(audit)
    checked_at = now or utc_now()
    rows = [
        (first_id + i, r.check_name, r.layer_name, r.table_name, r.status, r.failed_count, r.details, checked_at)
        for i, r in enumerate(results)
    ]
    path = wh.append(*AUDIT, spark.createDataFrame(rows, QUALITY_RESULTS))
    appended = spark.read.schema(QUALITY_RESULTS).parquet(path)
    failing = [f"{r.check_name} failed_count={r.failed_count}" for r in results if r.status == "fail"]
    if failing and fail:
        raise QualityGateFailure("; ".join(failing), appended)
    return appended


# -- models ----------------------------------------------------------------------
@dataclass
class Models:
    stage_weather: DataFrame
    stage_fleet: DataFrame
    joined: DataFrame
    fact: DataFrame
    summary: DataFrame
    signals: DataFrame


def refresh_clean_weather(wh: Warehouse) -> DataFrame:
    """The clean weather model, maintained incrementally across runs of one warehouse.

    The first build reads the whole store.  Later builds fold only the store
    segments appended since the last build into the previous model (keeping
    the newest row per group is associative), so a daily run parses one day
    of payloads instead of the whole history.  The model keeps
    ``localtime_text`` for the next merge; a progress row records the last
    folded segment.  Folding a segment twice (after a crash between the two
    writes) gives the same model.
    """
    segments = wh.segments(*WEATHER)
    last = segments[-1][0] if segments else 0
    previous = None
    done = 0
    if wh.versions(*CLEAN_WEATHER) and wh.versions(*CLEAN_WEATHER_PROGRESS):
        done = wh.read(*CLEAN_WEATHER_PROGRESS, _PROGRESS).first()[0]
        previous = wh.read(*CLEAN_WEATHER, _CLEAN_SCHEMA)
    if previous is None:
        return rebuild_clean_weather(wh, wh.read(*WEATHER, WEATHER_STORE))
    new_paths = [path for number, path in segments if number > done]
    if not new_paths:
        return previous
    appended = wh.spark.read.schema(WEATHER_STORE).parquet(*new_paths).drop("payload_hash")
    return _write_clean_weather(wh, staging.merge_stage_weather(previous, appended), last)


def rebuild_clean_weather(wh: Warehouse, store: DataFrame) -> DataFrame:
    """The clean weather model from all of ``store``, which holds everything that counts of the raw table."""
    segments = wh.segments(*WEATHER)
    model = staging.stage_from_typed(staging.parse_weather_with_local_text(store.drop("payload_hash")))
    return _write_clean_weather(wh, model, segments[-1][0] if segments else 0)


def _write_clean_weather(wh: Warehouse, model: DataFrame, last_segment: int) -> DataFrame:
    model = wh.replace(*CLEAN_WEATHER, model.select(*_CLEAN_SCHEMA.fieldNames()), _CLEAN_SCHEMA)
    wh.replace(*CLEAN_WEATHER_PROGRESS, wh.spark.createDataFrame([(last_segment,)], _PROGRESS), _PROGRESS)
    return model


def build_fact(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Register the three clean views and publish the vehicle fact; returns all four.

    The clean weather model is a written table, refreshed incrementally (the
    join reads it several times).
    """
    weather_stage = refresh_clean_weather(wh).select(*STAGE_WEATHER_COLUMNS)
    fleet_stage = staging.stage_fleet(wh.read(*FLEET, FLEET_VEHICLES))
    joined = joins.join_fleet_weather(fleet_stage, weather_stage)
    weather_stage.createOrReplaceTempView("clean_stg_weather_data")
    fleet_stage.createOrReplaceTempView("clean_stg_ev_fleet_records")
    joined.createOrReplaceTempView("clean_int_ev_weather_joined")
    return weather_stage, fleet_stage, joined, wh.replace(*FACT, marts.vehicle_fact(joined))


def regional_summary(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """The summary of the vehicle fact, from counted temperatures instead of its many rows."""
    return marts.region_summary(marts.vehicle_fact(joins.join_fleet_temperatures(fleet_stage, weather_stage)))


def build_models(wh: Warehouse) -> Models:
    """Publish the fact and both marts as new versions."""
    weather_stage, fleet_stage, joined, fact = build_fact(wh)
    summary = wh.replace(*SUMMARY, regional_summary(fleet_stage, weather_stage))
    signals = wh.replace(*SIGNALS, marts.charging_signals(summary), SIGNAL_SCHEMA)
    return Models(weather_stage, fleet_stage, joined, fact, summary, signals)


# -- column tests ----------------------------------------------------------------
UNIQUE_COLUMNS = (
    ("weather_responses", "id"), ("weather_responses", "payload_hash"), ("fleet_vehicles", "vehicle_id"),
    ("stage_weather", "id"), ("stage_fleet", "vehicle_id"), ("join_fleet_weather", "vehicle_id"),
    ("vehicle_fact", "vehicle_id"),
)


def declared_unique(relations: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    return [(rel, relations[rel], col) for rel, col in UNIQUE_COLUMNS]


def declared_tests(relations: dict[str, DataFrame]) -> tuple[list, list]:
    """The 23 not-null and 7 unique tests over the named relations."""
    not_null_spec = {
        "weather_responses": ("id", "location_query", "payload", "fetched_at", "payload_hash"),
        "fleet_vehicles": ("vehicle_id", "city", "observed_efficiency_kwh_per_100km"),
        "stage_weather": ("id", "city", "temperature_c", "weather_date"),
        "stage_fleet": ("vehicle_id", "city", "observed_efficiency_kwh_per_100km"),
        "join_fleet_weather": ("vehicle_id", "operational_risk_label"),
        "vehicle_fact": ("vehicle_id", "region", "city"),
        "region_summary": ("region", "city"),
        "charging_signals": ("charging_planning_signal",),
    }
    not_null = [(rel, relations[rel], col) for rel, cols in not_null_spec.items() for col in cols]
    return not_null, declared_unique(relations)


def model_relations(weather_store: DataFrame, fleet: DataFrame, models: Models) -> dict[str, DataFrame]:
    return {
        "weather_responses": ingest.with_payload_hash(weather_store),
        "fleet_vehicles": fleet,
        "stage_weather": models.stage_weather,
        "stage_fleet": models.stage_fleet,
        # The fact is the join's rows narrowed, one to one, so the join's
        # vehicle_id and label tests read the published fact instead of
        # evaluating the join again.
        "join_fleet_weather": models.fact,
        "vehicle_fact": models.fact,
        "region_summary": models.summary,
        "charging_signals": models.signals,
    }


def run_model_tests(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per declared column test with its failures and status."""
    return quality.column_tests(*declared_tests(relations))


def unique_violations(relations: dict[str, DataFrame]) -> DataFrame:
    """Values breaking each declared uniqueness test, with their row counts."""
    frames = [quality.unique_values_repeated(df, rel, col) for rel, df, col in declared_unique(relations)]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# -- the whole day ---------------------------------------------------------------
def daily_run(wh: Warehouse, fetches: DataFrame, files: DataFrame, now: datetime | None = None) -> DataFrame:
    """Run the daily job and return the published charging signals.

    Raises ``PipelineFailure`` when a load, the gate or a column test fails;
    tables published before the failure stay as they are.
    """
    now = now or utc_now()
    failures: list[PipelineFailure] = []
    try:
        ingest_weather_batch(wh, fetches)
    except RejectedEnvelopes as error:
        failures.append(error)
    ingest_fleet_files(wh, files, now)
    if failures:
        raise failures[0]
    validate_raw_data(wh, now)
    models = build_models(wh)
    relations = model_relations(wh.read(*WEATHER, WEATHER_STORE), wh.read(*FLEET, FLEET_VEHICLES), models)
    tests = run_model_tests(relations).collect()
    failed = [f"{t.relation}.{t.column_name} {t.test} failures={t.failures}" for t in tests if t.status == "fail"]
    if failed:
        raise ModelTestFailure("; ".join(failed))
    return models.signals
