"""One job per published query, each a function of ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Published tables and other
lasting state go to a folder of the same input under the session's shared folder
(``spark.checkpoint.dir``): a second call replaces the first one's tables, and their names in
the catalog move to the new rows.  Intermediate tables go to a fresh run folder.  Jobs
return what they read back, so the returned rows are the published ones.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwx import session
from fleetwx.operators import join as joins
from fleetwx.operators import history, ingest, marts, polling, quality, signal_changes, staging, weather_effect
from fleetwx.plans import backfill, migrate, pipeline, publish
from fleetwx.schemas import INPUT_SCHEMAS, SIGNAL_SCHEMA, WEATHER_RESPONSES, WEATHER_STORE
from fleetwx.sources import fleet_json, landing, state
from fleetwx.sources.tables import input_path, read_input, spread
from fleetwx.sources.warehouse import RAW_TABLES, Warehouse


def _prepare(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "weather_responses")


def _fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "fleet_vehicles")


def run_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a new run folder under the shared folder."""
    return Warehouse(spark, session.run_folder(spark, purpose))


def clean_weather(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The clean weather model written once to a run folder and read back.

    The join and the reports read the clean model several times (the join
    itself, its distinct keys); reading a narrow written table is
    far cheaper than parsing every stored payload again for each use, and it
    cuts the lineage so a lost executor does not redo the parse.
    """
    wh = wh or run_warehouse(spark, "clean_weather")
    return wh.replace("clean", "stg_weather_data", staging.stage_weather(_weather(spark, data_dir)))


def _staged(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> tuple[DataFrame, DataFrame]:
    return staging.stage_fleet(_fleet(spark, data_dir)), clean_weather(spark, data_dir, wh)


def _fact(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    fleet, weather = _staged(spark, data_dir, wh)
    return marts.vehicle_fact(joins.join_fleet_weather(fleet, weather))


# -- clean models --------------------------------------------------------------
def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every stored weather payload."""
    _prepare(spark)
    return staging.parse_weather(_weather(spark, data_dir))


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest fetch per location query and local-time text."""
    _prepare(spark)
    return staging.latest_observation(_weather(spark, data_dir))


def stage_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weather model."""
    _prepare(spark)
    return staging.stage_weather(_weather(spark, data_dir))


def stage_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fleet model."""
    _prepare(spark)
    return staging.stage_fleet(_fleet(spark, data_dir))


def join_fleet_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles joined to the weather of their city and day, with risk labels."""
    _prepare(spark)
    fleet, weather = _staged(spark, data_dir)
    return joins.join_fleet_weather(fleet, weather)


# -- published tables ----------------------------------------------------------
def published_warehouse(spark: SparkSession, data_dir: str, purpose: str = "published") -> Warehouse:
    """The lasting warehouse of this input's weather and fleet, whose tables a new run replaces."""
    paths = [input_path(data_dir, name) for name in ("weather_responses", "fleet_vehicles", "quality_results")]
    return Warehouse(spark, state.stable_folder(spark, purpose, paths), bases=_bases(data_dir))


def vehicle_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vehicle fact and publish it in place of the last one; returns the published rows."""
    _prepare(spark)
    wh = published_warehouse(spark, data_dir)
    fact = pipeline.build_fact(wh)[3]
    wh.name_table(*pipeline.FACT)
    return fact


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the fact and the regional summary; returns the summary."""
    _prepare(spark)
    wh = published_warehouse(spark, data_dir)
    weather, fleet, _, _ = pipeline.build_fact(wh)
    summary = wh.replace(*pipeline.SUMMARY, pipeline.regional_summary(fleet, weather))
    for table in (pipeline.FACT, pipeline.SUMMARY):
        wh.name_table(*table)
    return summary


def charging_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the fact, the summary and the charging signals; returns the signals."""
    _prepare(spark)
    wh = published_warehouse(spark, data_dir)
    signals = pipeline.build_models(wh).signals
    for table in (pipeline.FACT, pipeline.SUMMARY, pipeline.SIGNALS):
        wh.name_table(*table)
    return signals


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six models under stable names; lists each with its rows."""
    _prepare(spark)
    wh = published_warehouse(spark, data_dir)
    publish.publish_models(wh)
    return publish.published_relations(wh)


def recover_blocked_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failing raw rows, pass the gate, publish the models; returns the charging signals."""
    _prepare(spark)
    return publish.recover_blocked_run(published_warehouse(spark, data_dir, "recovered")).signals


def migrate_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw and audit stores into typed tables with write rules; counts stored and rejected rows."""
    _prepare(spark)
    paths = [input_path(data_dir, name) for name in ("weather_responses", "fleet_vehicles", "quality_results")]
    wh = Warehouse(spark, state.stable_folder(spark, "typed-store", paths))
    return migrate.migrate_raw_store(wh, {
        "weather_api_responses": weather_with_digests(spark, data_dir), "ev_fleet_records": _fleet(spark, data_dir),
        "data_quality_results": read_input(spark, data_dir, "quality_results")})


def charging_signals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charging signals computed lazily end to end, without publishing anything."""
    _prepare(spark)
    return marts.charging_signals(marts.region_summary(_fact(spark, data_dir)))


def approx_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional summary with sketch-based vehicle counts (exact for small groups).

    The fact and the sketched summary are read twice (for the recount of small
    groups), so both are written first.  The fact counts equal temperatures of a city and day.
    """
    _prepare(spark)
    wh = run_warehouse(spark, "approx_region_summary")
    fact = marts.vehicle_fact(joins.join_fleet_temperatures(*_staged(spark, data_dir, wh)))
    fact = wh.replace("analytics", "counted_vehicle_facts", fact)
    return marts.with_small_groups_recounted(wh.replace("analytics", "sketched_summary", marts.sketched_summary(fact)), fact)


# -- reports on the join -------------------------------------------------------
def unmatched_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles without weather and whether their city is known on any day."""
    _prepare(spark)
    fleet, weather = _staged(spark, data_dir)
    return joins.unmatched_vehicles(fleet, weather)


def join_fanout_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles the join repeats, with match counts and temperature spread."""
    _prepare(spark)
    fleet, weather = _staged(spark, data_dir)
    return joins.join_fanout_vehicles(fleet, weather)


def risk_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and vehicles per region and risk label."""
    _prepare(spark)
    return marts.risk_label_counts(_fact(spark, data_dir))


def penalty_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean penalty and range per model and temperature band."""
    _prepare(spark)
    return marts.penalty_by_temperature_band(_fact(spark, data_dir))


def city_day_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations per join city key and local day."""
    _prepare(spark)
    return marts.city_day_weather_coverage(staging.stage_weather(_weather(spark, data_dir)))


def last_known_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles without weather on their day, with the last earlier weather of their city."""
    _prepare(spark)
    return joins.last_known_weather(*_staged(spark, data_dir))


def weather_adjusted_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's penalty against what its model shows at its temperature."""
    _prepare(spark)
    return weather_effect.weather_adjusted_penalty(*_staged(spark, data_dir))


def freezing_weather_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging signals per region and city, as they are and as they would be on a freezing day."""
    _prepare(spark)
    return weather_effect.freezing_weather_signals(*_staged(spark, data_dir))


def city_match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched vehicles per city text, and how many would match after trimming or normalising."""
    _prepare(spark)
    fleet, weather = _staged(spark, data_dir)
    return joins.city_match_diagnostics(fleet, weather)


def model_region_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean efficiency metrics per vehicle model and business region."""
    _prepare(spark)
    return marts.model_region_efficiency(staging.stage_fleet(_fleet(spark, data_dir)))


# -- the fleet over time ---------------------------------------------------------
def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of the fleet after the snapshot and all accepted files."""
    _prepare(spark)
    paths = [input_path(data_dir, name) for name in ("fleet_vehicles", "fleet_files")]
    wh = Warehouse(spark, state.stable_folder(spark, "history", paths))
    return pipeline.load_history(wh, read_input(spark, data_dir, "fleet_files"), _fleet(spark, data_dir))


def efficiency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's penalty and temperature against its previous operating day."""
    return history.efficiency_changes(vehicle_history(spark, data_dir), clean_weather(spark, data_dir))


def charging_signal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each city has had its charging signal, from every operating day of its vehicles."""
    return history.charging_signal_periods(vehicle_history(spark, data_dir))


# -- checks --------------------------------------------------------------------
def _single_check(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    _prepare(spark)
    check = quality.CHECKS_BY_NAME[name]
    table = _weather(spark, data_dir) if check.table == quality.WEATHER_TABLE else _fleet(spark, data_dir)
    return quality.check_result(table, check)


def check_weather_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads without a top-level location key."""
    return _single_check(spark, data_dir, "weather_payload_has_location")


def check_weather_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads with a temperature outside -60..60 C."""
    return _single_check(spark, data_dir, "weather_temperature_in_reasonable_range")


def check_fleet_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet rows with zero or negative observed efficiency."""
    return _single_check(spark, data_dir, "ev_efficiency_positive")


def check_fleet_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet rows with a missing or blank city."""
    return _single_check(spark, data_dir, "ev_city_present")


def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {quality.WEATHER_TABLE: _weather(spark, data_dir), quality.FLEET_TABLE: _fleet(spark, data_dir)}


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four raw-data checks, one row each, no side effects."""
    _prepare(spark)
    return quality.run_checks(_raw_tables(spark, data_dir))


def failing_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored weather rows that fail the location or temperature check."""
    _prepare(spark)
    return quality.failing_weather_rows(_weather(spark, data_dir))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every column of the two clean models."""
    _prepare(spark)
    fleet, weather = _staged(spark, data_dir)
    return quality.not_null_profile({"stage_weather": weather, "stage_fleet": fleet})


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of the newest weather fetch and fleet load at the default reporting time."""
    _prepare(spark)
    return quality.source_freshness(_weather(spark, data_dir), _fleet(spark, data_dir))


def quality_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest result and failure streak of every check in the audit log."""
    _prepare(spark)
    return quality.quality_status_latest(read_input(spark, data_dir, "quality_results"))


# -- landing and loads ---------------------------------------------------------
def _bases(data_dir: str) -> dict[str, str]:
    return {
        "weather_api_responses": input_path(data_dir, "weather_responses"),
        "ev_fleet_records": input_path(data_dir, "fleet_vehicles"),
        "data_quality_results": input_path(data_dir, "quality_results"),
    }


def _digested_bases(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return _bases(data_dir) | {"weather_api_responses": _digested_weather(spark, data_dir)}


def weather_with_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored weather rows with their payloads' digests, which are computed once for the same input."""
    return spread(spark.read.schema(WEATHER_STORE).parquet(_digested_weather(spark, data_dir)))


def _digested_weather(spark: SparkSession, data_dir: str) -> str:
    path = input_path(data_dir, "weather_responses")
    wh = Warehouse(spark, state.stable_folder(spark, "digested", [path]))
    stored = wh.keyed_segments(*pipeline.WEATHER).get("base")
    if stored is None:
        rows = ingest.with_payload_hash(spread(spark.read.schema(WEATHER_RESPONSES).parquet(path)))
        stored = wh.put_segment(*pipeline.WEATHER, "base", rows.select(*WEATHER_STORE.fieldNames()))
    return stored


def store_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A warehouse in a new run folder whose raw and audit tables start from the given tables."""
    return Warehouse(spark, session.run_folder(spark, purpose), bases=_digested_bases(spark, data_dir))


def resumed_warehouse(spark: SparkSession, data_dir: str, purpose: str, digests: bool = True) -> Warehouse:
    """As ``store_warehouse``, but in the folder of the last run over the same input if that was stopped.

    Without ``digests`` no stored payload is read or written for them; jobs that load no weather need none.
    """
    paths = [input_path(data_dir, name) for name in INPUT_SCHEMAS]
    bases = _digested_bases(spark, data_dir) if digests else _bases(data_dir)
    return Warehouse(spark, state.resumable_folder(spark, purpose, paths), bases=bases)


def clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed query texts a fetch run sends."""
    _prepare(spark)
    return landing.clean_locations(read_input(spark, data_dir, "locations"))


def location_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payloads and newest fetch per configured location query."""
    _prepare(spark)
    return landing.location_fetch_status(read_input(spark, data_dir, "locations"), _weather(spark, data_dir))


def location_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured location and day: weather fetches received, and how long a gap has lasted."""
    _prepare(spark)
    return polling.location_polling_gaps(
        read_input(spark, data_dir, "locations"), _weather(spark, data_dir), read_input(spark, data_dir, "weather_fetches"))


def reject_error_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses split into parsed bodies and API error envelopes."""
    _prepare(spark)
    return landing.reject_error_payloads(read_input(spark, data_dir, "weather_fetches"))


def rejected_payload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error envelopes per location query and error type."""
    _prepare(spark)
    return landing.rejected_payload_summary(read_input(spark, data_dir, "weather_fetches"))


def payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical-content digest of every stored payload."""
    _prepare(spark)
    return ingest.with_payload_hash(_weather(spark, data_dir)).select("id", "payload_hash")


def append_new_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed bodies new to the store, with fresh ids (nothing is written)."""
    _prepare(spark)
    return ingest.append_new_payloads(read_input(spark, data_dir, "weather_fetches"), weather_with_digests(spark, data_dir))


def duplicate_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once across the store and the landing."""
    _prepare(spark)
    return ingest.duplicate_payload_report(read_input(spark, data_dir, "weather_fetches"), weather_with_digests(spark, data_dir))


def ingest_weather_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed batch into the raw store; returns the store after the run.

    Rejected envelopes fail the load after its new rows are committed; the
    store is returned either way.
    """
    _prepare(spark)
    wh = store_warehouse(spark, data_dir, "ingest_weather_batch")
    try:
        pipeline.ingest_weather_batch(wh, read_input(spark, data_dir, "weather_fetches"))
    except pipeline.RejectedEnvelopes:
        pass
    return ingest.with_payload_hash(wh.read("raw", "weather_api_responses", WEATHER_STORE))


def read_fleet_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every landed fleet file."""
    _prepare(spark)
    return fleet_json.read_fleet_json(read_input(spark, data_dir, "fleet_files"))


def fleet_batch_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fleet files that must be rejected whole."""
    _prepare(spark)
    return fleet_json.fleet_batch_rejections(read_input(spark, data_dir, "fleet_files"))


def ingest_fleet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed fleet file; returns the new fleet snapshot."""
    _prepare(spark)
    wh = Warehouse(spark, session.run_folder(spark, "ingest_fleet_files"), bases=_bases(data_dir))
    return pipeline.ingest_fleet_files(wh, read_input(spark, data_dir, "fleet_files")).snapshot


def fleet_upsert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fleet ingestion run changes, per vehicle."""
    _prepare(spark)
    records = fleet_json.accepted_records(read_input(spark, data_dir, "fleet_files"))
    return ingest.fleet_upsert_diff(_fleet(spark, data_dir), records)


def charging_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities and days that get another charging signal once the landed weather and fleet files are loaded."""
    _prepare(spark)
    wh = run_warehouse(spark, "charging_signal_changes")
    store, fleet = weather_with_digests(spark, data_dir), _fleet(spark, data_dir)
    appended = ingest.store_rows(ingest.append_new_payloads(read_input(spark, data_dir, "weather_fetches"), store))
    appended = wh.replace("raw", "new_payloads", appended, WEATHER_STORE)
    old = wh.replace("clean", "old_weather", staging.stage_from_typed(staging.parse_weather_with_local_text(store.drop("payload_hash"))))
    new = wh.replace("clean", "new_weather", staging.merge_stage_weather(old, appended.drop("payload_hash")))
    records = wh.replace("raw", "fleet_records", fleet_json.accepted_records(read_input(spark, data_dir, "fleet_files")))
    return signal_changes.charging_signal_changes(fleet, ingest.upsert_fleet(fleet, records), old, new, records.select("vehicle_id").distinct())


def recover_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fleet after the valid records of all files, also of rejected ones, with the record behind each vehicle."""
    _prepare(spark)
    paths = [input_path(data_dir, name) for name in ("fleet_vehicles", "fleet_files")]
    wh = Warehouse(spark, state.stable_folder(spark, "recovered-files", paths), bases=_bases(data_dir))
    return pipeline.recover_rejected_files(wh, read_input(spark, data_dir, "fleet_files"))


def trace_vehicle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed record and weather response behind every vehicle fact after both loads."""
    _prepare(spark)
    wh = run_warehouse(spark, "trace_vehicle_facts")
    store = weather_with_digests(spark, data_dir)
    appended = wh.replace("raw", "new_payloads", ingest.append_new_payloads(read_input(spark, data_dir, "weather_fetches"), store))
    both = store.unionByName(ingest.store_rows(appended)).drop("payload_hash")
    weather = wh.replace(*pipeline.CLEAN_WEATHER, staging.stage_weather(both))
    fleet = wh.replace("raw", "fleet_sources", ingest.traced_fleet(
        _fleet(spark, data_dir), fleet_json.accepted_records(read_input(spark, data_dir, "fleet_files"))))
    # Both sides bring their sources along, so the many rows of the join never move again.
    weather = weather.join(appended.select("id", "fetch_id"), "id", "left")
    joined = joins.join_fleet_weather(staging.stage_fleet(fleet, ("file_id", "position")), weather, ("file_id", "position", "id", "fetch_id"))
    return joined.select(
        "vehicle_id", "operating_date", "operational_risk_label", "file_id", "position",
        F.when(F.col("fetch_id").isNull(), F.col("id")).alias("weather_id"), "fetch_id")


# -- gate, tests and the whole day ---------------------------------------------
def validate_raw_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate; returns the four audit rows it appended (also when it fails)."""
    _prepare(spark)
    wh = store_warehouse(spark, data_dir, "validate_raw_data")
    try:
        return pipeline.validate_raw_data(wh)
    except pipeline.QualityGateFailure as failure:
        return failure.appended


def run_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty declared column tests over the raw tables and the published models."""
    _prepare(spark)
    models = pipeline.build_models(store_warehouse(spark, data_dir, "run_model_tests"))
    return pipeline.run_model_tests(pipeline.model_relations(weather_with_digests(spark, data_dir), _fleet(spark, data_dir), models))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that break the declared uniqueness tests, none of which needs the marts."""
    _prepare(spark)
    weather, fleet, _, fact = pipeline.build_fact(store_warehouse(spark, data_dir, "unique_violations"))
    return pipeline.unique_violations({
        "weather_responses": weather_with_digests(spark, data_dir), "fleet_vehicles": _fleet(spark, data_dir),
        "stage_weather": weather, "stage_fleet": fleet, "join_fleet_weather": fact, "vehicle_fact": fact,
    })


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four layers and the typed raw and audit tables over the given stores; lists each table with its rows."""
    _prepare(spark)
    wh = store_warehouse(spark, data_dir, "create_layers")
    wh.create_layers()
    return reduce(DataFrame.unionByName, [
        wh.read(layer, name, schema).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "rows")
        for name, (layer, kind, schema) in RAW_TABLES.items()])


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole daily job over the given tables; no rows when a step fails."""
    _prepare(spark)
    wh = store_warehouse(spark, data_dir, "daily_run")
    try:
        return pipeline.daily_run(
            wh, read_input(spark, data_dir, "weather_fetches"), read_input(spark, data_dir, "fleet_files")
        )
    except pipeline.PipelineFailure:
        return spark.createDataFrame([], SIGNAL_SCHEMA)


def backfill_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charging signals each run day from 2026-06-25 to 2026-07-05 would have published.

    A run that was stopped goes on after its last completed day.
    """
    _prepare(spark)
    wh = resumed_warehouse(spark, data_dir, "backfill_daily_signals")
    signals = backfill.backfill_daily_signals(
        wh, read_input(spark, data_dir, "weather_fetches"), read_input(spark, data_dir, "fleet_files"),
        date(2026, 6, 25), date(2026, 7, 5),
    )
    state.finish(spark, wh.root)
    return signals
