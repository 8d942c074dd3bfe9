"""Data-quality checks, column tests, freshness and audit-log summaries.

Each check is a ``count_if`` predicate.  All checks on one table run in a
single aggregate, so every table is scanned once however many checks it has,
and the result is a handful of rows that is safe to bring to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwx.functions import json_fields as J
from fleetwx.functions.rows import keep_rows
from fleetwx.functions.text import blank_after_space_trim
from fleetwx.operators import staging

WEATHER_TABLE = "weather_api_responses"
FLEET_TABLE = "ev_fleet_records"
RAW_LAYER = "raw"
TEMPERATURE_PATH = "$.current.temperature"
TEMPERATURE_MIN_C = -60
TEMPERATURE_MAX_C = 60


@dataclass(frozen=True)
class Check:
    """A raw-data check: rows matching ``failing`` count as failures.

    ``prepare`` adds the columns the predicate reads (parsed once per row).
    """

    name: str
    layer: str
    table: str
    failing: object  # a callable returning the failure predicate Column
    details: str
    prepare: object = None  # a callable DataFrame -> DataFrame, or None


def prepare_weather(df: DataFrame) -> DataFrame:
    """Stored weather rows with ``_v`` (parsed payload), ``_temperature_text`` and ``_temperature``.

    The temperature is the text at current.temperature read as an exact
    number: '', JSON null and absence give null; other text fails the job.
    """
    df = df.withColumn("_v", J.parse(F.col("payload")))
    df = df.withColumn("_temperature_text", J.text_at(F.col("_v"), TEMPERATURE_PATH))
    return J.with_checked_values(df, {"_temperature": (F.col("_temperature_text"), "decimal(38,6)", "current.temperature")})


def _weather_location_missing() -> Column:
    return ~J.has_key(F.col("_v"), "$.location")


def _weather_temperature_out_of_range() -> Column:
    return ~F.col("_temperature").between(TEMPERATURE_MIN_C, TEMPERATURE_MAX_C)


def _fleet_efficiency_not_positive() -> Column:
    return F.col("observed_efficiency_kwh_per_100km") <= 0


def _fleet_city_blank() -> Column:
    return blank_after_space_trim(F.col("city"))


# The four raw-data checks, in reporting order.
CHECKS = (
    Check("weather_payload_has_location", RAW_LAYER, WEATHER_TABLE, _weather_location_missing,
          "Every stored weather payload has a top-level location key.", prepare_weather),
    Check("weather_temperature_in_reasonable_range", RAW_LAYER, WEATHER_TABLE, _weather_temperature_out_of_range,
          "Stored temperatures lie between -60 and 60 degrees Celsius.", prepare_weather),
    Check("ev_efficiency_positive", RAW_LAYER, FLEET_TABLE, _fleet_efficiency_not_positive,
          "Observed efficiency is above zero."),
    Check("ev_city_present", RAW_LAYER, FLEET_TABLE, _fleet_city_blank,
          "Every vehicle has a non-blank city to meet weather."),
)
CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def _status(count: Column) -> Column:
    return F.when(count == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _prepared(df: DataFrame, checks) -> DataFrame:
    for prepare in dict.fromkeys(c.prepare for c in checks if c.prepare is not None):
        df = prepare(df)
    return df


def check_result(df: DataFrame, check: Check) -> DataFrame:
    """One row (failed_count, status) for one check over all rows of ``df``; also for an empty table."""
    counted = _prepared(df, [check]).agg(F.count_if(check.failing()).alias("failed_count"))
    return counted.select(F.col("failed_count").cast("long").alias("failed_count"), _status(F.col("failed_count")).alias("status"))


def run_checks(tables: dict[str, DataFrame], checks=CHECKS) -> DataFrame:
    """One result row per check (name, layer, table, status, failed_count, details).

    Checks of the same table share one aggregate, so each table is read once.
    Every check is evaluated, whatever the others find.
    """
    frames = []
    for table in dict.fromkeys(c.table for c in checks):
        mine = [c for c in checks if c.table == table]
        counts = _prepared(tables[table], mine).agg(
            *[F.count_if(c.failing()).alias(f"_c{i}") for i, c in enumerate(mine)]
        )
        rows = F.array(
            *[
                F.struct(
                    F.lit(i).alias("_order"), F.lit(c.name).alias("check_name"), F.lit(c.layer).alias("layer_name"),
                    F.lit(c.table).alias("table_name"), F.col(f"_c{i}").cast("long").alias("failed_count"),
                    F.lit(c.details).alias("details"),
                )
                for i, c in enumerate(mine)
            ]
        )
        frames.append(counts.select(F.inline(rows)).withColumn("_table_order", F.lit(len(frames))))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(
        "check_name", "layer_name", "table_name", _status(F.col("failed_count")).alias("status"),
        "failed_count", "details", "_table_order", "_order",
    ).orderBy("_table_order", "_order").drop("_table_order", "_order")


def failing_weather_rows(weather: DataFrame) -> DataFrame:
    """Stored weather rows that make the location or temperature check fail, one row per failure."""
    rows = prepare_weather(weather.select("id", "location_query", "fetched_at", "payload"))
    failures = F.filter(
        F.array(
            F.when(_weather_location_missing(), F.lit("weather_payload_has_location")),
            F.when(_weather_temperature_out_of_range(), F.lit("weather_temperature_in_reasonable_range")),
        ),
        lambda x: x.isNotNull(),
    )
    # Rows without a failure explode to nothing; no row filter is needed (one
    # would be pushed under the parse and evaluated on the raw text).
    return rows.select(
        "id", F.explode(failures).alias("check_name"), "location_query", "fetched_at",
        F.col("_temperature_text").alias("temperature_text"),
    )


READABLE = "weather_payload_is_readable"


def unusable_weather(weather: DataFrame) -> DataFrame:
    """Stored weather rows that fail a check or that the clean model can't read, with ``checks``, the names of what fails."""
    fields = {**staging.NUMBER_FIELDS, "weather_time_local": staging.LOCAL_TIME_PATH}
    kinds = {name: "timestamp_ntz" if name == "weather_time_local" else staging.WEATHER_NUMBER_TYPE for name in fields}
    rows = weather.withColumn("_v", J.parse(F.col("payload")))
    rows = rows.withColumns({f"_text_{name}": F.nullif(J.text_at(F.col("_v"), path), F.lit("")) for name, path in fields.items()})
    rows = rows.withColumns({f"_try_{name}": F.col(f"_text_{name}").try_cast(kind) for name, kind in kinds.items()})
    unreadable = F.lit(False)
    for name in fields:
        unreadable = unreadable | (F.col(f"_text_{name}").isNotNull() & F.col(f"_try_{name}").isNull())
    wild = ~F.col("_text_temperature_c").try_cast("decimal(38,6)").between(TEMPERATURE_MIN_C, TEMPERATURE_MAX_C)
    checks = F.array_compact(F.array(
        F.when(_weather_location_missing(), "weather_payload_has_location"), F.when(wild, "weather_temperature_in_reasonable_range"),
        F.when(unreadable, READABLE)))
    return _failing(rows, checks, weather.columns)


def unusable_fleet(fleet: DataFrame) -> DataFrame:
    """Fleet rows that fail a check, with ``checks``, the names of what fails."""
    checks = F.array_compact(F.array(F.when(_fleet_efficiency_not_positive(), "ev_efficiency_positive"), F.when(_fleet_city_blank(), "ev_city_present")))
    return _failing(fleet, checks, fleet.columns)


def _failing(rows: DataFrame, checks: Column, columns: list[str]) -> DataFrame:
    judged = rows.withColumn("checks", checks)
    return keep_rows(judged.withColumn("_fails", F.size("checks") > 0), "_fails").select(*columns, "checks")


def not_null_profile(relations: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of every relation, one pass per relation.

    Empty strings are not null.  ``total_rows`` is the relation's row count.
    """
    frames = []
    for relation, df in relations.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
        )
        rows = F.array(
            *[
                F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"),
                         F.col(f"_n{i}").cast("long").alias("null_rows"), F.lit(i).alias("_pos"))
                for i, c in enumerate(df.columns)
            ]
        )
        frames.append(counts.select(F.inline(rows), F.col("_total").cast("long").alias("total_rows")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select("relation", "column_name", "null_rows", "total_rows")


def unique_values_repeated(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their row count."""
    value = F.col(column)
    return (
        df.where(value.isNotNull())
        .groupBy(value.alias("_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
            F.col("_value").cast("string").alias("value"), "occurrences",
        )
    )


def column_tests(not_null: list[tuple[str, DataFrame, str]], unique: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Declared column tests: null rows for not_null, repeated distinct values for unique.

    Not-null tests of one relation share one aggregate.  A column with both
    tests is counted once, grouped by value: the null group gives the not-null
    result and the repeated values the unique result, so an expensive column
    (a computed digest) is evaluated once.
    """
    both = {(rel, col) for rel, _, col in unique} & {(rel, col) for rel, _, col in not_null}
    frames = []
    by_relation: dict[str, tuple[DataFrame, list[str]]] = {}
    for relation, df, column in not_null:
        if (relation, column) not in both:
            by_relation.setdefault(relation, (df, []))[1].append(column)
    for relation, (df, columns) in by_relation.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
        rows = F.array(
            *[
                F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"),
                         F.lit("not_null").alias("test"), F.col(f"_n{i}").cast("long").alias("failures"))
                for i, c in enumerate(columns)
            ]
        )
        frames.append(counts.select(F.inline(rows)))
    for relation, df, column in unique:
        grouped = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        summary = grouped.agg(
            F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_rows"))), F.lit(0)).alias("_nulls"),
            F.count_if(F.col("_value").isNotNull() & (F.col("_rows") > 1)).alias("_repeated"),
        )
        tests = [("unique", "_repeated")] + ([("not_null", "_nulls")] if (relation, column) in both else [])
        rows = F.array(
            *[
                F.struct(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                         F.lit(test).alias("test"), F.col(value).cast("long").alias("failures"))
                for test, value in tests
            ]
        )
        frames.append(summary.select(F.inline(rows)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.withColumn("status", _status(F.col("failures")))


# Freshness limits of the weather source.
WARN_AFTER_SECONDS = 36 * 3600
ERROR_AFTER_SECONDS = 72 * 3600
DEFAULT_FRESHNESS_NOW = datetime(2026, 7, 22, 0, 0, 0, tzinfo=timezone.utc)


def source_freshness(weather: DataFrame, fleet: DataFrame, now: datetime = DEFAULT_FRESHNESS_NOW) -> DataFrame:
    """Age in whole seconds of the newest weather fetch and fleet load at ``now``.

    Weather passes up to 36 h, warns up to 72 h and errors beyond, or when empty;
    the fleet source declares no limits, so its status is null.
    """
    now_lit = F.lit(now).cast("timestamp")

    def newest(df: DataFrame, col: str, table: str, graded: bool) -> DataFrame:
        agg = df.agg(F.max(col).alias("newest"))
        age = F.unix_micros(now_lit) - F.unix_micros(F.col("newest"))
        age_seconds = F.when(age >= 0, F.call_function("div", age, F.lit(1_000_000))).otherwise(
            -F.call_function("div", -age, F.lit(1_000_000))
        )
        status = (
            F.when(F.col("age_seconds").isNull(), F.lit("error"))
            .when(F.col("age_seconds") <= WARN_AFTER_SECONDS, F.lit("pass"))
            .when(F.col("age_seconds") <= ERROR_AFTER_SECONDS, F.lit("warn"))
            .otherwise(F.lit("error"))
            if graded
            else F.lit(None).cast("string")
        )
        return agg.select(F.lit(table).alias("table_name"), "newest", age_seconds.cast("long").alias("age_seconds")).withColumn(
            "status", status
        )

    return newest(weather, "fetched_at", WEATHER_TABLE, True).unionByName(
        newest(fleet, "loaded_at", FLEET_TABLE, False)
    )


def quality_status_latest(results: DataFrame) -> DataFrame:
    """Per check: latest result, consecutive latest failures, runs and failed runs.

    Two aggregates instead of a window, so no check's history is ever sorted
    in one task: first the position of the last row that is no failure, then the
    number of rows after it.
    """
    order = F.struct(F.col("checked_at"), F.col("id"))
    per_check = results.groupBy("check_name").agg(
        F.max_by(F.struct("status", "failed_count", "checked_at"), order).alias("_last"),
        F.max(F.when(~F.col("status").eqNullSafe("fail"), order)).alias("_last_sound"),
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "fail").alias("failed_runs"),
    )
    streak = (
        results.join(per_check.select("check_name", "_last_sound"), "check_name")
        .where(F.col("_last_sound").isNull() | (order > F.col("_last_sound")))
        .groupBy("check_name")
        .agg(F.count_if(F.col("status") == "fail").alias("fail_streak"))
    )
    return per_check.join(streak, "check_name", "left").select(
        "check_name",
        F.col("_last.status").alias("latest_status"),
        F.col("_last.failed_count").alias("latest_failed_count"),
        F.col("_last.checked_at").alias("latest_checked_at"),
        F.coalesce(F.col("fail_streak"), F.lit(0)).cast("long").alias("fail_streak"),
        F.col("runs").cast("long").alias("runs"),
        F.col("failed_runs").cast("long").alias("failed_runs"),
    )
