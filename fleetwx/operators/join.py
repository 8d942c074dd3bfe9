"""Vehicles joined to the weather of their city on their operating day.

The join key is the lower-cased city and the local day.  One city can hold a
large share of all observations (a location polled every few minutes) and of all
vehicles.  The matches are an inner join, of which adaptive execution splits the
skewed partitions of both sides; vehicles without a match are found against the
distinct keys of the weather and added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.functions.text import city_key, strip_white_space
from fleetwx.functions.unicode import nfc
from fleetwx.schemas import JOINED_COLUMNS, JOINED_WEATHER_COLUMNS

_KEY = ["_city_key", "_day"]


def join_fleet_weather(fleet_stage: DataFrame, weather_stage: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Left join of staged vehicles to staged weather on lower(city) and day, with the risk label.

    k matching observations give k rows; a vehicle without weather keeps one
    row with null weather columns.  Only case folds in the city match.  ``more`` names
    further columns of either side to keep.
    """
    fleet = fleet_stage.withColumns({"_city_key": city_key(F.col("city")), "_day": F.col("operating_date")})
    weather = weather_stage.where(F.col("city").isNotNull() & F.col("weather_date").isNotNull()).select(
        city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day"), *JOINED_WEATHER_COLUMNS,
        *[c for c in more if c in weather_stage.columns],
    )
    matched = fleet.join(weather, _KEY)
    unmatched = fleet.join(weather.select(*_KEY).distinct(), _KEY, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "operational_risk_label",
        M.risk_label(F.col("temperature_c"), F.col("efficiency_penalty_pct")),
    ).select(*JOINED_COLUMNS, *more)


def join_fleet_temperatures(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """As ``join_fleet_weather``, with equal temperatures of a city and day in one row and their number in ``observations``.

    For means and counts over the joined rows.  A busy city has many observations and many
    vehicles, whose product grows with the square of the tables; its temperatures are few.
    """
    weather = weather_stage.where(F.col("city").isNotNull() & F.col("weather_date").isNotNull()).groupBy(
        city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day"), "temperature_c"
    ).agg(F.count(F.lit(1)).cast("decimal(10,0)").alias("observations"))
    fleet = fleet_stage.withColumns({"_city_key": city_key(F.col("city")), "_day": F.col("operating_date")})
    return fleet.join(weather, _KEY, "left").withColumns({
        "operational_risk_label": M.risk_label(F.col("temperature_c"), F.col("efficiency_penalty_pct")),
        "observations": F.coalesce("observations", F.lit(1).cast("decimal(10,0)")),
    }).drop(*_KEY)


def _weather_keys(weather_stage: DataFrame) -> DataFrame:
    return weather_stage.where(F.col("city").isNotNull() & F.col("weather_date").isNotNull()).select(
        city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day"), "location_query",
        "temperature_c",
    )


def unmatched_vehicles(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Vehicles the join leaves without weather, and whether their city has weather on any day."""
    keys = _weather_keys(weather_stage)
    day_keys = keys.select(*_KEY).distinct()
    city_keys = keys.select("_city_key").distinct().withColumn("city_known", F.lit(True))
    fleet = fleet_stage.select(
        "vehicle_id", "region", "city", "operating_date",
        city_key(F.col("city")).alias("_city_key"), F.col("operating_date").alias("_day"),
    )
    unmatched = fleet.join(day_keys, _KEY, "left_anti")
    return unmatched.join(city_keys, "_city_key", "left").select(
        "vehicle_id", "region", "city", "operating_date",
        F.coalesce(F.col("city_known"), F.lit(False)).alias("city_known"),
    )


def join_fanout_vehicles(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Vehicles matched by two or more observations: how many, from how many queries, temperature spread.

    Weather is pre-aggregated per key before it meets the vehicles, so the
    join never materialises the vehicle-by-observation product.
    """
    per_key = _weather_keys(weather_stage).groupBy(*_KEY).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("location_query").alias("location_queries"),
        (F.max("temperature_c") - F.min("temperature_c")).cast("decimal(18,6)").alias("temperature_spread"),
    ).where(F.col("matches") >= 2)
    fleet = fleet_stage.select(
        "vehicle_id", "city", "operating_date",
        city_key(F.col("city")).alias("_city_key"), F.col("operating_date").alias("_day"),
    )
    return fleet.join(per_key, _KEY, "inner").select(
        "vehicle_id", "city", "operating_date", "matches", "location_queries", "temperature_spread"
    )


def last_known_weather(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Vehicles the join leaves without weather, with the last earlier weather of their city.

    Takes the newest observation with a temperature from before the operating day,
    however old; later weather never counts.  The search runs over one row per city and
    day, not over vehicles or observations, so the busiest city has no more rows to go
    through than the calendar has days.
    """
    weather = weather_stage.where(F.col("city").isNotNull() & F.col("weather_date").isNotNull()).withColumns(
        {"_city_key": city_key(F.col("city")), "_day": F.col("weather_date")})
    fleet = fleet_stage.select("vehicle_id", "city", "operating_date", "efficiency_penalty_pct",
                               city_key(F.col("city")).alias("_city_key"), F.col("operating_date").alias("_day"))
    unmatched = fleet.join(weather.select(*_KEY).distinct(), _KEY, "left_anti")
    newest = F.max(F.struct("weather_time_local", "fetched_at", "id", "temperature_c"))
    days = weather.where(F.col("temperature_c").isNotNull()).groupBy(*_KEY).agg(newest.alias("_weather"))
    # A day that is asked for has no weather of its own, so it never meets a row of ``days``.
    asked = unmatched.where(F.col("_city_key").isNotNull() & F.col("_day").isNotNull()).select(*_KEY).distinct()
    earlier = Window.partitionBy("_city_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    line = days.unionByName(asked, allowMissingColumns=True).withColumn("_last", F.last("_weather", ignorenulls=True).over(earlier))
    known = line.where(F.col("_weather").isNull()).select(*_KEY, "_last")
    found = unmatched.join(known, _KEY, "left").select(
        "vehicle_id", "city", "operating_date", F.col("_last.id").alias("weather_id"), F.col("_last.weather_time_local").alias("weather_time_local"),
        F.col("_last.temperature_c").alias("temperature_c"), "efficiency_penalty_pct")
    return found.select(
        "vehicle_id", "city", "operating_date", "weather_id", "weather_time_local", "temperature_c",
        F.date_diff("operating_date", F.to_date("weather_time_local")).cast("long").alias("age_days"),
        M.risk_label(F.col("temperature_c"), F.col("efficiency_penalty_pct")).alias("operational_risk_label"))


def city_match_diagnostics(fleet_stage: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Per exact city text of vehicles the join leaves without weather: how many would match if cleaned.

    ``vehicles`` counts unmatched vehicles with that city (null is a group).
    ``match_after_trim`` counts those that would meet weather on their day if
    leading and trailing Unicode white space were removed before lower-casing;
    ``match_after_normalising`` if, in addition, both sides were put in
    Unicode normalisation form C.  The join itself keeps its exact rule; this
    sizes what the rule loses.
    """
    keys = _weather_keys(weather_stage)
    day_keys = keys.select(*_KEY).distinct()
    trimmed = keys.select(F.lower(strip_white_space(F.col("_city_key"))).alias("_trim_key"), "_day").distinct()
    names = keys.select(F.lower(strip_white_space(F.col("_city_key"))).alias("_trim_key")).distinct()
    normalised = (
        names.withColumn("_norm_key", F.lower(nfc(F.col("_trim_key"))))
        .join(trimmed, "_trim_key")
        .select("_norm_key", F.col("_day").alias("_norm_day"))
        .distinct()
        .withColumn("_norm_match", F.lit(True))
    )
    fleet = fleet_stage.select(
        "vehicle_id", "city", city_key(F.col("city")).alias("_city_key"), F.col("operating_date").alias("_day")
    )
    unmatched = fleet.join(day_keys, _KEY, "left_anti").withColumn(
        "_trim_key", F.lower(strip_white_space(F.col("city")))
    )
    unmatched = unmatched.withColumn("_norm_key", F.lower(nfc(F.col("_trim_key"))))
    flagged = unmatched.join(trimmed.withColumn("_trim_match", F.lit(True)), ["_trim_key", "_day"], "left").join(
        normalised.withColumnRenamed("_norm_day", "_day"), ["_norm_key", "_day"], "left"
    )
    return flagged.groupBy("city").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count_if(F.coalesce(F.col("_trim_match"), F.lit(False))).alias("match_after_trim"),
        F.count_if(F.coalesce(F.col("_norm_match"), F.lit(False))).alias("match_after_normalising"),
    )
