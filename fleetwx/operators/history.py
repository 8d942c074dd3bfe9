"""The fleet over time: one row per vehicle and operating day, and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwx.functions import metrics as M
from fleetwx.functions.text import city_key
from fleetwx.operators.ingest import FLEET_ORDER
from fleetwx.schemas import FLEET_RECORD_KEYS

DAY = ["vehicle_id", "operating_date"]


def last_per_day(records: DataFrame) -> DataFrame:
    """Each vehicle's last record of each operating day, in arrival order; records without one count as first."""
    order = F.struct(*[F.col(c) if c in records.columns else F.lit(None).alias(c) for c in FLEET_ORDER])
    values = F.struct(*[F.col(c) for c in FLEET_RECORD_KEYS if c not in DAY])
    last = records.groupBy(*DAY).agg(F.max_by(values, order).alias("_last"))
    return last.select(*DAY, "_last.*").select("vehicle_id", "operating_date", *[c for c in FLEET_RECORD_KEYS if c not in DAY])


def merged(days: DataFrame, records: DataFrame) -> DataFrame:
    """``days`` of the history after ``records``: each replaces its own vehicle and day, and nothing else."""
    new = last_per_day(records)
    return days.join(new.select(*DAY), DAY, "left_anti").unionByName(new)


def with_metrics(history: DataFrame) -> DataFrame:
    """The history with each day's efficiency penalty and estimated range."""
    observed = F.col("observed_efficiency_kwh_per_100km")
    return history.withColumns({
        "efficiency_penalty_pct": M.efficiency_penalty(observed, F.col("rated_efficiency_kwh_per_100km")),
        "estimated_range_km": M.estimated_range(F.col("battery_kwh"), observed)})


def efficiency_changes(history: DataFrame, weather_stage: DataFrame) -> DataFrame:
    """Each vehicle's penalty against its previous operating day, and the change of temperature between the two.

    Weather is averaged per city and day before it meets the history.  City, region and
    model may differ between the days; each day uses its own.
    """
    weather = weather_stage.groupBy(city_key(F.col("city")).alias("_city_key"), F.col("weather_date").alias("_day")).agg(
        M.exact_mean(F.sum("temperature_c"), F.count("temperature_c"), 2).alias("_temperature"))
    days = with_metrics(history).select(*DAY, "efficiency_penalty_pct", city_key(F.col("city")).alias("_city_key"))
    days = days.join(weather, (days["_city_key"] == weather["_city_key"]) & (F.col("operating_date") == F.col("_day")), "left")
    before = Window.partitionBy("vehicle_id").orderBy("operating_date")
    previous = {f"_last_{c}": F.lag(c).over(before) for c in ("operating_date", "efficiency_penalty_pct", "_temperature")}
    changed = days.select(*DAY, "efficiency_penalty_pct", "_temperature").withColumns(previous).where(F.col("_last_operating_date").isNotNull())
    return changed.select(
        *DAY, F.col("_last_operating_date").alias("previous_date"), "efficiency_penalty_pct",
        (F.col("efficiency_penalty_pct") - F.col("_last_efficiency_penalty_pct")).cast("decimal(17,2)").alias("penalty_change_pct"),
        (F.col("_temperature") - F.col("_last__temperature")).cast("decimal(38,2)").alias("temperature_change_c"))


def charging_signal_periods(history: DataFrame) -> DataFrame:
    """Runs of successive reported days on which a region and city had the same charging signal.

    Days without a vehicle neither end a run nor count.  Runs are found over one row per
    region, city and day.
    """
    city, day = ["region", "city"], "operating_date"
    mean = lambda col, places: M.exact_mean(F.sum(col), F.count(col), places)
    rows = with_metrics(history)
    days = rows.groupBy(*city, day).agg(mean("efficiency_penalty_pct", 2).alias("_penalty"), mean("estimated_range_km", 1).alias("_range"))
    days = days.withColumn("charging_planning_signal", M.charging_signal(F.col("_penalty"), F.col("_range")))
    so_far = Window.partitionBy(*city).orderBy(day)
    starts = ~F.col("charging_planning_signal").eqNullSafe(F.lag("charging_planning_signal").over(so_far))
    days = days.withColumn("_starts", starts).withColumn("first_date", F.last(F.when(F.col("_starts"), F.col(day)), ignorenulls=True).over(so_far))
    runs = days.groupBy(*city, "first_date", "charging_planning_signal").agg(F.max(day).alias("last_date"), F.count(F.lit(1)).alias("reported_days"))
    placed = days.select(F.col("region").alias("_region"), F.col("city").alias("_city"), F.col(day).alias("_on"), "first_date")
    same = F.col("region").eqNullSafe(F.col("_region")) & F.col("city").eqNullSafe(F.col("_city")) & F.col(day).eqNullSafe(F.col("_on"))
    vehicles = rows.join(placed, same).groupBy("_region", "_city", F.col("first_date").alias("_first")).agg(F.count_distinct("vehicle_id").alias("vehicle_count"))
    same_run = F.col("region").eqNullSafe(F.col("_region")) & F.col("city").eqNullSafe(F.col("_city")) & F.col("first_date").eqNullSafe(F.col("_first"))
    return runs.join(vehicles, same_run).select(*city, "first_date", "last_date", "charging_planning_signal", "reported_days", "vehicle_count")
